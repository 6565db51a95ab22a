"""Periodic runs of words in texts: passages that repeat the same few words over and over.

A run is a stretch of words with smallest period q, three periods long at
least, that no neighbouring word extends. Each run holds a Lyndon root: a
repeat of the period that is smaller than its own endings, under the order of
words or its reverse. The longest Lyndon word at every position therefore gives
all candidates, and each is extended both ways by the longest common extension
of two positions. Those come in constant time from suffix trees of the words
and of their reversal.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from keelson.llm.batches import map_texts

SHORTEST = 24  # words in the shortest run reported


def suffix_tree(word: list[int], kinds: int) -> tuple[dict[int, int], list[int], list[int]]:
    """Ukkonen's suffix tree of numbers below `kinds`; the last number must occur nowhere else.

    Returns the arcs (node * kinds + first number -> node below) and, by node,
    the start and end in `word` of the label on the arc into it.
    """
    size, arcs, start, end, link = len(word), {}, [0], [0], [0]
    node = edge = length = rest = 0
    for i, now in enumerate(word):
        rest += 1
        above = 0  # the inner node made last, which still lacks its suffix link
        while rest:
            if not length:
                edge = i
            key = node * kinds + word[edge]
            below = arcs.get(key)
            if below is None:
                arcs[key] = len(start)
                new = node
            else:
                first = start[below]
                span = end[below] - first
                if length >= span:
                    node, edge, length = below, edge + span, length - span
                    continue
                if word[first + length] == now:
                    length += 1
                    if above:
                        link[above] = node
                    break
                new = len(start)
                start.append(first)
                end.append(first + length)
                link.append(0)
                start[below] = first + length
                arcs[key] = new
                arcs[new * kinds + word[first + length]] = below
                arcs[new * kinds + now] = new + 1
            start.append(i)
            end.append(size)
            link.append(0)
            if above:
                link[above] = new
            above = new
            rest -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - rest + 1
    return arcs, start, end


class Extensions:
    """Longest common extensions of positions in a list of numbers above 0."""

    def __init__(self, word: list[int], kinds: int):
        arcs, start, end = suffix_tree([*word, 0], kinds)
        keys = np.fromiter(arcs.keys(), np.int64, len(arcs))
        by = np.argsort(keys)
        below = np.fromiter(arcs.values(), np.int64, len(arcs))[by].tolist()
        first = np.searchsorted(keys[by], np.arange(len(start) + 1) * kinds).tolist()
        leaves, meets = [], []  # a tour from leaf to leaf, and the depth at which each two neighbours part
        nodes, depths, turned, size = [0], [0], False, len(word) + 1
        while nodes:
            node, depth = nodes.pop(), depths.pop()
            if turned:
                meets.append(depth)
                turned = False
            depth += end[node] - start[node]
            a, b = first[node], first[node + 1]
            if a == b:
                leaves.append(size - depth)
                turned = True
            else:
                nodes += below[a:b]
                depths += [depth] * (b - a)
        self.rank = np.empty(size, np.int64)  # the tour takes the greatest arcs first
        self.rank[np.array(leaves)] = np.arange(size)[::-1]
        self.least = [np.array(meets[::-1], np.int32)]
        while (half := 1 << (len(self.least) - 1)) * 2 < size:
            last = self.least[-1]
            self.least.append(np.minimum(last[:-half], last[half:]))

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Words in common from positions i and j on, which must differ."""
        a, b = np.minimum(self.rank[i], self.rank[j]), np.maximum(self.rank[i], self.rank[j])
        level = np.frexp(b - a)[1] - 1
        found = np.empty(len(a), np.int64)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.least[k][a[at]], self.least[k][b[at] - (1 << int(k))])
        return found


def next_smaller(values: list[int]) -> list[int]:
    """The position of the next smaller value after each, or the length."""
    found, open_ = [len(values)] * len(values), []
    for i, value in enumerate(values):
        while open_ and values[open_[-1]] > value:
            found[open_.pop()] = i
        open_.append(i)
    return found


def runs_within(words: list[bytes], shortest: int = SHORTEST) -> np.ndarray:
    """Rows of start, length and period of all runs, three periods and `shortest` words long at least."""
    order = {w: i + 1 for i, w in enumerate(sorted(set(words)))}
    word, size, kinds = [order[w] for w in words], len(words), len(order) + 1
    ahead, back = Extensions(word, kinds), Extensions(word[::-1], kinds)
    rank = ahead.rank
    i = np.tile(np.arange(size + 1), 2)
    j = np.array(next_smaller(rank.tolist()) + next_smaller((-rank).tolist()))
    real = (j <= size) & ((j - i) * 3 <= size)
    i, j = i[real], j[real]
    start, stop = i - back.common(size - i, size - j), j + ahead.common(i, j)
    found = np.stack([start, stop - start, j - i], 1)
    return np.unique(found[found[:, 1] >= np.maximum(shortest, 3 * found[:, 2])], axis=0)


def repeating_stretches(words: list[bytes], shortest: int = SHORTEST) -> list[tuple[int, int]]:
    """Stretches outside which no run can lie.

    A run of L words with period q repeats its words q places on, so all its
    words lie in sequences of L - q, or at least two thirds of `shortest`, words
    that occur twice. Sequences are compared by hash: equal ones always meet,
    and a rare false meeting only adds a stretch to search.
    """
    width = 1 << (2 * shortest // 3).bit_length() - 1
    if len(words) < shortest:
        return []
    code, step = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64), 1
    while step < width:
        code = (code[:-step] ^ code[:-step] >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + code[step:]
        step *= 2
    by = np.argsort(code)
    same = np.flatnonzero(code[by[1:]] == code[by[:-1]])
    if not len(same):
        return []
    change = np.zeros(len(words) + 1, np.int64)
    twice = np.unique(np.concatenate([by[same], by[same + 1]]))
    change[twice] += 1
    change[twice + width] -= 1
    inside = np.concatenate([[False], change.cumsum()[:-1] > 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return [(a, b) for a, b in edges.reshape(-1, 2).tolist() if b - a >= shortest]


def runs_and_rest(text: bytes, shortest: int = SHORTEST) -> tuple[list[dict], bytes]:
    """A text's runs, and its words without those that a run repeats after its first period."""
    words = text.split()
    runs = []
    for a, b in repeating_stretches(words, shortest):
        runs += [(a + s, n, q) for s, n, q in runs_within(words[a:b], shortest).tolist()]
    runs.sort(key=lambda r: (r[0], r[2]))
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    if runs:
        words = [words[i] for i in np.flatnonzero(change.cumsum()[:-1] == 0)]
    return [dict(zip(("start", "length", "period"), r)) for r in runs], b" ".join(words)


def find_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """doc_id, runs (start, length and period in words, by start and then period) and collapsed text per row.

    Words are separated by ASCII white space. The collapsed text joins the words
    by single spaces and keeps only the first period of each run. Null and empty
    texts have no runs and an empty collapsed text; repeated rows each give a row.
    """
    found = map_texts(docs, lambda text: runs_and_rest(text, shortest),
                      "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def summarize_runs(found: DataFrame) -> DataFrame:
    """Per row of find_runs: the number of runs, the most repetitive one, and digests of all runs and of the collapsed text.

    The most repetitive run has the greatest length / period; ties go to the
    smallest start and then period. Its columns are null where there is no run.
    """
    def first(a, b):
        more = a["length"] * b["period"] - b["length"] * a["period"]
        return F.when(more != 0, -F.signum(more)).otherwise(
            F.when(a["start"] != b["start"], F.signum(a["start"] - b["start"])).otherwise(F.signum(a["period"] - b["period"]))).cast("int")

    top = F.get(F.array_sort("runs", first), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return (found.withColumn("top", top)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
                    F.expr("1000 * top.length div top.period").alias("exponent_milli"),
                    F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
