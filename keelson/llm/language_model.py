"""Log-probabilities of texts under a smoothed n-gram model of the corpus.

The model is a weighted backoff automaton. Each sequence of up to n - 1 words
seen in the corpus is a state. An arc leads from a state to the next word's
state and weighs the smoothed log-probability of that word. For words without
an arc, a failure arc leads to the state of one word less and weighs what is
left for unseen words. A text is scored in one pass that carries the state.

No task holds the whole automaton. Documents are dealt into batches, and each
batch asks for the arcs that its texts may use. The arcs' counts are summed in
buckets by state; those of frequent single words are spread over all buckets.
Each batch then builds the part of the automaton that it needs.
"""

from __future__ import annotations

import math
from array import array
from bisect import bisect_left
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from keelson.session import fresh_path
from keelson.sources.tables import load_table

BATCH_BYTES = 6_000_000
ORDER = 2        # words in the longest n-grams
FREQUENT = 1000  # a state with this part of all tokens, in some batch, has its arcs spread
DISCOUNT = 0.75
ROOT = np.uint64(0)
END = b""
BLOBS = "batch long, bucket long, states binary, runs binary, arcs binary, counts binary"
SUMS = "batch long, bucket long, total binary, seen binary, kinds binary"


class Grams(NamedTuple):
    """The n-grams of a batch, shorter ones first; a text starts after an end."""
    lengths: np.ndarray  # tokens of each text
    word: np.ndarray     # each token's word, numbered from 0 (the end)
    sizes: list[int]     # n-grams of each order
    last: np.ndarray     # by n-gram: its last word,
    before: np.ndarray   # the n-gram without its last word, or -1,
    shorter: np.ndarray  # and without its first word, or -1
    hashes: np.ndarray
    counts: np.ndarray   # in the texts to learn from


def mix(state: np.ndarray, to: np.ndarray) -> np.ndarray:
    mixed = (state * np.uint64(0x9E3779B97F4A7C15)) ^ (to + (state >> np.uint64(29)))
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words in one array, A-Z in lower case, and each text's number of words."""
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))
    lengths = np.where(pc.equal(pc.list_element(words, 0), "").to_numpy(zero_copy_only=False), 0, pc.list_value_length(words))
    words = words.flatten()
    return words.filter(pc.not_equal(words, "")), lengths


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted different values, where each comes first, and each value's place among them; in half the memory of np.unique."""
    by = np.argsort(values, kind="stable")
    values = values[by]
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    values = values[new]
    at = np.empty(len(by), np.int32)
    at[by] = np.cumsum(new, dtype=np.int32) - 1
    return values, by[new].astype(np.int32), at


def grams_of(texts: pa.Array, learn: np.ndarray, order: int) -> Grams:
    words, lengths = words_of(texts)
    words = words.dictionary_encode()
    n = len(words.dictionary) + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) | 1 for w in [END, *words.dictionary.cast(pa.binary()).to_pylist()]), np.uint64, n)
    lengths = lengths + 1
    word = np.zeros(lengths.sum(), np.int32)
    starts = np.cumsum(lengths) - lengths
    inner = np.ones(len(word), bool)
    inner[starts + lengths - 1] = False
    word[inner] = words.indices.to_numpy() + 1
    del words, inner
    learned = np.repeat(learn, lengths)
    none = np.full(n, -1, np.int32)
    parts = [(np.arange(n, dtype=np.int32), none, none, hashes, np.bincount(word[learned], minlength=n))]
    gram, offset, whole = word, 0, np.ones(len(word), bool)  # whole: tokens with enough words before them
    for k in range(2, order + 1):
        if k > 2:
            whole[(starts + k - 3)[lengths > k - 3]] = False
        codes = np.concatenate([[0], gram[:-1]])  # int64
        codes[starts] = 0  # the end before the text
        codes *= n
        codes += word
        codes, first, at = distinct(codes[whole])
        state, last = (codes // n).astype(np.int32), (codes % n).astype(np.int32)
        del codes
        parts.append((last, state + np.int32(offset), gram[whole][first] + np.int32(offset), mix(parts[-1][3][state], hashes[last]),
                      np.bincount(at[learned[whole]], minlength=len(last))))
        offset += len(parts[-2][0])
        gram = np.zeros(len(word), np.int32)
        gram[whole] = at
    return Grams(lengths, word, [len(p[0]) for p in parts], *(np.concatenate(c) for c in zip(*parts)))


def in_buckets(grams: Grams, spread: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int], np.ndarray]:
    """The arcs' states, their order by bucket and state, the sorted buckets, where each run of one state starts, and the arcs of spread states."""
    states = np.where(grams.before < 0, ROOT, grams.hashes[grams.before])
    far = np.isin(states, spread)
    bucket = (np.where(far, grams.hashes, states) >> np.uint64(8)) % np.uint64(buckets)
    by = np.argsort(bucket << np.uint64(40) | states >> np.uint64(24), kind="stable")
    bucket, state = bucket[by], states[by]
    runs = np.flatnonzero(np.concatenate([[True], (state[1:] != state[:-1]) | (bucket[1:] != bucket[:-1])]))
    return states, by, bucket, runs, far


def short(hashes: np.ndarray) -> bytes:
    """48 bits of each hash, enough to tell the n-grams of one bucket apart."""
    return np.ascontiguousarray(hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]).tobytes()


def unshort(blob: bytes) -> np.ndarray:
    full = np.zeros((len(blob) // 6, 8), np.uint8)
    full[:, :6] = np.frombuffer(blob, np.uint8).reshape(-1, 6)
    return full.view("<u8")[:, 0]


def small(values: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the greatest needs, and before them that width."""
    kind = np.min_scalar_type(int(values.max(initial=0)))
    return bytes([kind.itemsize]) + values.astype(kind).tobytes()


def unsmall(blobs: list[bytes]) -> np.ndarray:
    return np.concatenate([np.frombuffer(b, f"u{b[0]}", offset=1) for b in blobs]).astype(np.int64)


def bucket_counts(spread: np.ndarray):
    """Sums the counts of one bucket's arcs and answers every batch that asked for them."""
    def count(table: pa.Table) -> pa.Table:
        blobs = {c: table.column(c).to_pylist() for c in ("states", "runs", "arcs", "counts")}
        arcs, counts = unshort(b"".join(blobs["arcs"])), unsmall(blobs["counts"])
        runs, states = unsmall(blobs["runs"]), unshort(b"".join(blobs["states"]))
        found, state = np.unique(states, return_inverse=True)
        _, first, place = distinct(arcs)
        total = np.bincount(place, counts).astype(np.int64)
        of = np.repeat(state, runs)[first]
        seen, kinds = np.bincount(of, total, len(found)).astype(np.int64), np.bincount(of, total > 0, len(found)).astype(np.int64)
        sizes = [len(b) // 6 for b in blobs["arcs"]], [len(b) // 6 for b in blobs["states"]]
        a, s = (np.cumsum([0, *x]).tolist() for x in sizes)
        parts = [(small(total[place[a[i]:a[i + 1]]]), small(seen[state[s[i]:s[i + 1]]]), small(kinds[state[s[i]:s[i + 1]]])) for i in range(len(a) - 1)]
        far = np.isin(found, unshort(short(spread)))
        parts.append((found[far].view(np.int64).tobytes(), seen[far].tobytes(), kinds[far].tobytes()))
        return pa.table({"batch": pa.array([*table.column("batch").to_pylist(), -1], pa.int64()),
                         "bucket": pa.array([*table.column("bucket").to_pylist(), -1], pa.int64())}
                        | {c: pa.array([p[i] for p in parts], pa.binary()) for i, c in enumerate(("total", "seen", "kinds"))})
    return count


def packed(kind: str, values: np.ndarray) -> array:
    out = array(kind)
    out.frombytes(np.ascontiguousarray(values, kind).view(np.uint8))
    return out


class Automaton:
    """The states and arcs that a batch needs; state 0 is the root, and n-gram i leads to state i + 1."""

    def __init__(self, grams: Grams, total: np.ndarray, seen: np.ndarray, kinds: np.ndarray, tokens: int, words: int):
        """`total` is each n-gram's count; `seen` and `kinds` are the tokens, and the different ones, after its state."""
        rest = np.where(seen > 0, DISCOUNT * kinds / np.maximum(seen, 1), 1.0)
        chance = np.maximum(total - DISCOUNT, 0) / np.maximum(seen, 1)
        unknown = (DISCOUNT * words if tokens else 1) / (words + 1) / max(tokens, 1)
        chance[:grams.sizes[0]] += unknown
        ends = np.cumsum(grams.sizes)
        for a, b in zip(ends, ends[1:]):
            chance[a:b] += rest[a:b] * chance[grams.shorter[a:b]]
        fail = np.zeros(len(total) + 1)
        fail[grams.before + 1] = np.log10(rest)
        fail[0] = math.log10(unknown)
        self.fail, self.back = packed("d", fail), packed("i", np.append(np.int32(0), grams.shorter + 1))
        del rest, fail
        exists = np.flatnonzero(total > 0).astype(np.int32)
        exists = exists[np.lexsort((grams.last[exists], grams.before[exists]))]
        # Each state's arcs lie together, by word; arrays need a sixth of a dict's memory.
        self.weight = packed("d", np.log10(chance[exists]))
        del chance
        self.first = packed("i", np.searchsorted(grams.before[exists], np.arange(-1, len(total) + 1, dtype=np.int32)))
        self.word = packed("i", grams.last[exists])
        longest = ends[-2] if len(ends) > 1 else 0
        to = grams.shorter + 1
        to[:longest] = np.arange(1, longest + 1)
        self.to = packed("i", to[exists])
        self.start = 1 if total[0] else 0

    def score(self, words: list[int]) -> float:
        """The log10 probability of a text's words, the end among them, in one pass from left to right."""
        first, arcs, weight, to, fail, back = self.first, self.word, self.weight, self.to, self.fail, self.back
        state, total = self.start, 0.0
        for word in words:
            while True:
                end = first[state + 1]
                arc = bisect_left(arcs, word, first[state], end)
                if arc < end and arcs[arc] == word:
                    total += weight[arc]
                    state = to[arc]
                    break
                total += fail[state]
                if not state:
                    break
                state = back[state]
        return total


def log_probabilities(docs: DataFrame, learn: Column, order: int = ORDER) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score (log10) per document.

    `learn` marks the documents whose counts make the model. base_score is that
    of single words with one added to each count. A text's end is a token, so
    null and empty texts have one. Repeated rows each count and each get a row.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.coalesce(learn, F.lit(True)).alias("learn"), F.coalesce("text", F.lit("")).alias("text"))
    volume = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    batches = max(1, math.ceil(volume / BATCH_BYTES))
    rows = rows.withColumn("batch", F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(batches)))
    spread = np.array([ROOT, *frequent_states(rows)], np.uint64)
    spread = spread[np.argsort(unshort(short(spread)))]
    buckets = max(8, batches)

    def read(table: pa.Table) -> tuple[pa.Table, Grams]:
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])  # n-grams are numbered alike each time
        return table, grams_of(table.column("text").combine_chunks(), np.array(table.column("learn").to_pylist(), bool), order)

    def ask(table: pa.Table) -> pa.Table:
        batch = table.column("batch")[0].as_py()
        grams = read(table)[1]
        states, by, bucket, runs, _ = in_buckets(grams, spread, buckets)
        cuts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]])).tolist()
        inner = np.searchsorted(runs, cuts).tolist()
        arcs, counts, sizes = grams.hashes[by], grams.counts[by], np.diff(np.append(runs, len(by)))
        spans = list(zip(cuts, cuts[1:], inner, inner[1:]))
        return pa.table({"batch": pa.array([batch] * len(spans), pa.int64()), "bucket": pa.array(bucket[cuts[:-1]].astype(np.int64)),
                         "states": pa.array([short(states[by[runs[c:d]]]) for _, _, c, d in spans], pa.binary()),
                         "runs": pa.array([small(sizes[c:d]) for _, _, c, d in spans], pa.binary()),
                         "arcs": pa.array([short(arcs[a:b]) for a, b, _, _ in spans], pa.binary()),
                         "counts": pa.array([small(counts[a:b]) for a, b, _, _ in spans], pa.binary())})

    # One plan, in which both uses of the texts, and of the requests, share an exchange.
    answers = rows.groupBy("batch").applyInArrow(ask, BLOBS).groupBy("bucket").applyInArrow(bucket_counts(spread), SUMS)
    totals = state_totals(answers.where("batch < 0")).withColumn("batch", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(batches - 1).cast("long"))))
    answers = answers.where("batch >= 0").unionByName(totals)

    def score(table: pa.Table, found: pa.Table) -> pa.Table:
        table, grams = read(table)
        states, by, _, runs, far = in_buckets(grams, spread, buckets)
        found = found.sort_by("bucket")
        common = np.stack([np.frombuffer(found.column(c)[0].as_py(), np.int64) for c in ("total", "seen", "kinds")], 1)
        common = common[np.argsort(common[:, 0].view(np.uint64))][:, 1:]  # in the order of `spread`
        n, v = common[0].tolist()  # the root comes first
        found = found.slice(1)
        total, seen, kinds = (np.empty(len(by)) for _ in range(3))
        total[by] = unsmall(found.column("total").to_pylist())
        for column, values in (("seen", seen), ("kinds", kinds)):
            values[by] = np.repeat(unsmall(found.column(column).to_pylist()), np.diff(np.append(runs, len(by))))
        seen[far], kinds[far] = common[np.searchsorted(unshort(short(spread)), unshort(short(states[far])))].T
        known = total[:grams.sizes[0]]
        del states, by, runs, far, found, values
        automaton = Automaton(grams, total, seen, kinds, n, v)
        ends = np.cumsum(grams.lengths)
        starts = ends - grams.lengths
        scores = [automaton.score(grams.word[a:b].tolist()) for a, b in zip(starts.tolist(), ends.tolist())]
        return pa.table({"doc_id": table.column("doc_id"), "n_tokens": pa.array(grams.lengths, pa.int64()),
                         "n_known": pa.array(np.add.reduceat((known > 0).astype(np.int64)[grams.word], starts)),
                         "train_tokens": pa.array([n] * len(starts), pa.int64()),
                         "base_score": pa.array(np.add.reduceat(np.log10((known + 1) / (n + v + 1))[grams.word], starts)),
                         "score": pa.array(scores, pa.float64())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(
        score, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def frequent_states(rows: DataFrame) -> list[int]:
    """Hashes of the words that make up a FREQUENT-th part of all tokens; at most ten times as many."""
    def count(batches):
        for batch in batches:
            words, lengths = words_of(batch.column("text"))
            n = len(words) + len(lengths)
            counts = words.value_counts()
            counts = counts.filter(pc.greater_equal(counts.field("counts"), n / FREQUENT))
            often = [(xxhash.xxh64_intdigest(w) | 1, c) for w, c in zip(counts.field("values").cast(pa.binary()).to_pylist(),
                                                                       counts.field("counts").to_pylist())]
            if len(lengths) * FREQUENT >= n:
                often.append((xxhash.xxh64_intdigest(END) | 1, len(lengths)))
            yield pa.RecordBatch.from_arrays([pa.array(np.array([0] + [h for h, _ in often], np.uint64).view(np.int64)),
                                              pa.array([n] + [c for _, c in often], pa.int64())], names=["state", "n"])

    found = rows.select("text").mapInArrow(count, "state long, n long").groupBy("state").agg(F.sum("n").alias("n"))
    path = fresh_path(rows.sparkSession, "frequent")
    found.write.parquet(path)
    found = rows.sparkSession.read.parquet(path)
    n = (found.where("state = 0").first() or [0, 0])[1]
    return [r[0] % (1 << 64) for r in found.where((F.col("state") != 0) & (F.col("n") * FREQUENT * 10 >= n)).collect()]


def state_totals(answers: DataFrame) -> DataFrame:
    """One row for bucket -1: the spread states, the tokens seen after each, and how many different ones."""
    def rows(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(b"".join(batch.column(c).to_pylist()), np.int64))
                                              for c in ("total", "seen", "kinds")], names=["state", "seen", "kinds"])

    def pack(table: pa.Table) -> pa.Table:
        return pa.table({"bucket": pa.array([-1], pa.int64())} | {
            c: pa.array([table.column(of).to_numpy().tobytes()], pa.binary()) for c, of in (("total", "state"), ("seen", "seen"), ("kinds", "kinds"))})

    sums = answers.mapInArrow(rows, "state long, seen long, kinds long").groupBy("state").agg(F.sum("seen").alias("seen"), F.sum("kinds").alias("kinds"))
    return sums.groupBy().applyInArrow(pack, "bucket long, total binary, seen binary, kinds binary")


def score_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Scores from a model of six sevenths of the documents; the rest is marked held_out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    found = log_probabilities(load_table(spark, folder, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), *found.columns[1:])
