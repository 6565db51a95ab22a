"""Periodic runs against a search that tries every period at every word."""

from __future__ import annotations

import hashlib
import random

from keelson.llm import periodic_runs


def plain_runs(words: list[bytes], shortest: int) -> list[tuple[int, int, int]]:
    found, n = set(), len(words)
    for q in range(1, n // 3 + 1):
        i = 0
        while i < n - q:
            j = i
            while j < n - q and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            smaller = any(all(words[k] == words[k + r] for k in range(i, i + length - r)) for r in range(1, q))
            if j > i and length >= max(shortest, 3 * q) and not smaller:
                found.add((i, length, q))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_those_of_a_plain_search():
    rng = random.Random(5)
    for shortest in (3, 6, 24):
        for _ in range(400):
            n, kinds = rng.randint(1, 90), rng.randint(1, 4)
            words = [b"w%d" % rng.randrange(kinds) for _ in range(n)]
            if rng.random() < 0.6:  # repeat a passage up to the end
                a = rng.randrange(n)
                p = rng.randint(1, max(1, (n - a) // 3))
                words = words[:a] + [words[a + i % p] for i in range(n - a)]
            want = plain_runs(words, shortest)
            runs, rest = periodic_runs.runs_and_rest(b"\n ".join(words), shortest)
            assert [tuple(r.values()) for r in runs] == want
            dropped = {i for s, n, q in want for i in range(s + q, s + n)}
            assert rest == b" ".join(w for i, w in enumerate(words) if i not in dropped)


def test_rows_with_odd_texts(spark):
    # Made-up texts: missing, empty, one repeated word, two equally repetitive runs, a repeated row and a long text.
    tie = " ".join(["a b"] * 12 + ["x"] + ["c d"] * 12)
    rows = [(1, None), (2, " \n"), (3, "é " * 30), (4, tie), (4, tie), (None, "one two"), (5, "p q r s " * 20000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, runs string")
    got = periodic_runs.summarize_runs(periodic_runs.find_runs(docs)).collect()
    assert sorted((r.doc_id or 0, r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in got if r.n_runs) == [
        (3, 1, 0, 30, 1, 30000), (4, 2, 0, 24, 2, 12000), (4, 2, 0, 24, 2, 12000), (5, 1, 0, 80000, 4, 20000000)]
    by = {r.doc_id: r for r in got}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert by[1].start is None and by[1].runs_sha256 == by[2].collapsed_sha256 == sha("")
    assert by[4].runs_sha256 == sha("0,24,2\n25,24,2\n") and by[4].collapsed_sha256 == sha("a b x c d")
    assert by[None].collapsed_sha256 == sha("one two") and len(got) == len(rows)
    assert periodic_runs.summarize_runs(periodic_runs.find_runs(docs.limit(0))).count() == 0
