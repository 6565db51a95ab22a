"""Language model scores against a plain restatement of the smoothed model."""

from __future__ import annotations

import math
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keelson.llm import language_model


def plain_scores(rows: list[tuple], order: int) -> list[tuple]:
    """Scores by the recursive formula: discounted counts, and the rest by the next shorter n-gram."""
    texts = [(d, ["", *(t or "").lower().split(), ""]) for d, t in rows]
    counts = defaultdict(Counter)
    for d, words in texts:
        for i in range(1, len(words) if d % 5 else 0):
            for k in range(min(order, i + 1)):
                counts[tuple(words[i - k:i])][words[i]] += 1
    n, v = counts[()].total(), len(counts[()])

    def chance(context: tuple, word: str) -> float:
        after = counts.get(context, Counter())
        if not context:
            return (max(after[word] - 0.75, 0) + 0.75 * v / (v + 1)) / n
        rest = 0.75 * len(after) / after.total() if after else 1
        return max(after[word] - 0.75, 0) / max(after.total(), 1) + rest * chance(context[1:], word)

    return sorted((d, len(w) - 1, sum(x in counts[()] for x in w[1:]), n, sum(math.log10((counts[()][x] + 1) / (n + v + 1)) for x in w[1:]),
                   sum(math.log10(chance(tuple(w[max(0, i - order + 1):i]), w[i])) for i in range(1, len(w)))) for d, w in texts)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_the_plain_model(spark, monkeypatch, order):
    monkeypatch.setattr(language_model, "BATCH_BYTES", 2000)
    monkeypatch.setattr(language_model, "FREQUENT", 20)
    rng = np.random.default_rng(order)
    rows = [(i, " ".join(rng.choice(["the", "a", *(f"w{k}" for k in range(60))], rng.integers(0, 40), p=[0.3, 0.1, *[0.01] * 60]))) for i in range(300)]
    rows += [(300, None), (301, "New words only"), (302, "THE the \n w1"), (302, "THE the \n w1")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, batch string")
    got = sorted(map(tuple, language_model.log_probabilities(docs, F.col("doc_id") % 5 != 0, order).collect()))
    want = plain_scores(rows, order)
    assert [r[:4] for r in got] == [r[:4] for r in want]
    assert np.allclose([r[4:] for r in got], [r[4:] for r in want], atol=1e-9)


def test_n_grams_take_little_memory():
    rng = np.random.default_rng(0)
    texts = pa.array([" ".join(map(str, rng.zipf(1.3, 1000) % 50_000)) for _ in range(300)])
    tracemalloc.start()
    try:
        grams = language_model.grams_of(texts, np.ones(len(texts), bool), 2)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 70 * len(grams.word)
