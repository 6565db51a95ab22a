"""The word tagger: exact messages on short texts, and accuracy on made-up documents that it did not learn from."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelson.llm import toxicity


def test_marginals_equal_a_sum_over_all_taggings():
    rng = np.random.default_rng(1)
    step = np.array([[2.0, 0.2], [0.5, 1.5]])
    lengths = [1, 7, 3, 1, 5]
    odds = np.exp(rng.normal(size=sum(lengths)) * 2)
    starts = np.zeros(len(odds), bool)
    starts[np.cumsum([0] + lengths)[:-1]] = True
    got, at = toxicity.marginals(odds, starts, step)[0], 0
    for n in lengths:
        weights = {}
        for tags in itertools.product((0, 1), repeat=n):
            weights[tags] = np.prod([odds[at + i] ** t for i, t in enumerate(tags)]) * np.prod([step[a, b] for a, b in zip(tags, tags[1:])])
        for i in range(n):
            want = sum(w for t, w in weights.items() if t[i]) / sum(weights.values())
            assert got[at + i] == pytest.approx(want)
        at += n


@pytest.fixture(scope="module")
def made_up(spark):
    """Made-up documents: toxic ones hold two to five invented insults among random words."""
    rng = np.random.default_rng(9)
    words = ["".join(rng.choice(list("aeiourstln"), 5)) for _ in range(500)]
    rows = []
    for i in range(600):
        text, toxic = list(rng.choice(words, rng.integers(20, 200))), int(i % 4 == 0)
        for _ in range(rng.integers(2, 6) if toxic else 0):
            text.insert(rng.integers(len(text)), str(rng.choice(["Zonkbrain", "grubface", "GRUBFACES!!", "vilepot###"])))
        rows.append((i, " ".join(text), toxic, "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, spans string")
    return docs.drop("toxic"), docs.select("doc_id", "toxic")


def test_held_out_documents_and_offsets(made_up):
    docs, labels = made_up
    got = toxicity.toxic_spans(docs, labels, F.col("doc_id") % 3 != 0).join(labels, "doc_id").join(docs.select("doc_id", "text"), "doc_id")
    rows = got.where("doc_id % 3 = 0").collect()
    assert sum((r.score >= 0.5) == (r.toxic == 1) for r in rows) >= 0.98 * len(rows)
    found = {r.text[s.start:s.end].lower() for r in rows for s in r.spans}
    assert {"zonkbrain", "grubface", "vilepot"} <= found and all(w.startswith(("zonk", "grub", "vile")) for w in found)


def test_odd_rows(spark, made_up):
    docs, labels = made_up
    odd = spark.createDataFrame([(9001, None, "x"), (9002, "", "x"), (9003, "... 12 !", "x"), (None, "you grubface", "x"), (9004, "a b " * 300000, "x"),
                                 (9005, "é grubface", "x"), (9005, "é grubface", "x")], docs.schema)
    rows = toxicity.toxic_spans(docs.unionByName(odd), labels.unionAll(labels.limit(5))).where("doc_id > 9000 or doc_id is null").collect()
    assert len(rows) == 7 and all(0 <= r.score <= 1 for r in rows)
    assert [[tuple(s) for s in r.spans] for r in rows if r.doc_id == 9005] == [[(2, 10)]] * 2
    assert [r.doc_id for r in rows if r.score >= 0.5 and r.doc_id in (9001, 9002, 9003, 9004)] == []
    assert toxicity.toxic_spans(docs.limit(0), labels).count() == 0
    assert {r.score for r in toxicity.toxic_spans(odd, labels.where("toxic = 0")).collect()} == {0.5}
