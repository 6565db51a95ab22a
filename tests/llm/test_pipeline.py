"""The corpus pipeline on made-up documents with repeated rows, null ids and clashing column names."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from keelson.llm import exact_dedup, mixing, quality_model, simhash
from keelson.session import fresh_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, row_number int, score int, copies int, _text string, fp string"


def made_up(rows: list[tuple]) -> list[tuple]:
    return [(d, t, "en", s, 1, "k", 1, 2, 3, "t", "f") for d, t, s in rows]


@pytest.fixture(scope="module")
def docs(spark):
    texts = [f"document number {i} tells of " + " ".join(f"word{(i * 37 + k * k) % 997}" for k in range(60)) for i in range(3)]
    rows = [(1, texts[0], "a"), (1, texts[0], "a"), (None, texts[1], "b"), (None, texts[1], None), (1, texts[2], "a"), (2, None, "b"), (2, None, "b")]
    return spark.createDataFrame(made_up(rows), SCHEMA)


@pytest.mark.parametrize("stage", [exact_dedup.drop_exact_copies, simhash.drop_near_copies])
def test_one_copy_of_each_text_stays(docs, stage):
    kept = stage(docs)
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect()]
    assert len(texts) == len(set(texts)) == 4


def test_mixing_counts_each_row_once(docs):
    got, taken = mixing.mix(docs), mixing.mix_counts(docs)
    assert got.columns == docs.columns and got.count() == taken.agg({"copies": "sum"}).first()[0]
    assert max(Counter(r.text for r in got.where("doc_id = 1 and text is not null").collect()).values()) <= 4  # two rows, twice each


def test_all_stages_in_a_row(spark, docs):
    folder = fresh_path(spark, "corpus")
    good = [(i, " ".join(f"calm{(i * 31 + k * k) % 499}" for k in range(50)), "a") for i in range(10, 50)]
    bad = [(i, "spam spam ### " * (i % 7 + 20), "b") for i in range(50, 90)]
    docs.unionByName(spark.createDataFrame(made_up(good + bad), SCHEMA)).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, 0) for i in range(10, 50)] + [(i, 0, 0) for i in range(50, 90)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    rows = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in rows}
    assert len(kept & set(range(10, 50))) >= 36 and not kept & set(range(50, 90))
    assert all(r.ids for r in rows if r.doc_id in kept & set(range(10, 50)))
    assert quality_model.keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet").limit(0)).count() == 7  # nothing to learn from
