"""Turn raw documents into a clean, deduplicated, mixed and tokenized corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.llm import bpe, exact_dedup, mixing, quality_model, simhash
from keelson.session import fresh_path
from keelson.sources.tables import load_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    return quality_model.keep_good(docs, load_table(spark, sf_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of texts that differ only in white space."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of texts with close fingerprints."""
    return simhash.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each row as often as its source's target weight asks for."""
    return mixing.mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each row's text; null text has none."""
    return bpe.encode_texts(docs).drop("decoded")


STAGES = [("quality classifier", keep_good), ("exact dedup", drop_exact_copies), ("near dedup", drop_near_copies),
          ("mixing", mix_sources), ("tokenizing", tokenize)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order; each one's output is written to the shared folder and read by the next.

    Nulls, repeated rows and repeated doc_ids are allowed in documents, and extra columns pass through.
    """
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
