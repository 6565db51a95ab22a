"""Exact deduplication of texts that differ only in ASCII white space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from keelson.llm.batches import numbered
from keelson.session import fresh_path
from keelson.sources.tables import load_table

SALTS = 16


def exact_groups(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per document with its group of equal texts; `key` tells rows apart where doc_ids may repeat.

    Equal texts are merged inside each task, then per salt, then globally; all
    three steps group by the content itself as well as its digest. The longest
    original text stays, then the smallest doc_id. Null text counts as empty;
    a null doc_id loses to any other.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.col(key).alias("key"), F.char_length(text).cast("decimal(38,0)").alias("length"),
                       F.regexp_replace(text, r"[\x20\x09-\x0D]+", "").alias("content"))
    rows = rows.withColumn("text_sha256", F.sha2("content", 256))
    # One mutable number orders by length, then by doc_id, so hash aggregation applies.
    order = (F.col("length") * F.lit(10 ** 10).cast("decimal(11,0)") * F.lit(10 ** 10).cast("decimal(11,0)")
             ).cast("decimal(38,0)") - F.coalesce("doc_id", F.lit(2 ** 63 - 1))
    salted = (rows.withColumn("rank", order.cast("decimal(38,0)")).withColumn("salt", F.spark_partition_id() % SALTS)
              .groupBy("text_sha256", "content", "salt")
              .agg(F.max_by("doc_id", "rank").alias("keep_id"), F.max_by("key", "rank").alias("keep_key"), F.max("rank").alias("rank"), F.count("*").alias("n")))
    winners = (salted.groupBy("text_sha256", "content")
               .agg(F.max_by("keep_id", "rank").alias("keep_id"), F.max_by("keep_key", "rank").alias("keep_key"), F.sum("n").alias("group_size"))
               .drop("content"))
    path = fresh_path(docs.sparkSession, "exact-groups")
    winners.write.parquet(path)
    members = rows.select("doc_id", "key", "text_sha256")
    return (members.join(docs.sparkSession.read.parquet(path), "text_sha256")
            .select("doc_id", "keep_id", "group_size", F.col("key").eqNullSafe(F.col("keep_key")).alias("kept"),
                    "text_sha256", *([] if key == "doc_id" else ["key"])))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """One row of each group of equal texts, with all its columns; doc_ids may repeat or be null."""
    rows, key = numbered(docs)
    kept = exact_groups(rows, key).where("kept").select(F.col("key").alias(key))
    return rows.join(kept, key, "left_semi").drop(key)


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return exact_groups(load_table(spark, folder, "documents"))
