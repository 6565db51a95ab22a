"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from keelson.llm.batches import free_name, numbered
from keelson.session import fresh_path
from keelson.sources.tables import load_table

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
SLICES = 1024
OFFSET = 0.5772156649


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words wanted per source, from (source, source_size).

    Sources are capped in the order size / weight: the first k are capped for
    the smallest k that leaves the next source below its cap.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*map(F.lit, WEIGHTS))
    w = sizes.withColumn("weight", F.get(weights, (F.row_number().over(by_name) - 1) % len(WEIGHTS)))
    ratio = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    total = Window.partitionBy()
    before = ratio.rowsBetween(Window.unboundedPreceding, -1)
    w = w.withColumn("level", (TOTAL_SHARE * F.sum("source_size").over(total)
                               - MAX_REPEATS * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
                     / F.sum("weight").over(ratio.rowsBetween(0, Window.unboundedFollowing)))
    free = F.col("level") * F.col("weight") <= MAX_REPEATS * F.col("source_size")
    level = F.max(F.when(free, F.col("level"))).over(total)
    return w.select("source", "source_size", F.least(
        (MAX_REPEATS * F.col("source_size")).cast("double"),
        F.coalesce(level * F.col("weight"), F.lit(float("inf")))).alias("target"))


def mix_counts(docs: DataFrame) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target, copies, taken.

    Documents of a source line up by size, so that neighbours stand in for each
    other; a document is taken once per whole number that the running sum of
    expected copies passes. The running position is built from counts per size
    and per slice of a size, so no task holds a whole source. Null text has no
    words; repeated rows count as documents of their own.
    """
    spark = docs.sparkSession
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    path = fresh_path(spark, "mix-sizes")
    docs.select("doc_id", "source", size.alias("size")).withColumn(
        "slice", F.pmod(F.xxhash64("doc_id"), F.lit(SLICES))).write.parquet(path)
    rows = spark.read.parquet(path).withColumn("source_key", F.struct("source"))
    slices = rows.groupBy("source_key", "size", "slice").agg(F.count("*").alias("n"))
    levels = slices.groupBy("source_key", "size").agg(F.sum("n").alias("n"))
    first = Window.partitionBy("source_key").orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.select("source_key", "size", F.coalesce(F.sum("n").over(first), F.lit(0)).alias("above"))
    inner = Window.partitionBy("source_key", "size").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (slices.withColumn("before", F.coalesce(F.sum("n").over(inner), F.lit(0)))
              .join(levels, ["source_key", "size"])
              .select("source_key", "size", "slice", (F.col("before") + F.col("above")).alias("start")))
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")))
    targets = targets.select(F.struct("source").alias("source_key"), "source_size", "target")
    place = F.row_number().over(Window.partitionBy("source_key", "size", "slice").orderBy("doc_id"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    end = F.col("start") + F.col("place")
    return (rows.withColumn("place", place).join(starts, ["source_key", "size", "slice"]).join(targets, "source_key")
            .withColumn("copies", F.floor(end * rate + OFFSET) - F.floor((end - 1) * rate + OFFSET))
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each row as many times as the mix takes it; doc_ids may repeat or be null."""
    rows, key = numbered(docs)
    copies = free_name(rows, "copies")
    counts = mix_counts(rows.select(F.col(key).alias("doc_id"), "text", "source")).where("copies > 0")
    counts = counts.select(F.col("doc_id").alias(key), F.sequence(F.lit(1).cast("long"), "copies").alias(copies))
    return rows.join(counts, key).withColumn(copies, F.explode(copies)).drop(key, copies)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    return mix_counts(load_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")
