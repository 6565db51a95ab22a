"""Balanced row numbers equal window row numbers, with one group holding most rows."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from keelson.operators.ranking import balanced_row_number


def test_matches_window_row_number_with_a_hot_group(spark):
    # Made-up rows: group 'hot' holds about two thirds of them; some sort keys are null or tied.
    df = spark.range(3000).select(
        F.when(F.col("id") % 3 != 0, F.lit("hot")).otherwise(F.concat(F.lit("g"), (F.col("id") % 17).cast("string")))
        .alias("g"),
        F.when(F.col("id") % 11 == 0, F.lit(None)).otherwise(F.col("id") % 50).alias("t"),
        F.col("id").cast("string").alias("k"))
    order = [F.col("t").desc_nulls_last(), F.col("k").asc()]
    got = balanced_row_number(df, "g", order, slices=7).select("g", "k", "position")
    want = df.select("g", "k", F.row_number().over(Window.partitionBy("g").orderBy(*order)).alias("position"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    slices = (df.repartitionByRange(7, F.col("g"), *order).where(F.col("g") == "hot")
              .select(F.spark_partition_id().alias("s")).distinct().count())
    assert slices >= 3


def test_empty_and_single_row(spark):
    empty = spark.createDataFrame([], "g string, k string")
    assert balanced_row_number(empty, "g", [F.col("k")]).count() == 0
    one = spark.createDataFrame([("a", "x")], "g string, k string")
    assert [tuple(r) for r in balanced_row_number(one, "g", [F.col("k")]).collect()] == [("a", "x", 1)]


def test_keeps_every_row_and_column_of_large_tables(spark):
    df = spark.range(400_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 5003).cast("string")).alias("g"),
        F.xxhash64("id").alias("t"), F.col("id").cast("string").alias("k"), F.repeat(F.lit("x"), F.lit(20)).alias("note"))
    order = [F.col("t").desc_nulls_last(), F.col("k").asc()]
    got = balanced_row_number(df, "g", order, slices=16)
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert got.count() == 400_000
    assert want.join(got, ["k", "position", "note"], "left_anti").count() == 0
