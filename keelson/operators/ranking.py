"""Row numbers within groups that stay balanced when one group is huge.

``row_number() OVER (PARTITION BY g ORDER BY ...)`` sorts each group in one
task, so a group holding a third of all rows lands on one executor. Here
rows are range-partitioned on the group *and* the ordering columns, so a
large group is cut into many contiguous slices. Each slice numbers its rows
locally; a small table of per-(slice, group) counts gives every slice the
number of rows of its group in earlier slices, and the two add up to the
group-wide position. The counts table has at most one row per slice and
group, however many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.session import fresh_path


def balanced_row_number(df: DataFrame, group: str, order: list[Column], out: str = "position",
                        slices: int | None = None) -> DataFrame:
    """Add ``out`` = 1, 2, ... per ``group`` in ``order`` (which must be a total order)."""
    n = slices or max(df.sparkSession.sparkContext.defaultParallelism,
                      int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    keyed = (df.repartitionByRange(n, F.col(group), *order)
             .sortWithinPartitions(F.col(group), *order)
             .withColumn("_slice", F.spark_partition_id())
             .withColumn("_seq", F.monotonically_increasing_id()))
    # Written once: a second evaluation could cut the slices elsewhere.
    path = fresh_path(df.sparkSession, "ranked")
    keyed.write.parquet(path)
    keyed = df.sparkSession.read.parquet(path)
    counts = keyed.groupBy("_slice", group).agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(F.col("_slice").alias("_in"), F.col(group).alias("_of"), "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    same = F.col("_slice").eqNullSafe(F.col("_in")) & F.col(group).eqNullSafe(F.col("_of"))
    joined = keyed.join(offsets, same).drop("_in", "_of")
    position = (F.col("_offset") + F.col("_seq") - F.col("_first") + 1).cast("int")
    return joined.withColumn(out, position).drop("_slice", "_seq", "_first", "_offset")
