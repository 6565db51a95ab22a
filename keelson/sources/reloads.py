"""Replacing the lines of single source files inside a partitioned table.

A corrected file replaces exactly the lines it loaded before, on whatever
partitions they lie, and no other file's. An index beside the table tells which
partitions hold lines of which file, so that only those are rewritten:

1. The rewritten partitions and the next version of the index are written
   beside the table, in folders that scans of the table leave out.
2. The partitions are replaced from there, and the version is marked as applied.

A run that fails in step 1 has changed nothing. One that fails in step 2 has
left all it needs; the next reload finishes it first. Reloads of one table must
not run at the same time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.sources import sinks
from keelson.sources.versions import complete_versions, delete_own, version_path

INDEX, REWRITTEN, APPLIED = "_files", "_rewritten", "_applied"  # leading underscores hide them from scans


def file_index(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.parquet(version_path(f"{path}/{INDEX}", version))


def _apply(spark: SparkSession, path: str, version: int, schema: T.StructType, by: str) -> None:
    """Replace the partitions of one reload; doing so again changes nothing."""
    staged = version_path(f"{path}/{REWRITTEN}", version)
    sinks.overwrite_partitions(sinks.read_partitioned(spark, staged, schema), path, by)
    after, before = (file_index(spark, path, v).select(by).distinct() for v in (version, version - 1))
    name = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
    inner = T.StructType([f for f in schema if f.name != by])
    for row in before.exceptAll(after).collect():  # partitions that lost their last line
        spark.createDataFrame([], inner).write.mode("overwrite").parquet(f"{path}/{name(by, row[0])}")
    spark.range(1).write.mode("overwrite").parquet(version_path(f"{path}/{APPLIED}", version))


def reload_files(df: DataFrame, path: str, schema: T.StructType, by: str = "order_date", source: str = "source_file",
                 reloaded: DataFrame | None = None) -> list:
    """Replace all lines of the files that ``df`` holds, and return the values of ``by`` that were rewritten.

    ``df`` has the columns of ``schema``, the table's, among them ``by`` and
    ``source``. To replace a file by nothing, name it in ``reloaded``, a table
    with the column ``source``; by default the files are those in ``df``.
    """
    spark = df.sparkSession
    versions = complete_versions(spark, f"{path}/{INDEX}")
    if not versions:
        table = sinks.read_partitioned(spark, path, schema)
        table.select(source, by).distinct().write.mode("overwrite").parquet(version_path(f"{path}/{INDEX}", 0))
    elif versions[-1] and versions[-1] not in complete_versions(spark, f"{path}/{APPLIED}"):
        _apply(spark, path, versions[-1], schema, by)
    last = max(versions, default=0)
    index, files = file_index(spark, path, last), (df if reloaded is None else reloaded).select(source).distinct()
    added = df.select(source, by).distinct()
    touched = [r[0] for r in index.join(files, source, "left_semi").select(by).union(added.select(by)).distinct().collect()]
    dates = F.col(by).isin([d for d in touched if d is not None]) | (F.col(by).isNull() if None in touched else F.lit(False))

    kept = sinks.read_partitioned(spark, path, schema).where(dates).join(files, source, "left_anti")
    staged = version_path(f"{path}/{REWRITTEN}", last + 1)
    sinks.write_partitioned(kept.unionByName(df.select(*schema.fieldNames())).select(*schema.fieldNames()), staged, by)
    index.join(files, source, "left_anti").unionByName(added).write.mode("overwrite").parquet(version_path(f"{path}/{INDEX}", last + 1))
    _apply(spark, path, last + 1, schema, by)
    delete_own(spark, staged)
    return touched
