"""Reading the input tables of a folder.

Each table is one Parquet dataset named ``<folder>/<name>.parquet``. Reads are
lazy, so column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named Parquet table from a folder."""
    return spark.read.parquet(table_path(folder, name))
