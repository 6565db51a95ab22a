"""Writing date-partitioned Parquet and registering it in the catalog.

Two write modes exist. A full replace removes every partition the load does
not rewrite (what a plain overwrite does); a partition replace rewrites only
the partitions present in the load and keeps the others (dynamic partition
overwrite). Both set the mode on the writer, never on the session.

Before writing, rows are redistributed by the partition column with the
``rebalance`` hint: adaptive execution then splits a date holding a large
share of rows over several tasks and packs small dates together, instead
of sending each date whole to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _prepared(df: DataFrame, by: str) -> DataFrame:
    return df.hint("rebalance", by)


def write_partitioned(df: DataFrame, path: str, by: str = "order_date") -> None:
    """Write Parquet partitioned by ``by``, replacing the whole dataset at ``path``."""
    (_prepared(df, by).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(by).parquet(path))


def overwrite_partitions(df: DataFrame, path: str, by: str = "order_date") -> None:
    """Write Parquet partitioned by ``by``, replacing only the partitions in ``df``.

    Partitions of values absent from the load are kept, so a repeated load
    changes nothing.
    """
    (_prepared(df, by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(by).parquet(path))


def write_counted(df: DataFrame, path: str, by: str = "order_date", replace_all: bool = True) -> int:
    """Write as above and return the number of input rows, from a scan pruned to no columns.

    ``Dataset.observe`` would count during the write, but in Spark 4.1 it
    leaves the session unable to serialize later closures (ML models among
    them), so it is not used.
    """
    rows = df.count()
    (write_partitioned if replace_all else overwrite_partitions)(df, path, by)
    return rows


def write_flagged(df: DataFrame, path: str, flag: str) -> DataFrame:
    """Write the rows as two sets, ``<flag>=true`` and ``<flag>=false``, and read both back."""
    df.write.partitionBy(flag).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read partitioned Parquet with a declared schema (partition column as declared)."""
    return spark.read.schema(schema).parquet(path)


def create_external_table(spark: SparkSession, database: str, table: str, columns: list[tuple[str, str]],
                          partition: tuple[str, str], path: str, database_path: str | None = None) -> str:
    """Create the database and a partitioned Parquet table over ``path`` if absent.

    Safe to repeat: an existing database or table is left as it is.
    """
    location = f" LOCATION '{database_path}'" if database_path else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{location}")
    cols = ", ".join(f"`{c}` {t}" for c, t in [*columns, partition])
    name = f"{database}.{table}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
              f"PARTITIONED BY (`{partition[0]}`) LOCATION '{path}'")
    return name


def discover_partitions(spark: SparkSession, table: str) -> None:
    """Register partitions written since the last discovery and drop those whose files are gone."""
    spark.sql(f"MSCK REPAIR TABLE {table} SYNC PARTITIONS")


def describe_columns(spark: SparkSession, table: str) -> DataFrame:
    """The table's columns in declaration order: position, name, Spark type, partition flag."""
    db, name = table.split(".", 1)
    cols = spark.catalog.listColumns(f"{db}.{name}")
    rows = [(c.name, i + 1, c.dataType, bool(c.isPartition)) for i, c in enumerate(cols)]
    return spark.createDataFrame(rows, "column_name string, position int, data_type string, is_partition boolean")
