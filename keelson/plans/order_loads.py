"""The order load job: type raw lines, write the date-partitioned table, register it.

:func:`run_etl` is the whole job. It counts the input while writing (one
pass over the input, not two), writes Parquet partitioned by order_date,
creates the analytics database and external table if absent, and makes the
written partitions visible. The processed table is then queried by name,
where filters on order_date prune partitions at planning time.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.operators import orders
from keelson.plans.orders import DATE_SQL, PRICE_SQL, QUANTITY_SQL, TYPED_ORDERS_SQL
from keelson.session import fresh_path, shared_dir, unique_name
from keelson.sources import files, sinks
from keelson.sources.tables import load_table

log = logging.getLogger(__name__)

ANALYTICS_DB = "analytics"
RANGE_START = "2026-01-01"
RANGE_END = "2026-03-31"

_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType()}

# Every column the load writes, in file order with the partition column last.
LOADED_SCHEMA = T.StructType(
    [T.StructField(c, _TYPES[t]) for c, t in orders.PROCESSED_COLUMNS]
    + [T.StructField("note", T.StringType()), T.StructField("source_file", T.StringType()),
       T.StructField(orders.PARTITION_COLUMN[0], T.StringType())])

EVOLVED_SCHEMA = T.StructType(
    [T.StructField(c, _TYPES[t]) for c, t in orders.PROCESSED_COLUMNS]
    + [T.StructField("discount", T.StringType()), T.StructField("note", T.StringType()),
       T.StructField("source_file", T.StringType()), T.StructField(orders.PARTITION_COLUMN[0], T.StringType())])


def register(spark: SparkSession, path: str, table: str, database: str = ANALYTICS_DB) -> str:
    """Create (if absent) the typed external table over ``path`` and discover its partitions."""
    name = sinks.create_external_table(spark, database, table, orders.PROCESSED_COLUMNS, orders.PARTITION_COLUMN,
                                       path, f"{shared_dir(spark)}/warehouse/{database}.db")
    sinks.discover_partitions(spark, name)
    return name


def run_etl(raw: DataFrame, path: str, table: str, database: str = ANALYTICS_DB, replace_all: bool = True
            ) -> tuple[int, str]:
    """Load raw lines into the processed table; return (input rows, table name)."""
    spark = raw.sparkSession
    typed = orders.type_orders(raw)
    rows = sinks.write_counted(typed, path, orders.PARTITION_COLUMN[0], replace_all)
    log.info("loaded %d raw order lines into %s", rows, path)
    return rows, register(spark, path, table, database)


def _load(spark: SparkSession, folder: str) -> tuple[str, str]:
    path = fresh_path(spark, "processed-orders")
    _, name = run_etl(load_table(spark, folder, "raw_orders"), path, unique_name("processed_orders"))
    return path, name


def orders_etl(spark: SparkSession, folder: str) -> DataFrame:
    """Run the load over every raw line; return the written rows as read back."""
    path, _ = _load(spark, folder)
    return sinks.read_partitioned(spark, path, LOADED_SCHEMA)


def scan_processed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Run the load, then read the processed table by its registered name."""
    _, name = _load(spark, folder)
    return spark.table(name)


def register_processed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Run the load, register the table twice (the second is a no-op), describe it."""
    path, name = _load(spark, folder)
    db, table = name.split(".", 1)
    register(spark, path, table, db)
    return sinks.describe_columns(spark, name)


def top_spenders_in_range(spark: SparkSession, folder: str, start: str = RANGE_START, end: str = RANGE_END,
                          k: int = 10) -> DataFrame:
    """The biggest spenders within an order-date range, reading only partitions in range."""
    _, name = _load(spark, folder)
    in_range = spark.table(name).where(orders.in_date_range(start, end))
    return orders.top_spenders(orders.spend_by(in_range), k)


def evolve_order_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Both order feed versions combined by column name."""
    return files.evolve(load_table(spark, folder, "raw_orders"), load_table(spark, folder, "raw_orders_v2"))


def evolved_orders_etl(spark: SparkSession, folder: str) -> DataFrame:
    """Load both feed versions, aligned by name, into one partitioned table."""
    path = fresh_path(spark, "processed-orders-evolved")
    typed = orders.type_orders(evolve_order_schema(spark, folder))
    sinks.write_partitioned(typed.select(*EVOLVED_SCHEMA.fieldNames()), path)
    return sinks.read_partitioned(spark, path, EVOLVED_SCHEMA)


def deprecate_missing_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Previous crawl inventory against the files present now; vanished files deprecated."""
    present = (load_table(spark, folder, "raw_orders").select(F.col("source_file").alias("file_path"),
                                                                F.lit("raw_orders").alias("table_name"))
               .unionByName(load_table(spark, folder, "raw_orders_v2")
                            .select(F.col("source_file").alias("file_path"), F.lit("raw_orders_v2").alias("table_name"))))
    return files.deprecate_missing(load_table(spark, folder, "crawl_inventory"), present)


# --- The same results in SQL (checked in DuckDB by the tests) ---

EVOLVE_ORDER_SCHEMA_SQL = (
    "SELECT order_id, customer_id, product_id, quantity, price, order_date, note, NULL AS discount, source_file "
    "FROM raw_orders UNION ALL SELECT order_id, customer_id, product_id, CAST(quantity AS VARCHAR), price, "
    "order_date, NULL, discount, source_file FROM raw_orders_v2"
)

DEPRECATE_MISSING_SOURCES_SQL = (
    "WITH p AS (SELECT source_file AS file_path, min(t) AS feed_table FROM (SELECT source_file, 'raw_orders' AS t "
    "FROM raw_orders UNION ALL SELECT source_file, 'raw_orders_v2' FROM raw_orders_v2) GROUP BY 1) "
    "SELECT coalesce(i.file_path, p.file_path) AS file_path, coalesce(i.table_name, p.feed_table) AS table_name, "
    "i.file_path IS NOT NULL AS in_inventory, p.file_path IS NOT NULL AS present, "
    "CASE WHEN p.file_path IS NOT NULL AND i.file_path IS NULL THEN 'NEW' WHEN p.file_path IS NOT NULL "
    "THEN 'ACTIVE' ELSE 'DEPRECATED' END AS status FROM crawl_inventory i FULL OUTER JOIN p "
    "ON i.file_path = p.file_path"
)

ORDERS_ETL_SQL = (TYPED_ORDERS_SQL + "SELECT order_id, customer_id, product_id, quantity, price, total_price, note, "
                  "source_file, order_date FROM typed")

SCAN_PROCESSED_ORDERS_SQL = (TYPED_ORDERS_SQL + "SELECT order_id, customer_id, product_id, quantity, price, "
                             "total_price, order_date FROM typed")

TOP_SPENDERS_IN_RANGE_SQL = (
    TYPED_ORDERS_SQL + ", spend AS (SELECT customer_id, sum(total_price) AS total_spent FROM typed "
    "WHERE order_date BETWEEN '2026-01-01' AND '2026-03-31' GROUP BY customer_id) "
    "SELECT CAST(row_number() OVER (ORDER BY round(total_spent, 2) DESC NULLS LAST, customer_id ASC NULLS LAST) "
    "AS INTEGER) AS rank, customer_id, total_spent FROM spend ORDER BY rank LIMIT 10"
)

REGISTER_PROCESSED_ORDERS_SQL = (
    "SELECT * FROM (VALUES ('order_id', 1, 'string', false), ('customer_id', 2, 'string', false), "
    "('product_id', 3, 'string', false), ('quantity', 4, 'int', false), ('price', 5, 'double', false), "
    "('total_price', 6, 'double', false), ('order_date', 7, 'string', true)) "
    "AS t(column_name, position, data_type, is_partition)"
)

EVOLVED_ORDERS_ETL_SQL = (
    "WITH e AS (" + EVOLVE_ORDER_SCHEMA_SQL + ") SELECT order_id, customer_id, product_id, "
    + QUANTITY_SQL.format(c="quantity") + " AS quantity, " + PRICE_SQL.format(c="price") + " AS price, ("
    + QUANTITY_SQL.format(c="quantity") + ") * (" + PRICE_SQL.format(c="price") + ") AS total_price, "
    "discount, note, source_file, " + DATE_SQL.format(c="order_date") + " AS order_date FROM e"
)
