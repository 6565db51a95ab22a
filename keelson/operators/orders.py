"""Order typing and analytics.

The raw order feed arrives as text. :func:`type_orders` applies the lenient
casts and adds the line total; the other functions aggregate typed lines.
Aggregations group on the natural key and rely on Spark's partial (map-side)
aggregation, so a customer holding a large share of lines is reduced to one
row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions import casts

# Columns of the processed order table as the analytics table declares them,
# with the partition column last.
PROCESSED_COLUMNS = [
    ("order_id", "string"),
    ("customer_id", "string"),
    ("product_id", "string"),
    ("quantity", "int"),
    ("price", "double"),
    ("total_price", "double"),
]
PARTITION_COLUMN = ("order_date", "string")

_TYPED = {"order_id", "customer_id", "product_id", "quantity", "price", "total_price", "order_date"}


def row_count(raw: DataFrame) -> DataFrame:
    """One row holding the number of lines, repeats and bad lines included."""
    return raw.agg(F.count(F.lit(1)).alias("row_count"))


def type_orders(raw: DataFrame) -> DataFrame:
    """Type raw order lines and add the line total.

    IDs stay text exactly as given. quantity, price and order_date follow the
    lenient casts; bad text becomes null. Columns other than the typed ones
    (notes, source files, discounts) pass through unchanged, and order_date
    comes last so it can serve as the partition column.
    """
    extra = [c for c in raw.columns if c not in _TYPED]
    typed = raw.select(
        F.col("order_id").cast("string").alias("order_id"),
        F.col("customer_id").cast("string").alias("customer_id"),
        F.col("product_id").cast("string").alias("product_id"),
        casts.to_int(F.col("quantity").cast("string")).alias("quantity"),
        casts.to_double(F.col("price").cast("string")).alias("price"),
        *extra,
        casts.to_date_key(F.col("order_date").cast("string")).alias("order_date"),
    )
    # The product reads the typed columns, so each cast runs once per row.
    return typed.select("order_id", "customer_id", "product_id", "quantity", "price",
                        (F.col("quantity") * F.col("price")).alias("total_price"), *extra, "order_date")


def spend_by(typed: DataFrame, key: str = "customer_id") -> DataFrame:
    """Total spend and line count per key; null totals are skipped by the sum."""
    return typed.groupBy(key).agg(
        F.sum("total_price").alias("total_spent"),
        F.count(F.lit(1)).alias("line_count"),
    )


def top_spenders(spend: DataFrame, k: int = 10, key: str = "customer_id") -> DataFrame:
    """The ``k`` biggest spenders, ranked 1..k.

    Ordered by the total rounded to cents, descending with null totals last,
    ties broken by the key ascending (nulls last). Spark plans the ordered
    limit as a per-partition top-k followed by a final merge of k rows each.
    """
    order = [F.round("total_spent", 2).desc_nulls_last(), F.col(key).asc_nulls_last()]
    top = spend.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        key,
        "total_spent",
    )


def bought_together(lines: DataFrame, k: int = 5, block: int = 200) -> DataFrame:
    """Per product, the ``k`` products found in most of the same orders, and the share of its orders that hold them.

    An order's products are cut into blocks, and every two blocks of an order
    meet as a row of their own, so an order of thousands of products is paired
    by many tasks. Each pair is counted once and then read both ways.
    """
    held = lines.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    orders = held.groupBy("product_id").agg(F.count("*").alias("orders"))
    parts = F.greatest(F.ceil(F.count("*").over(Window.partitionBy("order_id")) / block), F.lit(1)).cast("long")
    blocks = (held.withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("product_id"), F.col("parts")))
              .groupBy("order_id", "parts", "part").agg(F.collect_list("product_id").alias("products")))
    # A block goes to its meeting with every block, itself included.
    met = blocks.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    met = (met.groupBy("order_id", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"))
           .agg(F.max(F.when(F.col("part") <= F.col("other"), F.col("products"))).alias("left"),
                F.max(F.when(F.col("part") >= F.col("other"), F.col("products"))).alias("right")))
    pairs = (met.select("a", "b", F.explode("left").alias("x"), "right").select("a", "b", "x", F.explode("right").alias("y"))
             .where((F.col("a") < F.col("b")) | (F.col("x") < F.col("y")))
             .groupBy(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")).agg(F.count("*").alias("orders_together")))
    both = pairs.select(F.explode(F.array(F.struct(F.col("x").alias("product_id"), F.col("y").alias("companion_id")),
                                          F.struct(F.col("y").alias("product_id"), F.col("x").alias("companion_id")))).alias("p"), "orders_together")
    order = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "companion_id")
    top = both.select("p.*", "orders_together").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.join(orders, "product_id").select("product_id", "rank", "companion_id", "orders_together",
                                                 (F.col("orders_together") / F.col("orders")).alias("share"))


def daily_revenue(typed: DataFrame) -> DataFrame:
    """Revenue, lines, distinct orders and distinct customers per order date."""
    return typed.groupBy("order_date").agg(
        F.sum("total_price").alias("revenue"),
        F.count(F.lit(1)).alias("line_count"),
        F.countDistinct("order_id").alias("order_count"),
        F.countDistinct("customer_id").alias("customer_count"),
    )


def approx_daily_customers(typed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per dated line (HyperLogLog++)."""
    return (typed.where(F.col("order_date").isNotNull())
            .groupBy("order_date")
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double")
                 .alias("customers_estimate")))


def order_value_quantiles(typed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of line totals per month."""
    q = F.percentile_approx("total_price", [0.5, 0.9, 0.99], accuracy)
    return (typed.where(F.col("total_price").isNotNull() & F.col("order_date").isNotNull())
            .groupBy(F.substring("order_date", 1, 7).alias("month"))
            .agg(F.count(F.lit(1)).alias("line_count"), q.alias("q"))
            .select("month", "line_count",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def duplicate_lines(raw: DataFrame) -> DataFrame:
    """Lines that occur more than once, all columns equal (null equal to null)."""
    cols = raw.columns
    return (raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def cast_flags(raw: DataFrame) -> DataFrame:
    """Raw lines with the parsed values and which of the three casts failed."""
    parsed = raw.select("*", casts.to_int("quantity").alias("_q"), casts.to_double("price").alias("_p"),
                        casts.to_date_key("order_date").alias("date_key"))
    return parsed.select(
        *raw.columns,
        casts.bad_value("quantity", F.col("_q")).alias("bad_quantity"),
        casts.bad_value("price", F.col("_p")).alias("bad_price"),
        casts.bad_value("order_date", F.col("date_key")).alias("bad_date"),
        "date_key",
    )


def cast_failures(raw: DataFrame) -> DataFrame:
    """Quarantine report: lines whose present quantity, price or date text fails."""
    flagged = cast_flags(raw)
    return (flagged.where(F.col("bad_quantity") | F.col("bad_price") | F.col("bad_date"))
            .select("order_id", "source_file",
                    F.col("quantity").alias("quantity_text"),
                    F.col("price").alias("price_text"),
                    F.col("order_date").alias("order_date_text"),
                    "bad_quantity", "bad_price", "bad_date"))


def source_file_audit(raw: DataFrame) -> DataFrame:
    """Per uploaded file: lines, unparseable lines and the order dates it touches."""
    flagged = cast_flags(raw)
    bad = F.col("bad_quantity") | F.col("bad_price") | F.col("bad_date")
    return flagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(bad, 1)).alias("bad_lines"),
        F.countDistinct("date_key").alias("dates"),
        F.min("date_key").alias("first_date"),
        F.max("date_key").alias("last_date"),
        F.count(F.when(F.col("date_key").isNull(), 1)).alias("null_dates"),
    )


def distinct_casts(raw: DataFrame, column: str, cast: str) -> DataFrame:
    """Each distinct raw text of one column with its parsed value."""
    fn = {"int": casts.to_int, "double": casts.to_double, "date": casts.to_date_key}[cast]
    texts = raw.select(F.col(column).alias(f"{column}_text")).distinct()
    return texts.select(f"{column}_text", fn(f"{column}_text").alias(column))


def distinct_totals(raw: DataFrame) -> DataFrame:
    """Each distinct (quantity text, price text) pair with its typed line total."""
    pairs = raw.select(F.col("quantity").alias("quantity_text"),
                       F.col("price").alias("price_text")).distinct()
    typed = pairs.select("quantity_text", "price_text", casts.to_int("quantity_text").alias("quantity"),
                         casts.to_double("price_text").alias("price"))
    return typed.withColumn("total_price", F.col("quantity") * F.col("price"))


def in_date_range(start: str, end: str, column: str = "order_date") -> Column:
    """Filter condition on the text date key; prunes partitions of a partitioned scan."""
    return (F.col(column) >= F.lit(start)) & (F.col(column) <= F.lit(end))


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Per upload file dated by its path (``.../YYYY/MM/...``): lines dated before that month.

    Late lines land in earlier date partitions, so reloading such a file
    rewrites partitions outside its own month.
    """
    month = F.regexp_extract("source_file", r"/([0-9]{4})/([0-9]{2})/", 0)
    file_month = F.when(month != "", F.concat(F.substring(month, 2, 4), F.lit("-"), F.substring(month, 7, 2)))
    keyed = raw.select("source_file", file_month.alias("file_month"), casts.to_date_key("order_date").alias("d"))
    late = F.col("d") < F.concat(F.col("file_month"), F.lit("-01"))
    return (keyed.where(F.col("file_month").isNotNull())
            .groupBy("source_file", "file_month")
            .agg(F.count(F.when(late, 1)).alias("late_lines"),
                 F.countDistinct(F.when(late, F.col("d"))).alias("late_dates"),
                 F.min(F.when(late, F.col("d"))).alias("earliest_date")))
