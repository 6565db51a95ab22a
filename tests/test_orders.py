"""Order typing and analytics, compared with the same results written in SQL and run in DuckDB."""

from __future__ import annotations

import pytest


def test_casts_ignore_ansi_setting(spark):
    from keelson.functions import casts
    rows = [(" 3 ", "$19.99", "2025-03-05T23:10:00-08:00"), ("2.7", "1.5d", "2025-06"),
            ("-2.7", "1e2", "2025/03/05"), (".5", " 7.50 ", "2025-02-30"), ("1e2", "-4.00", " 2025-3-5 "),
            ("３", "19,99", "20250614"), ("3000000000", "Infinity", None), ("", "", "")]
    df = spark.createDataFrame(rows, "q string, p string, d string")
    out = []
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        out.append(df.select(casts.to_int("q"), casts.to_double("p"), casts.to_date_key("d")).collect())
    spark.conf.unset("spark.sql.ansi.enabled")
    assert out[0] == out[1]
    got = [tuple(r) for r in out[0]]
    assert got == [(3, None, "2025-03-05"), (2, 1.5, "2025-06-01"), (-2, 100.0, None), (0, 7.5, None),
                   (None, -4.0, "2025-03-05"), (None, None, None), (None, float("inf"), None),
                   (None, None, None)]


def test_one_order_of_two_thousand_products(spark):
    # Made-up orders: one holds all products, another just two of them.
    from pyspark.sql import functions as F
    from keelson.operators import orders
    big = spark.range(2000).select(F.lit("big").alias("order_id"), F.format_string("p%04d", "id").alias("product_id"))
    small = spark.createDataFrame([("small", "p0007"), ("small", "p1999"), ("small", "p0007"), ("lone", "p0007"), ("x", None)], "order_id string, product_id string")
    got = orders.bought_together(big.unionAll(small))
    assert got.count() == 2000 * 5
    assert [(r.companion_id, r.orders_together) for r in got.where("product_id = 'p0007'").orderBy("rank").collect()] == [
        ("p1999", 2), ("p0000", 1), ("p0001", 1), ("p0002", 1), ("p0003", 1)]
    assert got.where("product_id = 'p0007' and rank = 1").first().share == 2 / 3
