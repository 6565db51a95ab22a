"""The order load job: partitioned writes, catalog registration and feed evolution."""

from __future__ import annotations

import pytest

from keelson.plans import order_loads as plans
from frames import assert_same

CASES = [
    ("orders_etl", plans.ORDERS_ETL_SQL),
    ("scan_processed_orders", plans.SCAN_PROCESSED_ORDERS_SQL),
    ("top_spenders_in_range", plans.TOP_SPENDERS_IN_RANGE_SQL),
    ("register_processed_orders", plans.REGISTER_PROCESSED_ORDERS_SQL),
    ("evolve_order_schema", plans.EVOLVE_ORDER_SCHEMA_SQL),
    ("evolved_orders_etl", plans.EVOLVED_ORDERS_ETL_SQL),
    ("deprecate_missing_sources", plans.DEPRECATE_MISSING_SOURCES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf01, duck01, name, sql):
    assert_same(getattr(plans, name)(spark, sf01), duck01, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, name, sql):
    assert_same(getattr(plans, name)(spark, odd), duck_odd, sql)


def test_range_query_prunes_partitions(spark, sf01):
    plan = plans.top_spenders_in_range(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_date" in plan and "2026-01-01" in plan
    assert "TakeOrderedAndProject" in plan or "TopK" in plan or "Limit" in plan


def test_full_replace_and_partition_replace(spark, sf01, tmp_path):
    from pyspark.sql import functions as F
    from keelson.operators import orders
    from keelson.sources import sinks
    from keelson.sources.tables import load_table
    typed = orders.type_orders(load_table(spark, sf01, "raw_orders"))
    june = typed.where(F.col("source_file").contains("/2026/06/"))
    full, part = str(tmp_path / "full"), str(tmp_path / "part")
    for path, write in ((full, sinks.write_partitioned), (part, sinks.overwrite_partitions)):
        write(typed, path)
        write(june, path)
    read = lambda p: sinks.read_partitioned(spark, p, plans.LOADED_SCHEMA)
    assert read(full).exceptAll(june).count() == 0 and june.exceptAll(read(full)).count() == 0
    june_dates = june.select("order_date").distinct()
    keep = typed.join(june_dates, typed.order_date.eqNullSafe(june_dates.order_date), "left_anti")
    want = keep.unionByName(june)
    assert read(part).exceptAll(want).count() == 0 and want.exceptAll(read(part)).count() == 0
    before = read(part).count()
    sinks.overwrite_partitions(june, part)
    assert read(part).count() == before
