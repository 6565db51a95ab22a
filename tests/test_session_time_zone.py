"""Date and hour logic does not depend on the Spark session time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from frames import _norm
from keelson.plans import backups, tasks

QUERIES = [backups.job_state_counts_daily, backups.verify_daily, backups.backup_job_manifest,
           backups.backup_bytes_daily, backups.within_lookback, backups.apply_retention,
           backups.polling_completion, tasks.tasks_for_users, tasks.approx_active_users_daily,
           ]


def _instants(df):
    cols = [F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
            for f in df.schema.fields]
    return sorted(repr(tuple(_norm(v, 6) for v in r)) for r in df.select(*cols).collect())


@pytest.mark.parametrize("fn", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_same_results_in_another_session_time_zone(spark, sf01, fn):
    want = _instants(fn(spark, sf01))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = _instants(fn(spark, sf01))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == want
