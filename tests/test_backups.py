"""Backup auditing, trigger and retention jobs, compared with SQL run in DuckDB or brute force."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import pytest

from keelson.plans import backups as plans
from frames import assert_same

CASES = [
    ("within_lookback", plans.WITHIN_LOOKBACK_SQL, ()),
    ("scope_jobs", plans.SCOPE_JOBS_SQL, ()),
    ("latest_jobs", plans.LATEST_JOBS_SQL, ()),
    ("verify_backups", plans.VERIFY_BACKUPS_SQL, ()),
    ("verify_any_success", plans.VERIFY_ANY_SUCCESS_SQL, ()),
    ("latest_job_states", plans.LATEST_JOB_STATES_SQL, ()),
    ("verification_report", plans.VERIFICATION_REPORT_SQL, ("report", "summary")),
    ("backup_verification", plans.BACKUP_VERIFICATION_SQL, ("report", "summary")),
    ("verify_daily", plans.VERIFY_DAILY_SQL, ()),
    ("unprotected_resources", plans.UNPROTECTED_RESOURCES_SQL, ()),
    ("last_good_backup", plans.LAST_GOOD_BACKUP_SQL, ()),
    ("job_state_counts_daily", plans.JOB_STATE_COUNTS_DAILY_SQL, ()),
    ("select_tagged_resources", plans.SELECT_TAGGED_RESOURCES_SQL, ()),
    ("tag_near_misses", plans.TAG_NEAR_MISSES_SQL, ()),
    ("expand_backup_requests", plans.EXPAND_BACKUP_REQUESTS_SQL, ()),
    ("backup_job_manifest", plans.BACKUP_JOB_MANIFEST_SQL, ()),
    ("started_jobs", plans.STARTED_JOBS_SQL, ()),
    ("job_status_as_of", plans.JOB_STATUS_AS_OF_SQL, ()),
    ("request_completion", plans.REQUEST_COMPLETION_SQL, ()),
    ("apply_retention", plans.APPLY_RETENTION_SQL, ()),
    ("expired_points_by_vault", plans.EXPIRED_POINTS_BY_VAULT_SQL, ()),
    ("purge_plan_selections", plans.PURGE_PLAN_SELECTIONS_SQL, ()),
    ("purge_vault_points", plans.PURGE_VAULT_POINTS_SQL, ()),
    ("backup_gap_streaks", plans.BACKUP_GAP_STREAKS_SQL, ()),
    ("backup_bytes_daily", plans.BACKUP_BYTES_DAILY_SQL, ()),
    ("restore_plan", plans.RESTORE_PLAN_SQL, ()),
    ("peak_running_backups", plans.PEAK_RUNNING_BACKUPS_SQL, ()),
]


@pytest.mark.parametrize("name,sql,json_cols", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf01, duck01, name, sql, json_cols):
    assert_same(getattr(plans, name)(spark, sf01), duck01, sql, json_cols=json_cols)


@pytest.mark.parametrize("name,sql,json_cols", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, name, sql, json_cols):
    assert_same(getattr(plans, name)(spark, odd), duck_odd, sql, json_cols=json_cols)


def test_three_newer_failures_hide_an_older_success(spark):
    from datetime import datetime, timezone
    from keelson.operators import audit
    t = datetime(2026, 3, 15, 10, tzinfo=timezone.utc)
    rows = [("j1", "v", "r", t - timedelta(hours=5), "COMPLETED"), ("j2", "v", "r", t - timedelta(hours=3), "FAILED"),
            ("j3", "v", "r", t - timedelta(hours=2), "FAILED"), ("j4", "v", "r", t - timedelta(hours=1), "ABORTED"),
            ("j5", "v", "q", t - timedelta(hours=26), "COMPLETED")]
    jobs = spark.createDataFrame(rows, "job_id string, vault string, resource_id string, created_at timestamp, "
                                       "state string")
    expected = spark.createDataFrame([("r",), ("q",)], "resource_id string")
    window = audit.within_lookback(jobs, "2026-03-15 11:00:00")
    got = {r.resource_id: (r.checked_jobs, r.ok) for r in audit.verify(window, expected, ["resource_id"]).collect()}
    assert got == {"r": (3, False), "q": (0, False)}
    anyok = {r.resource_id: r.ok for r in audit.verify(window, expected, ["resource_id"], n=None).collect()}
    assert anyok == {"r": True, "q": False}


def _polling_brute_force(con):
    """Replay the wait loop request by request in plain Python."""
    pairs = con.execute("WITH r AS (SELECT DISTINCT ON (request_id) * FROM backup_requests) SELECT DISTINCT "
                        "b.request_id, b.job_id, r.requested_at FROM backup_jobs b JOIN r USING (request_id)").fetchall()
    obs = defaultdict(list)
    for job_id, observed_at, seq, state in con.execute(
            "SELECT job_id, observed_at, seq, state FROM job_states").fetchall():
        obs[job_id].append((observed_at, seq, state))
    by_request = defaultdict(list)
    for request_id, job_id, requested_at in pairs:
        by_request[request_id].append((job_id, requested_at))
    out = {}
    for request_id, jobs in by_request.items():
        requested_at = jobs[0][1]
        k = 0
        while True:
            t = requested_at + timedelta(seconds=10 * k)
            statuses = {}
            for job_id, _ in jobs:
                seen = [o for o in obs[job_id] if o[0] <= t]
                statuses[job_id] = max(seen)[2] if seen else "UNKNOWN"
            done = all(s not in ("CREATED", "PENDING", "RUNNING", "UNKNOWN") for s in statuses.values())
            if done or requested_at + timedelta(seconds=10 * (k + 1)) >= requested_at + timedelta(seconds=300):
                out[request_id] = (statuses, k + 1, done)
                break
            k += 1
    return out


@pytest.mark.parametrize("folder_fixture,duck_fixture", [("sf01", "duck01"), ("odd", "duck_odd")])
def test_polling_matches_brute_force(spark, request, folder_fixture, duck_fixture):
    folder = request.getfixturevalue(folder_fixture)
    con = request.getfixturevalue(duck_fixture)
    want = _polling_brute_force(con)
    got = {r.request_id: (dict(r.statuses), r.rounds, r.done) for r in plans.polling_completion(spark, folder).collect()}
    assert got == want


def test_on_demand_run_combines_started_jobs_and_statuses(spark, sf01):
    run = {r.request_id: r for r in plans.on_demand_backup_run(spark, sf01).collect()}
    started = {r.request_id: r.job_ids for r in plans.started_jobs(spark, sf01).collect()}
    status = {(r.request_id, r.job_id): r.state for r in plans.job_status_as_of(spark, sf01).collect()}
    assert set(run) == set(started)
    for rid, row in run.items():
        assert row.started_job_ids == started[rid]
        want = {j: status.get((rid, j), "UNKNOWN") for j in started[rid]}
        assert dict(row.statuses) == want
        assert row.done == all(s not in ("CREATED", "PENDING", "RUNNING", "UNKNOWN") for s in want.values())


def test_duration_quantiles_rank_bound(spark, sf01, duck01):
    vals = dict(((v, t), xs) for v, t, xs in duck01.execute(
        "SELECT vault, resource_type, list(epoch_us(completed_at) - epoch_us(created_at) ORDER BY 1) FROM backup_jobs "
        "WHERE state = 'COMPLETED' AND created_at IS NOT NULL AND completed_at IS NOT NULL GROUP BY ALL").fetchall())
    rows = plans.backup_duration_quantiles(spark, sf01).collect()
    assert {(r.vault, r.resource_type) for r in rows} == set(vals)
    for r in rows:
        xs = sorted(x / 1e6 for x in vals[(r.vault, r.resource_type)])
        n = len(xs)
        assert r.job_rows == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            ranks = [i + 1 for i, x in enumerate(xs) if abs(x - v) < 1e-6]
            assert ranks and any(abs(rk - q * n) <= 0.01 * n + 1 for rk in ranks)


def test_failure_model_no_worse_than_majority_on_held_out_jobs(spark, sf01):
    from pyspark.sql import functions as F
    scored = plans.backup_failure_model(spark, sf01)
    row = scored.agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("prediction") == F.col("label")).cast("double"))
                     .alias("acc"), F.avg("label").alias("rate")).first()
    assert row.n > 0
    assert row.acc >= max(row.rate, 1 - row.rate) - 0.02


def test_failure_model_learns_a_planted_signal(spark):
    from pyspark.sql import functions as F
    from keelson.operators import failure_model
    # Made-up jobs for the test: vault 'flaky' fails about 80% of the time, 'steady' about 5%;
    # a few rows have no type, no state, or are listed twice.
    n = 4000
    base = spark.range(n).select(
        F.format_string("JOB-%05d", "id").alias("job_id"),
        F.when(F.col("id") % 2 == 0, "flaky").otherwise("steady").alias("vault"),
        F.format_string("res-%02d", F.col("id") % 40).alias("resource_id"),
        F.when(F.col("id") % 97 == 0, F.lit(None)).otherwise(F.lit("EBS")).alias("resource_type"),
        F.timestamp_seconds(F.lit(1767258000) + F.col("id") * 600).alias("created_at"),
        (F.abs(F.hash("id")) % 100).alias("u"), F.lit(None).cast("string").alias("request_id"))
    fails = F.when(F.col("vault") == "flaky", F.col("u") < 80).otherwise(F.col("u") < 5)
    jobs = base.select("job_id", "vault", "resource_id", "resource_type", "created_at",
                       (F.col("created_at") + F.expr("INTERVAL 20 MINUTES")).alias("completed_at"),
                       F.when(F.col("u") == 99, F.lit(None)).when(fails, "FAILED").otherwise("COMPLETED").alias("state"),
                       "request_id")
    jobs = jobs.unionByName(jobs.where(F.col("job_id").endswith("7")).withColumn("state", F.lit("RUNNING"))
                            .withColumn("completed_at", F.lit(None).cast("timestamp")))
    resources = spark.range(40).select(F.format_string("res-%02d", "id").alias("resource_id"),
                                       F.lit("eu-west-1").alias("region"),
                                       F.timestamp_seconds(F.lit(1735689600)).alias("created_at"))
    feats = failure_model.job_features(failure_model.final_jobs(jobs), resources)
    train, test = failure_model.time_split(feats)
    scored = failure_model.score(failure_model.train(train), test)
    assert failure_model.area_under_roc(scored) > 0.85


def test_failure_labels_take_the_finished_listing(spark):
    from datetime import datetime, timezone
    from keelson.operators import failure_model
    t = datetime(2026, 3, 1, 9, tzinfo=timezone.utc)
    rows = [("j1", "v", "r", "EBS", t, None, "RUNNING", None), ("j1", "v", "r", "EBS", t, t, "FAILED", None),
            ("j2", "v", "r", "EBS", t, t, "COMPLETED", None), ("j3", "v", "r", "EBS", t, None, "PENDING", None),
            ("j4", "v", "r", None, t, None, None, "req")]
    jobs = spark.createDataFrame(rows, "job_id string, vault string, resource_id string, resource_type string, "
                                       "created_at timestamp, completed_at timestamp, state string, request_id string")
    got = {r.job_id: r.label for r in failure_model.final_jobs(jobs).collect()}
    assert got == {"j1": 1.0, "j2": 0.0}


def test_binned_auc_matches_pairwise_count(spark):
    from keelson.operators import failure_model
    rows = [(0.9, 1.0), (0.8, 0.0), (0.7, 1.0), (0.3, 0.0), (0.3, 1.0), (0.1, 0.0), (0.05, 0.0)]
    scored = spark.createDataFrame(rows, "failure_probability double, label double")
    pos = [p for p, y in rows if y == 1.0]
    neg = [p for p, y in rows if y == 0.0]
    pairwise = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    assert abs(failure_model.area_under_roc(scored) - pairwise) < 1e-9
    assert failure_model.area_under_roc(scored.where("label = 1")) is None


@pytest.mark.parametrize("name", ["plan_coverage", "teardown_backups"])
@pytest.mark.parametrize("folder_fixture,duck_fixture", [("sf01", "duck01"), ("odd", "duck_odd")])
def test_plans_and_teardown_match_sql(spark, request, name, folder_fixture, duck_fixture):
    from keelson.plans import backups as plans
    assert_same(getattr(plans, name)(spark, request.getfixturevalue(folder_fixture)), request.getfixturevalue(duck_fixture), getattr(plans, f"{name.upper()}_SQL"))


def test_a_failed_teardown_changes_nothing_for_readers(spark, sf01, monkeypatch):
    from pyspark.sql import functions as F
    from keelson.operators import backups
    from keelson.plans import backups as plans
    from keelson.session import fresh_path
    from keelson.sources import versions
    from keelson.sources.tables import load_table
    tables = {n: load_table(spark, sf01, t) for n, t in (("plans", "backup_plans"), ("selections", "plan_selections"), ("points", "recovery_points"))}
    root = fresh_path(spark, "teardown-test")
    with monkeypatch.context() as m:
        m.setattr(backups, "purge_flags", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            plans.teardown(*tables.values(), root, "dr-daily", "cold-archive")
    assert versions.complete_versions(spark, root) == []
    version = plans.teardown(*tables.values(), root, "dr-daily", "cold-archive")
    assert versions.complete_versions(spark, root) == [version]
    for name, table in tables.items():
        both = spark.read.schema(table.withColumn("removed", F.lit(True)).schema).parquet(f"{versions.version_path(root, version)}/{name}")
        removed = both.where("removed").drop("removed")
        assert removed.count() and removed.unionByName(both.where("not removed").drop("removed")).exceptAll(table).isEmpty() and both.count() == table.count()
