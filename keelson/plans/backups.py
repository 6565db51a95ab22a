"""Backup auditing, trigger and retention jobs over a folder of tables.

Parameters that the scheduled jobs use (check time, vault, date range) are
keyword defaults. The ``*_SQL`` constants state the same results as SQL over
the tables for the tests to compare in DuckDB.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import audit, backups, failure_model
from keelson.session import fresh_path
from keelson.sources import sinks, versions
from keelson.sources.tables import load_table

log = logging.getLogger(__name__)

# The scheduled check's parameters: check time, vault, and one resource for
# the scoped listing.
CHECK_TIME = "2026-03-15 11:00:00"
VAULT = "dr-primary"
SCOPED_RESOURCE = "arn:aws:rds:eu-central-1:100000000001:db:ledger-main"
DAILY_FROM = date(2026, 1, 1)
DAILY_TO = date(2026, 3, 31)
RETENTION_AS_OF = "2026-03-31 00:00:00"
PURGED_PLAN = "dr-daily"
PURGED_VAULT = "cold-archive"


def _jobs(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "backup_jobs")


def _window_jobs(spark: SparkSession, folder: str, vault: str = VAULT, as_of: str = CHECK_TIME) -> DataFrame:
    return audit.scope_jobs(audit.within_lookback(_jobs(spark, folder), as_of), vault)


def _resources(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "resources")


# --- Verification ----------------------------------------------------------------

def within_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs created in the 26 hours up to the check time."""
    return audit.within_lookback(_jobs(spark, folder), CHECK_TIME)


def scope_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs of the checked vault and one resource."""
    return audit.scope_jobs(_jobs(spark, folder), VAULT, SCOPED_RESOURCE)


def latest_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """The three newest jobs per vault and resource, over the whole listing."""
    return (audit.latest_jobs(_jobs(spark, folder), ["vault", "resource_id"])
            .select("vault", "resource_id", "rank", "job_id", "created_at", "state"))


def verify_backups(spark: SparkSession, folder: str) -> DataFrame:
    """Per resource: did one of its three newest window jobs complete."""
    return audit.verify(_window_jobs(spark, folder), _resources(spark, folder), ["resource_id"],
                        with_states=False)


def verify_any_success(spark: SparkSession, folder: str) -> DataFrame:
    """Per resource: did any window job complete (no newest-three limit)."""
    return (audit.verify(_window_jobs(spark, folder), _resources(spark, folder), ["resource_id"], n=None)
            .select("resource_id", F.col("checked_jobs").cast("long").alias("job_count"), "ok"))


def latest_job_states(spark: SparkSession, folder: str) -> DataFrame:
    """Per resource: its newest window jobs as a list of id, state, resource."""
    return (audit.verify(_window_jobs(spark, folder), _resources(spark, folder), ["resource_id"])
            .select("resource_id", "latest_states"))


def verification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per resource: the verdict as a full JSON report and a compact summary."""
    v = audit.verify(_window_jobs(spark, folder), _resources(spark, folder), ["resource_id"])
    return audit.report_columns(v).select("resource_id", "report", "summary")


def backup_verification(spark: SparkSession, folder: str, vault: str = VAULT,
                        as_of: str = CHECK_TIME) -> DataFrame:
    """The daily check for one vault: verdict, newest states, report and summary.

    Logs the compact summary (a single row) and returns the full result.
    """
    jobs = _window_jobs(spark, folder, vault, as_of)
    expected = jobs.sparkSession.range(1).select(F.lit(vault).alias("vault"))
    result = audit.report_columns(audit.verify(jobs, expected, ["vault"]))
    for row in result.select("summary").collect():
        log.info("%s", row.summary)
    return result


def verify_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The 11:00 UTC check replayed for every day of the range and every resource."""
    return audit.verify_daily(audit.scope_jobs(_jobs(spark, folder), VAULT), _resources(spark, folder),
                              DAILY_FROM, DAILY_TO)


def unprotected_resources(spark: SparkSession, folder: str) -> DataFrame:
    """Tag-selected resources whose check at the check time fails."""
    tagged = backups.select_by_tag(_resources(spark, folder))
    v = audit.verify(_window_jobs(spark, folder), tagged, ["resource_id"])
    return (v.where(~F.col("ok"))
            .join(tagged.select("resource_id", "resource_type"), "resource_id")
            .select("resource_id", "resource_type", "checked_jobs",
                    F.try_element_at("latest_states", F.lit(1))["state"].alias("latest_state")))


def last_good_backup(spark: SparkSession, folder: str) -> DataFrame:
    """Per resource: the newest completed backup by the check time and its age."""
    return audit.last_good_backup(_jobs(spark, folder), _resources(spark, folder), CHECK_TIME)


def job_state_counts_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Job rows per UTC day, vault and state."""
    return audit.state_counts_daily(_jobs(spark, folder))


def backup_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile of completed job durations."""
    return audit.duration_quantiles(_jobs(spark, folder))


# --- Selection and on-demand requests ---------------------------------------------

def select_tagged_resources(spark: SparkSession, folder: str) -> DataFrame:
    """Resources the backup plan selects by its exact tag rule."""
    return backups.select_by_tag(_resources(spark, folder)).select("resource_id", "resource_type", "region")


def tag_near_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Resources whose tag nearly matches the rule but is missed by the exact match."""
    return backups.tag_near_misses(_resources(spark, folder))


def expand_backup_requests(spark: SparkSession, folder: str) -> DataFrame:
    """One job per listed resource of each request, or one tag fallback."""
    return (backups.expand_requests(load_table(spark, folder, "backup_requests"))
            .select("request_id", F.col("position").cast("int").alias("position"), "resource_id", "selection"))


def _manifest(spark: SparkSession, folder: str) -> DataFrame:
    return backups.job_manifest(backups.expand_requests(load_table(spark, folder, "backup_requests")))


def write_manifest(manifest: DataFrame, path: str) -> DataFrame:
    """Write the start-job manifest as a Parquet table and read it back."""
    manifest.write.mode("overwrite").parquet(path)
    return manifest.sparkSession.read.parquet(path)


def backup_job_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The start-job manifest, written as a table under the shared folder."""
    return write_manifest(_manifest(spark, folder), fresh_path(spark, "job-manifest"))


def started_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Per request, the job IDs the trigger reports, in request order."""
    return backups.started_jobs(load_table(spark, folder, "backup_requests"), _jobs(spark, folder))


def _pairs(spark: SparkSession, folder: str) -> DataFrame:
    return backups.request_jobs(load_table(spark, folder, "backup_requests"), _jobs(spark, folder))


def job_status_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each request job's last observed state by its deadline, or UNKNOWN."""
    return backups.status_as_of(_pairs(spark, folder), load_table(spark, folder, "job_states"))


def request_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Per request: job status map at the deadline, and whether all finished."""
    return backups.completion(job_status_as_of(spark, folder))


def polling_completion(spark: SparkSession, folder: str) -> DataFrame:
    """The wait loop replayed per request, polling every 10 seconds for 300 seconds."""
    return backups.polling_rounds(_pairs(spark, folder), load_table(spark, folder, "job_states"))


def on_demand_backup_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole trigger: write the manifest, report started jobs and their states at the deadline."""
    requests = load_table(spark, folder, "backup_requests")
    write_manifest(backups.job_manifest(backups.expand_requests(requests)), fresh_path(spark, "job-manifest"))
    started = backups.started_jobs(requests, _jobs(spark, folder))
    statuses = job_status_as_of(spark, folder)
    reported = (started.select("request_id", F.explode("job_ids").alias("job_id"))
                .join(statuses, ["request_id", "job_id"], "left")
                .select("request_id", "job_id", F.coalesce("state", F.lit(backups.UNKNOWN_STATE)).alias("state")))
    per_request = backups.completion(reported).select("request_id", "statuses", "done")
    return (started.join(per_request, "request_id", "left")
            .select("request_id", F.col("job_ids").alias("started_job_ids"),
                    F.coalesce("statuses", F.create_map().cast("map<string,string>")).alias("statuses"),
                    F.coalesce("done", F.lit(True)).alias("done")))


def backup_gap_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per resource: the longest run of consecutive failed daily checks in the replayed range."""
    return audit.failing_streaks(verify_daily(spark, folder))


def backup_bytes_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and vault: completed backups, their bytes and the day-over-day change."""
    return audit.completed_bytes_daily(_jobs(spark, folder))


def restore_plan(spark: SparkSession, folder: str) -> DataFrame:
    """What to restore for each resource if everything were lost at the retention check's time."""
    return backups.restore_plan(_resources(spark, folder), load_table(spark, folder, "recovery_points"), RETENTION_AS_OF)


def peak_running_backups(spark: SparkSession, folder: str) -> DataFrame:
    """Per vault and day: the most jobs running at once, to spread schedules and stay below limits."""
    return backups.peak_running(_jobs(spark, folder))


# --- Failure model ---------------------------------------------------------------

def backup_failure_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train a failure model on earlier jobs and score the held-out later ones.

    Logs the held-out area under the ROC curve; returns one scored row per
    held-out job with its label, failure probability and prediction.
    """
    labelled = failure_model.final_jobs(_jobs(spark, folder))
    features = failure_model.job_features(labelled, _resources(spark, folder))
    staged = fresh_path(spark, "failure-features")
    features.write.parquet(staged)
    train, test = failure_model.time_split(spark.read.parquet(staged))
    model = failure_model.train(train)
    scored = failure_model.score(model, test)
    log.info("held-out area under ROC: %s", failure_model.area_under_roc(scored))
    return scored


# --- Retention and purges -------------------------------------------------------

def apply_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Each recovery point marked kept or expired under 30-day retention."""
    return (backups.apply_retention(load_table(spark, folder, "recovery_points"), RETENTION_AS_OF)
            .select("point_id", "vault", "created_at", "expires_at", "expired"))


def expired_points_by_vault(spark: SparkSession, folder: str) -> DataFrame:
    """Per vault: points and bytes expired and kept by 30-day retention."""
    return backups.retention_by_vault(
        backups.apply_retention(load_table(spark, folder, "recovery_points"), RETENTION_AS_OF))


def purge_plan_selections(spark: SparkSession, folder: str, plan_name: str = PURGED_PLAN) -> DataFrame:
    """Write the removed and the kept selections of the plans with the given name; return both, flagged."""
    plans = load_table(spark, folder, "backup_plans").where(F.col("plan_name") == F.lit(plan_name))
    selections = load_table(spark, folder, "plan_selections")
    flagged = backups.purge_flags(selections, plans, "plan_id")
    return (sinks.write_flagged(flagged, fresh_path(spark, "purged-selections"), "removed")
            .select("selection_id", "plan_id", "removed"))


def purge_vault_points(spark: SparkSession, folder: str, vault: str = PURGED_VAULT) -> DataFrame:
    """Write the removed and the kept recovery points of the named vault; return both, flagged."""
    points = load_table(spark, folder, "recovery_points")
    flagged = points.withColumn("removed", F.col("vault").eqNullSafe(F.lit(vault)))
    return (sinks.write_flagged(flagged, fresh_path(spark, "purged-points"), "removed")
            .select("point_id", "vault", "removed"))


def plan_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """The resources that each backup plan protects, and those that none does."""
    return backups.plan_coverage(load_table(spark, folder, "backup_plans"), load_table(spark, folder, "plan_selections"), _resources(spark, folder))


def teardown(plans: DataFrame, selections: DataFrame, points: DataFrame, root: str, plan_name: str, vault: str) -> int:
    """Write the removed and the kept rows of all three tables as one new version under ``root``.

    The plans with the name, their selections and the vault's recovery points
    are flagged as removed. The version counts as complete only after all three
    tables are written, so readers of the newest complete version see the whole
    teardown or none of it, also after a failed run. Returns the version.
    """
    spark = plans.sparkSession
    version = max(versions.complete_versions(spark, root), default=0) + 1
    gone = plans.where(F.col("plan_name") == F.lit(plan_name))
    for name, flagged in (("plans", plans.withColumn("removed", F.col("plan_name").eqNullSafe(F.lit(plan_name)))),
                          ("selections", backups.purge_flags(selections, gone, "plan_id")),
                          ("points", points.withColumn("removed", F.col("vault").eqNullSafe(F.lit(vault))))):
        flagged.write.mode("overwrite").partitionBy("removed").parquet(f"{versions.version_path(root, version)}/{name}")
    versions.publish(spark, root, version)
    return version


def teardown_backups(spark: SparkSession, folder: str, plan_name: str = PURGED_PLAN, vault: str = PURGED_VAULT) -> DataFrame:
    """Tear down a plan and a vault; what each resource with removed recovery points loses and keeps."""
    root, points = fresh_path(spark, "teardown"), load_table(spark, folder, "recovery_points")
    version = teardown(load_table(spark, folder, "backup_plans"), load_table(spark, folder, "plan_selections"), points, root, plan_name, vault)
    flagged = spark.read.schema(points.withColumn("removed", F.lit(True)).schema).parquet(f"{versions.version_path(root, version)}/points")
    kept = ~F.col("removed")
    return (flagged.groupBy("resource_id").agg(
        F.count_if("removed").alias("removed_points"), F.coalesce(F.sum(F.when(F.col("removed"), F.col("size_bytes"))), F.lit(0)).alias("removed_bytes"),
        F.count_if(kept).alias("kept_points"), F.max(F.when(kept, F.col("created_at"))).alias("newest_kept_at")).where("removed_points > 0"))


# --- The same results in SQL (checked in DuckDB by the tests) ---

_WINDOW_SQL = ("created_at > TIMESTAMPTZ '2026-03-14 09:00:00+00' "
               "AND created_at <= TIMESTAMPTZ '2026-03-15 11:00:00+00'")
_NEWEST_SQL = "created_at DESC NULLS LAST, job_id DESC NULLS LAST, state ASC NULLS LAST"
_TAKEN_SQL = (
    "WITH w AS (SELECT * FROM backup_jobs WHERE vault = 'dr-primary' AND " + _WINDOW_SQL + "), "
    "t AS (SELECT *, row_number() OVER (PARTITION BY resource_id ORDER BY " + _NEWEST_SQL + ") AS rn FROM w), "
    "v AS (SELECT resource_id, count(*) AS c, bool_or(coalesce(state = 'COMPLETED', false)) AS ok, "
    "list({'id': job_id, 'state': state, 'resource': resource_id} ORDER BY rn) AS ls "
    "FROM t WHERE rn <= 3 GROUP BY resource_id) "
)

WITHIN_LOOKBACK_SQL = "SELECT * FROM backup_jobs WHERE " + _WINDOW_SQL

SCOPE_JOBS_SQL = ("SELECT * FROM backup_jobs WHERE vault = 'dr-primary' AND "
                  "resource_id = 'arn:aws:rds:eu-central-1:100000000001:db:ledger-main'")

LATEST_JOBS_SQL = (
    "SELECT vault, resource_id, rank, job_id, created_at, state FROM (SELECT *, CAST(row_number() OVER "
    "(PARTITION BY vault, resource_id ORDER BY " + _NEWEST_SQL + ") AS INTEGER) AS rank FROM backup_jobs) "
    "WHERE rank <= 3"
)

VERIFY_BACKUPS_SQL = (
    _TAKEN_SQL + "SELECT r.resource_id, CAST(coalesce(c, 0) AS INTEGER) AS checked_jobs, "
    "coalesce(ok, false) AS ok FROM resources r LEFT JOIN v USING (resource_id)"
)

VERIFY_ANY_SUCCESS_SQL = (
    "WITH w AS (SELECT * FROM backup_jobs WHERE vault = 'dr-primary' AND " + _WINDOW_SQL + "), "
    "v AS (SELECT resource_id, count(*) AS c, bool_or(coalesce(state = 'COMPLETED', false)) AS ok "
    "FROM w GROUP BY resource_id) SELECT r.resource_id, coalesce(c, 0) AS job_count, coalesce(ok, false) AS ok "
    "FROM resources r LEFT JOIN v USING (resource_id)"
)

LATEST_JOB_STATES_SQL = (
    _TAKEN_SQL + "SELECT r.resource_id, coalesce(ls, []) AS latest_states "
    "FROM resources r LEFT JOIN v USING (resource_id)"
)

VERIFICATION_REPORT_SQL = (
    _TAKEN_SQL + ", f AS (SELECT r.resource_id, CAST(coalesce(c, 0) AS INTEGER) AS checked_jobs, "
    "coalesce(ok, false) AS ok, coalesce(ls, []) AS latest_states FROM resources r LEFT JOIN v USING (resource_id)) "
    "SELECT resource_id, to_json({'checked_jobs': checked_jobs, 'ok': ok, 'latest_states': latest_states}) AS report, "
    "to_json({'ok': ok, 'checked_jobs': checked_jobs, 'latest_states': [s.state FOR s IN latest_states]}) "
    "AS summary FROM f"
)

BACKUP_VERIFICATION_SQL = (
    "WITH w AS (SELECT * FROM backup_jobs WHERE vault = 'dr-primary' AND " + _WINDOW_SQL + "), "
    "t AS (SELECT *, row_number() OVER (ORDER BY " + _NEWEST_SQL + ") AS rn FROM w), "
    "v AS (SELECT CAST(count(*) AS INTEGER) AS checked_jobs, coalesce(bool_or(coalesce(state = 'COMPLETED', false)), "
    "false) AS ok, coalesce(list({'id': job_id, 'state': state, 'resource': resource_id} ORDER BY rn), []) "
    "AS latest_states FROM t WHERE rn <= 3) "
    "SELECT 'dr-primary' AS vault, checked_jobs, ok, latest_states, "
    "to_json({'checked_jobs': checked_jobs, 'ok': ok, 'latest_states': latest_states}) AS report, "
    "to_json({'ok': ok, 'checked_jobs': checked_jobs, 'latest_states': [s.state FOR s IN latest_states]}) "
    "AS summary FROM v"
)

VERIFY_DAILY_SQL = (
    "WITH days AS (SELECT CAST(unnest(generate_series(DATE '2026-01-01', DATE '2026-03-31', INTERVAL 1 DAY)) "
    "AS DATE) AS run_date), "
    "j AS (SELECT d.run_date, b.* FROM days d JOIN backup_jobs b ON b.vault = 'dr-primary' "
    "AND timezone('UTC', b.created_at) > CAST(d.run_date AS TIMESTAMP) + INTERVAL 11 HOUR - INTERVAL 26 HOUR "
    "AND timezone('UTC', b.created_at) <= CAST(d.run_date AS TIMESTAMP) + INTERVAL 11 HOUR), "
    "t AS (SELECT *, row_number() OVER (PARTITION BY run_date, resource_id ORDER BY " + _NEWEST_SQL + ") AS rn "
    "FROM j), v AS (SELECT run_date, resource_id, count(*) AS c, bool_or(coalesce(state = 'COMPLETED', false)) "
    "AS ok FROM t WHERE rn <= 3 GROUP BY ALL) "
    "SELECT d.run_date, r.resource_id, CAST(coalesce(c, 0) AS INTEGER) AS checked_jobs, coalesce(ok, false) AS ok "
    "FROM days d CROSS JOIN resources r LEFT JOIN v ON v.run_date = d.run_date AND v.resource_id = r.resource_id"
)

_TAGGED_SQL = "coalesce(element_at(tags, 'Backup')[1] = 'Yes', false)"

UNPROTECTED_RESOURCES_SQL = (
    _TAKEN_SQL + "SELECT r.resource_id, r.resource_type, CAST(coalesce(c, 0) AS INTEGER) AS checked_jobs, "
    "ls[1].state AS latest_state FROM resources r LEFT JOIN v USING (resource_id) "
    "WHERE " + _TAGGED_SQL.replace("tags", "r.tags") + " AND NOT coalesce(ok, false)"
)

LAST_GOOD_BACKUP_SQL = (
    "WITH g AS (SELECT *, row_number() OVER (PARTITION BY resource_id ORDER BY created_at DESC, job_id DESC) AS rn "
    "FROM backup_jobs WHERE state = 'COMPLETED' AND created_at <= TIMESTAMPTZ '2026-03-15 11:00:00+00') "
    "SELECT r.resource_id, g.job_id AS last_job_id, g.vault AS last_vault, g.created_at AS last_created_at, "
    "(epoch_us(TIMESTAMPTZ '2026-03-15 11:00:00+00') - epoch_us(g.created_at)) / 3600000000.0 AS hours_since "
    "FROM resources r LEFT JOIN g ON g.resource_id = r.resource_id AND g.rn = 1"
)

JOB_STATE_COUNTS_DAILY_SQL = (
    "SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, vault, state, count(*) AS job_rows FROM backup_jobs "
    "WHERE created_at IS NOT NULL GROUP BY ALL"
)

SELECT_TAGGED_RESOURCES_SQL = ("SELECT resource_id, resource_type, region FROM resources WHERE " + _TAGGED_SQL)

TAG_NEAR_MISSES_SQL = (
    "WITH e AS (SELECT resource_id, resource_type, unnest(map_entries(tags)) AS kv FROM resources "
    "WHERE NOT " + _TAGGED_SQL + "), m AS (SELECT resource_id, resource_type, kv.key AS tag_key, "
    "kv.value AS tag_value, row_number() OVER (PARTITION BY resource_id ORDER BY CAST(kv.key AS BLOB)) AS rn "
    "FROM e WHERE lower(kv.key) = 'backup' AND lower(trim(kv.value, ' ')) = 'yes') "
    "SELECT resource_id, resource_type, tag_key, tag_value FROM m WHERE rn = 1"
)

_REQUESTS_SQL = "r AS (SELECT DISTINCT ON (request_id) * FROM backup_requests) "

EXPAND_BACKUP_REQUESTS_SQL = (
    "WITH " + _REQUESTS_SQL + "SELECT request_id, CAST(p - 1 AS INTEGER) AS position, resource_arns[p] AS resource_id, "
    "'Explicit' AS selection FROM r, LATERAL (SELECT unnest(generate_series(1, len(resource_arns))) AS p) "
    "WHERE len(resource_arns) > 0 UNION ALL SELECT request_id, NULL, NULL, 'Tag' FROM r "
    "WHERE coalesce(len(resource_arns), 0) = 0"
)

BACKUP_JOB_MANIFEST_SQL = (
    "WITH " + _REQUESTS_SQL + ", x AS (SELECT request_id, CAST(p - 1 AS INTEGER) AS position, "
    "resource_arns[p] AS resource_id, vault, NULL AS selection_name FROM r, LATERAL (SELECT "
    "unnest(generate_series(1, len(resource_arns))) AS p) WHERE len(resource_arns) > 0 UNION ALL "
    "SELECT request_id, NULL, NULL, vault, 'on-demand-' || strftime(timezone('UTC', requested_at), '%Y%m%dT%H%M%SZ') FROM r "
    "WHERE coalesce(len(resource_arns), 0) = 0) SELECT request_id, position, resource_id, vault, selection_name, "
    "60 AS start_window_minutes, 120 AS complete_window_minutes, 30 AS delete_after_days, "
    "CASE WHEN position IS NULL THEN MAP {'TriggeredBy': 'Lambda', 'Selection': 'Tag', "
    "'SelectionName': selection_name} ELSE MAP {'TriggeredBy': 'Lambda', 'Selection': 'Explicit'} END "
    "AS recovery_point_tags FROM x"
)

STARTED_JOBS_SQL = (
    "WITH " + _REQUESTS_SQL + ", j AS (SELECT request_id, job_id, min(created_at) AS created_at, "
    "bool_or(resource_id = 'arn:aws:ec2:::instance/i-ondemand-placeholder') AS ph FROM backup_jobs "
    "WHERE request_id IS NOT NULL GROUP BY ALL), k AS (SELECT j.* FROM j JOIN r USING (request_id) "
    "WHERE (coalesce(len(r.resource_arns), 0) > 0) <> coalesce(ph, false)), "
    "l AS (SELECT request_id, list(job_id ORDER BY created_at ASC NULLS LAST, job_id) AS job_ids FROM k GROUP BY 1) "
    "SELECT r.request_id, coalesce(l.job_ids, []) AS job_ids FROM r LEFT JOIN l USING (request_id)"
)

_STATUS_SQL = (
    "p AS (SELECT DISTINCT b.request_id, b.job_id, r.requested_at + INTERVAL 300 SECOND AS deadline "
    "FROM backup_jobs b JOIN r USING (request_id)), "
    "o AS (SELECT p.request_id, p.job_id, s.state, s.observed_at, row_number() OVER (PARTITION BY p.request_id, "
    "p.job_id ORDER BY s.observed_at DESC, s.seq DESC) AS rn FROM p JOIN job_states s ON s.job_id = p.job_id "
    "AND s.observed_at <= p.deadline), "
    "st AS (SELECT p.request_id, p.job_id, coalesce(o.state, 'UNKNOWN') AS state, o.observed_at FROM p "
    "LEFT JOIN o ON o.request_id = p.request_id AND o.job_id = p.job_id AND o.rn = 1) "
)

JOB_STATUS_AS_OF_SQL = "WITH " + _REQUESTS_SQL + ", " + _STATUS_SQL + "SELECT * FROM st"

REQUEST_COMPLETION_SQL = (
    "WITH " + _REQUESTS_SQL + ", " + _STATUS_SQL + "SELECT request_id, map_from_entries(list({'k': job_id, "
    "'v': state})) AS statuses, CAST(count(*) AS INTEGER) AS job_count, "
    "bool_and(state NOT IN ('CREATED', 'PENDING', 'RUNNING', 'UNKNOWN')) AS done, "
    "bool_and(state = 'COMPLETED') AS succeeded FROM st GROUP BY request_id"
)

APPLY_RETENTION_SQL = (
    "SELECT point_id, vault, created_at, created_at + INTERVAL 720 HOUR AS expires_at, "
    "created_at + INTERVAL 720 HOUR <= TIMESTAMPTZ '2026-03-31 00:00:00+00' AS expired FROM recovery_points"
)

EXPIRED_POINTS_BY_VAULT_SQL = (
    "WITH m AS (" + APPLY_RETENTION_SQL.replace("SELECT point_id,", "SELECT point_id, size_bytes,") + ") "
    "SELECT vault, count(*) AS points, count(*) FILTER (WHERE expired) AS expired_points, "
    "CAST(coalesce(sum(size_bytes) FILTER (WHERE expired), 0) AS BIGINT) AS expired_bytes, "
    "CAST(coalesce(sum(size_bytes) FILTER (WHERE NOT expired), 0) AS BIGINT) AS kept_bytes FROM m GROUP BY vault"
)

PURGE_PLAN_SELECTIONS_SQL = (
    "SELECT selection_id, plan_id, plan_id IN (SELECT plan_id FROM backup_plans WHERE plan_name = 'dr-daily') "
    "AS removed FROM plan_selections"
)

PURGE_VAULT_POINTS_SQL = "SELECT point_id, vault, vault IS NOT DISTINCT FROM 'cold-archive' AS removed FROM recovery_points"

BACKUP_GAP_STREAKS_SQL = (
    "WITH d AS (" + VERIFY_DAILY_SQL + "), f AS (SELECT resource_id, run_date, run_date - CAST(row_number() OVER "
    "(PARTITION BY resource_id ORDER BY run_date) AS INTEGER) AS island FROM d WHERE NOT ok), "
    "r AS (SELECT resource_id, CAST(count(*) AS INTEGER) AS days, min(run_date) AS s, max(run_date) AS e FROM f "
    "GROUP BY resource_id, island), b AS (SELECT resource_id, days, s, e, row_number() OVER (PARTITION BY "
    "resource_id ORDER BY days DESC, s DESC) AS rn, CAST(sum(days) OVER (PARTITION BY resource_id) AS INTEGER) "
    "AS total FROM r) SELECT k.resource_id, coalesce(b.days, 0) AS longest_gap_days, b.s AS gap_start, "
    "b.e AS gap_end, coalesce(b.total, 0) AS failing_days FROM (SELECT DISTINCT resource_id FROM d) k "
    "LEFT JOIN b ON b.resource_id = k.resource_id AND b.rn = 1"
)

BACKUP_BYTES_DAILY_SQL = (
    "WITH d AS (SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, vault, count(*) AS completed_jobs, "
    "CAST(coalesce(sum(backup_size_bytes), 0) AS BIGINT) AS backup_bytes FROM backup_jobs "
    "WHERE state = 'COMPLETED' AND created_at IS NOT NULL GROUP BY ALL) "
    "SELECT *, backup_bytes - lag(backup_bytes) OVER (PARTITION BY vault ORDER BY day) AS change_bytes FROM d"
)

PLAN_COVERAGE_SQL = (
    "WITH t AS (SELECT resource_id, unnest(map_entries(tags)) AS e FROM resources), c AS ("
    "SELECT r.resource_id, s.plan_id, true AS i, false AS t FROM resources r JOIN plan_selections s USING (resource_id) UNION ALL "
    "SELECT t.resource_id, s.plan_id, false, true FROM t JOIN plan_selections s ON t.e.key = s.tag_key AND t.e.value = s.tag_value), "
    "g AS (SELECT resource_id, plan_id, plan_name, vault, bool_or(i) AS by_id, bool_or(t) AS by_tag FROM c JOIN backup_plans USING (plan_id) GROUP BY ALL) "
    "SELECT resource_id, plan_id, plan_name, vault, coalesce(by_id, false) AS by_id, coalesce(by_tag, false) AS by_tag "
    "FROM resources LEFT JOIN g USING (resource_id)"
)

TEARDOWN_BACKUPS_SQL = (
    "SELECT resource_id, count(*) FILTER (vault = 'cold-archive') AS removed_points, "
    "CAST(sum(size_bytes) FILTER (vault = 'cold-archive') AS BIGINT) AS removed_bytes, count(*) FILTER (vault <> 'cold-archive') AS kept_points, "
    "max(created_at) FILTER (vault <> 'cold-archive') AS newest_kept_at FROM recovery_points GROUP BY resource_id HAVING removed_points > 0"
)

RESTORE_PLAN_SQL = (
    "WITH p AS (SELECT *, row_number() OVER (PARTITION BY resource_id ORDER BY created_at DESC, point_id) AS n FROM recovery_points "
    "WHERE status = 'COMPLETED' AND created_at <= TIMESTAMPTZ '2026-03-31 00:00:00+00' "
    "AND created_at + INTERVAL 720 HOUR > TIMESTAMPTZ '2026-03-31 00:00:00+00') "
    "SELECT r.resource_id, r.resource_type, p.point_id, p.vault, p.created_at AS point_created_at, p.size_bytes, "
    "(epoch_us(TIMESTAMPTZ '2026-03-31 00:00:00+00') - epoch_us(p.created_at)) / 3600000000.0 AS data_loss_hours "
    "FROM resources r LEFT JOIN p ON p.resource_id = r.resource_id AND p.n = 1"
)

# The number of running jobs can only reach a peak where one starts, or at midnight.
PEAK_RUNNING_BACKUPS_SQL = (
    "WITH r AS (SELECT DISTINCT vault, job_id, timezone('UTC', created_at) AS a, timezone('UTC', completed_at) AS b FROM backup_jobs "
    "WHERE completed_at > created_at), "
    "d AS (SELECT *, unnest(generate_series(date_trunc('day', a), date_trunc('day', b - INTERVAL 1 MICROSECOND), INTERVAL 1 DAY)) AS day FROM r), "
    "m AS (SELECT DISTINCT vault, day, greatest(a, day) AS t FROM d), "
    "c AS (SELECT m.vault, m.day, m.t, count(*) AS n FROM m JOIN d ON d.vault = m.vault AND d.day = m.day AND d.a <= m.t AND d.b > m.t GROUP BY ALL), "
    "k AS (SELECT vault, day, count(*) AS runs FROM d GROUP BY ALL) "
    "SELECT c.vault, CAST(c.day AS DATE) AS day, any_value(k.runs) AS runs, max(c.n) AS peak_jobs, "
    "timezone('UTC', arg_min(c.t, (-c.n, c.t))) AS peak_at FROM c JOIN k ON k.vault = c.vault AND k.day = c.day GROUP BY c.vault, c.day"
)
