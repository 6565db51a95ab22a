"""Task request jobs over a folder of tables.

The request log is validated and classified once per job; accepted changes
are applied to the task snapshot keyed by ``(user_id, task_id)``. The
``*_SQL`` constants state the same results as SQL over the tables for the
tests to compare in DuckDB.
"""

from __future__ import annotations

import logging
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import timeutil
from keelson.operators import changes, requests
from keelson.session import fresh_path
from keelson.sources.tables import load_table

log = logging.getLogger(__name__)

# Day whose active users' tasks the per-user listing reads.
USERS_DAY = date(2026, 2, 14)


def _envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "request_envelopes")


def _tasks(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "tasks")


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    return requests.classify_requests(_envelopes(spark, folder))


def flatten_requests(spark: SparkSession, folder: str) -> DataFrame:
    """One row per request with method, path, user and task ID."""
    return requests.flatten_requests(_envelopes(spark, folder))


def parse_request_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Each request body's kind and its well-typed task fields."""
    flat = requests.flatten_requests(_envelopes(spark, folder)).select("seq", "body")
    return requests.parse_bodies(flat).select("seq", "body_kind", "description", "completed")


def classify_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's HTTP status and operation by the handler's rules."""
    return _classified(spark, folder).select("seq", "ts", "user_id", "task_id", "method", "path", "status",
                                             "operation")


def write_rejected(classified: DataFrame, path: str) -> DataFrame:
    """Write rejected requests aside with status and reason; return them as read back."""
    requests.rejected(classified).write.mode("overwrite").parquet(path)
    return classified.sparkSession.read.parquet(path)


def rejected_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected requests with status and error message, written aside as a table."""
    return write_rejected(_classified(spark, folder), fresh_path(spark, "rejected-requests"))


def request_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of requests per resulting status."""
    return requests.status_counts(_classified(spark, folder))


def task_activity_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """How many task changes each user makes per hour, to size the task table's change rate."""
    return requests.changes_by_hour(_classified(spark, folder))


def insert_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot after accepted creates."""
    return changes.insert_tasks(_tasks(spark, folder), _classified(spark, folder))


def patch_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot after accepted partial updates."""
    return changes.patch_tasks(_tasks(spark, folder), _classified(spark, folder))


def delete_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot after accepted deletes."""
    return changes.delete_tasks(_tasks(spark, folder), _classified(spark, folder))


def apply_task_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot after every accepted create, update and delete in seq order."""
    return changes.apply_changes(_tasks(spark, folder), changes.change_log(_classified(spark, folder)))


def task_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version each task has had, with the time it held."""
    return changes.task_versions(_tasks(spark, folder), changes.change_log(_classified(spark, folder)))


def rebuild_tasks_from_log(spark: SparkSession, folder: str) -> DataFrame:
    """The task table rebuilt from the request log alone."""
    return changes.apply_changes(None, changes.change_log(_classified(spark, folder)))


def tasks_for_users(spark: SparkSession, folder: str, day: date = USERS_DAY) -> DataFrame:
    """Task rows of the users who sent requests on the given UTC day."""
    flat = requests.flatten_requests(_envelopes(spark, folder))
    users = flat.where(timeutil.utc_date("ts") == F.lit(day)).select("user_id")
    return changes.tasks_for(_tasks(spark, folder), users)


def list_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's tasks, newest first."""
    return changes.list_tasks(_tasks(spark, folder))


def clean_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Real description edits, trimmed."""
    return changes.clean_edits(_classified(spark, folder), _tasks(spark, folder))


def user_task_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: tasks, done and open after the log is applied."""
    return changes.user_summary(apply_task_changes(spark, folder))


def approx_active_users_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and approximate distinct active users per UTC day."""
    flat = requests.flatten_requests(_envelopes(spark, folder))
    return flat.groupBy(timeutil.utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("user_id", 0.01).cast("double").alias("users_estimate"))


def process_requests(envelopes: DataFrame, tasks: DataFrame, work_dir: str, version: str) -> DataFrame:
    """The whole request job: validate, quarantine rejects, count, apply, write a new version.

    The classified log is written once under ``work_dir`` and read back, so
    the rejects, the counts and the changes share one parse of the log and
    a lost executor recomputes from that table, not from the raw log. The
    new snapshot goes to ``work_dir/snapshot/version=<version>``, never over
    the snapshot being read, so a failed run leaves the old one intact.
    """
    spark = envelopes.sparkSession
    staged = f"{work_dir}/classified"
    requests.classify_requests(envelopes).write.mode("overwrite").parquet(staged)
    classified = spark.read.parquet(staged)
    write_rejected(classified, f"{work_dir}/rejected")
    for row in requests.status_counts(classified).collect():
        log.info("status %s: %s requests", row.status, row.requests)
    snapshot = f"{work_dir}/snapshot/version={version}"
    changes.apply_changes(tasks, changes.change_log(classified)).write.mode("overwrite").parquet(snapshot)
    return spark.read.parquet(snapshot)


def process_task_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Run the request job once over the log and snapshot, writing a new snapshot version."""
    return process_requests(_envelopes(spark, folder), _tasks(spark, folder),
                            fresh_path(spark, "task-requests"), uuid.uuid4().hex[:8])


# --- The same results in SQL (checked in DuckDB by the tests) ---

FLATTEN_REQUESTS_SQL = (
    "SELECT seq, ts, requestContext.requestId AS request_id, "
    "coalesce(nullif(requestContext.http.method, ''), nullif(httpMethod, '')) AS method, "
    "coalesce(nullif(requestContext.http.path, ''), nullif(path, '')) AS path, "
    "nullif(element_at(requestContext.authorizer.jwt.claims, 'sub')[1], '') AS user_id, "
    "coalesce(nullif(element_at(pathParameters, 'taskId')[1], ''), nullif(split_part(coalesce("
    "nullif(requestContext.http.path, ''), nullif(path, '')), '/', 3), '')) AS task_id, body "
    "FROM (SELECT DISTINCT ON (seq) * FROM request_envelopes)"
)

PARSE_REQUEST_BODIES_SQL = (
    "WITH f AS (SELECT DISTINCT ON (seq) seq, body FROM request_envelopes), "
    "k AS (SELECT seq, body, CASE WHEN body IS NULL OR body = '' THEN 'empty' "
    "WHEN NOT json_valid(body) OR regexp_matches(body, '^[ \\t\\n\\r]*[+-]?(NaN|Infinity)') THEN 'invalid' "
    "END AS pre FROM f), "
    "v AS (SELECT seq, body FROM k WHERE pre IS NULL), "
    "t AS (SELECT seq, CASE json_type(body) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' "
    "WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind "
    "FROM v), "
    "e AS (SELECT v.seq, j.key, j.value, j.type, row_number() OVER (PARTITION BY v.seq, j.key ORDER BY j.id DESC) "
    "AS rn FROM v, json_each(v.body) AS j WHERE json_type(v.body) = 'OBJECT'), "
    "d AS (SELECT seq, max(CASE WHEN key = 'taskDescription' AND type = 'VARCHAR' THEN value ->> '$' END) AS description, "
    "max(CASE WHEN key = 'completed' AND type = 'BOOLEAN' THEN value = 'true' END) AS completed "
    "FROM e WHERE rn = 1 GROUP BY seq) "
    "SELECT k.seq, coalesce(k.pre, t.kind) AS body_kind, d.description, d.completed FROM k "
    "LEFT JOIN t USING (seq) LEFT JOIN d USING (seq)"
)

CLASSIFY_REQUESTS_SQL = (
    "WITH f AS (" + FLATTEN_REQUESTS_SQL + "), b AS (" + PARSE_REQUEST_BODIES_SQL + "), "
    "x AS (SELECT f.*, b.body_kind, b.description, b.completed FROM f JOIN b USING (seq)), "
    "c AS (SELECT *, CASE "
    "WHEN method = 'OPTIONS' THEN 204 WHEN user_id IS NULL THEN 401 WHEN body_kind = 'invalid' THEN 400 "
    "WHEN method = 'POST' AND path = '/tasks' AND body_kind = 'null' THEN 500 "
    "WHEN method = 'POST' AND path = '/tasks' AND coalesce(description, '') = '' THEN 400 "
    "WHEN method = 'POST' AND path = '/tasks' THEN 201 "
    "WHEN method = 'GET' AND path = '/tasks' THEN 200 "
    "WHEN method IN ('PUT', 'DELETE') AND path IS NULL THEN 500 "
    "WHEN method = 'PUT' AND starts_with(path, '/tasks/') AND task_id IS NULL THEN 400 "
    "WHEN method = 'PUT' AND starts_with(path, '/tasks/') AND body_kind = 'null' THEN 500 "
    "WHEN method = 'PUT' AND starts_with(path, '/tasks/') AND description IS NULL AND completed IS NULL THEN 400 "
    "WHEN method = 'PUT' AND starts_with(path, '/tasks/') THEN 200 "
    "WHEN method = 'DELETE' AND starts_with(path, '/tasks/') AND task_id IS NULL THEN 400 "
    "WHEN method = 'DELETE' AND starts_with(path, '/tasks/') THEN 204 ELSE 400 END AS status FROM x) "
    "SELECT seq, ts, user_id, task_id, method, path, status, CASE "
    "WHEN method = 'OPTIONS' OR user_id IS NULL OR body_kind = 'invalid' THEN NULL "
    "WHEN status = 201 THEN 'create' WHEN status = 200 AND method = 'GET' THEN 'list' "
    "WHEN status = 200 AND method = 'PUT' THEN 'update' WHEN status = 204 AND method = 'DELETE' THEN 'delete' "
    "END AS operation, request_id, description, completed, body_kind FROM c"
)

CLASSIFIED_REQUESTS_SQL = ("SELECT seq, ts, user_id, task_id, method, path, status, operation FROM ("
                           + CLASSIFY_REQUESTS_SQL + ")")

REQUEST_STATUS_COUNTS_SQL = ("SELECT status, count(*) AS requests FROM (" + CLASSIFY_REQUESTS_SQL + ") "
                             "GROUP BY status")

TASK_ACTIVITY_BY_HOUR_SQL = (
    "SELECT user_id, timezone('UTC', date_trunc('hour', timezone('UTC', ts))) AS hour, count(*) FILTER (WHERE status = 201) AS creates, "
    "count(*) FILTER (WHERE status = 200) AS updates, count(*) FILTER (WHERE status = 204) AS deletes FROM ("
    + CLASSIFIED_REQUESTS_SQL + ") WHERE status IN (201, 204) OR status = 200 AND operation = 'update' GROUP BY ALL"
)

REJECTED_REQUESTS_SQL = (
    "SELECT seq, user_id, method, path, status, CASE WHEN status = 401 THEN 'Unauthorized' "
    "WHEN status = 500 THEN 'Internal Server Error' WHEN body_kind = 'invalid' THEN 'Invalid JSON body' "
    "WHEN method = 'POST' AND path = '/tasks' THEN 'taskDescription is required (string)' "
    "WHEN method IN ('PUT', 'DELETE') AND starts_with(path, '/tasks/') AND task_id IS NULL "
    "THEN 'taskId required in path' "
    "WHEN method = 'PUT' AND starts_with(path, '/tasks/') THEN 'Provide taskDescription and/or completed to update' "
    "ELSE 'Unsupported route: ' || coalesce(method, 'undefined') || ' ' || coalesce(path, 'undefined') END AS reason "
    "FROM (" + CLASSIFY_REQUESTS_SQL + ") WHERE status IN (400, 401, 500)"
)

LIST_TASKS_SQL = (
    "SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS LAST, task_id) "
    "AS INTEGER) AS position, task_id, description, completed, created_at FROM tasks"
)

TASKS_FOR_USERS_SQL = (
    "SELECT * FROM tasks WHERE user_id IN (SELECT user_id FROM (" + FLATTEN_REQUESTS_SQL + ") "
    "WHERE CAST(timezone('UTC', ts) AS DATE) = DATE '2026-02-14' AND user_id IS NOT NULL)"
)

DELETE_TASKS_SQL = (
    "SELECT t.* FROM tasks t WHERE NOT EXISTS (SELECT 1 FROM (" + CLASSIFY_REQUESTS_SQL + ") c "
    "WHERE c.operation = 'delete' AND c.user_id = t.user_id AND c.task_id = t.task_id)"
)

INSERT_TASKS_SQL = (
    "WITH c AS (SELECT user_id, request_id AS task_id, description, false AS completed, ts AS created_at, "
    "ts AS updated_at, row_number() OVER (PARTITION BY user_id, request_id ORDER BY seq DESC) AS rn FROM ("
    + CLASSIFY_REQUESTS_SQL + ") WHERE operation = 'create') "
    "SELECT t.* FROM tasks t WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.user_id = t.user_id AND c.task_id = t.task_id) "
    "UNION ALL SELECT user_id, task_id, description, completed, created_at, updated_at FROM c WHERE rn = 1"
)

APPROX_ACTIVE_USERS_EXACT_SQL = (
    "SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS requests, CAST(count(DISTINCT user_id) AS DOUBLE) AS users_estimate "
    "FROM (" + FLATTEN_REQUESTS_SQL + ") GROUP BY 1"
)
