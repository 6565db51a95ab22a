"""Task request validation: flatten the request log, parse bodies, classify.

Each request passes through the handler's ordered routing rules; the first
match decides its HTTP status and, for accepted changes, its operation. All
of it is row-local (no shuffle) except dropping repeated deliveries, which
groups on ``seq``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions import timeutil
from keelson.functions.request_body import parse_body

ACCEPTED = {"create": 201, "list": 200, "update": 200, "delete": 204}
REJECTED_STATUSES = [400, 401, 500]

# Error messages the handler returns, by cause.
UNAUTHORIZED = "Unauthorized"
INVALID_JSON = "Invalid JSON body"
DESCRIPTION_REQUIRED = "taskDescription is required (string)"
TASK_ID_REQUIRED = "taskId required in path"
NOTHING_TO_UPDATE = "Provide taskDescription and/or completed to update"
UNSUPPORTED_ROUTE = "Unsupported route: "
SERVER_ERROR = "Internal Server Error"


def _present(c: Column) -> Column:
    """The text, with an empty string treated as missing."""
    return F.when(c != F.lit(""), c)


def flatten_requests(envelopes: DataFrame) -> DataFrame:
    """One row per request (repeated deliveries share a seq and are dropped).

    Method and path come from the nested HTTP fields, else the top-level
    ones; the user from the ``sub`` claim; the task ID from the path
    parameter, else the third '/'-separated piece of the path.
    """
    return flatten_requests_rows(envelopes).dropDuplicates(["seq"])


def flatten_requests_rows(envelopes: DataFrame) -> DataFrame:
    """Flatten each envelope row as it is, without dropping repeated deliveries."""
    ctx = F.col("requestContext")
    method = F.coalesce(_present(ctx["http"]["method"]), _present(F.col("httpMethod")))
    path = F.coalesce(_present(ctx["http"]["path"]), _present(F.col("path")))
    user = _present(F.try_element_at(ctx["authorizer"]["jwt"]["claims"], F.lit("sub")))
    from_path = _present(F.get(F.split(path, "/"), 2))
    task = F.coalesce(_present(F.try_element_at("pathParameters", F.lit("taskId"))), from_path)
    return (envelopes
            .select("seq", "ts", ctx["requestId"].alias("request_id"), method.alias("method"),
                    path.alias("path"), user.alias("user_id"), task.alias("task_id"), "body"))


def parse_bodies(requests: DataFrame) -> DataFrame:
    """Add ``body_kind``, ``description`` and ``completed`` parsed from the body."""
    return (requests.withColumn("_b", parse_body("body"))
            .select("*", F.col("_b.body_kind").alias("body_kind"), F.col("_b.description").alias("description"),
                    F.col("_b.completed").alias("completed"))
            .drop("_b"))


def classify(parsed: DataFrame) -> DataFrame:
    """Add ``status``, ``operation`` and ``reason`` by the handler's ordered rules."""
    m, p = F.col("method"), F.col("path")
    user_missing = F.col("user_id").isNull()
    kind = F.col("body_kind")
    desc, done = F.col("description"), F.col("completed")
    is_post = (m == "POST") & (p == "/tasks")
    is_get = (m == "GET") & (p == "/tasks")
    put_or_delete = m.isin("PUT", "DELETE")
    is_put = (m == "PUT") & F.startswith(p, F.lit("/tasks/"))
    is_delete = (m == "DELETE") & F.startswith(p, F.lit("/tasks/"))
    no_task = F.col("task_id").isNull()
    route = F.concat(F.lit(UNSUPPORTED_ROUTE), F.coalesce(m, F.lit("undefined")), F.lit(" "),
                     F.coalesce(p, F.lit("undefined")))

    def rule(cond, status, operation=None, reason=None):
        return cond, status, operation, reason

    rules = [
        rule(m == "OPTIONS", 204),
        rule(user_missing, 401, reason=UNAUTHORIZED),
        rule(kind == "invalid", 400, reason=INVALID_JSON),
        rule(is_post & (kind == "null"), 500, reason=SERVER_ERROR),
        rule(is_post & F.coalesce(desc, F.lit("")).eqNullSafe(F.lit("")), 400, reason=DESCRIPTION_REQUIRED),
        rule(is_post, 201, "create"),
        rule(is_get, 200, "list"),
        rule(put_or_delete & p.isNull(), 500, reason=SERVER_ERROR),
        rule(is_put & no_task, 400, reason=TASK_ID_REQUIRED),
        rule(is_put & (kind == "null"), 500, reason=SERVER_ERROR),
        rule(is_put & desc.isNull() & done.isNull(), 400, reason=NOTHING_TO_UPDATE),
        rule(is_put, 200, "update"),
        rule(is_delete & no_task, 400, reason=TASK_ID_REQUIRED),
        rule(is_delete, 204, "delete"),
    ]
    status = operation = reason = None
    for cond, st, op, rs in rules:
        cond = F.coalesce(cond, F.lit(False))
        status = (F.when(cond, F.lit(st)) if status is None else status.when(cond, F.lit(st)))
        operation = (F.when(cond, F.lit(op)) if operation is None else operation.when(cond, F.lit(op)))
        reason = (F.when(cond, F.lit(rs)) if reason is None else reason.when(cond, F.lit(rs)))
    return parsed.select("*", status.otherwise(F.lit(400)).alias("status"),
                         operation.otherwise(F.lit(None).cast("string")).alias("operation"),
                         reason.otherwise(route).alias("reason"))


def classify_requests(envelopes: DataFrame) -> DataFrame:
    """Flatten, parse and classify the request log in one pass."""
    return classify(parse_bodies(flatten_requests(envelopes)))


def rejected(classified: DataFrame) -> DataFrame:
    """Rejected requests with the handler's status and error message."""
    return (classified.where(F.col("status").isin(*REJECTED_STATUSES))
            .select("seq", "user_id", "method", "path", "status", "reason"))


def status_counts(classified: DataFrame) -> DataFrame:
    """Number of requests per resulting status."""
    return classified.groupBy("status").agg(F.count(F.lit(1)).alias("requests"))


def changes_by_hour(classified: DataFrame) -> DataFrame:
    """Accepted creates, updates and deletes per user and UTC hour."""
    kinds = {"creates": F.col("status") == 201, "updates": (F.col("status") == 200) & (F.col("operation") == "update"),
             "deletes": F.col("status") == 204}
    accepted = classified.where((F.col("status").isin(201, 204)) | kinds["updates"])
    return accepted.groupBy("user_id", timeutil.utc_hour("ts").alias("hour")).agg(
        *(F.count_if(F.coalesce(kind, F.lit(False))).alias(name) for name, kind in kinds.items()))
