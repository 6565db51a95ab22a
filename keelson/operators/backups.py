"""Backup selection, on-demand requests, job status tracking, retention and purges.

The on-demand trigger starts one job per listed resource (or a tag-selection
fallback job) and optionally polls job states until they finish. Here the
requests, the job listing and the polling observations are tables: the
manifest, the reported job lists and the statuses at a deadline are grouped
and joined DataFrames keyed by request and job. Nothing starts or deletes a
real backup.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions import timeutil

# The backup plan's tag rule.
TAG_KEY = "Backup"
TAG_VALUE = "Yes"

# Fixed settings of every on-demand job: start and completion windows in
# minutes and the recovery point lifetime in days.
START_WINDOW_MINUTES = 60
COMPLETE_WINDOW_MINUTES = 120
DELETE_AFTER_DAYS = 30

# Resource the trigger submits for the tag-selection fallback job.
PLACEHOLDER_RESOURCE = "arn:aws:ec2:::instance/i-ondemand-placeholder"

# States in which a job still counts as in progress; UNKNOWN (never
# observed) is not finished either.
ACTIVE_STATES = ["CREATED", "PENDING", "RUNNING"]
UNKNOWN_STATE = "UNKNOWN"
NOT_FINISHED = ACTIVE_STATES + [UNKNOWN_STATE]

WAIT_SECONDS = 300
POLL_SECONDS = 10
RETENTION_DAYS = 30


# --- Selection by tag ----------------------------------------------------------

def select_by_tag(resources: DataFrame, key: str = TAG_KEY, value: str = TAG_VALUE) -> DataFrame:
    """Resources whose tags hold exactly ``key`` = ``value`` (case and spaces count)."""
    return resources.where(F.coalesce(F.try_element_at("tags", F.lit(key)) == F.lit(value), F.lit(False)))


def tag_near_misses(resources: DataFrame, key: str = TAG_KEY, value: str = TAG_VALUE) -> DataFrame:
    """Resources with a tag matching the rule only up to case and outer spaces.

    Works on each row's map with higher-order functions, so it needs no
    explode and no shuffle. When several entries nearly match, the one with
    the smallest key is reported.
    """
    near = F.map_filter("tags", lambda k, v: (F.lower(k) == F.lit(key.lower()))
                        & (F.lower(F.trim(v)) == F.lit(value.lower())))
    first = F.array_min(F.map_entries(near))
    exact = F.coalesce(F.try_element_at("tags", F.lit(key)) == F.lit(value), F.lit(False))
    return (resources.where(~exact)
            .select("resource_id", "resource_type", first.alias("e"))
            .where(F.col("e").isNotNull())
            .select("resource_id", "resource_type", F.col("e.key").alias("tag_key"),
                    F.col("e.value").alias("tag_value")))


# --- On-demand requests ----------------------------------------------------------

def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request; rows repeating a request_id are copies."""
    return requests.dropDuplicates(["request_id"])


def expand_requests(requests: DataFrame) -> DataFrame:
    """One job per listed resource, in list order with repeats kept.

    A null or empty list gives one fallback row (position and resource
    null) that selects resources by tag.
    """
    return (distinct_requests(requests)
            .select("request_id", "requested_at", "vault",
                    F.posexplode_outer("resource_arns").alias("position", "resource_id"))
            .withColumn("selection", F.when(F.col("position").isNull(), F.lit("Tag"))
                        .otherwise(F.lit("Explicit"))))


def job_manifest(expanded: DataFrame) -> DataFrame:
    """Add the vault, windows, retention and recovery point tags to each job."""
    fallback = F.col("position").isNull()
    name = F.when(fallback, F.concat(F.lit("on-demand-"), timeutil.utc_stamp("requested_at")))
    tags = F.when(fallback, F.create_map(F.lit("TriggeredBy"), F.lit("Lambda"), F.lit("Selection"), F.lit("Tag"),
                                         F.lit("SelectionName"), name)) \
        .otherwise(F.create_map(F.lit("TriggeredBy"), F.lit("Lambda"), F.lit("Selection"), F.lit("Explicit")))
    return expanded.select(
        "request_id", F.col("position").cast("int").alias("position"), "resource_id", "vault",
        name.alias("selection_name"),
        F.lit(START_WINDOW_MINUTES).alias("start_window_minutes"),
        F.lit(COMPLETE_WINDOW_MINUTES).alias("complete_window_minutes"),
        F.lit(DELETE_AFTER_DAYS).alias("delete_after_days"),
        tags.alias("recovery_point_tags"),
    )


def started_jobs(requests: DataFrame, jobs: DataFrame, placeholder: str = PLACEHOLDER_RESOURCE) -> DataFrame:
    """Per request, the job IDs the trigger reports, oldest first.

    A request with listed resources reports its explicit jobs only; one with
    a null or empty list reports only its placeholder jobs. The list per
    request is bounded by the request's own resource list.
    """
    reqs = distinct_requests(requests).select(
        "request_id", (F.coalesce(F.size("resource_arns"), F.lit(0)) > 0).alias("listed"))
    per_job = (jobs.where(F.col("request_id").isNotNull())
               .groupBy("request_id", "job_id")
               .agg(F.min("created_at").alias("created_at"),
                    F.bool_or(F.col("resource_id") == F.lit(placeholder)).alias("is_placeholder")))
    reported = (per_job.join(reqs, "request_id")
                .where(F.col("listed") != F.coalesce(F.col("is_placeholder"), F.lit(False))))
    entry = F.struct(F.col("created_at").isNull().alias("n"), F.col("created_at").alias("t"),
                     F.col("job_id").alias("id"))
    lists = reported.groupBy("request_id").agg(
        F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["id"]).alias("job_ids"))
    return (reqs.select("request_id").join(lists, "request_id", "left")
            .select("request_id", F.coalesce("job_ids", F.array().cast("array<string>")).alias("job_ids")))


def request_jobs(requests: DataFrame, jobs: DataFrame, wait_seconds: int = WAIT_SECONDS) -> DataFrame:
    """Distinct (request, job) pairs of known requests with their deadline."""
    reqs = distinct_requests(requests).select(
        "request_id", "requested_at", timeutil.plus_seconds("requested_at", wait_seconds).alias("deadline"))
    pairs = jobs.where(F.col("request_id").isNotNull()).select("request_id", "job_id").distinct()
    return pairs.join(reqs, "request_id")


def status_as_of(pairs: DataFrame, states: DataFrame) -> DataFrame:
    """Each job's last observed state by its deadline, else UNKNOWN.

    An as-of join: observations are equi-joined on job_id, cut at the
    deadline, and reduced to the latest by (observed_at, seq). Repeated
    observations (same seq) reduce to the same row.
    """
    obs = states.select("job_id", "observed_at", "seq", "state")
    seen = (pairs.join(obs, "job_id")
            .where(F.col("observed_at") <= F.col("deadline"))
            .groupBy("request_id", "job_id")
            .agg(F.max(F.struct("observed_at", "seq", "state")).alias("last")))
    return (pairs.join(seen, ["request_id", "job_id"], "left")
            .select("request_id", "job_id",
                    F.coalesce(F.col("last.state"), F.lit(UNKNOWN_STATE)).alias("state"),
                    F.col("last.observed_at").alias("observed_at")))


def completion(statuses: DataFrame) -> DataFrame:
    """Per request: its status map, job count, and whether all finished or succeeded."""
    finished = ~F.col("state").isin(*NOT_FINISHED)
    return statuses.groupBy("request_id").agg(
        F.map_from_entries(F.collect_list(F.struct("job_id", "state"))).alias("statuses"),
        F.count(F.lit(1)).cast("int").alias("job_count"),
        F.bool_and(F.coalesce(finished, F.lit(True))).alias("done"),
        F.bool_and(F.coalesce(F.col("state") == F.lit("COMPLETED"), F.lit(False))).alias("succeeded"),
    )


def polling_rounds(pairs: DataFrame, states: DataFrame, wait_seconds: int = WAIT_SECONDS,
                   poll_seconds: int = POLL_SECONDS) -> DataFrame:
    """Replay the wait loop: poll every ``poll_seconds`` until all jobs finish or time runs out.

    Round k runs at ``requested_at + k * poll_seconds`` while that is before
    the deadline. Each observation becomes visible from the first round at
    or after it. Only rounds in which a state changes are looked at: a running
    sum of each request's unfinished jobs reaches zero where the loop stops.
    """
    last_round = (wait_seconds - 1) // poll_seconds
    visible_round = F.greatest(F.lit(0), F.ceil(
        (F.unix_micros("observed_at") - F.unix_micros("requested_at")) / F.lit(poll_seconds * 1_000_000)))
    seen = (pairs.join(states.select("job_id", "observed_at", "seq", "state"), "job_id")
            .withColumn("k", visible_round.cast("int"))
            .where(F.col("k") <= last_round)
            .groupBy("request_id", "job_id", "k")
            .agg(F.max(F.struct("observed_at", "seq", "state")).alias("o"))
            .select("request_id", "job_id", "k", F.col("o.state").alias("state")).where("state is not null"))
    open_job = F.col("state").isin(*NOT_FINISHED).cast("int")
    by_job = Window.partitionBy("request_id", "job_id").orderBy("k")
    changes = seen.withColumn("open", open_job).select(
        "request_id", "k", (F.col("open") - F.lag("open", 1, 1).over(by_job)).alias("change"))
    starts = pairs.select("request_id", F.lit(-1).alias("k"), F.lit(1).alias("change"))
    running = F.sum("change").over(Window.partitionBy("request_id").orderBy("k"))
    stops = (starts.unionByName(changes).groupBy("request_id", "k").agg(F.sum("change").alias("change"))
             .select("request_id", "k", running.alias("open"))
             .groupBy("request_id").agg(F.min(F.when(F.col("open") == 0, F.col("k"))).alias("stop"))
             .select("request_id", F.coalesce("stop", F.lit(last_round)).alias("last"), F.col("stop").isNotNull().alias("done")))
    final = (seen.join(stops, "request_id").where(F.col("k") <= F.col("last"))
             .groupBy("request_id", "job_id").agg(F.max_by("state", "k").alias("state")))
    return (pairs.select("request_id", "job_id").join(final, ["request_id", "job_id"], "left").join(stops, "request_id")
            .groupBy("request_id", "last", "done")
            .agg(F.map_from_entries(F.collect_list(F.struct("job_id", F.coalesce("state", F.lit(UNKNOWN_STATE))))).alias("statuses"))
            .select("request_id", "statuses", (F.col("last") + 1).cast("int").alias("rounds"), "done"))


# --- Retention and purges ----------------------------------------------------------

def apply_retention(points: DataFrame, as_of: datetime | str, days: int = RETENTION_DAYS) -> DataFrame:
    """Mark each recovery point expired when ``created_at + days <= as_of``."""
    end = timeutil.ts_lit(as_of)
    expires = timeutil.plus_seconds("created_at", days * 86400)
    return points.withColumn("expires_at", expires).withColumn("expired", F.col("expires_at") <= end)


def retention_by_vault(marked: DataFrame) -> DataFrame:
    """Per vault: points, expired points, and bytes expired and kept."""
    expired = F.col("expired")
    return marked.groupBy("vault").agg(
        F.count(F.lit(1)).alias("points"),
        F.count(F.when(expired, 1)).alias("expired_points"),
        F.coalesce(F.sum(F.when(expired, F.col("size_bytes"))), F.lit(0)).cast("long").alias("expired_bytes"),
        F.coalesce(F.sum(F.when(~expired, F.col("size_bytes"))), F.lit(0)).cast("long").alias("kept_bytes"),
    )


def purge_flags(children: DataFrame, parents: DataFrame, on: str) -> DataFrame:
    """Flag each child row whose parent key is among the matched parents.

    One left join against the distinct matched keys; every child appears
    exactly once, whether or not its parent exists.
    """
    keys = parents.select(on).distinct().withColumn("_matched", F.lit(True))
    return (children.join(keys, on, "left")
            .withColumn("removed", F.coalesce("_matched", F.lit(False))).drop("_matched"))


def cascade_purge(children: DataFrame, parents: DataFrame, on: str) -> tuple[DataFrame, DataFrame]:
    """The removed and the kept children of the matched parents, as two sets."""
    flagged = purge_flags(children, parents, on)
    return (flagged.where("removed").drop("removed"), flagged.where(~F.col("removed")).drop("removed"))


def plan_coverage(plans: DataFrame, selections: DataFrame, resources: DataFrame) -> DataFrame:
    """The resources that each plan's selections cover, by ID or by tag; resources without a plan get one row.

    Tags are turned into one row per entry, so both kinds of selection are
    plain equality joins. Selections are first reduced to one per plan and
    target, and those that name no plan are ignored.
    """
    known = selections.join(plans.select("plan_id"), "plan_id", "left_semi")
    by_id = known.where(F.col("resource_id").isNotNull()).select("plan_id", "resource_id").distinct()
    by_tag = known.select("plan_id", F.col("tag_key").alias("key"), F.col("tag_value").alias("value")).dropna().distinct()
    tags = resources.select("resource_id", F.explode("tags"))
    covered = (by_id.join(resources.select("resource_id"), "resource_id").select("resource_id", "plan_id", F.lit(True).alias("by_id"), F.lit(False).alias("by_tag"))
               .unionByName(tags.join(by_tag, ["key", "value"]).select("resource_id", "plan_id", F.lit(False).alias("by_id"), F.lit(True).alias("by_tag")))
               .groupBy("resource_id", "plan_id").agg(F.bool_or("by_id").alias("by_id"), F.bool_or("by_tag").alias("by_tag"))
               .join(plans.select("plan_id", "plan_name", "vault"), "plan_id"))
    return resources.select("resource_id").join(covered, "resource_id", "left").select(
        "resource_id", "plan_id", "plan_name", "vault", *(F.coalesce(c, F.lit(False)).alias(c) for c in ("by_id", "by_tag")))


def restore_plan(resources: DataFrame, points: DataFrame, disaster: datetime | str, days: int = RETENTION_DAYS) -> DataFrame:
    """The newest point to restore per resource and the hours of data lost; nulls where nothing can be restored.

    Only completed points made by the time of the disaster, and not expired then, count.
    """
    usable = apply_retention(points, disaster, days).where(
        (F.col("status") == "COMPLETED") & (F.col("created_at") <= timeutil.ts_lit(disaster)) & ~F.col("expired"))
    # The smallest ID of the newest time: one aggregate, with the time turned round.
    best = usable.groupBy("resource_id").agg(F.min(F.struct(
        (-F.unix_micros("created_at")).alias("age"), "point_id", "vault", F.col("created_at").alias("point_created_at"), "size_bytes")).alias("p"))
    return resources.select("resource_id", "resource_type").join(best, "resource_id", "left").select(
        "resource_id", "resource_type", "p.point_id", "p.vault", "p.point_created_at", "p.size_bytes",
        (timeutil.seconds_between(timeutil.ts_lit(disaster), "p.point_created_at") / 3600).alias("data_loss_hours"))


def peak_running(jobs: DataFrame) -> DataFrame:
    """Per vault and UTC day: the jobs that ran, the most at one moment, and the first such moment.

    Each run is cut at midnight, so a day is counted from its own starts and
    ends alone and no task needs a vault's whole history.
    """
    day_start = lambda day: F.timestamp_micros(F.unix_date(day).cast("long") * timeutil.MICROS_PER_DAY)
    runs = (jobs.where("completed_at > created_at").select("vault", "job_id", "created_at", "completed_at").distinct()
            .withColumn("day", F.explode(F.sequence(
                timeutil.utc_date("created_at"), timeutil.utc_date(F.timestamp_micros(F.unix_micros("completed_at") - 1))))))
    changes = runs.select("vault", "day", F.explode(F.array(
        F.struct(F.greatest("created_at", day_start(F.col("day"))).alias("at"), F.lit(1).alias("change"), F.lit(1).alias("started")),
        F.struct(F.col("completed_at").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("started")))).alias("c")).select("vault", "day", "c.*")
    moments = changes.groupBy("vault", "day", "at").agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
    running = F.sum("change").over(Window.partitionBy("vault", "day").orderBy("at"))
    return moments.withColumn("running", running).groupBy("vault", "day").agg(
        F.sum("started").alias("runs"), F.max("running").alias("peak_jobs"),
        F.max_by("at", F.struct("running", -F.unix_micros("at"))).alias("peak_at"))
