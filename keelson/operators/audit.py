"""Backup job auditing: lookback windows, newest jobs, verdicts and reports.

The daily check asks, per vault and resource, whether one of the newest three
jobs created in the last 26 hours completed. Here every check is a grouped
DataFrame operation, so one Spark job answers for all resources (and, in
:func:`verify_daily`, for every day) at once. Newest-n selection is a
``row_number`` filter, which Spark turns into a per-partition group limit
before the shuffle, so a resource with a huge job history ships only n rows
per task. Keys without jobs still get a verdict by joining from the expected
keys: silence is the failure to detect.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions import timeutil

LOOKBACK_HOURS = 26
NEWEST_JOBS = 3
CHECK_HOUR_UTC = 11
SUCCESS_STATE = "COMPLETED"

# Newest first: creation time descending (missing last), then job id
# descending, then state ascending with missing states last.
def newest_first() -> list[Column]:
    return [F.col("created_at").desc_nulls_last(), F.col("job_id").desc_nulls_last(),
            F.col("state").asc_nulls_last()]

STATE_STRUCT = "struct<id:string,state:string,resource:string>"


def _as_instant(as_of: datetime | str) -> datetime:
    return timeutil.utc(as_of) if isinstance(as_of, str) else as_of


def within_lookback(jobs: DataFrame, as_of: datetime | str, hours: int = LOOKBACK_HOURS,
                    column: str = "created_at") -> DataFrame:
    """Jobs created in ``(as_of - hours, as_of]``; null times are out.

    Both bounds are literals, so the filter reaches the Parquet scan.
    """
    end = _as_instant(as_of)
    start = end - timedelta(hours=hours)
    t = F.col(column)
    return jobs.where((t > timeutil.ts_lit(start)) & (t <= timeutil.ts_lit(end)))


def scope_jobs(jobs: DataFrame, vault: str, resource: str | None = None) -> DataFrame:
    """Jobs of one vault (exact text) and, when given and non-empty, one resource."""
    cond = F.col("vault") == F.lit(vault)
    if resource:
        cond = cond & (F.col("resource_id") == F.lit(resource))
    return jobs.where(cond)


def latest_jobs(jobs: DataFrame, keys: list[str] | tuple[str, ...] = (), n: int | None = NEWEST_JOBS,
                rank_col: str = "rank") -> DataFrame:
    """The ``n`` newest jobs per key group, with ``rank`` 1 for the newest.

    With ``n=None`` every job is kept and ranked.
    """
    order = newest_first()
    w = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
    ranked = jobs.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked.where(F.col(rank_col) <= n) if n is not None else ranked


def _states_array(rank_col: str = "rank") -> Column:
    entry = F.struct(F.col(rank_col).alias("r"),
                     F.struct(F.col("job_id").alias("id"), F.col("state").alias("state"),
                              F.col("resource_id").alias("resource")).alias("s"))
    return F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["s"])


def verdicts(jobs: DataFrame, keys: list[str], n: int | None = NEWEST_JOBS,
             with_states: bool = True) -> DataFrame:
    """Per key group with jobs: checked_jobs, ok and (optionally) latest_states.

    ``ok`` is true when some taken job's state is exactly COMPLETED. With
    ``n=None`` all jobs count (the rule the documentation promises).
    """
    taken = latest_jobs(jobs, keys, n) if n is not None else jobs
    aggs = [F.count(F.lit(1)).cast("int").alias("checked_jobs"),
            F.bool_or(F.coalesce(F.col("state") == F.lit(SUCCESS_STATE), F.lit(False))).alias("ok")]
    if with_states and n is not None:
        aggs.append(_states_array().alias("latest_states"))
    return taken.groupBy(*keys).agg(*aggs)


def verify(jobs: DataFrame, expected: DataFrame, keys: list[str], n: int | None = NEWEST_JOBS,
           with_states: bool = True) -> DataFrame:
    """Verdicts for every expected key; keys without jobs get 0, false and []."""
    v = verdicts(jobs, keys, n, with_states)
    out = expected.select(*keys).join(v, keys, "left")
    cols = [*keys, F.coalesce("checked_jobs", F.lit(0)).alias("checked_jobs"),
            F.coalesce("ok", F.lit(False)).alias("ok")]
    if with_states and n is not None:
        cols.append(F.coalesce("latest_states", F.array().cast(f"array<{STATE_STRUCT}>"))
                    .alias("latest_states"))
    return out.select(*cols)


def report_columns(df: DataFrame) -> DataFrame:
    """Add the full JSON report and the compact summary with state names only."""
    keep_nulls = {"ignoreNullFields": "false"}
    report = F.to_json(F.struct("checked_jobs", "ok", "latest_states"), keep_nulls)
    summary = F.to_json(F.struct(F.col("ok"), F.col("checked_jobs"),
                                 F.transform("latest_states", lambda s: s["state"]).alias("latest_states")),
                        keep_nulls)
    return df.withColumn("report", report).withColumn("summary", summary)


def check_windows(jobs: DataFrame, hours: int = LOOKBACK_HOURS, check_hour: int = CHECK_HOUR_UTC,
                  column: str = "created_at") -> DataFrame:
    """Assign each job to the daily check windows ``(D check_hour - hours, D check_hour]``.

    Spark windows are ``[start, end)``; shifting event time back by one
    microsecond makes them right-closed. A job falls in one or two windows.
    Adds ``window_end`` (the check time) and ``run_date`` (its UTC date).
    """
    slide = 24
    start_offset = (check_hour - hours) % slide
    shifted = F.col(column) - F.expr("INTERVAL 1 MICROSECOND")
    w = F.window(shifted, f"{hours} hours", f"{slide} hours", f"{start_offset} hours")
    return (jobs.where(F.col(column).isNotNull())
            .withColumn("_w", w)
            .withColumn("window_end", F.col("_w.end"))
            .withColumn("run_date", timeutil.utc_date("window_end"))
            .drop("_w"))


def day_grid(expected: DataFrame, key: str, start: date, end: date) -> DataFrame:
    """Every (run_date, key) pair for days ``start..end``.

    Generated per key row from a date sequence (bounded by the date range),
    so it spreads with the expected keys and needs no join.
    """
    days = F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))
    return expected.select(F.explode(days).alias("run_date"), key)


def verify_daily(jobs: DataFrame, expected: DataFrame, start: date, end: date, key: str = "resource_id",
                 n: int = NEWEST_JOBS, hours: int = LOOKBACK_HOURS,
                 check_hour: int = CHECK_HOUR_UTC) -> DataFrame:
    """The daily check replayed for each day of a range and each expected key."""
    first = timeutil.utc(f"{start.isoformat()} 00:00:00") + timedelta(hours=check_hour - hours)
    last = timeutil.utc(f"{end.isoformat()} 00:00:00") + timedelta(hours=check_hour)
    span = int((last - first).total_seconds() // 3600)
    windowed = check_windows(within_lookback(jobs, last, hours=span), hours, check_hour)
    windowed = windowed.where((F.col("run_date") >= F.lit(start)) & (F.col("run_date") <= F.lit(end)))
    v = verdicts(windowed, ["run_date", key], n, with_states=False)
    grid = day_grid(expected, key, start, end)
    return (grid.join(v, ["run_date", key], "left")
            .select("run_date", key, F.coalesce("checked_jobs", F.lit(0)).alias("checked_jobs"),
                    F.coalesce("ok", F.lit(False)).alias("ok")))


def last_good_backup(jobs: DataFrame, resources: DataFrame, as_of: datetime | str) -> DataFrame:
    """Per resource: its newest completed job at or before ``as_of`` and its age in hours."""
    end = timeutil.ts_lit(_as_instant(as_of))
    good = jobs.where((F.col("state") == F.lit(SUCCESS_STATE)) & (F.col("created_at") <= end))
    best = good.groupBy("resource_id").agg(
        F.max(F.struct("created_at", "job_id", "vault")).alias("b"))
    return (resources.select("resource_id").join(best, "resource_id", "left")
            .select("resource_id", F.col("b.job_id").alias("last_job_id"),
                    F.col("b.vault").alias("last_vault"), F.col("b.created_at").alias("last_created_at"),
                    (timeutil.seconds_between(end, F.col("b.created_at")) / 3600.0).alias("hours_since")))


def state_counts_daily(jobs: DataFrame) -> DataFrame:
    """Rows per (UTC day of creation, vault, state)."""
    return (jobs.where(F.col("created_at").isNotNull())
            .groupBy(timeutil.utc_date("created_at").alias("day"), "vault", "state")
            .agg(F.count(F.lit(1)).alias("job_rows")))


def duration_quantiles(jobs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of completed job durations."""
    done = jobs.where((F.col("state") == F.lit(SUCCESS_STATE)) & F.col("created_at").isNotNull()
                      & F.col("completed_at").isNotNull())
    q = F.percentile_approx(timeutil.seconds_between("completed_at", "created_at"), [0.5, 0.95], accuracy)
    return (done.groupBy("vault", "resource_type")
            .agg(F.count(F.lit(1)).alias("job_rows"), q.alias("q"))
            .select("vault", "resource_type", "job_rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")))


def failing_streaks(daily: DataFrame, key: str = "resource_id") -> DataFrame:
    """Per key: the longest run of consecutive days whose check failed, and all failing days.

    Gaps and islands: for failing days, ``run_date - row_number`` is constant
    within a run of consecutive days. The window per key spans at most the
    days of the replayed range. Of equally long runs the latest is reported.
    Keys that never failed get 0 and null dates.
    """
    failing = daily.where(~F.col("ok"))
    order = Window.partitionBy(key).orderBy("run_date")
    islands = failing.withColumn("_island", F.date_sub("run_date", F.row_number().over(order)))
    runs = islands.groupBy(key, "_island").agg(F.count(F.lit(1)).cast("int").alias("days"),
                                               F.min("run_date").alias("start"), F.max("run_date").alias("end"))
    best = runs.groupBy(key).agg(F.max(F.struct("days", "start", "end")).alias("b"),
                                 F.sum("days").cast("int").alias("failing_days"))
    keys = daily.select(key).distinct()
    return (keys.join(best, key, "left")
            .select(key, F.coalesce(F.col("b.days"), F.lit(0)).alias("longest_gap_days"),
                    F.col("b.start").alias("gap_start"), F.col("b.end").alias("gap_end"),
                    F.coalesce("failing_days", F.lit(0)).alias("failing_days")))


def completed_bytes_daily(jobs: DataFrame) -> DataFrame:
    """Per UTC day and vault: completed jobs, their bytes, and the change from the previous day with data."""
    done = jobs.where((F.col("state") == F.lit(SUCCESS_STATE)) & F.col("created_at").isNotNull())
    daily = done.groupBy(timeutil.utc_date("created_at").alias("day"), "vault").agg(
        F.count(F.lit(1)).alias("completed_jobs"),
        F.coalesce(F.sum("backup_size_bytes"), F.lit(0)).cast("long").alias("backup_bytes"))
    prev = F.lag("backup_bytes").over(Window.partitionBy("vault").orderBy("day"))
    return daily.withColumn("change_bytes", F.col("backup_bytes") - prev)
