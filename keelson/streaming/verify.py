"""Streaming backup check: each resource's daily verdict once its 26-hour window closes.

Jobs are grouped into the sliding daily check windows ``(D 11:00 - 26 h,
D 11:00]`` per vault and resource. With a watermark on event time, a window
is emitted once, in append mode, when the watermark passes its end; the
state for it is then dropped. Windows with no jobs produce no row, so the
batch :func:`keelson.operators.audit.verify_daily` remains the check for
silent resources.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keelson.operators.audit import CHECK_HOUR_UTC, LOOKBACK_HOURS, NEWEST_JOBS, SUCCESS_STATE

ALLOWED_LATENESS = "5 days"


def _newer_first(left: Column, right: Column) -> Column:
    """Comparator: creation time descending, job ID descending, state ascending with nulls last."""
    return (F.when(left["t"] > right["t"], -1).when(left["t"] < right["t"], 1)
            .when(left["id"] > right["id"], -1).when(left["id"] < right["id"], 1)
            .when(left["state"].isNull() & right["state"].isNull(), 0)
            .when(left["state"].isNull(), 1).when(right["state"].isNull(), -1)
            .when(left["state"] < right["state"], -1).when(left["state"] > right["state"], 1)
            .otherwise(0))


def verify_stream(jobs: DataFrame, lateness: str = ALLOWED_LATENESS, n: int = NEWEST_JOBS,
                  hours: int = LOOKBACK_HOURS, check_hour: int = CHECK_HOUR_UTC) -> DataFrame:
    """Per (window end, vault, resource): checked_jobs, ok and latest_states.

    Event time is shifted back by one microsecond so Spark's ``[start, end)``
    windows become right-closed. The per-window buffer holds one small
    struct per job of that resource and day.
    """
    event = F.col("created_at") - F.expr("INTERVAL 1 MICROSECOND")
    start_offset = (check_hour - hours) % 24
    entry = F.struct(F.col("created_at").alias("t"), F.col("job_id").alias("id"), F.col("state").alias("state"),
                     F.col("resource_id").alias("resource"))
    grouped = (jobs.where(F.col("created_at").isNotNull())
               .withColumn("event_time", event)
               .withWatermark("event_time", lateness)
               .groupBy(F.window("event_time", f"{hours} hours", "24 hours", f"{start_offset} hours").alias("w"),
                        "vault", "resource_id")
               .agg(F.collect_list(entry).alias("jobs")))
    newest = F.slice(F.array_sort("jobs", _newer_first), 1, n)
    return grouped.select(
        F.col("w.end").alias("window_end"), "vault", "resource_id",
        F.size(newest).alias("checked_jobs"),
        F.exists(newest, lambda j: F.coalesce(j["state"] == F.lit(SUCCESS_STATE), F.lit(False))).alias("ok"),
        F.transform(newest, lambda j: F.struct(j["id"].alias("id"), j["state"].alias("state"),
                                               j["resource"].alias("resource"))).alias("latest_states"),
    )


def start_verify_stream(jobs: DataFrame, out_path: str, checkpoint: str, available_now: bool = True
                        ) -> StreamingQuery:
    """Append closed-window verdicts to a Parquet table (exactly-once file sink)."""
    writer = (verify_stream(jobs).writeStream.outputMode("append").format("parquet")
              .option("path", out_path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
