"""Streaming completion tracking for on-demand backup requests.

Each request is registered when its jobs start (job list and deadline);
job state observations then stream in. Per request, keyed state buffers the
observations up to the deadline. The request is decided at the earliest
observation time at which every job has been seen and none is still
CREATED, PENDING or RUNNING; if that never happens, at the deadline, when
an event-time timeout fires (the watermark, allowing 2 hours of lateness,
passes the deadline). Exactly one row is emitted per request; a marker
stays in state until the timeout so that late rows never emit again.

The buffer per request is bounded by its job list and the polling window.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from keelson.operators import backups

ALLOWED_LATENESS = "2 hours"

EVENT_SCHEMA = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("job_id", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("job_ids", T.ArrayType(T.StringType())),
    T.StructField("deadline", T.TimestampType()),
])

OUTPUT_SCHEMA = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("statuses", T.MapType(T.StringType(), T.StringType())),
    T.StructField("done", T.BooleanType()),
    T.StructField("decided_at", T.TimestampType()),
])

STATE_SCHEMA = T.StructType([
    T.StructField("job_ids", T.StringType()),
    T.StructField("deadline_us", T.LongType()),
    T.StructField("observations", T.StringType()),
    T.StructField("emitted", T.BooleanType()),
])

_ACTIVE = set(backups.ACTIVE_STATES)


# How long observations wait for their request, and a decided request for stragglers.
UNREGISTERED_DAYS = 60


def registrations(requests: DataFrame, jobs: DataFrame, wait_seconds: int = backups.WAIT_SECONDS) -> DataFrame:
    """One registration event per request: its job list and deadline, at its request time."""
    pairs = backups.request_jobs(requests, jobs, wait_seconds)
    return pairs.groupBy("request_id", "requested_at", "deadline").agg(
        F.array_sort(F.collect_list("job_id")).alias("job_ids")).select(
        "request_id", F.lit("request").alias("kind"), F.col("requested_at").alias("event_time"),
        F.lit(None).cast("string").alias("job_id"), F.lit(None).cast("string").alias("state"),
        F.lit(None).cast("long").alias("seq"), "job_ids", "deadline")


def observation_events(states: DataFrame) -> DataFrame:
    """Job state observations as events."""
    return states.select(
        "request_id", F.lit("observation").alias("kind"), F.col("observed_at").alias("event_time"), "job_id",
        "state", "seq", F.lit(None).cast("array<string>").alias("job_ids"),
        F.lit(None).cast("timestamp").alias("deadline"))


def decide(job_ids: list[str], deadline_us: int, observations: list[list]) -> tuple[dict, int | None]:
    """Statuses at the decision time, and that time if reached before the deadline.

    ``observations`` holds ``[job_id, observed_us, seq, state]``. Returns the
    statuses and the early decision time, or the deadline statuses and None.
    """
    wanted = set(job_ids)
    seen = sorted({(o[1], o[2], o[0], o[3]) for o in observations if o[0] in wanted and o[1] <= deadline_us})
    latest: dict[str, str] = {}
    i = 0
    while i < len(seen):
        t = seen[i][0]
        while i < len(seen) and seen[i][0] == t:
            latest[seen[i][2]] = seen[i][3]
            i += 1
        if len(latest) == len(wanted) and not any(s in _ACTIVE for s in latest.values()):
            return {j: latest[j] for j in job_ids}, t
    return {j: latest.get(j, backups.UNKNOWN_STATE) for j in job_ids}, None


def _track(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    request_id = key[0]
    if state.exists:
        job_json, deadline_us, obs_json, emitted = state.get
        job_ids = json.loads(job_json) if job_json else None
        observations = json.loads(obs_json)
    else:
        job_ids, deadline_us, observations, emitted = None, None, [], False

    if state.hasTimedOut and (emitted or job_ids is None):
        state.remove()
        return
    for pdf in batches if not state.hasTimedOut else ():
        for rec in pdf.itertuples(index=False):
            if rec.kind == "request":
                job_ids = list(rec.job_ids)
                deadline_us = int(rec.deadline_us)
            elif rec.kind != "clock" and not emitted:
                observations.append([rec.job_id, int(rec.event_us), int(rec.seq), rec.state])
    watermark = state.getCurrentWatermarkMs()
    # Before the first watermark, only the observations tell the time.
    newest = max((o[1] // 1000 for o in observations), default=0)
    wake = max(watermark, newest, 0) + UNREGISTERED_DAYS * 86_400_000
    if job_ids is not None and not emitted:
        # A late observation can still change a decision until the watermark passes it.
        observations = [o for o in observations if o[1] <= deadline_us]
        statuses, t = decide(job_ids, deadline_us, observations)
        when = t if t is not None else deadline_us
        if when // 1000 < watermark:
            emitted, observations = True, []
            yield _row(request_id, statuses, t is not None, when)
        else:
            wake = when // 1000 + 1
    state.update((json.dumps(job_ids) if job_ids is not None else None, deadline_us, json.dumps(observations), emitted))
    state.setTimeoutTimestamp(max(wake, watermark + 1))


def _row(request_id: str, statuses: dict, done: bool, when_us: int) -> pd.DataFrame:
    return pd.DataFrame({"request_id": [request_id], "statuses": [statuses], "done": [done],
                         "decided_at": [pd.Timestamp(when_us * 1000, tz="UTC")]})


def track_completion(events: DataFrame, lateness: str = ALLOWED_LATENESS) -> DataFrame:
    """One row per request when it is decided: statuses, done, decided_at."""
    once = (events.withWatermark("event_time", lateness)
            .dropDuplicatesWithinWatermark(["kind", "request_id", "seq"])
            .select("request_id", "kind", "event_time", "job_id", "state", "seq", "job_ids",
                    F.unix_micros("event_time").alias("event_us"), F.unix_micros("deadline").alias("deadline_us")))
    return once.groupBy("request_id").applyInPandasWithState(
        _track, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)


def start_track_completion(events: DataFrame, out_path: str, checkpoint: str, available_now: bool = True
                           ) -> StreamingQuery:
    writer = (track_completion(events).writeStream.outputMode("append").format("parquet")
              .option("path", out_path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
