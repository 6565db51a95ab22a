"""Completion tracking when observations arrive long before their request."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from keelson.session import fresh_path
from keelson.streaming import completion

START = datetime(2026, 2, 1, 9, tzinfo=timezone.utc)


def test_an_observation_waits_for_its_request(spark):
    # Made-up events: r1's only job is seen 12 days before r1 is registered, in the stream's first batch.
    observed = [("r1", "observation", START, "j1", "COMPLETED", 1, None, None),
                ("r2", "observation", START + timedelta(days=11), "j2", "RUNNING", 2, None, None)]
    asked = START + timedelta(days=12)
    registered = [("r1", "request", asked, None, None, None, ["j1"], asked + timedelta(seconds=300))]
    clock = [("", "clock", START + timedelta(days=13), None, None, None, None, None)]
    inbox, out, checkpoint = (fresh_path(spark, f"completion-{name}") for name in ("in", "out", "checkpoint"))
    for rows in (observed, registered, clock):
        spark.createDataFrame(rows, completion.EVENT_SCHEMA).write.mode("append").parquet(inbox)
        query = completion.start_track_completion(spark.readStream.schema(completion.EVENT_SCHEMA).parquet(inbox), out, checkpoint)
        query.awaitTermination()
    assert [(r.request_id, r.statuses, r.done) for r in spark.read.parquet(out).collect()] == [("r1", {"j1": "COMPLETED"}, True)]
