"""The task stream's versions: small writes for each batch, merges, and what they leave out."""

from __future__ import annotations

from pyspark.sql import functions as F

from keelson.operators import changes, requests
from keelson.session import fresh_path
from keelson.sources import versions
from keelson.sources.tables import load_table
from keelson.streaming import tasks


def keys(df) -> set:
    return {(r.user_id, r.task_id) for r in df.select(*changes.KEY).collect()}


def test_batches_write_their_changes_and_merges_drop_old_deletes(spark, sf01):
    snapshot, log = load_table(spark, sf01, "tasks"), load_table(spark, sf01, "request_envelopes")
    inbox, root, checkpoint = (fresh_path(spark, f"task-log-{name}") for name in ("in", "state", "checkpoint"))
    turns, last = 6, log.agg(F.max("seq")).first()[0]
    turn_of = F.least(F.floor((F.col("seq") + F.col("seq") * 37 % 40) * turns / last), F.lit(turns - 1))  # some arrive a little late
    for turn in range(turns):
        log.where(turn_of == turn).write.mode("append").parquet(inbox)
        query = tasks.start_task_maintenance(spark.readStream.schema(log.schema).parquet(inbox), snapshot, root, checkpoint, buckets=4, merge_every=2)
        query.awaitTermination()
        assert query.exception() is None
        if turn == 0:
            written = spark.read.parquet(versions.version_path(f"{root}/changes", 1))
            assert 0 < written.count() < snapshot.count() and versions.complete_versions(spark, root) == [0]
    assert versions.complete_versions(spark, root) == [0, 2, 4, 6]
    want = changes.apply_changes(snapshot, changes.change_log(requests.classify_requests(log)))
    got = tasks.current_snapshot(spark, root, 4)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_merging_forgets_old_deletes_only(spark):
    # Made-up state: a task deleted long ago, one deleted just now, and a live one.
    rows = [("u", "gone", 1, "delete", "2026-01-01"), ("u", "fresh", 2, "delete", "2026-02-01"), ("u", "live", 3, "update", "2026-02-01")]
    state = spark.createDataFrame(rows, "user_id string, task_id string, ord long, kind string, at string").selectExpr(
        "user_id", "task_id", "struct(ord, cast(at as timestamp) as v) as updated_at_v", "struct(ord, kind as v) as kind_v")
    assert keys(tasks.without_old_deletes(state)) == {("u", "fresh"), ("u", "live")}
