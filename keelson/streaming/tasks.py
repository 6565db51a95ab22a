"""Keeping the task snapshot current as requests stream in.

The snapshot is kept as a folded state: per key, the latest ``(seq, value)``
of every field (see :func:`keelson.operators.changes.fold_versions`). Each
micro-batch classifies its requests, folds their accepted changes and writes
only those, as a version named by the batch ID. A snapshot is the newest whole
state with the changes after it folded in. Every so many versions the changes
are merged into a new whole state. A replayed batch rewrites its own version
and never what it reads. Because folding is order-insensitive and idempotent, late rows
(a lower seq after higher ones) and repeated deliveries land exactly as if
the log had been applied one request at a time in seq order.

A deleted key leaves the state at the first merge after late requests can no
longer concern it. The run that wrote a version also removes it, once two newer
whole states exist; versions of earlier runs stay.

Whole states are Parquet tables bucketed by ``(user_id, task_id)``, so
the merge shuffles only the micro-batch's changes, never the whole state.
The bucket count is fixed for a state folder: keep it unchanged across
restarts of the same stream.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keelson.operators import changes, requests
from keelson.session import shared_dir
from keelson.sources import versions

STATE_DATABASE = "keelson_state"
STATE_BUCKETS = 64
MERGE_EVERY = 20  # versions
LATE_REQUESTS = "1 day"  # how long after a delete an earlier change of its key may still arrive


def _state_ddl(state: DataFrame | None = None) -> str:
    fields = (state.schema.fields if state is not None else None)
    if fields is None:
        return ("`user_id` string, `task_id` string, `description_v` struct<ord:bigint,v:string>, "
                "`completed_v` struct<ord:bigint,v:boolean>, `created_at_v` struct<ord:bigint,v:timestamp>, "
                "`updated_at_v` struct<ord:bigint,v:timestamp>, `kind_v` struct<ord:bigint,v:string>")
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)


def _table(state_root: str, version: int) -> str:
    tag = hashlib.sha1(state_root.encode()).hexdigest()[:12]
    return f"{STATE_DATABASE}.tasks_{tag}_v{version}"


def _database(spark: SparkSession) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {STATE_DATABASE} LOCATION '{shared_dir(spark)}/{STATE_DATABASE}.db'")


def write_state(state: DataFrame, state_root: str, version: int, buckets: int = STATE_BUCKETS) -> None:
    """Write one state version as a Parquet table bucketed and sorted by the key."""
    _database(state.sparkSession)
    (state.write.mode("overwrite").bucketBy(buckets, *changes.KEY).sortBy(*changes.KEY)
     .option("path", versions.version_path(state_root, version)).saveAsTable(_table(state_root, version)))


def read_state(spark: SparkSession, state_root: str, version: int, buckets: int = STATE_BUCKETS) -> DataFrame:
    """Read one state version, declaring its buckets (also after a restart in a new session)."""
    _database(spark)
    name = _table(state_root, version)
    keys = ", ".join(changes.KEY)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_state_ddl()}) USING parquet CLUSTERED BY ({keys}) "
              f"SORTED BY ({keys}) INTO {buckets} BUCKETS "
              f"LOCATION '{versions.version_path(state_root, version)}'")
    return spark.table(name)


def initial_state(tasks: DataFrame) -> DataFrame:
    """The folded state of a plain snapshot."""
    return changes.fold_versions(changes.field_versions(changes.snapshot_rows(tasks)))


def batch_delta(envelopes: DataFrame, buckets: int = STATE_BUCKETS) -> DataFrame:
    """The folded accepted changes of one batch, hash-partitioned like the state's buckets.

    One exchange on the key into the bucket count serves both the fold and
    the join with the bucketed state.
    """
    rows = changes.field_versions(changes.change_log(requests.classify_requests(envelopes)))
    return changes.fold_versions(rows.repartition(buckets, *changes.KEY))


def fold_batch(state: DataFrame, envelopes: DataFrame, buckets: int = STATE_BUCKETS) -> DataFrame:
    """Merge one batch of request envelopes into a state."""
    return changes.merge_states(state, batch_delta(envelopes, buckets))


def _changes(state_root: str) -> str:
    return f"{state_root}/changes"


def state_at(spark: SparkSession, state_root: str, version: int, buckets: int = STATE_BUCKETS) -> DataFrame:
    """The folded state at one version: the last whole state before it and all changes since."""
    whole = versions.latest_before(spark, state_root, version + 1)
    if whole is None:
        raise FileNotFoundError(f"no complete snapshot version under {state_root}")
    state = read_state(spark, state_root, whole, buckets)
    later = [v for v in versions.complete_versions(spark, _changes(state_root)) if whole < v <= version]
    if not later:
        return state
    delta = spark.read.parquet(*(versions.version_path(_changes(state_root), v) for v in later))
    return changes.merge_states(state, changes.fold_versions(delta.repartition(buckets, *changes.KEY)))


def without_old_deletes(state: DataFrame, late: str = LATE_REQUESTS) -> DataFrame:
    """The state without keys deleted so long before the newest change that no earlier change can arrive."""
    newest = state.agg(F.max("updated_at_v.v")).first()[0]
    old = (F.col("kind_v.v") == "delete") & (F.col("updated_at_v.v") < F.lit(newest) - F.expr(f"INTERVAL {late}"))
    return state.where(~F.coalesce(old, F.lit(False)))


def start_task_maintenance(envelopes: DataFrame, tasks: DataFrame, state_root: str, checkpoint: str, available_now: bool = True,
                           buckets: int = STATE_BUCKETS, merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Maintain versioned snapshots of the task table under ``state_root``."""
    own: list[str] = []  # folders of this run, by version

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = batch_id + 1
        if versions.latest_before(spark, state_root, version) is None:
            write_state(initial_state(tasks), state_root, 0, buckets)
        path = versions.version_path(_changes(state_root), version)
        rows = changes.field_versions(changes.change_log(requests.classify_requests(batch)))
        changes.fold_versions(rows).write.mode("overwrite").parquet(path)
        own.append(path)
        if version % merge_every == 0:
            before = versions.latest_before(spark, state_root, version)
            write_state(without_old_deletes(state_at(spark, state_root, version, buckets)), state_root, version, buckets)
            for old in [p for p in own if int(p.rsplit("=", 1)[1]) < before]:
                versions.delete_own(spark, old)
                own.remove(old)
            own.append(versions.version_path(state_root, version))

    writer = envelopes.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_snapshot(spark: SparkSession, state_root: str, buckets: int = STATE_BUCKETS) -> DataFrame:
    """The task rows of the newest complete version."""
    done = versions.complete_versions(spark, state_root) + versions.complete_versions(spark, _changes(state_root))
    return changes.current_rows(state_at(spark, state_root, max(done, default=0), buckets))
