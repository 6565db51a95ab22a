"""Property tests: keyed changes against a one-at-a-time model, purge laws."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from keelson.operators import backups, changes

T0 = datetime(2026, 2, 1, tzinfo=timezone.utc)
KEYS = [("u1", "a"), ("u1", "b"), ("u2", "a")]

change = st.tuples(
    st.sampled_from(["create", "update", "delete"]),
    st.sampled_from(range(len(KEYS))),
    st.one_of(st.none(), st.sampled_from(["", "x", " y "])),
    st.one_of(st.none(), st.booleans()),
)


def _model(snapshot, log):
    table = {k: dict(v) for k, v in snapshot.items()}
    for seq, (op, key, desc, done) in sorted(log.items()):
        ts = T0 + timedelta(seconds=seq)
        if op == "create":
            table[key] = {"description": desc or "new", "completed": False, "created_at": ts, "updated_at": ts}
        elif op == "delete":
            table.pop(key, None)
        else:
            row = table.setdefault(key, {"description": None, "completed": None, "created_at": None,
                                         "updated_at": None})
            if desc is not None:
                row["description"] = desc
            if done is not None:
                row["completed"] = done
            row["updated_at"] = ts
    return table


def _log_rows(log):
    rows = []
    for seq, (op, key, desc, done) in log.items():
        user, task = key
        if op == "update" and desc is None and done is None:
            continue
        ts = T0 + timedelta(seconds=seq)
        description = {"create": desc or "new", "update": desc, "delete": None}[op]
        completed = {"create": False, "update": done, "delete": None}[op]
        rows.append((user, task, seq, op, description, op != "update" or desc is not None, completed,
                     op != "update" or done is not None, ts if op == "create" else None,
                     ts if op != "delete" else None))
    return rows


CHANGE_SCHEMA = ("user_id string, task_id string, ord bigint, kind string, description string, "
                 "has_description boolean, completed boolean, has_completed boolean, created_at timestamp, "
                 "updated_at timestamp")
TASK_SCHEMA = ("user_id string, task_id string, description string, completed boolean, created_at timestamp, "
               "updated_at timestamp")


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ops=st.lists(change, min_size=1, max_size=12), cuts=st.lists(st.integers(0, 12), max_size=3),
       repeat=st.integers(0, 11))
def test_folding_in_batches_equals_one_at_a_time(spark, ops, cuts, repeat):
    log = {i: op for i, op in enumerate(ops)}
    # Rows with an update that supplies nothing are rejected before they reach the log.
    log = {s: o for s, o in log.items() if not (o[0] == "update" and o[2] is None and o[3] is None)}
    log = {s: (o[0], KEYS[o[1]], o[2], o[3]) for s, o in log.items()}
    snapshot = {KEYS[0]: {"description": "old", "completed": True, "created_at": T0 - timedelta(days=1),
                          "updated_at": T0 - timedelta(days=1)}}
    want = _model(snapshot, log)

    tasks = spark.createDataFrame([(k[0], k[1], *v.values()) for k, v in snapshot.items()], TASK_SCHEMA)
    state = changes.fold_versions(changes.field_versions(changes.snapshot_rows(tasks)))
    rows = _log_rows(log)
    bounds = sorted(set([0, len(rows), *[min(c, len(rows)) for c in cuts]]))
    batches = [rows[a:b] for a, b in zip(bounds, bounds[1:])]
    if rows:
        batches.append([rows[repeat % len(rows)]])  # a repeated delivery after the rest
    for batch in batches:
        delta = changes.field_versions(spark.createDataFrame(batch, CHANGE_SCHEMA))
        state = changes.fold_versions(state.unionByName(delta)).cache()
    got = {(r.user_id, r.task_id): {"description": r.description, "completed": r.completed,
                                    "created_at": r.created_at, "updated_at": r.updated_at}
           for r in changes.current_rows(state).collect()}
    # The session renders timestamps in UTC without a zone.
    naive = {k: {f: (v.replace(tzinfo=None) if isinstance(v, datetime) else v) for f, v in row.items()}
             for k, row in want.items()}
    assert got == naive


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(parents=st.lists(st.tuples(st.sampled_from(["p1", "p2", "p3"]), st.sampled_from(["keep", "drop"])),
                        max_size=5),
       children=st.lists(st.sampled_from(["p1", "p2", "p3", "p9"]), max_size=8))
def test_purge_removed_and_kept_partition_the_input(spark, parents, children):
    plans = spark.createDataFrame(parents, "plan_id string, plan_name string").where("plan_name = 'drop'")
    sel = spark.createDataFrame([(f"s{i}", p) for i, p in enumerate(children)], "selection_id string, plan_id string")
    removed, kept = backups.cascade_purge(sel, plans, "plan_id")
    r = {x.selection_id for x in removed.collect()}
    k = {x.selection_id for x in kept.collect()}
    assert r.isdisjoint(k) and r | k == {f"s{i}" for i in range(len(children))}
    dropped = {p for p, n in parents if n == "drop"}
    assert r == {f"s{i}" for i, p in enumerate(children) if p in dropped}
