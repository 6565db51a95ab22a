"""Task request validation and keyed changes, against SQL or a sequential replay."""

from __future__ import annotations

import pytest

from keelson.functions.request_body import classify_body
from keelson.plans import tasks as plans
from frames import assert_same

CASES = [
    ("flatten_requests", plans.FLATTEN_REQUESTS_SQL),
    ("parse_request_bodies", plans.PARSE_REQUEST_BODIES_SQL),
    ("classify_requests", plans.CLASSIFIED_REQUESTS_SQL),
    ("rejected_requests", plans.REJECTED_REQUESTS_SQL),
    ("request_status_counts", plans.REQUEST_STATUS_COUNTS_SQL),
    ("task_activity_by_hour", plans.TASK_ACTIVITY_BY_HOUR_SQL),
    ("list_tasks", plans.LIST_TASKS_SQL),
    ("tasks_for_users", plans.TASKS_FOR_USERS_SQL),
    ("delete_tasks", plans.DELETE_TASKS_SQL),
    ("insert_tasks", plans.INSERT_TASKS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf01, duck01, name, sql):
    assert_same(getattr(plans, name)(spark, sf01), duck01, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, name, sql):
    assert_same(getattr(plans, name)(spark, odd), duck_odd, sql)


@pytest.mark.parametrize("body,want", [
    (None, ("empty", None, None)), ("", ("empty", None, None)), ("  ", ("invalid", None, None)),
    ("null", ("null", None, None)), ("[]", ("array", None, None)), ("5", ("number", None, None)),
    ('"x"', ("string", None, None)), ("true", ("boolean", None, None)), ("{broken", ("invalid", None, None)),
    ('{"taskDescription":"x"} trailing', ("invalid", None, None)), ("NaN", ("invalid", None, None)),
    ('{"taskDescription":"a","taskDescription":"b"}', ("object", "b", None)),
    ('{"taskDescription":5,"completed":"true"}', ("object", None, None)),
    ('{"completed":1}', ("object", None, None)), ('{"completed":false}', ("object", None, False)),
    (' {"taskDescription":"\\u00e9 ","completed":true}\n', ("object", "é ", True)),
    ('{"taskDescription":""}', ("object", "", None)),
])
def test_body_rules(body, want):
    assert classify_body(body) == want


def _sequential(con, start_from_tasks: bool, operations=("create", "update", "delete")):
    """Apply accepted changes one at a time in seq order to a dict snapshot."""
    table = {}
    if start_from_tasks:
        for r in con.execute("SELECT user_id, task_id, description, completed, created_at, updated_at "
                             "FROM tasks").fetchall():
            table[(r[0], r[1])] = {"description": r[2], "completed": r[3], "created_at": r[4], "updated_at": r[5]}
    log = con.execute("SELECT seq, operation, user_id, task_id, request_id, description, completed, ts FROM ("
                      + plans.CLASSIFY_REQUESTS_SQL + ") WHERE operation IN ('create', 'update', 'delete') "
                      "ORDER BY seq").fetchall()
    for seq, op, user, task, req, desc, done, ts in log:
        if op not in operations:
            continue
        if op == "create":
            table[(user, req)] = {"description": desc, "completed": False, "created_at": ts, "updated_at": ts}
        elif op == "delete":
            table.pop((user, task), None)
        else:
            row = table.setdefault((user, task), {"description": None, "completed": None, "created_at": None,
                                                  "updated_at": None})
            if desc is not None:
                row["description"] = desc
            if done is not None:
                row["completed"] = done
            row["updated_at"] = ts
    return table


def _as_table(df):
    from frames import _norm
    return {(r.user_id, r.task_id): {k: _norm(r[k], 6) for k in ("description", "completed", "created_at",
                                                                  "updated_at")} for r in df.collect()}


def _norm_table(t):
    from frames import _norm
    return {k: {f: _norm(v, 6) for f, v in row.items()} for k, row in t.items()}


@pytest.mark.parametrize("folder_fixture,duck_fixture", [("sf01", "duck01"), ("odd", "duck_odd")])
@pytest.mark.parametrize("name,from_tasks,ops", [
    ("apply_task_changes", True, ("create", "update", "delete")),
    ("rebuild_tasks_from_log", False, ("create", "update", "delete")),
    ("patch_tasks", True, ("update",)),
])
def test_changes_match_sequential_replay(spark, request, folder_fixture, duck_fixture, name, from_tasks, ops):
    folder = request.getfixturevalue(folder_fixture)
    con = request.getfixturevalue(duck_fixture)
    got = getattr(plans, name)(spark, folder)
    rows = got.collect()
    assert len(rows) == len({(r.user_id, r.task_id) for r in rows})
    assert _as_table(got) == _norm_table(_sequential(con, from_tasks, ops))


@pytest.mark.parametrize("name", ["insert_tasks", "patch_tasks", "delete_tasks", "apply_task_changes", "clean_edits"])
def test_each_body_is_parsed_once(spark, sf01, name):
    plan = getattr(plans, name)(spark, sf01)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_changes_do_not_depend_on_batching(spark, sf01):
    from keelson.operators import changes, requests
    from keelson.sources.tables import load_table
    classified = requests.classify_requests(load_table(spark, sf01, "request_envelopes"))
    tasks = load_table(spark, sf01, "tasks")
    log = changes.change_log(classified)
    whole = _as_table(changes.apply_changes(tasks, log))
    step = tasks
    for lo, hi in ((0, 700), (700, 1500), (1500, 10 ** 9)):
        step = changes.apply_changes(step, log.where((log.ord >= lo) & (log.ord < hi))).cache()
    assert _as_table(step) == whole


def test_process_task_requests_writes_new_version(spark, sf01):
    out = plans.process_task_requests(spark, sf01)
    assert _as_table(out) == _as_table(plans.apply_task_changes(spark, sf01))


def test_clean_edits_brute_force(spark, sf01, duck01):
    current = {(r[0], r[1]): r[2] for r in duck01.execute("SELECT user_id, task_id, description FROM tasks").fetchall()}
    edits = duck01.execute("SELECT seq, user_id, task_id, description FROM (" + plans.CLASSIFY_REQUESTS_SQL
                           + ") WHERE operation = 'update' AND description IS NOT NULL").fetchall()
    want = set()
    for seq, user, task, desc in edits:
        if current.get((user, task)) is not None and current[(user, task)] == desc:
            continue
        text = desc.strip().strip("﻿").strip()
        if text:
            want.add((seq, user, task, text))
    got = {(r.seq, r.user_id, r.task_id, r.description) for r in plans.clean_edits(spark, sf01).collect()}
    assert got == want


def test_user_summary_counts(spark, sf01):
    table = _as_table(plans.apply_task_changes(spark, sf01))
    want = {}
    for (user, _), row in table.items():
        t, d, o = want.get(user, (0, 0, 0))
        want[user] = (t + 1, d + (row["completed"] is True), o + (row["completed"] is not True))
    got = {r.user_id: (r.tasks, r.done, r.open) for r in plans.user_task_summary(spark, sf01).collect()}
    assert got == want


def test_approx_active_users_within_bound(spark, sf01, duck01):
    exact = {r[0]: (r[1], r[2]) for r in duck01.execute(plans.APPROX_ACTIVE_USERS_EXACT_SQL).fetchall()}
    got = {r.day: (r.requests, r.users_estimate) for r in plans.approx_active_users_daily(spark, sf01).collect()}
    assert set(got) == set(exact)
    for d, (n, users) in exact.items():
        assert got[d][0] == n
        assert abs(got[d][1] - users) <= 0.05 * users


def _replayed_versions(con) -> list[tuple]:
    """Versions from applying accepted changes one at a time."""
    versions, open_ = [], {}
    log = [(None, "base", u, t, d, c, made, at) for u, t, d, c, made, at in con.execute(
        "SELECT DISTINCT user_id, task_id, description, completed, created_at, updated_at FROM tasks").fetchall()]
    log += [(seq, op, user, req if op == "create" else task, desc, done, ts, ts) for seq, op, user, task, req, desc, done, ts in con.execute(
        "SELECT seq, operation, user_id, task_id, request_id, description, completed, ts FROM (" + plans.CLASSIFY_REQUESTS_SQL
        + ") WHERE operation IN ('create', 'update', 'delete') ORDER BY seq").fetchall()]
    counts = {}
    for seq, op, user, task, desc, done, made, at in log:
        key = (user, task)
        old = open_.pop(key, None)
        if old:
            old[-1] = at
        if op == "delete":
            continue
        if op == "update":
            before = old[4:7] if old else [None] * 3
            values = [before[0] if desc is None else desc, before[1] if done is None else done, before[2]]
        else:
            values = [desc, False if op == "create" else done, made]
        counts[key] = counts.get(key, 0) + 1
        open_[key] = [user, task, counts[key], seq, *values, at, None]
        versions.append(open_[key])
    return versions


@pytest.mark.parametrize("folder_fixture,duck_fixture", [("sf01", "duck01"), ("odd", "duck_odd")])
def test_history_matches_sequential_replay(spark, request, folder_fixture, duck_fixture):
    from frames import _norm, spark_rows
    folder = request.getfixturevalue(folder_fixture)
    got = spark_rows(plans.task_history(spark, folder))[1]
    assert sorted(got, key=str) == sorted((tuple(_norm(v, 6) for v in r) for r in _replayed_versions(request.getfixturevalue(duck_fixture))), key=str)


def test_one_task_with_most_changes(spark):
    # Made-up changes: one task is updated 3,000 times, deleted every 500th time, beside some quiet tasks.
    from pyspark.sql import functions as F
    from keelson.operators import changes
    ids = spark.range(3000).withColumn("hot", F.col("id") % 10 != 9)
    kind = F.when(F.col("id") % 500 == 300, "delete").otherwise("update")
    named = F.col("kind") == "delete"
    log = ids.select(F.lit("u").alias("user_id"), F.when(F.col("hot"), "t").otherwise(F.col("id").cast("string")).alias("task_id"), F.col("id").alias("ord"),
                     kind.alias("kind")).select("*", F.when(~named & (F.col("ord") % 7 == 0), F.col("ord").cast("string")).alias("description"))
    log = log.select("*", (named | F.col("description").isNotNull()).alias("has_description"), F.lit(None).cast("boolean").alias("completed"), named.alias("has_completed"),
                     F.lit(None).cast("timestamp").alias("created_at"), F.timestamp_seconds("ord").alias("updated_at"), F.timestamp_seconds("ord").alias("changed_at"))
    rows = changes.task_versions(None, log).where("task_id = 't'").orderBy("version").collect()
    text, version = None, 0
    hot = [i for i in range(3000) if i % 10 != 9]
    for i, later in zip(hot, [*hot[1:], None]):
        if i % 500 == 300:
            text = None
            continue
        text = str(i) if i % 7 == 0 else text
        row, version = rows[version], version + 1
        assert (row.version, row.seq, row.description) == (version, i, text)
        assert row.valid_to is None if later is None else row.valid_to.timestamp() == later
    assert len(rows) == version


def test_the_open_versions_are_the_snapshot(spark, sf01):
    from pyspark.sql import functions as F
    from keelson.operators import changes
    from keelson.session import fresh_path
    path = fresh_path(spark, "history")
    plans.task_history(spark, sf01).write.parquet(path)
    history, snapshot = spark.read.parquet(path), _as_table(plans.apply_task_changes(spark, sf01))
    assert _as_table(history.where("valid_to IS NULL").withColumnRenamed("valid_from", "updated_at")) == snapshot
    assert _as_table(changes.versions_at(history, F.lit("2030-01-01").cast("timestamp"))) == snapshot
