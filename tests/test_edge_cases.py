"""Edge cases on small rows built by the tests."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from keelson.operators import audit, backups, changes, orders, requests
from keelson.plans import order_loads
from keelson.session import unique_name
from keelson.sources import sinks

UTC = timezone.utc


def _ts(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def test_sample_order_file_loads_into_four_partitions_and_ranks_with_tie_break(spark, tmp_path):
    # The five-line sample upload: IDs look numeric but stay text.
    rows = [("1001", "501", "101", "2", "20.00", "2023-01-01"), ("1002", "502", "102", "1", "50.00", "2023-01-02"),
            ("1003", "503", "103", "3", "15.00", "2023-01-02"), ("1004", "504", "104", "5", "10.00", "2023-02-10"),
            ("1005", "501", "105", "1", "99.99", "2023-02-11")]
    raw = spark.createDataFrame(rows, "order_id string, customer_id string, product_id string, quantity string, "
                                      "price string, order_date string")
    path = str(tmp_path / "processed")
    count, name = order_loads.run_etl(raw, path, unique_name("sample_orders"))
    assert count == 5
    assert sorted(r.order_date for r in spark.sql(f"SHOW PARTITIONS {name}").select(
        F.regexp_extract("partition", "=(.*)", 1).alias("order_date")).collect()) == [
        "2023-01-01", "2023-01-02", "2023-02-10", "2023-02-11"]
    totals = sorted(r.total_price for r in spark.table(name).collect())
    assert totals == sorted([40.0, 50.0, 45.0, 50.0, 99.99])
    top = [(r.rank, r.customer_id, round(r.total_spent, 2))
           for r in orders.top_spenders(orders.spend_by(spark.table(name))).collect()]
    assert top == [(1, "501", 139.99), (2, "502", 50.0), (3, "504", 50.0), (4, "503", 45.0)]
    assert {f.name: f.dataType.simpleString() for f in spark.table(name).schema.fields}["customer_id"] == "string"


def test_unparseable_date_lands_in_the_null_partition(spark, tmp_path):
    raw = spark.createDataFrame([("1", "c", "p", "1", "2.5", "2025/03/05")],
                                "order_id string, customer_id string, product_id string, quantity string, "
                                "price string, order_date string")
    path = str(tmp_path / "processed")
    sinks.write_partitioned(orders.type_orders(raw), path)
    back = sinks.read_partitioned(spark, path, order_loads.LOADED_SCHEMA).collect()
    assert len(back) == 1 and back[0].order_date is None and back[0].total_price == 2.5


def test_customer_with_only_null_totals_ranks_last(spark):
    spend = spark.createDataFrame([("a", None), ("b", 1.0), ("c", 0.5)], "customer_id string, total_spent double")
    assert [r.customer_id for r in orders.top_spenders(spend).collect()] == ["b", "c", "a"]


def test_lookback_boundaries_and_empty_resource_filter(spark):
    as_of = _ts("2026-03-15 11:00:00")
    rows = [("edge-out", "v", "r", as_of - timedelta(hours=26)), ("edge-in", "v", "r", as_of),
            ("inside", "v", "q", as_of - timedelta(hours=25, minutes=59)), ("no-time", "v", "r", None)]
    jobs = spark.createDataFrame(rows, "job_id string, vault string, resource_id string, created_at timestamp")
    assert {r.job_id for r in audit.within_lookback(jobs, as_of).collect()} == {"edge-in", "inside"}
    assert audit.scope_jobs(jobs, "v", "").count() == 4
    assert audit.scope_jobs(jobs, "v", "q").count() == 1


def test_daily_replay_reports_silent_days(spark):
    from datetime import date
    jobs = spark.createDataFrame([("j1", "v", "r", _ts("2026-01-02 09:30:00"), "COMPLETED")],
                                 "job_id string, vault string, resource_id string, created_at timestamp, state string")
    expected = spark.createDataFrame([("r",), ("silent",)], "resource_id string")
    got = {(r.run_date, r.resource_id): (r.checked_jobs, r.ok)
           for r in audit.verify_daily(jobs, expected, date(2026, 1, 1), date(2026, 1, 3)).collect()}
    assert len(got) == 6
    assert got[(date(2026, 1, 2), "r")] == (1, True)
    assert got[(date(2026, 1, 3), "r")] == (1, True)
    assert got[(date(2026, 1, 1), "r")] == (0, False)
    assert all(v == (0, False) for k, v in got.items() if k[1] == "silent")


def test_tag_rule_is_exact(spark):
    rows = [("a", "EBS", {"Backup": "Yes"}), ("b", "EBS", {"Backup": "yes"}), ("c", "EBS", {"backup": "Yes"}),
            ("d", "EBS", {"Backup": "Yes "}), ("e", "EBS", None), ("f", "EBS", {}), ("g", "EBS", {"Backup": "No"})]
    res = spark.createDataFrame(rows, "resource_id string, resource_type string, tags map<string,string>")
    assert {r.resource_id for r in backups.select_by_tag(res).collect()} == {"a"}
    assert {r.resource_id for r in backups.tag_near_misses(res).collect()} == {"b", "c", "d"}


def test_request_expansion_fallback_and_repeats(spark):
    t = _ts("2026-02-14 09:00:00")
    rows = [("r1", t, "v", None), ("r2", t, "v", []), ("r3", t, "v", ["x", "x", ""]), ("r3", t, "v", ["x", "x", ""])]
    reqs = spark.createDataFrame(rows, "request_id string, requested_at timestamp, vault string, "
                                       "resource_arns array<string>")
    got = sorted((r.request_id, r.position, r.resource_id, r.selection)
                 for r in backups.expand_requests(reqs).collect())
    assert got == sorted([("r1", None, None, "Tag"), ("r2", None, None, "Tag"), ("r3", 0, "x", "Explicit"),
                          ("r3", 1, "x", "Explicit"), ("r3", 2, "", "Explicit")])
    manifest = {(r.request_id, r.position): r for r in backups.job_manifest(backups.expand_requests(reqs)).collect()}
    assert manifest[("r1", None)].selection_name == "on-demand-20260214T090000Z"
    assert manifest[("r1", None)].recovery_point_tags["Selection"] == "Tag"
    assert manifest[("r3", 0)].recovery_point_tags == {"TriggeredBy": "Lambda", "Selection": "Explicit"}


def test_completion_counts_failures_as_done_and_unobserved_as_unknown(spark):
    t = _ts("2026-02-14 09:00:00")
    reqs = spark.createDataFrame([("q1", t, "v", ["a"]), ("q2", t, "v", ["b", "c"])],
                                 "request_id string, requested_at timestamp, vault string, resource_arns array<string>")
    jobs = spark.createDataFrame([("q1", "j1"), ("q2", "j2"), ("q2", "j3")], "request_id string, job_id string")
    states = spark.createDataFrame([("q1", "j1", "FAILED", 1, t + timedelta(seconds=10)),
                                    ("q2", "j2", "COMPLETED", 2, t + timedelta(seconds=10)),
                                    ("q2", "j2", "RUNNING", 3, t + timedelta(seconds=400))],
                                   "request_id string, job_id string, state string, seq long, observed_at timestamp")
    status = backups.status_as_of(backups.request_jobs(reqs, jobs), states)
    done = {r.request_id: (dict(r.statuses), r.done, r.succeeded) for r in backups.completion(status).collect()}
    assert done == {"q1": ({"j1": "FAILED"}, True, False),
                    "q2": ({"j2": "COMPLETED", "j3": "UNKNOWN"}, False, False)}


def _envelope(seq, method=None, path=None, sub="u1", body=None, task=None, top_method=None, request_id=None):
    claims = {"sub": sub} if sub is not None else {}
    return ({"requestId": request_id or f"req-{seq}", "http": {"method": method, "path": path},
             "authorizer": {"jwt": {"claims": claims}}}, top_method, None, {"taskId": task} if task else None,
            body, seq, _ts("2026-02-14 10:00:00") + timedelta(seconds=seq))


ENVELOPE_SCHEMA = ("requestContext struct<requestId:string,http:struct<method:string,path:string>,"
                   "authorizer:struct<jwt:struct<claims:map<string,string>>>>, httpMethod string, path string, "
                   "pathParameters map<string,string>, body string, seq bigint, ts timestamp")


def test_handler_rules_on_tricky_requests(spark):
    # Made-up request log for the test.
    rows = [
        _envelope(1, "OPTIONS", "/tasks", sub=None),
        _envelope(2, "POST", "/tasks", sub=None, body="{broken"),
        _envelope(3, "POST", "/tasks", body='{"taskDescription":""}'),
        _envelope(4, "PUT", "/tasks/t1", body='{"taskDescription":""}'),
        _envelope(5, "PUT", "/tasks/t1", body='{"completed":"true"}'),
        _envelope(6, "PUT", "/tasks/t1", body='{"completed":false}'),
        _envelope(7, "DELETE", "/tasks/missing"),
        _envelope(8, "POST", "/tasks", body="null"),
        _envelope(9, "PUT", None, body='{"completed":true}'),
        _envelope(10, "get", "/tasks"),
        _envelope(11, "", "", top_method="DELETE"),
        _envelope(12, "PUT", "/tasks/", body='{"completed":true}'),
        _envelope(13, "PATCH", "/tasks/t1?x=1"),
        _envelope(14, "POST", "/tasks", body='{"taskDescription":"a","taskDescription":"b"} '),
        _envelope(15, "POST", "/tasks", body='{"taskDescription":"x"} trailing'),
    ]
    env = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    got = {r.seq: (r.status, r.operation, r.reason) for r in requests.classify_requests(env).collect()}
    assert got[1][0] == 204
    assert got[2] == (401, None, "Unauthorized")
    assert got[3] == (400, None, "taskDescription is required (string)")
    assert got[4] == (200, "update", None)
    assert got[5] == (400, None, "Provide taskDescription and/or completed to update")
    assert got[6] == (200, "update", None)
    assert got[7] == (204, "delete", None)
    assert got[8] == (500, None, "Internal Server Error")
    assert got[9] == (500, None, "Internal Server Error")
    assert got[10] == (400, None, "Unsupported route: get /tasks")
    assert got[11] == (500, None, "Internal Server Error")
    assert got[12] == (400, None, "taskId required in path")
    assert got[13] == (400, None, "Unsupported route: PATCH /tasks/t1?x=1")
    assert got[14] == (201, "create", None)
    assert got[15] == (400, None, "Invalid JSON body")


def test_update_after_delete_makes_a_fresh_row(spark):
    # Made-up snapshot and request log for the test.
    tasks = spark.createDataFrame([("u1", "t1", "old", True, _ts("2026-01-01 00:00:00"), _ts("2026-01-01 00:00:00"))],
                                  "user_id string, task_id string, description string, completed boolean, "
                                  "created_at timestamp, updated_at timestamp")
    env = spark.createDataFrame([_envelope(1, "PUT", "/tasks/t1", body='{"taskDescription":"new"}'),
                                 _envelope(2, "DELETE", "/tasks/t1"),
                                 _envelope(3, "PUT", "/tasks/t1", body='{"completed":false}'),
                                 _envelope(4, "PUT", "/tasks/t2", body='{"completed":true}'),
                                 _envelope(5, "DELETE", "/tasks/none")], ENVELOPE_SCHEMA)
    out = {(r.user_id, r.task_id): r for r in
           changes.apply_changes(tasks, changes.change_log(requests.classify_requests(env))).collect()}
    assert set(out) == {("u1", "t1"), ("u1", "t2")}
    t1 = out[("u1", "t1")]
    assert (t1.description, t1.completed, t1.created_at) == (None, False, None)
    t2 = out[("u1", "t2")]
    assert (t2.description, t2.completed, t2.created_at) == (None, True, None)


def test_listing_puts_missing_creation_times_last(spark):
    rows = [("u", "b", None), ("u", "a", _ts("2026-01-01 00:00:00")), ("u", "c", _ts("2026-01-02 00:00:00")),
            ("v", "z", None)]
    tasks = spark.createDataFrame(rows, "user_id string, task_id string, created_at timestamp") \
        .withColumn("description", F.lit(None).cast("string")).withColumn("completed", F.lit(None).cast("boolean"))
    got = sorted((r.user_id, r.position, r.task_id) for r in changes.list_tasks(tasks).collect())
    assert got == [("u", 1, "c"), ("u", 2, "a"), ("u", 3, "b"), ("v", 1, "z")]


def test_casts_reject_unicode_line_ends_after_the_value(spark):
    from keelson.functions.casts import is_blank, to_date_key, to_double, to_int
    ends = ["\u0085", "\u2028", "\u2029"]
    df = spark.createDataFrame([("12" + e, "2025-03" + e, e) for e in ends], "n string, d string, b string")
    for row in df.select(to_int("n"), to_double("n"), to_date_key("d"), is_blank("b")).collect():
        assert tuple(row) == (None, None, None, False)
