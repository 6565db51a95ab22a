"""Raw files with different headers, the registered raw table, and reloads of single files."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from keelson.session import fresh_path, unique_name
from keelson.sources import files, reloads, sinks, versions

OLD = "id,price,note\n1,5,a\n2,,\"x, y\"\n"
NEW = "note,id,discount\nb,3,9\n\"two\nlines\",4,\n"


def put(spark, folder: str, name: str, text: str) -> None:
    """Write a small made-up upload."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(text.encode()))
    out.close()


def test_values_follow_each_files_header(spark):
    folder = fresh_path(spark, "it's a landing")
    put(spark, folder, "a/old.csv", OLD)
    put(spark, folder, "b new.txt", "﻿" + NEW)
    put(spark, folder, "empty.csv", "")
    got = files.read_raw_csv(spark, folder, ["id", "price", "note"])
    assert sorted(map(tuple, got.collect())) == [("1", "5", "a", "a/old.csv"), ("2", None, "x, y", "a/old.csv"),
                                                 ("3", None, "b", "b new.txt"), ("4", None, "two\nlines", "b new.txt")]


def test_each_crawl_updates_the_table(spark):
    folder, table = fresh_path(spark, "it's a landing"), unique_name("crawled")
    put(spark, folder, "old.csv", OLD)
    types = {r.column_name: r.data_type for r in files.crawl(spark, folder, "raw", table).collect()}
    assert types == {"id": "int", "price": "int", "note": "string"}
    name = f"raw.{table}"
    assert spark.table(name).columns == ["id", "price", "note", "source_file"]
    put(spark, folder, "new.csv", NEW)
    assert spark.table(name).count() == 2  # unseen until the next crawl
    for _ in range(2):
        files.register_raw(spark, folder, "raw", table)
        assert spark.table(name).columns == ["id", "price", "note", "discount", "source_file"]
        assert {(r.id, r.price, r.discount) for r in spark.table(name).collect()} == {
            ("1", "5", None), ("2", None, None), ("3", None, "9"), ("4", None, None)}


SCHEMA = T.StructType([T.StructField("line", T.IntegerType()), T.StructField("source_file", T.StringType()),
                       T.StructField("order_date", T.StringType())])


@pytest.fixture()
def loaded(spark):
    path = fresh_path(spark, "reloaded")
    rows = [(1, "a", "2026-01-01"), (2, "a", "2026-01-02"), (3, "b", "2026-01-02"), (4, "b", None), (5, "a", None), (6, "b", "2026-01-03")]
    sinks.write_partitioned(spark.createDataFrame(rows, SCHEMA), path)
    return path


def read(spark, path: str) -> list[tuple]:
    return sorted(map(tuple, sinks.read_partitioned(spark, path, SCHEMA).collect()))


def test_a_reload_replaces_one_files_lines(spark, loaded):
    before = {f for f in spark.read.schema(SCHEMA).parquet(loaded).inputFiles() if "01-03" in f}
    new = spark.createDataFrame([(7, "a", "2026-01-02"), (8, "a", "2026-01-04")], SCHEMA)
    want = [(3, "b", "2026-01-02"), (4, "b", None), (6, "b", "2026-01-03"), (7, "a", "2026-01-02"), (8, "a", "2026-01-04")]
    for _ in range(2):
        touched = reloads.reload_files(new, loaded, SCHEMA)
        assert read(spark, loaded) == want
    assert set(touched) == {"2026-01-02", "2026-01-04"}
    assert before == {f for f in spark.read.schema(SCHEMA).parquet(loaded).inputFiles() if "01-03" in f}  # not rewritten
    reloads.reload_files(new.limit(0), loaded, SCHEMA, reloaded=new)
    assert read(spark, loaded) == want[:3]


def test_the_next_reload_finishes_a_broken_one(spark, loaded, monkeypatch):
    new = spark.createDataFrame([(7, "a", "2026-01-01")], SCHEMA)
    with monkeypatch.context() as m:
        m.setattr(reloads, "_apply", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            reloads.reload_files(new, loaded, SCHEMA)
    other = spark.createDataFrame([(9, "c", "2026-01-01")], SCHEMA)
    reloads.reload_files(other, loaded, SCHEMA)
    assert read(spark, loaded) == [(3, "b", "2026-01-02"), (4, "b", None), (6, "b", "2026-01-03"), (7, "a", "2026-01-01"), (9, "c", "2026-01-01")]
    assert versions.complete_versions(spark, f"{loaded}/_applied") == [1, 2]
