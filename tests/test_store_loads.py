"""Loads that follow one another on one store: no row is lost and untouched files stay."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipshape.operators.compare import compare_rows
from shipshape.operators.mapping import ColumnMap
from shipshape.operators.reconcile import column_pairs
from shipshape.plans.jobs import STATE, TableSpec, run_table_load
from shipshape.sources.store import ConcurrentChange, TableStore
from shipshape.streaming.incremental import IncrementalStream

# A made-up table whose rows are told apart by region and number together.
SCHEMA = T.StructType([T.StructField("region", T.StringType()), T.StructField("no", T.LongType()), T.StructField("v", T.StringType()),
                       T.StructField("ver", T.LongType()), T.StructField("at", T.TimestampNTZType())])
MAPPING = [ColumnMap(1, "region", "region", "VARCHAR2(9)", "NVARCHAR(9)", True), ColumnMap(2, "no", "no", "NUMBER", "BIGINT", True),
           ColumnMap(3, "v", "v", "VARCHAR2(9)", "NVARCHAR(9)", True), ColumnMap(4, "ver", "ver", "NUMBER", "BIGINT", True)]
SPEC = TableSpec("src", "tgt", ("region", "no"), version="ver", change_time="at")
STATE_COLUMNS = ("source_table string, last_scn bigint, last_success_ts timestamp_ntz, last_mode string, last_run_status string, "
                 "last_error string, last_rows_read bigint, last_rows_updated bigint, last_duplicates_skipped bigint, "
                 "last_failed_rows bigint, last_row_count bigint, last_message string, updated_at timestamp_ntz")


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, n)


def source(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMA)


@pytest.fixture
def store(spark, tmp_path):
    """A target of ten files, each with ten neighbouring numbers of region 'a'."""
    store = TableStore(spark, str(tmp_path / "store"))
    rows = spark.range(100).selectExpr("'a' AS region", "id AS no", "'old' AS v", "0L AS ver")
    rows.repartitionByRange(10, "no").write.parquet(str(tmp_path / "tgt"))
    store.register({"tgt": str(tmp_path / "tgt")})
    store.publish({STATE: spark.createDataFrame([], STATE_COLUMNS)})
    return store


def load(store, mode, *rows, run="run"):
    return run_table_load(store, SPEC, source(store.spark, *rows), MAPPING, mode, run).metrics


def values(store):
    return {(r["region"], r["no"]): r["v"] for r in store.read("tgt").collect()}


def test_upsert_rewrites_only_the_folders_of_its_keys(store):
    m = load(store, "upsert", ("a", 3, "new", 1, day(1)), ("b", 3, "added", 1, day(1)), (None, 3, "lost", 1, day(1)))
    assert (m["rows_inserted"], m["rows_updated"], m["rows_skipped"]) == (1, 1, 1)
    assert values(store) == {("a", n): "old" for n in range(100)} | {("a", 3): "new", ("b", 3): "added"}
    before = set(store.current("tgt")["paths"])
    load(store, "upsert", ("a", 4, "next", 2, day(2)), run="second")
    assert len(before - set(store.current("tgt")["paths"])) == 1 and len(before) > 30
    assert values(store)[("a", 4)] == "next" and store.read("tgt").count() == 101


@pytest.mark.parametrize("mode", ["append", "window"])
def test_added_rows_leave_every_file_in_place(store, mode):
    before = set(store.read("tgt").inputFiles())
    load(store, mode, ("b", 1, "new", 1, day(1)))
    assert before < set(store.read("tgt").inputFiles())
    assert values(store)[("b", 1)] == "new" and store.read("tgt").count() == 101


def test_reload_replaces_all_rows(store):
    load(store, "truncate", ("a", 1, "x", 1, day(1)), ("b", 1, "y", 1, day(1)))
    assert values(store) == {("a", 1): "x", ("b", 1): "y"}


def test_append_leaves_newer_versions_to_the_next_increment(store):
    rows = [("a", 1, "newer", 7, day(1)), ("b", 1, "first", 1, day(1)), ("b", 1, "second", 5, day(2))]
    load(store, "append", *rows)
    assert values(store)[("a", 1)] == "old" and values(store)[("b", 1)] == "first"
    load(store, "incremental", *rows, run="second")
    assert values(store)[("a", 1)] == "newer" and values(store)[("b", 1)] == "second"
    assert load(store, "incremental", *rows, run="third")["rows_read"] == 0


def test_window_follows_its_own_watermark_after_other_loads(store):
    rows = [("b", 1, "one", 1, day(1))]
    load(store, "upsert", *rows)
    rows += [("b", 2, "two", 2, day(2))]
    assert load(store, "window_upsert", *rows, run="second")["rows_read"] == 2
    rows += [("b", 3, "three", 3, day(3))]
    assert load(store, "window", *rows, run="third")["rows_read"] == 1
    assert store.read("tgt").where("region = 'b'").count() == 3


def test_stream_keeps_what_other_loads_add_and_restores_rows_after_a_tie(store, tmp_path):
    files = str(tmp_path / "files")

    def arrive(*rows):
        source(store.spark, *rows).coalesce(1).write.mode("append").parquet(files)
        IncrementalStream(store, SPEC, MAPPING, SCHEMA, files).run()
        return {n: set(store.current(n)["paths"]) for n in ("tgt", "_stream_best/src")}

    arrive(("a", 1, "s1", 1, day(1)), ("a", 2, "s1", 1, day(1)))
    load(store, "append", ("c", 1, "batch", 1, day(1)))
    arrive(("a", 1, "tie", 1, day(1)), ("a", 2, "s2", 2, day(2)))
    assert values(store) == {("a", n): "old" for n in range(100)} | {("a", 2): "s2", ("c", 1): "batch"}
    assert store.read("tgt").count() == 101
    before = arrive(("a", 5, "s1", 1, day(1)))
    for n in range(2, 5):  # one key a batch: each reads and writes one folder of each table
        after = arrive(("a", 5, f"s{n}", n, day(n)))
        assert all(len(before[t] - after[t]) == 1 for t in before)
        before = after


def test_a_table_changed_meanwhile_is_not_overwritten(store):
    read_at = store.latest_commit()
    mine = store.replaced("tgt", store.read("tgt").limit(1))
    load(store, "append", ("b", 1, "theirs", 1, day(1)))
    with pytest.raises(ConcurrentChange):
        store.commit({"tgt": mine}, read_at=read_at)
    assert store.read("tgt").count() == 101


def test_added_column_is_null_in_old_rows_and_files_stay(store):
    files = store.read("tgt").inputFiles()
    store.commit({"tgt": store.with_columns_added("tgt", [T.StructField("extra", T.LongType())])})
    assert store.read("tgt").inputFiles() == files
    assert store.read("tgt").where(F.col("extra").isNull()).count() == 100
    load(store, "upsert", ("a", 3, "new", 1, day(1)))
    assert store.read("tgt").columns[-1] == "extra" and store.read("tgt").count() == 100


def test_rows_are_compared_by_several_key_columns(spark):
    src = source(spark, ("a", 1, "x", 1, None), ("b", 1, "y", 1, None), ("c", 1, "z", 1, None))
    tgt = source(spark, ("a", 1, "x", 1, None), ("b", 1, "other", 1, None))
    for size in (None, 3):
        got = compare_rows(src, tgt, column_pairs(src, tgt, MAPPING), ["region", "no"], "ver", size).collect()
        assert {r["region"]: (r["status"], r["mismatched_columns"]) for r in got} == {
            "a": ("match", []), "b": ("mismatch", ["v"]), "c": ("missing", [])}
