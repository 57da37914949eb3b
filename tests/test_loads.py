"""Loads on small made-up tables against a plain-Python statement of each load."""

from __future__ import annotations

from pyspark.sql import types as T

from shipshape.operators import load as L
from shipshape.operators.conform import conform
from shipshape.operators.mapping import ColumnMap

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType()),
                       T.StructField("ver", T.LongType())])
TARGET = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType()),
                       T.StructField("ver", T.LongType()), T.StructField("loaded_at", T.StringType())])
# Made-up rows: a key in several versions, an exact repeat, a tie at the top version,
# a NULL key, NULL values that must overwrite, and target keys repeated or missing.
SOURCE_ROWS = [(1, "a", 1), (1, "b", 2), (2, "c", 5), (2, "c", 5), (3, "x", 7), (3, "y", 7), (None, "n", 9),
               (4, None, 3), (5, "e", 1), (6, "f", 1), (6, "g", 1), (6, "h", 2)]
TARGET_ROWS = [(1, "old", 0, "t1"), (2, "old", 0, "t2"), (2, "old2", 0, "t3"), (4, "keep", 0, "t4"),
               (None, "nullkey", 0, "t5"), (9, "only", 0, "t6")]


def choose(rows, highest=True):
    by_key = {}
    for r in rows:
        if r[0] is not None:
            by_key.setdefault(r[0], set()).add(r)
    out = {}
    for k, rs in by_key.items():
        v = max(r[2] for r in rs) if highest else min(r[2] for r in rs)
        top = {r for r in rs if r[2] == v}
        if len(top) == 1:
            out[k] = next(iter(top))
    return out


def brute_upsert(target, source):
    chosen = choose(source)
    out = [(*chosen[t[0]], t[3]) if t[0] in chosen else t for t in target]
    present = {t[0] for t in target}
    out += [(*r, None) for k, r in chosen.items() if k not in present]
    return sorted(out, key=repr)


def frames(spark):
    return spark.createDataFrame(TARGET_ROWS, TARGET), spark.createDataFrame(SOURCE_ROWS, SCHEMA)


def test_upsert_matches_brute_force_and_is_idempotent(spark):
    tgt, src = frames(spark)
    once = L.load_upsert(tgt, src, "k", "ver")
    assert sorted(map(tuple, once.collect()), key=repr) == brute_upsert(TARGET_ROWS, SOURCE_ROWS)
    twice = L.load_upsert(once, src, "k", "ver")
    assert sorted(map(tuple, twice.collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)


def test_append_adds_first_version_of_missing_keys(spark):
    tgt, src = frames(spark)
    got = sorted(map(tuple, L.load_append(tgt, src, "k", "ver").collect()), key=repr)
    first = choose(SOURCE_ROWS, highest=False)
    present = {t[0] for t in TARGET_ROWS}
    want = sorted(TARGET_ROWS + [(*r, None) for k, r in first.items() if k not in present], key=repr)
    assert got == want
    again = L.load_append(spark.createDataFrame(got, TARGET), src, "k", "ver")
    assert sorted(map(tuple, again.collect()), key=repr) == got


def test_truncate_reload_replaces_and_keeps_old_when_source_empty(spark):
    tgt, src = frames(spark)
    got = sorted(map(tuple, L.load_truncate_reload(tgt, src, "k", "ver", False).collect()), key=repr)
    assert got == sorted([(*r, None) for r in choose(SOURCE_ROWS).values()], key=repr)
    empty = src.limit(0)
    kept = L.load_truncate_reload(tgt, empty, "k", "ver", empty.isEmpty())
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(TARGET_ROWS, key=repr)


def test_metrics_add_up(spark):
    mapping = [ColumnMap(1, "k", "k", "NUMBER", "BIGINT", False), ColumnMap(2, "v", "v", "VARCHAR2(3)", "NVARCHAR(3)", True),
               ColumnMap(3, "ver", "ver", "NUMBER", "BIGINT", True)]
    tgt, src = frames(spark)
    conformed = conform(src, mapping)
    good = conformed.where("size(reasons) = 0").drop("reasons")
    chosen = L.choose_rows(good, "k", "ver")
    m = L.load_metrics("t", conformed, chosen, tgt, "k").collect()[0]
    assert m["rows_read"] == len(SOURCE_ROWS)
    assert m["rows_failed"] == 1
    assert m["rows_read"] == m["rows_inserted"] + m["rows_updated"] + m["rows_skipped"] + m["rows_failed"]
    assert (m["rows_inserted"], m["rows_updated"]) == (2, 3)


def test_conform_marks_refusals_in_mapping_order(spark):
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("q", T.DecimalType(12, 0)),
                           T.StructField("s", T.StringType()), T.StructField("f", T.DoubleType())])
    mapping = [ColumnMap(1, "a", "a", "NUMBER", "BIGINT", False), ColumnMap(2, "q", "q", "NUMBER(12,0)", "INT", True),
               ColumnMap(3, "s", "s", "VARCHAR2(9)", "NVARCHAR(3)", True), ColumnMap(4, "f", "f", "FLOAT", "FLOAT", True)]
    from decimal import Decimal
    rows = [(None, Decimal(99999999999), "abcd", float("nan")), (1, Decimal(5), "ab ", 1.5), (2, None, None, None)]
    got = conform(spark.createDataFrame(rows, schema), mapping).collect()
    assert got[0]["reasons"] == ["not_null:a", "overflow:q", "too_long:s"]
    assert got[0]["f"] is None
    assert got[1]["reasons"] == [] and got[1]["q"] == 5
    assert got[2]["reasons"] == []
