"""Reconciliation: a faithful copy passes, a damaged one fails, checksums ignore order."""

from __future__ import annotations

from decimal import Decimal, localcontext

from pyspark.sql import functions as F

from shipshape.operators import reconcile as R
from shipshape.operators.compare import compare_rows
from shipshape.operators.mapping import ColumnMap
from shipshape.sources.tables import read_table


def identity_pairs(df, groups):
    return [R.ColumnPair(c, c, groups.get(c, "numeric"), t, t) for c, t in ((f.name, f.dataType) for f in df.schema.fields)]


def groups_of(df):
    out = {}
    for f in df.schema.fields:
        s = f.dataType.simpleString()
        out[f.name] = ("string" if s == "string" else "binary" if s == "binary" else
                       "date" if s.startswith("timestamp") else "numeric")
    return out


def test_copy_passes_and_damage_fails(spark, sf001):
    src = read_table(spark, sf001, "src_orders")
    pairs = identity_pairs(src, groups_of(src))
    same = R.reconcile_checks(src, src.orderBy(F.rand(7)), pairs, ["order_id"], "t",
                              [c for c in R.STANDARD_CHECKS if c not in ("key_nulls", "key_duplicates")])
    assert {r["status"] for r in same.collect()} == {"PASS"}
    damaged = src.withColumn("total_amount", F.col("total_amount") + F.lit(Decimal("0.01")))
    rows = {(r["column_name"], r["check_name"]): r["status"] for r in
            R.reconcile_checks(src, damaged, pairs, ["order_id"], "t", ["checksum", "sum"]).collect()}
    assert rows[("*", "checksum")] == "FAIL"
    assert rows[("total_amount", "sum")] == "FAIL"
    assert rows[("order_id", "sum")] == "PASS"


def test_exact_sums_match_python_decimal(spark, sf001):
    src = read_table(spark, sf001, "src_orders")
    pairs = [p for p in identity_pairs(src, groups_of(src)) if p.source in ("high_precision_value", "total_amount")]
    got = {r["column_name"]: r["source_value"] for r in R.reconcile_checks(src, src, pairs, [], "t", ["sum"]).collect()}
    for col in ("high_precision_value", "total_amount"):
        with localcontext() as ctx:
            ctx.prec = 120
            total = sum((r[0] for r in src.select(col).collect() if r[0] is not None), Decimal(0))
        text = format(total, "f")
        text = text.rstrip("0").rstrip(".") if "." in text else text
        assert got[col] == text


def test_compare_rows_statuses(spark):
    # Made-up rows: key 1 matches, 2 differs, 3 is missing, 4 is duplicated in the target,
    # 5 has two different rows at its top version.
    src = spark.createDataFrame([(1, "a", 1), (2, "b", 1), (3, "c", 1), (4, "d", 1), (5, "e", 2), (5, "f", 2)],
                                "k long, v string, ver long")
    tgt = spark.createDataFrame([(1, "a", 1), (2, "z", 1), (4, "d", 1), (4, "d2", 1), (5, "e", 2)],
                                "k long, v string, ver long")
    mapping = [ColumnMap(i, c, c, None, t, True) for i, (c, t) in enumerate([("k", "BIGINT"), ("v", "NVARCHAR(9)"),
                                                                              ("ver", "BIGINT")])]
    pairs = R.column_pairs(src, tgt, mapping)
    got = {r["k"]: (r["status"], r["mismatched_columns"]) for r in compare_rows(src, tgt, pairs, "k", "ver").collect()}
    assert got == {1: ("match", []), 2: ("mismatch", ["v"]), 3: ("missing", []), 4: ("duplicate", []),
                   5: ("ambiguous", [])}


def test_distinct_estimates_within_five_percent(spark, sf001):
    src = read_table(spark, sf001, "src_orders")
    tgt = read_table(spark, sf001, "tgt_orders")
    common = [c for c in tgt.columns if c in src.columns]
    pairs = [R.ColumnPair(c, c, "numeric", src.schema[c].dataType, tgt.schema[c].dataType) for c in common]
    est = {r["column_name"]: r for r in R.approx_distinct(src, tgt, pairs).collect()}
    exact = R.reconcile_checks(src, tgt, pairs, [], "t", ["distinct_count"]).collect()
    for row in exact:
        e = est[row["column_name"]]
        for got, want in ((e["source_estimate"], int(row["source_value"])), (e["target_estimate"], int(row["target_value"]))):
            assert abs(got - want) <= 0.05 * want


def test_extremes_of_doubles_are_compared_by_value(spark):
    """Two invented tables whose largest values differ in the twelfth digit only."""
    tables = [spark.createDataFrame([(1, 1.0), (2, top)], "id long, x double") for top in (3.14159265358, 3.14159265359)]
    pairs = [R.ColumnPair("x", "x", "numeric", tables[0].schema["x"].dataType, tables[1].schema["x"].dataType)]
    found = {r["check_name"]: r["status"] for r in R.reconcile_checks(*tables, pairs, ["id"], "t", {"min", "max"}).collect()}
    assert found == {"min": "PASS", "max": "FAIL"}


def test_distinct_counts_copy_no_rows(spark):
    """Invented rows with a key of two columns, long texts and every kind of NULL."""
    rows = [(1, "a", "x" * 50, 1.0), (1, "a", "x" * 51, -0.0), (1, "b", "x" * 50, 0.0), (None, "a", None, float("nan")), (2, None, "", float("nan"))]
    table = spark.createDataFrame(rows, "a long, b string, text string, x double")
    pairs = [R.ColumnPair(c, c, "string", table.schema[c].dataType, table.schema[c].dataType) for c in ("text", "x")]
    checks = R.reconcile_checks(table, table, pairs, ["a", "b"], "t", {"distinct_count", "key_duplicates"})
    assert {(r["column_name"], r["source_value"]) for r in checks.collect()} == {("a,b", "3"), ("text", "3"), ("x", "3")}
    assert "Expand" not in checks._jdf.queryExecution().optimizedPlan().toString()
