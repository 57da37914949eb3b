"""Row comparison over many tables at once, and the values behind it."""

from __future__ import annotations
from shipshape.plans import reconciliation

ROWS = "database_name string, owner string, table_name string, row_scn long, cells array<struct<column_name:string,value:string>>"


def rows(spark, owner, table, columns, values):
    """Invented rows: each value tuple starts with the row's version."""
    return spark.createDataFrame([("D", owner, table, v[0], list(zip(columns, v[1:]))) for v in values], ROWS)


def test_differing_values_are_those_of_the_mismatched_columns(spark, sf001):
    want = {(r["order_id"], c) for r in reconciliation.compare_rows(spark, sf001).where("status = 'mismatch'").collect() for c in r["mismatched_columns"]}
    values = reconciliation.compare_rows_detail(spark, sf001).collect()
    assert len(values) == len(want) and {(r["order_id"], r["column_name"]) for r in values} == want
    assert all(r["source_value"] != r["target_value"] for r in values)
