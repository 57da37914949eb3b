"""Assessment and reporting views on small made-up tables."""

from __future__ import annotations

from decimal import Decimal

from shipshape.operators import assess as A
from shipshape.operators import views as V


def test_load_order_levels_and_cycles(spark):
    # Made-up catalog: C -> B -> A chain, D <-> E cycle, F below the cycle, G self-reference.
    objs = spark.createDataFrame(
        [("source", "oracle", "DB", "O", t, "TABLE", 1, None) for t in "ABCDEFG"],
        "side string, engine string, database_name string, owner string, object_name string, object_type string, "
        "num_rows long, last_analyzed timestamp_ntz")
    fks = [("B", "A"), ("C", "B"), ("D", "E"), ("E", "D"), ("F", "D"), ("G", "G"), ("C", "X")]
    cons = spark.createDataFrame(
        [("DB", "O", f"FK{i}", "R", c, "ID", 1, p, "ID", "ENABLED") for i, (c, p) in enumerate(fks)],
        "database_name string, owner string, constraint_name string, constraint_type string, table_name string, "
        "column_name string, position int, referenced_table string, referenced_column string, status string")
    got = {r["table_name"]: r["load_level"] for r in A.table_load_order(objs, cons).collect()}
    assert got == {"A": 0, "B": 1, "C": 2, "D": None, "E": None, "F": None, "G": 0}


def test_code_risk_and_definition_diff(spark):
    # Made-up stored code and deployed definitions.
    lines = spark.createDataFrame(
        [("DB", "APP", "P1", "PROCEDURE", 2, "  v := nvl(a, 0);"), ("DB", "APP", "P1", "PROCEDURE", 1,
                                                                     "CREATE OR REPLACE PROCEDURE app.P1 IS"),
         ("DB", "APP", "P1", "PROCEDURE", 2, "  v := nvl(a, 0);"),
         ("DB", "APP", "P2", "PROCEDURE", 1, "create procedure p2 is begin dbms_output.put_line('x'); end;"),
         ("DB", "APP", "P3", "PROCEDURE", 1, "CREATE PROCEDURE P3 AS SELECT 1")],
        "database_name string, owner string, name string, type string, line int, text string")
    deployed = spark.createDataFrame(
        [("DB", "dbo", "p1", "PROCEDURE", "ALTER PROCEDURE [dbo].[P1] IS -- note\n  V := NVL(A, 0);", None),
         ("DB", "dbo", "P2", "PROCEDURE", "CREATE PROCEDURE P2 IS BEGIN SOMETHING_ELSE; END;", None)],
        "database_name string, schema_name string, name string, type string, definition string, "
        "deployed_at timestamp_ntz")
    sources = A.assemble_source(lines)
    text = {r["name"]: (r["line_count"], r["source_text"]) for r in sources.collect()}
    assert text["P1"] == (2, "CREATE OR REPLACE PROCEDURE app.P1 IS\n  v := nvl(a, 0);")
    risk = {r["name"]: (r["risk"], r["reasons"], r["approved"]) for r in A.scan_code_risk(sources).collect()}
    assert risk == {"P1": ("Medium", ["NVL"], False), "P2": ("High", ["DBMS_"], False), "P3": ("Low", [], True)}
    diff = {r["name"]: (r["action"], r["presence"]) for r in A.diff_definitions(sources, deployed).collect()}
    assert diff == {"P1": ("no_change", "PASS"), "P2": ("alter", "PASS"), "P3": ("create", "NOT_DEPLOYED")}


def test_ranks_match_sql_rank(spark):
    # Made-up customers with ties, NULL measures and a NULL group.
    rows = [(1, "a", Decimal("5.00")), (2, "a", Decimal("7.00")), (3, "a", Decimal("7.00")), (4, "a", None),
            (5, "b", Decimal("1.00")), (6, None, Decimal("9.00")), (7, "a", Decimal("3.00"))]
    df = spark.createDataFrame(rows, "id long, city string, credit decimal(12,2)")
    got = {r["id"]: r["city_rank"] for r in V.ranked_with_group_stats(df, "id", "city", "credit").collect()}
    assert got == {1: 3, 2: 1, 3: 1, 4: 5, 5: 1, 7: 4}
    top = [(r["id"], r["city_rank"]) for r in
           V.top_ranked(df.withColumn("name", df.city), "id", "name", "city", "credit", 3).collect()]
    assert top == [(6, 1), (2, 1), (3, 1)]
