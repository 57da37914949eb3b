"""Verdicts on pairs of source and target types."""

from __future__ import annotations

from shipshape.operators.assess import audit_mappings, map_types

PAIRS = {
    ("CLOB", "NVARCHAR(MAX)"): ("warn", ["large_object"]), ("CLOB", "NVARCHAR(4000)"): ("reject", ["string_truncation"]),
    ("NUMBER(10,2)", "NVARCHAR(50)"): None, ("VARCHAR2(20)", "INT"): ("warn", ["unlisted_pair"]),
    ("NUMBER(19,0)", "INT"): ("reject", ["precision_loss"]), ("NUMBER(9,0)", "INT"): None, ("NUMBER(12,2)", "DECIMAL(10,2)"): ("reject", ["precision_loss"]),
    ("VARCHAR2(20 CHAR)", "NVARCHAR(10)"): ("reject", ["string_truncation"]), ("VARCHAR2(20)", "NVARCHAR(20)"): None,
    ("NUMBER", "DECIMAL(18,4)"): ("reject", ["unbounded_number"]),
}


def test_type_pairs(spark):
    rows = [(i, "d", "t", "c", s, "t", "c", t, "Low") for i, (s, t) in enumerate(PAIRS)]
    table = spark.createDataFrame(rows, "mapping_id long, source_database string, source_table string, source_column string, source_type string, "
                                        "target_table string, target_column string, target_type string, risk string")
    found = {(r["source_type"], r["target_type"]): (r["verdict"], r["rejections"] or r["warnings"]) for r in audit_mappings(table).collect()}
    assert found == {pair: verdict for pair, verdict in PAIRS.items() if verdict}


def test_long_strings_become_max(spark):
    column = "named_struct('side','source','engine','oracle','database_name','d','owner','o','table_name','t','column_name',c,'data_type',t,'data_length',n,"
    table = spark.sql("SELECT inline(array(('a', 'VARCHAR2', 8000), ('b', 'NVARCHAR2', 4000)))").toDF("c", "t", "n").selectExpr(
        f"inline(array({column}'data_precision',int(NULL),'data_scale',int(NULL),'nullable','Y','ordinal_position',1)))")
    types = {r["column_name"]: r["target_type"] for r in map_types(table).collect()}
    assert types == {"a": "NVARCHAR(MAX)", "b": "NVARCHAR(4000)"}
