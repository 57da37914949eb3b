"""What a load leaves behind for the next one, and values that the checks must tell apart."""

from __future__ import annotations

from pyspark.sql import types as T

from shipshape.functions.canonical import decimal_sql
from shipshape.operators.reconcile import sketch_input_sql
from shipshape.sources.store import TableStore


def test_rejects_can_be_read_when_there_are_none(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.commit(store.rejects_version("t", "run", spark.createDataFrame([], "order_id long, table_name string, run_id string")))
    assert store.read_rejects("t").columns == ["order_id", "table_name", "run_id"] and store.read_rejects("t").count() == 0


def test_empty_string_counts_as_a_value(spark):
    rows = spark.createDataFrame([("",), ("a",), (None,)], "c string")
    sketch = f"hll_sketch_estimate(hll_sketch_agg({sketch_input_sql('c', T.StringType())}))"
    assert rows.selectExpr(sketch).first()[0] == 2


def test_decimal_text_does_not_depend_on_ansi_mode(spark):
    text = decimal_sql("c", T.DecimalType(38, 18))
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            rows = spark.sql("SELECT explode(array(0, 0.000000000000000001, -1234.5, 100)) AS v").selectExpr("CAST(v AS DECIMAL(38,18)) AS c")
            assert [r[0] for r in rows.selectExpr(text).collect()] == ["0", "0.000000000000000001", "-1234.5", "100"]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
