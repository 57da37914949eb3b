"""Assessment queries and jobs over a folder of catalog and code tables of many databases."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.operators import assess as A
from shipshape.operators import code_order
from shipshape.operators.mapping_rules import apply_rules, rule_table
from shipshape.session import new_run_dir
from shipshape.sources.store import TableStore
from shipshape.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def catalog_columns(spark: SparkSession, root: str) -> DataFrame:
    return A.catalog_columns(_t(spark, root, "obj_catalog"), _t(spark, root, "col_catalog"))


def catalog_keys(spark: SparkSession, root: str) -> DataFrame:
    return A.catalog_keys(_t(spark, root, "key_constraints"), _t(spark, root, "index_columns"))


def map_types(spark: SparkSession, root: str) -> DataFrame:
    return A.map_types(_t(spark, root, "col_catalog"))


def narrow_types(spark: SparkSession, root: str) -> DataFrame:
    return A.narrow_types(_t(spark, root, "col_catalog"))


def build_mappings(spark: SparkSession, root: str) -> DataFrame:
    return A.build_mappings(_t(spark, root, "column_mappings"))


def approve_mappings(spark: SparkSession, root: str) -> DataFrame:
    """Approval by risk and by saved decision per column, and which tables are wholly approved."""
    return A.approve_mappings(_t(spark, root, "column_mappings"), _t(spark, root, "obj_catalog"))


# The rule set of the migration; see operators.mapping_rules for what the patterns mean.
EXCLUDED = [("AUDIT*", "*"), ("*", "PAYLOAD*")]
TYPE_RULES = [("*", "*ID", "BIGINT"), ("*", "STATUS*", "NVARCHAR(50)"), ("ASSET", "STATUS*", "NVARCHAR(20)")]
TABLE_PREFIX = "mig_"


def apply_mapping_rules(spark: SparkSession, root: str) -> DataFrame:
    """Target names and types of all columns under the migration's rule set, with name clashes marked."""
    return apply_rules(_t(spark, root, "column_mappings"), rule_table(spark, EXCLUDED, TYPE_RULES), TABLE_PREFIX)


def audit_mappings(spark: SparkSession, root: str) -> DataFrame:
    return A.audit_mappings(_t(spark, root, "column_mappings"))


def compatibility_score(spark: SparkSession, root: str) -> DataFrame:
    return A.compatibility_score(_t(spark, root, "obj_catalog"), _t(spark, root, "col_catalog"),
                                 _t(spark, root, "column_mappings"), _t(spark, root, "key_constraints"),
                                 _t(spark, root, "index_columns"))


def risk_rollup(spark: SparkSession, root: str) -> DataFrame:
    return A.risk_rollup(_t(spark, root, "column_mappings"))


def schema_diff(spark: SparkSession, root: str) -> DataFrame:
    return A.schema_diff(_t(spark, root, "column_mappings"), _t(spark, root, "col_catalog"))


def assemble_source(spark: SparkSession, root: str) -> DataFrame:
    return A.assemble_source(_t(spark, root, "code_lines"))


def scan_code_risk(spark: SparkSession, root: str) -> DataFrame:
    return A.scan_code_risk(assemble_source(spark, root))


def diff_definitions(spark: SparkSession, root: str) -> DataFrame:
    return A.diff_definitions(assemble_source(spark, root), _t(spark, root, "deployed_code"))


def table_load_order(spark: SparkSession, root: str) -> DataFrame:
    return A.table_load_order(_t(spark, root, "obj_catalog"), _t(spark, root, "key_constraints"))


def code_load_order(spark: SparkSession, root: str) -> DataFrame:
    """Every stored code object with its deployment level, the objects it forms a cycle with and the tables it names."""
    return code_order.code_load_order(assemble_source(spark, root), _t(spark, root, "obj_catalog"))


def _write_and_read(spark: SparkSession, purpose: str, name: str, df: DataFrame) -> DataFrame:
    store = TableStore(spark, new_run_dir(spark, purpose))
    store.publish({name: df}, {"run_id": f"run-{uuid.uuid4().hex[:8]}"})
    return store.read(name)


def code_assessment(spark: SparkSession, root: str) -> DataFrame:
    """Per code object: line count, conversion risk and markers, deploy action and presence."""
    sources = A.assemble_source(_t(spark, root, "code_lines"))
    risk = A.scan_code_risk(sources)
    diff = A.diff_definitions(sources, _t(spark, root, "deployed_code"))
    return (sources.select(*A.CODE_KEY, "line_count").join(risk, A.CODE_KEY).join(diff, A.CODE_KEY)
            .select(*A.CODE_KEY, "line_count", "risk", "reasons", "approved", "action", "presence"))


def code_assessment_job(spark: SparkSession, root: str) -> DataFrame:
    """Assess every stored code object and write the assessment as a table."""
    return _write_and_read(spark, "code-assessment", "code_assessment", code_assessment(spark, root))


def readiness_report(spark: SparkSession, root: str) -> DataFrame:
    return A.readiness(compatibility_score(spark, root), _t(spark, root, "column_mappings"))


def readiness_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Per source database: compatibility score, mapping risk picture and readiness, written as a table."""
    return _write_and_read(spark, "readiness", "readiness_report", readiness_report(spark, root))


def schema_assessment(spark: SparkSession, root: str) -> DataFrame:
    """Catalogs to typed, risk-rated mappings with an approval and the target table's plan.

    Every selected source column gets its rule-based target type and risk. A saved
    mapping decision (same database, table and column, ignoring case) supplies the
    target table and column and its approval; without one the column maps to the same
    names and is approved when its risk is Low. The target table's create / alter /
    no_change action comes from comparing the approved mappings with the target catalog.
    """
    cols = A.catalog_columns(_t(spark, root, "obj_catalog"), _t(spark, root, "col_catalog"))
    typed = A.map_types(_t(spark, root, "col_catalog"))
    typed = typed.join(cols.select("database_name", "owner", "table_name", "column_name", "ordinal_position"),
                       ["database_name", "owner", "table_name", "column_name"], "inner")
    saved = _t(spark, root, "column_mappings")
    decisions = saved.selectExpr(
        "source_database AS `__db`", "upper(source_table) AS `__t`", "upper(source_column) AS `__c`",
        "target_table AS saved_table", "nullif(trim(target_column), '') AS saved_column", "approved AS saved_approved")
    j = typed.join(decisions, (typed.database_name == F.col("__db")) & (F.upper(typed.table_name) == F.col("__t"))
                   & (F.upper(typed.column_name) == F.col("__c")), "left")
    proposed = j.selectExpr(
        "database_name", "owner", "table_name", "column_name", "ordinal_position", "source_type", "target_type",
        "risk", "confidence", "status", "coalesce(saved_table, table_name) AS target_table",
        "coalesce(saved_column, column_name) AS target_column",
        "coalesce(saved_approved, risk = 'Low') AS approved")
    plan_input = proposed.selectExpr(
        "database_name AS source_database", "target_table", "target_column", "target_type", "approved",
        "'Y' AS target_nullable")
    plan = A.schema_diff(plan_input, _t(spark, root, "col_catalog")).selectExpr(
        "source_database AS `__db`", "target_table AS `__tt`", "action AS table_action")
    return proposed.join(plan, (proposed.database_name == F.col("__db")) & (proposed.target_table == F.col("__tt")),
                         "left").drop("__db", "__tt")


def schema_assessment_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the schema assessment and write it as a table."""
    return _write_and_read(spark, "schema-assessment", "schema_assessment", schema_assessment(spark, root))


# DuckDB statements of what some of these queries return, over the tables registered
# as views under their names; the tests compare the Spark queries with them.
RISK_ROLLUP_SQL = """
WITH g AS (
  SELECT source_database, source_table, count(*) AS columns,
         count(*) FILTER (WHERE risk = 'Low') AS low_columns,
         count(*) FILTER (WHERE risk = 'Medium') AS medium_columns,
         count(*) FILTER (WHERE risk = 'High') AS high_columns,
         count(*) FILTER (WHERE approved = true) AS approved_columns
  FROM column_mappings GROUP BY source_database, source_table
  UNION ALL
  SELECT '*', '*', count(*), count(*) FILTER (WHERE risk = 'Low'), count(*) FILTER (WHERE risk = 'Medium'),
         count(*) FILTER (WHERE risk = 'High'), count(*) FILTER (WHERE approved = true)
  FROM column_mappings)
SELECT *,
       CASE WHEN high_columns > 0 THEN 'High' WHEN medium_columns > 0 THEN 'Medium'
            WHEN low_columns > 0 THEN 'Low' END AS worst_risk,
       CASE WHEN high_columns > 0 THEN 'caution' WHEN medium_columns > 0 THEN 'review' ELSE 'go' END AS verdict
FROM g
"""

BUILD_MAPPINGS_SQL = """
SELECT mapping_id, source_table, source_column, target_table,
       CASE WHEN target_column IS NULL OR trim(target_column) = '' THEN source_column ELSE trim(target_column) END
         AS target_column,
       CASE WHEN risk = 'Low' THEN 'Direct' WHEN risk = 'Medium' THEN 'Type Conversion' ELSE 'Review Required' END
         AS transformation,
       coalesce(risk = 'Low', false) AS approved,
       CASE WHEN confidence IS NULL OR isnan(confidence) THEN 0.95
            ELSE least(1.0, greatest(0.0, CASE WHEN confidence <= 1 THEN confidence
                                               WHEN confidence <= 10 THEN confidence / 10
                                               ELSE confidence / 100 END)) END AS confidence
FROM column_mappings
"""

APPROVALS_SQL = """
WITH judged AS (
  SELECT m.*, upper(trim(risk)) = 'LOW' AS low FROM column_mappings m
  ANTI JOIN (SELECT * FROM obj_catalog WHERE side = 'source' AND object_type = 'VIEW') v
  ON v.database_name = m.source_database AND upper(trim(v.object_name)) = upper(trim(m.source_table)))
SELECT mapping_id, source_database, source_table, source_column, coalesce(approved, low) AS approved,
       CASE WHEN approved IS NOT NULL THEN 'column' WHEN low THEN 'risk' ELSE 'none' END AS decided_by,
       count(*) FILTER (WHERE NOT coalesce(approved, low)) OVER (PARTITION BY source_database, source_table) = 0 AS table_ready
FROM judged
"""

NARROW_TYPES_SQL = """
WITH c AS (SELECT DISTINCT * FROM col_catalog WHERE side = 'source' AND engine = 'oracle'),
r AS (
  SELECT database_name, owner, table_name, column_name, upper(data_type) AS t, data_precision AS p,
         data_scale AS s, data_length FROM c)
SELECT database_name, owner, table_name, column_name,
  CASE WHEN t = 'NUMBER' AND p IS NOT NULL AND s = 0 AND p <= 9 THEN 'INT'
       WHEN t = 'NUMBER' AND p IS NOT NULL AND s = 0 AND p <= 18 THEN 'BIGINT'
       WHEN t = 'NUMBER' AND p IS NOT NULL THEN 'DECIMAL(' || p || ',' || coalesce(s, 0) || ')'
       WHEN t = 'NUMBER' THEN 'DECIMAL(38,10)'
       WHEN t = 'VARCHAR2' THEN 'NVARCHAR(' || data_length || ')'
       WHEN t = 'DATE' THEN 'DATETIME2' WHEN t = 'CLOB' THEN 'NVARCHAR(MAX)' WHEN t = 'BLOB' THEN 'VARBINARY(MAX)'
       WHEN t IN ('TIMESTAMP', 'TIMESTAMP(6)', 'TIMESTAMP(9)') THEN 'DATETIME2(7)' ELSE 'UNKNOWN' END AS target_type,
  CASE WHEN t = 'NUMBER' AND p IS NOT NULL THEN 'Compatible' WHEN t = 'NUMBER' THEN 'Warning'
       WHEN t IN ('VARCHAR2', 'DATE', 'CLOB', 'BLOB', 'TIMESTAMP', 'TIMESTAMP(6)', 'TIMESTAMP(9)') THEN 'Warning'
       ELSE 'Error' END AS status,
  CASE WHEN t = 'NUMBER' AND p IS NOT NULL THEN 'Low' WHEN t = 'NUMBER' THEN 'Medium'
       WHEN t IN ('VARCHAR2', 'TIMESTAMP', 'TIMESTAMP(6)', 'TIMESTAMP(9)') THEN 'Low'
       WHEN t IN ('DATE', 'CLOB', 'BLOB') THEN 'Medium' ELSE 'High' END AS risk,
  CASE WHEN t = 'NUMBER' AND p IS NOT NULL AND s = 0 AND p <= 9 THEN 0.98
       WHEN t = 'NUMBER' AND p IS NOT NULL AND s = 0 AND p <= 18 THEN 0.97
       WHEN t = 'NUMBER' AND p IS NOT NULL THEN 0.95 WHEN t = 'NUMBER' THEN 0.75
       WHEN t = 'VARCHAR2' THEN 0.92 WHEN t = 'DATE' THEN 0.90 WHEN t IN ('CLOB', 'BLOB') THEN 0.85
       WHEN t IN ('TIMESTAMP', 'TIMESTAMP(6)', 'TIMESTAMP(9)') THEN 0.92 ELSE 0.0 END AS confidence
FROM r
"""

CATALOG_COLUMNS_SQL = """
WITH o AS (SELECT DISTINCT database_name, owner, object_name FROM obj_catalog
           WHERE side = 'source' AND object_type IN ('TABLE', 'BASE TABLE')),
c AS (SELECT DISTINCT * FROM col_catalog WHERE side = 'source')
SELECT c.database_name, c.owner, c.table_name, c.column_name, c.ordinal_position,
  CASE WHEN upper(trim(data_type)) IN ('CHAR', 'NCHAR', 'VARCHAR', 'NVARCHAR', 'VARCHAR2', 'NVARCHAR2', 'RAW',
                                        'BINARY', 'VARBINARY')
         THEN upper(trim(data_type)) || '(' || CASE WHEN data_length = -1 THEN 'MAX' ELSE CAST(data_length AS VARCHAR) END || ')'
       WHEN upper(trim(data_type)) IN ('NUMBER', 'DECIMAL', 'NUMERIC') AND data_precision IS NOT NULL
         THEN upper(trim(data_type)) || '(' || data_precision || ',' || coalesce(data_scale, 0) || ')'
       WHEN upper(trim(data_type)) = 'FLOAT' AND data_precision IS NOT NULL
         THEN upper(trim(data_type)) || '(' || data_precision || ')'
       ELSE upper(trim(data_type)) END AS type_text,
  upper(trim(nullable)) IN ('Y', 'YES') AS is_nullable
FROM c WHERE EXISTS (SELECT 1 FROM o WHERE o.database_name = c.database_name AND o.owner = c.owner
                                       AND o.object_name = c.table_name)
"""
