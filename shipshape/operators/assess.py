"""Assessment as table-to-table jobs over the catalogs and code of many source databases.

Every operator reads catalog or code tables keyed by ``database_name`` and returns a
DataFrame; none collects its input. Type rules are SQL ``CASE`` expressions evaluated
per column, so the rule set costs one projection, not a lookup per distinct type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipshape.functions.canonical import sql_string

BASE_TABLE = "object_type IN ('TABLE', 'BASE TABLE')"
SIZED_TYPES = ("CHAR", "NCHAR", "VARCHAR", "NVARCHAR", "VARCHAR2", "NVARCHAR2", "RAW", "BINARY", "VARBINARY")


def _in(values) -> str:
    return "(" + ", ".join(sql_string(v) for v in values) + ")"


# -- catalog ----------------------------------------------------------------------
def source_base_tables(obj_catalog: DataFrame) -> DataFrame:
    return (obj_catalog.where(f"side = 'source' AND {BASE_TABLE}")
            .select("database_name", "owner", "object_name").distinct())


def selected_source_columns(obj_catalog: DataFrame, col_catalog: DataFrame) -> DataFrame:
    """Source-side catalog rows of base tables (views and unlisted objects left out), repeats once."""
    objs = source_base_tables(obj_catalog)
    cols = col_catalog.where("side = 'source'").distinct()
    cond = ((cols.database_name == objs.database_name) & (cols.owner == objs.owner)
            & (cols.table_name == objs.object_name))
    return cols.join(objs, cond, "left_semi")


def type_text_sql() -> str:
    """Full type text: upper-cased type with '(n)', '(MAX)', '(p)' or '(p,s)' as it applies."""
    t = "upper(trim(data_type))"
    return (f"CASE WHEN {t} IN {_in(SIZED_TYPES)} THEN concat({t}, '(', CASE WHEN data_length = -1 THEN 'MAX' "
            f"ELSE CAST(data_length AS STRING) END, ')') "
            f"WHEN {t} IN ('NUMBER', 'DECIMAL', 'NUMERIC') AND data_precision IS NOT NULL THEN "
            f"concat({t}, '(', CAST(data_precision AS STRING), ',', CAST(coalesce(data_scale, 0) AS STRING), ')') "
            f"WHEN {t} = 'FLOAT' AND data_precision IS NOT NULL THEN concat({t}, '(', CAST(data_precision AS STRING), ')') "
            f"ELSE {t} END")


def catalog_columns(obj_catalog: DataFrame, col_catalog: DataFrame) -> DataFrame:
    """Columns of the selected source base tables with their full type text."""
    return selected_source_columns(obj_catalog, col_catalog).selectExpr(
        "database_name", "owner", "table_name", "column_name", "ordinal_position",
        f"{type_text_sql()} AS type_text", "upper(trim(nullable)) IN ('Y', 'YES') AS is_nullable")


def catalog_keys(constraints: DataFrame, indexes: DataFrame) -> DataFrame:
    """One row per constraint or index with its columns in position order."""
    ordered = "transform(array_sort(collect_list(named_struct('p', position, 'c', {c}))), x -> x.c)"
    cons = constraints.distinct().groupBy("database_name", "owner", "constraint_name").agg(
        F.expr("first(constraint_type)").alias("kind"), F.expr("first(table_name)").alias("table_name"),
        F.expr(ordered.format(c="column_name")).alias("columns"),
        F.expr("first(referenced_table, true)").alias("referenced_table"),
        F.expr(ordered.format(c="referenced_column")).alias("ref_cols"),
        F.expr("bool_and(status = 'ENABLED')").alias("enabled"))
    cons = cons.selectExpr(
        "database_name", "owner", "kind", "constraint_name AS name", "table_name", "columns",
        "kind = 'P' AS is_unique", "CASE WHEN kind = 'R' THEN referenced_table END AS referenced_table",
        "CASE WHEN kind = 'R' THEN ref_cols END AS referenced_columns", "enabled")
    idx = indexes.distinct().groupBy("database_name", "owner", "index_name").agg(
        F.expr("first(table_name)").alias("table_name"), F.expr(ordered.format(c="column_name")).alias("columns"),
        F.expr("bool_or(uniqueness = 'UNIQUE')").alias("is_unique"))
    idx = idx.selectExpr("database_name", "owner", "'INDEX' AS kind", "index_name AS name", "table_name", "columns",
                         "is_unique", "CAST(NULL AS STRING) AS referenced_table",
                         "CAST(NULL AS ARRAY<STRING>) AS referenced_columns", "CAST(NULL AS BOOLEAN) AS enabled")
    return cons.unionByName(idx)


# -- type rules -------------------------------------------------------------------
def _base_sql() -> str:
    """Type name without parenthesised parts, upper-cased, single-spaced."""
    return "trim(regexp_replace(regexp_replace(upper(trim(data_type)), '[(][^)]*[)]', ''), '\\\\s+', ' '))"


def map_types_sql() -> tuple[str, str]:
    """(target type, risk) of the main rule table for Oracle and SQL Server source columns.

    A type the table does not list passes through unchanged at Low risk.
    """
    b = "b"
    n = "CASE WHEN data_length = -1 THEN 'MAX' ELSE CAST(data_length AS STRING) END"
    ps = "concat('(', CAST(data_precision AS STRING), ',', CAST(coalesce(data_scale, 0) AS STRING), ')')"
    target = (
        f"CASE WHEN {b} = 'NUMBER' AND data_precision IS NOT NULL THEN concat('DECIMAL', {ps}) "
        f"WHEN {b} = 'NUMBER' THEN 'DECIMAL(38,10)' "
        f"WHEN {b} IN ('DECIMAL', 'NUMERIC') THEN CASE WHEN data_precision IS NULL THEN {b} ELSE concat({b}, {ps}) END "
        f"WHEN {b} IN ('INTEGER', 'INT') THEN 'INT' "
        f"WHEN {b} IN ('BIGINT', 'SMALLINT', 'TINYINT', 'BIT') THEN {b} "
        f"WHEN {b} = 'MONEY' THEN 'DECIMAL(19,4)' WHEN {b} = 'SMALLMONEY' THEN 'DECIMAL(10,4)' "
        f"WHEN {b} = 'FLOAT' THEN 'FLOAT' WHEN {b} = 'BINARY_FLOAT' THEN 'REAL' WHEN {b} = 'BINARY_DOUBLE' THEN 'FLOAT' "
        f"WHEN {b} IN ('VARCHAR2', 'NVARCHAR2', 'NVARCHAR') THEN "
        f"concat('NVARCHAR(', CASE WHEN data_length > 4000 THEN 'MAX' ELSE {n} END, ')') "
        f"WHEN {b} = 'VARCHAR' THEN concat('VARCHAR(', {n}, ')') "
        f"WHEN {b} IN ('CHAR', 'NCHAR') THEN concat('NCHAR(', {n}, ')') "
        f"WHEN {b} IN ('CLOB', 'NCLOB', 'TEXT', 'NTEXT', 'LONG') THEN 'NVARCHAR(MAX)' "
        f"WHEN {b} IN ('VARBINARY', 'BINARY') THEN concat({b}, '(', {n}, ')') "
        f"WHEN {b} = 'RAW' THEN concat('VARBINARY(', {n}, ')') "
        f"WHEN {b} IN ('BLOB', 'LONG RAW', 'IMAGE') THEN 'VARBINARY(MAX)' "
        f"WHEN {b} = 'DATE' AND engine = 'oracle' THEN 'DATETIME2' WHEN {b} = 'DATE' THEN 'DATE' "
        f"WHEN {b} LIKE 'TIMESTAMP%TIME ZONE' OR {b} = 'DATETIMEOFFSET' THEN 'DATETIMEOFFSET' "
        f"WHEN {b} IN ('TIMESTAMP', 'DATETIME', 'DATETIME2', 'SMALLDATETIME') THEN 'DATETIME2' "
        f"WHEN {b} = 'TIME' THEN 'TIME' WHEN {b} LIKE 'INTERVAL%' THEN 'VARCHAR(50)' "
        f"WHEN {b} = 'XMLTYPE' THEN 'XML' WHEN {b} IN ('XML', 'UNIQUEIDENTIFIER') THEN {b} "
        f"WHEN {b} IN ('SQL_VARIANT', 'GEOGRAPHY', 'GEOMETRY', 'HIERARCHYID') THEN 'NVARCHAR(MAX)' "
        f"ELSE upper(trim(data_type)) END")
    risk = (
        f"CASE WHEN {b} = 'NUMBER' AND data_precision IS NULL THEN 'High' "
        f"WHEN {b} = 'NUMBER' AND data_precision > 18 THEN 'Medium' "
        f"WHEN {b} = 'MONEY' THEN 'Medium' WHEN {b} = 'FLOAT' THEN 'Medium' "
        f"WHEN {b} IN ('VARCHAR2', 'NVARCHAR2', 'VARCHAR') AND data_length > 4000 THEN 'Medium' "
        f"WHEN {b} IN ('CLOB', 'NCLOB', 'TEXT', 'NTEXT', 'BLOB', 'RAW', 'XMLTYPE', 'HIERARCHYID') THEN 'Medium' "
        f"WHEN {b} IN ('LONG', 'LONG RAW', 'IMAGE', 'SQL_VARIANT', 'GEOGRAPHY', 'GEOMETRY') THEN 'High' "
        f"WHEN {b} = 'DATE' AND engine = 'oracle' THEN 'Medium' "
        f"WHEN {b} LIKE 'TIMESTAMP%TIME ZONE' THEN 'Medium' WHEN {b} LIKE 'INTERVAL%' THEN 'High' "
        f"ELSE 'Low' END")
    return target, risk


def map_types(col_catalog: DataFrame) -> DataFrame:
    """Target type, risk, confidence and status of every Oracle or SQL Server source column.

    Low risk gives confidence 0.95 and 'Compatible'; otherwise 0.7 and 'Review Required'.
    """
    target, risk = map_types_sql()
    cols = col_catalog.where("side = 'source' AND engine IN ('oracle', 'sqlserver')").distinct()
    return cols.selectExpr("*", f"{_base_sql()} AS b").selectExpr(
        "database_name", "owner", "table_name", "column_name", "engine", f"{type_text_sql()} AS source_type",
        f"{target} AS target_type", f"{risk} AS risk").selectExpr(
        "*", "CASE WHEN risk = 'Low' THEN 0.95D ELSE 0.7D END AS confidence",
        "CASE WHEN risk = 'Low' THEN 'Compatible' ELSE 'Review Required' END AS status")


def narrow_types(col_catalog: DataFrame) -> DataFrame:
    """Second rule set for Oracle columns: integers by precision, other numbers to decimals,
    unknown types 'UNKNOWN' at High risk. The type is upper-cased but not trimmed."""
    t, p, s = "upper(data_type)", "data_precision", "data_scale"
    rule = (
        f"CASE WHEN {t} = 'NUMBER' AND {p} IS NOT NULL AND {s} = 0 AND {p} <= 9 THEN "
        f"named_struct('t', 'INT', 'st', 'Compatible', 'r', 'Low', 'c', 0.98D) "
        f"WHEN {t} = 'NUMBER' AND {p} IS NOT NULL AND {s} = 0 AND {p} <= 18 THEN "
        f"named_struct('t', 'BIGINT', 'st', 'Compatible', 'r', 'Low', 'c', 0.97D) "
        f"WHEN {t} = 'NUMBER' AND {p} IS NOT NULL THEN named_struct('t', concat('DECIMAL(', CAST({p} AS STRING), ',', "
        f"CAST(coalesce({s}, 0) AS STRING), ')'), 'st', 'Compatible', 'r', 'Low', 'c', 0.95D) "
        f"WHEN {t} = 'NUMBER' THEN named_struct('t', 'DECIMAL(38,10)', 'st', 'Warning', 'r', 'Medium', 'c', 0.75D) "
        f"WHEN {t} = 'VARCHAR2' THEN named_struct('t', concat('NVARCHAR(', CAST(data_length AS STRING), ')'), "
        f"'st', 'Warning', 'r', 'Low', 'c', 0.92D) "
        f"WHEN {t} = 'DATE' THEN named_struct('t', 'DATETIME2', 'st', 'Warning', 'r', 'Medium', 'c', 0.90D) "
        f"WHEN {t} = 'CLOB' THEN named_struct('t', 'NVARCHAR(MAX)', 'st', 'Warning', 'r', 'Medium', 'c', 0.85D) "
        f"WHEN {t} = 'BLOB' THEN named_struct('t', 'VARBINARY(MAX)', 'st', 'Warning', 'r', 'Medium', 'c', 0.85D) "
        f"WHEN {t} IN ('TIMESTAMP', 'TIMESTAMP(6)', 'TIMESTAMP(9)') THEN "
        f"named_struct('t', 'DATETIME2(7)', 'st', 'Warning', 'r', 'Low', 'c', 0.92D) "
        f"ELSE named_struct('t', 'UNKNOWN', 'st', 'Error', 'r', 'High', 'c', 0.0D) END")
    return (col_catalog.where("side = 'source' AND engine = 'oracle'").distinct()
            .selectExpr("database_name", "owner", "table_name", "column_name", f"{rule} AS x")
            .selectExpr("database_name", "owner", "table_name", "column_name", "x.t AS target_type",
                        "x.st AS status", "x.r AS risk", "x.c AS confidence"))


# -- mappings ---------------------------------------------------------------------
def normalized_confidence_sql(c: str) -> str:
    """Confidence on a 0-1 scale: NULL/NaN -> 0.95; >1 divided by 10, >10 by 100; clamped."""
    return (f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.95D ELSE least(1.0D, greatest(0.0D, "
            f"CASE WHEN {c} <= 1 THEN {c} WHEN {c} <= 10 THEN {c} / 10 ELSE {c} / 100 END)) END")


def build_mappings(analysis: DataFrame, approve_risks: tuple[str, ...] = ("Low",)) -> DataFrame:
    """Same-name mappings from a type analysis, approving the listed risk levels."""
    return analysis.selectExpr(
        "mapping_id", "source_table", "source_column", "target_table",
        "CASE WHEN target_column IS NULL OR trim(target_column) = '' THEN source_column ELSE trim(target_column) END "
        "AS target_column",
        "CASE WHEN risk = 'Low' THEN 'Direct' WHEN risk = 'Medium' THEN 'Type Conversion' ELSE 'Review Required' END "
        "AS transformation",
        f"coalesce(risk IN {_in(approve_risks)}, false) AS approved",
        f"{normalized_confidence_sql('confidence')} AS confidence")


def audit_mappings(mappings: DataFrame) -> DataFrame:
    """Unsafe or lossy type pairs, with the raised risk. Clean rows are left out.

    Rejections (risk becomes High): unbounded NUMBER, lower precision or fewer integer
    digits, a scale into an integer type, a shorter string, a High-risk interval.
    Warnings (Low becomes Medium): large objects, DECIMAL precision above 18, FLOAT,
    a lost time zone, Oracle DATE, RAW, and pairs outside the rule table.
    """
    st = "upper(trim(source_type))"
    tt = "upper(trim(target_type))"
    sb = f"trim(regexp_replace({st}, '[(][^)]*[)]', ''))"
    tb = f"trim(regexp_replace({tt}, '[(][^)]*[)]', ''))"
    sa, ta = f"regexp_extract({st}, '[(]([^)]*)[)]', 1)", f"regexp_extract({tt}, '[(]([^)]*)[)]', 1)"
    sp, ss = f"try_cast(trim(split_part({sa}, ',', 1)) AS INT)", f"coalesce(try_cast(trim(split_part({sa}, ',', 2)) AS INT), 0)"
    tp, ts = f"try_cast(trim(split_part({ta}, ',', 1)) AS INT)", f"coalesce(try_cast(trim(split_part({ta}, ',', 2)) AS INT), 0)"
    s_len = f"CASE WHEN {sa} = 'MAX' THEN 2147483647 ELSE try_cast(trim(split_part({sa}, ' ', 1)) AS INT) END"
    t_len = f"CASE WHEN {ta} = 'MAX' THEN 2147483647 ELSE try_cast({ta} AS INT) END"
    string_s = f"{sb} IN ('VARCHAR2', 'NVARCHAR2', 'VARCHAR', 'NVARCHAR', 'CHAR', 'NCHAR')"
    integer_digits = f"CASE {tb} WHEN 'TINYINT' THEN 2 WHEN 'SMALLINT' THEN 4 WHEN 'BIGINT' THEN 18 ELSE 9 END"
    integer_t = f"{tb} IN ('INT', 'INTEGER', 'BIGINT', 'SMALLINT', 'TINYINT')"
    decimal_t = f"{tb} IN ('DECIMAL', 'NUMERIC')"
    numeric_s = f"{sb} IN ('NUMBER', 'DECIMAL', 'NUMERIC')"
    string_t = f"{tb} IN ('NVARCHAR', 'VARCHAR', 'NCHAR', 'CHAR')"
    lob_s = f"{sb} IN ('CLOB', 'NCLOB', 'BLOB', 'LONG', 'LONG RAW', 'TEXT', 'NTEXT', 'IMAGE')"
    known = ("NUMBER", "DECIMAL", "NUMERIC", "INTEGER", "INT", "BIGINT", "SMALLINT", "TINYINT", "BIT", "MONEY",
             "SMALLMONEY", "FLOAT", "BINARY_FLOAT", "BINARY_DOUBLE", "VARCHAR2", "NVARCHAR2", "VARCHAR", "NVARCHAR",
             "CHAR", "NCHAR", "CLOB", "NCLOB", "TEXT", "NTEXT", "LONG", "VARBINARY", "BINARY", "RAW", "BLOB",
             "LONG RAW", "IMAGE", "DATE", "TIMESTAMP", "DATETIME", "DATETIME2", "SMALLDATETIME", "DATETIMEOFFSET",
             "TIME", "XMLTYPE", "XML", "UNIQUEIDENTIFIER", "SQL_VARIANT", "GEOGRAPHY", "GEOMETRY", "HIERARCHYID")
    rejects = [
        f"CASE WHEN {sb} = 'NUMBER' AND {sa} = '' THEN 'unbounded_number' END",
        f"CASE WHEN {numeric_s} AND {decimal_t} AND {sa} != '' AND {ta} != '' AND "
        f"({tp} < {sp} OR {tp} - {ts} < {sp} - {ss}) THEN 'precision_loss' "
        f"WHEN {numeric_s} AND {integer_t} AND {sa} != '' AND {sp} - {ss} > {integer_digits} THEN 'precision_loss' END",
        f"CASE WHEN {numeric_s} AND {integer_t} AND {ss} > 0 THEN 'scale_to_integer' END",
        f"CASE WHEN {string_t} AND {ta} NOT IN ('', 'MAX') AND ({lob_s} OR ({string_s} AND {s_len} > {t_len})) "
        f"THEN 'string_truncation' END",
        f"CASE WHEN {sb} LIKE 'INTERVAL%' AND risk = 'High' THEN 'interval' END",
    ]
    warnings = [
        f"CASE WHEN {lob_s} THEN 'large_object' END",
        f"CASE WHEN {decimal_t} AND {tp} > 18 THEN 'wide_decimal' END",
        f"CASE WHEN {sb} = 'FLOAT' OR {tb} = 'FLOAT' THEN 'float' END",
        f"CASE WHEN {st} LIKE '%TIME ZONE%' AND {tb} != 'DATETIMEOFFSET' THEN 'time_zone_lost' END",
        f"CASE WHEN {sb} = 'DATE' THEN 'date_with_time' END",
        f"CASE WHEN {sb} = 'RAW' THEN 'raw_bytes' END",
        f"CASE WHEN NOT ({sb} IN {_in(known)} OR {sb} LIKE 'INTERVAL%' OR {sb} LIKE 'TIMESTAMP%') "
        f"OR {string_s} AND ({integer_t} OR {decimal_t}) THEN 'unlisted_pair' END",
    ]
    audited = mappings.where("target_type IS NOT NULL AND trim(target_type) != ''").selectExpr(
        "mapping_id", "source_database", "source_table", "source_column", "source_type", "target_table",
        "target_column", "target_type", "risk",
        f"array_compact(array({', '.join(rejects)})) AS rejections",
        f"array_compact(array({', '.join(warnings)})) AS warnings")
    return audited.where("size(rejections) > 0 OR size(warnings) > 0").selectExpr(
        "*", "CASE WHEN size(rejections) > 0 THEN 'reject' ELSE 'warn' END AS verdict",
        "CASE WHEN size(rejections) > 0 THEN 'High' WHEN risk = 'Low' THEN 'Medium' ELSE risk END AS audited_risk")


# -- scores and roll-ups ----------------------------------------------------------
SCORE_WEIGHTS = {"types": 40, "precision": 20, "length": 10, "nullable": 10, "primary_keys": 10,
                 "foreign_keys": 5, "indexes": 5}


def compatibility_score(obj_catalog: DataFrame, col_catalog: DataFrame, mappings: DataFrame,
                        constraints: DataFrame | None = None, indexes: DataFrame | None = None) -> DataFrame:
    """All-or-nothing weighted score (0-100) and verdict per source database.

    Key and index checks pass whenever their metadata was collected (even empty);
    uncollected metadata (None) leaves their weight out of the denominator.
    """
    cols = selected_source_columns(obj_catalog, col_catalog)
    analysis = mappings.selectExpr("source_database AS `__db`", "upper(source_table) AS `__t`",
                                   "upper(source_column) AS `__c`", "status AS a_status", "risk AS a_risk")
    j = cols.join(analysis, (cols.database_name == analysis["__db"]) & (F.upper(cols.table_name) == analysis["__t"])
                  & (F.upper(cols.column_name) == analysis["__c"]), "left")
    t = "upper(data_type)"
    per_db = j.groupBy("database_name").agg(
        F.expr("bool_and(coalesce(a_status, 'Review Required') = 'Compatible' AND coalesce(a_risk, 'Medium') = 'Low')")
        .alias("types_pass"),
        F.expr(f"bool_and(NOT ({t} LIKE '%NUMBER%' OR {t} LIKE '%DECIMAL%' OR {t} LIKE '%NUMERIC%' OR "
               f"{t} LIKE '%FLOAT%') OR (data_precision IS NOT NULL AND data_scale IS NOT NULL))").alias("precision_pass"),
        F.expr(f"bool_and(NOT ({t} LIKE '%CHAR%' OR {t} LIKE '%RAW%' OR {t} LIKE '%BINARY%') "
               f"OR data_length IS NOT NULL)").alias("length_pass"),
        F.expr("bool_and(nullable IS NOT NULL)").alias("nullable_pass"))
    w = SCORE_WEIGHTS
    keys_w = (w["primary_keys"] + w["foreign_keys"] if constraints is not None else 0) + \
             (w["indexes"] if indexes is not None else 0)
    total = w["types"] + w["precision"] + w["length"] + w["nullable"] + keys_w
    passed = (f"(CASE WHEN types_pass THEN {w['types']} ELSE 0 END + CASE WHEN precision_pass THEN {w['precision']} "
              f"ELSE 0 END + CASE WHEN length_pass THEN {w['length']} ELSE 0 END + CASE WHEN nullable_pass THEN "
              f"{w['nullable']} ELSE 0 END + {keys_w})")
    return per_db.selectExpr(
        "database_name", "types_pass", "precision_pass", "length_pass", "nullable_pass",
        f"round(CAST({passed} AS DOUBLE) * 100.0 / {total}, 2) AS score").selectExpr(
        "*", "CASE WHEN score >= 90 THEN 'Compatible' WHEN score >= 70 THEN 'Review' ELSE 'High Risk' END AS status")


def _risk_counts() -> list:
    return [F.expr("count(1)").alias("columns"), F.expr("count_if(risk = 'Low')").alias("low_columns"),
            F.expr("count_if(risk = 'Medium')").alias("medium_columns"),
            F.expr("count_if(risk = 'High')").alias("high_columns"),
            F.expr("count_if(approved = true)").alias("approved_columns")]


def _verdicts(df: DataFrame, first: list[str]) -> DataFrame:
    return df.selectExpr(
        *first, "columns", "low_columns", "medium_columns", "high_columns", "approved_columns",
        "CASE WHEN high_columns > 0 THEN 'High' WHEN medium_columns > 0 THEN 'Medium' WHEN low_columns > 0 "
        "THEN 'Low' END AS worst_risk",
        "CASE WHEN high_columns > 0 THEN 'caution' WHEN medium_columns > 0 THEN 'review' ELSE 'go' END AS verdict")


def risk_rollup(mappings: DataFrame) -> DataFrame:
    """Columns by risk and approval per source table and in total, worst risk and verdict."""
    per_table = mappings.groupBy("source_database", "source_table").agg(*_risk_counts())
    total = mappings.agg(*_risk_counts()).selectExpr("'*' AS source_database", "'*' AS source_table", "*")
    cols = ["source_database", "source_table"]
    return _verdicts(per_table, cols).unionByName(_verdicts(total, cols))


def readiness(scores: DataFrame, mappings: DataFrame) -> DataFrame:
    """Compatibility score joined with the risk picture of each database's mappings."""
    risk = mappings.groupBy("source_database").agg(*_risk_counts())
    j = scores.join(risk, scores.database_name == risk.source_database, "left")
    return j.selectExpr(
        "database_name", "score", "status", "columns AS mapped_columns", "high_columns", "medium_columns",
        "approved_columns",
        "CASE WHEN columns IS NULL THEN NULL WHEN high_columns > 0 THEN 'caution' WHEN medium_columns > 0 "
        "THEN 'review' ELSE 'go' END AS verdict").selectExpr(
        "*", "coalesce(status = 'Compatible' AND verdict = 'go', false) AS ready")


def schema_diff(mappings: DataFrame, col_catalog: DataFrame) -> DataFrame:
    """create / alter / no_change per mapped target table, with missing and differing columns."""
    m = (mappings.where("approved = true AND target_table IS NOT NULL AND trim(target_table) != '' "
                        "AND target_column IS NOT NULL AND trim(target_column) != ''")
         .selectExpr("source_database", "target_table", "upper(trim(target_table)) AS T",
                     "upper(trim(target_column)) AS C", "upper(trim(target_type)) AS tt",
                     "upper(trim(target_nullable)) AS tn"))
    cat = (col_catalog.where("side = 'target'")
           .selectExpr("database_name AS db", "upper(trim(table_name)) AS T2", "upper(trim(column_name)) AS C2",
                       "upper(trim(data_type)) AS ct", "upper(trim(nullable)) AS cn").distinct())
    tables = cat.select("db", "T2").distinct().selectExpr("db AS `__tdb`", "T2 AS `__tname`", "true AS table_exists")
    j = m.join(cat, (m.source_database == cat.db) & (m["T"] == cat["T2"]) & (m["C"] == cat["C2"]), "left")
    j = j.join(tables, (j.source_database == tables["__tdb"]) & (j["T"] == tables["__tname"]), "left")
    j = j.selectExpr(
        "source_database", "target_table", "coalesce(table_exists, false) AS table_exists", "C",
        "C2 IS NOT NULL AS present",
        "C2 IS NOT NULL AND split_part(ct, '(', 1) != split_part(tt, '(', 1) AS type_diff",
        "C2 IS NOT NULL AND ((tn = 'N' AND cn = 'YES') OR (tn = 'Y' AND cn = 'NO')) AS null_diff")
    lst = "array_sort(array_distinct(collect_list(CASE WHEN {cond} THEN C END)))"
    return j.groupBy("source_database", "target_table").agg(
        F.expr("bool_or(table_exists)").alias("exists"),
        F.expr(lst.format(cond="NOT present")).alias("missing_columns"),
        F.expr(lst.format(cond="type_diff")).alias("type_mismatches"),
        F.expr(lst.format(cond="null_diff")).alias("nullability_mismatches")).selectExpr(
        "source_database", "target_table",
        "CASE WHEN NOT exists THEN 'create' WHEN size(missing_columns) > 0 THEN 'alter' ELSE 'no_change' END AS action",
        "missing_columns", "type_mismatches", "nullability_mismatches")


# -- stored code ------------------------------------------------------------------
# Vendor-specific constructs searched for in upper-cased source text, in reporting order.
HIGH_RISK_MARKERS = ("SYS_REFCURSOR", "%ROWTYPE", "%TYPE", "DBMS_", "BULK COLLECT", "FORALL", "PRAGMA", "UTL_",
                     "EXECUTE IMMEDIATE", "CURSOR ", "EXCEPTION")
MEDIUM_RISK_MARKERS = ("NVL", "SYSDATE", "DECODE", "TO_DATE", "TO_CHAR", "TO_NUMBER", "ROWNUM", "DUAL", "||", "MERGE",
                       "SEQUENCE", ".NEXTVAL")
CODE_KEY = ["database_name", "owner", "name", "type"]


def assemble_source(code_lines: DataFrame) -> DataFrame:
    """One text per stored object: its lines in line order joined by a line feed.

    Repeated line rows are exact copies and count once. Grouping combines map-side;
    an object's text is inherently one value, bounded by the object's size.
    """
    lines = code_lines.distinct()
    return lines.groupBy(*CODE_KEY).agg(
        F.expr("count(DISTINCT line)").cast("int").alias("line_count"),
        F.expr("array_join(transform(array_sort(collect_list(named_struct('l', line, 't', coalesce(text, '')))), "
               "x -> x.t), '\\n')").alias("source_text"))


def scan_code_risk(sources: DataFrame) -> DataFrame:
    """Risk of each object from the dialect markers in its upper-cased text; Low is approved."""
    u = "upper(source_text)"
    high = [f"CASE WHEN contains({u}, {sql_string(m)}) THEN {sql_string(m)} END" for m in HIGH_RISK_MARKERS]
    med = [f"CASE WHEN contains({u}, {sql_string(m)}) THEN {sql_string(m)} END" for m in MEDIUM_RISK_MARKERS]
    return sources.selectExpr(*CODE_KEY, f"array_compact(array({', '.join(high)})) AS h",
                              f"array_compact(array({', '.join(med)})) AS m").selectExpr(
        *CODE_KEY, "CASE WHEN size(h) > 0 THEN 'High' WHEN size(m) > 0 THEN 'Medium' ELSE 'Low' END AS risk",
        "concat(h, m) AS reasons", "size(h) = 0 AND size(m) = 0 AS approved")


def normalized_definition_sql(text: str, owner: str) -> str:
    """Definition text with comments, brackets, default and owner schema prefixes, case,
    CREATE/ALTER spelling and spacing differences removed."""
    t = f"regexp_replace({text}, '--[^\\n]*', '')"
    t = f"regexp_replace({t}, '(?s)/[*].*?[*]/', '')"
    t = f"upper(translate({t}, '[]', ''))"
    t = (f"regexp_replace({t}, concat('(?<![A-Z0-9_$#])(DBO|', '\\\\Q', upper({owner}), '\\\\E', ')[.]'), '')")
    t = f"regexp_replace({t}, '^\\\\s*(CREATE\\\\s+OR\\\\s+REPLACE|CREATE\\\\s+OR\\\\s+ALTER|ALTER)\\\\b', 'CREATE')"
    return f"trim(regexp_replace({t}, '\\\\s+', ' '))"


def diff_definitions(sources: DataFrame, deployed: DataFrame) -> DataFrame:
    """create / alter / no_change per source object against its latest deployed definition."""
    latest = deployed.groupBy("database_name", "type", F.upper("name").alias("uname")).agg(
        F.expr("max_by(definition, named_struct('known', deployed_at IS NOT NULL, 'at', deployed_at))")
        .alias("definition"))
    src = sources.selectExpr(*CODE_KEY, "source_text", "upper(name) AS `__un`")
    j = src.join(latest.withColumnsRenamed({"database_name": "d_db", "type": "d_type"}),
                 (src.database_name == F.col("d_db")) & (src.type == F.col("d_type")) & (src["__un"] == F.col("uname")),
                 "left")
    return j.selectExpr(
        *CODE_KEY, "uname IS NOT NULL AS deployed",
        f"{normalized_definition_sql('source_text', 'owner')} AS ns",
        f"{normalized_definition_sql('definition', 'owner')} AS nd").selectExpr(
        *CODE_KEY, "CASE WHEN NOT deployed THEN 'create' WHEN ns <=> nd THEN 'no_change' ELSE 'alter' END AS action",
        "CASE WHEN deployed THEN 'PASS' ELSE 'NOT_DEPLOYED' END AS presence")


# -- load order -------------------------------------------------------------------
def table_load_order(obj_catalog: DataFrame, constraints: DataFrame) -> DataFrame:
    """Load level per source base table from the enabled foreign keys: 0 without parents,
    else 1 + the largest parent level; NULL on a cycle or below one.

    Levels are settled one graph layer per round (a join of the unsettled edges with the
    settled tables), so the rounds equal the depth of the graph, not its size. Each
    round's settled set is checkpointed when the session has a checkpoint folder.
    """
    tables = source_base_tables(obj_catalog).selectExpr("database_name", "owner", "object_name AS table_name")
    nodes = tables.select("database_name", "table_name").distinct()
    fk = constraints.where("constraint_type = 'R' AND status = 'ENABLED' AND referenced_table IS NOT NULL").selectExpr(
        "database_name", "table_name AS child", "referenced_table AS parent").distinct().where("child != parent")
    edges = (fk.join(nodes.withColumnRenamed("table_name", "child"), ["database_name", "child"], "left_semi")
             .join(nodes.withColumnRenamed("table_name", "parent"), ["database_name", "parent"], "left_semi"))
    parents = edges.groupBy("database_name", "child").agg(F.count(F.lit(1)).alias("n_parents"))
    level = (nodes.join(parents.withColumnRenamed("child", "table_name"), ["database_name", "table_name"], "left_anti")
             .selectExpr("database_name", "table_name", "0 AS load_level"))
    spark = obj_catalog.sparkSession
    try:
        can_checkpoint = bool(spark.sparkContext.getCheckpointDir())
    except Exception:
        can_checkpoint = False
    settled = level.count()
    while True:
        known = level.withColumnsRenamed({"table_name": "parent", "load_level": "parent_level"})
        step = (edges.join(known, ["database_name", "parent"], "inner").groupBy("database_name", "child")
                .agg(F.count(F.lit(1)).alias("n_known"), F.max("parent_level").alias("top")))
        ready = (step.join(parents, ["database_name", "child"]).where("n_known = n_parents")
                 .selectExpr("database_name", "child AS table_name", "top + 1 AS load_level"))
        new_level = level.unionByName(ready.join(level.select("database_name", "table_name"),
                                                 ["database_name", "table_name"], "left_anti"))
        new_level = new_level.checkpoint() if can_checkpoint else new_level.cache()
        count = new_level.count()
        level = new_level
        if count == settled:
            break
        settled = count
    return tables.join(level, ["database_name", "table_name"], "left").selectExpr(
        "database_name", "owner", "table_name", "CAST(load_level AS INT) AS load_level")


# -- approval ---------------------------------------------------------------------
def approve_mappings(mappings: DataFrame, objects: DataFrame) -> DataFrame:
    """Approval of every mapping of a table: Low risk is approved, and a saved decision overrides the risk.

    Mappings of source views are left out. ``table_ready`` tells whether all of a table's mappings
    are approved; the window that finds it holds one table's columns at a time.
    """
    views = (objects.where("side = 'source' AND object_type = 'VIEW'")
             .selectExpr("database_name AS source_database", "upper(trim(object_name)) AS view_name").distinct())
    tables = mappings.join(views, (mappings["source_database"] == views["source_database"])
                           & (F.upper(F.trim(mappings["source_table"])) == views["view_name"]), "left_anti")
    low = "coalesce(upper(trim(risk)) = 'LOW', false)"
    return tables.selectExpr(
        "mapping_id", "source_database", "source_table", "source_column", f"coalesce(approved, {low}) AS approved",
        f"CASE WHEN approved IS NOT NULL THEN 'column' WHEN {low} THEN 'risk' ELSE 'none' END AS decided_by",
        f"bool_and(coalesce(approved, {low})) OVER (PARTITION BY source_database, source_table) AS table_ready")
