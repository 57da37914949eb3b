"""Roll-ups of check rows: the per-column matrix, per-table status and the run summary.

Check rows are few (a handful per column), but these stay DataFrame operations so
a run over thousands of tables never gathers its checks on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MATRIX_GROUPS = (("null", "null_count"), ("distinct", "distinct_count"), ("sum", "sum"), ("length", "max_length"))


def column_matrix(checks: DataFrame) -> DataFrame:
    """One row per checked column with source, target and status of each column check.

    A group whose check did not run for the column (its type group) is NULL;
    ``minmax_status`` is PASS only when both the min and the max checks pass.
    """
    col_checks = checks.where("check_name IN ('null_count', 'distinct_count', 'min', 'max', 'sum', 'max_length')")
    aggs = []
    for prefix, name in MATRIX_GROUPS:
        for part, field in (("source", "source_value"), ("target", "target_value"), ("status", "status")):
            aggs.append(f"max(CASE WHEN check_name = '{name}' THEN {field} END) AS {prefix}_{part}")
    for prefix in ("min", "max"):
        for part, field in (("source", "source_value"), ("target", "target_value")):
            aggs.append(f"max(CASE WHEN check_name = '{prefix}' THEN {field} END) AS {prefix}_{part}")
    aggs += ["count_if(check_name = 'min') AS `__n_min`", "count_if(check_name = 'max') AS `__n_max`",
             "count_if(check_name IN ('min', 'max') AND status != 'PASS') AS `__mm_fail`"]
    wide = col_checks.groupBy("table_name", "column_name").agg(*[F.expr(a) for a in aggs])
    return wide.selectExpr(
        "column_name", "null_source", "null_target", "null_status", "distinct_source", "distinct_target",
        "distinct_status", "min_source", "min_target", "max_source", "max_target",
        "CASE WHEN `__n_min` + `__n_max` = 0 THEN NULL WHEN `__mm_fail` = 0 AND `__n_min` > 0 AND `__n_max` > 0 "
        "THEN 'PASS' ELSE 'FAIL' END AS minmax_status",
        "sum_source", "sum_target", "sum_status", "length_source", "length_target", "length_status")


def table_status(checks: DataFrame) -> DataFrame:
    """Passed and failed checks per table and category, plus category '*' per table."""
    counted = ["count_if(status = 'PASS') AS checks_passed", "count_if(status IS NULL OR status != 'PASS') AS checks_failed"]
    per_cat = checks.groupBy("table_name", "category").agg(*[F.expr(c) for c in counted])
    per_table = checks.groupBy("table_name").agg(*[F.expr(c) for c in counted]).selectExpr(
        "table_name", "'*' AS category", "checks_passed", "checks_failed")
    return per_cat.unionByName(per_table).selectExpr(
        "table_name", "category", "checks_passed", "checks_failed",
        "CASE WHEN checks_failed > 0 THEN 'FAIL' ELSE 'PASS' END AS status")


def validation_summary(checks: DataFrame, state: DataFrame) -> DataFrame:
    """Run totals, rejected rows, verdict and retry candidates (failed row count or checksum)."""
    totals = checks.selectExpr(
        "count(DISTINCT table_name) AS tables",
        "CAST(coalesce(sum(CASE WHEN check_name = 'row_count' THEN bigint(source_value) END), 0) AS BIGINT) "
        "AS total_source_rows",
        "CAST(coalesce(sum(CASE WHEN check_name = 'row_count' THEN bigint(target_value) END), 0) AS BIGINT) "
        "AS total_target_rows",
        "count(1) AS checks_total", "count_if(status = 'PASS') AS checks_passed",
        "count_if(status IS NULL OR status != 'PASS') AS checks_failed",
        "array_sort(array_distinct(collect_list(CASE WHEN check_name IN ('row_count', 'checksum') "
        "AND status != 'PASS' THEN table_name END))) AS retry_tables")
    checked = checks.select("table_name").distinct()
    rejected = state.join(checked, state.source_table == checked.table_name, "left_semi").selectExpr(
        "CAST(coalesce(sum(coalesce(last_failed_rows, 0)), 0) AS BIGINT) AS rejected_rows")
    return totals.crossJoin(rejected).selectExpr(
        "tables", "total_source_rows", "total_target_rows", "checks_total", "checks_passed", "checks_failed",
        "rejected_rows", "CASE WHEN checks_failed = 0 THEN 'PASS' ELSE 'FAIL' END AS overall_status",
        "retry_tables")
