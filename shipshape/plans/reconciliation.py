"""Reconciliation queries over a folder holding ``src_orders``, ``tgt_orders`` and the mappings.

Each function takes ``(spark, root)``: ``root`` is the folder of Parquet tables.
The orders table pair is reconciled on key ``order_id`` through its approved,
complete column mapping (``column_mappings`` rows from ``src_orders`` to ``tgt_orders``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.operators import reconcile as R
from shipshape.operators.compare import compare_rows as compare_rows_op
from shipshape.operators.compare import differing_values
from shipshape.operators.damage import damaged_ranges
from shipshape.operators.mapping import table_mapping
from shipshape.session import new_run_dir
from shipshape.sources.store import TableStore
from shipshape.sources.tables import read_table

SOURCE, TARGET, KEYS = "src_orders", "tgt_orders", ["order_id"]
VERSION = "row_scn"


def order_mapping(spark: SparkSession, root: str):
    return table_mapping(read_table(spark, root, "column_mappings"), SOURCE, TARGET)


def order_pairs(spark: SparkSession, root: str, target: DataFrame | None = None):
    src = read_table(spark, root, SOURCE)
    tgt = target if target is not None else read_table(spark, root, TARGET)
    return src, tgt, R.column_pairs(src, tgt, order_mapping(spark, root))


def order_checks(spark: SparkSession, root: str, checks, target: DataFrame | None = None,
                 tolerance_pct: float = 0.0) -> DataFrame:
    src, tgt, pairs = order_pairs(spark, root, target)
    return R.reconcile_checks(src, tgt, pairs, KEYS, SOURCE, checks, tolerance_pct)


def check_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Completeness: both sides hold the same number of rows."""
    return order_checks(spark, root, {"row_count"})


def check_key_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Integrity: no NULL key on either side."""
    return order_checks(spark, root, {"key_nulls"})


def check_key_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Integrity: rows minus distinct non-NULL keys is 0 on both sides."""
    return order_checks(spark, root, {"key_duplicates"})


def check_no_new_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Lenient integrity: the target has no more duplicate keys than the source."""
    return order_checks(spark, root, {"no_new_duplicates"})


def check_checksum(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy: order-free checksum of canonical mapped rows is equal."""
    return order_checks(spark, root, {"checksum"})


def check_null_counts(spark: SparkSession, root: str) -> DataFrame:
    return order_checks(spark, root, {"null_count"})


def check_nonnull_counts(spark: SparkSession, root: str) -> DataFrame:
    return order_checks(spark, root, {"nonnull_count"})


def check_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    return order_checks(spark, root, {"distinct_count"})


def check_min_max(spark: SparkSession, root: str) -> DataFrame:
    return order_checks(spark, root, {"min", "max"})


def check_sums(spark: SparkSession, root: str) -> DataFrame:
    return order_checks(spark, root, {"sum"})


def check_max_length(spark: SparkSession, root: str) -> DataFrame:
    return order_checks(spark, root, {"max_length"})


def check_range_tolerance(spark: SparkSession, root: str, tolerance_pct: float = 0.0) -> DataFrame:
    return order_checks(spark, root, {"range_min", "range_max", "range_avg"}, tolerance_pct=tolerance_pct)


def check_rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Completeness: each table's last load rejected no rows."""
    return R.check_rejected_rows(read_table(spark, root, "load_state"))


def reconcile(spark: SparkSession, root: str, target: DataFrame | None = None) -> DataFrame:
    """All standard checks of the orders pair, picked per column by target type group."""
    return order_checks(spark, root, R.STANDARD_CHECKS, target)


def approx_distinct_check(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct counts of every mapped column on both sides."""
    src, tgt, pairs = order_pairs(spark, root)
    return R.approx_distinct(src, tgt, pairs)


def compare_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every source key looked up in the target and compared column by column."""
    src, tgt, pairs = order_pairs(spark, root)
    return compare_rows_op(src, tgt, pairs, KEYS[0], VERSION)


def compare_rows_sample(spark: SparkSession, root: str, sample_size: int = 1000) -> DataFrame:
    """Row comparison on the ``sample_size`` source keys with the smallest key hash."""
    src, tgt, pairs = order_pairs(spark, root)
    return compare_rows_op(src, tgt, pairs, KEYS[0], VERSION, sample_size=sample_size)


def compare_rows_detail(spark: SparkSession, root: str) -> DataFrame:
    """The differing values, source beside target, of every order whose rows don't match."""
    src, tgt, pairs = order_pairs(spark, root)
    return differing_values(src, tgt, pairs, KEYS[0], VERSION)


def locate_damage(spark: SparkSession, root: str) -> DataFrame:
    """The smallest key ranges of the orders that must be loaded again."""
    return damaged_ranges(TableStore(spark, new_run_dir(spark, "damage")), *order_pairs(spark, root), KEYS[0])


def column_matrix(spark: SparkSession, root: str) -> DataFrame:
    """One row per mapped column with the outcome of each column check."""
    from shipshape.operators.report import column_matrix as matrix

    return matrix(reconcile(spark, root))


def table_status(spark: SparkSession, root: str) -> DataFrame:
    """Passed and failed checks per table and category of the full reconciliation."""
    from shipshape.operators.report import table_status as status

    return status(reconcile(spark, root))


# DuckDB statements of what some of these checks return, over the tables registered as
# views under their names; the tests compare the Spark queries with them.
ROW_COUNT_SQL = """
SELECT 'src_orders' AS table_name, '*' AS column_name, 'row_count' AS check_name, 'completeness' AS category,
       CAST(s.n AS VARCHAR) AS source_value, CAST(t.n AS VARCHAR) AS target_value,
       CASE WHEN s.n = t.n THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT count(*) AS n FROM src_orders) s, (SELECT count(*) AS n FROM tgt_orders) t
"""

KEY_NULLS_SQL = """
SELECT 'src_orders' AS table_name, 'order_id' AS column_name, 'key_nulls' AS check_name, 'integrity' AS category,
       CAST(s.n AS VARCHAR) AS source_value, CAST(t.n AS VARCHAR) AS target_value,
       CASE WHEN s.n = 0 AND t.n = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT count(*) FILTER (WHERE order_id IS NULL) AS n FROM src_orders) s,
     (SELECT count(*) FILTER (WHERE order_id IS NULL) AS n FROM tgt_orders) t
"""

KEY_DUPLICATES_SQL = """
SELECT 'src_orders' AS table_name, 'order_id' AS column_name, 'key_duplicates' AS check_name,
       'integrity' AS category, CAST(s.n AS VARCHAR) AS source_value, CAST(t.n AS VARCHAR) AS target_value,
       CASE WHEN s.n = 0 AND t.n = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT count(*) - count(DISTINCT order_id) AS n FROM src_orders) s,
     (SELECT count(*) - count(DISTINCT order_id) AS n FROM tgt_orders) t
"""

NO_NEW_DUPLICATES_SQL = """
SELECT 'src_orders' AS table_name, 'order_id' AS column_name, 'no_new_duplicates' AS check_name,
       'integrity' AS category, CAST(s.n AS VARCHAR) AS source_value, CAST(t.n AS VARCHAR) AS target_value,
       CASE WHEN t.n <= s.n THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT count(*) - count(DISTINCT order_id) AS n FROM src_orders) s,
     (SELECT count(*) - count(DISTINCT order_id) AS n FROM tgt_orders) t
"""

REJECTED_ROWS_SQL = """
SELECT source_table AS table_name, '*' AS column_name, 'rejected_rows' AS check_name, 'completeness' AS category,
       CAST(coalesce(last_failed_rows, 0) AS VARCHAR) AS source_value, '0' AS target_value,
       CASE WHEN coalesce(last_failed_rows, 0) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM load_state
"""
