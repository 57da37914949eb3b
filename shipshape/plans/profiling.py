"""Source profiling and reporting queries over a folder of tables.

The order mapping (``column_mappings`` rows from ``src_orders`` to ``tgt_orders``)
supplies the target limits: NVARCHAR(n) lengths, DECIMAL(p,s) shapes and NOT NULL
columns. The reporting views run over ``src_customers`` (city as the group,
credit limit as the measure).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from shipshape.operators import quality as Qy
from shipshape.operators import views as V
from shipshape.plans.loading import ORDERS, orders_mapping
from shipshape.sources.tables import read_table

CUSTOMERS = "src_customers"


def _limits(mapping) -> list[tuple[str, int]]:
    """Source columns whose target is a sized NVARCHAR/VARCHAR (MAX means no limit)."""
    out = []
    for m in mapping:
        t = m.target_type
        if t and t.name in ("NVARCHAR", "VARCHAR") and t.length is not None:
            out.append((m.source_column, t.length))
    return out


def _decimals(mapping) -> list[tuple[str, int, int]]:
    out = []
    for m in mapping:
        t = m.target_type
        if t and t.name in ("DECIMAL", "NUMERIC") and t.precision_scale:
            out.append((m.source_column, *t.precision_scale))
    return out


def _declared_limits(df: DataFrame, mapping) -> list[tuple[str, int]]:
    """String columns with the n of their declared source type (VARCHAR2(n)), else -1."""
    by_col = {m.source_column: m.source_type for m in mapping}
    out = []
    for f in df.schema.fields:
        if f.dataType.simpleString() == "string":
            m = re.match(r"^\s*N?VARCHAR2?\s*\(\s*(\d+)", by_col.get(f.name) or "", re.I)
            out.append((f.name, int(m.group(1)) if m else -1))
    return out


def profile_nulls(spark: SparkSession, root: str) -> DataFrame:
    return Qy.profile_nulls(read_table(spark, root, ORDERS.source_table))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return Qy.duplicate_keys(read_table(spark, root, ORDERS.source_table), [ORDERS.key])


def duplicate_summary(spark: SparkSession, root: str) -> DataFrame:
    return Qy.duplicate_summary(read_table(spark, root, ORDERS.source_table), [ORDERS.key])


def truncation_risk(spark: SparkSession, root: str) -> DataFrame:
    return Qy.truncation_risk(read_table(spark, root, ORDERS.source_table), _limits(orders_mapping(spark, root)))


def numeric_fit(spark: SparkSession, root: str) -> DataFrame:
    return Qy.numeric_fit(read_table(spark, root, ORDERS.source_table), _decimals(orders_mapping(spark, root)))


def profile_numeric(spark: SparkSession, root: str) -> DataFrame:
    return Qy.profile_numeric(read_table(spark, root, ORDERS.source_table))


def profile_strings(spark: SparkSession, root: str) -> DataFrame:
    src = read_table(spark, root, ORDERS.source_table)
    return Qy.profile_strings(src, _declared_limits(src, orders_mapping(spark, root)))


def orphan_counts(spark: SparkSession, root: str) -> DataFrame:
    """Orphaned customer ids of src_orders and tgt_orders against src_customers."""
    parent = read_table(spark, root, CUSTOMERS)
    parts = []
    for child in (ORDERS.source_table, ORDERS.target_table):
        parts.append(Qy.orphan_count(read_table(spark, root, child), ["customer_id"], parent, ["customer_id"])
                     .selectExpr(f"'{child}' AS child_table", "'customer_id' AS child_column",
                                 f"'{CUSTOMERS}' AS parent_table", "'customer_id' AS parent_column", "orphan_rows"))
    return parts[0].unionByName(parts[1])


def not_null_violations(spark: SparkSession, root: str) -> DataFrame:
    required = [m.source_column for m in orders_mapping(spark, root) if not m.target_nullable]
    return Qy.not_null_violations(read_table(spark, root, ORDERS.source_table), required)


def source_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """One long table of the source's quality counts; PASS when a count is 0 (null counts informational)."""
    parts = [
        profile_nulls(spark, root).selectExpr("'null_count' AS check_name", "column_name", "null_count AS value",
                                              "CAST(NULL AS STRING) AS status"),
        duplicate_summary(spark, root).selectExpr(
            f"inline(array(named_struct('check_name', 'duplicate_groups', 'column_name', '{ORDERS.key}', "
            f"'value', duplicate_groups), named_struct('check_name', 'duplicate_rows', 'column_name', "
            f"'{ORDERS.key}', 'value', duplicate_rows)))").selectExpr("*", "CAST(NULL AS STRING) AS status"),
        truncation_risk(spark, root).selectExpr("'rows_over_limit' AS check_name", "column_name",
                                                "rows_over AS value", "CAST(NULL AS STRING) AS status"),
        numeric_fit(spark, root).selectExpr(
            "inline(array(named_struct('check_name', 'rows_overflow', 'column_name', column_name, 'value', "
            "rows_overflow), named_struct('check_name', 'rows_rounded', 'column_name', column_name, 'value', "
            "rows_rounded)))").selectExpr("*", "CAST(NULL AS STRING) AS status"),
        orphan_counts(spark, root).where(f"child_table = '{ORDERS.source_table}'").selectExpr(
            "'orphan_rows' AS check_name", "child_column AS column_name", "orphan_rows AS value",
            "CAST(NULL AS STRING) AS status"),
        not_null_violations(spark, root).selectExpr("'not_null_violations' AS check_name", "column_name",
                                                    "null_rows AS value", "CAST(NULL AS STRING) AS status"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.selectExpr("check_name", "column_name", "CAST(value AS BIGINT) AS value",
                          "CASE WHEN check_name = 'null_count' THEN NULL WHEN value = 0 THEN 'PASS' "
                          "ELSE 'FAIL' END AS status")


# -- reporting views over src_customers -------------------------------------------
def group_summary(spark: SparkSession, root: str) -> DataFrame:
    return V.group_summary(read_table(spark, root, CUSTOMERS), "city", "credit_limit")


def group_summary_text(spark: SparkSession, root: str, segment: str = "RETAIL",
                       as_of: str = "2025-06-30") -> DataFrame:
    return V.group_summary_text(read_table(spark, root, CUSTOMERS), "segment", segment, "credit_limit", as_of)


def top_ranked(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return V.top_ranked(read_table(spark, root, CUSTOMERS), "customer_id", "customer_name", "city",
                        "credit_limit", n)


def ranked_with_group_stats(spark: SparkSession, root: str) -> DataFrame:
    return V.ranked_with_group_stats(read_table(spark, root, CUSTOMERS), "customer_id", "city", "credit_limit")


# DuckDB statements of what some of these queries return, over the tables registered
# as views under their names; the tests compare the Spark queries with them.
NULL_PROFILE_SQL = """
SELECT 'order_id' AS column_name, count(*) - count(order_id) AS null_count, count(*) AS total_rows FROM src_orders
UNION ALL
SELECT 'customer_id' AS column_name, count(*) - count(customer_id) AS null_count, count(*) AS total_rows FROM src_orders
UNION ALL
SELECT 'product_id' AS column_name, count(*) - count(product_id) AS null_count, count(*) AS total_rows FROM src_orders
UNION ALL
SELECT 'order_date' AS column_name, count(*) - count(order_date) AS null_count, count(*) AS total_rows FROM src_orders
UNION ALL
SELECT 'quantity' AS column_name, count(*) - count(quantity) AS null_count, count(*) AS total_rows FROM src_orders
UNION ALL
SELECT 'total_amount' AS column_name, count(*) - count(total_amount) AS null_count, count(*) AS total_rows FROM src_orders
UNION ALL
SELECT 'unit_price' AS column_name, count(*) - count(unit_price) AS null_count, count(*) AS total_rows FROM src_orders
UNION ALL
SELECT 'high_precision_value' AS column_name, count(*) - count(high_precision_value) AS null_count, count(*) AS total_rows FROM src_orders
UNION ALL
SELECT 'status' AS column_name, count(*) - count(status) AS null_count, count(*) AS total_rows FROM src_orders
UNION ALL
SELECT 'ship_ts' AS column_name, count(*) - count(ship_ts) AS null_count, count(*) AS total_rows FROM src_orders
UNION ALL
SELECT 'payload' AS column_name, count(*) - count(payload) AS null_count, count(*) AS total_rows FROM src_orders
UNION ALL
SELECT 'notes' AS column_name, count(*) - count(notes) AS null_count, count(*) AS total_rows FROM src_orders
UNION ALL
SELECT 'row_scn' AS column_name, count(*) - count(row_scn) AS null_count, count(*) AS total_rows FROM src_orders
UNION ALL
SELECT 'last_modified' AS column_name, count(*) - count(last_modified) AS null_count, count(*) AS total_rows FROM src_orders
"""

DUPLICATE_KEYS_SQL = """
SELECT order_id, count(*) AS occurrences FROM src_orders GROUP BY order_id HAVING count(*) > 1
ORDER BY occurrences DESC, order_id ASC NULLS LAST
"""

DUPLICATE_SUMMARY_SQL = """
SELECT count(*) AS duplicate_groups, coalesce(sum(n), 0) AS duplicate_rows
FROM (SELECT count(*) AS n FROM src_orders GROUP BY order_id HAVING count(*) > 1)
"""

ORDER_SOURCE_COLUMNS = ("order_id", "customer_id", "product_id", "order_date", "quantity", "total_amount",
                        "unit_price", "high_precision_value", "status", "ship_ts", "payload", "notes", "row_scn",
                        "last_modified")
_ORDER_MAPPING_SQL = ("FROM column_mappings WHERE source_table = 'src_orders' AND target_table = 'tgt_orders' "
                      "AND approved = true AND target_column IS NOT NULL AND trim(target_column) != ''")

NOT_NULL_VIOLATIONS_SQL = (
    "SELECT source_column AS column_name, CASE source_column "
    + " ".join(f"WHEN '{c}' THEN (SELECT count(*) FILTER (WHERE {c} IS NULL) FROM src_orders)"
               for c in ORDER_SOURCE_COLUMNS)
    + f" END AS null_rows {_ORDER_MAPPING_SQL} AND target_nullable = 'N'")

ORPHAN_COUNTS_SQL = """
SELECT 'src_orders' AS child_table, 'customer_id' AS child_column, 'src_customers' AS parent_table,
       'customer_id' AS parent_column, count(*) AS orphan_rows
FROM src_orders o WHERE o.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM src_customers c WHERE c.customer_id = o.customer_id)
UNION ALL
SELECT 'tgt_orders', 'customer_id', 'src_customers', 'customer_id', count(*)
FROM tgt_orders o WHERE o.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM src_customers c WHERE c.customer_id = o.customer_id)
"""

TRUNCATION_RISK_SQL = (
    "WITH m AS (SELECT source_column, CAST(regexp_extract(upper(target_type), '^N?VARCHAR[(]([0-9]+)[)]$', 1) AS INT) "
    f"AS n {_ORDER_MAPPING_SQL} AND regexp_matches(upper(target_type), '^N?VARCHAR[(][0-9]+[)]$')) "
    "SELECT source_column AS column_name, n AS max_allowed, CASE source_column "
    + " ".join(f"WHEN '{c}' THEN (SELECT coalesce(max(length(CAST({c} AS VARCHAR))), 0) FROM src_orders)"
               for c in ("status", "notes"))
    + " END AS max_length, CASE source_column "
    + " ".join(f"WHEN '{c}' THEN (SELECT count(*) FILTER (WHERE length({c}) > m.n) FROM src_orders)"
               for c in ("status", "notes"))
    + " END AS rows_over FROM m")

GROUP_SUMMARY_SQL = """
SELECT city, count(*) AS customers, sum(credit_limit) AS total_credit,
       CAST(sum(credit_limit) AS DOUBLE) / count(credit_limit) AS avg_credit, max(credit_limit) AS max_credit
FROM src_customers GROUP BY city
"""

GROUP_SUMMARY_TEXT_SQL = """
SELECT 'RETAIL' AS segment, count(*) AS customers,
       CAST(coalesce(sum(credit_limit), 0) AS DECIMAL(22,2)) AS total_credit,
       'RETAIL: ' || CAST(count(*) AS VARCHAR) || ' customers, credit '
       || CAST(CAST(coalesce(sum(credit_limit), 0) AS DECIMAL(22,2)) AS VARCHAR) || ' as of 2025-06-30' AS summary
FROM src_customers WHERE segment = 'RETAIL'
"""
