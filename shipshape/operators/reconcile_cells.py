"""Reconciliation of any number of table pairs whose rows lie in one table of cells (see ``cells``).

The catalog says, as data, which columns and keys count and how. Two grouped aggregates over
each side do all the work, however many tables there are:

1. rows by table and key: row and key counts, and the order-free checksum;
2. cells by column and value: everything known of a column follows from its values and how often each occurs.

Both combine before their shuffle, so a large table or a frequent value spreads over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipshape.functions.canonical import NUMERIC_TEXT_PATTERN, string_sql
from shipshape.functions.hashing import checksum_text_sql, framed_sql, sha_prefix_sql
from shipshape.functions.long_numbers import order_sql, piece_sums, sum_text_sql
from shipshape.operators.cells import values_sql
from shipshape.operators.mapping import usable_mappings
from shipshape.operators.reconcile import CATEGORY, CHECK_COLUMNS

PAIR = ["database_name", "table_name", "target_table"]
ALL_TABLES_COLUMNS = ["database_name", "table_name", "target_table", *CHECK_COLUMNS[1:]]

# What a target type's name says about the checks of its columns.
TYPE_GROUP_SQL = """CASE
    WHEN t IN ('DECIMAL', 'NUMERIC', 'FLOAT', 'REAL', 'BIT') OR t LIKE '%INT' OR t LIKE '%MONEY' THEN 'numeric'
    WHEN t IN ('NVARCHAR', 'VARCHAR', 'NCHAR', 'CHAR', 'NTEXT', 'TEXT') THEN 'string'
    WHEN t IN ('TIME', 'SMALLDATETIME') OR t LIKE 'DATE%' THEN 'date' ELSE 'other' END"""


def table_pairs(mappings: DataFrame, constraints: DataFrame) -> DataFrame:
    """PAIR with ``columns`` in mapping order and the primary key's source columns (``key``).

    ``key`` is NULL unless the enabled primary key is wholly mapped.
    """
    type_name = "upper(trim(split(coalesce(target_type, ''), '[(]')[0]))"
    mapped = (usable_mappings(mappings).where("trim(target_table) <> ''")
              .selectExpr("source_database AS database_name", "source_table AS table_name", "target_table",
                          "named_struct('id', mapping_id, 'name', source_column, 'source', upper(source_column), "
                          f"'target', upper(trim(target_column)), 'type_group', transform(array({type_name}), t -> {TYPE_GROUP_SQL})[0]) AS c")
              .groupBy(PAIR).agg(F.array_sort(F.collect_set("c")).alias("columns")))
    keys = (constraints.where("constraint_type = 'P' AND status = 'ENABLED'")
            .groupBy("database_name", F.expr("upper(table_name) AS source"), "owner", "constraint_name")
            .agg(F.expr("sort_array(collect_set(struct(position, column_name))).column_name").alias("key"))
            .groupBy("database_name", "source").agg(F.min_by("key", F.struct("owner", "constraint_name")).alias("key")))
    return (mapped.withColumn("source", F.expr("upper(table_name)")).join(keys, ["database_name", "source"], "left")
            .withColumn("key", F.expr("IF(forall(key, k -> array_contains(columns.source, upper(k))), key, NULL)"))
            .select(*PAIR, "source", F.expr("upper(trim(target_table))").alias("target"), "columns", "key"))


def row_totals(pairs: DataFrame, rows: DataFrame, side: str) -> DataFrame:
    """PAIR with ``<side>_rows``, ``_key_nulls``, ``_keys`` (different ones) and ``_checksum``."""
    values = values_sql(f"columns.{side}")
    key = f"transform(key, k -> values[array_position(columns.source, upper(k)) - 1])"
    framed = f"array_join(transform(values, v -> {framed_sql('v')}), '')"
    found = (rows.selectExpr("database_name", f"upper(table_name) AS {side}", "cells").join(pairs, ["database_name", side])
             .selectExpr(*PAIR, "columns", "key", f"{values} AS values")
             .selectExpr(*PAIR, f"IF(forall({key}, v -> v IS NOT NULL), {key}, NULL) AS key_values",
                         f"CAST({sha_prefix_sql(framed)} AS DECIMAL(38,0)) AS hash"))
    by_key = found.groupBy(*PAIR, "key_values").agg(F.count("*").alias("n"), F.sum("hash").alias("hash"))
    return by_key.groupBy(PAIR).agg(
        F.sum("n").alias(f"{side}_rows"), F.expr("sum(IF(key_values IS NULL, n, 0))").alias(f"{side}_key_nulls"),
        F.count("key_values").alias(f"{side}_keys"), F.sum("hash").cast("decimal(38,0)").alias(f"{side}_checksum"))


def column_totals(rows: DataFrame, side: str) -> DataFrame:
    """What the values of every column of every table add up to, by database, table (``side``) and ``column``.

    Numbers and texts are both summed up; the catalog decides later which of them counts.
    """
    values = (rows.selectExpr("database_name", f"upper(table_name) AS {side}", "inline(cells)").where("value IS NOT NULL")
              .selectExpr("database_name", side, "upper(column_name) AS column", f"{string_sql('value')} AS value", "length(value) AS size")
              .groupBy("database_name", side, "column", "value").agg(F.count("*").alias("n"), F.max("size").alias("size"))
              .withColumn("number", F.expr(f"IF(value RLIKE '{NUMERIC_TEXT_PATTERN}', value, NULL)")))
    number = f"IF(number IS NULL, NULL, struct({order_sql('number')} AS place, number))"
    return values.groupBy("database_name", side, "column").agg(
        F.sum("n").alias("filled"), F.count("*").alias("different"), F.max("size").alias("longest"),
        F.min("value").alias("least_text"), F.max("value").alias("most_text"),
        F.expr(f"min({number}).number").alias("least_number"), F.expr(f"max({number}).number").alias("most_number"),
        *(F.expr(s) for s in piece_sums("number", "n", "sum"))).selectExpr(
        "database_name", side, "column", "struct(filled, different, longest, least_text, most_text, least_number, most_number, "
        f"{sum_text_sql('sum')} AS total) AS {side}_values")


def check_row(check: str, column: str, source: str, target: str, passes: str = "source <=> target", wanted: str = "true") -> str:
    """A check row as a struct, with ``passes`` over the texts ``source`` and ``target``; NULL where it isn't wanted."""
    status = f"transform(array(struct(CAST({source} AS STRING) AS source, CAST({target} AS STRING) AS target)), " \
             f"v -> IF({passes.replace('source', 'v.source').replace('target', 'v.target')}, 'PASS', 'FAIL'))[0]"
    return (f"IF({wanted}, named_struct('column_name', {column}, 'check_name', '{check}', 'category', '{CATEGORY[check]}', "
            f"'source_value', CAST({source} AS STRING), 'target_value', CAST({target} AS STRING), 'status', {status}), NULL)")


def check_rows(rows: DataFrame, checks: list[str]) -> DataFrame:
    return rows.selectExpr(*PAIR, f"inline(filter(array({', '.join(checks)}), c -> c IS NOT NULL))")


def table_checks(pairs: DataFrame, source: DataFrame, target: DataFrame) -> DataFrame:
    """Row count, key and checksum rows of every pair; a table without rows counts as empty."""
    totals = pairs.join(row_totals(pairs, source, "source"), PAIR, "left").join(row_totals(pairs, target, "target"), PAIR, "left")
    totals = totals.fillna(0, [f"{side}_{n}" for side in ("source", "target") for n in ("rows", "key_nulls", "keys")])
    key, has_key, none = "array_join(key, ',')", "key IS NOT NULL", "source = '0' AND target = '0'"
    return check_rows(totals, [
        check_row("row_count", "'*'", "source_rows", "target_rows"),
        check_row("key_nulls", key, "source_key_nulls", "target_key_nulls", none, has_key),
        check_row("key_duplicates", key, "source_rows - source_keys", "target_rows - target_keys", none, has_key),
        check_row("checksum", "'*'", checksum_text_sql("source_rows", "source_checksum"), checksum_text_sql("target_rows", "target_checksum"))])


def column_checks(pairs: DataFrame, source: DataFrame, target: DataFrame) -> DataFrame:
    """The checks of every mapped column, by the group of its target type; a missing column is NULL throughout."""
    counted = pairs
    for side, rows in (("source", source), ("target", target)):
        n = rows.groupBy("database_name", F.expr(f"upper(table_name) AS {side}")).agg(F.count("*").alias(f"{side}_rows"))
        counted = counted.join(n, ["database_name", side], "left")
    columns = counted.selectExpr(*PAIR, "source AS from", "target AS to", "coalesce(source_rows, 0) AS source_rows",
                                 "coalesce(target_rows, 0) AS target_rows", "inline(columns)")
    for side, table, rows in (("source", "from", source), ("target", "to", target)):
        found = column_totals(rows, side).withColumnsRenamed({side: table, "column": side})
        columns = columns.join(found, ["database_name", table, side], "left")

    def both(check: str, value: str, **more: str) -> str:
        return check_row(check, "name", value.format("source"), value.format("target"), **more)

    numeric, dated = "type_group = 'numeric'", "type_group = 'date'"
    return check_rows(columns, [
        both("null_count", "{0}_rows - coalesce({0}_values.filled, 0)"),
        both("nonnull_count", "coalesce({0}_values.filled, 0)"),
        both("distinct_count", "coalesce({0}_values.different, 0)"),
        both("min", "{0}_values.least_number", wanted=numeric), both("max", "{0}_values.most_number", wanted=numeric),
        both("min", "{0}_values.least_text", wanted=dated), both("max", "{0}_values.most_text", wanted=dated),
        both("sum", "{0}_values.total", wanted=numeric),
        both("max_length", "coalesce({0}_values.longest, 0)", passes="CAST(source AS BIGINT) <= CAST(target AS BIGINT)",
             wanted="type_group = 'string'")])
