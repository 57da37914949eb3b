"""Upserting the changed rows of many unlike tables at once, all unloaded as cells (see ``cells``).

The catalog says, as data, which columns, keys, limits and stored versions each table has. One set of
jobs then judges, chooses and merges the rows of all tables, and a large table spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipshape.functions.canonical import string_sql
from shipshape.operators.cells import TABLE, values_sql
from shipshape.operators.mapping import usable_mappings

COUNTERS = ["rows_read", "rows_inserted", "rows_updated", "rows_skipped", "rows_failed"]
CELLS = "array<struct<column_name:string,value:string>>"


def sync_plan(mappings: DataFrame, constraints: DataFrame, state: DataFrame, source: DataFrame) -> DataFrame:
    """Every mapped table of ``source`` with its target, columns, primary key and last synchronised version.

    ``key`` lists places in ``columns``, from 1; it is NULL for a table that cannot be upserted, because its enabled
    primary key is missing or not wholly mapped.
    """
    limit = "CAST(regexp_extract(upper(target_type), '^ *N?VARCHAR *[(] *([0-9]+) *[)]', 1) AS STRING)"
    mapped = (usable_mappings(mappings).where("trim(target_table) <> ''")
              .selectExpr("source_database AS database_name", "source_table AS table_name", "trim(target_table) AS target_table",
                          "named_struct('id', mapping_id, 'source', upper(source_column), 'target', trim(target_column), "
                          f"'required', coalesce(upper(trim(target_nullable)) = 'N', false), 'most', int(nullif({limit}, ''))) AS c")
              .groupBy("database_name", "table_name").agg(F.min_by("target_table", "c.id").alias("target_table"), F.array_sort(F.collect_set("c")).alias("columns")))
    keys = (constraints.where("constraint_type = 'P' AND status = 'ENABLED'").groupBy(*TABLE)
            .agg(F.expr("sort_array(collect_set(struct(position, upper(column_name) AS name))).name").alias("names")))
    known = mappings.selectExpr("source_database AS database_name", "source_table AS table_name").distinct()
    tables = source.select(*TABLE).distinct().join(known, ["database_name", "table_name"], "left_semi")
    last = state.selectExpr("source_table AS state_name", "last_scn")
    return (tables.join(mapped, ["database_name", "table_name"], "left").join(keys, TABLE, "left")
            .withColumn("state_name", F.concat_ws(".", *TABLE)).join(last, "state_name", "left")
            .withColumn("places", F.expr("transform(names, k -> int(array_position(columns.source, k)))"))
            .selectExpr(*TABLE, "state_name", "last_scn", "target_table", "columns", "IF(forall(places, p -> p > 0), places, NULL) AS key"))


def changed_rows(plan: DataFrame, source: DataFrame) -> DataFrame:
    """The rows above each table's last version: their mapped ``stored`` values, ``key_values`` and whether the target refuses them."""
    stored = "transform(columns, c -> get(filter(cells, x -> upper(x.column_name) = c.source), 0).value)"
    canonical = f"transform(stored, v -> {string_sql('v')})"
    return (source.join(plan.where("key IS NOT NULL"), TABLE).where("last_scn IS NULL OR row_scn > last_scn")
            .selectExpr(*TABLE, "row_scn", "columns", "key", f"{stored} AS stored")
            .selectExpr(*TABLE, "row_scn", "stored", f"{canonical} AS canonical", "key",
                        "exists(arrays_zip(columns, stored), c -> coalesce((c.columns.required AND c.stored IS NULL) OR length(c.stored) > c.columns.most, false)) "
                        "OR exists(key, p -> stored[p - 1] IS NULL) AS refused")
            .selectExpr(*TABLE, "row_scn", "stored", "canonical", "transform(key, p -> canonical[p - 1]) AS key_values", "refused"))


def chosen_rows(changed: DataFrame) -> DataFrame:
    """The accepted row with the highest version of every key; keys with different rows at that version are left out."""
    best = changed.where("NOT refused").groupBy(*TABLE, "key_values").agg(
        F.expr("max(struct(row_scn, canonical, stored))").alias("hi"), F.expr("min(struct(-row_scn AS age, canonical))").alias("lo"))
    return best.where("hi.canonical = lo.canonical").selectExpr(*TABLE, "key_values", "hi.row_scn", "hi.stored")


def keyed_target(plan: DataFrame, target: DataFrame) -> DataFrame:
    """The ``target`` rows of planned tables with their source table (TABLE) and ``key_values``."""
    tables = plan.where("key IS NOT NULL").selectExpr(
        *[f"{c} AS of_{c}" for c in TABLE], "upper(target_table) AS found", "transform(key, p -> upper(columns[p - 1].target)) AS names")
    same = (target["database_name"] == tables["of_database_name"]) & (F.upper(target["table_name"]) == tables["found"])
    return target.join(tables, same, "left").selectExpr(
        *target.columns, *[f"of_{c}" for c in TABLE], f"{values_sql('names')} AS key_values")


def counted(plan: DataFrame, changed: DataFrame, chosen: DataFrame, keys: DataFrame) -> DataFrame:
    """TABLE, status, COUNTERS and last_scn of every planned table; ``keys`` are those the target has."""
    read = changed.groupBy(*TABLE).agg(F.count("*").alias("rows_read"), F.expr("count_if(refused)").alias("rows_failed"), F.max("row_scn").alias("top"))
    there = keys.selectExpr(*TABLE, "key_values", "true AS there").distinct()
    acts = chosen.join(there, [*TABLE, "key_values"], "left").groupBy(*TABLE).agg(
        F.expr("count_if(there IS NULL)").alias("rows_inserted"), F.expr("count_if(there)").alias("rows_updated"))
    found = plan.join(read, TABLE, "left").join(acts, TABLE, "left").fillna(0, ["rows_read", "rows_failed", "rows_inserted", "rows_updated"])
    return found.selectExpr(*TABLE, "CASE WHEN key IS NULL THEN 'FAILED' WHEN rows_failed > 0 THEN 'PARTIAL' ELSE 'SUCCESS' END AS status",
                            "rows_read", "rows_inserted", "rows_updated", "rows_read - rows_failed - rows_inserted - rows_updated AS rows_skipped",
                            "rows_failed", "coalesce(top, last_scn) AS last_scn")


def upserted(plan: DataFrame, chosen: DataFrame, rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` of the target with the chosen values in place, and new rows for keys that are not among ``keys``.

    Rows without a chosen key stay as they are, and so do cells that no column is mapped to. Returns the columns of ``rows`` and ``key_values``.
    """
    names = plan.selectExpr(*TABLE, "target_table", "columns.target AS names")
    # Rows of other tables, or without a key, would all meet under NULL in the join.
    new = chosen.join(names, TABLE).selectExpr(*[f"{c} AS of_{c}" for c in TABLE], "key_values", "row_scn AS new_scn", "target_table",
                                               f"CAST(arrays_zip(names, stored) AS {CELLS}) AS new_cells", "transform(names, n -> upper(n)) AS taken")
    on, own = [f"of_{c}" for c in TABLE] + ["key_values"], [c for c in rows.columns if c not in ("row_scn", "cells")]
    held = keyed_target(plan, rows)
    known = "of_table_name IS NOT NULL AND forall(key_values, v -> v IS NOT NULL)"
    merged = held.where(known).join(new, on, "left").selectExpr(
        *own, "coalesce(new_scn, row_scn) AS row_scn",
        "IF(new_cells IS NULL, cells, concat(filter(cells, c -> NOT array_contains(taken, upper(c.column_name))), new_cells)) AS cells", "key_values")
    there = keys.selectExpr(*[f"{c} AS of_{c}" for c in TABLE], "key_values").distinct()
    added = new.join(there, on, "left_anti").selectExpr(
        "of_database_name AS database_name", "'dbo' AS owner", "target_table AS table_name", "new_scn AS row_scn", "new_cells AS cells", "key_values")
    rest = held.where(f"NOT coalesce({known}, false)").select(*rows.columns, "key_values")
    return merged.select(*rows.columns, "key_values").unionByName(rest).unionByName(added)
