"""What only the data of many tables can tell before a migration: key conflicts and undeclared references.

Rows are read as cells (see ``cells``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipshape.functions.canonical import string_sql
from shipshape.operators.cells import TABLE

COLUMN = ["owner", "table_name", "column_name"]


def collation_conflicts(index_columns: DataFrame, rows: DataFrame) -> DataFrame:
    """Groups of index keys that differ at the source and are equal in a target that ignores case and trailing spaces.

    Equal keys are counted before they are grouped, so a key that very many rows share costs one row for each task.
    """
    indexes = index_columns.groupBy(*TABLE, "index_name").agg(
        F.expr("array_sort(collect_set(struct(position, column_name))).column_name").alias("key_columns"), F.expr("bool_or(uniqueness = 'UNIQUE')").alias("is_unique"))
    stored = "transform(key_columns, c -> get(filter(cells, x -> x.column_name = c), 0).value)"
    keys = (rows.join(indexes, TABLE).selectExpr(*TABLE, "index_name", "key_columns", "is_unique", f"{stored} AS source_key")
            .where("forall(source_key, v -> v IS NOT NULL)").groupBy(*TABLE, "index_name", "key_columns", "is_unique", "source_key").agg(F.count("*").alias("n")))
    return (keys.withColumn("target_key", F.expr("transform(source_key, v -> lower(rtrim(v)))"))
            .groupBy(*TABLE, "index_name", "key_columns", "target_key", "is_unique").agg(F.count("*").alias("source_keys"), F.sum("n").alias("row_count"))
            .where("source_keys > 1").select(*TABLE, "index_name", "key_columns", "target_key", "source_keys", "row_count", "is_unique"))


def propose_foreign_keys(rows: DataFrame, constraints: DataFrame, least_coverage: float = 0.95) -> DataFrame:
    """Columns whose values nearly all occur in a primary key of one column, within a database.

    Every value is looked up once and gets the set of keys that hold it. Few different sets occur, so
    counting a column's rows by set is enough; no column is compared with another value by value.
    """
    cells = (rows.selectExpr(*TABLE, "inline(cells)").where("value IS NOT NULL").selectExpr(*TABLE, "column_name", f"{string_sql('value')} AS value")
             .groupBy(*TABLE, "column_name", "value").agg(F.count("*").alias("n")))
    listed = constraints.groupBy("database_name", "owner", "constraint_name", "constraint_type", "status").agg(
        F.expr("collect_set(struct(table_name, column_name, referenced_table, referenced_column))").alias("parts")).where("size(parts) = 1")
    one = listed.selectExpr("database_name", "owner", "constraint_type", "status", "inline(parts)")
    keys = one.where("constraint_type = 'P' AND status = 'ENABLED'").select("database_name", *COLUMN).distinct()
    holders = (cells.join(keys, [*TABLE, "column_name"], "left_semi").groupBy("database_name", "value")
               .agg(F.array_sort(F.collect_set(F.struct(*COLUMN))).alias("parents")))
    found = (cells.join(holders, ["database_name", "value"], "left").groupBy("database_name", *COLUMN, "parents").agg(F.sum("n").alias("n")))
    totals = found.groupBy("database_name", *COLUMN).agg(F.sum("n").alias("child_rows"))
    matched = (found.select("database_name", *COLUMN, "n", F.explode("parents").alias("parent")).where(f"parent <> struct({', '.join(COLUMN)})")
               .groupBy("database_name", *COLUMN, "parent").agg(F.sum("n").alias("matched_rows")))
    declared = one.where("constraint_type = 'R'").selectExpr("database_name", *COLUMN, "referenced_table", "referenced_column", "true AS declared").distinct()
    pairs = (matched.join(totals, ["database_name", *COLUMN]).withColumn("coverage", F.col("matched_rows") / F.col("child_rows"))
             .where(F.col("coverage") >= least_coverage).withColumns({"referenced_table": F.col("parent.table_name"), "referenced_column": F.col("parent.column_name")}))
    return pairs.join(declared, ["database_name", *COLUMN, "referenced_table", "referenced_column"], "left").selectExpr(
        "database_name", *[f"{c} AS child_{c.removesuffix('_name')}" for c in COLUMN], *[f"parent.{c} AS parent_{c.removesuffix('_name')}" for c in COLUMN],
        "child_rows", "matched_rows", "coverage", "coalesce(declared, false) AS declared")
