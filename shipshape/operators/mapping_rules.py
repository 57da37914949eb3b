"""Column mappings built from a table of rules: exclusions, type overrides, a table prefix and a naming convention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RULES = "kind string, table_pattern string, column_pattern string, target_type string"


def rule_table(spark: SparkSession, exclusions: list[tuple[str, str]], overrides: list[tuple[str, str, str]]) -> DataFrame:
    """Rules as rows: (table, column) patterns to leave out, and (table, column, type) patterns that set the target type.

    In patterns, '*' stands for any characters; case is ignored.
    """
    return spark.createDataFrame([("exclude", *e, None) for e in exclusions] + [("type", *o) for o in overrides], RULES)


def fits_sql(name: str, pattern: str) -> str:
    """Whether a name fits a pattern; everything but '*' stands for itself."""
    return f"upper({name}) RLIKE concat('(?s)^\\\\Q', replace(upper({pattern}), '*', '\\\\E.*\\\\Q'), '\\\\E$')"


def snake_case_sql(name: str) -> str:
    """Lower case, with '_' before every capital that follows a small letter or a digit."""
    return f"lower(regexp_replace({name}, '(?<=[\\\\p{{Ll}}\\\\p{{Nd}}])(?=\\\\p{{Lu}})', '_'))"


def apply_rules(mappings: DataFrame, rules: DataFrame, table_prefix: str = "") -> DataFrame:
    """The columns of ``mappings`` that no rule excludes, with their target names and types.

    Of several type rules the one with the most characters other than '*' wins, then the type first in order.
    ``name_clash`` marks columns that would share a name in one target table. Rules are few, written by people, so each mapping is held against all.
    """
    names = mappings.select("mapping_id", "source_database", "source_table", "source_column", F.col("target_type").alias("stored_type"))
    fits = F.expr(f"{fits_sql('source_table', 'table_pattern')} AND {fits_sql('source_column', 'column_pattern')}")
    rules = F.broadcast(rules.withColumn("weight", F.expr("length(replace(concat(table_pattern, column_pattern), '*', ''))")))
    kept = names.join(rules.where("kind = 'exclude'"), fits, "left_anti")
    best = (kept.join(rules.where("kind = 'type'").withColumnRenamed("target_type", "own_type"), fits).groupBy("mapping_id")
            .agg(F.expr("min(struct(-weight AS w, own_type)).own_type").alias("own_type")))
    return kept.join(best, "mapping_id", "left").selectExpr(
        "mapping_id", "source_database", "source_table", "source_column", f"concat('{table_prefix}', {snake_case_sql('source_table')}) AS target_table",
        f"{snake_case_sql('source_column')} AS target_column", "coalesce(own_type, stored_type) AS target_type", "own_type IS NOT NULL AS is_user_override").withColumn(
        "name_clash", F.expr("count(*) OVER (PARTITION BY source_database, target_table, target_column) > 1"))
