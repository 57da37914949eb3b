"""Reporting queries over a migrated table: group summaries and ranks within groups.

Ranks are computed without a window over all rows of a group (a hot group would
land whole in one task). Rows are first reduced to a histogram of (group, value)
counts with map-side combining; the window runs over that histogram, whose size is
the number of distinct values per group, and the rank is joined back:
rank = 1 + rows of the group ordered strictly ahead (descending, NULLs last).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from shipshape.functions.canonical import quote, sql_string


def group_stats(df: DataFrame, group: str, measure: str, prefix: str = "") -> DataFrame:
    """Rows, sum, mean (as a double: exact sum / count) and maximum of the measure per group."""
    g, m = quote(group), quote(measure)
    return df.groupBy(g).agg(
        F.expr("count(1)").alias(f"{prefix}customers"), F.expr(f"sum({m})").alias(f"{prefix}total"),
        F.expr(f"CAST(sum({m}) AS DOUBLE) / count({m})").alias(f"{prefix}avg"),
        F.expr(f"max({m})").alias(f"{prefix}max"))


def group_summary(df: DataFrame, group: str, measure: str) -> DataFrame:
    """Count, sum, average and maximum of ``measure`` per ``group`` (NULL groups together)."""
    return group_stats(df, group, measure).selectExpr(
        quote(group), "customers", "total AS total_credit", "avg AS avg_credit", "max AS max_credit")


def group_summary_text(df: DataFrame, group: str, value: str, measure: str, as_of: str,
                       noun: str = "customers", label: str = "credit") -> DataFrame:
    """Count and sum (0 if none) for one group value, with a dated sentence."""
    m = quote(measure)
    hit = df.where(F.col(group) == F.lit(value))
    dtype = {f.name: f.dataType for f in df.schema.fields}[measure]
    total_type = f"DECIMAL({min(dtype.precision + 10, 38)},{dtype.scale})" if hasattr(dtype, "scale") else "DOUBLE"
    scale = dtype.scale if hasattr(dtype, "scale") else 2
    return hit.selectExpr("count(1) AS n", f"CAST(coalesce(sum({m}), 0) AS {total_type}) AS total").selectExpr(
        f"{sql_string(value)} AS {quote(group)}", f"n AS {noun}", f"total AS total_{label}",
        f"concat({sql_string(value + ': ')}, CAST(n AS STRING), {sql_string(' ' + noun + ', ' + label + ' ')}, "
        f"CAST(CAST(total AS DECIMAL(38,{scale})) AS STRING), {sql_string(' as of ' + as_of)}) AS summary")


def rank_in_group(df: DataFrame, group: str, measure: str) -> DataFrame:
    """``df`` with ``group_rank``: rank of ``measure`` descending (NULLs last) within ``group``.

    Ties share a rank and the next rank skips, as SQL ``RANK``.
    """
    g, m = quote(group), quote(measure)
    hist = df.groupBy(g, m).agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(g).orderBy(F.col(measure).desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(F.col(group).alias("__g"), F.col(measure).alias("__m"),
                        (F.coalesce(F.sum("__n").over(w), F.lit(0)) + 1).cast("int").alias("group_rank"))
    cond = F.col(group).eqNullSafe(F.col("__g")) & F.col(measure).eqNullSafe(F.col("__m"))
    return df.join(ranks, cond, "left").drop("__g", "__m")


def top_ranked(df: DataFrame, key: str, name: str, group: str, measure: str, n: int = 10) -> DataFrame:
    """The ``n`` highest measures overall, each with its rank inside its group.

    The top ``n`` rows are taken first (a bounded top-k), and only their ranks are
    computed: 1 + rows of the same group with a strictly greater measure (all rows with
    a value when the measure is NULL).
    """
    k, g, m = quote(key), quote(group), quote(measure)
    top = df.orderBy(F.col(measure).desc_nulls_last(), F.col(key).asc_nulls_last()).limit(n)
    cand = top.selectExpr(f"{k} AS `__k`", f"{g} AS `__g`", f"{m} AS `__m`")
    ahead = (df.select(F.col(group).alias("__dg"), F.col(measure).alias("__dm")).where(F.col("__dm").isNotNull())
             .join(F.broadcast(cand), F.col("__dg").eqNullSafe(F.col("__g"))
                   & (F.col("__m").isNull() | (F.col("__dm") > F.col("__m"))), "inner")
             .groupBy("__k").count())
    ranked = top.join(ahead, top[key] == ahead["__k"], "left").selectExpr(
        k, f"coalesce({quote(name)}, '(unknown)') AS display_name", g, m,
        f"format_number({m}, 2) AS credit_text", "CAST(coalesce(count, 0) + 1 AS INT) AS city_rank")
    return ranked.orderBy(F.col(measure).desc_nulls_last(), F.col(key).asc_nulls_last())


def ranked_with_group_stats(df: DataFrame, key: str, group: str, measure: str) -> DataFrame:
    """Every row with a non-NULL group, its rank in the group and the group's aggregates."""
    rows = df.where(F.col(group).isNotNull()).select(key, group, measure)
    ranked = rank_in_group(rows, group, measure)
    stats = group_stats(rows, group, measure, prefix="__s_").withColumnRenamed(group, "__sg")
    return ranked.join(stats, ranked[group] == stats["__sg"], "left").selectExpr(
        quote(key), quote(group), quote(measure), "group_rank AS city_rank", "`__s_customers` AS customers",
        "`__s_total` AS total_credit", "`__s_avg` AS avg_credit", "`__s_max` AS max_credit")
