"""Profiling and data-quality checks of one side, before or after a migration.

Each profile is one aggregate pass (or a grouped aggregate with map-side combine),
unfolded into long rows with ``inline``; nothing is collected.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipshape.functions.canonical import quote, sql_string

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType, T.FloatType, T.DoubleType)


def _inline(df: DataFrame, structs: list[str]) -> DataFrame:
    return df.selectExpr(f"inline(array({', '.join(structs)}))")


def profile_nulls(df: DataFrame) -> DataFrame:
    """NULL count and total rows for every column (true NULLs only; NaN and '' are values)."""
    agg = df.selectExpr("count(1) AS `__rows`", *[f"count({quote(c)}) AS `__nn{i}`" for i, c in enumerate(df.columns)])
    return _inline(agg, [f"named_struct('column_name', {sql_string(c)}, 'null_count', `__rows` - `__nn{i}`, "
                         f"'total_rows', `__rows`)" for i, c in enumerate(df.columns)])


def duplicate_groups(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values (all NULL keys one group) held by more than one row, with their row counts."""
    return (df.groupBy(*[quote(k) for k in keys]).agg(F.count(F.lit(1)).alias("occurrences"))
            .where("occurrences > 1"))


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Duplicate key groups, most frequent first, then by key ascending with NULL last."""
    return duplicate_groups(df, keys).orderBy(F.col("occurrences").desc(), *[F.col(k).asc_nulls_last() for k in keys])


def duplicate_summary(df: DataFrame, keys: list[str]) -> DataFrame:
    """Number of duplicate groups and of all rows in them (0, not NULL, when none)."""
    return duplicate_groups(df, keys).selectExpr(
        "count(1) AS duplicate_groups", "CAST(coalesce(sum(occurrences), 0) AS BIGINT) AS duplicate_rows")


def truncation_risk(df: DataFrame, limits: list[tuple[str, int]]) -> DataFrame:
    """Per limited string column: the limit, the longest value (0 if all NULL), rows over it."""
    if not limits:
        return df.sparkSession.createDataFrame([], "column_name string, max_allowed int, max_length int, rows_over bigint")
    aggs = []
    for i, (c, n) in enumerate(limits):
        aggs += [f"coalesce(max(length({quote(c)})), 0) AS `__mx{i}`", f"count_if(length({quote(c)}) > {n}) AS `__ov{i}`"]
    return _inline(df.selectExpr(*aggs), [
        f"named_struct('column_name', {sql_string(c)}, 'max_allowed', {int(n)}, 'max_length', `__mx{i}`, "
        f"'rows_over', `__ov{i}`)" for i, (c, n) in enumerate(limits)])


def _decimal_literal(value: Decimal, p: int, s: int) -> str:
    return f"CAST('{value:f}' AS DECIMAL({p},{s}))"


def numeric_fit(df: DataFrame, targets: list[tuple[str, int, int]]) -> DataFrame:
    """Per column bound for DECIMAL(p,s): rows too large for it, and rows changed by rounding to s.

    Too large means |v| > 10^(p-s) - 10^(-s). The test is exact: the integer part is
    compared with 10^(p-s) - 1 and, on equality, the fraction with 1 - 10^(-s).
    """
    if not targets:
        return df.sparkSession.createDataFrame(
            [], "column_name string, target_precision int, target_scale int, rows_overflow bigint, rows_rounded bigint")
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for i, (c, p, s) in enumerate(targets):
        v = f"abs({quote(c)})"
        int_max = 10 ** (p - s) - 1
        frac_max = (Decimal(1) - Decimal(1).scaleb(-s)) if s > 0 else Decimal(0)
        whole = f"CAST({v} - {v} % 1 AS DECIMAL(38,0))"
        frac = f"({v} % 1)"
        over = (f"({whole} > CAST('{int_max}' AS DECIMAL(38,0)) OR ({whole} = CAST('{int_max}' AS DECIMAL(38,0)) "
                f"AND {frac} > {_decimal_literal(frac_max, max(s, 1), s)}))")
        dtype = types[c]
        if isinstance(dtype, T.DecimalType) and dtype.scale <= s or isinstance(dtype, (T.ByteType, T.ShortType,
                                                                                          T.IntegerType, T.LongType)):
            rounded = "false"
        else:
            rounded = f"{quote(c)} != round({quote(c)}, {s})"
        aggs += [f"count_if({over}) AS `__ov{i}`", f"count_if({rounded}) AS `__rd{i}`"]
    return _inline(df.selectExpr(*aggs), [
        f"named_struct('column_name', {sql_string(c)}, 'target_precision', {p}, 'target_scale', {s}, "
        f"'rows_overflow', `__ov{i}`, 'rows_rounded', `__rd{i}`)" for i, (c, p, s) in enumerate(targets)])


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]


def profile_numeric(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """MIN, MAX and floating AVG per numeric column, as doubles (NaN above +Infinity)."""
    columns = columns if columns is not None else numeric_columns(df)
    aggs = []
    for i, c in enumerate(columns):
        d = f"CAST({quote(c)} AS DOUBLE)"
        aggs += [f"min({d}) AS `__mn{i}`", f"max({d}) AS `__mx{i}`", f"avg({d}) AS `__av{i}`"]
    return _inline(df.selectExpr(*aggs), [
        f"named_struct('column_name', {sql_string(c)}, 'min_value', `__mn{i}`, 'max_value', `__mx{i}`, "
        f"'avg_value', `__av{i}`)" for i, c in enumerate(columns)])


def profile_strings(df: DataFrame, limits: list[tuple[str, int]]) -> DataFrame:
    """Declared limit (-1 if none) and min, max and average length per string column.

    Length counts characters after removing trailing spaces (U+0020 only), the way
    SQL Server measures it.
    """
    aggs = []
    for i, (c, _) in enumerate(limits):
        n = f"length(rtrim({quote(c)}))"
        aggs += [f"min({n}) AS `__mn{i}`", f"max({n}) AS `__mx{i}`", f"avg({n}) AS `__av{i}`"]
    return _inline(df.selectExpr(*aggs), [
        f"named_struct('column_name', {sql_string(c)}, 'declared_limit', {int(lim)}, 'min_length', `__mn{i}`, "
        f"'max_length', `__mx{i}`, 'avg_length', `__av{i}`)" for i, (c, lim) in enumerate(limits)])


def orphan_count(child: DataFrame, child_cols: list[str], parent: DataFrame, parent_cols: list[str]) -> DataFrame:
    """Child rows whose whole non-NULL key has no parent row, as one count.

    Children are first counted per key (map-side combine, so a hot key is one row
    per task), then anti-joined with the parent's distinct keys.
    """
    not_null = " AND ".join(f"{quote(c)} IS NOT NULL" for c in child_cols)
    keys = [f"`__k{i}`" for i in range(len(child_cols))]
    per_key = (child.where(not_null).selectExpr(*[f"{quote(c)} AS {k}" for c, k in zip(child_cols, keys)])
               .groupBy(*keys).count())
    parents = parent.selectExpr(*[f"{quote(c)} AS {k}" for c, k in zip(parent_cols, keys)]).distinct()
    cond = [per_key[k.strip("`")] == parents[k.strip("`")] for k in keys]
    return per_key.join(parents, cond, "left_anti").selectExpr("CAST(coalesce(sum(count), 0) AS BIGINT) AS orphan_rows")


def not_null_violations(df: DataFrame, required: list[str]) -> DataFrame:
    """NULLs per column declared NOT NULL (0 when none)."""
    if not required:
        return df.sparkSession.createDataFrame([], "column_name string, null_rows bigint")
    agg = df.selectExpr(*[f"count_if({quote(c)} IS NULL) AS `__n{i}`" for i, c in enumerate(required)])
    return _inline(agg, [f"named_struct('column_name', {sql_string(c)}, 'null_rows', `__n{i}`)"
                         for i, c in enumerate(required)])
