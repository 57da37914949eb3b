"""Aggregate expressions (as SQL text) that stay exact at any scale.

Spark decimals stop at 38 digits, so a plain ``sum`` of a wide decimal column can
overflow long before the data does. An exact sum here is two ordinary sums: of
the integer parts (as ``decimal(38,0)``) and of the fractional parts (each below 1,
so their sum stays small); the two are combined into text afterwards. Both are
plain partial aggregates, so they combine map-side like any other sum.
"""

from __future__ import annotations

from pyspark.sql import types as T

from shipshape.functions.canonical import bind_sql, double_plain_sql, plain_number_sql

INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def integer_part_sql(c: str) -> str:
    """Integer part of a decimal, truncated toward zero, as ``decimal(38,0)``."""
    return f"CAST(({c}) - ({c}) % 1 AS DECIMAL(38,0))"


def exact_sum_aggs(c: str, dtype: T.DataType, name: str) -> list[str]:
    """``expr AS alias`` aggregates that :func:`exact_sum_sql` turns into the sum's text."""
    if isinstance(dtype, T.DecimalType) and dtype.scale > 0:
        return [f"sum({integer_part_sql(c)}) AS {name}__int", f"sum(({c}) % 1) AS {name}__frac"]
    if isinstance(dtype, (T.DecimalType,) + INTEGRAL):
        return [f"sum(CAST({c} AS DECIMAL(38,0))) AS {name}__int"]
    return [f"sum(CAST({c} AS DOUBLE)) AS {name}__dbl"]


def exact_sum_sql(dtype: T.DataType, name: str, prefix: str = "") -> str:
    """Canonical decimal text of a sum from the :func:`exact_sum_aggs` columns.

    Integer and decimal sums are exact; a double sum is rounded to 10 significant
    digits, spelled 'NaN', 'Infinity' or '-Infinity' when not finite. NULL when the
    column had no values.
    """
    whole, frac, dbl = f"{prefix}{name}__int", f"{prefix}{name}__frac", f"{prefix}{name}__dbl"
    if isinstance(dtype, T.DecimalType) and dtype.scale > 0:
        parts = f"named_struct('t', {whole} + {integer_part_sql(frac)}, 'r', {frac} % 1)"
        down, up = "(q.t > 0 AND q.r < 0)", "(q.t < 0 AND q.r > 0)"
        t_adj = f"CASE WHEN {down} THEN q.t - 1 WHEN {up} THEN q.t + 1 ELSE q.t END"
        r_adj = f"CASE WHEN {down} THEN q.r + 1 WHEN {up} THEN q.r - 1 ELSE q.r END"
        sign = "CASE WHEN q.t < 0 OR (q.t = 0 AND q.r < 0) THEN '-' ELSE '' END"
        text = plain_number_sql(f"concat({sign}, CAST(CAST(abs({t_adj}) AS DECIMAL(38,0)) AS STRING), '.', "
                                f"substring_index(CAST(abs({r_adj}) AS STRING), '.', -1))")
        return f"CASE WHEN {whole} IS NULL THEN NULL ELSE {bind_sql(parts, 'q', text)} END"
    if isinstance(dtype, (T.DecimalType,) + INTEGRAL):
        return plain_number_sql(f"CAST({whole} AS STRING)")
    return double_plain_sql(dbl)


def normalized_sql(c: str, dtype: T.DataType) -> str:
    """A column whose distinct values are the values compared by value.

    Floating-point NaN payloads collapse to one NaN and -0.0 to 0.0.
    """
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return f"CASE WHEN isnan({c}) THEN double('NaN') WHEN {c} = 0 THEN 0.0D ELSE CAST({c} AS DOUBLE) END"
    return c
