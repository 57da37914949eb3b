"""Conform source rows to a target schema, and mark the rows a target would refuse.

The chain for one table is ``apply_mapping`` -> ``sanitize_values`` ->
``cast_to_target`` -> reasons. Every step is one projection of built-in
expressions, so a whole table conforms in a single pass with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shipshape.functions.canonical import quote, sql_string
from shipshape.operators.mapping import ColumnMap, apply_mapping

REASONS = "reasons"


def sanitize_sql(c: str, dtype: T.DataType) -> str:
    """A storable value: NaN and infinities become NULL; everything else is unchanged."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return f"CASE WHEN isnan({c}) OR abs({c}) = double('Infinity') THEN NULL ELSE {c} END"
    if isinstance(dtype, (T.YearMonthIntervalType, T.DayTimeIntervalType, T.CalendarIntervalType)):
        return f"CAST({c} AS STRING)"
    return c


def sanitize_values(df: DataFrame) -> DataFrame:
    """Every row kept, same columns; non-finite floats become NULL, intervals become text.

    Binary stays binary byte for byte; strings, timestamps, integers and decimals are
    unchanged. Sanitizing twice equals sanitizing once.
    """
    exprs = []
    for f in df.schema.fields:
        c = quote(f.name)
        s = sanitize_sql(c, f.dataType)
        exprs.append(c if s == c else f"{s} AS {c}")
    return df.selectExpr(*exprs)


def target_types(mapping: list[ColumnMap]) -> dict[str, T.DataType]:
    """Spark type of every mapped target column."""
    return {m.target_column: (m.target_type.spark_type() if m.target_type else T.StringType()) for m in mapping}


def cast_sql(c: str, source: T.DataType, target: T.DataType) -> str:
    """Conversion to the target type; a value that cannot be represented becomes NULL."""
    if source == target:
        return c
    return f"try_cast({c} AS {target.simpleString()})"


def cast_to_target(df: DataFrame, mapping: list[ColumnMap]) -> DataFrame:
    """Convert each mapped column (already under its target name) to its target's Spark type.

    Values that do not fit become NULL (``try_cast``); decimals whose scale only grows
    keep their value exactly. Strings are not cut here and NaN stays NaN.
    """
    types = target_types(mapping)
    current = {f.name: f.dataType for f in df.schema.fields}
    return df.selectExpr(*[f"{cast_sql(quote(m.target_column), current[m.target_column], types[m.target_column])} "
                           f"AS {quote(m.target_column)}" for m in mapping])


def reason_sqls(m: ColumnMap, value: str, before: str | None) -> list[str]:
    """SQL for the refusal codes of one column: not_null, overflow, too_long (in that order)."""
    out = []
    name = m.target_column
    if not m.target_nullable:
        out.append(f"CASE WHEN {value} IS NULL THEN {sql_string('not_null:' + name)} END")
    if before is not None:
        out.append(f"CASE WHEN {before} IS NOT NULL AND {value} IS NULL THEN {sql_string('overflow:' + name)} END")
    t = m.target_type
    if t is not None and t.length is not None and t.group == "string":
        out.append(f"CASE WHEN length({value}) > {t.length} THEN {sql_string('too_long:' + name)} END")
    return out


def conform(df: DataFrame, mapping: list[ColumnMap]) -> DataFrame:
    """Map, sanitize and cast one table's rows and add ``reasons`` (array of refusal codes).

    Reasons follow mapping order: ``not_null:<col>`` for NULL in a NOT NULL target
    column, ``overflow:<col>`` where a value became NULL only because it does not fit,
    ``too_long:<col>`` where a string exceeds its NVARCHAR(n) limit in characters.
    Accepted rows have an empty array; every input row comes out once.
    """
    mapped = sanitize_values(apply_mapping(df, mapping))
    types = target_types(mapping)
    current = {f.name: f.dataType for f in mapped.schema.fields}
    staged_cols, reason_exprs = [], []
    for i, m in enumerate(mapping):
        c = quote(m.target_column)
        cast = cast_sql(c, current[m.target_column], types[m.target_column])
        staged_cols.append(f"{cast} AS {c}")
        if cast != c:
            staged_cols.append(f"{c} AS `__before{i}`")
            reason_exprs += reason_sqls(m, c, f"`__before{i}`")
        else:
            reason_exprs += reason_sqls(m, c, None)
    staged = mapped.selectExpr(*staged_cols)
    reasons = f"array_compact(array({', '.join(reason_exprs)}))" if reason_exprs else "CAST(array() AS ARRAY<STRING>)"
    return staged.selectExpr(*[quote(m.target_column) for m in mapping], f"{reasons} AS {REASONS}")


def accepted(conformed: DataFrame) -> DataFrame:
    """Rows without refusal reasons, reasons column dropped."""
    return conformed.where(f"size({REASONS}) = 0").drop(REASONS)


def rejected(conformed: DataFrame) -> DataFrame:
    """Rows with at least one refusal reason."""
    return conformed.where(f"size({REASONS}) > 0")
