"""Canonical text of values: one spelling per value, equal across databases.

Every rule is a built-in Spark SQL expression, so canonical text stays inside
whole-stage code generation and never leaves the JVM. The builders return SQL
expression text (``*_sql``) that callers hand to ``F.expr`` or ``selectExpr``:
one parse in the JVM per expression, however many functions it nests.

Rules by type:

* NULL stays NULL.
* Binary: lower-case hex.
* ``timestamp_ntz``: ``yyyy-MM-dd HH:mm:ss.ffffff``; zoned timestamps: their UTC
  instant in the same form, whatever the session time zone.
* Dates: ``yyyy-MM-dd``.
* Integers and decimals: plain digits, no exponent, fractional trailing zeros and a
  bare point removed, zero as ``0`` (``75000.00`` and ``75000`` both give ``75000``).
* Doubles: NaN and infinities give NULL; other values are rounded to 10 significant
  digits and written like C's ``%.10g``: trailing zeros dropped, exponent form such
  as ``1e+40`` only when the decimal exponent is below -4 or at least 10.
* Strings: trailing white space removed; a remainder that is an optional sign,
  digits and optionally a point and digits follows the decimal rule
  (``007.50`` gives ``7.5``). Leading spaces, case and Unicode are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# A number written as text: optional sign, digits, optionally a point and digits.
NUMERIC_TEXT_PATTERN = "^[+-]?[0-9]+([.][0-9]+)?$"
# Trailing white space, Unicode-aware (as a SQL literal, so the backslash is doubled).
TRAILING_SPACE_PATTERN = "(?U)\\\\s+$"
# Significant digits kept for floating-point values.
DOUBLE_DIGITS = 10
EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """A Python string as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def bind_sql(value: str, var: str, body: str) -> str:
    """Evaluate ``value`` once as lambda variable ``var`` inside ``body``.

    Keeps expression trees linear where a computed value is used several times.
    """
    return f"transform(array({value}), {var} -> {body})[0]"


def plain_number_sql(text: str) -> str:
    """Shortest form of plain decimal digits (``[+-]digits[.digits]``): no '+', no
    leading or fractional trailing zeros, no bare point, '0' for any zero."""
    t = f"regexp_replace({text}, '^[+]', '')"
    t = f"regexp_replace({t}, '^(-?)0+(?=[0-9])', '$1')"
    t = f"regexp_replace({t}, '([.][0-9]*?)0+$', '$1')"
    t = f"regexp_replace({t}, '[.]$', '')"
    return f"regexp_replace({t}, '^-0$', '0')"


def decimal_sql(c: str, dtype: T.DecimalType) -> str:
    """Canonical text of a decimal column.

    Spark writes decimals in plain notation with exactly ``scale`` fraction digits and no
    sign on zero, so trimming trailing zeros and then a bare point is enough when the
    scale is positive, and the plain text is already canonical when it is zero. Outside ANSI
    mode Spark writes small values with an exponent; those are formatted again.
    """
    if dtype.scale == 0:
        return f"CAST({c} AS STRING)"
    plain = f"IF(contains(CAST({c} AS STRING), 'E'), replace(format_number({c}, {dtype.scale}), ',', ''), CAST({c} AS STRING))"
    return f"TRIM(TRAILING '.' FROM TRIM(TRAILING '0' FROM {plain}))"


def finite_sql(x: str) -> str:
    return f"({x} IS NOT NULL AND NOT isnan({x}) AND abs({x}) != double('Infinity'))"


def double_sql(x: str) -> str:
    """``%.10g`` text of a double; NULL for NULL, NaN and infinities.

    Java's ``%g`` switches to exponent form at the same thresholds as C's but keeps
    trailing zeros, which are stripped from the mantissa afterwards.
    """
    g = f"format_string('%.{DOUBLE_DIGITS}g', {x})"
    g = f"regexp_replace({g}, '([.][0-9]*[1-9])0+(?=e|$)', '$1')"
    g = f"regexp_replace({g}, '[.]0+(?=e|$)', '')"
    return f"CASE WHEN NOT {finite_sql(x)} THEN NULL WHEN {x} = 0 THEN '0' ELSE {g} END"


def non_finite_sql(x: str) -> str:
    """'NaN', 'Infinity' or '-Infinity' for a non-finite double, else NULL."""
    return (f"CASE WHEN isnan({x}) THEN 'NaN' WHEN {x} = double('Infinity') THEN 'Infinity' "
            f"WHEN {x} = double('-Infinity') THEN '-Infinity' END")


def double_value_sql(x: str) -> str:
    """``%.10g`` text of a double with non-finite values spelled out instead of NULL."""
    return f"coalesce({non_finite_sql(x)}, {double_sql(x)})"


def double_plain_sql(x: str) -> str:
    """Plain decimal text (no exponent) of a double rounded to 10 significant digits.

    Non-finite values are spelled 'NaN', 'Infinity' and '-Infinity'. Meant for
    one-row results such as sums and averages.
    """
    n = DOUBLE_DIGITS
    # sci = 'd.ddddddddde+XX' of |v|; its 10 digits and exponent are read once each.
    parts = (f"named_struct('dg', concat(substring(sci, 1, 1), substring(substring_index(sci, 'e', 1), 3, {n - 1})), "
             f"'ex', int(substring_index(sci, 'e', -1)))")
    positional = (f"CASE WHEN p.ex < 0 THEN concat('0.', repeat('0', -p.ex - 1), p.dg) "
                  f"WHEN p.ex >= {n - 1} THEN concat(p.dg, repeat('0', p.ex - {n - 1})) "
                  f"ELSE concat(substring(p.dg, 1, p.ex + 1), '.', substring(p.dg, p.ex + 2)) END")
    trimmed = f"regexp_replace(regexp_replace({positional}, '([.][0-9]*?)0*$', '$1'), '[.]$', '')"
    body = bind_sql(f"format_string('%.{n - 1}e', abs(v))", "sci", bind_sql(parts, "p", trimmed))
    return bind_sql(x, "v", f"CASE WHEN v IS NULL THEN NULL WHEN NOT {finite_sql('v')} THEN {non_finite_sql('v')} "
                            f"WHEN v = 0 THEN '0' WHEN v < 0 THEN concat('-', {body}) ELSE {body} END")


def utc_ntz_sql(ts: str) -> str:
    """The UTC wall clock of a zoned timestamp, as ``timestamp_ntz``, whatever the session zone."""
    return f"timestampadd(MICROSECOND, unix_micros({ts}), {EPOCH_NTZ})"


def string_sql(s: str) -> str:
    """Strings: trailing white space removed, numeric text normalised as a decimal."""
    trimmed = f"regexp_replace({s}, '{TRAILING_SPACE_PATTERN}', '')"
    # The trimmed text appears three times; code generation evaluates the common
    # sub-expression once per row.
    return f"CASE WHEN {trimmed} RLIKE '{NUMERIC_TEXT_PATTERN}' THEN {plain_number_sql(trimmed)} ELSE {trimmed} END"


def lower_hex_sql(b: str) -> str:
    """Lower-case hex of binary; ``translate`` avoids a locale-aware case mapping per value."""
    return f"translate(hex({b}), 'ABCDEF', 'abcdef')"


def canonical_sql(c: str, dtype: T.DataType) -> str:
    """Canonical text of SQL expression ``c`` of the given Spark type (module rules)."""
    if isinstance(dtype, T.BinaryType):
        return lower_hex_sql(c)
    if isinstance(dtype, T.TimestampNTZType):
        return f"date_format({c}, '{TIMESTAMP_FORMAT}')"
    if isinstance(dtype, T.TimestampType):
        return f"date_format({utc_ntz_sql(c)}, '{TIMESTAMP_FORMAT}')"
    if isinstance(dtype, T.DateType):
        return f"date_format({c}, 'yyyy-MM-dd')"
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.BooleanType)):
        return f"CAST({c} AS STRING)"
    if isinstance(dtype, T.DecimalType):
        return decimal_sql(c, dtype)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return double_sql(f"CAST({c} AS DOUBLE)")
    if isinstance(dtype, T.StringType):
        return string_sql(c)
    return f"CAST({c} AS STRING)"


def extreme_sql(c: str, dtype: T.DataType) -> str:
    """Text of a minimum or maximum: canonical, but non-finite doubles spelled out."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return double_value_sql(f"CAST({c} AS DOUBLE)")
    return canonical_sql(c, dtype)


def canonical_text(c: str, dtype: T.DataType) -> Column:
    """Canonical text of column ``c`` (a name) as a Column."""
    return F.expr(canonical_sql(quote(c), dtype))


def canonicalize_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every (or every listed) column replaced by its canonical text, names kept."""
    wanted = set(columns or df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.selectExpr(*[f"{canonical_sql(quote(c), types[c])} AS {quote(c)}" if c in wanted else quote(c)
                           for c in df.columns])
