"""Reconciliation of a source table against its target copy.

All checks of one table pair come from two passes per side:

1. one wide aggregate: row count, NULL keys, and per column non-NULL count,
   minimum, maximum, exact sum, longest string, plus the order-free checksum;
2. one aggregate over (column, value) for exact distinct counts, kept apart so the
   cheap checks stay a single scan with map-side partial aggregation.

The one-row results of both sides are joined and unfolded with ``inline`` into
check rows ``(table_name, column_name, check_name, category, source_value,
target_value, status)``. Nothing is collected; the driver only builds the plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipshape.functions.aggregates import exact_sum_aggs, exact_sum_sql, normalized_sql
from shipshape.functions.canonical import double_plain_sql, extreme_sql, plain_number_sql, quote, sql_string
from shipshape.functions.hashing import checksum_agg_sql, checksum_text_sql
from shipshape.operators.mapping import ColumnMap

CHECK_COLUMNS = ["table_name", "column_name", "check_name", "category", "source_value", "target_value", "status"]
CHECK_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in CHECK_COLUMNS])

# Checks computed per column, and the target type groups each applies to.
COLUMN_CHECK_GROUPS = {
    "null_count": ("numeric", "string", "date", "binary", "other"),
    "nonnull_count": ("numeric", "string", "date", "binary", "other"),
    "distinct_count": ("numeric", "string", "date", "binary", "other"),
    "min": ("numeric", "date"),
    "max": ("numeric", "date"),
    "sum": ("numeric",),
    "max_length": ("string",),
    "range_min": ("numeric",),
    "range_max": ("numeric",),
    "range_avg": ("numeric",),
}
TABLE_CHECKS = ("row_count", "key_nulls", "key_duplicates", "checksum", "no_new_duplicates")
# The checks a full reconciliation runs, in report order.
STANDARD_CHECKS = ("row_count", "key_nulls", "key_duplicates", "checksum", "null_count", "nonnull_count",
                   "distinct_count", "min", "max", "sum", "max_length")
CATEGORY = {
    "row_count": "completeness", "key_nulls": "integrity", "key_duplicates": "integrity",
    "no_new_duplicates": "integrity", "checksum": "accuracy", "null_count": "completeness",
    "nonnull_count": "completeness", "distinct_count": "accuracy", "min": "accuracy", "max": "accuracy",
    "sum": "accuracy", "max_length": "accuracy", "range_min": "accuracy", "range_max": "accuracy",
    "range_avg": "accuracy", "rejected_rows": "completeness",
}


@dataclass(frozen=True)
class ColumnPair:
    """A source column, its target column and the target type group deciding its checks."""

    source: str
    target: str
    group: str
    source_type: T.DataType
    target_type: T.DataType


def column_pairs(src: DataFrame, tgt: DataFrame, mapping: list[ColumnMap]) -> list[ColumnPair]:
    """Pairs of the mapping whose columns exist on both sides, in mapping order."""
    st = {f.name: f.dataType for f in src.schema.fields}
    tt = {f.name: f.dataType for f in tgt.schema.fields}
    missing = [m.source_column for m in mapping if m.source_column not in st] + \
              [m.target_column for m in mapping if m.target_column not in tt]
    if missing:
        raise ValueError(f"mapped columns missing: {missing}")
    return [ColumnPair(m.source_column, m.target_column, m.group, st[m.source_column], tt[m.target_column])
            for m in mapping]


def _wants(checks: set[str], pair: ColumnPair, name: str) -> bool:
    return name in checks and pair.group in COLUMN_CHECK_GROUPS[name]


def _side_aggregate(df: DataFrame, prefix: str, cols: list[tuple[str, T.DataType]], groups: list[str],
                    keys: list[str], checks: set[str]) -> DataFrame:
    """The one wide aggregate of one side; column i's results are named ``<prefix>c{i}__*``."""
    aggs = [f"count(1) AS {prefix}rows"]
    if keys and "key_nulls" in checks:
        aggs.append(f"count_if({' OR '.join(f'{quote(k)} IS NULL' for k in keys)}) AS {prefix}key_nulls")
    if "checksum" in checks:
        aggs.append(checksum_agg_sql(cols, f"{prefix}checksum"))
    for i, ((name, dtype), group) in enumerate(zip(cols, groups)):
        c, p = quote(name), f"{prefix}c{i}"

        def wants(check: str) -> bool:
            return check in checks and group in COLUMN_CHECK_GROUPS[check]

        aggs.append(f"count({c}) AS {p}__nonnull")
        if wants("min") or wants("max"):
            aggs += [f"min({c}) AS {p}__min", f"max({c}) AS {p}__max"]
        if wants("sum"):
            aggs += exact_sum_aggs(c, dtype, f"{p}__sum")
        if wants("max_length") and isinstance(dtype, T.StringType):
            aggs.append(f"max(length({c})) AS {p}__maxlen")
        if wants("range_min") or wants("range_max") or wants("range_avg"):
            d = f"CAST({c} AS DOUBLE)"
            aggs += [f"min({d}) AS {p}__dmin", f"max({d}) AS {p}__dmax", f"avg({d}) AS {p}__davg"]
    return df.selectExpr(*aggs)


def _short_value_sql(c: str, dtype: T.DataType) -> str:
    """A value as at most 33 bytes, equal exactly when the values are; long texts and binaries stand as their SHA-256."""
    if not isinstance(dtype, (T.StringType, T.BinaryType)):
        plain = c if isinstance(dtype, T.DecimalType) else sketch_input_sql(c, dtype)  # one column's decimals have one scale
        return f"CAST(CAST({plain} AS STRING) AS BINARY)"
    value = f"CAST({c} AS BINARY)"
    return f"IF(octet_length({value}) <= 32, {value}, concat(X'00', unhex(sha2({value}, 256))))"


def _side_distinct(df: DataFrame, prefix: str, cols: list[tuple[str, T.DataType]], keys: list[str],
                   want_keys: bool, want_cols: list[int]) -> DataFrame:
    """Exact distinct counts of the key and the listed columns, as one row.

    All columns are counted in one aggregate over (column, value). Only short values are shuffled, each once
    for every task that met it.
    """
    values = [(f"c{i}__distinct", _short_value_sql(quote(cols[i][0]), cols[i][1])) for i in want_cols]
    if want_keys and keys:
        types = {f.name: f.dataType for f in df.schema.fields}
        parts = [_short_value_sql(quote(k), types[k]) for k in keys]
        # Several parts are joined as hex, so that their borders stay clear.
        values.append(("key_distinct", parts[0] if len(parts) == 1 else f"CAST(concat_ws(':', {', '.join(f'hex({p})' for p in parts)}) AS BINARY)"))
    known = [f"{quote(k)} IS NOT NULL" for k in keys] if want_keys else []
    cells = ", ".join(f"named_struct('place', {i}, 'value', {f'IF({" AND ".join(known)}, {v}, NULL)' if name == 'key_distinct' else v})"
                      for i, (name, v) in enumerate(values))
    counted = (df.selectExpr(f"inline(array({cells}))").where("value IS NOT NULL").groupBy("place", "value").agg(F.lit(1).alias("one"))
               .groupBy("place").agg(F.count("*").alias("n")))
    return counted.selectExpr(*[f"coalesce(max(IF(place = {i}, n, NULL)), 0) AS {prefix}{name}" for i, (name, _) in enumerate(values)])


def _status_sql(ok: str) -> str:
    return f"CASE WHEN coalesce({ok}, false) THEN 'PASS' ELSE 'FAIL' END"


def _range_ok_sql(s: str, t: str, tolerance_pct: float) -> str:
    """Both NULL, the same non-finite value, or |t - s| <= |s| * pct / 100."""
    names = "('NaN', 'Infinity', '-Infinity')"
    finite = f"({s} NOT IN {names} AND {t} NOT IN {names})"
    within = f"abs(double({t}) - double({s})) <= abs(double({s})) * {float(tolerance_pct)!r} / 100.0"
    return (f"(({s} IS NULL AND {t} IS NULL) OR ({s} IS NOT NULL AND {t} IS NOT NULL AND "
            f"((NOT {finite} AND {s} = {t}) OR ({finite} AND {within}))))")


def reconcile_checks(src: DataFrame, tgt: DataFrame, pairs: list[ColumnPair], keys: list[str],
                     table_name: str, checks: tuple[str, ...] | set[str] = STANDARD_CHECKS,
                     tolerance_pct: float = 0.0) -> DataFrame:
    """Check rows of the requested checks for one source/target table pair.

    ``keys`` name the key columns on both sides (same names). Table checks come
    first, then the column checks column by column in mapping order.
    """
    checks = set(checks)
    s_cols = [(p.source, p.source_type) for p in pairs]
    t_cols = [(p.target, p.target_type) for p in pairs]
    groups = [p.group for p in pairs]
    row = _side_aggregate(src, "s_", s_cols, groups, keys, checks).crossJoin(
        _side_aggregate(tgt, "t_", t_cols, groups, keys, checks))
    want_key_distinct = bool(checks & {"key_duplicates", "no_new_duplicates"})
    distinct_cols = [i for i, p in enumerate(pairs) if _wants(checks, p, "distinct_count")]
    if want_key_distinct or distinct_cols:
        row = row.crossJoin(_side_distinct(src, "s_", s_cols, keys, want_key_distinct, distinct_cols)) \
                 .crossJoin(_side_distinct(tgt, "t_", t_cols, keys, want_key_distinct, distinct_cols))

    key_label = ",".join(keys)
    # (check, column, source value SQL, target value SQL, status rule over the two value columns)
    specs: list[tuple[str, str, str, str, object]] = []

    def emit(check: str, column: str, sv: str, tv: str, rule) -> None:
        specs.append((check, column, sv, tv, rule))

    def equal(a: str, b: str) -> str:
        return f"{a} <=> {b}"

    def same_value(i: int, ext: str):
        """Doubles are compared as they are, since their text is rounded; other values have one text each."""
        both = all(isinstance(t, (T.DoubleType, T.FloatType)) for t in (pairs[i].source_type, pairs[i].target_type))
        return (lambda a, b: f"s_c{i}__{ext} <=> t_c{i}__{ext}") if both else equal

    def num(c: str) -> str:
        return f"CAST({c} AS STRING)"

    if "row_count" in checks:
        emit("row_count", "*", num("s_rows"), num("t_rows"), equal)
    if "key_nulls" in checks and keys:
        emit("key_nulls", key_label, num("s_key_nulls"), num("t_key_nulls"), lambda a, b: f"{a} = '0' AND {b} = '0'")
    if keys and want_key_distinct:
        s_dup, t_dup = num("s_rows - s_key_distinct"), num("t_rows - t_key_distinct")
        if "key_duplicates" in checks:
            emit("key_duplicates", key_label, s_dup, t_dup, lambda a, b: f"{a} = '0' AND {b} = '0'")
        if "no_new_duplicates" in checks:
            emit("no_new_duplicates", key_label, s_dup, t_dup, lambda a, b: f"bigint({b}) <= bigint({a})")
    if "checksum" in checks:
        emit("checksum", "*", checksum_text_sql("s_rows", "s_checksum__sum"),
             checksum_text_sql("t_rows", "t_checksum__sum"), equal)

    for i, p in enumerate(pairs):
        c = f"c{i}"
        if _wants(checks, p, "null_count"):
            emit("null_count", p.source, num(f"s_rows - s_{c}__nonnull"), num(f"t_rows - t_{c}__nonnull"), equal)
        if _wants(checks, p, "nonnull_count"):
            emit("nonnull_count", p.source, num(f"s_{c}__nonnull"), num(f"t_{c}__nonnull"), equal)
        if _wants(checks, p, "distinct_count"):
            emit("distinct_count", p.source, num(f"s_{c}__distinct"), num(f"t_{c}__distinct"), equal)
        for ext in ("min", "max"):
            if _wants(checks, p, ext):
                emit(ext, p.source, extreme_sql(f"s_{c}__{ext}", p.source_type),
                     extreme_sql(f"t_{c}__{ext}", p.target_type), same_value(i, ext))
        if _wants(checks, p, "sum"):
            emit("sum", p.source, exact_sum_sql(p.source_type, f"{c}__sum", "s_"),
                 exact_sum_sql(p.target_type, f"{c}__sum", "t_"), equal)
        if _wants(checks, p, "max_length"):
            sl = f"coalesce(s_{c}__maxlen, 0)" if isinstance(p.source_type, T.StringType) else "0"
            tl = f"coalesce(t_{c}__maxlen, 0)" if isinstance(p.target_type, T.StringType) else "0"
            emit("max_length", p.source, num(sl), num(tl), lambda a, b: f"bigint({a}) <= bigint({b})")
        for name, agg in (("range_min", "dmin"), ("range_max", "dmax"), ("range_avg", "davg")):
            if _wants(checks, p, name):
                emit(name, p.source, double_plain_sql(f"s_{c}__{agg}"), double_plain_sql(f"t_{c}__{agg}"),
                     lambda a, b: _range_ok_sql(a, b, tolerance_pct))

    if not specs:
        return src.sparkSession.createDataFrame([], CHECK_SCHEMA)
    # Stage the values first: status rules then refer to plain columns, so no value
    # expression is repeated inside another.
    values = row.selectExpr(*[c for c in row.columns if c.endswith(("__min", "__max"))], *[x for n, (_, _, sv, tv, _) in enumerate(specs)
                              for x in (f"CAST({sv} AS STRING) AS v{n}_s", f"CAST({tv} AS STRING) AS v{n}_t")])
    structs = ", ".join(
        f"named_struct('table_name', {sql_string(table_name)}, 'column_name', {sql_string(column)}, "
        f"'check_name', {sql_string(check)}, 'category', {sql_string(CATEGORY[check])}, "
        f"'source_value', v{n}_s, 'target_value', v{n}_t, 'status', {_status_sql(rule(f'v{n}_s', f'v{n}_t'))})"
        for n, (check, column, _, _, rule) in enumerate(specs))
    return values.selectExpr(f"inline(array({structs}))")


def check_rejected_rows(state: DataFrame) -> DataFrame:
    """One check row per load_state row: the last load rejected no rows."""
    return state.selectExpr(
        "source_table AS table_name", "'*' AS column_name", "'rejected_rows' AS check_name",
        "'completeness' AS category", "CAST(coalesce(last_failed_rows, 0) AS STRING) AS source_value",
        "'0' AS target_value",
        "CASE WHEN coalesce(last_failed_rows, 0) = 0 THEN 'PASS' ELSE 'FAIL' END AS status")


def sketch_input_sql(c: str, dtype: T.DataType) -> str:
    """A value the HLL sketch accepts (int, long, string, binary) with the same distinctness.

    Numbers compare by value (all NaN one value), timestamps by instant, strings and
    binary exactly.
    """
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return c
    if isinstance(dtype, T.StringType):
        return f"concat('=', {c})"  # the sketch ignores empty values
    if isinstance(dtype, T.BinaryType):
        return f"concat(X'3D', {c})"
    if isinstance(dtype, (T.ByteType, T.ShortType)):
        return f"CAST({c} AS INT)"
    if isinstance(dtype, T.TimestampType):
        return f"unix_micros({c})"
    if isinstance(dtype, T.TimestampNTZType):
        return f"unix_micros(CAST({c} AS TIMESTAMP))"
    if isinstance(dtype, T.DateType):
        return f"unix_date({c})"
    if isinstance(dtype, T.DecimalType):
        return plain_number_sql(f"CAST({c} AS STRING)")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return f"CAST({normalized_sql(c, dtype)} AS STRING)"
    return f"CAST({c} AS STRING)"


def approx_distinct(src: DataFrame, tgt: DataFrame, pairs: list[ColumnPair], lg_k: int = 14) -> DataFrame:
    """HLL sketch distinct estimates per column on both sides, one aggregate each.

    For tables too large for exact distinct counts: no values are shuffled, only one
    fixed-size sketch (2^lg_k buckets, about 0.8% relative standard error at 14)
    per column and partition. Estimates ignore row order and repeats.
    """
    s = src.selectExpr(*[f"hll_sketch_agg({sketch_input_sql(quote(p.source), p.source_type)}, {lg_k}) AS s{i}"
                         for i, p in enumerate(pairs)])
    t = tgt.selectExpr(*[f"hll_sketch_agg({sketch_input_sql(quote(p.target), p.target_type)}, {lg_k}) AS t{i}"
                         for i, p in enumerate(pairs)])
    rows = ", ".join(f"named_struct('column_name', {sql_string(p.source)}, "
                     f"'source_estimate', double(hll_sketch_estimate(s{i})), "
                     f"'target_estimate', double(hll_sketch_estimate(t{i})))" for i, p in enumerate(pairs))
    return s.crossJoin(t).selectExpr(f"inline(array({rows}))")
