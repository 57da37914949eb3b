"""Row-by-row comparison of a source table with its target, by key.

Both sides are reduced to one row per key by a grouped ``max``/``min`` of whole-row
structs. The aggregates combine map-side, so a key held by millions of rows costs
one struct per partition, not one task holding all its rows. The two reduced
sides are hash-partitioned on the key by their aggregation and join without a
further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipshape.functions.canonical import canonical_sql, quote, sql_string
from shipshape.functions.hashing import key_sample_hash_sql

ORDER_FIELD = "__order"

# A key is one column name or several.
Key = str | list[str] | tuple[str, ...]


def key_columns(key: Key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def key_known_sql(key: Key) -> str:
    """Condition that no column of the key is NULL; such rows match nothing."""
    return " AND ".join(f"{quote(c)} IS NOT NULL" for c in key_columns(key))


def descending_sql(c: str, dtype: T.DataType) -> str:
    """A value whose ascending order is the descending order of ``c``."""
    if isinstance(dtype, T.TimestampType):
        return f"-unix_micros({c})"
    if isinstance(dtype, T.TimestampNTZType):
        return f"-unix_micros(CAST({c} AS TIMESTAMP))"
    if isinstance(dtype, T.DateType):
        return f"-unix_date({c})"
    return f"-({c})"


def top_and_bottom_rows(df: DataFrame, key: Key, version: str | None, highest: bool = True,
                        columns: list[str] | None = None) -> DataFrame:
    """Per key, the greatest and the least whole row among those at the extreme version.

    Output columns: those of the key, then ``hi`` and ``lo`` structs of the listed columns (all
    but the key by default). ``hi`` equals ``lo`` exactly when one distinct row holds
    the extreme version (highest, or lowest with ``highest=False``); otherwise different
    rows tie on it. With ``version`` None all rows of a key compete.
    """
    keys = key_columns(key)
    columns = columns if columns is not None else [c for c in df.columns if c not in keys]
    fields = ", ".join(f"{sql_string(c)}, {quote(c)}" for c in columns)
    if version is None:
        hi, lo = f"max(named_struct({fields}))", f"min(named_struct({fields}))"
        return df.groupBy(*map(quote, keys)).agg(F.expr(hi).alias("hi"), F.expr(lo).alias("lo"))
    vtype = {f.name: f.dataType for f in df.schema.fields}[version]
    v = quote(version)
    up, down = (v, descending_sql(v, vtype)) if highest else (descending_sql(v, vtype), v)
    hi = f"max(named_struct('{ORDER_FIELD}', {up}, {fields}))"
    lo = f"min(named_struct('{ORDER_FIELD}', {down}, {fields}))"
    agg = df.groupBy(*map(quote, keys)).agg(F.expr(hi).alias("hi"), F.expr(lo).alias("lo"))
    return agg.select(*map(quote, keys), F.col("hi").dropFields(ORDER_FIELD).alias("hi"),
                      F.col("lo").dropFields(ORDER_FIELD).alias("lo"))


def sample_keys(df: DataFrame, key: Key, sample_size: int) -> DataFrame:
    """The ``sample_size`` distinct non-NULL keys with the smallest key hash, ties by key.

    A top-k: every partition keeps at most ``sample_size`` keys, so the result's size
    is bounded by the parameter, never by the table.
    """
    names = [quote(c) for c in key_columns(key)]
    keys = df.selectExpr(*names).where(key_known_sql(key)).distinct()
    text = names[0] if len(names) == 1 else f"to_json(struct({', '.join(names)}))"
    return (keys.selectExpr(*names, f"{key_sample_hash_sql(text)} AS __h").orderBy("__h", *names)
            .limit(sample_size).select(*names))


def compare_rows(src: DataFrame, tgt: DataFrame, pairs, key: Key, version: str,
                 sample_size: int | None = None) -> DataFrame:
    """One row per distinct non-NULL source key: status and mismatched source columns.

    Status: 'ambiguous' when different source rows share the key's highest version,
    'missing' without a target row, 'duplicate' with more than one distinct target
    row, else 'match' or 'mismatch' by the canonical text of every mapped pair.
    """
    keys = key_columns(key)
    names = [quote(c) for c in keys]
    src = src.where(key_known_sql(key))
    if sample_size is not None:
        chosen = sample_keys(src, key, sample_size)
        src = src.join(chosen, keys, "left_semi")
        tgt = tgt.join(chosen, keys, "left_semi")
    s = top_and_bottom_rows(src, key, version, highest=True)
    t = top_and_bottom_rows(tgt, key, None).withColumnsRenamed({"hi": "thi", "lo": "tlo"})
    joined = s.join(t, keys, "left")
    checks = []
    for p in pairs:
        if p.source in keys or p.target in keys:
            continue
        s_text = canonical_sql(f"hi.{quote(p.source)}", p.source_type)
        t_text = canonical_sql(f"thi.{quote(p.target)}", p.target_type)
        checks.append(f"CASE WHEN NOT ({s_text} <=> {t_text}) THEN {sql_string(p.source)} END")
    mismatched = f"array_compact(array({', '.join(checks)}))" if checks else "CAST(array() AS ARRAY<STRING>)"
    status = ("CASE WHEN NOT (hi <=> lo) THEN 'ambiguous' WHEN thi IS NULL THEN 'missing' "
              "WHEN NOT (thi <=> tlo) THEN 'duplicate' WHEN size(mm) = 0 THEN 'match' ELSE 'mismatch' END")
    return (joined.selectExpr(*names, "hi", "lo", "thi", "tlo", f"{mismatched} AS mm")
            .selectExpr(*names, f"{status} AS status",
                        f"CASE WHEN {status} = 'mismatch' THEN mm ELSE CAST(array() AS ARRAY<STRING>) END "
                        "AS mismatched_columns"))


def differing_values(src: DataFrame, tgt: DataFrame, pairs, key: Key, version: str) -> DataFrame:
    """The canonical texts that differ, side by side, for every key that compare_rows calls a 'mismatch'."""
    keys = key_columns(key)
    s = top_and_bottom_rows(src.where(key_known_sql(key)), key, version, highest=True).where("hi <=> lo").drop("lo")
    t = top_and_bottom_rows(tgt, key, None).where("hi <=> lo").selectExpr(*map(quote, keys), "hi AS thi")
    texts = [f"named_struct('column_name', {sql_string(p.source)}, 'target_column', {sql_string(p.target)}, "
             f"'source_value', {canonical_sql(f'hi.{quote(p.source)}', p.source_type)}, "
             f"'target_value', {canonical_sql(f'thi.{quote(p.target)}', p.target_type)})"
             for p in pairs if p.source not in keys and p.target not in keys]
    return (s.join(t, keys).selectExpr(*map(quote, keys), f"inline(array({', '.join(texts)}))")
            .where("NOT (source_value <=> target_value)"))
