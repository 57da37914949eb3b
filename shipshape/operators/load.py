"""Loads as pure functions from (source, target) to the new target, and load bookkeeping.

Choosing one source row per key is a grouped ``max``/``min`` of whole-row structs
(see :mod:`shipshape.operators.compare`): one shuffle with map-side combining, so a
hot key never lands whole in one task. Upserts stream the target through a left
join against the chosen rows (at most one per key, so the buffered side of a
sort-merge join stays tiny and adaptive execution may broadcast a small delta);
inserts are an anti join against the target's distinct keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipshape.functions.canonical import quote
from shipshape.operators.compare import Key, key_columns, key_known_sql, top_and_bottom_rows


def choose_rows(df: DataFrame, key: Key, version: str | None, highest: bool = True) -> DataFrame:
    """One row per non-NULL key: the row with the highest (or lowest) version.

    Exact repeats count as one row; a key whose extreme version is held by different
    rows is left out. With ``version`` None, a key is kept only if all its rows are equal.
    """
    top = top_and_bottom_rows(df.where(key_known_sql(key)), key, version, highest)
    return top.where("hi <=> lo").selectExpr(*map(quote, key_columns(key)), "hi.*").select(*map(quote, df.columns))


def align(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` in its order; missing ones are NULL of the right type."""
    have = set(df.columns)
    return df.selectExpr(*[quote(f.name) if f.name in have else f"CAST(NULL AS {f.dataType.simpleString()}) AS {quote(f.name)}"
                           for f in schema.fields])


def distinct_keys(df: DataFrame, key: Key) -> DataFrame:
    """Distinct non-NULL keys; partial aggregation removes repeats before the shuffle."""
    return df.selectExpr(*map(quote, key_columns(key))).where(key_known_sql(key)).distinct()


def load_append(target: DataFrame, accepted: DataFrame, key: Key, version: str | None) -> DataFrame:
    """Target unchanged plus, for every key it lacks, the source row with the lowest version."""
    first = choose_rows(accepted, key, version, highest=False)
    new = first.join(distinct_keys(target, key), key_columns(key), "left_anti")
    return target.unionByName(align(new, target.schema))


def load_truncate_reload(target: DataFrame, accepted: DataFrame, key: Key, version: str | None,
                         source_is_empty: bool) -> DataFrame:
    """The latest source row per key replaces the target; the old target stays only when
    the source has no accepted row at all (``source_is_empty``, checked by the caller)."""
    if source_is_empty:
        return target
    return align(choose_rows(accepted, key, version, highest=True), target.schema)


def upsert_chosen(target: DataFrame, chosen: DataFrame, key: Key) -> DataFrame:
    """Matched target rows take every chosen column (a NULL overwrites); target-only
    columns keep their values; unmatched target rows, NULL keys included, stay; keys
    absent from the target are inserted once. Never deletes."""
    keys = key_columns(key)
    updated_cols = [c for c in chosen.columns if c not in keys]
    incoming = chosen.selectExpr(*[f"{quote(c)} AS {quote('__k_' + c)}" for c in keys], "true AS `__hit`",
                                 *[f"{quote(c)} AS {quote('__n_' + c)}" for c in updated_cols])
    same_key = F.expr(" AND ".join(f"{quote(c)} = {quote('__k_' + c)}" for c in keys))
    # Rows without a key match nothing; in the join they would all meet in one task.
    joined = target.where(key_known_sql(key)).join(incoming, same_key, "left")
    kept = joined.selectExpr(*[
        f"CASE WHEN `__hit` THEN {quote('__n_' + f.name)} ELSE {quote(f.name)} END AS {quote(f.name)}"
        if f.name in updated_cols else quote(f.name) for f in target.schema.fields])
    inserted = chosen.join(distinct_keys(target, key), keys, "left_anti")
    return kept.unionByName(target.where(f"NOT ({key_known_sql(key)})")).unionByName(align(inserted, target.schema))


def load_upsert(target: DataFrame, accepted: DataFrame, key: Key, version: str | None) -> DataFrame:
    """Upsert the latest accepted source row of every key into the target."""
    return upsert_chosen(target, choose_rows(accepted, key, version, highest=True), key)


def upsert_actions(chosen: DataFrame, target: DataFrame, key: Key) -> DataFrame:
    """Per chosen key: whether the upsert updates (key in target) or inserts it."""
    keys = key_columns(key)
    hits = distinct_keys(target, key).withColumn("__in_target", F.lit(True))
    return chosen.select(*map(quote, keys)).join(hits, keys, "left").selectExpr(
        *map(quote, keys), "coalesce(`__in_target`, false) AS in_target")


def load_metrics(table_name: str, conformed: DataFrame, chosen: DataFrame, target: DataFrame,
                 key: Key, mode: str = "upsert") -> DataFrame:
    """Rows read, inserted, updated, skipped and failed for one table's load, as one row.

    read = every conformed row; failed = rows with reasons; inserted / updated = chosen
    keys absent from / present in the old target (an update counts once per key, however
    many target rows it touches; truncate-reload inserts every chosen row); skipped is the
    rest: older versions, repeats, tied keys and keys an append found present.
    """
    counts = conformed.selectExpr("count(1) AS rows_read", "count_if(size(reasons) > 0) AS rows_failed")
    if mode == "truncate":
        acts = chosen.selectExpr("count(1) AS rows_inserted", "CAST(0 AS BIGINT) AS rows_updated")
    else:
        a = upsert_actions(chosen, target, key).selectExpr(
            "count_if(NOT in_target) AS rows_inserted", "count_if(in_target) AS rows_updated")
        acts = a if mode != "append" else a.selectExpr("rows_inserted", "CAST(0 AS BIGINT) AS rows_updated")
    return counts.crossJoin(acts).selectExpr(
        f"'{table_name}' AS table_name", "rows_read", "rows_inserted", "rows_updated",
        "rows_read - rows_failed - rows_inserted - rows_updated AS rows_skipped", "rows_failed",
        "rows_failed > 0 AS retry")


METRIC_COLUMNS = ["table_name", "rows_read", "rows_inserted", "rows_updated", "rows_skipped", "rows_failed", "retry"]


def with_total(metrics: DataFrame) -> DataFrame:
    """Metrics rows plus a total row '*' summing the counters; retry if any table retries."""
    total = metrics.selectExpr("'*' AS table_name", *[f"CAST(coalesce(sum({c}), 0) AS BIGINT) AS {c}" for c in
                                                       ("rows_read", "rows_inserted", "rows_updated", "rows_skipped",
                                                        "rows_failed")],
                               "coalesce(bool_or(retry), false) AS retry")
    return metrics.select(*METRIC_COLUMNS).unionByName(total.select(*METRIC_COLUMNS))


def advance_watermark(state: DataFrame, table_name: str, delta: DataFrame, version: str,
                      mode: str = "incremental") -> DataFrame:
    """New load state after one incremental run of ``table_name``.

    ``delta`` is the run's conformed rows (with ``reasons``). The table's version becomes
    the highest version in the delta, rejected rows included, and never moves backwards;
    an empty delta keeps the old one. Status is PARTIAL if any delta row failed, else
    SUCCESS. Other tables' rows and other columns are unchanged.
    """
    run = delta.selectExpr("count(1) AS `__read`", "count_if(size(reasons) > 0) AS `__failed`",
                           f"max({quote(version)}) AS `__max_v`")
    new = {"last_scn": "greatest(last_scn, `__max_v`)", "last_run_status": "IF(`__failed` > 0, 'PARTIAL', 'SUCCESS')",
           "last_mode": f"'{mode}'", "last_rows_read": "`__read`", "last_failed_rows": "`__failed`"}
    return state.crossJoin(run).selectExpr(*[
        f"IF(source_table = '{table_name}', {new[c]}, {quote(c)}) AS {quote(c)}" if c in new else quote(c) for c in state.columns])


def bootstrap_watermark(source: DataFrame, target: DataFrame, table_name: str, version: str) -> DataFrame:
    """Start version for a table with no state: the source's highest version if the target
    already holds rows, else NULL. Reads at most one target row."""
    has_rows = target.limit(1).selectExpr("count(1) > 0 AS has_rows")
    top = source.selectExpr(f"max({quote(version)}) AS max_v")
    return top.crossJoin(has_rows).selectExpr(
        f"'{table_name}' AS source_table", "CASE WHEN has_rows THEN max_v END AS last_scn",
        "has_rows AND max_v IS NOT NULL AS bootstrapped")
