"""Whole load and reconciliation jobs over a :class:`~shipshape.sources.store.TableStore`.

A load job, for one table:

1. reads the source (only the delta for incremental and window modes; the filter is
   pushed to the scan),
2. conforms it and writes the conformed rows once to a staging version in the store,
   which cuts the lineage: later steps and retried tasks read files, never recompute
   the source,
3. writes the refused rows to the run's own folder,
4. writes what the accepted rows change: appends and windows add files, an upsert
   replaces only the folders that its keys fall into, a reload replaces all,
5. publishes rejects, target and load state in one commit. A failure before it leaves
   all three as they were, and so does another job that changed the target meanwhile.

Metrics are small aggregates collected to the driver for the run report.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from shipshape.functions.canonical import quote
from shipshape.operators import load as L
from shipshape.operators.compare import Key, key_columns
from shipshape.operators.conform import REASONS, conform
from shipshape.operators.mapping import ColumnMap
from shipshape.sources import scans
from shipshape.sources.store import BUCKET, TableStore, bucket_sql

STATE = "load_state"


@dataclass(frozen=True)
class TableSpec:
    """One table to migrate: its source and target names, key (one column or several) and change columns."""

    source_table: str
    target_table: str
    key: Key
    version: str | None = None
    change_time: str | None = None


@dataclass
class LoadResult:
    """What one table's load did."""

    table_name: str
    status: str
    metrics: dict
    error: str | None = None


def stage_conformed(store: TableStore, spec: TableSpec, source: DataFrame, mapping: list[ColumnMap],
                    run_id: str) -> DataFrame:
    """Conform the source once and read it back from the store (lineage cut here)."""
    path = store.write_version(f"_staging/{run_id}/{spec.source_table}", conform(source, mapping))
    return store.spark.read.parquet(path)


def written_rejects(store: TableStore, conformed: DataFrame, table_name: str, run_id: str) -> dict[str, dict]:
    """Write the refused rows of a run, with their reasons; they count once the run publishes them."""
    cols = [quote(c) for c in conformed.columns]
    refused = conformed.where(f"size({REASONS}) > 0").selectExpr(f"'{table_name}' AS table_name", f"'{run_id}' AS run_id", *cols)
    return store.rejects_version(table_name, run_id, refused)


def reject_sample(rejects: DataFrame, key: Key, per_table: int = 5, per_run: int = 20) -> DataFrame:
    """At most ``per_table`` rejects per table and ``per_run`` per run, for the run report.

    ``row_number() <= n`` lets Spark limit each group inside every map task before the
    shuffle, so a table with billions of rejects still ships only n rows per task.
    """
    order = [F.col(quote(c)).asc_nulls_last() for c in key_columns(key)]
    w = Window.partitionBy("run_id", "table_name").orderBy(*order)
    per_t = rejects.withColumn("__n", F.row_number().over(w)).where(f"`__n` <= {per_table}").drop("__n")
    w2 = Window.partitionBy("run_id").orderBy("table_name", *order)
    return per_t.withColumn("__n", F.row_number().over(w2)).where(f"`__n` <= {per_run}").drop("__n")


def merged(store: TableStore, name: str, keys: DataFrame, key: Key, change: Callable[[DataFrame], DataFrame]) -> dict:
    """An unpublished version of a table in which only the buckets of ``keys`` are rewritten.

    ``change`` gets the rows of those buckets and returns their successors, new keys included.
    """
    target, bucket = store.read(name), bucket_sql(", ".join(map(quote, key_columns(key))))
    touched = [row[0] for row in keys.selectExpr(bucket).distinct().collect()]
    return store.with_buckets_replaced(name, touched, lambda rows: L.align(change(rows), target.schema).withColumn(BUCKET, F.expr(bucket)))


def _state_row(store: TableStore, table: str) -> dict:
    if not store.has(STATE):
        return {}
    rows = store.read(STATE).where(F.col("source_table") == table).limit(1).collect()
    return rows[0].asDict() if rows else {}


def updated_state(store: TableStore, table: str, changes: dict) -> DataFrame:
    """The load-state table with one table's row replaced (or added) by ``changes``."""
    state = store.read(STATE)
    old = _state_row(store, table)
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    row = {f.name: old.get(f.name) for f in state.schema.fields}
    row.update({"source_table": table, "updated_at": now, **changes})
    new = store.spark.createDataFrame([Row(**row)], state.schema)
    return state.where(F.col("source_table") != table).unionByName(new)


def publish_load(store: TableStore, spec: TableSpec, tables: dict[str, dict], changes: dict, read_at: dict, meta: dict) -> None:
    """Publish what a load wrote together with its row of the load state.

    The state table is shared by all loads, so its new version starts from the one that is current
    now; the loaded tables must still be as they were at ``read_at``.
    """
    now = store.latest_commit()
    state = store.replaced(STATE, updated_state(store, spec.source_table, changes))
    expected = {**now["tables"], **{name: read_at["tables"].get(name) for name in tables}}
    store.commit({**tables, STATE: state}, meta, {"tables": expected})


def run_table_load(store: TableStore, spec: TableSpec, source: DataFrame, mapping: list[ColumnMap],
                   mode: str, run_id: str) -> LoadResult:
    """Load one table in ``mode`` and publish the result.

    Modes: append, truncate, upsert, incremental (upsert of newer versions), window (plain insert
    of what changed since the watermark) and window_upsert (the same rows, upserted by key).
    Key columns must be mapped; version and change-time columns are read from the source.
    Returns counters; rejects, state and target are published together.
    """
    spark, read_at = store.spark, store.latest_commit()
    state = _state_row(store, spec.source_table)
    window_hi = None
    if mode == "incremental":
        if spec.version is None:
            raise ValueError("incremental loads need a version column")
        source = scans.scan_since_version(source, spec.version, state.get("last_scn"))
    elif mode in ("window", "window_upsert"):
        last, window_hi, n = scans.watermark_bounds(source, spec.change_time, state.get("last_success_ts"))
        if n == 0 or window_hi is None:
            return LoadResult(spec.source_table, "SUCCESS", {"rows_read": 0, "rows_inserted": 0, "rows_updated": 0,
                                                              "rows_skipped": 0, "rows_failed": 0, "retry": False,
                                                              "window_last": last, "window_hi": None})
        source = scans.scan_watermark_window(source, spec.change_time, last, window_hi)

    conformed = stage_conformed(store, spec, source, mapping, run_id)
    rejects = written_rejects(store, conformed, spec.source_table, run_id)
    good = conformed.where(f"size({REASONS}) = 0").drop(REASONS)
    if not store.has(spec.target_table):
        raise ValueError(f"target table {spec.target_table} does not exist; evolve it first")
    target = store.read(spec.target_table)

    version = spec.version
    stats = conformed.selectExpr("count(1) AS rows_read", f"count_if(size({REASONS}) > 0) AS rows_failed",
                                 f"max({quote(version)}) AS top" if version else "CAST(NULL AS BIGINT) AS top"
                                 ).collect()[0]
    accepted = stats["rows_read"] - stats["rows_failed"]

    def chosen_rows(highest: bool = True) -> DataFrame:
        """Write the chosen rows once; the metrics and the new target both read the files."""
        rows = L.choose_rows(good, spec.key, version, highest)
        return spark.read.parquet(store.write_version(f"_staging/{run_id}/{spec.source_table}_chosen", rows))

    updated = 0
    if mode == "append":
        new = chosen_rows(highest=False).join(L.distinct_keys(target, spec.key), key_columns(spec.key), "left_anti")
        path = store.write_version(spec.target_table, L.align(new, target.schema))
        new_target, inserted = store.with_paths_added(spec.target_table, [path]), spark.read.parquet(path).count()
    elif mode == "truncate":
        chosen = chosen_rows()
        inserted = chosen.count()
        new_target = (store.replaced(spec.target_table, L.align(chosen, target.schema)) if accepted
                      else store.current(spec.target_table))
    elif mode in ("upsert", "incremental", "window_upsert"):
        chosen = chosen_rows()
        acts = L.upsert_actions(chosen, target, spec.key).selectExpr(
            "count_if(NOT in_target) AS ins", "count_if(in_target) AS upd").collect()[0]
        inserted, updated = acts["ins"], acts["upd"]
        new_target = merged(store, spec.target_table, chosen, spec.key, lambda rows: L.upsert_chosen(rows, chosen, spec.key))
    elif mode == "window":
        new_target, inserted = store.extended(spec.target_table, L.align(good, target.schema)), accepted
    else:
        raise ValueError(f"unknown load mode {mode!r}")

    m = {"rows_read": stats["rows_read"], "rows_inserted": inserted, "rows_updated": updated,
         "rows_failed": stats["rows_failed"],
         "rows_skipped": accepted - inserted - updated,
         "retry": stats["rows_failed"] > 0}
    status = "PARTIAL" if m["rows_failed"] > 0 else "SUCCESS"
    changes = {"last_mode": mode, "last_run_status": status,
               "last_error": None, "last_rows_read": m["rows_read"], "last_rows_updated": m["rows_updated"],
               "last_duplicates_skipped": m["rows_skipped"], "last_failed_rows": m["rows_failed"],
               "last_row_count": m["rows_inserted"] + m["rows_updated"],
               "last_message": f"{mode} run {run_id}"}
    # An append skips newer versions of known keys, so a later increment must still read them.
    if version is not None and mode in ("incremental", "upsert", "truncate"):
        top = stats["top"]
        old_v = state.get("last_scn")
        changes["last_scn"] = old_v if top is None else (top if old_v is None else max(old_v, top))
    if window_hi is not None:
        changes["last_success_ts"] = window_hi
        m["window_hi"] = window_hi
    publish_load(store, spec, {spec.target_table: new_target, **rejects}, changes, read_at,
                 {"run_id": run_id, "mode": mode, "table": spec.source_table})
    return LoadResult(spec.source_table, status, m)


def record_failure(store: TableStore, spec: TableSpec, mode: str, run_id: str, error: Exception) -> LoadResult:
    """A failed load: keep the old version, add 1 failure to the state row, report zeros."""
    old = _state_row(store, spec.source_table)
    changes = {"last_mode": mode, "last_run_status": "FAILED", "last_error": str(error)[:1000],
               "last_message": f"{mode} run {run_id}",
               "last_failed_rows": (old.get("last_failed_rows") or 0) + 1}
    store.publish({STATE: updated_state(store, spec.source_table, changes)},
                  {"run_id": run_id, "mode": mode, "table": spec.source_table, "failed": True})
    zeros = {"rows_read": 0, "rows_inserted": 0, "rows_updated": 0, "rows_skipped": 0, "rows_failed": 0,
             "retry": False}
    return LoadResult(spec.source_table, "FAILED", zeros, str(error))


def metrics_frame(spark, results: list[LoadResult], with_status: bool = True) -> DataFrame:
    """Per-table metrics plus a total row '*', as a DataFrame."""
    cols = ["rows_read", "rows_inserted", "rows_updated", "rows_skipped", "rows_failed"]
    rows = [(r.table_name, r.status, *[int(r.metrics[c]) for c in cols], bool(r.metrics["retry"])) for r in results]
    order = {"FAILED": 2, "PARTIAL": 1, "SUCCESS": 0}
    worst = max((r.status for r in results), key=lambda s: order[s], default="SUCCESS")
    totals = [sum(r[i] for r in rows) for i in range(2, 7)]
    rows.append(("*", worst, *totals, any(r[7] for r in rows)))
    df = spark.createDataFrame(rows, "table_name string, status string, rows_read bigint, rows_inserted bigint, "
                                     "rows_updated bigint, rows_skipped bigint, rows_failed bigint, retry boolean")
    return df if with_status else df.drop("status")
