"""Load queries and jobs over a folder of tables (``src_orders``, ``tgt_orders``, mappings, state).

Pure queries return the new target without writing anything. Jobs copy nothing
up front: they open a fresh store under the session's shared folder, register the
folder's target and load-state tables as its first versions, run, publish, and
return the published target read back from the store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipshape.functions.canonical import canonicalize_columns, quote
from shipshape.operators import conform as C
from shipshape.operators import load as L
from shipshape.operators import planning as P
from shipshape.operators import reconcile as R
from shipshape.operators import report as RP
from shipshape.operators.mapping import apply_mapping as apply_mapping_op
from shipshape.operators.mapping import scan_columns, table_mapping, usable_mappings
from shipshape.plans.jobs import (STATE, LoadResult, TableSpec, metrics_frame, record_failure, reject_sample,
                                  run_table_load, written_rejects)
from shipshape.session import new_run_dir
from shipshape.sources import balanced, scans
from shipshape.sources.store import TableStore
from shipshape.sources.tables import SRC_ORDERS_SCHEMA, read_declared, read_table, table_exists, table_path

ORDERS = TableSpec("src_orders", "tgt_orders", "order_id", version="row_scn", change_time="last_modified")
CUSTOMERS = TableSpec("src_customers", "tgt_customers", "customer_id")
ORDERS_DATABASE = "ORDERDB"


def orders_mapping(spark: SparkSession, root: str):
    return table_mapping(read_table(spark, root, "column_mappings"), ORDERS.source_table, ORDERS.target_table)


def conformed_orders(spark: SparkSession, root: str, source: DataFrame | None = None) -> DataFrame:
    src = source if source is not None else read_table(spark, root, ORDERS.source_table)
    return C.conform(src, orders_mapping(spark, root))


def accepted_orders(spark: SparkSession, root: str, source: DataFrame | None = None) -> DataFrame:
    return C.accepted(conformed_orders(spark, root, source))


def stored(spark: SparkSession, root: str, column: str):
    return scans.stored_value(read_table(spark, root, STATE), ORDERS.source_table, column)


# -- scans ------------------------------------------------------------------------
def scan_table(spark: SparkSession, root: str) -> DataFrame:
    """The mapped columns of src_orders, read with the declared schema; fails if one is missing."""
    mapping = orders_mapping(spark, root)
    src = read_declared(spark, table_path(root, ORDERS.source_table), SRC_ORDERS_SCHEMA,
                        required=[m.source_column for m in mapping])
    return scan_columns(src, mapping)


def scan_key_ranges(spark: SparkSession, root: str, step: int = 50_000) -> DataFrame:
    return scans.scan_key_ranges(read_table(spark, root, ORDERS.source_table), ORDERS.key, step)


def scan_balanced_ranges(spark: SparkSession, root: str, readers: int = 32) -> DataFrame:
    """Ranges of order_id with nearly equal row counts, one for each parallel reader."""
    return balanced.scan_balanced_ranges(spark, read_table(spark, root, ORDERS.source_table), ORDERS.key, readers)


def scan_since_version(spark: SparkSession, root: str) -> DataFrame:
    src = read_table(spark, root, ORDERS.source_table)
    return scans.scan_since_version(src, ORDERS.version, stored(spark, root, "last_scn"))


def scan_watermark_window(spark: SparkSession, root: str) -> DataFrame:
    """src_orders rows with last < last_modified <= the latest change time seen now.

    The bounds and the number of rows are stored as a run report before the rows are read.
    """
    src = read_table(spark, root, ORDERS.source_table)
    last, hi, rows = scans.watermark_bounds(src, ORDERS.change_time, stored(spark, root, "last_success_ts"))
    TableStore(spark, new_run_dir(spark, "window-scan")).write_report("run-0001", "window", spark.createDataFrame(
        [(ORDERS.source_table, last, hi, rows)], "table_name string, last timestamp_ntz, hi timestamp_ntz, rows long"))
    return scans.scan_watermark_window(src, ORDERS.change_time, last, hi)


# -- conform ----------------------------------------------------------------------
def apply_mapping(spark: SparkSession, root: str) -> DataFrame:
    return apply_mapping_op(read_table(spark, root, ORDERS.source_table), orders_mapping(spark, root))


def cast_to_target(spark: SparkSession, root: str) -> DataFrame:
    mapping = orders_mapping(spark, root)
    return C.cast_to_target(apply_mapping_op(read_table(spark, root, ORDERS.source_table), mapping), mapping)


def sanitize_values(spark: SparkSession, root: str) -> DataFrame:
    return C.sanitize_values(read_table(spark, root, ORDERS.source_table))


def canonicalize_values(spark: SparkSession, root: str) -> DataFrame:
    return canonicalize_columns(read_table(spark, root, ORDERS.source_table))


def split_rejects(spark: SparkSession, root: str) -> DataFrame:
    return conformed_orders(spark, root)


# -- pure loads -------------------------------------------------------------------
def load_append(spark: SparkSession, root: str) -> DataFrame:
    return L.load_append(read_table(spark, root, ORDERS.target_table), accepted_orders(spark, root),
                         ORDERS.key, ORDERS.version)


def load_truncate_reload(spark: SparkSession, root: str) -> DataFrame:
    good = accepted_orders(spark, root)
    return L.load_truncate_reload(read_table(spark, root, ORDERS.target_table), good, ORDERS.key, ORDERS.version,
                                  good.isEmpty())


def load_upsert(spark: SparkSession, root: str) -> DataFrame:
    return L.load_upsert(read_table(spark, root, ORDERS.target_table), accepted_orders(spark, root),
                         ORDERS.key, ORDERS.version)


def load_incremental(spark: SparkSession, root: str) -> DataFrame:
    src = scan_since_version(spark, root)
    return L.load_upsert(read_table(spark, root, ORDERS.target_table), accepted_orders(spark, root, src),
                         ORDERS.key, ORDERS.version)


def load_watermark_window(spark: SparkSession, root: str) -> DataFrame:
    """Insert the window's accepted rows as they are and store its upper bound as the new watermark."""
    return _load_job(spark, root, "window")


def advance_watermark(spark: SparkSession, root: str) -> DataFrame:
    """The load state after one incremental run, stored together with the run's rejects."""
    store, run_id = open_store(spark, root, "advance-watermark"), "run-0001"
    delta = conformed_orders(spark, root, scan_since_version(spark, root))
    rejects = written_rejects(store, delta, ORDERS.source_table, run_id)
    state = L.advance_watermark(store.read(STATE), ORDERS.source_table, delta, ORDERS.version)
    store.commit({**rejects, STATE: store.replaced(STATE, state)}, {"run_id": run_id})
    return store.read(STATE).select("source_table", "last_scn", "last_run_status", "last_mode", "last_rows_read", "last_failed_rows")


def bootstrap_watermark(spark: SparkSession, root: str) -> DataFrame:
    return L.bootstrap_watermark(read_table(spark, root, ORDERS.source_table),
                                 read_table(spark, root, ORDERS.target_table), ORDERS.source_table, ORDERS.version)


def load_metrics(spark: SparkSession, root: str) -> DataFrame:
    conformed = conformed_orders(spark, root)
    chosen = L.choose_rows(C.accepted(conformed), ORDERS.key, ORDERS.version, highest=True)
    m = L.load_metrics(ORDERS.source_table, conformed, chosen, read_table(spark, root, ORDERS.target_table),
                       ORDERS.key, "upsert")
    return L.with_total(m)


def evolve_plan(spark: SparkSession, root: str, database: str = ORDERS_DATABASE) -> tuple[DataFrame, dict]:
    mappings = usable_mappings(read_table(spark, root, "column_mappings")).where(
        F.col("source_database") == database)
    names = [r[0] for r in mappings.select("target_table").distinct().collect()]
    schemas = {n: spark.read.parquet(table_path(root, n)).schema for n in names
               if table_exists(spark, root, n)}
    return P.evolve_target(mappings, P.existing_columns(spark, schemas)), schemas


def evolve_target(spark: SparkSession, root: str) -> DataFrame:
    """Create missing target tables and add newly mapped columns; returns what became of each column."""
    store = TableStore(spark, new_run_dir(spark, "evolve"))
    plan, schemas = evolve_plan(spark, root)
    if schemas:
        store.register({name: table_path(root, name) for name in schemas})
    apply_evolution(store, plan)
    return plan


def apply_evolution(store: TableStore, plan: DataFrame) -> None:
    """Publish the tables and columns that a plan of ``evolve_target`` adds; existing rows and files stay.

    The plan is as long as the target tables have columns.
    """
    new: dict[str, list[T.StructField]] = {}
    created = set()
    for row in plan.where("action <> 'existing'").orderBy("target_table", "column_name").collect():
        new.setdefault(row["target_table"], []).append(T.StructField(row["column_name"], T.DataType.fromDDL(row["data_type"])))
        created |= {row["target_table"]} if row["action"] == "created" else set()
    if new:
        store.commit({name: store.replaced(name, store.spark.createDataFrame([], T.StructType(fields))) if name in created
                      else store.with_columns_added(name, fields) for name, fields in new.items()}, {"action": "evolve"})


def delta_plan(spark: SparkSession, root: str) -> DataFrame:
    return P.delta_plan(read_table(spark, root, "obj_catalog"))


def estimate_volume(spark: SparkSession, root: str) -> DataFrame:
    return P.estimate_volume(read_table(spark, root, "obj_catalog"))


def check_totals(spark: SparkSession, root: str) -> DataFrame:
    return P.check_totals(read_table(spark, root, "obj_catalog"))


# -- sinks ------------------------------------------------------------------------
def open_store(spark: SparkSession, root: str, purpose: str) -> TableStore:
    """A fresh store for one run, starting from the folder's target and state tables."""
    store = TableStore(spark, new_run_dir(spark, purpose))
    store.register({ORDERS.target_table: table_path(root, ORDERS.target_table),
                    STATE: table_path(root, STATE)})
    return store


def write_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the accepted conformed rows to a new target location and read them back."""
    store = TableStore(spark, new_run_dir(spark, "write-table"))
    counted = Observation("written")
    store.publish({ORDERS.target_table: accepted_orders(spark, root).observe(counted, F.count("*").alias("n"))}, {"action": "write_table"})
    back = store.read(ORDERS.target_table)
    if back.count() != counted.get["n"]:
        raise RuntimeError("row count read back differs from rows written")
    return back


def write_rejects(spark: SparkSession, root: str, run_id: str = "run-0001") -> DataFrame:
    """Store the refused rows by table and run and read them back."""
    store = TableStore(spark, new_run_dir(spark, "write-rejects"))
    conformed = conformed_orders(spark, root)
    store.commit(written_rejects(store, conformed, ORDERS.source_table, run_id), {"run_id": run_id})
    back = store.read_rejects(ORDERS.source_table).where(F.col("run_id") == run_id)
    store.write_report(run_id, "reject_sample", reject_sample(back, ORDERS.key))
    return back.select("table_name", "run_id", *conformed.columns)


def write_run_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the reconciliation as run-0001 and run-0002 and read the latest back from its files."""
    from shipshape.plans.reconciliation import reconcile

    store = TableStore(spark, new_run_dir(spark, "run-report"))
    store.write_report("run-0001", "checks", reconcile(spark, root))
    store.write_report("run-0002", "checks", store.read_report("run-0001", "checks"))
    latest = store.report_runs()[-1]
    return store.read_report(latest, "checks").selectExpr(f"'{latest}' AS run_id", *R.CHECK_COLUMNS)


# -- jobs -------------------------------------------------------------------------
def _load_job(spark: SparkSession, root: str, mode: str) -> DataFrame:
    store = open_store(spark, root, f"{mode}-load")
    run_id = f"run-{uuid.uuid4().hex[:8]}"
    result = run_table_load(store, ORDERS, read_table(spark, root, ORDERS.source_table),
                            orders_mapping(spark, root), mode, run_id)
    store.write_report(run_id, "metrics", metrics_frame(spark, [result]))
    return store.read(ORDERS.target_table)


def full_reload_job(spark: SparkSession, root: str) -> DataFrame:
    return _load_job(spark, root, "truncate")


def append_load_job(spark: SparkSession, root: str) -> DataFrame:
    return _load_job(spark, root, "append")


def upsert_load_job(spark: SparkSession, root: str) -> DataFrame:
    return _load_job(spark, root, "upsert")


def incremental_load_job(spark: SparkSession, root: str) -> DataFrame:
    return _load_job(spark, root, "incremental")


def watermark_window_job(spark: SparkSession, root: str) -> DataFrame:
    return _load_job(spark, root, "window")


def watermark_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the watermark window upserted by key instead of inserted as they come."""
    return _load_job(spark, root, "window_upsert")


def create_target(store: TableStore, spark: SparkSession, spec: TableSpec, mapping) -> None:
    """Create an empty target table with the mapped columns, typed from their target types."""
    schema = T.StructType([T.StructField(m.target_column, C.target_types(mapping)[m.target_column])
                           for m in mapping])
    store.publish({spec.target_table: spark.createDataFrame([], schema)},
                  {"action": "create", "table": spec.target_table})


def migrate_all_tables(spark: SparkSession, root: str, mode: str = "upsert") -> DataFrame:
    """Load src_orders and src_customers in one run; a table's failure is recorded, not raised.

    Missing targets are created from their mappings first.
    """
    store = open_store(spark, root, "migrate")
    run_id = f"run-{uuid.uuid4().hex[:8]}"
    results: list[LoadResult] = []
    mappings = read_table(spark, root, "column_mappings")
    for spec in (ORDERS, CUSTOMERS):
        try:
            mapping = table_mapping(mappings, spec.source_table, spec.target_table)
            if not store.has(spec.target_table):
                create_target(store, spark, spec, mapping)
            results.append(run_table_load(store, spec, read_table(spark, root, spec.source_table), mapping,
                                          mode, run_id))
        except Exception as err:
            results.append(record_failure(store, spec, mode, run_id, err))
    metrics = metrics_frame(spark, results)
    store.write_report(run_id, "metrics", metrics)
    return metrics.select("table_name", "status", "rows_read", "rows_inserted", "rows_updated", "rows_skipped",
                          "rows_failed", "retry")


def write_reconcile_report(store: TableStore, run_id: str, checks: DataFrame, state: DataFrame) -> DataFrame:
    """Store checks, column matrix, table status and summary; return the checks as stored."""
    store.write_report(run_id, "checks", checks)
    stored_checks = store.read_report(run_id, "checks")
    store.write_report(run_id, "column_matrix", RP.column_matrix(stored_checks))
    store.write_report(run_id, "table_status", RP.table_status(stored_checks))
    store.write_report(run_id, "validation_summary", RP.validation_summary(stored_checks, state))
    return stored_checks


def checks_one_by_one(spark: SparkSession, root: str, target: DataFrame | None = None) -> DataFrame:
    """Each standard check on its own; a check that cannot run becomes a failed row."""
    from shipshape.plans.reconciliation import order_checks

    parts = []
    for check in R.STANDARD_CHECKS:
        try:
            part = order_checks(spark, root, {check}, target)
            parts.append(spark.createDataFrame(part.collect(), R.CHECK_SCHEMA))
        except Exception as err:
            parts.append(spark.createDataFrame(
                [(ORDERS.source_table, "*", check, R.CATEGORY[check], None, str(err)[:500], "FAIL")], R.CHECK_SCHEMA))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconcile_into(store: TableStore, spark: SparkSession, root: str, state: DataFrame,
                   target: DataFrame | None = None) -> DataFrame:
    """Run all checks into a stored report; if the fused run fails, run them one by one
    so a check that cannot run is recorded as failed instead of stopping the run."""
    from shipshape.plans.reconciliation import order_checks

    run_id = f"run-{uuid.uuid4().hex[:8]}"
    try:
        return write_reconcile_report(store, run_id, order_checks(spark, root, R.STANDARD_CHECKS, target), state)
    except Exception:
        retry_id = f"{run_id}-checked"
        return write_reconcile_report(store, retry_id, checks_one_by_one(spark, root, target), state)


def reconcile_job(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile src_orders against tgt_orders and store the run report; returns the check rows."""
    store = TableStore(spark, new_run_dir(spark, "reconcile"))
    return reconcile_into(store, spark, root, read_table(spark, root, STATE))


def load_and_reconcile_job(spark: SparkSession, root: str) -> DataFrame:
    """Upsert src_orders into tgt_orders, then reconcile against the target as it stands after."""
    store = open_store(spark, root, "load-reconcile")
    run_id = f"run-{uuid.uuid4().hex[:8]}"
    result = run_table_load(store, ORDERS, read_table(spark, root, ORDERS.source_table),
                            orders_mapping(spark, root), "upsert", run_id)
    store.write_report(run_id, "metrics", metrics_frame(spark, [result]))
    return reconcile_into(store, spark, root, store.read(STATE), store.read(ORDERS.target_table))


def validation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Totals, rejected rows, verdict and retry candidates of one reconciliation.

    A check that cannot run counts as failed.
    """
    store = TableStore(spark, new_run_dir(spark, "validation"))
    reconcile_into(store, spark, root, read_table(spark, root, STATE))
    return store.read_report(store.report_runs()[-1], "validation_summary")


def stream_incremental_load(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The incremental load of src_orders run as a checkpointed file stream until caught up."""
    from shipshape.streaming.incremental import stream_incremental_load as run_stream

    store = open_store(spark, root, "stream-load")
    return run_stream(store, ORDERS, orders_mapping(spark, root), SRC_ORDERS_SCHEMA,
                      table_path(root, ORDERS.source_table), max_files_per_trigger)


# DuckDB statements of what some of these queries return, over the tables registered
# as views under their names; the tests compare the Spark queries with them.
_TABLE_PAIRS_SQL = """
WITH src AS (
  SELECT DISTINCT database_name, owner, object_name, num_rows FROM obj_catalog
  WHERE side = 'source' AND object_type IN ('TABLE', 'BASE TABLE')),
tgt AS (
  SELECT database_name, lower(object_name) AS lname, count(*) AS matches, max(num_rows) AS t_rows
  FROM obj_catalog WHERE side = 'target' GROUP BY database_name, lower(object_name)),
pairs AS (
  SELECT s.database_name, s.owner, s.object_name, s.num_rows AS source_rows,
         CASE WHEN t.matches = 1 THEN t.t_rows END AS target_rows
  FROM src s LEFT JOIN tgt t ON s.database_name = t.database_name AND lower(s.object_name) = t.lname)
"""

DELTA_PLAN_SQL = _TABLE_PAIRS_SQL + """
SELECT database_name, owner, object_name, source_rows, target_rows,
       CASE WHEN source_rows IS NULL OR target_rows IS NULL THEN 'blocked'
            WHEN target_rows = 0 AND source_rows > 0 THEN 'new'
            WHEN source_rows = target_rows THEN 'unchanged'
            WHEN source_rows > target_rows THEN 'changed' ELSE 'blocked' END AS state,
       CASE WHEN source_rows > target_rows THEN source_rows - target_rows ELSE 0 END AS delta
FROM pairs
"""

CHECK_TOTALS_SQL = _TABLE_PAIRS_SQL + """
SELECT 'totals' AS check_name, CAST(coalesce(sum(source_rows), 0) AS VARCHAR) AS source_value,
       CAST(coalesce(sum(target_rows), 0) AS VARCHAR) AS target_value, count(*) AS tables,
       count(*) FILTER (WHERE source_rows = target_rows) AS tables_matched,
       CASE WHEN coalesce(sum(source_rows), 0) = coalesce(sum(target_rows), 0)
             AND count(*) FILTER (WHERE source_rows = target_rows) = count(*) AND count(*) >= 1
            THEN 'PASS' ELSE 'FAIL' END AS status
FROM pairs
"""

ESTIMATE_VOLUME_SQL = """
WITH src AS (
  SELECT DISTINCT database_name, owner, object_name, num_rows FROM obj_catalog
  WHERE side = 'source' AND object_type IN ('TABLE', 'BASE TABLE')),
rows AS (
  SELECT database_name, owner, object_name, num_rows FROM src
  UNION ALL
  SELECT '*', '*', '*', coalesce(sum(num_rows), 0) FROM src)
SELECT database_name, owner, object_name, num_rows,
       CASE WHEN num_rows >= 10000000 THEN 50000 WHEN num_rows >= 1000000 THEN 20000 ELSE 5000 END AS batch_size
FROM rows
"""

BOOTSTRAP_WATERMARK_SQL = """
SELECT 'src_orders' AS source_table,
       CASE WHEN (SELECT count(*) FROM tgt_orders) > 0 THEN (SELECT max(row_scn) FROM src_orders) END AS last_scn,
       (SELECT count(*) FROM tgt_orders) > 0 AND (SELECT max(row_scn) FROM src_orders) IS NOT NULL AS bootstrapped
"""

SCAN_SINCE_VERSION_SQL = """
SELECT * FROM src_orders
WHERE (SELECT max(last_scn) FROM load_state WHERE source_table = 'src_orders') IS NULL
   OR row_scn > (SELECT max(last_scn) FROM load_state WHERE source_table = 'src_orders')
"""
