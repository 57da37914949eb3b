"""The nightly run over every mapped table: changed rows are upserted, parents before their children."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.operators import sync_cells as S
from shipshape.operators.assess import table_load_order
from shipshape.operators.cells import TABLE
from shipshape.plans.jobs import STATE
from shipshape.session import new_run_dir
from shipshape.sources.store import BUCKET, TableStore, bucket_sql
from shipshape.sources.tables import read_table, table_path

TARGET, COLUMNS = "tgt_rows", "target_columns"
METRICS = [*TABLE, "status", *S.COUNTERS, "last_scn"]


def load_levels(source: DataFrame, constraints: DataFrame) -> DataFrame:
    """TABLE with ``load_level``: parents have lower ones; tables on a foreign-key cycle come last."""
    objects = source.select(*TABLE).distinct().selectExpr("'source' AS side", "database_name", "owner", "table_name AS object_name",
                                                          "'TABLE' AS object_type", "CAST(NULL AS BIGINT) AS num_rows")
    return table_load_order(objects, constraints).selectExpr(*TABLE, f"coalesce(load_level, {2**31 - 1}) AS load_level").distinct()


def new_columns(plan: DataFrame, target: DataFrame) -> DataFrame:
    """Mapped columns that the target's rows lack: those of missing tables are created, others added."""
    there = target.selectExpr("database_name", "upper(table_name) AS found", "explode(cells.column_name) AS name").selectExpr(
        "database_name", "found", "upper(name) AS name").distinct()
    wanted = plan.where("key IS NOT NULL").selectExpr("database_name", "target_table", "explode(columns.target) AS column_name")
    return wanted.join(there, (wanted["database_name"] == there["database_name"]) & (F.upper("target_table") == F.col("found"))
                       & (F.upper("column_name") == F.col("name")), "left_anti").distinct()


def updated_state(state: DataFrame, metrics: DataFrame, run_id: str) -> DataFrame:
    """``state`` with the rows of the tables in ``metrics`` replaced or added; columns that a run doesn't know keep their values."""
    new = metrics.selectExpr(
        "concat_ws('.', database_name, owner, table_name) AS source_table", "last_scn", "status AS last_run_status", "'incremental' AS last_mode",
        "rows_read AS last_rows_read", "rows_updated AS last_rows_updated", "rows_skipped AS last_duplicates_skipped",
        "rows_failed AS last_failed_rows", "rows_inserted + rows_updated AS last_row_count", f"'sync run {run_id}' AS last_message",
        "IF(status = 'FAILED', 'no usable primary key', NULL) AS last_error", "CAST(to_utc_timestamp(now(), current_timezone()) AS TIMESTAMP_NTZ) AS updated_at")
    known = [c for c in new.columns if c != "source_table"]
    joined = state.join(new.withColumnsRenamed({c: f"new_{c}" for c in known}).withColumn("synced", F.lit(True)), "source_table", "full")
    return joined.selectExpr(*[f"CAST(IF(synced, new_{f.name}, {f.name}) AS {f.dataType.simpleString()}) AS {f.name}" if f.name in known
                               else f.name for f in state.schema.fields])


def sync_tables(store: TableStore, source: DataFrame, mappings: DataFrame, constraints: DataFrame, run_id: str) -> DataFrame:
    """Upsert what changed in every mapped table into the store's ``tgt_rows``; returns one row of METRICS for each table.

    Changed rows are judged once and written down. Refused ones are published first, then the
    tables level by level, each level with its load state. A level that fails leaves its tables as they were and is recorded; the next ones still run.
    """
    spark = store.spark

    def written(name: str, df: DataFrame) -> DataFrame:
        return spark.read.schema(df.schema).parquet(store.write_version(f"_staging/{run_id}/{name}", df))

    levels = load_levels(source, constraints)
    plan = written("plan", S.sync_plan(mappings, constraints, store.read(STATE), source).join(levels, TABLE, "left"))
    changed = written("changed", S.changed_rows(plan, source))
    chosen = written("chosen", S.chosen_rows(changed))
    keys = written("keys", S.keyed_target(plan, store.read(TARGET)).where("of_table_name IS NOT NULL").selectExpr(
        *[f"of_{c} AS {c}" for c in TABLE], "key_values").distinct().join(chosen, [*TABLE, "key_values"], "left_semi"))
    metrics = written("metrics", S.counted(plan, changed, chosen, keys).join(levels, TABLE, "left"))
    refused = changed.where("refused").selectExpr(*TABLE, f"'{run_id}' AS run_id", "row_scn", "stored")
    store.commit({**store.rejects_version("all_tables", run_id, refused), COLUMNS: store.replaced(COLUMNS, new_columns(plan, store.read(TARGET)))}, {"run_id": run_id})

    bucket, failures = bucket_sql("database_name, upper(table_name), key_values"), {}
    for (level,) in metrics.select("load_level").distinct().orderBy("load_level").collect():  # as many as foreign keys are deep
        at = F.col("load_level") == level
        own, tables = plan.where(at), metrics.where(at)
        rows, present = chosen.join(own.select(*TABLE), TABLE, "left_semi"), keys.join(own.select(*TABLE), TABLE, "left_semi")
        try:
            read_at = store.latest_commit()
            named = rows.join(own.select(*TABLE, "target_table"), TABLE).selectExpr("database_name", "target_table AS table_name", "key_values")
            touched = [r[0] for r in named.selectExpr(bucket).distinct().collect()]
            new = {TARGET: store.with_buckets_replaced(TARGET, touched, lambda old: S.upserted(own, rows, old, present).withColumn(
                BUCKET, F.expr(bucket)).drop("key_values"))} if touched else {}
            store.commit({**new, STATE: store.replaced(STATE, updated_state(store.read(STATE), tables, run_id))}, {"run_id": run_id, "level": level}, read_at)
        except Exception as err:
            failures[level] = str(err)[:500]
    failed = F.col("load_level").isin(*failures)
    report = metrics.join(plan.select(*TABLE, F.col("last_scn").alias("old_scn")), TABLE).select(
        *TABLE, F.when(failed, "FAILED").otherwise(F.col("status")).alias("status"), *(F.when(failed, 0).otherwise(F.col(c)).alias(c) for c in S.COUNTERS),
        F.when(failed, F.col("old_scn")).otherwise(F.col("last_scn")).alias("last_scn"))
    store.write_report(run_id, "metrics", report)
    if failures:
        store.write_report(run_id, "errors", spark.createDataFrame(list(failures.items()), "load_level long, error string"))
    return store.read_report(run_id, "metrics").select(METRICS)


def sync_all_tables(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the changed rows of every mapped table by their whole primary key; returns the counters of each table."""
    store = TableStore(spark, new_run_dir(spark, "sync-all"))
    store.register({name: table_path(root, name) for name in (TARGET, STATE)})
    return sync_tables(store, read_table(spark, root, "src_rows"), read_table(spark, root, "column_mappings"),
                       read_table(spark, root, "key_constraints"), f"run-{uuid.uuid4().hex[:8]}")
