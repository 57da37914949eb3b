"""The repeated incremental load as a checkpointed Structured Streaming query.

Source files are read as a file stream with the declared schema. Rows with a version
above the stored one (fixed when the stream first starts, and kept with its
checkpoint) are conformed batch by batch. For every key it has met, the stream keeps
two tables: one row with the greatest and least whole row at the highest version so
far, and the target rows that it found there first. From both follow the rows of a
key whatever the order of the batches, also when a later tie restores the old ones, so
the published target equals the one-shot incremental load.

Both tables and the target lie in folders by a hash of the key. Each micro-batch reads and
rewrites only the folders its keys fall into, however many batches came before, and
rows that other loads add in between stay. Target, rejects,
both tables and load state are published in one commit that records the batch; a
replayed batch finds its number committed and does nothing, so progress is exactly once.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipshape.functions.canonical import quote
from shipshape.operators import load as L
from shipshape.operators.compare import ORDER_FIELD, Key, descending_sql, key_columns, key_known_sql
from shipshape.operators.conform import REASONS, conform
from shipshape.operators.mapping import ColumnMap
from shipshape.plans.jobs import STATE, TableSpec, merged, publish_load, written_rejects
from shipshape.sources.scans import stored_value
from shipshape.sources.store import TableStore

# Tables of a stream beside its target, by source table: its best rows, what they replaced, its progress.
BEST, REPLACED, PROGRESS = "_stream_best", "_stream_replaced", "_stream_progress"


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream accepts: a folder as is, a single file as a glob matching only it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(p).isDirectory():
        return path
    return f"{path[:-1]}[{path[-1]}]"


def best_rows(accepted: DataFrame, key: Key, version: str) -> DataFrame:
    """Per key: ``hi`` = greatest row at the highest version, ``lo`` = least one (with order fields)."""
    vtype = {f.name: f.dataType for f in accepted.schema.fields}[version]
    keys = key_columns(key)
    fields = ", ".join(f"'{c}', {quote(c)}" for c in accepted.columns if c not in keys)
    v = quote(version)
    return accepted.where(key_known_sql(key)).groupBy(*map(quote, keys)).agg(
        F.expr(f"max(named_struct('{ORDER_FIELD}', {v}, {fields}))").alias("hi"),
        F.expr(f"min(named_struct('{ORDER_FIELD}', {descending_sql(v, vtype)}, {fields}))").alias("lo"))


def chosen_from_best(best: DataFrame, key: Key, columns: list[str]) -> DataFrame:
    """Keys whose highest version over all batches is held by one distinct row, as rows of ``columns``."""
    keys = [quote(c) for c in key_columns(key)]
    plain = best.select(*keys, F.col("hi").dropFields(ORDER_FIELD).alias("h"), F.col("lo").dropFields(ORDER_FIELD).alias("l"))
    return plain.where("h <=> l").selectExpr(*keys, "h.*").select(*map(quote, columns))


class IncrementalStream:
    """Runs the checkpointed incremental load of one table into a store."""

    def __init__(self, store: TableStore, spec: TableSpec, mapping: list[ColumnMap], schema: T.StructType,
                 source_path: str):
        self.store, self.spec, self.mapping = store, spec, mapping
        self.schema, self.source_path = schema, source_path
        self.checkpoint = f"{store.root}/_checkpoints/{spec.source_table}"

    def _start_version(self):
        """The stored version when the stream first started, kept beside its checkpoint."""
        marker = f"{self.checkpoint}_start.json"
        if self.store.exists(marker):
            return json.loads(self.store.read_text(marker))["last_scn"]
        last = stored_value(self.store.read(STATE), self.spec.source_table, "last_scn")
        self.store.write_new_text(marker, json.dumps({"last_scn": last}))
        return last

    def _last_batch(self) -> int:
        name = f"{PROGRESS}/{self.spec.source_table}"
        return self.store.read(name).first()["batch"] if self.store.has(name) else -1

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch; a batch already committed is skipped."""
        if batch_id <= self._last_batch():
            return
        spec, store, spark = self.spec, self.store, self.store.spark
        run_id, keys, read_at = f"stream-{batch_id:08d}", key_columns(spec.key), store.latest_commit()
        conformed = spark.read.parquet(store.write_version(f"_staging/{run_id}/{spec.source_table}", conform(batch, self.mapping)))
        rejects = written_rejects(store, conformed, spec.source_table, run_id)
        accepted = conformed.where(f"size({REASONS}) = 0").drop(REASONS)

        best, replaced = f"{BEST}/{spec.source_table}", f"{REPLACED}/{spec.source_table}"
        own = spark.read.parquet(store.write_version(f"_staging/{run_id}/best", best_rows(accepted, spec.key, spec.version)))
        touched, target = own.select(*map(quote, keys)), store.read(spec.target_table)
        if not store.has(best):
            store.publish({best: own.limit(0), replaced: target.limit(0)}, {"stream": self.checkpoint})
            read_at = store.latest_commit()
        first_met = touched.join(store.read(best).select(*map(quote, keys)), keys, "left_anti")
        new_best = merged(store, best, touched, spec.key, lambda rows: rows.unionByName(own).groupBy(*map(quote, keys)).agg(
            F.max("hi").alias("hi"), F.min("lo").alias("lo")))
        new_replaced = merged(store, replaced, touched, spec.key, lambda rows: L.align(rows, target.schema).unionByName(
            target.join(first_met, keys, "left_semi").select(*map(quote, target.columns))))

        chosen = chosen_from_best(store.read_version(new_best).join(touched, keys, "left_semi"), spec.key,
                                  [m.target_column for m in self.mapping])
        before = L.align(store.read_version(new_replaced).join(touched, keys, "left_semi"), target.schema)
        after = L.upsert_chosen(before, chosen, spec.key)
        new_target = merged(store, spec.target_table, touched, spec.key,
                            lambda rows: rows.join(touched, keys, "left_anti").select(*map(quote, target.columns)).unionByName(after))

        stats = conformed.selectExpr("count(1) AS n", f"count_if(size({REASONS}) > 0) AS failed",
                                     f"max({quote(spec.version)}) AS top").collect()[0]
        old_v, top = stored_value(store.read(STATE), spec.source_table, "last_scn"), stats["top"]
        changes = {"last_mode": "incremental", "last_scn": old_v if top is None else max(old_v or top, top),
                   "last_run_status": "PARTIAL" if stats["failed"] else "SUCCESS",
                   "last_rows_read": stats["n"], "last_failed_rows": stats["failed"],
                   "last_message": f"stream batch {batch_id}"}
        progress = f"{PROGRESS}/{spec.source_table}"
        done = store.replaced(progress, spark.createDataFrame([(batch_id,)], "batch long"))
        publish_load(store, spec, {spec.target_table: new_target, best: new_best, replaced: new_replaced, progress: done, **rejects},
                     changes, read_at, {"stream": self.checkpoint, "stream_batch": batch_id})

    def run(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """Consume all available input, then stop; returns the published target."""
        spark = self.store.spark
        start = self._start_version()
        reader = spark.readStream.schema(self.schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = reader.parquet(stream_path(spark, self.source_path))
        if start is not None:
            stream = stream.where(F.col(self.spec.version) > F.lit(start))
        query = (stream.writeStream.foreachBatch(self.process).option("checkpointLocation", self.checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        return self.store.read(self.spec.target_table)


def stream_incremental_load(store: TableStore, spec: TableSpec, mapping: list[ColumnMap], schema: T.StructType,
                            source_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the incremental load of ``source_path`` into ``store`` as a stream until caught up."""
    return IncrementalStream(store, spec, mapping, schema, source_path).run(max_files_per_trigger)
