"""Where two tables differ, as the shortest list of key ranges that have to be loaded again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipshape.functions.canonical import quote
from shipshape.functions.hashing import row_hash_sql
from shipshape.operators.reconcile import ColumnPair
from shipshape.sources.store import TableStore

# Keys under one checksum of the first pass.
STEP = 4096


def damaged_ranges(store: TableStore, source: DataFrame, target: DataFrame, pairs: list[ColumnPair], key: str, step: int = STEP) -> DataFrame:
    """One row for every longest run of damaged keys without an undamaged key in between.

    A key is damaged if both sides don't hold the same rows (by their canonical text) equally often. Returned are first_key and last_key,
    both inclusive; damaged_keys; and each side's rows in the range. Rows without a key count as one more key, with NULL bounds.

    First, checksums of ranges of ``step`` keys are compared. Only rows in ranges that differ are then compared key by key.
    Whole-number keys may be sparse. Intermediate results go to the store.
    """
    spark, k = store.spark, quote(key)

    def written(name: str, df: DataFrame) -> DataFrame:
        return spark.read.parquet(store.write_version(f"_damage/{name}", df))

    sides = [df.selectExpr(f"{k} AS key", f"{k} DIV {step} AS part", f"{row_hash_sql(columns)} AS hash", f"{at_source} AS at_source")
             for df, columns, at_source in ((source, [(p.source, p.source_type) for p in pairs], True), (target, [(p.target, p.target_type) for p in pairs], False))]
    rows = sides[0].unionByName(sides[1])
    sign = "IF(at_source, 1, -1)"
    parts = written("parts", rows.groupBy("part").agg(
        F.expr(f"sum({sign}) = 0 AND sum(CAST({sign} * hash AS DECIMAL(38,0))) = 0").alias("equal"), F.min("key").alias("key")))

    differing = parts.where("NOT equal").select(F.col("part").alias("wanted"))
    by_row = (rows.join(differing, F.col("part").eqNullSafe(F.col("wanted")), "left_semi").groupBy("key", "hash")
              .agg(F.expr("count_if(at_source)").alias("s"), F.expr("count_if(NOT at_source)").alias("t")))
    by_key = by_row.groupBy("key").agg(F.expr("bool_or(s <> t)").alias("damaged"), F.sum("s").alias("s"), F.sum("t").alias("t"))
    # One key stands for all of a range without a difference: it ends the runs on both sides.
    keys = by_key.unionByName(parts.where("equal").selectExpr("key", "false AS damaged", "0L AS s", "0L AS t"))
    # Sorted over many tasks. How many undamaged keys lie before a damaged one tells its run.
    placed = written("keys", keys.repartitionByRange("key").withColumn("task", F.spark_partition_id()))
    before = (placed.groupBy("task").agg(F.expr("count_if(NOT damaged)").alias("sound"))
              .selectExpr("task AS of_task", "sum(sound) OVER (ORDER BY task) - sound AS before"))
    runs = (placed.withColumn("own", F.expr("count_if(NOT damaged) OVER (PARTITION BY task ORDER BY key)"))
            .join(before, F.col("task") == F.col("of_task")).where("damaged")
            .groupBy(F.expr("key IS NULL").alias("unknown"), (F.col("before") + F.col("own")).alias("run")))
    return runs.agg(F.min("key").alias("first_key"), F.max("key").alias("last_key"), F.count("*").alias("damaged_keys"),
                    F.sum("s").alias("source_rows"), F.sum("t").alias("target_rows")).drop("unknown", "run")
