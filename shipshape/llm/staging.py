"""Reading corpus tables and cutting lineage through the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.session import shared_dir

# Word separators of every word count in this package: space and the ASCII controls 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"

# Rows of at most about 40 bytes that may be sent to every executor; more are joined by a shuffle.
MOST_BROADCAST = 2_000_000


# Texts that Spark hands to Python at once. Its default of 10,000 rows suits numbers; that many
# documents can outgrow an executor.
BATCH_SETTING, BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", 500

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``, read through Spark so that any store works.

    A session that still has Spark's default for the rows of an Arrow batch gets BATCH_ROWS.
    """
    if spark.conf.get(BATCH_SETTING) == "10000":
        spark.conf.set(BATCH_SETTING, BATCH_ROWS)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Later reads survive lost executors, and Spark removes the files with the DataFrame when
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set. The folder is the session's
    ``spark.checkpoint.dir``; only a session without one gets a folder under its shared folder.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        if not context.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
        context.setCheckpointDir(f"{shared_dir(df.sparkSession)}/checkpoints")
    return df.checkpoint()


def staged_lean(df: DataFrame) -> DataFrame:
    """``staged`` for large steps: the shuffle files behind the result are deleted as soon as it is written.

    Otherwise they stay on the executors' disks until the driver has collected every reference to them.
    """
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return staged(df.select("*"))  # Spark reads the setting when a DataFrame is made
    finally:
        conf.set(SHUFFLE_CLEANUP, before)


def sent_if_small(df: DataFrame) -> DataFrame:
    """``df`` with a broadcast hint if it has at most MOST_BROADCAST rows; it should be staged and narrow."""
    return F.broadcast(df) if df.count() <= MOST_BROADCAST else df


def held_out(doc_id: str = "doc_id"):
    """True for the documents whose labels no model may learn from: crc32 of the id, modulo 3, is 1."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def training_labels(labels: DataFrame, label: str, most: int) -> DataFrame:
    """At most ``most`` labelled ids open to training, as (label_id, label).

    The ids are chosen by hash, so reruns agree; a repeated id counts once, with its highest
    label. The result is small enough to broadcast because ``most`` bounds it.
    """
    return (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & ~held_out())
            .groupBy(F.col("doc_id").alias("label_id")).agg(F.max(label).cast("double").alias("label"))
            .orderBy(F.xxhash64("label_id"), "label_id").limit(most))
