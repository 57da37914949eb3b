"""From raw documents to a training mix, in five stages.

Bad documents go first, then repeated lines, near-duplicate documents and documents that hold
benchmark items; what is left is mixed to the sources' target weights. Every stage is a
function of (spark, docs, folder) that returns the documents it keeps, and ``folder`` holds the
tables ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.llm.decontamination import find_leaks
from shipshape.llm.line_dedup import dedup_lines
from shipshape.llm.quality_classifier import score_quality
from shipshape.llm.simhash_dedup import near_duplicates
from shipshape.llm.source_mixing import mix_sources
from shipshape.llm.staging import WORD, read_corpus, sent_if_small, staged
from shipshape.session import new_run_dir


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the documents in ``ids`` (doc_id); documents without an id stay."""
    gone = staged(ids.select(F.col("doc_id").alias("gone_id")).distinct())
    return docs.join(sent_if_small(gone), F.col("doc_id") == F.col("gone_id"), "left_anti")


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    name = "quality_score" + "_" * max(map(len, docs.columns))  # longer than any column there is
    scored = score_quality(docs, read_corpus(spark, folder, "labels"), into=name)
    return scored.where(F.col(name) >= 0.5).select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that earlier ones have; those with nothing left but removed lines go."""
    left = F.col("n_removed").eqNullSafe(0) | F.col("text").rlike(WORD)
    return dedup_lines(docs).where(left).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group, once; documents without an id stay."""
    found = staged(near_duplicates(docs).where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.min("component_id").alias("component_id"), F.count("*").alias("n")))
    copies = found.where("doc_id <> component_id")
    repeated = found.where("doc_id = component_id AND n > 1")
    if repeated.isEmpty():
        return without_ids(docs, copies)
    once = docs.join(repeated.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return without_ids(docs, copies.union(repeated)).unionByName(once)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return without_ids(docs, find_leaks(docs, read_corpus(spark, folder, "benchmark")))


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, with the number of ``copies`` of each.

    Documents that share an id get the same number, the highest of theirs.
    """
    taken = staged(mix_sources(docs).groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("copies").alias("copies")).where("copies > 0"))
    return docs.drop("copies").join(sent_if_small(taken), F.col("doc_id").eqNullSafe(F.col("taken_id"))).drop("taken_id")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mixing", mix_to_targets),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; each result is written before the next stage reads it."""
    docs, target = read_corpus(spark, folder, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/{number}.parquet"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
