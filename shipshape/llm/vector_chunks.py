"""Sending a set of query vectors through all vectors, one bounded chunk of them at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Vectors that one task holds at once, and the fewest that are worth a task of their own.
CHUNK_ROWS, LEAST_ROWS = 65_536, 1_000


def finite_vectors(rows: DataFrame) -> DataFrame:
    """The rows with an id and an ``embedding`` of finite numbers, all of the table's commonest length."""
    def finite(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    rows = rows.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.forall("embedding", finite))
    lengths = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return rows.where(F.size("embedding") == (lengths["n"] if lengths else 0))


def chunk_count(rows: DataFrame) -> int:
    """Chunks for these rows: none is over about CHUNK_ROWS, and all cores have one if the table is large enough."""
    n, cores = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    return max(1, ceil(n / CHUNK_ROWS), min(cores, n // LEAST_ROWS))


def searched(rows: DataFrame, queries: DataFrame, chunks: int, schema: str,
             held: Callable[[pd.DataFrame], object], answer: Callable[[object, pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """What ``answer`` returns for every query and chunk.

    ``rows`` are dealt over the chunks by a hash of their vec_id, so copies of one vector spread.
    ``held`` makes what ``answer`` needs of one chunk's rows, which come in order of vec_id. Queries pass through every
    chunk in batches, so memory doesn't depend on their number. Both sides need ``vec_id``.
    """
    own = rows.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(chunks)).cast("int").alias("chunk"), F.lit(False).alias("asks"))
    asked = queries.select("*", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"), F.lit(True).alias("asks"))
    dealt = (own.unionByName(asked, allowMissingColumns=True).repartition(4 * chunks, "chunk")
             .sortWithinPartitions("chunk", "asks", "vec_id"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = (x for frame in frames for x in frame.groupby(["chunk", "asks"]))
        for _, chunk in groupby(parts, key=lambda x: x[0][0]):
            for asks, batches in groupby(chunk, key=lambda x: x[0][1]):
                frames_of = map(itemgetter(1), batches)
                if not asks:
                    known = held(pd.concat(frames_of, ignore_index=True))
                    continue
                for batch in frames_of:
                    yield answer(known, batch)

    return dealt.mapInPandas(run, schema)


def matrix(vectors: pd.Series) -> np.ndarray:
    """The vectors as the rows of one matrix of doubles."""
    return np.stack(vectors.to_numpy()).astype(np.float64)


def best(scores: np.ndarray, allowed: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``n`` highest allowed scores of every row; of equal ones those further left."""
    low = np.iinfo(scores.dtype).min if scores.dtype.kind == "i" else -np.inf
    masked = np.where(allowed, scores, low)
    least = np.partition(masked, -n, axis=1)[:, -n, None] if masked.shape[1] > n else low
    row, column = np.nonzero(allowed & (masked >= least))
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < n
    return row[kept], column[kept]
