"""Hard negatives for contrastive training: close to an anchor, yet of another label.

Scores are exact inner products of whole numbers. They come from tiles of anchors and candidates
that Strassen's recursion multiplies, with seven half-size products in place of eight. Each tile
keeps only its best few rows, and such short lists merge to those of the whole table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipshape.llm.staging import staged
from shipshape.llm.vector_chunks import best, chunk_count, finite_vectors, matrix, searched

# Matrices with a side up to this are multiplied directly.
LEAF = 32
# Whole numbers up to this are exact as doubles.
EXACT_DOUBLE = 2**53


def whole_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a @ b for int64 matrices; through doubles, which are faster, wherever every sum is exact in them."""
    if not a.size or not b.size or int(np.abs(a).max()) * int(np.abs(b).max()) * a.shape[1] < EXACT_DOUBLE:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a @ b for int64 matrices by Strassen's recursion; odd sides get a row or column of zeros."""
    if min(*a.shape, b.shape[1]) <= LEAF:
        return whole_product(a, b)
    rows, columns = a.shape[0], b.shape[1]
    a = np.pad(a, [(0, side % 2) for side in a.shape])
    b = np.pad(b, [(0, side % 2) for side in b.shape])
    (m, k), n = (side // 2 for side in a.shape), b.shape[1] // 2
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b12, b21, b22 = b[:k, :n], b[:k, n:], b[k:, :n], b[k:, n:]
    out = np.empty((2 * m, 2 * n), np.int64)
    p = strassen(a11 + a22, b11 + b22)
    q = strassen(a21 + a22, b11)
    r = strassen(a11, b12 - b22)
    s = strassen(a22, b21 - b11)
    t = strassen(a11 + a12, b22)
    out[:m, :n] = p + s - t + strassen(a12 - a22, b21 + b22)
    out[:m, n:] = r + t
    out[m:, :n] = q + s
    out[m:, n:] = p - q + r + strassen(a21 - a11, b11 + b12)
    return out[:rows, :columns]


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                        least_percent: int = 30, most_percent: int = 90, scale: int = 256) -> DataFrame:
    """For every anchor and each of its positives, the best rows of another label that are not too close.

    ``vectors`` has vec_id, embedding and label; ``anchors`` has the vec_id of some of them. Each component x
    counts as floor(scale * x), and a score is the inner product with the anchor. An anchor's positives are
    the ``positives`` other rows of its label with the highest scores. A negative scores between
    ``least_percent`` and ``most_percent`` of the positive, so a positive below zero has none. Ties go to the smaller vec_id.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score), with ranks from 1.
    Rows without a label or id take no part, nor do vectors that are null, hold a null or non-finite component, or
    differ in length from most; components must stay below 2**20. A repeated id counts as one row, any of them.
    """
    rows = staged(finite_vectors(vectors.select("vec_id", "embedding", "label").where("label IS NOT NULL")).dropDuplicates(["vec_id"]))
    chunks = chunk_count(rows)
    chosen = rows.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi")

    def whole(frame: pd.DataFrame) -> np.ndarray:
        return np.floor(matrix(frame["embedding"]) * scale).astype(np.int64)

    def held(frame: pd.DataFrame) -> tuple:
        return frame["vec_id"].to_numpy(), frame["label"].to_numpy(), whole(frame).T

    def closest(known: tuple, asked: pd.DataFrame) -> pd.DataFrame:
        ids, labels, columns = known
        own, scores = asked["vec_id"].to_numpy(), strassen(whole(asked), columns)
        at, found = best(scores, (asked["label"].to_numpy()[:, None] == labels) & (own[:, None] != ids), positives)
        return pd.DataFrame({"anchor_id": own[at], "positive_id": ids[found], "positive_score": scores[at, found]})

    def in_window(known: tuple, asked: pd.DataFrame) -> pd.DataFrame:
        ids, labels, columns = known
        scores, parts = strassen(whole(asked), columns), []
        other = asked["label"].to_numpy()[:, None] != labels
        wanted = asked["wanted"].to_numpy()
        for i in range(max(map(len, wanted))):
            has = np.flatnonzero([len(w) > i for w in wanted])
            positive = np.array([(wanted[j][i]["positive_id"], wanted[j][i]["positive_score"]) for j in has], np.int64)
            score, own = positive[:, 1, None], 100 * scores[has]
            at, found = best(scores[has], other[has] & (own >= least_percent * score) & (own <= most_percent * score), negatives)
            parts.append(pd.DataFrame({"anchor_id": asked["vec_id"].to_numpy()[has][at], "positive_id": positive[at, 0],
                                       "positive_score": positive[at, 1], "negative_id": ids[found], "negative_score": scores[has[at], found]}))
        return pd.concat(parts)

    def merged(lists: DataFrame, by: list[str], kind: str, n: int) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.desc(f"{kind}_score"), f"{kind}_id")
        return lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)

    near = merged(searched(rows, chosen, chunks, "anchor_id long, positive_id long, positive_score long", held, closest),
                  ["anchor_id"], "positive", positives)
    wanted = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("wanted"))
    found = searched(rows, chosen.join(staged(wanted), "vec_id"), chunks,
                     "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long", held, in_window)
    return merged(found, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
