"""Approximate nearest neighbours: a search graph for every chunk of vectors, asked by every query."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipshape.llm.neighbour_graph import TOGETHER, NeighbourGraph
from shipshape.llm.staging import read_corpus, staged
from shipshape.llm.vector_chunks import chunk_count, finite_vectors, matrix, searched


def nearest_vectors(vectors: DataFrame, queries: DataFrame, neighbours: int = 10, beam: int = 160, degree: int = 32,
                    build_beam: int = 48) -> DataFrame:
    """The rows closest to each query by Euclidean distance, as far as the graphs lead to them.

    ``vectors`` has vec_id and embedding; ``queries`` has the vec_id of some of them. Every vector is in the
    graph of one chunk; more open places (``beam``) find more of the true neighbours and take longer.
    Copies of one vector are one node, and all of them are found with it.

    Returns (query_id, rank, vec_id, score): ranks from 1, the exact distance in double precision, and ties to the
    smaller vec_id. A query never finds its own id. Vectors that are null, zero, hold a null or non-finite component or
    differ in length from most take no part. A repeated id counts as one row, any of them.
    """
    rows = staged(finite_vectors(vectors.select("vec_id", "embedding")).where(F.exists("embedding", lambda x: x != 0))
                  .dropDuplicates(["vec_id"]))
    chosen = rows.join(queries.select("vec_id").distinct(), "vec_id", "left_semi")

    def held(frame: pd.DataFrame) -> tuple:
        distinct, node = np.unique(matrix(frame["embedding"]), axis=0, return_inverse=True)
        order = np.argsort(node, kind="stable")  # rows come by vec_id, so those of a node stay in that order
        ends = np.cumsum(np.bincount(node, minlength=len(distinct)))
        return distinct, NeighbourGraph(distinct, degree, build_beam), frame["vec_id"].to_numpy()[order], np.append(0, ends)

    def answer(known: tuple, asked: pd.DataFrame) -> pd.DataFrame:
        distinct, graph, ids, edges = known
        found = []
        for at in range(0, len(asked), TOGETHER):
            part = asked.iloc[at : at + TOGETHER]
            own = matrix(part["embedding"])
            line, place = np.nonzero((nodes := graph.search(own, max(beam, neighbours + 1))[0]) >= 0)
            node = nodes[line, place]
            score = np.sqrt(((distinct[node] - own[line]) ** 2).sum(axis=1))
            # One more than wanted of each node, as the query may be among them.
            copies = np.minimum(edges[node + 1] - edges[node], neighbours + 1)
            nth = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
            rows_found = pd.DataFrame({"query_id": np.repeat(part["vec_id"].to_numpy()[line], copies),
                                       "vec_id": ids[np.repeat(edges[node], copies) + nth], "score": np.repeat(score, copies)})
            rows_found = rows_found[rows_found["query_id"] != rows_found["vec_id"]]
            found.append(rows_found.sort_values(["query_id", "score", "vec_id"]).groupby("query_id").head(neighbours))
        return pd.concat(found)

    lists = searched(rows, chosen, chunk_count(rows), "query_id long, vec_id long, score double", held, answer)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def nearest_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest rows of every hundredth vector in ``folder``."""
    rows = read_corpus(spark, folder, "embeddings")
    return nearest_vectors(rows, rows.where("vec_id % 100 = 0"))
