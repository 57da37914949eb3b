"""Key ranges with nearly equal row counts, for readers that should finish together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.functions.canonical import quote

# Quantiles to take for each reader; the ranges are put together from the pieces between them.
PIECES = 8


def piece_sql(key: str, starts: list[int], first: int = 0) -> str:
    """The place of the last of the sorted ``starts`` that is not above the key, found by halving."""
    if len(starts) == 1:
        return str(first)
    half = len(starts) // 2
    return f"IF({key} < {starts[half]}L, {piece_sql(key, starts[:half], first)}, {piece_sql(key, starts[half:], first + half)})"


def joined_pieces(pieces: list[tuple[int, int]], readers: int) -> list[tuple[int, int]]:
    """(start, rows) of at most ``readers`` ranges made of neighbouring pieces.

    A range is closed once it holds the mean, or before a piece that would take it over twice the mean.
    """
    mean = max(sum(n for _, n in pieces) / readers, 1)
    ranges: list[tuple[int, int]] = []
    for start, n in pieces:
        if ranges and ranges[-1][1] < mean and ranges[-1][1] + n <= 2 * mean:
            ranges[-1] = (ranges[-1][0], ranges[-1][1] + n)
        else:
            ranges.append((start, n))
    return ranges


def scan_balanced_ranges(spark: SparkSession, source: DataFrame, key: str, readers: int = 32) -> DataFrame:
    """At most ``readers`` half-open ranges of a whole-number key with their exact row counts.

    None holds over twice the mean, except for a single key that does so alone. Rows without a key form one more range with NULL
    bounds. A quantile sketch finds where to cut and one count finds what lies between; only these few numbers reach the driver.
    """
    k, n = quote(key), readers * PIECES
    points = ", ".join(str(i / n) for i in range(1, n))
    seen = source.selectExpr(f"min({k}) AS low", f"max({k}) AS high", f"approx_percentile({k}, array({points}), {100 * n}) AS cuts").first()
    ranges: list[tuple] = []
    if seen["low"] is not None:
        # A key that several quantiles fall on is frequent and gets a piece of its own.
        cuts = seen["cuts"]
        starts = sorted({seen["low"], *cuts, *(a + 1 for a, b in zip(cuts, cuts[1:]) if a == b and a < seen["high"])})
        counts = dict(source.where(f"{k} IS NOT NULL").groupBy(F.expr(piece_sql(k, starts)).alias("piece")).count().collect())
        joined = joined_pieces([(start, counts[i]) for i, start in enumerate(starts) if i in counts], readers)
        ends = [start for start, _ in joined[1:]] + [seen["high"] + 1]
        ranges = [(i, start, end, rows) for i, ((start, rows), end) in enumerate(zip(joined, ends))]
    unknown = source.where(f"{k} IS NULL").count()
    return spark.createDataFrame(ranges + ([(None, None, None, unknown)] if unknown else []), "range_id long, lower_bound long, upper_bound long, row_count long")
