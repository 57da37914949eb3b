"""Reading what a load needs from a source: key ranges, changes since a version, time windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipshape.functions.canonical import quote

DEFAULT_WATERMARK = dt.datetime(1900, 1, 1)


def scan_key_ranges(df: DataFrame, key: str, step: int = 50_000) -> DataFrame:
    """Half-open key ranges of width ``step`` from the smallest key, with rows per range.

    One range [lo, hi + 1) when hi - lo < step; otherwise ranges k = 0 .. floor((hi-lo)/step),
    empty ones included. Rows with a NULL key form one extra range with NULL bounds.
    The counts are one grouped aggregate; the full list of ranges is generated from the
    bounds in blocks of a million, so keys may lie far apart and nothing is collected.
    """
    k = quote(key)
    counts = (df.selectExpr(k).groupBy(F.expr(f"{k} IS NULL").alias("is_null"))
              .agg(F.expr(f"min({k})").alias("lo"), F.expr(f"max({k})").alias("hi"),
                   F.expr("count(1)").alias("n")))
    bounds = counts.where("NOT is_null").select("lo", "hi")
    block = 1_000_000
    blocks = bounds.selectExpr("lo", "hi", f"CAST(floor((hi - lo) / {step}) AS BIGINT) AS last").selectExpr(
        "lo", "hi", "last", f"explode(sequence(0L, last DIV {block})) AS block")
    ranges = blocks.selectExpr("lo", "hi", f"explode(sequence(block * {block}, least(last, (block + 1) * {block} - 1))) AS range_id")
    ranges = ranges.selectExpr(
        "range_id", f"lo + range_id * {step} AS lower_bound",
        f"CASE WHEN hi - lo < {step} THEN hi + 1 ELSE lo + (range_id + 1) * {step} END AS upper_bound")
    per_range = (df.selectExpr(k).where(f"{k} IS NOT NULL").crossJoin(F.broadcast(bounds.select("lo")))
                 .selectExpr(f"CAST(floor(({k} - lo) / {step}) AS BIGINT) AS range_id")
                 .groupBy("range_id").count())
    keyed = ranges.join(per_range, "range_id", "left").selectExpr(
        "CAST(range_id AS BIGINT) AS range_id", "CAST(lower_bound AS BIGINT) AS lower_bound",
        "CAST(upper_bound AS BIGINT) AS upper_bound", "coalesce(count, 0) AS row_count")
    nulls = counts.where("is_null").selectExpr("CAST(NULL AS BIGINT) AS range_id", "CAST(NULL AS BIGINT) AS lower_bound",
                                               "CAST(NULL AS BIGINT) AS upper_bound", "n AS row_count")
    return keyed.unionByName(nulls)


def stored_value(state: DataFrame, table_name: str, column: str):
    """One value of a table's row in a load-state table (None when absent); a lookup by key."""
    rows = state.where(F.col("source_table") == table_name).select(column).limit(1).collect()
    return rows[0][0] if rows else None


def scan_since_version(df: DataFrame, version: str, last) -> DataFrame:
    """Rows whose version is strictly above ``last`` (all rows when None); pushed to the scan."""
    return df if last is None else df.where(F.col(version) > F.lit(last))


def watermark_bounds(df: DataFrame, ts_col: str, last) -> tuple:
    """(last, hi, rows): the window's fixed upper bound and its row count, looked up first."""
    last = last or DEFAULT_WATERMARK
    c = quote(ts_col)
    row = df.where(F.col(ts_col) > F.lit(last)).selectExpr(f"count(1) AS n").crossJoin(
        df.selectExpr(f"max({c}) AS hi")).collect()[0]
    return last, row["hi"], row["n"]


def scan_watermark_window(df: DataFrame, ts_col: str, last, hi) -> DataFrame:
    """Rows with ``last < ts <= hi``; NULL change times are never read."""
    last = last or DEFAULT_WATERMARK
    if hi is None:
        return df.limit(0)
    return df.where((F.col(ts_col) > F.lit(last)) & (F.col(ts_col) <= F.lit(hi)))
