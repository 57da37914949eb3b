"""Mixing sources to target weights by entropy balancing.

Every word starts with a rate of one copy. The mix that stays closest to that, measured by
entropy over words, and meets every source's word target gives a document the rate
``most / (1 + (most - 1) * exp(-tilt))``: an exponential tilt, bounded by the most copies
allowed. Newton's method finds the tilt of all sources at once, each step being one
aggregation over the corpus. Rates are then rounded into whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipshape.llm.staging import WORD, read_corpus, staged

# Parts that the documents of one source and size are dealt into for ranking.
PARTS = 1024


def word_targets(sources: DataFrame, weights: tuple[float, ...], volume: float, most: int) -> DataFrame:
    """Adds ``target`` to sources (key, source, words): ``volume`` times all words, shared by weight.

    Weights repeat over the sources in code-point order, null last. No target is above ``most``
    times the source's words; what is over goes to the others by weight. Filling the sources
    in the order in which they reach their limit finds that level in one pass.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    full = F.col("words") * most
    order = Window.orderBy(full / F.col("weight"), "key")
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.sum("words").over(everything) * volume - F.coalesce(F.sum(full).over(before), F.lit(0)))
             / F.sum("weight").over(rest))
    levels = ranked.withColumn("level", level).withColumn("holds", F.col("level") <= full / F.col("weight"))
    found = F.min(F.when(F.col("holds"), F.struct(full / F.col("weight"), "key", "level"))).over(everything)["level"]
    return levels.withColumn("target", F.coalesce(F.least(full, found * F.col("weight")), full).cast("double")).drop("weight", "level", "holds")


def rate(tilt: Column, most: int) -> Column:
    return F.lit(float(most)) / (1 + (most - 1) * F.exp(-tilt))


def solve_tilts(cells: DataFrame, targets: DataFrame, most: int, tolerance: float = 1e-9, steps: int = 60) -> DataFrame:
    """The tilt of every source, as (key, tilt), by Newton steps on the convex dual.

    ``cells`` counts documents by (key, size). The gradient is the words taken less the target.
    A step that leaves the interval known to hold the solution is replaced by its middle, so
    every source converges. Targets must lie between none and ``most`` times the words.
    """
    state = targets.select("key", "target", F.lit(0.0).alias("tilt"), F.lit(-40.0).alias("low"), F.lit(40.0).alias("high"))
    for _ in range(steps):
        r = rate(F.col("tilt"), most)
        sums = cells.join(state, "key").groupBy("key", "target", "tilt", "low", "high").agg(
            F.sum(F.col("n") * F.col("size") * r).alias("taken"),
            F.sum(F.col("n") * F.col("size") * r * (1 - r / most)).alias("slope"))
        off = F.col("taken") - F.col("target")
        low, high = F.when(off < 0, F.col("tilt")).otherwise(F.col("low")), F.when(off > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - F.try_divide(off, F.col("slope"))
        moved = F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        done = F.abs(off) <= F.col("target") * tolerance
        state = staged(sums.select("key", "target", F.when(done, F.col("tilt")).otherwise(moved).alias("tilt"), low.alias("low"),
                                   high.alias("high"), done.alias("done")))
        if state.where("NOT done").isEmpty():
            break
    return state.select("key", "tilt")


def extra_copies(sizes: Column, rate: Column) -> Column:
    """(size, n, extra) for a source's sizes, given as an array of (-size, n) in ascending order.

    ``extra`` of the n documents get one copy more than the whole part of the rate. The words by
    which a size misses its share are made up by the next smaller sizes.
    """
    def deal(state: Column, cell: Column) -> Column:
        size, n = -cell["size"], cell["n"]
        wanted = state["carry"] + n * size * (rate - F.floor(rate))
        extra = F.greatest(F.lit(0), F.least(n, F.round(F.coalesce(F.try_divide(wanted, size), F.lit(0.0))).cast("long")))
        return F.struct((wanted - extra * size).alias("carry"),
                        F.concat(state["dealt"], F.array(F.struct(size.alias("size"), n.alias("n"), extra.alias("extra")))).alias("dealt"))

    none = F.array().cast("array<struct<size:bigint,n:bigint,extra:bigint>>")
    return F.aggregate(sizes, F.struct(F.lit(0.0).alias("carry"), none.alias("dealt")), deal, lambda state: state["dealt"])


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), volume: float = 1.5, most: int = 2) -> DataFrame:
    """How many copies of every document the mix takes.

    Returns one row (doc_id, source, size, source_size, target, rate, copies) for each row of
    ``docs`` (doc_id, source, text), where sizes count words. Within a source, long documents are
    rounded first and shorter ones make up for the error, so the words taken miss the target
    by about one short document. Which documents get the extra copy follows a hash, so reruns agree. Documents without words get no copies; a null source is a source.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    sized = staged(docs.select("doc_id", F.col("source").cast("string").alias("source"), key.alias("key"),
                               F.regexp_count(F.coalesce(F.col("text"), F.lit("")), F.lit(WORD)).cast("long").alias("size"),
                               F.xxhash64("doc_id", "text").alias("lot")).withColumn("part", F.pmod("lot", F.lit(PARTS))))
    parts = staged(sized.groupBy("key", "source", "size", "part").agg(F.count("*").alias("n")))
    cells = staged(parts.groupBy("key", "source", "size").agg(F.sum("n").alias("n")))
    sources = cells.groupBy("key", "source").agg(F.sum(F.col("n") * F.col("size")).alias("words"))
    targets = staged(word_targets(sources, weights, volume, most))
    short = F.col("target") < F.col("words") * most * (1 - 1e-9)  # the others need every copy allowed
    tilts = solve_tilts(cells.where("size > 0"), targets.where(short), most)
    rates = targets.join(tilts, "key", "left").select(
        "key", "words", "target", F.when(short, F.round(rate(F.col("tilt"), most), 9)).otherwise(float(most)).alias("rate"))

    per_size = cells.join(rates, "key").groupBy("key", "words", "target", "rate").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("size")).alias("size"), "n"))).alias("sizes"))
    extras = per_size.select("key", "words", "target", "rate", F.inline(extra_copies(F.col("sizes"), F.col("rate"))))
    # Where each part of a size starts, so that ranking never needs all documents of a size in one task.
    earlier = Window.partitionBy("key", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    dealt = parts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n", "source").join(extras, ["key", "size"])
    ranked = sized.withColumn("place", F.row_number().over(Window.partitionBy("key", "size", "part").orderBy("lot", "doc_id")))
    copies = F.expr("floor(rate) + (before + place) * extra DIV n - (before + place - 1) * extra DIV n")
    return ranked.join(dealt, ["key", "size", "part"]).select(
        "doc_id", "source", "size", F.col("words").alias("source_size"), "target", "rate",
        F.when(F.col("size") > 0, copies).otherwise(0).cast("int").alias("copies"))


def mixing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every document in ``folder``, repeats counted."""
    return mix_sources(read_corpus(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "source")
