"""Benchmark questions in documents, also with other numbers, names and units.

Numbers, names and units become typed placeholders, so a question asked again with other
values keeps its template. Hashed template windows of documents are joined with those of the
benchmark. For documents that cover enough of an item, the values behind the placeholders are
compared: one benchmark value must stand for one value in the document throughout.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipshape.llm.staging import read_corpus, sent_if_small, staged

# Placeholders lie in Unicode's private area; the value may follow them in the same token.
NAME, NUMBER, UNIT = "", "", ""
UNITS = ("mm cm dm km m mg g kg t ml cl dl l s min h hz khz mhz ghz kb mb gb tb w kw v a j kj mi ft in yd lb oz mph kmh "
         "dollars euros pounds cents percent meters metres miles hours minutes seconds days weeks months years degrees")


def template(text: Column) -> Column:
    """The words of a text in lower case; numbers, names and units follow their placeholder.

    Every capitalised word counts as a name, also where it opens a sentence.
    """
    text = F.regexp_replace(F.coalesce(text, F.lit("")), r"(?<![\p{L}\p{M}0-9])\p{Lu}\p{L}+", f"{NAME}$0")
    text = F.regexp_replace(F.lower(text), r"[0-9]+(?:[.,][0-9]+)*", f" {NUMBER}$0 ")
    text = F.regexp_replace(text, rf"({NUMBER}[0-9.,]+)[\s\x{{A0}}]+{NAME}?({'|'.join(UNITS.split())})(?![\p{{L}}])", f"$1 {UNIT}$2")
    return F.regexp_extract_all(text, F.lit(rf"{NUMBER}[0-9.,]+|[{NAME}{UNIT}]?[\p{{L}}\p{{M}}]+"), F.lit(0))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, although ``use`` names it inside a loop over an array."""
    return F.element_at(F.transform(F.array(value), use), 1)


def is_slot(word: Column) -> Column:
    return F.substring(word, 1, 1).isin(NAME, NUMBER, UNIT)


def with_placeholders(word: Column) -> Column:
    return F.when(is_slot(word), F.substring(word, 1, 1)).otherwise(word)


def with_names(word: Column) -> Column:
    """The word with a placeholder for numbers and units, but names as they stand: copies may have other capitals."""
    return F.when(F.substring(word, 1, 1) == NAME, F.substring(word, 2, 1 << 30)).otherwise(with_placeholders(word))


def as_it_stands(word: Column) -> Column:
    return F.translate(word, NAME + NUMBER + UNIT, "")


def windows(words: Column, length: int, *forms: Callable[[Column], Column]) -> Column:
    """(at, window) of every window of ``length`` words, once in each form; one window for shorter texts, none for empty ones.

    Words are hashed once in each form, and a window's hash comes from those of its words.
    """
    hashed = F.transform(words, lambda w: F.struct(*(F.xxhash64(form(w)).alias(f"f{k}") for k, form in enumerate(forms))))

    def of(hashes: Column) -> Column:
        n, places = F.size(hashes), range(1, length + 1)
        beside = F.arrays_zip(*(F.slice(hashes, i, n).alias(f"w{i}") for i in places))
        # Only whole windows count. A shorter text has one, and what it lacks is NULL, which changes no hash.
        whole = F.slice(beside, 1, F.greatest(n - length + 1, F.least(n, F.lit(1))))
        return F.flatten(F.transform(whole, lambda w, i: F.array(*(
            F.struct((i + 1).alias("at"), F.xxhash64(*(w[f"w{j}"][f"f{k}"] for j in places)).alias("window")) for k in range(len(forms))))))

    return once(hashed, of)


def window_keys(words: Column, length: int) -> Column:
    return windows(words, length, with_placeholders, with_names)


def literal_keys(words: Column, lengths: list[int]) -> Column:
    """(at, window) of every window of the given lengths, with all names, numbers and units as they stand."""
    return F.concat(*(windows(words, n, as_it_stands) for n in lengths))


def document_keys(words: Column, length: int, short: list[int]) -> Column:
    """The keys of a document, which can hold items of the ``short`` lengths anywhere."""
    keys = window_keys(words, length)
    return F.concat(keys, literal_keys(words, short)) if short else keys


def item_keys(words: Column, length: int) -> Column:
    """The keys of an item; one of fewer than ``length`` words is sought word for word, too."""
    keys = window_keys(words, length)
    return F.when(F.size(words) < length, F.concat(keys, literal_keys(words, [length]))).otherwise(keys)


def valued_windows(texts: DataFrame, by: str, length: int, keys: Callable[[Column], Column]) -> DataFrame:
    """(``by``, at, window, words) of every text, where ``words`` has the window's words with their values."""
    valued = lambda words: F.transform(keys(words), lambda w: F.struct(
        w["at"].alias("at"), w["window"].alias("window"), F.slice(words, w["at"], length).alias("words")))
    return texts.select(by, F.inline(once(template(F.col("text")), valued)))


def benchmark_windows(items: DataFrame, length: int) -> DataFrame:
    """(item_id, at, window, words, total): the windows of every item and how many it has.

    Windows of placeholders only are left out, unless an item has no others.
    """
    texts = items.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(F.max("text").alias("text"))
    listed = valued_windows(texts, "item_id", length, lambda words: item_keys(words, length)).withColumn("telling", F.exists("words", lambda w: ~is_slot(w)))
    totals = listed.groupBy("item_id").agg(F.count_distinct(F.when(F.col("telling"), F.col("at"))).alias("telling_windows"),
                                            F.count_distinct("at").alias("all_windows"))
    none = F.col("telling_windows") == 0
    return listed.join(totals, "item_id").where(F.col("telling") | none).select(
        "item_id", "at", "window", "words", F.when(none, F.col("all_windows")).otherwise(F.col("telling_windows")).alias("total"))


def consistent_share(suspects: DataFrame, items: DataFrame, likely: DataFrame, length: int, short: list[int]) -> DataFrame:
    """(doc_id, item_id, share, same_values) of the likely pairs, from windows with consistent values.

    Within one alignment of document and item, a benchmark value that stands for two different
    values spoils the windows it is in.
    """
    asked = items.select("item_id", "window", "total", F.col("at").alias("item_at"), F.col("words").alias("item_words"))
    matched = (valued_windows(suspects, "doc_id", length, lambda words: document_keys(words, length, short)).join(asked, "window").join(likely, ["doc_id", "item_id"], "left_semi")
               .withColumn("shift", F.col("at") - F.col("item_at")))
    slots = F.filter(F.arrays_zip(F.col("item_words").alias("asked"), F.transform("words", lambda w: F.translate(w, NAME, "")).alias("own")),
                     lambda s: is_slot(s["asked"]))
    by_value = Window.partitionBy("doc_id", "item_id", "shift", "asked")
    values = matched.select("doc_id", "item_id", "total", "shift", "item_at", F.inline_outer(slots)).withColumn(
        "torn", F.coalesce(F.min("own").over(by_value) != F.max("own").over(by_value), F.lit(False)))
    by_window = values.groupBy("doc_id", "item_id", "total", "shift", "item_at").agg(
        F.bool_or("torn").alias("torn"), F.bool_and(F.coalesce(F.col("own") == F.translate("asked", NAME, ""), F.lit(True))).alias("same"))
    return by_window.where("NOT torn").groupBy("doc_id", "item_id", "total").agg(
        F.count_distinct("item_at").alias("covered"), F.bool_and("same").alias("same_values")).select(
        "doc_id", "item_id", (F.col("covered") / F.col("total")).alias("share"), "same_values")


def find_leaks(docs: DataFrame, items: DataFrame, length: int = 5, least_share: float = 0.8) -> DataFrame:
    """Documents that hold a benchmark item, word for word or with its values exchanged.

    Returns (doc_id, item_id, share, same_values) for every pair where consistent windows cover
    at least ``least_share`` of the item's windows of ``length`` words. ``share`` is that part,
    and ``same_values`` tells a verbatim copy from a re-parameterised one. Items of fewer than
    ``length`` words are found word for word anywhere, but with other values only where they are the
    whole text: their templates fit too much else. Rows of ``docs``
    (doc_id, text) that share an id are judged as one document; rows and items without an id
    are left out because no result could name them. Null and empty texts match nothing, of
    items with one id the last text in sort order counts, and other columns are ignored.
    """
    docs = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    items = staged(benchmark_windows(items, length))
    short = [r["n"] for r in items.select(F.size("words").alias("n")).where(F.col("n") < length).distinct().collect()]
    lookup = sent_if_small(items.select("window", "item_id", "at", "total"))
    hashes = F.array_distinct(F.transform(once(template(F.col("text")), lambda words: document_keys(words, length, short)), lambda w: w["window"]))
    likely = staged(docs.select("doc_id", F.explode(hashes).alias("window")).join(lookup, "window")
                    .groupBy("doc_id", "item_id", "total").agg(F.count_distinct("at").alias("covered"))
                    .where(F.col("covered") >= F.col("total") * least_share).select("doc_id", "item_id"))
    suspects = docs.join(sent_if_small(likely.select("doc_id").distinct()), "doc_id", "left_semi")
    return consistent_share(suspects, items, likely, length, short).where(F.col("share") >= least_share)


def leak_report(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in ``folder`` that hold items of its benchmark."""
    return find_leaks(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))
