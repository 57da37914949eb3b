"""Credentials in text, told apart from examples by how many owners share them.

Every candidate is hashed, and the hashes are counted over the whole corpus by distinct texts
and owners. A value that many texts or owners carry was copied from a manual or a template;
one that a single owner carries in few texts and that looks random may still open a door.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.llm.staging import read_corpus, staged


class Kind(NamedTuple):
    name: str
    pattern: str
    group: int  # the group that holds the secret
    least: int  # its shortest length
    reported: bool  # whether it counts even if it was copied around


KINDS = (
    Kind("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, True),
    Kind("access", r"AKIA[A-Z0-9]{16,}", 0, 20, True),
    Kind("hex", r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24, True),
    Kind("vendor", r"\b(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|sk-|sk_live_|AIza)[A-Za-z0-9_-]{16,}", 0, 20, False),
    Kind("login", r"://[A-Za-z0-9._~-]{1,64}:([^\s:/@]{6,128})@", 1, 6, False),
    Kind("jwt", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 30, False),
)
SPAN = "array<struct<start:int,rank:int,end:int,secret:bigint,random:boolean>>"


def random_looking(value: Column, kind: Kind) -> Column:
    """Whether a value has half as many different characters as it is long, or eight; a URL's password always counts."""
    different = F.size(F.array_distinct(F.split(value, "")))
    return F.lit(kind.name == "login") | (different * 2 >= F.least(F.length(value), F.lit(16)))


def spans_of(text: Column, rank: int) -> Column:
    """Leftmost matches of one kind, without overlaps, as SPAN.

    Splitting at the pattern gives the text between the matches, so adding up lengths gives
    offsets in code points. Matches too short are dropped afterwards, not searched again.
    """
    kind = KINDS[rank]
    pattern = F.lit(kind.pattern)
    pieces = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("whole"),
                          F.regexp_extract_all(text, pattern, F.lit(kind.group)).alias("value"))

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["whole"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.xxhash64(piece["value"]).alias("secret"),
                        random_looking(piece["value"], kind).alias("random"))
        return F.struct(end.alias("at"), F.when(F.length(piece["value"]) >= kind.least, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    none = F.array().cast(SPAN)
    found = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"])
    return F.when(text.rlike(kind.pattern), found).otherwise(none)


def find_secrets(docs: DataFrame, owner: str = "source", most_owners: int = 1, most_texts: int = 10) -> DataFrame:
    """Candidate secrets of every text, each with a verdict from its spread over the corpus.

    Returns one row for each row of ``docs`` (doc_id, text, and the column named by ``owner``):
    doc_id and ``spans``, an array of (start, rank, end, verdict) sorted by start and then by the
    kind's place in KINDS. Offsets count code points, ends are exclusive. The verdict is ``live``
    for random-looking values that at most ``most_owners`` owners hold in at most ``most_texts``
    different texts, ``copied`` for values with more of either, and ``weak`` for the rest. Passwords in URLs need not look random. Copies of
    one text count once, for one owner, wherever they are. A null text counts as empty, null owners as one owner;
    repeated rows keep their rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = staged(docs.select("doc_id", F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"), F.xxhash64(text).alias("content"),
                               F.array_sort(F.concat(*(spans_of(text, i) for i in range(len(KINDS))))).alias("found")))
    # Row numbers are stable here: they follow the partitions of the staged files.
    found = found.withColumn("row", F.monotonically_increasing_id())
    each = found.select("row", "owner", "content", F.inline("found"))
    uses = each.select("secret", "owner", "content").distinct()
    by_text = (uses.groupBy("secret", "content").agg(F.min("owner").alias("home")).groupBy("secret", "home").agg(F.count("*").alias("n"))
               .groupBy("secret").agg(F.sum("n").alias("texts"), F.count("*").alias("homes")))
    # An owner that has all the texts is the only one needed, whoever else mirrors some of them.
    by_owner = uses.groupBy("secret", "owner").agg(F.count("*").alias("n")).groupBy("secret").agg(F.max("n").alias("most_held"))
    spread = by_text.join(by_owner, "secret").select("secret", "texts", F.when(F.col("most_held") == F.col("texts"), 1).otherwise(F.col("homes")).alias("owners"))
    verdict = F.when((F.col("owners") > most_owners) | (F.col("texts") > most_texts), "copied").when(F.col("random"), "live").otherwise("weak")
    judged = (each.join(spread, "secret").groupBy("row")
              .agg(F.array_sort(F.collect_list(F.struct("start", "rank", "end", verdict.alias("verdict")))).alias("spans")))
    return found.select("row", "doc_id").join(judged, "row", "left").select(
        "doc_id", F.coalesce("spans", F.array().cast("array<struct<start:int,rank:int,end:int,verdict:string>>")).alias("spans"))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document in ``folder``: counts, digest and spans.

    Assignments, access keys and long hexadecimal strings are always listed; the other kinds
    only when their owners make them look live.
    """
    names = F.array(*(F.lit(k.name) for k in KINDS))
    always = [i for i, k in enumerate(KINDS) if k.reported]
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["rank"]], s["start"], s["end"])), ",")
    plain = F.filter("spans", lambda s: s["rank"].isin(always))
    count = lambda test: F.size(F.filter("spans", test)).cast("long")

    def of_kind(rank: int) -> Column:
        return count(lambda s: s["rank"] == rank)

    return find_secrets(read_corpus(spark, folder, "documents")).select(
        "doc_id", *(of_kind(i).alias(f"n_{KINDS[i].name}") for i in always),
        F.sha2(told(plain), 256).alias("base_sha256"),
        told(F.filter("spans", lambda s: s["rank"].isin(always) | (s["verdict"] == "live"))).alias("spans"),
        count(lambda s: s["verdict"] == "live").alias("n_live"), count(lambda s: s["verdict"] == "copied").alias("n_copied"))
