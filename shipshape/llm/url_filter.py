"""Allowing and blocking URLs by patterns, each indexed by the rarest word it must contain.

A URL is split into tokens, the tokens fetch the few rules that could match, and only those
run their regular expressions. Work therefore follows the URLs, not URLs times rules.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.llm.staging import read_corpus, sent_if_small, staged

TOKEN = r"[a-z0-9]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``pattern`` is sought in host and path; ``literals`` are whole tokens that every match has.

    Of the rules that match, the one of the highest rank and then the longest name decides.
    """

    name: str
    verdict: str
    pattern: str
    literals: list[str]
    rank: int


def site_rule(host: str, path: str, verdict: str) -> Rule:
    """A rule for a host with its subdomains, and paths that start with ``path``."""
    whole = path[: path.rfind("/") + 1]  # the last piece of a prefix may go on in the URL
    pattern = rf"^([^/]*\.)?{re.escape(host)}{re.escape(path)}" if path else rf"^([^/]*\.)?{re.escape(host)}(/|$)"
    return Rule(host + path, verdict, pattern, re.findall(TOKEN, f"{host}{whole}".lower()), 1)


def host_word(word: str) -> Rule:
    """Blocks hosts with ``word`` between dots and hyphens, unless a site rule decides."""
    return Rule(word, "block", rf"^([^/]*[.-])?{re.escape(word)}([.-][^/]*)?(/|$)", re.findall(TOKEN, word), 0)


# Sites that are allowed or blocked whatever else a URL looks like.
SITES = (site_rule("com", "/", "allow"), site_rule("example.com", "/en/", "block"), site_rule("www.example.com", "/en/", "allow"),
         site_rule("net", "/es/", "block"), site_rule("net", "/fr/", "block"))
# Words in host names that mark spam, betting, pharmacies and advertising.
SPAM_HOSTS = tuple(map(host_word, ("casino", "bets", "betting", "poker", "pills", "pharmacy", "viagra", "porn", "xxx",
                                   "spam", "spam-farm", "link-farm", "ads", "adserver", "track", "tracker", "payday")))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both are empty for null and for a URL without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def rarest_literals(rules: DataFrame, tokens: DataFrame) -> DataFrame:
    """The rules with ``token``: of their literals the one on the fewest URLs, or '' for a rule without any."""
    listed = rules.withColumn("token", F.explode(F.when(F.size("literals") > 0, F.col("literals")).otherwise(F.array(F.lit("")))))
    seen = tokens.groupBy("token").agg(F.count("*").alias("urls"))
    return (listed.join(seen, "token", "left").groupBy("name", "verdict", "pattern", "rank")
            .agg(F.min(F.struct(F.coalesce("urls", F.lit(0)).alias("urls"), "token")).alias("best"))
            .select("name", "verdict", "pattern", "rank", "best.token"))


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """The deciding rule of every URL.

    ``rules`` has the fields of ``Rule``. Returns one row (page_id, host, path, name, verdict,
    rank) for each row of ``pages`` (page_id, url); the last three are null where no rule
    matches. Equal hosts and paths are judged once. Other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    parts = staged(pages.select("page_id", host.alias("host"), path.alias("path")))
    address = F.concat("host", "path")
    distinct = parts.select(address.alias("address")).distinct()
    words = F.array_distinct(F.concat(F.regexp_extract_all(F.lower("address"), F.lit(f"({TOKEN})"), F.lit(1)), F.array(F.lit(""))))
    # Only words that some rule has are counted and looked up, so a word like "com" is never shuffled.
    literals = staged(rules.select(F.explode("literals").alias("token")).union(rules.sparkSession.range(1).select(F.lit(""))).distinct())
    tokens = distinct.select("address", F.explode(words).alias("token")).join(sent_if_small(literals), "token", "left_semi")
    fits = tokens.join(sent_if_small(staged(rarest_literals(rules, tokens))), "token").where(F.expr("address RLIKE pattern"))
    best = (fits.groupBy("address").agg(F.max(F.struct("rank", F.length("name").alias("length"), "name", "verdict")).alias("best"))
            .select("address", "best.name", "best.verdict", "best.rank"))
    return (parts.withColumn("address", address).join(best, "address", "left")
            .select("page_id", "host", "path", "name", "verdict", "rank"))


def url_report(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page in ``folder`` may be used, and the site rule that says so, if one does."""
    rules = spark.createDataFrame([*SITES, *SPAM_HOSTS], "name string, verdict string, pattern string, literals array<string>, rank int")
    return judge_urls(read_corpus(spark, folder, "pages"), rules).select(
        "page_id", "host", "path", F.when(F.col("rank") == 1, F.col("name")).alias("rule"),
        F.coalesce("verdict", F.lit("allow")).alias("verdict"),
        F.when(F.col("rank") == 0, F.col("name")).alias("host_word"))
