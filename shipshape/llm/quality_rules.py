"""Line-first cleaning: lines that fail a rule go, and documents that lose too much text go with them."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from operator import eq

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.llm.staging import read_corpus

SPACES = " \t\n\x0b\x0c\r"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
# Phrases of notices, menus and prompts that pages repeat.
BOILERPLATE = re.compile(
    r"all rights reserved|terms of (?:use|service)|privacy policy|cookie policy"
    r"|accept cookies|enable javascript|sign up for|subscribe to our|click here|lorem ipsum", re.IGNORECASE)
ENDS = tuple(".!?…:;\"'”’»)。！？")
RESULT = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "n_failed_lines long, kept_share double, cleaned string, base_failed boolean, kept boolean")


def split_words(text: str) -> list[str]:
    """Words between spaces and the ASCII controls 9 to 13; str.split() alone knows more separators."""
    return WORDS.findall(text)


def repeated_words(words: list[str], window: int = 5) -> int:
    """How many words lie in a window of ``window`` words that occurs more than once."""
    windows = [*zip(*(words[i:] for i in range(window)))]
    seen = Counter(windows)
    if len(seen) == len(windows):
        return 0
    covered = end = 0
    for i, found in enumerate(windows):
        if seen[found] > 1:
            covered += i + window - max(i, end)
            end = i + window
    return covered


def line_fault(line: str, words: list[str]) -> str | None:
    """The rule a line fails, or None. Lines without words never fail."""
    if not words:
        return None
    if BOILERPLATE.search(line):
        return "boilerplate"
    symbols = sum(map(line.count, SYMBOLS))
    if symbols >= 2 and symbols * 3 >= len(words):
        return "navigation" if (line.count("|") + line.count(">")) * 2 > symbols else "symbols"
    if line.count("!") >= 3 and line.count("!") * 3 > len(words):
        return "punctuation"
    if len(words) >= 4 and sum(w[0].isalpha() for w in words) * 2 < len(words):
        return "punctuation"
    if len(words) >= 3 and sum(map(eq, words, words[1:])) * 4 > len(words):
        return "repetition"
    if len(words) < 4 and not line.rstrip(SPACES).endswith(ENDS):
        return "navigation"
    return None


def judge(text: str | None, least_kept: float) -> tuple:
    """All columns of RESULT after doc_id for one text."""
    text = text or ""
    lines = [(line, split_words(line)) for line in text.split("\n")]
    words = [w for _, found in lines for w in found]
    filled = [line for line, found in lines if found]
    faults = [line_fault(line, found) for line, found in lines]
    left = sum(len(found) for (_, found), fault in zip(lines, faults) if not fault)
    repeated = repeated_words(words)
    base_failed = len(words) < 10 or 100 * repeated > 20 * len(words)
    share = left / len(words) if words else 0.0
    return (len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), len(filled) - len(set(filled)), repeated,
            sum(f is not None for f in faults), share,
            "\n".join(line for (line, _), fault in zip(lines, faults) if not fault),
            base_failed, not base_failed and share >= least_kept)


def clean_lines(docs: DataFrame, least_kept: float = 0.5) -> DataFrame:
    """Judge every line of every text, and the document by what is left.

    Returns one row of RESULT for each row of ``docs`` (doc_id, text), repeated rows included.
    ``kept`` is false when the text has fewer than ten words, when over a fifth of its words
    lie in repeated five-word windows, or when the lines left hold less than ``least_kept`` of
    its words. A null text counts as empty and isn't kept; other columns are ignored.
    """
    names = [c.split()[0] for c in RESULT.split(", ")]

    def judged(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = pd.DataFrame([judge(t, least_kept) for t in frame["text"]], columns=names[1:])
            rows.insert(0, "doc_id", frame["doc_id"].astype("Int64").to_numpy(dtype=object, na_value=None))
            yield rows

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(judged, RESULT)


def line_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the line rules for every document in ``folder``."""
    return clean_lines(read_corpus(spark, folder, "documents")).drop("cleaned")
