"""A quality classifier that is a short list of readable rules.

Shallow trees are grown on text statistics, every path from a root to a node becomes a rule
("symbols per word over 0.3 and repeats under 0.1"), and a logistic regression with a lasso
penalty keeps the few rules that matter. The model is a Spark column expression, so scoring a
corpus needs no model server and no Python objects on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from operator import eq
from typing import NamedTuple

import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.llm.staging import held_out, read_corpus, staged, training_labels

STATISTICS = ("log_words", "word_length", "symbols_per_word", "marks_per_word", "digits_per_char", "upper_per_char",
              "distinct_words", "repeats_per_word", "repeated_lines", "words_per_line", "single_chars", "open_lines")
# A-Z, a-z and other classes are counted by deleting everything else from the UTF-8 text.
UPPER = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
SYMBOLS = b"#*$%&|<>~^_={}[]\\@+"
MARKS = b"!?"
SENTENCE_ENDS = (b".", b"!", b"?", b":", b";", b'"', b")")


def statistics(text: str | None) -> tuple[float, ...]:
    """The values of STATISTICS for one text; all zero for a text without words."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    n, size = len(words), sum(map(len, words))
    count = lambda chars: len(raw) - len(raw.translate(None, chars))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    # Words of other scripts in capitals: a text equal to its upper-case form has no small letters.
    capitals = sum(map(str.isupper, text.split())) / n
    return (float(n.bit_length()), size / n, count(SYMBOLS) / n, count(MARKS) / n, count(DIGITS) / size, max(capitals, count(UPPER) / size),
            len(set(words)) / n ** 0.8, sum(map(eq, words, words[1:])) / n, 1 - len(set(lines)) / len(lines), min(n / len(lines), 1000.0),
            sum(len(w) == 1 for w in words) / n, sum(not line.rstrip().endswith(SENTENCE_ENDS) for line in lines) / len(lines))


def with_statistics(docs: DataFrame, text: str = "text", into: str = "statistics") -> DataFrame:
    """``docs`` with a struct of all STATISTICS of its texts."""
    @F.pandas_udf(", ".join(f"{name} double" for name in STATISTICS))
    def measured(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([statistics(t) for t in texts], columns=list(STATISTICS))

    # Marked as nondeterministic so that filters on the score don't measure every text again.
    return docs.withColumn(into, measured.asNondeterministic()(F.col(text).cast("string")))


def tree_rules(tree: str) -> Iterator[str]:
    """A rule in SQL for every path of a tree, from the text that Spark prints of it."""
    path: list[tuple[int, str]] = []
    for line in tree.splitlines():
        found = re.match(r"( *)(If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth = len(found[1])
            path = [p for p in path if p[0] < depth] + [(depth, f"{STATISTICS[int(found[3])]} {found[4]} {float(found[5])!r}D")]
            yield " AND ".join(test for _, test in path)


class RuleModel(NamedTuple):
    """Weighted rules; a text's score is the logistic function of the weights of the rules it meets."""

    intercept: float
    weights: dict[str, float]

    def score(self) -> str:
        """The score as SQL over STATISTICS."""
        total = " + ".join([repr(self.intercept) + "D", *(f"IF({rule}, {w!r}D, 0D)" for rule, w in self.weights.items())])
        return f"1 / (1 + exp(-({total})))"


def fit_rules(examples: DataFrame, trees: int = 10, depth: int = 3, penalty: float = 0.002, seed: int = 7) -> RuleModel:
    """Rules and weights from ``examples`` (label, STATISTICS...).

    With one kind of label, the score is that label's; without examples it is 0.5 everywhere.
    """
    seen = examples.agg(F.count("label").alias("n"), F.sum("label").alias("ones")).first()
    if not seen["n"] or seen["ones"] in (0, seen["n"]):
        return RuleModel(0.0 if not seen["n"] else 6.0 if seen["ones"] else -6.0, {})
    points = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(examples)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird").fit(points)
    rules = sorted({rule for tree in forest.trees for rule in tree_rules(tree.toDebugString)})
    if not rules:
        return RuleModel(0.0, {})
    names = [f"rule_{i}" for i in range(len(rules))]
    met = examples.select("label", *(F.expr(f"CAST({rule} AS DOUBLE)").alias(n) for n, rule in zip(names, rules)))
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(
        VectorAssembler(inputCols=names, outputCol="features").transform(met).select("label", "features"))
    weights = {rule: float(w) for rule, w in zip(rules, fitted.coefficients.toArray()) if abs(w) > 1e-6}
    return RuleModel(float(fitted.intercept), weights)


def score_quality(docs: DataFrame, labels: DataFrame, into: str = "score", most_examples: int = 20_000) -> DataFrame:
    """``docs`` with every text's probability of being of good quality, by rules learned from ``labels``.

    All rows and columns of ``docs`` (doc_id, text, ...) are returned, and the score in the column
    ``into``, which replaces one of that name. ``labels`` has (doc_id, quality); at most
    ``most_examples`` labelled documents, chosen by a hash of their id and never held out, are
    learned from. Null and empty texts are scored like any text, by statistics of zero.
    """
    chosen = F.broadcast(training_labels(labels, "quality", most_examples))
    texts = docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("label_id"))
    model = fit_rules(staged(with_statistics(texts).select("label", "statistics.*")))
    names = docs.columns
    measured = with_statistics(docs.select(F.struct("*").alias("row"), F.col("text").alias("text")))
    scored = measured.select("row", "statistics.*").select("row", F.expr(model.score()).alias("score"))
    return scored.select(*(F.col(f"row.`{c}`") for c in names if c != into), F.col("score").alias(into))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document in ``folder``."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    return score_quality(docs, read_corpus(spark, folder, "labels")).select(
        "doc_id", held_out().alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
