"""Toxic documents and the sentences that make them so.

Labels exist for documents only, so sentences are scored by multiple-instance learning: a
document is clean if all its sentences are, which makes its score the noisy-or of theirs. The
weights of telling words and word stems are learned through that formula from the documents' labels; the
sentence scores then show where the offence is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.llm.staging import held_out, read_corpus, staged, training_labels

SENTENCE = re.compile(r"[^.!?\n]+")
TOKEN = re.compile(r"[^\W\d_]+")
RESULT = "doc_id long, score double, offending array<struct<start:int,end:int,score:double>>"


def features(text: str) -> set[str]:
    """The distinct words of a text, and their stems: first four and five letters, marked by a hyphen."""
    words = set(TOKEN.findall(text.lower()))
    return words | {w[:4] + "-" for w in words if len(w) > 4} | {w[:5] + "-" for w in words if len(w) > 5}


def sentences(text: str) -> Iterator[tuple[int, int, set[str]]]:
    """Start, end and features of every sentence with a word."""
    for m in SENTENCE.finditer(text):
        if found := features(m[0]):
            yield m.start(), m.end(), found


class SentenceModel(NamedTuple):
    """The log-odds of a sentence are ``bias`` plus the weights of its distinct telling words."""

    bias: float
    weights: dict[str, float]

    def judge(self, text: str, least: float) -> tuple[float, list[dict]]:
        """The document's score, and its sentences that score at least ``least``."""
        clean, offending, neutral = 0.0, [], np.log1p(np.exp(self.bias))
        known = self.weights.keys()
        for start, end, words in sentences(text):
            if told := words & known:
                odds = self.bias + sum(self.weights[w] for w in sorted(told))
                clean -= np.logaddexp(0, odds)
                score = float(1 / (1 + np.exp(-odds)))
                if score >= least:
                    offending.append({"start": start, "end": end, "score": score})
            else:
                clean -= neutral
        return float(-np.expm1(clean)), offending


def telling_words(examples: DataFrame, most: int, least_chi: float) -> list[str]:
    """Words whose presence depends on the label most, by the chi-square test; ``most`` bounds the list."""
    def present(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            words = [(w, label) for t, label in zip(frame["text"], frame["label"]) for w in features(t or "")]
            yield pd.DataFrame(words, columns=["word", "label"])

    total = examples.agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).first()
    n, toxic = float(total["n"]), float(total["toxic"] or 0)
    if not 0 < toxic < n:
        return []
    counts = examples.mapInPandas(present, "word string, label double").groupBy("word").agg(
        F.count("*").cast("double").alias("seen"), F.sum("label").alias("hits")).where(F.col("seen").between(3, n - 1))
    off = F.col("hits") - F.col("seen") * toxic / n
    chi = off * off / (F.col("seen") * (toxic / n) * (1 - toxic / n) * (1 - F.col("seen") / n))
    # The test's normal approximation needs a few expected cases on either side.
    top = counts.withColumn("chi", chi).where((F.col("chi") >= least_chi) & (F.greatest("hits", F.col("seen") * toxic / n) >= 3))
    return sorted(r["word"] for r in top.orderBy(F.desc("chi"), "word").limit(most).collect())


def instances(examples: DataFrame, words: list[str]) -> DataFrame:
    """(label, neutral, telling): sentences without telling words are counted, the others listed by word numbers."""
    number = {w: i for i, w in enumerate(words)}

    def reduced(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text, label in zip(frame["text"], frame["label"]):
                found = [sorted(number[w] for w in s & number.keys()) for _, _, s in sentences(text or "")]
                rows.append((label, float(sum(not f for f in found)), [f for f in found if f]))
            yield pd.DataFrame(rows, columns=["label", "neutral", "telling"])

    return examples.mapInPandas(reduced, "label double, neutral double, telling array<array<int>>")


def gradient(frames: Iterator[pd.DataFrame], weights: np.ndarray) -> Iterator[pd.DataFrame]:
    """One row with the gradient of the log-likelihood over a partition; the bias comes last."""
    total = np.zeros(len(weights))
    for frame in frames:
        for label, neutral, telling in zip(frame["label"], frame["neutral"], frame["telling"]):
            sizes = [len(s) for s in telling]
            at = np.concatenate([*telling]).astype(int) if len(telling) else np.array([], int)
            owner = np.repeat(np.arange(len(telling)), sizes)
            odds = weights[-1] + np.bincount(owner, weights[at], len(telling))
            score, quiet = 1 / (1 + np.exp(-odds)), 1 / (1 + np.exp(-weights[-1]))
            clean = np.logaddexp(0, odds).sum() + neutral * np.logaddexp(0, weights[-1])  # -log of the chance that all are clean
            pull = -1.0 if not label else 1 / max(np.expm1(min(clean, 700.0)), 1e-9)
            np.add.at(total, at, pull * score[owner])
            total[-1] += pull * (score.sum() + neutral * quiet)
    yield pd.DataFrame({"gradient": [total.tolist()]})


def fit_sentences(examples: DataFrame, most_words: int = 2000, least_chi: float = 15.0, rounds: int = 30) -> SentenceModel:
    """Maximise the likelihood of the documents' labels; every round is one pass over the examples.

    ``examples`` has (text, label). Steps grow while a weight keeps its direction and shrink when
    it turns (resilient propagation), so they need no tuning. A single kind of label, or no
    telling word, gives a model that follows the label's share.
    """
    words = telling_words(examples, most_words, least_chi)
    if not words:
        share = examples.agg(F.avg("label")).first()[0] or 0.0
        return SentenceModel(6.0 if share == 1 else -12.0, {})
    bags = staged(instances(examples, words))
    n = max(bags.count(), 1)
    weights = np.append(np.zeros(len(words)), -6.0)
    steps, last = np.full(len(weights), 1.0), np.zeros(len(weights))
    for _ in range(rounds):
        parts = bags.mapInPandas(lambda frames, w=weights: gradient(frames, w), "gradient array<double>").collect()
        slope = np.sum([r["gradient"] for r in parts], axis=0) - 0.002 * n * np.append(weights[:-1], 0) / len(words)
        turned = slope * last
        steps = np.clip(np.where(turned > 0, steps * 1.2, np.where(turned < 0, steps * 0.5, steps)), 1e-4, 3.0)
        weights = np.clip(weights + np.sign(slope) * steps, -20, 20)
        last = slope
    return SentenceModel(float(weights[-1]), dict(zip(words, weights[:-1].tolist())))


def score_toxicity(docs: DataFrame, labels: DataFrame, most_examples: int = 10_000, least: float = 0.5) -> DataFrame:
    """Every document's probability of being toxic, with the sentences that offend.

    Returns one row of RESULT for each row of ``docs`` (doc_id, text), repeated rows included;
    ``offending`` has the span (code points, end exclusive) and score of sentences that score at
    least ``least``. ``labels`` has (doc_id, toxic); at most ``most_examples`` labelled documents,
    chosen by a hash of their id and never held out, are learned from. Null and empty texts
    have no sentence and score 0. Other columns are ignored.
    """
    chosen = F.broadcast(training_labels(labels, "toxic", most_examples))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    model = fit_sentences(staged(texts.join(chosen, F.col("doc_id") == F.col("label_id")).select("text", "label")))

    def scored(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = pd.DataFrame([model.judge(t or "", least) for t in frame["text"]], columns=["score", "offending"])
            rows.insert(0, "doc_id", frame["doc_id"].astype("Int64").to_numpy(dtype=object, na_value=None))
            yield rows

    return texts.mapInPandas(scored, RESULT)


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score, verdict and offending sentences of every document in ``folder``."""
    scored = score_toxicity(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "labels"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"), "offending")
