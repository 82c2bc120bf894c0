"""Toxic passages: maximum-scoring segments over token log-odds.

A word's score is the log-odds of toxic against clean documents under a Dirichlet
prior taken from the whole corpus. Words seen too rarely are scored by their first
five or four letters, so inflected forms of a known word count. One linear scan per
text finds every maximal segment of positive total score. The extreme-value law of such
segments tells what chance alone gives in a text of that length: which passages are
significant, and by how much the strongest three exceed it. That excess and the share of
toxic evidence in the whole text, weak passages included, make the probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tickerpulse.llm.words import Memo, split_words

BUCKETS = 1 << 18
#: A unit is a whole word or its first letters; each kind has buckets of its own.
PREFIXES = (None, 5, 4)
#: Standard errors by which a unit's score must differ from 0 to count.
CERTAIN = 3
#: Segments whose sum is set against chance.
STRONGEST = 3
RESULT = "score double, density double, excess double, passages array<struct<first_word:int,n_words:int,score:double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Scores of all units and the calibration; its size does not depend on the corpus."""

    scores: np.ndarray      # log-odds by unit
    certainty: np.ndarray   # the same in standard errors
    decay: float            # of the chance of a segment with its score
    weights: tuple[float, float, float]  # of the probability's log-odds: constant, density, excess


def _units(word: bytes) -> list[int]:
    w = word.lower().strip(b".,;:!?\"'()[]%*&$#")
    return [k * BUCKETS + xxh3_64_intdigest(w[:n], k) % BUCKETS for k, n in enumerate(PREFIXES)]


def labelled_sample(labels: DataFrame, limit: int) -> DataFrame:
    """At most ``limit`` labelled documents, chosen by a hash of their id; a doubly labelled one is toxic if any row says so."""
    rows = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic"))
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents of each unit: all, toxic, clean. Sums over one partition, in vectors of fixed size."""
    total = np.zeros((3, len(PREFIXES) * BUCKETS))
    seen: list[Counter] = [Counter(), Counter(), Counter()]

    def pour() -> None:
        for row, counts in zip(total, seen):
            for w, n in counts.items():
                row[_units(w)] += n
            counts.clear()

    for pdf in batches:
        for text, toxic in zip(pdf["text"], pdf["toxic"]):
            words = set(split_words(text))
            seen[0].update(words)
            if toxic >= 0:
                seen[2 - int(toxic > 0)].update(words)
        if len(seen[0]) > 500_000:
            pour()
    pour()
    unit = np.flatnonzero(total[0])
    yield pd.DataFrame({"unit": unit, "n": total[0][unit], "toxic": total[1][unit], "clean": total[2][unit]})


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = 40_000, prior: float = 2_000.0,
        drift: float = 0.5, toxic_weight: float = 2.0) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic) of ``docs``.

    Labels come from a bounded sample of ``max_labelled`` documents; the prior counts
    the words of every document. ``prior`` is the weight of the corpus in words, and
    ``drift`` is taken off each word's score so that segments end. A quarter of the
    sample is kept from the word counts, and the probability is fitted on it, where a
    toxic document weighs ``toxic_weight`` times a clean one. Without toxic and clean
    examples nothing is toxic.
    """
    for_words = F.pmod(F.xxhash64("doc_id", F.lit("words")), F.lit(4)) > 0
    sample = F.broadcast(labelled_sample(labels, max_labelled).withColumn("for_words", for_words))
    texts = docs.select("doc_id", "text").join(sample, "doc_id", "left").select(
        "text", F.coalesce(F.when(F.col("for_words"), F.col("toxic")), F.lit(-1)).alias("toxic"))
    counts = (texts.mapInPandas(_count, "unit long, n double, toxic double, clean double")
              .groupBy("unit").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .toPandas())
    seen = np.zeros((3, len(PREFIXES) * BUCKETS))
    seen[:, counts["unit"].to_numpy(np.int64)] = counts[["n", "toxic", "clean"]].to_numpy().T
    scores, certainty = np.zeros(seen.shape[1]), np.zeros(seen.shape[1])
    decay = 1.0
    for k in range(len(PREFIXES)):
        part = slice(k * BUCKETS, (k + 1) * BUCKETS)
        n, toxic, clean = seen[:, part]
        alpha = prior * (n + 0.5) / (n.sum() + 0.5 * BUCKETS)
        logs = [np.log((y + alpha) / (y.sum() + prior - y - alpha)) for y in (toxic, clean)]
        scores[part] = logs[0] - logs[1]
        certainty[part] = scores[part] / np.sqrt(1 / (toxic + alpha) + 1 / (clean + alpha))
        if k == 0:
            p = (clean + alpha) / (clean + alpha).sum()
            decay = _decay(p, np.where(np.abs(certainty[part]) >= CERTAIN, scores[part], 0) - drift)
    model = ToxicityModel(scores, certainty, decay, (-6.0, 0.0, 0.0))
    if not (seen[1].any() and seen[2].any()):
        return model
    judged = (docs.select("doc_id", "text").join(sample, "doc_id")
              .select("toxic", "for_words", find_passages(F.col("text"), model, drift).alias("found"))
              .select("toxic", "for_words", "found.density", "found.excess").toPandas())
    apart = judged[~judged["for_words"]]
    if apart["toxic"].nunique() < 2:
        apart = judged  # too few examples to keep some apart
    toxic = apart["toxic"].to_numpy(float)
    weights = _logistic(apart[["density", "excess"]].to_numpy(float), toxic, np.where(toxic > 0, toxic_weight, 1.0))
    return ToxicityModel(scores, certainty, decay, weights)


def _decay(p: np.ndarray, s: np.ndarray) -> float:
    """The positive root of sum(p * exp(x * s)) = 1."""
    low, high = 0.0, 1.0
    total = lambda x: float((p * np.exp(np.minimum(x * s, 600))).sum())
    while total(high) < 1 and high < 64:
        low, high = high, 2 * high
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (mid, high) if total(mid) < 1 else (low, mid)
    return max(high, 0.05)


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, ...]:
    """Constant and slopes of a slightly regularised, weighted logistic regression of y on the columns of x."""
    middle, spread = x.mean(0), np.maximum(x.std(0), 1e-9)
    a = np.column_stack([np.ones(len(x)), (x - middle) / spread])
    w = np.zeros(a.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        curve = (a * (weight * p * (1 - p))[:, None]).T @ a + 0.1 * np.eye(len(w))
        w += np.clip(np.linalg.solve(curve, a.T @ (weight * (y - p)) - 0.1 * w), -1, 1)
    slopes = w[1:] / spread
    return float(w[0] - slopes @ middle), *map(float, slopes)


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal segments with a positive sum, as (first, end, sum), in one pass from left to right."""
    sums = np.concatenate([[0.0], np.cumsum(scores, dtype=float)])
    out: list[tuple[int, int, float, float]] = []  # first, end, sum before it, sum at its end
    for i in np.flatnonzero(scores > 0).tolist():
        first, low, high = i, float(sums[i]), float(sums[i + 1])
        while True:
            j = len(out) - 1
            while j >= 0 and out[j][2] >= low:
                j -= 1
            if j < 0 or out[j][3] >= high:
                break
            first, low = out[j][0], out[j][2]
            del out[j:]
        out.append((first, i + 1, low, high))
    return [(a, b, high - low) for a, b, low, high in out]


def find_passages(text: Column, model: ToxicityModel, drift: float = 0.5, chance: float = 0.01) -> Column:
    """Struct of ``score`` (0 to 1), what it was made from, and the significant toxic ``passages`` of each text.

    A passage is significant when a text of that length would hold one as strong with a
    probability below ``chance``; the score takes all passages. Null and empty texts have no
    passages and the score of a text without evidence.
    """
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.pandas_udf(RESULT)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        m = shared.value

        def word_score(word: bytes) -> float:
            unit = max(_units(word), key=lambda u: abs(m.certainty[u]))
            return (m.scores[unit] if abs(m.certainty[unit]) >= CERTAIN else 0.0) - drift

        known = Memo(word_score)
        for texts in batches:
            rows = []
            for t in texts:
                words = split_words(t)
                s = np.fromiter(map(known.__getitem__, words), float, len(words))
                length = math.log(max(len(s), 1))
                least = (length - math.log(chance)) / m.decay
                found = maximal_segments(s)
                sums = sorted((x[2] for x in found), reverse=True)
                density = math.sqrt(sum(sums) / max(len(s), 1))
                excess = max(m.decay * sum(sums[:STRONGEST]) - length, 0.0)
                z = m.weights[0] + m.weights[1] * density + m.weights[2] * excess
                rows.append((1 / (1 + math.exp(-max(min(z, 500), -500))), density, excess,
                             [{"first_word": a, "n_words": b - a, "score": x} for a, b, x in found if x >= least]))
            yield pd.DataFrame(rows, columns=["score", "density", "excess", "passages"])

    return scan(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Each document as ``record`` with its ``toxicity`` (score, density, excess, passages); one row per input row."""
    return docs.select(F.struct("*").alias("record"), find_passages(F.col("text"), model).alias("toxicity"))
