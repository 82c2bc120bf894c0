"""Language identification with spans for mixed-language texts.

A word's script (by code-point range) leaves only the languages written in it. Each
word then gets a score per remaining language from hashed letter trigrams, and a
Viterbi path over the words, which pays a penalty for each change of language, labels
the spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 16
#: First code points of script ranges; a letter belongs to the last start at or before it.
SCRIPTS = [(0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
           (0x0600, "arabic"), (0x0900, "indic"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"),
           (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"),
           (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"),
           (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other")]
NAMES = sorted({name for _, name in SCRIPTS})
RESULT = "lang string, score double, spans array<struct<first_word:int,n_words:int,lang:string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Trigram log-probabilities (bucket, language) and which scripts each language uses."""

    langs: list[str]
    trigrams: np.ndarray
    scripts: np.ndarray


@lru_cache(1)
def _kinds() -> np.ndarray:
    """For every code point: 0 white space, 1 other, 2 letter."""
    return np.array([0 if chr(i).isspace() else 1 + chr(i).isalpha() for i in range(0x110000)], np.uint8)


@dataclass(frozen=True)
class Letters:
    """The letters of a text: trigram bucket of each, and for each word its first letter, letter count and script."""

    trigrams: np.ndarray
    first: np.ndarray
    count: np.ndarray
    script: np.ndarray


def letters_of(text: str | None) -> Letters:
    """Words are runs without white space; a trigram is a letter and its neighbours, anything else being one sign."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = np.concatenate([[0], _kinds()[points], [0]])
    signs = np.where(kind == 2, np.concatenate([[0], points, [0]]), 32).astype(np.uint64)
    at = np.flatnonzero(kind == 2)
    mixed = (signs[at - 1] * np.uint64(0x9E3779B1) + signs[at]) * np.uint64(0x85EBCA6B) + signs[at + 1]
    mixed = (mixed ^ mixed >> np.uint64(15)) * np.uint64(0xC2B2AE3D27D4EB4F)
    inside = kind > 0
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    ends = np.flatnonzero(~inside[1:] & inside[:-1]) + 1
    first = np.searchsorted(at, starts)
    count = np.searchsorted(at, ends) - first
    ranges = np.array([NAMES.index(name) for _, name in SCRIPTS])
    script = np.full(len(starts), -1)
    own = count > 0
    script[own] = ranges[np.searchsorted([s for s, _ in SCRIPTS], signs[at[first[own]]], "right") - 1]
    return Letters((mixed >> np.uint64(40)).astype(np.int64) % BUCKETS, first, count, script)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Trigrams, then scripts by letters, of each language; sums over one partition."""
    seen: dict[str, np.ndarray] = {}
    for pdf in batches:
        for text, lang in zip(pdf["text"], pdf["lang"]):
            letters = letters_of(text)
            counts = seen.setdefault(lang, np.zeros(BUCKETS + len(NAMES)))
            np.add.at(counts, letters.trigrams, 1)
            np.add.at(counts, BUCKETS + letters.script[letters.count > 0], letters.count[letters.count > 0])
    for lang, counts in seen.items():
        at = np.flatnonzero(counts)
        yield pd.DataFrame({"lang": lang, "at": at, "n": counts[at]})


def fit(docs: DataFrame, per_lang: int = 4_000) -> LanguageModel:
    """Learn from ``docs`` (text, lang); rows without text or language teach nothing.

    About ``per_lang`` documents of each language are read, chosen by a hash of the
    text, and all of a language with fewer. That bounds the sample for any corpus.
    """
    labelled = docs.select("text", "lang").where("text is not null and lang is not null")
    share = labelled.groupBy("lang").agg((F.lit(float(per_lang)) / F.count("*")).alias("share"))
    sample = (labelled.join(F.broadcast(share), "lang")  # as few rows as the model has languages
              .where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("share") * 1_000_000).select("text", "lang"))
    counts = sample.mapInPandas(_count, "lang string, at long, n double").groupBy("lang", "at").agg(
        F.sum("n").alias("n")).toPandas()
    langs = sorted(counts["lang"].unique())
    table = np.zeros((BUCKETS + len(NAMES), len(langs)))
    table[counts["at"].to_numpy(np.int64), [langs.index(x) for x in counts["lang"]]] = counts["n"]
    grams, scripts = table[:BUCKETS] + 0.05, table[BUCKETS:]
    used = scripts >= 0.001 * np.maximum(scripts.sum(0), 1)
    return LanguageModel(langs, np.log(grams / grams.sum(0)) if langs else grams, used)


def word_scores(letters: Letters, model: LanguageModel) -> np.ndarray:
    """Score of each word in each language: 0 for the likeliest, -8 at least, -16 for another script; 0 without letters."""
    sums = np.concatenate([np.zeros((1, len(model.langs))), np.cumsum(model.trigrams[letters.trigrams], axis=0)])
    scores = sums[letters.first + letters.count] - sums[letters.first]
    scores = np.maximum(scores - scores.max(1, keepdims=True), -8.0)
    usable = model.scripts[letters.script] | (letters.count == 0)[:, None]
    return np.where(usable | ~usable.any(1, keepdims=True), scores, -16.0)


def best_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """Language of each word on the path with the largest sum of scores less ``penalty`` for every change.

    When no other language gains more than half a penalty over the best single one on any
    stretch, no change can pay, not even on a path that never uses that language, and the answer is that language throughout.
    """
    n, k = scores.shape
    best = int(scores.sum(0).argmax())
    gains = np.cumsum(np.vstack([np.zeros(k), scores - scores[:, [best]]]), axis=0)
    if (gains - np.minimum.accumulate(gains, axis=0)).max() <= penalty / 2:
        return np.full(n, best)
    # Plain lists: for a handful of languages they are ten times faster than arrays.
    total, *rest = scores.tolist()
    back = []
    for row in rest:
        top = max(total)
        change = top - penalty
        best = total.index(top)
        back.append([j if t >= change else best for j, t in enumerate(total)])
        total = [(t if t >= change else change) + s for t, s in zip(total, row)]
    path = [total.index(max(total))]
    for came_from in reversed(back):
        path.append(came_from[path[-1]])
    return np.array(path[::-1])


def label_texts(texts: list[str | None], model: LanguageModel, penalty: float) -> list[tuple]:
    """(lang, score, spans) of each text; a word that several texts hold is scored once."""
    words = [(t or "").split() for t in texts]
    number = {w: i for i, w in enumerate(dict.fromkeys(chain.from_iterable(words)))}
    letters = letters_of(" ".join(number))
    scores = word_scores(letters, model) if model.langs else None
    out = []
    for own in words:
        at = np.fromiter(map(number.__getitem__, own), np.int64, len(own))
        count = letters.count[at]
        if scores is None or not count.any():
            out.append(("und", 0.0, []))
            continue
        path = best_path(scores[at], penalty)
        by_lang = np.bincount(path, weights=count, minlength=len(model.langs))
        cuts = [0, *(np.flatnonzero(path[1:] != path[:-1]) + 1).tolist(), len(path)]
        spans = [{"first_word": a, "n_words": b - a, "lang": model.langs[path[a]]} for a, b in zip(cuts, cuts[1:])]
        out.append((model.langs[by_lang.argmax()], float(by_lang.max() / count.sum()), spans))
    return out


def detect(text: Column, model: LanguageModel, penalty: float = 12.0) -> Column:
    """Struct of ``lang``, ``score`` (share of letters in that language) and ``spans`` of words.

    Words are runs of non-space characters. A text that is null or has no letter is
    ``und`` with score 0 and no spans; so is everything when the model knows no language.
    """
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.pandas_udf(RESULT)
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [row for at in range(0, len(texts), 256) for row in label_texts(texts.iloc[at:at + 256].tolist(), shared.value, penalty)]
            yield pd.DataFrame(found, columns=["lang", "score", "spans"])

    return label(text)
