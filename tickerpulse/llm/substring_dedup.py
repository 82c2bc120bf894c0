"""Removal of passages that stand more than once in the corpus.

A passage is repeated where ``size`` consecutive words also start anywhere else. Every such
window is filed under its anchor: the few words in it with the smallest hash, so equal
windows have equal anchors. Windows in a row with one anchor form a segment. Only segments
whose anchor occurs again can hold repeats; equal ones settle each other. For the rest,
the passages that several segments share become the reference text of that anchor: its
suffix automaton meets the segments word by word, and its matching statistics give the
maximal spans that are long enough.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.llm.store import stored
from tickerpulse.llm.words import positions_by_key, split_words, word_hashes

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
MIX = np.uint64(0xFF51AFD7ED558CCD)
TYPES = {"anchors": np.uint64, "segments": np.uint64, "rows": np.int64, "starts": np.int32, "ends": np.int32, "states": np.int8}
EQUAL, OPEN, REFERENCE = 0, 1, 2


class SuffixAutomaton:
    """All runs of words in some passages, read word by word."""

    def __init__(self, passages: Iterable[list]):
        self.next: list[dict] = [{}]
        self.link, self.length = [-1], [0]
        for i, passage in enumerate(passages):
            last = 0 if not i else self._extend(last, (i,))  # a sign of its own keeps passages apart
            for word in passage:
                last = self._extend(last, word)

    def _extend(self, last: int, word) -> int:
        new = len(self.next)
        self.next.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at < 0:
            return new
        to = self.next[at][word]
        if self.length[to] > self.length[at] + 1:
            twin = len(self.next)
            self.next.append(dict(self.next[to]))
            self.length.append(self.length[at] + 1)
            self.link.append(self.link[to])
            self.link[to] = twin
            while at >= 0 and self.next[at].get(word) == to:
                self.next[at][word] = twin
                at = self.link[at]
            to = twin
        self.link[new] = to
        return new

    def matches(self, words: Iterable) -> Iterator[int]:
        """For each word, the length of the longest run ending there that the passages hold."""
        at = n = 0
        for word in words:
            while at and word not in self.next[at]:
                at = self.link[at]
                n = self.length[at]
            if word in self.next[at]:
                at, n = self.next[at][word], n + 1
            yield n


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words, in a few steps whatever the size."""
    power = np.full(len(hashes) + 1, BASE, np.uint64).cumprod()
    back = np.full(len(hashes) + 1, INVERSE, np.uint64).cumprod()
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * power[:-1], dtype=np.uint64)])
    out = (sums[size:] - sums[:-size]) * back[:len(sums) - size] * MIX
    return (out ^ out >> np.uint64(32)) * MIX


def anchored_segments(hashes: np.ndarray, size: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, first word and end of each segment; none for fewer than ``size`` words."""
    if len(hashes) < size:
        none = np.zeros(0, np.uint64)
        return none, none, none.astype(np.int32), none.astype(np.int32)
    small, whole = run_hashes(hashes, anchor), run_hashes(hashes, size)
    place = np.lib.stride_tricks.sliding_window_view(small, size - anchor + 1).argmin(1) + np.arange(len(whole))
    first = np.flatnonzero(np.diff(place, prepend=-1))
    last = np.append(first[1:], len(whole)) - 1
    content = (whole[first] * MIX + whole[last]) * MIX + (last - first).astype(np.uint64)
    return small[place[first]], content, first.astype(np.int32), (last + size).astype(np.int32)


def shared_spans(segments: list[list[int]], wanted: list[bool], size: int) -> Iterator[tuple[int, int, int]]:
    """(segment, start, end) of maximal spans of wanted segments whose windows other segments have too."""
    first: dict[tuple, tuple[int, int] | None] = {}
    reference: list[tuple[int, int]] = []
    for i, words in enumerate(segments):
        for at in range(len(words) - size + 1):
            window = tuple(words[at:at + size])
            if window in first:
                if first[window] is not None:
                    reference.append(first[window])
                first[window] = None
            else:
                first[window] = (i, at)
    if not reference:
        return
    passages: list[list[int]] = []
    before = (-1, -1)
    for i, at in sorted(reference):
        if before == (i, at - 1):
            passages[-1].append(segments[i][at + size - 1])
        else:
            passages.append(segments[i][at:at + size])
        before = (i, at)
    automaton = SuffixAutomaton(passages)
    for i, words in enumerate(segments):
        span = None
        for end, n in enumerate(automaton.matches(words) if wanted[i] else (), 1):
            if n >= size:
                if span and end - size <= span[1]:
                    span = (span[0], end)
                else:
                    if span:
                        yield i, *span
                    span = (end - size, end)
        if span:
            yield i, *span


def repeated_spans(texts: DataFrame, size: int, anchor: int) -> DataFrame:
    """(row, spans) of the ``texts`` (row, text) with repeated words; spans are (start, end) and may overlap."""
    buckets = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def pack(bucket: np.ndarray, **columns: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame([(int(bucket[at[0]]), *(c[at].tobytes() for c in columns.values())) for at in positions_by_key(bucket)],
                            columns=["bucket", *columns])

    def unpack(rows: pd.DataFrame) -> list[np.ndarray]:
        return [np.frombuffer(b"".join(rows[name]), TYPES[name]) for name in rows.columns if name != "bucket"]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for begin in range(0, len(whole), 4_000):
                pdf = whole.iloc[begin:begin + 4_000]
                found = [anchored_segments(word_hashes(split_words(t)), size, anchor) for t in pdf["text"]]
                anchors, segments, starts, ends = (np.concatenate(c) for c in zip(*found))
                rows = np.repeat(pdf["row"].to_numpy(np.int64), [len(f[0]) for f in found])
                yield pack((anchors >> np.uint64(33)).astype(np.int64) % buckets,
                           anchors=anchors, segments=segments, rows=rows, starts=starts, ends=ends)

    def settle(pdf: pd.DataFrame) -> pd.DataFrame:
        """Segments whose anchor occurs again: equal to another, open, or the one of equal ones that open ones are compared with."""
        anchors, segments, rows, starts, ends = unpack(pdf)
        order = np.argsort(anchors, kind="stable")
        again = np.diff(anchors[order]) == 0
        order = order[np.concatenate([again, [False]]) | np.concatenate([[False], again])] if len(order) else order
        order = order[np.lexsort((segments[order], anchors[order]))]
        _, group = np.unique(anchors[order], return_inverse=True)
        _, first, content, number = np.unique(segments[order], return_index=True, return_inverse=True, return_counts=True)
        alone = number[content] == 1
        leader = np.zeros(len(order), bool)
        leader[first] = True
        states = np.where(alone, OPEN, np.where(leader & (np.bincount(group, alone) > 0)[group], REFERENCE, EQUAL)).astype(np.int8)
        return pack((rows[order] >> 20) % buckets, rows=rows[order], starts=starts[order], ends=ends[order], states=states)

    def by_row(pdf: pd.DataFrame) -> pd.DataFrame:
        rows, starts, ends, states = unpack(pdf)
        return pd.DataFrame([(rows[at[0]], starts[at], ends[at], states[at].astype(np.int32)) for at in positions_by_key(rows)],
                            columns=["row", "starts", "ends", "states"])

    numbers = "row long, starts array<int>, ends array<int>, states array<int>"
    settled = stored(texts.mapInPandas(deal, "bucket long, anchors binary, segments binary, rows binary, starts binary, ends binary")
                     .groupBy("bucket").applyInPandas(settle, "bucket long, rows binary, starts binary, ends binary, states binary")
                     .groupBy("bucket").applyInPandas(by_row, numbers), "settled-segments")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row, text, starts, ends, states in pdf.itertuples(index=False):
                words = split_words(text)
                for start, end, state in zip(starts, ends, states):
                    if state != EQUAL:
                        hashes = word_hashes(words[start:end])
                        key = int(anchored_segments(hashes, size, anchor)[0][0] >> np.uint64(1))
                        out.append((key, row, start, state == OPEN, hashes.tobytes()))
            yield pd.DataFrame(out, columns=["anchor", "row", "start", "open", "words"])

    def match(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for at in positions_by_key(pdf["anchor"].to_numpy()):
            some = pdf.iloc[at]
            segments = [np.frombuffer(w, np.uint64).tolist() for w in some["words"]]
            rows, starts = some["row"].to_numpy(), some["start"].to_numpy()
            out += [(rows[i], starts[i] + a, starts[i] + b) for i, a, b in shared_spans(segments, some["open"].tolist(), size)]
        return pd.DataFrame(out, columns=["row", "start", "end"])

    unsettled = settled.where(F.exists("states", lambda s: s != EQUAL))
    compared = (texts.join(unsettled, "row").select("row", "text", "starts", "ends", "states")
                .mapInPandas(cut, "anchor long, row long, start int, open boolean, words binary")
                .groupBy(F.pmod("anchor", F.lit(8 * buckets))).applyInPandas(match, "row long, start int, end int"))
    equal = settled.select("row", F.filter(F.arrays_zip("starts", "ends", "states"), lambda s: s["states"] != OPEN).alias("s"))
    equal = equal.select("row", F.transform("s", lambda s: F.struct(s["starts"].alias("start"), s["ends"].alias("end"))).alias("spans"))
    found = compared.groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return stored(equal.union(found).groupBy("row").agg(F.flatten(F.collect_list("spans")).alias("spans")).where(F.size("spans") > 0), "spans")


def remove_repeats(docs: DataFrame, size: int = 35, anchor: int = 8) -> DataFrame:
    """Each document as ``record`` with its ``kept`` words joined by one space, ``n_words`` and ``n_removed``.

    A word goes when any ``size`` consecutive words around it also start somewhere else, in
    this document or another. All copies go, the first one too, and what counts is the input,
    not what is left. Words are runs of characters other than ASCII white space. Null texts
    have none. Equal rows are copies of each other.
    """
    rows = docs.select(F.struct("*").alias("record"), F.col("text"), F.xxhash64("doc_id", "text").alias("row"))
    spans = repeated_spans(rows.select("row", "text"), size, anchor)

    @F.pandas_udf("kept string, n_words long, n_removed long")
    def remove(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        out = []
        for text, start, end in zip(texts, starts, ends):
            words = split_words(text)
            if start is None or not len(start):
                out.append((b" ".join(words).decode("utf-8", "surrogatepass"), len(words), 0))
                continue
            depth = np.zeros(len(words) + 1, int)
            np.add.at(depth, start, 1)
            np.add.at(depth, end, -1)
            stays = (np.cumsum(depth[:-1]) == 0).tolist()
            kept = [w for w, s in zip(words, stays) if s]
            out.append((b" ".join(kept).decode("utf-8", "surrogatepass"), len(words), len(words) - len(kept)))
        return pd.DataFrame(out, columns=["kept", "n_words", "n_removed"])

    return rows.join(spans, "row", "left").select("record", remove("text", "spans.start", "spans.end").alias("r")).select("record", "r.*")
