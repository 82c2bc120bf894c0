"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two sets that are similar enough share a shingle among the first few of each, under any
one order of all shingles. Orders that put rare shingles first keep those few rare, and
most documents turn out to have none in common with any other. What is left is split by
several such orders in turn: documents that share first shingles under an order stay
together, and a pair is compared only if it stays together under all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tickerpulse.llm.components import connected_components
from tickerpulse.llm.store import stored
from tickerpulse.llm.words import positions_by_key, sequence_hashes, split_words, word_hashes

#: Seeds of the orders. All put rare shingles first; they differ among equally rare ones.
ORDERS = (np.uint64(0), np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA5A3564E27F88695))
MIX = np.uint64(0xFF51AFD7ED558CCD)
#: Shingles that a task packs at once, which bounds its memory.
PACKED_TOGETHER = 400_000
TYPES = {"tokens": np.uint64, "sets": np.int64, "sizes": np.uint32, "frequency": np.uint32}


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words, A-Z in lower case; of all words when there are fewer."""
    hashes = word_hashes(split_words(text, lower=True))
    return np.unique(sequence_hashes(hashes, min(size, len(hashes)))) if len(hashes) else hashes


def set_key(shingles_: np.ndarray) -> int:
    """One number for equal sets."""
    return xxh3_64_intdigest(shingles_.tobytes()) - (1 << 63)


def first_shingles(tokens: np.ndarray, frequency: np.ndarray, n: int, percent: int, order: np.uint64) -> np.ndarray:
    """Those of a set of ``n`` shingles of which a similar set must have one too, under one order.

    ``tokens`` are the shingles that other sets have as well. All others are rarer, so they
    come first in every order, and use up their places without being shared.
    """
    places = len(tokens) - -(-percent * n // 100) + 1
    mixed = (tokens ^ order) * MIX
    return tokens[np.lexsort((mixed ^ mixed >> np.uint64(32), frequency))[:max(places, 0)]]


def similar_pairs(sets: list[np.ndarray], sizes: np.ndarray, copies: np.ndarray, half: np.ndarray, across: bool,
                  percent: int) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Pairs that connect all sets similar enough, and the ``copies`` of all sets similar to each.

    ``sets`` hold the shingles that can be shared and ``sizes`` all that there are. With
    ``across``, only pairs of sets with different ``half`` count.
    """
    tokens = np.unique(np.concatenate(sets), return_inverse=True)[1]
    held_by = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[np.argsort(tokens, kind="stable")]
    number = np.bincount(tokens)
    starts = np.cumsum(number) - number
    first = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    part, links, partners = np.arange(len(sets)), [], np.zeros(len(sets), np.int64)
    for i in range(len(sets)):
        own = tokens[first[i]:first[i + 1]]
        places = np.arange(number[own].sum()) + np.repeat(starts[own] - np.cumsum(number[own]) + number[own], number[own])
        common = np.bincount(held_by[places], minlength=len(sets))
        alike = 100 * common >= percent * (sizes + sizes[i] - common)
        alike[i] = False
        if across:
            alike &= half != half[i]
        partners[i] = copies[alike].sum()
        for j in np.flatnonzero(alike & (part != part[i])):
            if part[j] != part[i]:
                links.append((i, int(j)))
                part[part == part[j]] = part[i]
    return links, partners


def _pack(bucket: np.ndarray, **columns: np.ndarray) -> pd.DataFrame:
    """One row for each bucket, with the values of each column as bytes."""
    return pd.DataFrame([(int(bucket[at[0]]), *(c[at].tobytes() for c in columns.values())) for at in positions_by_key(bucket)],
                        columns=["bucket", *columns])


def _unpack(rows: pd.DataFrame) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(rows[name]), TYPES[name]) for name in rows.columns if name != "bucket"]


def packed_shingles(batches: Iterator[pd.DataFrame], size: int, buckets: int) -> Iterator[pd.DataFrame]:
    """The shingle sets of texts, some at a time, however many texts a batch has: one row for each bucket of shingles."""
    seen: set[int] = set()  # copies within a task count once
    keys, sets, held = [], [], 0

    def out() -> pd.DataFrame:
        n = np.array([len(s) for s in sets], np.uint32)
        tokens = np.concatenate(sets)
        return _pack((tokens >> np.uint64(33)).astype(np.int64) % buckets, tokens=tokens,
                     sets=np.repeat(np.array(keys, np.int64), n), sizes=np.repeat(n, n))

    for pdf in batches:
        for text in pdf["text"]:
            s = shingles(text, size)
            if len(s) and (key := set_key(s)) not in seen:
                seen.add(key)
                keys.append(key)
                sets.append(s)
                held += len(s)
            if held > PACKED_TOGETHER:
                yield out()
                keys, sets, held = [], [], 0
    if sets:
        yield out()


def comparable_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Shingle sets that another may be similar to: key, n, shared shingles, and the first ones under each order.

    Shingles travel in packed rows, one for each bucket and some hundred documents: first
    by shingle, to count the sets that have it, then those of several sets back by set.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return packed_shingles(batches, size, buckets)

    def common(rows: pd.DataFrame) -> pd.DataFrame:
        tokens, sets, sizes = _unpack(rows)
        order = np.argsort(tokens, kind="stable")
        same = np.diff(tokens[order]) == 0
        order = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
        order = order[np.lexsort((sets[order], tokens[order]))]
        new = np.concatenate([[True], (np.diff(tokens[order]) != 0) | (np.diff(sets[order]) != 0)])[:len(order)]
        order = order[new]  # copies that different tasks met
        frequency = np.unique(tokens[order], return_inverse=True, return_counts=True)
        frequency = frequency[2][frequency[1]].astype(np.uint32)
        order, frequency = order[frequency > 1], frequency[frequency > 1]
        return _pack((sets[order] >> 20) % buckets, tokens=tokens[order], sets=sets[order], sizes=sizes[order], frequency=frequency)

    def able(rows: pd.DataFrame) -> pd.DataFrame:
        tokens, sets, sizes, frequency = _unpack(rows)
        out = []
        for at in positions_by_key(sets):
            n = int(sizes[at[0]])
            firsts = [first_shingles(tokens[at], frequency[at], n, percent, order).view(np.int64) for order in ORDERS]
            if len(firsts[0]):
                out.append((sets[at[0]], n, tokens[at].tobytes(), firsts))
        return pd.DataFrame(out, columns=["key", "n", "tokens", "firsts"])

    packed = "bucket long, tokens binary, sets binary, sizes binary"
    return (docs.select("text").mapInPandas(deal, packed).groupBy("bucket").applyInPandas(common, packed + ", frequency binary")
            .groupBy("bucket").applyInPandas(able, "key long, n int, tokens binary, firsts array<array<long>>"))


def similar_sets(sets: DataFrame, percent: int, block: int) -> DataFrame:
    """Links (a, b) that connect all ``sets`` similar to each other, with 0 as ``partners``.

    Rows with a = b tell in ``partners`` how many copies the sets similar to a have; a set
    compared in several blocks has several such rows, to be added up.
    """
    # Under each order, sets that share first shingles hang together, each shingle tying them to one of its sets.
    firsts = sets.select("key", F.posexplode("firsts").alias("order", "tokens")).select(
        "key", "order", F.explode("tokens").alias("token"))
    hubs = firsts.groupBy("order", "token").agg(F.min("key").alias("hub"), F.max("key").alias("last")).where("hub < last")
    tied = firsts.join(hubs, ["order", "token"]).select(
        F.struct("order", "key").alias("a"), F.struct("order", F.col("hub").alias("key")).alias("b"))
    together = (connected_components(tied).groupBy(F.col("node.key").alias("key"))
                .agg(F.collect_list("component").alias("together")).where(F.size("together") == len(ORDERS))
                .select("key", F.array_sort("together").alias("together")))
    # Only sets together under all orders are compared, a large group block by block.
    groups = together.groupBy("together").agg(F.ceil(F.count("*") / block).alias("blocks"), F.count("*").alias("members")).where("members > 1")
    own = F.pmod(F.xxhash64("key"), F.col("blocks"))
    dealt = (sets.select("key", "n", "copies", "tokens").join(together, "key").join(groups, "together").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .groupBy(F.xxhash64("together"), F.least("own", "other"), F.greatest("own", "other")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        shared = [np.frombuffer(t, np.uint64) for t in rows["tokens"]]
        key = rows["key"].to_numpy()
        own = rows["own"].to_numpy()
        links, partners = similar_pairs(shared, rows["n"].to_numpy(np.int64), rows["copies"].to_numpy(np.int64), own,
                                        own[0] != rows["other"].iloc[0], percent)
        return pd.DataFrame([(key[i], key[j], 0) for i, j in links] + [(key[i], key[i], partners[i]) for i in np.flatnonzero(partners)],
                            columns=["a", "b", "partners"])

    return dealt.applyInPandas(compare, "a long, b long, partners long")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 75, block: int = 4_096) -> DataFrame:
    """doc_id, n_shingles, n_links and component of each row of ``docs`` (doc_id, text).

    Two texts are linked when their sets of ``size``-word shingles have at least ``percent``
    hundredths of their union in common; ``n_links`` counts the other rows that a row is linked
    with. A component holds all that chains of links connect and is named by its smallest doc_id. Null texts and texts without words are linked with
    nothing. Rows without a doc_id take part but name no component.
    """
    @F.pandas_udf("n long, key long")
    def outline(texts: pd.Series) -> pd.DataFrame:
        sets = [shingles(t, size) for t in texts]
        return pd.DataFrame({"n": [len(s) for s in sets], "key": [set_key(s) for s in sets]})

    outlines = stored(docs.select("doc_id", outline("text").alias("o")).select("doc_id", "o.*"), "outlines")
    keys = outlines.where("n > 0").groupBy("key").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    sets = stored(comparable_sets(docs, size, percent), "comparable-sets").join(keys.select("key", "copies"), "key")
    links = stored(similar_sets(sets, percent, block), "similar-sets")
    parts = stored(connected_components(links.select("a", "b")), "components")
    partners = links.where("a = b").groupBy(F.col("a").alias("key")).agg(F.sum("partners").alias("partners"))
    keys = keys.join(parts, keys["key"] == parts["node"], "left").join(partners, "key", "left").select(
        "key", "first", F.coalesce("component", "key").alias("part"),
        (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"))
    named = keys.join(keys.groupBy("part").agg(F.min("first").alias("component")), "part").select("key", "n_links", "component")
    return outlines.join(named, "key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component"))
