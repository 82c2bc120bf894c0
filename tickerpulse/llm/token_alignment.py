"""Alignment of two tokenizers over the same texts.

Both tokenizers cut the same bytes. All tokens of both are sorted by where they start; a
group of aligned tokens ends where the next start reaches the furthest end so far, and two
tokens are linked when their byte ranges overlap. How many documents link a pair of token
ids shows which ids of one vocabulary stand for which of the other.

Neither tokenizer joins letters across a space, so texts are cut there and each distinct
chunk is encoded and aligned once for a block of documents. A document then is a list of
chunks. Pairs are counted over the corpus by Spark, and each block gets back the counts of
its own pairs only, so no task holds the counts of the whole corpus.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tickerpulse.llm.store import stored

#: Between two characters that are no white space, a lone space starts new tokens in both vocabularies.
CUT = re.compile(r"(?<=\S) (?=\S)")
#: A block of documents ends with so many distinct chunks, or so many chunks in all.
BLOCK_CHUNKS, BLOCK_LENGTH = 400_000, 6_000_000
#: Links are counted for documents with so many chunks at a time.
LINKED_TOGETHER = 100_000
#: What stands in front of a token: within a side of a group, between its sides, and before a group.
MARKS = ",|;"
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


class ByteLevelVocabulary:
    """A byte-level BPE tokenizer; texts get a space in front, and special tokens in them are plain text."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        plain = json.loads(definition) | {"added_tokens": []}
        self.tokenizer = Tokenizer.from_str(json.dumps(plain))
        # Printable Latin-1 characters stand for themselves, the other bytes for characters from U+0100 on.
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = sorted(set(range(256)).difference(shown))
        byte_of = {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}
        vocabulary = self.tokenizer.get_vocab()
        self.tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.tokens[i] = bytes(map(byte_of.__getitem__, token))

    def encode(self, chunks: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast([" " + c for c in chunks], add_special_tokens=False)]


class PieceVocabulary:
    """A sentence-piece tokenizer with byte fallback; it puts the space in front itself."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.tokens = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                       for i, p in enumerate(pieces)]

    def encode(self, chunks: list[str]) -> list[list[int]]:
        return self.model.encode(chunks, num_threads=1)


def coalesce(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Number of the group that each interval belongs to, for intervals sorted by start."""
    reach = np.maximum.accumulate(ends)
    return np.concatenate([[0], np.cumsum(starts[1:] >= reach[:-1])]) if len(starts) else starts


def align(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], a_lengths: np.ndarray, b_lengths: np.ndarray,
          names: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Align several chunks, each side given as the ids of all chunks and their number in each; both cover the same bytes.

    Returns each chunk's groups as text, with a mark in front; the counts of each chunk (one
    row each for tokens of a, tokens of b, groups and links); and all links, as pairs of ids
    packed into one integer. ``names`` are those of ``marked_ids``.
    """
    flat, chunk, end = [], [], []
    for (ids, number), lengths in ((a, a_lengths), (b, b_lengths)):
        flat.append(ids)
        chunk.append(np.repeat(np.arange(len(number)), number))
        end.append(np.cumsum(lengths[ids]))
    start = [e - n[i] for e, n, i in zip(end, (a_lengths, b_lengths), flat)]
    ids, side = np.concatenate(flat), np.repeat([0, 1], [len(x) for x in flat])
    order = np.lexsort((side, np.concatenate(start)))
    group = np.empty(len(ids), np.int64)
    group[order] = coalesce(np.concatenate(start)[order], np.concatenate(end)[order])

    # Within a group, a token meets all tokens of the other side from its start to its end.
    first = np.searchsorted(end[1], start[0], "right")
    n_met = np.searchsorted(start[1], end[0], "left") - first
    left = np.repeat(np.arange(len(flat[0])), n_met)
    right = np.arange(len(left)) - np.repeat(np.cumsum(n_met) - n_met, n_met) + np.repeat(first, n_met)
    pairs = flat[0][left] << 32 | flat[1][right]

    order = np.lexsort((side, group))
    group, side, chunks = group[order], side[order], np.concatenate(chunk)[order]
    new_group = np.append(True, np.diff(group) > 0)[:len(group)]
    mark = np.where(new_group, 2, np.append(0, np.diff(side) != 0)[:len(group)])
    text = names.take(pa.array(mark * (len(names) // len(MARKS)) + ids[order]))
    bounds = byte_ends(text)[np.append(0, np.cumsum(a[1] + b[1]))]
    counts = np.stack([np.bincount(x, minlength=len(a[1])) for x in (chunk[0], chunk[1], chunks[new_group], chunk[0][left])])
    return pa.Array.from_buffers(pa.large_binary(), len(a[1]), [None, pa.py_buffer(bounds), text.buffers()[2]]), counts, pairs


def marked_ids(n: int) -> pa.Array:
    """The numbers below ``n`` as text, first all with one of the ``MARKS`` in front, then all with the next."""
    return pa.array([f"{mark}{i}".encode() for mark in MARKS for i in range(n)], pa.large_binary())


def byte_ends(strings: pa.Array) -> np.ndarray:
    """Where each string begins when all stand one after the other, and where the last ends."""
    return np.append(0, np.cumsum(pc.binary_length(strings).to_numpy(), dtype=np.int64))


class Block:
    """Distinct chunks of some documents, aligned, with the number of documents that link each pair of ids."""

    def __init__(self, a: ByteLevelVocabulary, b: PieceVocabulary, names: pa.Array):
        self.vocabularies, self.names = (a, b), names
        self.tokens = [pa.array(v.tokens, pa.large_binary()) for v in (a, b)]
        self.lengths = [pc.binary_length(t).to_numpy() for t in self.tokens]
        self.numbers: dict[str, int] = {}
        self.groups = pa.array([], pa.large_binary())
        self.counts = np.zeros((len(COUNTS), 0), np.int64)
        self.links = np.zeros(0, np.int64)      # pairs of all chunks, one chunk after the other
        self.bounds = np.zeros(1, np.int64)     # where each chunk's links begin
        self.broken = np.zeros(0, bool)         # chunks that a vocabulary cannot give back
        self.seen: list[tuple[np.ndarray, np.ndarray]] = []
        self.length = 0

    def learn(self, chunks: list[str]) -> None:
        data = [b" " + chunk.encode() for chunk in chunks]
        ends, whole = np.append(0, np.cumsum(list(map(len, data)))), b"".join(data)
        broken, sides = np.zeros(len(chunks), bool), []
        for vocabulary, tokens in zip(self.vocabularies, self.tokens):
            ids = vocabulary.encode(chunks)
            number = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.fromiter(chain.from_iterable(ids), np.int64, number.sum())
            given = tokens.take(pa.array(flat))
            same_ends = np.array_equal(byte_ends(given)[np.append(0, np.cumsum(number))], ends)
            if not same_ends or not given.buffers()[2].slice(0, len(whole)).equals(pa.py_buffer(whole)):
                broken |= [b"".join(map(vocabulary.tokens.__getitem__, x)) != d for x, d in zip(ids, data)]
            sides.append((flat, number))
        if broken.any():
            sides = [(flat[~np.repeat(broken, number)], np.where(broken, 0, number)) for flat, number in sides]
        groups, counts, pairs = align(*sides, *self.lengths, self.names)
        self.numbers.update(zip(chunks, range(len(self.numbers), len(self.numbers) + len(chunks))))
        self.groups = pa.concat_arrays([self.groups, groups])
        self.links = np.concatenate([self.links, pairs])
        self.broken = np.concatenate([self.broken, broken])
        self.counts = np.concatenate([self.counts, counts], 1)
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(counts[3])])

    def add(self, texts: list[str | None], digest: bool) -> Iterator[tuple[np.ndarray, np.ndarray, str]]:
        """Chunks, counts and groups of each document."""
        split = [CUT.split(t) if t else [] for t in texts]
        coded = pa.array(list(chain.from_iterable(split)), pa.large_string()).dictionary_encode()
        different = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [c for c in different if c not in self.numbers]
        if new:
            self.learn(new)
        chunks = np.fromiter(map(self.numbers.__getitem__, different), np.int32, len(different))[coded.indices.to_numpy()]
        doc = np.repeat(np.arange(len(texts)), list(map(len, split)))
        if self.broken.any():
            whole = np.bincount(doc, self.broken[chunks], len(texts)) == 0
            chunks, doc = chunks[whole[doc]], doc[whole[doc]]
        bounds = np.searchsorted(doc, np.arange(len(texts) + 1))
        self.length += len(chunks)
        self.count_links(chunks, doc, bounds)
        groups = self.groups.take(pa.array(chunks))
        ends, data = byte_ends(groups)[bounds].tolist(), memoryview(groups.buffers()[2] or b"")
        for i, (low, high) in enumerate(zip(bounds.tolist(), bounds[1:].tolist())):
            text = data[ends[i] + 1:ends[i + 1]]  # without the first mark
            yield (chunks[low:high], self.counts[:, chunks[low:high]].sum(1),
                   sha256(text).hexdigest() if digest and low < high else str(text, "ascii"))

    def count_links(self, chunks: np.ndarray, doc: np.ndarray, bounds: np.ndarray) -> None:
        """Count each pair once for each document, for some documents at a time."""
        low = 0
        while low < len(bounds) - 1:
            high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + LINKED_TOGETHER, "right")) - 1)
            some, owner = chunks[bounds[low]:bounds[high]], doc[bounds[low]:bounds[high]] - low
            first, n = self.bounds[some], self.bounds[some + 1] - self.bounds[some]
            at = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
            both = np.sort(self.links[at] * (high - low) + np.repeat(owner, n))
            pairs = both[np.append(True, np.diff(both) != 0)[:len(both)]] // (high - low)
            starts = np.flatnonzero(np.append(True, np.diff(pairs) != 0)[:len(pairs)])
            self.seen.append((pairs[starts], np.diff(np.append(starts, len(pairs)))))
            low = high
        if len(self.seen) > 16:
            self.seen = [self.documents()]

    def documents(self) -> tuple[np.ndarray, np.ndarray]:
        """All linked pairs and the number of documents that link them."""
        pairs, at = np.unique(np.concatenate([p for p, _ in self.seen]), return_inverse=True)
        return pairs, np.bincount(at, np.concatenate([n for _, n in self.seen]), len(pairs)).astype(np.int64)


def align_tokenizers(docs: DataFrame, byte_level_file: str, piece_file: str, digest: bool = False) -> DataFrame:
    """Align a byte-level tokenizer (a) with a sentence-piece one (b) on ``docs`` (doc_id, text).

    Returns one row per document: doc_id, ``n_a`` and ``n_b`` tokens, ``n_groups``,
    ``n_links``, ``n_best`` (links to the id of b that most documents link to the id of a,
    ties included), ``count_sum`` (documents linking each pair, over all links) and
    ``groups``, the alignment as ``a1,a2|b1;a3|b2`` or, with ``digest``, its SHA-256.

    A null or empty text has no tokens, nor has one whose bytes a tokenizer cannot give
    back: all its numbers are 0 and its groups are empty. Repeated rows count as documents
    of their own; further columns are left out. Both files are read where the job starts.
    """
    definition = docs.sparkSession.sparkContext.broadcast((Path(byte_level_file).read_text(), Path(piece_file).read_bytes()))
    narrow = docs.select("doc_id", "text")
    doc_id = narrow.schema["doc_id"]
    schema = StructType([doc_id, *StructType.fromDDL(
        "block long, counts array<long>, groups string, chunks binary, links binary, bounds binary, pairs array<long>, n_docs array<long>")])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = ByteLevelVocabulary(definition.value[0]), PieceVocabulary(definition.value[1])
        names = marked_ids(max(len(a.tokens), len(b.tokens)))
        number, block, fields = TaskContext.get().partitionId() << 32, Block(a, b, names), None

        def rows(n: int, doc_id: pa.Array | None = None, **columns) -> pa.RecordBatch:
            filled = {k: pa.array(v, fields.field(k).type) for k, v in columns.items()} | ({"doc_id": doc_id} if doc_id else {})
            return pa.RecordBatch.from_arrays([filled[f.name] if f.name in filled else pa.nulls(n, f.type) for f in fields],
                                              schema=fields)

        def finish() -> pa.RecordBatch:
            pairs, n_docs = block.documents()
            return rows(1, block=[number], links=[np.searchsorted(pairs, block.links).astype(np.int32).tobytes()],
                        bounds=[block.bounds.tobytes()], pairs=[pairs], n_docs=[n_docs])

        for batch in batches:
            if fields is None:
                kinds = {"block": pa.int64(), "doc_id": batch.schema.field("doc_id").type, "groups": pa.string(),
                         "chunks": pa.binary(), "links": pa.binary(), "bounds": pa.binary()}
                fields = pa.schema([(n, kinds.get(n, pa.list_(pa.int64()))) for n in schema.names])
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                found = list(block.add(part["text"].to_pylist(), digest))
                yield rows(len(part), block=[number] * len(part), doc_id=part["doc_id"], counts=[c for _, c, _ in found],
                           groups=[g for _, _, g in found], chunks=[c.tobytes() for c, _, _ in found])
                if len(block.groups) >= BLOCK_CHUNKS or block.length >= BLOCK_LENGTH:
                    yield finish()
                    number, block = number + 1, Block(a, b, names)
        if block.seen:
            yield finish()

    encoded = stored(narrow.mapInArrow(encode, schema), "aligned-chunks")
    is_doc = F.col("pairs").isNull()
    pairs = encoded.where(~is_doc).select("block", F.posexplode(F.arrays_zip("pairs", "n_docs")).alias("at", "link")).select(
        "block", "at", F.col("link.pairs").alias("pair"), F.col("link.n_docs").alias("n"))
    totals = stored(pairs.groupBy("pair").agg(F.sum("n").alias("n")), "pair-counts")
    best = totals.groupBy(_first_id(F.col("pair")).alias("a")).agg(F.max("n").alias("most"))
    judged = totals.join(best, _first_id(F.col("pair")) == F.col("a")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    known = pairs.select("block", "at", "pair").join(judged, "pair").select(F.col("block").alias("home"), "at", "n", "best")
    result = StructType([doc_id, *StructType.fromDDL(", ".join(f"{n} long" for n in (*COUNTS, "n_best", "count_sum")) + ", groups string")])
    return (encoded.drop("pairs", "n_docs").groupBy("block")
            .cogroup(known.groupBy("home")).applyInArrow(_scorer(), result))


def _first_id(pair: Column) -> Column:
    return F.shiftright(pair, 32)


def _scorer() -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Adds up the counts of each document's links, from those of its block's chunks."""

    def score(rows: pa.Table, known: pa.Table) -> pa.Table:
        is_doc = pc.is_valid(rows["chunks"])
        block, docs = rows.filter(pc.invert(is_doc)).to_pylist()[0], rows.filter(is_doc)
        worth = np.zeros((2, known.num_rows), np.int64)
        worth[:, known["at"].to_numpy()] = known["best"].to_numpy(), known["n"].to_numpy()
        links, bounds = np.frombuffer(block["links"], np.int32), np.frombuffer(block["bounds"], np.int64)
        sums = np.concatenate([np.zeros((2, 1), np.int64), np.cumsum(worth[:, links], 1)], 1)
        by_chunk = sums[:, bounds[1:]] - sums[:, bounds[:-1]]
        scores = np.array([by_chunk[:, np.frombuffer(c.as_py(), np.int32)].sum(1) for c in docs["chunks"]], np.int64).reshape(-1, 2)
        counts = np.array(docs["counts"].to_pylist(), np.int64).reshape(-1, len(COUNTS))
        columns = np.concatenate([counts, scores], 1)
        return pa.table([docs["doc_id"], *(pa.array(c) for c in columns.T), docs["groups"]],
                        names=["doc_id", *COUNTS, "n_best", "count_sum", "groups"])

    return score
