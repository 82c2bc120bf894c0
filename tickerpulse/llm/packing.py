"""Packing of tokenised documents into sequences of one length.

Each partition keeps a fixed number of open windows. A document goes into the fullest
one that still holds it; when none does, the fullest is closed and a new one opened.
Documents longer than a window fill windows of their own first. The windows still open
at the end of each partition are joined, a bounded number of partitions at a time.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path
from string import punctuation
from unicodedata import normalize

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickerpulse.llm.store import stored

PIECE = "doc_id string, start long, length long, doc_tokens long, tokens binary, sequence_id long, offset long"
COLUMNS = [c.split()[0] for c in PIECE.split(", ")]
WIDTH = 4  # bytes of a token id
#: Words whose ids a Python worker remembers; beyond that it keeps those in use.
KNOWN_WORDS = 500_000
#: Documents that are looked up at once, and words that the tokenizer gets in one text.
DOCS_TOGETHER, WORDS_TOGETHER = 2_500, 64


class WordIds:
    """Token ids of words, as little-endian 32-bit numbers.

    Most words are letters with a few marks behind them. The tokenizer always cuts between
    the two and never inside letters, so letters skip its slow search for cuts: they are put
    in lower case here, if that is all it would do to them, and go to its model many words at a time.
    """

    def __init__(self, tokenizer: str):
        self.known: dict[bytes, bytes] = {}
        self.whole = Tokenizer.from_str(tokenizer)
        plain = json.loads(tokenizer)
        steps = lambda part, name: (plain[part] or {}).get(name, [plain[part]] if plain[part] else [])
        # What only concerns white space and marks has no effect on letters.
        changes = [s["type"] for s in steps("normalizer", "normalizers") if s["type"] != "Replace"]
        cuts = [s for s in steps("pre_tokenizer", "pretokenizers") if s["type"] != "Split"]
        suffix = plain["model"].get("end_of_word_suffix")
        self.splits_letters = bool(suffix) and changes == ["NFC", "Lowercase"] and not any(
            t["content"].isalpha() for t in plain["added_tokens"]) and all(
            c["type"] == "ByteLevel" and not c["add_prefix_space"] and not c["use_regex"] for c in cuts)
        if self.splits_letters:
            vocabulary = plain["model"]["vocab"]
            #: Whether a token is the last of its word.
            self.last = np.zeros(max(vocabulary.values()) + 1, bool)
            self.last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
            plain |= {"normalizer": None, "added_tokens": []}
            by_space = {"type": "WhitespaceSplit"}
            self.ascii, self.others = (Tokenizer.from_str(json.dumps(plain | {"pre_tokenizer": {
                "type": "Sequence", "pretokenizers": [by_space, *more]}})) for more in ([], cuts))

    def lower_letters(self, word: bytes) -> bytes:
        """The word as the tokenizer's model gets it if it is all letters, else nothing."""
        if word.isalpha():  # ASCII letters, that is
            return word.lower()
        if word.isascii():
            return b""
        # Only a capital sigma has a lower case that depends on its place in the word.
        text = normalize("NFC", word.decode("utf-8", "replace")).replace("\u03a3", "\u03c3").lower()
        return text.encode("utf-8") if text.isalpha() else b""

    def encode_letters(self, tokenizer: Tokenizer, words: list[str]) -> pa.Array:
        texts = [" ".join(words[i:i + WORDS_TOGETHER]) for i in range(0, len(words), WORDS_TOGETHER)]
        ids = array("I")
        for i in range(0, len(texts), 64):
            for found in tokenizer.encode_batch_fast(texts[i:i + 64], add_special_tokens=False):
                ids.extend(found.ids)
        ends = np.flatnonzero(self.last[ids]) + 1
        if len(ends) != len(words):
            raise ValueError("the tokenizer does not mark the last token of each word")
        return _binary(np.append(0, ends) * WIDTH, pa.py_buffer(ids))

    def of(self, words: pa.Array) -> pa.Array:
        """The ids of each of some different words."""
        letters, length = pa.array([""], pa.large_string()).take(pa.array(np.zeros(len(words), int))), np.zeros(len(words), int)
        if self.splits_letters:
            starts = pc.ascii_rtrim(words, characters=punctuation)
            letters = pc.if_else(pc.ascii_is_alpha(starts), pc.ascii_lower(starts), "")
            other = pc.invert(pc.string_is_ascii(starts))
            lowered = [self.lower_letters(w).decode("utf-8") for w in _objects(starts.filter(other))]
            letters = pc.replace_with_mask(letters, other, pa.array(lowered, pa.large_string()))
            length = np.where(pc.equal(letters, "").to_numpy(False), 0, pc.binary_length(starts).to_numpy())
        # Each word is cut in two where its letters end; the first part is empty if it is not all letters.
        bounds = np.frombuffer(words.buffers()[1], np.int64, len(words) + 1, words.offset * 8)
        cuts = np.append(np.stack([bounds[:-1], bounds[:-1] + length], 1).ravel(), bounds[-1])
        rest = _binary(cuts, words.buffers()[2]).take(pa.array(np.arange(1, len(cuts), 2))).dictionary_encode()
        found = self.whole.encode_batch_fast([t.decode("utf-8") for t in _objects(rest.dictionary)], add_special_tokens=False)
        marks = pa.array([array("I", e.ids).tobytes() for e in found], pa.large_binary()).take(rest.indices)
        letters = letters.dictionary_encode()
        order, ids = letters.dictionary, [pa.array([b""], pa.large_binary())]
        place = np.zeros(len(order), int)
        plain, empty = pc.string_is_ascii(order).to_numpy(False), pc.equal(order, "").to_numpy(False)
        for chosen, tokenizer in ((plain & ~empty, "ascii"), (~plain, "others")):
            if chosen.any():
                place[chosen] = np.arange(chosen.sum()) + sum(map(len, ids))
                ids.append(self.encode_letters(getattr(self, tokenizer), order.filter(pa.array(chosen)).to_numpy(False).tolist()))
        starts = pa.concat_arrays(ids).take(pa.array(place)).take(letters.indices)
        return pc.binary_join_element_wise(starts, marks, pa.scalar(b"", pa.large_binary()))

    def texts(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Token ids of each text; different words are looked up once, and new ones encoded together."""
        split = pc.ascii_split_whitespace(pa.array(list(texts), pa.large_string()).fill_null(""))
        coded = split.flatten().dictionary_encode()
        words = _objects(coded.dictionary)
        if len(self.known) > KNOWN_WORDS:
            self.known = {word: self.known[word] for word in words if word in self.known}
        ids = list(map(self.known.get, words))
        new = [i for i, found in enumerate(ids) if found is None]
        if new:
            found = _objects(self.of(coded.dictionary.take(pa.array(new))))
            self.known.update(zip(map(words.__getitem__, new), found))
            for i, one in zip(new, found):
                ids[i] = one
        tokens = pa.array(ids, pa.large_binary()).take(coded.indices)
        bounds = np.frombuffer(tokens.buffers()[1], np.int64, len(tokens) + 1)[split.offsets.to_numpy()].tolist()
        data = memoryview(tokens.buffers()[2] or b"")
        return (bytes(data[start:end]) for start, end in zip(bounds, bounds[1:]))


def _binary(bounds: np.ndarray, data: pa.Buffer) -> pa.Array:
    """The stretches of ``data`` between ``bounds``."""
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), data])


def _objects(strings: pa.Array) -> list[bytes]:
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


@lru_cache(maxsize=1)
def word_ids(tokenizer: str) -> WordIds:
    """One for all tasks that a Python worker runs, so that only the first reads the tokenizer and meets common words anew."""
    return WordIds(tokenizer)


class OpenWindows:
    """A fixed number of sequences being filled; pieces are (document, start, length)."""

    def __init__(self, size: int, limit: int):
        self.size, self.limit, self.windows = size, limit, []

    def place(self, doc: int, n_tokens: int) -> Iterator[list]:
        """Add a document of ``n_tokens``; yields each sequence that this closes."""
        start = 0
        while n_tokens - start >= self.size:
            yield [(doc, start, self.size)]
            start += self.size
        length = n_tokens - start
        if not length:
            return
        fits = [w for w in self.windows if w[0] + length <= self.size]
        if fits:
            window = max(fits, key=lambda w: w[0])
        else:
            if len(self.windows) == self.limit:
                fullest = max(self.windows, key=lambda w: w[0])
                self.windows.remove(fullest)
                yield fullest[1]
            window = [0, []]
            self.windows.append(window)
        window[0] += length
        window[1].append((doc, start, length))
        if window[0] == self.size:
            self.windows.remove(window)
            yield window[1]


def pack(docs: DataFrame, tokenizer_file: str, end_id: int = 2, size: int = 4096, open_windows: int = 64,
         partitions_joined: int = 16) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``size`` tokens.

    Returns the pieces: doc_id, start (tokens of the document before the piece), length,
    doc_tokens, tokens (little-endian 32-bit ids), sequence_id, offset in the sequence.
    Every document ends with ``end_id``, so a null or empty text is that one token. Rows
    with an equal doc_id are packed as separate documents. ``tokenizer_file`` is read
    where the job starts; the tokenizer must split texts at white space and between letters
    and other characters.
    """
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(Path(tokenizer_file).read_text())

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        encoded = word_ids(vocabulary.value).texts
        end = end_id.to_bytes(WIDTH, "little")
        windows, held = OpenWindows(size, open_windows), {}
        number = TaskContext.get().partitionId() << 32
        row = 0

        def rows(pieces: list, sequence: int) -> Iterator[tuple]:
            offset = 0
            for doc, start, length in pieces:
                doc_id, tokens = held[doc]
                n = len(tokens) // WIDTH
                yield doc_id, start, length, n, tokens[start * WIDTH:(start + length) * WIDTH], sequence, offset
                offset += length
                if start + length == n:
                    del held[doc]

        for pdf in (whole.iloc[at:at + DOCS_TOGETHER] for whole in batches for at in range(0, len(whole), DOCS_TOGETHER)):
            out = []
            for doc_id, tokens in zip(pdf["doc_id"], encoded(pdf["text"])):
                held[row] = (doc_id, tokens + end)
                for closed in windows.place(row, len(held[row][1]) // WIDTH):
                    out += rows(closed, number)
                    number += 1
                row += 1
                if len(out) >= 1_000:
                    yield pd.DataFrame(out, columns=COLUMNS)
                    out = []
            yield pd.DataFrame(out, columns=COLUMNS)
        for _, pieces in windows.windows:
            yield pd.DataFrame(rows(pieces, -1 - number), columns=COLUMNS)
            number += 1

    packed = stored(docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(fill, PIECE), "packed-pieces")

    def join(pdf: pd.DataFrame) -> pd.DataFrame:
        """Lay the pieces end to end and cut the line every ``size`` tokens."""
        pdf = pdf.sort_values(["sequence_id", "offset"], ascending=[False, True])
        number, at, out = int(pdf["sequence_id"].iloc[0]) ^ -1, 0, []
        number |= 1 << 31  # above all numbers that closed sequences of the partition have
        for doc_id, start, length, n, tokens, _, _ in pdf[COLUMNS].itertuples(index=False):
            done = 0
            while done < length:
                part = min(length - done, size - at)
                out.append((doc_id, start + done, part, n, tokens[done * WIDTH:(done + part) * WIDTH], number, at))
                done, at = done + part, at + part
                if at == size:
                    number, at = number + 1, 0
        return pd.DataFrame(out, columns=COLUMNS)

    still_open = F.col("sequence_id") < 0
    group = F.shiftright(F.bitwise_not("sequence_id"), 32)
    joined = packed.where(still_open).groupBy(F.floor(group / partitions_joined)).applyInPandas(join, PIECE)
    return packed.where(~still_open).unionByName(joined).withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
