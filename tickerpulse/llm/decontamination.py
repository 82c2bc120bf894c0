"""Benchmark passages in training text, found with a positional inverted index.

The index holds the position of every benchmark word in every document. For each
window of a benchmark item the lists of its rarest words are shifted by their offsets
in the item and intersected. Where all meet within a few words of each other, the
item is near; where the text there equals the window, word for word, it occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tickerpulse.llm.store import stored
from tickerpulse.llm.words import LOWER, UPPER

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The same words before A-Z are put in lower case.
WORD_IN_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Tables of up to this many rows about the benchmark go to every executor; larger ones are shuffled.
SENT_ROWS = 1_000_000


def words_of(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, A-Z in lower case."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(WORD), F.lit(0))


def _sent(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.limit(SENT_ROWS + 1).count() <= SENT_ROWS else df


def find_items(docs: DataFrame, items: DataFrame, window: int = 10, rarest: int = 3, slop: int = 5) -> DataFrame:
    """Where texts of ``items`` (item_id, text) occur in ``docs``; one row for each row of ``docs``.

    A window is ``window`` consecutive words of an item, or all words of a shorter one.
    Returns each document as ``record`` with ``n_words``; ``hits``, the occurrences of windows
    (item_id, start and length in words); and ``near_items``, ids of items of which some
    window has its ``rarest`` words within about ``slop`` words of their places. Null and
    empty texts have no words, and an item without words never occurs. Items without an id
    are matched as well, with a null item_id.
    """
    spark = docs.sparkSession
    rows = docs.select(F.struct("*").alias("record"), F.xxhash64("doc_id", "text").alias("row"))

    items = items.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0).distinct()
    items = items.select(F.xxhash64("item_id", "words").alias("item"), "item_id", "words",
                         F.least(F.lit(window), F.size("words")).alias("length"))
    items = stored(items, "benchmark-items")
    item_words = items.select("item", "length", F.size("words").alias("n"), F.posexplode("words").alias("place", "word"))

    postings = stored(rows.select("row", F.posexplode(words_of(F.col("record.text"))).alias("at", "word"))
                      .join(_sent(item_words.select("word").distinct()), "word", "left_semi"), "postings")
    frequency = postings.groupBy("word").agg(F.count("*").alias("n_postings"))

    # Each window's rarest words, by their places in the item.
    in_window = item_words.join(frequency, "word", "left").select(
        "item", "word", "place", F.coalesce("n_postings", F.lit(0)).alias("n_postings"),
        F.explode(F.sequence(F.greatest(F.lit(0), F.col("place") - F.col("length") + 1),
                             F.least(F.col("place"), F.col("n") - F.col("length")))).alias("first"))
    rank = F.row_number().over(Window.partitionBy("item", "first").orderBy("n_postings", "word", "place"))
    anchors = stored(in_window.withColumn("rank", rank).where(F.col("rank") <= rarest), "rarest-words")
    windows = anchors.groupBy("item", "first").agg(F.collect_list("place").alias("places")).groupBy("item").agg(
        F.collect_set("places").alias("windows"))

    # The rarest list of each window tells which documents the others are intersected for.
    seeds = stored(postings.join(_sent(anchors.where("rank = 1").select("word", "item").distinct()), "word")
                   .select("row", "item").distinct(), "seeds")
    # The lists, shifted so that words in their places agree; bands overlap, so that near ones share one.
    shifted = (postings.join(_sent(anchors.select("word", "item", "place").distinct()), "word")
               .join(_sent(seeds), ["row", "item"])
               .select("row", "item", "place", (F.col("at") - F.col("place")).alias("shift")))
    band = F.floor(F.col("shift") / slop)
    met = (shifted.select("row", "item", "place", "shift", F.explode(F.array(band, band + 1)).alias("band"))
           .groupBy("row", "item", "band").agg(F.collect_set(F.struct("shift", "place")).alias("found"))
           .join(_sent(windows), "item"))
    places = F.col("found.place")
    met = met.where(F.exists("windows", lambda w: F.size(F.array_except(w, places)) == 0))
    exact = F.filter(F.array_distinct("found.shift"), lambda s: F.exists("windows", lambda w: F.forall(
        w, lambda p: F.array_contains("found", F.struct(s.alias("shift"), p.alias("place"))))))
    candidates = stored(met.select("row", "item", exact.alias("shifts")), "candidate-items")
    candidates = (candidates.groupBy("row", "item").agg(F.array_distinct(F.flatten(F.collect_list("shifts"))).alias("shifts"))
                  .join(_sent(items), "item").groupBy("row")
                  .agg(F.collect_list(F.struct("item_id", "words", "length", "shifts")).alias("candidates")))
    candidates = stored(candidates, "candidate-documents")

    # Only texts with candidates are split; of the others the words are counted. The candidates grow with
    # the documents, so both are dealt by row and no executor needs room for all of them.
    text = F.col("record.text")
    texts = rows.join(candidates.hint("merge"), "row", "left").select(
        "record", F.when(F.col("candidates").isNotNull(), words_of(text)).alias("words"),
        F.when(F.col("candidates").isNull(), F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_IN_ANY_CASE))).alias("n_words"),
        F.coalesce("candidates", F.array().cast(candidates.schema["candidates"].dataType)).alias("candidates"))

    def occurrences(c: Column) -> Column:
        firsts = F.sequence(F.lit(0), F.size(c["words"]) - c["length"])
        same = lambda shift: F.filter(firsts, lambda f: (shift + f >= 0) & (
            F.slice("words", F.greatest(shift + f, F.lit(0)) + 1, c["length"]) == F.slice(c["words"], f + 1, c["length"])))
        return F.flatten(F.transform(c["shifts"], lambda shift: F.transform(same(shift), lambda f: F.struct(
            (shift + f).alias("start"), c["length"].alias("length"), c["item_id"].alias("item_id")))))

    return texts.select("record", F.coalesce("n_words", F.size("words")).cast("long").alias("n_words"),
                        F.array_sort(F.flatten(F.transform("candidates", occurrences))).alias("hits"),
                        F.array_distinct(F.transform("candidates", lambda c: c["item_id"])).alias("near_items"))


def covered_words(hits: Column) -> Column:
    """Number of words inside any of the ``hits``, which are sorted by their start."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    return F.aggregate(hits, start, lambda acc, h: F.struct(
        (acc["n"] + F.greatest(F.lit(0), h["start"] + h["length"] - F.greatest(h["start"], acc["end"]))).alias("n"),
        F.greatest(acc["end"], h["start"] + h["length"]).alias("end")))["n"].cast("long")
