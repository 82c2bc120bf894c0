"""Corpus jobs over a folder of tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.functions.compute import compute_once
from tickerpulse.llm import (chat_format, decontamination, html_extraction, language, line_dedup, ngram_join,
                             packing, substring_dedup, token_alignment, toxicity, vector_search, warc, whitening)
from tickerpulse.llm.words import held_out
from tickerpulse.session import new_run_dir
from tickerpulse.llm.store import read_table, stored


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that stand in a passage of the benchmark, and the items found."""
    found = decontamination.find_items(read_table(spark, root, "documents").select("doc_id", "text"),
                                       read_table(spark, root, "benchmark"))
    ids = F.array_sort(F.array_distinct(F.transform(F.filter("hits", lambda h: h["item_id"].isNotNull()),
                                                    lambda h: h["item_id"].cast("string"))))
    hit = decontamination.covered_words(F.col("hits"))
    return found.select("record.doc_id", "n_words", hit.alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
                        F.sha2(F.array_join(ids, ",").cast("binary"), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that stand earlier in the corpus."""
    found = line_dedup.dedup_lines(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("record.doc_id", "text", "n_lines", "n_removed")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of 35 words and more that the corpus repeats."""
    found = substring_dedup.remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("record.doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    found = ngram_join.near_duplicates(read_table(spark, root, "documents"))
    return found.withColumnRenamed("component", "component_id")


def archive_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to archives and report what the archives hold."""
    path = new_run_dir(spark, "warc")
    warc.write_archives(read_table(spark, root, "pages"), path)
    page_id = lambda name: F.regexp_extract(name, r"^(-?\d+)-", 1).cast("long")
    captures = stored(warc.read_archives(spark, path).drop("payload"), "captures")
    return warc.fill_revisits(captures).select(
        page_id(F.col("name")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_id(F.col("refers_to")).alias("refers_to"), "intact")


def toxic_passages(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; the model never sees labels of the held-out fifth."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, read_table(spark, root, "labels").where(~held_out(F.col("doc_id"))))
    score = F.col("toxicity.score")
    return toxicity.score_toxicity(docs, model).select(
        "record.doc_id", held_out(F.col("record.doc_id")).alias("held_out"), score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"), "toxicity.passages")


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; the model never sees the held-out fifth."""
    docs = read_table(spark, root, "documents")
    model = language.fit(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language.detect(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return vector_search.nearest(vectors, F.col("vec_id") % 20 == 0, k=20)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of all documents in sequences of 4096 tokens."""
    pieces = packing.pack(read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    found = html_extraction.extract_pages(read_table(spark, root, "pages"))
    return found.select("record.page_id", "record.url", "text", F.length("text").cast("long").alias("n_chars"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The first 32 whitened components of every vector, taken in steps of 1/64.

    ``deviation`` is the squared distance from the mean times the square of ``n``, which is a whole number.
    """
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64) + 1_000_000)
    rows = (read_table(spark, root, "embeddings").where(whitening.usable(F.col("embedding")))
            .select("vec_id", steps.alias("steps")).withColumn("vector", F.col("steps").cast("array<double>")))
    model = whitening.fit(rows, components=32)
    sums = F.array(*(F.lit(int(s)) for s in model.sums)).cast("array<long>")
    apart = F.zip_with("record.steps", sums, lambda x, s: (x * model.n - s) * (x * model.n - s))
    explained = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances)).cast("array<double>")
    found = compute_once(whitening.whiten(rows, model), deviation=F.aggregate(apart, F.lit(0).cast("long"), lambda a, x: a + x))
    return (found.select("record.vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, "at").alias("explained"), F.lit(model.identity_error).alias("identity_error")))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How two public tokenizers cut every document, and how well their ids match over the corpus."""
    folder = os.environ["TOKENIZER_DIR"]
    found = token_alignment.align_tokenizers(read_table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                                             os.path.join(folder, "piece_bpe_32k.model"), digest=True)
    return found.withColumnRenamed("groups", "groups_sha256")


def chat_digests(messages: DataFrame) -> DataFrame:
    """Format ``messages`` (conv_id, turn, role, text) and report what the formatted chats say when read back."""
    chats = chat_format.format_chats(messages.select("conv_id", "turn", "role", chat_format.text_parts(F.col("text")).alias("parts")))
    chats = chats.withColumn("turns", chat_format.read_turns(F.col("formatted")))
    trained = chat_format.trained_text(F.col("turns"), F.col("loss"))
    text = F.array_join(F.transform("turns", lambda t: F.concat(
        chat_format.turn_role(t), F.lit("\n"), chat_format.turn_text(t), F.lit("\n"))), "")
    return chats.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(text.cast("binary"), 256).alias("turns_sha256"),
                        F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained.cast("binary"), 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"))
