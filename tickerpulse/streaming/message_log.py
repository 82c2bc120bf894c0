"""A partitioned log of messages that holds each one exactly once.

A batch first writes its messages to a folder of its own, then publishes them by one small
file that names the folder and the number of messages in each partition. Readers take
published folders only, so they see a batch whole or not at all. What a failed attempt left
behind is never read, and a batch that was published before a crash is not written again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerpulse.functions import rules as R
from tickerpulse.functions.sequence import dense_sequence
from tickerpulse.operators import envelopes, extract
from tickerpulse.sources.tables import read_or_empty
from tickerpulse.streaming.runner import run_to_completion, start_stream

PUBLISHED = "batch_id long, attempt string, partition int, first long, messages long"
MESSAGE = "partition int, offset long, key string, value string, attempt string"


def append(messages: DataFrame, path: str, batch_id: int, partitions: int = 8,
           before_publishing: Callable[[int], None] | None = None) -> None:
    """Append ``messages`` (key, value) as batch ``batch_id``; nothing happens if it is there already.

    A message's partition follows from its key, and offsets go on from those of earlier
    batches without gaps. ``before_publishing`` is called when the messages are written but
    not yet visible; if it raises, they stay invisible.
    """
    spark = messages.sparkSession
    published = read_or_empty(spark, f"{path}/published", PUBLISHED)
    if not published.where(F.col("batch_id") == batch_id).isEmpty():
        return
    attempt = uuid.uuid4().hex
    ends = published.groupBy("partition").agg(F.max(F.col("first") + F.col("messages")).alias("first"))
    dealt = messages.select("key", "value", F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int").alias("partition"))
    numbered = dense_sequence(dealt, ["partition"], ["key"], name="number").join(ends, "partition", "left")
    folder = f"{path}/messages/attempt={attempt}"
    numbered.select("partition", (F.coalesce("first", F.lit(0)) + F.col("number") - 1).alias("offset"), "key", "value").write.parquet(folder)
    counts = spark.read.schema("partition int, offset long").parquet(folder).groupBy("partition").agg(
        F.min("offset").alias("first"), F.count(F.lit(1)).alias("messages"))
    if before_publishing:
        before_publishing(batch_id)
    (counts.select(F.lit(int(batch_id)).cast("long").alias("batch_id"), F.lit(attempt).alias("attempt"), "partition", "first", "messages")
     .coalesce(1).write.mode("append").parquet(f"{path}/published"))


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """All published messages: partition, offset, key and value."""
    attempts = read_or_empty(spark, f"{path}/published", PUBLISHED).select("attempt").distinct()
    return read_or_empty(spark, f"{path}/messages", MESSAGE).join(attempts, "attempt", "left_semi").select("partition", "offset", "key", "value")


def run_hit_log(spark: SparkSession, clicks: DataFrame, rules_df: DataFrame, out: str, checkpoint: str,
                before_publishing: Callable[[int], None] | None = None,
                processing_time: str | None = None) -> DataFrame | StreamingQuery:
    """Deliver the hits of a click stream to the log at ``out``, one message each.

    The key is unique to the hit; the value holds token, time and rule id.
    """
    rules = R.load_rules(rules_df)

    def handle(batch: DataFrame, batch_id: int) -> None:
        hits = extract.extract_hits(batch.select("ad", "ts", "host", "uri"), rules)
        keyed = extract.with_hit_key(hits, prefix=f"{batch_id}-")
        value = envelopes.hit_value(F.col("token"), F.col("ts"), F.col("rule_id"))
        append(keyed.select(F.col("hit_key").alias("key"), value.alias("value")), out, batch_id, before_publishing=before_publishing)

    if processing_time:
        return start_stream(clicks, handle, checkpoint, "hit_log", processing_time)
    run_to_completion(clicks, handle, checkpoint, "hit_log")
    return read_log(spark, out)
