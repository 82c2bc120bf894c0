"""Alarms while a partition of the relay feed is silent, raised as others go on delivering.

Time is the arrival of messages, in whole minutes. A partition is watched from its first
message on, and a minute is judged once any partition has delivered in a later one. Each
batch carries on the last busy minute of every partition, so it looks at its own messages
only. The minutes it judges follow those that the batch before judged, so an alarm is sent
once, also after a restart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerpulse.sources.tables import read_or_empty
from tickerpulse.streaming.runner import run_to_completion, start_stream, write_batch

#: An alarm is raised at the first silent minute and after every so many more.
EVERY = 12
BUSY = "partition int, minute long, batch_id long"


def silent_runs(busy: DataFrame, until: Column) -> DataFrame:
    """(partition, first, after, minutes) for each run of minutes without a message.

    ``busy`` holds minutes since the epoch; ``after`` is the minute that ends a run, null for
    one that lasts up to and including ``until``.
    """
    after = F.lead("minute").over(Window.partitionBy("partition").orderBy("minute"))
    runs = busy.select("partition", "minute").distinct().select("partition", (F.col("minute") + 1).alias("first"), after.alias("after"))
    return runs.withColumn("minutes", F.coalesce("after", until + 1) - F.col("first")).where(F.col("minutes") > 0)


def watch_partitions(spark: SparkSession, messages: DataFrame, out: str, checkpoint: str, every: int = EVERY,
                     processing_time: str | None = None) -> DataFrame | StreamingQuery:
    """Watch a stream of bus messages (``sources.logs.read_bus``); alarms go to ``out``/alarms.

    Returns the report of all silent runs once the landed messages are read, or the running
    query when ``processing_time`` is given.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = read_or_empty(spark, f"{out}/last", BUSY).where(F.col("batch_id") == batch_id - 1).drop("batch_id").persist()
        minute = F.floor(F.unix_seconds("arrival") / 60)
        new = batch.select("partition", minute.alias("minute")).distinct().persist()
        write_batch(new, f"{out}/busy", batch_id)
        known = before.unionByName(new)
        judged, now = before.agg(F.max("minute")).first()[0], known.agg(F.max("minute")).first()[0]
        write_batch(known.groupBy("partition").agg(F.max("minute").alias("minute")), f"{out}/last", batch_id)
        if now is not None:
            runs = silent_runs(known, F.lit(now - 1))
            raised = runs.select("partition", F.col("first").alias("silent_from"), F.explode(F.sequence(
                "first", F.col("first") + F.col("minutes") - 1, F.lit(every).cast("long"))).alias("minute"))
            if judged is not None:
                raised = raised.where(F.col("minute") >= judged)
            write_batch(raised.select("partition", *(F.timestamp_seconds(F.col(c) * 60).alias(c) for c in ("silent_from", "minute"))),
                        f"{out}/alarms", batch_id)
        new.unpersist()
        before.unpersist()

    if processing_time:
        return start_stream(messages, handle, checkpoint, "silent_partitions", processing_time)
    run_to_completion(messages, handle, checkpoint, "silent_partitions")
    return silence_report(spark, out, every)


def silence_report(spark: SparkSession, out: str, every: int = EVERY) -> DataFrame:
    """Silent runs of every partition so far: silent_from, resumed, minutes and alarms.

    The last minute with a message counts as watched. Made from all messages, in whatever
    order they came; a task orders the busy minutes of one partition.
    """
    busy = read_or_empty(spark, f"{out}/busy", BUSY)
    runs = silent_runs(busy, F.lit(busy.agg(F.max("minute")).first()[0]))
    at = lambda c: F.timestamp_seconds(F.col(c) * 60)
    return runs.select("partition", at("first").alias("silent_from"), at("after").alias("resumed"), "minutes",
                       (F.floor((F.col("minutes") - 1) / every) + 1).alias("alarms"))
