"""Which messages of a partitioned feed a streaming job has already taken.

A bus may deliver an offset again, in the same batch or days later. The offsets taken are
kept as bits: one row for every 32,768 consecutive offsets of a feed partition, which
compresses to almost nothing once all of them have come. A batch looks its offsets up by an
equi-join on that row, however scattered they arrive.

Each batch stores the bits it adds under its own id. Every ``FOLD`` batches the bits so far
are merged into one table, so a lookup reads that table and few batches. A batch that runs
again reads only what earlier batches stored and replaces its own bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.sources.tables import read_or_empty

FOLD = 64
SCHEMA = "partition int, bucket long, taken binary"


def _place(offset: str = "offset") -> tuple[Column, Column]:
    """Row and bit of an offset."""
    return F.bitmap_bucket_number(offset), F.bitmap_bit_position(offset)


def _is_set(bits: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, (F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, (position % 8).cast("int")) == 1


def _taken(spark: SparkSession, path: str, fold: int, before: int) -> DataFrame:
    """Bits merged up to ``fold`` and those that its batches below ``before`` added."""
    merged = read_or_empty(spark, f"{path}/merged/fold={fold}", SCHEMA)
    added = read_or_empty(spark, f"{path}/added/fold={fold}", SCHEMA + ", batch_id long").where(F.col("batch_id") < before)
    return merged.unionByName(added.drop("batch_id")).groupBy("partition", "bucket").agg(F.bitmap_or_agg("taken").alias("taken"))


def take_new(lines: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Rows of a batch (partition, offset, ...) whose offset no earlier batch took, one for each offset."""
    spark, fold = lines.sparkSession, batch_id // FOLD
    if batch_id % FOLD == 0 and fold:
        _taken(spark, path, fold - 1, batch_id).write.mode("overwrite").parquet(f"{path}/merged/fold={fold}")
    bucket, position = _place()
    taken = _taken(spark, path, fold, batch_id)
    rows = lines.dropDuplicates(["partition", "offset"]).withColumn("bucket", bucket)
    found = rows.join(taken, ["partition", "bucket"], "left")
    return found.where(F.col("taken").isNull() | ~_is_set(F.col("taken"), position)).select(*lines.columns)


def record(lines: DataFrame, path: str, batch_id: int) -> None:
    """Remember the offsets of ``lines`` as taken by ``batch_id``; running it again replaces them."""
    bucket, position = _place()
    (lines.groupBy("partition", bucket.alias("bucket")).agg(F.bitmap_construct_agg(position).alias("taken"))
     .withColumn("batch_id", F.lit(int(batch_id)).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{path}/added/fold={batch_id // FOLD}"))
