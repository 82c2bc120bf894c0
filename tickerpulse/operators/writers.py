"""Writers: where each job's result lands.

Every writer takes the DataFrame a job returns and a target folder. Layouts
use Hive-style partition folders so readers prune by them; sorted layouts use
range partitioning, so a hot key is spread over several sorted files of its
folder rather than one task.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerpulse.functions.timecols import local_stamp
from tickerpulse.operators import alerts as alert_ops


def write_hit_text(hits: DataFrame, path: str) -> None:
    """Offline hits as text lines ``second_seq<TAB>token<TAB>epoch ms<TAB>rule_id``, by second's day."""
    line = F.concat_ws("\t", F.concat(F.col("second"), F.lit("_"), F.col("seq").cast("string")),
                       F.col("token"), F.unix_millis("ts").cast("string"), F.col("rule_id").cast("string"))
    (hits.select(line.alias("value"), F.substring("second", 1, 8).alias("day"))
     .write.mode("overwrite").partitionBy("day").text(path))


def write_rejects(validated: DataFrame, path: str) -> None:
    """Invalid relay lines with their reason."""
    (validated.where(~F.col("valid")).select("offset", "reason", "line")
     .write.mode("overwrite").partitionBy("reason").parquet(path))


def write_trails(trails: DataFrame, path: str) -> None:
    """One folder per watched code; ``trails`` come sorted by code and time, and so do the files."""
    trails.write.mode("overwrite").partitionBy("code").parquet(path)


def write_trail_lines(lines: DataFrame, path: str) -> None:
    """(code, ts, line) as text, one folder per code; its files in order of their names hold the lines by time, then text."""
    (lines.repartitionByRange("code", "ts", "line").sortWithinPartitions("code", "ts", "line")
     .select("code", "line").write.mode("overwrite").partitionBy("code").text(path))


def read_trail_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every code, numbered from 1 through all the files of its folder.

    Lines are counted within each piece of a file that one task reads, then from the sizes
    of the pieces before it, so a stock with many lines isn't numbered in one task.
    """
    piece = ["code", "file", "block"]
    lines = spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.regexp_extract("_metadata.file_path", r"/code=([^/]*)/[^/]*$", 1).alias("code"), F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
    sizes = lines.groupBy(piece).agg(F.count("*").alias("size"))
    earlier = Window.partitionBy("code").orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(*piece, F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    local = lines.withColumn("n", F.row_number().over(Window.partitionBy(piece).orderBy("at")))
    return local.join(before, piece).select("code", (F.col("before") + F.col("n")).alias("line_no"), "line")


def write_news_report(report: DataFrame, path: str) -> None:
    """Top-news rows under month and date folders, keeping input order within a day.

    ``report`` carries the ``__order`` column of the report operator.
    """
    (report.repartitionByRange("month", "date", "__order").sortWithinPartitions("date", "__order")
     .drop("__order").write.mode("overwrite").partitionBy("month", "date").parquet(path))


def write_compacted(rows: DataFrame, path: str) -> None:
    """Landed feed rows rewritten into few files per arrival hour, sorted by slot."""
    (rows.repartitionByRange("hour", "slot").sortWithinPartitions("hour", "slot")
     .write.mode("overwrite").partitionBy("hour").parquet(path))


def write_profile_csv(profile: DataFrame, path: str) -> None:
    """The daily traffic profile as quoted CSV with a header, one file per day."""
    (profile.repartition("day").write.mode("overwrite").partitionBy("day")
     .option("header", "true").option("quoteAll", "true").csv(path))


def write_export_shards(export: DataFrame, path: str) -> None:
    """Encrypted records, one folder per shard."""
    export.select("payload", "shard").write.mode("overwrite").partitionBy("shard").text(path)


def deliver_alerts(alerts: DataFrame, path: str) -> DataFrame:
    """Write the raised alerts to the notifier table and return the largest delta per action.

    The table has a folder for each hour, so delivering an hour again replaces its alerts.
    """
    (alerts.where("alert").withColumn("slot", local_stamp("hour", "yyyyMMddHHmm")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("slot").parquet(f"{path}/notifier"))
    largest = alert_ops.largest_deltas(alerts)
    largest.write.mode("overwrite").parquet(f"{path}/largest")
    return largest


def insert_absent(spark: SparkSession, rows: DataFrame, path: str, keys: list[str],
                  partition_by: list[str], ts: str | None = "ts") -> None:
    """Insert rows whose key is not already stored; existing keys are never replaced.

    Only the stored keys that can collide are read: the partitions of the new
    rows (``partition_by`` values) and, when the key includes the event time
    ``ts``, the new rows' time range, so the anti-join does not grow with the
    whole store. New rows are staged first, then appended, so the table being
    read is not rewritten while it is read.
    """
    try:
        stored = spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = None
    if stored is None:
        new = rows
    else:
        bounds = rows.agg(*[F.collect_set(c).alias(c) for c in partition_by],
                          *([F.min(ts).alias("__lo"), F.max(ts).alias("__hi")] if ts else [])).first()
        near = stored
        for c in partition_by:
            near = near.where(F.col(c).isin(list(bounds[c])))
        if ts and bounds["__lo"] is not None:
            near = near.where(F.col(ts).between(F.lit(bounds["__lo"]), F.lit(bounds["__hi"])))
        new = rows.join(near.select(*keys), keys, "left_anti")
    staged = f"{path.rstrip('/')}_staging"
    new.write.mode("overwrite").parquet(staged)
    spark.read.parquet(staged).write.mode("append").partitionBy(*partition_by).parquet(path)
