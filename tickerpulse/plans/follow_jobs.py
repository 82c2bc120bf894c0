"""Named follow jobs over stored portfolio pages, and the spike alerts that use them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.operators import alerts, follows, heat
from tickerpulse.plans.common import minute_heat, table
from tickerpulse.session import materialize


def pages(spark: SparkSession, root: str) -> DataFrame:
    """Stored portfolio pages."""
    return table(spark, root, "page_snapshots")


def extract_follows_job(spark: SparkSession, root: str) -> DataFrame:
    """User id and every quoted code occurrence of each stored page."""
    return follows.extract_follows(pages(spark, root))


def follow_heat_job(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of listed codes per code and hour."""
    return follows.follow_heat(pages(spark, root), table(spark, root, "instruments"))


def distinct_follow_heat_job(spark: SparkSession, root: str) -> DataFrame:
    """Pages per code and hour that name the code."""
    return follows.distinct_follow_heat(pages(spark, root), table(spark, root, "instruments"))


def snapshot_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Pages scanned per hour, pages naming a user and distinct users."""
    return follows.snapshot_counts(pages(spark, root).select("ts", "content"))


def duplicate_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Page bodies stored more than once, with copies and first capture."""
    return follows.duplicate_pages(pages(spark, root).select("ts", "content"))


def follow_gains_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    """Positive hour-over-hour follow gains by stock-hour, hour, stock-day and day."""
    return follows.follow_gains(follow_heat_job(spark, root))


def hourly_follow_job(spark: SparkSession, root: str) -> DataFrame:
    """Follow counts per code and hour with the change from the hour before."""
    return follows.follow_deltas(follow_heat_job(spark, root))


def spike_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    """Hour-over-hour jumps of follow, search and visit heat against fixed thresholds."""
    hourly = heat.hourly_heat(minute_heat(spark, root)).select("action", "code", "hour", "count")
    follow = follow_heat_job(spark, root).select(F.lit("follow").alias("action"), "code", "hour", "count")
    return alerts.spike_alerts(materialize(hourly.unionByName(follow)))


def follow_hourly_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Follow occurrences over all listed stocks per hour, kept only when positive."""
    f = follow_heat_job(spark, root)
    return f.groupBy("hour").agg(F.sum("count").alias("total")).where(F.col("total") > 0)


def follow_month_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    """Month table of follows: per month and stock, each business day's summed
    hour-over-hour deltas (the follow job adds deltas, not counts)."""
    deltas = hourly_follow_job(spark, root)
    as_heat = deltas.select(F.lit("follow").alias("action"), "code", F.col("hour").alias("minute"),
                            F.col("delta").alias("count"))
    return heat.month_matrix(as_heat)
