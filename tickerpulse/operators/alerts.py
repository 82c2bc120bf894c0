"""Alerts: hour-over-hour spikes and silent stretches of the click feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.functions.timecols import minute_of
from tickerpulse.operators import heat

# Rise per hour, per action, above which a stock raises an alert.
SPIKE_THRESHOLDS = {"follow": 400, "search": 600, "visit": 2000}


def thresholds_table(spark: SparkSession, thresholds: dict[str, int]) -> DataFrame:
    """Per-action spike thresholds as a small table."""
    return spark.createDataFrame([(k, int(v)) for k, v in thresholds.items()],
                                 "action string, threshold bigint")


def spike_alerts(hourly: DataFrame, thresholds: dict[str, int] | None = None) -> DataFrame:
    """Every delta between an hour and the hour before (both present), flagged
    when it is strictly above the action's threshold."""
    thresholds = thresholds or SPIKE_THRESHOLDS
    deltas = heat.strict_delta(hourly, keys=("action", "code"))
    limit = F.lit(None).cast("bigint")
    for action, value in thresholds.items():
        limit = F.when(F.col("action") == action, F.lit(int(value))).otherwise(limit)
    return deltas.select("action", "code", "hour", "delta",
                         F.coalesce(F.col("delta") > limit, F.lit(False)).alias("alert"))


def largest_deltas(alerts: DataFrame) -> DataFrame:
    """The largest delta per action, with the stock and hour it belongs to."""
    best = F.max(F.struct("delta", "code", "hour"))
    return alerts.groupBy("action").agg(best.alias("b")).select(
        "action", F.col("b.delta").alias("delta"), F.col("b.code").alias("code"),
        F.col("b.hour").alias("hour"))


def silence_alerts(arrivals: DataFrame, every: int = 12) -> DataFrame:
    """Alarm minutes of quiet runs: the 1st, 13th, 25th... empty minute of each run.

    Works on the distinct arrival minutes only: each gap between consecutive
    busy minutes is a run of empty minutes, expanded with ``sequence`` so a
    row exists only for alarm minutes. The gaps come from a day-ranged,
    two-level ordering (see ``ingest.gap_runs``), so no task sorts the whole
    span.
    """
    from tickerpulse.operators.ingest import gap_runs
    busy = arrivals.select(minute_of("arrival").alias("minute")).distinct()
    gaps = gap_runs(busy, "minute", 60).select(
        (F.col("prev") + F.expr("INTERVAL 1 MINUTE")).alias("run_start"), F.col("missing").alias("empty"))
    alarms = gaps.select("run_start", F.explode(F.sequence(F.lit(1), F.col("empty"), F.lit(every))).alias("n"))
    return alarms.select(
        (F.col("run_start") + F.make_dt_interval(F.lit(0), F.lit(0), (F.col("n") - 1).cast("int")))
        .alias("minute"), "run_start", F.col("n").cast("int").alias("n"))
