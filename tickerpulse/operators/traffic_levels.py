"""Abnormality levels from the clicks themselves, where no outside scorer is at hand.

People look at a few stocks and leave; crawlers go on. Clicks of a subscriber that follow
each other within half an hour form a session, and a session is judged by its hits, its
busiest minute and the number of its different tokens. What is usual comes from all
sessions: the median, and how far the upper tenth lies above it. As these are ranks, a
crawler's millions of clicks do not move them.

Clicks are counted by minute before sessions are built, so the longest list that one task
orders is that of a subscriber's minutes, however many clicks each has.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions.timecols import minute_of

MEASURES = ("hits", "busiest", "tokens")


@dataclass(frozen=True)
class Limits:
    """What a session may reach before it counts as unusual, and as extreme, by measure."""

    unusual: dict[str, float]
    extreme: dict[str, float]


def sessions(hits: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """(ad, minute, session, hits, busiest, tokens) for each minute in which a subscriber clicks.

    ``session`` is the first minute of the session, whose measures stand on all its minutes.
    Tokens are counted by a sketch, to a few percent.
    """
    minutes = hits.groupBy("ad", minute_of("ts").alias("minute")).agg(
        F.count(F.lit(1)).alias("n"), F.hll_sketch_agg(F.coalesce("token", F.lit("")), F.lit(10)).alias("seen"))
    order = Window.partitionBy("ad").orderBy("minute")
    pause = F.unix_seconds("minute") - F.unix_seconds(F.lag("minute").over(order))
    begin = F.when(pause.isNull() | (pause > pause_minutes * 60), F.col("minute"))
    minutes = minutes.withColumn("begin", begin).withColumn("session", F.last("begin", ignorenulls=True).over(order)).drop("begin")
    measured = minutes.groupBy("ad", "session").agg(F.sum("n").alias("hits"), F.max("n").alias("busiest"),
                                                    F.hll_sketch_estimate(F.hll_union_agg("seen")).alias("tokens"))
    return minutes.select("ad", "minute", "session").join(measured, ["ad", "session"])


def usual_limits(found: DataFrame, unusual: float = 4.0, extreme: float = 12.0) -> Limits:
    """Limits from all sessions: so many times the distance from the median to the upper tenth (at least one) above the median."""
    once = found.where(F.col("minute") == F.col("session"))
    row = once.agg(*(F.percentile_approx(m, [0.5, 0.9], 10_000).alias(m) for m in MEASURES)).first()
    at = lambda times: {m: (row[m][0] + times * max(row[m][1] - row[m][0], 1)) if row[m] else float("inf") for m in MEASURES}
    return Limits(at(unusual), at(extreme))


def level_of(limits: Limits) -> Column:
    """0 to 6: one point for each measure beyond its unusual limit and another beyond the extreme one."""
    points = [F.when(F.col(m) > bound, 1).otherwise(0) for bounds in (limits.unusual, limits.extreme) for m, bound in bounds.items()]
    return sum(points[1:], points[0])


def score_traffic(hits: DataFrame, limits: Limits | None = None, pause_minutes: int = 30) -> DataFrame:
    """``hits`` (ad, ts, token, ...) with their session's abnormality ``level``; above 2 is abnormal.

    Without ``limits``, they are taken from these hits; a short stretch is better judged by
    the limits of a longer one. Hits without a subscriber have level 0. The result can be
    read wherever scored hits are.
    """
    found = sessions(hits, pause_minutes)
    levels = found.select(F.col("ad").alias("who"), F.col("minute").alias("at"), level_of(limits or usual_limits(found)).alias("level"))
    # A subscriber's minutes are separate keys, so a busy one's clicks do not meet in one task.
    found = hits.join(levels, (F.col("ad") == F.col("who")) & (minute_of("ts") == F.col("at")), "left")
    return found.select(*hits.columns, F.coalesce("level", F.lit(0)).alias("level"))
