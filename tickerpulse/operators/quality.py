"""Traffic quality: scored hits, abnormal shares, corrected heat and backfills.

``scored_hits`` are matched hits after an outside abnormality scorer: level
0-6, above 2 abnormal, null treated as normal. The input's own ``count``
column carries no meaning and is never used.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions.timecols import (BUSINESS_OFFSET_HOURS, hour_of, local_date, local_instant, minute_of,
                                            month_of_date, ts_lit)
from tickerpulse.operators import resolve

# Rule-id ranges of the current scheme: searches, then visits.
SEARCH_IDS = (1, 42)
VISIT_IDS = (43, 91)
ABNORMAL_ABOVE = 2


def action_of(rule_id: Column, search_ids=SEARCH_IDS, visit_ids=VISIT_IDS) -> Column:
    """'search' or 'visit' by rule-id range, null outside both."""
    return (F.when(rule_id.between(*search_ids), F.lit("search"))
            .when(rule_id.between(*visit_ids), F.lit("visit")))


def is_abnormal(level: Column, above: int = ABNORMAL_ABOVE) -> Column:
    """True when the level is above the limit; a null level is normal."""
    return F.coalesce(level > above, F.lit(False))


def filter_level(hits: DataFrame, max_level: int | None = 2) -> DataFrame:
    """Keep hits whose level is known and at most ``max_level`` (no limit when None)."""
    if max_level is None:
        return hits
    return hits.where(F.col("level").isNotNull() & (F.col("level") <= max_level))


@dataclass(frozen=True)
class Era:
    """A rule-id scheme: which ids are searches and visits from ``since`` on, until the next era."""

    since: dt.date
    first_digit: bool  # the first digit of the id decides, not the whole id
    search: tuple[int, int]
    visit: tuple[int, int]


ERAS = (Era(dt.date(1900, 1, 1), True, (6, 9), (0, 5)), Era(dt.date(2016, 6, 13), False, (0, 41), (42, 95)))


def load_eras(eras: DataFrame) -> list[Era]:
    """Eras of a table (since, first_digit, search_from, search_to, visit_from, visit_to); one row for each scheme ever used."""
    return [Era(r.since, r.first_digit, (r.search_from, r.search_to), (r.visit_from, r.visit_to)) for r in eras.collect()]


def classify_by_era(hits: DataFrame, eras: Iterable[Era] = ERAS, offset_hours: int = BUSINESS_OFFSET_HOURS) -> DataFrame:
    """Hits per action and business day, the action by the rule-id scheme in force on that day.

    Hits without a rule id, of ids outside the scheme, or before the first era are dropped.
    """
    day, rid, action = local_date("ts", offset_hours), F.col("rule_id"), F.lit(None).cast("string")
    for era in sorted(eras, key=lambda e: e.since):
        number = F.substring(rid.cast("string"), 1, 1).try_cast("int") if era.first_digit else rid
        action = F.when(day >= F.lit(era.since), action_of(number, era.search, era.visit)).otherwise(action)
    return (hits.select(action.alias("action"), day.alias("day")).where(F.col("action").isNotNull())
            .groupBy("action", "day").agg(F.count(F.lit(1)).alias("hits")))


def listed_visits(scored: DataFrame, instruments: DataFrame) -> DataFrame:
    """Visit hits (rule ids 43-91) whose token is a listed six-digit code; adds ``code``."""
    codes = resolve.listed_codes(instruments).withColumnRenamed("code", "__code")
    v = scored.where(F.col("rule_id").between(*VISIT_IDS))
    return (v.join(codes, F.col("token") == F.col("__code"))
            .withColumnRenamed("__code", "code"))


def traffic_profile(scored: DataFrame, instruments: DataFrame,
                    offset_hours: int = BUSINESS_OFFSET_HOURS) -> DataFrame:
    """Rows per day, subscriber, site, URL, token, resolved code, minute, action and abnormality."""
    codes = resolve.listed_codes(instruments).withColumnRenamed("code", "__code")
    base = (scored.withColumn("action", action_of(F.col("rule_id")))
            .where(F.col("action").isNotNull()))
    # Only six-digit tokens can resolve, so the dimension join sees few keys.
    with_code = (base.join(codes, (F.col("token") == F.col("__code")), "left")
                 .withColumnRenamed("__code", "code"))
    keys = [local_date("ts", offset_hours).alias("day"), "ad", "host", "url", "token", "code",
            minute_of("ts").alias("minute"), "action", is_abnormal(F.col("level")).alias("abnormal")]
    return with_code.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))


def file_statistics(hits: DataFrame, names: Iterable[str], found: Iterable[str]) -> DataFrame:
    """Rows, searches, visits, abnormal hits and subscribers of each traffic file; zeros for files that are not there.

    ``names`` were asked for and ``found`` are those that exist; ``hits`` carry their file's ``name``.
    """
    action = action_of(F.col("rule_id"))
    counts = hits.groupBy("name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(action == "search").alias("search"), F.count_if(action == "visit").alias("visit"),
        F.count_if(action.isNotNull() & is_abnormal(F.col("level"))).alias("abnormal"), F.count_distinct("ad").alias("subscribers"))
    there = set(found)
    asked = hits.sparkSession.createDataFrame([(n, n in there) for n in sorted(set(names))], "name string, found boolean")
    numbers = ("rows", "search", "visit", "abnormal", "subscribers")
    return asked.join(counts, "name", "left").select("name", "found", *(F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in numbers))


def host_quality(scored: DataFrame, offset_hours: int = BUSINESS_OFFSET_HOURS) -> DataFrame:
    """Rows per month, host, action and abnormality."""
    base = (scored.withColumn("action", action_of(F.col("rule_id")))
            .where(F.col("action").isNotNull()))
    return (base.groupBy(month_of_date(local_date("ts", offset_hours)).alias("month"), "host",
                         "action", is_abnormal(F.col("level")).alias("abnormal"))
            .agg(F.count(F.lit(1)).alias("rows")))


def abnormal_share(scored: DataFrame, instruments: DataFrame,
                   offset_hours: int = BUSINESS_OFFSET_HOURS) -> DataFrame:
    """Per stock and business day: visits, abnormal visits and their share."""
    v = listed_visits(scored, instruments)
    return (v.groupBy(local_date("ts", offset_hours).alias("day"), "code")
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.count_if(is_abnormal(F.col("level"))).alias("abnormal"))
            .withColumn("share", F.try_divide(F.col("abnormal").cast("double"), F.col("visits"))))


def discount_heat(daily: DataFrame, shares: DataFrame) -> DataFrame:
    """Visit heat times (1 - abnormal share), rounded half up; no share leaves it as is."""
    j = daily.join(shares.select("day", "code", "visits", "abnormal"), ["day", "code"], "left")
    # In whole numbers, so that exact halves are halves.
    corrected = F.when(F.coalesce("abnormal", F.lit(0)) == 0, F.col("heat")).otherwise(
        F.expr("(2 * heat * (visits - abnormal) + visits) div (2 * visits)"))
    return j.select("day", "code", "heat", corrected.alias("corrected"))


def visit_minute_heat(scored: DataFrame, instruments: DataFrame) -> DataFrame:
    """Listed-code visit hits counted per code and minute."""
    return (listed_visits(scored, instruments)
            .groupBy("code", minute_of("ts").alias("minute"))
            .agg(F.count(F.lit(1)).alias("count")))


def backfill_visits(scored: DataFrame, instruments: DataFrame, first: dt.date | None = None, last: dt.date | None = None,
                    max_level: int | None = 2, offset_hours: int = BUSINESS_OFFSET_HOURS) -> DataFrame:
    """Minute visit heat rebuilt from stored hits of business days [first, last]; without a bound, from all on that side."""
    at = lambda day: ts_lit(local_instant(day.year, day.month, day.day, offset_hours=offset_hours))
    if first is not None:
        scored = scored.where(F.col("ts") >= at(first))
    if last is not None:
        scored = scored.where(F.col("ts") < at(last + dt.timedelta(days=1)))
    return visit_minute_heat(filter_level(scored, max_level), instruments)


def fuzzy_events(scored: DataFrame, instruments: DataFrame) -> DataFrame:
    """Scored hits resolved by the older fuzzy lookup, one row per resolved code."""
    base = (scored.withColumn("action", action_of(F.col("rule_id")))
            .where(F.col("action").isNotNull()))
    return resolve.resolve_fuzzy(base, instruments)


def region_rollup(events: DataFrame, offset_hours: int = BUSINESS_OFFSET_HOURS,
                  with_written: bool = False) -> DataFrame:
    """Counts by stock-hour, hour, stock-day and day, per region and for all regions.

    One pass: each event is emitted for its own region and for 'all', then
    grouping sets produce the four grains (Spark's Expand, no extra scans).
    """
    e = events.select(F.explode(F.array(F.col("region"), F.lit("all"))).alias("region"), "action",
                      local_date("ts", offset_hours).alias("day"), hour_of("ts").alias("hour"), "code", "ts")
    g = e.groupingSets(
        [["region", "action", "day", "hour", "code"], ["region", "action", "day", "hour"],
         ["region", "action", "day", "code"], ["region", "action", "day"]],
        "region", "action", "day", "hour", "code")
    out = g.agg(F.count(F.lit(1)).alias("count"), F.max("ts").alias("written"), F.grouping_id().alias("gid"))
    grain = (F.when(F.col("gid") == 0, "code_hour").when(F.col("gid") == 1, "hour")
             .when(F.col("gid") == 2, "code_day").otherwise("day"))
    cols = ["region", "action", grain.alias("grain"), "day", "hour", "code", "count"]
    return out.select(*cols, "written") if with_written else out.select(*cols)


def serving_view(counters: DataFrame, as_of, ttl_hours: int = 50) -> DataFrame:
    """Counters alive at ``as_of``: written at or before it and expiring (last write +
    ``ttl_hours``) after it."""
    cutoff = ts_lit(as_of)
    expires = F.col("written") + F.expr(f"INTERVAL {ttl_hours} HOURS")
    return (counters.where(F.col("written") <= cutoff).withColumn("expires_at", expires)
            .where(F.col("expires_at") > cutoff))


def rule_yield(events: DataFrame) -> DataFrame:
    """Resolved events per region and rule."""
    return events.groupBy("region", "rule_id").agg(F.count(F.lit(1)).alias("count"))


def daily_leaderboard(rollup: DataFrame) -> DataFrame:
    """Stocks ranked by count per region, action and day (ties share a rank).

    Reads the stock-day rows of a regional rollup; each ranked group holds at
    most one row per listed stock.
    """
    from pyspark.sql import Window
    days = rollup.where(F.col("grain") == "code_day").select("region", "action", "day", "code", "count")
    w = Window.partitionBy("region", "action", "day").orderBy(F.col("count").desc())
    return days.withColumn("rank", F.rank().over(w).cast("int"))
