"""Named jobs over scored traffic: resolution, levels, profiles, corrections, backfills."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.functions.timecols import local_date, ts_lit
from tickerpulse.operators import audience, day_store, heat, quality, resolve, sinks, traffic_levels
from tickerpulse.plans.common import hits, minute_heat, region_of, table, utc8
from tickerpulse.session import materialize, new_run_dir
from tickerpulse.sources import logs
from tickerpulse.sources.tables import SCHEMAS

VISIT_HEAT = "code string, minute timestamp, count bigint"


def scored(spark: SparkSession, root: str) -> DataFrame:
    """Scored hits of the folder."""
    return table(spark, root, "scored_hits")


def resolve_exact_job(spark: SparkSession, root: str) -> DataFrame:
    """Each scored hit resolved to at most one listed stock by its token's shape."""
    h = scored(spark, root).select("ad", "ts", "token", "rule_id")
    return resolve.resolve_exact(h, table(spark, root, "instruments")).select(
        "ad", "ts", "token", "rule_id", "code")


def resolve_fuzzy_job(spark: SparkSession, root: str) -> DataFrame:
    """Older fuzzy lookup: search tokens fan out to every stock whose alias contains them."""
    h = scored(spark, root).select("ad", "ts", "token", "rule_id")
    return quality.fuzzy_events(h, table(spark, root, "instruments")).select(
        "ad", "ts", "token", "rule_id", "action", "code")


def filter_level_job(spark: SparkSession, root: str, max_level: int = 2) -> DataFrame:
    """Scored hits whose level is known and at most the limit."""
    return quality.filter_level(scored(spark, root), max_level).select("token", "ts", "rule_id", "level")


def classify_by_era_job(spark: SparkSession, root: str) -> DataFrame:
    """Hits per action and business day under the rule-id scheme of their date."""
    return quality.classify_by_era(scored(spark, root).select("ts", "rule_id"))


def daily_traffic_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows per day, subscriber, site, URL, token, code, minute, action and abnormality."""
    return quality.traffic_profile(scored(spark, root), table(spark, root, "instruments"))


def listed_file_statistics(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """Searches, visits, abnormal hits and subscribers of the scored daily files named in a list."""
    rows, found = logs.read_listed(spark, folder, names, SCHEMAS["scored_hits"])
    return quality.file_statistics(rows.select("name", "ad", "rule_id", "level"), names, found)


def related_stocks_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten stocks that each stock shares most of its visitors with, abnormal traffic left out."""
    normal = quality.filter_level(scored(spark, root).select("ad", "token", "rule_id", "level"), 2)
    return audience.related_stocks(quality.listed_visits(normal, table(spark, root, "instruments")))


def score_abnormal_traffic_job(spark: SparkSession, root: str) -> DataFrame:
    """Each search or visit of the click log with the abnormality level of its session."""
    found = materialize(hits(spark, root).select("ad", "ts", "token", "rule_id", "action"))
    return traffic_levels.score_traffic(found)


def host_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows per month, host, action and abnormality."""
    return quality.host_quality(scored(spark, root).select("ts", "host", "rule_id", "level"))


def abnormal_share_job(spark: SparkSession, root: str) -> DataFrame:
    """Visits, abnormal visits and their share per stock and business day."""
    return quality.abnormal_share(scored(spark, root).select("ts", "token", "rule_id", "level"),
                                  table(spark, root, "instruments"))


def corrected_visit_heat_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily visit heat discounted by the abnormal-traffic share."""
    daily = heat.daily_heat(minute_heat(spark, root), "visit")
    shares = abnormal_share_job(spark, root)
    return quality.discount_heat(daily, shares)


def visit_heat_backfill_job(spark: SparkSession, root: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Minute visit heat of normal traffic rebuilt for a date range (default: all days) in a new heat table."""
    hits = scored(spark, root).select("ts", "token", "rule_id", "level")
    store = new_run_dir(spark, "visit-heat")
    return backfill_visit_heat(spark, hits, table(spark, root, "instruments"), store, first, last).drop("day")


def backfill_visit_heat(spark: SparkSession, hits: DataFrame, instruments: DataFrame, store: str,
                        first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Rebuild the visit heat of some days in the heat table at ``store`` (``operators.day_store``); returns the table.

    The minutes that the hits still hold replace those in the table, other minutes of these
    days stay, and other days are neither read nor written. ``hits`` may be a table kept by
    day (``sources.logs.read_period``), of which only the days asked for are read; days that
    never landed are skipped. A rerun gives the same table.
    """
    rebuilt = materialize(quality.backfill_visits(hits, instruments, first, last).withColumn("day", local_date("minute")))
    days = [r.day for r in rebuilt.select("day").distinct().collect()]
    replaced = sinks.replace_counts(day_store.read_days(spark, store, VISIT_HEAT, days), rebuilt, ["code", "minute"])
    day_store.replace_days(replaced, store, days)
    return day_store.read_days(spark, store, VISIT_HEAT)


def additive_heat_supply_job(spark: SparkSession, root: str) -> DataFrame:
    """Visit heat of every level added on top of an existing heat table."""
    inst = table(spark, root, "instruments")
    existing = (resolve.listed_codes(inst)
                .select("code", F.lit(ts_lit(utc8(2025, 3, 3, 9, 30))).alias("minute"),
                        F.lit(1).cast("bigint").alias("count")))
    inc = quality.visit_minute_heat(scored(spark, root).select("ts", "token", "rule_id"), inst)
    return sinks.merge_counts(existing, inc, ["code", "minute"])


def replace_counts_job(spark: SparkSession, root: str,
                       days: tuple[dt.date, ...] = (dt.date(2025, 3, 5), dt.date(2025, 3, 6))) -> DataFrame:
    """Daily visit counts per token with two days recomputed from normal traffic only."""
    v = scored(spark, root).where(F.col("rule_id").between(*quality.VISIT_IDS)).select(
        "token", local_date("ts").alias("day"), "level")
    target = v.groupBy("token", "day").agg(F.count(F.lit(1)).alias("count"))
    recomputed = (quality.filter_level(v.where(F.col("day").isin(*days)), 2)
                  .groupBy("token", "day").agg(F.count(F.lit(1)).alias("count")))
    return sinks.replace_counts(target, recomputed, ["token", "day"])


def regional_events(spark: SparkSession, root: str) -> DataFrame:
    """Scored hits with their feed region, resolved by the fuzzy lookup."""
    s = scored(spark, root).select("ad", "ts", "token", "rule_id").withColumn("region", region_of("ad"))
    return quality.fuzzy_events(s, table(spark, root, "instruments"))


def regional_hourly_heat_job(spark: SparkSession, root: str) -> DataFrame:
    """Fuzzy-resolved counts by four grains, per region and overall."""
    return quality.region_rollup(regional_events(spark, root))


def rule_yield_job(spark: SparkSession, root: str) -> DataFrame:
    """Fuzzy-resolved events per region and rule."""
    return quality.rule_yield(regional_events(spark, root))


def regional_leaderboard_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily stock leaderboard per region and action from the regional rollup, ranked by count."""
    return quality.daily_leaderboard(regional_hourly_heat_job(spark, root))


def regional_serving_counters_job(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Regional counters as served at ``as_of``: each expires 50 hours after its last write
    (the newest hit it counts)."""
    as_of = as_of or utc8(2025, 3, 16)
    events = regional_events(spark, root).where(F.col("ts") <= ts_lit(as_of))
    rollup = quality.region_rollup(events, with_written=True)
    return quality.serving_view(rollup, as_of)
