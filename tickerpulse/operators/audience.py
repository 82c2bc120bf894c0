"""People behind the heat: how many they are, what they search and visit, and which stocks share them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions.timecols import US_PER_MINUTE, local_date

#: Subscribers with more stocks than this are dealt out in parts of so many stocks.
PART = 64


def shared_subscribers(visits: DataFrame) -> DataFrame:
    """Subscribers that two codes have in common: (a, b, shared) with a < b, for ``visits`` (ad, code).

    A subscriber holds each code once, so a set is never longer than the list of stocks.
    Its pairs are made code by code and counted before they leave the task. Those of a
    subscriber with very many stocks are made by several tasks.
    """
    sets = visits.groupBy("ad").agg(F.sort_array(F.collect_set("code")).alias("codes"))
    size = F.size("codes")
    parts = lambda rows: rows.select("codes", F.explode(F.sequence(F.lit(0), size - 1, F.lit(PART))).alias("skip"))
    dealt = parts(sets.where(size <= PART)).unionByName(parts(sets.where(size > PART)).repartition("codes", "skip"))
    firsts = dealt.select("codes", "skip", F.posexplode(F.slice("codes", F.col("skip") + 1, PART)).alias("at", "a"))
    pairs = firsts.select("a", F.explode(F.slice("codes", F.col("skip") + F.col("at") + 2, size)).alias("b"))
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))


def related_stocks(visits: DataFrame, top: int = 10) -> DataFrame:
    """For each code, the ``top`` codes with the largest share of common subscribers.

    The share is taken of the subscribers who visited either code. Ties go to the larger
    number of common subscribers, then to the lower code.
    """
    people = visits.groupBy("code").agg(F.count_distinct("ad").alias("people"))
    both = shared_subscribers(visits).select("shared", F.explode(F.array(
        F.struct(F.col("a").alias("code"), F.col("b").alias("related")),
        F.struct(F.col("b").alias("code"), F.col("a").alias("related")))).alias("pair")).select("pair.*", "shared")
    either = F.col("people") + F.col("others") - F.col("shared")
    scored = (both.join(people, "code").join(people.select(F.col("code").alias("related"), F.col("people").alias("others")), "related")
              .select("code", "related", "shared", (F.col("shared") / either).alias("score")))
    best = Window.partitionBy("code").orderBy(F.desc("score"), F.desc("shared"), "related")
    return scored.withColumn("n", F.row_number().over(best)).where(F.col("n") <= top).select("code", "n", "related", "shared", "score")


def stock_audience(clicks: DataFrame, week_days: int = 7) -> DataFrame:
    """Clicks, subscribers, newcomers and subscribers of the week per stock and business day, for ``clicks`` (ad, code, ts).

    A newcomer has no earlier day with the stock. A subscriber counts for a day's week from
    each active day until the next one, so nobody is counted twice and no sets are merged.
    """
    active = clicks.groupBy("code", "ad", local_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("clicks"))
    days = Window.partitionBy("code", "ad").orderBy("day")
    active = active.withColumn("first", F.lag("day").over(days).isNull()).withColumn("next", F.lead("day").over(days))
    daily = active.groupBy("code", "day").agg(F.sum("clicks").alias("clicks"), F.count(F.lit(1)).alias("subscribers"),
                                              F.count_if("first").alias("newcomers"))
    last = F.least(F.date_add("day", week_days - 1), F.date_sub("next", 1))
    weekly = (active.select("code", F.explode(F.sequence("day", last)).alias("day"))
              .groupBy("code", "day").agg(F.count(F.lit(1)).alias("week")))
    return daily.join(weekly, ["code", "day"]).select("day", "code", "clicks", "subscribers", "newcomers", "week")


def search_conversion(clicks: DataFrame, minutes: int = 30) -> DataFrame:
    """Searches per stock and business day, and how many the same subscriber follows with a visit within ``minutes``.

    ``clicks`` have ad, code, action and ts. A subscriber's clicks on a stock are looked at in
    stretches of ``minutes``, each with the visits of the next one, so a crawler's many clicks
    spread over as many tasks as it has stretches.
    """
    reach = minutes * US_PER_MINUTE
    at = clicks.where(F.col("action").isin("search", "visit")).select("ad", "code", "action", "ts", F.unix_micros("ts").alias("us"))
    stretch = F.floor(F.col("us") / reach)
    held = F.when(F.col("action") == "search", F.array(stretch)).otherwise(F.array(stretch - 1, stretch))
    later = Window.partitionBy("ad", "code", "stretch").orderBy("us").rangeBetween(1, reach)
    followed = F.coalesce(F.max(F.col("action") == "visit").over(later), F.lit(False))
    searches = at.withColumn("stretch", F.explode(held)).withColumn("followed", followed).where(F.col("action") == "search")
    return (searches.groupBy(local_date("ts").alias("day"), "code")
            .agg(F.count(F.lit(1)).alias("searches"), F.count_if("followed").alias("followed"))
            .withColumn("rate", F.col("followed") / F.col("searches")))
