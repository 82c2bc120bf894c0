"""What heat says about stocks, sectors and news, and which searches it misses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tickerpulse.functions.timecols import local_date, minute_of
from tickerpulse.operators import resolve

#: Quotes without a price change carry the largest double instead.
NO_CHANGE = 1.7976931348623157e308


def sector_board(sector_heat: DataFrame) -> DataFrame:
    """Sectors ranked by heat per day and kind, each with its number of stocks and its leading one.

    ``sector_heat`` has a row (day, kind, sector, code, heat) for each stock of a sector. Ties
    share a rank; the lowest code leads among equals.
    """
    first = F.min(F.struct((-F.col("heat")).alias("less"), "code"))
    board = (sector_heat.where(F.col("sector").isNotNull()).groupBy("day", "kind", "sector")
             .agg(F.sum("heat").alias("heat"), F.count(F.lit(1)).alias("stocks"), first.alias("top")))
    # One row for each sector and day, so a ranked group is as small as the list of sectors.
    by_heat = Window.partitionBy("day", "kind").orderBy(F.col("heat").desc())
    return board.select("day", "kind", "sector", F.rank().over(by_heat).alias("rank"), "heat", "stocks",
                        F.col("top.code").alias("top_code"), (-F.col("top.less")).alias("top_heat"))


def unresolved_searches(hits: DataFrame, instruments: DataFrame) -> DataFrame:
    """Search tokens that name no listed stock: searches, distinct subscribers and the last time."""
    lookup = resolve.exact_lookup(instruments)
    token = F.col("token")
    lost = hits.where(F.col("action") == "search").join(
        lookup, (resolve.token_shape(token) == lookup["shape"]) & (resolve.token_key(token) == lookup["key"]), "left_anti")
    return lost.groupBy("token").agg(F.count(F.lit(1)).alias("searches"), F.count_distinct("ad").alias("subscribers"),
                                     F.max("ts").alias("last_ts"))


def tagged_news(articles: DataFrame, tags: DataFrame, instruments: DataFrame) -> DataFrame:
    """(url, code, ts) for each article and listed stock that any of its tags names, once each."""
    named = (tags.select("url", F.explode(F.split("stocks", ",")).alias("code"))
             .select("url", F.trim("code").alias("code")).distinct())
    return (named.join(resolve.listed_codes(instruments), "code", "left_semi")
            .join(articles.select("url", "ts").distinct(), "url").select("url", "code", "ts"))


def attention_panel(heat: DataFrame, follows: DataFrame, news: DataFrame, quotes: DataFrame,
                    instruments: DataFrame) -> DataFrame:
    """Searches, visits, follows and news of each stock and day with any, next to its quote.

    ``heat`` is minute heat, ``follows`` hourly follow heat and ``news`` tagged news. A missing
    quote, or one without a price change, leaves change and volume null.
    """
    kinds = ["search", "visit", "follow", "news"]
    parts = [heat.select(local_date("minute").alias("day"), "code", F.col("action").alias("kind"), "count"),
             follows.select(local_date("hour").alias("day"), "code", F.lit("follow").alias("kind"), "count"),
             news.select(local_date("ts").alias("day"), "code", F.lit("news").alias("kind"), F.lit(1).cast("bigint").alias("count"))]
    sums = [F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("count"))), F.lit(0)).cast("bigint").alias(k) for k in kinds]
    panel = parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("day", "code").agg(*sums)
    quotes = quotes.where(F.col("change") != NO_CHANGE).select(F.col("date").alias("day"), "code", "change", "volume")
    return (panel.join(instruments.select("code", "name"), "code").join(quotes, ["day", "code"], "left")
            .select("day", "code", "name", *kinds, "change", "volume"))


def news_response(news: DataFrame, heat: DataFrame, hours: int = 24) -> DataFrame:
    """Heat of a stock in the ``hours`` before and after each article that names it.

    Articles meet heat by stock and hour-aligned span: the heat of one span can only matter
    to articles of the same or a neighbouring one, so each article looks up three of them.
    """
    seconds = hours * 3_600
    span = lambda ts: F.floor(F.unix_seconds(ts) / seconds)
    at = minute_of("ts")
    asked = news.select("url", "code", at.alias("t"), F.explode(F.array(*[span(at) + i for i in (-1, 0, 1)])).alias("span"))
    counts = heat.groupBy("code", "minute").agg(F.sum("count").alias("count")).withColumn("span", span(F.col("minute")))
    away = F.unix_seconds("minute") - F.unix_seconds("t")
    total = lambda low, high: F.sum(F.when((away >= low) & (away < high), F.col("count")).otherwise(0)).alias
    found = (asked.join(counts, ["code", "span"]).where((away >= -seconds) & (away < seconds))
             .groupBy("url", "code").agg(total(-seconds, 0)("before"), total(0, seconds)("after")))
    before, after = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("before", "after"))
    return news.join(found, ["url", "code"], "left").select(
        "url", "code", "ts", before.alias("before"), after.alias("after"), (after - before).alias("change"))
