"""Follow heat: stocks named on stored portfolio (watch-list) pages.

A page names its stocks as six-digit codes directly enclosed in double
quotes and its user as ``['userid'] = '<digits>'``. Codes are pulled out with
``regexp_extract_all`` and exploded, so a page is parsed once, inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions.timecols import BUSINESS_OFFSET_HOURS, hour_of, local_date
from tickerpulse.operators import heat, resolve

# A six-digit run with a double quote directly before and after it. The
# closing quote is a lookahead so that it can also open the next code.
QUOTED_CODE = r'"([0-9]{6})(?=")'
USER_ID = r"\['userid'\]\s*=\s*'([0-9]+)'"


def page_codes(snapshots: DataFrame) -> DataFrame:
    """(snapshot, ts, pos, code) for every quoted code occurrence, repeats kept."""
    codes = F.regexp_extract_all(F.coalesce(F.col("content"), F.lit("")), F.lit(QUOTED_CODE), 1)
    return snapshots.select("snapshot", "ts", F.posexplode(codes).alias("pos", "code")).withColumn(
        "pos", (F.col("pos") + 1).cast("int"))


def user_id(content="content"):
    """Digits of the first user-id marker of a page, or null."""
    c = F.col(content)
    return F.when(c.rlike(USER_ID), F.regexp_extract(c, USER_ID, 1))


def extract_follows(snapshots: DataFrame) -> DataFrame:
    """One row per page and code occurrence with the page's user id."""
    codes = F.regexp_extract_all(F.coalesce(F.col("content"), F.lit("")), F.lit(QUOTED_CODE), 1)
    return (snapshots.select("snapshot", "ts", user_id().alias("user_id"),
                             F.posexplode(codes).alias("pos", "code"))
            .select("snapshot", "ts", "user_id", (F.col("pos") + 1).cast("int").alias("pos"), "code"))


def listed_follows(snapshots: DataFrame, instruments: DataFrame) -> DataFrame:
    """Code occurrences of listed stocks only, with the page's hour."""
    codes = resolve.listed_codes(instruments)
    return (page_codes(snapshots).join(codes, "code", "left_semi")
            .withColumn("hour", hour_of("ts")))


def follow_heat(snapshots: DataFrame, instruments: DataFrame) -> DataFrame:
    """Occurrences of listed codes per code and hour (repeats on a page count)."""
    return (listed_follows(snapshots, instruments).groupBy("code", "hour")
            .agg(F.count(F.lit(1)).alias("count")))


def distinct_follow_heat(snapshots: DataFrame, instruments: DataFrame) -> DataFrame:
    """Pages per code and hour that name the code at least once."""
    pairs = listed_follows(snapshots, instruments).select("code", "hour", "snapshot").distinct()
    return pairs.groupBy("code", "hour").agg(F.count(F.lit(1)).alias("pages"))


def snapshot_counts(snapshots: DataFrame) -> DataFrame:
    """Pages per hour, pages naming a user and distinct users."""
    u = user_id()
    return (snapshots.select(hour_of("ts").alias("hour"), u.alias("uid"))
            .groupBy("hour")
            .agg(F.count(F.lit(1)).alias("pages"), F.count("uid").alias("with_user"),
                 F.count_distinct("uid").alias("users")))


def duplicate_pages(snapshots: DataFrame) -> DataFrame:
    """Page bodies stored two or more times: digest, copies, first capture.

    Pages are grouped by the SHA-256 of their UTF-8 body (and its length), so
    the shuffle moves 32-byte keys instead of whole pages.
    """
    return (snapshots.where(F.col("content").isNotNull())
            .select(F.sha2(F.col("content"), 256).alias("digest"),
                    F.octet_length("content").alias("__len"), "ts")
            .groupBy("digest", "__len")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("ts").alias("first_ts"))
            .where(F.col("copies") >= 2)
            .select("digest", "copies", "first_ts"))


def follow_deltas(follow: DataFrame) -> DataFrame:
    """Hour-over-hour change of follow counts; a missing hour counts as zero."""
    return heat.period_delta(follow.select("code", "hour", "count"))


def follow_gains(follow: DataFrame, offset_hours: int = BUSINESS_OFFSET_HOURS) -> DataFrame:
    """Positive hour-over-hour gains summed by stock-hour, hour, stock-day and day."""
    pairs = heat.strict_delta(follow.select("code", "hour", "count"))
    gains = pairs.select("code", "hour", local_date("hour", offset_hours).alias("day"),
                         F.greatest(F.col("delta"), F.lit(0)).alias("gain"))
    g = gains.groupingSets([["day", "hour", "code"], ["day", "hour"], ["day", "code"], ["day"]],
                           "day", "hour", "code")
    out = g.agg(F.sum("gain").cast("bigint").alias("gain"), F.grouping_id().alias("gid"))
    grain = (F.when(F.col("gid") == 0, "code_hour").when(F.col("gid") == 1, "hour")
             .when(F.col("gid") == 2, "code_day").otherwise("day"))
    return out.select(grain.alias("grain"), "code", "hour", "day", "gain")


def portfolio_changes(snapshots: DataFrame, instruments: DataFrame, offset_hours: int = BUSINESS_OFFSET_HOURS) -> DataFrame:
    """Pages that added or dropped a stock per business day, and the users who then have it.

    Each page is compared with the same user's page before it; pages without content or user
    are left out. A day's pages of a user are compared first, then each day's first page with
    the last one of the user's day before, so a user with very many pages is not one task's.
    """
    page = F.struct("ts", "snapshot")
    codes = F.regexp_extract_all("content", F.lit(QUOTED_CODE), 1)
    named = (snapshots.select("snapshot", "ts", user_id().alias("user"), F.array_distinct(codes).alias("codes"))
             .where(F.col("user").isNotNull()).withColumn("day", local_date("ts", offset_hours)))
    in_day = Window.partitionBy("user", "day").orderBy("ts", "snapshot")
    pages = named.select("user", "day", "codes", F.lag("codes").over(in_day).alias("before"))
    ends = named.groupBy("user", "day").agg(F.min_by("codes", page).alias("codes"), F.max_by("codes", page).alias("last"))
    over_days = F.lag("last").over(Window.partitionBy("user").orderBy("day"))
    firsts = ends.select("user", "day", "codes", F.coalesce(over_days, F.array().cast("array<string>")).alias("before"))
    compared = pages.where(F.col("before").isNotNull()).unionByName(firsts)
    changes = F.concat(F.transform(F.array_except("codes", "before"), lambda c: F.struct(c.alias("code"), F.lit(1).alias("change"))),
                       F.transform(F.array_except("before", "codes"), lambda c: F.struct(c.alias("code"), F.lit(-1).alias("change"))))
    daily = (compared.select("day", F.inline(changes)).join(resolve.listed_codes(instruments), "code", "left_semi")
             .groupBy("code", "day").agg(F.count_if(F.col("change") > 0).alias("added"), F.count_if(F.col("change") < 0).alias("dropped")))
    so_far = F.sum(F.col("added") - F.col("dropped")).over(Window.partitionBy("code").orderBy("day"))
    return daily.select("day", "code", "added", "dropped", so_far.alias("followers"))
