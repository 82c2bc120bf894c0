"""Shared inputs of the named jobs: tables read from a folder, rules, resolved clicks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.functions import rules as R
from tickerpulse.functions.timecols import local_instant, ts_lit
from tickerpulse.operators import extract, heat, resolve
from tickerpulse.sources.tables import read_table

UTC8 = dt.timezone(dt.timedelta(hours=8))


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table of the folder."""
    return read_table(spark, root, name)


def rules(spark: SparkSession, root: str) -> list[R.Rule]:
    """The URL rules of the folder, in rule-id order."""
    return R.load_rules(table(spark, root, "url_rules"))


def clicks_between(spark: SparkSession, root: str, ts_from: dt.datetime | None = None,
                   ts_until: dt.datetime | None = None, arrived_by: dt.datetime | None = None) -> DataFrame:
    """Clicks with ``ts`` in [ts_from, ts_until) and arrival at or before ``arrived_by``.

    The bounds are plain comparisons on stored columns, so they reach the
    Parquet scan (row groups outside the range are skipped) and the rule
    chain runs only on the clicks a job needs.
    """
    c = table(spark, root, "click_log").select("ad", "ts", "host", "uri", "srcip", "arrival")
    if ts_from is not None:
        c = c.where(F.col("ts") >= ts_lit(ts_from))
    if ts_until is not None:
        c = c.where(F.col("ts") < ts_lit(ts_until))
    if arrived_by is not None:
        c = c.where(F.col("arrival") <= ts_lit(arrived_by))
    return c


def hits(spark: SparkSession, root: str, how: str = "last", max_token_chars: int | None = extract.MAX_TOKEN_CHARS,
         **bounds) -> DataFrame:
    """Clicks matched by their rule (highest id by default) with a usable token."""
    return extract.extract_hits(clicks_between(spark, root, **bounds), rules(spark, root), max_token_chars, how)


def resolved_clicks(spark: SparkSession, root: str, **bounds) -> DataFrame:
    """Hits resolved to one listed stock each: (ad, ts, arrival, action, code, rule_id, token)."""
    h = hits(spark, root, max_token_chars=None, **bounds).select("ad", "ts", "arrival", "action", "rule_id", "token")
    return resolve.resolve_exact(h, table(spark, root, "instruments"))


def minute_heat(spark: SparkSession, root: str, **bounds) -> DataFrame:
    """Minute heat of the folder's clicks (optionally of clicks with ``ts`` in a range)."""
    return heat.minute_heat(resolved_clicks(spark, root, **bounds))


def utc8(year: int, month: int, day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    """A UTC+8 wall time as a UTC instant."""
    return local_instant(year, month, day, hour, minute)


def region_of(ad: str = "ad"):
    """Feed region of a subscriber: 'r' and the first hex digit of its id mod 3."""
    digit = F.conv(F.substring(F.col(ad), 1, 1), 16, 10).cast("int")
    return F.concat(F.lit("r"), (digit % 3).cast("string"))
