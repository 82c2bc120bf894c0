"""Heat measures: per-stock attention counts and everything derived from them.

The source of truth is one long table ``H`` = (action, code, minute, count):
resolved clicks per action, stock and event-time minute. Totals, month
matrices, peaks, running totals, deltas, dense series and reports are all
views of it, computed with partial (map-side) aggregation before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions.timecols import (BUSINESS_OFFSET_HOURS, hour_of, local_date,
                                            local_hour, minute_of, month_of_date, ts_lit)



def _one_hour():
    return F.expr("INTERVAL 1 HOUR")


def minute_heat(events: DataFrame) -> DataFrame:
    """Resolved events (action, code, ts) counted per action, code and minute."""
    return (events.groupBy("action", "code", minute_of("ts").alias("minute"))
            .agg(F.count(F.lit(1)).alias("count")))


def hourly_heat(heat: DataFrame, action: str | None = None) -> DataFrame:
    """Minute heat summed per action, code and hour (optionally one action)."""
    h = heat if action is None else heat.where(F.col("action") == action)
    return (h.groupBy("action", "code", hour_of("minute").alias("hour"))
            .agg(F.sum("count").alias("count")))


def bucket_totals(heat: DataFrame) -> DataFrame:
    """Total over all stocks per action and minute."""
    return heat.groupBy("action", "minute").agg(F.sum("count").alias("total"))


def month_matrix(heat: DataFrame, offset_hours: int = BUSINESS_OFFSET_HOURS) -> DataFrame:
    """Per action, month (yyyy-MM, business calendar) and code: day-of-month -> sum.

    Days are summed first, so each map collects at most 31 entries.
    """
    daily = (heat.groupBy("action", "code", local_date("minute", offset_hours).alias("day"))
             .agg(F.sum("count").alias("count")))
    return (daily.groupBy("action", month_of_date("day").alias("month"), "code")
            .agg(F.map_from_entries(F.collect_list(
                F.struct(F.dayofmonth("day").alias("d"), F.col("count")))).alias("days")))


def peak_stock(heat: DataFrame) -> DataFrame:
    """Hottest stock per action and hour; ties go to the lowest code."""
    hourly = hourly_heat(heat)
    best = F.min(F.struct((-F.col("count")).alias("neg"), F.col("code")))
    return (hourly.groupBy("action", "hour").agg(best.alias("b"))
            .select("action", "hour", F.col("b.code").alias("code"),
                    (-F.col("b.neg")).alias("count")))


def freshness(heat: DataFrame) -> DataFrame:
    """Newest minute with heat per action."""
    return heat.groupBy("action").agg(F.max("minute").alias("latest"))


def day_to_date(heat: DataFrame, offset_hours: int = BUSINESS_OFFSET_HOURS) -> DataFrame:
    """Running total per action and stock within each business day.

    The window partitions by (action, code, day), so one partition holds at
    most one stock's minutes of one day.
    """
    w = (Window.partitionBy("action", "code", "__day").orderBy("minute")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (heat.withColumn("__day", local_date("minute", offset_hours))
            .withColumn("accum", F.sum("count").over(w))
            .select("action", "code", "minute", "count", "accum"))


def period_delta(series: DataFrame, key: str = "code", bucket: str = "hour",
                 step=None) -> DataFrame:
    """Change per key between a bucket and the one ``step`` before it.

    A side that is missing counts as zero, so a key that disappears gets a
    negative row in the bucket after its last one; buckets later than the
    last bucket of the series are not emitted. Full outer self-join on the
    shifted bucket (``lag`` would miss keys that vanish).
    """
    step = _one_hour() if step is None else step
    cur = series.select(key, bucket, F.col("count").alias("__cur"))
    prev = series.select(key, (F.col(bucket) + step).alias(bucket), F.col("count").alias("__prev"))
    last = series.select(F.max(bucket)).scalar()
    return (cur.join(prev, [key, bucket], "full_outer")
            .where(F.col(bucket) <= last)
            .select(key, bucket, F.coalesce("__cur", F.lit(0)).cast("bigint").alias("count"),
                    (F.coalesce("__cur", F.lit(0)) - F.coalesce("__prev", F.lit(0)))
                    .cast("bigint").alias("delta")))


def strict_delta(series: DataFrame, keys: tuple[str, ...] = ("code",), bucket: str = "hour",
                 step=None) -> DataFrame:
    """Change only where a key has a count in both a bucket and the one before."""
    step = _one_hour() if step is None else step
    cur = series.select(*keys, bucket, F.col("count"))
    prev = series.select(*keys, (F.col(bucket) + step).alias(bucket),
                         F.col("count").alias("previous"))
    return (cur.join(prev, [*keys, bucket])
            .select(*keys, bucket, "previous", "count",
                    (F.col("count") - F.col("previous")).alias("delta")))


def dense_series(heat: DataFrame, start: dt.datetime, end: dt.datetime,
                 action: str = "visit") -> DataFrame:
    """Total heat of ``action`` for every minute of [start, end], zero when quiet."""
    first, last = ts_lit(start), ts_lit(end)
    totals = (heat.where((F.col("action") == action) & F.col("minute").between(first, last))
              .groupBy("minute").agg(F.sum("count").alias("__n")))
    grid = heat.sparkSession.range(1).select(
        F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MINUTE"))).alias("minute"))
    return (grid.join(totals, "minute", "left")
            .select("minute", F.coalesce("__n", F.lit(0)).cast("bigint").alias("count")))


def top_code(heat: DataFrame, action: str = "visit"):
    """Scalar column: the code with the most heat of ``action`` (lowest code on ties)."""
    per_code = (heat.where(F.col("action") == action).groupBy("code")
                .agg(F.sum("count").alias("n")))
    return per_code.select(F.min(F.struct((-F.col("n")).alias("neg"), "code"))["code"]).scalar()


def instrument_series(heat: DataFrame, code, after: dt.datetime, before: dt.datetime,
                      action: str = "visit") -> DataFrame:
    """One stock's minute series strictly between two bounds."""
    code_col = code if not isinstance(code, str) else F.lit(code)
    return (heat.where((F.col("action") == action) & (F.col("code") == code_col)
                       & (F.col("minute") > ts_lit(after)) & (F.col("minute") < ts_lit(before)))
            .select("code", "minute", "count"))


def instrument_totals(heat: DataFrame, day: dt.date,
                      offset_hours: int = BUSINESS_OFFSET_HOURS) -> DataFrame:
    """Total per action and stock over one business day."""
    zone = dt.timezone(dt.timedelta(hours=offset_hours))
    start = dt.datetime(day.year, day.month, day.day, tzinfo=zone)
    end = start + dt.timedelta(days=1)
    return (heat.where((F.col("minute") >= ts_lit(start)) & (F.col("minute") < ts_lit(end)))
            .groupBy("action", "code").agg(F.sum("count").alias("total")))


def active_cells(heat: DataFrame, offset_hours: int = BUSINESS_OFFSET_HOURS) -> DataFrame:
    """Distinct stock-hours with heat per action and business day."""
    cells = heat.select("action", local_date("minute", offset_hours).alias("day"), "code",
                        hour_of("minute").alias("hour")).distinct()
    return cells.groupBy("action", "day").agg(F.count(F.lit(1)).alias("cells"))


def daily_report(heat: DataFrame, offset_hours: int = BUSINESS_OFFSET_HOURS) -> DataFrame:
    """Per business day: search, visit and total, plus a grand-total row (day null)."""
    d = heat.select(local_date("minute", offset_hours).alias("day"), "action", "count")
    s = F.coalesce(F.sum(F.when(F.col("action") == "search", F.col("count"))), F.lit(0))
    v = F.coalesce(F.sum(F.when(F.col("action") == "visit", F.col("count"))), F.lit(0))
    return (d.rollup("day").agg(s.cast("bigint").alias("search"), v.cast("bigint").alias("visit"))
            .withColumn("total", F.col("search") + F.col("visit")))


def heat_messages(heat: DataFrame, offset_hours: int = BUSINESS_OFFSET_HOURS) -> DataFrame:
    """One message per action and minute listing every stock's heat, sorted by code.

    A message holds at most one entry per listed stock, so its size is bounded
    by the stock dimension, not by traffic.
    """
    msgs = (heat.groupBy("action", "minute")
            .agg(F.sort_array(F.collect_list(F.struct(F.col("code"), F.col("count").alias("value"))))
                 .alias("stock")))
    return msgs.select(
        "action", "minute", F.unix_seconds("minute").alias("stamp"),
        F.month(local_date("minute", offset_hours)).alias("month"),
        F.dayofmonth(local_date("minute", offset_hours)).alias("day"),
        local_hour("minute", offset_hours).alias("hour"), "stock")


def serving_rollups(events: DataFrame, as_of: dt.datetime, ttl_hours: int = 50) -> DataFrame:
    """Hourly counters as served at ``as_of``: each expires ``ttl_hours`` after its last write.

    Only events that arrived at or before ``as_of`` count; a counter's last
    write is the latest arrival among them.
    """
    cutoff = ts_lit(as_of)
    counters = (events.where(F.col("arrival") <= cutoff)
                .groupBy("action", "code", hour_of("ts").alias("hour"))
                .agg(F.count(F.lit(1)).alias("count"), F.max("arrival").alias("written")))
    return (counters.withColumn("expires_at", F.col("written") + F.expr(f"INTERVAL {ttl_hours} HOURS"))
            .where(F.col("expires_at") > cutoff)
            .select("action", "code", "hour", "count", "expires_at"))


def daily_heat(heat: DataFrame, action: str = "visit",
               offset_hours: int = BUSINESS_OFFSET_HOURS) -> DataFrame:
    """Heat of one action per stock and business day."""
    return (heat.where(F.col("action") == action)
            .groupBy("code", local_date("minute", offset_hours).alias("day"))
            .agg(F.sum("count").alias("heat")))


def instrument_sectors(instruments: DataFrame) -> DataFrame:
    """(code, kind, sector): industries and concepts split, trimmed, deduplicated."""
    def explode_list(col: str, kind: str) -> DataFrame:
        return (instruments.select("code", F.lit(kind).alias("kind"),
                                   F.explode(F.split(F.coalesce(F.col(col), F.lit("")), ",")).alias("s"))
                .select("code", "kind", F.trim("s").alias("sector"))
                .where(F.col("sector") != ""))
    return explode_list("industries", "industry").unionByName(
        explode_list("concepts", "concept")).distinct()


def attach_sectors(daily: DataFrame, instruments: DataFrame) -> DataFrame:
    """Daily heat with each stock's display name and every industry and concept.

    Stocks without sectors keep one row with kind and sector null.
    """
    names = instruments.select("code", "name")
    return (daily.join(names, "code", "left")
            .join(instrument_sectors(instruments), "code", "left")
            .select("code", "day", "heat", "name", "kind", "sector"))


def day_views(heat: DataFrame, as_of: dt.datetime, offset_hours: int = BUSINESS_OFFSET_HOURS,
              keep_marks_from_hour: int = 22) -> dict[str, DataFrame]:
    """The serving views of one business day, taken at ``as_of``.

    The day roll at midnight is a filter, not a delete: ``today`` is the heat
    of ``as_of``'s business day (so today's tables start empty at midnight),
    ``totals`` its per-minute totals, ``accum`` its running totals per stock,
    ``freshness`` the newest minute per action among minutes from
    ``keep_marks_from_hour`` o'clock of the day before, and ``history`` every
    earlier day, which stays.
    """
    zone = dt.timezone(dt.timedelta(hours=offset_hours))
    local = as_of.astimezone(zone)
    start = dt.datetime(local.year, local.month, local.day, tzinfo=zone)
    marks_from = start - dt.timedelta(hours=24 - keep_marks_from_hour)
    upto = ts_lit(as_of)
    today = heat.where((F.col("minute") >= ts_lit(start)) & (F.col("minute") <= upto))
    return {
        "today": today,
        "totals": bucket_totals(today),
        "accum": day_to_date(today, offset_hours),
        "freshness": freshness(heat.where((F.col("minute") >= ts_lit(marks_from)) & (F.col("minute") <= upto))),
        "history": heat.where(F.col("minute") < ts_lit(start)),
    }
