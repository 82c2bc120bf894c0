"""Named heat jobs over a folder of input tables.

Each function takes a SparkSession and the folder holding the tables and
returns the job's result as a DataFrame (nothing is collected).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.functions.timecols import local_date, minute_of, ts_lit
from tickerpulse.operators import heat, heat_store, names, resolve
from tickerpulse.plans.common import hits, minute_heat, resolved_clicks, table, utc8
from tickerpulse.session import materialize, new_run_dir


def minute_heat_job(spark: SparkSession, root: str) -> DataFrame:
    """Searches and visits per listed stock per event-time minute."""
    return minute_heat(spark, root)


def dated_name_heat(spark: SparkSession, root: str, history: DataFrame) -> DataFrame:
    """Searches and visits per stock and business day, resolved by the names valid at each click (``operators.names``)."""
    found = names.resolve_dated(hits(spark, root, max_token_chars=None).select("ts", "action", "token"), history)
    return found.groupBy("action", "code", local_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("count"))


def instrument_aliases_job(spark: SparkSession, root: str) -> DataFrame:
    """The alias lookup built from the stock dimension."""
    return resolve.instrument_aliases(table(spark, root, "instruments"))


def bucket_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Total heat over all stocks per action and minute."""
    return heat.bucket_totals(minute_heat(spark, root))


def month_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily heat per action, month and stock as a day-of-month map."""
    return heat.month_matrix(minute_heat(spark, root))


def peak_stock_job(spark: SparkSession, root: str) -> DataFrame:
    """Hottest stock per action and hour."""
    return heat.peak_stock(minute_heat(spark, root))


def freshness_job(spark: SparkSession, root: str) -> DataFrame:
    """Newest minute with heat per action."""
    return heat.freshness(minute_heat(spark, root))


def day_to_date_job(spark: SparkSession, root: str) -> DataFrame:
    """Running heat per stock within each business day."""
    return heat.day_to_date(minute_heat(spark, root))


def visit_hours(spark: SparkSession, root: str) -> DataFrame:
    """Visit heat per code and hour, materialised because deltas read it several times."""
    return materialize(heat.hourly_heat(minute_heat(spark, root), "visit").select("code", "hour", "count"))


def period_delta_job(spark: SparkSession, root: str) -> DataFrame:
    """Hour-over-hour change of visit heat per stock, missing hours counting as zero."""
    return heat.period_delta(visit_hours(spark, root))


def strict_delta_job(spark: SparkSession, root: str) -> DataFrame:
    """Hour-over-hour change of visit heat where both hours have heat."""
    return heat.strict_delta(visit_hours(spark, root))


def dense_series_job(spark: SparkSession, root: str, start: dt.datetime | None = None,
                     end: dt.datetime | None = None) -> DataFrame:
    """Visit heat for every minute of a range, zero for quiet minutes."""
    start = start or utc8(2025, 3, 4, 9, 0)
    end = end or utc8(2025, 3, 4, 15, 0)
    h = minute_heat(spark, root, ts_from=start, ts_until=end + dt.timedelta(minutes=1))
    return heat.dense_series(h, start, end)


def instrument_series_job(spark: SparkSession, root: str, code: str | None = None,
                          after: dt.datetime | None = None,
                          before: dt.datetime | None = None) -> DataFrame:
    """One stock's visit series; by default the stock with the most visit heat."""
    after, before = after or utc8(2025, 3, 4), before or utc8(2025, 3, 5)
    chosen = code if code is not None else heat.top_code(minute_heat(spark, root), "visit")
    # The series itself needs only the clicks between the bounds.
    h = minute_heat(spark, root, ts_from=after, ts_until=before)
    return heat.instrument_series(h, chosen, after, before)


def instrument_totals_job(spark: SparkSession, root: str, day: dt.date = dt.date(2025, 3, 5)) -> DataFrame:
    """Heat per action and stock over one business day (only that day's clicks are read)."""
    start = utc8(day.year, day.month, day.day)
    h = minute_heat(spark, root, ts_from=start, ts_until=start + dt.timedelta(days=1))
    return heat.instrument_totals(h, day)


def active_cells_job(spark: SparkSession, root: str) -> DataFrame:
    """Stock-hours with heat per action and business day."""
    return heat.active_cells(minute_heat(spark, root))


def daily_heat_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Search, visit and total heat per business day, with a grand total."""
    return heat.daily_report(minute_heat(spark, root))


def heat_messages_job(spark: SparkSession, root: str) -> DataFrame:
    """One message per action and minute listing every stock's heat."""
    return heat.heat_messages(minute_heat(spark, root))


def serving_rollups_job(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Hourly serving counters still alive at the as-of time."""
    as_of = as_of or utc8(2025, 3, 16)
    return heat.serving_rollups(resolved_clicks(spark, root, arrived_by=as_of), as_of)


def attach_sectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily visit heat with each stock's name, industries and concepts."""
    daily = heat.daily_heat(minute_heat(spark, root), "visit")
    return heat.attach_sectors(daily, table(spark, root, "instruments"))


def merge_counts_job(spark: SparkSession, root: str, split: dt.datetime | None = None) -> DataFrame:
    """Heat of early arrivals stored as a table, and that of later ones added to it in place."""
    split = split or utc8(2025, 3, 10)
    ev = resolved_clicks(spark, root)
    by_side = materialize(ev.groupBy("action", "code", minute_of("ts").alias("minute"),
                                     (F.col("arrival") < ts_lit(split)).alias("early"))
                          .agg(F.count(F.lit(1)).alias("count")))
    path = f"{new_run_dir(spark, 'merge_counts')}/heat"
    heat_store.add_batch(by_side.where("early"), path, 0)
    heat_store.add_batch(by_side.where("not early"), path, 1)
    return heat_store.read_heat(spark, path).drop("day")
