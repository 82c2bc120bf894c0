"""Tables kept by business day, in which whole days are replaced at once.

New rows of a day go to a folder of their own. When all days of a run are written, one small
file switches readers over to them, so a run that breaks off leaves every day as it was.
Days that a run does not name are neither read nor written.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.sources.tables import read_or_empty

SWITCHES = "day date, attempt string, number long, rows long"


def _current(spark: SparkSession, path: str) -> DataFrame:
    """The newest folder of each day."""
    newest = F.max(F.struct("number", "attempt", "rows")).alias("newest")
    return read_or_empty(spark, f"{path}/switches", SWITCHES).groupBy("day").agg(newest).select("day", "newest.*")


def stored_days(spark: SparkSession, path: str) -> dict[dt.date, int]:
    """The days of the table and their numbers of rows."""
    return {r.day: r.rows for r in _current(spark, path).collect()}


def read_days(spark: SparkSession, path: str, schema: str, days: Iterable[dt.date] | None = None) -> DataFrame:
    """Rows of all days, or of the given ones, with their ``day``; only their files are opened. ``schema`` leaves out the day."""
    wanted = None if days is None else set(days)
    folders = [f"{path}/data/attempt={r.attempt}/day={r.day}" for r in _current(spark, path).collect()
               if r.rows and (wanted is None or r.day in wanted)]
    if not folders:
        return spark.createDataFrame([], f"{schema}, day date")
    return spark.read.schema(f"{schema}, day date, attempt string").option("basePath", f"{path}/data").parquet(*folders).drop("attempt")


def replace_days(rows: DataFrame, path: str, days: Iterable[dt.date]) -> None:
    """Make ``rows`` (with a ``day``) all that the table holds of ``days``; days without rows become empty."""
    spark, attempt = rows.sparkSession, uuid.uuid4().hex
    days = sorted(set(days))
    if not days:
        return
    folder = f"{path}/data/attempt={attempt}"
    rows.where(F.col("day").isin(days)).write.partitionBy("day").parquet(folder)
    written = read_or_empty(spark, folder, "day date").groupBy("day").agg(F.count(F.lit(1)).alias("rows"))
    number = read_or_empty(spark, f"{path}/switches", SWITCHES).agg(F.coalesce(F.max("number"), F.lit(0)) + 1).first()[0]
    named = spark.createDataFrame([(d,) for d in days], "day date").join(written, "day", "left")
    (named.select("day", F.lit(attempt).alias("attempt"), F.lit(number).cast("long").alias("number"), F.coalesce("rows", F.lit(0)).alias("rows"))
     .coalesce(1).write.mode("append").parquet(f"{path}/switches"))
