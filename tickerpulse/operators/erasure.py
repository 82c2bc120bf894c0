"""Erasing subscribers from stored tables, day by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.operators import day_store


def erase_subscribers(spark: SparkSession, path: str, schema: str, subscriber: Column, requests: DataFrame) -> DataFrame:
    """Remove all rows of the subscribers in ``requests`` (ad) from a table kept by day (``day_store``).

    ``subscriber`` gives a row's subscriber; ids are compared exactly. Days without one of
    them are read but not rewritten, and a run that breaks off changes nothing. Returns
    rows_before, erased and rows_left for each day; a second run erases nothing.
    """
    before = day_store.stored_days(spark, path)
    asked = requests.select(F.col("ad").alias("__asked")).where(F.col("__asked").isNotNull()).distinct()
    rows = day_store.read_days(spark, path, schema)
    hit = [r.day for r in rows.join(asked, subscriber == F.col("__asked"), "left_semi").select("day").distinct().collect()]
    kept = day_store.read_days(spark, path, schema, hit).join(asked, subscriber == F.col("__asked"), "left_anti")
    day_store.replace_days(kept, path, hit)
    left = day_store.stored_days(spark, path)
    return spark.createDataFrame([(d, n, n - left[d], left[d]) for d, n in before.items() if n],
                                 "day date, rows_before long, erased long, rows_left long")
