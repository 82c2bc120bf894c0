"""Small feed operators: unions of regional feeds, listed-code filters,
oversize and future-hit filters, generic row validation and chunked publishing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions.timecols import minute_of


def union_feeds(feeds: Mapping[str, DataFrame], column: str = "region") -> DataFrame:
    """Concatenate regional feeds, keeping duplicates, each tagged with its region."""
    out = None
    for region, df in feeds.items():
        tagged = df.withColumn(column, F.lit(region))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("no feeds")
    return out


def keep_listed(rows: DataFrame, codes: DataFrame, column: str = "code", code_column: str = "code") -> DataFrame:
    """Rows whose code is in a code list (a stock list or a watch list)."""
    keys = codes.select(F.col(code_column).alias("__c")).distinct()
    return rows.join(keys, F.col(column) == F.col("__c"), "left_semi")


def drop_oversize(rows: DataFrame, column: str, limit: int, unit: str = "chars") -> DataFrame:
    """Drop rows whose value is longer than ``limit`` characters (or UTF-8 bytes)."""
    size = F.length(column) if unit == "chars" else F.octet_length(column)
    return rows.where(F.col(column).isNull() | (size <= limit))


def drop_future(hits: DataFrame, as_of: Column | None = None, actions: Sequence[str] = ("search",),
                ts: str = "ts", arrival: str = "arrival") -> DataFrame:
    """Drop hits of ``actions`` whose minute is later than the batch time.

    The batch time is ``as_of`` or, by default, the minute each row arrived.
    """
    limit = minute_of(arrival) if as_of is None else as_of
    future = F.col("action").isin(*actions) & (minute_of(ts) > limit)
    return hits.where(~future)


def validate_rows(lines: DataFrame, line: str = "line", sep: str = "\t", exact: int | None = None,
                  at_least: int | None = None, numeric: Sequence[int] = ()) -> DataFrame:
    """Split lines and name the first failing check in ``reason`` (null when valid).

    Checks: ``field_count`` (exactly ``exact`` or at least ``at_least``
    fields, trailing empty fields counted), then ``not_numeric`` for any of
    the 1-based ``numeric`` fields that is not all digits.
    """
    parts = F.split(F.col(line), sep, -1)
    n = F.size(parts)
    reason = F.lit(None).cast("string")
    checks = []
    if exact is not None:
        checks.append((n != exact, "field_count"))
    if at_least is not None:
        checks.append((n < at_least, "field_count"))
    for i in numeric:
        f = F.get(parts, i - 1)
        checks.append((f.isNull() | ~f.rlike("^[0-9]+$"), "not_numeric"))
    for cond, name in reversed(checks):
        reason = F.when(cond, F.lit(name)).otherwise(reason)
    return lines.withColumn("fields", parts).withColumn("reason", reason)


def publish_heat(messages: DataFrame, chunk: int | None = None) -> DataFrame:
    """Heat messages as JSON text, optionally split into slices of ``chunk`` stocks."""
    def body(stock: Column) -> Column:
        return F.to_json(F.struct(F.col("action").alias("stock_type"), "stamp", "month", "day", "hour",
                                  stock.alias("stock")))
    if chunk is None:
        return messages.select("action", "minute", body(F.col("stock")).alias("value"))
    n = F.ceil(F.size("stock") / F.lit(chunk)).cast("int")
    parts = F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.slice("stock", i * chunk + 1, chunk))
    return (messages.select("action", "minute", "stamp", "month", "day", "hour",
                            F.posexplode(parts).alias("part", "slice"))
            .select("action", "minute", "part", body(F.col("slice")).alias("value")))
