"""Readers of landed logs, lookup files and periods of date-partitioned tables.

Text logs are read with ``spark.read.text`` and split in the JVM; lookup files
(rules, host lists, watch lists, stop words, dictionaries) are small text or
tab-separated files whose first line may begin with a byte-order mark.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerpulse.functions.timecols import ts_lit
from tickerpulse.sources.tables import SCHEMAS

# Field separators of the landed text layouts.
LAYOUT_SEPARATORS = {"tab": "\t", "space": " ", "whitespace": r"\s+"}
BOM = "﻿"


def split_fields(line: Column, layout: str = "tab") -> Column:
    """Fields of a line, trailing empty fields kept."""
    return F.split(line, LAYOUT_SEPARATORS[layout], -1)


def read_logs(spark: SparkSession, paths: str | Sequence[str], layout: str = "tab") -> DataFrame:
    """(line, fields, n_fields) for every line of one or more text paths."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    lines = spark.read.text(paths)
    return (lines.select(F.col("value").alias("line"))
            .withColumn("fields", split_fields(F.col("line"), layout))
            .withColumn("n_fields", F.size("fields").cast("int")))


def read_orc_logs(spark: SparkSession, path: str, url_column: str | None = None) -> DataFrame:
    """ORC click logs with their URL column exposed as ``url`` (the first column by default)."""
    df = spark.read.orc(path)
    first = url_column or df.columns[0]
    return df.withColumn("url", F.col(first).cast("string"))


def strip_bom(c: Column) -> Column:
    """Remove a leading byte-order mark."""
    return F.regexp_replace(c, r"^\x{FEFF}", "")


def load_lookup(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """A lookup file as a table.

    ``rules``: one pattern per line, numbered from 1 in file order (the
    order is the rule order; the file is small and read as one partition).
    ``hosts``: label and host separated by white space (host is field 2).
    ``codes`` and ``stop``: one value per line. ``dict``: name, tab, members.
    """
    raw = spark.read.text(path).select(F.trim(strip_bom(F.col("value"))).alias("v")).where(F.col("v") != "")
    if kind == "rules":
        return (raw.coalesce(1).select(
            (F.monotonically_increasing_id() + 1).cast("int").alias("rule_id"), F.col("v").alias("pattern")))
    if kind == "hosts":
        f = F.split(F.col("v"), r"\s+", -1)
        return raw.select(F.get(f, 0).alias("label"), F.get(f, 1).alias("host")).where(F.col("host").isNotNull())
    if kind in ("codes", "stop"):
        return raw.select(F.col("v").alias("value")).distinct()
    if kind == "dict":
        f = F.split(F.col("v"), "\t", -1)
        return raw.select(F.get(f, 0).alias("name"), F.get(f, 1).alias("members"))
    raise ValueError(f"unknown lookup kind: {kind}")


def scan_time_range(df: DataFrame, start: dt.datetime, end: dt.datetime, ts: str = "ts",
                    day: str | None = None, offset_hours: int = 8) -> DataFrame:
    """Rows written in [start, end); with a date partition column, days outside are pruned too."""
    out = df.where((F.col(ts) >= ts_lit(start)) & (F.col(ts) < ts_lit(end)))
    if day is not None:
        zone = dt.timezone(dt.timedelta(hours=offset_hours))
        first = start.astimezone(zone).date()
        last = (end - dt.timedelta(microseconds=1)).astimezone(zone).date()
        out = out.where(F.col(day).between(F.lit(first), F.lit(last)))
    return out


def read_period(spark: SparkSession, root: str, first: dt.date, last: dt.date, day: str = "day",
                fmt: str = "parquet") -> DataFrame:
    """Days ``first``..``last`` of a table partitioned by ``day``.

    One read of the table root with a partition filter: Spark lists the day
    folders and reads only those in range; days that never landed are simply
    absent, and each day is read once.
    """
    return spark.read.format(fmt).load(root).where(F.col(day).between(F.lit(first), F.lit(last)))


def read_listed(spark: SparkSession, folder: str, names: Iterable[str], schema: T.StructType) -> tuple[DataFrame, list[str]]:
    """Rows of the Parquet files or folders ``names`` in ``folder``, with their ``name``, and the names that exist.

    A pattern of all names is looked up in the folder first, so a missing one stops nothing,
    one listed twice is read once, and no other file is opened. Names hold none of ``{}[]*?``.
    """
    names = sorted(set(names))
    pattern = f"{folder.rstrip('/')}/{{{','.join(re.sub(r'([^A-Za-z0-9_. -])', r'\\\1', n) for n in names)}}}"
    jvm, conf = spark._jvm, spark._jsparkSession.sessionState().newHadoopConf()
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    found = [f.getPath() for f in path.getFileSystem(conf).globStatus(path) or []]
    rows = spark.read.schema(schema)
    if not found:
        return spark.createDataFrame([], schema).withColumn("name", F.lit(None).cast("string")), []
    parent = found[0].getParent().toUri().getRawPath().rstrip("/")
    place = F.regexp_extract("_metadata.file_path", re.escape(parent) + "/([^/]+)", 1)
    # ``basePath`` is not given: every listed folder is a table of its own.
    return (rows.option("recursiveFileLookup", "true").parquet(*(f.toString() for f in found)).withColumn("name", F.url_decode(place)),
            [f.getName() for f in found])


def read_bus(spark: SparkSession, source: str, topics: str | None = None,
             options: dict[str, str] | None = None) -> DataFrame:
    """Messages of the click feed as a stream: offset, partition, arrival and line.

    ``source`` is ``kafka`` (needs the Kafka connector on the classpath; ``topics`` are
    subscribed) or a folder of landed relay lines. Both give the same columns, so a job
    does not know which one feeds it. ``options`` go to the reader. Where reading starts
    matters for a new checkpoint only; after that it resumes behind the last batch.
    """
    options = options or {}
    if source != "kafka":
        return spark.readStream.schema(SCHEMAS["relay_lines"]).options(**options).parquet(source)
    messages = (spark.readStream.format("kafka").option("subscribe", topics)
                .options(**({"startingOffsets": "latest"} | options)).load())
    return messages.select("offset", "partition", F.col("timestamp").alias("arrival"),
                           F.col("value").cast("string").alias("line"))
