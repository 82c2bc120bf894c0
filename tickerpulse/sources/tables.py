"""Declared schemas and readers for the input tables.

Every table is read with an explicit schema so that a batch job and its
streaming twin see the same types, and so that a column projection reaches the
Parquet scan (``ReadSchema``) instead of reading whole files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()

SCHEMAS: dict[str, T.StructType] = {
    "click_log": T.StructType([
        T.StructField("ad", S), T.StructField("ts", TS), T.StructField("host", S),
        T.StructField("uri", S), T.StructField("referrer", S), T.StructField("srcip", S),
        T.StructField("dstip", S), T.StructField("ua", S), T.StructField("cookie", S),
        T.StructField("accept", S), T.StructField("keyword", S), T.StructField("extra", S),
        T.StructField("arrival", TS),
    ]),
    "relay_lines": T.StructType([
        T.StructField("offset", T.LongType()), T.StructField("partition", T.IntegerType()),
        T.StructField("arrival", TS), T.StructField("line", S),
    ]),
    "scored_hits": T.StructType([
        T.StructField("minute", S), T.StructField("ad", S), T.StructField("token", S),
        T.StructField("ts", TS), T.StructField("rule_id", T.IntegerType()),
        T.StructField("level", T.IntegerType()), T.StructField("count", T.LongType()),
        T.StructField("ua", S), T.StructField("host", S), T.StructField("url", S),
    ]),
    "kv_exports": T.StructType([
        T.StructField("export_id", T.LongType()), T.StructField("layout", S),
        T.StructField("key", S), T.StructField("body", S),
    ]),
    "page_snapshots": T.StructType([
        T.StructField("snapshot", S), T.StructField("ts", TS), T.StructField("url", S),
        T.StructField("content", S),
    ]),
    "news_articles": T.StructType([
        T.StructField("url", S), T.StructField("ts", TS), T.StructField("title", S),
        T.StructField("content", T.BinaryType()),
    ]),
    "news_tags": T.StructType([
        T.StructField("url", S), T.StructField("stocks", S), T.StructField("industries", S),
        T.StructField("sections", S), T.StructField("tag_table", T.IntegerType()),
    ]),
    "top_news": T.StructType([
        T.StructField("date", T.DateType()), T.StructField("url", S), T.StructField("title", S),
        T.StructField("sentiment", S), T.StructField("heat", T.IntegerType()),
        T.StructField("code", S),
    ]),
    "instruments": T.StructType([
        T.StructField("code", S), T.StructField("name_encoded", S),
        T.StructField("short_spelling", S), T.StructField("long_name", S),
        T.StructField("name", S), T.StructField("industries", S), T.StructField("concepts", S),
    ]),
    "url_rules": T.StructType([
        T.StructField("rule_id", T.IntegerType()), T.StructField("action", S),
        T.StructField("pattern", S),
    ]),
    "allowed_hosts": T.StructType([T.StructField("label", S), T.StructField("host", S)]),
    "entity_dict": T.StructType([
        T.StructField("kind", S), T.StructField("name", S), T.StructField("members", S),
    ]),
    "daily_quotes": T.StructType([
        T.StructField("date", T.DateType()), T.StructField("code", S),
        T.StructField("change", T.DoubleType()), T.StructField("volume", T.DoubleType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    """Path of a table's Parquet dataset in a folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """The same table for a streaming reader, which takes a single file only where a pattern names it."""
    return f"{root.rstrip('/')}/{{{name}}}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table from a folder of ``<name>.parquet`` datasets."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, path: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landing folder (or one Parquet dataset) of a table as a stream.

    The schema is declared, never inferred, as a file stream requires.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet folder that a job writes itself; no rows before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
