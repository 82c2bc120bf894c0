"""Message framing for the hit store and the relay export.

Keyed store messages are built with ``concat_ws`` in the JVM. The bulk relay
export compresses fields with zlib, which Spark has no built-in for, so packing
and unpacking run as Arrow-batched pandas UDFs over the standard library.
"""

from __future__ import annotations

import base64
import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEP = "\x01"


def keyed_message(table: str, ttl_days: int, key: Column, value: Column) -> Column:
    """table, expiry in days, key and value joined by the byte 0x01."""
    return F.concat_ws(SEP, F.lit(table), F.lit(str(ttl_days)), key, value)


def hit_value(token: Column, ts: Column, rule_id: Column) -> Column:
    """A hit's stored value: token, epoch milliseconds and rule id joined by tabs."""
    return F.concat_ws("\t", token, F.unix_millis(ts).cast("string"), rule_id.cast("string"))


@F.pandas_udf(T.StringType())
def _deflate_b64(text: pd.Series) -> pd.Series:
    return text.map(lambda s: None if s is None else
                    base64.b64encode(zlib.compress(s.encode("utf-8"))).decode("ascii"))


def _inflate(s):
    if s is None:
        return None
    try:
        return zlib.decompress(base64.b64decode(s, validate=True)).decode("utf-8")
    except (ValueError, zlib.error, UnicodeDecodeError):
        return None


@F.pandas_udf(T.StringType())
def _inflate_b64(payload: pd.Series) -> pd.Series:
    return payload.map(_inflate)


def pack(fields: list[Column], keyword: Column, id_: Column) -> Column:
    """Envelope: JSON {id, value} with value = zlib+base64 of the tab-joined fields,
    then a tab and the keyword. A null field is packed as an empty one, so the
    field count never changes."""
    value = _deflate_b64(F.concat_ws("\t", *[F.coalesce(f, F.lit("")) for f in fields]))
    body = F.to_json(F.struct(id_.alias("id"), value.alias("value")))
    return F.concat(body, F.lit("\t"), F.coalesce(keyword, F.lit("")))


ENVELOPE_SCHEMA = "id int, value string"


def unpack(envelope: Column, n_fields: int) -> Column:
    """The packed fields plus the keyword as an array, or null when undecodable."""
    idx = F.instr(envelope, "\t")
    body = F.when(idx > 0, F.substring(envelope, F.lit(1), idx - 1))
    keyword = F.when(idx > 0, F.expr("substring(__env, instr(__env, '\t') + 1)"))
    parsed = F.from_json(body, ENVELOPE_SCHEMA)
    text = _inflate_b64(parsed["value"])
    fields = F.split(text, "\t", -1)
    ok = text.isNotNull() & (F.size(fields) == n_fields)
    return F.when(ok, F.concat(fields, F.array(keyword)))


def unpack_frame(df: DataFrame, envelope: str, n_fields: int) -> DataFrame:
    """Add ``fields`` (array) and ``ok``; rows that fail to decode have ok false."""
    d = df.withColumn("__env", F.col(envelope))
    out = d.withColumn("fields", unpack(F.col("__env"), n_fields)).drop("__env")
    return out.withColumn("ok", F.col("fields").isNotNull())
