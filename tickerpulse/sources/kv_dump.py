"""Hits recovered from landed exports of the hit store, and the audit of their numbers.

Hits are numbered from 1 within each event second, so a missing number is a hit that the
collector never fetched. A hit's value is its token, epoch milliseconds and rule id, joined
by tabs. Three layouts exist:

* ``base64`` and ``plain``: JSON with the value in ``result.value``. The key asked for is the
  second (``yyyyMMddHHmmss``), in plain records ``_no_``, then the number.
* ``fixed``: 24 characters of label, the second, the number in five digits, then the value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions.timecols import epoch_millis
from tickerpulse.operators import ingest

JSON_SCHEMA = "array<struct<result:struct<value:string>>>"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _digits(c: Column) -> Column:
    return F.when(c.rlike(r"^[0-9]+\z"), c)


def decode_exports(exports: DataFrame) -> DataFrame:
    """The records with ``second``, ``seq``, ``token``, ``ts``, ``rule_id`` and whether they hold a whole hit (``ok``)."""
    layout, key, body = F.col("layout"), F.col("key"), F.col("body")
    # inside brackets, text after the document makes it invalid too
    documents = F.from_json(F.concat(F.lit("["), body, F.lit("]")), JSON_SCHEMA, STRICT_JSON)
    raw = F.when(F.size(documents) == 1, F.get(documents, F.lit(0))["result"]["value"])
    value = (F.when(layout == "base64", F.try_validate_utf8(F.try_to_binary(raw, F.lit("base64")).cast("string")))
             .when(layout == "plain", raw).when(layout == "fixed", F.substring(body, 44, 1 << 30)))
    stamp = F.when(layout == "fixed", F.substring(body, 25, 19)).when(layout == "plain", F.regexp_replace(
        key, r"^(.{14})_no_", "$1")).otherwise(key)
    marked = (layout != "plain") | (F.substring(key, 15, 4) == "_no_")
    parts = F.split(value, "\t", -1)
    out = exports.select("export_id", "layout", "key", "body", _digits(F.substring(stamp, 1, 14)).alias("second"),
                         _digits(F.substring(stamp, 15, 1 << 30)).try_cast("bigint").alias("seq"),
                         F.get(parts, F.lit(0)).alias("token"), epoch_millis(_digits(F.get(parts, F.lit(1)))).alias("ts"),
                         _digits(F.get(parts, F.lit(2))).try_cast("int").alias("rule_id"),
                         (marked & (F.size(parts) == 3)).alias("whole"))
    ok = (F.col("whole") & (F.length("second") == 14) & (F.col("seq") > 0) & F.col("ts").isNotNull()
          & F.col("rule_id").isNotNull())
    return out.withColumn("ok", F.coalesce(ok, F.lit(False))).drop("whole")


def recovered_hits(decoded: DataFrame) -> DataFrame:
    """One hit per second and number: that of the lowest ``export_id`` where a hit landed more than once."""
    first = F.min(F.struct("export_id", "token", "ts", "rule_id")).alias("hit")
    return decoded.where("ok").groupBy("second", "seq").agg(first).select(
        "second", "seq", "hit.token", "hit.ts", "hit.rule_id")


def with_missing_before(hits: DataFrame, range_bits: int = 20) -> DataFrame:
    """Add ``missing_before``: absent numbers between a hit and the one before it in its second.

    Numbers are compared within ranges of 2^range_bits, and across ranges by the highest
    number of each, so one crowded second is spread over several tasks.
    """
    h = hits.withColumn("range", F.shiftright("seq", range_bits))
    tops = h.groupBy("second", "range").agg(F.max("seq").alias("top"))
    below = tops.select("second", "range", F.lag("top", 1, 0).over(Window.partitionBy("second").orderBy("range")).alias("below"))
    before = F.lag("seq").over(Window.partitionBy("second", "range").orderBy("seq"))
    return (h.withColumn("before", before).join(below, ["second", "range"])
            .select(*hits.columns, (F.col("seq") - F.coalesce("before", "below") - 1).alias("missing_before")))


def audit(hits: DataFrame, gave_up_after: int = 20) -> DataFrame:
    """Per event second: hits received versus the span of their numbers, and the longest gap."""
    a = ingest.sequence_audit(hits.select(F.col("second").alias("partition"), F.col("seq").alias("offset")), gave_up_after)
    return a.withColumnRenamed("partition", "second")
