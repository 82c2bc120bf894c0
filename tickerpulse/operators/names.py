"""Stock names over time: dated versions of the stock dimension, and tokens resolved by the names of their day.

A stock that is renamed keeps its heat: searches for the old name count for it while the
old name was valid, and later for whoever carries that name then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.operators.resolve import INDEX_CODES, alias_rows, listed, token_key, token_shape

NAMES = ("name_encoded", "short_spelling", "long_name")
HISTORY = "code string, name_encoded string, short_spelling string, long_name string, valid_from timestamp, valid_until timestamp"


def reload_names(history: DataFrame, instruments: DataFrame, at: Column) -> DataFrame:
    """The name history after reading the stock dimension anew at ``at``.

    Only stocks whose names changed, and new ones, get a version from then on. The versions
    of changed and of vanished stocks end there; all others stay as they are. ``history`` has
    the columns of ``HISTORY``; ``valid_until`` is null for names still in use. Reloading the
    same dimension changes nothing.
    """
    now = instruments.select("code", F.struct(*NAMES).alias("new")).dropDuplicates(["code"])
    in_use = F.col("valid_until").isNull()
    both = history.where(in_use).join(now, "code", "full_outer")
    old = F.struct(*NAMES)
    unchanged = F.col("valid_from").isNotNull() & F.col("new").isNotNull() & old.eqNullSafe(F.col("new"))
    columns = ["code", *NAMES, "valid_from", "valid_until"]
    kept = both.where(F.col("valid_from").isNotNull()).withColumn("valid_until", F.when(~unchanged, at)).select(*columns)
    begun = both.where(F.col("new").isNotNull() & ~unchanged).select(
        "code", "new.*", at.alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_until"))
    return history.where(~in_use).select(*columns).unionByName(kept).unionByName(begun)


def dated_lookup(history: DataFrame, exclude: tuple[str, ...] = INDEX_CODES) -> DataFrame:
    """(shape, key, since, until, code): which stock a key means, from when until when.

    The times of one key never overlap. They are cut wherever a stock takes or loses the
    name, and each piece goes to the best stock that has it then, as ``exact_lookup`` ranks.
    """
    forever = F.lit("9999-01-01").cast("timestamp")
    rows = alias_rows(listed(history, exclude), "valid_from", F.coalesce("valid_until", forever).alias("valid_until"))
    cuts = rows.groupBy("shape", "key").agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list(F.array("valid_from", "valid_until"))))).alias("cuts"))
    pieces = cuts.select("shape", "key", "cuts", F.posexplode(F.slice("cuts", 1, F.size("cuts") - 1)).alias("at", "since")).select(
        "shape", "key", "since", F.get("cuts", F.col("at") + 1).alias("until"))
    holders = pieces.join(rows, ["shape", "key"]).where((F.col("valid_from") <= F.col("since")) & (F.col("valid_until") >= F.col("until")))
    return (holders.groupBy("shape", "key", "since", "until").agg(F.max(F.struct("p", "code")).alias("best"))
            .select("shape", "key", "since", "until", F.col("best.code").alias("code")))


def resolve_dated(hits: DataFrame, history: DataFrame, token: str = "token", exclude: tuple[str, ...] = INDEX_CODES) -> DataFrame:
    """Add ``code`` to every hit whose token names a stock at the hit's ``ts``; drop the others."""
    lookup = dated_lookup(history, exclude).withColumnRenamed("code", "__code")
    same = (token_shape(F.col(token)) == F.col("shape")) & (token_key(F.col(token)) == F.col("key"))
    then = (F.col("ts") >= F.col("since")) & (F.col("ts") < F.col("until"))
    return hits.join(lookup, same & then).select(*hits.columns, F.col("__code").alias("code"))
