"""Token to stock resolution.

Two lookups turn a captured URL token into listed stock codes:

* exact (``resolve_exact``): the token's whole shape picks one alias kind —
  a six-digit code, a percent-encoded name, or a spelling (short spelling
  first, then the long name). At most one stock per token.
* fuzzy (``resolve_fuzzy``): the older lookup, where a search token counts
  for every stock whose alias *contains* it. It is evaluated as an equi-join
  on a fixed-length gram of the token against a gram index of the aliases,
  followed by an exact ``contains`` check, so it never forms token x alias
  pairs that do not share that gram.

Both lookup tables derive from the stock dimension, whose size is bounded by
the number of listed instruments, so Spark's size-checked broadcast applies
(and falls back to a shuffle join if the dimension ever outgrows it).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Code of the market index, which is in the stock dimension but is not a stock.
INDEX_CODES = ("000001",)

SIX_DIGITS = r"^[0-9]{6}$"
ENCODED_SHAPE = r"^[A-Za-z0-9_*]*%"
SPELLING_SHAPE = r"^[A-Za-z*]+$"


def listed(instruments: DataFrame, exclude: tuple[str, ...] = INDEX_CODES) -> DataFrame:
    """Instrument rows of listed stocks (the index code removed)."""
    return instruments.where(~F.col("code").isin(*exclude))


def listed_codes(instruments: DataFrame, exclude: tuple[str, ...] = INDEX_CODES) -> DataFrame:
    """Distinct codes of listed stocks."""
    return listed(instruments, exclude).select("code").distinct()


def _usable(c: Column) -> Column:
    return c.isNotNull() & (c != "") & (c != "0")


def instrument_aliases(instruments: DataFrame,
                       exclude: tuple[str, ...] = INDEX_CODES) -> DataFrame:
    """One row per (kind, alias) with the code it resolves to.

    Kinds: ``code``, ``encoded`` (name_encoded as is), ``short`` and ``long``
    (trimmed, upper-cased). Null, empty and ``'0'`` values give no alias; a
    shared alias resolves to the highest code.
    """
    inst = listed(instruments, exclude)
    parts = [
        inst.select(F.lit("code").alias("kind"), F.col("code").alias("alias"), "code"),
        inst.select(F.lit("encoded").alias("kind"), F.col("name_encoded").alias("alias"), "code"),
        inst.select(F.lit("short").alias("kind"),
                    F.upper(F.trim("short_spelling")).alias("alias"), "code"),
        inst.select(F.lit("long").alias("kind"),
                    F.upper(F.trim("long_name")).alias("alias"), "code"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (out.where(_usable(F.col("alias")))
            .groupBy("kind", "alias").agg(F.max("code").alias("code")))


def alias_rows(inst: DataFrame, *columns: Column | str) -> DataFrame:
    """(shape, key, p, code) for every name of every stock, with further ``columns``; the highest ``p`` goes first."""
    rows = F.explode(F.array(
        F.struct(F.lit("code").alias("shape"), F.col("code").alias("key"), F.lit(1).alias("p")),
        F.struct(F.lit("encoded").alias("shape"), F.col("name_encoded").alias("key"), F.lit(1).alias("p")),
        F.struct(F.lit("spelling").alias("shape"), F.upper(F.trim("short_spelling")).alias("key"),
                 F.lit(1).alias("p")),
        F.struct(F.lit("spelling").alias("shape"), F.upper(F.trim("long_name")).alias("key"),
                 F.lit(0).alias("p"))))
    return (inst.select("code", *columns, rows.alias("a")).select("a.*", "code", *inst.select(*columns).columns)
            .where(_usable(F.col("key"))))


def exact_lookup(instruments: DataFrame, exclude: tuple[str, ...] = INDEX_CODES) -> DataFrame:
    """Lookup keyed by (shape, key) with shapes ``code``, ``encoded`` and ``spelling``.

    A spelling resolves by short spelling first and by long name only when no
    short spelling equals it; within a kind the highest code wins. Built in
    one pass: all alias rows, then one aggregation on (shape, key).
    """
    return (alias_rows(listed(instruments, exclude)).groupBy("shape", "key").agg(F.max(F.struct("p", "code")).alias("best"))
            .select("shape", "key", F.col("best.code").alias("code")))


def token_shape(token: Column) -> Column:
    """Which alias kind a token's whole shape asks for, or null."""
    return (F.when(token.rlike(SIX_DIGITS), F.lit("code"))
            .when(token.rlike(ENCODED_SHAPE), F.lit("encoded"))
            .when(token.rlike(SPELLING_SHAPE), F.lit("spelling")))


def token_key(token: Column) -> Column:
    """The lookup key of a token: upper-cased when it is a spelling, else as is."""
    return F.when(token.rlike(SPELLING_SHAPE), F.upper(token)).otherwise(token)


def resolve_exact(hits: DataFrame, instruments: DataFrame, token: str = "token",
                  exclude: tuple[str, ...] = INDEX_CODES) -> DataFrame:
    """Add ``code`` to every hit whose token resolves; drop the others."""
    lookup = exact_lookup(instruments, exclude)
    t = F.col(token)
    keyed = hits.withColumn("__shape", token_shape(t)).withColumn("__key", token_key(t))
    return (keyed.join(lookup, (keyed["__shape"] == lookup["shape"]) & (keyed["__key"] == lookup["key"]))
            .drop("__shape", "__key", "shape", "key"))


# ---------------------------------------------------------------- fuzzy lookup

# Minimum token lengths and gram lengths of the fuzzy lookup per token family.
FUZZY_MIN_LENGTH = 4
DIGIT_MIN_LENGTH = 6
MIN_PERCENT_SIGNS = 8
GRAM = {"digit": 6, "percent": 8, "letter": 4}


def _fuzzy_family(token: Column) -> Column:
    first = F.substring(token, 1, 1)
    return (F.when(F.length(token) < FUZZY_MIN_LENGTH, F.lit(None))
            .when(first.rlike("^[0-9]$") & (F.length(token) >= DIGIT_MIN_LENGTH), F.lit("digit"))
            .when((first == "%") & ((F.length(token) - F.length(F.replace(token, F.lit("%"), F.lit(""))))
                                    >= MIN_PERCENT_SIGNS), F.lit("percent"))
            .when(first.rlike("^[A-Za-z]$"), F.lit("letter")))


def _fuzzy_needle(token: Column, family: Column) -> Column:
    return (F.when(family == "percent", F.upper(token))
            .when(family == "letter", F.lower(token))
            .otherwise(token))


def fuzzy_index(instruments: DataFrame, exclude: tuple[str, ...] = INDEX_CODES) -> DataFrame:
    """(family, gram, alias, code): every gram of every alias, by family.

    Aliases: codes (digit tokens), name_encoded (percent tokens) and
    lower-cased trimmed short spellings (letter tokens). Its size is bounded
    by the dimension times the alias length.
    """
    inst = listed(instruments, exclude)
    sources = [("digit", F.col("code")), ("percent", F.col("name_encoded")),
               ("letter", F.lower(F.trim("short_spelling")))]
    out = None
    for family, alias in sources:
        g = GRAM[family]
        part = (inst.select(F.lit(family).alias("family"), alias.alias("alias"), "code")
                .where(F.col("alias").isNotNull() & (F.length("alias") >= g))
                .withColumn("start", F.explode(F.sequence(F.lit(1), F.length("alias") - g + 1)))
                .select("family", F.substring("alias", F.col("start"), F.lit(g)).alias("gram"),
                        "alias", "code")
                .distinct())
        out = part if out is None else out.unionByName(part)
    return out


def resolve_fuzzy(hits: DataFrame, instruments: DataFrame, token: str = "token",
                  action: str = "action", exclude: tuple[str, ...] = INDEX_CODES) -> DataFrame:
    """Add ``code`` per resolved stock: searches fan out, visits need an equal code.

    One join of the hits with the gram index, in which a listed code is the only gram of
    its own family for visits. The index is bounded by the stock dimension, so a popular
    search word does not gather its hits in one task.
    """
    t, family, needle = F.col(token), F.col("__family"), F.col("__needle")
    is_visit = F.col(action) == "visit"
    keyed = hits.withColumn("__family", F.when(is_visit, "listed").when(F.col(action) == "search", _fuzzy_family(t))).withColumn(
        "__needle", F.when(is_visit, t).otherwise(_fuzzy_needle(t, family)))
    gram = needle
    for name, length in GRAM.items():
        gram = F.when(family == name, F.substring(needle, 1, length)).otherwise(gram)
    codes = listed_codes(instruments, exclude).select(F.lit("listed").alias("family"), F.col("code").alias("gram"), F.col("code").alias("alias"), "code")
    index = (fuzzy_index(instruments, exclude).unionByName(codes)
             .groupBy("family", "gram", F.col("code").alias("__code")).agg(F.collect_set("alias").alias("aliases")))
    found = keyed.join(index, (family == F.col("family")) & (gram == F.col("gram")))
    return found.where(F.exists("aliases", lambda a: a.contains(needle))).select(*hits.columns, F.col("__code").alias("code"))
