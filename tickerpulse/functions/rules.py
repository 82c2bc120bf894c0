"""URL rule matching as column expressions.

URL rules are data (``rule_id``, ``action``, ``pattern``): ordered, unanchored
Java regular expressions over host followed by uri, whose group 1 is the token.
The rule table is a small, bounded dimension, so it is the one table the jobs
collect to the driver; every rule becomes a literal pattern inside one
``CASE WHEN`` chain, which Spark compiles once per task and evaluates inside
whole-stage code generation. No Python runs per row.

A rule "matches" when ``rlike`` finds its pattern anywhere in the string; its
token is group 1 of the leftmost match (``regexp_extract`` uses the same
``find`` semantics). ``regexp_extract`` returns ``''`` both for a failed match
and an empty capture, so every extraction is guarded by ``rlike``.

The chain is handed to Spark as one SQL expression with raw string literals
(one call, instead of hundreds of column-building calls from Python), and
built with the Column API only when a pattern contains a quote character.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Rule tables are expected to stay small; a larger one means the input is not
# a rule list and collecting it would be a mistake.
MAX_RULES = 10_000
URL = "__url"


@dataclass(frozen=True)
class Rule:
    rule_id: int
    action: str
    pattern: str


def load_rules(rules: DataFrame) -> list[Rule]:
    """Collect the rule table (bounded dimension) in rule-id order."""
    rows = (rules.select("rule_id", "action", "pattern")
            .where(F.col("rule_id").isNotNull() & F.col("pattern").isNotNull())
            .orderBy("rule_id").limit(MAX_RULES + 1).collect())
    if len(rows) > MAX_RULES:
        raise ValueError(f"rule table has more than {MAX_RULES} rows")
    return [Rule(int(r.rule_id), r.action, r.pattern) for r in rows]


def url_string(host: str = "host", uri: str = "uri") -> Column:
    """Host followed by uri, nulls read as empty."""
    return F.concat(F.coalesce(F.col(host), F.lit("")), F.coalesce(F.col(uri), F.lit("")))


# ------------------------------------------------------------ required text

def fixed_texts(pattern: str) -> set[str]:
    """Texts that every match of ``pattern`` contains; none where that is not plain to see.

    Only characters outside groups and classes count, and none that may be left out.
    """
    if re.search(r"\(\?[a-z]*[ix]|\\[QEkx0]|\\u|\\c|\\p", pattern):
        return set()
    found, run, at, depth, in_class = set(), "", 0, 0, 0
    while at < len(pattern):
        c, escaped = pattern[at], pattern[at] == "\\"
        if escaped:
            at += 1
            c = pattern[at:at + 1]
        at += 1
        if in_class or depth or not escaped and c in "([":
            if not escaped:
                in_class += {"[": 1, "]": -1}.get(c, 0) if in_class or c == "[" else 0
                depth += {"(": 1, ")": -1}.get(c, 0) if not in_class else 0
            found, run = found | {run}, ""
        elif not escaped and c == "|":
            return set()
        elif c not in ".^$?*+{}" + ")]" and not escaped or escaped and not c.isalnum():
            run += c
        else:
            if not escaped and c in "?*{":  # the character before may be missing
                run = run[:-1]
            found, run = found | {run}, ""
            if not escaped and c == "{":
                at = pattern.find("}", at) + 1 or len(pattern)
    return (found | {run}) - {""}


def tell_tales(rules: list[Rule]) -> list[str | None]:
    """For each rule, a text that all its matches contain and that fewest other rules share, if it has one.

    Looking for it is much faster than trying the pattern, and most clicks are none of the rule's.
    """
    texts = [fixed_texts(r.pattern) for r in rules]
    shared = Counter(t for found in texts for t in found)
    return [min(found, key=lambda t: (shared[t], -len(t), t), default=None) for found in texts]


# ------------------------------------------------------------ SQL expression form

def _sql_text(spark: SparkSession, value: str) -> str | None:
    """A SQL string literal holding ``value`` byte for byte, or None if it has a quote."""
    if value is None or "'" in value:
        return None
    plain = spark.conf.get("spark.sql.parser.escapedStringLiterals", "false").lower() == "true"
    return f"'{value}'" if plain else f"r'{value}'"


def _sql_found(spark: SparkSession, col: str, rules: list[Rule]) -> list[str] | None:
    """SQL conditions for ``col`` to match each rule, or None if a pattern has no SQL form."""
    out = []
    for r, text in zip(rules, tell_tales(rules)):
        pattern, text = _sql_text(spark, r.pattern), _sql_text(spark, text)
        if pattern is None:
            return None
        out.append((f"contains(`{col}`, {text}) AND " if text else "") + f"`{col}` RLIKE {pattern}")
    return out


def _sql_chain(spark: SparkSession, col: str, ordered: list[Rule]) -> Column | None:
    conditions, branches = _sql_found(spark, col, ordered), []
    if conditions is None:
        return None
    for r, found in zip(ordered, conditions):
        pat, act = _sql_text(spark, r.pattern), _sql_text(spark, r.action)
        if pat is None or act is None:
            return None
        branches.append(f"WHEN {found} THEN named_struct('rule_id', {r.rule_id}, "
                        f"'token', regexp_extract(`{col}`, {pat}, 1), 'action', {act})")
    if not branches:
        return F.lit(None).cast("struct<rule_id:int,token:string,action:string>")
    return F.expr("CASE " + " ".join(branches) + " END")


def _sql_any(spark: SparkSession, col: str, rules: list[Rule]) -> Column | None:
    found = _sql_found(spark, col, rules)
    if found is None:
        return None
    return F.expr(" OR ".join(f"({c})" for c in found)) if found else F.lit(False)


def _sql_all(spark: SparkSession, col: str, rules: list[Rule]) -> Column | None:
    found = _sql_found(spark, col, rules)
    if found is None:
        return None
    ids = ", ".join(f"CASE WHEN {c} THEN {r.rule_id} END" for r, c in zip(rules, found))
    return F.expr(f"array_compact(array({ids}))") if found else F.array().cast("array<int>")


# ------------------------------------------------------------- Column API form

def _hit(s: Column, rule: Rule) -> Column:
    return F.struct(F.lit(rule.rule_id).alias("rule_id"),
                    F.regexp_extract(s, rule.pattern, 1).alias("token"),
                    F.lit(rule.action).alias("action"))


def _chain(s: Column, ordered: list[Rule]) -> Column:
    expr = None
    for rule in ordered:
        cond = s.rlike(rule.pattern)
        expr = F.when(cond, _hit(s, rule)) if expr is None else expr.when(cond, _hit(s, rule))
    if expr is None:
        return F.lit(None).cast("struct<rule_id:int,token:string,action:string>")
    return expr


def last_match(s: Column, rules: list[Rule]) -> Column:
    """Struct (rule_id, token, action) of the highest-id rule found in ``s``, or null."""
    return _chain(s, sorted(rules, key=lambda r: -r.rule_id))


def first_match(s: Column, rules: list[Rule]) -> Column:
    """Struct (rule_id, token, action) of the lowest-id rule found in ``s``, or null."""
    return _chain(s, sorted(rules, key=lambda r: r.rule_id))


def any_match(s: Column, rules: list[Rule]) -> Column:
    """True when at least one rule is found in ``s``."""
    cond = F.lit(False)
    for rule in rules:
        cond = cond | s.rlike(rule.pattern)
    return cond


def all_matches(s: Column, rules: list[Rule]) -> Column:
    """Array of the ids of every rule found in ``s`` (empty when none)."""
    ids = [F.when(s.rlike(r.pattern), F.lit(r.rule_id)) for r in rules]
    return F.array_compact(F.array(*ids)) if ids else F.array().cast("array<int>")


# ------------------------------------------------------------------ DataFrames

def with_url(df: DataFrame, host: str = "host", uri: str = "uri") -> DataFrame:
    """Rows with the matched string as ``__url``."""
    return df.withColumn(URL, url_string(host, uri))


def with_match(df: DataFrame, rules: list[Rule], how: str = "last", name: str = "m",
               host: str = "host", uri: str = "uri") -> DataFrame:
    """Attach the (rule_id, token, action) struct of the chosen rule as ``name``.

    ``how`` is ``"last"`` (highest id wins) or ``"first"`` (lowest id wins).
    Rows without a matching rule are dropped. The match comes out of
    ``explode`` of a zero-or-one element array, so the optimizer cannot copy
    the long rule chain into a pushed-down filter and evaluate it twice.
    """
    ordered = sorted(rules, key=(lambda r: -r.rule_id) if how == "last" else (lambda r: r.rule_id))
    base = with_url(df, host, uri)
    chain = _sql_chain(df.sparkSession, URL, ordered)
    if chain is None:
        chain = _chain(F.col(URL), ordered)
    out = base.select("*", F.explode(F.array_compact(F.array(chain))).alias(name))
    return out.drop(URL)


def where_any_match(df: DataFrame, rules: list[Rule], host: str = "host", uri: str = "uri") -> DataFrame:
    """Rows matched by at least one rule."""
    base = with_url(df, host, uri)
    cond = _sql_any(df.sparkSession, URL, rules)
    if cond is None:
        cond = any_match(F.col(URL), rules)
    return base.where(cond).drop(URL)


def with_all_matches(df: DataFrame, rules: list[Rule], name: str = "ids",
                     host: str = "host", uri: str = "uri") -> DataFrame:
    """Add ``name``: the ids of every matching rule."""
    base = with_url(df, host, uri)
    ids = _sql_all(df.sparkSession, URL, rules)
    if ids is None:
        ids = all_matches(F.col(URL), rules)
    return base.withColumn(name, ids).drop(URL)
