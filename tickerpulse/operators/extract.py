"""Click extraction: URL rules applied to clicks.

``extract_hits`` is the streaming extractors' rule (highest matching rule id
wins, a later empty capture cancels an earlier one); ``match_first`` the batch
extractors' (lowest id wins, empty tokens kept); ``match_any`` keeps whole
records; ``rule_coverage`` counts every match of every rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions import rules as R
from tickerpulse.functions.sequence import dense_sequence
from tickerpulse.functions.timecols import local_stamp

# Tokens longer than this are junk (a single query-string value cannot be a
# stock) and are dropped by the extractors.
MAX_TOKEN_CHARS = 6000


def extract_hits(clicks: DataFrame, rules: list[R.Rule], max_token_chars: int | None = MAX_TOKEN_CHARS,
                 how: str = "last") -> DataFrame:
    """Clicks with ``rule_id``, ``token`` and ``action`` of the chosen rule.

    Rows whose chosen rule captured an empty token (or one over
    ``max_token_chars``) are dropped.
    """
    m = R.with_match(clicks, rules, how=how)
    out = m.select(*[c for c in clicks.columns], "m.rule_id", "m.token", "m.action")
    keep = F.col("token") != ""
    if max_token_chars is not None:
        keep = keep & (F.length("token") <= max_token_chars)
    return out.where(keep)


def match_first(clicks: DataFrame, rules: list[R.Rule]) -> DataFrame:
    """Every click with the lowest matching rule, its token (may be empty) and action."""
    m = R.with_match(clicks, rules, how="first")
    return m.select(*clicks.columns, "m.rule_id", "m.token", "m.action")


def match_any(clicks: DataFrame, rules: list[R.Rule]) -> DataFrame:
    """Whole click records matched by at least one rule, once each."""
    return R.where_any_match(clicks, rules)


def rule_coverage(clicks: DataFrame, rules_df: DataFrame, rules: list[R.Rule]) -> DataFrame:
    """Per rule: clicks it matches, and how many of those another rule matches too.

    Rules that match nothing are kept with zero counts (right join from the
    rule table), which exposes dead rules.
    """
    ids = R.with_all_matches(clicks, rules).select("ids")
    # Exploding an expression (not the bare column) keeps the optimizer from
    # inferring a size(ids) > 0 filter and pushing the 91-pattern array below
    # this projection, which would evaluate every pattern twice.
    per_rule = (ids.select(F.explode(F.array_compact("ids")).alias("rule_id"), (F.size("ids") > 1).alias("shared"))
                .groupBy("rule_id")
                .agg(F.count(F.lit(1)).alias("matches"), F.count_if("shared").alias("overlapping")))
    return (rules_df.select("rule_id", "action").join(per_rule, "rule_id", "left")
            .select("rule_id", "action",
                    F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"),
                    F.coalesce("overlapping", F.lit(0)).cast("bigint").alias("overlapping")))


def with_hit_key(h: DataFrame, prefix: str = "", offset_hours: int = 8) -> DataFrame:
    """Add a unique hit key: event second (UTC+8) and a gap-free number within it."""
    second = local_stamp("ts", "yyyyMMddHHmmss", offset_hours)
    keyed = dense_sequence(h.withColumn("__second", second), ["__second"],
                           ["ts", "ad", "token", "rule_id"], name="__seq")
    key = F.concat(F.lit(prefix), F.col("__second"), F.lit("_"), F.format_string("%06d", F.col("__seq")))
    return keyed.withColumn("hit_key", key).drop("__second", "__seq")
