"""Named ingest jobs: rule matching over clicks, relay lines, hosts and feed audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.functions import rules as R
from tickerpulse.functions.sequence import dense_sequence
from tickerpulse.functions.timecols import BUSINESS_OFFSET_HOURS, local_stamp
from tickerpulse.operators import alerts, deliveries, envelopes, extract, ingest, writers
from tickerpulse.plans.common import hits, rules, table
from tickerpulse.session import materialize, new_run_dir
from tickerpulse.sources import kv_dump, relay

CLICK_COLUMNS = ["ad", "ts", "host", "uri", "referrer", "srcip", "dstip", "ua", "cookie", "accept",
                 "keyword", "extra", "arrival"]


def clicks(spark: SparkSession, root: str) -> DataFrame:
    """The click log of the folder."""
    return table(spark, root, "click_log")


def match_first_rule_job(spark: SparkSession, root: str) -> DataFrame:
    """Each click's lowest matching rule, token and action."""
    c = clicks(spark, root).select("ad", "ts", "host", "uri")
    return extract.match_first(c, rules(spark, root))


def match_any_rule_job(spark: SparkSession, root: str) -> DataFrame:
    """Whole click records that any rule matches."""
    return extract.match_any(clicks(spark, root), rules(spark, root))


def rule_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    """Clicks each rule matches, and how many of them other rules match too."""
    c = clicks(spark, root).select("host", "uri")
    return extract.rule_coverage(c, table(spark, root, "url_rules"), rules(spark, root))


def keyed_hits(spark: SparkSession, root: str) -> DataFrame:
    """Hits of the last matching rule, each with a unique key: event second and a
    gap-free number within that second."""
    h = hits(spark, root).select("ad", "ts", "srcip", "token", "rule_id", "action")
    return extract.with_hit_key(h)


def extract_hits_batch(spark: SparkSession, root: str) -> DataFrame:
    """Hits of the last matching rule with their unique keys (batch form of the extractor)."""
    return keyed_hits(spark, root).select("ad", "ts", "srcip", "token", "rule_id", "action", "hit_key")


def relay_keyed_messages_job(spark: SparkSession, root: str) -> DataFrame:
    """Each hit framed as a keyed store message with a one-day expiry."""
    h = keyed_hits(spark, root)
    value = envelopes.hit_value(F.col("token"), F.col("ts"), F.col("rule_id"))
    return h.select(F.col("hit_key").alias("key"),
                    envelopes.keyed_message("hits", 1, F.col("hit_key"), value).alias("message"))


def relay_lines(spark: SparkSession, root: str) -> DataFrame:
    """The landed relay feed of the folder."""
    return table(spark, root, "relay_lines")


def validate_relay_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Each relay offset's field count, validity, first failing check and time."""
    return relay.validate_lines(relay_lines(spark, root)).select("offset", "fields", "valid", "reason", "ts")


def ingest_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival minute: lines kept after parsing and staleness, and malformed ones."""
    return ingest.ingest_quality(relay_lines(spark, root))


def offline_hits(spark: SparkSession, root: str) -> DataFrame:
    """Valid relay lines matched by their first rule, numbered within each event second."""
    parsed = relay.parse_valid(relay_lines(spark, root)).select("offset", "ad", "ts", "host", "uri")
    h = extract.extract_hits(parsed, rules(spark, root), how="first")
    second = local_stamp("ts", "yyyyMMddHHmmss", BUSINESS_OFFSET_HOURS)
    h = h.select("offset", "ad", "ts", "token", "rule_id", second.alias("second"))
    return dense_sequence(h, ["second"], ["offset"], name="seq").select(
        "offset", "ad", "ts", "token", "rule_id", "second", "seq")


def offline_extract_hits_job(spark: SparkSession, root: str) -> DataFrame:
    """Valid relay lines' first-rule hits, numbered within each event second."""
    return offline_hits(spark, root)


def unpacked_relay(spark: SparkSession, root: str) -> DataFrame:
    """Valid relay rows packed into compressed ``envelope``s, and what unpacking them gives."""
    s = relay.split_lines(relay.distinct_offsets(relay_lines(spark, root))).where(
        F.col("fields") == relay.RELAY_FIELD_COUNT)
    p = F.col("parts")
    packed_fields = [relay.field(p, i) for i in (1, 2, 3, 4, 5, 8, 9)]
    env = envelopes.pack(packed_fields, relay.field(p, 11), F.pmod(F.xxhash64("offset"), F.lit(500)).cast("int"))
    return envelopes.unpack_frame(s.select("offset", env.alias("envelope")), "envelope", 7)


def relay_pack_roundtrip_job(spark: SparkSession, root: str) -> DataFrame:
    """Pack valid relay rows into compressed envelopes and unpack them again."""
    return unpacked_relay(spark, root).select("offset", "ok", "fields")


def compact_hourly_job(spark: SparkSession, root: str) -> DataFrame:
    """Every landed relay row with its arrival hour and five-second slot."""
    return ingest.compact_hourly(relay_lines(spark, root))


def feed_gap_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Five-second relay deliveries that never arrived, with their run start."""
    return ingest.feed_gaps(relay_lines(spark, root).select("arrival"))


def feed_delivery_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Runs of the relay feed's five-second deliveries that came on time, late or never."""
    clicks = relay.parse_valid(table(spark, root, "relay_lines")).where(relay.in_known_years(F.col("ts")))
    return deliveries.delivery_report(clicks)


def sequence_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows, span, missing offsets and longest gap per feed partition."""
    return ingest.sequence_audit(relay_lines(spark, root).select("partition", "offset"))


def keep_allowed_hosts_job(spark: SparkSession, root: str) -> DataFrame:
    """Clicks on allow-listed or fragment-matched hosts."""
    c = clicks(spark, root).select("ad", "ts", "host", "uri", "arrival")
    return ingest.keep_allowed_hosts(c, table(spark, root, "allowed_hosts")).select(
        "ad", "ts", "host", "uri", "norm_host", "arrival")


def allowed_host_list_job(spark: SparkSession, root: str) -> DataFrame:
    """The normalised host allow-list."""
    return ingest.allowed_host_list(table(spark, root, "allowed_hosts"))


def categorise_hosts_job(spark: SparkSession, root: str) -> DataFrame:
    """Clicks and subscribers per site category."""
    return ingest.categorise_hosts(clicks(spark, root).select("host", "ad"))


def store_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    """First record per category and (time, subscriber) key."""
    return ingest.store_by_category(clicks(spark, root).select("ad", "ts", "host", "uri", "arrival"))


def keyword_clicks_job(spark: SparkSession, root: str) -> DataFrame:
    """Clicks that carry a search-engine keyword."""
    return ingest.keyword_clicks(clicks(spark, root))


def watched_clicks(spark: SparkSession, root: str, first: str, last: str) -> DataFrame:
    """Whole click records whose token is a watched stock (codes first..last of the dimension), with ``code`` and ``rule_id``."""
    watched = (table(spark, root, "instruments").select("code")
               .where(F.col("code").between(first, last)).distinct())
    h = extract.extract_hits(clicks(spark, root), rules(spark, root), max_token_chars=None)
    return h.join(watched, F.col("token") == F.col("code"), "left_semi").withColumnRenamed("token", "code")


def watchlist_trails_job(spark: SparkSession, root: str, first: str = "600000",
                         last: str = "600999") -> DataFrame:
    """Raw clicks of watched stocks (codes first..last of the dimension), in time order.

    The few matching clicks are stored first, since range partitioning reads its input twice.
    """
    trails = materialize(watched_clicks(spark, root, first, last).select("code", "ts", "ad", "host", "uri", "rule_id"))
    return trails.repartitionByRange("code", "ts").sortWithinPartitions("code", "ts")


def trail_lines(watched: DataFrame) -> DataFrame:
    """Watched clicks as lines of tab-joined fields, ``NoDef`` for an absent one."""
    def text(name: str) -> Column:
        clean = F.regexp_replace(name, "[\r\n]", "")
        return F.when(clean != "", clean).otherwise("NoDef")
    line = F.concat_ws("\t", F.unix_millis("ts").cast("string"), *map(text, (
        "ad", "ua", "host", "uri", "referrer", "cookie", "keyword", "code")), F.col("rule_id").cast("string"))
    return watched.select("code", "ts", line.alias("line"))


def watchlist_trail_files_job(spark: SparkSession, root: str, first: str = "600000", last: str = "600999") -> DataFrame:
    """Trails of watched stocks written as text files, one folder per code, and read back with line numbers."""
    out = new_run_dir(spark, "watchlist_trail_files")
    writers.write_trail_lines(materialize(trail_lines(watched_clicks(spark, root, first, last))), out)
    return writers.read_trail_lines(spark, out)


def recovered_hits_job(spark: SparkSession, root: str) -> DataFrame:
    """Hits recovered from landed exports of the hit store, with the numbers missing before each."""
    hits = kv_dump.recovered_hits(kv_dump.decode_exports(table(spark, root, "kv_exports")))
    return kv_dump.with_missing_before(hits)


def recovery_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Per second, how completely the hits numbered in it were recovered from the landed exports."""
    return kv_dump.audit(kv_dump.recovered_hits(kv_dump.decode_exports(table(spark, root, "kv_exports"))))


def silence_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    """Alarm minutes of quiet runs of the click feed."""
    return alerts.silence_alerts(clicks(spark, root).select("arrival"))


def rule_export(logs: DataFrame, matching: list[R.Rule], key: bytes) -> DataFrame:
    """Clicks of columnar logs matched by any rule, as sharded records encrypted with the AES ``key``."""
    return envelopes_export(extract.match_any(logs.select(CLICK_COLUMNS), matching), key)


def envelopes_export(matched: DataFrame, key: bytes) -> DataFrame:
    """Records joined by tab, AES-encrypted and base64-encoded, with their shard."""
    parts = []
    for name, dtype in matched.dtypes:
        col = F.col(name)
        if dtype.startswith("timestamp"):
            col = F.unix_millis(col).cast("string")
        parts.append(F.coalesce(col.cast("string"), F.lit("")))
    record = F.concat_ws("\t", *parts)
    return matched.select(
        F.pmod(F.length(record), F.lit(100)).cast("int").alias("shard"),
        F.regexp_replace(F.base64(F.aes_encrypt(record.cast("binary"), F.lit(key))), "[\r\n]", "")
        .alias("payload"))
