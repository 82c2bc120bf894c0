"""Job runs that land their results: each computes a named job and writes it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.operators import news, writers
from tickerpulse.plans import follow_jobs, ingest_jobs, quality_jobs
from tickerpulse.plans.common import rules, table
from tickerpulse.session import materialize
from tickerpulse.sources import kv_dump, logs, relay


def run_offline_extract(spark: SparkSession, root: str, out: str) -> None:
    """Offline extraction: rejects set aside with reasons, hits written as keyed text."""
    writers.write_rejects(relay.validate_lines(table(spark, root, "relay_lines")), f"{out}/rejects")
    writers.write_hit_text(ingest_jobs.offline_hits(spark, root), f"{out}/hits")


def run_watchlist_trails(spark: SparkSession, root: str, out: str) -> None:
    """Write watch-list trails, one folder per code."""
    writers.write_trails(ingest_jobs.watchlist_trails_job(spark, root), out)


def run_top_news_report(spark: SparkSession, root: str, out: str) -> None:
    """Write the top-news report under month and date folders."""
    report = news.top_news_report(table(spark, root, "top_news"), table(spark, root, "daily_quotes"))
    writers.write_news_report(report, out)


def run_compact_hourly(spark: SparkSession, root: str, out: str) -> None:
    """Rewrite the relay feed into hourly folders."""
    writers.write_compacted(ingest_jobs.compact_hourly_job(spark, root), out)


def run_traffic_profile(spark: SparkSession, root: str, out: str) -> None:
    """Write the daily traffic profile as quoted CSV, one file per day."""
    writers.write_profile_csv(quality_jobs.daily_traffic_profile_job(spark, root), out)


def run_orc_export(spark: SparkSession, root: str, orc_path: str, out: str, key: bytes) -> None:
    """Write the encrypted export of ORC click logs, one folder per shard. Keep ``key``: nothing else decrypts it."""
    writers.write_export_shards(ingest_jobs.rule_export(logs.read_orc_logs(spark, orc_path), rules(spark, root), key), out)


def run_recovery(spark: SparkSession, root: str, out: str) -> None:
    """Recover hits from landed exports: hits, audit of their numbers, and unreadable records set aside."""
    decoded = kv_dump.decode_exports(table(spark, root, "kv_exports"))
    hits = materialize(kv_dump.recovered_hits(decoded))
    kv_dump.with_missing_before(hits).write.mode("overwrite").parquet(f"{out}/hits")
    kv_dump.audit(hits).write.mode("overwrite").parquet(f"{out}/audit")
    decoded.where(~F.col("ok")).select("export_id", "layout", "key", "body").write.mode("overwrite").parquet(f"{out}/rejects")


def run_spike_alerts(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Deliver raised spike alerts and record the largest delta per action."""
    return writers.deliver_alerts(follow_jobs.spike_alerts_job(spark, root), out)


def run_store_by_category(spark: SparkSession, root: str, out: str) -> None:
    """Insert categorised clicks whose key is not yet stored."""
    writers.insert_absent(spark, ingest_jobs.store_by_category_job(spark, root), out,
                          ["category", "key"], ["category"])


def run_relay_pack_roundtrip(spark: SparkSession, root: str, out: str) -> None:
    """Pack and unpack the relay feed; envelopes that fail to decode go to a reject table."""
    result = materialize(ingest_jobs.unpacked_relay(spark, root))
    result.where("ok").drop("envelope").write.mode("overwrite").parquet(f"{out}/unpacked")
    result.where("NOT ok").select("offset", "envelope").write.mode("overwrite").parquet(f"{out}/rejects")
