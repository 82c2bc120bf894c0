"""Queries compared with brute-force versions, laws and round trips."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

import brute
from tickerpulse.plans import common, follow_jobs, ingest_jobs, quality_jobs


def utc(t):
    return t if t is None or t.tzinfo else t.replace(tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_resolve_fuzzy_matches_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    got = Counter((r.ad, utc(r.ts), r.token, r.rule_id, r.action, r.code)
                  for r in quality_jobs.resolve_fuzzy_job(spark, root).collect())
    assert dict(got) == brute.fuzzy(root)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_follow_heat_matches_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    got = {(r.code, utc(r.hour)): r["count"] for r in follow_jobs.follow_heat_job(spark, root).collect()}
    assert got == brute.follow_heat(root)


def test_validate_relay_lines_matches_brute_force(spark, odd):
    got = {r.offset: (r.fields, r.valid, r.reason, utc(r.ts))
           for r in ingest_jobs.validate_relay_lines_job(spark, odd).collect()}
    assert got == brute.relay_validation(odd)


def test_sequence_audit_matches_brute_force(spark, odd):
    got = {r.partition: (r.rows, r.span, r.missing, r.longest_gap, r.gave_up)
           for r in ingest_jobs.sequence_audit_job(spark, odd).collect()}
    assert got == brute.sequence_audit(odd)


def test_rule_coverage_matches_brute_force(spark, sf):
    got = {r.rule_id: (r.matches, r.overlapping) for r in ingest_jobs.rule_coverage_job(spark, sf).collect()}
    assert got == brute.rule_coverage(sf)


def test_offline_hits_are_numbered_gap_free_per_second(spark, odd):
    rows = ingest_jobs.offline_extract_hits_job(spark, odd).collect()
    by_second = {}
    for r in rows:
        by_second.setdefault(r.second, []).append(r.seq)
    for seqs in by_second.values():
        assert sorted(seqs) == list(range(1, len(seqs) + 1))
    assert len({r.offset for r in rows}) == len(rows)


def test_relay_pack_roundtrip_restores_fields(spark, odd):
    packed = ingest_jobs.relay_pack_roundtrip_job(spark, odd).collect()
    lines = {r["offset"]: r["line"] for r in brute.rows(odd, "relay_lines")}
    assert packed
    for r in packed:
        parts = lines[r.offset].split("\t")
        assert r.ok
        assert r.fields == [parts[i] for i in (0, 1, 2, 3, 4, 7, 8)] + [parts[10]]


def test_orc_export_decrypts_to_records(spark, sf):
    key = b"0123456789abcdef"  # made-up key for the test
    out = ingest_jobs.rule_export(common.table(spark, sf, "click_log"), common.rules(spark, sf), key)
    dec = out.select("shard", F.aes_decrypt(F.unbase64("payload"), F.lit(key)).cast("string").alias("rec"))
    got = Counter((r.shard, r.rec) for r in dec.collect())
    rules = brute.compiled_rules(sf)
    want = Counter()
    for c in brute.rows(sf, "click_log"):
        if brute.matches(brute.url(c), rules):
            rec = "\t".join("" if v is None else str(int(v.timestamp() * 1000)) if isinstance(v, dt.datetime)
                            else str(v) for v in c.values())
            want[(len(rec) % 100, rec)] += 1
    assert got == want


def test_keyed_messages_have_unique_keys(spark, odd):
    rows = ingest_jobs.relay_keyed_messages_job(spark, odd).collect()
    assert len({r.key for r in rows}) == len(rows)
    for r in rows[:50]:
        table, ttl, key, value = r.message.split("\x01")
        assert (table, ttl, key) == ("hits", "1", r.key)
        assert len(value.split("\t")) == 3


def test_follow_totals_and_month_table_laws(spark, sf):
    heat_total = sum(r["count"] for r in follow_jobs.follow_heat_job(spark, sf).collect())
    assert sum(r.total for r in follow_jobs.follow_hourly_totals_job(spark, sf).collect()) == heat_total
    # Deltas telescope: per stock, the month table's days sum to its final hourly count, which is
    # zero once the stock has vanished (the deltas end with the vanishing row).
    deltas = follow_jobs.hourly_follow_job(spark, sf).collect()
    last = {}
    for r in sorted(deltas, key=lambda r: r.hour):
        last[r.code] = r["count"]
    month = {}
    for r in follow_jobs.follow_month_matrix_job(spark, sf).collect():
        month[r.code] = month.get(r.code, 0) + sum(r.days.values())
    assert month == last


def test_silence_alerts_match_brute_force(spark, sf):
    got = {(utc(r.minute), utc(r.run_start), r.n) for r in ingest_jobs.silence_alerts_job(spark, sf).collect()}
    assert got == brute.silence_alerts(sf)


def test_feed_gaps_match_brute_force(spark, odd):
    got = {(int(utc(r.slot_start).timestamp()), int(utc(r.run_start).timestamp()))
           for r in ingest_jobs.feed_gap_report_job(spark, odd).collect()}
    assert got == brute.feed_gaps(odd)
