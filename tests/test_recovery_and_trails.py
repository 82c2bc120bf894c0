"""Recovered hits and written trails compared with plain-Python versions of their rules."""

import base64
import datetime as dt
import json
import re

import pytest

import brute
from tickerpulse.plans import ingest_jobs, runs
from tickerpulse.sources import kv_dump


def micros(t):
    t = t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)
    return (t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def parse(row):
    """(second, number, token, epoch ms, rule id) of a record, or None."""
    layout, key, body = row["layout"], row["key"] or "", row["body"] or ""
    try:
        if layout == "fixed":
            second, seq, value = body[24:38], body[38:43], body[43:]
        else:
            second, seq = re.fullmatch(r"([0-9]{14})%s([0-9]+)" % ("_no_" if layout == "plain" else ""), key).groups()
            value = json.loads(body)["result"]["value"]
            if layout == "base64":
                value = base64.b64decode(value, validate=True).decode()
        token, ms, rule = value.split("\t")
        if re.fullmatch("[0-9]{14}", second) and all(re.fullmatch("[0-9]+", x) for x in (seq, ms, rule)) and int(seq):
            return (second, int(seq), token, int(ms), int(rule)) if int(ms) < 253_402_300_800_000 and int(rule) < 1 << 31 else None
    except (AttributeError, KeyError, TypeError, ValueError):
        return None


def expected(rows):
    hits = {}
    for row in sorted(rows, key=lambda r: r["export_id"]):
        hit = parse(row)
        if hit:
            hits.setdefault(hit[:2], hit[2:])
    before = {}
    for second, seq in sorted(hits):
        yield (second, seq, *hits[second, seq], seq - before.get(second, 0) - 1)
        before[second] = seq


def found(df):
    return sorted((r.second, r.seq, r.token, micros(r.ts) // 1000, r.rule_id, r.missing_before) for r in df.collect())


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_recovered_hits(spark, request, which):
    root = request.getfixturevalue(which)
    want = list(expected(brute.rows(root, "kv_exports")))
    assert want and found(ingest_jobs.recovered_hits_job(spark, root)) == want


def test_damaged_records_are_set_aside(spark):
    # Made-up records, most of them damaged on purpose.
    good = '{"result":{"value":"600000\\t1741000000000\\t5"}}'
    encoded = base64.b64encode("茅台\t1741000000000\t7".encode()).decode()
    bodies = [("plain", "20250303103000_no_3", good), ("plain", "20250303103000_no_4", good[:-1]), ("plain", "20250303103000_no_5", good + " x"),
              ("plain", "202503031030006", good), ("plain", "20250303103000_no_0", good), ("other", "202503031030007", good),
              ("plain", "20250303103000_no_8", good.replace('"', "'")), ("plain", "20250303103000_no_9", '{"result":null}'),
              ("base64", "2025030310300010", '{"result":{"value":"%s"}}' % encoded), ("base64", "2025030310300011", '{"result":{"value":"%s"}}' % encoded[:-5]),
              ("plain", "20250303103000_no_12", good.replace("t5", "t99999999999")), ("plain", "20250303103000_no_13", good.replace("00000000", "0" * 22)),
              ("fixed", None, "x" * 24 + "2025030310300000014" + "\t1741000000000\t9"), ("fixed", None, "x" * 24), ("plain", None, None), (None, None, good),
              ("plain", "20250303103000_no_15", good[:-2]), ("plain", "20250303103000_no_16", good + good)]
    df = spark.createDataFrame([(i, *b) for i, b in enumerate(bodies)], "export_id long, layout string, key string, body string")
    hits = kv_dump.recovered_hits(kv_dump.decode_exports(df))
    want = [(3, "600000", 2), (10, "茅台", 6), (14, "", 3)]
    for bits in (1, 20):  # the same, whatever the ranges
        assert [(r[1], r[2], r[5]) for r in found(kv_dump.with_missing_before(hits, bits))] == want
    audit = kv_dump.audit(hits).first()
    assert (audit.rows, audit.span, audit.longest_gap) == (3, 12, 6)


def test_recovery_run_writes_hits_audit_and_rejects(spark, odd, tmp_path):
    runs.run_recovery(spark, odd, str(tmp_path))
    rows = brute.rows(odd, "kv_exports")
    read = lambda name: spark.read.parquet(str(tmp_path / name))
    assert found(read("hits")) == list(expected(rows))
    assert read("rejects").count() == sum(parse(r) is None for r in rows)
    assert {r.second for r in read("audit").collect()} == {h[0] for h in expected(rows)}


def test_trail_files(spark, sf):
    rules = brute.compiled_rules(sf)
    watched = {r["code"] for r in brute.rows(sf, "instruments") if "600000" <= r["code"] <= "600999"}
    want = {}
    for c in brute.rows(sf, "click_log"):
        h = brute.last_hit(brute.url(c), rules)
        if h and h[2] in watched:
            fields = [re.sub("[\r\n]", "", x or "") or "NoDef" for x in (
                c["ad"], c["ua"], c["host"], c["uri"], c["referrer"], c["cookie"], c["keyword"], h[2])]
            ms = micros(c["ts"]) // 1000
            want.setdefault(h[2], []).append((micros(c["ts"]), "\t".join([str(ms), *fields, str(h[0])])))
    want = {code: [line for _, line in sorted(lines)] for code, lines in want.items()}
    got = {}
    for r in sorted(ingest_jobs.watchlist_trail_files_job(spark, sf).collect(), key=lambda r: r.line_no):
        got.setdefault(r.code, []).append(r.line)
        assert len(got[r.code]) == r.line_no
    assert got == want
    assert ingest_jobs.watchlist_trail_files_job(spark, sf, "x", "y").count() == 0  # nothing watched
