"""Relay-feed and scored-traffic jobs against plain-Python versions of their rules."""

import datetime as dt
from collections import Counter, defaultdict

import brute
from tickerpulse.plans import ingest_jobs, quality_jobs

UTC = dt.timezone.utc
UTC8 = dt.timezone(dt.timedelta(hours=8))
EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)


def utc(t):
    return t if t is None or t.tzinfo else t.replace(tzinfo=UTC)


def parsed_lines(root):
    """Distinct-offset relay lines with 12 fields and a digit ts: (row, parts, ts)."""
    seen = {}
    for r in brute.rows(root, "relay_lines"):
        seen.setdefault(r["offset"], r)
    out = []
    for r in seen.values():
        parts = r["line"].split("\t")
        if len(parts) == 12 and parts[1].isascii() and parts[1].isdigit():
            out.append((r, parts, EPOCH + dt.timedelta(milliseconds=int(parts[1]))))
    return out


def stale(ts, arrival):
    return arrival.replace(minute=0, second=0, microsecond=0) - ts.replace(minute=0, second=0, microsecond=0) \
        >= dt.timedelta(hours=2)


def test_offline_extract_hits(spark, odd):
    rules = brute.compiled_rules(odd)
    want = {}
    for r, parts, ts in parsed_lines(odd):
        ms = brute.matches(parts[2] + parts[3], rules)
        if ms and ms[0][2] != "" and len(ms[0][2]) <= 6000:
            want[r["offset"]] = (parts[0], ts, ms[0][2], ms[0][0], ts.astimezone(UTC8).strftime("%Y%m%d%H%M%S"))
    got = {r.offset: (r.ad, utc(r.ts), r.token, r.rule_id, r.second)
           for r in ingest_jobs.offline_extract_hits_job(spark, odd).collect()}
    assert got == want


def test_ingest_quality(spark, odd):
    seen = {}
    for r in brute.rows(odd, "relay_lines"):
        seen.setdefault(r["offset"], r)
    want = defaultdict(lambda: [0, 0])
    for r in seen.values():
        parts = r["line"].split("\t")
        if len(parts) >= 2 and parts[1].isascii() and parts[1].isdigit():
            ts = EPOCH + dt.timedelta(milliseconds=int(parts[1]))
            if not stale(ts, r["arrival"]):
                k = r["arrival"].replace(second=0, microsecond=0)
                want[k][0] += 1
                want[k][1] += len(parts) != 12
    got = {utc(r.minute): (r.rows, r.malformed) for r in ingest_jobs.ingest_quality_job(spark, odd).collect()}
    assert got == {k: tuple(v) for k, v in want.items()}


def test_resolve_exact(spark, odd):
    al = brute.aliases(odd)
    want = Counter()
    for h in brute.rows(odd, "scored_hits"):
        code = brute.resolve(h["token"], al) if h["token"] is not None else None
        if code:
            want[(h["ad"], h["ts"], h["token"], h["rule_id"], code)] += 1
    got = Counter((r.ad, utc(r.ts), r.token, r.rule_id, r.code)
                  for r in quality_jobs.resolve_exact_job(spark, odd).collect())
    assert got == want


def region(ad):
    return "r" + str(int(ad[0], 16) % 3)


def test_regional_rollup_and_rule_yield(spark, odd):
    fz = brute.fuzzy(odd)
    want = defaultdict(int)
    yields = defaultdict(int)
    for (ad, ts, tok, rid, action, code), n in fz.items():
        h = ts.replace(minute=0, second=0, microsecond=0)
        d = ts.astimezone(UTC8).date()
        yields[(region(ad), rid)] += n
        for reg in (region(ad), "all"):
            for key in (("code_hour", d, h, code), ("hour", d, h, None), ("code_day", d, None, code),
                        ("day", d, None, None)):
                want[(reg, action, *key)] += n
    got = {(r.region, r.action, r.grain, r.day, utc(r.hour), r.code): r["count"]
           for r in quality_jobs.regional_hourly_heat_job(spark, odd).collect()}
    assert got == dict(want)
    got = {(r.region, r.rule_id): r["count"] for r in quality_jobs.rule_yield_job(spark, odd).collect()}
    assert got == dict(yields)


def test_traffic_profile_and_supply(spark, odd):
    listed = brute.listed_codes(odd)
    want = Counter()
    supply = defaultdict(int)
    for h in brute.rows(odd, "scored_hits"):
        rid = h["rule_id"]
        if rid is None or not 1 <= rid <= 91:
            continue
        action = "search" if rid <= 42 else "visit"
        code = h["token"] if h["token"] in listed else None
        minute = h["ts"].replace(second=0, microsecond=0)
        abnormal = h["level"] is not None and h["level"] > 2
        want[(h["ts"].astimezone(UTC8).date(), h["ad"], h["host"], h["url"], h["token"], code, minute, action,
              abnormal)] += 1
        if action == "visit" and code:
            supply[(code, minute)] += 1
    got = {(r.day, r.ad, r.host, r.url, r.token, r.code, utc(r.minute), r.action, r.abnormal): r.rows
           for r in quality_jobs.daily_traffic_profile_job(spark, odd).collect()}
    assert got == dict(want)
    base = dt.datetime(2025, 3, 3, 9, 30, tzinfo=UTC8).astimezone(UTC)
    for c in listed:
        supply[(c, base)] += 1
    got = {(r.code, utc(r.minute)): r["count"] for r in quality_jobs.additive_heat_supply_job(spark, odd).collect()}
    assert got == dict(supply)


def test_regional_leaderboard(spark, odd):
    fz = brute.fuzzy(odd)
    days = defaultdict(int)
    for (ad, ts, tok, rid, action, code), n in fz.items():
        d = ts.astimezone(UTC8).date()
        for reg in (region(ad), "all"):
            days[(reg, action, d, code)] += n
    groups = defaultdict(list)
    for (reg, action, d, code), n in days.items():
        groups[(reg, action, d)].append((code, n))
    want = {}
    for g, items in groups.items():
        for code, n in items:
            want[(*g, code)] = (n, 1 + sum(1 for _, m in items if m > n))
    got = {(r.region, r.action, r.day, r.code): (r["count"], r["rank"])
           for r in quality_jobs.regional_leaderboard_job(spark, odd).collect()}
    assert got == want


def test_regional_serving_view(spark, odd):
    from tickerpulse.operators import quality
    as_of = dt.datetime(2025, 3, 12, tzinfo=UTC8)
    rollup = quality.region_rollup(quality_jobs.regional_events(spark, odd), with_written=True)
    view = quality.serving_view(rollup, as_of).collect()
    assert view
    for r in view:
        assert utc(r.written) <= as_of < utc(r.expires_at) == utc(r.written) + dt.timedelta(hours=50)
    plain = quality_jobs.regional_hourly_heat_job(spark, odd)
    assert rollup.drop("written").exceptAll(plain).count() == 0


def test_regional_serving_counters_job(spark, odd):
    as_of = dt.datetime(2025, 3, 16, tzinfo=UTC8)
    rows = quality_jobs.regional_serving_counters_job(spark, odd).collect()
    assert rows
    assert all(utc(r.written) <= as_of < utc(r.expires_at) for r in rows)
