"""Click, follow and alert jobs compared with plain-Python versions of their rules."""

import datetime as dt
import hashlib
from collections import Counter, defaultdict

import pytest

import brute
from tickerpulse.plans import follow_jobs, heat_jobs, ingest_jobs, quality_jobs

UTC = dt.timezone.utc
UTC8 = dt.timezone(dt.timedelta(hours=8))
HOUR = dt.timedelta(hours=1)


def utc(t):
    return t if t is None or t.tzinfo else t.replace(tzinfo=UTC)


def hour_of(t):
    return t.replace(minute=0, second=0, microsecond=0)


@pytest.fixture(scope="module")
def ev(sf):
    return brute.events(sf)


def test_match_first_rule(spark, sf):
    got = Counter((r.ad, utc(r.ts), r.host, r.uri, r.rule_id, r.token, r.action)
                  for r in ingest_jobs.match_first_rule_job(spark, sf).collect())
    assert got == Counter(brute.first_hits(sf))


def test_match_any_rule(spark, odd):
    rules = brute.compiled_rules(odd)
    want = Counter(tuple(c.values()) for c in brute.rows(odd, "click_log") if brute.matches(brute.url(c), rules))
    got = Counter(tuple(utc(v) if isinstance(v, dt.datetime) else v for v in r)
                  for r in ingest_jobs.match_any_rule_job(spark, odd).collect())
    assert got == want


def test_serving_rollups(spark, sf, ev):
    as_of = dt.datetime(2025, 3, 16, tzinfo=UTC8)
    acc = defaultdict(lambda: [0, None])
    for e in ev:
        if e["arrival"] <= as_of:
            k = (e["action"], e["code"], hour_of(e["ts"]))
            acc[k][0] += 1
            acc[k][1] = max(acc[k][1] or e["arrival"], e["arrival"])
    want = {k: (n, w + dt.timedelta(hours=50)) for k, (n, w) in acc.items()
            if w + dt.timedelta(hours=50) > as_of}
    got = {(r.action, r.code, utc(r.hour)): (r["count"], utc(r.expires_at))
           for r in heat_jobs.serving_rollups_job(spark, sf).collect()}
    assert got == want


def test_attach_sectors(spark, sf, ev):
    heat = defaultdict(int)
    for e in ev:
        if e["action"] == "visit":
            heat[(e["code"], e["ts"].astimezone(UTC8).date())] += 1
    inst = {r["code"]: r for r in brute.rows(sf, "instruments")}
    want = set()
    for (code, day), n in heat.items():
        r = inst[code]
        sectors = set()
        for kind, col in (("industry", "industries"), ("concept", "concepts")):
            for s in (r[col] or "").split(","):
                if s.strip(" "):
                    sectors.add((kind, s.strip(" ")))
        for kind, s in (sectors or {(None, None)}):
            want.add((code, day, n, r["name"], kind, s))
    got = [(r.code, r.day, r.heat, r.name, r.kind, r.sector) for r in heat_jobs.attach_sectors_job(spark, sf).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_corrected_visit_heat(spark, sf, ev):
    heat = defaultdict(int)
    for e in ev:
        if e["action"] == "visit":
            heat[(e["ts"].astimezone(UTC8).date(), e["code"])] += 1
    listed = brute.listed_codes(sf)
    vis, ab = defaultdict(int), defaultdict(int)
    for h in brute.rows(sf, "scored_hits"):
        if h["rule_id"] is not None and 43 <= h["rule_id"] <= 91 and h["token"] in listed:
            k = (h["ts"].astimezone(UTC8).date(), h["token"])
            vis[k] += 1
            ab[k] += 1 if (h["level"] is not None and h["level"] > 2) else 0
    import math
    want = {}
    for k, n in heat.items():
        share = ab[k] / vis[k] if vis.get(k) else None
        want[k] = (n, n if not share else math.floor(n * (1 - share) + 0.5))
    got = {(r.day, r.code): (r.heat, r.corrected) for r in quality_jobs.corrected_visit_heat_job(spark, sf).collect()}
    assert got == want


def test_keep_allowed_hosts(spark, odd):
    allowed = brute.allowed_set(odd)
    want = Counter()
    for c in brute.rows(odd, "click_log"):
        h = c["host"]
        if h and (brute.norm_host(h) in allowed or any(f in h for f in ("weibo", "takeout", "waimai"))):
            want[(c["ad"], c["ts"], h, c["uri"], brute.norm_host(h), c["arrival"])] += 1
    got = Counter((r.ad, utc(r.ts), r.host, r.uri, r.norm_host, utc(r.arrival))
                  for r in ingest_jobs.keep_allowed_hosts_job(spark, odd).collect())
    assert got == want


def test_categorise_and_store(spark, odd):
    clicks = brute.rows(odd, "click_log")
    cats = defaultdict(lambda: [0, set()])
    first = {}
    for c in clicks:
        cat = brute.category(c["host"])
        if cat:
            cats[cat][0] += 1
            cats[cat][1].add(c["ad"])
            key = (cat, f"{int(c['ts'].timestamp() * 1000)}_{c['ad']}")
            if key not in first or c["arrival"] < first[key]["arrival"]:
                first[key] = c
    got = {r.category: (r.clicks, r.subscribers) for r in ingest_jobs.categorise_hosts_job(spark, odd).collect()}
    assert got == {k: (n, len(s)) for k, (n, s) in cats.items()}
    stored = {(r.category, r.key): (r.ad, utc(r.ts)) for r in ingest_jobs.store_by_category_job(spark, odd).collect()}
    assert stored == {k: (c["ad"], c["ts"]) for k, c in first.items()}


def test_watchlist_trails(spark, sf):
    rules = brute.compiled_rules(sf)
    watched = {r["code"] for r in brute.rows(sf, "instruments") if "600000" <= r["code"] <= "600999"}
    want = Counter()
    for c in brute.rows(sf, "click_log"):
        h = brute.last_hit(brute.url(c), rules)
        if h and h[2] in watched:
            want[(h[2], c["ts"], c["ad"], c["host"], c["uri"], h[0])] += 1
    got = Counter((r.code, utc(r.ts), r.ad, r.host, r.uri, r.rule_id)
                  for r in ingest_jobs.watchlist_trails_job(spark, sf).collect())
    assert got == want


def test_extract_follows(spark, odd):
    got = Counter((r.snapshot, utc(r.ts), r.user_id, r.pos, r.code)
                  for r in follow_jobs.extract_follows_job(spark, odd).collect())
    assert got == Counter(brute.page_follows(odd))


def test_distinct_follow_heat_and_snapshot_counts(spark, odd):
    listed = brute.listed_codes(odd)
    pages = defaultdict(set)
    for snap, ts, uid, pos, code in brute.page_follows(odd):
        if code in listed:
            pages[(code, hour_of(ts))].add(snap)
    got = {(r.code, utc(r.hour)): r.pages for r in follow_jobs.distinct_follow_heat_job(spark, odd).collect()}
    assert got == {k: len(v) for k, v in pages.items()}
    per_hour = defaultdict(lambda: [0, 0, set()])
    for p in brute.rows(odd, "page_snapshots"):
        h = hour_of(p["ts"])
        m = brute.USER_ID.search(p["content"] or "")
        per_hour[h][0] += 1
        if m:
            per_hour[h][1] += 1
            per_hour[h][2].add(m.group(1))
    got = {utc(r.hour): (r.pages, r.with_user, r.users) for r in follow_jobs.snapshot_counts_job(spark, odd).collect()}
    assert got == {k: (a, b, len(c)) for k, (a, b, c) in per_hour.items()}


def test_duplicate_pages(spark, data_root):
    root = str(data_root / "sf0.1")
    groups = defaultdict(list)
    for p in brute.rows(root, "page_snapshots"):
        if p["content"] is not None:
            groups[p["content"]].append(p["ts"])
    want = {hashlib.sha256(c.encode("utf-8")).hexdigest(): (len(t), min(t)) for c, t in groups.items() if len(t) > 1}
    got = {r.digest: (r.copies, utc(r.first_ts)) for r in follow_jobs.duplicate_pages_job(spark, root).collect()}
    assert got == want and want


def test_follow_gains_and_spikes(spark, sf):
    f = brute.follow_heat(sf)
    gains = {(c, h): max(n - f[(c, h - HOUR)], 0) for (c, h), n in f.items() if (c, h - HOUR) in f}
    want = defaultdict(int)
    for (c, h), g in gains.items():
        d = h.astimezone(UTC8).date()
        for key in (("code_hour", c, h, d), ("hour", None, h, d), ("code_day", c, None, d), ("day", None, None, d)):
            want[key] += g
    got = {(r.grain, r.code, utc(r.hour), r.day): r.gain for r in follow_jobs.follow_gains_rollup_job(spark, sf).collect()}
    assert got == dict(want)
    hourly = defaultdict(int)
    for (a, c, m), n in brute.minute_heat(sf).items():
        hourly[(a, c, hour_of(m))] += n
    for (c, h), n in f.items():
        hourly[("follow", c, h)] += n
    limits = {"follow": 400, "search": 600, "visit": 2000}
    spikes = {(a, c, h): (n - hourly[(a, c, h - HOUR)], n - hourly[(a, c, h - HOUR)] > limits[a])
              for (a, c, h), n in hourly.items() if (a, c, h - HOUR) in hourly}
    got = {(r.action, r.code, utc(r.hour)): (r.delta, r.alert) for r in follow_jobs.spike_alerts_job(spark, sf).collect()}
    assert got == spikes
