"""Every view of minute heat compared with the same rule applied in plain Python
to a brute-force minute heat."""

import datetime as dt
from collections import defaultdict

import pytest

import brute
from tickerpulse.plans import heat_jobs

UTC = dt.timezone.utc
UTC8 = dt.timezone(dt.timedelta(hours=8))
HOUR = dt.timedelta(hours=1)


def utc(t):
    return t if t is None or t.tzinfo else t.replace(tzinfo=UTC)


def day8(t):
    return t.astimezone(UTC8).date()


def hour_of(t):
    return t.replace(minute=0, second=0, microsecond=0)


@pytest.fixture(scope="module")
def H(sf):
    return brute.minute_heat(sf)


def test_bucket_totals(spark, sf, H):
    want = defaultdict(int)
    for (a, c, m), n in H.items():
        want[(a, m)] += n
    got = {(r.action, utc(r.minute)): r.total for r in heat_jobs.bucket_totals_job(spark, sf).collect()}
    assert got == dict(want)


def test_month_matrix(spark, sf, H):
    want = defaultdict(lambda: defaultdict(int))
    for (a, c, m), n in H.items():
        d = day8(m)
        want[(a, d.strftime("%Y-%m"), c)][d.day] += n
    got = {(r.action, r.month, r.code): dict(r.days) for r in heat_jobs.month_matrix_job(spark, sf).collect()}
    assert got == {k: dict(v) for k, v in want.items()}


def test_peak_stock(spark, sf, H):
    hourly = defaultdict(int)
    for (a, c, m), n in H.items():
        hourly[(a, hour_of(m), c)] += n
    best = {}
    for (a, h, c), n in hourly.items():
        cur = best.get((a, h))
        if cur is None or n > cur[1] or (n == cur[1] and c < cur[0]):
            best[(a, h)] = (c, n)
    got = {(r.action, utc(r.hour)): (r.code, r["count"]) for r in heat_jobs.peak_stock_job(spark, sf).collect()}
    assert got == best


def test_freshness(spark, sf, H):
    want = {}
    for (a, c, m) in H:
        want[a] = max(want.get(a, m), m)
    got = {r.action: utc(r.latest) for r in heat_jobs.freshness_job(spark, sf).collect()}
    assert got == want


def test_day_to_date(spark, sf, H):
    series = defaultdict(list)
    for (a, c, m), n in H.items():
        series[(a, c, day8(m))].append((m, n))
    want = {}
    for (a, c, _), items in series.items():
        acc = 0
        for m, n in sorted(items):
            acc += n
            want[(a, c, m)] = (n, acc)
    got = {(r.action, r.code, utc(r.minute)): (r["count"], r.accum)
           for r in heat_jobs.day_to_date_job(spark, sf).collect()}
    assert got == want


def visit_hours(H):
    v = defaultdict(int)
    for (a, c, m), n in H.items():
        if a == "visit":
            v[(c, hour_of(m))] += n
    return v


def test_period_delta(spark, sf, H):
    v = visit_hours(H)
    last = max(h for _, h in v)
    keys = set(v) | {(c, h + HOUR) for c, h in v}
    want = {}
    for c, h in keys:
        if h <= last:
            cnt = v.get((c, h), 0)
            want[(c, h)] = (cnt, cnt - v.get((c, h - HOUR), 0))
    got = {(r.code, utc(r.hour)): (r["count"], r.delta) for r in heat_jobs.period_delta_job(spark, sf).collect()}
    assert got == want


def test_strict_delta(spark, sf, H):
    v = visit_hours(H)
    want = {(c, h): (v[(c, h - HOUR)], n, n - v[(c, h - HOUR)]) for (c, h), n in v.items() if (c, h - HOUR) in v}
    got = {(r.code, utc(r.hour)): (r.previous, r["count"], r.delta)
           for r in heat_jobs.strict_delta_job(spark, sf).collect()}
    assert got == want


def test_dense_series(spark, sf, H):
    start = dt.datetime(2025, 3, 4, 9, 0, tzinfo=UTC8).astimezone(UTC)
    want = {}
    for i in range(361):
        m = start + dt.timedelta(minutes=i)
        want[m] = sum(n for (a, c, mm), n in H.items() if a == "visit" and mm == m)
    got = {utc(r.minute): r["count"] for r in heat_jobs.dense_series_job(spark, sf).collect()}
    assert got == want


def test_instrument_series(spark, sf, H):
    per_code = defaultdict(int)
    for (a, c, m), n in H.items():
        if a == "visit":
            per_code[c] += n
    top = min(per_code, key=lambda c: (-per_code[c], c))
    lo = dt.datetime(2025, 3, 4, tzinfo=UTC8)
    hi = dt.datetime(2025, 3, 5, tzinfo=UTC8)
    want = {m: n for (a, c, m), n in H.items() if a == "visit" and c == top and lo < m < hi}
    rows = heat_jobs.instrument_series_job(spark, sf).collect()
    assert {r.code for r in rows} <= {top}
    assert {utc(r.minute): r["count"] for r in rows} == want


def test_instrument_totals(spark, sf, H):
    want = defaultdict(int)
    for (a, c, m), n in H.items():
        if day8(m) == dt.date(2025, 3, 5):
            want[(a, c)] += n
    got = {(r.action, r.code): r.total for r in heat_jobs.instrument_totals_job(spark, sf).collect()}
    assert got == dict(want)


def test_active_cells(spark, sf, H):
    cells = defaultdict(set)
    for (a, c, m) in H:
        cells[(a, day8(m))].add((c, hour_of(m)))
    got = {(r.action, r.day): r.cells for r in heat_jobs.active_cells_job(spark, sf).collect()}
    assert got == {k: len(v) for k, v in cells.items()}


def test_daily_heat_report(spark, sf, H):
    days = defaultdict(lambda: [0, 0])
    for (a, c, m), n in H.items():
        days[day8(m)][0 if a == "search" else 1] += n
    want = {d: (s, v, s + v) for d, (s, v) in days.items()}
    tot_s = sum(s for s, _ in days.values())
    tot_v = sum(v for _, v in days.values())
    want[None] = (tot_s, tot_v, tot_s + tot_v)
    got = {r.day: (r.search, r.visit, r.total) for r in heat_jobs.daily_heat_report_job(spark, sf).collect()}
    assert got == want


def test_heat_messages(spark, sf, H):
    msgs = defaultdict(list)
    for (a, c, m), n in H.items():
        msgs[(a, m)].append((c, n))
    got = {}
    for r in heat_jobs.heat_messages_job(spark, sf).collect():
        m = utc(r.minute)
        local = m.astimezone(UTC8)
        assert (r.stamp, r.month, r.day, r.hour) == (int(m.timestamp()), local.month, local.day, local.hour)
        got[(r.action, m)] = [(s.code, s.value) for s in r.stock]
    assert got == {k: sorted(v) for k, v in msgs.items()}


def test_merge_counts_equals_heat(spark, sf, H):
    got = {(r.action, r.code, utc(r.minute)): r["count"] for r in heat_jobs.merge_counts_job(spark, sf).collect()}
    assert got == H


def test_day_views_split_today_from_history(spark, sf, H):
    from tickerpulse.operators import heat
    from tickerpulse.plans import common
    as_of = dt.datetime(2025, 3, 10, 9, 30, tzinfo=UTC8)
    start = dt.datetime(2025, 3, 10, tzinfo=UTC8)
    v = heat.day_views(common.minute_heat(spark, sf), as_of)
    today = {(r.action, r.code, utc(r.minute)): r["count"] for r in v["today"].collect()}
    assert today == {k: n for k, n in H.items() if start <= k[2] <= as_of}
    history = v["history"].count()
    assert history == sum(1 for k in H if k[2] < start)
    marks = {r.action: utc(r.latest) for r in v["freshness"].collect()}
    for a, latest in marks.items():
        assert latest == max(k[2] for k in H if k[0] == a and start - dt.timedelta(hours=2) <= k[2] <= as_of)
