"""Audiences, conversions and portfolios against plain-Python versions."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

import brute
from tickerpulse.operators import audience, follows
from tickerpulse.plans import attention_jobs

DAY, HALF_HOUR, UTC = dt.timedelta(1), dt.timedelta(minutes=30), dt.timezone.utc


def day_of(ts):
    return ts.astimezone(brute.UTC8).date()


def clicks(root):
    rules, known = brute.compiled_rules(root), brute.aliases(root)
    for r in brute.rows(root, "click_log"):
        hit = brute.last_hit(brute.url(r), rules)
        code = hit and hit[2] and brute.resolve(hit[2], known)
        if code:
            yield r["ad"], code, hit[1], r["ts"]


def audiences(found):
    people, n = defaultdict(set), Counter()
    for ad, code, _, ts in found:
        people[code, day_of(ts)].add(ad)
        n[code, day_of(ts)] += 1
    out = {}
    for (code, day), ads in people.items():
        earlier = set().union(*(a for (c, d), a in people.items() if c == code and d < day))
        week = set().union(*(people.get((code, day - k * DAY), set()) for k in range(7)))
        out[day, code] = (n[code, day], len(ads), len(ads - earlier), len(week))
    return out


def conversions(found):
    visits, out = defaultdict(list), defaultdict(lambda: [0, 0])
    for ad, code, action, ts in found:
        if action == "visit":
            visits[ad, code].append(ts)
    for ad, code, action, ts in found:
        if action == "search":
            out[day_of(ts), code][0] += 1
            out[day_of(ts), code][1] += any(ts < v <= ts + HALF_HOUR for v in visits[ad, code])
    return {k: (n, f, f / n) for k, (n, f) in out.items()}


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_jobs_match_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    found = list(clicks(root))
    got = {(r.day, r.code): (r.clicks, r.subscribers, r.newcomers, r.week) for r in attention_jobs.stock_audience_job(spark, root).collect()}
    assert got == audiences(found)
    got = {(r.day, r.code): (r.searches, r.followed, r.rate) for r in attention_jobs.search_conversion_job(spark, root).collect()}
    assert got == conversions(found)


def test_visits_at_the_limits(spark):
    start = dt.datetime(2025, 3, 3, 15, 50, tzinfo=UTC)  # ten minutes before the day ends
    at = lambda seconds: start + dt.timedelta(seconds=seconds)
    found = [("a", "x", "search", at(0)), ("a", "x", "visit", at(1_800)), ("b", "x", "search", at(0)), ("b", "x", "visit", at(1_801)),
             ("c", "x", "search", at(5)), ("c", "x", "visit", at(5)), ("d", "x", "search", at(9)), ("d", "y", "visit", at(10)), ("d", "x", "search", at(3)),
             ("d", "x", "visit", at(8)), ("", "x", "search", at(700)), ("", "x", "search", at(700)), ("", "x", "visit", at(2_000))]
    df = spark.createDataFrame(found, "ad string, code string, action string, ts timestamp")
    assert {(r.day, r.code): (r.searches, r.followed, r.rate) for r in audience.search_conversion(df).collect()} == conversions(found)


def portfolios(pages, listed):
    """``pages`` are (user, ts, snapshot, codes)."""
    held, changes = defaultdict(set), defaultdict(lambda: [0, 0])
    for user, ts, _, codes in sorted(pages, key=lambda p: p[1:3]):
        codes = set(codes) & listed
        for c in codes - held[user]:
            changes[day_of(ts), c][0] += 1
        for c in held[user] - codes:
            changes[day_of(ts), c][1] += 1
        held[user] = codes
    return {(d, c): (a, b, sum(x - y for (e, k), (x, y) in changes.items() if k == c and e <= d)) for (d, c), (a, b) in changes.items()}


def as_changes(df):
    return {(r.day, r.code): (r.added, r.dropped, r.followers) for r in df.collect()}


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_portfolio_changes_match_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    pages = []
    for p in brute.rows(root, "page_snapshots"):
        user = brute.USER_ID.search(p["content"] or "")
        if user:
            pages.append((user.group(1), p["ts"], p["snapshot"], brute.QUOTED_CODE.findall(p["content"])))
    assert as_changes(attention_jobs.portfolio_changes_job(spark, root)) == portfolios(pages, brute.listed_codes(root))


def test_a_user_with_many_pages(spark):
    start = dt.datetime(2025, 3, 3, 3, tzinfo=UTC)
    codes = [["600000"], ["600000", "600001"], [], ["600001", "600001"], ["600002", "600001"], ["600002", "999999"]]
    pages = [("7", start + dt.timedelta(hours=5 * (i // 2)), f"s{i}", codes[i * i % 6]) for i in range(40)]
    pages += [("8", start + dt.timedelta(days=i), f"t{i}", codes[i % 6]) for i in range(5)]
    rows = [(s, ts, f"['userid'] = '{u}' " + " ".join(f'"{c}"' for c in found)) for u, ts, s, found in pages]
    rows += [("z", start, '"600000" without a user'), ("y", start, None), ("x", start, "")]
    listed = {"600000", "600001", "600002"}
    got = follows.portfolio_changes(spark.createDataFrame(rows, "snapshot string, ts timestamp, content string"),
                                    spark.createDataFrame([(c,) for c in listed], "code string"))
    assert as_changes(got) == portfolios(pages, listed)
