"""Sector boards, lost searches, the attention panel, news response and the stored heat table."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

import brute
from tickerpulse.plans import attention_jobs, heat_jobs

DAY = dt.timedelta(days=1)


@pytest.fixture(params=["sf", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def day_of(t):
    return t.astimezone(brute.UTC8).date()


def utc(t):
    return t.replace(tzinfo=dt.timezone.utc) if t.tzinfo is None else t.astimezone(dt.timezone.utc)


def tagged(root):
    listed, articles = brute.listed_codes(root), {r["url"]: r["ts"] for r in brute.rows(root, "news_articles")}
    return {(t["url"], c.strip(" ")): articles[t["url"]] for t in brute.rows(root, "news_tags") if t["url"] in articles
            for c in (t["stocks"] or "").split(",") if c.strip(" ") in listed}


def test_sector_board(spark, root):
    stocks = defaultdict(dict)
    for r in heat_jobs.attach_sectors_job(spark, root).collect():
        if r.sector is not None:
            stocks[r.day, r.kind, r.sector][r.code] = r.heat
    total = {k: sum(v.values()) for k, v in stocks.items()}
    want = set()
    for (day, kind, sector), codes in stocks.items():
        heat = total[day, kind, sector]
        rank = 1 + sum(n > heat for k, n in total.items() if k[:2] == (day, kind))
        top = min(codes, key=lambda c: (-codes[c], c))
        want.add((day, kind, sector, rank, heat, len(codes), top, codes[top]))
    got = attention_jobs.sector_heat_board_job(spark, root).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_unresolved_searches(spark, root):
    rules, aliases, want = brute.compiled_rules(root), brute.aliases(root), defaultdict(list)
    for c in brute.rows(root, "click_log"):
        hit = brute.last_hit(brute.url(c), rules)
        if hit and hit[1] == "search" and hit[2] and brute.resolve(hit[2], aliases) is None:
            want[hit[2]].append((c["ad"], c["ts"]))
    got = {r.token: (r.searches, r.subscribers, utc(r.last_ts)) for r in attention_jobs.unresolved_searches_job(spark, root).collect()}
    assert got == {t: (len(v), len({a for a, _ in v}), utc(max(ts for _, ts in v))) for t, v in want.items()}


def test_attention_panel(spark, root):
    counts = defaultdict(Counter)
    for (action, code, minute), n in brute.minute_heat(root).items():
        counts[day_of(minute), code][action] += n
    for (code, hour), n in brute.follow_heat(root).items():
        counts[day_of(hour), code]["follow"] += n
    for (_, code), ts in tagged(root).items():
        counts[day_of(ts), code]["news"] += 1
    names = {r["code"]: r["name"] for r in brute.rows(root, "instruments")}
    quotes = {(r["date"], r["code"]): (r["change"], r["volume"]) for r in brute.rows(root, "daily_quotes") if r["change"] < 1e308}
    want = {(day, code, names[code], n["search"], n["visit"], n["follow"], n["news"], *quotes.get((day, code), (None, None)))
            for (day, code), n in counts.items()}
    got = attention_jobs.stock_attention_panel_job(spark, root).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_news_response(spark, root):
    heat = defaultdict(Counter)
    for (_, code, minute), n in brute.minute_heat(root).items():
        heat[code][minute] += n
    want = {}
    for (url, code), ts in tagged(root).items():
        t = ts.replace(second=0, microsecond=0)
        before, after = (sum(n for m, n in heat[code].items() if a <= m < a + DAY) for a in (t - DAY, t))
        want[url, code] = (before, after, after - before)
    got = attention_jobs.news_heat_response_job(spark, root).collect()
    assert {(r.url, r.code): (r.before, r.after, r.change) for r in got} == want and len(got) == len(want)
    assert any(b or a for b, a, _ in want.values())
