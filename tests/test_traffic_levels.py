"""Abnormality levels from the click log: planted crawlers, sessions by plain Python, odd rows."""

import datetime as dt
import random
from collections import Counter, defaultdict

from tickerpulse.operators import quality, traffic_levels
from tickerpulse.plans import quality_jobs

START = dt.datetime(2025, 3, 3, 1, tzinfo=dt.timezone.utc)


def planted():
    """Made-up clicks: 200 people, one of them a keen reader, and three kinds of crawlers."""
    rng = random.Random(3)
    at = lambda seconds: START + dt.timedelta(seconds=seconds)
    rows = [(f"p{p}", at(day * 86_400 + rng.randrange(40_000) + 40 * k), f"{600_000 + rng.randrange(50)}")
            for p in range(200) for day in range(5) for k in range(rng.randrange(1, 5))]
    rows += [("keen", at(day * 86_400 + 300 * k), f"{600_000 + k % 6}") for day in range(5) for k in range(6)]
    rows += [("burst", at(i), f"{600_000 + i % 900}") for i in range(3_000)]
    rows += [("slow", at(600 * i), f"{600_000 + i % 700}") for i in range(700)]        # never pauses
    rows += [("one page", at(7_200 + i // 4), "600000") for i in range(2_000)]         # many hits, one token
    return rows


def test_crawlers_are_found_and_people_left_alone(spark):
    df = spark.createDataFrame(planted(), "ad string, ts timestamp, token string")
    levels = defaultdict(Counter)
    for r in traffic_levels.score_traffic(df).collect():
        levels[r.ad][r.level] += 1
    crawlers = {"burst", "slow", "one page"}
    assert all(min(levels[c]) > quality.ABNORMAL_ABOVE for c in crawlers), dict(levels)
    assert all(max(levels[ad]) <= quality.ABNORMAL_ABOVE for ad in levels.keys() - crawlers)


def test_sessions_match_brute_force(spark):
    rows = planted()
    by_ad = defaultdict(list)
    for ad, ts, token in rows:
        by_ad[ad].append((int(ts.timestamp()) // 60, token))
    want = {}
    for ad, clicks in by_ad.items():
        session = last = None
        for minute, token in sorted(clicks):
            if last is None or minute - last > 30:
                session = want[ad, minute] = []
            session.append((minute, token))
            last = minute
    got = {(r.ad, int(r.session.replace(tzinfo=dt.timezone.utc).timestamp()) // 60): r
           for r in traffic_levels.sessions(spark.createDataFrame(rows, "ad string, ts timestamp, token string")).collect()}
    assert got.keys() == want.keys()
    for key, clicks in want.items():
        assert got[key].hits == len(clicks) and got[key].busiest == max(Counter(m for m, _ in clicks).values())
        tokens = len({t for _, t in clicks})
        assert abs(got[key].tokens - tokens) <= 0.15 * tokens


def test_every_hit_keeps_its_row(spark, odd):
    found = quality_jobs.score_abnormal_traffic_job(spark, odd)
    clicks = quality_jobs.hits(spark, odd)
    keys = ["ad", "ts", "token", "rule_id", "action"]
    assert found.select(*keys).exceptAll(clicks.select(*keys)).count() == 0 and found.count() == clicks.count()
    assert found.where("level is null or level not between 0 and 6").count() == 0
    nobody = spark.createDataFrame([(None, START, None), (None, START, "a")], "ad string, ts timestamp, token string")
    assert [r.level for r in traffic_levels.score_traffic(nobody).collect()] == [0, 0]
    assert traffic_levels.score_traffic(nobody.limit(0)).count() == 0
