"""News tokens against a brute-force version; streams against their batch twins;
skew-safe numbering; plan shape of the core path."""

import datetime as dt

import brute
from tickerpulse.plans import  heat_jobs, news_jobs


def utc(t):
    return t if t is None or t.tzinfo else t.replace(tzinfo=dt.timezone.utc)


def test_tokens_match_brute_force(spark, odd):
    got = {(r.url, r.field, r.pos): r.term for r in news_jobs.tokenise_news_job(spark, odd).collect()}
    assert got == brute.news_tokens(odd)


def test_idf_law(spark, sf):
    rows = news_jobs.news_idf_job(spark, sf).collect()
    n = news_jobs.pipeline(spark, sf).articles.count()
    import math
    for r in rows:
        assert abs(r.idf - math.log(n / r.df)) < 1e-12


def test_rank_words_gaps(spark, sf):
    rows = news_jobs.rank_words_job(spark, sf).collect()
    by_entity = {}
    for r in rows:
        by_entity.setdefault((r.kind, r.entity), []).append((r["count"], r["rank"]))
    for items in by_entity.values():
        for c, rank in items:
            assert rank == 1 + sum(1 for c2, _ in items if c2 > c)


def test_minute_heat_plan_broadcasts_and_has_no_python(spark, sf):
    plan = heat_jobs.minute_heat_job(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
