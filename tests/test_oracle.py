"""Jobs compared with their expected-result SQL run by DuckDB over the same files."""

import datetime as dt
import math
from collections import Counter

import duckdb
import pytest

from tickerpulse.plans import follow_jobs, heat_jobs, ingest_jobs, news_jobs, oracle_sql, quality_jobs

TABLES = ["scored_hits", "instruments", "relay_lines", "news_tags", "click_log", "top_news",
          "daily_quotes", "allowed_hosts", "entity_dict", "page_snapshots"]

CASES = [
    (quality_jobs.classify_by_era_job, oracle_sql.CLASSIFY_BY_ERA_SQL),
    (quality_jobs.host_quality_job, oracle_sql.HOST_QUALITY_SQL),
    (quality_jobs.abnormal_share_job, oracle_sql.ABNORMAL_SHARE_SQL),
    (quality_jobs.filter_level_job, oracle_sql.FILTER_LEVEL_SQL),
    (quality_jobs.visit_heat_backfill_job, oracle_sql.VISIT_HEAT_BACKFILL_SQL),
    (quality_jobs.replace_counts_job, oracle_sql.REPLACE_COUNTS_SQL),
    (news_jobs.collect_tags_job, oracle_sql.COLLECT_TAGS_SQL),
    (ingest_jobs.keyword_clicks_job, oracle_sql.KEYWORD_CLICKS_SQL),
    (ingest_jobs.sequence_audit_job, oracle_sql.SEQUENCE_AUDIT_SQL),
    (news_jobs.top_news_report_job, oracle_sql.TOP_NEWS_REPORT_SQL),
    (ingest_jobs.allowed_host_list_job, oracle_sql.ALLOWED_HOST_LIST_SQL),
    (heat_jobs.instrument_aliases_job, oracle_sql.INSTRUMENT_ALIASES_SQL),
    (quality_jobs.resolve_exact_job, oracle_sql.RESOLVE_EXACT_SQL),
    (quality_jobs.additive_heat_supply_job, oracle_sql.ADDITIVE_HEAT_SUPPLY_SQL),
    (quality_jobs.daily_traffic_profile_job, oracle_sql.DAILY_TRAFFIC_PROFILE_SQL),
    (news_jobs.entity_vocabulary_job, oracle_sql.ENTITY_VOCABULARY_SQL),
    (ingest_jobs.validate_relay_lines_job, oracle_sql.VALIDATE_RELAY_LINES_SQL),
    (ingest_jobs.ingest_quality_job, oracle_sql.INGEST_QUALITY_SQL),
    (ingest_jobs.compact_hourly_job, oracle_sql.COMPACT_HOURLY_SQL),
    (ingest_jobs.feed_gap_report_job, oracle_sql.FEED_GAP_REPORT_SQL),
    (ingest_jobs.categorise_hosts_job, oracle_sql.CATEGORISE_HOSTS_SQL),
    (follow_jobs.extract_follows_job, oracle_sql.EXTRACT_FOLLOWS_SQL),
    (follow_jobs.follow_heat_job, oracle_sql.FOLLOW_HEAT_SQL),
    (follow_jobs.distinct_follow_heat_job, oracle_sql.DISTINCT_FOLLOW_HEAT_SQL),
    (follow_jobs.snapshot_counts_job, oracle_sql.SNAPSHOT_COUNTS_SQL),
    (follow_jobs.follow_gains_rollup_job, oracle_sql.FOLLOW_GAINS_ROLLUP_SQL),
]


def norm(v):
    if isinstance(v, dt.datetime):
        return (v if v.tzinfo else v.replace(tzinfo=dt.timezone.utc)).astimezone(dt.timezone.utc)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def duck(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


@pytest.mark.parametrize("which", ["sf", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    df = job(spark, root)
    cols, expected = duck(root, sql)
    assert df.columns == cols
    got = Counter(tuple(norm(v) for v in r) for r in df.collect())
    want = Counter(tuple(norm(v) for v in r) for r in expected)
    assert got == want
