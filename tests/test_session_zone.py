"""Results do not depend on the session time zone: the business calendar is UTC+8 by rule."""

import pytest

from tickerpulse.plans import follow_jobs, heat_jobs, ingest_jobs, quality_jobs

JOBS = [heat_jobs.minute_heat_job, heat_jobs.month_matrix_job, heat_jobs.daily_heat_report_job,
        heat_jobs.heat_messages_job, heat_jobs.dense_series_job, ingest_jobs.offline_extract_hits_job,
        ingest_jobs.relay_keyed_messages_job, quality_jobs.classify_by_era_job, quality_jobs.host_quality_job,
        follow_jobs.follow_gains_rollup_job, ingest_jobs.validate_relay_lines_job]


def rows(df):
    out = []
    for r in df.collect():
        out.append(tuple(tuple(sorted(v.items())) if isinstance(v, dict)
                         else tuple(map(tuple, v)) if isinstance(v, list) else v for v in r))
    return sorted(out, key=repr)


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_in_another_session_zone(spark, odd, job):
    base = rows(job(spark, odd))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = rows(job(spark, odd))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == base
