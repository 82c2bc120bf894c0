import datetime as dt

import pytest

import brute
from tickerpulse.plans import heat_jobs


def as_utc(t):
    return t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def expected_heat(sf):
    return brute.minute_heat(sf)


def test_minute_heat_matches_brute_force(spark, sf, expected_heat):
    got = {(r.action, r.code, as_utc(r.minute)): r["count"]
           for r in heat_jobs.minute_heat_job(spark, sf).collect()}
    assert got == expected_heat


def test_minute_heat_on_odd_tables(spark, odd):
    got = {(r.action, r.code, as_utc(r.minute)): r["count"]
           for r in heat_jobs.minute_heat_job(spark, odd).collect()}
    assert got == brute.minute_heat(odd)


def test_bucket_totals_sum_to_heat(spark, sf, expected_heat):
    totals = heat_jobs.bucket_totals_job(spark, sf).collect()
    assert sum(r.total for r in totals) == sum(expected_heat.values())


def test_period_delta_rebuilds_counts(spark, sf):
    rows = heat_jobs.period_delta_job(spark, sf).collect()
    by_code = {}
    for r in sorted(rows, key=lambda r: (r.code, r.hour)):
        by_code.setdefault(r.code, []).append(r)
    for series in by_code.values():
        running = 0
        for r in series:
            running += r.delta
            assert running == r["count"]
