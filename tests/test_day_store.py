"""Tables kept by day: replaced days, interrupted runs, backfills and erased subscribers."""

import datetime as dt
from collections import Counter

import pytest

import brute
from tickerpulse.functions.timecols import local_date
from tickerpulse.operators import alerts, day_store, writers
from tickerpulse.plans import quality_jobs
from tickerpulse.plans.common import table

D = [dt.date(2025, 3, n) for n in range(1, 9)]
UTC = dt.timezone.utc


def test_only_named_days_change_and_all_at_once(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "store")
    rows = lambda *found: spark.createDataFrame(found, "v string, day date")
    content = lambda *days: sorted(map(tuple, day_store.read_days(spark, path, "v string", days or None).collect()))
    assert content() == [] and day_store.stored_days(spark, path) == {}
    day_store.replace_days(rows(("a", D[0]), ("b", D[1]), ("b", D[1])), path, D[:3])
    assert day_store.stored_days(spark, path) == {D[0]: 1, D[1]: 2, D[2]: 0}
    day_store.replace_days(rows(("c", D[1]), ("not asked for", D[0])), path, [D[1]])
    assert content() == [("a", D[0]), ("c", D[1])] and content(D[1], D[2]) == [("c", D[1])]

    def broken(*_):
        raise OSError
    monkeypatch.setattr(day_store, "read_or_empty", broken)  # the run ends after its rows are written
    with pytest.raises(OSError):
        day_store.replace_days(rows(("d", D[0])), path, D[:2])
    monkeypatch.undo()
    assert content() == [("a", D[0]), ("c", D[1])]
    day_store.replace_days(rows(), path, D[:2])
    assert content() == []


def test_backfill_replaces_the_minutes_of_its_days(spark, odd, tmp_path):
    store = str(tmp_path / "heat")
    hits, instruments = table(spark, odd, "scored_hits"), table(spark, odd, "instruments")
    at = lambda day, hour: dt.datetime(2025, 3, day, hour, tzinfo=UTC)
    old = [("600000", at(5, 3), 7), ("old", at(5, 4), 1), ("old", at(9, 4), 2)]
    heat = spark.createDataFrame(old, quality_jobs.VISIT_HEAT)
    day_store.replace_days(heat.withColumn("day", local_date("minute")), store, [dt.date(2025, 3, 5), dt.date(2025, 3, 9)])
    listed, want = brute.listed_codes(odd), Counter()
    for r in brute.rows(odd, "scored_hits"):
        if 43 <= r["rule_id"] <= 91 and r["level"] is not None and r["level"] <= 2 and r["token"] in listed:
            if r["ts"].astimezone(brute.UTC8).date() in D[4:6]:
                want[r["token"], r["ts"].replace(second=0, microsecond=0)] += 1
    want = {(c, m): n for c, m, n in old} | want
    for _ in range(2):
        got = quality_jobs.backfill_visit_heat(spark, hits, instruments, store, D[4], D[5]).collect()
        assert {(r.code, r.minute.replace(tzinfo=UTC)): r["count"] for r in got} == want and len(got) == len(want)
    nothing = quality_jobs.backfill_visit_heat(spark, hits.limit(0), instruments, str(tmp_path / "empty"))
    assert nothing.count() == 0


def test_alerts_delivered_again_stay_single(spark, tmp_path):
    at = lambda hour: dt.datetime(2025, 3, 3, hour, tzinfo=UTC)
    hours = lambda *found: spark.createDataFrame([("visit", "600000", at(h), n) for h, n in found], "action string, code string, hour timestamp, count long")
    raised = alerts.spike_alerts(hours((1, 10), (2, 9_000), (3, 20_000)))
    for _ in range(2):
        writers.deliver_alerts(raised, str(tmp_path))
    writers.deliver_alerts(raised.where("hour > timestamp'2025-03-03 02:30:00'"), str(tmp_path))
    assert sorted(r.delta for r in spark.read.parquet(str(tmp_path / "notifier")).collect()) == [8_990, 11_000]
