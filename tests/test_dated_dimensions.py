"""Names and rule ids that change over time."""

import datetime as dt
from collections import Counter

import brute
from tickerpulse.functions.timecols import ts_lit
from tickerpulse.operators import names, quality
from tickerpulse.plans import heat_jobs
from tickerpulse.plans.common import table

UTC = dt.timezone.utc
RENAMED = dt.datetime(2025, 3, 9, 16, tzinfo=UTC)
START = dt.datetime(2000, 1, 1, tzinfo=UTC)


def rotated(instruments):
    """Every stock from 300000 on takes the names of the next one."""
    moved = sorted((r for r in instruments if r["code"] >= "300000"), key=lambda r: r["code"])
    new = {a["code"]: {n: b[n] for n in names.NAMES} for a, b in zip(moved, moved[1:] + moved[:1])}
    return [r | new.get(r["code"], {}) for r in instruments]


def test_clicks_count_for_the_stock_of_their_day(spark, odd):
    before = brute.rows(odd, "instruments")
    after = rotated(before)
    known, rules, want = (brute.aliases(odd, before), brute.aliases(odd, after)), brute.compiled_rules(odd), Counter()
    for r in brute.rows(odd, "click_log"):
        hit = brute.last_hit(brute.url(r), rules)
        code = hit and hit[2] and brute.resolve(hit[2], known[r["ts"] >= RENAMED])
        if code:
            want[hit[1], code, r["ts"].astimezone(brute.UTC8).date()] += 1
    columns = ["code", *names.NAMES]
    new = spark.createDataFrame([tuple(r[c] for c in columns) for r in after], ", ".join(f"{c} string" for c in columns))
    history = names.reload_names(spark.createDataFrame([], names.HISTORY), table(spark, odd, "instruments"), ts_lit(START))
    history = names.reload_names(history, new, ts_lit(RENAMED))
    got = {(r.action, r.code, r.day): r["count"] for r in heat_jobs.dated_name_heat(spark, odd, history).collect()}
    assert got == want


def test_reload_adds_versions_only_for_changes(spark):
    schema = "code string, name_encoded string, short_spelling string, long_name string"
    stocks = lambda *rows: spark.createDataFrame(rows, schema)
    day = lambda n: ts_lit(START + dt.timedelta(n))
    first = stocks(("600000", "%A", "a", None), ("600001", None, "b", "B"), ("600002", "%C", "c", "C"))
    history = names.reload_names(spark.createDataFrame([], names.HISTORY), first, day(0))
    assert names.reload_names(history, first, day(1)).exceptAll(history).count() == 0
    second = stocks(("600000", "%A", "a", None), ("600001", None, "x", "B"), ("600003", "%C", "c", "C"))
    history = names.reload_names(history, second, day(2))
    versions = sorted((r.code, r.short_spelling, r.valid_from.day, r.valid_until and r.valid_until.day) for r in history.collect())
    assert versions == [("600000", "a", 1, None), ("600001", "b", 1, 3), ("600001", "x", 3, None), ("600002", "c", 1, 3), ("600003", "c", 3, None)]
    hits = spark.createDataFrame([(t, START + dt.timedelta(n)) for t in ("c", "b", "x", "600002", "a") for n in (-1, 1, 2)], "token string, ts timestamp")
    found = sorted((r.token, r.ts.day, r.code) for r in names.resolve_dated(hits, history).collect())
    assert found == [("600002", 2, "600002"), ("a", 2, "600000"), ("a", 3, "600000"), ("b", 2, "600001"),
                     ("b", 3, "600001"),  # by its long name, which stayed
                     ("c", 2, "600002"), ("c", 3, "600003"), ("x", 3, "600001")]


def test_eras_come_from_a_table(spark):
    eras = quality.load_eras(spark.createDataFrame(
        [(dt.date(2020, 2, 1), False, 1, 9, 10, 20), (dt.date(2020, 1, 1), True, 1, 1, 2, 9)],
        "since date, first_digit boolean, search_from int, search_to int, visit_from int, visit_to int"))
    at = lambda month, day=2: dt.datetime(2020, month, day, 1, tzinfo=UTC)
    hits = [(at(1), 15), (at(1), 2), (at(2), 2), (at(2), 15), (at(2), 15), (at(2), 30), (at(2), None), (dt.datetime(2019, 1, 1, tzinfo=UTC), 1)]
    got = quality.classify_by_era(spark.createDataFrame(hits, "ts timestamp, rule_id int"), eras)
    assert sorted((r.action, r.day.month, r.hits) for r in got.collect()) == [("search", 1, 1), ("search", 2, 1), ("visit", 1, 1), ("visit", 2, 2)]
