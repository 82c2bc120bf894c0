"""Readers and small feed operators on small inputs built by the tests (including odd rows)."""

import datetime as dt
import json

from tickerpulse.operators import feeds, heat
from tickerpulse.plans import common
from tickerpulse.sources import logs

UTC = dt.timezone.utc


def test_read_logs_layouts(spark, tmp_path):
    p = tmp_path / "logs.txt"
    p.write_text("a\tb\t\t\nc  d\te\n\n", encoding="utf-8")
    tab = {r.line: r.n_fields for r in logs.read_logs(spark, str(p), "tab").collect()}
    assert tab == {"a\tb\t\t": 4, "c  d\te": 2, "": 1}
    ws = {r.line: r.n_fields for r in logs.read_logs(spark, str(p), "whitespace").collect()}
    assert ws["c  d\te"] == 3


def test_load_lookup_kinds(spark, tmp_path):
    (tmp_path / "rules.txt").write_text("﻿a.example.*q=(.*)\n\nb.example/(\\d{6})/\n", encoding="utf-8")
    rules = [(r.rule_id, r.pattern) for r in logs.load_lookup(spark, str(tmp_path / "rules.txt"), "rules").collect()]
    assert rules == [(1, "a.example.*q=(.*)"), (2, "b.example/(\\d{6})/")]
    (tmp_path / "hosts.txt").write_text("﻿news  www.a.example \nforum\tb.example\n", encoding="utf-8")
    hosts = {(r.label, r.host) for r in logs.load_lookup(spark, str(tmp_path / "hosts.txt"), "hosts").collect()}
    assert hosts == {("news", "www.a.example"), ("forum", "b.example")}


def test_read_orc_logs(spark, tmp_path):
    path = str(tmp_path / "orc")
    spark.createDataFrame([("a.example/x?q=1", 5), (None, 6)], "u string, n int").write.orc(path)
    got = {r.url for r in logs.read_orc_logs(spark, path).collect()}
    assert got == {"a.example/x?q=1", None}


def test_read_period_skips_missing_days(spark, tmp_path):
    root = str(tmp_path / "table")
    df = spark.createDataFrame([(dt.date(2025, 3, d), d) for d in (1, 2, 4, 5)], "day date, v int")
    df.write.partitionBy("day").parquet(root)
    got = sorted(r.v for r in logs.read_period(spark, root, dt.date(2025, 3, 2), dt.date(2025, 3, 4)).collect())
    assert got == [2, 4]


def test_scan_time_range_is_half_open(spark):
    ts = [dt.datetime(2025, 3, 3, h, tzinfo=UTC) for h in (0, 1, 2)]
    df = spark.createDataFrame([(t,) for t in ts], "ts timestamp")
    got = logs.scan_time_range(df, ts[0], ts[2]).count()
    assert got == 2


def test_union_listed_oversize_future(spark):
    a = spark.createDataFrame([("000001", 1)], "code string, n int")
    b = spark.createDataFrame([("600000", 2), ("600000", 2)], "code string, n int")
    u = feeds.union_feeds({"r0": a, "r1": b})
    assert sorted((r.region, r.code) for r in u.collect()) == [("r0", "000001"), ("r1", "600000"), ("r1", "600000")]
    codes = spark.createDataFrame([("600000",), ("600000",)], "code string")
    assert feeds.keep_listed(u, codes).count() == 2
    t = spark.createDataFrame([("x" * 5,), ("é" * 3,), (None,)], "t string")
    assert feeds.drop_oversize(t, "t", 4).count() == 2
    assert feeds.drop_oversize(t, "t", 4, unit="bytes").count() == 1
    now = dt.datetime(2025, 3, 3, 1, 0, 30, tzinfo=UTC)
    hits = spark.createDataFrame(
        [("search", now + dt.timedelta(minutes=2), now), ("visit", now + dt.timedelta(minutes=2), now),
         ("search", now, now)], "action string, ts timestamp, arrival timestamp")
    assert sorted(r.action for r in feeds.drop_future(hits).collect()) == ["search", "visit"]


def test_validate_rows(spark):
    lines = spark.createDataFrame([("a\t12\tc",), ("a\tx\tc",), ("a\t12",), ("a\t12\tc\t",)], "line string")
    got = {r.line: r.reason for r in feeds.validate_rows(lines, exact=3, numeric=[2]).collect()}
    assert got == {"a\t12\tc": None, "a\tx\tc": "not_numeric", "a\t12": "field_count", "a\t12\tc\t": "field_count"}


def test_publish_heat_chunks_cover_every_stock(spark, sf):
    msgs = heat.heat_messages(common.minute_heat(spark, sf))
    whole = {(r.action, r.minute): len(json.loads(r.value)["stock"]) for r in feeds.publish_heat(msgs).collect()}
    parts = {}
    for r in feeds.publish_heat(msgs, chunk=1).collect():
        parts[(r.action, r.minute)] = parts.get((r.action, r.minute), 0) + len(json.loads(r.value)["stock"])
    assert parts == whole
