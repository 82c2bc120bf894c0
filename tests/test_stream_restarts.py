"""Streaming jobs across a restart, a re-run with nothing new and a replayed batch."""

import datetime as dt

from pyspark.sql import functions as F

from tickerpulse.functions.timecols import minute_of, ts_lit
from tickerpulse.plans import common
from tickerpulse.sources.tables import table_path
from tickerpulse.streaming import jobs

UTC8 = dt.timezone(dt.timedelta(hours=8))


def as_dict(df):
    return {(r.action, r.code, r.minute): r["count"] for r in df.collect()}


def test_live_heat_survives_restart_and_rerun(spark, sf, tmp_path):
    clicks = common.table(spark, sf, "click_log")
    split = ts_lit(dt.datetime(2025, 3, 9, tzinfo=UTC8))
    landed, out, ckpt = str(tmp_path / "landed"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    rules = common.table(spark, sf, "url_rules")
    inst = table_path(sf, "instruments")
    jobs.land_feed(clicks.where(F.col("arrival") < split), landed)
    jobs.run_live_heat(spark, landed, rules, inst, out, ckpt)
    jobs.land_feed(clicks.where(F.col("arrival") >= split), landed, mode="append")
    after_restart = as_dict(jobs.run_live_heat(spark, landed, rules, inst, out, ckpt))
    rerun = as_dict(jobs.run_live_heat(spark, landed, rules, inst, out, ckpt))
    ev = common.resolved_clicks(spark, sf)
    future = (F.col("action") == "search") & (minute_of("ts") > minute_of("arrival"))
    batch = as_dict(ev.where(~future).groupBy("action", "code", minute_of("ts").alias("minute")).count())
    assert after_restart == batch
    assert rerun == batch


def test_follow_stream_runs_on_a_trigger(spark, sf, tmp_path):
    from tickerpulse.plans import follow_jobs
    landed, out, ckpt = str(tmp_path / "landed"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    jobs.land_feed(common.table(spark, sf, "page_snapshots"), landed, by="ts")
    q = jobs.run_hourly_follows(spark, landed, common.table(spark, sf, "instruments"), out, ckpt,
                                processing_time="1 second")
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    got = {(r.code, r.hour): r["count"] for r in jobs.follow_counts(spark, out).collect()}
    want = {(r.code, r.hour): r["count"] for r in follow_jobs.follow_heat_job(spark, sf).collect()}
    assert got == want


def test_relay_archive_files_and_keyword_archive(spark, odd, tmp_path):
    import os
    landed, out, ckpt = str(tmp_path / "landed"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    jobs.land_feed(common.table(spark, odd, "relay_lines"), landed)
    archive = jobs.run_relay_archive(spark, landed, out, ckpt)
    keywords = jobs.read_archive(spark, f"{out}/keywords")
    cols = ["offset", "ts", "keyword", "day", "hour"]
    want = archive.where("has_keyword").select(*cols)
    assert keywords.select(*cols).exceptAll(want).count() == 0 and want.exceptAll(keywords.select(*cols)).count() == 0
    days = [d for b in os.listdir(f"{out}/archive") if b.startswith("batch_id=")
            for d in os.listdir(f"{out}/archive/{b}") if d.startswith("day=")]
    assert days
    counts = spark.read.parquet(f"{out}/ingest_counts")
    assert counts.count() > 0


def test_live_heat_publishes_one_message_per_action_and_batch(spark, sf, tmp_path):
    import json
    landed, out, ckpt = str(tmp_path / "landed"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    jobs.land_feed(common.table(spark, sf, "click_log"), landed)
    heat = jobs.run_live_heat(spark, landed, common.table(spark, sf, "url_rules"), table_path(sf, "instruments"),
                              out, ckpt)
    msgs = spark.read.parquet(f"{out}/messages").collect()
    keys = [(r.batch_id, r.action) for r in msgs]
    assert len(keys) == len(set(keys))
    totals = {}
    for r in msgs:
        for e in json.loads(r.value)["stock"]:
            totals[(r.action, e["code"])] = totals.get((r.action, e["code"]), 0) + e["value"]
    want = {}
    for r in heat.collect():
        want[(r.action, r.code)] = want.get((r.action, r.code), 0) + r["count"]
    assert totals == want


def test_late_messages_reach_their_closed_days(spark, tmp_path):
    import datetime as dt
    import json
    day = lambda n: dt.datetime(2025, 3, n, 4, tzinfo=dt.timezone.utc)
    # Made-up messages; the second file returns to a day that the first one closed.
    for i, days in enumerate([(3, 4), (3, 5)]):
        rows = [("visit", day(n), json.dumps({"stock": [{"code": "600000", "value": n}]})) for n in days]
        spark.createDataFrame(rows, jobs.MESSAGE_SCHEMA).coalesce(1).write.mode("append").json(str(tmp_path / "msgs"))
        jobs.run_daily_from_messages(spark, str(tmp_path / "msgs"), str(tmp_path / "out"), str(tmp_path / "ck"))
    closed = {(r.day.day, r["count"]) for r in spark.read.parquet(str(tmp_path / "out/closed_days")).collect()}
    assert closed == {(3, 6), (4, 4)}
