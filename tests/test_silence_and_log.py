"""Silent partitions and the message log, across batches, restarts and failures."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

import brute
from tickerpulse.plans.common import table
from tickerpulse.sources import logs
from tickerpulse.sources.tables import SCHEMAS
from tickerpulse.streaming import message_log, silence

UTC = dt.timezone.utc


def silent(messages):
    busy = defaultdict(set)
    for partition, arrival in messages:
        busy[partition].add(int(arrival.timestamp()) // 60)
    last, out = max(m for found in busy.values() for m in found), []
    for partition, found in busy.items():
        times = sorted(found)
        for a, b in zip(times, [*times[1:], None]):
            n = (b or last + 1) - a - 1
            if n:
                out.append((partition, a + 1, b, n, (n - 1) // 12 + 1))
    return sorted(out)


def as_runs(df):
    minute = lambda t: t and int(t.replace(tzinfo=UTC).timestamp()) // 60
    return sorted((r.partition, minute(r.silent_from), minute(r.resumed), r.minutes, r.alarms) for r in df.collect())


def test_alarms_are_sent_once_while_silence_lasts(spark, tmp_path):
    start = dt.datetime(2025, 3, 3, tzinfo=UTC)
    busy = {0: range(0, 90), 1: [*range(0, 10), *range(40, 90)], 2: [5, 6, 80], 3: [30]}
    feed = [(m, p, start + dt.timedelta(minutes=m, seconds=p)) for p, minutes in busy.items() for m in minutes]
    landed, out = str(tmp_path / "landed"), str(tmp_path / "out")
    sent = lambda: Counter((r.partition, (r.minute.replace(tzinfo=UTC) - start).seconds // 60) for r in spark.read.parquet(f"{out}/alarms").collect())
    for first in range(0, 90, 15):
        rows = [(p * 1_000 + m, p, at, "x") for m, p, at in feed if first <= m < first + 15 or m == first - 3]  # some come again
        spark.createDataFrame(rows, SCHEMAS["relay_lines"]).write.mode("append").parquet(landed)
        report = silence.watch_partitions(spark, logs.read_bus(spark, landed), out, str(tmp_path / "checkpoint"))
        if first == 15:
            assert sent() == Counter({(1, 10): 1, (1, 22): 1, (2, 7): 1, (2, 19): 1})  # both are still silent
    assert as_runs(report) == silent((p, at) for _, p, at in feed)
    assert sent() == Counter({(1, m): 1 for m in (10, 22, 34)} | {(2, m): 1 for m in (7, 19, 31, 43, 55, 67, 79, 81)}
                             | {(3, m): 1 for m in (31, 43, 55, 67, 79)})


def test_failed_batches_leave_no_message_behind(spark, odd, tmp_path):
    landed, log = str(tmp_path / "landed"), str(tmp_path / "log")
    table(spark, odd, "click_log").repartition(3).write.parquet(landed)
    rules = brute.compiled_rules(odd)
    hits = [(h, r["ts"]) for r in brute.rows(odd, "click_log") if (h := brute.last_hit(brute.url(r), rules)) and 0 < len(h[2]) <= 6_000]
    want = Counter(f"{token}\t{int(ts.timestamp() * 1_000 + 0.5)}\t{rule}" for (rule, _, token), ts in hits)

    def run(before_publishing=None):
        clicks = spark.readStream.schema(SCHEMAS["click_log"]).option("maxFilesPerTrigger", 1).parquet(landed)
        return message_log.run_hit_log(spark, clicks, table(spark, odd, "url_rules"), log, str(tmp_path / "checkpoint"), before_publishing)

    def fail(batch_id):
        if batch_id == 1:
            raise OSError

    with pytest.raises((StreamingQueryException, RuntimeError)):
        run(fail)
    part = message_log.read_log(spark, log)
    assert 0 < part.count() < want.total()
    for rows in (run().collect(), run().collect()):
        assert Counter(r.value for r in rows) == want and len({r.key for r in rows}) == len(rows)
        offsets = defaultdict(list)
        for r in rows:
            offsets[r.partition].append(r.offset)
        assert len(offsets) == 8 and all(sorted(o) == list(range(len(o))) for o in offsets.values())


def test_published_batch_is_not_written_again(spark, tmp_path):
    log = str(tmp_path / "log")
    messages = spark.range(20).select(F.col("id").cast("string").alias("key"), F.lit("v").alias("value"))
    message_log.append(messages, log, 0)
    message_log.append(messages, log, 0)
    message_log.append(messages.limit(0), log, 1)
    assert message_log.read_log(spark, log).count() == 20
