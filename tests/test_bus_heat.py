"""Live heat from raw bus messages: order, repeats, restarts and unusable messages."""

from collections import Counter

from pyspark.sql import functions as F

import brute
from tickerpulse.operators import offsets
from tickerpulse.plans import common
from tickerpulse.sources import logs
from tickerpulse.sources.tables import table_path
from tickerpulse.streaming import jobs


def expected(root):
    """Heat of all distinct offsets by plain Python, and the offsets that are no clicks."""
    rules, known, heat, rejects = brute.compiled_rules(root), brute.aliases(root), Counter(), set()
    for r in {r["offset"]: r for r in brute.rows(root, "relay_lines")}.values():
        parts = r["line"].split("\t")
        digits = parts[1] if len(parts) > 5 and parts[1].isascii() and parts[1].isdigit() else ""
        if not digits or not 946_684_800_000 <= int(digits) < 4_133_980_800_000:
            rejects.add(r["offset"])
            continue
        hit = brute.last_hit(parts[2] + parts[3], rules)
        code = hit and hit[2] and len(hit[2]) <= 6_000 and brute.resolve(hit[2], known)
        minute, arrived = int(digits) // 60_000, int(r["arrival"].timestamp()) // 60
        if code and not (hit[1] == "search" and minute > arrived):
            heat[hit[1], code, minute] += 1
    return heat, rejects


def counts(df):
    return Counter({(r.action, r.code, r.m): r["count"] for r in df.withColumn("m", F.expr("unix_seconds(minute) div 60")).collect()})


def test_shuffled_and_repeated_messages_count_once(spark, sf, tmp_path, monkeypatch):
    monkeypatch.setattr(offsets, "FOLD", 3)
    heat, rejects = expected(sf)
    lines = common.table(spark, sf, "relay_lines")
    landed, out = str(tmp_path / "landed"), str(tmp_path / "out")

    def run():
        messages = logs.read_bus(spark, landed, options={"maxFilesPerTrigger": "1"})
        return counts(jobs.run_bus_heat(spark, messages, common.table(spark, sf, "url_rules"), table_path(sf, "instruments"),
                                        out, str(tmp_path / "checkpoint")))

    lines.where("offset % 5 <> 0").repartition(3, F.xxhash64("offset")).write.parquet(landed)
    lines.where("offset % 7 = 0").coalesce(1).write.mode("append").parquet(landed)
    part = run()
    assert 0 < part.total() < heat.total()
    lines.repartition(2, F.rand(1)).write.mode("append").parquet(landed)  # the whole feed once more
    assert run() == heat
    assert run() == heat  # nothing new
    set_aside = [r.offset for r in spark.read.parquet(f"{out}/rejects").collect()]
    assert len(set_aside) == len(rejects) and set(set_aside) == rejects


def test_replayed_batch_takes_the_same_offsets(spark, tmp_path):
    path = str(tmp_path / "offsets")
    feed = lambda *numbers: spark.createDataFrame([(p, o) for o in numbers for p in (0, 1)], "partition int, offset long")
    for batch_id, numbers, new in [(0, (0, 1, 32_768, 32_769), 4), (1, (1, 2, 32_768, 10 ** 12), 2), (1, (1, 2, 32_768, 10 ** 12), 2),
                                   (2, (0, 2, 3, 3, 10 ** 12), 1)]:
        found = offsets.take_new(feed(*numbers), path, batch_id)
        assert found.count() == 2 * new
        offsets.record(found, path, batch_id)
