"""Related stocks, delivery reports and files named in a list, against plain-Python versions."""

import datetime as dt
from collections import defaultdict

import pytest

import brute
from tickerpulse.operators import audience
from tickerpulse.plans import ingest_jobs, quality_jobs

UTC = dt.timezone.utc


def related(visits, top=10):
    people = defaultdict(set)
    for ad, code in visits:
        people[code].add(ad)
    out = {}
    for a in people:
        found = [(-len(people[a] & people[b]) / len(people[a] | people[b]), -len(people[a] & people[b]), b)
                 for b in people if a != b and people[a] & people[b]]
        for n, (score, shared, b) in enumerate(sorted(found)[:top], 1):
            out[a, n] = (b, -shared, -score)
    return out


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_related_stocks_match_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    listed = brute.listed_codes(root)
    visits = {(r["ad"], r["token"]) for r in brute.rows(root, "scored_hits")
              if 43 <= r["rule_id"] <= 91 and r["level"] is not None and r["level"] <= 2 and r["token"] in listed}
    got = {(r.code, r.n): (r.related, r.shared, r.score) for r in quality_jobs.related_stocks_job(spark, root).collect()}
    assert got == related(visits)


def test_one_subscriber_with_all_stocks(spark):
    codes = [f"{600_000 + i}" for i in range(300)]
    visits = {("crawler", c) for c in codes} | {(f"s{i}", codes[(i * k) % 300]) for i in range(1, 80) for k in range(1, 6)}
    df = spark.createDataFrame([*visits, *list(visits)[:50]], "ad string, code string")
    got = audience.related_stocks(df, top=5)
    assert {(r.code, r.n): (r.related, r.shared, r.score) for r in got.collect()} == related(visits, 5)
    shared = audience.shared_subscribers(df)
    assert shared.count() == 300 * 299 // 2 and shared.where("a >= b").count() == 0


def delivery_runs(clicks, step=5, grace=30):
    slots = defaultdict(list)
    for ts, arrival in clicks:
        slots[int(ts.timestamp()) // step * step].append(arrival)
    out = []
    for slot in range(min(slots), max(slots) + 1, step) if slots else []:
        first = min(slots[slot]) if slot in slots else None
        status = "lost" if first is None else "on_time" if first.timestamp() <= slot + step + grace else "late"
        if out and out[-1][1] == status:
            run = out[-1]
        else:
            out.append(run := [slot, status, 0, 0, None])
        run[2] += 1
        run[3] += len(slots[slot]) if first else 0
        run[4] = max(filter(None, (run[4], first)), default=None)
    return [tuple(r) for r in out]


def as_runs(df):
    aware = lambda t: t and t.replace(tzinfo=UTC)
    return sorted((int(aware(r.run_start).timestamp()), r.status, r.slots, r.lines, aware(r.complete_at)) for r in df.collect())


def test_delivery_report_matches_brute_force(spark, odd):
    valid = {k: ts for k, (_, ok, _, ts) in brute.relay_validation(odd).items() if ok}
    arrivals = {r["offset"]: r["arrival"] for r in brute.rows(odd, "relay_lines")}
    assert as_runs(ingest_jobs.feed_delivery_report_job(spark, odd)) == delivery_runs([(ts, arrivals[k]) for k, ts in valid.items()])


def test_listed_files(spark, tmp_path):
    rows = [("2025-03-03 10:00", "a", "600000", 43, 5), ("x", "a", "600000", 1, None), ("x", "b", "t", 95, 6)]
    hits = spark.createDataFrame(rows, "minute string, ad string, token string, rule_id int, level int")
    hits.repartition(2).write.parquet(str(tmp_path / "2025-03-03"))
    hits.limit(0).write.parquet(str(tmp_path / "2025-03-05"))
    hits.coalesce(1).write.parquet(str(tmp_path / "odd name, 1"))
    (tmp_path / "2025-03-06").write_text("not Parquet, and not listed")
    names = ["2025-03-03", "2025-03-04", "2025-03-05", "2025-03-03", "odd name, 1"]
    got = sorted(map(tuple, quality_jobs.listed_file_statistics(spark, str(tmp_path), names).collect()))
    assert got == [("2025-03-03", True, 3, 1, 1, 1, 2), ("2025-03-04", False, 0, 0, 0, 0, 0),
                   ("2025-03-05", True, 0, 0, 0, 0, 0), ("odd name, 1", True, 3, 1, 1, 1, 2)]
    assert [r.found for r in quality_jobs.listed_file_statistics(spark, str(tmp_path), ["no", "no"]).collect()] == [False]
