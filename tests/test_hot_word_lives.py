"""Hot words hour by hour and how long they are served; cleaning of whole entities."""

import datetime as dt
import re

from pyspark.sql import functions as F

import brute
from tickerpulse.operators import news
from tickerpulse.plans import news_jobs

HOUR, UTC = dt.timedelta(hours=1), dt.timezone.utc


def shifts(current, previous, top=5):
    sizes, scored = {}, {}
    for k, e, _ in previous:
        sizes[k, e] = sizes.get((k, e), 0) + 1
    for (k, e, w), (_, rank) in current.items():
        before = previous.get((k, e, w), (0, sizes.get((k, e), -1) + 1))[1]
        scored.setdefault((k, e), []).append((rank - before, w))
    return {(k, e, w): -s for (k, e), found in scored.items() for s, w in sorted(found)[:top]}


def test_lives_equal_hourly_runs(spark, sf):
    articles = brute.rows(sf, "news_articles")
    times = sorted(a["ts"].replace(minute=0, second=0, microsecond=0) for a in articles)
    lives, open_lives, previous, hour = [], {}, {}, times[0]
    while hour < times[-1] + HOUR:
        hour += HOUR
        inside = [a for a in articles if hour - 48 * HOUR <= a["ts"] < hour]
        current = brute.News(sf, inside).ranks() if inside else {}
        for key, score in shifts(current, previous).items():
            life = open_lives.get(key)
            if not life or hour >= life[2]:
                lives.append(life := [key, hour, None, 0, score])
                open_lives[key] = life
            life[2:] = hour + 12 * HOUR, life[3] + 1, max(score, life[4])
        previous = current
    got = [((r.kind, r.entity, r.word), r.served_from.replace(tzinfo=UTC), r.served_until.replace(tzinfo=UTC), r.writes, r.best_score)
           for r in news_jobs.hot_word_lifetimes_job(spark, sf).collect()]
    assert sorted(got) == sorted(map(tuple, lives)) and len(got) > 20


def test_a_write_extends_a_life_until_it_has_ended(spark):
    at = lambda h: dt.datetime(2025, 3, 3, tzinfo=UTC) + h * HOUR
    writes = [("a", at(0), 1), ("a", at(11), 3), ("a", at(23), 2), ("a", at(24), 5), ("b", at(5), -1), ("b", at(5), 0)]
    got = news.served_lives(spark.createDataFrame(writes, "word string, run timestamp, score int"), ("word",))
    assert sorted((r.word, r.served_from.replace(tzinfo=UTC), r.served_until.replace(tzinfo=UTC), r.writes, r.best_score) for r in got.collect()) == [
        ("a", at(0), at(23), 2, 3), ("a", at(23), at(36), 2, 5), ("b", at(5), at(17), 1, 0)]


def test_entities_are_removed_whole(spark, sf):
    texts = {"a&nbsp;b&lt;p&gt;": "abp", "x&abc y & z;": "x&abc y & z;", "&toolongentity;<b>k</b>\r\n\t": "&toolongentity;k", "&nbsp;": None}
    rows = [(str(i), None, "t", t.encode()) for i, t in enumerate(texts)]
    cleaned = news.clean_news(spark.createDataFrame(rows, "url string, ts timestamp, title string, content binary"))
    assert {r.url: r.body for r in cleaned.collect()} == {str(i): b for i, b in enumerate(texts.values()) if b}
    bodies = [r.body for r in news_jobs.clean_news_job(spark, sf).where(F.length("body") > 0).collect()]
    assert bodies and not any(re.search("&(nbsp|lt|gt|amp);", b) for b in bodies)
