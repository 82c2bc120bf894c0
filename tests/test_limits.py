"""Values beyond the usual range: very long dictionary terms, times in other units, counters in mid-day."""

import datetime as dt

from tickerpulse.operators import news, quality


def test_long_and_one_character_terms_are_found(spark):
    term = "x" * 150 + "y" * 150
    tokens = spark.createDataFrame([("u", "title", 0, "ab" + term + "cd"), ("v", "title", 0, "q")],
                                   "url string, field string, pos int, term string")
    terms = spark.createDataFrame([("stock", term), ("section", "q"), ("industry", "zz")], "kind string, term string")
    got = {r.url: (r.industries, r.sections, r.stocks) for r in news.entity_mentions(tokens, terms).collect()}
    assert got == {"u": (0, 0, 1), "v": (0, 1, 0)}


def test_exact_halves_round_up(spark):
    daily = spark.createDataFrame([(dt.date(2025, 3, 3), "600000", 3), (dt.date(2025, 3, 3), "600001", 7)],
                                  "day date, code string, heat long")
    shares = spark.createDataFrame([(dt.date(2025, 3, 3), "600000", 6, 5, 5 / 6)],
                                   "day date, code string, visits long, abnormal long, share double")
    got = {r.code: r.corrected for r in quality.discount_heat(daily, shares).collect()}
    assert got == {"600000": 1, "600001": 7}
