"""News jobs against the hot-word rules applied in plain Python."""

import datetime as dt

import pytest

import brute
from tickerpulse.plans import news_jobs

UTC8 = dt.timezone(dt.timedelta(hours=8))


@pytest.fixture(scope="module", params=["sf", "odd"])
def case(request):
    root = request.getfixturevalue(request.param)
    return root, brute.News(root)


def test_clean_news(spark, case):
    root, _ = case
    got = {r.url: r.body for r in news_jobs.clean_news_job(spark, root).collect()}
    assert got == brute.clean_bodies(root)


def test_quoted_phrases(spark, case):
    root, n = case
    got = {(r.url, r.pos): r.word for r in news_jobs.quoted_phrases_job(spark, root).collect()}
    assert got == n.phrases()


def test_idf_and_keywords(spark, case):
    root, n = case
    got = {r.term: r.idf for r in news_jobs.news_idf_job(spark, root).collect()}
    assert got.keys() == n.idf.keys() and all(abs(got[t] - n.idf[t]) < 1e-12 for t in got)
    got = {(r.url, r.pick): r.word for r in news_jobs.title_keywords_job(spark, root).collect()}
    assert got == n.keywords()


def test_term_counts(spark, case):
    root, n = case
    want = {}
    for url, fields in n.tok.items():
        for f in fields.values():
            for _, t in f:
                want[(url, t)] = want.get((url, t), 0) + 1
    got = {(r.url, r.term): r.tf for r in news_jobs.term_counts_job(spark, root).collect()}
    assert got == want


def test_entity_words_and_ranks(spark, case):
    root, n = case
    got = {(r.kind, r.entity, r.word): r["count"] for r in news_jobs.entity_words_job(spark, root).collect()}
    assert got == n.entity_counts()
    got = {(r.kind, r.entity, r.word): (r["count"], r["rank"]) for r in news_jobs.rank_words_job(spark, root).collect()}
    assert got == n.ranks()


def test_hot_word_shift(spark, case):
    root, _ = case
    want = brute.hot_word_shift(root, dt.datetime(2025, 3, 10, tzinfo=UTC8))
    got = {(r.kind, r.entity, r.n): (r.word, r.score, r["count"])
           for r in news_jobs.hot_word_shift_job(spark, root).collect()}
    assert got == want


def test_vocabulary_and_mentions(spark, case):
    root, n = case
    d = brute.rows(root, "entity_dict")
    vocab = {("industry", r["name"]) for r in d if r["kind"] == "industry"}
    vocab |= {("section", r["name"]) for r in d if r["kind"] == "section"}
    for r in d:
        if r["kind"] in ("industry", "section", "stock"):
            vocab |= {("stock", m.strip(" ")) for m in (r["members"] or "").split(",") if m.strip(" ")}
    got = {(r.kind, r.term) for r in news_jobs.entity_vocabulary_job(spark, root).collect()}
    assert got == vocab
    want = {}
    for url, fields in n.tok.items():
        text = " ".join([t for _, t in fields["title"]] + [t for _, t in fields["body"]])
        found = {(k, t) for k, t in vocab if t in text}
        if found:
            want[url] = tuple(sum(1 for k, _ in found if k == kind) for kind in ("industry", "section", "stock"))
    got = {r.url: (r.industries, r.sections, r.stocks) for r in news_jobs.entity_mentions_job(spark, root).collect()}
    assert got == want
