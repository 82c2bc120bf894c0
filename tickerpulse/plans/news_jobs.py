"""Named news jobs: corpus decoding, tokens, IDF, event words, ranks, shifts and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.functions.timecols import hour_of, ts_lit
from tickerpulse.operators import news
from tickerpulse.plans.common import table, utc8


def pipeline(spark: SparkSession, root: str, articles: DataFrame | None = None, reused: bool = True) -> news.NewsPipeline:
    """The hot-word pipeline over the folder's articles (or a given subset).

    Cleaned articles are stored for jobs that read them more than once, unless ``reused`` is false.
    """
    a = articles if articles is not None else table(spark, root, "news_articles")
    return news.NewsPipeline(a, table(spark, root, "entity_dict"), table(spark, root, "news_tags"),
                             materialize_cleaned=reused)


def decode_corpus_job(spark: SparkSession, root: str) -> DataFrame:
    """News bodies decoded as UTF-8, or GBK when not valid UTF-8."""
    return news.decode_corpus(table(spark, root, "news_articles")).select("url", "charset", "text")


def clean_news_job(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned news bodies; empty or script-laden articles dropped."""
    return news.clean_news(table(spark, root, "news_articles"))


def quoted_phrases_job(spark: SparkSession, root: str) -> DataFrame:
    """Up to two curly-quoted title phrases of 2-8 characters per article."""
    return pipeline(spark, root, reused=False).phrases


def tokenise_news_job(spark: SparkSession, root: str) -> DataFrame:
    """Title and body tokens without bracketed text and stop words."""
    return pipeline(spark, root, reused=False).tokens


def term_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Term frequency per article."""
    return news.term_counts(pipeline(spark, root, reused=False).tokens)


def news_idf_job(spark: SparkSession, root: str) -> DataFrame:
    """Document frequency and unsmoothed IDF per term."""
    return pipeline(spark, root).idf


def title_keywords_job(spark: SparkSession, root: str) -> DataFrame:
    """Each title's two highest-IDF candidate words."""
    return pipeline(spark, root).keywords


def entity_vocabulary_job(spark: SparkSession, root: str) -> DataFrame:
    """Industry, section and stock terms of the dictionaries."""
    return news.entity_vocabulary(table(spark, root, "entity_dict"))


def entity_mentions_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct dictionary terms of each kind found in each article."""
    p = pipeline(spark, root)
    return news.entity_mentions(p.tokens, news.entity_vocabulary(table(spark, root, "entity_dict")))


def collect_tags_job(spark: SparkSession, root: str) -> DataFrame:
    """Tag rows naming a stock, an industry and a section."""
    return news.collect_tags(table(spark, root, "news_tags"))


def entity_words_job(spark: SparkSession, root: str) -> DataFrame:
    """Event words counted per tagged stock, industry and section."""
    return pipeline(spark, root).entity_counts()


def rank_words_job(spark: SparkSession, root: str) -> DataFrame:
    """Each entity's words ranked by falling count, top 100."""
    return pipeline(spark, root).ranks()


def hot_word_shift_job(spark: SparkSession, root: str, split: dt.datetime | None = None) -> DataFrame:
    """Rank shifts of all articles against the articles before ``split``.

    Articles are decoded and cleaned once; the earlier period is a time slice
    of the cleaned table.
    """
    split = split or utc8(2025, 3, 10)
    current = pipeline(spark, root)
    earlier = current.cleaned.where(F.col("ts") < ts_lit(split))
    previous = news.NewsPipeline(None, table(spark, root, "entity_dict"), table(spark, root, "news_tags"),
                                 cleaned=earlier)
    return news.rank_shift(current.ranks(), previous.ranks())


def news_hot_words_job(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                       window_hours: int = 48) -> DataFrame:
    """Hourly hot words: the last ``window_hours`` of news as of ``as_of`` against the
    same window one hour earlier, top five words per entity.

    Without ``as_of`` the job runs for the hour after the newest article.
    Articles of both windows are decoded and cleaned once.
    """
    arts = table(spark, root, "news_articles")
    if as_of is None:
        end = arts.select(F.max(hour_of("ts")) + F.expr("INTERVAL 1 HOUR")).scalar()
    else:
        end = ts_lit(as_of)
    win = F.expr(f"INTERVAL {window_hours} HOURS")
    hour = F.expr("INTERVAL 1 HOUR")
    both = pipeline(spark, root, arts.where((F.col("ts") >= end - hour - win) & (F.col("ts") < end))).cleaned
    d, t = table(spark, root, "entity_dict"), table(spark, root, "news_tags")
    cur = news.NewsPipeline(None, d, t, cleaned=both.where(F.col("ts") >= end - win))
    prev = news.NewsPipeline(None, d, t, cleaned=both.where(F.col("ts") < end - hour))
    shifts = news.rank_shift(cur.ranks(), prev.ranks())
    return shifts.withColumn("hour", end - hour).select("hour", "kind", "entity", "n", "word", "score", "count")


def hot_word_lifetimes_job(spark: SparkSession, root: str) -> DataFrame:
    """When each hot word was served, if every hour's run serves its words for 12 hours."""
    cleaned = pipeline(spark, root).cleaned
    found = news.hourly_hot_words(cleaned, table(spark, root, "entity_dict"), table(spark, root, "news_tags"))
    return news.served_lives(found, (*news.ENTITY, "word"))


def top_news_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Top-news rows with the day's price change and volume and a sentiment label."""
    r = news.top_news_report(table(spark, root, "top_news"), table(spark, root, "daily_quotes"))
    return r.drop("__order")
