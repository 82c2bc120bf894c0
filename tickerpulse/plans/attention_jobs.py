"""Named jobs that set heat beside sectors, follows, news and quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerpulse.operators import attention, audience, follows
from tickerpulse.plans.common import hits, minute_heat, resolved_clicks, table
from tickerpulse.plans.heat_jobs import attach_sectors_job


def sector_heat_board_job(spark: SparkSession, root: str) -> DataFrame:
    """Industries and concepts ranked by visit heat per business day, each with its leading stock."""
    return attention.sector_board(attach_sectors_job(spark, root))


def unresolved_searches_job(spark: SparkSession, root: str) -> DataFrame:
    """Search words that match no stock, with their demand."""
    return attention.unresolved_searches(hits(spark, root, max_token_chars=None), table(spark, root, "instruments"))


def stock_audience_job(spark: SparkSession, root: str) -> DataFrame:
    """The people behind each stock's clicks: subscribers per day and week, and those new to the stock."""
    return audience.stock_audience(resolved_clicks(spark, root).select("ad", "code", "ts"))


def search_conversion_job(spark: SparkSession, root: str) -> DataFrame:
    """How many searches for a stock lead the same subscriber to its page within half an hour."""
    return audience.search_conversion(resolved_clicks(spark, root))


def portfolio_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Stocks that users add to and drop from their portfolio pages, and how many follow them."""
    return follows.portfolio_changes(table(spark, root, "page_snapshots"), table(spark, root, "instruments"))


def tagged_news(spark: SparkSession, root: str) -> DataFrame:
    """Articles of the folder with the listed stocks their tags name."""
    return attention.tagged_news(*(table(spark, root, t) for t in ("news_articles", "news_tags", "instruments")))


def stock_attention_panel_job(spark: SparkSession, root: str) -> DataFrame:
    """Searches, visits, follows and news per stock and business day next to price change and volume."""
    instruments = table(spark, root, "instruments")
    followed = follows.follow_heat(table(spark, root, "page_snapshots"), instruments)
    return attention.attention_panel(minute_heat(spark, root), followed, tagged_news(spark, root),
                                     table(spark, root, "daily_quotes"), instruments)


def news_heat_response_job(spark: SparkSession, root: str) -> DataFrame:
    """Each tagged stock's heat in the day after an article against the day before."""
    return attention.news_response(tagged_news(spark, root), minute_heat(spark, root))
