"""Visitor profiles, built from parts that can be added up in any order.

A part sums the clicks of one visitor on one day, those on each article by
themselves. Parts of several batches merge into parts again, so clicks may come
late, in any order and over any number of batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwave.operators.visitors import VISITOR
from clickwave.operators.weblog import ARTICLE_PAGE

PART_SCHEMA = (
    "ip STRING, user_agent STRING, day STRING, article_id INT, clicks BIGINT, first_click_at TIMESTAMP, "
    "last_page STRUCT<at: TIMESTAMP, url: STRING>, terminal_type INT, browser STRING, region STRING"
)


def _summed(clicks: Column) -> list[Column]:
    """Columns of a part or profile; device and browser follow from the agent, the region from the address."""
    return [
        F.sum(clicks).alias("clicks"),
        F.min("first_click_at").alias("first_click_at"),
        F.max("last_page").alias("last_page"),
        *[F.max(c).alias(c) for c in ("terminal_type", "browser", "region")],
    ]


def merge_parts(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*VISITOR, "day", "article_id").agg(*_summed(F.col("clicks")))


def profile_parts(clicks: DataFrame) -> DataFrame:
    """Parts from located clicks with ``logged_at``; clicks on other pages have no ``article_id``."""
    return merge_parts(clicks.select(
        *VISITOR, "day", F.when(F.col("url_type") == ARTICLE_PAGE, F.col("article_id")).alias("article_id"),
        F.lit(1).alias("clicks"), F.col("logged_at").alias("first_click_at"),
        F.struct(F.col("logged_at").alias("at"), "url").alias("last_page"), "terminal_type", "browser", "region",
    ))


def visitor_profiles(parts: DataFrame) -> DataFrame:
    """One row per visitor: activity, last page, favourite article, device, browser and region.

    Of pages clicked in the last second the largest URL counts, of articles
    with equal clicks the smallest number.
    """
    profiles = parts.groupBy(*VISITOR).agg(*_summed(F.col("clicks")), F.count_distinct("day").alias("active_days"))
    articles = parts.filter("article_id IS NOT NULL").groupBy(*VISITOR, "article_id").agg(F.sum("clicks").alias("clicks"))
    most = F.struct("clicks", -F.col("article_id").cast("bigint"))
    favourites = articles.groupBy(*VISITOR).agg(F.max_by("article_id", most).alias("favourite_article"))
    # agents and addresses of clicks are never null
    return profiles.join(favourites, list(VISITOR), "left").select(
        *VISITOR, "first_click_at", F.col("last_page.at").alias("last_click_at"), "clicks", "active_days",
        F.col("last_page.url").alias("last_url"), "favourite_article", "terminal_type", "browser", "region",
    )
