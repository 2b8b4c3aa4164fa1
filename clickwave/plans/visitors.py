"""Reports on visitors, articles and failing URLs over the landed access log,
and the streams that keep a click history and visitor profiles.

Each job takes ``(spark, tables)``, where ``tables`` holds ``log_messages``. The
streams also read ``ip_ranges``, ``region_sheet`` and ``agent_rules``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwave.operators import profiles, related, visitors
from clickwave.operators.weblog import WEBLOG_TOPICS, parse_access_log, weblog_records
from clickwave.plans.clicks import browser_rules, lookup_index
from clickwave.sources.bus import read_landed_bus
from clickwave.sources.tables import read_table, spread
from clickwave.streaming.runner import BATCH_BYTES, CLICK_TRIGGER, finish, run_folder
from clickwave.streaming.visits import history_table, profile_table, start_click_history, start_visitor_profiles


def _parsed(spark: SparkSession, tables: str) -> DataFrame:
    return parse_access_log(spread(weblog_records(read_table(spark, tables, "log_messages"))), with_time=True)


def article_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Articles of each day ranked by page views, with their distinct readers."""
    return visitors.article_ranking(_parsed(spark, tables))


def related_articles(spark: SparkSession, tables: str, most: int = related.MOST_RELATED) -> DataFrame:
    """Further reading: the articles that share most readers with each article."""
    return related.related_articles(_parsed(spark, tables), most)


def failing_urls(spark: SparkSession, tables: str) -> DataFrame:
    """URLs that answered with an error status, for whoever repairs the site."""
    return visitors.failing_urls(_parsed(spark, tables))


def visitor_sessions(
    spark: SparkSession, tables: str, gap_seconds: int = visitors.SESSION_GAP_SECONDS
) -> DataFrame:
    """Visits of each visitor: start, end, clicks and entry page."""
    return visitors.visitor_sessions(_parsed(spark, tables), gap_seconds)


def visitor_retention(spark: SparkSession, tables: str) -> DataFrame:
    """How many visitors first seen on one day come back on each later day."""
    return visitors.visitor_retention(_parsed(spark, tables))


def page_flow(spark: SparkSession, tables: str, gap_seconds: int = visitors.SESSION_GAP_SECONDS) -> DataFrame:
    """How often each page follows another, starts a visit or ends one."""
    return visitors.page_flow(_parsed(spark, tables), gap_seconds)


def client_peak_rates(spark: SparkSession, tables: str, span_seconds: int = 60) -> DataFrame:
    """The busiest minute of each client address, to find robots and to set rate limits."""
    return visitors.client_peak_rates(_parsed(spark, tables), span_seconds)


def _replay(spark: SparkSession, tables: str, start, run: str, trigger: dict, **target) -> None:
    records = read_landed_bus(spark, tables, "log_messages", WEBLOG_TOPICS, max_bytes_per_trigger=BATCH_BYTES)
    lookup, rules = lookup_index(spark, tables), browser_rules(spark, tables)
    finish(start(records, lookup=lookup, rules=rules, checkpoint=f"{run}/checkpoint", trigger=trigger, **target), trigger)


def click_history(
    spark: SparkSession, tables: str, trigger: dict = CLICK_TRIGGER, folder: str | None = None
) -> DataFrame:
    """Stream the landed bus records into a history of page views, each kept once, and return it.

    The history has one partition per day. Pass the same ``folder`` to go on
    where the stream stopped."""
    run = run_folder(spark, "click_history", folder)
    history = history_table(f"{run}/history")
    _replay(spark, tables, start_click_history, run, trigger, history=history)
    return history.read(spark).select(*history.columns)


def visitor_profiles(
    spark: SparkSession, tables: str, trigger: dict = CLICK_TRIGGER, folder: str | None = None
) -> DataFrame:
    """Stream the landed bus records into visitor profiles and return one row per visitor.

    Pass the same ``folder`` to go on where the stream stopped."""
    run = run_folder(spark, "visitor_profiles", folder)
    parts = profile_table(f"{run}/profiles")
    _replay(spark, tables, start_visitor_profiles, run, trigger, profiles=parts)
    return profiles.visitor_profiles(parts.increments(spark))
