"""Field-level jobs over the access log: one row per distinct field text.

These expose each step of the log parser on its own (splitting, request
URLs, page types, article ids, devices, browsers, times, statuses,
addresses), so each rule can be checked and profiled over the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwave.functions import (
    comma_fields,
    compact_time,
    epoch_ms,
    field,
    ipv4_to_long as ipv4_number,
    log_day,
    space_tokens,
    strict_int,
    utf8_text,
)
from clickwave.operators.browsers import browser_of, load_rules
from clickwave.operators.weblog import (
    ARTICLE_PAGE,
    accepted,
    article_id as article_id_of,
    parse_access_log,
    terminal_type as terminal_type_of,
    url_type as url_type_of,
    weblog_records,
)
from clickwave.sources.bus import message_values as values_of
from clickwave.sources.tables import read_table, spread


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    recs = spread(weblog_records(read_table(spark, tables, "log_messages")))
    return recs.select("topic", "partition", "offset", utf8_text("value").alias("line"))


def _fields(spark: SparkSession, tables: str) -> DataFrame:
    return _lines(spark, tables).filter(F.col("line").isNotNull()).select(comma_fields("line").alias("f"))


def _field_values(spark: SparkSession, tables: str, index: int) -> DataFrame:
    """Distinct texts of field ``index`` over lines that have it."""
    f = _fields(spark, tables)
    return f.filter(F.size("f") > index).select(field("f", index).alias("text")).distinct()


def split_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Every access-log line split on commas, trailing empty fields dropped, with the field count."""
    lines = _lines(spark, tables).filter(F.col("line").isNotNull())
    return lines.select("topic", "partition", "offset", comma_fields("line").alias("fields")).withColumn(
        "n_fields", F.size("fields")
    )


def message_values(spark: SparkSession, tables: str) -> DataFrame:
    """Every bus record's value as UTF-8 text (invalid bytes replaced); the key is dropped."""
    return values_of(read_table(spark, tables, "log_messages"))


def request_url(spark: SparkSession, tables: str) -> DataFrame:
    """The URL (second space-separated token) of every distinct request field."""
    req = _field_values(spark, tables, 2).withColumnRenamed("text", "request")
    return req.select("request", field(space_tokens("request"), 1).alias("url"))


def _urls(spark: SparkSession, tables: str) -> DataFrame:
    return request_url(spark, tables).filter(F.col("url").isNotNull()).select("url").distinct()


def url_type(spark: SparkSession, tables: str) -> DataFrame:
    """The page type (home, article, about, statistics, other) of every distinct URL."""
    return _urls(spark, tables).select("url", url_type_of("url").alias("url_type"))


def article_id(spark: SparkSession, tables: str) -> DataFrame:
    """The article number of every distinct article URL, NULL where it has none."""
    urls = _urls(spark, tables).filter(url_type_of("url") == ARTICLE_PAGE)
    return urls.select("url", article_id_of("url").alias("article_id"))


def _agents(spark: SparkSession, tables: str) -> DataFrame:
    parsed = accepted(parse_access_log(spread(weblog_records(read_table(spark, tables, "log_messages")))))
    return parsed.select("user_agent").distinct()


def terminal_type(spark: SparkSession, tables: str) -> DataFrame:
    """Desktop (0) or mobile (1) for every distinct accepted user agent."""
    return _agents(spark, tables).select("user_agent", terminal_type_of("user_agent").alias("terminal_type"))


def browser_enrich(spark: SparkSession, tables: str) -> DataFrame:
    """The browser family of every distinct accepted user agent, by the ordered rules."""
    rules = load_rules(read_table(spark, tables, "agent_rules"))
    return _agents(spark, tables).select("user_agent", browser_of("user_agent", rules).alias("browser"))


def _times(spark: SparkSession, tables: str) -> DataFrame:
    return _field_values(spark, tables, 1).withColumnRenamed("text", "time_text")


def time_to_epoch_ms(spark: SparkSession, tables: str) -> DataFrame:
    """Epoch milliseconds (UTC, strict) of every distinct log-time text."""
    return _times(spark, tables).select("time_text", epoch_ms("time_text").alias("epoch_ms"))


def time_to_compact(spark: SparkSession, tables: str) -> DataFrame:
    """``yyyyMMddHHmmss`` of every distinct valid log-time text."""
    return _times(spark, tables).select("time_text", compact_time("time_text").alias("compact"))


def time_to_day(spark: SparkSession, tables: str) -> DataFrame:
    """``yyyyMMdd`` of every distinct valid log-time text."""
    return _times(spark, tables).select("time_text", log_day("time_text").alias("day"))


def strict_casts(spark: SparkSession, tables: str) -> DataFrame:
    """The integer of every distinct status text that is a clean 32-bit integer."""
    st = _field_values(spark, tables, 3).withColumnRenamed("text", "status_text")
    return st.select("status_text", strict_int("status_text").alias("status_code"))


def ipv4_to_long(spark: SparkSession, tables: str) -> DataFrame:
    """The unsigned 32-bit number of every distinct client address text, NULL if not IPv4."""
    ips = _field_values(spark, tables, 0).withColumnRenamed("text", "ip")
    return ips.select("ip", ipv4_number("ip").alias("ip_num"))


def string_predicates(spark: SparkSession, tables: str) -> DataFrame:
    """The raw string tests behind the classifiers, per distinct URL and agent:
    home (equality), article/about/statistics (prefixes) and mobile (substrings)."""
    parsed = accepted(parse_access_log(spread(weblog_records(read_table(spark, tables, "log_messages")))))
    pairs = parsed.select("url", "user_agent").distinct()
    return pairs.select(
        "url",
        "user_agent",
        (F.col("url") == "/").alias("is_home"),
        F.col("url").startswith("/article").alias("is_article"),
        F.col("url").startswith("/about").alias("is_about"),
        F.col("url").startswith("/stat").alias("is_stat"),
        (terminal_type_of("user_agent") == 1).alias("is_mobile"),
    )
