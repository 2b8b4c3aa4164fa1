"""Access-log parsing and click classification.

A log record's value is one line ``ip,time,request,status,agent``, split on
every comma with no quoting. Malformed lines are not fatal: each parsed row
carries a ``reject_reason`` (the first failing check) and rejected rows are
left out of every count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwave.functions import contains_any, field, log_time, slash_parts, strict_int, utf8_text

# Bus topics that carry access-log lines.
WEBLOG_TOPICS = ("weblog.main", "weblog.mobile")

# Page types by URL, tested in this order: exact match or raw, case-sensitive prefix.
URL_RULES = (
    ("exact", "/", 1),
    ("prefix", "/article", 2),
    ("prefix", "/about", 3),
    ("prefix", "/stat", 4),
)
ARTICLE_PAGE = 2

# Agent substrings that mark a mobile device (case-sensitive).
MOBILE_TOKENS = ("Android", "webOS", "iPhone", "iPad", "iPod", "BlackBerry", "Windows Phone")

UNKNOWN_BROWSER = "Unknown"

# Reject reasons, in the order the checks run.
REJECT_REASONS = ("fields", "request", "article_id", "time", "status")

PARSED_COLUMNS = [
    "topic",
    "partition",
    "offset",
    "line",
    "reject_reason",
    "ip",
    "day",
    "url",
    "article_id",
    "status_code",
    "user_agent",
]


def weblog_records(records: DataFrame, topics: Sequence[str] = WEBLOG_TOPICS) -> DataFrame:
    """Bus records of the access-log topics (a filter the Parquet scan can push down)."""
    return records.filter(F.col("topic").isin(list(topics)))


def url_type(url: Column | str, rules: Sequence[tuple[str, str, int]] = URL_RULES) -> Column:
    """Page type of a URL by the first matching rule, 0 when none matches."""
    url = F.col(url) if isinstance(url, str) else url
    expr = None
    for kind, text, code in rules:
        test = (url == F.lit(text)) if kind == "exact" else url.startswith(text)
        expr = F.when(test, F.lit(code)) if expr is None else expr.when(test, F.lit(code))
    return expr.otherwise(F.lit(0))


def article_id(url: Column | str) -> Column:
    """Element 2 of the URL split on '/', as a strict integer, else NULL."""
    return strict_int(field(slash_parts(url), 2))


def terminal_type(agent: Column | str, tokens: Sequence[str] = MOBILE_TOKENS) -> Column:
    """1 for a mobile agent, 0 otherwise."""
    return contains_any(agent, tokens).cast("int")


# A line has at least five fields (after trailing empty fields are dropped)
# exactly when some character other than a comma follows its fourth comma.
FIVE_FIELDS = r"\A(?:[^,]*,){4},*[^,]"
# A request has at least two tokens exactly when a non-space follows a space.
TWO_TOKENS = r"\A[^ ]* +[^ ]"


def parse_access_log(
    records: DataFrame, *, full_agent: bool = False, with_time: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Split each record's line into typed fields, flagging malformed lines.

    ``records`` has the bus shape (topic, partition, offset, value BINARY).
    Fields come from one plain ``split`` of the line. Dropping trailing
    empty fields never moves a field, so the first five fields of the plain
    split are the parsed fields; the two shape patterns above decide the
    field and token counts. Keeping every intermediate a single reference
    keeps the plan small even after the optimizer inlines it into filters.

    The agent is field 4 as split, so it ends at its first comma; with
    ``full_agent`` it keeps everything after the fourth comma instead.
    ``with_time`` adds ``logged_at``, the instant of the line's time field, and
    ``keep`` names further columns of the records to carry along.
    """
    df = records.select("topic", "partition", "offset", utf8_text("value").alias("line"), *keep)
    df = df.select("*", F.split("line", ",", -1).alias("_f"))
    df = df.select("*", F.split(field("_f", 2), " ", -1).alias("_tokens"))
    df = df.select("*", field("_tokens", 1).alias("_url"))
    df = df.select(
        "*",
        F.col("_url").startswith("/article").alias("_is_article"),
        strict_int(field(F.split("_url", "/", -1), 2)).alias("_article"),
        log_time(field("_f", 1)).alias("_time"),
        strict_int(field("_f", 3)).alias("_status"),
    )
    reason = (
        F.when(F.col("line").isNull() | ~F.col("line").rlike(FIVE_FIELDS), F.lit("fields"))
        .when(~field("_f", 2).rlike(TWO_TOKENS), F.lit("request"))
        .when(F.col("_is_article") & F.col("_article").isNull(), F.lit("article_id"))
        .when(F.col("_time").isNull(), F.lit("time"))
        .when(F.col("_status").isNull(), F.lit("status"))
    )
    df = df.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    agent = F.get(F.split("line", ",", 5), 4) if full_agent else field("_f", 4)
    day = F.concat(
        F.substring(field("_f", 1), 1, 4), F.substring(field("_f", 1), 6, 2), F.substring(field("_f", 1), 9, 2)
    )
    parsed = F.struct(
        F.col("topic"),
        F.col("partition"),
        F.col("offset"),
        F.col("line"),
        F.col("reject_reason"),
        F.when(ok, field("_f", 0)).alias("ip"),
        F.when(ok, day).alias("day"),
        F.when(ok, F.col("_url")).alias("url"),
        F.when(ok, F.when(F.col("_is_article"), F.col("_article")).otherwise(F.lit(0))).alias("article_id"),
        F.when(ok, F.col("_status")).alias("status_code"),
        F.when(ok, agent).alias("user_agent"),
        *([F.when(ok, F.col("_time")).alias("logged_at")] if with_time else []),
        *[F.col(c) for c in keep],
    )
    # Emitting the row through a generator makes it the boundary of the
    # parse: later filters on its columns (accepted, tracked) run on the
    # parsed values instead of being rewritten below it into fresh copies
    # of the splitting and matching expressions.
    return df.select(F.inline(F.array(parsed)))


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reject_reason").isNull())


def outcome(parsed: DataFrame) -> Column:
    """'kept', 'untracked' or the reject reason of a parsed row."""
    return F.coalesce(
        F.col("reject_reason"),
        F.when(url_type("url") == 0, F.lit("untracked")).otherwise(F.lit("kept")),
    )


def log_outcomes(parsed: DataFrame) -> DataFrame:
    """Records per outcome: how many lines were kept, untracked or rejected and why."""
    return (
        parsed.select(outcome(parsed).alias("outcome"))
        .groupBy("outcome")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def classify_clicks(parsed: DataFrame, browser: Column) -> DataFrame:
    """Keep accepted rows of tracked pages and add page, device and browser classes."""
    tracked = accepted(parsed).withColumn("url_type", url_type("url")).filter(F.col("url_type") != 0)
    return tracked.withColumn("terminal_type", terminal_type("user_agent")).withColumn("browser", browser)
