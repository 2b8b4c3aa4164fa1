"""What visitors read, when they come, how they move and whether they return.

A visitor is a pair of client address and user agent, compared exactly. Input
is parsed log rows (``parse_access_log(..., with_time=True)``); rejected rows
count nowhere, repeated records count as clicks but never as further visitors.
One visitor may send a large share of all rows, so clicks are summed before
any step that orders or counts a visitor's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwave.operators.weblog import ARTICLE_PAGE, accepted, url_type

VISITOR = ("ip", "user_agent")

# A longer pause between two clicks ends a visit.
SESSION_GAP_SECONDS = 30 * 60


def page_views(parsed: DataFrame) -> DataFrame:
    """Accepted rows of tracked pages."""
    return accepted(parsed).filter(url_type("url") != 0)


def _join_visits(visits: DataFrame, keys: tuple[str, ...], gap_seconds: int) -> DataFrame:
    """Join visits of the same ``keys`` that are at most ``gap_seconds`` apart."""
    in_time = Window.partitionBy(*keys).orderBy("started_at")
    pause = F.unix_seconds("started_at") - F.unix_seconds(F.lag("ended_at").over(in_time))
    starts = F.when(pause <= gap_seconds, 0).otherwise(1)
    numbered = visits.withColumn("_starts", starts).withColumn("_visit", F.sum("_starts").over(in_time))
    return numbered.groupBy(*keys, "_visit").agg(
        F.min_by("entry_url", "started_at").alias("entry_url"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("clicks").alias("clicks"),
    )


def visitor_sessions(parsed: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Each visitor's page views grouped into visits.

    Clicks of one second become one row first, then visits are built inside
    each day, and only those few rows a day are joined across midnights. So
    no task orders all clicks of a busy visitor.
    """
    seconds = page_views(parsed).groupBy(*VISITOR, F.col("logged_at").alias("started_at")).agg(
        F.count(F.lit(1)).alias("clicks"), F.min("url").alias("entry_url")
    )
    seconds = seconds.select(
        "*", F.col("started_at").alias("ended_at"), F.floor(F.unix_seconds("started_at") / 86400).alias("_day")
    )
    within_days = _join_visits(seconds, (*VISITOR, "_day"), gap_seconds)
    return _join_visits(within_days, VISITOR, gap_seconds).select(
        *VISITOR, "started_at", "ended_at", "clicks", "entry_url"
    )


def page_flow(parsed: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """How often one page follows another in the visits of :func:`visitor_sessions`.

    An empty ``from_url`` is the start of a visit, an empty ``to_url`` its end.
    Clicks of a visitor are put in order within each hour. Only the first and
    last of every hour are then compared with those of the hours around.
    """
    click = F.struct(F.unix_seconds("logged_at").alias("at"), "url")
    clicks = page_views(parsed).select(*VISITOR, click.alias("click")).distinct()
    hour = F.floor(F.col("click.at") / 3600)

    def moves(before: Column, after: Column) -> Column:
        """From one click to the next, which may end a visit and start another."""
        move = lambda a, b: F.struct(a.alias("from_url"), b.alias("to_url"))
        none = F.lit("")
        return (
            F.when(before.isNull(), F.array(move(none, after["url"])))
            .when(after.isNull(), F.array(move(before["url"], none)))
            .when(after["at"] - before["at"] <= gap_seconds, F.array(move(before["url"], after["url"])))
            .otherwise(F.array(move(before["url"], none), move(none, after["url"])))
        )

    in_hour = Window.partitionBy(*VISITOR, "hour").orderBy("click")
    ordered = clicks.withColumn("hour", hour).select(
        "*", F.lag("click").over(in_hour).alias("before"), F.lead("click").over(in_hour).isNull().alias("is_last")
    )
    within = ordered.filter("before IS NOT NULL").select(F.inline(moves(F.col("before"), F.col("click"))))
    ends = ordered.filter("before IS NULL OR is_last")
    hours = ends.groupBy(*VISITOR, "hour").agg(F.min("click").alias("first"), F.max("click").alias("last"))
    in_time = Window.partitionBy(*VISITOR).orderBy("hour")
    hours = hours.withColumn("before", F.lag("last").over(in_time)).withColumn("is_end", F.lead("hour").over(in_time).isNull())
    nothing = F.lit(None).cast("struct<at:bigint,url:string>")
    leaving = F.when(F.col("is_end"), moves(F.col("last"), nothing)).otherwise(F.array())
    between = hours.select(F.inline(F.concat(moves(F.col("before"), F.col("first")), leaving)))
    return within.union(between).groupBy("from_url", "to_url").agg(F.count(F.lit(1)).alias("moves"))


def client_peak_rates(parsed: DataFrame, span_seconds: int = 60) -> DataFrame:
    """The most requests of each client address within ``span_seconds``, and when that span begins.

    Copies of a record (equal topic, partition and offset) count once.
    Requests are summed for each second, then seconds are put in order within
    blocks of time. A block also holds the first seconds of the next one, so a
    span that crosses the border is whole.
    """
    block_seconds = max(3600, span_seconds)
    requests = accepted(parsed).dropDuplicates(["topic", "partition", "offset"])
    seconds = requests.groupBy("ip", F.unix_seconds("logged_at").alias("at")).agg(F.count(F.lit(1)).alias("requests"))
    own = F.floor(F.col("at") / block_seconds)
    blocks = F.array_distinct(F.array(own, F.floor((F.col("at") - span_seconds + 1) / block_seconds)))
    dealt = seconds.select("*", own.alias("own"), F.explode(blocks).alias("block"))
    span = Window.partitionBy("ip", "block").orderBy("at").rangeBetween(0, span_seconds - 1)
    spans = dealt.withColumn("in_span", F.sum("requests").over(span)).filter("own = block")
    peak = F.max(F.struct("in_span", (-F.col("at")).alias("earliest"))).alias("peak")
    return spans.groupBy("ip").agg(F.sum("requests").alias("requests"), peak).select(
        "ip", "requests", F.col("peak.in_span").alias("peak_requests"), F.timestamp_seconds(-F.col("peak.earliest")).alias("peak_started_at")
    )


def visitor_retention(parsed: DataFrame) -> DataFrame:
    """Visitors and their clicks per first day and day of the click."""
    days = page_views(parsed).groupBy(*VISITOR, "day").agg(F.count(F.lit(1)).alias("clicks"))
    first = days.withColumn("first_day", F.min("day").over(Window.partitionBy(*VISITOR)))
    return first.groupBy("first_day", "day").agg(
        F.count(F.lit(1)).alias("visitors"), F.sum("clicks").alias("clicks")
    )


def article_ranking(parsed: DataFrame) -> DataFrame:
    """Articles of each day by page views, with their distinct readers.

    Positions come from the distinct click counts of a day, of which there are
    few however many articles a day has; no task sorts all its articles.
    """
    views = accepted(parsed).filter(url_type("url") == ARTICLE_PAGE)
    by_reader = views.groupBy("day", "article_id", *VISITOR).agg(F.count(F.lit(1)).alias("clicks"))
    articles = by_reader.groupBy("day", "article_id").agg(
        F.sum("clicks").alias("clicks"), F.count(F.lit(1)).alias("readers")
    )
    more_clicks = Window.partitionBy("day").orderBy(F.desc("clicks")).rowsBetween(Window.unboundedPreceding, -1)
    positions = articles.groupBy("day", "clicks").agg(F.count(F.lit(1)).alias("articles")).select(
        "day", "clicks", (F.coalesce(F.sum("articles").over(more_clicks), F.lit(0)) + 1).alias("position")
    )
    return articles.join(positions, ["day", "clicks"]).select("day", "article_id", "clicks", "readers", "position")


def failing_urls(parsed: DataFrame) -> DataFrame:
    """Every URL with an error answer: its requests, errors and last failure."""
    status = F.col("status_code")
    failed = status.between(400, 599)
    urls = accepted(parsed).groupBy("url").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(status.between(400, 499)).alias("client_errors"),
        F.count_if(status.between(500, 599)).alias("server_errors"),
        F.max(F.when(failed, F.col("logged_at"))).alias("last_error_at"),
    )
    return urls.filter("last_error_at IS NOT NULL")
