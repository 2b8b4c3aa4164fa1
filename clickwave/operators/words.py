"""Tokens and word counts over text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwave.functions import space_tokens

# The SQL a batch of words is counted with, over a view named ``words``.
WORD_COUNT_SQL = "SELECT word, count(*) AS total FROM words GROUP BY word"


def tokenize(lines: DataFrame, text: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per space-separated token of each non-null line, with its position.

    Splits on U+0020 only and drops trailing empty tokens, so an empty line
    gives one empty token and an all-space line none.
    """
    return lines.filter(F.col(text).isNotNull()).select(
        *keep, F.posexplode(space_tokens(text)).alias("pos", "word")
    )


def words(lines: DataFrame, text: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Tokens without positions: ``explode`` keeps the plan a single narrow stage."""
    return lines.filter(F.col(text).isNotNull()).select(
        *keep, F.explode(space_tokens(text)).alias("word")
    )


def sql_word_count(tokens: DataFrame, view: str = "words") -> DataFrame:
    """Count words in SQL: ``tokens`` (a ``word`` column) becomes the view
    ``words`` of its own session and ``WORD_COUNT_SQL`` runs over it."""
    tokens.select("word").createOrReplaceTempView(view)
    return tokens.sparkSession.sql(WORD_COUNT_SQL.replace("FROM words", f"FROM {view}"))


def word_count(tokens: DataFrame, by: tuple[str, ...] = (), name: str = "count") -> DataFrame:
    """Occurrences per word (and per ``by`` columns), combined map-side."""
    return tokens.groupBy(*by, "word").agg(F.count(F.lit(1)).alias(name))


def trending_words(tokens: DataFrame, days_before: int = 7, top: int = 20) -> DataFrame:
    """Words of each day that were far less frequent in the days before.

    ``tokens`` has ``day`` and ``word``. A word is scored by the log-likelihood
    ratio of its counts on the day and on the ``days_before`` calendar days
    before it. The ``top`` words of a day are kept, ties going to the smaller
    word. A day without any word in the days before has none.
    """
    counts = word_count(tokens, by=("day",))
    totals = counts.groupBy("day").agg(F.sum("count").alias("all_words"))
    later = F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", days_before)))
    before = totals.select(later.alias("day"), "all_words").groupBy("day").agg(F.sum("all_words").alias("all_before"))
    days = totals.join(before, "day")

    number = F.datediff("day", F.lit("1970-01-01"))
    earlier = Window.partitionBy("word").orderBy(number).rangeBetween(-days_before, -1)
    rows = counts.withColumn("count_before", F.coalesce(F.sum("count").over(earlier), F.lit(0))).join(F.broadcast(days), "day")
    a, b, n, m = (F.col(c) for c in ("count", "count_before", "all_words", "all_before"))
    exact = lambda c: c.cast("decimal(19,0)")
    share = (a + b) / (n + m)
    score = 2 * (a * F.ln(a / (n * share)) + F.when(b > 0, b * F.ln(b / (m * share))).otherwise(0))
    rows = rows.filter(exact(a) * exact(m) > exact(b) * exact(n)).withColumn("score", score)
    best = Window.partitionBy("day").orderBy(F.desc("score"), "word")
    return rows.withColumn("position", F.row_number().over(best)).filter(F.col("position") <= top).select(
        "day", "position", "word", "count", "count_before", "score"
    )
