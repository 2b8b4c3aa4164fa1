"""Log-time parsing and formatting, strict and in UTC.

Log times are written ``yyyy-MM-dd HH:mm:ss`` with no zone; they are read as
UTC instants whatever the session time zone is. Invalid texts (impossible
dates, unpadded fields, ISO ``T`` separators, fractions, words) give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOG_TIME_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def log_time(text: Column | str) -> Column:
    """The UTC instant a log-time text names, or NULL.

    The shape check pins the exact layout; the strict parser rejects dates
    and times that do not exist (30 February, hour 24).
    """
    text = _col(text)
    parsed = F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    return F.when(text.rlike(LOG_TIME_SHAPE), parsed)


def epoch_ms(text: Column | str) -> Column:
    return F.unix_millis(log_time(text))


def compact_time(text: Column | str) -> Column:
    """``yyyyMMddHHmmss`` of a valid log time (seconds kept), else NULL.

    Built from the validated text itself, so no zone conversion can creep in.
    """
    text = _col(text)
    return F.when(log_time(text).isNotNull(), F.regexp_replace(text, "[- :]", ""))


def log_day(text: Column | str) -> Column:
    """``yyyyMMdd`` of a valid log time, else NULL."""
    text = _col(text)
    day = F.concat(F.substring(text, 1, 4), F.substring(text, 6, 2), F.substring(text, 9, 2))
    return F.when(log_time(text).isNotNull(), day)


def interval_start(ts: Column | str, seconds: int) -> Column:
    """Start of the fixed interval of ``seconds`` (counted from the epoch) holding ``ts``."""
    micros = F.unix_micros(_col(ts))
    width = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, width))
