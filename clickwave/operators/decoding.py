"""Decoding bytes into text lines: event bodies and mixed-charset files."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clickwave.functions import trim_control, utf8_text

# Charset of a file by its first two bytes (hex); any other start means GBK.
CHARSET_BY_MARK = (
    ("EFBB", "UTF-8"),
    ("FFFE", "UTF-16LE"),
    ("FEFF", "UTF-16BE"),
    ("5C75", "US-ASCII"),
)
FALLBACK_CHARSET = "GBK"

LINE_END = r"\r\n|\r|\n"


def event_lines(events: DataFrame, body: str = "body") -> DataFrame:
    """Event body as UTF-8 text (invalid bytes become U+FFFD) with control
    characters and spaces trimmed from both ends; NULL stays NULL."""
    return events.withColumn("line", trim_control(utf8_text(body)))


def sniff_charset(content: str = "content", fallback: str = FALLBACK_CHARSET):
    mark = F.hex(F.substring(F.col(content), 1, 2))
    expr = None
    for hex_mark, name in CHARSET_BY_MARK:
        test = mark == F.lit(hex_mark)
        expr = F.when(test, F.lit(name)) if expr is None else expr.when(test, F.lit(name))
    return expr.otherwise(F.lit(fallback))


@F.pandas_udf(StringType())
def _decode_python(content: pd.Series, charset: pd.Series) -> pd.Series:
    """Decode whole files, replacing invalid sequences (NULL content stays NULL)."""
    return pd.Series(
        [None if b is None else bytes(b).decode(c, errors="replace") for b, c in zip(content, charset)],
        dtype=object,
    )


def decode_files(files: DataFrame, content: str = "content") -> DataFrame:
    """Add ``charset`` and the decoded ``text`` of each whole file, byte-order mark removed.

    UTF-8 is decoded on the JVM. The other charsets go through a small
    Arrow-batched helper, because Spark's ``decode`` rejects GBK and fails
    the whole job on one malformed byte; there, as in UTF-8, each invalid
    sequence becomes U+FFFD.
    """
    df = files.withColumn("charset", sniff_charset(content))
    cs = F.col("charset")
    raw = F.col(content)
    text = F.when(cs == "UTF-8", utf8_text(raw)).otherwise(_decode_python(F.when(cs != "UTF-8", raw), cs))
    bom = "\ufeff"
    return df.withColumn("text", F.regexp_replace(text, f"\\A{bom}", ""))


def file_lines(files: DataFrame, keep: tuple[str, ...] = ("path", "charset")) -> DataFrame:
    """One row per line of each decoded file; LF, CR and CRLF end lines and are
    dropped, and a final line end does not start an extra empty line."""
    body = F.regexp_replace(F.col("text"), f"(?:{LINE_END})\\z", "")
    lines = F.when(F.col("text") == "", F.array().cast("array<string>")).otherwise(F.split(body, LINE_END, -1))
    return files.select(*keep, F.posexplode(lines).alias("pos", "value")).select(
        *keep, (F.col("pos") + 1).cast("int").alias("line_no"), "value"
    )
