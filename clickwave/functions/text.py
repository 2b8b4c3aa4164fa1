"""String splitting and cleaning expressions.

All functions return Spark Columns; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A clean decimal integer: optional sign then ASCII digits, nothing else.
STRICT_INT_PATTERN = r"\A[+-]?[0-9]+\z"

# Characters at or below U+0020 (spaces, tabs, CR, LF and control bytes).
CONTROL_EDGES_PATTERN = r"\A[\x00-\x20]+|[\x00-\x20]+\z"


_REGEX_SPECIALS = set(".^$*+?()[]{}|\\")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_dropping_trailing(text: Column | str, sep_regex: str) -> Column:
    """Split on a separator and drop trailing empty fields.

    This is the classic JVM ``String.split(sep)`` rule: an empty input gives
    ``['']``, an input made only of separators gives ``[]``, leading and inner
    empty fields are kept. Spark's own ``split`` keeps trailing empties, so the
    trailing separators are removed first. ``\\z`` anchors at the true end of
    the text (``$`` would also match before a final line terminator).
    """
    text = _col(text)
    if len(sep_regex) == 1 and sep_regex not in _REGEX_SPECIALS:
        # one literal character: trimming it is linear, however long the run
        trimmed = F.rtrim(text, F.lit(sep_regex))
    else:
        trimmed = F.regexp_replace(text, f"(?:{sep_regex})+\\z", "")
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, sep_regex, -1))
    )


def comma_fields(text: Column | str) -> Column:
    return split_dropping_trailing(text, ",")


def space_tokens(text: Column | str) -> Column:
    """Tokens of a line split on single U+0020 spaces (tabs stay inside tokens)."""
    return split_dropping_trailing(text, " ")


def slash_parts(text: Column | str) -> Column:
    return split_dropping_trailing(text, "/")


def field(arr: Column | str, index: int) -> Column:
    """0-based element of an array, NULL when out of range (never throws)."""
    return F.get(_col(arr), index)


def strict_int(text: Column | str) -> Column:
    """Integer value of a clean integer text, else NULL.

    Accepts an optional sign and ASCII digits only, within the 32-bit range.
    ``try_cast`` alone would also accept padded text such as ``' 200'``.
    """
    text = _col(text)
    return F.when(text.rlike(STRICT_INT_PATTERN), text.try_cast("int"))


def utf8_text(raw: Column | str) -> Column:
    """Decode UTF-8 bytes to text, each invalid sequence becoming U+FFFD."""
    return F.make_valid_utf8(_col(raw).cast("string"))


def trim_control(text: Column | str) -> Column:
    """Remove every leading and trailing character at or below U+0020."""
    return F.regexp_replace(_col(text), CONTROL_EDGES_PATTERN, "")


def is_blank(text: Column | str) -> Column:
    """True for NULL, empty or white-space-only text."""
    text = _col(text)
    return text.isNull() | text.rlike(r"(?U)\A\s*\z")
