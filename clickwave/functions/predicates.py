"""Case-sensitive string tests and defaults for missing values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickwave import UNKNOWN_REGION
from clickwave.functions.text import is_blank


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_any(text: Column | str, needles: Iterable[str]) -> Column:
    """True when any needle occurs in the text (case-sensitive), NULL for NULL text."""
    text = _col(text)
    test = F.lit(False)
    for needle in needles:
        test = test | text.contains(needle)
    return test


def default_flag(flag: Column | str, default: bool = False) -> Column:
    return F.coalesce(_col(flag), F.lit(default))


def default_label(label: Column | str, default: str = UNKNOWN_REGION) -> Column:
    """The label, or ``default`` when it is NULL, empty or only white space."""
    label = _col(label)
    return F.when(is_blank(label), F.lit(default)).otherwise(label)
