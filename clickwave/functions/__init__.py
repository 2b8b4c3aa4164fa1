"""Column expressions shared by the operators."""

from clickwave.functions.ipv4 import ipv4_to_long
from clickwave.functions.predicates import (
    contains_any,
    default_flag,
    default_label,
)
from clickwave.functions.text import (
    comma_fields,
    field,
    is_blank,
    slash_parts,
    space_tokens,
    split_dropping_trailing,
    strict_int,
    trim_control,
    utf8_text,
)
from clickwave.functions.times import compact_time, epoch_ms, interval_start, log_day, log_time

__all__ = [
    "comma_fields",
    "compact_time",
    "contains_any",
    "default_flag",
    "default_label",
    "epoch_ms",
    "field",
    "interval_start",
    "ipv4_to_long",
    "is_blank",
    "log_day",
    "log_time",
    "slash_parts",
    "space_tokens",
    "split_dropping_trailing",
    "strict_int",
    "trim_control",
    "utf8_text",
]
