"""Dotted IPv4 text to its unsigned 32-bit number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly four dot-separated groups of one to three ASCII digits.
DOTTED_QUAD = r"\A([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"


def ipv4_to_long(text: Column | str) -> Column:
    """a*2^24 + b*2^16 + c*2^8 + d for a dotted quad with octets 0..255, else NULL.

    No trimming: padded text, three or five groups, out-of-range octets and
    IPv6 all give NULL. Leading zeros are allowed ('10.0.0.01' is 10.0.0.1).
    """
    text = F.col(text) if isinstance(text, str) else text
    octets = [F.regexp_extract(text, DOTTED_QUAD, i).try_cast("bigint") for i in range(1, 5)]
    in_range = octets[0] <= 255
    for o in octets[1:]:
        in_range = in_range & (o <= 255)
    value = (
        F.shiftleft(octets[0], 24) + F.shiftleft(octets[1], 16) + F.shiftleft(octets[2], 8) + octets[3]
    )
    return F.when(text.rlike(DOTTED_QUAD) & in_range, value)
