"""IPv4 address text to its 32-bit number and back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four runs of ASCII digits separated by single dots and nothing else (\z: the true end of the text).
DOTTED_QUAD = r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+\z"


def _octets(ip: Column) -> list[Column]:
    """The four dot-separated parts as BIGINT, clamped to 256 so no product can overflow."""
    parts = F.split(ip, r"\.", -1)
    return [F.least(F.get(parts, i).try_cast("bigint"), F.lit(256)) for i in range(4)]


def ip_number(ip: Column) -> Column:
    """a*2^24 + b*2^16 + c*2^8 + d for a valid dotted address, else NULL.

    Valid means exactly four dot-separated runs of ASCII digits, each 0-255
    (leading zeros allowed).  The text is split once (a common subexpression
    of the test and the number) and matched by one simple anchored pattern.
    Filters on the result are copied below projections by the optimizer, so
    callers avoid filtering on it before a join where the join itself drops
    NULL numbers.
    """
    a, b, c, d = _octets(ip)
    valid = ip.rlike(DOTTED_QUAD) & (F.greatest(a, b, c, d) <= 255)
    return F.when(valid, a * 16777216 + b * 65536 + c * 256 + d)


def ip_text(number: Column) -> Column:
    """The dotted address of a 32-bit number, without leading zeros."""
    return F.concat_ws(".", *((F.shiftright(number, bits) % 256).cast("string") for bits in (24, 16, 8, 0)))
