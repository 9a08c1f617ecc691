"""Strict numeric parsing and hash-based pseudo-random numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# optional minus, digits, optional fraction; no spaces, exponents or signs elsewhere
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
DIGITS = r"^[0-9]+\z"


def is_decimal_text(text: Column) -> Column:
    return text.rlike(DECIMAL_TEXT)


def decimal_or_null(text: Column, precision: int = 18, scale: int = 2) -> Column:
    """The text as DECIMAL(precision, scale) when it is a plain decimal number, else NULL."""
    return F.when(is_decimal_text(text), (text).try_cast(f"decimal({precision},{scale})"))


def digits_or_null(text: Column, type_name: str = "int") -> Column:
    """The text as an integer type when it is a run of ASCII digits that fits, else NULL."""
    return F.when(text.rlike(DIGITS), (text).try_cast(type_name))


def uniform_hash(key: Column, seed: int, salt: int = 0) -> Column:
    """A number in [0, 1) fixed by (key, seed, salt) alone, independent of the layout.

    Uses the top 53 bits of xxhash64, so the result is uniform and repeatable
    on any number of partitions or executors.
    """
    h = F.xxhash64(key, F.lit(seed), F.lit(salt))
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def gaussian_hash(key: Column, seed: int, salt: int = 0) -> Column:
    """A standard normal draw fixed by (key, seed, salt), by the Box-Muller transform."""
    u1 = F.lit(1.0) - uniform_hash(key, seed, 2 * salt)  # (0, 1]
    u2 = uniform_hash(key, seed, 2 * salt + 1)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * 3.141592653589793) * u2)
