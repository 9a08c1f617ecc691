"""Splitting delimited records and tokenising text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def field(text: Column, sep: str, index: int) -> Column:
    """Field ``index`` (from 0) of ``text`` split on the literal ``sep``.

    Uses ``substring_index`` instead of building an array, so it stays cheap
    on long lines.  Check the field exists with ``has_fields`` first.
    """
    head = F.substring_index(text, sep, index + 1)
    return F.substring_index(head, sep, -1) if index > 0 else head


def has_fields(text: Column, sep: str, n: int) -> Column:
    """True when ``text`` split on ``sep`` has at least ``n`` fields."""
    if n <= 1:
        return text.isNotNull()
    if n == 2:
        return F.instr(text, sep) > 0
    return F.size(F.split(text, _regex_quote(sep), -1)) >= n


def split_fields(text: Column, sep: str) -> Column:
    """All fields of ``text`` split on the literal ``sep``, empty fields kept."""
    return F.split(text, _regex_quote(sep), -1)


def space_tokens(value: Column) -> Column:
    """Tokens of a text record split on single spaces.

    Trailing spaces are stripped first; leading and doubled spaces give empty
    tokens; an empty value gives one empty token; a value of only spaces
    gives no token.  Tabs and other characters belong to the tokens.
    """
    stripped = F.rtrim(value)
    return (
        F.when(value == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " ", -1))
    )


def _regex_quote(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$|?*+()[]{}\\" else ch for ch in sep)
