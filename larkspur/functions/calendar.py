"""Calendar banding of dates: zodiac signs from month and day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zodiac signs with the month and day on which each begins, in calendar order.
ZODIAC_STARTS = [
    ("Aquarius", 1, 20),
    ("Pisces", 2, 19),
    ("Aries", 3, 21),
    ("Taurus", 4, 20),
    ("Gemini", 5, 21),
    ("Cancer", 6, 22),
    ("Leo", 7, 23),
    ("Virgo", 8, 23),
    ("Libra", 9, 23),
    ("Scorpio", 10, 24),
    ("Sagittarius", 11, 23),
    ("Capricorn", 12, 22),
]


def parse_month_day_year(text: Column) -> Column:
    """``M-d-yy`` text (one or two digit month and day) to a DATE; NULL when impossible."""
    return F.when(text.rlike(r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}\z"), F.try_to_date(text, "M-d-yy"))


def band_by_month_day(date: Column, starts=ZODIAC_STARTS) -> Column:
    """Name of the band whose start (month, day) is the latest one on or before the date.

    Dates before the first start wrap around to the last band.
    """
    md = F.month(date) * 100 + F.dayofmonth(date)
    expr = F.lit(starts[-1][0])
    for name, month, day in starts:
        expr = F.when(md >= month * 100 + day, F.lit(name)).otherwise(expr)
    return F.when(date.isNotNull(), expr)


def zodiac_sign(text: Column) -> Column:
    return band_by_month_day(parse_month_day_year(text))
