"""Date functions: strict day-month-year parsing and business-day arithmetic."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_day_month_year(text: Column) -> Column:
    """'dd-MM-yyyy' to a date: two-digit day and month, four-digit year, a real date.

    Anything else, impossible dates such as 31-02-2019 included, gives NULL.
    """
    shaped = text.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$")
    return F.when(shaped, F.try_to_date(text, "dd-MM-yyyy"))


def previous_business_day(day: Column) -> Column:
    """The latest Monday-to-Friday date strictly before ``day``.

    Three days back on Monday, two on Sunday, one otherwise (``dayofweek``: 1 = Sunday).
    """
    dow = F.dayofweek(day)
    back = F.when(dow == 2, 3).when(dow == 1, 2).otherwise(1)
    return F.date_sub(day, back)


def _as_dates(holidays: Iterable) -> list[dt.date]:
    out = []
    for h in holidays:
        out.append(h if isinstance(h, dt.date) else dt.date.fromisoformat(str(h)))
    return sorted(set(out))


def previous_trading_day(day: Column, holidays: Iterable = ()) -> Column:
    """The latest weekday strictly before ``day`` that is not in ``holidays``.

    The open day before each holiday is worked out once; the column looks up the previous
    business day among the holidays, so its size grows with their number only.
    """
    closed = set(_as_dates(holidays))
    result = previous_business_day(day)
    if not closed:
        return result
    entries = []
    for holiday in sorted(closed):
        open_day = holiday
        while open_day in closed or open_day.weekday() > 4:
            open_day -= dt.timedelta(days=1)
        entries += [F.lit(holiday), F.lit(open_day)]
    return F.coalesce(F.try_element_at(F.create_map(*entries), result), result)
