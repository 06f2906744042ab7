"""Reporting periods: fiscal quarters, period ends and the months a run visits.

KHIS and NDW report months as 'yyyyMM', DATIM reports quarters as 'yyyyQn'. Everything here is a
Column expression; month lists are built with ``sequence`` and higher-order functions, so each
range expands inside its own row without a shuffle.
"""

from __future__ import annotations

import datetime as dt

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_PATTERN = r"^[0-9]{4}(0[1-9]|1[0-2])$"
QUARTER_PATTERN = r"^[0-9]{4}Q[1-4]$"

# The four DATIM quarters the master tables shift one quarter on, for the October fiscal year.
FIXED_FISCAL_QUARTERS = {
    "2023Q4": "2024Q1",
    "2024Q1": "2024Q2",
    "2024Q2": "2024Q3",
    "2024Q3": "2024Q4",
}
NOT_MAPPED = "N/A"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fixed_fiscal_quarter(period: Column | str) -> Column:
    """Master-table quarter: the four mapped quarters move on by one, everything else is 'N/A'."""
    p = _col(period)
    expr = None
    for src, dst in FIXED_FISCAL_QUARTERS.items():
        expr = F.when(p == src, F.lit(dst)) if expr is None else expr.when(p == src, F.lit(dst))
    return expr.otherwise(F.lit(NOT_MAPPED))


def periods_of_quarters(quarters: Sequence[str]) -> list[str] | None:
    """Landed periods whose master-table quarter is one of ``quarters``; None if any other period may be."""
    if NOT_MAPPED in quarters:
        return None
    return [src for src, dst in FIXED_FISCAL_QUARTERS.items() if dst in quarters]


def is_month(period: Column | str) -> Column:
    return F.coalesce(_col(period).rlike(MONTH_PATTERN), F.lit(False))


def is_quarter(period: Column | str) -> Column:
    return F.coalesce(_col(period).rlike(QUARTER_PATTERN), F.lit(False))


def period_start(period: Column | str) -> Column:
    """First day of a month or quarter period as a date; NULL for anything else."""
    p = _col(period)
    year = F.substring(p, 1, 4).cast("int")
    return (
        F.when(is_month(p), F.make_date(year, F.substring(p, 5, 2).cast("int"), F.lit(1)))
        .when(is_quarter(p), F.make_date(year, (F.substring(p, 6, 1).cast("int") - 1) * 3 + 1, F.lit(1)))
    )


def period_end(period: Column | str) -> Column:
    """First instant after a month or quarter period, as a UTC timestamp; NULL for anything else."""
    p = _col(period)
    start = period_start(p)
    months = F.when(is_month(p), F.lit(1)).when(is_quarter(p), F.lit(3))
    return _date_to_utc(F.add_months(start, months))


def _date_to_utc(d: Column) -> Column:
    """Midnight UTC of a date, independent of the session time zone."""
    return F.to_timestamp(F.concat(F.date_format(d, "yyyy-MM-dd"), F.lit("T00:00:00Z")))


def general_fiscal_quarter(period: Column | str) -> Column:
    """October-year fiscal quarter of a month or quarter: first month plus three months, as 'yyyyQn'.

    Computed on a running quarter number (year * 4 + quarter - 1) moved on by one, so each row
    checks its period form once and the rest is integer arithmetic.
    """
    p = _col(period)
    year = F.substring(p, 1, 4).cast("int")
    index = (
        F.when(is_month(p), year * 4 + F.floor((F.substring(p, 5, 2).cast("int") - 1) / 3).cast("int") + 1)
        .when(is_quarter(p), year * 4 + F.substring(p, 6, 1).cast("int"))
    )
    return F.concat(F.floor(index / 4).cast("int").cast("string"), F.lit("Q"), (index % 4 + 1).cast("string"))


def is_quarter_last_month(period: Column | str) -> Column:
    """True for months that close a calendar (and so a fiscal) quarter: March, June, September, December."""
    p = _col(period)
    return is_month(p) & (F.substring(p, 5, 2).cast("int") % 3 == 0)


def month_starts(start_date: Column | str, end_date: Column | str) -> Column:
    """First days of every calendar month the range touches; empty when start is after end."""
    s, e = F.trunc(_col(start_date), "MM"), F.trunc(_col(end_date), "MM")
    return F.when(
        _col(start_date) <= _col(end_date),
        F.sequence(s, e, F.expr("interval 1 month")),
    ).otherwise(F.array().cast("array<date>"))


def calendar_months(start_date: Column | str, end_date: Column | str) -> Column:
    """Every calendar month (yyyyMM) that a date range touches, in order."""
    return F.transform(month_starts(start_date, end_date), lambda m: F.date_format(m, "yyyyMM"))


def stepped_months(start_date: Column | str, end_date: Column | str) -> Column:
    """Months visited by stepping one month at a time from the start date, the day clamped for good.

    Step k is the month k months after the start whose day is the least of the start day and the
    last-day numbers of every month from the start month up to that one. A month is listed while
    its step date is on or before the end date.
    """
    s, e = _col(start_date), _col(end_date)
    starts = month_starts(s, e)
    last_days = F.transform(starts, lambda m: F.dayofmonth(F.last_day(m)))
    steps = F.transform(
        starts,
        lambda m, i: F.make_date(
            F.year(m),
            F.month(m),
            F.least(F.dayofmonth(s), F.array_min(F.slice(last_days, 1, i + 1))),
        ),
    )
    kept = F.filter(steps, lambda d: d <= e)
    return F.transform(kept, lambda d: F.date_format(d, "yyyyMM"))


def last_n_months_range(as_of: Column | str, n: int) -> dict[str, Column]:
    """Range of the last ``n`` months: first day n-1 months back to the last day of the as-of month."""
    if n < 1:
        raise ValueError("n must be at least 1")
    a = _col(as_of)
    return {
        "start_date": F.add_months(F.trunc(a, "MM"), -(n - 1)),
        "end_date": F.last_day(a),
    }


def resolve_run_range(start_date=None, end_date=None, last_n: int | None = None, as_of=None):
    """Date range of a run: ``last_n`` months up to ``as_of`` beats explicit dates; neither is an error."""
    if last_n:
        ref = as_of or dt.date.today()
        index = ref.year * 12 + ref.month - 1 - (last_n - 1)
        start = dt.date(index // 12, index % 12 + 1, 1)
        following = dt.date(ref.year + ref.month // 12, ref.month % 12 + 1, 1)
        return start, following - dt.timedelta(days=1)
    if start_date is None or end_date is None:
        raise ValueError("give either last_n months or both start_date and end_date")
    return start_date, end_date
