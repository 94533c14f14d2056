"""Date parsing and calendar attributes."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_SHAPE = r"^\d{4}-\d{1,2}-\d{1,2}$"
_SLASH_SHAPE = r"^\d{1,2}/\d{1,2}/\d{4}$"
_STRICT_ISO_SHAPE = r"^\d{4}-\d{2}-\d{2}$"


def _try_date(col: Column, fmt: str) -> Column:
    return F.call_function("try_to_date", col, F.lit(fmt))


def parse_feed_date(col: Column) -> Column:
    """Read a day written as yyyy-M-d, else d/M/yyyy, else M/d/yyyy.

    Years have exactly four digits and the text is not trimmed; impossible dates such
    as 31/02/2026 are null. The shape is checked with a pattern first because the
    date parser alone accepts over-long fields.
    """
    iso = F.when(col.rlike(_ISO_SHAPE), _try_date(col, "yyyy-M-d"))
    slash = col.rlike(_SLASH_SHAPE)
    day_first = F.when(slash, _try_date(col, "d/M/yyyy"))
    month_first = F.when(slash, _try_date(col, "M/d/yyyy"))
    return F.coalesce(iso, day_first, month_first)


def parse_iso_day(col: Column) -> Column:
    """Read a strict ISO yyyy-MM-dd day; anything else is null."""
    return F.when(col.rlike(_STRICT_ISO_SHAPE), _try_date(col, "yyyy-MM-dd"))


def date_key(col: Column) -> Column:
    """yyyyMMdd as an integer."""
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("int")


def local_date(ts: Column, offset_hours: int) -> Column:
    """Calendar date of an instant at a fixed UTC offset, independent of the session
    time zone."""
    micros_per_day = 86_400_000_000
    shifted = F.unix_micros(ts) + F.lit(offset_hours * 3_600_000_000)
    return F.date_from_unix_date(F.floor(shifted / F.lit(micros_per_day)).cast("int"))


def utc_today() -> _dt.date:
    return _dt.datetime.now(_dt.timezone.utc).date()


def trailing_period(
    start: _dt.date | str | None = None, end: _dt.date | str | None = None, days: int = 30, as_of: _dt.date | str | None = None
) -> tuple[_dt.date, _dt.date]:
    """Resolve a report period. Both bounds given: used as is. Either missing: the
    trailing window of ``as_of`` (default: UTC today) minus ``days`` through that day.

    Any report can look back from another day, for instance the last one with data:
    ``kpi_overview(facts, *trailing_period(as_of="2026-04-26"))``."""
    if start is not None and end is not None:
        return as_date(start), as_date(end)
    last = utc_today() if as_of is None else as_date(as_of)
    return last - _dt.timedelta(days=days), last


def optional_period(
    start: _dt.date | str | None, end: _dt.date | str | None
) -> tuple[_dt.date, _dt.date] | None:
    """Resolve a period that defaults to all time (None) when a bound is missing."""
    if start is not None and end is not None:
        return as_date(start), as_date(end)
    return None


def previous_period(start: _dt.date, end: _dt.date) -> tuple[_dt.date, _dt.date]:
    """The equal-length period that ends the day before ``start``."""
    prev_end = start - _dt.timedelta(days=1)
    return prev_end - (end - start), prev_end


def as_date(value: _dt.date | str) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def filter_period(df, period: tuple[_dt.date, _dt.date] | None):
    """Keep rows whose ``full_date`` lies in an inclusive period (all rows for None).
    Stored fact tables are partitioned by ``date_key``; when that column is present the
    same bounds are applied to it too, so only the folders of those days are read."""
    if period is None:
        return df
    out = df.where(F.col("full_date").between(F.lit(period[0]), F.lit(period[1])))
    if "date_key" in df.columns:
        lo, hi = (int(d.strftime("%Y%m%d")) for d in period)
        out = out.where(F.col("date_key").between(lo, hi))
    return out
