"""Date and timestamp helpers. Unparseable strings yield null regardless of the session's parser settings."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR = r"(?!0000)[0-9]{4}"
# Validate ranges in the regex where possible, because failed casts are slow.
_FORMAT_TOKEN_PATTERNS = {
    "yyyy": rf"(?<year>{_YEAR})",
    "MM": r"(?<month>0[1-9]|1[0-2])",
    "M": r"(?<month>0?[1-9]|1[0-2])",
    "dd": r"(?<day>0[1-9]|[12][0-9]|3[01])",
    "d": r"(?<day>0?[1-9]|[12][0-9]|3[01])",
}
_TIMESTAMP = rf"\A{_YEAR}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d\d\d)?\z"


def parse_date(text: Column, formats: Sequence[str]) -> Column:
    """Return the first valid date from matching the whole string against formats such as ``dd/MM/yyyy``.

    ``MM`` and ``dd`` match exactly two digits; ``M`` and ``d`` match one or two.
    """
    return F.coalesce(*[_parse_with_format(text, fmt) for fmt in formats])


def _parse_with_format(text: Column, fmt: str) -> Column:
    tokens = re.findall(r"y+|M+|d+|.", fmt)
    pattern = (
        r"\A"
        + "".join(
            _FORMAT_TOKEN_PATTERNS.get(token, re.escape(token)) for token in tokens
        )
        + r"\z"
    )
    is_iso = re.fullmatch("y+-M+-d+", fmt)
    iso_text = (
        text if is_iso else F.regexp_replace(text, pattern, "${year}-${month}-${day}")
    )
    return F.when(text.rlike(pattern), iso_text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp in ``yyyy-MM-dd HH:mm:ss`` format, with optional ``.SSS``."""
    return F.when(text.rlike(_TIMESTAMP), text.try_cast("timestamp_ntz"))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal; plain ``F.lit`` would apply the system time zone."""
    return F.lit(timestamp.isoformat(" ")).cast("timestamp_ntz")


def run_timestamp(timestamp: datetime | None = None) -> Column:
    """Return one timestamp literal for all rows of a run, truncated to seconds. Defaults to now."""
    return timestamp_ntz_literal((timestamp or datetime.now()).replace(microsecond=0))


def month_start(date_col: Column | str) -> Column:
    return F.trunc(date_col, "month")


def in_months(date_col: str, months: Sequence[date | None]) -> Column:
    """Check whether a date falls in any of the months, given by their first days; None matches null dates.

    Unlike a filter on ``month_start``, these range predicates can be pushed down to the scan.
    """
    if len(months) > 1:
        return in_months(date_col, months[::2]) | in_months(date_col, months[1::2])
    if not months:
        return F.lit(False)
    return (
        F.col(date_col).between(months[0], F.last_day(F.lit(months[0])))
        if months[0]
        else F.isnull(date_col)
    )


def month_label(date_col: Column | str) -> Column:
    return F.date_format(date_col, "yyyy-MM")


def year_label(year: Column) -> Column:
    """Format a year as a string, zero-padded to at least four digits."""
    text = year.cast("string")
    return F.when(year < 1000, F.lpad(text, 4, "0")).otherwise(text)


def age_in_years(birth_date: Column | str, as_of: Column | str) -> Column:
    """Return the age on a given date. In non-leap years, a 29 February birthday falls on 1 March."""
    is_before_birthday = _month_and_day(as_of) < _month_and_day(birth_date)
    return F.year(as_of) - F.year(birth_date) - is_before_birthday.cast("int")


def _month_and_day(date_col: Column | str) -> Column:
    return F.month(date_col) * 100 + F.dayofmonth(date_col)
