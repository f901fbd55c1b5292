"""Parse free-form past dates: ``4 Agustus 1998``, ``Aug 4th, 98``, ``04.08.1998``, ``19980804``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.text import normalize_lower_collapsed

# English and Indonesian month names, with their common abbreviations.
MONTH_NAMES = (
    "january januari jan",
    "february februari pebruari feb peb",
    "march maret mar",
    "april apr",
    "may mei",
    "june juni jun",
    "july juli jul",
    "august agustus aug agu agt ags",
    "september sept sep",
    "october oktober oct okt",
    "november nopember nov nop",
    "december desember dec des",
)

# Stop words that are removed before parsing.
FILLER_WORDS = (
    "monday tuesday wednesday thursday friday saturday sunday mon tue wed thu fri sat sun "
    "senin selasa rabu kamis jumat sabtu minggu tanggal tgl on the of at"
)

_TIME_OF_DAY = r"(?<=[0-9])(t|,? (at )?)\d\d?:\d\d(:\d\d(\.\d+)?)? ?([ap]m)? ?(z|utc|[+-]\d\d:?\d\d)?\z"
_DAY_OF_MONTH = r"\A(0?[1-9]|[12]\d|3[01])\z"
_ORDINAL_SUFFIX = r"(?<=[0-9])(st|nd|rd|th)\b"
_NOISE = rf"{_TIME_OF_DAY}|{_ORDINAL_SUFFIX}|\b({'|'.join(FILLER_WORDS.split())})\b"

# Dates without separators. Eight-digit values are parsed as year-first where possible.
_COMPACT_FORMS = (
    r"\A((?:19|20)\d\d)(0[1-9]|1[0-2])(\d\d)\z",
    r"\A(\d\d)(\d\d)(\d\d|\d{4})\z",
)


def parse_free_form_date(text: Column, reference_date: Column) -> Column:
    """Return a struct of the parsed ``date`` and the field order used (``reading``), or null.

    Day, month and year are all required; missing fields are not inferred. Day-first takes precedence over
    month-first. Year-first applies only if the first token cannot be a day, so invalid dates are not
    reinterpreted. A two-digit year resolves to the latest matching year up to that of ``reference_date``.
    """

    def parse_tokens(tokens: Column) -> Column:
        first, second, third = (F.get(tokens, index) for index in range(3))
        named_month_last = F.when(
            third.rlike(r"\A\p{L}"), _build_date(first, third, second, reference_date)
        )
        year_first = F.coalesce(
            _build_date(first, second, third, reference_date), named_month_last
        )
        dates_by_order = {
            "day_first": _build_date(third, second, first, reference_date),
            "month_first": _build_date(third, first, second, reference_date),
            "year_first": F.when(~first.rlike(_DAY_OF_MONTH), year_first),
        }
        candidates = [
            F.struct(dt.alias("date"), F.lit(order).alias("reading"))
            for order, dt in dates_by_order.items()
        ]
        valid_candidates = F.filter(
            F.array(*candidates), lambda candidate: candidate["date"].isNotNull()
        )
        return F.when(F.size(tokens) == 3, F.get(valid_candidates, 0))

    # Transform a one-element array so that each step is evaluated once, not at every reference.
    return F.transform(
        F.transform(F.array(normalize_lower_collapsed(text)), _tokenize_date),
        parse_tokens,
    )[0]


def _tokenize_date(written: Column) -> Column:
    delimited = written
    for pattern in _COMPACT_FORMS:
        delimited = F.regexp_replace(delimited, pattern, "$1 $2 $3")
    cleaned = (
        F.when(written.rlike("[a-z:]"), F.regexp_replace(written, _NOISE, ""))
        .when(written.rlike(r"\A\d+\z"), delimited)
        .otherwise(written)
    )
    return F.regexp_extract_all(cleaned, F.lit(r"\p{N}+|\p{L}+"), 0)


def _build_date(
    year: Column, month: Column, day: Column, reference_date: Column
) -> Column:
    max_year = F.year(reference_date)
    expanded_year = max_year - F.pmod(max_year - year.try_cast("int"), F.lit(100))
    full_year = F.when(year.rlike(r"\A(?!0000)\d{4}\z"), year)
    full_year = full_year.when(year.rlike(r"\A\d\d\z"), expanded_year.cast("string"))

    month_entries = [
        f"{name}:{number}"
        for number, names in enumerate(MONTH_NAMES, 1)
        for name in names.split()
    ]
    named_month = F.try_element_at(F.str_to_map(F.lit(",".join(month_entries))), month)
    month_number = F.when(month.rlike(r"\A(0?[1-9]|1[0-2])\z"), month).otherwise(
        named_month
    )

    iso_text = F.concat(full_year, F.lit("-"), month_number, F.lit("-"), day)
    return F.when(
        (F.length(day) <= 2) & day.rlike(r"\A\d+\z"), iso_text.try_cast("date")
    )
