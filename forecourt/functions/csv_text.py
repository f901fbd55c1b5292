"""Column expressions for parsing quoted CSV text.

Spark's CSV reader binds columns by position, does not expose a record's raw text and cannot split a file
with quoted line breaks. These expressions work on raw text instead. A quote opens a quoted field only at
the field's start, is escaped by doubling inside one, and is literal elsewhere. Backslash is not an escape.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid JVM stack overflows on long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,\n]*+'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"


def split_fields(record: Column | str) -> Column:
    """Split a record into fields, preserving their quotes."""
    quote_aware_split = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD}),"), 1
    )
    return F.when(F.contains(record, F.lit('"')), quote_aware_split).otherwise(
        F.split(record, ",")
    )


def unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, rf'\A"({_QUOTED_TEXT})"', "$1")
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def has_unclosed_quote(text: Column) -> Column:
    """Check whether ``text``, parsed from the start of a record, ends inside a quoted field."""
    return text.contains('"') & ~text.rlike(rf"\A{_RECORD}\z")


def completes_record(line: Column) -> Column:
    """Check whether a line completes a multiline record whose last field has an unclosed quote.

    Returns true if the line ends the record and null if the record continues. Returns false if the line is
    not a valid continuation, because its closing quote is followed by neither a comma nor the end of line.
    """
    record_continues = has_unclosed_quote(F.concat(F.lit('"'), line))
    closes_field = line.rlike(rf'\A{_QUOTED_TEXT}"(?:,|\r?\z)')
    has_unescaped_quote = line.contains('"') & line.rlike(rf'\A{_QUOTED_TEXT}"')
    return F.when(
        has_unescaped_quote, F.when(~closes_field, False).when(~record_continues, True)
    )
