"""String trimming, casing and normalization. All functions propagate nulls."""

from __future__ import annotations

import re
import string
import unicodedata
from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# No code point at or above this value has a canonical decomposition.
_DECOMPOSABLE_END = 0x30000

# The leading consonants, vowels and optional trailing consonants of Hangul syllables.
_HANGUL_JAMO = (
    [*map(chr, range(0x1100, 0x1113))],
    [*map(chr, range(0x1161, 0x1176))],
    ["", *map(chr, range(0x11A8, 0x11C3))],
)


def trim_whitespace(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace; ``F.trim`` only removes ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def sentence_case(text: Column | str) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substr(text, F.lit(2))))


def title_case(text: Column | str) -> Column:
    """Capitalize every run of letters: ``Bau-Bau``, where ``F.initcap`` gives ``Bau-bau``."""
    words = F.regexp_extract_all(text, F.lit(r"\p{L}+\P{L}*|\P{L}+"), 0)
    return F.array_join(F.transform(words, sentence_case), "")


def normalize_place_name(text: Column | str) -> Column:
    """Trim and title-case a place name."""
    return title_case(trim_whitespace(text))


def normalize_upper(text: Column | str) -> Column:
    """Trim and uppercase for case-insensitive matching of codes such as VINs and models."""
    return F.upper(trim_whitespace(text))


def normalize_lower(text: Column | str) -> Column:
    """Trim and lowercase for case-insensitive matching of place names."""
    return F.lower(trim_whitespace(text))


def normalize_lower_collapsed(text: Column | str) -> Column:
    """Apply ``normalize_lower`` and collapse each run of internal whitespace to a single space."""
    return F.regexp_replace(normalize_lower(text), r"(?U)\s+", " ")


def folded(text: Column | str) -> Column:
    """Strip accents and lowercase to emulate a case- and accent-insensitive database collation.

    Unlike Spark's ``UNICODE_CI_AI`` collation, this treats different whitespace characters as distinct.
    """
    accented_chars, base_chars = _build_accent_table()
    unaccented = F.regexp_replace(
        F.translate(_decompose_hangul(text), accented_chars, base_chars), r"\p{M}", ""
    )
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(F.lower(unaccented))


def _decompose_hangul(text: Column | str) -> Column:
    """Decompose each Hangul syllable into two or three jamo, computed from its code point."""

    def to_jamo(token: Column) -> Column:
        index = F.ascii(token) - ord("가")
        offsets = (F.floor(index / (21 * 28)), F.floor(index / 28) % 21, index % 28)
        jamo_tables = (F.split(F.lit(" ".join(table)), " ") for table in _HANGUL_JAMO)
        jamo = [
            F.get(table, offset.cast("int"))
            for table, offset in zip(jamo_tables, offsets, strict=True)
        ]
        return F.when(token.rlike("[가-힣]"), F.concat(*jamo)).otherwise(token)

    return F.array_join(
        F.transform(F.regexp_extract_all(text, F.lit("[가-힣]|[^가-힣]+"), 0), to_jamo),
        "",
    )


@cache
def _build_accent_table() -> tuple[str, str]:
    """Return all characters that decompose into one base character plus combining marks, and their bases."""
    bases = {}
    for character in map(chr, range(_DECOMPOSABLE_END)):
        if unicodedata.decomposition(character):
            parts = unicodedata.normalize("NFD", character)
            base = "".join(
                part for part in parts if unicodedata.category(part)[0] != "M"
            )
            if len(base) == 1 and base != character:
                bases[character] = base
    return "".join(bases), "".join(bases.values())


def shape(text: Column | str) -> Column:
    """Return the format mask of a value: ``Rp 12.000`` becomes ``Aa 99.999``."""
    return F.translate(
        text,
        string.digits + string.ascii_uppercase + string.ascii_lowercase,
        "9" * 10 + "A" * 26 + "a" * 26,
    )


def starts_with_word(text: Column | str, words: Sequence[str]) -> Column:
    """Check whether the string starts with any of ``words`` (case-insensitive) followed by an ASCII space."""
    return F.rlike(text, F.lit(rf"(?iu)\A(?:{'|'.join(map(re.escape, words))}) "))


def standardize_spelling(
    text: Column | str,
    spellings: Sequence[str],
    fallback: Callable[[Column | str], Column],
    normalize: Callable[[Column | str], Column] = F.lower,
) -> Column:
    """Return the canonical spelling whose lowercase form equals ``normalize(text)``, else ``fallback(text)``."""
    spelling_map = F.create_map(
        *[F.lit(part) for name in spellings for part in (name.lower(), name)]
    )
    return F.coalesce(F.try_element_at(spelling_map, normalize(text)), fallback(text))
