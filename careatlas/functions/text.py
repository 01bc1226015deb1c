"""String expressions for trimming, case conversion, ASCII folding and pattern matching."""

from __future__ import annotations

import string
import sys
import unicodedata
from collections.abc import Iterable, Mapping
from functools import cache
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    like,
    lit,
    map_from_arrays,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    translate,
    trim,
    when,
)

from careatlas.functions.columns import ColumnOrName, as_column, reusable

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    " \t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


@reusable
def stripped(column: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    text = as_column(column)
    # Fast path: trimming a character set is slow, and most values start and end with visible ASCII.
    starts_visible, ends_visible = (
        F.ascii(part).between(ord("!"), ord("~"))
        for part in (text, substring(text, -1, 1))
    )
    return when(starts_visible & ends_visible, text).otherwise(
        btrim(text, lit(WHITE_SPACE))
    )


@reusable
def blank_to_null(column: ColumnOrName) -> Column:
    """Trim whitespace and convert empty strings to null."""
    return nullif(stripped(column), lit(""))


@reusable
def ascii_lower(column: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(column, string.ascii_uppercase, string.ascii_lowercase)


@cache
def _build_lowercase_map() -> dict[str, str]:
    characters = filter(str.istitle, map(chr, range(sys.maxunicode + 1)))
    return {
        character: character.lower()
        for character in characters
        if character != character.lower()
    }


def lowercase_for_alphabet(column: ColumnOrName, alphabet: str) -> Column:
    """Lowercase the characters whose lowercase form is in ``alphabet``.

    A word written in that alphabet occurs in the result if and only if it occurs in the fully lowercased text.
    ``lower`` would also work, but it makes each JVM build Unicode case tables first, which takes seconds.
    """
    letters = set(alphabet)
    case_map = {
        upper: lower
        for upper, lower in _build_lowercase_map().items()
        if letters & {upper, *lower}
    }
    text = as_column(column)
    for upper, lower in case_map.items():
        if len(lower) > 1:
            text = replace(text, lit(upper), lit(lower))
    single_char_map = {
        upper: lower for upper, lower in case_map.items() if len(lower) == 1
    }
    return translate(text, "".join(single_char_map), "".join(single_char_map.values()))


@reusable
def lowered(column: ColumnOrName) -> Column:
    """Lowercase all Unicode characters using ``lowercase_for_alphabet``."""
    return lowercase_for_alphabet(column, "".join(_build_lowercase_map()))


@cache
def ascii_spellings() -> dict[str, str]:
    """Map each non-ASCII character to the ASCII part of its NFKD form, omitting characters that have none."""
    characters = filter(
        unicodedata.decomposition, map(chr, range(0x80, sys.maxunicode + 1))
    )
    ascii_forms = {
        c: unicodedata.normalize("NFKD", c).encode("ascii", "ignore").decode()
        for c in characters
    }
    return {
        character: ascii_form
        for character, ascii_form in ascii_forms.items()
        if ascii_form
    }


def _build_char_class_pattern(characters: Iterable[str]) -> str:
    """Build a regex matching any of the given non-ASCII characters. ASCII input skips the large character class."""
    runs = groupby(
        enumerate(sorted(characters)), key=lambda entry: ord(entry[1]) - entry[0]
    )
    ranges = [[character for _, character in run] for _, run in runs]
    return r"[^\x00-\x7F](?<=[{}])".format(
        "".join(f"{run[0]}-{run[-1]}" for run in ranges)
    )


def _replace_characters(text: Column, replacements: Mapping[str, str]) -> Column:
    """Replace non-ASCII characters with strings. Unlike ``translate``, this supports multi-character replacements."""
    replacement_map = map_from_arrays(
        split(lit("\n".join(replacements)), "\n"),
        split(lit("\n".join(replacements.values())), "\n"),
    )
    segments = regexp_extract_all(text, lit(r"[\x00-\x7F]+|[^\x00-\x7F]"), 0)
    pattern = _build_char_class_pattern(replacements)
    replaced = transform(
        segments,
        lambda segment: when(
            segment.rlike(pattern), replacement_map[segment]
        ).otherwise(segment),
    )
    return when(text.rlike(pattern), array_join(replaced, "")).otherwise(text)


@reusable
def folded(column: ColumnOrName) -> Column:
    """Fold text to lowercase ASCII and collapse whitespace. Null becomes the empty string.

    The folding is equivalent to Unicode NFKD normalization followed by dropping non-ASCII characters. Spark has no
    NFKD function, but the two steps combined act on each character independently, so a lookup table is equivalent.
    """
    translation_map = {
        c: s.lower()
        for c, s in ascii_spellings().items()
        if c <= "\xff" and len(s) == 1
    }
    fallback_map = {
        c: s for c, s in ascii_spellings().items() if c not in translation_map
    }
    translation_map |= dict(zip(string.ascii_uppercase, string.ascii_lowercase))
    translation_map |= dict.fromkeys("\t\n\v\f\r\x1c\x1d\x1e\x1f", " ")
    translated = translate(
        _replace_characters(as_column(column), fallback_map),
        "".join(translation_map),
        "".join(translation_map.values()),
    )
    collapsed = regexp_replace(
        translated, r"(?<= )[^\x00-\x1F!-\x7F]+|[^\x00-\x7F]+", ""
    )
    return coalesce(trim(collapsed), lit(""))


def contains_pattern(column: ColumnOrName, pattern: Column) -> Column:
    """Check whether the text contains a LIKE ``pattern``, where ``%`` matches any string and ``_`` one character.

    Matching is case-insensitive for ASCII letters only, and the wildcards cannot be escaped.
    """
    escaped_pattern = replace(ascii_lower(pattern), lit("\\"), lit("\\\\"))
    like_pattern = regexp_replace(
        concat(lit("%"), escaped_pattern, lit("%")), "%+", "%"
    )
    return like(ascii_lower(column), like_pattern)
