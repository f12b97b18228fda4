"""Normalized keys for matching spelling variants of names, titles and ISBNs. Not intended for display."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_remove,
    concat,
    concat_ws,
    flatten,
    left,
    length,
    lit,
    lower,
    overlay,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    split,
    struct,
    substring,
    transform,
    translate,
    trim,
    when,
)

# Maps Latin letters to the Cyrillic letters they resemble in lower or upper case.
HOMOGLYPHS = dict(zip("abcehkmoptxy", "авсенкмортху", strict=True))

# Title suffix vocabulary: volume and edition markers, spelled-out ordinals, and other trailing notes.
PART_WORDS = (
    "том",
    "т",
    "книга",
    "кн",
    "часть",
    "ч",
    "выпуск",
    "вып",
    "издание",
    "изд",
    "volume",
    "vol",
    "part",
)
ORDINAL_STEMS = (
    "перв",
    "втор",
    "трет",
    "четверт",
    "пят",
    "шест",
    "седьм",
    "восьм",
    "девят",
    "десят",
)
ORDINAL_ENDINGS = ("ый", "ой", "ий", "ая", "ья", "ое", "ье")
EDITION_NOTES = ("и другие", "и др", "черновик", "переиздание")

ROMAN_DIGITS = ("i", "v", "x", "l", "c", "d", "m")


def _build_char_normalization_map() -> dict[str, str]:
    """Build a map that strips accents and replaces homoglyphs in lowercase Latin, Greek and Cyrillic letters."""
    unaccented = {
        letter: unicodedata.normalize("NFD", letter)[0]
        for letter in map(chr, range(0x500))
        if letter.islower()
    }
    normalized = {
        letter: HOMOGLYPHS.get(base, base) for letter, base in unaccented.items()
    }
    return {
        letter: replacement
        for letter, replacement in normalized.items()
        if letter != replacement
    }


_CHAR_NORMALIZATION_MAP = _build_char_normalization_map()


def _regex_alternation(*words: str) -> str:
    return (
        "(?:" + "|".join(words).translate(str.maketrans(_CHAR_NORMALIZATION_MAP)) + ")"
    )


_NUMBER_PATTERN = f"(?:[0-9]+(?: е)?|{_regex_alternation('i', 'v', 'x')}+|{_regex_alternation(*ORDINAL_STEMS)}{_regex_alternation(*ORDINAL_ENDINGS)})"
_PART_PATTERN = _regex_alternation(*PART_WORDS)
_TRAILING_NOTES_PATTERN = f"(?: (?:{_PART_PATTERN} {_NUMBER_PATTERN}|{_NUMBER_PATTERN} {_PART_PATTERN}|{_regex_alternation(*EDITION_NOTES)}))+$"
_LIST_NUMBER_PATTERN = r"^\s*[#№]\s*[0-9]+[;.:)]"
_REPEATED_PREFIX_PATTERN = r"^(.+?)(?: \1){3,}(?: (.*))?$"
_NUMBERING_TOKEN_PATTERN = f"[0-9]+|(?<![^ ])(?:{_regex_alternation(*ROMAN_DIGITS)}+|[^ ]|{_NUMBER_PATTERN})(?![^ ])"


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text, strip accents, normalize homoglyphs, and replace punctuation and symbols with spaces."""
    normalized = translate(
        regexp_replace(lower(text), r"\p{M}", ""),
        "".join(_CHAR_NORMALIZATION_MAP),
        "".join(_CHAR_NORMALIZATION_MAP.values()),
    )
    return trim(regexp_replace(normalized, r"[^\p{L}\p{N}]+", " "))


def _collapse_repeated_prefix(words: Column) -> Column:
    """Collapse a leading phrase repeated four or more times. Keep the suffix unless it is a truncated repeat."""
    prefix, suffix = (
        regexp_extract(words, _REPEATED_PREFIX_PATTERN, group) for group in (1, 2)
    )
    return (
        when(prefix == "", words)
        .when(prefix.startswith(suffix), prefix)
        .otherwise(concat_ws(" ", prefix, suffix))
    )


def title_key(title: Column | str) -> Column:
    """Normalize a title, stripping any leading list number and trailing volume, issue or edition notes."""
    # Transforming a one-element array normalizes the text only once, however often the result is referenced.
    words = transform(
        array(normalize_text(regexp_replace(title, _LIST_NUMBER_PATTERN, ""))),
        _collapse_repeated_prefix,
    )[0]
    return regexp_replace(words, _TRAILING_NOTES_PATTERN, "")


def extract_numbering_tokens(key: Column | str) -> Column:
    """Extract a title key's numbers, Roman numerals, ordinals and single letters, where a difference is not a typo."""
    return concat_ws(" ", regexp_extract_all(key, lit(_NUMBERING_TOKEN_PATTERN), 0))


def title_prefixes(key: Column) -> Column:
    """Return the word prefixes of a title key (first word, first two words, and so on), excluding the full key."""
    words = split(key, " ")
    return array_remove(
        transform(words, lambda _, index: array_join(F.slice(words, 1, index), " ")), ""
    )


def typo_variants(key: Column) -> Column:
    """Generate (``variant``, ``kind``) structs for joining title keys that are one edit apart.

    A key's ``whole`` variant matches another's ``dropped`` (deletion) or ``swapped`` (transposition) variant.
    Keys that differ by one substitution share a variant with that character ``masked``.
    """

    def make_variant(text: Column, kind: str) -> Column:
        return struct(text.alias("variant"), lit(kind).alias("kind"))

    def make_variants_at(position: Column) -> Column:
        return array(
            make_variant(overlay(key, lit(""), position, 1), "dropped"),
            make_variant(
                overlay(key, reverse(substring(key, position, 2)), position, 2),
                "swapped",
            ),
            make_variant(overlay(key, lit("?"), position, 1), "masked"),
        )

    return array_append(
        flatten(transform(sequence(lit(1), length(key)), make_variants_at)),
        make_variant(key, "whole"),
    )


def isbn_key(isbn: Column | str) -> Column:
    """Normalize an ISBN-10 or ISBN-13 to ISBN-13 without the check digit. Return null if malformed or a placeholder."""
    digits = regexp_replace(isbn, "[^0-9Xx]", "")
    isbn13 = when(length(digits) == 10, concat(lit("978"), digits)).otherwise(digits)
    return when(isbn13.rlike("^(?!...0{9})[0-9]{12}.$"), left(isbn13, lit(12)))
