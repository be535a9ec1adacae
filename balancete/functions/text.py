"""Normalize and compare descriptions and names using built-in string expressions."""

import string
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches anything but ASCII letters, ASCII digits, Unicode whitespace and the four ASCII separators.
# Java checks an enumerated character class with one lookup, which is faster than checking ranges.
_SPECIAL_CHARACTER_PATTERN = (
    rf"[^{string.ascii_letters}{string.digits} ](?<![\t-\r\x1c-\x1f\x85\p{{Z}}])"
)

# Code points for alphabetic scripts and kana, including the spaces and symbols in that range.
_ALPHABET_CODE_POINTS = range(0x00C0, 0x3100)


def _strip_marks(text: str) -> str:
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(
        char for char in decomposed if not unicodedata.category(char).startswith("M")
    )


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Return aligned strings of precomposed and base characters for use with `F.translate`."""
    base_by_char = {
        chr(code_point): _strip_marks(chr(code_point))
        for code_point in _ALPHABET_CODE_POINTS
    }
    replacements = {
        char: base
        for char, base in base_by_char.items()
        if len(base) == 1 and base != char
    }
    return "".join(replacements), "".join(replacements.values())


def _is_ascii(text: Column) -> Column:
    return F.octet_length(text) == F.length(text)


def clean_text(text: Column, fold_accents: bool = True) -> Column:
    """Remove everything except ASCII letters, digits and whitespace, without trimming.

    With ``fold_accents``, accented letters are mapped to their base letters, so ``SAÚDE`` becomes
    ``SAUDE``. Otherwise they are removed, giving ``SADE``.
    """
    if fold_accents:
        text = F.when(_is_ascii(text), text).otherwise(
            F.translate(text, *_build_accent_mapping())
        )
    return F.regexp_replace(text, _SPECIAL_CHARACTER_PATTERN, "")


def comparison_key(text: Column) -> Column:
    """Uppercase the text and strip accents, preserving whitespace and punctuation."""
    unaccented = F.regexp_replace(
        F.translate(text, *_build_accent_mapping()), r"\p{M}", ""
    )
    return F.upper(F.when(_is_ascii(text), text).otherwise(unaccented))


def equals_ignore_case_and_accents(text: Column, target: str) -> Column:
    """Test for equality with ``target``, ignoring case and accents only."""
    target_key = comparison_key(F.lit(target))
    # A key's length never exceeds its input's byte length, so shorter values can skip normalization.
    is_long_enough = F.octet_length(text) >= F.length(target_key)
    return is_long_enough & (
        (text == target_key) | (comparison_key(text) == target_key)
    )


def blank_to_null(text: Column) -> Column:
    """Trim surrounding spaces and return null if the result is empty."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", trimmed)


def trigrams(text: Column) -> Column:
    """Return the distinct character trigrams; empty for text shorter than three characters."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1))
