"""Unicode-aware SQL expressions for phone numbers, mileage and whitespace in free text."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from forecourt.functions.literals import text_literal

# Pattern for Moroccan landline and mobile numbers as sellers write them, and the redaction token.
PHONE_PATTERN = r"(?:\+212|00212|0)\s*[5-7](?:[\s.\-]*\d){8}"
PHONE_TOKEN = "[PHONE]"

# Matches the full sequence of digits, whitespace, dots and commas immediately before "km".
MILEAGE_PATTERN = r"(?<![\d\s.,])([\d\s.,]++)(?i:km)"


def unicode_pattern(pattern: str) -> str:
    r"""Build a regex literal in which ``\s`` and ``\d`` match Unicode characters, not just ASCII."""
    return text_literal(f"(?U){pattern}")


def redact_phone_numbers(
    text: str, token: str = PHONE_TOKEN, pattern: str = PHONE_PATTERN
) -> str:
    """Replace every phone number in the text with ``token``."""
    replacement = token.replace("\\", "\\\\").replace("$", "\\$")
    return f"regexp_replace({text}, {unicode_pattern(pattern)}, {text_literal(replacement)})"


def phone_count(text: str, pattern: str = PHONE_PATTERN) -> str:
    """Count the phone numbers in the text, returning 0 for null."""
    return f"coalesce(regexp_count({text}, {unicode_pattern(pattern)}), 0)"


def parse_mileage_km(text: str) -> str:
    """Parse the first number followed by "km" as an integer, e.g. '1 500 KM' becomes 1500.

    Dots and commas are treated as thousands separators. Returns null if there is no match or on overflow.
    """
    raw_mileage = f"regexp_extract({text}, {unicode_pattern(MILEAGE_PATTERN)}, 1)"
    unicode_digits, ascii_digits = _build_digit_translation()
    return f"""try_cast(try_cast(
        regexp_replace(translate({raw_mileage}, '{unicode_digits}', '{ascii_digits}'), '[^0-9]+', '')
        AS decimal(19, 0)) AS bigint)"""


def strip(text: str) -> str:
    """Remove leading and trailing whitespace."""
    trim_pattern = unicode_pattern(r"\A\s++|(?<!\s)\s++\z")
    return f"regexp_replace({text}, {trim_pattern}, '')"


def normalize_whitespace(text: str) -> str:
    """Collapse consecutive whitespace into a single space and trim the result."""
    whitespace_pattern = unicode_pattern(r"\s+")
    return f"trim(regexp_replace({text}, {whitespace_pattern}, ' '))"


@cache
def _build_digit_translation() -> tuple[str, str]:
    """Return all non-ASCII decimal digits and their ASCII equivalents, since Spark only casts ASCII digits."""
    unicode_digits = "".join(
        filter(str.isdecimal, map(chr, range(128, sys.maxunicode + 1)))
    )
    return unicode_digits, "".join(
        str(unicodedata.decimal(digit)) for digit in unicode_digits
    )
