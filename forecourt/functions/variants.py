"""Typed accessors for JSON values stored as variants.

Any field from the site may be missing, null or of the wrong type, so these expressions never fail:
numbers are cast to strings, numeric strings are cast to numbers, and incompatible values become null.
"""

from __future__ import annotations

from forecourt.functions.literals import text_literal

_NUMBER = text_literal(r"\A\s*+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\s*+\z")


def field(value: str, path: str, data_type: str = "variant") -> str:
    """Extract the field at a dotted path, or null if it is missing or cannot be cast to ``data_type``."""
    return f"try_variant_get({value}, '$.{path}', '{data_type}')"


def is_present(value: str) -> str:
    """Check that a value is neither missing nor JSON null."""
    return f"({value} IS NOT NULL AND NOT is_variant_null({value}))"


def is_truthy(value: str) -> str:
    """Return false for a missing value, null, false, 0, "", [] and {}, and true for anything else, including "0"."""
    text = f"string({value})"
    looks_falsy = (
        f"array_contains(array('', 'false', '0', '0.0', '-0.0', '[]', '{{}}'), {text})"
    )
    return f"coalesce(NOT {looks_falsy} OR {string_or_null(value)} <> '', false)"


def first_truthy(*values: str) -> str:
    """Return the first truthy value as a string, or ``''`` if there is none."""
    branches = " ".join(
        f"WHEN {is_truthy(value)} THEN string({value})" for value in values
    )
    return f"CASE {branches} ELSE '' END"


def string_or_null(value: str) -> str:
    """Return a JSON string unchanged, or null for any other type."""
    return f"IF(schema_of_variant({value}) = 'STRING', string({value}), NULL)"


def as_text(value: str) -> str:
    """Cast a JSON string or number to a string. Returns null for booleans, arrays and objects."""
    is_string_or_number = f"left(schema_of_variant({value}), 6) IN ('STRING', 'BIGINT', 'DECIMA', 'DOUBLE')"
    return f"IF({is_string_or_number}, string({value}), NULL)"


def as_integer(value: str) -> str:
    """Cast a number or numeric string to a bigint, truncating any fractional part."""
    return f"try_cast(try_cast(string({value}) AS decimal(38, 18)) AS bigint)"


def text_as_double(text: str) -> str:
    """Cast a numeric string to a double. Special values such as NaN count as non-numeric and become null."""
    return f"IF({text} RLIKE {_NUMBER}, try_cast({text} AS double), NULL)"


def as_boolean(value: str) -> str:
    """Return the value of a JSON boolean, or null (not false) for any other type."""
    return f"IF(schema_of_variant({value}) = 'BOOLEAN', try_cast({value} AS boolean), NULL)"


def member_count(value: str) -> str:
    """Count the fields of a JSON object without reading their values. Returns null for non-objects."""
    return f"array_size(map_keys(try_cast({value} AS map<string, struct<>>)))"
