"""Convert Python values to SQL literals."""

from __future__ import annotations

import json


def text_literal(text: str) -> str:
    """Build a string literal, escaping ``$`` to prevent Spark's ``${name}`` variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def json_literal(value: object, data_type: str) -> str:
    """Build an array or map expression that the optimizer constant-folds into a single literal."""
    return f"from_json({text_literal(json.dumps(value))}, '{data_type}')"
