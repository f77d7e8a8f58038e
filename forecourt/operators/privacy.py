"""Detection and redaction of phone numbers across a table.

Only formats matching ``PHONE_PATTERN`` are recognised, so redaction does not anonymize the text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import (
    PHONE_PATTERN,
    PHONE_TOKEN,
    phone_count,
    redact_phone_numbers,
)


def redact_phones(
    df: DataFrame,
    columns: Sequence[str],
    token: str = PHONE_TOKEN,
    pattern: str = PHONE_PATTERN,
) -> DataFrame:
    """Redact phone numbers in ``columns``, convert ``''`` to null and add the total match count as ``n_phones``."""
    with_counts = df.selectExpr(
        "*",
        f"{' + '.join(phone_count(column, pattern) for column in columns)} AS n_phones",
    )
    return with_counts.withColumns(
        {
            column: F.expr(
                redact_phone_numbers(f"nullif({column}, '')", token, pattern)
            )
            for column in columns
        }
    )


def find_phone_leaks(
    listings: DataFrame, table_name: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per listing and column that still contains a phone number, with the redacted text."""
    unpivoted = listings.unpivot("listing_id", list(columns), "column_name", "text")
    return unpivoted.selectExpr(
        f"'{table_name}' AS table_name",
        "listing_id",
        "column_name",
        f"{phone_count('text')} AS n_phones",
        f"{redact_phone_numbers('text')} AS redacted",
    ).filter("n_phones > 0")
