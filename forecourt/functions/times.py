"""UTC date and time arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone


def timestamp_literal(dt: datetime | None) -> str:
    """Build a timestamp literal, using the current time for None and treating naive datetimes as UTC."""
    dt = dt or datetime.now(timezone.utc)
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return f"TIMESTAMP_LTZ '{dt.isoformat()}'"


def utc_date(timestamp: str) -> str:
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def utc_monday(timestamp: str) -> str:
    return f"trunc({utc_date(timestamp)}, 'week')"


def utc_month(timestamp: str) -> str:
    return f"trunc({utc_date(timestamp)}, 'month')"


def utc_hour(timestamp: str) -> str:
    return f"timestamp_seconds(floor(unix_seconds({timestamp}) / 3600) * 3600)"


def format_utc_iso(timestamp: str) -> str:
    """ISO-8601 text such as 2025-01-31T08:05:09.120000+00:00, without a fraction of zero."""
    utc_timestamp = f"timestampadd(SECOND, unix_seconds({timestamp}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    micros = f"pmod(unix_micros({timestamp}), 1000000)"
    fraction = f"IF({micros} = 0, '', '.' || lpad(string({micros}), 6, '0'))"
    return f"concat(replace(string({utc_timestamp}), ' ', 'T'), {fraction}, '+00:00')"


def read_instant(text: str) -> str:
    """Parse an ISO-8601 date and time, assuming UTC if it has no offset. Returns null for any other input."""
    datetime_pattern = (
        "^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?"
    )
    return f"""try_cast(CASE
        WHEN {text} RLIKE '{datetime_pattern}(Z|[+-][0-9]{{2}}:[0-9]{{2}})$' THEN {text}
        WHEN {text} RLIKE '{datetime_pattern}$' THEN {text} || 'Z' END AS timestamp_ltz)"""


def seconds_between(start: str, end: str) -> str:
    """Return the number of whole seconds elapsed from ``start`` to ``end``."""
    return f"((unix_micros({end}) - unix_micros({start})) div 1000000)"
