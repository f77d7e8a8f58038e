"""Extraction and parsing of the JSON payload that the site embeds in every page."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forecourt.functions.html import extract_script_text
from forecourt.functions.literals import text_literal

# ID of the script element containing the payload, and the JSON path to the data for each page type.
SCRIPT_ID = "__NEXT_DATA__"
CARDS_PATH = "props.pageProps.componentProps.ads.ads"
ENTITIES_PATH = "props.pageProps.apolloState"

# Spark's JSON parser ignores anything after the first value. To detect trailing content, the text is
# wrapped in an array with this sentinel, which is the second element only if the text is exactly one value.
# The sentinel is a hash of the text, so the text cannot spoof it.
_END_SENTINEL = "string(xxhash64(script))"


def with_payload(pages: DataFrame, script_id: str = SCRIPT_ID) -> DataFrame:
    """Add the raw payload as ``script`` and the parsed payload as ``document``, read by :func:`payload_field`.

    ``document`` is null if the fetch failed, the script is missing or the JSON is invalid. JSON with
    duplicate keys requires a session from :func:`forecourt.session.prepare_session`.
    """
    is_single_value = f"try_variant_get(parsed, '$[1]', 'string') = {_END_SENTINEL}"
    return (
        pages.selectExpr("*", f"{extract_script_text('html', script_id)} AS script")
        .selectExpr(
            "*",
            f"""try_parse_json(concat('[', script, ',"', {_END_SENTINEL}, '"]')) AS parsed""",
        )
        .selectExpr(
            "* EXCEPT (parsed)", f"IF({is_single_value}, parsed, NULL) AS document"
        )
    )


def may_contain(name: str) -> str:
    r"""Build a cheap SQL prefilter that is false only if ``html`` lacks ``name``, whether literal or ``\u``-escaped."""
    escape_prefixes = sorted({f"\\u{ord(char) >> 4:03x}" for char in name})
    return f"({' OR '.join(f'contains(html, {text_literal(text)})' for text in [name, *escape_prefixes])})"


def payload_field(path: str, data_type: str) -> str:
    """Build SQL to extract a payload field. Values that cannot be cast to ``data_type`` are null, at any depth."""
    return f"try_variant_get(document, '$[0].{path}', '{data_type}')"


def extract_payloads(pages: DataFrame, script_id: str = SCRIPT_ID) -> DataFrame:
    """Replace ``html`` with ``kind`` (search, detail, other or unusable) and the ``payload`` text."""
    kind_expr = f"""CASE
        WHEN document IS NULL THEN 'unusable'
        WHEN {payload_field(CARDS_PATH, "array<struct<>>")} IS NOT NULL THEN 'search'
        WHEN {payload_field(ENTITIES_PATH, "struct<>")} IS NOT NULL THEN 'detail'
        ELSE 'other' END"""
    return with_payload(pages, script_id).selectExpr(
        "* EXCEPT (html, script, document)",
        f"{kind_expr} AS kind",
        "IF(document IS NULL, NULL, script) AS payload",
    )
