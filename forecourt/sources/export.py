"""Convert tables to and from a flat format for databases that support only text and numeric types."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from forecourt.functions.literals import text_literal
from forecourt.functions.times import read_instant, format_utc_iso
from forecourt.sources.schemas import Table

# Maps each unsupported type to its export type.
_FLAT_TYPES = {"boolean": "bigint", "timestamp": "string", "array<string>": "string"}

_JSON_ELEMENT_PATTERN = r'(?:null|"(?:[^"\\]|\\.)*+")'


def flatten_for_export(
    df: DataFrame, null_if_empty: Collection[str] = ("equipment",)
) -> DataFrame:
    """Convert arrays to JSON, booleans to 1 or 0, and timestamps to UTC ISO-8601 strings, preserving nulls.

    An empty array becomes ``[]``, or null in the ``null_if_empty`` columns.
    """

    def flatten_column(name: str, data_type: str) -> str:
        if data_type == "boolean":
            return f"int({name})"
        if data_type == "timestamp":
            return format_utc_iso(name)
        if data_type == "array<string>":
            return _format_json_list(
                f"IF(array_size({name}) > 0, {name}, NULL)"
                if name in null_if_empty
                else name
            )
        return name

    return df.selectExpr(
        *(
            f"{flatten_column(name, data_type)} AS {name}"
            for name, data_type in df.dtypes
        )
    )


def with_flat_schema(table: Table) -> Table:
    """Return the table definition with its column types mapped to the flat format."""
    columns = (
        f"{name} {_FLAT_TYPES.get(data_type, data_type)}"
        for name, data_type in table.types.items()
    )
    return Table(table.name, table.key, ", ".join(columns))


def restore_from_flat(df: DataFrame, table: Table) -> DataFrame:
    """Parse flat rows into the table's schema, adding ``problems`` and, for invalid rows, the original ``flat_row``.

    ``problems`` lists null keys and unparseable timestamps, booleans and arrays. Other nulls are preserved.
    """
    parsers = {
        "boolean": _parse_flag,
        "timestamp": read_instant,
        "array<string>": _parse_json_list,
    }
    parse_exprs = {
        name: parsers[data_type](name)
        for name, data_type in table.types.items()
        if data_type in parsers
    }
    checks = [f"IF({key} IS NULL, 'no {key}', NULL)" for key in table.key]
    checks += (
        f"IF({name} IS NULL AND flat.{name} IS NOT NULL, 'unreadable {name}', NULL)"
        for name in parse_exprs
    )
    return (
        df.selectExpr(
            *(f"{parse_exprs.get(name, name)} AS {name}" for name in table.columns),
            "struct(*) AS flat",
        )
        .selectExpr("*", f"array_compact(array({', '.join(checks)})) AS problems")
        .selectExpr(
            "* EXCEPT (flat)",
            "IF(array_size(problems) > 0, to_json(flat), NULL) AS flat_row",
        )
    )


def _format_json_list(array_expr: str) -> str:
    """Return SQL that serializes an array to JSON with a space after each separator, which ``to_json`` omits."""
    element_and_comma = text_literal(rf"\G\[?{_JSON_ELEMENT_PATTERN},")
    return f"regexp_replace(to_json({array_expr}), {element_and_comma}, '$0 ')"


def _parse_json_list(text: str) -> str:
    """Return SQL that strictly parses a JSON array of strings.

    ``from_json`` alone would also accept numbers, objects and trailing text.
    """
    array_pattern = text_literal(
        rf"\A\s*\[\s*(?:{_JSON_ELEMENT_PATTERN}\s*(?:,\s*{_JSON_ELEMENT_PATTERN}\s*)*+)?\]\s*\z"
    )
    return f"IF({text} RLIKE {array_pattern}, from_json({text}, 'array<string>'), NULL)"


def _parse_flag(number: str) -> str:
    return f"CASE {number} WHEN 1 THEN true WHEN 0 THEN false END"
