"""SQL expressions for the small arrays within a single ad."""

from __future__ import annotations

from forecourt.functions.literals import text_literal


def find_first_by_name(entries: str, names: str, name: str) -> str:
    """Return the element of ``entries`` at the first position of ``name`` in ``names``, or null if not found."""
    return f"get({entries}, int(array_position({names}, {text_literal(name)})) - 1)"


def quality_tags(**occurrences: str) -> str:
    """Build an array of tags in argument order, each repeated by its count or included once if its condition is true."""
    tag_arrays = (
        f"array_repeat('{tag}', coalesce(int({count}), 0))"
        for tag, count in occurrences.items()
    )
    return f"concat({', '.join(tag_arrays)})"


def photo_count(images: str, has_default_image: str = "false") -> str:
    """Count the images. If there are none, return 1 when a default image exists and 0 otherwise."""
    return f"greatest(array_size({images}), int({has_default_image}))"
