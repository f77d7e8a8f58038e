"""Index a benchmark into lookup tables for joining with documents, using only built-in Spark SQL.

Items with the same template form a *class*, and documents are matched against classes, so a passage joins
each shared window once, however many items differ only in their slot values. Two slots of a class are
the same *variable* if they have the same value in every item, such as a name that appears twice.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.concurrency import run_in_parallel
from forecourt.llm.templates import (
    MAX_NAME_WORDS,
    literal_shape,
    template_shape,
    window_hash,
    with_template,
)
from forecourt.sources.scratch import materialize

# Sorts items by id, nulls last.
_ITEM_ID_SORT_KEY = "item_id IS NULL AS has_no_id, item_id"


@dataclass(frozen=True)
class MatchPolicy:
    """Thresholds for deciding whether a document contains a benchmark item.

    A match must cover ``min_tokens`` of the item's tokens, or the fraction ``min_share`` of a shorter item; a name
    or a number counts as one token. Up to ``max_gap`` tokens may be inserted or deleted between two windows. Slots
    are consistent if at least the fraction ``min_consistency`` of them has no conflicts. An item shorter than
    ``window`` must match in full. An item with fewer than ``min_item_tokens`` is indistinguishable from ordinary
    prose, so it is matched verbatim and reported separately. For the same reason, a window must match verbatim if
    it has fewer than ``min_item_tokens`` non-name tokens, or if slots make up over two thirds of it.
    """

    window: int = 8
    min_tokens: int = 13
    min_share: float = 0.8
    max_gap: int = 4
    min_consistency: float = 0.8
    min_item_tokens: int = 4

    def __post_init__(self):
        if not 1 <= self.window < 30:
            raise ValueError(
                "window must be from 1 to 29, since a shape has a bit for each of its tokens"
            )


class BenchmarkIndex(NamedTuple):
    """The materialized lookup tables for a benchmark.

    - ``seeds``: ``(hash, shape, before, after, short_item)``. Every copy of an item contains a seed, regardless of
      its names, and lies within ``before`` and ``after`` tokens of it. A short item is its own seed.
    - ``windows``: ``(hash, shape, class, needed, places, slots)``. ``places`` are the template positions of the
      window's tokens, and ``slots`` maps template positions to the tokens that hold their values.
    - ``classes``: ``(class, item_id, n_items, variables)``, with the smallest id and that item's values.
    - ``wordings``: ``(class, wording, copied)``, which maps a full verbatim copy to its exact source item.
    """

    seeds: DataFrame
    windows: DataFrame
    classes: DataFrame
    wordings: DataFrame


def index_benchmark(benchmark: DataFrame, policy: MatchPolicy) -> BenchmarkIndex:
    items = materialize(_prepare_distinct_items(benchmark, policy))
    long_items = items.filter(F.size("tokens") >= policy.min_item_tokens)
    verbatim_windows = _with_window_hash(
        _explode_item_windows(long_items, policy), literal_shape("width"), policy
    )
    windows = _with_slots(
        verbatim_windows.withColumn(
            "places", F.expr("slice(places, position + 1, width)")
        )
    ).union(
        _with_slots(
            _build_template_windows(long_items.dropDuplicates(["class"]), policy)
        )
    )
    wordings = (
        verbatim_windows.groupBy("class", "item_id", "text_hash")
        .agg(F.expr("bit_xor(DISTINCT hash) AS wording"))
        .groupBy("class", "wording")
        .agg(F.expr(f"min(struct({_ITEM_ID_SORT_KEY})) AS copied"))
    )
    tables = (
        _build_seeds(items, policy),
        windows.distinct(),
        _build_class_index(long_items),
        wordings,
    )
    return BenchmarkIndex(
        *run_in_parallel(
            benchmark.sparkSession, *(partial(materialize, table) for table in tables)
        )
    )


def assign_item_classes(benchmark: DataFrame) -> DataFrame:
    """Return ``(item_id, class)`` for each item with tokens. Items that differ only in slot values share a class."""
    return (
        _prepare_distinct_items(benchmark, MatchPolicy())
        .select("item_id", "class")
        .distinct()
    )


def _prepare_distinct_items(benchmark: DataFrame, policy: MatchPolicy) -> DataFrame:
    """Deduplicate items. ``kinds`` is the template with one slot per name; ``ends`` indexes each entry's last token."""
    ends = "filter(sequence(0, size(template) - 1), i -> slice(template, i + 1, 2) <> array('<name>', '<name>'))"
    template_positions = "flatten(transform(ends, (last, place) -> array_repeat(place, last - coalesce(get(ends, place - 1), -1))))"
    return (
        with_template(benchmark.select("item_id", "text"))
        .withColumn("text_hash", F.xxhash64("template", "tokens"))
        .dropDuplicates(["item_id", "text_hash"])
        .filter("size(tokens) > 0")
        .selectExpr("*", f"explode(array({ends})) AS ends")
        .selectExpr(
            "*",
            "transform(ends, i -> template[i]) AS kinds",
            f"{template_positions} AS places",
        )
        .withColumn("class", F.xxhash64("kinds"))
        .withColumn(
            "needed",
            F.expr(
                f"least({policy.min_tokens}, ceil({policy.min_share} * size(kinds)))"
            ),
        )
    )


def _explode_item_windows(items: DataFrame, policy: MatchPolicy) -> DataFrame:
    items_with_width = items.withColumn(
        "width", F.least(F.size("tokens"), F.lit(policy.window))
    )
    return items_with_width.selectExpr(
        "*", "explode(sequence(0, size(tokens) - width)) AS position"
    )


def _with_window_hash(
    windows: DataFrame, shape_expr: str, policy: MatchPolicy
) -> DataFrame:
    return windows.withColumn("shape", F.expr(shape_expr)).withColumn(
        "hash", F.expr(window_hash(policy.window))
    )


def _build_template_windows(classes: DataFrame, policy: MatchPolicy) -> DataFrame:
    """Build the windows that contain slots, with one variant per combination of name lengths in words."""
    name_positions = "filter(run, place -> kinds[place] = '<name>')"
    length_digit = f"lengths DIV int(pow({MAX_NAME_WORDS}, array_position({name_positions}, place) - 1)) % {MAX_NAME_WORDS}"
    n_words = f"if(kinds[place] = '<name>', 1 + int({length_digit}), 1)"
    expanded_positions = (
        f"flatten(transform(run, place -> array_repeat(place, {n_words})))"
    )
    n_slots = (
        "size(filter(array_distinct(places), place -> startswith(kinds[place], '<')))"
    )
    n_non_name_tokens = "size(filter(places, place -> kinds[place] <> '<name>'))"
    name_bitmask = "aggregate(reverse(places), 0, (bits, place) -> 2 * bits + int(kinds[place] = '<name>'))"
    windows = (
        classes.selectExpr("*", "explode(sequence(0, size(kinds) - 1)) AS start")
        .selectExpr(
            "*",
            f"sequence(start, least(start + {policy.window}, size(kinds)) - 1) AS run",
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, int(pow({MAX_NAME_WORDS}, size({name_positions}))) - 1)) AS lengths",
        )
        .withColumn(
            "places",
            F.expr(f"explode(array(slice({expanded_positions}, 1, {policy.window})))"),
        )
        .filter(f"size(places) = {policy.window} OR start = 0")
        .filter(f"3 * {n_slots} BETWEEN 1 AND 2 * size(array_distinct(places))")
        .filter(f"{n_non_name_tokens} >= {policy.min_item_tokens}")
        .withColumns(
            {
                "keys": F.expr("transform(places, place -> keys[ends[place]])"),
                "position": F.lit(0),
            }
        )
    )
    return _with_window_hash(
        windows, template_shape("size(places)", name_bitmask), policy
    )


def _with_slots(windows: DataFrame) -> DataFrame:
    """Add ``slots``. A name's value is its last word, so a name counts only if the window extends past it."""
    has_value = """kinds[slot.place] IN ('<num>', '<unit>')
        OR kinds[slot.place] = '<name>' AND get(places, slot.step + 1) > slot.place"""
    indexed_positions = (
        "transform(places, (place, step) -> named_struct('place', place, 'step', step))"
    )
    slots = f"filter({indexed_positions}, slot -> {has_value})"
    return windows.selectExpr(
        "hash", "shape", "class", "needed", "places", f"{slots} AS slots"
    )


def _build_seeds(items: DataFrame, policy: MatchPolicy) -> DataFrame:
    """Build seeds from each window with its names unchanged, plus the longest name-free run in case all have names."""
    is_short = F.size("tokens") < policy.min_item_tokens
    name_positions = "filter(sequence(0, size(template)), i -> coalesce(get(template, i), '<name>') = '<name>')"
    start = "coalesce(get(names, n - 1) + 1, 0)"
    width = f"least(name - {start}, {policy.window})"
    runs = (
        f"transform(names, (name, n) -> struct({width} AS width, {start} AS position))"
    )
    name_free_windows = (
        items.filter(
            f"size(array_remove(template, '<name>')) >= {max(policy.min_item_tokens, 1)}"
        )
        .selectExpr("*", f"explode(array({name_positions})) AS names")
        .selectExpr("* EXCEPT (names)", f"inline(array(array_max({runs})))")
    )
    long_item_windows = _with_window_hash(
        _explode_item_windows(items.filter(~is_short), policy).union(name_free_windows),
        template_shape("width"),
        policy,
    )
    padding = f"{MAX_NAME_WORDS - 1} * (size(kinds) - size(array_remove(kinds, '<name>'))) + {policy.max_gap}"
    long_item_seeds = long_item_windows.groupBy("hash", "shape").agg(
        F.expr(f"max(position + {padding}) AS before"),
        F.expr(f"max(size(tokens) - position + {padding}) AS after"),
    )
    short_item_windows = _with_window_hash(
        _explode_item_windows(items.filter(is_short), policy),
        literal_shape("width"),
        policy,
    )
    short_item_seeds = short_item_windows.groupBy("hash", "shape").agg(
        F.expr(f"min(struct({_ITEM_ID_SORT_KEY})) AS short_item")
    )
    return long_item_seeds.unionByName(short_item_seeds, allowMissingColumns=True)


def _build_class_index(items: DataFrame) -> DataFrame:
    values = "transform(ends, i -> struct(template[i] = '<name>' AS is_name, tokens[i] AS value))"
    return (
        items.selectExpr(
            "class", "item_id", "text_hash", f"posexplode({values}) AS (place, token)"
        )
        .groupBy("class", "place", "token.is_name")
        .agg(
            F.expr(
                "bit_xor(xxhash64(item_id IS NULL, item_id, text_hash, token.value)) AS variable"
            ),
            F.expr(
                f"min(struct({_ITEM_ID_SORT_KEY}, text_hash, token.value)) AS first"
            ),
            F.count("*").alias("n_items"),
        )
        .groupBy("class", "first.item_id", "n_items")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(place, is_name, variable, first.value))) AS variables"
            )
        )
    )
