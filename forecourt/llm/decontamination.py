"""Detect benchmark items in documents, even when their numbers, names and units have been changed.

1. Every window of every document is hashed as a template and looked up among the benchmark's *seeds*.
2. Around each seed, windows are hashed in every shape used by the items and joined with the item windows.
3. Nearby matching windows form a *passage*. Each distinct passage is scored once, against item classes,
   so neither duplicate passages nor items that share a template multiply the work.
4. Aligned windows form an *occurrence* of a class. Those with changed slots count only if the
   substitutions are consistent: a name such as Ann must be replaced by the same value throughout.

This module uses only built-in Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.benchmark_index import BenchmarkIndex, MatchPolicy, index_benchmark
from forecourt.llm.documents import doc_key, join_annotations, without
from forecourt.llm.templates import shape_width, window_hash, with_token_keys
from forecourt.operators.bloom import bloom_prefilter
from forecourt.operators.skew import salted_join
from forecourt.sources.scratch import keeps_only_result, materialize

# A window in more classes than this is *common* (``is_stock``), such as an instruction that prefixes many questions.
COMMON_WINDOW_CLASSES = 16

# The context around seeds is tracked in blocks of this many tokens.
_BLOCK_SIZE = 16


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, policy: MatchPolicy = MatchPolicy()
) -> DataFrame:
    """Return ``(doc_id, contaminated, n_items, item_ids, matched_tokens, changed_slots, short_item_ids)`` per row.

    ``benchmark`` has ``(item_id, text)``. For each position where an item starts, ``item_ids`` lists the longest
    match: the exact item for a complete verbatim copy, otherwise the smallest id in its class (see
    :func:`forecourt.llm.benchmark_index.assign_item_classes`). ``n_items`` also counts the other matches there.
    ``matched_tokens`` and ``changed_slots`` describe the longest occurrence. Case, spacing and punctuation are
    ignored. Items too short to prove a leak are listed in ``short_item_ids`` and do not count as contamination.

    A null or empty document is clean, a very long one is searched in full, and a null or empty item matches
    nothing. Ties go to the smallest item id; an item without one sorts last and is listed as null. Duplicate
    rows of ``docs`` each get a row, and duplicate items count once. Other columns are ignored. An empty
    benchmark leaves every document clean, and an empty table gives an empty report.
    """
    leaks_by_doc = (
        find_leaks(docs, benchmark, policy)
        .groupBy("doc", "is_short", "item_id")
        .agg(
            F.max("n_items").alias("n_items"),
            F.expr("max(struct(matched_tokens, changed_slots)) AS longest"),
        )
        .groupBy("doc")
        .agg(
            F.expr(
                "array_sort(collect_list(struct(item_id)) FILTER (WHERE NOT is_short).item_id) AS item_ids"
            ),
            F.expr(
                "array_sort(collect_list(struct(item_id)) FILTER (WHERE is_short).item_id) AS short_item_ids"
            ),
            F.sum("n_items").alias("n_items"),
            F.max("longest").alias("longest"),
        )
    )
    return (
        docs.select(doc_key(), "doc_id")
        .join(leaks_by_doc, "doc", "left")
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "coalesce(item_ids, array()) AS item_ids",
            "coalesce(longest.matched_tokens, 0) AS matched_tokens",
            "coalesce(longest.changed_slots, 0) AS changed_slots",
            "coalesce(short_item_ids, array()) AS short_item_ids",
        )
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, policy: MatchPolicy = MatchPolicy()
) -> DataFrame:
    """Return the rows that :func:`contamination_report` finds clean, preserving duplicates and all columns."""
    return without(docs, find_leaks(docs, benchmark, policy).filter("NOT is_short"))


@keeps_only_result
def find_leaks(
    docs: DataFrame, benchmark: DataFrame, policy: MatchPolicy = MatchPolicy()
) -> DataFrame:
    """Return ``(doc, start, n_items, item_id, class, matched_tokens, changed_slots, is_short)`` per match position.

    ``start`` is a zero-based token offset. A short item gets a row for its first match in a document, with null counts.
    """
    texts = docs.select(doc_key(), "text")
    index = index_benchmark(benchmark, policy)
    seed_shapes, reach = index.seeds.selectExpr(
        "collect_set(shape)", "coalesce(max(before + after), 0)"
    ).first()
    windows = _explode_windows(
        with_token_keys(texts), "sequence(0, size(tokens))", seed_shapes, policy
    )
    seeded = materialize(
        bloom_prefilter(windows, index.seeds.select("hash")).select(
            "doc", "position", "hash"
        )
    )
    seeded = salted_join(seeded, index.seeds, ["hash"], ["doc"], "inner")

    hits = _passage_windows(
        texts, seeded.filter("short_item IS NULL"), index.windows, reach, policy
    )
    passage_starts = (
        hits.filter("position = 0").select("passage", "doc", "origin").distinct()
    )
    leaks = salted_join(
        passage_starts,
        _judge_passages(hits, index, reach, policy),
        ["passage"],
        ["doc"],
        "inner",
    )
    short_matches = seeded.filter("short_item IS NOT NULL")
    short_matches = short_matches.groupBy("doc", "short_item.item_id").agg(
        F.min("position").alias("start")
    )
    return (
        _select_best_occurrences(
            leaks.withColumn("start", F.expr("origin + start")), "doc", "max"
        )
        .withColumn("is_short", F.lit(False))
        .unionByName(
            short_matches.withColumn("is_short", F.lit(True)), allowMissingColumns=True
        )
    )


def _explode_windows(
    texts: DataFrame, positions: str, shapes: list[int], policy: MatchPolicy
) -> DataFrame:
    """Add ``position``, ``shape`` and ``hash`` for each shape at each of the positions where it fits."""
    return (
        texts.selectExpr("*", f"explode({positions}) AS position")
        .selectExpr(
            "*",
            f"explode(CAST(array({', '.join(map(str, shapes))}) AS array<int>)) AS shape",
        )
        .filter(
            f"abs(shape) < shiftleft(1, greatest(least(size(tokens) - position, {policy.window}) + 1, 0))"
        )
        .withColumn("hash", F.expr(window_hash(policy.window)))
    )


@keeps_only_result
def _passage_windows(
    texts: DataFrame,
    seeded: DataFrame,
    item_windows: DataFrame,
    reach: int,
    policy: MatchPolicy,
) -> DataFrame:
    """Return the windows around seeds that match an item, by passage. The rest are filtered out before the shuffle.

    Common windows also form separate passages, which are identical in all documents containing that phrase.
    """
    window_stats = materialize(
        item_windows.groupBy("hash", "shape").agg(
            F.min("needed").alias("needed"),
            F.expr(f"count(DISTINCT class) > {COMMON_WINDOW_CLASSES} AS is_stock"),
        )
    )
    block_range = (
        f"int({bound} DIV {_BLOCK_SIZE})"
        for bound in ("greatest(position - before, 0)", "(position + after)")
    )
    blocks = (
        seeded.selectExpr("doc", *block_range).toDF("doc", "first", "last").distinct()
    )
    blocks = blocks.selectExpr("doc", "explode(sequence(first, last)) AS block")
    candidate_docs = join_annotations(
        texts,
        materialize(blocks.groupBy("doc").agg(F.collect_set("block").alias("blocks"))),
    )

    positions = f"flatten(transform(blocks, block -> sequence({_BLOCK_SIZE} * block, {_BLOCK_SIZE} * (block + 1) - 1)))"
    windows = _explode_windows(
        with_token_keys(candidate_docs),
        positions,
        window_stats.selectExpr("collect_set(shape)").first()[0],
        policy,
    )
    window_tokens = f"slice(tokens, position + 1, {shape_width()}) AS found"
    prefiltered = materialize(
        bloom_prefilter(windows, window_stats.select("hash")).selectExpr(
            "hash", "doc", "position", window_tokens
        )
    )
    hits = salted_join(prefiltered, window_stats, ["hash"], ["doc"], "inner").distinct()
    return _with_passages(
        hits.selectExpr(
            "*", "explode(array_distinct(array(false, is_stock))) AS only_stock"
        ),
        reach,
    )


def _with_passages(hits: DataFrame, reach: int) -> DataFrame:
    """Split hits into passages at gaps of more than ``reach`` tokens, keying each by a 128-bit content hash.

    Positions become relative to the passage's ``origin``. Passages too short to match any of their items are dropped.
    """
    ordered_window = "OVER (PARTITION BY doc, only_stock ORDER BY position)"
    passage_window = "OVER (PARTITION BY doc, only_stock, origin)"
    hash_halves = (
        f"bit_xor(xxhash64({n}, only_stock, position - origin, hash, found)) {passage_window} AS h{n}"
        for n in (0, 1)
    )
    return (
        hits.selectExpr(
            "*",
            f"if(position - lag(position) {ordered_window} <= {reach}, NULL, position) AS opening",
        )
        .selectExpr("*", f"max(opening) {ordered_window} AS origin")
        .selectExpr(
            "*",
            *hash_halves,
            f"max(position + size(found)) {passage_window} - origin >= min(needed) {passage_window} AS is_long",
        )
        .filter("is_long")
        .withColumns(
            {"passage": F.struct("h0", "h1"), "position": F.expr("position - origin")}
        )
        .select(
            "doc",
            "origin",
            "passage",
            "position",
            "hash",
            "found",
            "is_stock",
            "only_stock",
        )
    )


@keeps_only_result
def _judge_passages(
    hits: DataFrame, index: BenchmarkIndex, reach: int, policy: MatchPolicy
) -> DataFrame:
    """Return the best occurrence that satisfies the policy for each distinct ``passage`` and ``start``."""
    pairs = _join_candidate_windows(
        materialize(hits.drop("doc", "origin").distinct()), index.windows, reach
    )
    occurrences = materialize(
        _occurrences(pairs, policy.max_gap).filter("size(covered) >= needed")
    )
    scored = _score_occurrences(
        salted_join(occurrences, index.classes, ["class"], ["passage"], "inner"), policy
    )
    resolved = salted_join(
        scored, index.wordings, ["class", "wording"], ["passage"]
    ).withColumns(
        {
            "item_id": F.expr("if(copied IS NULL, item_id, copied.item_id)"),
            "changed_slots": F.expr("if(copied IS NULL, changed_slots, 0)"),
        }
    )
    return _select_best_occurrences(resolved, "passage", "sum")


def _join_candidate_windows(
    passage_windows: DataFrame, item_windows: DataFrame, reach: int
) -> DataFrame:
    """Join passage windows with the matching windows of item classes.

    Outside common-only passages, a common window joins only the classes already matched by a nearby uncommon window.
    """
    pairs = salted_join(
        passage_windows.filter("NOT is_stock"),
        item_windows,
        ["hash"],
        ["passage"],
        "inner",
    )
    if passage_windows.filter("is_stock").isEmpty():
        return pairs
    common_only_pairs = salted_join(
        item_windows, passage_windows.filter("only_stock"), ["hash"], ["class"], "inner"
    )

    common_hits = passage_windows.filter("is_stock AND NOT only_stock").withColumn(
        "stretch", F.expr(f"position DIV {reach}")
    )
    nearby_bins = f"explode(sequence(position DIV {reach} - 1, position DIV {reach} + 1)) AS stretch"
    matched_classes = materialize(
        pairs.selectExpr("passage", "class", nearby_bins).distinct()
    )
    common_windows = materialize(
        item_windows.join(common_hits.select("hash").distinct(), "hash", "left_semi")
    )
    nearby_pairs = salted_join(
        matched_classes, common_windows, ["class"], ["passage"], "inner"
    ).join(common_hits, ["passage", "hash", "stretch"])
    return pairs.unionByName(common_only_pairs).unionByName(
        nearby_pairs.drop("stretch")
    )


def _occurrences(pairs: DataFrame, max_gap: int) -> DataFrame:
    """Group windows that align with a class at similar offsets, collecting covered positions and slot values."""
    slot_values = "transform(slots, slot -> struct(slot.place AS place, shape > 0 AS is_guess, found[slot.step] AS found))"
    shift_window = "OVER (PARTITION BY passage, class ORDER BY shift)"
    return (
        pairs.selectExpr("*", "position - places[0] AS shift")
        .selectExpr(
            "*", f"if(shift - lag(shift) {shift_window} > {max_gap}, 1, 0) AS jumps"
        )
        .selectExpr("*", f"sum(jumps) {shift_window} AS occurrence")
        .groupBy("passage", "class", "needed", "occurrence")
        .agg(
            F.expr("-min(struct(places[0], -position AS back)).back AS start"),
            F.expr("array_distinct(flatten(collect_set(places))) AS covered"),
            F.expr(
                "array_distinct(flatten(collect_set(places) FILTER (WHERE shape < 0))) AS covered_verbatim"
            ),
            F.expr(
                "aggregate(collect_set(hash) FILTER (WHERE shape < 0), 0L, (bits, own) -> bits ^ own) AS wording"
            ),
            F.expr(f"sort_array(flatten(collect_set({slot_values}))) AS fills"),
        )
    )


def _score_occurrences(occurrences: DataFrame, policy: MatchPolicy) -> DataFrame:
    """Score and filter occurrences. A slot conflict is a variable bound to two values, or two names bound to one."""

    def count_conflicts(slots: str, field: str) -> str:
        bindings = f"array_distinct(transform({slots}, slot -> xxhash64(slot.item.variable, slot.found)))"
        return f"size({bindings}) - size(array_distinct({slots}.{field}))"

    deduplicated_fills = (
        "filter(fills, (fill, i) -> NOT fill.place <=> get(fills, i - 1).place)"
    )
    slots = f"transform({deduplicated_fills}, fill -> struct(variables[fill.place] AS item, fill.found AS found))"
    # Windows cannot show where a trailing name ends, only whether the ending matches verbatim.
    last_var = "element_at(variables, -1)"
    trailing_name_changed = f"{last_var}.is_name AND array_contains(array_except(covered, covered_verbatim), {last_var}.place)"
    n_changed = f"greatest(size(filter(slots, slot -> slot.item.value <> slot.found)), int({trailing_name_changed}))"
    conflicts = f"{count_conflicts('slots', 'item.variable')} + {count_conflicts('filter(slots, slot -> slot.item.is_name)', 'found')}"
    return (
        occurrences.selectExpr("*", f"explode(array({slots})) AS slots")
        .withColumn(
            "consistent",
            F.expr(
                f"size(slots) - ({conflicts}) >= {policy.min_consistency} * size(slots)"
            ),
        )
        .withColumn(
            "matched_tokens", F.expr("size(if(consistent, covered, covered_verbatim))")
        )
        .withColumn("changed_slots", F.expr(f"if(consistent, {n_changed}, 0)"))
        .filter("matched_tokens >= needed")
        .select(
            "passage",
            "start",
            "class",
            "wording",
            "item_id",
            "n_items",
            "matched_tokens",
            "changed_slots",
        )
    )


def _select_best_occurrences(
    occurrences: DataFrame, group_col: str, count_agg: str
) -> DataFrame:
    """Keep one occurrence per ``group_col`` and ``start``, ranked by longest match, fewest changes, then item id."""
    sort_key = "struct(-matched_tokens, changed_slots, item_id IS NULL, item_id, class, matched_tokens)"
    best = occurrences.groupBy(group_col, "start").agg(
        F.expr(f"{count_agg}(n_items) AS n_items"), F.expr(f"min({sort_key}) AS best")
    )
    best_columns = (
        f"best.{name}"
        for name in ("item_id", "class", "matched_tokens", "changed_slots")
    )
    return best.select(group_col, "start", "n_items", *best_columns)
