"""Mix data sources to target weights, with a cap on the number of epochs per source.

Targets are computed by *water-filling*: the word budget is allocated by weight, each source is
capped at ``max_epochs``, and the excess is redistributed to the uncapped sources.
Every document is repeated once per full epoch of its source. For the fractional epoch, documents
are ordered by a seeded sampling hash (the ``lot`` column) and selected as long as they fit the budget.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.batches import Columns, map_groups
from forecourt.llm.documents import WORD_PATTERN, pack_rows, word_count
from forecourt.operators.skew import salted_join
from forecourt.operators.windows import (
    apply_blockwise_window,
    running_sum,
    with_range_blocks,
)
from forecourt.sources.scratch import materialize

_SAMPLING_HASH_RANGE = 2**62


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """``(source, weight)`` that deals ``cycle`` out again and again to the sources, by code point and null last."""
    order_cols = ["unnamed", "source"]
    sources = materialize(
        docs.selectExpr("source IS NULL AS unnamed", "source").distinct()
    )
    ranked = apply_blockwise_window(
        with_range_blocks(sources, *order_cols), [], order_cols, rank=running_sum("1")
    )
    weights = F.lit([float(weight) for weight in weight_cycle])
    return ranked.select(
        "source",
        weights[((F.col("rank") - 1) % len(weight_cycle)).cast("int")].alias("weight"),
    )


def mix_report(
    docs: DataFrame,
    weights: DataFrame,
    budget_fraction: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Return ``(doc_id, size, source_size, target, taken, source, copies)`` for each row, with sizes in words.

    ``weights`` has columns ``(source, weight)``. The budget is ``budget_fraction`` times the total word count.
    A source's total ``taken`` differs from its ``target`` by at most half a document, and ``copies`` never
    exceeds ``ceil(max_epochs)``. The result depends on ``seed`` but not on partitioning.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and part of the
    budget is unused if all others reach their cap. Null or empty texts have size 0 and no copies, and long
    texts are never split. Duplicate rows are counted individually but share a sampling hash, so they are
    selected together. Other columns are ignored, and empty input produces an empty report.
    """
    doc_sizes = materialize(
        docs.select(
            "doc_id", _source_key(), _sampling_hash(seed), word_count().alias("size")
        )
    )
    sampled = _with_copies(
        doc_sizes,
        _build_sampling_plan(doc_sizes, weights, budget_fraction, max_epochs),
        F.col("size") > 0,
    )
    return sampled.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source_key.source",
        "copies",
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_fraction: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
    epoch_col: str = "epoch",
) -> DataFrame:
    """Repeat each row according to its ``copies`` in :func:`mix_report`, numbering the copies from 1 in ``epoch_col``.

    An existing column with that name is replaced; all other columns are preserved.
    """
    doc_sizes = materialize(
        docs.select(_source_key(), _sampling_hash(seed), word_count().alias("size"))
    )
    plan = _build_sampling_plan(doc_sizes, weights, budget_fraction, max_epochs)
    sampled = _with_copies(
        pack_rows(docs, _source_key(), _sampling_hash(seed)),
        plan,
        F.col("row.text").rlike(WORD_PATTERN),
    )
    columns = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() != epoch_col.lower()
    ]
    return sampled.filter("copies > 0").select(
        *columns, F.expr("explode(sequence(1, int(copies)))").alias(epoch_col)
    )


def water_fill(
    sources: DataFrame, budget_fraction: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` to ``(source_size, weight)``. The input is scanned once per iteration and should be materialized.

    Each iteration allocates the budget left by capped sources to the others by weight. This raises the
    water level, which may cap more sources. The targets are feasible once no new source is capped.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level, prev_n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (weight * level >= cap)
        n_capped, total_words, capped_words, uncapped_weight = sources.select(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, weight * level))
        level = max(
            level,
            (budget_fraction * total_words - (capped_words or 0)) / uncapped_weight,
        )
        prev_n_capped = n_capped


def _source_key() -> Column:
    return F.struct(F.col("source").cast("string").alias("source")).alias("source_key")


def _sampling_hash(seed: int) -> Column:
    return F.pmod(
        F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(_SAMPLING_HASH_RANGE)
    ).alias("lot")


def _build_sampling_plan(
    doc_sizes: DataFrame, weights: DataFrame, budget_fraction: float, max_epochs: float
) -> DataFrame:
    """Compute each source's size, ``target``, full ``epochs``, and the hashes selected for the fractional epoch.

    The hash range is split into roughly ``sqrt(n_docs)`` blocks. Cumulative block sizes locate the block where
    the budget runs out. Only that block is scanned sequentially, so no task has to process an entire source.
    """
    source_sizes = doc_sizes.groupBy("source_key").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
    )
    source_weights = weights.groupBy(_source_key()).agg(
        F.max(F.col("weight").cast("double")).alias("weight")
    )
    sources = materialize(
        source_sizes.join(source_weights, "source_key", "left").withColumn(
            "weight", F.expr("greatest(weight, 0D)")
        )
    )
    targets = water_fill(sources, budget_fraction, max_epochs).selectExpr(
        "source_key",
        "source_size",
        "target",
        "coalesce(floor(try_divide(target, source_size)), 0) AS epochs",
        f"{_SAMPLING_HASH_RANGE} DIV ceil(least(sqrt(n_docs), n_docs / 1000)) + 1 AS block_width",
    )

    remainders = targets.selectExpr(
        "source_key", "block_width", "target - epochs * source_size AS wanted"
    )
    remainders = remainders.filter("wanted > 0")
    candidates = salted_join(
        doc_sizes.select("source_key", "lot", "size"),
        remainders,
        ["source_key"],
        ["lot"],
        "inner",
    )
    candidates = candidates.withColumn("block", F.expr("lot DIV block_width"))
    cutoff_blocks = materialize(
        candidates.groupBy("source_key", "block", "wanted")
        .agg(F.sum("size").alias("words"))
        .withColumn(
            "room",
            F.expr(
                "wanted + words - sum(words) OVER (PARTITION BY source_key ORDER BY block)"
            ),
        )
        .filter("room > 0 AND room <= words")
        .select("source_key", "block", "room")
    )
    cutoffs = map_groups(
        candidates.join(cutoff_blocks, ["source_key", "block"])
        .groupBy(*cutoff_blocks.columns, "lot")
        .sum("size"),
        ["source_key", "block"],
        _fill_remaining_budget,
        "source_key struct<source: string>, cut bigint, fillers array<bigint>",
    )
    return materialize(targets.drop("block_width").join(cutoffs, "source_key", "left"))


def _fill_remaining_budget(block: pa.Table) -> Columns:
    """Greedily fill the budget in hash order, selecting all hashes below ``cut`` plus the extra ones in ``fillers``."""
    sorted_block = block.sort_by("lot")
    remaining = block["room"][0].as_py()
    skipped = []
    extra_hashes = []
    for sampling_hash, size in zip(
        sorted_block["lot"].to_pylist(), sorted_block["sum(size)"].to_pylist()
    ):
        if size > remaining:
            skipped.append((size, sampling_hash))
        elif size:
            remaining -= size
            if skipped:
                extra_hashes.append(sampling_hash)
    if skipped and min(skipped)[0] < 2 * remaining:
        extra_hashes.append(min(skipped)[1])
    cutoff = skipped[0][1] if skipped else sorted_block["lot"][-1].as_py() + 1
    return {
        "source_key": block["source_key"][:1],
        "cut": [cutoff],
        "fillers": [extra_hashes],
    }


def _with_copies(df: DataFrame, plan: DataFrame, has_words: Column) -> DataFrame:
    copies = F.expr("epochs + if(lot < cut OR array_contains(fillers, lot), 1, 0)")
    return salted_join(df, plan, ["source_key"], ["lot"]).withColumn(
        "copies", F.when(has_words, copies).otherwise(0)
    )
