"""Propagate trust and distrust scores over the host link graph, using only built-in Spark SQL.

Trust is personalised PageRank from trusted seeds: a good host rarely links to a bad one (Gyöngyi et
al., "Combating Web Spam with TrustRank", 2004). Distrust runs the same algorithm from blocked seeds on the
reversed graph: a host that links to a bad host is suspect (Krishnan and Raj, "Web Spam Detection
with Anti-Trust Rank", 2006).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.skew import salted_join
from forecourt.sources.scratch import keeps_only_result, materialize

# Hosts with more edges than this are hubs. To avoid skew, hub edges stay spread across tasks and hub scores are broadcast.
HUB_EDGES = 100_000
# Hosts beyond this limit each have less than 1 / MAX_HUBS of all edges and are treated as regular hosts.
MAX_HUBS = 100_000
CHECKPOINT_INTERVAL = 7

_NODE_KEY = ["kind", "host"]


@keeps_only_result
def propagate(
    edges: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-6,
    max_steps: int = 1_000,
) -> DataFrame:
    """Compute ``(host, trust, distrust)`` by power iteration for every host that receives either score.

    ``edges`` has one ``(source, target, weight)`` row per host pair, and ``seeds`` has one ``(host, trusted)``
    row per host. Each seed contributes a score of 1; every host retains ``1 - damping`` of what it receives and
    propagates the rest. Scores are not normalized by seed count, so they are comparable across graph sizes.

    Iteration stops once the total error across all scores is within ``tolerance``. Raises
    ``ArithmeticError`` if the scores do not converge within ``max_steps``.
    """
    directed_edges_df = materialize(edges).selectExpr(
        "stack(2, 'trust', source, target, 'distrust', target, source) AS (kind, host, receiver)",
        "weight",
    )
    out_degrees_df = materialize(
        directed_edges_df.groupBy(*_NODE_KEY).agg(
            F.sum("weight").alias("total"), F.count("*").alias("n_edges")
        )
    )
    transitions_df = materialize(
        salted_join(
            directed_edges_df, out_degrees_df, _NODE_KEY, ["receiver"]
        ).selectExpr(*_NODE_KEY, "receiver", "weight / total AS share")
    )
    hubs_df = (
        out_degrees_df.filter(F.col("n_edges") > HUB_EDGES)
        .orderBy(F.desc("n_edges"), *_NODE_KEY)
        .limit(MAX_HUBS)
    )
    hub_transitions_df = None
    if not hubs_df.isEmpty():
        hubs_df = F.broadcast(materialize(hubs_df.select(_NODE_KEY)))
        hub_transitions_df, transitions_df = materialize(
            transitions_df.join(hubs_df, _NODE_KEY, "left_semi")
        ), transitions_df.join(hubs_df, _NODE_KEY, "left_anti")

    # Shuffle and sort the edges once; each step's aggregated scores are co-partitioned with them for the next join.
    # Lost partitions are recomputed from the materialized copy.
    transitions_df = (
        transitions_df.repartition(*_NODE_KEY)
        .sortWithinPartitions(*_NODE_KEY)
        .persist(StorageLevel.DISK_ONLY)
    )
    scores_df = restart_df = materialize(
        seeds.selectExpr(
            "if(trusted, 'trust', 'distrust') AS kind",
            "host",
            f"{1 - damping}D AS score",
        )
    )

    def update_scores(scores_df: DataFrame) -> DataFrame:
        joined_df = transitions_df.join(scores_df.hint("merge"), _NODE_KEY)
        if hub_transitions_df is not None:
            joined_df = joined_df.union(
                hub_transitions_df.join(
                    F.broadcast(scores_df.join(hubs_df, _NODE_KEY, "left_semi")),
                    _NODE_KEY,
                )
            )
        contributions_df = joined_df.selectExpr(
            "kind", "receiver AS host", f"{damping}D * score * share AS score"
        )
        return (
            contributions_df.union(restart_df)
            .groupBy(*_NODE_KEY)
            .agg(F.sum("score").alias("score"))
        )

    # Scores increase monotonically, and each step's increase is at most ``damping`` times the previous one.
    checkpoint_interval = 1 if hub_transitions_df is not None else CHECKPOINT_INTERVAL
    decay = damping**checkpoint_interval
    total = _sum_scores(scores_df)
    n_steps = 0
    error_bound = 0 if out_degrees_df.isEmpty() else total * damping / (1 - damping)
    try:
        while error_bound > tolerance:
            if (n_steps := n_steps + checkpoint_interval) > max_steps:
                raise ArithmeticError(
                    f"a score of {error_bound:.3g} may be left to pass on after {max_steps} steps"
                )
            for _ in range(checkpoint_interval):
                scores_df = update_scores(scores_df)
            scores_df, prev_total = materialize(scores_df), total
            total = _sum_scores(scores_df)
            error_bound = decay * min(error_bound, (total - prev_total) / (1 - decay))
    finally:
        transitions_df.unpersist()
    # Round away floating-point differences caused by summation order, so that results are reproducible.
    return scores_df.groupBy("host").agg(
        *(
            F.expr(f"round(sum(if(kind = '{kind}', score, 0)), 9) AS {kind}")
            for kind in ("trust", "distrust")
        )
    )


def _sum_scores(scores_df: DataFrame) -> float:
    return scores_df.selectExpr("coalesce(sum(score), 0D)").first()[0]
