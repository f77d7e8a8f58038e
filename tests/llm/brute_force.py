"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from urllib.parse import urlsplit

import numpy as np


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items: list, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def compute_quality_metrics(text: str | None) -> dict:
    tokens = words(text)
    trigram_counts = Counter(windows(tokens, 3))
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(windows(tokens, 3))
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 50
        or 100 * len(repeated_positions) > 50 * len(tokens),
    }


def remove_repeated_windows(
    texts: dict[int, str | None], min_words: int
) -> dict[int, list[str]]:
    """Return each text's words after removing all but the first occurrence of each window in the corpus."""
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(texts.items()):
        tokens, duplicate_positions = words(text), set()
        for start, window in enumerate(windows(tokens, min_words)):
            if window in seen:
                duplicate_positions.update(range(start, start + min_words))
            seen.add(window)
        deduplicated[doc_id] = [
            word
            for position, word in enumerate(tokens)
            if position not in duplicate_positions
        ]
    return deduplicated


def shingles(text: str | None, width: int = 5) -> Counter:
    tokens = words((text or "").lower())
    return Counter(windows(tokens, min(width, len(tokens))) if tokens else [])


def probability_jaccard(x: Counter, y: Counter) -> Fraction:
    pairs = Counter((x[shingle], y[shingle]) for shingle in x.keys() | y.keys())
    return sum(
        n
        / sum(
            m * max(Fraction(xj, xi), Fraction(yj, yi)) for (xj, yj), m in pairs.items()
        )
        for (xi, yi), n in pairs.items()
        if xi and yi
    )


def find_duplicate_clusters(texts: dict[int, str | None]) -> dict[int, int]:
    """Map each document to the smallest ID in its connected component, linking pairs with similarity >= 0.8."""
    shingles_by_doc = {doc_id: shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingles_by_doc.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    components = {doc_id: {doc_id} for doc_id in texts}
    for a, b in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }:
        x, y = shingles_by_doc[a], shingles_by_doc[b]
        has_majority_overlap = (
            2 * sum(x[shingle] for shingle in x.keys() & y.keys()) > x.total()
        )
        if (
            components[a] is not components[b]
            and has_majority_overlap
            and probability_jaccard(x, y) >= Fraction(4, 5)
        ):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {doc_id: min(members) for doc_id, members in components.items()}


def water_fill(sizes: dict, weights: dict, max_epochs: float = 3) -> dict:
    capped: dict = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        allocations = {
            source: remaining_budget
            * weights[source]
            / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if allocations[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | allocations
        capped |= newly_capped


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tokenize_normalized(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def importance_resample(
    texts: dict[int, str | None], target: list[str | None], percent: int = 5
) -> dict[int, tuple]:
    """Return ``(n_features, weight, score, rank)`` for each document."""

    def hash_ngrams(text: str | None) -> list[int]:
        tokens = tokenize_normalized(text)
        return [
            zlib.crc32(" ".join(ngram).encode()) % 10_000
            for n in (1, 2, 3)
            for ngram in windows(tokens, n)
        ]

    doc_buckets = {doc_id: hash_ngrams(text) for doc_id, text in texts.items()}
    source_counts, target_counts = (
        Counter(bucket for buckets in corpus for bucket in buckets)
        for corpus in (doc_buckets.values(), map(hash_ngrams, target))
    )
    source_total = source_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    weights = {
        doc_id: sum(map(log_ratios.get, buckets))
        for doc_id, buckets in doc_buckets.items()
    }
    uniform_samples = {
        doc_id: (int(sha256(f"42:{doc_id}")[:8], 16) + 0.5) / 2**32 for doc_id in texts
    }
    scores = {
        doc_id: weights[doc_id]
        + math.floor(-1000 * math.log(-math.log(uniform_samples[doc_id])))
        for doc_id in texts
    }
    eligible = sorted(
        (-scores[doc_id], doc_id)
        for doc_id, text in texts.items()
        if len(tokenize_normalized(text)) >= 20
    )
    ranks = {
        doc_id: rank
        for rank, (_, doc_id) in enumerate(
            eligible[: len(eligible) * percent // 100], 1
        )
    }
    return {
        doc_id: (
            len(doc_buckets[doc_id]),
            weights[doc_id],
            scores[doc_id],
            ranks.get(doc_id),
        )
        for doc_id in texts
    }


def k_means(
    vectors: dict[int, list[float]], n_clusters: int = 8, n_iterations: int = 10
) -> dict[int, tuple]:
    """Return ``(cluster, distance, cluster_inertia, inertia, centroid)`` for each vector, using exhaustive search."""
    points = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in vectors.items()
    }
    centroids = [
        points[vec_id]
        for vec_id in sorted(points, key=lambda vec_id: sha256(f"3:{vec_id}"))[
            :n_clusters
        ]
    ]

    def assign_clusters() -> dict[int, tuple[int, int]]:
        return {
            vec_id: min(
                (sum((x - y) ** 2 for x, y in zip(point, centroid)), cluster_id)
                for cluster_id, centroid in enumerate(centroids)
            )
            for vec_id, point in points.items()
        }

    for _ in range(n_iterations):
        members = defaultdict(list)
        for vec_id, (_, cluster_id) in assign_clusters().items():
            members[cluster_id].append(points[vec_id])
        for cluster_id, cluster_points in members.items():
            centroids[cluster_id] = [
                sum(column) // len(cluster_points) for column in zip(*cluster_points)
            ]
    assignments = assign_clusters()
    inertias = Counter()
    for distance, cluster_id in assignments.values():
        inertias[cluster_id] += distance
    return {
        vec_id: (
            cluster_id,
            distance,
            inertias[cluster_id],
            inertias.total(),
            centroids[cluster_id],
        )
        for vec_id, (distance, cluster_id) in assignments.items()
    }


def compute_trust_scores(
    weights: dict[tuple[str, str], int], seeds: dict[str, bool], damping: float = 0.85
) -> dict[str, tuple]:
    """Return ``(trust, distrust)`` for each host by solving the linear systems directly."""
    hosts = sorted({*seeds, *(host for edge in weights for host in edge)})
    adjacency = np.array([[weights.get((a, b), 0) for b in hosts] for a in hosts])
    solutions = []
    for trusted, matrix in (True, adjacency), (False, adjacency.T):
        transition = damping * matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        teleport = [(1 - damping) * (seeds.get(host) == trusted) for host in hosts]
        solutions.append(np.linalg.solve(np.eye(len(hosts)) - transition.T, teleport))
    return dict(zip(hosts, zip(*solutions)))


def url_verdicts(
    pages: list[tuple[str, list[str]]], rules: list[tuple[str, str, str]]
) -> list[tuple]:
    """Return ``(rule, verdict)`` for each page, given its URL and the hosts it links to."""
    urls = [urlsplit(url) for url, _ in pages]
    rule_results = []
    for url in urls:
        matching_rules = [
            rule
            for rule in rules
            if f".{url.netloc}".endswith(f".{rule[1]}") and url.path.startswith(rule[2])
        ]
        verdict, host, path = max(
            matching_rules,
            key=lambda rule: len(rule[1] + rule[2]),
            default=(None, "", ""),
        )
        rule_results.append((host + path or None, verdict))
    n_pages = Counter(url.hostname for url in urls)
    verdict_counts = Counter(
        (url.hostname, verdict)
        for url, (_, verdict) in zip(urls, rule_results)
        if verdict
    )
    seeds = {
        host: verdict == "allow"
        for (host, verdict), n in verdict_counts.items()
        if 2 * n > n_pages[host]
    }
    scores = compute_trust_scores(
        Counter(
            (url.hostname, dst_host)
            for url, (_, linked_hosts) in zip(urls, pages)
            for dst_host in linked_hosts
        ),
        seeds,
    )
    distrusted_hosts = {
        host
        for host, (trust, distrust) in scores.items()
        if distrust >= 0.01 and distrust > 2 * trust
    }
    graph_verdicts = [
        "block" if url.hostname in distrusted_hosts else "allow" for url in urls
    ]
    return [
        (rule, verdict or graph_verdict)
        for (rule, verdict), graph_verdict in zip(rule_results, graph_verdicts)
    ]
