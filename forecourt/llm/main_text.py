"""Extract the main text of web pages with a graphical model over each page's DOM tree.

A node is labelled as content if its subtree contains main text. The model is trained on labelled pages,
and a text node is extracted if its marginal probability exceeds 0.5. Evidence propagates through the
tree, so a one-word line inside an article is kept and a long paragraph in a comment section is dropped.
"""

from __future__ import annotations

from difflib import SequenceMatcher
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.batches import Columns, map_batches
from forecourt.llm.layouts import generate_training_pages
from forecourt.llm.page_tree import PARAGRAPH_TAGS, PageTree, extract_node_features
from forecourt.llm.tree_model import Forest, TreeModel, fit
from forecourt.sources.scratch import materialize

# Limits on the training sample. They do not apply to extraction.
MAX_TRAINING_PAGES = 1_500
MAX_TRAINING_PAGE_CHARS = 300_000


def extract_main_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """Return ``(page_id, url, text, n_chars, n_blocks, confidence)`` for each input row.

    ``text`` has one line per article block, in document order, with character references decoded
    and whitespace collapsed to single spaces. A ``<br>`` also ends a block. ``confidence`` is the mean
    marginal probability of the extracted blocks, or null if there are none.

    Null, empty and text-free pages produce empty text. Long pages are parsed in full, and malformed or
    truncated markup is parsed as far as possible. Rows are processed independently, so duplicates and null
    ids and URLs are preserved. Other columns are ignored, and empty input produces an empty result.
    """
    inputs = pages.select(
        F.col("page_id").cast("bigint"), "url", F.make_valid_utf8("html").alias("html")
    )
    schema = "page_id bigint, url string, text string, n_chars bigint, n_blocks bigint, confidence double"
    return map_batches(inputs, partial(_extract_batch, model), schema)


def train_content_model(
    labelled_pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> TreeModel:
    """Fit a model on up to ``max_pages`` rows of ``(html, main_text)``, where ``main_text`` has one line per block.

    Sampling is deterministic and excludes null pages and pages longer than ``MAX_TRAINING_PAGE_CHARS``
    characters. A null ``main_text`` means the page has no main text. Feature extraction runs on executors;
    only tree structure, features and labels are collected. Raises ``ValueError`` if no row is usable.
    """
    schema = "page bigint, parents array<int>, features array<array<string>>, is_content array<boolean>"
    examples = map_batches(
        _sample_pages(labelled_pages.select("html", "main_text"), max_pages),
        _label_nodes,
        schema,
    ).toArrow()
    if not len(examples):
        raise ValueError("there is no labelled page to train on")
    examples = examples.sort_by("page").combine_chunks()
    trees = (
        (parents.as_py(), features.as_py())
        for parents, features in zip(examples["parents"], examples["features"])
    )
    return fit(Forest(trees), np.concatenate(examples["is_content"].to_numpy()))


def default_content_model(pages: DataFrame) -> TreeModel:
    """Train a model for unlabelled ``pages`` on synthetic layouts and labels from :func:`label_by_markup`."""
    synthetic_pages = pages.sparkSession.createDataFrame(
        generate_training_pages(), "html string, main_text string"
    )
    return train_content_model(synthetic_pages.union(label_by_markup(pages)))


def label_by_markup(pages: DataFrame, max_pages: int = 200) -> DataFrame:
    """Sample up to ``max_pages`` pages and return ``(html, main_text)`` for those with unambiguous markup.

    A page qualifies if it has exactly one ``<article>``, which contains an ``<h1>`` and consists only of
    headings, paragraphs, lists and quotations.
    """
    sample = _sample_pages(pages.select("html"), max_pages)
    return map_batches(
        sample, _extract_markup_labels, "html string, main_text string"
    ).filter("main_text IS NOT NULL")


def _sample_pages(pages: DataFrame, max_pages: int) -> DataFrame:
    """Sample the distinct pages with the lowest hashes. Only hashes are ranked, to avoid gathering HTML in one task."""
    eligible = pages.filter(F.length("html") <= MAX_TRAINING_PAGE_CHARS).withColumn(
        "page", F.xxhash64(*pages.columns)
    )
    sampled_hashes = F.broadcast(
        eligible.select("page").distinct().orderBy("page").limit(max_pages)
    )
    sample = materialize(
        eligible.join(sampled_hashes, "page", "left_semi").dropDuplicates(["page"])
    )
    return sample.withColumn("html", F.make_valid_utf8("html")).repartition(
        max_pages // 200 + 1
    )


def _extract_batch(model: TreeModel, batch: pa.RecordBatch) -> Columns:
    pages = [PageTree(html or "") for html in batch["html"].to_pylist()]
    forest = Forest(
        ([node.parent for node in page.nodes], extract_node_features(page))
        for page in pages
    )
    marginals = iter(model.content_marginals(forest).tolist())
    blocks_by_page = [
        [
            (node.text, p)
            for node, p in zip(page.nodes, marginals)
            if node.text and p > 0.5
        ]
        for page in pages
    ]
    texts = ["\n".join(text for text, _ in blocks) for blocks in blocks_by_page]
    return {
        "page_id": batch["page_id"],
        "url": batch["url"],
        "text": texts,
        "n_chars": list(map(len, texts)),
        "n_blocks": list(map(len, blocks_by_page)),
        "confidence": [
            sum(p for _, p in blocks) / len(blocks) if blocks else None
            for blocks in blocks_by_page
        ],
    }


def _label_nodes(batch: pa.RecordBatch) -> Columns:
    examples = []
    for row in batch.to_pylist():
        page = PageTree(row["html"])
        parents, text_indices = [node.parent for node in page.nodes], [
            i for i, node in enumerate(page.nodes) if node.text
        ]
        lines = [
            " ".join(line.split()) for line in (row["main_text"] or "").split("\n")
        ]
        is_content = [False] * len(parents)
        for match in SequenceMatcher(
            None, [page.nodes[i].text for i in text_indices], lines, False
        ).get_matching_blocks():
            for index in text_indices[match.a : match.a + match.size]:
                while index >= 0 and not is_content[index]:
                    is_content[index], index = True, parents[index]
        examples.append(
            row
            | {
                "parents": parents,
                "features": extract_node_features(page),
                "is_content": is_content,
            }
        )
    return examples


def _extract_markup_labels(batch: pa.RecordBatch) -> Columns:
    def extract_article_text(html: str) -> str | None:
        nodes = PageTree(html).nodes
        articles = [
            nodes[index + 1 : node.end]
            for index, node in enumerate(nodes)
            if node.tag == "article"
        ]
        if len(articles) != 1 or not any(node.tag == "h1" for node in articles[0]):
            return None
        is_plain = all(
            node.text or (node.tag in PARAGRAPH_TAGS and not node.names)
            for node in articles[0]
        )
        return (
            "\n".join(node.text for node in articles[0] if node.text)
            if is_plain
            else None
        )

    return {
        "html": batch["html"],
        "main_text": list(map(extract_article_text, batch["html"].to_pylist())),
    }
