"""Tests for page tree parsing, belief propagation and main text extraction on held-out pages."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from forecourt.llm.main_text import (
    extract_main_text,
    label_by_markup,
    train_content_model,
)
from forecourt.llm.page_tree import PageTree, extract_node_features
from forecourt.llm.tree_model import Forest
from tests.llm.support import collect_by_id, pages, prose
from tests.support import create_df, tuples

LABELLED_SCHEMA = "html string, main_text string"


def labelled_page(seed):
    """Return the HTML and main text of a synthetic page with no informative tag or class names."""
    rng = random.Random(seed)

    def random_text(max_words):
        return prose(rng.randint(1, max_words), rng.random())

    lines = [random_text(6), f"{random_text(30)} {prose(25, seed)}"]
    lines += [random_text(rng.choice([2, 60])) for _ in range(rng.randint(1, 6))]
    menu = "".join(
        f"<li><a href=x>{random_text(2)}</a>" for _ in range(rng.randint(2, 7))
    )
    comments = "".join(
        f"<div class=k><b>{random_text(2)}</b><p>{random_text(22)}</div>"
        for _ in range(rng.choice([0, 2, 9]))
    )
    article = (
        f"<div><h1>{lines[0]}</h1>{''.join(f'<p>{line}' for line in lines[1:])}</div>"
    )
    return (
        f"<ul>{menu}</ul><div>{random_text(15)}</div>{article}<div>{comments}</div><div>{random_text(9)}</div>",
        "\n".join(lines),
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_content_model(
        create_df(
            spark,
            LABELLED_SCHEMA,
            [*map(labelled_page, range(150)), (None, "x"), ("<p>", None)],
        )
    )


def extract_text_runs(html):
    return [node.text for node in PageTree(html).nodes if node.text]


def test_blocks_are_decoded_whitespace_normalized_and_in_document_order():
    html = """<title>t</title><style>p{}</style><script>"</p>"</script><!-- <p>no</p> -->
        <h1> A&amp;B&nbsp;&#x1F697; &lt;i&gt;\n</h1><p><b>un<i>broken</i><br><p>next<span hidden>x</span> one</b>
        <div>before<p>inner</p>after</div><svg><title/><text>icon</text></svg><ul><li>one<li>two</ul><p>cut <a hr"""
    assert extract_text_runs(f"<p title='a>b'>1 < 2 &#{'9' * 5_000};") == [
        "1 < 2 \N{REPLACEMENT CHARACTER}"
    ]
    assert extract_text_runs(html) == [
        "A&B 🚗 <i>",
        "unbroken",
        "next one",
        "before",
        "inner",
        "after",
        "one",
        "two",
        "cut",
    ]


def test_named_inline_and_custom_elements_between_blocks_become_containers():
    html = """<site-header>logo</site-header> <ins class=ad>buy</ins> <span id=promo><span>a</span><p>b</span>after
        <p><span class=ad>in</span> line</p><div>mid <span class=comment>run</span><time-ago> now</time-ago></div>"""
    nodes = PageTree(html).nodes
    assert [node.names.split() for node in nodes if node.names] == [
        ["site-header"],
        ["ins", "ad"],
        ["span", "promo"],
    ]
    assert extract_text_runs(html) == [
        "logo",
        "buy",
        "a",
        "b",
        "after",
        "in line",
        "mid run now",
    ]
    assert [node.text for node in nodes if node.text and node.parent == 0] == ["after"]


def test_excludes_hidden_text():
    styles = [
        "DISPLAY: none",
        "color:red; visibility: hidden",
        "backface-visibility:hidden",
    ]
    assert extract_text_runs(
        "".join(f"<p style='{style}'>{n}" for n, style in enumerate(styles))
    ) == ["2"]
    assert extract_text_runs("<p hidden>gone<p hidden='until-found'>collapsed") == [
        "collapsed"
    ]


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a> </a> <b> </b> <li> <td> <h1> <svg> <![ <!-- < & x".split()
        )
    )
)
def test_arbitrary_markup_parses_to_valid_tree(fragments):
    page = PageTree("".join(fragments))
    assert len(extract_node_features(page)) == len(page.nodes)
    assert all(
        node.parent < index < page.nodes[node.parent].end
        for index, node in enumerate(page.nodes)
        if index
    )


def test_marginals_match_exhaustive_enumeration():
    parents = [-1, 0, 1, 1, 0, 4, 5, 0]
    weights = np.random.default_rng(2).normal(scale=2, size=(2, len(parents)))
    labels = np.array(list(itertools.product([0, 1], repeat=len(parents))))
    edge_labels = labels * labels[:, parents] * (np.array(parents) >= 0)
    potentials = np.exp(labels @ weights[0] + edge_labels @ weights[1])
    node_marginals, edge_marginals = Forest(
        [(parents, [[str(node)] for node in range(len(parents))])] * 2
    ).marginals(weights)
    assert node_marginals == pytest.approx(
        np.tile(potentials @ labels / potentials.sum(), 2)
    )
    assert edge_marginals == pytest.approx(
        np.tile(potentials @ edge_labels / potentials.sum(), 2)
    )


def test_exact_match_accuracy_on_held_out_pages(spark, model):
    held_out = {seed: labelled_page(seed) for seed in range(1_000, 1_200)}
    actual = collect_by_id(
        extract_main_text(
            pages(spark, ((seed, "u", html) for seed, (html, _) in held_out.items())),
            model,
        )
    )
    assert (
        np.mean([actual[seed]["text"] == text for seed, (_, text) in held_out.items()])
        >= 0.98
    )
    assert all(row["n_chars"] == len(row["text"]) for row in actual.values())


def test_labels_only_pages_with_unambiguous_markup(spark):
    unambiguous = "<nav>menu</nav><article><h1>Title</h1><p>Body</p></article>"
    ambiguous = [
        unambiguous * 2,
        unambiguous.replace("<p>", "<div class=ad>ad</div><p>"),
        "<p>no article",
        None,
    ]
    assert tuples(
        label_by_markup(
            pages(
                spark,
                [(1, "u", html) for html in [unambiguous, unambiguous, *ambiguous]],
            )
        )
    ) == [(unambiguous, "Title\nBody")]


def test_edge_case_rows(spark, model):
    (html, text), lines = labelled_page(5), [prose(30, n) for n in range(8_000)]
    long_html = f"<ul><li><a>menu</a></ul><div><h1>{'</h1><p>'.join(lines)}</div>"
    rows = [
        (None, None, html),
        (1, "u", None),
        (2, "u", ""),
        (3, "u", html),
        (3, "u", html),
        (4, "u", "<div>" * 5_000),
    ]
    assert tuples(
        extract_main_text(pages(spark, [*rows, (5, "u", long_html)]), model),
        "page_id",
        "text",
    ) == [
        (None, text),
        (1, ""),
        (2, ""),
        (3, text),
        (3, text),
        (4, ""),
        (5, "\n".join(lines)),
    ]


def test_empty_tables(spark, model):
    assert tuples(extract_main_text(pages(spark, []), model)) == []
    with pytest.raises(ValueError, match="no labelled page"):
        train_content_model(create_df(spark, LABELLED_SCHEMA, []))
