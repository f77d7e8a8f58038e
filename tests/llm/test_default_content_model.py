"""Test the default content model, which needs no labels, on sample pages and unseen synthetic layouts."""

import html
import re

import pyarrow.parquet as pq
import pytest

from forecourt.llm import layouts
from forecourt.llm.main_text import default_content_model, extract_main_text
from forecourt.llm.queries import page_main_text
from tests.llm import support
from tests.support import tuples

SENTENCE = "The river rose through the night and the ferry stayed tied to the quay until morning. "
BODY = f"<p>{SENTENCE * 3}</p><h2>Next day</h2><p>Yes.</p><ul><li>Rope<li>Oil</ul><p>{SENTENCE}<a href=x>Map</a>"
MAIN_TEXT = "\n".join(
    [
        "Flood",
        (SENTENCE * 3).strip(),
        "Next day",
        "Yes.",
        "Rope",
        "Oil",
        f"{SENTENCE}Map",
    ]
)
MENU = "<a href=/>Home</a> <a href=/a>News</a> <a href=/b>Contact</a>"
READER_COMMENT = f"I was there and remember it differently. {SENTENCE * 2}"
HANDWRITTEN_PAGES = [
    f"""<header><h1><a href=/>Daily</a></h1><nav>{MENU}</nav></header><div class=cookie-bar><p>{SENTENCE}</div>
    <main><article><h1>Flood</h1>{BODY}</article><section id=comments>{f"<article><p>{READER_COMMENT}</article>" * 40}</section>
    </main><aside><p>{SENTENCE * 4}</aside><footer><p>&copy; Daily</footer>""",
    f"""<div id=top>{MENU}</div><div id=wrap><div class=left><h3>More</h3>{MENU}</div><div class=mid><h1>Flood</h1>
    <div class=ad>{SENTENCE}</div>{BODY}</div><div class=x>{f"<div class=y><b>Ann</b><p>{READER_COMMENT}</div>" * 3}</div></div>
    <div id=bottom>All rights reserved.</div>""",
    f"<table><tr><td colspan=2>{MENU}<tr><td>{MENU}<td><h1>Flood</h1>{BODY}<tr><td>&copy; Daily</table>",
    f"""<form><div role=navigation>{MENU}</div><div role=main><h1>Flood</h1><div class=storyBody>{BODY}</div>
    <div class=userComments><p>{READER_COMMENT * 5}</div></div><input></form>""",
    f"<h1>Flood</h1>{BODY}",
    f"""<article><header><h1>Flood</h1></header><aside>{SENTENCE}</aside>{BODY}<form><p>{SENTENCE}<input></form>
    <footer>Filed under {MENU}</footer><div class=comments><p>{READER_COMMENT}</div></article>""",
]


def test_extracts_exact_article_text_from_sample_pages(spark, data_dir):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "<p>|</h1>", page[page.index("<article>") : page.index("</article>")]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<[^>]*>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    pages = pq.read_table(f"{data_dir}/pages.parquet").to_pylist()
    expected = [(row["page_id"], extract_article_text(row["html"])) for row in pages]
    assert tuples(page_main_text(spark, data_dir), "page_id", "text") == sorted(
        expected
    )


@pytest.fixture(scope="module")
def extract(spark):
    model = default_content_model(support.pages(spark, []))

    def extract_texts(pages):
        pages_df = support.pages(
            spark, ((n, "u", page) for n, page in enumerate(pages))
        )
        return [
            text
            for _, text in tuples(extract_main_text(pages_df, model), "page_id", "text")
        ]

    return extract_texts


def test_generalizes_to_unseen_layouts(extract):
    assert extract(HANDWRITTEN_PAGES) == [MAIN_TEXT] * len(HANDWRITTEN_PAGES)
    pages, expected = zip(
        *layouts.generate_synthetic_pages(
            range(layouts.N_LAYOUTS, layouts.N_LAYOUTS + 300)
        )
    )
    assert sum(
        text == expected_text for text, expected_text in zip(extract(pages), expected)
    ) >= 0.9 * len(pages)


def test_single_block_page_is_main_text_unless_navigation(extract):
    assert extract(["<p>Hello world</p>", SENTENCE, f"<nav>{MENU}</nav>"]) == [
        "Hello world",
        SENTENCE.strip(),
        "",
    ]


@pytest.mark.parametrize("style", sorted(set(layouts.SECTION_TEMPLATES)))
def test_keeps_sections_with_boilerplate_like_ids_and_removes_real_boilerplate(
    extract, style
):
    slugs = [
        "side-effects",
        "binary-search",
        "related-work",
        "legal-background",
        "cookie-dough",
        "discussion",
    ]
    sections = [
        *((slug, slug.replace("-", " ").capitalize()) for slug in slugs),
        ("side-effects", "What to expect"),
    ]
    boilerplate = [
        "",
        f"<section id=comments><h2>Comments</h2><p>{READER_COMMENT}</section>",
        f"<div id=related-posts><h2>Related posts</h2><p>{SENTENCE}</div><div id=ad-slot-2>{SENTENCE}</div>",
    ]
    cases = [
        (slug, heading, n, trailing_html)
        for slug, heading in sections
        for n in (1, 6)
        for trailing_html in boilerplate
    ]
    pages = [
        f"""<nav>{MENU}</nav><article><h1>Flood</h1>{BODY}</p>
        {style.format(slug=slug, heading=heading, prose=f"<p>{SENTENCE * n}</p>")}{trailing_html}</article>
        <div id=sidebar><h2>About</h2><p>{SENTENCE * 2}</div>"""
        for slug, heading, n, trailing_html in cases
    ]
    assert extract(pages) == [
        f"{MAIN_TEXT}\n{heading}\n{(SENTENCE * n).strip()}"
        for _, heading, n, _ in cases
    ]
