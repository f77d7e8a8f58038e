"""Synthetic HTML pages with ground-truth main text, for training a content model without manual labeling.

Each page arranges random words in a common website layout.
"""

from __future__ import annotations

import html
import random
import re

from forecourt.llm.page_tree import HINT_WORDS, SECTION_TITLES

N_LAYOUTS = 1_000
N_BARE_PAGES = 60

# Maps each page part to the HTML tags and class names that sites commonly use for it.
PAGE_PARTS = {
    "header": ("header", "header site-header masthead topbar"),
    "menu": ("nav", "menu main-nav navbar breadcrumbs pagination"),
    "notice": ("div dialog", "cookie-notice consent alert modal notice cookie-banner"),
    "advert": ("div aside", "ad ads advert ad-slot sponsored promo banner"),
    "sidebar": ("aside", "sidebar widget related-posts side rail"),
    "form": ("form", "newsletter subscribe search-form login"),
    "comments": ("section div", "comments comment-list discussion responses replies"),
    "meta": ("footer div", "share tags post-meta social author-box byline"),
    "footer": ("footer", "footer site-footer copyright legal"),
    "main": ("main", "main content main-content container page"),
    "article": (
        "article article main section",
        "post entry article story content post-content",
    ),
    "body": ("div section", "entry-content article-body text story-body"),
}
SECTION_TEMPLATES = (
    '<section id="{slug}"><h2>{heading}</h2>{prose}</section>',
    '<section id="{slug}"><h2>{heading}</h2>{prose}</section>',
    '<div id="{slug}"><h3>{heading}</h3>{prose}</div>',
    '<div class="section" id="{slug}"><h2>{heading}</h2>{prose}</div>',
    '<h2 id="{slug}">{heading}</h2>{prose}',
    '<h3 id="{slug}">{heading}</h3>{prose}',
)
BOILERPLATE_TEXT = {
    "notice": "We use cookies.",
    "advert": "Advertisement",
    "form": "Subscribe to our newsletter.",
    "footer": "© 2024. All rights reserved.",
    "comments": "Comments",
}


class SyntheticPage:
    """A randomly generated page, with its markup in ``html`` and its ground-truth main text in ``lines``."""

    def __init__(self, seed: int):
        self.random, self.lines = random.Random(seed), []
        self.tag_chance, self.name_chance = self.random.choice(
            [(1, 0.5), (1, 1), (0, 1), (0, 1), (0.5, 0.7), (0, 0)]
        )
        self.html = self.page()

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def some(self, builder, min_count: int, max_count: int) -> str:
        return "".join(
            builder() for _ in range(self.random.randint(min_count, max_count))
        )

    def maybe(self, probability: float, builder) -> str:
        return builder() if self.chance(probability) else ""

    def words(self, min_words: int, max_words: int, suffix: str = "") -> str:
        n_chars = 6 * self.random.randint(min_words, max_words)
        return (
            " ".join(
                (
                    "X" + "".join(self.random.choices("aeioudhlnrst   ", k=n_chars))
                ).split()
            )
            + suffix
        )

    def link(self, max_words: int = 3) -> str:
        return f'<a href="/{self.random.randrange(999)}">{self.words(1, max_words)}</a>'

    def links(self, max_words: int = 2) -> str:
        if self.chance(0.7):
            return f"<ul>{self.some(lambda: f'<li>{self.link(max_words)}</li>', 2, 8)}</ul>"
        return self.some(lambda: f"{self.link(max_words)} | ", 2, 6)

    def heading(self, text: str) -> str:
        return "<{0}>{1}</{0}>".format(
            self.random.choice(["h2", "h3", "h3", "h4"]), text
        )

    def prose(self, max_words: int = 60) -> str:
        return f"<p>{self.words(4, max_words, '.')}</p>"

    def stock(self, part: str) -> str:
        return self.maybe(0.4, lambda: f"{BOILERPLATE_TEXT[part]} ")

    def part(self, part: str, inner_html: str, force_hint: bool = False) -> str:
        part_tag, part_name = (
            self.random.choice(choices.split()) for choices in PAGE_PARTS[part]
        )
        if part in ("sidebar", "form", "comments") and self.chance(0.15):
            inner_html = (
                self.heading(part_name.replace("-", " ").capitalize()) + inner_html
            )
        elif (
            part in ("sidebar", "form", "comments")
            and not force_hint
            and self.chance(0.1)
        ):
            part_name += f"-{self.words(1, 1).split()[0].lower()}"
        tag = part_tag if self.chance(self.tag_chance) else "div"
        is_named = self.chance(self.name_chance) or (
            tag in ("div", "section") and (force_hint or self.tag_chance == 1)
        )
        attr_value = (
            part_name
            if is_named
            else self.maybe(0.7, lambda: f"c{self.random.randrange(99)}")
        )
        return f'<{tag} {self.random.choice(["class", "id"])}="{attr_value}">{inner_html}</{tag}>'

    def boilerplate(self, part: str, force_hint: bool = False) -> str:
        def build_snippet() -> str:
            text = (
                self.stock(part) + self.words(2, 45, ".") + self.maybe(0.3, self.link)
            )
            return text if self.chance(0.5) else f"<p>{text}</p>"

        def build_widget() -> str:
            teasers = self.some(
                lambda: f"<div><h4>{self.link(8)}</h4>{self.prose(35)}</div>", 1, 3
            )
            inner_html = self.random.choice(
                [self.links(8), self.links(8), self.some(self.prose, 1, 2), teasers]
            )
            return self.maybe(0.7, lambda: self.heading(self.words(1, 3))) + inner_html

        builders = {
            "header": lambda: self.random.choice(
                ["<h1>{}</h1>", "<div>{}</div>", "{}"]
            ).format(self.link() if self.chance(0.7) else self.words(1, 2))
            + self.maybe(0.3, lambda: self.prose(10))
            + self.maybe(0.6, lambda: self.boilerplate("menu")),
            "menu": self.links,
            "notice": lambda: build_snippet()
            + self.maybe(0.6, lambda: "<button>OK</button>"),
            "advert": build_snippet,
            "sidebar": lambda: self.some(build_widget, 1, 3),
            "form": lambda: build_snippet()
            + f"<label>{self.words(1, 2)}</label><input><button>Send</button>",
            "comments": self.comments,
            "meta": lambda: self.links() if self.chance(0.6) else self.words(2, 8),
            "footer": lambda: self.maybe(0.5, self.links)
            + self.some(build_snippet, 1, 2),
        }
        if (
            force_hint
            and part in ("sidebar", "comments", "advert")
            and self.chance(0.35)
        ):
            # Hard negative: only its tag, class or id distinguishes this from an article section.
            return self.part(
                part,
                self.heading(self.words(1, 3)) + self.some(self.prose, 1, 3),
                force_hint,
            )
        return self.part(part, builders[part](), force_hint)

    def comments(self) -> str:
        tag = self.random.choice(
            ["div", "div", "li", "article" if self.tag_chance else "div"]
        )
        class_name = "comment" if self.chance(self.name_chance) else "c0"
        author_template = self.random.choice(
            [
                "<div>{}</div>",
                "<b>{}</b>",
                "<h4>{}</h4>",
                "<p>{}</p>",
                "<a href=/u>{}</a>",
                "",
            ]
        )

        def build_comment() -> str:
            return f'<{tag} class="{class_name}">{author_template.format(self.words(1, 4))}{self.some(self.prose, 1, 2)}</{tag}>'

        comments_html = self.some(build_comment, 1, 25 if self.chance(0.15) else 5)
        heading = self.maybe(
            0.6, lambda: self.heading(self.stock("comments") + self.words(1, 2))
        )
        return heading + (f"<ol>{comments_html}</ol>" if tag == "li" else comments_html)

    def line(self, tag: str, inner_html: str) -> str:
        self.lines.append(html.unescape(re.sub(r"<[^>]+>", "", inner_html)))
        return (
            f"{inner_html}<br><br>" if tag == "br" else f"<{tag}>{inner_html}</{tag}>"
        )

    def section(self, build_prose, template: str) -> str:
        """Build an article section. Its id is usually the heading's slug and may contain a hint word like "side"."""
        words = (
            self.words(1, 2).lower().split()[: self.random.choice([0, 1, 1, 1, 2, 2])]
        )
        if not words or self.chance(0.5):
            words.insert(
                self.random.randint(0, len(words)),
                self.random.choice(" ".join(HINT_WORDS.values()).split()),
            )
        if len(words) == 1:
            words = [
                (
                    self.random.choice(sorted(SECTION_TITLES))
                    if self.chance(0.5)
                    else self.words(1, 1).split()[0]
                )
            ]
        self.lines.append(
            " ".join(words).capitalize()
            if len(words) == 1 or self.chance(0.8)
            else self.words(1, 5)
        )
        return template.format(
            slug="-".join(words).lower(), heading=self.lines[-1], prose=build_prose()
        )

    def content_block(self, paragraph_tag: str) -> str:
        def build_paragraph(text: str) -> str:
            return self.line(paragraph_tag, text)

        def build_table_row() -> str:
            return (
                f"<tr>{self.some(lambda: self.line('td', self.words(1, 4)), 2, 3)}</tr>"
            )

        def build_list_item() -> str:
            return self.line(
                "li", self.words(1, 14) + self.maybe(0.15, lambda: f" {self.link()}")
            )

        builder_weights = {
            lambda: build_paragraph(
                self.words(8, 110, ".")
                + self.maybe(0.3, lambda: f" {self.link()} &amp; so on.")
            ): 55,
            lambda: build_paragraph(self.words(1, 6, ".")): 12,
            lambda: build_paragraph(f"{self.words(1, 5)} {self.link(10)}."): 4,
            lambda: build_paragraph(
                f"{self.random.choice(list(BOILERPLATE_TEXT.values()))} {self.words(1, 25)}"
            ): 3,
            lambda: self.line(
                self.random.choice(["h2", "h3", "h4"]), self.words(1, 8)
            ): 9,
            lambda: "<{0}>{1}</{0}>".format(
                self.random.choice(["ul", "ol"]), self.some(build_list_item, 2, 5)
            ): 5,
            lambda: f"<blockquote>{self.line('p', self.words(5, 40, '.'))}</blockquote>": 2,
            lambda: self.line(
                self.random.choice(["pre", "blockquote"]), self.words(3, 30)
            ): 3,
            lambda: f"<table>{self.some(build_table_row, 2, 4)}</table>": 2,
            lambda: f"<dl>{self.line('dt', self.words(1, 3))}{self.line('dd', self.words(3, 20))}</dl>": 1,
            lambda: f"<figure><img src=a.png>{self.line('figcaption', self.words(3, 14))}</figure>": 1,
            lambda: self.boilerplate(
                self.random.choice(["advert", "advert", "sidebar", "form", "notice"]),
                True,
            ): 6,
        }
        return self.random.choices(
            list(builder_weights), list(builder_weights.values())
        )[0]()

    def article(self, title: str) -> str:
        paragraph_tag = self.random.choices(["p", "div", "br"], [85, 9, 6])[0]
        header = self.maybe(
            0.88, lambda: self.line("h1" if self.chance(0.85) else "h2", title)
        )
        header += self.maybe(0.2, lambda: self.boilerplate("meta", True))
        if header and self.chance(0.25):
            header = (
                f"<header>{header}</header>"
                if self.tag_chance
                else f'<div class="entry-header">{header}</div>'
            )

        def build_passage() -> str:
            intro = self.line(
                paragraph_tag,
                self.words(1, 8, ".") if self.chance(0.1) else self.words(10, 110, "."),
            )
            return intro + self.some(
                lambda: self.content_block(paragraph_tag),
                0,
                self.random.choice([1, 4, 9]),
            )

        if self.chance(0.2):
            wrapper = self.random.choice(
                ["<section>{}</section>", '<div class="c100">{}</div>', "<div>{}</div>"]
            )
            separator = self.maybe(0.4, lambda: self.boilerplate("advert", True))
            body = separator.join(
                wrapper.format(build_passage())
                for _ in range(self.random.randint(2, 4))
            )
        elif self.chance(0.3):
            template = self.random.choice(SECTION_TEMPLATES)
            body = self.maybe(0.8, build_passage)
            body += self.some(lambda: self.section(build_passage, template), 1, 4)
        else:
            body = (
                self.part("body", build_passage())
                if self.chance(0.35)
                else build_passage()
            )
        for part, probability in (
            ("meta", 0.25),
            ("sidebar", 0.1),
            ("menu", 0.05),
            ("comments", 0.15),
        ):
            body += self.boilerplate(part, True) if self.chance(probability) else ""
        return (
            header + self.part("article", body)
            if self.chance(0.1)
            else self.part("article", header + body)
        )

    def page(self) -> str:
        def sample_parts(**probabilities: float) -> str:
            return "".join(
                self.boilerplate(part)
                for part, prob in probabilities.items()
                if self.chance(prob)
            )

        title = self.words(1, 11)
        main = self.maybe(0.96 if self.name_chance else 1, lambda: self.article(title))
        main = (
            sample_parts(menu=0.15, advert=0.25)
            + main
            + sample_parts(advert=0.15, sidebar=0.2, comments=0.45, form=0.2)
        )
        main = self.part("main", main) if self.chance(0.5) else main
        columns = self.random.sample([main, sample_parts(sidebar=0.55)], 2)
        content = (
            "<table><tr><td>{}</td><td>{}</td></tr></table>"
            if self.chance(0.08)
            else "{}{}"
        )
        content = (f"<div>{content}</div>" if self.chance(0.4) else content).format(
            *columns
        )
        body = (
            sample_parts(notice=0.25, header=0.6, menu=0.6, advert=0.2)
            + content
            + sample_parts(footer=0.9, notice=0.15)
        )
        if self.chance(0.05):
            rows = (
                [self.links()],
                [self.links(), main],
                [f"{BOILERPLATE_TEXT['footer']} {self.words(1, 3)}"],
            )
            body = "<table>{}</table>".format(
                "".join(f"<tr><td>{'</td><td>'.join(row)}</td>" for row in rows)
            )
        wrappers = [
            "{}",
            "<div>{}</div>",
            '<div class="page has-sidebar">{}</div>',
            "<form>{}<input></form>",
        ]
        body = self.random.choices(wrappers, [65, 25, 5, 5])[0].format(body)
        page_title = self.random.choice(
            [title, f"{title} | {self.words(1, 2)}", self.words(1, 4)]
        )
        return f"<!DOCTYPE html><html><head><title>{page_title}</title></head><body>{body}</body></html>"


def generate_synthetic_pages(seeds: range) -> list[tuple[str, str]]:
    """Return one ``(html, main_text)`` pair per seed."""
    return [(page.html, "\n".join(page.lines)) for page in map(SyntheticPage, seeds)]


def generate_bare_pages(seeds: range) -> list[tuple[str, str]]:
    """Return two ``(html, main_text)`` pairs per seed: a single text block, and hinted boilerplate with no main text."""
    pages = []
    for page in map(SyntheticPage, seeds):
        text = page.words(1, page.random.choice([5, 60]))
        pages.append(
            (
                page.random.choice(["{}", "<p>{}</p>", "<div>{}</div>"]).format(text),
                text,
            )
        )
        pages.append(
            (
                page.boilerplate(
                    page.random.choice(["menu", "menu", *BOILERPLATE_TEXT]), True
                ),
                "",
            )
        )
    return pages


def generate_training_pages() -> list[tuple[str, str]]:
    """Return the default model's training set as ``(html, main_text)`` pairs. The output is deterministic."""
    return generate_synthetic_pages(range(N_LAYOUTS)) + generate_bare_pages(
        range(N_BARE_PAGES)
    )
