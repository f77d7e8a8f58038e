"""Parse HTML into a tree of block elements and text nodes, and extract model features for each node."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

# Tags grouped by their role in text extraction. All other tags are treated as inline.
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table td th tr ul""".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset("iframe noscript script style textarea title".split())
CONTROL_TAGS = frozenset("button input select textarea".split())
PARAGRAPH_TAGS = frozenset(
    "blockquote dd dl dt h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)

# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in tag names, classes, ids and roles, grouped by the page region they suggest.
HINT_WORDS = {
    "content": "article body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination toc toolbar",
    "header": "banner head header logo masthead topbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget",
    "notice": "alert consent cookie cookies dialog gdpr modal notice notification overlay paywall popup",
    "advert": "ad ads adsbygoogle advert advertisement advertising promo sponsor sponsored",
    "form": "form login newsletter search signup subscribe",
    "comments": "comment commentlist comments discussion feedback replies reply respond responses thread",
    "meta": "author byline meta share sharing social tags",
}
_HINT_BY_WORD = {
    word: hint for hint, words in HINT_WORDS.items() for word in words.split()
}
# Generic words combined with hint words in region names. An id containing any other word may name a topic.
LAYOUT_WORDS = frozenset(
    """a area articles bar block bottom box container inner leave left links list module news our outer page panel
    posts primary reader right secondary section site slot stories this top unit user wrap wrapper""".split()
)
# Hint words that are also common standalone section titles in articles.
SECTION_TITLES = frozenset("author discussion feedback legal responses search".split())
_BOILERPLATE_PHRASE = re.compile(
    r"©|cookie|rights reserved|subscribe|newsletter|sign up|advertis|sponsor|comment|reply"
)

# Matches a possibly truncated tag, comment or declaration. Matching takes linear time on any input.
_VALUE = r"""(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)"""
_MARKUP = re.compile(
    rf"<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=/]++|/(?!>)|=\s*+{_VALUE})*+)(/?)>?|!(?=--).*?(?:-->|\Z)|[!?/][^>]*+>?)",
    re.S,
)
_ATTRIBUTE = re.compile(rf"([^\s=/]++)(?:\s*+=\s*+({_VALUE}))?")
_RAW_TEXT_END = {tag: re.compile(rf"</{tag}[\s/>]", re.I) for tag in RAW_TEXT_TAGS}
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")

Features = tuple[str, ...]


@dataclass(slots=True)
class Node:
    """A block element or text node. Counts cover the whole subtree, and ``end`` is its exclusive end index.

    ``names`` holds the element's classes and roles, followed by its id. The id is also stored in ``anchor``.
    """

    parent: int
    tag: str
    names: str = ""
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    n_runs: int = 0
    n_controls: int = 0
    end: int = 0
    anchor: str = ""


class PageTree:
    """A parsed page with its ``title`` and its ``nodes`` in document order. Accepts any string as input."""

    def __init__(self, html: str):
        self.nodes, self.title = [Node(-1, "root")], ""
        self._block = 0
        self._unseen = False
        self._open = []
        self._n_open = Counter()
        self._pieces = []
        self._link_chars = 0
        self._boxed = set()
        self._read(
            _OVERLONG_REFERENCE.sub(
                "&#0;", html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
            )
        )
        self._end_run()
        self._add_up()

    def _read(self, html: str) -> None:
        pos = 0
        while markup := _MARKUP.search(html, pos):
            self._add_text(html[pos : markup.start()])
            (is_end_tag, tag, raw_attributes, is_self_closing), pos = (
                markup.groups(""),
                markup.end(),
            )
            tag = tag.lower()
            if tag and not is_end_tag:
                self._start_tag(tag, raw_attributes)
            if is_end_tag or is_self_closing:
                self._end_tag(tag)
            elif tag in RAW_TEXT_TAGS:
                pos = (
                    end_match.start()
                    if (end_match := _RAW_TEXT_END[tag].search(html, pos))
                    else len(html)
                )
                if tag == "title" and not self.title:
                    self.title = " ".join(unescape(html[markup.end() : pos]).split())
        self._add_text(html[pos:])

    def _start_tag(self, tag: str, raw_attributes: str) -> None:
        self.nodes[self._block].n_controls += tag in CONTROL_TAGS
        if tag in VOID_TAGS:
            if tag in ("br", "hr") and not self._unseen:
                self._end_run()
            return
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attributes)
        }
        if tag in ("html", "body") or (tag == "a" and "href" not in attributes):
            return
        if tag == "a":
            self._close("a")
        elif tag in BLOCK_TAGS and not (
            self._unseen and any(map(self._n_open.get, NON_CONTENT_TAGS))
        ):
            self._close("p")
            while self.nodes[self._block].tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close(self.nodes[self._block].tag)

        self._open.append((tag, self._block, self._unseen))
        self._n_open[tag] += 1
        names = " ".join(
            filter(None, map(attributes.get, ("class", "role", "itemprop", "id")))
        )
        if tag in BLOCK_TAGS and not self._unseen:
            self._start_block(tag, names)
            self.nodes[-1].anchor = attributes.get("id", "")
        elif not self._unseen and self._serves_as_box(tag, names):
            self._boxed.add((tag, self._n_open[tag]))
            self._start_block("div", f"{tag} {names}")
        self._unseen = self._unseen or tag in NON_CONTENT_TAGS or _is_hidden(attributes)

    def _start_block(self, tag: str, names: str) -> None:
        self._end_run()
        self.nodes.append(Node(self._block, tag, names))
        self._block = len(self.nodes) - 1

    def _serves_as_box(self, tag: str, names: str) -> bool:
        """Return whether an inline or custom element sits between blocks and has a boilerplate hint (e.g. ad or menu)."""
        if (
            not (tag in ("ins", "span") or "-" in tag)
            or self.nodes[self._block].tag in PARAGRAPH_TAGS
        ):
            return False
        return not self._pieces and any(
            hint != "content" for hint in _extract_hints(tag, names)
        )

    def _end_tag(self, tag: str) -> None:
        if tag in BLOCK_TAGS and not self._unseen:
            self._end_run()
        # An inline element's end tag does not close a block opened inside it.
        is_block = tag in BLOCK_TAGS or (tag, self._n_open[tag]) in self._boxed
        if (
            is_block
            or self._unseen
            or tag == "a"
            or (self._open and self._open[-1][0] == tag)
        ):
            self._close(tag)

    def _add_text(self, text: str) -> None:
        if text and not self._unseen and (self._pieces or not text.isspace()):
            self._pieces.append(unescape(text))
            self._link_chars += (
                len(self._pieces[-1].strip()) if self._n_open["a"] else 0
            )

    def _close(self, tag: str) -> None:
        closed_tag = None
        while self._n_open[tag] and closed_tag != tag:
            closed_tag, outer_block, self._unseen = self._open.pop()
            self._boxed.discard((closed_tag, self._n_open[closed_tag]))
            self._n_open[closed_tag] -= 1
            if outer_block != self._block:
                self._end_run()
                self._block = outer_block

    def _end_run(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.nodes.append(
                    Node(
                        self._block,
                        "text",
                        "",
                        text,
                        len(text),
                        min(self._link_chars, len(text)),
                        1,
                    )
                )
            self._pieces, self._link_chars = [], 0

    def _add_up(self) -> None:
        for index in range(len(self.nodes) - 1, 0, -1):
            node = self.nodes[index]
            node.end = node.end or index + 1
            parent = self.nodes[node.parent]
            parent.end = parent.end or node.end
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.n_runs += node.n_runs
            parent.n_controls += node.n_controls


def extract_node_features(page: PageTree) -> list[Features]:
    """Return the naming, structural and positional features of each node.

    Positions are relative to two heuristic reference nodes, either of which may be wrong: the *core*, which has
    the most non-link text in its own paragraphs, and the *lead*, which contains the headline and the text after it.
    """
    nodes = page.nodes
    hints = [_extract_hints(node.tag, node.names) for node in nodes]
    headline = _find_headline(page)
    topics = _find_topic_anchors(nodes, headline)
    for index in topics:
        hints[index] = _extract_hints(
            nodes[index].tag, nodes[index].names.removesuffix(nodes[index].anchor)
        )
    boilerplate_hints = _propagate_boilerplate_hints(nodes, hints, headline)
    core = _find_core_node(nodes, boilerplate_hints)
    lead = _find_lead_node(nodes, headline)
    sibling_counts = Counter(
        (node.parent, node.tag, node.names) for node in nodes if node.n_runs > 1
    )
    non_link_chars = nodes[0].chars - nodes[0].link_chars or 1

    def get_position(index: int, reference: int) -> str:
        if index <= reference:
            return (
                "at"
                if index == reference
                else "around" if reference < nodes[index].end else "before"
            )
        return "in" if index < nodes[reference].end else "after"

    node_features = []
    in_record = [False] * len(nodes)
    in_content = [False] * len(nodes)
    for index, node in enumerate(nodes):
        kind = (
            "text"
            if node.text
            else "paragraph" if node.tag in PARAGRAPH_TAGS else "box"
        )
        tag = f"text in {nodes[node.parent].tag}" if node.text else node.tag
        tag = (
            f"suspect {tag}" if boilerplate_hints[index] else tag
        )  # Distinguish e.g. comment sections from article sections
        core_pos = get_position(index, core)
        lead_pos, headline_pos = (
            (get_position(index, lead), get_position(index, headline))
            if headline
            else ("no", "no")
        )
        link_density_bin = -(-3 * node.link_chars // (node.chars or 1))
        is_record = (
            node.n_runs > 1
            and sibling_counts[node.parent, node.tag, node.names] > 1
            and core_pos in ("in", "after")
        )
        in_record[index] = in_record[node.parent] or is_record
        in_content[index] = in_content[node.parent] or (
            "content" in hints[index] and lead_pos != "around"
        )
        features = (
            f"tag {tag}",
            f"tag {tag}, {core_pos} core",
            f"{kind} {core_pos} core, {lead_pos} lead, {headline_pos} headline",
            f"{kind} within {boilerplate_hints[index]}",
            f"{kind} {core_pos} core, suspect {bool(boilerplate_hints[index])}, marked content {in_content[index]}",
            f"{kind} {lead_pos} lead, in record {in_record[index]}",
            f"{kind} size {min(node.chars.bit_length(), 11)}",
            f"{kind} links {link_density_bin}, runs {min(node.n_runs, 3)}",
            f"{kind} share {min((non_link_chars // (node.chars - node.link_chars or 1)).bit_length(), 6)}",
            f"{kind} controls {node.n_controls > 0}, {core_pos} core",
        )
        if hints[index]:
            features += tuple(
                f"hint {hint}{suffix}"
                for hint in hints[index]
                for suffix in ("", f", {core_pos} core")
            )
        if index in topics:
            features += (
                f"{topics[index]} on {kind}",
                f"{topics[index]}, links {link_density_bin}, {lead_pos} lead",
            )
        if (
            node.text
            and node.chars < 300
            and node.parent not in topics
            and _BOILERPLATE_PHRASE.search(node.text.lower())
        ):
            features += (f"stock phrase in {tag}, {core_pos} core",)
        node_features.append(features)
    return node_features


def _is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style", "").lower().replace(" ", "")
    # Content with hidden="until-found" is only collapsed, so treat it as visible.
    hidden_by_attribute = (
        attributes.get("hidden", "until-found").lower() != "until-found"
    )
    return (
        hidden_by_attribute
        or "display:none" in style
        or "visibility:hidden" in style.split(";")
    )


@lru_cache(maxsize=10_000)
def _extract_hints(tag: str, names: str) -> tuple[str, ...]:
    words = _split_names(f"{tag} {names}") if tag != "text" else []
    return tuple(
        sorted({_HINT_BY_WORD[word] for word in words if word in _HINT_BY_WORD})
    )


def _split_names(names: str) -> list[str]:
    return [word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", names)]


def _find_topic_anchors(nodes: list[Node], headline: int) -> dict[int, str]:
    """Return ``{node index: reason}`` for elements whose id contains a hint word but probably names a topic.

    Documentation tools generate a slug for each heading, such as ``side-effects``, and use it as the id of the heading
    or its section. A slug like ``comments`` is still treated as a page region unless more such sections follow.
    """
    anchor_words, slugs = {}, set()
    for index, node in enumerate(nodes):
        if node.anchor and index >= headline - 1:
            first_text_node = next(
                (
                    candidate
                    for candidate in nodes[index : min(node.end, index + 4)]
                    if candidate.text
                ),
                None,
            )
            if first_text_node and re.fullmatch(
                "h[1-6]", nodes[first_text_node.parent].tag
            ):
                anchor_words[index] = words = _split_names(node.anchor)
                if words and "".join(words) == "".join(
                    _split_names(first_text_node.text)
                ):
                    slugs.add(index)
            elif node.tag in ("dt", "figure", "p", "section", "table"):
                anchor_words[index] = _split_names(node.anchor)

    def is_region_name(words: list[str]) -> bool:
        return all(word in _HINT_BY_WORD or word in LAYOUT_WORDS for word in words)

    def get_sibling_key(index: int) -> tuple:
        return nodes[index].parent, nodes[index].tag

    topics = {}
    last_slugs = {
        get_sibling_key(index): index
        for index in sorted(slugs)
        if not is_region_name(anchor_words[index])
    }
    for index, words in anchor_words.items():
        if any(_HINT_BY_WORD.get(word, "content") != "content" for word in words):
            if not is_region_name(words):
                topics[index] = "slug" if index in slugs else "topic"
            elif index in slugs and (
                SECTION_TITLES.issuperset(words)
                or index < last_slugs.get(get_sibling_key(index), 0)
            ):
                topics[index] = "plain slug"
    return topics


def _propagate_boilerplate_hints(
    nodes: list[Node], hints: list[tuple[str, ...]], headline: int
) -> list[str]:
    """Return the outermost boilerplate hint on each node or its ancestors.

    Elements containing the headline or all of the page's text are treated as wrappers, and their hints are ignored.
    """
    boilerplate_hints = [""] * len(nodes)
    for index, node in enumerate(nodes[1:], 1):
        boilerplate_hints[index] = boilerplate_hints[node.parent]
        if hints[index] and not (
            boilerplate_hints[index]
            or index <= headline < node.end
            or node.chars == nodes[0].chars
        ):
            boilerplate_hints[index] = next(
                (hint for hint in hints[index] if hint != "content"), ""
            )
    return boilerplate_hints


def _find_headline(page: PageTree) -> int:
    """Return the index of the h1 or h2 that best matches the title, preferring non-links on ties, or 0 if there is none."""

    def score_heading(index: int) -> tuple:
        node = page.nodes[index]
        is_h1 = page.nodes[node.parent].tag == "h1"
        return (
            node.chars * (node.text in page.title),
            not node.link_chars,
            is_h1,
            is_h1 * node.chars,
            -index,
        )

    headings = [
        i
        for i, node in enumerate(page.nodes)
        if node.text and page.nodes[node.parent].tag in ("h1", "h2")
    ]
    return page.nodes[max(headings, key=score_heading)].parent if headings else 0


def _find_lead_node(nodes: list[Node], headline: int) -> int:
    """Return the index of the smallest element containing the headline and the first prose after it."""
    following = range(nodes[headline].end, len(nodes))
    first_prose = next(
        (
            i
            for i in following
            if nodes[i].text and nodes[i].chars - nodes[i].link_chars >= 60
        ),
        headline,
    )
    lead = max(nodes[headline].parent, 0)
    while (
        lead
        and nodes[lead].end <= first_prose
        and nodes[lead].tag not in ("article", "main")
    ):
        lead = nodes[lead].parent
    return lead


def _find_core_node(nodes: list[Node], boilerplate_hints: list[str]) -> int:
    containers = [0] * len(nodes)
    scores = Counter({0: 0})
    for index, node in enumerate(nodes[1:], 1):
        is_paragraph = node.text or node.tag in PARAGRAPH_TAGS
        is_wrapper = (
            node.n_runs == 1
            and node.tag == "div"
            and boilerplate_hints[index] == boilerplate_hints[node.parent]
        )
        containers[index] = (
            containers[node.parent] if is_paragraph or is_wrapper else index
        )
        if node.text:
            scores[containers[index]] += (node.chars - node.link_chars) * (
                0.001 if boilerplate_hints[index] else 1
            )
    return max(scores, key=scores.get)
