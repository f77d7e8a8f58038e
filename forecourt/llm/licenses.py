"""Detect license notices and statements in documents using conditional compression.

Candidate *blocks* are extracted around legal keywords. Each block is compressed with each template as
the compression dictionary: the more of the template it contains, the more bytes are saved. Templates
are then ranked by bytes saved and verified word by word, which also distinguishes similar
licenses and shows how a notice was modified.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import lru_cache, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.batches import Columns, map_batches
from forecourt.llm.license_texts import (
    ALL_RIGHTS_RESERVED,
    LICENSE_MARKERS,
    MODIFIED,
    LICENSE_NAMES,
    NOTICES,
    LICENSES_BY_TERMS,
)

# Legal keywords. A block extends at least CONTEXT_CHARS around them, or more if a template has wider keyword gaps.
KEYWORD_PATTERN = r"licen[cs]|copyright|rights|permission|redistribut|warrant|liable|damage|domain|commons|unencumbered"
ABBREVIATION_PATTERN = r"\b(?:[al]?gpl|mpl|bsd|apache|cc0|cc.by|(?:under|terms|identifier)\W+(?:mit|isc)\b)"
NON_ENGLISH_KEYWORD_PATTERN = "vorbehalten|reservados|réservés"
CONTEXT_CHARS = 400

# A license statement has one of these words shortly before the license name and is not negated.
GRANTING_WORDS = {"under", "license", "licensed", "identifier", "terms"}
LOOKBACK_WORDS = 7
# A negation applies to a name in the same sentence if only statement words, participles and adverbs separate them.
NEGATION_WORDS = {"not", "t", "never", "longer"}  # "t" is the last token of "isn't"
STATEMENT_WORDS = GRANTING_WORDS.union(
    "a and available be been by conditions of subject the to yet".split(),
    "apache gnu http licenses opensource org www".split(),  # license URL tokens
)
# Single-word license names that are also ordinary words or places.
AMBIGUOUS_NAMES = {"mit", "isc"}
# A name separated from the previous finding by only these words belongs to the same statement.
CONNECTOR_WORDS = {"or", "and", "the"}

# Words that refer to the copyright holders or the licensed work. Replacing them does not change the terms,
PARTY_WORDS = set(
    "the this copyright holder holders owner author authors contributors and or its program software file".split()
)
# unless the replacement includes one of these.
CONDITION_WORDS = set(
    "commercial noncommercial except excluding no not only provided unless without".split()
)

# Spelling variants normalized during tokenization.
CANONICAL_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "https": "http",
    "noderivs": "noderivatives",
}

_PREFILTER_PATTERN = (
    f"(?i){KEYWORD_PATTERN}|{ABBREVIATION_PATTERN}|{NON_ENGLISH_KEYWORD_PATTERN}"
)
_COMPOUND = r"(?i:(non|share|no)[-\s](commercial|alike|derivatives|derivs))\b"
_WORD = re.compile(rf"{_COMPOUND}|[^\W\d_]+?(?=v\d)|[^\W\d_]+|\d+(?:\.\d+)*")
_VERSION = re.compile(r"\d(?:\.\d+)*")
# Sentence-ending punctuation, a blank line, or a new line that starts like a license statement.
_SENTENCE_END = re.compile(r"[.!?;]\W?\s|\n[^\w\n]*+(?:\n|[A-Z][a-z]*ed\b|License\b)")
_FINDING_TYPE = """struct<license: string, terms: string, start: bigint, end: bigint, similarity: double,
    differences: array<string>>"""
_TERMS_BY_LICENSE = {
    identifier: terms
    for terms, identifiers in LICENSES_BY_TERMS.items()
    for identifier in identifiers
}


class LicenseTemplate(NamedTuple):
    """A license notice to fuzzy-match or, if ``is_name`` is set, a license name to match exactly.

    A name only matches within a statement that grants the license, unless ``stands_alone`` is set.
    """

    license: str
    text: str
    is_name: bool = False
    stands_alone: bool = False


class _Word(NamedTuple):
    text: str
    start: int
    end: int
    opens_sentence: bool


class _Match(NamedTuple):
    n_agreeing: int
    first: int
    end: int
    similarity: float
    differences: list[str]
    license: str
    terms: str | None


TEMPLATES = (
    *(LicenseTemplate(identifier, text) for identifier, text in NOTICES.items()),
    *(
        LicenseTemplate(identifier, name, is_name=True)
        for identifier, name in LICENSE_NAMES.items()
    ),
    *(
        LicenseTemplate(name, name, is_name=True)
        for group in LICENSES_BY_TERMS.values()
        for name in group
        if name != ALL_RIGHTS_RESERVED
    ),
    *(
        LicenseTemplate(identifier, marker, is_name=True, stands_alone=True)
        for identifier, marker in LICENSE_MARKERS
    ),
)


def license_report(
    docs_df: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Return ``(doc_id, license, terms, licenses, reworded, findings)`` for each input row.

    ``findings`` lists each detected license in text order, with its terms, code point offsets, similarity
    to the template and word-level diff. Matching ignores case and punctuation. A notice gets the terms
    ``modified`` if it differs in more than spelling and the names of the copyright holders and the work.
    ``license`` is the first license with the most restrictive ``terms``; "all rights reserved" applies only
    if no license is granted. Ties between templates are broken by template order.

    Null or empty text yields no findings and a null license, like any text with no match. Long text is
    never truncated. Rows are processed independently and are not deduplicated. Other columns are ignored,
    and an empty input produces an empty report.
    """
    input_df = docs_df.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    )
    scan_fn = partial(_scan_batch, tuple(templates), min_similarity)
    findings_df = map_batches(
        input_df, scan_fn, f"doc_id bigint, findings array<{_FINDING_TYPE}>"
    )

    granted_expr = (
        f"filter(findings, finding -> finding.license <> '{ALL_RIGHTS_RESERVED}')"
    )
    priority_exprs = [
        f"filter({granted_expr}, finding -> finding.terms = '{terms}')"
        for terms in reversed(LICENSES_BY_TERMS)
    ]
    strictest_expr = f"coalesce({', '.join(f'get({expr}, 0)' for expr in [*priority_exprs, granted_expr, 'findings'])})"
    return findings_df.selectExpr("*", f"{strictest_expr} AS deciding").selectExpr(
        "doc_id",
        "deciding.license",
        "deciding.terms",
        "array_distinct(findings.license) AS licenses",
        "exists(findings, finding -> finding.similarity < 1) AS reworded",
        "findings",
    )


class LicenseScanner:
    """Matches text against license templates, using each template as a raw compression dictionary."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_similarity: float):
        self.min_similarity = min_similarity
        self.wordings = {
            template: [word.text for word in _tokenize(template.text)]
            for template in templates
        }
        self.plain = _build_compressor(None)
        self.primed = {
            template: _build_compressor(
                f"licensed under the {' '.join(words)} "
                if template.is_name
                else " ".join(words)
            )
            for template, words in self.wordings.items()
        }
        # Templates with no legal keyword fall back to their longest word. Ambiguous names rely on a granting word.
        fallback_texts = [
            text
            for _, text, *_ in templates
            if not re.search(_PREFILTER_PATTERN, text)
            and text.lower() not in AMBIGUOUS_NAMES
        ]
        self.cue = "|".join(
            [
                _PREFILTER_PATTERN,
                *(max(re.findall(r"\w+", text), key=len) for text in fallback_texts),
            ]
        )
        keyword_offsets = (
            [0, *(match.start() for match in re.finditer(self.cue, text)), len(text)]
            for _, text, *_ in templates
        )
        max_gap = max(
            (
                end - start
                for offsets in keyword_offsets
                for start, end in pairwise(offsets)
            ),
            default=0,
        )
        self.context_chars = max(CONTEXT_CHARS, 3 * max_gap // 2)
        self.overlap_words = (
            int(max(map(len, self.wordings.values()), default=0) / min_similarity)
            + 2 * LOOKBACK_WORDS
        )

    def scan(self, text: str) -> list[dict]:
        """Return the findings in ``text``. The words before and after each match are rescanned as new blocks."""
        findings = []
        blocks = [(block, False) for block in self._candidate_blocks(text)]
        while blocks:
            block, after_finding = blocks.pop()
            if block and (match := self._best_match(block, after_finding)):
                findings.append(
                    match._asdict()
                    | {
                        "start": block[match.first].start,
                        "end": block[match.end - 1].end,
                    }
                )
                blocks += (block[: match.first], after_finding), (
                    block[match.end :],
                    True,
                )
        return _drop_overlapping_findings(findings)

    def rank(self, words: list[str]) -> list[tuple[int, LicenseTemplate]]:
        """Return ``(bytes_saved, template)`` pairs for a block, in descending order of bytes saved."""
        block = f" {' '.join(words)} ".encode()
        baseline_size = len(self.plain.compress(block))
        savings = [
            (baseline_size - len(compressor.compress(block)), template)
            for template, compressor in self.primed.items()
        ]
        return sorted(savings, key=lambda pair: -pair[0])

    def _candidate_blocks(self, text: str) -> Iterator[list[_Word]]:
        """Yield blocks around keyword matches. Long spans are split with an overlap longer than any license match."""
        spans: list[list[int]] = []
        for match in re.finditer(self.cue, text):
            if not spans or match.start() - self.context_chars > spans[-1][1]:
                spans.append([max(match.start() - self.context_chars, 0), 0])
            spans[-1][1] = match.end() + self.context_chars
        for start, end in spans:
            words = _tokenize(text, start, end)
            stride = 2 * self.overlap_words
            for offset in range(0, max(len(words) - stride, 1), stride):
                yield words[offset : offset + 2 * stride]

    def _best_match(self, block: list[_Word], after_finding: bool) -> _Match | None:
        """Return the best match among the first confirmed template and those saving at least half as many bytes.

        Savings are too small to rank short names reliably, so names that start with the same word as a
        confirmed match are also checked.
        """
        words = [word.text for word in block]
        matches = []
        min_bytes_saved = None
        for bytes_saved, template in self.rank(words):
            if matches and bytes_saved < min_bytes_saved:
                if not (
                    template.is_name
                    and any(
                        words[m.first] == self.wordings[template][0] for m in matches
                    )
                ):
                    continue
            if template.is_name:
                match = self._confirm_name(template, block, words, after_finding)
            else:
                match = self._confirm_notice(template, words)
            if match:
                min_bytes_saved = min_bytes_saved if matches else bytes_saved // 2
                matches.append(match)
        return max(matches, key=lambda match: match.n_agreeing, default=None)

    def _confirm_name(
        self,
        template: LicenseTemplate,
        block: list[_Word],
        words: list[str],
        after_finding: bool,
    ) -> _Match | None:
        """Match a license name in the block. ``after_finding`` is true if the block directly follows a finding."""
        template_words = self.wordings[template]
        if template_words[0] not in words:
            return None
        variants = (
            [template_words, [*template_words[:-1], "license", template_words[-1]]]
            if template_words[-1][0].isdigit()
            else [template_words]
        )
        for start in (i for i, word in enumerate(words) if word == template_words[0]):
            name = next(
                (
                    variant
                    for variant in variants
                    if words[start : start + len(variant)] == variant
                ),
                None,
            )
            if not name or _is_negated(block, start):
                continue
            end, preceding = (
                start + len(name),
                words[max(start - LOOKBACK_WORDS, 0) : start],
            )
            if template.license.endswith("-License") and _VERSION.fullmatch(
                "".join(words[end : end + 1])
            ):
                continue  # an unknown version may be less permissive than the known ones
            if len(name) == 1:
                # Single-word names are prone to false positives, so require an adjacent granting word.
                preceding = [
                    word
                    for word in preceding
                    if name[0] in AMBIGUOUS_NAMES or word not in ("gnu", "of", "the")
                ][-1:]
            is_granted = GRANTING_WORDS.intersection(preceding)
            is_listed = (
                after_finding
                and start > 0
                and CONNECTOR_WORDS.issuperset(words[:start])
            )
            if (
                template.stands_alone
                or is_granted
                or is_listed
                or _completes_statement(name, words[end : end + 1])
            ):
                return _Match(
                    len(name),
                    start,
                    end,
                    1.0,
                    [],
                    template.license,
                    _TERMS_BY_LICENSE.get(template.license),
                )
        return None

    def _confirm_notice(
        self, template: LicenseTemplate, words: list[str]
    ) -> _Match | None:
        template_words = self.wordings[template]
        word_set = set(words)
        if sum(word in word_set for word in template_words) < self.min_similarity * len(
            template_words
        ):
            return None
        runs = SequenceMatcher(
            None, template_words, words, autojunk=False
        ).get_matching_blocks()
        if not (
            anchors := [run for run in runs if run.size >= min(3, len(template_words))]
        ):
            return None
        start = anchors[0].b
        end = anchors[-1].b + anchors[-1].size
        span_words = words[start:end]
        opcodes = SequenceMatcher(
            None, template_words, span_words, autojunk=False
        ).get_opcodes()
        n_equal = sum(a_end - a for tag, a, a_end, _, _ in opcodes if tag == "equal")
        changes = [
            (template_words[a:a_end], span_words[b:b_end])
            for tag, a, a_end, b, b_end in opcodes
            if tag != "equal"
        ]
        differences = [
            f"{' '.join(old)} -> {' '.join(new)}".strip() for old, new in changes
        ]
        terms = (
            _TERMS_BY_LICENSE.get(template.license)
            if all(_is_cosmetic_change(*change) for change in changes)
            else MODIFIED
        )
        max_len = max(len(template_words), len(span_words))
        match = _Match(
            2 * n_equal - max_len,
            start,
            end,
            n_equal / max_len,
            differences,
            template.license,
            terms,
        )
        return match if match.similarity >= self.min_similarity else None


def _is_negated(block: list[_Word], name_index: int) -> bool:
    for i in range(name_index, 0, -1):
        word = block[i - 1].text
        if block[i].opens_sentence:
            return False
        if word in NEGATION_WORDS or not (
            word in STATEMENT_WORDS or word.endswith(("ed", "ly")) and word != "only"
        ):
            return word in NEGATION_WORDS
    return False


def _is_cosmetic_change(old: list[str], new: list[str]) -> bool:
    """Return whether a change is a typo or only names the copyright holders or the work."""
    if CONDITION_WORDS.intersection(new):
        return False
    if PARTY_WORDS.issuperset(old or new):
        return True
    return (
        len(old) == len(new)
        and SequenceMatcher(None, " ".join(old), " ".join(new)).ratio() >= 0.85
    )


def _completes_statement(name: list[str], following: list[str]) -> bool:
    """Return whether the next word completes a license statement, e.g. "MIT licensed" or "MIT License. Copyright"."""
    return following == ["licensed"] or (
        following == ["copyright"] and name[-1] == "license"
    )


def _build_compressor(dictionary: str | None) -> zstandard.ZstdCompressor:
    dict_data = dictionary and zstandard.ZstdCompressionDict(
        dictionary.encode(), zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(level=5, dict_data=dict_data)


def _tokenize(text: str, start: int = 0, end: int | None = None) -> list[_Word]:
    """Split text into normalized words and numbers with offsets. "v3", "version 3" and "3.0" all become "3"."""
    words = []
    for match in _WORD.finditer(text, start, end or len(text)):
        word = ("".join(match.groups("")) or match[0]).lower()
        if word not in ("v", "version"):
            gap = text[start : match.start()]
            opens_sentence = gap != " " and bool(_SENTENCE_END.search(gap + match[0]))
            words.append(
                _Word(
                    CANONICAL_SPELLINGS.get(word, word).removesuffix(".0"),
                    *match.span(),
                    opens_sentence,
                )
            )
        start = match.end()
    return words


def _drop_overlapping_findings(findings: list[dict]) -> list[dict]:
    deduplicated: list[dict] = []
    for finding in sorted(findings, key=lambda finding: finding["start"]):
        if not deduplicated or finding["start"] >= deduplicated[-1]["end"]:
            deduplicated.append(finding)
        elif finding["n_agreeing"] > deduplicated[-1]["n_agreeing"]:
            deduplicated[-1] = finding
    return deduplicated


_get_scanner = lru_cache(maxsize=1)(LicenseScanner)


def _scan_batch(
    templates: tuple[LicenseTemplate, ...], min_similarity: float, batch: pa.RecordBatch
) -> Columns:
    scanner = _get_scanner(templates, min_similarity)
    findings = [[]] * len(batch)
    for row in np.flatnonzero(
        pc.match_substring_regex(batch["text"], scanner.cue).fill_null(False)
    ).tolist():
        findings[row] = scanner.scan(batch["text"][row].as_py())
    return {"doc_id": batch["doc_id"], "findings": findings}
