"""Tests for license detection on published notices, modified notices and license statements."""

import random
import re
import textwrap

import pytest

from forecourt.llm.license_texts import (
    ALL_RIGHTS_RESERVED,
    LICENSE_MARKERS,
    LICENSE_NAMES,
    NOTICES,
)
from forecourt.llm.licenses import (
    TEMPLATES,
    LicenseScanner,
    LicenseTemplate,
    license_report,
)
from forecourt.llm.queries import document_licenses
from tests.llm.support import collect_by_id, documents, prose
from tests.support import tuples

SCANNER = LicenseScanner(TEMPLATES, 0.8)
LICENSE_STATEMENTS = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
}


def licenses(text):
    return [
        finding["license"]
        for finding in SCANNER.scan(f"{prose(150, 1)}\n{text}\n{prose(150, 2)}")
    ]


@pytest.mark.parametrize("identifier", NOTICES)
def test_identifies_notice_regardless_of_formatting(identifier):
    commented = textwrap.indent(
        textwrap.fill(NOTICES[identifier].upper(), 50, break_long_words=False), " * "
    )
    (finding,) = SCANNER.scan(f"{prose(150, 1)}\n{commented}\n{prose(150, 2)}")
    assert (finding["license"], finding["similarity"], finding["differences"]) == (
        identifier,
        1,
        [],
    )


@pytest.mark.parametrize("identifier", NOTICES)
def test_notice_compresses_best_with_its_own_dictionary(identifier):
    template = next(
        template for template in TEMPLATES if template.license == identifier
    )
    ranking = SCANNER.rank([*prose(40, 1).split(), *SCANNER.wordings[template]])
    assert (ranking[0][0], template) in ranking


def test_detects_license_names_and_spdx_identifiers_in_statements():
    for identifier, name in LICENSE_NAMES.items():
        assert licenses(f"Made available under the terms of the {name}.") == [
            identifier
        ]
        assert licenses(f"SPDX-License-Identifier: {identifier}") == [identifier]
    assert licenses(
        "Distributed under GPLv2; the fonts are under the MIT Licence."
    ) == ["GPL-2.0", "MIT"]


def test_detects_standalone_license_markers():
    assert [licenses(marker) for _, marker in LICENSE_MARKERS] == [
        [identifier] for identifier, _ in LICENSE_MARKERS
    ]


@pytest.mark.parametrize(
    ("text", "stated"),
    [
        ("This code is MIT licensed.", ["MIT"]),
        ("MIT License\n\nCopyright (c) 2020", ["MIT"]),
        ("SPDX-License-Identifier: Apache-2.0 OR MIT", ["Apache-2.0", "MIT"]),
        ("SPDX-License-Identifier: ISC OR GPL-2.0 OR MIT", ["ISC", "GPL-2.0", "MIT"]),
        ("Distributed under the 3-clause BSD license.", ["BSD-3-Clause"]),
        ("Photo: a reader (CC BY-NC 2.0)", ["CC-BY-NC-2.0"]),
        (
            "See https://creativecommons.org/licenses/by-nc-nd/4.0/deed.fr",
            ["CC-BY-NC-ND-4.0"],
        ),
        (
            "Available under the Creative Commons Attribution-Share Alike 3.0 license.",
            ["CC-BY-SA-3.0"],
        ),
        (
            "Licensed under Creative Commons Attribution Non-Commercial No Derivs 2.5.",
            ["CC-BY-NC-ND-2.5"],
        ),
        ("TOUS DROITS RÉSERVÉS", [ALL_RIGHTS_RESERVED]),
        ("DO NOT EDIT.\nSPDX-License-Identifier: AGPL-3.0", ["AGPL-3.0"]),
        ("# Not maintained\n# License: AGPL-3.0", ["AGPL-3.0"]),
        ("Do not remove this header. SPDX-License-Identifier: GPL-3.0", ["GPL-3.0"]),
        ("Not for resale. Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
        ("Batteries not included. Licensed under CC BY-NC.", ["CC-BY-NC"]),
        ("Do not use it except under the GPL.", ["GPL"]),
        ("Licensed under the GNU General Public License.", ["GPL"]),
        ("Released under the GPL.", ["GPL"]),
        ("Released under the BSD license.", ["BSD-License"]),
        ("Released under the GNU LGPL v2.0.", ["LGPL"]),
        ("Released under the GPL license v3.", ["GPL-3.0"]),
        (
            "available under the Creative Commons Attribution-ShareAlike License 4.0",
            ["CC-BY-SA-4.0"],
        ),
    ],
)
def test_detects_common_license_statements(text, stated):
    assert licenses(text) == stated


def test_ignores_mentions_negations_and_unsupported_versions():
    for text in [
        "She lost her driving license while at MIT.",
        "People argue whether the MIT License is too short.",
        "This file is not released under the MIT License.",
        "This file is not\n * currently available under the\n * GNU General Public License, version 3.",
        "Licensed under the Apache License, Version 1.1.",
        "It isn't released under the GPL.",
        "Check each license before you mix in GPL code.",
        "All rights and duties are reserved.",
        "Put me on cc by 4 tomorrow.",
        "The photos are no longer CC BY-NC 4.0.",
        "Ein Foto mit Copyright.",
    ]:
        assert licenses(text) == []


def test_reports_differences_and_offsets_for_modified_notice():
    notice = (
        NOTICES["MIT"]
        .strip()
        .replace("free of charge", "for a fee")
        .replace(" sublicense,", "")
    )
    (finding,) = SCANNER.scan(f"é🚗 {notice}")
    assert finding["differences"] == ["free of charge -> for a fee", "sublicense ->"]
    assert (finding["license"], finding["start"], finding["end"]) == (
        "MIT",
        3,
        len(notice) + 2,
    )


def test_classifies_changed_grant_as_modified(spark):
    changes = [
        ("without restriction", "for non-commercial purposes only", "modified"),
        ("modify, merge, ", "", "modified"),
        (
            "The above copyright",
            "It must be used for good. The above copyright",
            "modified",
        ),
        ("AUTHORS OR\nCOPYRIGHT HOLDERS", "QUAY FERRY COMPANY", "permissive"),
        ("MERCHANTABILITY", "MERCHANTIBILITY", "permissive"),
    ]
    texts = [
        f"Released under the GPL or: {NOTICES['MIT'].replace(old, new)}"
        for old, new, _ in changes
    ]
    report = collect_by_id(license_report(documents(spark, enumerate(texts))))
    assert [report[n]["findings"][1]["terms"] for n in range(len(texts))] == [
        terms for *_, terms in changes
    ]
    assert [(report[n]["license"], report[n]["terms"]) for n in (0, 4)] == [
        ("MIT", "modified"),
        ("GPL", "copyleft"),
    ]


def test_matches_long_templates_and_templates_without_legal_keywords():
    long_text = f"This license {prose(4_300, 'long')}"
    plain_text = prose(30, "plain")
    scanner = LicenseScanner(
        [
            *TEMPLATES,
            LicenseTemplate("Long", long_text),
            LicenseTemplate("Plain", plain_text),
        ],
        0.8,
    )
    text = f"{prose(9_000, 1)} {long_text.replace(long_text[20_000:20_030], ' ')} {prose(9_000, 2)} {plain_text}"
    assert len(long_text) > 30_000
    assert [
        (finding["license"], finding["terms"]) for finding in scanner.scan(text)
    ] == [("Long", "modified"), ("Plain", None)]


def test_scan_matches_brute_force():
    def brute_force_scan(text):
        normalized = (
            text.lower()
            .replace("https", "http")
            .replace("non-commercial", "noncommercial")
        )
        words = [
            word.removesuffix(".0")
            for word in re.findall(r"[^\W\d_]+|\d+(?:\.\d+)*", normalized)
        ]
        words, detected, pos = (
            [word for word in words if word not in ("v", "version")],
            [],
            0,
        )
        while pos < len(words):
            is_granted = words[pos - 1] == "under" and words[pos - 3] != "not"
            matches = [
                (len(template_words), template.license)
                for template, template_words in SCANNER.wordings.items()
                if template_words[0] == words[pos]
                and words[pos : pos + len(template_words)] == template_words
                if is_granted
                or not template.is_name
                or template.stands_alone
                and words[pos - 1] != "under"
            ]
            length, license = max(matches, default=(1, None))
            detected, pos = [*detected, license], pos + length
        return list(filter(None, detected))

    rng = random.Random(2)
    for _ in range(150):
        prefixes = {
            True: ["Offered under ", "It is not offered under ", "We spoke of "],
            False: [""],
        }
        snippets = [
            rng.choice(prefixes[template.is_name]) + template.text
            for template in rng.sample(TEMPLATES, 4)
        ]
        text = " ".join(
            f"{snippet}. {prose(rng.choice([8, 30, 200]), snippet)}."
            for snippet in snippets
        )
        assert [
            finding["license"] for finding in SCANNER.scan(text)
        ] == brute_force_scan(text)


def test_reports_each_consecutive_notice_once():
    identifiers = [
        "MIT",
        "BSD-3-Clause",
        "MIT",
        "GPL-2.0",
        "BSD-2-Clause",
        "Apache-2.0",
        "GPL-3.0",
        "ISC",
    ] * 4
    assert licenses("\n".join(map(NOTICES.get, identifiers))) == identifiers


def test_detects_licenses_in_sample_documents(spark, data_dir, sample_texts):
    for doc_id, row in collect_by_id(document_licenses(spark, data_dir)).items():
        normalized = "".join(filter(str.isalnum, sample_texts[doc_id].lower()))
        expected = {
            name
            for line, name in LICENSE_STATEMENTS.items()
            if "".join(filter(str.isalnum, line.lower())) in normalized
        }
        assert set(row["licenses"]) == expected


def test_edge_case_rows_and_license_precedence(spark):
    statements = list(LICENSE_STATEMENTS)
    rows = [
        (None, statements[1]),
        (1, None),
        (2, ""),
        (3, " ".join(statements)),
        (3, " ".join(statements)),
    ]
    docs = documents(
        spark, [*rows, (4, f"{statements[1]} {prose(300_000, 1)} {statements[3]}")]
    )
    assert tuples(license_report(docs), "doc_id", "license", "terms") == [
        (None, ALL_RIGHTS_RESERVED, "proprietary"),
        (1, None, None),
        (2, None, None),
        *[(3, "CC-BY-NC-4.0", "non_commercial")] * 2,
        (4, "MIT", "permissive"),
    ]


def test_empty_table(spark):
    assert tuples(license_report(documents(spark, []))) == []
