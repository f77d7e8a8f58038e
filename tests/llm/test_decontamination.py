"""Test that variants of a benchmark item are detected if and only if they preserve the question."""

import random
import re

import pyarrow.parquet as pq
import pytest

from forecourt.llm import decontamination
from forecourt.llm.benchmark_index import MatchPolicy, assign_item_classes
from forecourt.llm.decontamination import contamination_report, decontaminate
from forecourt.llm.queries import benchmark_contamination, read_benchmark
from forecourt.llm.templates import with_template
from tests.llm.support import collect_by_id, documents, prose
from tests.support import create_df, recorded_plans, settings, tuples

# Synthetic benchmark questions.
QUESTION_TEMPLATE = (
    "{0} drives {1} {2} to visit {3} and then goes on for another {4} {5} to the lake with {6}. "
    "If {7} turns back after {8} {9}, how much farther than {10} does {11} travel?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ann", 120, "km", "Omar", 35, "km", "Omar", "Omar", 10, "km", "Omar", "Ann"
)
SHORT_QUESTION = "Name the largest known prime gap"
NUMERIC_QUESTION = "sum up 3 14 15 92 65 35 89 79 32 38 46 26 43 38 32 79"
TRAIN_SPEED_TEMPLATE = "A train travels {} km in {}. What is its average speed?"
BUS_FARE_TEMPLATE = "The {} bus goes at {} and costs {} a ride. Is that cheap?"
APPLES_TEMPLATE = "{0} has {2} and {1} has 7 more. If {0} gives {1} them all, what has {0} left to eat?"


def benchmark(spark, *items):
    return create_df(spark, "item_id bigint, text string", items).selectExpr(
        "*", "1 AS hash", "2 AS tokens"
    )


@pytest.fixture
def joined_rows(monkeypatch):
    """Record the number of candidate window pairs evaluated in each run."""
    pair_counts = []
    original_occurrences = decontamination._occurrences

    def spy_occurrences(pairs_df, max_gap):
        pair_counts.append(pairs_df.count())
        return original_occurrences(pairs_df, max_gap)

    monkeypatch.setattr(decontamination, "_occurrences", spy_occurrences)
    return pair_counts


def test_templates_have_typed_slots(spark):
    texts_df = create_df(
        spark,
        "text string",
        [("If Zoë pays $1,250.5 for 3 kg, what's the second DNA test? 五个",)],
    )
    assert tuples(with_template(texts_df), "template") == [
        (
            "if <name> pays <unit> <num> for <num> <unit> what s the second dna test 五 个".split(),
        )
    ]


@pytest.mark.parametrize("max_broadcast", ["10m", "-1"])
def test_flags_only_variants_that_preserve_the_question(
    spark, as_if_large, max_broadcast
):
    contaminated_cases = {
        "verbatim": ORIGINAL_QUESTION,
        "upper case": ORIGINAL_QUESTION.upper(),
        "lower case, other spacing": ORIGINAL_QUESTION.lower()
        .replace(" ", " \n")
        .replace(",", ""),
        "other values": QUESTION_TEMPLATE.format(
            "Bo", 7.5, "miles", "Li", "two", "miles", "Li", "Li", 1, "miles", "Li", "Bo"
        ),
        "a word put in": ORIGINAL_QUESTION.replace("the lake", "the big lake"),
        "half of it": ORIGINAL_QUESTION[: len(ORIGINAL_QUESTION) // 2],
        "short item": f"{SHORT_QUESTION}!",
        "figures": NUMERIC_QUESTION,
        "title case": ORIGINAL_QUESTION.title(),
        "one, spelled out": TRAIN_SPEED_TEMPLATE.format(120, "one hour"),
        "a number of two words": TRAIN_SPEED_TEMPLATE.format("twenty-five", "2 hours"),
        "a number with a space": TRAIN_SPEED_TEMPLATE.format("1 500", "2 hours"),
        "a rate and a price": BUS_FARE_TEMPLATE.format(
            "5th", "40 miles per hour", "nine dollars"
        ),
        "inner capitals": APPLES_TEMPLATE.format("DeShawn", "McKenzie", "5 apples"),
        "other names in lower case": APPLES_TEMPLATE.format(
            "bob", "lena", "5 apples"
        ).lower(),
        "longer names and a singular": APPLES_TEMPLATE.format(
            "Mary Ann", "Bo", "1 apple"
        ),
        "another name at the end": "What is the oldest bridge in New Quay?",
    }
    clean_cases = {
        "slots mixed up": QUESTION_TEMPLATE.format(
            "Bo", 7, "miles", "Li", 2, "kg", "Eva", "Bo", 1, "hours", "Max", "Ida"
        ),
        "a phrase of it": "and then goes on for another 35 km to the",
        "other figures": "sum up " + " ".join(map(str, range(100, 130))),
        "another verb": SHORT_QUESTION.replace("Name", "about"),
        "little but a name": "who is Tom Reed",
        "too short an item": "yes or no",
    }
    cases = [*contaminated_cases.items(), *clean_cases.items()]
    docs_df = documents(
        spark,
        (
            (n, f"{prose(30, n)} {text} {prose(30, -n)}")
            for n, (_, text) in enumerate(cases)
        ),
    )
    questions = [
        TRAIN_SPEED_TEMPLATE.format(120, "2 hours"),
        APPLES_TEMPLATE.format("Tom", "Sara", "5 apples"),
        "Who is Ada Quill?",
    ]
    questions += [
        BUS_FARE_TEMPLATE.format("third", "60 km/h", "$2"),
        "What is the oldest bridge in Fez?",
    ]
    items_df = benchmark(
        spark,
        *enumerate(
            [
                ORIGINAL_QUESTION,
                SHORT_QUESTION,
                NUMERIC_QUESTION,
                "Yes or no?",
                *questions,
            ]
        ),
    )
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": max_broadcast}
    ), recorded_plans() as plans:
        report = collect_by_id(contamination_report(docs_df, items_df))
    assert [
        name for n, (name, _) in enumerate(cases) if report[n]["contaminated"]
    ] == list(contaminated_cases)
    assert (
        report[0]["changed_slots"],
        report[3]["changed_slots"],
        report[3]["item_ids"],
    ) == (0, 12, [0])
    assert report[len(contaminated_cases) - 1]["changed_slots"] == 1
    assert [report[n]["short_item_ids"] for n in range(len(cases))] == [[]] * (
        len(cases) - 1
    ) + [[3]]
    assert plans and not any(
        node in plan for plan in plans for node in ("Python", "Pandas", "InArrow")
    )


def test_matches_when_pronouns_change_with_the_name(spark):
    question = "Ann gives 4 of her 9 pears to her aunt before she eats 2. How many has she left?"
    variant = "Tom gives 3 of his 12 pears to his aunt before he eats 5. How many has he left?"
    report_df = contamination_report(
        documents(spark, [(1, variant)]), benchmark(spark, (7, question))
    )
    assert tuples(report_df, "item_ids", "matched_tokens", "changed_slots") == [
        ([7], 19, 4)
    ]


def test_reports_all_items_in_a_document_regardless_of_gap(spark):
    texts = [
        f"{ORIGINAL_QUESTION} {prose(gap, gap)} {SHORT_QUESTION} {prose(gap, -gap)} {ORIGINAL_QUESTION}"
        for gap in (0, 5, 500)
    ]
    report_df = contamination_report(
        documents(spark, enumerate(texts)),
        benchmark(spark, (1, ORIGINAL_QUESTION), (2, SHORT_QUESTION)),
    )
    assert tuples(report_df, "item_ids") == [([1, 2],)] * 3


@pytest.mark.parametrize(
    ("phrase_words", "n_items", "n_pairs"), [(12, 0, 0), (14, 200, 7 * 200)]
)
def test_common_phrase_is_evaluated_once_across_documents(
    spark, joined_rows, phrase_words, n_items, n_pairs
):
    phrase = prose(phrase_words, "phrase")
    items_df = benchmark(
        spark, *((n, f"{phrase} {prose(20, f'item {n}')}") for n in range(200))
    )
    docs_df = documents(
        spark,
        ((n, f"{prose(n % 40, n)} {phrase} {prose(10, -n - 1)}") for n in range(300)),
    )
    assert (
        tuples(contamination_report(docs_df, items_df), "n_items") == [(n_items,)] * 300
    )
    assert joined_rows == [n_pairs]


def test_items_with_a_shared_prefix_join_only_to_their_own_copies(spark, joined_rows):
    items = {n: f"{prose(10, 'phrase')} {prose(4, f'item {n}')}" for n in range(200)}
    report_df = contamination_report(
        documents(spark, items.items()), benchmark(spark, *items.items())
    )
    assert tuples(report_df, "doc_id", "item_ids", "matched_tokens") == [
        (n, [n], 14) for n in items
    ]
    assert joined_rows == [7 * 200]


def test_join_size_scales_linearly_for_a_shared_template(spark, joined_rows):
    def make_question(n):
        return APPLES_TEMPLATE.format(
            f"X{prose(1, n)}", f"Y{prose(1, -n)}", f"{n + 10} apples"
        )

    for size in (100, 200):
        items_df = benchmark(spark, *((n, make_question(n)) for n in range(size)))
        docs_df = documents(
            spark, ((n, make_question(n)) for n in range(size // 2, size + size // 2))
        )
        assert tuples(
            contamination_report(docs_df, items_df),
            "doc_id",
            "n_items",
            "item_ids",
            "changed_slots",
        ) == [
            (n, size, [n], 0) if n < size else (n, size, [0], 6)
            for n in range(size // 2, size + size // 2)
        ]
    assert joined_rows[1] <= 2 * joined_rows[0] < 200 * 100
    assert assign_item_classes(items_df).select("class").distinct().count() == 1


def test_random_slot_values_agree_with_backreference_regex(spark):
    slot_values = {
        "N": ["Tom", "DeShawn", "McKenzie", "Mary Ann", "Jean Luc Picard", "Zoë"],
        "Q": [
            "3",
            "7.5",
            "1 500",
            "twenty-five",
            "one",
            "2 million",
            "one hundred and six",
            "3/4",
        ],
        "U": ["km", "miles", "hour", "kg"],
    }
    rng = random.Random(4)
    slot_pattern = re.compile(r"\{(\w)(\w)\}")

    def make_template(n):
        slots = rng.choices(["{Na}", "{Nb}", "{Qa}", "{Qb} {Ua}"], k=6)
        return "if " + " ".join(
            f"{slot} {prose(rng.randint(3, 6), (n, position))}"
            for position, slot in enumerate(slots)
        )

    def fill_template(template, noise_rate):
        bindings = {
            slot_type: dict(zip("ab", rng.sample(candidates, 2)))
            for slot_type, candidates in slot_values.items()
        }
        return slot_pattern.sub(
            lambda m: (
                rng.choice(slot_values[m[1]])
                if rng.random() < noise_rate
                else bindings[m[1]][m[2]]
            ),
            template,
        )

    def matches_template(text, template):
        seen = set()

        def slot_to_regex(slot_match):
            name = slot_match[1] + slot_match[2]
            is_new = slot_match[0] not in seen
            seen.add(slot_match[0])
            return (
                f"(?P<{name}>{'|'.join(map(re.escape, slot_values[slot_match[1]]))})"
                if is_new
                else f"(?P={name})"
            )

        match = re.search(
            slot_pattern.sub(slot_to_regex, template), text, re.IGNORECASE
        )
        return bool(match) and match.groupdict().get("Na", 0) != match.groupdict().get(
            "Nb", 1
        )

    templates = list(map(make_template, range(8)))
    texts = []
    for n in range(300):
        variant = fill_template(rng.choice(templates), rng.choice([0, 0.3]))
        variant = variant[:-1] if n % 10 == 0 else variant
        texts.append(
            rng.choice([str, str.lower, str.upper, str.title])(
                f"{prose(n % 7, n)} {variant} {prose(3, -n)}"
            )
        )
    exact_policy = MatchPolicy(min_tokens=99, min_share=1, min_consistency=1)
    items_df = benchmark(
        spark,
        *((n, fill_template(template, 0)) for n, template in enumerate(templates)),
    )
    expected = [
        (
            n,
            [
                item_id
                for item_id, template in enumerate(templates)
                if matches_template(text, template)
            ],
        )
        for n, text in enumerate(texts)
    ]
    assert 100 < sum(bool(item_ids) for _, item_ids in expected) < 250
    report_df = contamination_report(
        documents(spark, enumerate(texts)), items_df, exact_policy
    )
    assert tuples(report_df, "doc_id", "item_ids") == expected


def test_detects_sample_items_in_title_case(spark, data_dir):
    items_df = read_benchmark(spark, data_dir)
    report_df = contamination_report(
        items_df.selectExpr("item_id AS doc_id", "initcap(text) AS text"), items_df
    )
    assert all(
        item_ids == [doc_id]
        for doc_id, item_ids in tuples(report_df, "doc_id", "item_ids")
    )


def test_flags_exactly_the_sample_documents_containing_an_item(
    spark, data_dir, sample_texts
):
    items = pq.read_table(f"{data_dir}/benchmark.parquet").to_pylist()
    expected = {
        n: [i["item_id"] for i in items if i["text"].lower() in text.lower()]
        for n, text in sample_texts.items()
    }
    assert any(expected.values())
    assert {
        n: row["item_ids"]
        for n, row in collect_by_id(benchmark_contamination(spark, data_dir)).items()
    } == expected


def test_handles_null_empty_duplicate_and_long_inputs(spark):
    long_text = f"{prose(200_000, 1)} {ORIGINAL_QUESTION} {'x' * 100_000}"
    rows = [
        (None, ORIGINAL_QUESTION),
        (None, "fine"),
        (1, None),
        (2, ""),
        (3, ORIGINAL_QUESTION),
        (3, ORIGINAL_QUESTION),
        (3, "fine"),
        (4, long_text),
    ]
    docs_df = documents(spark, rows)
    items_df = benchmark(
        spark,
        (7, ORIGINAL_QUESTION),
        (7, ORIGINAL_QUESTION),
        (None, ORIGINAL_QUESTION),
        (8, None),
        (9, ""),
    )
    assert tuples(contamination_report(docs_df, items_df), "doc_id", "n_items") == [
        (None, 0),
        (None, 2),
        (1, 0),
        (2, 0),
        (3, 0),
        (3, 2),
        (3, 2),
        (4, 2),
    ]
    clean_df = decontaminate(docs_df, items_df)
    assert clean_df.columns == docs_df.columns
    assert tuples(clean_df, "doc_id", "text") == [
        (None, "fine"),
        (1, None),
        (2, ""),
        (3, "fine"),
    ]


def test_empty_tables(spark):
    assert (
        tuples(
            contamination_report(
                documents(spark, []), benchmark(spark, (1, ORIGINAL_QUESTION))
            )
        )
        == []
    )
    assert tuples(
        decontaminate(documents(spark, [(1, ORIGINAL_QUESTION)]), benchmark(spark)),
        "doc_id",
    ) == [(1,)]
