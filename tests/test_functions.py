"""Tests for row-level SQL expressions. Phone numbers and malformed markup are synthetic."""

from datetime import datetime, timezone

from forecourt.functions import html, text, times, variants
from forecourt.functions.literals import text_literal
from tests.support import evaluate_expression


def check(spark, expression, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, cases, data_type)))
        == cases
    )


def test_parses_mileage_from_first_number_before_km(spark):
    check(
        spark,
        text.parse_mileage_km("x"),
        {
            "87,250 km": 87_250,
            "2\u00a0400 km": 2_400,
            "2\u202f400 KM": 2_400,
            "0km": 0,
            "١٢٠ km": 120,
            "۴۵ km": 45,
            "４２ km": 42,
            "1.5 km": 15,
            "100 000 - 109 999 km": 109_999,
            "2019, 120 km": 2_019_120,
            "0" * 50 + "7 km": 7,
            f"{2**63 - 1} km": 2**63 - 1,
            f"{2**63} km": None,
            "9" * 60 + " km": None,
            "en km: 120 km": None,
            "120000": None,
            "1 " * 200_000 + "miles, 5 km": 5,
            "": None,
            None: None,
        },
    )


def test_redacts_phone_numbers_idempotently(spark):
    cases = {
        "Tel 0600000001": "Tel [PHONE]",
        "06\u00a000 00 00 01": "[PHONE]",
        "05.00.00.00.01 ou +212 7-00-00-00-01": "[PHONE] ou [PHONE]",
        "00212600000001": "[PHONE]",
        "06٠٠٠٠٠٠٠١": "[PHONE]",
        "+212 0600000001": "+212 [PHONE]",
        "06000000019": "[PHONE]9",
        "10500000000": "1[PHONE]",
        "x" * 100_000 + "0700000002": "x" * 100_000 + "[PHONE]",
        **{
            unchanged: unchanged
            for unchanged in ("+212-600000001", "0800000001", "060000001", " ", None)
        },
    }
    check(spark, text.redact_phone_numbers("x"), cases)
    check(spark, text.redact_phone_numbers(text.redact_phone_numbers("x")), cases)
    check(
        spark,
        text.phone_count("x"),
        {"0600000001/0700000002": 2, "[PHONE]": 0, None: 0},
    )


def test_redaction_token_is_treated_as_literal(spark):
    check(
        spark,
        text.redact_phone_numbers("x", token=r"$1\'"),
        {"a 0600000001": r"a $1\'"},
    )


def test_text_literal_preserves_quotes_escapes_and_variables(spark):
    special_chars = "it's \\n 100% ${spark.app.name} 🚗"
    check(spark, text_literal(special_chars), {"": special_chars})


def test_strips_and_normalizes_unicode_whitespace(spark):
    check(spark, text.strip("x"), {"\t a  b\u00a0\u3000": "a  b", " ": ""})
    check(spark, text.normalize_whitespace("x"), {"\t a\u2009\n b\u00a0": "a b"})


def test_script_extraction_handles_markup_variants_and_skips_false_matches(spark):
    target_script = "<script id=X>real</script>"
    check(
        spark,
        html.extract_script_text("x", "X"),
        {
            "<SCRIPT\n TYPE='a' ID = 'X'> a &amp; <b> </ScRiPt >": " a &amp; <b> ",
            '<script title="a > b" id="X">real</script>': "real",
            f"{target_script}<script id=X>second</script>": "real",
            f"<!-- <script id=X>comment</script> -->{target_script}": "real",
            f"<script data-id=X>data</script><script id=X2>longer</script><script id=x>case</script>{target_script}": "real",
            f"<script title=' id=X '>quoted</script><script id=Y id=X>repeated</script>{target_script}": "real",
            f"<script>write('<script id=X>nested')</script>{target_script}": "real",
            f"<script>'<!--'</script>1 < 2{target_script}": "real",
            f'<img alt="<script id=X>attribute</script>">{target_script}': "real",
            f"<textarea><script id=X>text</script></textarea>{target_script}": "real",
            f"<scripts id=X>other tag</scripts>{'<p>x</p>' * 200_000}{target_script}": "real",
            f"<script id=X>{'<b>' * 200_000}</script>": "<b>" * 200_000,
            "<script id=X>cut off": "cut off",
            f"<!-- never closed {target_script}": "",
            "": "",
            None: None,
        },
    )


def test_extracts_only_absolute_links_outside_comments_and_scripts(spark):
    check(
        spark,
        html.extract_absolute_links("x"),
        {
            """<a href="http://a?x&amp;y#top"><A class=b HREF='https://b"'><a href=http://c>""": [
                "http://a?x&y",
                'https://b"',
                "http://c",
            ],
            """<a href="/local"><a href="#"><a href=""><a><a href="ftp://d"><a href="HTTP://e">""": [],
            """<!-- <a href="http://a"> --><script>"<a href='http://b'>"</script>""": [],
            """<area href="http://a"><a data-href="http://b"><a title="href='http://c'">""": [],
            '<a href="http://cut-off': [],
        },
    )


def test_variant_conversions_respect_json_types(spark):
    variant_expr = "parse_json(x)"
    falsy = dict.fromkeys(
        [None, "null", "false", "0", "0.0", "-0e0", '""', "[]", "{}"], False
    )
    truthy = dict.fromkeys(
        ['"0"', '"false"', '"[]"', '" "', "true", "0.1", "[0]", '{"a": null}'], True
    )
    check(spark, variants.is_truthy(variant_expr), falsy | truthy)

    invalid = dict.fromkeys([None, "null", "true", "[1]", '{"a": 1}'])
    check(
        spark,
        variants.as_text(variant_expr),
        {"5": "5", "1.5": "1.5", '"true"': "true", '"[x]"': "[x]", '""': "", **invalid},
    )
    invalid |= dict.fromkeys(['"Sur demande"', '""', '"NaN"', '"12d"'])
    check(
        spark,
        variants.as_integer(variant_expr),
        {"7.9": 7, "-7.9": -7, '"7.9"': 7, "1e3": 1000, str(2**63): None, **invalid},
    )
    double_expr = variants.text_as_double(variants.as_text(variant_expr))
    check(
        spark, double_expr, {"62.2": 62.2, '"120"': 120.0, '"1e3"': 1000.0, **invalid}
    )
    check(
        spark,
        variants.as_boolean(variant_expr),
        {"true": True, "false": False, "1": None, '"true"': None, "null": None},
    )


def test_time_functions_use_utc_regardless_of_session_timezone(spark):
    def utc(*parts):
        return datetime(*parts, tzinfo=timezone.utc)

    iso_cases = {
        utc(2025, 1, 31, 8, 5, 9, 120_000): "2025-01-31T08:05:09.120000+00:00",
        utc(2025, 3, 9, 2, 30): "2025-03-09T02:30:00+00:00",
        utc(1969, 12, 31, 23, 59, 59, 1): "1969-12-31T23:59:59.000001+00:00",
    }
    check(spark, times.format_utc_iso("x"), iso_cases, "timestamp")
    check(
        spark,
        times.utc_hour("x"),
        {utc(2025, 3, 3, 0, 59): utc(2025, 3, 3)},
        "timestamp",
    )
    week_start_cases = {
        utc(2025, 3, 3, 0, 1): utc(2025, 3, 3).date(),
        utc(2025, 3, 2, 23, 59): utc(2025, 2, 24).date(),
    }
    check(spark, times.utc_monday("x"), week_start_cases, "timestamp")
    check(spark, times.timestamp_literal(datetime(2025, 5, 10)), {"": utc(2025, 5, 10)})
