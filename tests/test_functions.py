"""Tests for column expressions against exact Python arithmetic and string handling."""

from __future__ import annotations

import re
import sys
import unicodedata
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit

from duebook.functions.dates import Period
from duebook.functions.html import escape_html, render_template
from duebook.functions.money import multiply_by_rate
from duebook.functions.parsing import parse_day, parse_number
from duebook.functions.text import link_key, match_key, name_key, phone_key
from tests.comparing import collect_sorted_rows, collect_sorted_values

_MILLIONTHS = st.integers(0, 26).flatmap(lambda digits: st.integers(0, 10**digits))


def _apply_to_texts(spark, column_fn, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(collect_sorted_rows(df, "text", column_fn(col("text"))))


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(_MILLIONTHS, _MILLIONTHS), min_size=50, max_size=100))
@example(
    [
        (100_000, 49_999),
        (5_000, 15 * 10**23),
        (10**22 - 5_001, 10**6),
        (10**22 - 5_000, 10**6),
    ]
)
def test_multiply_by_rate_rounds_only_once(spark, pairs):
    def compute_expected(amount, rate):
        rounded = (amount * rate).quantize(Decimal("0.01"), ROUND_HALF_UP)
        return rounded if rounded < 10**16 else None

    with localcontext(prec=80):
        rows = [tuple(Decimal(n).scaleb(-6) for n in pair) for pair in pairs]
        df = spark.createDataFrame(rows, "amount decimal(31,6), rate decimal(31,6)")
        for amount, rate, product in collect_sorted_rows(
            df, "*", multiply_by_rate(df.amount, df.rate)
        ):
            assert product == compute_expected(amount, rate)


def test_parse_number_is_strict_and_rounds_to_six_decimals(spark):
    expected = {
        "+12": Decimal(12),
        "-0.0000005": Decimal("-0.000001"),
        "0.0000004999": Decimal(0),
        "0" * 6000 + "7." + "9" * 6000: Decimal(8),
        "-" + "9" * 6000: -Decimal(10**25 - 1),
        **dict.fromkeys(["1,000", "1e3", ".5", "5.", "NaN", " 1", "1\n", "٣", ""]),
    }
    assert _apply_to_texts(spark, parse_number, expected) == expected


def test_parse_day_accepts_only_valid_iso_dates(spark):
    expected = {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(
            ["2026-02-29", "2026-7-4", "2026", "0000-01-01", "2026-07-27T00:00"]
        ),
    }
    assert _apply_to_texts(spark, parse_day, expected) == expected


def test_keys_ignore_case_and_trailing_spaces_only(spark):
    assert _apply_to_texts(spark, match_key, [" ab\t ", "  "]) == {
        " ab\t ": " AB\t",
        "  ": "",
    }
    assert _apply_to_texts(spark, link_key, ["đ ", "  "]) == {"đ ": "Đ", "  ": None}
    assert _apply_to_texts(spark, phone_key, ["+0 (12) ٣", "n/a"]) == {
        "+0 (12) ٣": "012",
        "n/a": None,
    }


def test_name_key_matches_unicode_decomposition_for_all_characters(spark):
    def normalize(name):
        decomposed = unicodedata.normalize("NFD", name.lower())
        return re.sub("[^a-z0-9]", "", decomposed.replace("đ", "d"))

    chars = [chr(code) for code in range(sys.maxunicode) if not 0xD800 <= code < 0xE000]
    names = [
        "".join(chars[start : start + 4096]) for start in range(0, len(chars), 4096)
    ]
    assert _apply_to_texts(spark, name_key, names) == {
        name: normalize(name) for name in names
    }


def test_template_values_are_escaped_and_not_parsed_as_placeholders(spark):
    def render_page(text):
        return render_template(
            "p { top: 5% } {a}|{b}", {"a": escape_html(text), "b": lit("end")}
        )

    assert _apply_to_texts(spark, render_page, ["<&amp;> \"' {b} %s $1", None]) == {
        "<&amp;> \"' {b} %s $1": "p { top: 5% } &lt;&amp;amp;&gt; &quot;&#39; {b} %s $1|end",
        None: "p { top: 5% } |end",
    }


def test_render_template_rejects_unknown_placeholder(spark):
    with pytest.raises(ValueError, match="nmae"):
        render_template("{nmae}", {"name": lit("x")})


def test_period_lists_month_ends_and_rejects_reversed_bounds(spark):
    period = Period(date(2024, 1, 31), date(2024, 3, 30))
    month_ends = collect_sorted_values(spark.range(1), explode(period.month_ends()))
    assert month_ends == [date(2024, 1, 31), date(2024, 2, 29)]
    with pytest.raises(ValueError, match="after its end"):
        Period(period.last, period.first)
