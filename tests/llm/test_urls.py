"""Tests for URL rules on edge cases and the classifier on unseen hosts. All URLs are synthetic."""

from __future__ import annotations

import random

import pytest

from duebook.llm.queries import URL_RULES, get_reference_sql
from duebook.llm.tables import read_corpus_table
from duebook.llm.urls import classify_urls, train_url_model
from tests.comparing import assert_same_rows, collect_sorted_values
from tests.llm.texts import get_physical_plan, uses_python_udf

LABELLED_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        blocked = rng.random() < 0.3
        topic = rng.choice(
            ["casino", "pills", "betting"] if blocked else ["news", "wiki", "garden"]
        )
        noise = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5))
        host, path = rng.sample([topic + noise[:2], noise], 2)
        yield f"https://{host}.test/{path}/{rng.randrange(999)}", blocked


@pytest.fixture(scope="module")
def model(spark):
    rows = [*generate_labelled_urls(1, 400), (None, True), ("https://a.test/", None)]
    return train_url_model(spark.createDataFrame(rows, LABELLED_SCHEMA).coalesce(1))


def test_held_out_accuracy_meets_threshold(spark, model):
    classified_df = classify_urls(
        spark.createDataFrame(list(generate_labelled_urls(2, 300)), LABELLED_SCHEMA),
        model,
    )
    assert classified_df.where("blocked = (verdict = 'block')").count() >= 0.97 * 300


def test_applies_longest_matching_rule_and_parses_edge_case_urls(spark, model):
    long_path = "/" + "é" * 100_000
    cases = [
        (
            "http://A.Example.NET/en/x?q=/de/#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://casino.org/fr/pills", "casino.org", "/fr/pills", "org/fr/", "allow"),
        ("http://casino.org/de/pills", "casino.org", "/de/pills", None, "block"),
        (f"x://net{long_path}", "net", long_path, "net/", "block"),
        ("http://news.net?u=http://b.net/", "news.net", "", None, "allow"),
        ("://WIKIÉ:80/a\nb", "wikiÉ:80", "/a\nb", None, "allow"),
        ("example.net/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = spark.createDataFrame(
        [(case[0], 1, 1, 1) for case in cases],
        "url string, host int, features int, probability int",
    )
    classified_df = classify_urls(pages_df, model, URL_RULES)
    result_df = classified_df.select(
        "url", "host", "path", "rule", "verdict", "features"
    )
    assert_same_rows(result_df, [(*case, 1) for case in cases])
    assert classify_urls(pages_df.limit(0), model).collect() == []


@pytest.mark.parametrize(
    ("rows", "verdict"), [([], "allow"), ([("http://a.test/", True)], "block")]
)
def test_model_with_fewer_than_two_classes_is_constant(spark, rows, verdict):
    constant_model = train_url_model(
        spark.createDataFrame(rows, LABELLED_SCHEMA).coalesce(1)
    )
    assert collect_sorted_values(
        classify_urls(spark.sql("SELECT 'http://b.test/' url"), constant_model),
        "verdict",
    ) == [verdict]


def test_rules_match_reference_sql_without_udf_or_shuffle(
    spark, model, supplied, supplied_sql
):
    classified_df = classify_urls(
        read_corpus_table(spark, supplied, "pages"), model, URL_RULES
    )
    assert not uses_python_udf(classified_df) and "Exchange" not in get_physical_plan(
        classified_df
    )
    assert_same_rows(
        classified_df.select("page_id", "host", "path", "rule"),
        supplied_sql(get_reference_sql("url_rules")),
    )
