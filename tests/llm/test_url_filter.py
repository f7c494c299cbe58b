"""Tests for URL filter rules and the n-gram model. All sites are synthetic."""

from random import Random

import pytest

from gaugeyard.llm.jobs import URL_RULES
from gaugeyard.llm.url_filter import (
    UrlRule,
    UrlModel,
    classify_urls,
    label_by_rules,
    train_url_model,
)
from tests.builders import create_dataframe
from tests.comparison import assert_rows_equal, get_physical_plan, collect_rows
from tests.llm.corpus import prose, with_conflicting_columns

LABELLED_URLS_SCHEMA = "url string, verdict string"
BLOCK_ALL_MODEL = UrlModel([0.0], 10.0)


def create_pages(*urls: str | None):
    return create_dataframe(list(enumerate(urls)), "page_id long, url string")


def test_applies_longest_matching_rule_and_falls_back_to_model(spark):
    expected = {
        "http://a.com/x": ("a.com", "/x", "com/", "allow"),
        "http://M.Example.COM/en/1?a=/b": (
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "x://www.example.com/en/#c": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://net/es/\n": ("net", "/es/\n", "net/es/", "block"),
        "http://a.com": ("a.com", "", None, "block"),
        "http://a.com:80/": ("a.com:80", "/", None, "block"),
        "http://É.org?u=http://a.com/": ("É.org", "", None, "block"),
        "a.com/x": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    classified_df = classify_urls(
        with_conflicting_columns(create_pages(*expected)), URL_RULES, BLOCK_ALL_MODEL
    )
    expected_rows = [(i, *fields) for i, fields in enumerate(expected.values())]
    assert_rows_equal(classified_df.drop("block_probability"), expected_rows)


def test_tied_rules_block_and_empty_rules_fall_back_to_model(spark):
    tied_rules = [UrlRule("block", "org", "/"), UrlRule("allow", "org", "/")]
    for rules, verdict in (
        (tied_rules, "block"),
        (tied_rules[::-1], "block"),
        ([], "allow"),
    ):
        assert (
            classify_urls(create_pages("x://org/"), rules, UrlModel([0.0], 0.0))
            .first()
            .verdict
            == verdict
        )


def test_model_learns_separate_host_and_path_features(spark):
    def generate_example(seed: int) -> tuple[str, str]:
        name, page = prose(seed, 2).lower().strip(".").split()
        return Random(seed).choice(
            [
                (f"http://{name}casino.example/{page}", "block"),
                (f"http://{name}.example/warez/{page}", "block"),
                (f"http://{name}.example/casino/{page}", "allow"),
                (f"http://{name}.example/{page}", "allow"),
            ]
        )

    model = train_url_model(
        create_dataframe(
            [generate_example(seed) for seed in range(300)], LABELLED_URLS_SCHEMA
        )
    )
    held_out = [generate_example(seed) for seed in range(1000, 1200)]
    classified_df = classify_urls(
        create_pages(*(url for url, _ in held_out)), [], model
    )
    assert (
        sum(row.verdict == held_out[row.page_id][1] for row in classified_df.collect())
        >= 196
    )


@pytest.mark.parametrize(
    ("labelled", "verdict"),
    [
        ([], "allow"),
        ([("x://a/", "block"), (None, "block"), ("x://b/", None)], "block"),
    ],
)
def test_empty_or_single_class_training_data_yields_constant_model(
    spark, labelled, verdict
):
    model = train_url_model(create_dataframe(labelled, LABELLED_URLS_SCHEMA))
    assert classify_urls(create_pages("x://c/"), [], model).first().verdict == verdict


def test_handles_long_urls_duplicate_rows_and_empty_input(spark):
    long_url_row = (None, "http://a.net/fr/" + "é" * 300_000)
    pages_df = create_dataframe(
        [long_url_row, long_url_row], "page_id long, url string"
    )
    classified_df = classify_urls(pages_df, URL_RULES, BLOCK_ALL_MODEL).selectExpr(
        "page_id", "length(path)", "rule"
    )
    assert_rows_equal(classified_df, [(None, 300_004, "net/fr/")] * 2)
    assert classify_urls(create_pages(), URL_RULES, BLOCK_ALL_MODEL).isEmpty()
    assert collect_rows(
        label_by_rules(create_pages("x://a.org/", "x://com/"), URL_RULES)
    ) == [("x://com/", "allow")]


def test_classification_plan_prunes_html_and_has_no_shuffle_or_python_udfs(
    spark, sample_dir
):
    pages_df = spark.read.parquet(f"{sample_dir}/pages.parquet")
    plan = get_physical_plan(classify_urls(pages_df, URL_RULES, BLOCK_ALL_MODEL))
    assert not any(
        keyword in plan for keyword in ("Exchange", "Python", "Arrow", "html")
    )
