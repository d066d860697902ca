"""Tests for URL segmentation and filtering. All hosts are synthetic."""

import math
import random
from itertools import pairwise, product

import pytest

from riskloom.llm import queries
from riskloom.llm.url_filter import RULE_SCHEMA, fit_url_classifier, classify_urls
from riskloom.llm.url_words import learn_lexicon, segment
from riskloom.runtime import create_small_dataframe
from tests.llm.support import make_documents, with_conflicting_columns
from tests.support import column, collect_records

SHADY = ["casino", "pills", "bonus", "lucky"]
PLAIN = ["garden", "school", "river", "news"]
SHARED = ["best", "city"]
LEXICON = dict.fromkeys([*SHADY, *PLAIN, *SHARED, "test"], 5.0)


def make_pages(spark, urls):
    return create_small_dataframe(spark, enumerate(urls), "page_id long, url string")


def generate_labelled_urls(seed, count):
    rng = random.Random(seed)
    for i in range(count):
        class_words = PLAIN if i % 5 else SHADY
        host = "".join(rng.sample([*rng.sample(class_words, 2), rng.choice(SHARED)], 3))
        yield f"https://{host}.test/{rng.choice(class_words + SHARED)}/{i}", class_words is SHADY


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [*generate_labelled_urls(1, 300), ("https://casino.test/", None)]
    return fit_url_classifier(
        create_small_dataframe(spark, rows, "url string, bad boolean"), LEXICON, "bad"
    )


@pytest.fixture(scope="module")
def rules(spark):
    return create_small_dataframe(spark, queries.URL_RULES, RULE_SCHEMA)


def test_viterbi_finds_minimum_cost_segmentation():
    rng = random.Random(1)
    costs = {
        "".join(word): rng.uniform(1, 9)
        for size in (1, 2, 3)
        for word in product("ab", repeat=size)
    }
    for name in map("".join, product("ab", repeat=7)):
        splits = (
            [0, *(pos + 1 for pos in range(6) if mask >> pos & 1), 7]
            for mask in range(64)
        )
        min_cost = min(
            sum(costs.get(name[a:b], math.inf) for a, b in pairwise(boundaries))
            for boundaries in splits
        )
        words = segment(name, costs)
        assert "".join(words) == name and sum(map(costs.get, words)) == pytest.approx(
            min_cost
        )
    assert (
        segment("bestzqxcasino", LEXICON) == ["best", "zqx", "casino"]
        and segment("", LEXICON) == []
    )


def test_lexicon_contains_most_frequent_and_added_words(spark):
    lexicon = learn_lexicon(
        make_documents(spark, ["The the, the cat; cat é dog", None]),
        size=2,
        added=["casino", "cat"],
    )
    assert lexicon == pytest.approx(
        {"the": math.log(2), "cat": math.log(3), "casino": math.log(1e4)}
    )


def test_segmentation_uses_words_beyond_top_k(spark, rules):
    lexicon = learn_lexicon(
        make_documents(spark, ["the the the river garden school test"]), size=1
    )
    pages_df = make_pages(spark, ["http://therivergarden.test/12/schoolriver", None])
    actual = column(
        classify_urls(pages_df, fit_url_classifier(pages_df, lexicon), rules),
        "words",
        "page_id",
    )
    assert actual == [["the", "river", "garden", "test", "0", "school", "river"], []]


def test_naive_bayes_classifies_unseen_urls(spark, either_limits, classifier, rules):
    urls, expected_blocked = zip(*generate_labelled_urls(2, 200))
    verdicts = column(
        classify_urls(make_pages(spark, urls), classifier, rules), "verdict", "page_id"
    )
    assert [verdict == "block" for verdict in verdicts] == list(expected_blocked)


def test_classifier_learns_words_cooccurring_with_seed_words(spark, rules):
    model = fit_url_classifier(
        make_pages(spark, [url for url, _ in generate_labelled_urls(1, 300)]), LEXICON
    )
    classified_df = classify_urls(
        make_pages(spark, ["http://luckybonus.test/", "http://rivernews.test/"]),
        model,
        rules.limit(0),
    )
    assert column(classified_df, "verdict", "page_id") == ["block", "allow"]


def test_longest_matching_rule_takes_precedence(spark, classifier, rules):
    cases = {
        "https://WWW.Example.ORG/es/1?x#y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/19": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://casinopills.com/fr/": ("casinopills.com", "/fr/", "com/fr/", "allow"),
        "http://casinopills.com/fr": ("casinopills.com", "/fr", None, "block"),
        "a?b://com/de/\nx://org/": ("com", "/de/\nx://org/", "com/de/", "block"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://É.org:80/": ("É.org:80", "/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    actual = collect_records(
        classify_urls(make_pages(spark, cases), classifier, rules), "page_id"
    )
    assert [
        (row["host"], row["path"], row["rule"], row["verdict"]) for row in actual
    ] == list(cases.values())


def test_handles_tied_rules_long_urls_duplicates_conflicting_columns_and_empty_input(
    spark, classifier
):
    tied_rules_df = create_small_dataframe(
        spark,
        [("A.test", None, "allow"), ("a.test", "", "block"), (None, "/", "allow")],
        RULE_SCHEMA,
    )
    rows = [
        (1, "x://a.test/"),
        (1, "x://a.test/"),
        (None, f"x://{'q.' * 20_000}test/{'z' * 9_000}{'casino' * 9}"),
    ]
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, "page_id long, url string"),
        "host",
        "serial",
        "rules",
    )
    actual = collect_records(
        classify_urls(pages_df, classifier, tied_rules_df), "page_id"
    )
    assert [(row["rule"], row["verdict"], row["serial"]) for row in actual] == [
        *[("a.test", "block", "mine")] * 2,
        (None, "block", "mine"),
    ]
    assert (
        classify_urls(
            pages_df.limit(0), fit_url_classifier(pages_df.limit(0), {}), tied_rules_df
        ).count()
        == 0
    )


def test_url_verdicts_query_blocks_only_suspicious_hosts(spark, medium_tables):
    actual = collect_records(
        queries.url_verdicts(spark, medium_tables).filter("rule IS NULL")
    )
    expected_blocked = [
        any(
            word in row["host"]
            for word in ("casino", "bets", "adult", "pills", "ads-", "spam")
        )
        for row in actual
    ]
    assert (
        any(expected_blocked)
        and [row["verdict"] == "block" for row in actual] == expected_blocked
    )
