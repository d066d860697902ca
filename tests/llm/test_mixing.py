import numpy as np
import pandas as pd
import pytest

from riskloom.llm import mixing, queries
from riskloom.llm.mixing import (
    Margin,
    calibrate,
    sample_documents,
    keyword_topic,
    word_count,
)
from riskloom.runtime import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import column, collect_records

SOURCE_WEIGHTS = {"hot": 0.3, "b": 0.3, "c": 0.25, None: 0.15}
MARGINS = (
    Margin("source", SOURCE_WEIGHTS | {"absent": 5}),
    Margin("lang", exponent=0),
    Margin("topic"),
)
SCHEMA = "doc_id long, source string, lang string, topic string, n_tokens long"


@pytest.fixture(scope="module")
def corpus():
    """Build a corpus with correlated source and language, so a single raking iteration cannot fit both margins."""
    rng = np.random.default_rng(4)
    source = rng.choice(
        ["hot", "b", "c", None, "unwanted"], 40_000, p=[0.5, 0.15, 0.15, 0.1, 0.1]
    )
    lang = np.where(
        rng.random(40_000) < np.where(source == "hot", 0.85, 0.45), "en", "de"
    )
    columns = {
        "source": source,
        "lang": lang,
        "topic": rng.choice(["x", "y", "z"], 40_000, p=[0.6, 0.3, 0.1]),
    }
    return pd.DataFrame(
        {"doc_id": range(40_000), **columns, "n_tokens": rng.integers(1, 200, 40_000)}
    )


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return create_small_dataframe(spark, corpus.itertuples(index=False), SCHEMA)


@pytest.fixture(scope="module")
def calibration(docs):
    return calibrate(docs, MARGINS, budget=0.3)


def compute_token_shares(pdf, group_col):
    return (
        pdf.fillna("null").groupby(group_col)["n_tokens"].sum() / pdf["n_tokens"].sum()
    ).to_dict()


def get_sampling_rates(calibration):
    return {
        tuple(row["cell"].values()): row["rate"]
        for row in collect_records(calibration.cells.frame)
    }


def assert_matches_target_shares(pdf, corpus, tolerance):
    assert pdf["n_tokens"].sum() == pytest.approx(
        0.3 * corpus["n_tokens"].sum(), rel=2 * tolerance
    )
    assert compute_token_shares(pdf, "source") == pytest.approx(
        {k or "null": v for k, v in SOURCE_WEIGHTS.items()}, abs=tolerance
    )
    assert compute_token_shares(pdf, "lang") == pytest.approx(
        {"en": 0.5, "de": 0.5}, abs=tolerance
    )
    assert compute_token_shares(pdf, "topic") == pytest.approx(
        compute_token_shares(corpus, "topic"), abs=tolerance
    )


def test_sampling_rates_satisfy_all_margins(corpus, calibration):
    cells = collect_records(calibration.cells.frame.where("rate > 0"))
    expected_tokens_pdf = pd.DataFrame(
        [row["cell"] | {"n_tokens": row["tokens"] * row["rate"]} for row in cells]
    )
    assert calibration.miss < 1e-3
    assert_matches_target_shares(expected_tokens_pdf, corpus, 1e-3)


def test_sample_satisfies_margins_and_is_deterministic(corpus, docs, calibration):
    sampled_rows = collect_records(sample_documents(docs, calibration), "doc_id")
    assert_matches_target_shares(pd.DataFrame(sampled_rows), corpus, 0.015)
    assert (
        collect_records(sample_documents(docs.repartition(3), calibration), "doc_id")
        == sampled_rows
    )
    assert (
        collect_records(sample_documents(docs, calibration, seed=1), "doc_id")
        != sampled_rows
    )


def test_join_based_raking_matches_single_task_raking(docs, request, monkeypatch):
    monkeypatch.setattr(mixing, "_SWEEPS_PER_JOB", 1)
    single_task_rates = get_sampling_rates(calibrate(docs, MARGINS, max_sweeps=1))
    request.getfixturevalue("tight_limits")
    assert get_sampling_rates(calibrate(docs, MARGINS, max_sweeps=1)) == pytest.approx(
        single_task_rates
    )


def test_rare_source_is_oversampled_only_if_max_rate_allows(spark):
    docs = create_small_dataframe(
        spark,
        [(doc_id, "ab"[doc_id < 10], None, None, 5) for doc_id in range(100)],
        SCHEMA,
    )
    capped = calibrate(docs, [Margin("source", exponent=0)], budget=0.6)
    assert get_sampling_rates(capped) == pytest.approx(
        {("a",): 1 / 3, ("b",): 1}
    ) and capped.miss == pytest.approx(2 / 3)
    oversampled = calibrate(
        docs, [Margin("source", exponent=0)], budget=0.6, max_rate=4
    )
    assert column(
        sample_documents(docs, oversampled).where("doc_id = 3"), "copy", "copy"
    ) == [0, 1, 2]


def test_handles_nulls_duplicates_conflicting_columns_and_empty_input(spark):
    rows = [(1, None, None, None, 10**12)] * 2 + [
        (None, None, None, None, None),
        (2, "empty", None, None, -4),
    ]
    docs = with_conflicting_columns(
        create_small_dataframe(spark, rows, SCHEMA), "rate", "cell", "luck"
    )
    sampled_rows = collect_records(
        sample_documents(docs, calibrate(docs, budget=1)), "doc_id"
    )
    assert [(row["doc_id"], row["rate"], row["cell"]) for row in sampled_rows] == [
        (1, 1, "mine")
    ] * 2 + [(None, 1, "mine")]
    assert sample_documents(docs.limit(0), calibrate(docs.limit(0))).count() == 0


def test_topic_and_word_count_use_full_text(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 100_000) + " License"]
    result_df = make_documents(spark, texts).withColumns(
        {"topic": keyword_topic(), "n": word_count()}
    )
    assert column(result_df, "n", "doc_id") == [
        len(split_words(text)) for text in texts
    ]
    assert column(result_df, "topic", "doc_id") == ["general"] * len(
        EDGE_CASE_TEXTS
    ) + ["legal"]


def test_query_samples_about_half_the_words_without_duplicates(spark, medium_tables):
    sampled_pdf = pd.DataFrame(
        collect_records(queries.mixed_documents(spark, medium_tables))
    )
    total_words = sum(
        column(
            queries.read_documents(spark, medium_tables).withColumn("n", word_count()),
            "n",
            "doc_id",
        )
    )
    assert sampled_pdf["doc_id"].is_unique and sampled_pdf[
        "n_tokens"
    ].sum() == pytest.approx(total_words / 2, rel=0.12)
