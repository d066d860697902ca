import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import queries
from riskloom.llm.quality import (
    COUNTS,
    drop_low_quality,
    fit_references,
    evaluate_quality,
)
from riskloom.runtime import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    make_documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import column, get_physical_plan, collect_records

CORPUS = [generate_text(seed, 300) for seed in range(30)]


def make_documents_with_lang(spark, texts):
    return make_documents(spark, texts).withColumn("lang", F.lit("xx"))


@pytest.fixture(scope="module")
def references(spark):
    return fit_references(make_documents_with_lang(spark, CORPUS))


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_jensen_shannon_distance(p, q):
    def entropy(probs):
        return -(probs[probs > 0] * np.log2(probs[probs > 0])).sum()

    p, q = np.divide(p, sum(p)), np.divide(q, sum(q))
    return np.sqrt(entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2)


def test_counts_match_reference_implementation(spark, references):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b ",
        "A ",
        "\n",
        "\n",
        "\r\n",
        "#&<^ ",
        "😀|\t",
        "\u00a0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(70))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        generate_text(1, 60_000) + " " + generate_text(1, 50),
    ]
    for text, row in zip(
        texts,
        collect_records(
            evaluate_quality(make_documents_with_lang(spark, texts), references),
            "doc_id",
        ),
        strict=True,
    ):
        assert tuple(row[name] for name in COUNTS) == reference_counts(text)
        assert row["base_failed"] == (
            row["n_words"] < 10 or 100 * row["n_repeat_words"] > 20 * row["n_words"]
        )
        assert not (row["base_failed"] and row["kept"])


def test_ngrams_differing_in_order_or_middle_word_are_not_duplicates(spark, references):
    texts = [
        "a b x c d . a b y c d",
        "a b x c d . b a x d c",
        "a a x b b . c c x d d",
        "a b x c d a b y c d a b x c d",
    ]
    result_df = evaluate_quality(make_documents_with_lang(spark, texts), references)
    assert column(result_df, "n_repeat_words", "doc_id") == [0, 0, 0, 10]


def test_distances_match_jensen_shannon_distance_to_corpus(spark, references):
    text = generate_text(99, 200) + " BA字 12, #\n"
    (row,) = collect_records(
        evaluate_quality(make_documents_with_lang(spark, [text]), references)
    )
    assert row["char_distance"] == pytest.approx(
        reference_jensen_shannon_distance(
            [1200, 203, 2, 1, 2, 1, 1], [858, 142, 0, 0, 0, 0, 0]
        )
    )

    corpus_counts = Counter(" ".join(CORPUS).split())
    doc_counts = Counter(text.split())
    top_words = sorted(corpus_counts, key=lambda word: (-corpus_counts[word], word))[
        :24
    ]
    doc_top_counts, corpus_top_counts = (
        [counts[word] for word in top_words] for counts in (doc_counts, corpus_counts)
    )
    expected = reference_jensen_shannon_distance(
        [*doc_top_counts, doc_counts.total() - sum(doc_top_counts)],
        [*corpus_top_counts, corpus_counts.total() - sum(corpus_top_counts)],
    )
    assert row["word_distance"] == pytest.approx(expected)


def test_function_words_are_most_frequent_alphabetic_words_of_any_length(spark):
    texts = ["lengthy | so, lengthy | so, lengthy | so, и и à"] * 10
    (profile,) = collect_records(
        fit_references(make_documents_with_lang(spark, texts)).languages.frame
    )
    assert profile["common_words"] == ["lengthy", "so", "и", "à"]
    assert profile["word_shares"] == [3 / 12, 3 / 12, 2 / 12, 1 / 12, 3 / 12]
    assert profile["char_shares"] == pytest.approx(
        [30 / 47, 11 / 47, 0, 0, 0, 3 / 47, 3 / 47], abs=1e-3
    )


def test_word_distance_ignores_case_and_punctuation(spark, references):
    text = generate_text(77, 300)
    # Synthetic texts, deliberately corrupted.
    texts = [text, text.title(), " ".join(f"«{word}»," for word in text.split())]
    baseline, *variant_distances = column(
        evaluate_quality(make_documents_with_lang(spark, texts), references),
        "word_distance",
        "doc_id",
    )
    assert baseline < 0.3 and variant_distances == [baseline, baseline]


def test_rejects_divergent_texts_unless_too_short_to_score(spark, references):
    text = generate_text(77, 300)
    # Synthetic texts, deliberately corrupted.
    texts = [
        text,
        text.upper(),
        text.replace(" ", "### "),
        " ".join(VOCABULARY[500:800]),
        " ".join("ABCDEFGHIJKL"),
    ]
    actual = collect_records(
        evaluate_quality(make_documents_with_lang(spark, texts), references), "doc_id"
    )
    assert [row["kept"] for row in actual] == [True, False, False, False, True]
    assert not any(row["base_failed"] for row in actual)
    assert (actual[-1]["char_distance"], actual[-1]["word_distance"]) == (None, None)


def test_handles_nulls_duplicates_conflicting_columns_and_empty_input(
    spark, references
):
    rare_text = " ".join(VOCABULARY[500:800])
    rows = [
        (1, rare_text, None),
        (1, rare_text, None),
        (None, rare_text, "new"),
        (2, rare_text.upper(), None),
        (3, None, "xx"),
    ]
    docs_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id long, text string, lang string"),
        "kept",
        "words",
        "doc",
    )
    filtered_df = drop_low_quality(docs_df, references)
    assert filtered_df.columns == docs_df.columns and column(
        filtered_df, "doc_id", "doc_id"
    ) == [1, 1, None]
    assert column(evaluate_quality(docs_df, references), "kept", "doc_id") == [
        True,
        True,
        False,
        False,
        True,
    ]
    assert evaluate_quality(docs_df.limit(0)).count() == 0


def test_quality_verdicts_agree_with_held_out_labels(spark, medium_tables):
    verdicts_df = queries.quality_verdicts(spark, medium_tables)
    assert "Python" not in get_physical_plan(verdicts_df)
    labelled_df = verdicts_df.join(
        spark.read.parquet(f"{medium_tables}/labels.parquet"), "doc_id"
    ).filter("NOT base_failed")
    retention_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.1
