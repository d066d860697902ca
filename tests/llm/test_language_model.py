import math
import random
import zlib
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import frames, language_model, queries
from riskloom.llm.language_model import (
    ModelSettings,
    fit_language_model,
    score_documents,
)
from riskloom.llm.maxent import WordClassTree, hash_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    make_documents,
    split_lowercase_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import column, collect_records

SMALL_MODEL_SETTINGS = ModelSettings(shard_tokens=4_000, steps=3)


def generate_markov_text(seed, distance):
    """Generate text in which each word is usually determined by the word ``distance`` positions earlier."""
    rng = random.Random(seed)
    word_ids = [rng.randrange(40) for _ in range(distance)]
    while len(word_ids) < 200:
        word_ids.append(
            (7 * word_ids[-distance] + 1) % 40
            if rng.random() < 0.8
            else rng.randrange(40)
        )
    return " ".join(VOCABULARY[word_id] for word_id in word_ids)


TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(seed % 50, 200) for seed in range(60)),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_documents(spark, TRAINING_TEXTS), SMALL_MODEL_SETTINGS
    )


def get_shard_weights(model):
    """Return the weight arrays, indexed by stage and then by shard."""
    weights_by_stage = []
    for stage, weights_df in zip(model.stages, model.weights, strict=True):
        blocks = collect_records(weights_df, "shard", "step")
        shards = (
            b"".join(row["values"] for row in blocks if row["shard"] == shard_id)
            for shard_id in range(stage.shards)
        )
        weights_by_stage.append(
            [
                np.frombuffer(shard, np.float32).reshape(len(stage.templates), -1)
                for shard in shards
            ]
        )
    return weights_by_stage


def get_trigram_ranks(model, text):
    """Return the vocabulary ranks of each token and the two preceding tokens."""
    vocabulary = model.ranked.value[0].tolist()
    tokens = [0, 0, *hash_tokens(pa.array([text])).values.tolist()]
    ranks = [
        vocabulary.index(token) if token in vocabulary else len(vocabulary)
        for token in tokens
    ]
    return np.column_stack([ranks[2:], ranks[1:-1], ranks[:-2]])


def get_fourgram_ranks(model, text):
    """Return the vocabulary ranks of each token and the three preceding tokens."""
    trigram_ranks = get_trigram_ranks(model, text)
    return np.column_stack(
        [trigram_ranks, np.append(trigram_ranks[0, 2], trigram_ranks[:-1, 2])]
    )


def reference_gains(model, ngram_ranks):
    class_tree = WordClassTree(*model.classes.value)
    weights = get_shard_weights(model)
    gains = []
    for ranks in np.array(ngram_ranks)[:, None]:
        shifts = b""
        for stage, shards in zip(model.stages, weights):
            predictor = stage.predictor(class_tree, ranks, shifts)
            shard_weights = shards[stage.shards_of(ranks)[0]]
            shifts = predictor.shifted(shard_weights).tobytes()
        gains.extend(predictor.context_gains(shard_weights))
    return np.array(gains)


def test_base_scores_use_full_vocabulary_counts(spark, model):
    counts = Counter(
        token
        for text in TRAINING_TEXTS
        for token in [*split_lowercase_words(text), None]
    )
    assert (
        model.train_tokens == counts.total()
        and model.vocabulary.count() == len(counts) > 400
    )
    texts = [*EDGE_CASE_TEXTS, "never seen", generate_text(100, 100_000)]
    for text, row in zip(
        texts,
        collect_records(score_documents(make_documents(spark, texts), model), "doc_id"),
        strict=True,
    ):
        token_counts = [counts[token] for token in [*split_lowercase_words(text), None]]
        expected = sum(
            math.log10((count + 1) / (model.train_tokens + len(counts) + 1))
            for count in token_counts
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert (
            row["base_score"] == pytest.approx(expected)
            and -math.inf < row["score"] < 0
        )


def test_next_token_probabilities_sum_to_one(model):
    counts = (
        Counter(
            token
            for text in TRAINING_TEXTS
            for token in [*split_lowercase_words(text), ""]
        )
        | Counter()
    )
    counts["unknown"] = 0
    gains = reference_gains(
        model,
        [
            get_trigram_ranks(model, f"{VOCABULARY[0]} {VOCABULARY[1]} {word}")[2]
            for word in counts
        ],
    )
    assert np.abs(gains).max() > 0.01
    assert (10**gains * (np.array(list(counts.values())) + 1)).sum() == pytest.approx(
        model.total, rel=1e-5
    )


def test_score_equals_base_score_plus_token_gains(spark, model):
    texts = [generate_text(5, 300), "", f"never {generate_text(70, 20)} seen"]
    scored_rows = collect_records(
        score_documents(make_documents(spark, texts), model), "doc_id"
    )
    actual = [row["score"] - row["base_score"] for row in scored_rows]
    assert actual == pytest.approx(
        [
            reference_gains(model, get_trigram_ranks(model, text)).sum()
            for text in texts
        ],
        abs=1e-5,
    )


@pytest.mark.parametrize("stage", [0, 1])
def test_log_likelihood_gradient_matches_finite_difference(model, stage):
    predictor = model.stages[stage].predictor(
        WordClassTree(*model.classes.value),
        get_trigram_ranks(model, generate_text(5, 300)),
        b"",
    )
    weights = get_shard_weights(model)[stage][0]
    derivatives = np.zeros(weights.shape, complex)
    predictor.add_slopes(weights, derivatives)
    direction = np.random.default_rng(1).normal(size=weights.shape).astype(np.float32)

    def log_likelihood(step):
        return math.log(10) * predictor.context_gains(weights + step * direction).sum()

    finite_difference = (log_likelihood(0.01) - log_likelihood(-0.01)) / 0.02
    assert (derivatives.real * direction).sum() == pytest.approx(
        finite_difference, rel=0.01
    )


def test_context_distinguishes_rare_words_of_equal_frequency(spark):
    pairs = [f"a{i} b{i}" for i in range(1_000)]
    training_texts = [
        " ".join(random.Random(seed).sample(pairs, len(pairs))) for seed in range(60)
    ]
    texts = [f"a{i} b{j}" for i in range(10) for j in range(1_000)]
    scored_df = score_documents(
        make_documents(spark, texts),
        fit_language_model(make_documents(spark, training_texts)),
    )
    scores = np.reshape(column(scored_df, "score", "doc_id"), (10, 1_000))
    assert (scores - np.median(scores, axis=0)).argmax(axis=1).tolist() == list(
        range(10)
    )


def test_weight_tables_scale_with_training_token_count(spark, model):
    for fitted_model in (
        model,
        fit_language_model(
            make_documents(spark, TRAINING_TEXTS * 4), SMALL_MODEL_SETTINGS
        ),
    ):
        for shards in get_shard_weights(fitted_model):
            assert (
                fitted_model.train_tokens
                < sum(shard.shape[1] for shard in shards)
                <= 2 * fitted_model.train_tokens
            )


@pytest.mark.parametrize("distance", [1, 2], ids=["bigram", "skip"])
def test_learned_context_generalises_to_unseen_texts(spark, distance):
    fitted_model = fit_language_model(
        make_documents(
            spark, [generate_markov_text(seed, distance) for seed in range(150)]
        ),
        SMALL_MODEL_SETTINGS,
    )
    unseen_text = generate_markov_text(999, distance)
    shuffled_text = " ".join(random.Random(1).sample(unseen_text.split(), 200))
    ordered_row, shuffled_row = collect_records(
        score_documents(
            make_documents(spark, [unseen_text, shuffled_text]), fitted_model
        ),
        "doc_id",
    )
    assert ordered_row["base_score"] == pytest.approx(shuffled_row["base_score"])
    assert (
        ordered_row["score"] > 0.6 * ordered_row["base_score"]
        and shuffled_row["score"] < shuffled_row["base_score"]
    )


def test_model_is_independent_of_partitioning(spark, model):
    repartitioned_model = fit_language_model(
        make_documents(spark, TRAINING_TEXTS).repartition(3), SMALL_MODEL_SETTINGS
    )
    for actual, expected in zip(
        get_shard_weights(repartitioned_model), get_shard_weights(model), strict=True
    ):
        np.testing.assert_allclose(np.hstack(actual), np.hstack(expected), atol=1e-5)


def test_scores_are_independent_of_shuffle_pass_count(spark, monkeypatch):
    docs = make_documents(spark, TRAINING_TEXTS)
    model_settings = ModelSettings(shard_tokens=1_000, steps=3)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    scores = []
    for num_passes in (1, 3):
        monkeypatch.setattr(language_model, "_MOST_TURNS", num_passes)
        fitted_model = fit_language_model(docs, model_settings)
        assert len(fitted_model.turns) == num_passes
        assert [
            shard for pass_shards in fitted_model.turns for shard in pass_shards
        ] == list(range(fitted_model.stages[0].shards))
        scores.append(column(score_documents(docs, fitted_model), "score", "doc_id"))
    assert scores[0] == pytest.approx(scores[1], rel=1e-9)


def test_fit_and_score_checkpoints_are_smaller_than_raw_weights(spark, monkeypatch):
    docs = make_documents(spark, TRAINING_TEXTS)
    checkpoints = []
    original_store = frames.store

    def store_spy(df):
        checkpoints.append(original_store(df))
        return checkpoints[-1]

    monkeypatch.setattr(frames, "store", store_spy)
    fitted_model = fit_language_model(docs)
    assert score_documents(docs, fitted_model).count() == len(TRAINING_TEXTS)
    stored_bytes = sum(checkpoint.bytes for checkpoint in checkpoints)
    assert (
        0
        < stored_bytes
        < sum(
            shard.nbytes
            for shards in get_shard_weights(fitted_model)
            for shard in shards
        )
    )


def test_union_of_stored_weights_and_tokens_is_not_reshuffled(
    spark, monkeypatch, stored_plans
):
    docs = make_documents(spark, TRAINING_TEXTS)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    monkeypatch.setattr(language_model, "_MOST_TURNS", 4)
    score_documents(
        docs, fit_language_model(docs, ModelSettings(shard_tokens=1_000, steps=3))
    )
    union_parents = [
        parent
        for plan in stored_plans
        for parent, line in pairwise(plan.splitlines())
        if "Union" in line
    ]
    assert len(union_parents) >= 4 and not any(
        "Exchange" in parent for parent in union_parents
    )


@pytest.mark.parametrize(
    "templates",
    [((2,),), SMALL_MODEL_SETTINGS.templates, ((1,), (2,), (3,))],
    ids=["one", "two", "three"],
)
def test_fit_with_holdout_scores_same_as_fit_on_filtered_rows(spark, templates):
    docs = make_documents(spark, TRAINING_TEXTS)
    model_settings = replace(SMALL_MODEL_SETTINGS, templates=templates)
    held_out = docs["doc_id"] % 4 == 1
    reference_model = fit_language_model(docs.filter(~held_out), model_settings)
    expected = collect_records(score_documents(docs, reference_model), "doc_id")
    actual = collect_records(
        score_documents(docs, fit_language_model(docs, model_settings, held_out)),
        "doc_id",
    )
    assert actual == [pytest.approx(row, rel=1e-9) for row in expected]
    expected_gain = reference_gains(
        reference_model, get_fourgram_ranks(reference_model, TRAINING_TEXTS[-1])
    ).sum()
    assert actual[-1]["score"] - actual[-1]["base_score"] == pytest.approx(
        expected_gain, abs=1e-5
    )


def test_untrained_shard_adds_no_context_gain(spark):
    docs = make_documents(spark, ["a " * 40, "never seen before", "a"], [0, 1, None])
    fitted_model = fit_language_model(
        docs, ModelSettings(shard_tokens=10), docs["doc_id"] == 1
    )
    assert fitted_model.train_tokens == 43
    held_out_row = collect_records(
        score_documents(docs, fitted_model).filter("doc_id = 1")
    )[0]
    longer_row = collect_records(
        score_documents(
            make_documents(spark, ["never seen before or since"]), fitted_model
        )
    )[0]
    assert longer_row["score"] - longer_row["base_score"] == pytest.approx(
        held_out_row["score"] - held_out_row["base_score"]
    )


def test_handles_duplicates_null_ids_conflicting_columns_and_empty_input(spark, model):
    docs = with_conflicting_columns(
        make_documents(spark, ["a b"] * 3, [1, 1, None]), "score", "serial", "word"
    )
    assert (
        len(set(scores := column(score_documents(docs, model), "score", "doc_id"))) == 1
        and len(scores) == 3
    )
    assert score_documents(docs.limit(0), model).count() == 0
    empty_model = fit_language_model(docs.limit(0), SMALL_MODEL_SETTINGS)
    assert [
        (row["n_known"], row["score"])
        for row in collect_records(score_documents(docs, empty_model))
    ] == [(0, 0)] * 3


def test_query_outperforms_unigram_model_on_held_out_documents(spark, medium_tables):
    rows = collect_records(queries.language_model_scores(spark, medium_tables))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 7 == 2)
        for row in rows
    )
    assert rows[0]["train_tokens"] == sum(
        row["n_tokens"] for row in rows if not row["held_out"]
    )
    assert sum(row["score"] - row["base_score"] for row in rows if row["held_out"]) > 0
