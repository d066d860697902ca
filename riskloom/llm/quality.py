"""Quality filters based on simple counts and on a text's distance from its language's reference distributions.

All logic is written as Spark SQL expressions. ``fit_references`` scans the corpus; after that, evaluating
a document requires only its own row and the reference for its language.
"""

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.expressions import evaluate_once
from riskloom.llm.frames import (
    ROW,
    passthrough_struct,
    let,
    skew_join,
    checkpoint_with_stats,
    text_or_empty,
    split_words,
)
from riskloom.runtime import CheckpointedFrame

# Character classes other than lowercase letters and whitespace: uppercase letters, caseless letters, digits
# and prose punctuation. All remaining characters fall into a final catch-all class.
CHARACTER_CLASSES = (
    r"\p{Lu}\p{Lt}",
    r"\p{Lo}\p{Lm}\p{M}",
    r"\p{N}",
    r""".,;:?'"()\p{Pd}\p{Pi}\p{Pf}""",
)
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
OUTPUTS = (*COUNTS, "base_failed", "kept", "char_distance", "word_distance")

_LATIN_LOWER_CASE = "".join(
    letter for letter in map(chr, range(256)) if unicodedata.category(letter) == "Ll"
)
_START_MASK = 2**31 - 1


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for ``evaluate_quality``.

    Character distributions are compared only for texts with at least ``min_chars`` characters, and word
    distributions for texts with at least ``min_terms`` words. To allow for sampling noise in short texts,
    ``chance`` times the number of bins per word is added to each squared distance threshold.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    min_chars: int = 100
    min_terms: int = 30
    max_char_distance: float = 0.15
    max_word_distance: float = 0.3
    chance: float = 0.25


@dataclass(frozen=True)
class References:
    """Reference ``char_shares``, ``common_words`` and ``word_shares`` per ``lang``, plus corpus-wide ``char_shares``."""

    languages: CheckpointedFrame
    char_shares: list[float] | None


def fit_references(
    docs: DataFrame, num_common_words: int = 24, min_documents: int = 10
) -> References:
    """Fit reference character and word distributions for each ``lang`` from all its documents.

    Each character class uses the median of its per-document proportions (rounded to three decimals), which is
    robust to outliers. The word histogram has a bin for each of the language's most frequent alphabetic words, of
    any length, and one for all other words. Words are lowercased and stripped of punctuation and symbols.

    A null language, or one with fewer than ``min_documents`` texts, gets no language-specific reference.
    """
    texts = docs.select("lang", "text").filter(F.col("text") != "")
    shares = _with_char_columns(texts).select(
        "lang", evaluate_once(_to_proportions(_character_counts())).alias("shares")
    )
    medians = [
        F.median(F.round(F.col("shares")[index], 3))
        for index in range(len(CHARACTER_CLASSES) + 3)
    ]
    char_references = checkpoint_with_stats(
        shares.rollup("lang").agg(
            F.grouping("lang").alias("pooled"),
            F.count("*").alias("documents"),
            F.array(*medians).alias("char_shares"),
        )
    ).frame.filter(F.col("documents") >= min_documents)

    raw_words = texts.filter(F.col("lang").isNotNull()).select(
        "lang", F.explode(split_words(F.col("text"))).alias("word")
    )
    # Aggregate first so that each distinct word is normalized only once.
    grouped_terms = (
        raw_words.groupBy("lang", "word")
        .count()
        .groupBy("lang", _normalize_text(F.col("word")).alias("term"))
    )
    frequencies = checkpoint_with_stats(
        grouped_terms.agg(F.sum("count").alias("count"))
    )
    totals = frequencies.frame.groupBy("lang").agg(F.sum("count").alias("total"))
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "term")
    )
    top_terms = (
        frequencies.frame.filter(F.col("term").rlike(r"\A[\p{L}\p{M}]+\z"))
        .withColumn("rank", rank)
        .filter(F.col("rank") <= num_common_words)
        .groupBy("lang")
        .agg(
            F.expr("sort_array(collect_list(struct(rank, term, count))) AS top"),
            F.sum("count").alias("covered"),
        )
    )
    word_references = top_terms.join(totals, "lang").select(
        "lang",
        F.col("top.term").alias("common_words"),
        _to_proportions(
            F.array_append("top.count", F.col("total") - F.col("covered"))
        ).alias("word_shares"),
    )
    language_references = (
        char_references.filter(F.col("lang").isNotNull())
        .drop("pooled")
        .join(word_references, "lang", "left")
    )
    pooled_row = char_references.filter("pooled = 1").first()
    return References(
        checkpoint_with_stats(language_references),
        pooled_row and pooled_row["char_shares"],
    )


def evaluate_quality(
    docs: DataFrame,
    references: References | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add counts, Jensen-Shannon distances and pass/fail flags to a DataFrame with ``text`` and ``lang``.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts
    words inside five-word windows that occur more than once. ``base_failed`` flags texts that are too
    short or too repetitive. ``kept`` also requires ``char_distance`` and ``word_distance`` to be within
    their thresholds. A distance is null, and passes its check, if the text is too short or has no reference.
    If ``references`` is omitted, it is fitted on ``docs``.

    Null text is treated as empty and fails. Texts are never truncated. A null or unknown language is
    compared only with the corpus-wide character distribution. Rows are evaluated independently, so
    duplicates get the same result and ids are ignored. Other columns are preserved unless their names
    collide with an output column. Empty input returns an empty result.
    """
    references = references or fit_references(docs)
    text, words = F.col("text"), F.col("words")
    df = docs.select(
        passthrough_struct(docs, OUTPUTS), "lang", text_or_empty().alias("text")
    )
    df = _with_char_columns(
        skew_join(df, references.languages, "lang", "documents", "left")
    )
    df = df.withColumn("words", split_words(text)).withColumn(
        "marks", _window_hashes(words)
    )
    nonblank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    profile = F.struct(
        F.size(words).alias("n_words"),
        (F.col("unspaced") - _count_char_class(r"\s")).alias("word_chars"),
        _count_char_class(SYMBOLS.replace("&", r"\&")).alias("n_symbols"),
        let(
            nonblank_lines,
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
        ).alias("n_dup_lines"),
        _count_repeated_words(words, F.col("marks")).alias("n_repeat_words"),
        _character_counts().alias("char_counts"),
        F.when(
            F.col("common_words").isNotNull(), _common_word_counts(text, words)
        ).alias("word_counts"),
    )
    pooled_shares = F.lit(references.char_shares).cast("array<double>")
    profiled = df.select(
        ROW,
        F.coalesce("char_shares", pooled_shares).alias("char_shares"),
        "word_shares",
        evaluate_once(profile).alias("own"),
    ).select(ROW, "char_shares", "word_shares", "own.*")

    profiled = profiled.withColumns({name: F.col(name).cast("long") for name in COUNTS})
    scored = profiled.withColumns(
        {
            "char_distance": _distance_with_min_count(
                F.col("char_counts"), F.col("char_shares"), rules.min_chars
            ),
            "word_distance": _distance_with_min_count(
                F.col("word_counts"), F.col("word_shares"), rules.min_terms
            ),
            "base_failed": (F.col("n_words") < rules.min_words)
            | (
                100 * F.col("n_repeat_words")
                > rules.max_repeat_percent * F.col("n_words")
            ),
        }
    )

    def is_within_threshold(kind: str, threshold: float) -> Column:
        tolerance = (
            rules.chance * F.size(f"{kind}_counts") / F.greatest("n_words", F.lit(1))
        )
        return F.coalesce(
            F.col(f"{kind}_distance") <= F.sqrt(threshold**2 + tolerance), F.lit(True)
        )

    passes_checks = (
        ~F.col("base_failed")
        & is_within_threshold("char", rules.max_char_distance)
        & is_within_threshold("word", rules.max_word_distance)
    )
    return scored.withColumn("kept", passes_checks).select(f"{ROW}.*", *OUTPUTS)


def drop_low_quality(
    docs: DataFrame,
    references: References | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with only their original columns."""
    evaluated = evaluate_quality(
        docs.select(passthrough_struct(docs).alias("doc"), "text", "lang"),
        references,
        rules,
    )
    return evaluated.filter("kept").select("doc.*")


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the distance (0 to 1) between two histograms, each normalized to sum to one; null if either is empty."""

    def half_kl_term(p: Column, q: Column) -> Column:
        return F.when(p == 0, 0.0).otherwise(p * F.log2(2 * p / (p + q)) / 2)

    terms = F.zip_with(
        _to_proportions(left),
        _to_proportions(right),
        lambda p, q: half_kl_term(p, q) + half_kl_term(q, p),
    )
    return F.sqrt(F.abs(_array_sum(terms)))


def _distance_with_min_count(counts: Column, shares: Column, min_count: int) -> Column:
    return F.when(
        _array_sum(counts) >= min_count, jensen_shannon_distance(counts, shares)
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _to_proportions(counts: Column) -> Column:
    return let(
        counts,
        lambda arr: let(
            _array_sum(arr),
            lambda total: F.transform(arr, lambda n: F.try_divide(n, total)),
        ),
    )


def _normalize_text(text: Column) -> Column:
    """Lowercase the text and remove everything except letters, combining marks, digits and whitespace."""
    return F.regexp_replace(
        F.lower(text), rf"[^{_LATIN_LOWER_CASE} \s\p{{L}}\p{{M}}\p{{N}}]+", ""
    )


def _common_word_counts(text: Column, words: Column) -> Column:
    """Return the count of each word in ``common_words``, followed by the total count of all other words."""

    def lookup_positions(vocabulary: Column) -> Column:
        return F.array_remove(
            F.transform(
                split_words(_normalize_text(text)),
                lambda term: F.find_in_set(term, vocabulary),
            ),
            0,
        )

    def build_histogram(positions: Column) -> Column:
        bins = F.transform(
            "common_words",
            lambda _, index: F.size(positions)
            - F.size(F.array_remove(positions, index + 1)),
        )
        return F.array_append(bins, F.size(words) - F.size(positions))

    return let(
        let(F.array_join("common_words", ","), lookup_positions), build_histogram
    )


def _with_char_columns(df: DataFrame) -> DataFrame:
    """Add ``unspaced`` (length of ``text`` without spaces) and ``unusual`` (``text`` without spaces or lowercase letters).

    This removes most characters from typical prose, so ``unusual`` is cheap to search.
    """
    # An explicit character list matches several times faster than a Unicode category.
    non_lowercase = F.regexp_replace(
        F.regexp_replace("text", f"[{_LATIN_LOWER_CASE} ]+", ""), r"\p{Ll}+", ""
    )
    return df.withColumns(
        {"unspaced": F.length(F.replace("text", F.lit(" "))), "unusual": non_lowercase}
    )


def _count_char_class(characters: str) -> Column:
    return F.length(F.regexp_replace("unusual", f"[^{characters}]+", ""))


def _character_counts() -> Column:
    """Return character counts for lowercase letters, whitespace, each of ``CHARACTER_CLASSES``, and all others."""
    non_space_count = F.col("unspaced")
    non_lowercase_count = F.length("unusual")

    def build_histogram(class_counts: Column) -> Column:
        leading_bins = F.array(
            non_space_count - non_lowercase_count,
            F.length("text") - non_space_count + class_counts[0],
        )
        other_count = non_lowercase_count - _array_sum(class_counts).cast("int")
        return F.concat(
            leading_bins,
            F.slice(class_counts, 2, len(CHARACTER_CLASSES)),
            F.array(other_count),
        )

    return let(
        F.array(*map(_count_char_class, (r"\s\p{Z}", *CHARACTER_CLASSES))),
        build_histogram,
    )


def _window_hashes(words: Column) -> Column:
    """Return a sorted array with one packed hash per word window.

    The high bits hash the window's first two and last two words, and the low bits hold its start index.
    Spark sorts numbers fastest when they are non-nullable and the result is a separate column.
    """

    def pack_hash(window_hash: Column, start: Column) -> Column:
        return F.coalesce(
            F.shiftleft(window_hash, _START_MASK.bit_length()).bitwiseOR(start),
            F.lit(0),
        )

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    for offset in (1, WINDOW_WORDS - 2):
        hashes = _zip_with_lead(
            hashes, offset, lambda current, lead: current.bitwiseXOR(lead)
        )
    return F.sort_array(
        F.transform(
            F.slice(hashes, 1, F.greatest(F.size(words) - WINDOW_WORDS + 1, F.lit(0))),
            pack_hash,
        )
    )


def _count_repeated_words(words: Column, packed_hashes: Column) -> Column:
    """Count the words covered by repeated windows. Hash matches are compared in full to rule out collisions."""

    def match_hashes(packed_hash: Column, next_hash: Column) -> Column:
        return F.when(
            packed_hash.bitwiseOR(_START_MASK) >= next_hash,
            F.array(packed_hash, next_hash),
        )

    def extract_window(start: Column) -> Column:
        text = F.concat_ws(
            " ", *(F.get(words, start + offset) for offset in range(WINDOW_WORDS))
        )
        return F.struct(text.alias("text"), start.alias("start"))

    def match_texts(window: Column, next_window: Column) -> Column:
        return F.when(
            window["text"] == next_window["text"],
            F.array(window["start"], next_window["start"]),
        )

    def count_non_overlapping(start: Column, next_start: Column) -> Column:
        return F.least(next_start - start, F.lit(WINDOW_WORDS))

    candidates = F.array_distinct(
        F.flatten(F.array_compact(_zip_with_lead(packed_hashes, 1, match_hashes)))
    )
    starts = F.transform(
        candidates, lambda packed_hash: packed_hash.bitwiseAND(_START_MASK).cast("int")
    )
    repeated_starts = F.flatten(
        F.array_compact(
            _zip_with_lead(
                F.sort_array(F.transform(starts, extract_window)), 1, match_texts
            )
        )
    )
    return _array_sum(
        _zip_with_lead(
            F.sort_array(F.array_distinct(repeated_starts)), 1, count_non_overlapping
        )
    ).cast("int")


def _zip_with_lead(
    values: Column, offset: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Combine each element with the one ``offset`` positions ahead, or with null past the end of the array."""
    return let(
        values,
        lambda arr: F.zip_with(arr, F.slice(arr, offset + 1, F.size(arr)), combine),
    )
