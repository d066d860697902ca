"""Classify URLs with allow and block rules, falling back to naive Bayes on their words if no rule matches."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.expressions import array_literal
from riskloom.llm.frames import (
    ROW,
    passthrough_struct,
    skew_join,
    checkpoint_with_stats,
    text_or_empty,
)
from riskloom.llm.url_words import with_url_words
from riskloom.runtime import CheckpointedFrame

RULE_SCHEMA = "host string, path string, verdict string"
OUTPUTS = ("host", "path", "rule", "verdict", "words", "block_log_odds")

# Words that indicate gambling, adult, pill-selling, advertising and spam sites.
SEED_WORDS = (
    *("casino", "poker", "bets", "betting", "jackpot"),
    *("adult", "porn", "xxx", "escort"),
    *("pills", "viagra"),
    *("ads", "adserver", "spam", "warez"),
)

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlClassifier:
    """Multinomial naive Bayes: the log odds of blocking are ``prior`` plus the ``weight`` of each ``word``."""

    lexicon: Mapping[str, float]
    weights: CheckpointedFrame
    prior: float


def fit_url_classifier(
    urls: DataFrame,
    lexicon: Mapping[str, float],
    label: str | None = None,
    seed_words: Sequence[str] = SEED_WORDS,
) -> UrlClassifier:
    """Fit a classifier on all rows with a non-null boolean ``label``, where true means the ``url`` is blocked.

    Without labels, URLs containing a seed word are labeled as blocked, and the model learns the words that
    co-occur with the seeds. Each word is smoothed with two pseudocounts, split between the classes in proportion
    to their size, so that rare words are not biased toward the minority class and unseen words have zero weight.
    """
    examples = _with_words(
        urls.select("url", *([F.col(label).alias("blocked")] if label else [])), lexicon
    )
    if label is None:
        examples = examples.withColumn(
            "blocked", F.arrays_overlap("words", array_literal(seed_words, "string"))
        )
    examples = checkpoint_with_stats(
        examples.filter("blocked IS NOT NULL").select("blocked", "words")
    ).frame

    class_sizes = {
        row[0]: row[1:]
        for row in examples.groupBy("blocked")
        .agg(F.count("*"), F.sum(F.size("words")))
        .collect()
    }
    (blocked_urls, blocked_words), (allowed_urls, allowed_words) = (
        class_sizes.get(is_blocked, (0, 0)) for is_blocked in (True, False)
    )
    blocked_fraction = (blocked_words + 1) / (blocked_words + allowed_words + 2)
    blocked_count = F.count_if(F.col("blocked"))
    allowed_count = F.count_if(~F.col("blocked"))
    weight = F.log1p(blocked_count / (2 * blocked_fraction)) - F.log1p(
        allowed_count / (2 * (1 - blocked_fraction))
    )
    words = examples.select("blocked", F.explode("words").alias("word"))
    weights = checkpoint_with_stats(
        words.groupBy("word").agg(weight.alias("weight"), F.count("*").alias("uses"))
    )
    return UrlClassifier(
        lexicon, weights, math.log((blocked_urls + 1) / (allowed_urls + 1))
    )


def classify_urls(
    pages: DataFrame, classifier: UrlClassifier, rules: DataFrame
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``words`` and ``block_log_odds`` to each row with a ``url``.

    A rule (``RULE_SCHEMA``) matches its host and all subdomains if its path is a prefix of the URL's. The
    longest match wins; ties go to the longer host, then to 'block'. If no rule matches, the verdict is
    'block' for positive log odds and 'allow' otherwise.

    A null URL, or one without '://', has an empty host and path and is classified by the prior. URLs are
    never truncated. Rows are classified independently, so duplicates and rows with null ids are kept. Other
    columns are preserved unless they share an output's name; they are shuffled, so drop large ones first.
    Empty input gives an empty result.
    """
    parsed = _with_words(
        pages.select(passthrough_struct(pages, OUTPUTS), "url"), classifier.lexicon
    )
    parsed = checkpoint_with_stats(
        parsed.drop("url").withColumn("serial", F.monotonically_increasing_id())
    ).frame
    weighted_words = skew_join(
        parsed.select("serial", F.explode("words").alias("word")),
        classifier.weights,
        "word",
        "uses",
    )
    evidence = weighted_words.groupBy("serial").agg(F.sum("weight").alias("evidence"))

    matched_rule = F.get(
        F.filter(
            "rules", lambda candidate: F.col("path").startswith(candidate["path"])
        ),
        0,
    )
    classified = (
        skew_join(parsed, _rules_by_host(parsed, rules), "host", "pages", "left")
        .select(*parsed.columns, matched_rule.alias("chosen"))
        .join(evidence, "serial", "left")
        .withColumn(
            "block_log_odds",
            F.round(F.coalesce("evidence", F.lit(0.0)) + classifier.prior, 9),
        )
        .withColumn("rule", F.concat("chosen.host", "chosen.path"))
        .withColumn(
            "verdict",
            F.expr(
                "coalesce(chosen.verdict, if(block_log_odds > 0, 'block', 'allow'))"
            ),
        )
    )
    return classified.select(f"{ROW}.*", *OUTPUTS)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _with_words(urls: DataFrame, lexicon: Mapping[str, float]) -> DataFrame:
    host, path = (
        F.regexp_extract(text_or_empty("url"), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    parsed = urls.withColumns({"host": _lower_ascii(host), "path": path})
    return with_url_words(parsed, F.concat("host", "path"), lexicon)


def _rules_by_host(pages: DataFrame, rules: DataFrame) -> CheckpointedFrame:
    """Return each host's ``pages`` count and the ``rules`` for it and its parent domains, highest priority first."""
    host = _lower_ascii(F.col("host"))
    path = text_or_empty("path")
    priority = F.struct(F.length(F.concat(host, path)), F.length(host)).alias(
        "strength"
    )
    rule = F.struct(priority, "verdict", host.alias("host"), path.alias("path"))
    valid_rules = checkpoint_with_stats(
        rules.dropna(subset=["host", "verdict"]).select(
            host.alias("suffix"), rule.alias("rule")
        )
    )
    max_depth = (
        valid_rules.frame.agg(F.max(F.size(F.split("suffix", r"\.")))).first()[0] or 1
    )
    rules_by_suffix = valid_rules.frame.groupBy("suffix").agg(
        F.collect_list("rule").alias("rules")
    )

    hosts = checkpoint_with_stats(
        pages.groupBy("host").agg(F.count("*").alias("pages"))
    ).frame
    suffixes = F.array_distinct(
        F.array(
            *(
                F.substring_index("host", ".", -depth)
                for depth in range(1, max_depth + 1)
            )
        )
    )
    host_suffixes = hosts.withColumn("suffix", F.explode(suffixes))
    suffix_lookup = checkpoint_with_stats(
        host_suffixes.groupBy("suffix").count().join(rules_by_suffix, "suffix", "left")
    )
    sorted_rules = F.sort_array(F.flatten(F.collect_list("rules")), asc=False).alias(
        "rules"
    )
    return checkpoint_with_stats(
        skew_join(host_suffixes, suffix_lookup, "suffix", "count")
        .groupBy("host", "pages")
        .agg(sorted_rules)
    )
