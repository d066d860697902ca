"""Word segmentation for URLs, using a unigram language model learned from a corpus."""

import math
import re
from collections import ChainMap
from collections.abc import Iterable, Iterator, Mapping
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.frames import skew_join, checkpoint_with_stats
from riskloom.runtime import collect_bounded, register_module_by_value

register_module_by_value(__name__)

MAX_WORD_LENGTH = 24
NUMBER_TOKEN = "0"

# An out-of-vocabulary string has a base probability of 1e-7, divided by ten for each letter.
_UNKNOWN_COST = -math.log(1e-7)
_LETTER_COST = math.log(10)
_ADDED_WORD_COST = -math.log(1e-4)


class Lexicon(dict[str, float]):
    """Costs of the most frequent words, plus a DataFrame of all ``others``, whose cost is the log of ``rarity``."""

    def __init__(self, frequent_costs: Mapping[str, float], rare_words: DataFrame):
        super().__init__(frequent_costs)
        self.others = rare_words


def learn_lexicon(
    texts: DataFrame, size: int = 2**16, added: Iterable[str] = ()
) -> Lexicon:
    """Compute the cost (negative log probability) of every a-z word in the ``text`` column.

    The ``size`` most frequent words are held in memory and broadcast; ``size`` does not affect segmentation.
    The ``added`` words are treated as fairly common even if they are missing from the corpus.
    """
    words = texts.select(F.explode(F.split(F.lower("text"), r"\P{L}+")).alias("word"))
    counts = checkpoint_with_stats(
        words.groupBy("word")
        .count()
        .filter(F.col("word").rlike(f"^[a-z]{{1,{MAX_WORD_LENGTH}}}$"))
    ).frame
    total = counts.agg(F.sum("count")).first()[0]
    top_words = collect_bounded(
        counts.orderBy(F.desc("count"), "word").limit(size), size, "words"
    )
    costs = {row["word"]: math.log(total / row["count"]) for row in top_words}
    rare_words = counts
    if top_words:
        count, cutoff = F.col("count"), top_words[-1]
        rare_words = counts.filter(
            (count < cutoff["count"])
            | (count == cutoff["count"]) & (F.col("word") > cutoff["word"])
        )
    frequent_costs = costs | {
        word: min(costs.get(word, math.inf), _ADDED_WORD_COST) for word in added
    }
    return Lexicon(
        frequent_costs,
        rare_words.select("word", (F.lit(total) / F.col("count")).alias("rarity")),
    )


def segment(text: str, costs: Mapping[str, float]) -> list[str]:
    """Split ``text`` into its most likely words with the Viterbi algorithm. Ties go to the longer last word."""
    best = [(0.0, 0)]
    for end in range(1, len(text) + 1):
        best.append(
            min(
                (
                    best[start][0]
                    + costs.get(
                        text[start:end], _UNKNOWN_COST + _LETTER_COST * (end - start)
                    ),
                    start,
                )
                for start in range(max(0, end - MAX_WORD_LENGTH), end)
            )
        )
    words, end = [], len(text)
    while end:
        words.append(text[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def with_url_words(
    df: DataFrame, address: Column, lexicon: Mapping[str, float]
) -> DataFrame:
    """Add the ``words`` of a host and path: letter runs are segmented, and each digit run becomes ``NUMBER_TOKEN``."""

    @F.arrow_udf("array<string>")
    def extract_runs(texts: pa.Array) -> pa.Array:
        runs_per_text = (
            re.findall(r"[^\W\d_]+|\d+", unquote(text or "").lower())
            for text in texts.to_pylist()
        )
        return pa.array(
            [
                [NUMBER_TOKEN if run.isdecimal() else run for run in runs]
                for runs in runs_per_text
            ],
            pa.list_(pa.string()),
        )

    indexed = checkpoint_with_stats(
        df.withColumns(
            {"_runs": extract_runs(address), "_serial": F.monotonically_increasing_id()}
        )
    ).frame
    exploded = indexed.select("_serial", F.posexplode("_runs").alias("place", "run"))
    segmented = checkpoint_with_stats(
        _segment_runs(exploded.groupBy("run").agg(F.count("*").alias("uses")), lexicon)
    )
    ordered_words = F.expr(
        "flatten(sort_array(collect_list(struct(place, words))).words) AS words"
    )
    words_by_row = (
        skew_join(exploded, segmented, "run", "uses")
        .groupBy("_serial")
        .agg(ordered_words)
    )
    return indexed.join(words_by_row, "_serial", "left").select(
        *df.columns, F.expr("nvl(words, array()) AS words")
    )


def _segment_runs(runs: DataFrame, lexicon: Mapping[str, float]) -> DataFrame:
    """Add the ``words`` of each distinct ``run``."""
    broadcast_costs = runs.sparkSession.sparkContext.broadcast(dict(lexicon))

    def segment_run(run: str, rare_words: list[dict] | None) -> list[str]:
        frequent_costs = broadcast_costs.value
        rare_costs = {
            row["word"]: min(
                math.log(row["rarity"]), frequent_costs.get(row["word"], math.inf)
            )
            for row in rare_words or ()
        }
        return segment(
            run, ChainMap(rare_costs, frequent_costs) if rare_costs else frequent_costs
        )

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [
                segment_run(row["run"], row.get("rare")) for row in batch.to_pylist()
            ]
            yield batch.select(["run", "uses"]).append_column(
                "words", pa.array(words, pa.list_(pa.string()))
            )

    enriched_runs = (
        _with_rare_words(runs, lexicon.others) if isinstance(lexicon, Lexicon) else runs
    )
    return enriched_runs.mapInArrow(
        segment_batches, "run string, uses long, words array<string>"
    )


def _with_rare_words(runs: DataFrame, rare_words: DataFrame) -> DataFrame:
    """Add ``rare``: the rows of ``rare_words`` whose word is a substring of the run."""
    runs = checkpoint_with_stats(
        runs.withColumn("run_id", F.monotonically_increasing_id())
    ).frame
    suffixes = runs.selectExpr(
        "run_id", "run", "explode(sequence(1, length(run))) AS start"
    ).selectExpr("run_id", f"substring(run, start, {MAX_WORD_LENGTH}) AS tail")
    substrings = suffixes.selectExpr(
        "run_id",
        "explode(transform(sequence(1, length(tail)), n -> left(tail, n))) AS word",
    )
    matched_words = checkpoint_with_stats(
        substrings.groupBy("word").count().join(rare_words, "word")
    )
    rare_agg = F.collect_set(F.struct("word", "rarity")).alias("rare")
    return runs.join(
        skew_join(substrings, matched_words, "word", "count")
        .groupBy("run_id")
        .agg(rare_agg),
        "run_id",
        "left",
    )
