"""Train a hashed maximum-entropy language model on a corpus and score texts with it.

The weights grow with the training tokens, so they stay in a distributed table and tokens are shuffled
to them. Templates with the same first context word form a stage, whose weights are sharded by that
word. Each token is routed to one shard per stage along with its accumulated log odds. This data is many
times larger than the text, so shards are processed in passes, with only one pass's tokens on disk at a time.
Each last-stage shard scores the corpus right after training on it, so its weights are materialized only
when needed to score other texts. The vocabulary is broadcast.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from itertools import groupby, pairwise
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.buffers import (
    broadcast_compressed,
    compress_ints,
    decompress_ints,
    rebatch_arrays,
    concat_binary,
    pack_binary,
)
from riskloom.llm.frames import (
    low_footprint_conf,
    checkpoint_with_stats,
    checkpoint_by_key,
    union_by_key,
)
from riskloom.llm.maxent import WordClassTree, Predictor, build_class_tree, hash_tokens
from riskloom.llm.words import chain, run_starts, mix64, text_slices
from riskloom.operators.stacking import union_all
from riskloom.runtime import register_module_by_value, get_shuffle_partitions

register_module_by_value(__name__)

# A packet holds packed tokens and their logit shifts or, if step is negative, a block of the shard's weights.
_PACKET_SCHEMA = "shard int, step int, tokens binary, values binary"
_WEIGHTS_PER_BLOCK = 2**16
_TOKEN_ROUTING_BATCH_SIZE = 2**19
_RANK_BYTES_PER_TASK = 2**25
# Every pass rereads the texts and the earlier stages' weights, so more passes would cost more than they save.
_MOST_TURNS = 20
# Tokens routed to the first stage have no logit shifts yet, so about this many times more fit in a pass.
_BARE_TOKENS_PER_TOKEN = 3
# Gains are summed in fixed point, as two integers: the first and second fractional digits in this base.
_GAIN_BASE = 2**24
_GAIN_BATCH_SIZE = 2**19
# Compressed serials and high and low gain digits for texts in the same block of serials.
_GAIN_SUMS_SCHEMA = "block long, texts long, sums array<binary>"
_SERIALS_PER_BLOCK = 2**16
# Bounds the sum of weights so that its exponential cannot overflow.
_LARGEST_LOGIT = 24.0


@dataclass(frozen=True)
class ModelSettings:
    """Model structure and training hyperparameters.

    The default ``templates`` are a bigram, a trigram and a skip-one feature: each lists the lags of its
    context words. Each is hashed into at least ``weights_per_token`` weights per training token, with one
    shard per ``shard_tokens``. Each stage is trained on top of the earlier ones for one epoch of ``steps``
    mini-batches. After each mini-batch, a weight is updated by ``learning_rate`` times its gradient,
    divided by the sum of its accumulated curvature and ``prior``.
    """

    templates: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,))
    weights_per_token: int = 1
    shard_tokens: int = 2**19
    steps: int = 6
    learning_rate: float = 0.6
    prior: float = 10.0


class Stage(NamedTuple):
    """Templates with the same first context word. ``reach`` is the maximum lag of any template in the model."""

    templates: tuple[tuple[int, ...], ...]
    reach: int
    shards: int
    steps: int

    @property
    def token_type(self) -> np.dtype:
        """The dtype of a token record: its text's serial and the ranks of its word and the preceding words."""
        return np.dtype([("serial", np.int64), ("ranks", np.int32, (self.reach + 1,))])

    def shards_of(self, ranks: np.ndarray) -> np.ndarray:
        return ranks[:, self.templates[0][0]] % self.shards

    def predictor(
        self, class_tree: WordClassTree, ranks: np.ndarray, shifts: bytes | pa.Buffer
    ) -> Predictor:
        histories = (
            reduce(chain, (ranks[:, lag].astype(np.uint64) for lag in template))
            for template in self.templates
        )
        features = [(mix64(history) >> 2).view(np.int64) for history in histories]
        return Predictor(
            class_tree, ranks[:, 0].copy(), features, np.frombuffer(shifts, np.float16)
        )


class _MergedPacket(NamedTuple):
    """Concatenated packets with the same shard and step."""

    shard: int
    step: int
    tokens: np.ndarray
    values: pa.Buffer


_Trainer = Callable[[int, Iterable[_MergedPacket]], np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``ranked`` holds the hash and count of every training word, by descending frequency.

    ``total`` is the sum of count + 1 over all words and one unknown word, and ``bundles`` holds the ``corpus``
    encoded as ranks. ``turns`` holds the shard range of each pass, balanced by the token counts in ``loads``.
    ``earlier_weights`` has one table for each stage except the last.
    """

    settings: ModelSettings
    corpus: DataFrame
    bundles: DataFrame
    train_tokens: int
    total: int
    ranked: Broadcast
    classes: Broadcast
    stages: Sequence[Stage] = ()
    loads: Sequence[float] = ()
    turns: Sequence[range] = ()
    earlier_weights: Sequence[DataFrame] = ()

    @cached_property
    def vocabulary(self) -> DataFrame:
        """The ``count`` of every training ``word``, keyed by its 64-bit hash."""
        words, counts = self.ranked.value
        return self.corpus.sparkSession.createDataFrame(
            pa.table({"word": words.view(np.int64), "count": counts})
        )

    @cached_property
    def weights(self) -> Sequence[DataFrame]:
        """One weight table per stage. The last is trained and checkpointed on first access."""
        return [*self.earlier_weights, _train_next_stage(self)] if self.stages else []


def fit_language_model(
    docs: DataFrame,
    settings: ModelSettings = ModelSettings(),
    held_out: Column | None = None,
) -> LanguageModel:
    """Train on all rows of ``docs``, including duplicates, except those where ``held_out`` is true.

    Tokens are ASCII-lowercased words followed by an end token. A null text has only the end token. With no
    training rows, the vocabulary is empty and every text scores 0.
    """
    sc = docs.sparkSession.sparkContext
    is_training = F.lit(True) if held_out is None else ~held_out.eqNullSafe(True)
    counts_df = (
        docs.where(is_training)
        .select("text")
        .mapInArrow(_count_tokens, "word long, count long")
    )
    with low_footprint_conf(docs.sparkSession):
        vocabulary = (
            counts_df.groupBy("word").agg(F.sum("count").alias("count")).toArrow()
        )
    vocabulary = vocabulary.sort_by([("count", "descending"), ("word", "ascending")])
    words = vocabulary["word"].to_numpy().view(np.uint64)
    counts = vocabulary["count"].to_numpy()
    vocab_broadcast = broadcast_compressed(sc, (words, counts))
    tree_broadcast = broadcast_compressed(sc, tuple(build_class_tree(counts)))

    train_tokens = int(counts.sum())
    bundles_df = _build_bundles(docs, is_training, settings.steps, vocab_broadcast)
    model = LanguageModel(
        settings,
        docs,
        bundles_df,
        train_tokens,
        train_tokens + len(words) + 1,
        vocab_broadcast,
        tree_broadcast,
    )
    if not train_tokens:
        return model
    max_lag = max(map(max, settings.templates))
    num_shards = math.ceil(train_tokens / settings.shard_tokens)
    by_first_word = groupby(sorted(settings.templates), itemgetter(0))
    stages = [
        Stage(tuple(templates), max_lag, num_shards, settings.steps)
        for _, templates in by_first_word
    ]
    loads = np.bincount(np.arange(len(counts)) % num_shards, counts, num_shards)
    passes = _plan_shard_passes(
        loads, min(math.ceil(num_shards / sc.defaultParallelism), _MOST_TURNS)
    )
    model = replace(model, stages=stages, loads=loads, turns=passes)
    for _ in stages[:-1]:
        model = replace(
            model, earlier_weights=[*model.earlier_weights, _train_next_stage(model)]
        )
    return model


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each input row.

    ``score`` is the log10 probability of the full, untruncated text, and ``base_score`` is the same under
    the add-one unigram model. Out-of-vocabulary words map to one unknown word. A null or blank text is scored
    as its end token. Null and duplicate ids keep their own rows. Other columns are ignored, and empty input
    returns an empty result. Passing the same DataFrame object used for fitting takes the least disk and time.
    """
    bundles_df = model.bundles
    if docs is not model.corpus:
        bundles_df = _build_bundles(
            docs, F.lit(False), model.settings.steps, model.ranked
        )
    texts_df = bundles_df.select(F.inline("texts")).withColumn(
        "doc_id", F.col("doc_id").cast("long")
    )
    scored_df = (
        texts_df.join(_compute_gains(bundles_df, model), "serial")
        if model.stages
        else texts_df.withColumn("gain", F.lit(0.0))
    )
    base_score = F.col("log_counts") - F.col("n_tokens") * math.log10(model.total)
    score = base_score + F.col("gain")
    return scored_df.select(
        "doc_id",
        "n_tokens",
        "n_known",
        base_score.alias("base_score"),
        score.alias("score"),
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"]
        tokens = [
            hash_tokens(texts[row_slice]).values.view(np.int64)
            for row_slice in text_slices(texts)
        ]
        yield pa.record_batch(
            pc.value_counts(pa.chunked_array(tokens, pa.int64())).flatten(),
            ["word", "count"],
        )


def _build_bundles(
    docs: DataFrame, is_training: Column, steps: int, vocab_broadcast: Broadcast
) -> DataFrame:
    """Encode and checkpoint rows of several ``texts``, with their unigram sums and compressed token ``ranks``.

    A text's unique ``serial`` modulo ``steps + 1`` is its training step, or ``steps`` if it is held out.
    """

    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = vocab_broadcast.value
        index = pd.Index(words)
        log_counts = np.log10(np.append(counts, 0) + 1)
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in text_slices(batch["text"])
        ):
            tokens = hash_tokens(chunk["text"])
            ranks = index.get_indexer(tokens.values) % len(log_counts)
            text_starts = tokens.offsets[:-1]
            texts = pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "serial": chunk["serial"],
                    "n_tokens": tokens.lengths,
                    "n_known": np.add.reduceat(ranks < len(words), text_starts),
                    "log_counts": np.add.reduceat(log_counts[ranks], text_starts),
                }
            )
            bundle = pa.ListArray.from_arrays([0, len(texts)], texts.to_struct_array())
            yield pa.record_batch(
                {"texts": bundle, "ranks": [compress_ints(ranks.astype(np.int32))]}
            )

    step = F.when(
        is_training, F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(steps))
    ).otherwise(steps)
    serial = F.monotonically_increasing_id() * (steps + 1) + step
    numbered_df = docs.select("doc_id", serial, "text").toDF("doc_id", "serial", "text")
    text_schema = f"doc_id {numbered_df.dtypes[0][1]}, serial long, n_tokens long, n_known long, log_counts double"
    bundles = checkpoint_with_stats(
        numbered_df.mapInArrow(
            encode_texts, f"texts array<struct<{text_schema}>>, ranks array<binary>"
        )
    )
    vocab_broadcast.unpersist()
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return bundles.frame.coalesce(
        parallelism * max(1, bundles.bytes // (parallelism * _RANK_BYTES_PER_TASK))
    )


def _plan_shard_passes(loads: np.ndarray, count: int) -> list[range]:
    starts = run_starts(
        (np.cumsum(loads) - loads / 2) * count // (loads.sum() + 1)
    ).tolist()
    return [range(start, end) for start, end in pairwise([*starts, len(loads)])]


def _num_weight_partitions(model: LanguageModel) -> int:
    """Return the partition count at which each partition receives about one shard's worth of tokens per pass."""
    return math.ceil(len(model.loads) / len(model.turns))


def _build_stage_input(
    bundles_df: DataFrame, serials: Column, model: LanguageModel, shard_range: range
) -> DataFrame:
    """Build packets for the next stage's shards in ``shard_range``, with logit shifts from ``earlier_weights``."""
    bundles_df = bundles_df.select(serials.alias("serials"), "texts.n_tokens", "ranks")
    packets_df = _route_tokens(
        bundles_df,
        model.stages[0],
        model.stages[len(model.earlier_weights)],
        shard_range,
    )
    for (stage, next_stage), weights_df in zip(
        pairwise(model.stages), model.earlier_weights
    ):
        colocated_df = union_by_key(
            packets_df, weights_df, "shard", _num_weight_partitions(model)
        ).sortWithinPartitions("shard", "step")
        packets_df = _forward_packets(colocated_df, model.classes, stage, next_stage)
    return packets_df


def _route_tokens(
    bundles_df: DataFrame, first: Stage, stage: Stage, shard_range: range
) -> DataFrame:
    """Build packets for the ``first`` stage from the tokens whose ``stage`` shard is in ``shard_range``."""

    def select_tokens(
        serials: pa.ListScalar, n_tokens: pa.ListScalar, compressed_ranks: pa.ListScalar
    ) -> np.ndarray:
        offsets = np.append(0, np.cumsum(n_tokens.values))
        shard_key_lag = stage.templates[0][0]
        ranks = decompress_ints(compressed_ranks, offsets[-1])
        shards = ranks - ranks // stage.shards * stage.shards
        in_range = (shards >= shard_range.start) & (shards < shard_range.stop)
        is_selected = np.roll(in_range, shard_key_lag)
        # The token before each text (the last token, for the first text) is an end token, which also pads the left context.
        is_selected[
            np.minimum(
                offsets[:-1, None] + np.arange(shard_key_lag), offsets[1:, None] - 1
            )
        ] = in_range[-1]
        positions = np.flatnonzero(is_selected)
        tokens = np.empty(len(positions), first.token_type)
        lengths = np.diff(np.searchsorted(positions, offsets))
        tokens["serial"], pad_positions = np.repeat(serials.values, lengths), np.repeat(
            offsets[:-1] - 1, lengths
        )
        for lag in range(stage.reach + 1):
            tokens["ranks"][:, lag] = ranks.take(
                np.maximum(positions - lag, pad_positions)
            )
        return tokens.view(f"V{tokens.itemsize}")

    def emit_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        selected_tokens = (
            select_tokens(*bundle)
            for batch in batches
            for bundle in zip(*batch.columns)
        )
        for tokens in rebatch_arrays(selected_tokens, _TOKEN_ROUTING_BATCH_SIZE):
            packets, *_ = _build_packets(
                first, tokens.view(first.token_type), by_step=stage == first
            )
            yield packets.append_column("values", pa.repeat(b"", len(packets)))

    return bundles_df.mapInArrow(emit_packets, _PACKET_SCHEMA)


def _forward_packets(
    packets_df: DataFrame, tree_broadcast: Broadcast, stage: Stage, next_stage: Stage
) -> DataFrame:
    def apply_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        class_tree = WordClassTree(*tree_broadcast.value)
        for packet, weights in _with_weights(batches, stage):
            next_packets, order, packet_offsets = _build_packets(
                next_stage, packet.tokens, by_step=True
            )
            depths = class_tree.depths.take(packet.tokens["ranks"][:, 0]).astype(
                np.int64
            )
            shift_offsets = np.append(0, np.cumsum(depths[order]))
            shifts = packet.values
            if len(shifts):
                shift_order = np.repeat(
                    np.cumsum(depths)[order] - shift_offsets[1:], depths[order]
                ) + np.arange(shift_offsets[-1])
                shifts = np.frombuffer(shifts, np.float16).take(shift_order).tobytes()
            tokens = np.frombuffer(
                concat_binary(next_packets["tokens"]), stage.token_type
            )
            next_shifts = stage.predictor(class_tree, tokens["ranks"], shifts).shifted(
                weights
            )
            yield next_packets.append_column(
                "values", pack_binary(next_shifts, shift_offsets[packet_offsets])
            )

    return packets_df.mapInArrow(apply_weights, _PACKET_SCHEMA)


def _make_trainer(model: LanguageModel, stage: Stage) -> _Trainer:
    """Return a function that trains a shard's weights on its packets, sizing them by the shard's token count."""
    tree_broadcast = model.classes
    loads = model.loads
    settings = model.settings

    def train_shard(shard: int, packets: Iterable[_MergedPacket]) -> np.ndarray:
        class_tree = WordClassTree(*tree_broadcast.value)
        max_weight = _LARGEST_LOGIT / len(settings.templates)
        shape = (
            len(stage.templates),
            2 ** int(settings.weights_per_token * loads[shard]).bit_length(),
        )
        weights = np.zeros(shape, np.float32)
        curvatures = np.full(shape, settings.prior, np.float32)
        derivatives = np.zeros(shape, complex)
        for _, batch in groupby(packets, attrgetter("step")):
            for packet in batch:
                stage.predictor(
                    class_tree, packet.tokens["ranks"], packet.values
                ).add_slopes(weights, derivatives)
            for block, curvature, derivative in zip(
                _split_weight_blocks(weights),
                _split_weight_blocks(curvatures),
                _split_weight_blocks(derivatives),
            ):
                curvature += derivative.imag
                np.clip(
                    block + settings.learning_rate * derivative.real / curvature,
                    -max_weight,
                    max_weight,
                    out=block,
                )
                derivative.fill(0)
        return weights

    return train_shard


def _split_weight_blocks(table: np.ndarray) -> np.ndarray:
    return table.reshape(-1, min(_WEIGHTS_PER_BLOCK, table.shape[1]))


def _train_next_stage(model: LanguageModel) -> DataFrame:
    """Train the stage after ``earlier_weights`` and checkpoint its weights, partitioned by shard."""
    stage = model.stages[len(model.earlier_weights)]
    trainer = _make_trainer(model, stage)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, packets in groupby(_runs(batches, stage), attrgetter("shard")):
            blocks = _split_weight_blocks(trainer(shard, packets))
            for step, block in enumerate(blocks, -len(blocks)):
                routing_key = {"shard": np.int32([shard]), "step": np.int32([step])}
                yield pa.record_batch(
                    routing_key | {"tokens": [b""], "values": [block.tobytes()]}
                )

    passes, weight_dfs = model.turns, []
    if not model.earlier_weights:
        passes = _plan_shard_passes(
            model.loads, math.ceil(len(passes) / _BARE_TOKENS_PER_TOKEN)
        )
    # Training only needs the step from each serial, and repeated values compress well in a shuffle.
    steps = F.transform("texts.serial", lambda serial: serial % (stage.steps + 1))
    for shard_range in passes:
        packets_df = _build_stage_input(model.bundles, steps, model, shard_range).where(
            F.col("step") < stage.steps
        )
        weights_df = _partition_by_shard(packets_df, len(shard_range)).mapInArrow(
            fit_partition, _PACKET_SCHEMA
        )
        weight_dfs.append(
            checkpoint_by_key(weights_df, "shard", _num_weight_partitions(model))
        )
    return union_all(weight_dfs)


def _compute_gains(bundles_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each text's log10 probability ``gain`` over the unigram model, keyed by ``serial``."""
    tree_broadcast = model.classes
    stage = model.stages[-1]
    trainer = _make_trainer(model, stage) if bundles_df is model.bundles else None

    def compute_token_gains(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        class_tree = WordClassTree(*tree_broadcast.value)
        for packet, weights in _with_weights(batches, stage, trainer):
            gains = stage.predictor(
                class_tree, packet.tokens["ranks"], packet.values
            ).context_gains(weights)
            # Integer sums are order-independent, so identical texts get identical scores.
            digits = np.divmod(
                np.rint(gains * _GAIN_BASE**2).astype(np.int64), _GAIN_BASE
            )
            yield np.stack([packet.tokens["serial"], *digits])

    partial_sums = []
    for shard_range in model.turns:
        packets_df = _build_stage_input(
            bundles_df, F.col("texts.serial"), model, shard_range
        )
        if not trainer:
            packets_df = packets_df.union(
                model.weights[-1].where(
                    F.col("shard").between(shard_range[0], shard_range[-1])
                )
            )
        by_shard_df = _partition_by_shard(packets_df, len(shard_range)).mapInArrow(
            lambda batches: _aggregate_gains(compute_token_gains(batches)),
            _GAIN_SUMS_SCHEMA,
        )
        by_block_df = by_shard_df.repartition("block").sortWithinPartitions("block")
        partial_sums.append(
            checkpoint_with_stats(
                by_block_df.mapInArrow(
                    lambda batches: _aggregate_gains(_decode_gain_sums(batches)),
                    _GAIN_SUMS_SCHEMA,
                )
            ).frame
        )
    digits_df = (
        union_all(partial_sums)
        .groupBy("block")
        .applyInArrow(_gain_sums_to_table, "serial long, high long, low long")
    )
    gain = (F.sum("high") + F.sum("low") / _GAIN_BASE) / _GAIN_BASE
    return checkpoint_with_stats(
        digits_df.groupBy("serial").agg(gain.alias("gain"))
    ).frame


def _aggregate_gains(gains: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Partially aggregate (serial, high digit, low digit) arrays, summing by serial within each batch."""
    for serials, *digits in rebatch_arrays(gains, _GAIN_BATCH_SIZE):
        order = np.argsort(serials)
        serial_starts = run_starts(serials := serials[order])
        sums = np.stack(
            [
                serials[serial_starts],
                *(np.add.reduceat(digit[order], serial_starts) for digit in digits),
            ]
        )
        block_starts = run_starts(blocks := sums[0] // _SERIALS_PER_BLOCK)
        compressed_sums = [
            compress_ints(block_sums)
            for block_sums in np.split(sums, block_starts[1:], axis=1)
        ]
        yield pa.record_batch(
            {
                "block": blocks[block_starts],
                "texts": np.diff(block_starts, append=len(blocks)),
                "sums": compressed_sums,
            }
        )


def _decode_gain_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for num_texts, compressed_sums in zip(
            batch["texts"].to_pylist(), batch["sums"]
        ):
            yield decompress_ints(compressed_sums, 3 * num_texts).reshape(3, num_texts)


def _gain_sums_to_table(block: pa.Table) -> pa.Table:
    sums = _decode_gain_sums(_aggregate_gains(_decode_gain_sums(block.to_batches())))
    return pa.table(list(np.hstack(list(sums))), ["serial", "high", "low"])


def _partition_by_shard(packets_df: DataFrame, num_shards: int) -> DataFrame:
    num_partitions = min(num_shards, get_shuffle_partitions(packets_df.sparkSession))
    return packets_df.repartitionById(num_partitions, "shard").sortWithinPartitions(
        "shard", "step"
    )


def _build_packets(
    stage: Stage, tokens: np.ndarray, by_step: bool
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """Return packets (without values) for the shards of ``stage``, the token sort order and the packet offsets."""
    routing_keys = stage.shards_of(tokens["ranks"]).astype(np.int64) * (stage.steps + 1)
    if by_step:
        routing_keys += tokens["serial"] % (stage.steps + 1)
    # Downcast the keys because NumPy uses radix sort for narrow integer types.
    order = np.argsort(
        routing_keys.astype(np.min_scalar_type(routing_keys.max())), kind="stable"
    )
    starts = run_starts(routing_keys := routing_keys[order])
    shards, steps = np.int32(np.divmod(routing_keys[starts], stage.steps + 1))
    offsets = np.append(starts, len(tokens))
    return (
        pa.record_batch(
            {
                "shard": shards,
                "step": steps,
                "tokens": pack_binary(tokens.take(order), offsets),
            }
        ),
        order,
        offsets,
    )


def _runs(batches: Iterator[pa.RecordBatch], stage: Stage) -> Iterator[_MergedPacket]:
    """Merge each batch's sorted packets by shard and step. All weight blocks are treated as step -1."""
    for batch in batches:
        shards = batch["shard"].to_numpy().astype(np.int64)
        steps = np.maximum(batch["step"].to_numpy(), -1)
        for start, end in pairwise([*run_starts((shards << 32) + steps), len(batch)]):
            tokens, values = (
                concat_binary(batch[name][start:end]) for name in ("tokens", "values")
            )
            yield _MergedPacket(
                shards[start],
                steps[start],
                np.frombuffer(tokens, stage.token_type),
                values,
            )


def _with_weights(
    batches: Iterator[pa.RecordBatch], stage: Stage, trainer: _Trainer | None = None
) -> Iterator[tuple[_MergedPacket, np.ndarray]]:
    """Yield each token packet with its shard's weights, read from the preceding blocks or fitted by ``trainer``.

    Only a shard's training tokens are buffered in memory, and they never outnumber its weights.
    """
    for shard, shard_packets in groupby(_runs(batches, stage), attrgetter("shard")):
        weights = np.zeros((len(stage.templates), 1), np.float32)
        for is_weight_source, packets in groupby(
            shard_packets, lambda packet: packet.step < (stage.steps if trainer else 0)
        ):
            if is_weight_source and trainer:
                weights = trainer(shard, packets := list(packets))
            elif is_weight_source:
                weights = np.frombuffer(
                    b"".join(packet.values for packet in packets), np.float32
                ).reshape(len(weights), -1)
                continue
            for packet in packets:
                yield packet, weights
