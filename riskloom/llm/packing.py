"""Pack tokenized documents into as few training sequences as possible.

Spark tokenizes the documents and builds a histogram of piece lengths. A single packing plan is computed
from that histogram, and each piece is assigned a slot by its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.frames import checkpoint_with_stats
from riskloom.llm.packing_plan import Run, plan_sequences
from riskloom.llm.tokens import token_pieces
from riskloom.operators.ordered import OrderedGroups, running_row_number
from riskloom.runtime import collect_bounded, create_small_dataframe

_SLOT_SCHEMA = "slot_length long, first_rank long, end_rank long, first_sequence long, each long, first_offset long"


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    tokenizer_path: str | None = None,
    eos_token_id: int = 0,
    with_ids: bool = False,
    groups: int = 256,
    small_piece_ratio: float = 1 / 16,
) -> DataFrame:
    """Return the ``token_pieces`` rows with a ``sequence_id`` and an ``offset`` in it, both contiguous from 0.

    Only documents longer than ``capacity`` are split, and there is no length limit. Null or empty text
    yields only the EOS token. Every row is packed, so duplicate rows and null ids produce their own pieces;
    length ties are broken by id. Other columns are ignored, and empty input returns an empty result.
    """
    return pack_pieces(
        token_pieces(docs, capacity, tokenizer_path, eos_token_id, with_ids),
        capacity,
        groups,
        small_piece_ratio,
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    groups: int = 256,
    small_piece_ratio: float = 1 / 16,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a DataFrame with the ``token_pieces`` schema."""
    checkpointed = checkpoint_with_stats(
        pieces.withColumn("serial", F.monotonically_increasing_id())
    )
    length_counts = collect_bounded(
        checkpointed.frame.groupBy("length").count(), capacity, "piece lengths"
    )
    plan = plan_sequences(
        {row["length"]: row["count"] for row in length_counts},
        capacity,
        groups,
        small_piece_ratio,
    )
    # Safe to broadcast: the plan has only a few runs per possible length, regardless of corpus size.
    slots = F.broadcast(
        create_small_dataframe(pieces.sparkSession, _iter_slots(plan), _SLOT_SCHEMA)
    )

    ranked = OrderedGroups(
        checkpointed, ["length"], ["doc_id", "piece", "ids_crc32", "serial"]
    ).with_columns(rank=running_row_number())
    assigned = ranked.join(
        slots, F.expr("length = slot_length AND rank >= first_rank AND rank < end_rank")
    )
    return assigned.selectExpr(
        *pieces.columns,
        "first_sequence + (rank - first_rank) div each AS sequence_id",
        "first_offset + (rank - first_rank) % each * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces packed ``with_ids`` into one row per sequence, with ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "flatten(pieces.ids) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _iter_slots(plan: list[Run]) -> Iterator[tuple[int, ...]]:
    """Yield one slot row per run and distinct piece length, with the range of ranks assigned to it."""
    assigned_counts, first_sequence = Counter(), 0
    for run in plan:
        offset = 0
        for length, per_sequence in Counter(run.lengths).items():
            first_rank = assigned_counts[length] + 1
            assigned_counts[length] += per_sequence * run.count
            yield length, first_rank, assigned_counts[
                length
            ] + 1, first_sequence, per_sequence, offset
            offset += per_sequence * length
        first_sequence += run.count
