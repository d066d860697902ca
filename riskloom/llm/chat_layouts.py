"""Normalize chat records with different layouts into a canonical turn schema.

A record's fingerprint is a hash of its nested field paths, such as ``messages[].role``. The
fingerprint selects a layout, which is a declarative mapping from field paths to turns.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType
from pyspark.sql.pandas.types import to_arrow_type

from riskloom.llm.frames import (
    ROW,
    passthrough_struct,
    filter_by_keys,
    checkpoint_with_stats,
    text_or_empty,
)
from riskloom.runtime import register_module_by_value

register_module_by_value(__name__)

OUTPUTS = ("fingerprint", "layout", "turns")


@dataclass(frozen=True)
class Turn:
    """Maps the texts at ``paths``, joined by blank lines, to one fixed-role turn. Emits no turn if none exist."""

    role: str
    paths: Sequence[str]

    def read(self, record: object) -> list[dict]:
        texts = [text for path in self.paths for text in _extract_texts(record, path)]
        return (
            [{"role": self.role, "text": "\n\n".join(filter(None, texts))}]
            if texts
            else []
        )


@dataclass(frozen=True)
class Messages:
    """Maps each element at ``path`` to a turn. ``aliases`` maps source roles to canonical names."""

    path: str
    role: str
    texts: Sequence[str]
    aliases: Mapping[str, str] = field(default_factory=dict)

    def read(self, record: object) -> list[dict]:
        turns = []
        for message in _values(record, self.path):
            role = "".join(_extract_texts(message, self.role))
            text = "".join(
                text for path in self.texts for text in _extract_texts(message, path)
            )
            turns.append({"role": self.aliases.get(role, role), "text": text})
        return turns


@dataclass(frozen=True)
class Layout:
    """Ordered turn mappings for records that contain all ``required`` paths."""

    name: str
    required: Sequence[str]
    turns: Sequence[Turn | Messages]


_SYSTEM = Turn("system", ["system"])
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}

# Common layouts of public chat and instruction datasets. The first matching layout is used.
DEFAULT_LAYOUTS = (
    Layout(
        "messages",
        ["messages[].role"],
        [_SYSTEM, Messages("messages[]", "role", ["content", "content[].text"])],
    ),
    Layout(
        "speakers",
        ["conversations[].from"],
        [_SYSTEM, Messages("conversations[]", "from", ["value"], _ROLE_ALIASES)],
    ),
    Layout(
        "parts",
        ["contents[].parts"],
        [Messages("contents[]", "role", ["parts[].text"], _ROLE_ALIASES)],
    ),
    Layout(
        "instruction",
        ["instruction", "output"],
        [
            _SYSTEM,
            Turn("user", ["instruction", "input"]),
            Turn("assistant", ["output"]),
        ],
    ),
    Layout(
        "prompt",
        ["prompt"],
        [
            _SYSTEM,
            Turn("user", ["prompt"]),
            Turn("assistant", ["completion", "response"]),
        ],
    ),
    Layout(
        "question",
        ["question", "answer"],
        [Turn("user", ["context", "question"]), Turn("assistant", ["answer"])],
    ),
)


def group_turns(df: DataFrame, max_turns: int = 256) -> DataFrame:
    """Group (``conv_id``, ``turn``, ``role``, ``text``) rows into ``conv_id``, ``part`` and a ``record`` of messages.

    Each conversation becomes one record. Conversations with more than ``max_turns`` rows instead produce
    one record per row, with the turn number as ``part``, so no task has to hold them fully in memory.

    Turns are sorted by number (nulls last), then role and text; duplicates are kept. Null roles and texts become
    empty strings, and a null ID is a valid group key. Other columns are dropped. Empty input gives empty output.
    """
    df = df.select("conv_id", "turn", "role", "text")
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    turn = F.struct(
        turn_number.alias("number"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("content"),
    )
    hot_keys = checkpoint_with_stats(
        df.groupBy("conv_id").count().where(F.col("count") > max_turns).drop("count")
    )
    grouped_df = (
        filter_by_keys(df, hot_keys, "anti")
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    )
    parts_df = (
        grouped_df.union(filter_by_keys(df, hot_keys).select("conv_id", F.array(turn)))
        if hot_keys.rows
        else grouped_df
    )
    messages = F.transform("turns", lambda x: x.dropFields("number")).alias("messages")
    return parts_df.select(
        "conv_id",
        F.col("turns")[0]["number"].alias("part"),
        F.struct(messages).alias("record"),
    )


def normalize_turns(
    df: DataFrame, column: str = "record", layouts: Sequence[Layout] = DEFAULT_LAYOUTS
) -> DataFrame:
    """Replace a JSON string or struct column with ``fingerprint``, ``layout`` and ``turns`` (role and text).

    Records that match no layout get a null layout and turns, but keep their fingerprint so they can be
    counted and a layout added for them. Null or malformed records also get a null fingerprint. Null
    roles and texts in a message become empty strings. Records are parsed individually, with no
    truncation or deduplication. Other columns pass through unless their names collide with an output
    column. Empty input gives empty output.
    """
    schema = StructType.fromDDL(
        "fingerprint string, layout string, turns array<struct<role: string, text: string>>"
    )
    arrow_type = to_arrow_type(schema)

    def convert(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            layout_cache = {}
            yield pa.array(
                [
                    _convert_record(text, layouts, layout_cache)
                    for text in batch.to_pylist()
                ],
                arrow_type,
            )

    is_string = isinstance(df.schema[column].dataType, StringType)
    converted = F.arrow_udf(convert, schema)(
        F.col(column) if is_string else F.to_json(column)
    )
    passthrough = passthrough_struct(df, [*OUTPUTS, column.lower()])
    return df.select(passthrough, converted.alias("chat")).select(f"{ROW}.*", "chat.*")


def field_paths(node: object, path: str = "") -> set[str]:
    """Return the paths of all nested fields, regardless of value. ``[]`` denotes list elements."""
    if isinstance(node, list):
        return set().union(*(field_paths(element, f"{path}[]") for element in node))
    if not isinstance(node, dict):
        return set()
    children = {
        f"{path}.{name}" if path else name: child for name, child in node.items()
    }
    return set(children).union(
        *(field_paths(child, name) for name, child in children.items())
    )


def _convert_record(
    text: str | None, layouts: Sequence[Layout], layout_cache: dict[str, Layout | None]
) -> dict:
    try:
        record = json.loads(text or "")
        paths = field_paths(record)
    except (ValueError, RecursionError):
        return {}
    fingerprint = xxhash.xxh3_64_hexdigest(json.dumps(sorted(paths)).encode())
    if fingerprint not in layout_cache:
        layout_cache[fingerprint] = next(
            (layout for layout in layouts if paths.issuperset(layout.required)), None
        )
    if (layout := layout_cache[fingerprint]) is None:
        return {"fingerprint": fingerprint}
    turns = [turn for mapping in layout.turns for turn in mapping.read(record)]
    return {"fingerprint": fingerprint, "layout": layout.name, "turns": turns}


def _values(record: object, path: str) -> list:
    nodes = [record]
    for segment in path.split("."):
        nodes = [
            node.get(segment.removesuffix("[]"))
            for node in nodes
            if isinstance(node, dict)
        ]
        if segment.endswith("[]"):
            nodes = [
                element for node in nodes if isinstance(node, list) for element in node
            ]
    return [node for node in nodes if node is not None]


def _extract_texts(record: object, path: str) -> list[str]:
    """Return the scalar values at ``path`` as strings. Unpaired surrogates, which JSON allows, become '?'."""
    scalars = (
        value for value in _values(record, path) if not isinstance(value, dict | list)
    )
    return [
        (
            value.encode(errors="replace").decode()
            if isinstance(value, str)
            else json.dumps(value)
        )
        for value in scalars
    ]
