"""Render canonical turns as training text with a loss mask, and parse that text back into turns."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.chat_layouts import DEFAULT_LAYOUTS, Layout, normalize_turns
from riskloom.llm.frames import ROW, passthrough_struct


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``start``, role, ``separator``, text and ``end``.

    To prevent turn injection, these markers and the ``reserved`` tokens are escaped in roles and texts
    with a backslash after their first character, and existing backslashes are doubled. The loss mask
    covers the text of ``trained_roles`` turns, plus their end markers if ``train_on_end`` is set.
    """

    start: str = "<s>"
    separator: str = "<|sep|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_end: bool = False

    def __post_init__(self):
        for token in self.controls:
            if len(token) < 2 or "\\" in token:
                raise ValueError(
                    f"{token!r} cannot be escaped: it needs two characters and no backslash"
                )
        for marker in (self.start, self.separator, self.end):
            if any(
                marker.startswith(marker[offset:]) for offset in range(1, len(marker))
            ):
                raise ValueError(
                    f"{marker!r} overlaps itself, so the end of a text could shift it"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.start, self.separator, self.end, *self.reserved

    def escape(self, text: Column) -> Column:
        patterns = [
            f"{_escape_regex(token[0])}(?={_escape_regex(token[1:])})"
            for token in self.controls
        ]
        return F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text back into its original turns."""

        def parse_turn(rendered: Column) -> Column:
            role = F.substring_index(
                F.substring_index(rendered, self.separator, 1), self.start, -1
            )
            text = F.substring_index(rendered, self.separator, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, _escape_regex(self.end)), ""), parse_turn
        )

    def trained_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the text covered by the loss mask, concatenated and unescaped."""
        slices = F.transform(
            loss_spans,
            lambda span: formatted.substr(
                span["start"] + 1, span["end"] - span["start"]
            ),
        )
        return self.unescape(F.array_join(slices, ""))


def format_chats(
    df: DataFrame,
    column: str = "record",
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[Layout] = DEFAULT_LAYOUTS,
) -> DataFrame:
    """Replace a chat record column with ``fingerprint``, ``layout``, ``formatted`` and ``loss_spans``.

    Spans have a zero-based ``start`` and an exclusive ``end``, in code points. Edge cases are handled as
    in ``normalize_turns``; if it returns null turns, the text and spans are null too. Turns are rendered
    independently, so the formatted parts of a long conversation can be concatenated.
    """
    chats_df = normalize_turns(df, column, layouts)

    def render_turn(turn: Column) -> Column:
        return F.struct(
            F.concat(
                F.lit(template.start),
                template.escape(turn["role"]),
                F.lit(template.separator),
            ).alias("head"),
            F.concat(template.escape(turn["text"]), F.lit(template.end)).alias("body"),
            turn["role"].isin(*template.trained_roles).alias("trained"),
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["at"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        span = F.struct(
            start.alias("start"),
            (end - (0 if template.train_on_end else len(template.end))).alias("end"),
        )
        spans = F.when(turn["trained"], F.array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return F.struct(end.alias("at"), spans.alias("spans"))

    initial_acc = F.struct(
        F.lit(0).alias("at"),
        F.array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    passthrough = passthrough_struct(chats_df, ["turns", "formatted", "loss_spans"])
    return chats_df.select(
        passthrough, F.transform("turns", render_turn).alias("turns")
    ).select(
        f"{ROW}.*",
        F.array_join(
            F.transform("turns", lambda turn: F.concat(turn["head"], turn["body"])), ""
        ).alias("formatted"),
        F.aggregate("turns", initial_acc, accumulate_spans)["spans"].alias(
            "loss_spans"
        ),
    )


def _escape_regex(text: str) -> str:
    """Escape ``text`` so that it matches literally in a Java regular expression."""
    return re.sub("[^A-Za-z0-9]", lambda match: rf"\x{{{ord(match[0]):x}}}", text)
