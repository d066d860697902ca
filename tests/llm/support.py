"""Synthetic test corpora and pure Python reference implementations."""

import random
import re
from itertools import accumulate, product
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import functions as F

from riskloom.runtime import create_small_dataframe

_SYLLABLES = ["ba", "de", "fi", "go", "hu", "ka", "le", "mi", "no", "pu"]
VOCABULARY = ["".join(syllables) for syllables in product(_SYLLABLES, repeat=3)]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(VOCABULARY) + 1)))
_ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "É é\u00a0é",
    "\x00",
    "😀 𝒳 字\ufeff",
    "x" * 40,
    "x" * 41,
]


def generate_text(seed, num_words):
    return " ".join(
        random.Random(seed).choices(
            VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words
        )
    )


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(VOCABULARY)
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return [word.translate(_ASCII_LOWERCASE_TABLE) for word in split_words(text)]


def get_shingles(text, width=5):
    words = split_lowercase_words(text)
    return [
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    ]


def make_documents(spark, texts, ids=None):
    return create_small_dataframe(
        spark,
        zip(range(len(texts)) if ids is None else ids, texts),
        "doc_id long, text string",
    )


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's output or internal columns."""
    return df.withColumns({name: F.lit("mine") for name in (*names, "_row", "a.b")})


def reference_connected_components(neighbours):
    """Label each node of an adjacency list with the smallest node in its connected component."""
    labels = {}
    for start in range(len(neighbours)):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = start
                stack += neighbours[node]
    return [labels[node] for node in range(len(neighbours))]
