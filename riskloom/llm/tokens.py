"""Tokenize documents and split the token ids into pieces that fit a maximum sequence length."""

import json
import os
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

from riskloom.runtime import register_module_by_value

register_module_by_value(__name__)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The pre-tokenization regex of a byte-level BPE tokenizer.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that can start a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = bytes([*range(33), 0xC2, 0xE1, 0xE2, 0xE3])
_LONG_WORD_BYTES = 8192


def token_pieces(
    docs: DataFrame,
    capacity: int,
    tokenizer_path: str | None = None,
    eos_id: int = 0,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split into pieces of at most ``capacity`` tokens, remainder first.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and optionally ``ids``. The
    tokenizer is a ``tokenizers`` file on the driver, by default in ``TOKENIZER_DIR``.
    """
    path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    encoders = docs.sparkSession.sparkContext.broadcast(load_encoders(path))
    schema = StructType.fromDDL(
        "doc_id long, piece int, start long, length long, ids_crc32 long"
        + ", ids array<int>" * with_ids
    )
    arrow_schema = to_arrow_schema(schema)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = []
            for doc_id, encoded in zip(
                batch["doc_id"].to_pylist(), encode(batch["text"], *encoders.value)
            ):
                ids = np.append(encoded, eos_id).astype("<u4")
                boundaries = [
                    0,
                    *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity),
                ]
                for piece_index, (start, end) in enumerate(pairwise(boundaries)):
                    piece_tokens = ids[start:end]
                    pieces.append(
                        (
                            doc_id,
                            piece_index,
                            start,
                            end - start,
                            zlib.crc32(piece_tokens),
                            piece_tokens.view("<i4"),
                        )
                    )
            if pieces:
                yield pa.record_batch(
                    dict(zip(arrow_schema.names, zip(*pieces))), schema=arrow_schema
                )

    return docs.select("doc_id", "text").mapInArrow(tokenize_and_split, schema)


def encode(
    texts: pa.Array,
    tokenizer: Tokenizer,
    fast_encoder: tiktoken.Encoding | None,
    added_tokens: list[str],
) -> list[np.ndarray]:
    """Return the token ids of each text. A null text is treated as empty.

    With ``fast_encoder``, each distinct word in the batch is encoded once. It is several times faster,
    but very long words and words containing added tokens fall back to ``tokenizer``.
    """

    def encode_with_tokenizer(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    texts = texts.fill_null("")
    if fast_encoder is None:
        return [
            np.array(encode_with_tokenizer(text), np.uint32)
            for text in texts.to_pylist()
        ]
    words, first_word_indices = _pretokenize(texts, added_tokens)
    dict_array = words.dictionary_encode()
    needs_fallback = pc.greater(
        pc.binary_length(dict_array.dictionary), _LONG_WORD_BYTES
    )
    for token in added_tokens:
        needs_fallback = pc.or_(
            needs_fallback, pc.match_substring(dict_array.dictionary, token)
        )
    distinct_words = zip(
        np.asarray(dict_array.dictionary), np.asarray(needs_fallback).tolist()
    )
    encoded = [
        encode_with_tokenizer(word) if fallback else fast_encoder.encode_ordinary(word)
        for word, fallback in distinct_words
    ]
    ids = pa.array(encoded, pa.large_list(pa.uint32())).take(dict_array.indices)
    return np.split(
        ids.values.to_numpy(), ids.offsets.to_numpy()[first_word_indices[1:]]
    )


@cache
def load_encoders(path: str) -> tuple[Tokenizer, tiktoken.Encoding | None, list[str]]:
    """Load the tokenizer, an equivalent tiktoken encoding (None unless plain byte-level BPE), and the added tokens."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    config = json.loads(tokenizer.to_str())
    added_tokens = [token["content"] for token in config["added_tokens"]]
    if not _is_plain_byte_level(config):
        return tokenizer, None, added_tokens
    # Byte-level vocabularies map printable bytes to themselves, and the rest to code points starting at 256.
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(remapped_bytes, 256))
    vocabulary = config["model"]["vocab"].items()
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in vocabulary
        if token not in added_tokens
    }
    fast_encoder = tiktoken.Encoding(
        path, pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
    )
    return tokenizer, fast_encoder, added_tokens


def _pretokenize(
    texts: pa.Array, added_tokens: list[str]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, and return them with the index of each text's first word.

    Texts are split before a word's leading space, a boundary that no BPE merge crosses.
    """
    encoded = texts.cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(b"".join([*encoded, b"  "]), np.uint8)
    text_starts = np.cumsum([0, *map(len, encoded)])
    can_start_word = np.ones(256, bool)
    can_start_word[
        [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in added_tokens)]
    ] = False
    is_boundary = (data[:-1] == ord(" ")) & can_start_word[data[1:]]
    is_boundary[text_starts - 1] = False
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words, np.searchsorted(boundaries, text_starts[:-1])


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
    ):
        return False
    if pre_tokenizer["add_prefix_space"] or not pre_tokenizer["use_regex"]:
        return False
    if (
        model["dropout"]
        or model["continuing_subword_prefix"]
        or model["end_of_word_suffix"]
    ):
        return False
    if any(
        " " in token["content"] or token["lstrip"] or token["rstrip"]
        for token in config["added_tokens"]
    ):
        return False
    merged_ids = [model["vocab"][left + right] for left, right in model["merges"]]
    return merged_ids == sorted(set(merged_ids))
