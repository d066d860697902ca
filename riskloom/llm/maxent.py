"""Numerical routines for a hashed maximum-entropy language model, applied to one batch of tokens.

The design follows Mikolov et al., "Strategies for training large scale neural network language
models", 2011. It uses a hierarchical softmax over a binary tree of word classes, with one word per
leaf. Each context feature is hashed to one weight for each binary decision on the path to a word.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from riskloom.llm.words import Hashes, word_hashes
from riskloom.runtime import register_module_by_value

register_module_by_value(__name__)

# Marks the end of a text and pads the context before its start.
END_TOKEN = np.uint64(0)

_TOKEN_BATCH_SIZE = 2**14


def hash_tokens(texts: pa.Array) -> Hashes:
    words = word_hashes(texts)
    return Hashes(
        np.insert(words.values, words.offsets[1:], END_TOKEN), words.lengths + 1
    )


class WordClassTree(NamedTuple):
    """A binary tree whose leaves are word ranks, by descending frequency and ending with the unknown word.

    Each internal node covers a range of ranks and is identified by the first rank of its right child. ``halves``
    holds its two child ids, with 0 for a leaf, and ``priors`` holds the right child's add-one unigram log odds.
    ``depths`` is the path length from the root to each word.
    """

    root: int
    halves: np.ndarray
    priors: np.ndarray
    depths: np.ndarray


def build_class_tree(counts: np.ndarray) -> WordClassTree:
    """Repeatedly bisect the vocabulary by probability mass, so that frequent words get short paths."""
    vocab_size = len(counts) + 1
    cum_counts = np.concatenate([[0], np.cumsum(np.append(counts, 0) + 1)])
    children = np.zeros(2 * vocab_size, np.int32)
    priors = np.zeros(vocab_size, np.float32)
    depths = np.zeros(vocab_size, np.uint8)
    low = np.array([0])
    high = np.array([vocab_size])
    child_slots = np.array([0])
    depth = 0
    while len(low):
        is_internal = high - low > 1
        depths[low[~is_internal]] = depth
        low = low[is_internal]
        high = high[is_internal]
        child_slots = child_slots[is_internal]
        middle = np.clip(
            np.searchsorted(cum_counts, (cum_counts[low] + cum_counts[high]) // 2),
            low + 1,
            high - 1,
        )
        children[child_slots] = middle
        priors[middle] = np.log(
            (cum_counts[high] - cum_counts[middle])
            / (cum_counts[middle] - cum_counts[low])
        )
        low = np.append(low, middle)
        high = np.append(middle, high)
        child_slots = np.append(2 * middle, 2 * middle + 1)
        depth += 1
    return WordClassTree(int(children[0]), children, priors, depths)


class Predictor(NamedTuple):
    """Predicts the words in ``ranks`` from their ``features``, one hash per template and token.

    ``shifts`` holds other templates' contributions to the logits along each token's path, and may be empty.
    Weights are indexed by template and hash. With no shifts and all weights zero, this reduces to the
    add-one unigram model.
    """

    classes: WordClassTree
    ranks: np.ndarray
    features: list[np.ndarray]
    shifts: np.ndarray

    def shifted(self, weights: np.ndarray) -> np.ndarray:
        """Return the logit ``shifts`` for the next stage. Probabilities still sum to one after float16 rounding."""
        next_shifts = np.empty(self.classes.depths.take(self.ranks).sum(), np.float16)
        for _, path_offsets, levels in self._stretches(weights):
            for level, (*_, shifts) in enumerate(levels):
                next_shifts[level:][path_offsets[: len(shifts)]] = shifts.astype(
                    np.float16
                )
        return next_shifts

    def context_gains(self, weights: np.ndarray) -> np.ndarray:
        """Return each token's log10 probability gain over the unigram model."""
        gains = np.empty(len(self.ranks))
        for token_indices, _, levels in self._stretches(weights):
            sums = np.zeros(len(token_indices))
            for nodes, is_right, _, shifts in levels:
                priors = self.classes.priors.take(nodes)
                signs = 1 - 2 * is_right.astype(np.float32)
                sums[: len(nodes)] += np.log(
                    (1 + np.exp(signs * priors))
                    / (1 + np.exp(signs * (priors + shifts)))
                )
            gains[token_indices] = sums
        return gains / np.log(10)

    def add_slopes(self, weights: np.ndarray, derivatives: np.ndarray) -> None:
        """Accumulate the log-likelihood's gradient (real part) and curvature (imaginary part) into ``derivatives``."""
        for *_, levels in self._stretches(weights):
            for nodes, is_right, slots, shifts in levels:
                probs = 1 / (1 + np.exp(-self.classes.priors.take(nodes) - shifts))
                updates = np.empty(len(is_right), complex)
                updates.real, updates.imag = is_right - probs, probs * (1 - probs)
                for table, template_slots in zip(derivatives, slots):
                    np.add.at(table, template_slots, updates)

    def _stretches(self, weights: np.ndarray) -> Iterator[tuple]:
        """Yield each batch's token indices (by descending depth), path offsets and iterator over tree levels."""
        depths = self.classes.depths.take(self.ranks)
        starts = np.cumsum(depths, dtype=np.int64) - depths
        for batch_start in range(0, len(depths), _TOKEN_BATCH_SIZE):
            batch_depths = depths[batch_start : batch_start + _TOKEN_BATCH_SIZE]
            token_indices = batch_start + np.argsort(~batch_depths, kind="stable")
            path_offsets = starts.take(token_indices)
            active_counts = (
                len(batch_depths) - np.cumsum(np.bincount(batch_depths))[:-1]
            )
            yield token_indices, path_offsets, self._levels(
                weights, token_indices, path_offsets, active_counts.tolist()
            )

    def _levels(
        self,
        weights: np.ndarray,
        token_indices: np.ndarray,
        path_offsets: np.ndarray,
        active_counts: list,
    ) -> Iterator[tuple]:
        """Yield the nodes, branch directions, weight slots and logit shifts of each level's active tokens, root first."""
        ranks = self.ranks.take(token_indices)
        features = [feature.take(token_indices) for feature in self.features]
        current_nodes = np.full(len(token_indices), self.classes.root, np.int32)
        # Indices are always in range; mode="wrap" is just cheaper than bounds checking.
        for level, num_active in enumerate(active_counts):
            nodes, is_right = (
                current_nodes[:num_active].astype(np.int64),
                ranks[:num_active] >= current_nodes[:num_active],
            )
            slots = [
                (feature[:num_active] + nodes) & (weights.shape[1] - 1)
                for feature in features
            ]
            shifts = reduce(
                np.add,
                (
                    table.take(template_slots, mode="wrap")
                    for table, template_slots in zip(weights, slots)
                ),
            )
            if len(self.shifts):
                shifts += self.shifts[level:].take(
                    path_offsets[:num_active], mode="wrap"
                )
            yield nodes, is_right, slots, shifts
            current_nodes = self.classes.halves.take(
                nodes + nodes + is_right, mode="wrap"
            )
