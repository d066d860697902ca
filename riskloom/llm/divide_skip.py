"""T-occurrence search over the inverted index of one block of sets.

Implements DivideSkip (Li, Lu and Lu, "Efficient merging and filtering algorithms for approximate
string searches", 2008). Posting lists are stored as runs of consecutive set IDs, so the dense lists
of a near-duplicate cluster are merged one run at a time.
"""

import math
from bisect import bisect_right
from heapq import heapify, heappop, heappush

import numpy as np

from riskloom.runtime import register_module_by_value

register_module_by_value(__name__)

# The paper's cost of probing relative to merging, which determines how many posting lists count as long.
_PROBE_COST = 0.0085
_PROBE_BATCH_SIZE = 2**18


class InvertedIndex:
    """Maps each token to the sets that contain it. A set's ID is its position in ``lengths``."""

    def __init__(self, tokens: np.ndarray, lengths: np.ndarray):
        self._tokens, list_ids, self._lengths = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        # Each posting is encoded as list_id * stride + set_id. The bounds alternate between run starts and ends.
        self._stride = len(lengths) + 1
        postings = np.sort(
            list_ids * self._stride + np.repeat(np.arange(len(lengths)), lengths)
        )
        is_gap = np.diff(postings) > 1
        starts = postings[np.append(True, is_gap)]
        ends = postings[np.append(is_gap, True)] + 1
        self._bounds = np.column_stack([starts, ends]).ravel()
        self._first_runs = np.searchsorted(
            starts, np.arange(len(self._tokens) + 1) * self._stride
        )
        self._starts, self._ends = (starts % self._stride).tolist(), (
            ends % self._stride
        ).tolist()

    def search(
        self, tokens: np.ndarray, threshold: int, first: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs (>= ``first``) and overlap counts of sets containing at least ``threshold`` of the tokens."""
        list_ids = np.minimum(
            np.searchsorted(self._tokens, tokens), len(self._tokens) - 1
        )
        list_ids = list_ids[self._tokens[list_ids] == tokens]
        if len(list_ids) < threshold:
            return np.empty(0, int), np.empty(0, int)
        list_ids = list_ids[np.argsort(self._lengths[list_ids])]
        num_long = min(
            threshold - 1,
            int(threshold / (_PROBE_COST * math.log2(self._lengths[list_ids[-1]]) + 1)),
        )
        candidates = np.array(
            self._merge_skip(
                list_ids[: len(list_ids) - num_long], threshold - num_long, first
            ),
            int,
        )
        # Merging runs only shows that a candidate is in enough short lists, so probe those too for exact counts.
        overlaps = self._probe(np.sort(list_ids), candidates)
        return candidates[overlaps >= threshold], overlaps[overlaps >= threshold]

    def _merge_skip(
        self, list_ids: np.ndarray, threshold: int, min_id: int
    ) -> list[int]:
        """Return the set IDs >= ``min_id`` that appear in at least ``threshold`` of the posting lists."""
        starts = self._starts
        ends = self._ends
        matches = []
        cursors = zip(
            self._first_runs[list_ids].tolist(), self._first_runs[list_ids + 1].tolist()
        )
        heap = [(starts[run], run, stop) for run, stop in cursors]
        heapify(heap)
        while len(heap) >= threshold and min_id < self._stride - 1:
            popped = [heappop(heap) for _ in range(threshold)]
            # No ID below the last popped head can meet the threshold, so skip all lists ahead to it.
            min_id = max(min_id, popped[-1][0])
            while heap and heap[0][0] <= min_id:
                popped.append(heappop(heap))
            active_run_ends = []
            for _, run, stop in popped:
                run = bisect_right(ends, min_id, run, stop)
                if run < stop:
                    heappush(heap, (starts[run], run, stop))
                    if starts[run] <= min_id:
                        active_run_ends.append(ends[run])
            if len(active_run_ends) >= threshold:
                match_end = sorted(active_run_ends)[-threshold]
                matches.extend(range(min_id, match_end))
                min_id = match_end
        return matches

    def _probe(self, list_ids: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Count the posting lists that contain each candidate, using binary search."""
        counts = np.zeros(len(candidates), int)
        batch_size = _PROBE_BATCH_SIZE // (len(candidates) + 1) + 1
        for offset in range(0, len(list_ids), batch_size):
            postings = (
                list_ids[offset : offset + batch_size, None] * self._stride + candidates
            )
            counts += (np.searchsorted(self._bounds, postings, "right") & 1).sum(axis=0)
        return counts
