"""Tokenize lines into words and generate hashed join keys for near-duplicate detection."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import xxhash

from tallypoint.llm.arrays import (
    GOLDEN_RATIO_64,
    bounded_slices,
    combine_hashes,
    element_positions,
    element_row_indexes,
)
from tallypoint.llm.words import Words

_VARIANTS_PER_BATCH = 2**18
_GOLDEN_RATIO_MOD_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))


class TokenizedLines:
    """Non-blank lines with their text indexes (``rows``), line numbers (``numbers``) and word counts (``sizes``)."""

    def __init__(self, texts: pa.Array) -> None:
        words = Words(texts)
        line_feeds = np.flatnonzero(words.data == ord("\n"))
        lines_per_text = np.diff(np.searchsorted(line_feeds, words.offsets))
        bounds = np.append(0, np.searchsorted(words.starts, line_feeds))
        non_blank = np.flatnonzero(np.diff(bounds))
        self.rows = element_row_indexes(lines_per_text)[non_blank]
        self.numbers = element_positions(lines_per_text)[non_blank]
        self._firsts = bounds[non_blank]
        self._ends = bounds[non_blank + 1]
        self.sizes = self._ends - self._firsts
        self._hashes = words.hashes()
        powers = np.cumprod(np.full(len(self._hashes), GOLDEN_RATIO_64))
        self._sums = np.append(np.uint64(0), np.cumsum(self._hashes * powers))
        self._inverse_powers = np.cumprod(
            np.full(len(self._sums), _GOLDEN_RATIO_MOD_INVERSE)
        )

    def fingerprints(self) -> np.ndarray:
        """Return a 128-bit hash of each line's words as two 64-bit integers."""
        spans = zip(self._firsts.tolist(), self._ends.tolist())
        digests = b"".join(
            [xxhash.xxh3_128_digest(self._hashes[start:end]) for start, end in spans]
        )
        return np.frombuffer(digests, "<i8").reshape(-1, 2)

    def segments(self, max_edits: int, min_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Return line indexes and blocking keys. Lines within ``max_edits`` edits share at least one key.

        If the shorter line is split into ``max_edits + 1`` segments, at least one is unchanged, and the
        edits before and after it bound its shift in the other line (Li et al., *Pass-Join*, 2011).
        """
        index_arrays, key_arrays = [], []
        for length_diff in range(max_edits + 1):
            line_indexes = np.flatnonzero(self.sizes - length_diff >= min_words)
            shorter_lengths = self.sizes[line_indexes] - length_diff
            for segment in range(max_edits + 1):
                start, end = (
                    self._firsts[line_indexes]
                    + shorter_lengths * boundary // (max_edits + 1)
                    for boundary in (segment, segment + 1)
                )
                segment_ids = (shorter_lengths * (max_edits + 1) + segment).view(
                    np.uint64
                )
                for shift in range(
                    max(-segment, length_diff - max_edits + segment),
                    min(segment, length_diff + max_edits - segment) + 1,
                ):
                    index_arrays.append(line_indexes)
                    key_arrays.append(
                        combine_hashes(
                            segment_ids, self._span(start + shift, end + shift)
                        )
                    )
        return np.concatenate(index_arrays), np.concatenate(key_arrays)

    def variants(self, max_edits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield every line's full deletion neighbourhood in bounded batches of line indexes and keys.

        A variant is the line with ``max_edits`` gap markers, each replacing zero or one word. Gap positions
        are part of the key, so two lines share a variant if and only if they are within ``max_edits`` edits.
        """
        num_lines = len(self.sizes)
        return self._punch(
            np.arange(num_lines),
            self._firsts,
            np.zeros(num_lines, np.uint64),
            max_edits,
        )

    def _punch(
        self,
        line_indexes: np.ndarray,
        starts: np.ndarray,
        prefix_hashes: np.ndarray,
        remaining_gaps: int,
    ) -> Iterator[tuple]:
        if not remaining_gaps:
            yield line_indexes, combine_hashes(
                prefix_hashes, self._span(starts, self._ends[line_indexes])
            )
            return
        choice_counts = 2 * (self._ends[line_indexes] - starts) + 1
        for batch in bounded_slices(choice_counts, _VARIANTS_PER_BATCH):
            parents = batch.start + element_row_indexes(choice_counts[batch])
            choices = element_positions(choice_counts[batch])
            gap_positions = starts[parents] + choices // 2
            next_prefix_hashes = combine_hashes(
                prefix_hashes[parents], self._span(starts[parents], gap_positions)
            )
            yield from self._punch(
                line_indexes[parents],
                gap_positions + choices % 2,
                next_prefix_hashes,
                remaining_gaps - 1,
            )

    def _span(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return a position-independent polynomial hash of the words in ``[start, end)``."""
        return (self._sums[end] - self._sums[start]) * self._inverse_powers[start] + (
            end - start + 1
        ).view(np.uint64)


def is_within_edit_distance(left: Sequence, right: Sequence, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_edits``."""
    prefix_length = len(commonprefix([left, right]))
    left, right = left[prefix_length:], right[prefix_length:]
    if not left or not right:
        return len(left) + len(right) <= max_edits
    return max_edits > 0 and any(
        is_within_edit_distance(left[i:], right[j:], max_edits - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )
