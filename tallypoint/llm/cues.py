"""Feature extraction for toxicity scoring: words, stems, bigrams, and their repetition within a passage.

A long text contains almost any stem once by chance. Abuse tends to be clustered, so a term that repeats
within a passage is a separate feature, whose probability barely increases with text length.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallypoint.llm.arrays import lookup_sorted, mix64, element_row_indexes, runs
from tallypoint.llm.words import Words, hash_spans, letters

# Lengths, in bytes, of the word prefixes used as stems.
STEM_LENGTHS = range(4, 8)

# A term counts as repeated if it occurs again within this many words.
PASSAGE_WORDS = 200

# The lowest bit of a key distinguishes repetition features from presence features.
_REPEAT_MARKER = np.uint64(1)
_PREFILTER_BITS = 20


def word_keys(words: Sequence[str]) -> np.ndarray:
    """Return the sorted presence feature keys for the given whole words."""
    return np.unique(
        Words(pc.utf8_lower(pa.array(words, pa.string())), letters).hashes()
        & ~_REPEAT_MARKER
    )


class TextFeatures:
    """All word, stem and bigram occurrences in a batch of lower-cased texts. Null texts have no features."""

    def __init__(self, texts: pa.Array) -> None:
        words = Words(pc.utf8_lower(texts), letters)
        self._hashes = words.hashes()
        self._rows = element_row_indexes(words.counts)
        bigram_starts = np.flatnonzero(self._rows[:-1] == self._rows[1:])
        feature_groups = [
            (np.arange(len(self._hashes)), self._hashes),
            (bigram_starts, words.ngrams(self._hashes, 2)[1]),
        ]
        for length in STEM_LENGTHS:
            eligible = np.flatnonzero(words.lengths >= length)
            feature_groups.append(
                (
                    eligible,
                    ~hash_spans(
                        words.data,
                        words.starts[eligible],
                        np.full(len(eligible), length),
                    ),
                )
            )
        self._words, self._keys = map(np.concatenate, zip(*feature_groups))
        self._keys &= ~_REPEAT_MARKER

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indexes and keys of each text's distinct features. Equal keys are adjacent."""
        return self._distinct(self._words, self._keys)

    def among(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up features in the sorted ``vocabulary`` keys and return sorted (row index, feature index) pairs."""
        return self._look_up(self._likely(vocabulary), vocabulary)

    def halves_among(
        self, vocabulary: np.ndarray, seeds: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Randomly split each text's distinct words in two using its seed, and return ``among`` for each half."""
        candidates = self._likely(vocabulary)
        word_indexes = self._words[candidates]
        split_ids = (
            mix64(
                self._hashes[word_indexes]
                + seeds.view(np.uint64)[self._rows[word_indexes]]
            )
            % 2
        )
        return [
            self._look_up(candidates[split_ids == split_id], vocabulary)
            for split_id in range(2)
        ]

    def _likely(self, vocabulary: np.ndarray) -> np.ndarray:
        """Prefilter to occurrences whose high key bits match a vocabulary key, so that few need sorting."""
        shift = np.uint64(64 - _PREFILTER_BITS)
        prefilter = np.zeros(2**_PREFILTER_BITS, bool)
        prefilter[vocabulary >> shift] = True
        return np.flatnonzero(prefilter[(self._keys >> shift).view(np.int64)])

    def _look_up(
        self, candidates: np.ndarray, vocabulary: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rows, keys = self._distinct(self._words[candidates], self._keys[candidates])
        matched, feature_indexes = lookup_sorted(vocabulary, keys)
        packed_pairs = np.sort((rows[matched] << 32) | feature_indexes)
        return packed_pairs >> 32, packed_pairs & 0xFFFFFFFF

    def _distinct(
        self, word_indexes: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(keys, kind="stable")
        word_indexes = word_indexes[order]
        keys = keys[order]
        rows = self._rows[word_indexes]
        run_starts, _ = runs(keys, rows)
        within_passage = np.diff(word_indexes, prepend=0) <= PASSAGE_WORDS
        within_passage[run_starts] = False
        repeated = run_starts[np.logical_or.reduceat(within_passage, run_starts)]
        return np.append(rows[run_starts], rows[repeated]), np.append(
            keys[run_starts], keys[repeated] | _REPEAT_MARKER
        )
