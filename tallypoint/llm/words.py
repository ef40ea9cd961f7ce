"""Vectorised word splitting and hashing over UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallypoint.llm.arrays import (
    GOLDEN_RATIO_64,
    bounded_slices,
    combine_hashes,
    mix64,
    element_positions,
    element_row_indexes,
)
from tallypoint.llm.workers import release_memory

# Bytes of text a task processes at a time. Intermediate arrays use about 30 times as much memory.
CHUNK_BYTES = 2**21

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Return row slices of about ``CHUNK_BYTES`` each, without splitting any text."""
    return bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1,
        CHUNK_BYTES,
    )


def text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks using the ``text_slices`` of their ``text`` column."""
    for batch in batches:
        for rows in text_slices(batch["text"]):
            yield batch[rows]


def apply_per_chunk(
    func: Callable[..., pa.Array], texts: pa.Array, *other_columns: pa.Array
) -> pa.Array:
    """Apply ``func``, which must return one value per row, to the same ``text_slices`` of all columns."""
    results = [
        func(*(column[rows] for column in (texts, *other_columns)))
        for rows in text_slices(texts)
    ]
    release_memory()
    return pa.concat_arrays(results)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_terminated_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``to_utf8_buffer``, but treat nulls as empty and append a newline to every text."""
    return to_utf8_buffer(
        pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", "\n")
    )


def not_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are not ASCII whitespace (space, or tab through carriage return)."""
    return (data != ord(" ")) & (data - ord("\t") > 4)


def letters(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII letters and non-ASCII bytes, excluding Latin-1 symbols and general punctuation."""
    is_letter = ((data | 0x20) - ord("a") < 26) | (data >= 0x80)
    latin_starts = np.flatnonzero(data[:-1] == 0xC2)
    punct_starts = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
    is_letter[
        np.concatenate(
            [
                latin_starts,
                latin_starts + 1,
                punct_starts,
                punct_starts + 1,
                punct_starts + 2,
            ]
        )
    ] = False
    return is_letter


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Short spans are hashed in vectorised eight-byte steps."""
    padded = np.append(data, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = lengths.astype(np.uint64) * GOLDEN_RATIO_64
    pending = slice(None)
    for offset in range(0, _LONG_WORD_BYTES, 8):
        block = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ block)
        pending = np.flatnonzero(lengths > offset + 8)
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the combined hash of each sliding window of ``width`` hashes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


class Words:
    """The words in a batch of texts, in order. A word is a maximal run of bytes matching ``is_word_byte``."""

    def __init__(
        self,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = not_whitespace,
    ) -> None:
        self.data, self.offsets = to_terminated_utf8_buffer(texts)
        boundaries = np.flatnonzero(np.diff(is_word_byte(self.data), prepend=False))
        self.starts = boundaries[::2].copy()
        self.lengths = boundaries[1::2] - boundaries[::2]
        word_offsets = np.searchsorted(self.starts, self.offsets)
        self.firsts = word_offsets[:-1]
        self.counts = np.diff(word_offsets)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.lengths)

    def ngrams(self, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and hash of each n-gram, given one hash per word. N-grams never span texts."""
        ngram_counts = np.maximum(self.counts - width + 1, 0)
        if width == 1:
            return element_row_indexes(ngram_counts), hashes
        return (
            element_row_indexes(ngram_counts),
            window_hashes(hashes, width)[
                np.repeat(self.firsts, ngram_counts) + element_positions(ngram_counts)
            ],
        )
