"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallypoint.errors import validate_integer
from tallypoint.llm.arrays import (
    element_positions,
    element_row_indexes,
    to_binary_array,
)
from tallypoint.llm.frames import document_id, text_or_empty
from tallypoint.llm.words import text_slices, to_utf8_buffer
from tallypoint.llm.workers import map_batches, release_memory

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
ID_BYTES = 4

_WORDS_PER_CALL = 8_192

# An optional space followed by Latin, Greek or Cyrillic letters, which a byte-level pre-tokenizer never splits.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+$"

# A byte-level vocabulary maps printable Latin-1 bytes to themselves and the rest to code points from 256 up.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = np.arange(256, dtype="<u2")
_BYTE_TO_UNICODE[_NON_PRINTABLE_BYTES] = 256 + np.arange(len(_NON_PRINTABLE_BYTES))

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_ALPHANUMERIC = _byte_mask((string.ascii_letters + string.digits).encode())
_DELIMITER = _byte_mask((string.punctuation + string.whitespace).encode())
_NEVER_WHITESPACE = (np.arange(256) > ord(" ")) & ~_byte_mask(_WHITESPACE_LEAD_BYTES)


def tokenize_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int, eos_id: int
) -> DataFrame:
    """Return one row per piece: ``doc_id, piece, start, length`` and ``ids`` as little-endian 32-bit integers.

    Each document is encoded with the ``tokenizers`` file, without adding special tokens, and ``eos_id``
    is appended. Only documents longer than ``capacity`` are split: the first piece holds the remainder
    and the rest are full. A null or empty text yields just ``eos_id``. Every row produces its own
    pieces, even if its id is null or duplicated. The file is read on the driver and broadcast.
    """
    capacity, eos_id = validate_integer("capacity", capacity, 1), validate_integer(
        "end_id", eos_id, 0
    )
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = docs.sparkSession.sparkContext.broadcast(file.read())

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or DistinctWordEncoder(tokenizer_json.value)
            for rows, ids, ends in encoder.encode(batch["text"]):
                token_counts = np.diff(ends, prepend=0) + 1
                yield _split_into_pieces(
                    batch["doc_id"][rows],
                    np.insert(ids, ends, eos_id),
                    token_counts,
                    capacity,
                )

    return map_batches(
        docs.select(document_id(), text_or_empty().alias("text")),
        tokenize,
        PIECE_SCHEMA,
    )


class DistinctWordEncoder:
    """Produces the same ids as the tokenizer, but encodes each distinct word only once per batch.

    A byte-level tokenizer never merges across the start of a space-prefixed word, or from a letter or
    digit into punctuation, so texts can safely be split there. Texts are encoded whole if they
    contain an added token or if the tokenizer is of any other type.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Disable the word cache: it outlives the model, so every task would leak one in its worker.
        if resize_cache := getattr(self._tokenizer.model, "_resize_cache", None):
            resize_cache(0)
        pre_tokenizer_config = self._tokenizer.pre_tokenizer and json.loads(
            self._tokenizer.pre_tokenizer.__getstate__()
        )
        required_config = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        self._may_cut = (
            bool(pre_tokenizer_config)
            and required_config.items() <= pre_tokenizer_config.items()
            and self._tokenizer.normalizer is None
        )
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        # Parsing the JSON uses three times as much memory as the tokenizer retains.
        release_memory()

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each row slice with its concatenated token ids and the end offset of each text's ids."""
        slices = list(text_slices(texts))
        words = []
        text_ends = []
        for rows in slices:
            data, offsets = to_utf8_buffer(texts[rows])
            boundaries = self._cuts(texts[rows], data, offsets)
            words.append(to_binary_array(data, boundaries).view(pa.string()))
            text_ends.append(np.searchsorted(boundaries, offsets[1:]))
        dict_encoded = pa.chunked_array(words, pa.string()).dictionary_encode()
        vocabulary = (
            dict_encoded.chunk(0).dictionary
            if dict_encoded.num_chunks
            else pa.array([], pa.string())
        )
        batch_starts = range(0, len(vocabulary) + 1, _WORDS_PER_CALL)
        ids_by_word = pa.concat_arrays(
            [
                self._ask(vocabulary[start : start + _WORDS_PER_CALL])
                for start in batch_starts
            ]
        )
        word_offset = 0
        for rows, slice_words, ends in zip(slices, words, text_ends):
            ids, id_offsets = to_utf8_buffer(
                ids_by_word.take(
                    dict_encoded[word_offset : word_offset + len(slice_words)]
                    .combine_chunks()
                    .indices
                )
            )
            word_offset += len(slice_words)
            yield rows, ids.view("<u4"), id_offsets[ends] // ID_BYTES

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            is_boundary[:-2] = (data[:-1] == ord(" ")) & _NEVER_WHITESPACE.take(
                data[1:]
            )
            is_boundary[1:-1] |= _ALPHANUMERIC.take(data[:-1]) & _DELIMITER.take(
                data[1:]
            )
            raw = data.tobytes()
            for token in (token for token in self._added if token.encode() in raw):
                for row in pc.indices_nonzero(
                    pc.match_substring(texts, token)
                ).to_pylist():
                    is_boundary[offsets[row] : offsets[row + 1]] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _ask(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. Plain words go directly to the tokenizer's model, which is twice as fast."""
        is_plain = (
            pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
                zero_copy_only=False
            )
            & self._may_cut
        )
        data, offsets = to_utf8_buffer(words.filter(is_plain))
        byte_level_text = _BYTE_TO_UNICODE[data].tobytes().decode("utf-16-le")
        tokenize_word = self._tokenizer.model.tokenize
        ids, ends = [], [0]
        for start, end in pairwise(offsets.tolist()):
            ids += [token.id for token in tokenize_word(byte_level_text[start:end])]
            ends.append(len(ids))
        for encoding in self._tokenizer.encode_batch_fast(
            words.filter(~is_plain).to_pylist(), add_special_tokens=False
        ):
            ids += encoding.ids
            ends.append(len(ids))
        encode_order = np.argsort(~is_plain, kind="stable")
        return to_binary_array(np.array(ids, "<u4"), np.array(ends)).take(
            np.argsort(encode_order)
        )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-token_counts // capacity)
    row = element_row_indexes(piece_counts)
    piece = element_positions(piece_counts)
    end = token_counts[row] - (piece_counts[row] - 1 - piece) * capacity
    length = np.minimum(end, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row),
            "piece": piece.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids": to_binary_array(ids, np.append(0, np.cumsum(length))),
        }
    )
