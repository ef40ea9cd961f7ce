"""Language identification by cross-parsing entropy.

Each language has a suffix automaton built from a sample of its labelled text. A document is greedily parsed
into the longest phrases that the automaton matches. Encoding a phrase costs the logarithm of the sample's
length, so ``phrases * log(length)`` estimates the document's code length in that language, and
makes samples of different lengths comparable. The language with the shortest code length is predicted.

Ziv and Merhav, *A measure of relative entropy between individual sequences*, 1993.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    lit,
    min_by,
    pmod,
    regexp_extract_all,
    regexp_like,
    xxhash64,
)

from tallypoint.errors import InvalidArgument, validate_integer
from tallypoint.llm.arrays import element_positions, element_row_indexes
from tallypoint.llm.frames import with_struct_fields
from tallypoint.llm.suffix_automaton import SuffixAutomaton
from tallypoint.llm.words import apply_per_chunk, letters, to_terminated_utf8_buffer
from tallypoint.operators.ranking import top_n_per_group
from tallypoint.runtime.workspace import StagedTable

UNDETERMINED = "und"

# Texts are split into segments of this many bytes for vectorised parsing. Each starts a new phrase in every language.
SEGMENT_BYTES = 256

# Limit on the total sample characters across all languages, because their automata are broadcast.
MAX_MODEL_CHARS = 2**24

_EXCERPT_CHARS = 128
_MAX_SAMPLE_CHARS = 2**19
_SLOTS_PER_ROW = 4
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model with one suffix automaton per language."""

    automata: dict[str, SuffixAutomaton]

    def predict(self, text: Column | str = "text") -> Column:
        """Predict the language from the full text and return a struct of ``lang_pred`` and ``score``.

        The score is the predicted language's normalised likelihood. Ties go to the first language by name.
        The result is ``und`` with score 0 if the text is null or has no letters, or if the model has
        no languages.
        """
        languages = sorted(self.automata)
        broadcast_automata = SparkSession.active().sparkContext.broadcast(
            [astuple(self.automata[lang]) for lang in languages]
        )

        def predict_chunk(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
            lang_indexes = np.full(len(texts), len(languages))
            scores = np.zeros(len(texts))
            rows = np.flatnonzero(
                has_letter.fill_null(False).to_numpy(zero_copy_only=False)
            )
            if languages and len(rows):
                costs = code_lengths(
                    texts.take(rows),
                    [SuffixAutomaton(*fields) for fields in broadcast_automata.value],
                )
                lang_indexes[rows], scores[rows] = costs.argmin(axis=0), 1 / np.exp(
                    costs.min(axis=0) - costs
                ).sum(axis=0)
            return pa.StructArray.from_arrays(
                [pa.array([*languages, UNDETERMINED]).take(lang_indexes), scores],
                ["lang_pred", "score"],
            )

        def language(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
            return apply_per_chunk(predict_chunk, texts, has_letter)

        return arrow_udf(language, "lang_pred string, score double")(
            text, regexp_like(text, lit(_LETTER_PATTERN))
        )


def train_languages(
    labelled_docs: DataFrame, sample_docs: int = 1_000, sample_chars: int = 64_000
) -> LanguageModel:
    """Build an automaton for each ``lang`` in a DataFrame of ``text, lang``.

    A language's sample is up to ``sample_chars`` characters of distinct excerpts, taken from anywhere in
    up to ``sample_docs`` distinct texts. Both are sampled by hash, so duplicate rows and partitioning
    do not affect the result. Rows with a null language or no letters are ignored.
    """
    sample_docs = validate_integer("sample_docs", sample_docs, 1)
    if (
        validate_integer("sample_chars", sample_chars, _EXCERPT_CHARS)
        > _MAX_SAMPLE_CHARS
    ):
        raise InvalidArgument(
            f"sample_chars must be at most {_MAX_SAMPLE_CHARS}, got {sample_chars}"
        )
    valid_docs = labelled_docs.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    valid_docs = valid_docs.select(
        col("lang").cast("string"), "text", xxhash64("text").alias("draw")
    )
    sampled_keys = StagedTable(
        _sample_per_language(valid_docs.drop("text"), sample_docs)
    )
    num_languages = sampled_keys.frame.select("lang").distinct().count()
    if num_languages * max(sample_chars, sample_docs) > MAX_MODEL_CHARS:
        raise InvalidArgument(
            f"samples of {num_languages} languages are too large to broadcast; make them smaller"
        )

    # Excerpts end at word boundaries, unless a word is longer than an excerpt.
    excerpt_pattern = rf"(?s)\S.{{0,{_EXCERPT_CHARS - 1}}}(?!\S)|\S{{{_EXCERPT_CHARS}}}"
    sampled_texts = valid_docs.join(
        broadcast(sampled_keys.frame), ["lang", "draw"], "left_semi"
    )
    excerpts = sampled_texts.select(
        "lang",
        explode(regexp_extract_all("text", lit(excerpt_pattern), 0)).alias("text"),
    )
    excerpts = excerpts.filter(col("text").rlike(_LETTER_PATTERN)).withColumn(
        "draw", xxhash64("text", "lang")
    )

    def build_automaton(group_key: tuple, rows: pa.Table) -> pa.Table:
        automaton = SuffixAutomaton.of(
            b" " + normalise(rows.sort_by("draw")["text"].combine_chunks())[0].tobytes()
        )
        return pa.table(
            {
                "lang": [group_key[0].as_py()],
                "size": [automaton.size],
                "edges": [automaton.edges.tobytes()],
            }
        )

    samples = _sample_per_language(excerpts, sample_chars // _EXCERPT_CHARS).groupBy(
        "lang"
    )
    automaton_rows = samples.applyInArrow(
        build_automaton, "lang string, size bigint, edges binary"
    ).collect()
    sampled_keys.remove()
    return LanguageModel(
        {
            lang: SuffixAutomaton(size, np.frombuffer(edges, np.int32).reshape(-1, 3))
            for lang, size, edges in automaton_rows
        }
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` from ``LanguageModel.predict`` to the documents. Only ``text`` is read."""
    return with_struct_fields(docs, model.predict())


def normalise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Reduce texts to lower-case words, each followed by one space, and return the bytes and offsets."""
    data, offsets = to_terminated_utf8_buffer(pc.utf8_lower(texts))
    is_letter = letters(data)
    kept_indexes = np.flatnonzero(is_letter | np.append(False, is_letter[:-1]))
    return np.where(is_letter, data, np.uint8(ord(" ")))[kept_indexes], np.searchsorted(
        kept_indexes, offsets
    )


def code_lengths(texts: pa.Array, automata: list[SuffixAutomaton]) -> np.ndarray:
    """Return the estimated code lengths in nats, indexed by automaton and text."""
    data, offsets = normalise(texts)
    segment_counts = -(-np.diff(offsets) // SEGMENT_BYTES)
    rows = element_row_indexes(segment_counts)
    starts = offsets[rows] + element_positions(segment_counts) * SEGMENT_BYTES
    lengths = np.minimum(offsets[rows + 1] - starts, SEGMENT_BYTES)
    order = np.argsort(-lengths, kind="stable")
    rows, starts, active_counts = (
        rows[order],
        starts[order],
        np.searchsorted(-lengths[order], -np.arange(SEGMENT_BYTES)),
    )
    byte_columns = [
        data[starts[:count] + position] for position, count in enumerate(active_counts)
    ]
    return np.array(
        [
            np.bincount(rows, automaton.count_phrases(byte_columns), len(texts))
            * np.log(automaton.size + 1)
            for automaton in automata
        ]
    )


def _sample_per_language(rows: DataFrame, count: int) -> DataFrame:
    """Sample up to ``count`` distinct rows per language, preferring low ``draw`` hashes.

    Hashes are assigned to a fixed number of slots, and only the lowest in each is kept. A language's task
    therefore reads at most one row per slot, regardless of the input's row and partition counts.
    """
    slot = pmod("draw", lit(_SLOTS_PER_ROW * count)).alias("slot")
    min_by_draw = [
        min_by(name, "draw").alias(name) for name in rows.columns if name != "lang"
    ]
    return top_n_per_group(
        rows.groupBy("lang", slot).agg(*min_by_draw), ["lang"], [col("draw")], count
    ).select(*rows.columns)
