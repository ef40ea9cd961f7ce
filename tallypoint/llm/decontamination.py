"""Find and remove benchmark passages in training documents, with built-in functions only.

The hashes of the benchmark's word n-grams are broadcast, and every window of every document is
looked up where it lies. Only the hits are shuffled; they are verified against the n-grams' words.

Words are runs of ASCII letters, digits and any characters beyond ASCII, and only A to Z are
lower-cased. A benchmark window is ``width`` consecutive words of an item; an item with fewer
words, but at least one, is a single window.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    element_at,
    exists,
    explode,
    explode_outer,
    flatten,
    get,
    least,
    lit,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from tallypoint.errors import validate_integer
from tallypoint.llm.frames import (
    unused_column_name,
    text_or_empty,
    text_tag,
    join_document_results,
)
from tallypoint.runtime.workspace import StagedTable

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_CHAR_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]"

# A window is first looked up by this many leading words, which spares hashing nearly all of them whole.
_ANCHOR_WORDS = 3


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 13,
    percent: int = 5,
    broadcast_windows: int = 4_000_000,
) -> DataFrame:
    """The documents with ``n_words, n_hit, spans, item_ids, contaminated``.

    ``benchmark`` has ``item_id`` and ``text``. A word is hit if it lies in any occurrence of a
    benchmark window. ``spans`` lists the maximal runs of hit words as ``start, end`` (from 0, end
    excluded), and ``item_ids`` the items whose windows occur, as sorted strings. A document is
    ``contaminated`` if some words, and at least ``percent`` percent of them, are hit.

    A null text has no words. Every row is judged by its own text, whether its id is null or
    repeated. An item without an id causes hits but is not listed. At most ``broadcast_windows``
    hashes are broadcast at a time; a larger benchmark takes several scans of the documents.
    """
    findings = _find_verified_matches(
        docs, benchmark, width, percent, broadcast_windows
    )

    def result(found: Column) -> Column:
        return struct(
            coalesce(found["n_hit"], lit(0)).alias("n_hit"),
            coalesce(found["spans"], array()).alias("spans"),
            coalesce(found["item_ids"], array()).alias("item_ids"),
            coalesce(found["contaminated"], lit(False)).alias("contaminated"),
        )

    counted = docs.withColumn(
        "n_words",
        regexp_count(text_or_empty(), lit(_WORD_CHAR_PATTERN + "+")).cast("bigint"),
    )
    return join_document_results(counted, findings, result)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 13,
    percent: int = 5,
    broadcast_windows: int = 4_000_000,
) -> DataFrame:
    """The rows that ``contamination`` does not call contaminated, unchanged."""
    findings = _find_verified_matches(
        docs, benchmark, width, percent, broadcast_windows
    ).filter("contaminated")
    name = unused_column_name(docs)
    matches = col("doc_id").eqNullSafe(col(name)["doc_id"]) & (
        text_tag() == col(name)["tag"]
    )
    return docs.join(
        StagedTable(findings.select(struct("doc_id", "tag").alias(name))).frame,
        matches,
        "left_anti",
    )


def remove_contaminated_spans(marked: DataFrame) -> DataFrame:
    """From a result of ``contamination``, delete every hit word along with the separators after it."""
    leading = regexp_extract("text", f"^[{_SEPARATORS}]*", 0)
    pieces = regexp_extract_all(
        "text", lit(f"{_WORD_CHAR_PATTERN}+[{_SEPARATORS}]*"), 0
    )
    kept = F.filter(
        pieces,
        lambda _, at: ~exists(
            "spans", lambda span: (span["start"] <= at) & (at < span["end"])
        ),
    )
    shortened = concat(leading, array_join(kept, ""))
    return marked.withColumn(
        "text", when(size("spans") > 0, shortened).otherwise(col("text"))
    )


def _words() -> Column:
    lowered = translate(text_or_empty(), string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowered, lit(_WORD_CHAR_PATTERN + "+"), 0).alias("words")


def _anchor_hash(length: int) -> Column:
    return xxhash64(*[get("words", col("start") + step) for step in range(length)])


def _window_phrase() -> Column:
    return array_join(F.slice("words", col("start") + 1, col("length")), " ").alias(
        "phrase"
    )


def _build_benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Each distinct window as ``phrase``, with its ``length``, ``anchor`` and ``item_ids``."""
    items = benchmark.select(col("item_id").cast("string"), _words()).filter(
        size("words") > 0
    )
    items = items.withColumn("length", least(size("words"), lit(width)))
    windows = items.withColumn(
        "start", explode(sequence(lit(0), size("words") - col("length")))
    )
    anchors = array(*[_anchor_hash(length) for length in range(1, _ANCHOR_WORDS + 1)])
    anchor = element_at(anchors, least("length", lit(_ANCHOR_WORDS))).alias("anchor")
    windows = windows.select(_window_phrase(), "length", anchor, "item_id")
    return windows.groupBy("phrase", "length", "anchor").agg(
        collect_set("item_id").alias("item_ids")
    )


def _find_hash_matches(
    docs: DataFrame, windows: DataFrame, anchor_lengths: list[int]
) -> DataFrame:
    """The document windows whose hash is that of one of the ``windows``. Nothing is shuffled."""
    tokenised = docs.select("doc_id", text_tag().alias("tag"), _words())
    # An inner explode would make Catalyst tokenise each text once more, to filter out those without words.
    positions = tokenised.select("*", posexplode_outer("words").alias("start", "word"))
    anchored = positions.withColumn(
        "anchor", explode_outer(array(*map(_anchor_hash, anchor_lengths)))
    )
    candidates = anchored.join(
        broadcast(windows.select("anchor", "length").distinct()), "anchor"
    )
    end = col("start") + col("length")
    candidates = candidates.select(
        "doc_id",
        "tag",
        size("words").alias("n_words"),
        "start",
        end.alias("end"),
        _window_phrase(),
    )
    hashes = windows.select(xxhash64("phrase").alias("known"))
    return candidates.join(
        broadcast(hashes), xxhash64("phrase") == col("known"), "left_semi"
    )


def _find_verified_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int,
    percent: int,
    broadcast_windows: int,
) -> DataFrame:
    """One row for each ``doc_id, tag`` with a verified hit."""
    width = validate_integer("width", width, 1)
    percent = validate_integer("percent", percent, 0)
    windows = StagedTable(_build_benchmark_windows(benchmark, width)).frame
    counts = dict(
        windows.groupBy(least("length", lit(_ANCHOR_WORDS))).count().collect()
    ) or {1: 1}
    scans = -(
        -sum(counts.values())
        // validate_integer("broadcast_windows", broadcast_windows, 1)
    )
    shares = [
        windows.filter(pmod(xxhash64("phrase"), lit(scans)) == scan)
        for scan in range(scans)
    ]
    hits = reduce(
        DataFrame.union,
        [
            StagedTable(_find_hash_matches(docs, share, sorted(counts))).frame
            for share in shares
        ],
    )
    verified = hits.distinct().join(windows.select("phrase", "item_ids"), "phrase")

    in_order = Window.partitionBy("doc_id", "tag").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    numbered = verified.withColumn("opens", col("start") > reached).withColumn(
        "span", count_if("opens").over(in_order)
    )
    items = array_distinct(flatten(collect_set("item_ids")))
    spans = numbered.groupBy("doc_id", "tag", "n_words", "span").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        items.alias("item_ids"),
    )
    findings = spans.groupBy("doc_id", "tag", "n_words").agg(
        F.sum(col("end") - col("start")).alias("n_hit"),
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
        sort_array(items).alias("item_ids"),
    )
    return findings.withColumn(
        "contaminated", 100 * col("n_hit") >= percent * col("n_words").cast("bigint")
    )
