"""Load raw lines and unvalidated vectors into typed tables, quarantining invalid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64
from pyspark.sql.types import StructType

from tallypoint.errors import BadInput
from tallypoint.operators.ranking import with_row_number
from tallypoint.runtime.files import require_empty_output
from tallypoint.runtime.workspace import CountedFrame
from tallypoint.sources.points import (
    INVALID_POINT_MESSAGE,
    POINT_SCHEMA,
    select_quarantined_lines,
    validate_points,
    parse_single_point_set,
)
from tallypoint.sources.store import TableStore
from tallypoint.sources.text import raise_on_bad_lines
from tallypoint.sources.transactions import (
    BAD_TRANSACTION_MESSAGE,
    TRANSACTION_SCHEMA,
    get_bad_transactions,
    parse_transactions,
)


def load_transactions(lines: DataFrame, root: str, strict: bool = False) -> TableStore:
    """Append log lines to the ``transactions`` and ``quarantine`` tables of the store at ``root``.

    Each line is loaded exactly once. The store tracks each file's line count and digest: a redelivered
    file contributes only its appended lines, and is rejected if previously loaded lines have changed.
    If line ids collide with stored ones, the incoming ids are shifted above the stored maximum. Nothing
    is written if the load is rejected or if a bad line is found in strict mode.
    """
    store = TableStore(lines.sparkSession, root, keys={"files": ["file_name"]})
    fingerprints = _fingerprint_files(lines)
    if store.has("files"):
        lines = _resolve_id_collisions(
            _get_new_lines(lines, store.read("files")), store
        )
    parsed = parse_transactions(lines)
    if strict:
        raise_on_bad_lines(get_bad_transactions(parsed), BAD_TRANSACTION_MESSAGE)
    store.update(
        transactions=parsed.filter("is_valid").to(
            StructType.fromDDL(TRANSACTION_SCHEMA)
        ),
        quarantine=get_bad_transactions(parsed),
        files=fingerprints,
    )
    return store


def load_points(
    lines: DataFrame, output: str, dimension: int | None = None, strict: bool = False
) -> DataFrame:
    """Write valid points to ``output/points`` and bad lines to ``output/quarantine``.

    Returns every line with its zero-based ``position``, ``status`` and ``features``. ``dimension``
    defaults to the most common one. In strict mode, a bad line fails the load before anything is written.
    """
    require_empty_output(lines.sparkSession, output)
    parsed = parse_single_point_set(lines, dimension)
    numbered = with_row_number(parsed, [], ["line_id"]).withColumn(
        "position", col("position") - 1
    )
    if strict:
        raise_on_bad_lines(select_quarantined_lines(numbered), INVALID_POINT_MESSAGE)
    numbered.filter("status = 'ok'").to(StructType.fromDDL(POINT_SCHEMA)).write.parquet(
        f"{output}/points"
    )
    select_quarantined_lines(numbered).write.parquet(f"{output}/quarantine")
    return numbered.select("line_id", "position", "status", "features")


def validate_and_quarantine_points(
    points: DataFrame, output: str, dimension: int, weight_col: str | None = None
) -> DataFrame:
    """Return the result of ``validate_points`` and write the rejected rows to ``output/quarantine``."""
    validated = validate_points(points, dimension, weight_col)
    validated.filter("status != 'ok'").write.parquet(f"{output}/quarantine")
    return validated


def _fingerprint_files(lines: DataFrame) -> DataFrame:
    """Return each file's ``line_count`` and order-independent ``digest`` (the sum of its line hashes)."""
    digest = F.sum(xxhash64("line").cast("decimal(28, 0)")).alias("digest")
    return lines.groupBy("file_name").agg(count("*").alias("line_count"), digest)


def _get_new_lines(lines: DataFrame, loaded_files: DataFrame) -> DataFrame:
    """Return the lines of new files and any lines appended to ``loaded_files``."""
    new_file_lines = lines.join(
        CountedFrame.of(loaded_files.select("file_name")).for_join(),
        "file_name",
        "left_anti",
    )
    unmatched_files = (
        _fingerprint_files(lines)
        .join(loaded_files, loaded_files.columns, "left_anti")
        .select("file_name")
    )
    modified_files = CountedFrame.of(loaded_files.join(unmatched_files, "file_name"))
    if not modified_files.rows:
        return new_file_lines
    numbered = with_row_number(
        lines.join(modified_files.for_join(), "file_name"), ["file_name"], ["line_id"]
    )
    prefix_fingerprints = _fingerprint_files(numbered.filter("position <= line_count"))
    if (
        conflict := modified_files.frame.join(
            prefix_fingerprints, loaded_files.columns, "left_anti"
        )
        .orderBy("file_name")
        .first()
    ):
        raise BadInput(
            f"{conflict.file_name} has changed in its {conflict.line_count} loaded lines; only adding is allowed"
        )
    return new_file_lines.unionByName(
        numbered.filter("position > line_count").select(*lines.columns)
    )


def _resolve_id_collisions(lines: DataFrame, store: TableStore) -> DataFrame:
    """Shift all line ids by a constant offset if any of them already exists in the store."""
    existing_ids = (
        store.read("transactions")
        .select("line_id")
        .union(store.read("quarantine").select("line_id"))
    )
    min_id, max_id, id_count = lines.agg(
        F.min("line_id"), F.max("line_id"), count("line_id")
    ).first()
    ids_in_range = existing_ids.filter(col("line_id").between(min_id, max_id))
    if ids_in_range.join(
        CountedFrame(lines.select("line_id"), id_count).for_join(),
        "line_id",
        "left_semi",
    ).isEmpty():
        return lines
    return lines.withColumn(
        "line_id",
        col("line_id") + (existing_ids.agg(F.max("line_id")).first()[0] + 1 - min_id),
    )
