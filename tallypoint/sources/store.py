"""Versioned result tables, stored as numbered directories of Parquet files.

Each commit writes a new directory and becomes visible only once its marker file exists. An
interrupted job therefore leaves all tables at their last committed version, and committed data is
never overwritten. A store supports one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, max_by
from pyspark.sql.types import StructType

from tallypoint.errors import MissingInput
from tallypoint.runtime import files

MARKER_FILE = "_tables.json"
CHANGE, FULL = "change", "full"
TOMBSTONE_SUFFIX = ".removed"


class TableStore:
    """Named tables under ``root`` that are versioned and committed together.

    Changes to a table listed in ``keys`` are upserted by key. Changes to any other table are
    appended, and can be ``partitioned_by`` a column into one subdirectory per value.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Mapping[str, Sequence[str]] | None = None,
        partitioned_by: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._keys = dict(keys or {})
        self._partitioned_by = dict(partitioned_by or {})
        self._written: list[files.OwnedFolder] = []
        self._markers: dict[str, dict] = {}
        self._held: list[str] | None = None

    def hold(self) -> None:
        """Cache the root listing until ``release``. The caller must ensure there are no other writers."""
        self._held = self._folders()

    def release(self) -> None:
        self._held = None

    def superseded(self) -> list[str]:
        """List obsolete version directories for a retention job. A store instance deletes only its own writes."""
        committed_dirs = self._complete()
        return committed_dirs[
            : len(committed_dirs) - len(_get_active_folders(committed_dirs))
        ]

    def version(self) -> int:
        """Return the latest committed version, or -1 for an empty store."""
        folders = self._folders()
        return _parse_version(folders[-1]) if folders else -1

    def has(self, name: str) -> bool:
        """Return whether the table exists in the store."""
        return any(name in self._schemas(folder) for folder in self._folders())

    def update(
        self,
        version: int | None = None,
        removed: Mapping[str, DataFrame] | None = None,
        **changes: DataFrame,
    ) -> None:
        """Append or upsert rows atomically across the named tables.

        ``removed`` holds tombstones for unkeyed, unpartitioned tables. Existing rows that match a
        tombstone on all of its columns are deleted before the changes are applied.
        """
        self._commit(
            CHANGE,
            version,
            changes
            | {name + TOMBSTONE_SUFFIX: rows for name, rows in (removed or {}).items()},
        )

    def replace(self, version: int | None = None, **tables: DataFrame) -> None:
        """Replace the store's entire contents with a full snapshot of the named tables."""
        active_names = {folder.rsplit("/", 1)[1] for folder in self._folders()}
        expired = [
            folder
            for folder in self._written
            if folder.path.rsplit("/", 1)[1] not in active_names
        ]
        self._commit(FULL, version, tables)
        # Retain the previous version for in-flight readers; delete older versions written by this run.
        for folder in expired:
            folder.remove()
            self._written.remove(folder)
        self._markers.clear()

    def compact(self) -> None:
        """Compact all changes into a single snapshot to avoid merging on read."""
        names = {
            name
            for folder in self._folders()
            for name in self._schemas(folder)
            if not name.endswith(TOMBSTONE_SUFFIX)
        }
        if names:
            self.replace(self.version(), **{name: self.read(name) for name in names})

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        folders = [
            folder for folder in self._folders() if name in self._schemas(folder)
        ]
        if not folders:
            raise MissingInput(f"no table {name} at {self.root}")
        schema = StructType.fromJson(self._schemas(folders[-1])[name])
        paths = [f"{folder}/{name}" for folder in folders]
        if name in self._partitioned_by:
            # Spark's partition discovery supports only one base path per read.
            return reduce(
                DataFrame.union,
                [self.spark.read.schema(schema).parquet(path) for path in paths],
            )

        df = self.spark.read.schema(schema).parquet(*paths)
        keys = self._keys.get(name)
        if self.has(name + TOMBSTONE_SUFFIX):
            return _apply_tombstones(df, self.read(name + TOMBSTONE_SUFFIX))
        if len(paths) == 1 or not keys:
            return df
        # Paths sort by version, so the latest row for each key has the greatest file path.
        latest_values = [
            max_by(column, "_metadata.file_path").alias(column)
            for column in schema.names
            if column not in keys
        ]
        return df.groupBy(*keys).agg(*latest_values).select(*schema.names)

    def _commit(
        self, commit_type: str, version: int | None, tables: Mapping[str, DataFrame]
    ) -> None:
        commit_version = self.version() + 1 if version is None else version
        folder = files.OwnedFolder(
            self.spark, self.root, f"{commit_version:012d}-{commit_type}"
        )
        for name, df in tables.items():
            df.write.parquet(
                f"{folder.path}/{name}", partitionBy=self._partitioned_by.get(name)
            )
        schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
        files.write_note(
            self.spark, f"{folder.path}/{MARKER_FILE}", json.dumps(schemas)
        )
        self._written.append(folder)
        if self._held is not None:
            self._held = _get_active_folders([*self._held, folder.path])

    def _folders(self) -> list[str]:
        return (
            _get_active_folders(self._complete()) if self._held is None else self._held
        )

    def _complete(self) -> list[str]:
        return [
            marker.rsplit("/", 1)[0]
            for marker in files.matching(self.spark, f"{self.root}/*/{MARKER_FILE}")
        ]

    def _schemas(self, folder: str) -> dict:
        if folder not in self._markers:
            self._markers[folder] = json.loads(
                files.read_text_file(self.spark, f"{folder}/{MARKER_FILE}")
            )
        return self._markers[folder]


def _get_active_folders(folders: list[str]) -> list[str]:
    """Return the committed directories from the latest full snapshot onward. Input must be sorted oldest first."""
    snapshot_indices = [
        index
        for index, folder in enumerate(folders)
        if folder.rsplit("-", 2)[1] == FULL
    ]
    return folders[max(snapshot_indices, default=0) :]


def _apply_tombstones(rows: DataFrame, tombstones: DataFrame) -> DataFrame:
    """Drop rows that match a tombstone from a later version. Relies on paths sorting by version."""
    rows, tombstones_with_path = (
        df.withColumn("_file", col("_metadata.file_path")) for df in (rows, tombstones)
    )
    join_condition = " and ".join(
        [
            "kept._file < gone._file",
            *[f"kept.`{name}` <=> gone.`{name}`" for name in tombstones.columns],
        ]
    )
    return (
        rows.alias("kept")
        .join(tombstones_with_path.alias("gone"), expr(join_condition), "left_anti")
        .drop("_file")
    )


def _parse_version(folder: str) -> int:
    return int(folder.rsplit("/", 1)[1].split("-")[0])
