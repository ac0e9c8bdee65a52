"""A keyed Parquet table with atomic commits.

Plain Parquet has no upsert and no atomic overwrite. This module provides a minimal implementation
of both. To use a table format that supports ``MERGE``, only ``VersionedTable`` needs replacing.
"""

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    input_file_name,
    lit,
    max_by,
    pmod,
    regexp_extract,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from shoptrail.functions.clock import DAY, time_bucket_index
from shoptrail.sources.files import Folder
from shoptrail.sources.tables import empty_table

# Compact once there are more pending change sets than this, to keep reads fast.
MAX_PENDING_CHANGES = 16

# Rewrite a partition only once this fraction of its rows has changed, to limit write amplification.
MIN_CHANGED_SHARE = 0.1

VersionMetadata = dict[str, Any]


@dataclass(frozen=True)
class _Version:
    """A manifest of base partitions (``parts``) and later change sets (``changes``), in order."""

    number: int = 0
    parts: list[str] = field(default_factory=list)
    changes: list[str] = field(default_factory=list)
    notes: VersionMetadata = field(default_factory=dict)

    def folders(self) -> set[str]:
        return {name.split("/")[0] for name in (*self.parts, *self.changes)}


def _parse_part_number(part: str) -> int:
    return int(part.rpartition("=")[2])


class VersionedTable:
    """A versioned table with one row per key. Concurrent writers are not supported.

    Every write goes to a new subfolder and commits by adding a small manifest that lists the
    active subfolders. Until then readers see the previous version, so an interrupted job can
    safely be rerun. ``notes`` holds metadata stored in the manifest, which lets a job record the
    input it has processed in the same atomic commit as the data.

    For a table that grows over time, set ``day_column`` to partition by day. It must be a timestamp
    that never changes for a key. For any other large table, set ``buckets`` to hash-partition
    by key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        day_column: str | None = None,
        buckets: int | None = None,
    ):
        self.folder = Folder(spark, path)
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._change_schema = f"{schema}, _removed boolean"
        self._keys = list(keys)
        self._part: Column | None = None
        if day_column:
            self._part = coalesce(time_bucket_index(day_column, DAY), lit(0))
        elif buckets:
            self._part = pmod(xxhash64(*keys), lit(buckets))
        self._superseded: set[str] = set()

    def exists(self) -> bool:
        return self._has_version(1)

    def notes(self) -> VersionMetadata:
        return self._latest().notes

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self.read_with_notes()[0]

    def read_with_notes(self) -> tuple[DataFrame, VersionMetadata]:
        """Return rows and metadata from the same version, even during a concurrent write."""
        version = self._latest()
        return self._merged(version.parts, version.changes), version.notes

    def read_days(self, days: Collection[int]) -> DataFrame:
        """Read the current rows for the given epoch days, pruning all other partitions."""
        version = self._latest()
        parts = [part for part in version.parts if _parse_part_number(part) in days]
        return self._merged(parts, version.changes).filter(self._part.isin(list(days)))

    def release_superseded(self) -> list[str]:
        """Immediately delete the superseded subfolders written by this instance.

        Return the paths of the remaining ones, which were left by earlier runs.
        """
        for name in self._superseded_names():
            self.folder.release_child(name)
        return self.superseded()

    def superseded(self) -> list[str]:
        """List subfolders not referenced by the current version, including in-progress writes."""
        return [self.folder / name for name in self._superseded_names()]

    def _superseded_names(self) -> list[str]:
        return sorted(
            set(self.folder.names("{rows,changes}-*")) - self._latest().folders()
        )

    def replace(
        self,
        df: DataFrame,
        notes: VersionMetadata | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the table. ``check`` gets the written rows and may raise to abort the commit."""
        previous = self._latest()
        parts = self._write_parts(df)
        if check:
            check(self._merged(parts, []))
        self._commit(previous, parts, [], notes)

    def upsert(
        self,
        df: DataFrame,
        notes: VersionMetadata | None = None,
        removed: str | None = None,
    ) -> None:
        """Upsert ``df`` by key, writing a change set instead of rewriting the whole table.

        ``removed`` names a boolean column; rows where it is true delete their key instead.
        """
        previous = self._latest()
        is_removed = col(removed) if removed else lit(False)
        if not previous.folders():
            self._commit(previous, self._write_parts(df.filter(~is_removed)), [], notes)
            return
        changes_df = df.select(*self._columns(), is_removed.alias("_removed"))
        parts = previous.parts
        changes = [*previous.changes, self._write_changes(changes_df)]
        if len(changes) > MAX_PENDING_CHANGES:
            parts, changes = self._folded(parts, changes)
        self._commit(previous, parts, changes, notes)

    def _columns(self) -> list[Column]:
        return [col(column.name).cast(column.dataType) for column in self._schema]

    def _write_changes(self, changes_df: DataFrame) -> str:
        name = self.folder.new_child("changes")
        changes_df.write.parquet(self.folder / name)
        return name

    def _write_parts(self, df: DataFrame) -> list[str]:
        name = self.folder.new_child("rows")
        df = df.select(*self._columns())
        if self._part is None:
            df.write.parquet(self.folder / name)
            return [name]
        rebalanced_df = df.withColumn("part", self._part).hint("rebalance", "part")
        rebalanced_df.write.partitionBy("part").parquet(self.folder / name)
        return [f"{name}/{part}" for part in self.folder.names(f"{name}/part=*")]

    def _folded(
        self, parts: list[str], changes: list[str]
    ) -> tuple[list[str], list[str]]:
        """Compact partitions that reach the change threshold; merge other changes into one set."""
        changes_df = self._newest(changes)
        if self._part is None:
            compacted = self._write_parts(self._applied(parts, changes_df)), []
        else:
            change_counts = dict(changes_df.groupBy(self._part).count().collect())
            row_counts = self._sizes(
                [part for part in parts if _parse_part_number(part) in change_counts]
            )
            to_rewrite = [
                n
                for n in change_counts
                if change_counts[n] >= MIN_CHANGED_SHARE * row_counts.get(n, 0)
            ]
            stale = [p for p in parts if _parse_part_number(p) in to_rewrite]
            needs_rewrite = self._part.isin(to_rewrite)
            rewritten = (
                self._write_parts(
                    self._applied(stale, changes_df.filter(needs_rewrite))
                )
                if to_rewrite
                else []
            )
            remaining_df = changes_df.filter(~needs_rewrite)
            pending = (
                [self._write_changes(remaining_df)]
                if len(to_rewrite) < len(change_counts)
                else []
            )
            compacted = [
                part for part in parts if part not in stale
            ] + rewritten, pending
        # The last change set was compacted before being committed, so no version will reference it.
        self.folder.release_child(changes[-1])
        return compacted

    def _sizes(self, parts: list[str]) -> dict[int, int]:
        """Return the row count of each partition, which only requires Parquet metadata."""
        part_number = regexp_extract(input_file_name(), r"=(-?\d+)/[^/]*$", 1).cast(
            "bigint"
        )
        return dict(self._read_parts(parts).groupBy(part_number).count().collect())

    def _read_parts(self, parts: list[str]) -> DataFrame:
        if not parts:
            return empty_table(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *(self.folder / p for p in parts)
        )

    def _newest(self, changes: list[str]) -> DataFrame:
        """Return the latest change for each key."""
        reader = self._spark.read.schema(self._change_schema)
        change_dfs = (
            reader.parquet(self.folder / name).withColumn("_step", lit(step))
            for step, name in enumerate(changes)
        )
        value_columns = [name for name in self._schema.names if name not in self._keys]
        return (
            reduce(DataFrame.unionByName, change_dfs)
            .groupBy(*self._keys)
            .agg(max_by(struct(*value_columns, "_removed"), "_step").alias("_newest"))
            .select(*self._keys, "_newest.*")
        )

    def _merged(self, parts: list[str], changes: list[str]) -> DataFrame:
        return (
            self._applied(parts, self._newest(changes))
            if changes
            else self._read_parts(parts)
        )

    def _applied(self, parts: list[str], changes_df: DataFrame) -> DataFrame:
        base_df = self._read_parts(parts)
        join_condition = [
            base_df[key].eqNullSafe(changes_df[key]) for key in self._keys
        ]
        unchanged_df = base_df.join(changes_df, join_condition, "anti")
        return unchanged_df.unionByName(
            changes_df.filter(~col("_removed")).drop("_removed")
        )

    def _commit(
        self,
        previous: _Version,
        parts: list[str],
        changes: list[str],
        notes: VersionMetadata | None,
    ) -> None:
        version = _Version(previous.number + 1, parts, changes, notes or {})
        self.folder.create_text(
            f"version-{version.number}.json", json.dumps(asdict(version))
        )
        # Retain newly superseded folders for in-flight readers and delete the previous set.
        if superseded := previous.folders() - version.folders():
            for name in self._superseded:
                self.folder.release_child(name)
            self._superseded = superseded

    def _has_version(self, number: int) -> bool:
        return self.folder.has(f"version-{number}.json")

    def _latest(self) -> _Version:
        """Binary-search the consecutive version numbers for the latest, avoiding a file listing."""
        low, high = 0, 1
        while self._has_version(high):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._has_version(mid) else (low, mid)
        if low == 0:
            return _Version()
        return _Version(**json.loads(self.folder.read_text(f"version-{low}.json")))
