"""An incremental store of line hashes, organized as tiered sorted runs (LSM-style).

A run is a Parquet table, bucketed and sorted by hash. All runs share the same bucketing, so a batch
is shuffled once and sort-merge joined with each run without shuffling the run. Each batch adds a
run to level 0, and ``fanout`` runs at one level are compacted into one run at the next. Both the
number of runs and the write amplification are therefore logarithmic in the number of batches.
"""

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, countDistinct, zeroifnull
from pyspark.sql.types import StructType

from shoptrail.settings import SHUFFLE_PARTITIONS
from shoptrail.sources.files import Folder
from shoptrail.sources.tables import empty_table

# A 128-bit hash split into two columns, so collisions are negligible even for a trillion lines.
HASH_COLUMNS = ["hash_high", "hash_low"]

_RUN_SCHEMA = "hash_high bigint, hash_low bigint, n_docs bigint, owner bigint"


@dataclass(frozen=True)
class _Manifest:
    """The level of each active run and the names of the committed batches."""

    buckets: int
    levels: dict[str, int] = field(default_factory=dict)
    batches: list[str] = field(default_factory=list)


class LineHashStore:
    """Tracks each line hash's document count and ``owner``, the document that introduced it.

    A batch is committed atomically when its state file is created, so an interrupted job can be
    rerun. Only one writer is supported at a time. Compaction only deletes runs this instance wrote.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        buckets: int | None = None,
        fanout: int = 3,
    ):
        """``buckets`` only applies to a new store and defaults to the shuffle partition count."""
        if fanout < 2:
            raise ValueError("A compaction needs at least two runs.")
        self._spark = spark
        self._folder = Folder(spark, path)
        self._fanout = fanout
        self._state = _Manifest(buckets or SHUFFLE_PARTITIONS.of(spark))
        if latest_state_file := max(self._folder.names("state-*.json"), default=None):
            self._state = _Manifest(
                **json.loads(self._folder.read_text(latest_state_file))
            )

    @property
    def levels(self) -> list[int]:
        """The level of each run, oldest first."""
        return list(self._state.levels.values())

    def add(self, batch_name: str, lines: DataFrame) -> None:
        """Add a batch of line hashes with their ``doc_id``, unless ``batch_name`` was already added.

        The owner of a new hash is the largest ``doc_id`` in the batch that contains it.
        """
        if batch_name in self._state.batches:
            return
        lines_by_hash = lines.filter(col("doc_id").isNotNull()).groupBy(*HASH_COLUMNS)
        batch_hashes = new_hashes = self._bucketed(
            lines_by_hash.agg(
                countDistinct("doc_id").alias("n_docs"), F.max("doc_id").alias("owner")
            )
        )
        for run in self._state.levels:
            new_hashes = new_hashes.join(
                self._read(run).hint("merge"), HASH_COLUMNS, "anti"
            )
        if self._state.levels:
            batch_hashes = batch_hashes.drop("owner").join(
                new_hashes.drop("n_docs").hint("merge"), HASH_COLUMNS, "left"
            )

        levels, obsolete_runs, level = (
            {**self._state.levels, self._write(batch_hashes): 0},
            [],
            0,
        )
        while (
            len(runs_to_compact := [run for run in levels if levels[run] == level])
            >= self._fanout
        ):
            level += 1
            levels = {run: levels[run] for run in levels if run not in runs_to_compact}
            levels[self._write(self._bucketed(self._merged(runs_to_compact)))] = level
            obsolete_runs += runs_to_compact
        state = replace(
            self._state, levels=levels, batches=[*self._state.batches, batch_name]
        )
        self._folder.create_text(
            f"state-{len(state.batches):09}.json", json.dumps(asdict(state))
        )
        self._state = state
        for run in obsolete_runs:
            self._folder.release_child(run)

    def totals(self) -> DataFrame:
        """Return one row per hash with ``n_docs`` and ``owner``, valid until the next ``add``."""
        if not self._state.levels:
            return empty_table(self._spark, StructType.fromDDL(_RUN_SCHEMA))
        return self._merged(self._state.levels)

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return df.repartition(self._state.buckets, *HASH_COLUMNS)

    def _merged(self, runs: Iterable[str]) -> DataFrame:
        """Sort-merge join the runs, since Spark 4.1 may aggregate a bucketed union run by run."""

        def merge_runs(older: DataFrame, newer: DataFrame) -> DataFrame:
            joined = older.join(
                newer.toDF(*HASH_COLUMNS, "more", "claimant").hint("merge"),
                HASH_COLUMNS,
                "full",
            )
            n_docs = (zeroifnull("n_docs") + zeroifnull("more")).alias("n_docs")
            return joined.select(
                *HASH_COLUMNS, n_docs, coalesce("owner", "claimant").alias("owner")
            )

        return reduce(merge_runs, map(self._read, runs))

    def _write(self, df: DataFrame) -> str:
        run = self._folder.new_child("run")
        writer = df.write.bucketBy(self._state.buckets, *HASH_COLUMNS).sortBy(
            *HASH_COLUMNS
        )
        with self._table_name() as table:
            writer.saveAsTable(table, "parquet", path=self._location(run))
        return run

    def _read(self, run: str) -> DataFrame:
        keys = ", ".join(HASH_COLUMNS)
        location = self._location(run).replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY ({keys}) "
                f"SORTED BY ({keys}) INTO {self._state.buckets} BUCKETS LOCATION '{location}'"
            )
            return self._spark.table(table)

    def _location(self, run: str) -> str:
        return f"{self._folder.qualified_path()}/{run}"

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name, since Spark only reads bucketing metadata from its catalog.

        The table is dropped on exit, which leaves its files in place.
        """
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")
