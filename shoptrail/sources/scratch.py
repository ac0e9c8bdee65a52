"""Working tables kept in the cluster's shared folder so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from shoptrail.sources.files import Folder
from shoptrail.sources.tables import save_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[list["WorkingTable"] | None] = ContextVar(
    "scratch_scope", default=None
)


@cache
def _get_local_scratch_folder() -> str:
    return tempfile.mkdtemp(prefix="shoptrail-")


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if path:
        return Folder(spark, path)
    if context.master == "local" or context.master.startswith("local["):
        return Folder(spark, _get_local_scratch_folder())
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
    )


def resolve_job_folder(spark: SparkSession, output: str | None, prefix: str) -> str:
    """Return a job's output path: ``output`` if set, else a unique path in the shared folder."""
    if output:
        return output
    shared_folder = get_shared_folder(spark)
    return shared_folder / shared_folder.new_child(prefix)


class WorkingTable:
    """A materialized intermediate result. ``rows`` reads it back with its lineage truncated.

    ``metrics`` are aggregates over all rows. They are observed during the write, so they need no
    extra pass, and their values are exposed as ``figures``.
    """

    def __init__(self, df: DataFrame, prefix: str, **metrics: Column):
        self._shared = get_shared_folder(df.sparkSession)
        self._name = self._shared.new_child(prefix)
        if (scoped_tables := _scope.get()) is not None:
            scoped_tables.append(self)
        observation = Observation()
        if metrics:
            df = df.observe(
                observation, *(expr.alias(name) for name, expr in metrics.items())
            )
        self.rows = save_table(df, self._shared / self._name)
        self.figures: dict[str, Any] = observation.get if metrics else {}

    def rows_in(self, spark: SparkSession) -> DataFrame:
        """Read the table in another Spark session."""
        return spark.read.schema(self.rows.schema).parquet(self._shared / self._name)

    def release(self) -> None:
        """Delete the table's files. ``rows`` cannot be read afterwards."""
        self._shared.release_child(self._name)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a working table and read it back, truncating its lineage."""
    return WorkingTable(df, prefix).rows


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete working tables created in the block by this thread or its background steps."""
    scoped_tables: list[WorkingTable] = []
    token = _scope.set(scoped_tables)
    try:
        yield
    finally:
        _scope.reset(token)
        for table in scoped_tables:
            table.release()
