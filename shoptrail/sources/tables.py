"""Helpers for reading the shop's Parquet tables with declared schemas and writing plain Parquet."""

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from shoptrail.schemas import TABLE_SCHEMAS, EventKind
from shoptrail.sources.files import Folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, either a single file or a possibly empty folder."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_events(spark: SparkSession, data_dir: str, kind: EventKind) -> DataFrame:
    """Read the archive of decoded, unfiltered events of one kind."""
    return read_table(spark, data_dir, f"{kind.name}_events")


def read_messages(spark: SparkSession, data_dir: str, kind: EventKind) -> DataFrame:
    """Read the stored copy of an event kind's topic as a batch DataFrame."""
    return read_table(spark, data_dir, f"{kind.name}_messages")


def read_stored_counts(
    spark: SparkSession, data_dir: str, kind: EventKind
) -> DataFrame:
    """Read the per-batch partial counts written by earlier runs for one event kind."""
    return read_table(spark, data_dir, f"stored_{kind.name}_counts")


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty and prunes from joins."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns).limit(0)


def read_if_present(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet folder, returning an empty DataFrame if the folder is empty or missing."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if Folder(spark, path).is_empty():
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder and read it back. Fail if the path already exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_append_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that appends ``df`` through an isolated staging folder.

    Appends normally share one staging folder, and each commits everything in it, including files
    left by a killed job. A random attempt ID gives this write a separate folder.
    """
    attempt_id = secrets.randbits(31)
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


def append_new_rows(df: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Append rows whose keys are not yet in the Parquet folder, and return the full table.

    The append is idempotent: a rerun adds nothing, and an interrupted run is completed by the next.
    """
    existing_df = read_if_present(df.sparkSession, path, df.schema)
    create_append_writer(df.join(existing_df, list(keys), "anti")).parquet(path)
    return read_if_present(df.sparkSession, path, df.schema)
