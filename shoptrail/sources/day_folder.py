"""A plain Parquet table partitioned by ``event_date``."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from shoptrail.sources.files import Folder
from shoptrail.sources.tables import create_append_writer, empty_table, read_if_present

# Spark's name for the partition of null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _collect_partition_names(df: DataFrame) -> set[str]:
    partition_value = coalesce(col("event_date").cast("string"), lit(_NULL_PARTITION))
    return {
        f"event_date={day}"
        for (day,) in df.select(partition_value).distinct().collect()
    }


class DatePartitionedTable:
    """A table stored in ``event_date=<day>`` partitions, readable by any Parquet tool."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, then_by: Sequence[str] = ()
    ):
        """``schema`` is the read schema as DDL. ``then_by`` lists additional partition columns."""
        self.folder = Folder(spark, path)
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._partitions = ["event_date", *then_by]

    def append(self, df: DataFrame) -> None:
        create_append_writer(self._by_day(df)).partitionBy(*self._partitions).parquet(
            self.folder.path
        )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        writer = self._by_day(df).write.option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").partitionBy(*self._partitions).parquet(
            self.folder.path
        )

    def replace_days(
        self, df: DataFrame, start_date: date | None, end_date: date | None
    ) -> None:
        """Overwrite an inclusive date range with ``df``, emptying dates for which it has no rows.

        Either bound may be ``None``. If both are, the null-date partition is overwritten as well.
        ``df`` is evaluated twice, so materialize it if it is expensive to compute.
        """
        self.replace_partitions(df)
        lower = str(start_date or date.min)
        upper = str(end_date or date.max)
        empty_df = empty_table(self._spark, self._schema).drop(*self._partitions)
        for name in set(self.folder.names("event_date=*")) - _collect_partition_names(
            df
        ):
            if lower <= name.removeprefix("event_date=") <= upper or not (
                start_date or end_date
            ):
                empty_df.write.mode("overwrite").parquet(self.folder / name)

    def read(self) -> DataFrame:
        return read_if_present(self._spark, self.folder.path, self._schema)

    def read_days(self, dates_df: DataFrame) -> DataFrame:
        """Read the ``event_date`` partitions in ``dates_df`` without listing files in any others."""
        requested = _collect_partition_names(dates_df)
        paths = [
            self.folder / name
            for name in self.folder.names("event_date=*")
            if name in requested
        ]
        if not paths:
            return empty_table(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*paths).select(*self._schema.names)

    def newest_day(self) -> date | None:
        latest = max(self.folder.names("event_date=[0-9]*"), default=None)
        return (
            date.fromisoformat(latest.removeprefix("event_date=")) if latest else None
        )

    def _by_day(self, df: DataFrame) -> DataFrame:
        """Rebalance by date so small partitions get one file and large ones span many tasks."""
        return df.select(*self._schema.names).hint("rebalance", "event_date")
