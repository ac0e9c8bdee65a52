"""An append-only Parquet table with one partition per micro-batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoptrail.sources.files import Folder
from shoptrail.sources.tables import empty_table, read_if_present


class BatchPartitionedTable:
    """A table with ``batch_id=<n>`` partitions, readable by any Parquet tool.

    ``foreachBatch`` may replay a batch after a crash. Each write overwrites only that batch's
    partition, so replays are idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        """``schema`` is the read schema, including the ``batch_id`` partition column."""
        self.folder = Folder(spark, path)
        self._spark = spark
        self._schema = schema

    def write(self, batch_id: int, df: DataFrame) -> None:
        self.folder.claim_child(f"batch_id={batch_id}")
        df.write.mode("overwrite").parquet(self.folder / f"batch_id={batch_id}")

    def retract(self, batch_id: int) -> None:
        """Truncate the batch's partition if an earlier attempt created it."""
        if self.folder.has(f"batch_id={batch_id}"):
            self.write(
                batch_id, empty_table(self._spark, self._schema).drop("batch_id")
            )

    def release_through(self, max_batch_id: int) -> None:
        """Delete the partitions this instance wrote, up to and including ``max_batch_id``."""
        for name in self.names_through(max_batch_id):
            self.folder.release_child(name)

    def names_through(self, max_batch_id: int) -> list[str]:
        names = self.folder.names("batch_id=*")
        return [
            name
            for name in names
            if int(name.removeprefix("batch_id=")) <= max_batch_id
        ]

    def read_batch(self, batch_id: int) -> DataFrame:
        reader = self._spark.read.schema(self._schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(self.folder / f"batch_id={batch_id}")

    def read(self) -> DataFrame:
        """Read all rows, returning an empty DataFrame if the folder is empty or missing."""
        return read_if_present(self._spark, self.folder.path, self._schema)
