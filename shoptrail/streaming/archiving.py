"""Streaming ingestion from the live topics into the event archive."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    count_if,
    shiftright,
    struct,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shoptrail.operators.messages import decode, parse_json_object
from shoptrail.operators.numbering import get_next_sequence_number, add_sequence_numbers
from shoptrail.schemas import MESSAGE_KEYS, MESSAGE_SCHEMA, TABLE_SCHEMAS, EventKind
from shoptrail.sources.files import Folder
from shoptrail.sources.scratch import WorkingTable, scratch_scope
from shoptrail.sources.tables import (
    append_new_rows,
    create_append_writer,
    empty_table,
    read_if_present,
)
from shoptrail.streaming.running import Feed, StreamCheckpoint, start_stream

# IDs are assigned in blocks of 1,024 offsets to spread a skewed partition across many tasks.
_BLOCK_BITS = 10


class EventArchive:
    """Archive for one event kind. ``output`` becomes a data folder that any archive job can read.

    Each appended row keeps its message key (partition and offset), and a batch appends only keys
    that are not yet stored. A message is therefore archived exactly once, even if its topic is
    replayed from the start. Messages that are not JSON objects go to the dead-letter folder
    ``<output>/set_aside``. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, kind: EventKind, output: str):
        self._spark = spark
        self._kind = kind
        self._home = Folder(spark, output)
        self._events = self._home / f"{kind.name}_events.parquet"
        self._set_aside = self._home / f"set_aside/{kind.name}"
        key_fields = [MESSAGE_SCHEMA[key] for key in MESSAGE_KEYS]
        self._schema = StructType([*key_fields, *TABLE_SCHEMAS[f"{kind.name}_events"]])
        self._next_id: int | None = None
        # Unlike _next_id, this stays valid if another writer runs between two starts.
        self._taken_id: int | None = None

    def start_from(self, events: DataFrame) -> None:
        """Seed the archive with a copy of an earlier one. Does nothing if already seeded."""
        if not self._home.has(marker := f"_{self._kind.name}_events_copied"):
            is_new = Folder(self._spark, self._events).is_empty()
            observation = Observation()
            # Filter pushdown skips files whose message keys are null, but not files that lack them.
            empty_df = empty_table(self._spark, self._schema)
            seed_df = empty_df.unionByName(events, allowMissingColumns=True)
            seed_df = seed_df.observe(
                observation, F.max("event_id").alias("largest_id")
            )
            append_new_rows(seed_df, self._events, ["event_id"])
            self._home.create_text(marker, "")
            # A resumed copy uses a join, which Spark prunes along with its observation when empty.
            self._taken_id = observation.get["largest_id"] if is_new else None

    def start(self, feed: Feed, consumer: str) -> StreamingQuery:
        """Start archiving, resuming from the checkpoint of ``consumer`` if it has one."""
        self._next_id = None
        writer = feed.messages(self._kind).writeStream.foreachBatch(
            lambda df, _: self._add(df)
        )
        checkpoint = StreamCheckpoint(
            self._spark, self._home / f"progress/{consumer}/{self._kind.name}"
        )
        return start_stream(writer, feed, checkpoint)

    def read(self) -> DataFrame:
        """Return all archived events. Seeded events have no partition or offset."""
        return read_if_present(self._spark, self._events, self._schema)

    def set_aside(self) -> DataFrame:
        return read_if_present(self._spark, self._set_aside, MESSAGE_SCHEMA)

    def _add(self, batch_df: DataFrame) -> None:
        min_offset, max_offset = batch_df.agg(
            F.min("msg_offset"), F.max("msg_offset")
        ).first()
        # Parquet min/max statistics let the scan skip files outside this offset range.
        stored_keys = (
            df.select(*MESSAGE_KEYS).filter(
                col("msg_offset").between(min_offset, max_offset)
            )
            for df in (self.read(), self.set_aside())
        )
        new_df = batch_df.join(
            DataFrame.union(*stored_keys), list(MESSAGE_KEYS), "anti"
        )
        is_event = parse_json_object(col("value").cast("string")).isNotNull()
        flagged_df = new_df.dropDuplicates(MESSAGE_KEYS).withColumn(
            "is_event", is_event
        )
        block = struct(
            "partition_id", shiftright("msg_offset", _BLOCK_BITS).alias("number")
        )
        with scratch_scope():
            metrics = {"all": count("*"), "events": count_if("is_event")}
            metrics["blocks"] = approx_count_distinct(block)
            staged = WorkingTable(flagged_df, "new-messages", **metrics)
            if staged.figures["all"] > staged.figures["events"]:
                create_append_writer(
                    staged.rows.filter("NOT is_event").drop("is_event")
                ).parquet(self._set_aside)
            if staged.figures["events"]:
                first_id = self._next_id or get_next_sequence_number(
                    self.read(), "event_id", self._taken_id
                )
                valid_df = staged.rows.filter("is_event")
                num_blocks = staged.figures["blocks"]
                numbered_df = add_sequence_numbers(
                    valid_df, "event_id", first_id, MESSAGE_KEYS, block, num_blocks
                )
                events = decode(
                    numbered_df, self._kind, keep=[*MESSAGE_KEYS, "event_id"]
                )
                create_append_writer(events).parquet(self._events)
                self._next_id = first_id + staged.figures["events"]
                self._taken_id = self._next_id - 1
