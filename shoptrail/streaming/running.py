"""Start streaming queries from their checkpoints and monitor them."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoptrail.schemas import EventKind
from shoptrail.settings import overridden
from shoptrail.sources.files import Folder
from shoptrail.sources.topics import MessageSource

_POLL_SECONDS = 0.02

# Use on-disk RocksDB state with changelog checkpointing, unless the session overrides it.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Feed:
    """A stream's message source and trigger interval.

    If ``every`` is set, e.g. to ``"30 seconds"``, the stream runs a batch at that interval until
    it is stopped. Otherwise, it processes the available messages and terminates.
    """

    source: MessageSource
    every: str | None = None

    def messages(self, kind: EventKind, whole_backlog: bool = False) -> DataFrame:
        return self.source.stream(kind, whole_backlog)


class MissingCheckpointError(RuntimeError):
    """Raised when a stream has no checkpoint but its output already contains data."""


class StreamCheckpoint:
    """The checkpoint folder where Spark stores a stream's offsets and state."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)

    def has_started(self) -> bool:
        return bool(self.folder.names("offsets/[0-9]*"))

    def last_completed_batch(self) -> int:
        """Return the last committed batch ID, or -1 if none. Batches up to it are never rerun."""
        return max(
            map(int, filter(str.isdigit, self.folder.names("commits/*"))), default=-1
        )


def start_stream(
    writer: DataStreamWriter, feed: Feed, checkpoint: StreamCheckpoint, *outputs: Folder
) -> StreamingQuery:
    """Start a stream that writes to ``outputs``, or resume it from ``checkpoint``.

    Without a checkpoint, a stream restarts from the earliest offset at batch 0. If output already
    exists, that would double-count messages, so ``MissingCheckpointError`` is raised.
    """
    spark = checkpoint.folder.spark
    checkpoint_path = checkpoint.folder.path
    if not checkpoint.has_started() and (
        non_empty_paths := [o.path for o in outputs if not o.is_empty()]
    ):
        raise MissingCheckpointError(
            f"{non_empty_paths[0]} holds results, but {checkpoint_path} no progress."
        )
    trigger = {"processingTime": feed.every} if feed.every else {"availableNow": True}
    state_conf = {
        key: spark.conf.get(key, None) or value
        for key, value in _STATE_STORE_DEFAULTS.items()
    }
    with overridden(spark, state_conf):
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )


def supervise(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. On the first failure, stop the others and re-raise.

    Pass a generator that starts the queries so that a startup failure also stops the earlier ones.
    """
    started: list[StreamingQuery] = []
    try:
        for query in queries:
            started.append(query)
        running = started
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in started:
            query.stop()


@contextmanager
def kept_running(queries: Iterable[StreamingQuery]) -> Iterator[Callable[[], None]]:
    """Run queries until the block exits. Yields a function that waits for them to catch up."""
    with ExitStack() as stack:
        started = []
        for query in queries:
            stack.callback(query.stop)
            started.append(query)

        def process_all_available() -> None:
            # Wait twice: the first call may return on a poll that began before new data arrived.
            for query in started * 2:
                query.processAllAvailable()

        yield process_all_available


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch or derived DataFrame for reuse across actions; unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
