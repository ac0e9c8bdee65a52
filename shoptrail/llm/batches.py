"""Vectorized processing of a DataFrame's text column in Arrow batches of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.llm.corpus import text_or_empty
from shoptrail.session import configure_worker_pythonpath

# Intermediate arrays use tens of bytes per byte of text, so this bounds a task's memory usage.
SLICE_BYTES = 4 * 1024**2

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | list]


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields plain columns in ``schema`` order.

    Sets the session's Arrow batch size limit to ``SLICE_BYTES`` unless it is already configured.
    Without it, the JVM and the Python worker would each buffer two copies of 10,000 texts at once.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONF, SLICE_BYTES)
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Batches) -> Batches:
        for columns in func(batches):
            arrays = [c if isinstance(c, pa.Array) else pa.array(c) for c in columns]
            yield pa.record_batch(arrays, names=arrow_schema.names).cast(arrow_schema)
            pa.default_memory_pool().release_unused()

    configure_worker_pythonpath(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def map_texts(
    documents_df: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    keep: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Return one row per document: the ``keep`` columns, then ``func``'s output for its text."""
    input_df = documents_df.select(*keep, text_or_empty())

    def process_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            yield *batch.columns[:-1], *func(batch["text"])

    return map_batches(
        input_df,
        process_batches,
        StructType([*input_df.schema[:-1], *StructType.fromDDL(schema)]),
    )


def slice_batches(batches: Batches) -> Batches:
    """Split batches on row boundaries into slices of about ``SLICE_BYTES`` of text."""
    for batch in batches:
        for start, stop in chunk_ranges(to_utf8_buffers(batch["text"])[1], SLICE_BYTES):
            yield batch.slice(start, stop - start)


def chunk_ranges(offsets: np.ndarray, chunk_size: int) -> Iterator[tuple[int, int]]:
    """Return index ranges of consecutive segments that start in the same ``chunk_size`` block."""
    chunk_starts = np.flatnonzero(np.diff(offsets[:-1] // chunk_size, prepend=-1))
    return pairwise([*chunk_starts.tolist(), len(offsets) - 1])


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and their start offsets, plus the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    is_nonempty = offsets[1:] > offsets[:-1]
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list array into values and offsets, treating null lists as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning the flattened words and per-text offsets."""
    parts, offsets = flatten_lists(pc.ascii_split_whitespace(texts))
    is_word = pc.binary_length(parts).to_numpy() > 0
    return parts.filter(is_word), lengths_to_offsets(segment_sums(is_word, offsets))
