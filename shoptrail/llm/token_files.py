"""Store a corpus as bit-packed token ids in ascending ``doc_id`` order for a training data loader.

The output directory holds files in ``packed_format`` and a Parquet table, ``manifest``, with one
row per file: ``file``, ``start`` (global token offset), ``n_ids``, ``n_docs``, ``first_doc_id``
and ``last_doc_id``. Each task attempt writes to unique file names, and only files listed in the
manifest are read. Executor loss can therefore leave orphan files but cannot corrupt the corpus.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, exists, lit, xxhash64

from shoptrail.llm.batches import (
    Batches,
    Columns,
    slice_batches,
    map_batches,
    chunk_ranges,
)
from shoptrail.llm.corpus import text_or_empty
from shoptrail.llm.encoders import TokenIdLists, LibraryEncoder, token_ids_type
from shoptrail.llm.packed_format import PackedReader, PackedWriter, bits_per_token
from shoptrail.llm.tokenizer_file import TokenizerFile, once_per_worker
from shoptrail.operators.ordering import order_within_keys, sum_of
from shoptrail.settings import SHUFFLE_PARTITIONS
from shoptrail.sources.files import Folder
from shoptrail.sources.scratch import materialize, scratch_scope
from shoptrail.sources.tables import save_table

_MANIFEST_SCHEMA = (
    "file string, n_ids bigint, n_docs bigint, first_doc_id bigint, last_doc_id bigint"
)
_IDS_PER_READ = 2**20


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer: TokenizerFile,
    eos_id: int,
    ids_per_file: int = 2**28,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, write the ids under ``path`` and return the manifest.

    A null or empty text is stored as just the EOS id. Rows with a duplicate ``doc_id`` are all
    kept, ordered by text hash, and null ``doc_id`` values sort first. Empty input produces an empty
    manifest. Raises ``FileExistsError`` if the directory already has a manifest. A task rolls over
    to a new file after the batch that brings the current file to ``ids_per_file`` or more.
    """
    folder = Folder(documents.sparkSession, path)
    if folder.has("manifest"):
        raise FileExistsError(folder / "manifest")
    folder.create()
    uri = folder.qualified_path()
    bit_width = bits_per_token(
        max(eos_id, *tokenizer.tokenizer().get_vocab().values()) + 1
    )

    def write_partition(batches: Batches) -> Iterator[Columns]:
        slices = slice_batches(batches)
        for file_index, first_batch in enumerate(slices):
            encoder = once_per_worker(LibraryEncoder, tokenizer)
            file_system, root = _resolve_filesystem(uri)
            name = f"ids-{TaskContext.get().partitionId():07}-{file_index:05}-{uuid.uuid4().hex}.bin"
            with file_system.open_output_stream(f"{root}/{name}") as stream:
                writer = PackedWriter(stream, bit_width)
                for batch in chain([first_batch], slices):
                    ids, offsets = encoder.encode(batch["text"])
                    with_eos = np.insert(ids, offsets[1:], eos_id), offsets + np.arange(
                        len(offsets)
                    )
                    writer.append(batch["doc_id"].drop_null().to_numpy(), *with_eos)
                    if writer.n_ids >= ids_per_file:
                        break
                writer.finish()
            yield [name], [writer.n_ids], [writer.n_docs], first_batch["doc_id"][
                :1
            ], batch["doc_id"][-1:]

    # Sort before tokenizing, or the range partitioner's sampling pass would encode the texts twice.
    sort_keys = ["doc_id", xxhash64("text")]
    texts_df = documents.select(col("doc_id").cast("bigint"), text_or_empty())
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with scratch_scope():
        files = materialize(
            map_batches(sorted_df, write_partition, _MANIFEST_SCHEMA), "token-files"
        )
        manifest = (
            order_within_keys(files, [], ["file"])
            .look_back(start=sum_of("n_ids"))
            .rows()
        )
        return save_table(manifest, folder / "manifest")


def read_token_files(
    spark: SparkSession,
    path: str,
    doc_ids: Sequence[int] | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Read documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    If ``doc_ids`` is given, files are pruned by id range and only those documents are unpacked.
    ``as_bytes`` returns the ids as little-endian uint32 bytes instead of an array.
    """
    folder = Folder(spark, path)
    uri = folder.qualified_path()
    manifest = spark.read.parquet(folder / "manifest")
    if doc_ids is not None:
        requested_ids = lit(list(doc_ids)).cast("array<bigint>")
        first = col("first_doc_id")
        last = col("last_doc_id")
        manifest = manifest.filter(
            exists(requested_ids, lambda i: i.between(coalesce(first, i), last))
        )

    def read_partition(batches: Batches) -> Iterator[Columns]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            file_system, root = _resolve_filesystem(uri)
            with file_system.open_input_file(f"{root}/{entry['file']}") as stream:
                yield from _unpack_documents(
                    PackedReader(stream), entry["start"], doc_ids, as_bytes
                )

    files = manifest.select("file", "start").repartition(SHUFFLE_PARTITIONS.of(spark))
    schema = (
        f"doc_id bigint, start bigint, n_tokens bigint, ids {token_ids_type(as_bytes)}"
    )
    return map_batches(files, read_partition, schema)


def _unpack_documents(
    reader: PackedReader,
    base_offset: int,
    requested_ids: Sequence[int] | None,
    as_bytes: bool,
) -> Iterator[Columns]:
    doc_ids = pa.concat_arrays(
        [pa.nulls(reader.n_unnamed, pa.int64()), pa.array(reader.doc_ids)]
    )
    if requested_ids is None:
        ranges = chunk_ranges(reader.doc_starts, _IDS_PER_READ)
    else:
        matched_indices = reader.n_unnamed + np.flatnonzero(
            np.isin(reader.doc_ids, requested_ids)
        )
        ranges = ((index, index + 1) for index in matched_indices.tolist())
    for first, stop in ranges:
        offsets = reader.doc_starts[first : stop + 1]
        id_lists = TokenIdLists(
            reader.ids(offsets[0], offsets[-1]), offsets - offsets[0]
        )
        yield doc_ids[first:stop], base_offset + offsets[:-1], np.diff(
            offsets
        ), id_lists.column(as_bytes)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow filesystem and a path within it."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", quote(uri, safe="/:@")))
