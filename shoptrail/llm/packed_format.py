"""A file format for token ids, bit-packed to the vocabulary's width and readable without Spark.

All values are little-endian, and everything except the token ids is a 64-bit integer.

    blocks          token ids of ``width`` bits, least significant bit first; blocks are byte-aligned
    block starts    token offset of each block, followed by the end offset
    block offsets   byte offset of each block, followed by the end offset
    doc starts      token offset of each document, followed by the end offset
    doc ids         ascending; documents without an id come first and have no entry
    trailer         width, counts of blocks, documents and doc ids, and the 8-byte magic ``TOKBITS1``

Eight ids take exactly ``width`` bytes, so any id's position can be computed from its block offset.
"""

import struct
from typing import BinaryIO

import numpy as np

MAGIC = b"TOKBITS1"
BLOCK_IDS = 65_536

_TRAILER = struct.Struct("<4q8s")


def bits_per_token(vocabulary_size: int) -> int:
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, width: int) -> bytes:
    """Bit-pack ids of up to 32 bits in groups of eight, zero-padding the last group."""
    if len(ids) and not 0 <= int(ids.min()) <= int(ids.max()) < 1 << width:
        raise ValueError(f"An id does not fit into {width} bits.")
    groups = np.pad(ids, (0, -len(ids) % 8)).reshape(-1, 8)
    packed = np.zeros((len(groups), width), np.uint8)
    for lane in range(8):
        first_byte, shift = divmod(lane * width, 8)
        shifted = (groups[:, lane].astype("<u8") << shift).view(np.uint8).reshape(-1, 8)
        for byte in range((shift + width + 7) // 8):
            packed[:, first_byte + byte] |= shifted[:, byte]
    return packed.tobytes()


def unpack(packed: bytes, width: int) -> np.ndarray:
    """Unpack the ids from every complete group of eight."""
    ids = np.empty((len(packed) // width, 8), np.uint32)
    padded = packed + bytes(width + 8)
    for lane in range(8):
        first_byte, shift = divmod(lane * width, 8)
        words = np.ndarray(len(ids), "<u8", padded, first_byte, (width,))
        ids[:, lane] = (words >> shift) & ((1 << width) - 1)
    return ids.ravel()


class PackedWriter:
    """Streams documents to a packed file, keeping only the footer index tables in memory."""

    def __init__(self, stream: BinaryIO, width: int):
        self._stream = stream
        self._width = width
        self._block_starts, self._block_offsets = [0], [0]
        self._doc_starts = [np.zeros(1, np.int64)]
        self._doc_ids = [np.zeros(0, np.int64)]
        self.n_docs = 0

    @property
    def n_ids(self) -> int:
        return self._block_starts[-1]

    def append(self, doc_ids: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Append the documents delimited by ``offsets``. ``doc_ids`` omits those without an id."""
        self._doc_ids.append(doc_ids.astype(np.int64))
        self._doc_starts.append(self.n_ids + offsets[1:])
        self.n_docs += len(offsets) - 1
        for start in range(0, len(ids), BLOCK_IDS):
            block = ids[start : start + BLOCK_IDS]
            bytes_written = self._stream.write(pack(block, self._width))
            self._block_starts.append(self.n_ids + len(block))
            self._block_offsets.append(self._block_offsets[-1] + bytes_written)

    def finish(self) -> None:
        index_tables = [
            self._block_starts,
            self._block_offsets,
            *self._doc_starts,
            *self._doc_ids,
        ]
        self._stream.write(np.concatenate(index_tables).astype("<i8").tobytes())
        n_blocks = len(self._block_starts) - 1
        n_doc_ids = sum(map(len, self._doc_ids))
        self._stream.write(
            _TRAILER.pack(self._width, n_blocks, self.n_docs, n_doc_ids, MAGIC)
        )


class PackedReader:
    """Provides random access to a packed file, reading only the bytes for the requested ids."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        trailer_offset = stream.seek(0, 2) - _TRAILER.size
        if trailer_offset < 0 or not (
            trailer := self._bytes(trailer_offset, _TRAILER.size)
        ).endswith(MAGIC):
            raise ValueError("This is not a complete file of packed token ids.")
        self.width, n_blocks, n_docs, n_doc_ids, _ = _TRAILER.unpack(trailer)
        table_ends = np.cumsum([n_blocks + 1, n_blocks + 1, n_docs + 1, n_doc_ids])
        index_data = np.frombuffer(
            self._bytes(trailer_offset - 8 * table_ends[-1], 8 * table_ends[-1]), "<i8"
        )
        index_tables = np.split(index_data, table_ends[:-1])
        self._block_starts, self._block_offsets, self.doc_starts, self.doc_ids = (
            index_tables
        )
        self.n_unnamed = n_docs - n_doc_ids

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at positions ``[start, stop)``, which may span blocks and documents."""
        if not 0 <= start <= stop <= self._block_starts[-1]:
            raise IndexError(f"The file has no ids from {start} to {stop}.")
        parts = [np.zeros(0, np.uint32)]
        while start < stop:
            block = self._block_starts.searchsorted(start, "right") - 1
            group, n_to_skip = divmod(start - self._block_starts[block], 8)
            n_to_read = min(stop, self._block_starts[block + 1]) - start
            offset = self._block_offsets[block] + group * self.width
            packed = self._bytes(offset, (n_to_skip + n_to_read + 7) // 8 * self.width)
            parts.append(unpack(packed, self.width)[n_to_skip : n_to_skip + n_to_read])
            start = start + n_to_read
        return np.concatenate(parts)

    def document(self, doc_id: int) -> np.ndarray:
        """Read the token ids of the first document with this ``doc_id``."""
        index = self.doc_ids.searchsorted(doc_id)
        if index == len(self.doc_ids) or self.doc_ids[index] != doc_id:
            raise KeyError(doc_id)
        return self.ids(*self.doc_starts[self.n_unnamed + index :][:2])

    def _bytes(self, offset: int, size: int) -> bytes:
        self._stream.seek(int(offset))
        return self._stream.read(int(size))
