"""BPE encoding and decoding, using an index of pair occurrences to apply merges.

A conventional encoder repeatedly scans one word at a time for its highest-priority pair. Here, all
new words in a partition's batch share one linked list, and an index maps each mergeable pair to its
positions. Merges are applied in ascending rank order, each at all of its positions at once, and
only the pairs adjacent to a merge are reindexed. Ranks that never occur add no overhead.

Normalization and pre-tokenization follow the tokenizer's configuration. The ids match those of the
``tokenizers`` library with ``add_special_tokens=False``.
"""

import heapq
import re
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shoptrail.llm.batches import (
    Batches,
    Columns,
    flatten_lists,
    map_batches,
    map_texts,
    lengths_to_offsets,
    chunk_ranges,
    segment_sums,
)
from shoptrail.llm.encoders import Encoder, TokenIdLists, token_ids_type
from shoptrail.llm.tokenizer_file import (
    UNICODE_TO_BYTE,
    ByteLevelBpe,
    TokenizerFile,
    once_per_worker,
    token_bytes,
)

_SENTINEL = -1
_IDS_PER_SLICE = 2**20

# During merging, each added token is a one-character placeholder word outside the byte alphabet.
_FIRST_PLACEHOLDER = 0x200


def encode(
    documents_df: DataFrame, tokenizer: TokenizerFile, as_bytes: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``ids`` for every row, including duplicates and null ids.

    Null text is treated as empty and yields no tokens. Texts and words may have any length.
    ``as_bytes`` packs the ids as little-endian unsigned 32-bit integers instead of an array. Empty
    input yields an empty result.
    """

    def encode_batch(texts: pa.Array) -> Columns:
        id_lists = once_per_worker(PairIndexEncoder, tokenizer).encode(texts)
        return np.diff(id_lists.offsets), id_lists.column(as_bytes)

    return map_texts(
        documents_df, encode_batch, f"n_tokens bigint, ids {token_ids_type(as_bytes)}"
    )


def decode(encoded_df: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Return ``doc_id`` and the text ``decoded`` from each ``ids`` array, including special tokens.

    Null and out-of-vocabulary ids are skipped. A null array decodes to an empty string.
    """

    def decode_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            decoder = once_per_worker(Decoder, tokenizer)
            for start, stop in chunk_ranges(
                flatten_lists(batch["ids"])[1], _IDS_PER_SLICE
            ):
                ids, offsets = flatten_lists(batch["ids"][start:stop])
                id_lists = TokenIdLists(ids.fill_null(_SENTINEL).to_numpy(), offsets)
                yield batch["doc_id"][start:stop], decoder.decode(id_lists)

    schema = encoded_df.selectExpr("doc_id", "string(null) AS decoded").schema
    return map_batches(encoded_df.select("doc_id", "ids"), decode_batches, schema)


def encode_and_decode(
    documents_df: DataFrame, tokenizer: TokenizerFile, as_bytes: bool = False
) -> DataFrame:
    """Return the ``encode`` columns plus ``decoded``, the text a model will see, in one pass."""

    def round_trip_batch(texts: pa.Array) -> Columns:
        id_lists = once_per_worker(PairIndexEncoder, tokenizer).encode(texts)
        decoded = once_per_worker(Decoder, tokenizer).decode(id_lists)
        return np.diff(id_lists.offsets), id_lists.column(as_bytes), decoded

    schema = f"n_tokens bigint, ids {token_ids_type(as_bytes)}, decoded string"
    return map_texts(documents_df, round_trip_batch, schema)


class MergeTable:
    """BPE merge rules indexed by rank, with a lookup from token id pair to rank."""

    def __init__(self, merges: np.ndarray):
        self.by_rank = merges
        pairs = merges[:, 0] << 32 | merges[:, 1]
        order = np.argsort(pairs)
        self._pairs = np.append(pairs[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _SENTINEL)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], _SENTINEL)


class PairIndex:
    """A linked list of the words' symbols, with an index from merge rank to pair positions.

    Deletion is lazy: an occurrence invalidated by a merge stays in the index and is skipped when
    its rank is processed.
    """

    def __init__(self, words: TokenIdLists, merges: MergeTable):
        # One extra sentinel node marks the boundary before and after every word.
        self._outside = size = len(words.ids)
        self._symbols = np.append(words.ids.astype(np.int64), _SENTINEL)
        self._next = np.arange(1, size + 2)
        self._previous = np.arange(-1, size)
        self._next[words.offsets - 1] = self._previous[words.offsets] = self._outside
        self._word_offsets = words.offsets
        self._merges = merges
        self._rank_at = np.full(size + 1, _SENTINEL)
        self._occurrences: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        self._enter(np.flatnonzero(self._next != self._outside))

    def merged(self) -> TokenIdLists:
        """Apply all applicable merges in rank order and return each word's token ids."""
        while self._active_ranks:
            rank = heapq.heappop(self._active_ranks)
            positions = np.concatenate(self._occurrences.pop(rank))
            if len(positions := positions[self._rank_at[positions] == rank]):
                self._apply(rank, positions)
        has_symbol = self._symbols[:-1] != _SENTINEL
        lengths = segment_sums(has_symbol, self._word_offsets)
        return TokenIdLists(self._symbols[:-1][has_symbol], lengths_to_offsets(lengths))

    def _apply(self, rank: int, positions: np.ndarray) -> None:
        left_id, right_id, merged_id = self._merges.by_rank[rank].tolist()
        if left_id == right_id:
            positions = self._without_overlaps(np.sort(positions))
        right_pos = self._next[positions]
        self._symbols[positions] = merged_id
        self._symbols[right_pos] = self._rank_at[right_pos] = _SENTINEL
        self._next[positions] = next_pos = self._next[right_pos]
        self._previous[next_pos] = positions
        prev_pos = self._previous[positions]
        # Skip predecessors merged in this step, as they are already in ``positions``.
        prev_pos = prev_pos[
            (prev_pos != self._outside) & (self._symbols[prev_pos] != merged_id)
        ]
        self._enter(np.concatenate([prev_pos, positions]))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in a run of identical symbols, starting with the leftmost."""
        indices = np.arange(len(positions))
        overlaps_previous = np.append(
            False, self._next[positions[:-1]] == positions[1:]
        )
        run_starts = np.maximum.accumulate(np.where(overlaps_previous, 0, indices))
        return positions[(indices - run_starts) % 2 == 0]

    def _enter(self, positions: np.ndarray) -> None:
        """Index the pairs that start at ``positions`` by merge rank."""
        ranks = self._merges.ranks(
            self._symbols[positions], self._symbols[self._next[positions]]
        )
        self._rank_at[positions] = ranks
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[order]
        boundaries = (ranks[1:] != ranks[:-1]).nonzero()[0] + 1
        for start, stop in pairwise([0, *boundaries.tolist(), len(ranks)]):
            if start < stop and (rank := ranks.item(start)) != _SENTINEL:
                if rank not in self._occurrences:
                    heapq.heappush(self._active_ranks, rank)
                self._occurrences.setdefault(rank, []).append(positions[start:stop])


class PairIndexEncoder(Encoder):
    """Splits words with the tokenizer's pre-tokenizer and merges their bytes in a ``PairIndex``."""

    def __init__(self, file: TokenizerFile):
        model = ByteLevelBpe(file)
        tokenizer = file.tokenizer()
        super().__init__(model.settings)
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merges = MergeTable(model.merges)
        self._added = re.compile(f"({model.added_pattern or '(?!)'})")
        self._stand_ins = {
            token: chr(_FIRST_PLACEHOLDER + i) for i, token in enumerate(model.added)
        }
        self._inner_ids, self._final_ids = np.zeros(
            (2, _FIRST_PLACEHOLDER + len(model.added)), int
        )
        for ids, suffix in ((self._inner_ids, ""), (self._final_ids, model.word_end)):
            ids[_FIRST_PLACEHOLDER:] = list(model.added.values())
            for character in UNICODE_TO_BYTE:
                ids[ord(character)] = model.ids[character + suffix]

    def encode_words(self, words: pa.Array) -> pa.Array:
        pieces_by_word = [
            self._pieces(word) for word in words.to_numpy(zero_copy_only=False)
        ]
        pieces = list(chain.from_iterable(pieces_by_word))
        offsets = lengths_to_offsets(list(map(len, pieces)))
        code_points = np.frombuffer("".join(pieces).encode("utf-32-le"), "<u4")
        symbols = self._inner_ids[code_points]
        symbols[offsets[1:] - 1] = self._final_ids[code_points[offsets[1:] - 1]]
        ids, offsets = PairIndex(TokenIdLists(symbols, offsets), self._merges).merged()
        return TokenIdLists(
            ids, offsets[lengths_to_offsets(list(map(len, pieces_by_word)))]
        ).column(as_bytes=True)

    def _pieces(self, word: str) -> list[str]:
        """Pre-tokenize a word into byte-level pieces. Merges never cross piece boundaries."""
        pieces = []
        for index, part in enumerate(self._added.split(word)):
            if index % 2:
                pieces.append(self._stand_ins[part])
            elif part:
                pieces += [piece for piece, _ in self._split(self._normalize(part))]
        return pieces


class Decoder:
    """Concatenates token bytes, or space-joins token strings if the tokenizer has no decoder."""

    def __init__(self, file: TokenizerFile):
        model = ByteLevelBpe(file)
        decoder = model.settings["decoder"]
        if decoder and decoder["type"] != "ByteLevel":
            raise ValueError(f"The decoder {decoder['type']} is not supported.")
        to_bytes, separator = (token_bytes, b"") if decoder else (str.encode, b" ")
        id_to_bytes = {
            token_id: to_bytes(token)
            for token, token_id in (model.ids | model.added).items()
        }
        # Ids beyond the vocabulary are clipped to the last entry, which is null.
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.large_binary()
        )
        self._is_token = self._spellings.is_valid().to_numpy(zero_copy_only=False)
        self._separator = pa.scalar(separator, pa.large_binary())

    def decode(self, id_lists: TokenIdLists) -> pa.Array:
        is_token = self._is_token.take(id_lists.ids, mode="clip") & (id_lists.ids >= 0)
        offsets = lengths_to_offsets(segment_sums(is_token, id_lists.offsets))
        tokens = pa.LargeListArray.from_arrays(
            offsets, self._spellings.take(id_lists.ids[is_token])
        )
        joined = pc.binary_join(tokens, self._separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())
