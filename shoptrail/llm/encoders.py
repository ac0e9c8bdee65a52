"""Encode texts as token ids, tokenizing each distinct word in a batch only once."""

import re
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoptrail.llm.batches import to_binary_array, chunk_ranges, to_utf8_buffers
from shoptrail.llm.tokenizer_file import TokenizerFile

# Each worker caches the first words it sees, without eviction, since frequent words appear early.
_MAX_CACHE_BYTES = 48 * 1024**2
_MAX_CACHED_WORD_LENGTH = 32

_WORDS_PER_CALL, _BYTES_PER_CALL = 250, 2500

# Pre-tokenization pattern used by lowercasing BPE tokenizers with an end-of-word suffix.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class TokenIdLists(NamedTuple):
    """Concatenated token ids for a batch of texts, with per-text offsets."""

    ids: np.ndarray
    offsets: np.ndarray

    def column(self, as_bytes: bool) -> pa.Array:
        """Return an Arrow array of each text's ids, as a list or as little-endian uint32 bytes."""
        if as_bytes:
            return to_binary_array(self.ids.astype("<u4", copy=False), 4 * self.offsets)
        return pa.LargeListArray.from_arrays(self.offsets, self.ids)


def token_ids_type(as_bytes: bool) -> str:
    """Return the Spark type of ``TokenIdLists.column``."""
    return "binary" if as_bytes else "array<int>"


class Encoder(ABC):
    """Base encoder that splits texts at guaranteed token boundaries and encodes uncached words.

    If the tokenizer is not known to split at word boundaries, each text is treated as one word.
    """

    def __init__(self, settings: dict[str, Any]):
        self._cuts_words = _splits_at_word_boundaries(settings)
        self._known_words = self._known_ids = pa.array([], pa.large_binary())

    @abstractmethod
    def encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word independently, returning ids in the ``TokenIdLists`` binary format."""

    def encode(self, texts: pa.Array) -> TokenIdLists:
        data, text_offsets = to_utf8_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._cuts_words:
            is_boundary[_find_word_boundaries(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        id_bytes, offsets = to_utf8_buffers(
            self._id_bytes(words.dictionary).take(words.indices)
        )
        return TokenIdLists(
            id_bytes.view("<u4"), offsets[boundaries.searchsorted(text_offsets)] // 4
        )

    def _id_bytes(self, distinct_words: pa.Array) -> pa.Array:
        """Look up each word's token ids in the cache, encoding any misses."""
        matches = pc.index_in(self._known_words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        is_miss = cache_indices < 0
        new_words = distinct_words.filter(is_miss)
        encoded = self.encode_words(new_words.cast(pa.large_string()))
        if self._known_words.nbytes + self._known_ids.nbytes < _MAX_CACHE_BYTES:
            is_short = pc.less_equal(
                pc.binary_length(new_words), _MAX_CACHED_WORD_LENGTH
            )
            self._known_words = pa.concat_arrays(
                [self._known_words, new_words.filter(is_short)]
            )
            self._known_ids = pa.concat_arrays(
                [self._known_ids, encoded.filter(is_short)]
            )
        return _merge_by_mask(
            is_miss, encoded, self._known_ids.take(cache_indices[~is_miss])
        )


class LibraryEncoder(Encoder):
    """Encoder backed by the ``tokenizers`` library. Does not add special tokens."""

    def __init__(self, file: TokenizerFile):
        super().__init__(settings := file.settings())
        self._tokenizer = file.tokenizer()
        vocabulary = self._tokenizer.get_vocab()
        suffix = settings["model"].get("end_of_word_suffix")
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words as concatenated text, which is much faster than encoding them one by one."""
        if self._cuts_words and self._ends_word.any():
            is_alpha = np.asarray(pc.match_substring_regex(words, r"^[ \n]\pL+$"))
            alpha_ids = self._cut_by_marks(words.filter(is_alpha))
            # Each word has at least one end-of-word token, so equal counts imply exactly one each.
            if len(alpha_ids) == is_alpha.sum():
                return _merge_by_mask(
                    is_alpha, alpha_ids, self._cut_by_offsets(words.filter(~is_alpha))
                )
        return self._cut_by_offsets(words)

    def _cut_by_marks(self, words: pa.Array) -> pa.Array:
        """Encode words and split the ids after each end-of-word token."""
        data, offsets = to_utf8_buffers(words)
        ids: list[int] = []
        for start, stop in chunk_ranges(offsets, _BYTES_PER_CALL):
            text = data[offsets[start] : offsets[stop]].tobytes().decode()
            ids += self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids
        id_array = np.array(ids, np.uint32)
        word_ends = np.flatnonzero(self._ends_word[id_array]) + 1
        return TokenIdLists(id_array, np.append(0, word_ends)).column(as_bytes=True)

    def _cut_by_offsets(self, words: pa.Array) -> pa.Array:
        """Encode words and split the ids by character offset. Slower, but works for any word."""
        ids: list[int] = []
        offsets = [np.zeros(1, np.int64)]
        for chunk in self._joinable(words.to_numpy(zero_copy_only=False)):
            encoding = self._tokenizer.encode("".join(chunk), add_special_tokens=False)
            token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
            boundaries = token_starts.searchsorted(
                np.cumsum(list(map(len, chunk[:-1])))
            )
            offsets.append(len(ids) + np.append(boundaries, len(token_starts)))
            ids += encoding.ids
        return TokenIdLists(np.array(ids, np.uint32), np.concatenate(offsets)).column(
            as_bytes=True
        )

    def _joinable(self, words: Iterable[str]) -> Iterator[list[str]]:
        """Yield chunks of words that can be concatenated without changing their tokenization."""
        chunk: list[str] = []
        for word in words:
            can_append = (
                self._cuts_words and word[0] in " \n" and len(chunk) < _WORDS_PER_CALL
            )
            if chunk and (not can_append or chunk[-1][-1].isspace()):
                yield chunk
                chunk = []
            chunk.append(word)
        if chunk:
            yield chunk


def _merge_by_mask(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    """Merge two arrays that were split by ``mask``, restoring the original order."""
    indices = np.empty(len(mask), np.int64)
    indices[mask.argsort(kind="stable")] = np.arange(len(indices))
    return pa.concat_arrays([false_values, true_values]).take(indices)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Find offsets of spaces and newlines after non-whitespace, and periods and commas after a-z."""
    offsets = np.flatnonzero(
        (data == 0x20) | (data == 0x0A) | (data == ord(".")) | (data == ord(","))
    )
    prev1, prev2, prev3 = (data.take(offsets - lag, mode="clip") for lag in (1, 2, 3))
    # Non-ASCII whitespace in UTF-8 is two bytes starting with C2, or three starting with E1-E3.
    may_be_space = (prev1 >= 0x80) & (
        (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    after_letter = (prev1 >= ord("a")) & (prev1 <= ord("z"))
    return offsets[
        after_letter | ((data[offsets] <= 0x20) & (prev1 > 0x20) & ~may_be_space)
    ]


def _splits_at_word_boundaries(settings: dict[str, Any]) -> bool:
    """Check that no tokenizer step crosses word boundaries or depends on the start of the text."""

    def get_steps(name: str, sequence_key: str) -> list[dict[str, Any]]:
        return (
            settings[name].get(sequence_key, [settings[name]]) if settings[name] else []
        )

    def splits_words(step: dict[str, Any]) -> bool:
        return step.get("use_regex") or step.get("pattern") == {"Regex": _WORD_PATTERN}

    def is_word_local(step: dict[str, Any]) -> bool:
        if step["type"] == "Replace":
            return (step["pattern"], step["content"]) == ({"Regex": r"\s+"}, " ")
        if step["type"] == "Split":
            return (
                splits_words(step) and step["behavior"] == "Removed" and step["invert"]
            )
        if step["type"] == "ByteLevel":
            return not step["add_prefix_space"]
        return step["type"] in ("NFC", "Lowercase")

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    crosses_boundary = (
        token["lstrip"] or token["rstrip"] or re.search(r"[\s.,]", token["content"])
        for token in settings["added_tokens"]
    )
    all_word_local = all(
        map(is_word_local, [*get_steps("normalizer", "normalizers"), *pre_tokenizers])
    )
    return (
        all_word_local
        and any(map(splits_words, pre_tokenizers))
        and not any(crosses_boundary)
    )
