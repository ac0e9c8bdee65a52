"""Exact token counting with a finite-state transducer, without materializing the tokens.

Texts are split into fixed-size chunks, and all chunks in a batch run through the transducer in
lockstep. Each chunk defines a transition map from its entry state to its exit state and emitted
token count. Composing these maps is associative, so a parallel prefix scan combines them in a
logarithmic number of steps, and one huge text is as fast to process as many small ones.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length

from shoptrail.llm.batches import (
    flatten_lists,
    map_texts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    to_utf8_buffers,
)
from shoptrail.llm.tokenizer_file import ByteLevelBpe, TokenizerFile, once_per_worker
from shoptrail.llm.transducer import START_STATE, CountingTransducer, TokenCompatibility
from shoptrail.llm.word_starts import WordSplitter

# Maximum number of bytes to scan before a chunk when predicting its entry state.
_WARMUP_BYTES = 32


def count_tokens(documents: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, including duplicates and null ids.

    Counts match the ``tokenizers`` library for a byte-level BPE tokenizer: no special tokens are
    added, and one that appears literally in a text counts as one token. A null text is treated as
    empty and has no tokens. Texts and words can be any length. Empty input produces empty output.
    """
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes")
    return map_texts(
        documents,
        lambda texts: [once_per_worker(TokenCounter, tokenizer).count(texts)],
        "n_tokens bigint",
        keep=["doc_id", n_bytes],
    )


class TokenCounter:
    """Counts tokens in batches of texts.

    The transducer is rebuilt once it exceeds ``max_entries``, which bounds memory usage without
    affecting the counts.
    """

    def __init__(
        self, file: TokenizerFile, chunk_bytes: int = 250, max_entries: int = 600_000
    ):
        bpe = ByteLevelBpe(file)
        pre_tokenizer = bpe.settings["pre_tokenizer"]
        is_supported = (
            pre_tokenizer.get("use_regex") and not pre_tokenizer["add_prefix_space"]
        )
        if not is_supported or bpe.settings["normalizer"] or bpe.word_end:
            raise ValueError(
                "Only a tokenizer that keeps its texts' bytes can be compiled."
            )
        self._added_pattern = bpe.added_pattern
        self._neighbours = TokenCompatibility(bpe)
        self._transducer = CountingTransducer(self._neighbours)
        self._splitter = WordSplitter()
        self._chunk_bytes = chunk_bytes
        self._max_entries = max_entries

    def count(self, texts: pa.Array) -> np.ndarray:
        if self._transducer.size > self._max_entries:
            self._transducer = CountingTransducer(self._neighbours)
        if not self._added_pattern:
            return self._count_ordinary(texts)
        parts, offsets = flatten_lists(
            pc.split_pattern_regex(texts, self._added_pattern)
        )
        return segment_sums(self._count_ordinary(parts) + 1, offsets) - 1

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        data, offsets = to_utf8_buffers(texts)
        is_word_start = self._splitter.word_starts(data, offsets)
        chunk_offsets = lengths_to_offsets(np.diff(offsets) // self._chunk_bytes + 1)
        text_ids = offsets_to_segment_ids(chunk_offsets)
        starts = (
            offsets[text_ids]
            + (np.arange(len(text_ids)) - chunk_offsets[text_ids]) * self._chunk_bytes
        )
        stops = np.minimum(starts + self._chunk_bytes, offsets[text_ids + 1])
        is_last_chunk = np.append(text_ids[1:] != text_ids[:-1], True)

        # The transducer resets at each word start, so warming up from there gives the entry state.
        word_starts = np.append(0, np.flatnonzero(is_word_start))
        warmup_starts = word_starts[np.maximum(word_starts.searchsorted(starts) - 1, 0)]
        warmup_starts = np.maximum.reduce(
            [warmup_starts, starts - _WARMUP_BYTES, offsets[text_ids]]
        )
        predicted_states, _ = self._run(
            data,
            is_word_start,
            warmup_starts,
            starts,
            np.full(len(starts), START_STATE),
        )

        # Each transition key packs a chunk id and entry state into one integer. The prediction can
        # be wrong inside a long word, so extend each map to all exit states of the previous chunk.
        new_keys = initial_keys = np.arange(len(starts)) << 32 | predicted_states
        keys = successors = counts = np.zeros(0, np.int64)
        while len(new_keys):
            chunk_ids = new_keys >> 32
            ends_text = is_last_chunk[new_keys >> 32]
            exit_states, emitted = self._run(
                data,
                is_word_start,
                starts[chunk_ids],
                stops[chunk_ids],
                new_keys % 2**32,
            )
            keys = np.append(keys, new_keys)
            successors = np.append(
                successors, np.where(ends_text, -1, chunk_ids + 1 << 32 | exit_states)
            )
            counts = np.append(
                counts, emitted + self._transducer.pending(exit_states) * ends_text
            )
            new_keys = np.setdiff1d(successors[-len(new_keys) :][~ends_text], keys)
        return _sum_by_pointer_jumping(
            keys, successors, counts, initial_keys[chunk_offsets[:-1]]
        )

    def _run(
        self,
        data: np.ndarray,
        is_word_start: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        states: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the exit state and emitted token count for each byte range of ``data``."""
        # Sort by descending length so the active ranges always form a prefix.
        order = np.argsort(starts - stops, kind="stable")
        lengths = (stops - starts)[order]
        sorted_starts = starts[order]
        states = states[order].astype(np.int32)
        counts = np.zeros(len(sorted_starts), np.int32)
        for step, n_active in enumerate(
            (-lengths).searchsorted(-np.arange(lengths[0])).tolist()
        ):
            positions = sorted_starts[:n_active] + step
            states[:n_active], emitted = self._transducer.step(
                states[:n_active], data.take(positions), is_word_start.take(positions)
            )
            counts[:n_active] += emitted
        inverse_order = np.argsort(order)
        return states[inverse_order], counts[inverse_order]


def _sum_by_pointer_jumping(
    keys: np.ndarray, successors: np.ndarray, counts: np.ndarray, start_keys: np.ndarray
) -> np.ndarray:
    """Sum token counts from each of ``start_keys`` to the end of its text, marked by successor -1.

    Each pass composes every transition with its successor, doubling the number of chunks it covers.
    """
    order = np.argsort(keys)
    keys = np.append(-1, keys[order])
    next_indices = np.append(0, keys.searchsorted(successors[order]))
    counts = np.append(0, counts[order])
    while next_indices.any():
        counts = counts + counts[next_indices]
        next_indices = next_indices[next_indices]
    return counts[keys.searchsorted(start_keys)]
