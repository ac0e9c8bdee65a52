"""Word, line and repetition counts used as text quality signals."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from shoptrail.llm.batches import (
    flatten_lists,
    offsets_to_segment_ids,
    split_words,
    segment_sums,
    to_utf8_buffers,
)

SIGNALS = (
    "n_words",  # words, split on ASCII whitespace
    "word_chars",  # code points in words
    "n_symbols",  # characters in SYMBOLS
    "n_dup_lines",  # non-blank lines that duplicate an earlier line
    "n_repeat_words",  # words covered by a repeated n-gram of REPEAT_WINDOW words
    "n_lines",  # non-blank lines
    "n_distinct_words",
    "n_stutters",  # words identical to the previous word
    "n_letter_words",  # words containing a letter
    "n_capital_words",  # words with uppercase letters and no lowercase ones
    "n_short_words",  # words of up to three lowercase letters, a proxy for function words
    "n_exclamations",  # words that end in an exclamation mark
    "n_sign_runs",  # words that end in two or more ASCII symbols other than quotes and brackets
    "n_clause_ends",  # words that end in prose punctuation
)
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

_SIGN_CHARS = b"!#$%&*+-/<=>?@\\^_|~"
_PROSE_PUNCTUATION = b".,;:?\"')"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_signals(texts: pa.Array) -> list[np.ndarray]:
    """Return an array of counts for each of the ``SIGNALS``, analyzing each distinct word once."""
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    text_ids = offsets_to_segment_ids(offsets)
    repeats_previous = np.zeros(len(word_ids), bool)
    repeats_previous[1:] = (word_ids[1:] == word_ids[:-1]) & (
        text_ids[1:] == text_ids[:-1]
    )
    n_lines, n_distinct_lines = _count_lines(texts)
    signals = {
        "n_words": np.diff(offsets),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_distinct_words": _count_distinct_per_text(word_ids, text_ids, len(texts)),
        "n_repeat_words": segment_sums(
            _in_repeated_window(word_ids, text_ids), offsets
        ),
        "n_stutters": segment_sums(repeats_previous, offsets),
    }
    for name, feature_values in _compute_word_features(encoded.dictionary).items():
        signals[name] = segment_sums(np.asarray(feature_values).take(word_ids), offsets)
    return [signals[name] for name in SIGNALS]


def _compute_word_features(words: pa.Array) -> dict[str, np.ndarray | pa.Array]:
    data, offsets = to_utf8_buffers(words)
    lengths = pc.utf8_length(words).to_numpy()
    last_byte = data[offsets[1:] - 1]
    second_last_byte = data[offsets[1:] - 2]
    is_lowercase_alpha = np.asarray(
        pc.and_(pc.utf8_is_lower(words), pc.utf8_is_alpha(words))
    )
    return {
        "word_chars": lengths,
        "n_symbols": segment_sums(_is_in_byte_set(data, SYMBOLS), offsets),
        "n_letter_words": pc.match_substring_regex(words, r"\pL"),
        "n_capital_words": pc.utf8_is_upper(words),
        "n_short_words": is_lowercase_alpha & (lengths <= 3),
        "n_exclamations": last_byte == ord("!"),
        "n_sign_runs": _is_in_byte_set(last_byte, _SIGN_CHARS)
        & _is_in_byte_set(second_last_byte, _SIGN_CHARS)
        & (lengths > 1),
        "n_clause_ends": _is_in_byte_set(last_byte, _PROSE_PUNCTUATION),
    }


def _is_in_byte_set(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_set))[data]


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines, offsets = flatten_lists(pc.split_pattern(texts, "\n"))
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    line_ids = lines.dictionary_encode().indices.to_numpy()[has_word]
    text_ids = offsets_to_segment_ids(offsets)[has_word]
    return segment_sums(has_word, offsets), _count_distinct_per_text(
        line_ids, text_ids, len(texts)
    )


def _count_distinct_per_text(
    value_ids: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> np.ndarray:
    pairs = np.sort(text_ids << 32 | value_ids)
    return np.bincount(pairs[np.diff(pairs, prepend=-1) != 0] >> 32, minlength=n_texts)


def _in_repeated_window(word_ids: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Flag words in an n-gram that repeats within its text. Hash matches are verified exactly."""
    if len(word_ids) < REPEAT_WINDOW:
        return np.zeros(len(word_ids), bool)
    windows = sliding_window_view(word_ids, REPEAT_WINDOW)
    hashes = text_ids[: len(windows)].astype(np.uint64)
    for column in windows.T:
        hashes *= _HASH_MULTIPLIER
        hashes += column.view(np.uint32)
    sorted_hashes = np.sort(hashes)
    is_candidate = np.asarray(
        pc.is_in(
            hashes, pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])
        )
    )
    starts = np.flatnonzero(
        is_candidate & (text_ids[: len(windows)] == text_ids[REPEAT_WINDOW - 1 :])
    )

    window_keys = np.column_stack([text_ids[starts].astype(np.int32), windows[starts]])
    key_type = pa.binary(4 * (REPEAT_WINDOW + 1))
    binary_keys = pa.Array.from_buffers(
        key_type, len(starts), [None, pa.py_buffer(window_keys.tobytes())]
    )
    key_ids = binary_keys.dictionary_encode().indices.to_numpy()
    starts = starts[np.bincount(key_ids)[key_ids] > 1]
    is_covered = np.zeros(len(word_ids), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[starts + offset] = True
    return is_covered
