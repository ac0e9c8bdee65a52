"""Find the word boundaries of the byte-level pre-tokenizer's regex without backtracking.

The regex matches runs of letters, digits or other symbols, each with an optional leading space, as
well as runs of whitespace and a few contractions. Whether a byte starts a word therefore depends
only on a fixed window around it, so the check is vectorized over all bytes.
"""

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

_UNSEEN, _LETTER, _DIGIT, _SIGN, _SPACE = range(5)

# Suffixes that form a separate word together with a leading apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class WordSplitter:
    """Finds word boundaries, probing ``tokenizers`` for character classes to match its Unicode version."""

    def __init__(self) -> None:
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._kinds = np.full(0x110000, _UNSEEN, np.uint8)
        self._learn(np.arange(0x80))

    def word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that start a word in UTF-8 texts delimited by ``offsets``."""
        size, data = len(data), np.pad(data, (0, 4))
        char_classes = self._kinds_of_bytes(data)
        is_text_start = np.zeros(len(data), bool)
        is_text_start[offsets] = True
        is_word_start = is_text_start.copy()
        is_word_start[1:] |= char_classes[1:] != char_classes[:-1]

        # Split the last whitespace character before a word from its run. A space joins the word.
        last_spaces = np.flatnonzero(
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & ~is_text_start[1:]
        )
        is_word_start[last_spaces[data[last_spaces] == 0x20] + 1] = False
        for _ in range(2):
            last_spaces -= data[last_spaces] & 0xC0 == 0x80
        is_word_start[last_spaces] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_word_start)
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for i, byte in enumerate(suffix, 1):
                matches = matches[
                    (data[matches + i] == byte) & ~is_text_start[matches + i]
                ]
            is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        return is_word_start[:size]

    def _kinds_of_bytes(self, data: np.ndarray) -> np.ndarray:
        char_classes = self._kinds[:0x100][data]
        lead_positions = np.flatnonzero(data >= 0xC0)
        lengths = 2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0)
        for length in (2, 3, 4):
            positions = lead_positions[lengths == length]
            code_points = data[positions].astype(np.int32) & 0x7F >> length
            for i in range(1, length):
                code_points = code_points << 6 | data[positions + i] & 0x3F
            self._learn(code_points)
            for i in range(length):
                char_classes[positions + i] = self._kinds[code_points]
        return char_classes

    def _learn(self, code_points: np.ndarray) -> None:
        for code_point in set(
            code_points[self._kinds[code_points] == _UNSEEN].tolist()
        ):
            matching_classes = (
                char_class
                for char_class, example in ((_LETTER, "a"), (_DIGIT, "1"), (_SIGN, "!"))
                if len(self._split(example + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matching_classes, _SPACE)
