"""Load a ``tokenizers`` JSON file and parse its vocabulary and merge tables."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from typing import Any, TypeVar

import numpy as np
from tokenizers import Tokenizer

T = TypeVar("T")

# A byte-level vocabulary maps printable bytes to themselves and the rest to U+0100 and up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
UNICODE_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted({*range(0x100)} - {*_PRINTABLE_BYTES}))
}


@dataclass(frozen=True)
class TokenizerFile:
    """Tokenizer file contents, serialized with each task so that only the driver needs the file."""

    content: str

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> TokenizerFile:
        """Load a file from ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
        return cls(Path(folder or os.environ["TOKENIZER_DIR"], name).read_text("utf-8"))

    def settings(self) -> dict[str, Any]:
        return json.loads(self.content)

    def tokenizer(self) -> Tokenizer:
        """Build a ``Tokenizer`` with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


@lru_cache(maxsize=2)
def once_per_worker(build: Callable[[TokenizerFile], T], file: TokenizerFile) -> T:
    """Return ``build(file)``, cached per worker so that later tasks reuse it and its state."""
    return build(file)


class ByteLevelBpe:
    """Vocabulary and merges of a byte-level BPE tokenizer. Other types raise ``ValueError``.

    ``merges`` has one (left id, right id, merged id) row per rank.
    """

    def __init__(self, file: TokenizerFile):
        self.settings = file.settings()
        model = self.settings.pop("model")
        added_tokens = self.settings["added_tokens"]
        is_byte_level = '"ByteLevel"' in json.dumps(self.settings["pre_tokenizer"])
        if model["type"] != "BPE" or not is_byte_level:
            raise ValueError("The tokenizer is not a byte-level BPE.")
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges"):
            if model.get(option):
                raise ValueError(f"The BPE option {option} is not supported.")
        for option in ("single_word", "lstrip", "rstrip", "normalized"):
            if any(token[option] for token in added_tokens):
                raise ValueError(
                    f"Added tokens with the option {option} are not supported."
                )

        self.ids: dict[str, int] = model["vocab"]
        self.word_end: str = model.get("end_of_word_suffix") or ""
        self.added: dict[str, int] = {
            token["content"]: token["id"] for token in added_tokens
        }
        self.added_pattern = "|".join(
            map(re.escape, sorted(self.added, key=len, reverse=True))
        )
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        rows = [
            (self.ids[left], self.ids[right], self.ids[left + right])
            for left, right in pairs
        ]
        self.merges = np.array(rows, np.int64).reshape(-1, 3)
        self._require_ascending_merges()

    def _require_ascending_merges(self) -> None:
        """Check that no merge creates a lower-rank pair, which exact rank-order merging requires."""
        ranks = np.arange(len(self.merges))
        rank_by_token = np.full(max(self.ids.values()) + 1, -1)
        rank_by_token[self.merges[:, 2]] = ranks
        left, right, merged = rank_by_token[self.merges].T
        if ((left >= ranks) | (right >= ranks) | (merged != ranks)).any():
            raise ValueError(
                "Each token must be made by one merge, after those of its parts."
            )


def token_bytes(token: str) -> bytes:
    """Decode a byte-level token to raw bytes. Any other token is encoded as UTF-8."""
    if all(character in UNICODE_TO_BYTE for character in token):
        return bytes(UNICODE_TO_BYTE[character] for character in token)
    return token.encode()
