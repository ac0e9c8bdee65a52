"""A byte-level BPE tokenizer compiled into a deterministic transducer that emits token counts.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, encoded in
isolation, yields the same two tokens (Berglund, Martens and van der Merwe, 2024). Valid encodings
therefore form a regular language. A *hypothesis* is a partial token match: the bytes consumed so
far and the candidate tokens compatible with the previous token. A *state* is the set of active
hypotheses, each with its count of completed but not yet emitted tokens. A transition emits the
minimum count across hypotheses, and the remainder is flushed at the end of the word.

Transitions are compiled on first use, as in a regex engine's lazy DFA.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Iterator

import numpy as np

from shoptrail.llm.tokenizer_file import ByteLevelBpe, token_bytes

START_STATE = 1

_INFINITE_RANK = 2**31
_NO_TOKEN = -1


class TokenCompatibility:
    """Determines which tokens can be adjacent. Tokens are indexed in lexicographic byte order.

    Tokens with a common prefix are therefore contiguous, so a set of them fits in a short bitmask.
    """

    def __init__(self, bpe: ByteLevelBpe):
        bytes_by_id = {
            token_id: token_bytes(token) for token, token_id in bpe.ids.items()
        }
        single_byte_ids = {
            token_id for token_id, raw in bytes_by_id.items() if len(raw) == 1
        }
        sorted_ids = sorted(
            single_byte_ids.union(bpe.merges[:, 2].tolist()), key=bytes_by_id.get
        )
        index_by_id = {token_id: index for index, token_id in enumerate(sorted_ids)}
        self.spellings = [bytes_by_id[token_id] for token_id in sorted_ids]
        self._made_of: dict[int, tuple[int, int, int]] = {}
        self._merges_of: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        for rank, merge in enumerate(bpe.merges.tolist()):
            left, right, merged = map(index_by_id.get, merge)
            self._made_of[merged] = (rank, left, right)
            self._merges_of[left].append((rank, right, merged))
        self._beginnings: dict[tuple[int, int], int] = {}
        self._whole: dict[int, bool] = {}

    def span(self, prefix: bytes) -> tuple[int, int]:
        """Return the half-open index range of the tokens that start with ``prefix``."""
        first = bisect_left(self.spellings, prefix)
        # 0xFF never occurs in UTF-8, so no multi-byte token contains it.
        return first, bisect_left(self.spellings, prefix + b"\xff", first)

    def barred_after(
        self, token: int, byte: int, before_rank: int = _INFINITE_RANK
    ) -> int:
        """Return a bitmask of tokens starting with ``byte`` that merge into ``token``'s suffix."""
        conflict_mask = 0
        for suffix, merged_at_rank in self._ends(token):
            for rank, right, _ in self._merges_of.get(suffix, ()):
                if rank >= merged_at_rank or rank >= before_rank:
                    break
                if self.spellings[right][0] == byte:
                    conflict_mask |= self._beginning_with(right, rank)
        return conflict_mask

    def is_whole(self, token: int) -> bool:
        """Return whether the token's bytes encode back to this same token."""
        if token in self._made_of and token not in self._whole:
            rank, left, right = self._made_of[token]
            conflict = self.barred_after(
                left, self.spellings[right][0], rank
            ) & self._bit(right)
            self._whole[token] = (
                not conflict and self.is_whole(left) and self.is_whole(right)
            )
        return self._whole.get(token, True)

    def _ends(self, token: int) -> Iterator[tuple[int, int]]:
        """Yield each rightmost symbol in the token's merge tree and the rank that consumes it."""
        yield token, _INFINITE_RANK
        while token in self._made_of:
            rank, _, token = self._made_of[token]
            yield token, rank

    def _beginning_with(self, symbol: int, rank: int) -> int:
        """Return a bitmask of tokens whose first symbol is still ``symbol`` at merge ``rank``."""
        if (symbol, rank) not in self._beginnings:
            mask = self._bit(symbol)
            for merge_rank, _, merged in self._merges_of.get(symbol, ()):
                if merge_rank >= rank:
                    mask |= self._beginning_with(merged, 0)
            self._beginnings[symbol, rank] = mask
        return self._beginnings[symbol, rank]

    def _bit(self, token: int) -> int:
        return 1 << token - bisect_left(self.spellings, self.spellings[token][:1])


class _Interner:
    """Assigns sequential ids to values in first-seen order, starting at 1."""

    def __init__(self) -> None:
        self.values: list = [None]
        self._numbers: dict[Hashable, int] = {}

    def __call__(self, value: Hashable) -> int:
        value_id = self._numbers.setdefault(value, len(self.values))
        if value_id == len(self.values):
            self.values.append(value)
        return value_id


class CountingTransducer:
    """Runs a batch of inputs through the transition table, compiling missing entries on demand.

    Transitions are sparse, so the table has two levels: the state and the byte's high nibble select
    a row of 16 transitions, and the low nibble selects an entry in that row. Row 0 is empty.
    """

    def __init__(self, compatibility: TokenCompatibility):
        self._neighbours = compatibility
        self._guesses = _Interner()
        self._states = _Interner()
        self._guess_steps: dict[int, tuple[int, int]] = {}
        self._rows = np.zeros(1024, np.int32)
        self._n_rows = 1
        self._targets = np.zeros(1024, np.int32)
        self._emitted = np.zeros(1024, np.int16)
        self._pending = np.zeros(64, np.int16)
        self._states((self._guesses(_NO_TOKEN), 0))

    @property
    def size(self) -> int:
        """The number of compiled entries. Each uses roughly 300 bytes."""
        return len(self._states.values) + len(self._guess_steps)

    def step(
        self, states: np.ndarray, data: np.ndarray, is_word_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one byte and return the next states and emitted token counts."""
        flushed = self.pending(states) * is_word_start
        states = np.where(is_word_start, START_STATE, states)
        slots = self._slots(states, data)
        targets = self._targets.take(slots)
        if not targets.all():
            misses = np.flatnonzero(targets == 0)
            for key in set(
                (states[misses].astype(np.int64) << 8 | data[misses]).tolist()
            ):
                self._compile(key >> 8, key & 0xFF)
            slots[misses] = self._slots(states[misses], data[misses])
            targets[misses] = self._targets[slots[misses]]
        return targets, flushed + self._emitted.take(slots)

    def pending(self, states: np.ndarray) -> np.ndarray:
        """Return the token count each state emits if the word ends there."""
        return self._pending.take(states)

    def _slots(self, states: np.ndarray, data: np.ndarray) -> np.ndarray:
        return self._rows.take(states << 4 | data >> 4) << 4 | data & 15

    def _compile(self, state: int, byte: int) -> None:
        """Compile the transition from ``state`` on ``byte``.

        A state is a flat tuple of (hypothesis, count) pairs. Its last hypothesis has no bytes yet.
        """
        active, boundary_entry = [], ()
        entries = iter(self._states.values[state])
        for hypothesis, count in zip(entries, entries, strict=True):
            extended, completed = self._guess_steps.get(
                hypothesis << 8 | byte
            ) or self._advance(hypothesis, byte)
            if extended:
                active += (extended, count)
            if completed:
                boundary_entry = (completed, count + 1)
        active += boundary_entry
        if emitted := min(active[1::2]):
            active[1::2] = [count - emitted for count in active[1::2]]
        target = self._states(tuple(active))

        if target == len(self._pending):
            self._pending, self._rows = _double_capacity(
                self._pending
            ), _double_capacity(self._rows)
        self._pending[target] = active[-1]
        if not (row := self._rows.item(state << 4 | byte >> 4)):
            row = self._rows[state << 4 | byte >> 4] = self._n_rows
            self._n_rows += 1
            if row << 4 == len(self._targets):
                self._targets, self._emitted = _double_capacity(
                    self._targets
                ), _double_capacity(self._emitted)
        self._targets[row << 4 | byte & 15], self._emitted[row << 4 | byte & 15] = (
            target,
            emitted,
        )

    def _advance(self, hypothesis: int, byte: int) -> tuple[int, int]:
        """Return the hypotheses that the token continues and ends after ``byte`` (0 if impossible).

        A hypothesis with no bytes yet is stored as the preceding token.
        """
        compatibility = self._neighbours
        value = self._guesses.values[hypothesis]
        if isinstance(value, int):
            prefix = bytes([byte])
            candidates = ~compatibility.barred_after(value, byte)
            first, stop = compatibility.span(prefix)
        else:
            prev_prefix, base, candidates = value
            first, stop = compatibility.span(prefix := prev_prefix + bytes([byte]))
            candidates >>= first - base
        candidates &= (1 << stop - first) - 1
        completed = 0
        if candidates & 1 and compatibility.spellings[first] == prefix:
            candidates -= 1
            completed = self._guesses(first) if compatibility.is_whole(first) else 0
        extended = self._guesses((prefix, first, candidates)) if candidates else 0
        self._guess_steps[hypothesis << 8 | byte] = extended, completed
        return extended, completed


def _double_capacity(table: np.ndarray) -> np.ndarray:
    resized = np.zeros(2 * len(table), table.dtype)
    resized[: len(table)] = table
    return resized
