"""Byte-level BPE compiled into a deterministic finite-state transducer that outputs token counts.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of its own bytes.
The encoding of a prefix therefore ends in the only token compatible with the last token of the text before it.
A state lists the partial token matches: for each, the bytes consumed, the previous token, and the count at its
start relative to the current count. Token length is bounded, so the number of states is finite. Each transition
outputs a count delta, which is negative when a byte causes several tokens to merge.
"""

from array import array

import numpy as np

from dialbook.llm.byte_bpe import CONTRACTIONS, OTHER, SPACE, ByteBpe

START_STATE = 0
_NO_TOKEN = -1
_ROOT = 0

# A transition is packed into a non-zero integer: the next state, followed by this many bits of biased count delta.
_COUNT_BITS = 9
_COUNT_BIAS = 1 << _COUNT_BITS - 1


class CountingTransducer:
    """Counts tokens in pre-tokenized pieces of text. Transitions are compiled lazily on first use."""

    def __init__(self, bpe: ByteBpe, most_states: int = 400_000):
        self._most_states = most_states
        self._halves = [None] * 256 + list(map(tuple, bpe.merges.tolist()))
        self._merged = {pair: token for token, pair in enumerate(self._halves) if pair}
        self._children: dict[int, int] = {}
        self._token_at = array("i", [_NO_TOKEN])
        for token, token_bytes in enumerate(bpe.tokens[: len(self._halves)]):
            self._token_at[self._add_to_trie(token_bytes)] = token
        self._has_children = bytearray(len(self._token_at))
        for edge in self._children:
            self._has_children[edge >> 8] = True
        self._clear()

    def trim(self) -> None:
        """Clear the state cache if it exceeds ``most_states``. State ids must not be reused after this call."""
        if len(self._states) > self._most_states:
            self._clear()

    def run(
        self, states: np.ndarray, data: np.ndarray, continuation_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each column of ``data`` from its own initial state and return the final states and token counts.

        A false value in ``continuation_mask`` starts a new piece and resets the transducer to the start state.
        """
        states, counts = states.astype(np.uint32), np.zeros(len(states), np.uint32)
        for step_bytes, is_continuation in zip(data, continuation_mask):
            states *= is_continuation
            transitions = self._look_up(states, step_bytes)
            if not transitions.all():
                misses = np.flatnonzero(transitions == 0)
                for state, byte in set(
                    zip(states[misses].tolist(), step_bytes[misses].tolist())
                ):
                    self._compile(state, byte)
                transitions[misses] = self._look_up(states[misses], step_bytes[misses])
            states = transitions >> _COUNT_BITS
            counts += transitions & ((1 << _COUNT_BITS) - 1)
        return (
            states.astype(np.int64),
            counts.astype(np.int64) - len(data) * _COUNT_BIAS,
        )

    def _clear(self) -> None:
        self._states = [array("i", [_ROOT, _NO_TOKEN, 0]).tobytes()]
        self._numbers = {self._states[START_STATE]: START_STATE}
        # Most states see few distinct bytes, so a row of 16 transitions is allocated only for each high nibble seen.
        self._rows, self._moves, self._rows_used = (
            np.zeros(16, np.uint32),
            np.zeros(16, np.uint32),
            1,
        )

    def _look_up(self, states: np.ndarray, data: np.ndarray) -> np.ndarray:
        return self._moves.take(
            self._rows.take((states << 4) | (data >> 4)) | (data & 15)
        )

    def _compile(self, state: int, byte: int) -> None:
        fields = array("i", self._states[state])
        candidates = [
            (self._children[node << 8 | byte], prev_token, offset)
            for node, prev_token, offset in zip(fields[::3], fields[1::3], fields[2::3])
            if node << 8 | byte in self._children
        ]
        last_token, count_delta = next(
            (self._token_at[node], offset + 1)
            for node, prev_token, offset in candidates
            if self._token_at[node] != _NO_TOKEN
            and self._may_follow(prev_token, self._token_at[node])
        )
        if abs(count_delta) >= _COUNT_BIAS:
            raise ValueError(
                "this vocabulary's tokens are too long: one byte changes the count by hundreds"
            )
        next_state = array("i")
        for node, prev_token, offset in candidates:
            if self._has_children[node]:
                next_state.extend((node, prev_token, offset - count_delta))
        next_state.extend((_ROOT, last_token, 0))
        self._store(
            state,
            byte,
            self._number(next_state.tobytes()) << _COUNT_BITS
            | (count_delta + _COUNT_BIAS),
        )

    def _may_follow(self, left: int, right: int) -> bool:
        """Return True if no merge across the two tokens' boundary takes priority over the merges that built them."""
        if left == _NO_TOKEN:
            return True
        # Undo the merges at the boundary, latest first. Merges of equal rank are applied left to right.
        rank_limit = len(self._halves)
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if left < 256 and right < 256:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                rank_limit = right + 1
                right = self._halves[right][0]
        return False

    def _number(self, state: bytes) -> int:
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            self._rows = _ensure_capacity(self._rows, 16 * len(self._states))
        return self._numbers[state]

    def _store(self, state: int, byte: int, transition: int) -> None:
        row_index = state << 4 | byte >> 4
        if not self._rows.item(row_index):
            self._rows[row_index] = 16 * self._rows_used
            self._rows_used += 1
            self._moves = _ensure_capacity(self._moves, 16 * self._rows_used)
        self._moves[self._rows.item(row_index) | byte & 15] = transition

    def _add_to_trie(self, token_bytes: bytes) -> int:
        node = _ROOT
        for byte in token_bytes:
            node = self._children.setdefault(node << 8 | byte, len(self._token_at))
            if node == len(self._token_at):
                self._token_at.append(_NO_TOKEN)
        return node


def piece_starts(
    data: bytes, text_starts: np.ndarray, char_classes: np.ndarray
) -> np.ndarray:
    """Return a mask of the bytes in UTF-8 ``data`` at which the pre-tokenizer starts a piece.

    ``text_starts`` marks the first byte of each text. This is the first stage of the transducer cascade. Its state
    depends only on a few neighbouring characters, so it is vectorized over all positions.
    """
    is_lead_byte = np.frombuffer(data, np.int8) >= -0x40
    code_points = np.frombuffer(data.decode().encode("utf-32-le"), "<u4")
    classes = char_classes.take(code_points)
    is_first = text_starts[is_lead_byte]
    is_space = classes == SPACE
    after_space = np.roll(code_points == ord(" "), 1)

    # A piece is a run of one character class. Words include a leading space; whitespace splits off its last character.
    starts = (
        is_first
        | ((classes != np.roll(classes, 1)) & ~after_space)
        | (is_space & np.roll(~is_space & ~is_first, -1))
    )

    quotes = np.flatnonzero(code_points == ord("'"))
    quotes = quotes[
        is_first[quotes] | ((classes[quotes - 1] != OTHER) & ~after_space[quotes])
    ]
    for contraction in CONTRACTIONS:
        matches = quotes[quotes + len(contraction) <= len(code_points)]
        for offset, letter in enumerate(contraction[1:], 1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~is_first[matches + offset]
            ]
        starts[matches + 1] = False
        starts[(matches + len(contraction)) % len(code_points)] = True

    byte_mask = np.zeros(len(data), bool)
    byte_mask[is_lead_byte] = starts
    return byte_mask


def _ensure_capacity(table: np.ndarray, size: int) -> np.ndarray:
    return (
        table
        if len(table) >= size
        else np.concatenate([table, np.zeros(size // 2, table.dtype)])
    )
