"""Byte-pair encoding (BPE) as a finite-state transducer, and decoding as a UTF-8 state machine.

A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent pair of tokens
(Berglund, Martens and van der Merwe, "Constructing a BPE tokenization DFA", 2024). A nondeterministic transducer
can therefore guess each token boundary and validate the token against the previous one. This module determinizes
that transducer lazily. A state is the set of remaining candidate tokenizations, each with its pending output;
their common prefix is emitted. The output delay is bounded by the vocabulary, regardless of input length.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache
from itertools import pairwise

# A candidate tokenization: complete tokens not yet emitted, followed by the bytes read so far of the next token.
Guess = tuple[bytes, ...]

_SINGLE_BYTES = [bytes([byte]) for byte in range(256)]
_START_STATE = 0


class Transducer:
    """Encodes bytes as BPE token ids, merging by ``ranks``: lowest rank first, leftmost on ties.

    Transitions are compiled on first use and cached. The cache is cleared when it would exceed ``max_transitions``.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], max_transitions: int = 150_000
    ) -> None:
        if not all(byte in ranks for byte in _SINGLE_BYTES):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self._ranks = ranks
        self._max_transitions = max_transitions
        self._prefixes = {
            token[:end]: token[:end]
            for token in ranks
            for end in range(1, len(token) + 1)
        }
        self._may_follow = lru_cache(maxsize=1 << 16)(self._stays_apart)
        self._states: list[tuple[Guess, ...]] = [()]
        self._numbers: dict[tuple[Guess, ...], int] = {(): _START_STATE}
        self._finals: list[Guess] = [()]
        self._transitions: dict[int, tuple[int, tuple[int, ...]]] = {}

    def _stays_apart(self, tokens: Guess) -> bool:
        """Return whether applying BPE to the bytes of one or two ``tokens`` reproduces exactly those tokens."""
        get_rank = self._ranks.get
        parts = [_SINGLE_BYTES[byte] for token in tokens for byte in token]
        pair_ranks = [
            get_rank(left + right, math.inf) for left, right in pairwise(parts)
        ]
        while pair_ranks and (min_rank := min(pair_ranks)) != math.inf:
            i = pair_ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del pair_ranks[i]
            if i > 0:
                pair_ranks[i - 1] = get_rank(parts[i - 1] + parts[i], math.inf)
            if i < len(pair_ranks):
                pair_ranks[i] = get_rank(parts[i] + parts[i + 1], math.inf)
        return tuple(parts) == tokens

    def _number(self, candidates: tuple[Guess, ...]) -> int:
        """Return a state's id. For a new state, also record the one candidate that is valid if input ends there."""
        state_id = self._numbers.setdefault(candidates, len(self._states))
        if state_id == len(self._states):
            self._states.append(candidates)
            for candidate in candidates:
                if candidate[-1] in self._ranks and self._may_follow(candidate[-2:]):
                    self._finals.append(candidate)
                    break
        return state_id

    def _compile(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """Compile the transition on ``byte``: extend each candidate, or start a new token after the complete one."""
        symbol = _SINGLE_BYTES[byte]
        prefixes = self._prefixes
        candidates = [
            (*candidate[:-1], extended)
            for candidate in self._states[state]
            if (extended := prefixes.get(candidate[-1] + symbol))
        ]
        candidates.append((*self._finals[state], symbol))
        # The common prefix of the lexicographic min and max is shared by all candidates.
        min_candidate, max_candidate, prefix_len = min(candidates), max(candidates), 0
        while (
            prefix_len < len(min_candidate) - 1
            and min_candidate[prefix_len] == max_candidate[prefix_len]
        ):
            prefix_len += 1
        output = tuple([self._ranks[token] for token in min_candidate[:prefix_len]])
        next_candidates = tuple([candidate[prefix_len:] for candidate in candidates])
        if len(self._transitions) >= self._max_transitions:
            self._forget()
            return self._number(next_candidates), output
        self._transitions[state << 8 | byte] = transition = (
            self._number(next_candidates),
            output,
        )
        return transition

    def _forget(self) -> None:
        del self._states[1:], self._finals[1:]
        self._numbers = {(): _START_STATE}
        self._transitions.clear()

    def feed(self, state: int, data: bytes, ids: list[int]) -> int:
        """Consume ``data`` starting from ``state``, append finalized token ids to ``ids``, and return the new state.

        The start state is 0. Any other state is valid only until the transducer is used again.
        """
        get_transition = self._transitions.get
        for byte in data:
            state, output = get_transition(state << 8 | byte) or self._compile(
                state, byte
            )
            if output:
                ids += output
        return state

    def finish(self, state: int, ids: list[int]) -> None:
        """Flush the token ids still pending at the end of the input to ``ids``."""
        ids += map(self._ranks.get, self._finals[state])

    def encode(self, piece: bytes, ids: list[int]) -> None:
        """Append the token ids of a complete ``piece``. A piece that is itself a token bypasses the merges."""
        if piece in self._ranks:
            ids.append(self._ranks[piece])
        else:
            self.finish(self.feed(_START_STATE, piece, ids), ids)


def _count_incomplete_utf8_bytes(data: bytes) -> int:
    """Return the number of trailing bytes in ``data`` that form an incomplete UTF-8 character.

    The state is the number of continuation bytes still expected. Any other byte resets it and a character has at
    most four bytes, so only the last three need to be scanned.
    """
    n_expected = n_pending = 0
    for byte in data[-3:]:
        if n_expected and 0x80 <= byte <= 0xBF:
            n_expected = n_expected - 1
            n_pending = n_pending + 1
        else:
            n_expected = (
                (byte >= 0xC2) + (byte >= 0xE0) + (byte >= 0xF0) if byte <= 0xF4 else 0
            )
            n_pending = 1
    return n_pending if n_expected else 0


def decode_stream(blocks: Iterable[bytes]) -> Iterator[str]:
    """Incrementally decode blocks of token bytes, buffering a split character until its last byte arrives.

    Invalid UTF-8, including a truncated character at the end of the stream, is replaced with U+FFFD.
    """
    pending = b""
    for block in blocks:
        data = pending + block
        n_complete = len(data) - _count_incomplete_utf8_bytes(data)
        pending = data[n_complete:]
        yield data[:n_complete].decode(errors="replace")
    if pending:
        yield pending.decode(errors="replace")
