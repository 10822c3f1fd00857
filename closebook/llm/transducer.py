"""Byte-pair encoding as a finite-state transducer, and decoding as a UTF-8 state machine.

A token sequence is the BPE of its bytes if and only if every adjacent pair is the BPE of its own
bytes (Berglund and van der Merwe, 2023). The merges therefore define a nondeterministic transducer
that guesses token boundaries and accepts only valid pairs. This module determinises it lazily.
"""

from collections.abc import Iterable, Mapping
from functools import lru_cache
from itertools import pairwise, repeat

_ID_BYTES = 4
_SINGLE_BYTES = [bytes([value]) for value in range(256)]
_NO_MERGE = 1 << 32
_RECENT_CACHE_SIZE = 1 << 14

# Map each UTF-8 lead byte to its continuation byte count and the valid range of the first one.
_CONTINUATION_BYTES = range(0x80, 0xC0)
_UTF8_LEAD_BYTE_RULES = (
    dict.fromkeys(range(0xC2, 0xE0), (1, _CONTINUATION_BYTES))
    | dict.fromkeys(range(0xE0, 0xF0), (2, _CONTINUATION_BYTES))
    | dict.fromkeys(range(0xF0, 0xF5), (3, _CONTINUATION_BYTES))
    | {0xE0: (2, range(0xA0, 0xC0)), 0xED: (2, range(0x80, 0xA0))}
    | {0xF0: (3, range(0x90, 0xC0)), 0xF4: (3, range(0x80, 0x90))}
)


class Transducer:
    """Streaming BPE encoder that emits a token as soon as no later byte can change it.

    A state is the bytes read but not yet emitted. It represents the remaining candidate
    tokenizations, one per possible start of the current token. A transition emits their common
    prefix, so the lookahead is bounded by the vocabulary, regardless of input length.

    Transitions are built lazily and cached. The cache is cleared at ``most_transitions`` entries.
    """

    def __init__(self, ranks: Mapping[bytes, int], most_transitions: int = 170_000):
        if not all(byte in ranks for byte in _SINGLE_BYTES):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._ranks = ranks
        self._beginnings = {
            token[: end + 1] for token in ranks for end in range(len(token))
        }
        self._longest = max(map(len, ranks))
        self._most_transitions = most_transitions
        self._transitions: dict[bytes, tuple[bytes, int]] = {}
        self._may_follow = lru_cache(_RECENT_CACHE_SIZE)(self._may_follow)
        self._path = lru_cache(_RECENT_CACHE_SIZE)(self._path)
        self._output = lru_cache(_RECENT_CACHE_SIZE)(self._output)

    def _may_follow(self, prev_token: bytes, token: bytes) -> bool:
        """Return whether merging the pair's bytes, lowest rank first, yields the same pair."""
        parts = [_SINGLE_BYTES[value] for value in prev_token + token]
        while len(parts) > 1:
            ranks = [
                self._ranks.get(left + right, _NO_MERGE)
                for left, right in pairwise(parts)
            ]
            if (min_rank := min(ranks)) == _NO_MERGE:
                break
            pos = ranks.index(min_rank)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return parts == ([prev_token, token] if prev_token else [token])

    def _path(self, buffer: bytes) -> tuple[bytes, ...]:
        """Return the tokens on the unique accepting path for ``buffer``."""
        for start in range(max(len(buffer) - self._longest, 0), len(buffer)):
            if (token := buffer[start:]) in self._ranks:
                prev_tokens = self._path(buffer[:start])
                if self._may_follow(prev_tokens[-1] if prev_tokens else b"", token):
                    return (*prev_tokens, token)
        return ()

    def _output(self, tokens: tuple[bytes, ...]) -> tuple[bytes, int]:
        ids = b"".join(
            self._ranks[token].to_bytes(_ID_BYTES, "little") for token in tokens
        )
        return ids, sum(map(len, tokens))

    def _determinise(self, buffer: bytes) -> tuple[bytes, int]:
        """Build and cache the transition on the last byte, as (emitted ids, bytes consumed)."""
        starts = range(max(len(buffer) - self._longest, 0), len(buffer))
        candidates = [
            self._path(buffer[:start])
            for start in starts
            if buffer[start:] in self._beginnings
        ]
        common_prefix = min(candidates)
        max_candidate = max(candidates)
        while common_prefix != max_candidate[: len(common_prefix)]:
            common_prefix = common_prefix[:-1]
        if len(self._transitions) >= self._most_transitions:
            self._transitions.clear()
        transition = self._transitions[buffer] = self._output(common_prefix)
        return transition

    def feed(self, state: bytes, content: bytes) -> tuple[bytes, bytes]:
        """Consume bytes and return the new state and emitted ids. The initial state is empty."""
        emitted = []
        get_transition = self._transitions.get
        for value in content:
            state += _SINGLE_BYTES[value]
            ids, n_consumed = get_transition(state) or self._determinise(state)
            if n_consumed:
                emitted.append(ids)
                state = state[n_consumed:]
        return state, b"".join(emitted)

    def finish(self, state: bytes) -> bytes:
        """Return the ids of the bytes still buffered in ``state`` at the end of the input."""
        return self._output(self._path(state))[0]

    def encode(self, piece: bytes) -> bytes:
        """Encode a piece as four-byte ids. A piece in the vocabulary maps directly to its id."""
        if piece in self._ranks:
            return self._output((piece,))[0]
        state, ids = self.feed(b"", piece)
        return ids + self.finish(state)


class StreamDecoder:
    """Incremental decoder from token ids to text that buffers incomplete UTF-8 characters.

    Invalid bytes and unknown ids are replaced with U+FFFD.
    """

    def __init__(self, tokens: Mapping[int, bytes]):
        self._tokens = tokens
        self._held = b""

    def feed(self, ids: Iterable[int]) -> str:
        """Consume ``ids`` and return the characters they complete."""
        content = self._held + b"".join(map(self._tokens.get, ids, repeat(b"\xff")))
        # UTF-8 resynchronises at every lead byte, so the last three bytes determine the state.
        n_needed = 0
        valid_range = _CONTINUATION_BYTES
        n_seen = 0
        for value in content[-3:]:
            if n_needed and value in valid_range:
                n_needed = n_needed - 1
                valid_range = _CONTINUATION_BYTES
                n_seen = n_seen + 1
            else:
                (n_needed, valid_range), n_seen = (
                    _UTF8_LEAD_BYTE_RULES.get(value, (0, _CONTINUATION_BYTES)),
                    1,
                )
        n_complete = len(content) - (n_seen if n_needed else 0)
        self._held = content[n_complete:]
        return content[:n_complete].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer, returning U+FFFD for a truncated character or else an empty string."""
        pending, self._held = self._held, b""
        return pending.decode(errors="replace")
