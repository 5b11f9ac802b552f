"""Byte-level BPE using longest matches and backtracking instead of applying merges to the text.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible:
encoding the pair's bytes in isolation yields the same two tokens. The encoder takes the longest
token compatible with the previous one and backtracks at dead ends. Only one token sequence reaches
any given position, so no dead end is visited twice and encoding runs in linear time.

Bytes are stored as Latin-1 strings, one character per byte, because the automaton searches strings.
"""

import base64
import os
import struct
from collections.abc import Callable
from functools import cached_property, partial
from itertools import count, pairwise
from math import inf
from pathlib import Path

import ahocorasick
import pyarrow as pa
import regex

RANK_FILE = "byte_bpe_50k.tiktoken"
# GPT-2 pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ID_BYTES = 4
# Together, these limit a worker's pre-token and token-pair caches to about 60 MB.
REMEMBERED_CHARACTERS = 3_000_000
REMEMBERED_PAIRS = 300_000


class Tokenizer:
    """A byte-level BPE vocabulary and split pattern. Search tables are built lazily in each process."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = ranks
        self.pattern = regex.compile(pattern)
        self._ids = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._histories = _MemoCache(self._merge_history)
        self._compatible = _MemoCache(
            lambda left: _MemoCache(partial(self._stay_apart, left))
        )
        self._pair_numbers = count(1)
        self.encode_piece: Callable[[str], bytes] = PieceCache(
            self._encode_piece
        ).__getitem__

    def __reduce__(self) -> tuple:
        return Tokenizer, (self.ranks, self.pattern.pattern)

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> "Tokenizer":
        """Load a tiktoken rank file, defaulting to `RANK_FILE` under `$TOKENIZER_DIR`."""
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], RANK_FILE))
            .read_bytes()
            .splitlines()
        )
        entries = (line.split() for line in lines if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def split(self, text: str) -> list[str]:
        """Split text into pre-tokens. Matches are too short to justify releasing the GIL."""
        return self.pattern.findall(text, concurrent=False)

    def encode(self, text: str) -> bytes:
        """Encode text to token ids, packed as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.encode_piece, self.split(text)))

    @cached_property
    def spellings(self) -> pa.Array:
        """Token bytes indexed by id, with null for unassigned ranks."""
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Aho-Corasick automaton for multi-byte tokens. Single bytes always match and need no search."""
        automaton = ahocorasick.Automaton()
        # An empty automaton cannot search, so fall back to single bytes if the vocabulary has no merges.
        for token in self._next_shorter or self._ids:
            automaton.add_word(token, (len(token) - 1, token))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _next_shorter(self) -> dict[str, str]:
        """A mapping from each multi-byte token to its longest proper prefix in the vocabulary."""
        return {
            token: next(
                token[:end]
                for end in range(len(token) - 1, 0, -1)
                if token[:end] in self._ids
            )
            for token in self._ids
            if len(token) > 1
        }

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode().decode("latin-1")
        tokens = [data] if data in self._ids else self._backtrack(data)
        return struct.pack(f"<{len(tokens)}I", *map(self._ids.__getitem__, tokens))

    def _backtrack(self, data: str) -> list[str]:
        longest_matches = [*data, ""]
        for last_index, (last_offset, token) in self._automaton.iter(data):
            longest_matches[last_index - last_offset] = token
        compatible = self._compatible
        next_shorter = self._next_shorter
        tokens, dead_ends = [""], set()
        position, token = 0, longest_matches[0]
        while token:
            end = position + len(token)
            if end not in dead_ends and compatible[tokens[-1]][token]:
                tokens.append(token)
                position, token = end, longest_matches[end]
            elif token in next_shorter:
                token = next_shorter[token]
            else:
                dead_ends.add(position)
                token = tokens.pop()
                position -= len(token)
        return tokens[1:]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Replay the merges of two adjacent tokens and check that none crosses their boundary.

        An empty `left` marks the start of a pre-token.
        """
        if next(self._pair_numbers) % REMEMBERED_PAIRS == 0:
            self._compatible.clear()
        left_history = self._histories[left]
        right_history = self._histories[right]
        if not left_history or not right_history:
            return False
        if not left:
            return True
        left_index = right_index = 0
        while True:
            left_rank, _, left_suffix = left_history[left_index]
            right_rank, right_prefix, _ = right_history[right_index]
            boundary_rank = self._ids.get(left_suffix + right_prefix, inf)
            # On a rank tie, the leftmost merge is applied first.
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == inf:
                return True
            if left_rank <= right_rank:
                left_index += 1
            else:
                right_index += 1

    def _merge_history(self, token: str) -> list[tuple[float, str, str]]:
        """Return (next rank, first part, last part) per merge step, or [] if the token is unreachable."""
        parts, history = list(token), []
        while len(parts) > 1:
            ranks = [
                self._ids.get(first + second, inf) for first, second in pairwise(parts)
            ]
            rank = min(ranks)
            if rank == inf:
                return []
            history.append((rank, parts[0], parts[-1]))
            index = ranks.index(rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return [*history, (inf, token, token)]


class _MemoCache(dict):
    """A dict that computes and caches each value on first lookup."""

    def __init__(self, compute: Callable[[str], object]):
        super().__init__()
        self._compute = compute

    def __missing__(self, key: str) -> object:
        result = self[key] = self._compute(key)
        return result


class PieceCache(_MemoCache):
    """A cache that evicts its newer half above `REMEMBERED_CHARACTERS`, since common words appear early."""

    _characters = 0

    def __missing__(self, piece: str) -> object:
        if self._characters > REMEMBERED_CHARACTERS:
            while self._characters > REMEMBERED_CHARACTERS // 2:
                self._characters -= len(self.popitem()[0])
        self._characters += len(piece)
        result = self[piece] = self._compute(piece)
        return result
