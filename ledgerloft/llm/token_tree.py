"""A segment tree over a text's pre-tokens, used to update its token count incrementally after edits."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import tiktoken

from ledgerloft.llm.bpe import ID_BYTES, PieceCache, Tokenizer

PIECES_PER_LEAF = 16
# The split pattern has no lookbehind and looks at most this many characters past a pre-token.
LOOKAHEAD = 2
# tiktoken's compiled merges are faster than backtracking for short pre-tokens, but take quadratic time.
LONGEST_MERGED_PIECE = 100


@dataclass(frozen=True)
class PieceCounter:
    """Counts the tokens in individual pre-tokens and caches the counts of common ones."""

    tokenizer: Tokenizer

    @cached_property
    def count(self) -> Callable[[str], int]:
        """A function that returns a pre-token's token count, built lazily in the process that uses it."""
        ranks = self.tokenizer.ranks
        encoding = tiktoken.Encoding(
            "pieces", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        )

        def count_piece_tokens(piece: str) -> int:
            if len(piece) <= LONGEST_MERGED_PIECE:
                return len(encoding.encode_ordinary(piece))
            return len(self.tokenizer.encode_piece(piece)) // ID_BYTES

        return PieceCache(count_piece_tokens).__getitem__


@dataclass
class TokenTree:
    """A segment tree of character and token counts. Node 1 is the root; node n has children 2n and 2n + 1.

    Each leaf covers a short, possibly empty sequence of complete pre-tokens.
    """

    chars: list[int]
    tokens: list[int]

    @classmethod
    def of(cls, text: str, counter: PieceCounter) -> "TokenTree":
        """Build a tree by encoding the full text once."""
        pieces = counter.tokenizer.split(text)
        return cls(
            *map(
                _build_sum_tree, _build_leaves(pieces, _leaves_needed(pieces), counter)
            )
        )

    @property
    def n_chars(self) -> int:
        """The total number of code points in the text."""
        return self.chars[1]

    @property
    def n_tokens(self) -> int:
        """The total number of tokens in the text."""
        return self.tokens[1]

    def update(
        self,
        edited_text: str,
        start: int,
        n_removed: int,
        n_inserted: int,
        counter: PieceCounter,
    ) -> int:
        """Update the tree to match `edited_text` and return the number of characters re-encoded.

        Pre-tokenization restarts at the first leaf the edit could affect. It stops once a pre-token
        ends on an existing leaf boundary after the edit, since the remaining splits are unchanged.
        """
        first_leaf, start_offset = self._leaf_at(max(start - LOOKAHEAD, 0))
        last_leaf, boundary = self._leaf_at(start + n_removed)
        boundary += self.chars[last_leaf] + n_inserted - n_removed
        pieces = []
        for match in counter.tokenizer.pattern.finditer(
            edited_text, start_offset, concurrent=False
        ):
            pieces.append(match[0])
            while boundary < match.end():
                last_leaf += 1
                boundary += self.chars[last_leaf]
            if boundary == match.end():
                break
        self._replace(range(first_leaf, last_leaf + 1), pieces, counter)
        return boundary - start_offset

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the leaf containing `position` (clamped to the last character) and its start offset."""
        position = min(position, self.n_chars - 1)
        node, offset = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= offset + self.chars[node]:
                offset += self.chars[node]
                node += 1
        return node, offset

    def _replace(self, leaves: range, pieces: list[str], counter: PieceCounter) -> None:
        """Distribute `pieces` across `leaves`, rebuilding the tree with more leaves if they overflow."""
        fits = _leaves_needed(pieces) <= 2 * len(leaves)
        new_leaves = _build_leaves(
            pieces, len(leaves) if fits else _leaves_needed(pieces), counter
        )
        for sums, values in zip((self.chars, self.tokens), new_leaves, strict=True):
            first_leaf = len(sums) // 2
            sums[leaves.start : leaves.stop] = values
            if fits:
                _update_ancestor_sums(sums, leaves.start, leaves.stop - 1)
            else:
                sums[:] = _build_sum_tree(
                    [value for value in sums[first_leaf:] if value]
                )


def _leaves_needed(pieces: list[str]) -> int:
    return max(-(-len(pieces) // PIECES_PER_LEAF), 1)


def _build_leaves(
    pieces: list[str], count: int, counter: PieceCounter
) -> tuple[list[int], list[int]]:
    """Split `pieces` evenly into `count` groups and return their character and token counts."""
    boundaries = [i * len(pieces) // count for i in range(count + 1)]
    groups = [pieces[start:end] for start, end in pairwise(boundaries)]
    return [len("".join(group)) for group in groups], [
        sum(map(counter.count, group)) for group in groups
    ]


def _build_sum_tree(leaves: list[int]) -> list[int]:
    capacity = 1 << max(len(leaves) - 1, 0).bit_length()
    sums = [0] * capacity + leaves + [0] * (capacity - len(leaves))
    _update_ancestor_sums(sums, capacity, 2 * capacity - 1)
    return sums


def _update_ancestor_sums(sums: list[int], first: int, last: int) -> None:
    """Recompute the ancestor sums of the leaves from `first` to `last`, inclusive."""
    while first > 1:
        first, last = first // 2, last // 2
        for node in range(first, last + 1):
            sums[node] = sums[2 * node] + sums[2 * node + 1]
