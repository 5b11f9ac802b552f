"""Represent a batch of texts as flat NumPy arrays of words or characters, and hash their n-grams."""

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# An odd constant with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """The flattened, dictionary-encoded words of a batch of texts. Each distinct word has a unique code."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    n_texts: int

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts into words on ASCII whitespace."""
        return cls.of(pc.ascii_split_whitespace(texts))

    @classmethod
    def lines(cls, texts: pa.Array) -> "Words":
        """Split texts into non-blank lines, treating each line as one word."""
        lines = cls.of(pc.split_pattern(texts, "\n"))
        non_blank = ~lines.each(pc.ascii_is_space(lines.vocabulary))
        return cls(
            lines.vocabulary,
            lines.codes[non_blank],
            lines.owners[non_blank],
            lines.n_texts,
        )

    @classmethod
    def of(cls, lists: pa.ListArray) -> "Words":
        """Build from one list of strings per text, dropping empty strings."""
        strings = lists.flatten()
        text_indices = np.repeat(
            np.arange(len(lists)), lists.value_lengths().to_numpy()
        )
        non_empty = pc.binary_length(strings).to_numpy() > 0
        encoded = strings.dictionary_encode()
        codes = encoded.indices.to_numpy()[non_empty].astype(np.int64)
        return cls(encoded.dictionary, codes, text_indices[non_empty], len(lists))

    @cached_property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.bincount(self.owners, minlength=self.n_texts)

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each word in code points."""
        return self.each(pc.utf8_length(self.vocabulary))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across processes."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]

    def each(self, values_by_code: pa.Array) -> np.ndarray:
        """Look up each word's value in an array indexed by vocabulary code."""
        return values_by_code.to_numpy(zero_copy_only=False)[self.codes]

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values by text."""
        return np.bincount(self.owners, values, self.n_texts).astype(np.int64)

    def frequencies(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and term frequency of each distinct (text, word) pair."""
        vocab_size = max(len(self.vocabulary), 1)
        pairs, counts = np.unique(
            self.owners * vocab_size + self.codes, return_counts=True
        )
        return pairs // vocab_size, counts

    def distinct_counts(self) -> np.ndarray:
        """Count the distinct words in each text."""
        return np.bincount(self.frequencies()[0], minlength=self.n_texts)

    def grams(self, offsets: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's text index and hash. Offsets (0, 1) give bigrams; (0, 2) skips a word."""
        n_starts = max(len(self.codes) - offsets[-1], 0)
        hashes = np.full(
            n_starts, sum(1 << offset for offset in offsets) % 2**64, np.uint64
        )
        for offset in offsets:
            hashes = extend_hash(hashes, self.hashes[offset : offset + n_starts])
        within_text = self.owners[:n_starts] == self.owners[offsets[-1] :]
        return self.owners[:n_starts][within_text], hashes[within_text]


def extend_hash(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix one more value into each sequence hash."""
    mixed = (hashes ^ values) * HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(29))


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts as a flat array, and the length of each text."""
    joined = "".join(texts.to_pylist()).encode("utf-32-le")
    return np.frombuffer(joined, "<u4"), pc.utf8_length(texts).to_numpy()


def all_unicode_characters() -> np.ndarray:
    """Return every Unicode code point as a one-character string, for building lookup tables."""
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Sorting is faster than hash-based `np.unique`."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
