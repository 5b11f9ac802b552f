"""Word shingle sets: Jaccard similarity, ordering by document frequency, and prefix signatures."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloft.llm.arrays import Words, distinct, lengths_to_offsets
from ledgerloft.llm.workers import (
    arrow_udf_columns,
    iter_chunks,
    prepare_workers,
    with_arrow_udf_columns,
)

SKETCH_BLOCKS = 256
PARITY_BITS_PER_PREFIX_SHINGLE = 8

# Extends each prefix by about 30%.
_SPARE_DIVISOR = 3 * 100 * 100


@dataclass(frozen=True)
class Similarity:
    """Two texts match if the Jaccard similarity of their shingle sets is at least `min_percent`.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle
    becomes a single shingle; a text with no words has no shingles and never matches. Shingles are
    compared by 64-bit hash. The frequency sketch that ranks them has `2**sketch_bits` counters: a
    larger sketch produces fewer candidates on a large corpus but never changes the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    sketch_bits: int = 22

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.min_percent <= 100
            or not 8 <= self.sketch_bits <= 28
        ):
            raise ValueError(
                "needs a word per shingle, 1 to 100 percent and 8 to 28 sketch bits"
            )

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = Words.split(pc.ascii_lower(texts))
        text_indices, hashes = words.grams(range(self.shingle_words))
        sets = list(
            map(
                distinct,
                np.split(
                    hashes, np.searchsorted(text_indices, np.arange(1, len(texts)))
                ),
            )
        )
        offsets = lengths_to_offsets(words.counts)
        for text_idx in np.flatnonzero(
            (words.counts > 0) & (words.counts < self.shingle_words)
        ):
            word_hashes = words.hashes[offsets[text_idx] : offsets[text_idx + 1]]
            sets[text_idx] = np.array(
                [xxhash.xxh3_64_intdigest(word_hashes.tobytes())], np.uint64
            )
        return sets

    def suffices(
        self, overlap: Column | int, size: Column | int, other_size: Column | int
    ) -> Column | bool:
        """Check whether two sets with the given sizes and overlap meet the similarity threshold."""
        return (
            overlap * (100 + self.min_percent) >= (size + other_size) * self.min_percent
        )

    def prefix_length(self, size: int) -> int:
        """Return the prefix length: one more shingle than a match can lack (so prefixes overlap), plus extras.

        Each extra shingle guarantees one more shared prefix shingle (Wang, Li and Feng, SIGMOD 2012).
        """
        max_missing_percent = 100 - self.min_percent
        return (
            size * max_missing_percent // 100
            + 1
            + size * max_missing_percent * self.min_percent // _SPARE_DIVISOR
        )

    def meets_enough(self, overlap: Column, size: Column) -> Column:
        """Check whether the prefix overlap exceeds the prefix extension of the smallest possible match."""
        return (
            overlap * 100 * _SPARE_DIVISOR
            > size * (100 - self.min_percent) * self.min_percent**2
        )

    def counters_of(self, shingles: np.ndarray) -> np.ndarray:
        """Return each shingle's counter index in the frequency sketch."""
        return (shingles >> np.uint64(64 - self.sketch_bits)).view(np.int64)


def signatures(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's `doc_id` and its set's `size`, 128-bit `fingerprint`, `prefix` and `suffix_length`.

    The prefix contains the rarest shingles, in a global order shared by all sets.
    """
    frequencies = texts.sparkSession.sparkContext.broadcast(
        _document_frequencies(texts, similarity)
    )

    def compute_signatures(chunk: pa.Array) -> list:
        sets, prefixes = similarity.sets(chunk), []
        for shingles in sets:
            order = np.argsort(
                frequencies.value[similarity.counters_of(shingles)], kind="stable"
            )
            prefixes.append(
                shingles[order[: similarity.prefix_length(len(shingles))]].view(
                    np.int64
                )
            )
        return [
            list(map(len, sets)),
            [xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in sets],
            prefixes,
        ]

    signatures_df = with_arrow_udf_columns(
        texts,
        compute_signatures,
        "size long, fingerprint binary, prefix array<long>",
        texts["text"],
    )
    return signatures_df.drop("text").withColumn(
        "suffix_length", F.col("size") - F.size("prefix")
    )


def with_parities(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Add each set's `size` and `parities`, bitmaps in which every shingle toggles one bit.

    Bitmaps of 1, 2, 4, ... 64-bit words are concatenated, up to the width required by the set's size.
    """

    def compute_parities(chunk: pa.Array) -> list:
        sets, parities = similarity.sets(chunk), []
        for shingles in sets:
            required_bits = PARITY_BITS_PER_PREFIX_SHINGLE * similarity.prefix_length(
                len(shingles)
            )
            widths = [
                64 << level for level in range((required_bits // 64).bit_length() + 1)
            ]
            bucket_counts = [
                np.bincount(shingles.view(np.int64) % width, minlength=width)
                for width in widths
            ]
            parities.append(
                np.packbits(np.concatenate(bucket_counts) % 2).view(np.int64)
            )
        return [list(map(len, sets)), parities]

    return with_arrow_udf_columns(
        texts, compute_parities, "size long, parities array<long>", texts["text"]
    )


def passes_parity_filter(x: Column, y: Column, similarity: Similarity) -> Column:
    """Check whether two sets can match, given that each differing parity bit implies an unshared shingle."""
    bitmap_length = F.ceil(
        F.least(F.size(x["parities"]), F.size(y["parities"])) / 2
    ).cast("int")
    bitmaps = [
        F.slice(side["parities"], bitmap_length, bitmap_length) for side in (x, y)
    ]
    bit_counts = F.zip_with(
        *bitmaps, lambda left, right: F.bit_count(left.bitwiseXOR(right))
    )
    hamming_distance = F.aggregate(bit_counts, F.lit(0), lambda acc, count: acc + count)
    return similarity.suffices(
        (x["size"] + y["size"] - hamming_distance) / 2, x["size"], y["size"]
    )


def where_linked(
    pairs: DataFrame, first: str, second: str, similarity: Similarity
) -> DataFrame:
    """Filter to rows whose two text columns meet the similarity threshold on their full shingle sets."""

    def verify_pairs(left_texts: pa.Array, right_texts: pa.Array) -> list:
        set_pairs = zip(
            similarity.sets(left_texts), similarity.sets(right_texts), strict=True
        )
        return [
            [
                similarity.suffices(len(np.intersect1d(a, b, True)), len(a), len(b))
                for a, b in set_pairs
            ]
        ]

    result = arrow_udf_columns(
        pairs.sparkSession, verify_pairs, "linked boolean", pairs[first], pairs[second]
    )
    return pairs.filter(result["linked"])


def _document_frequencies(texts: DataFrame, similarity: Similarity) -> np.ndarray:
    """Build a sketch of shingle document frequencies over all texts. Only per-partition counts are shuffled."""
    prepare_workers(texts.sparkSession)
    shape = (SKETCH_BLOCKS, (1 << similarity.sketch_bits) // SKETCH_BLOCKS)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = np.zeros(shape, np.uint32)
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                shingles = np.concatenate(similarity.sets(batch["text"][chunk]))
                np.add.at(
                    sketch.ravel(), similarity.counters_of(shingles), np.uint32(1)
                )
        for block in np.flatnonzero(sketch.any(axis=1)):
            yield pa.record_batch(
                {"block": [block], "counts": [sketch[block].tobytes()]}
            )

    def merge_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape[1], np.uint64)
        for batch in batches:
            for counts in batch["counts"]:
                total += np.frombuffer(counts.as_buffer(), np.uint32)
        saturated = np.minimum(total, 2**32 - 1).astype(np.uint32)
        yield pa.record_batch(
            {"block": [key[0].as_py()], "counts": [saturated.tobytes()]}
        )

    schema = "block long, counts binary"
    blocks = (
        texts.select("text")
        .mapInArrow(count_shingles, schema)
        .groupBy("block")
        .applyInArrow(merge_counts, schema)
    )
    frequencies = np.zeros(shape, np.uint32)
    for block, counts in blocks.collect():
        frequencies[block] = np.frombuffer(counts, np.uint32)
    return frequencies.ravel()
