"""Detect benchmark passages in documents using spaced-seed hashing, allowing word substitutions.

A seed is the hash of the words that a mask selects from a span of text. Documents and benchmark
items that share a seed are aligned at that position and compared word by word. All steps are
DataFrame expressions.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloft.llm.documents import sanitize_text
from ledgerloft.operators.matching import filter_by_keys
from ledgerloft.sources.folders import materialize

WORD = r"[\p{L}\p{M}\p{N}]+"
# The Bloom filter of benchmark seeds has at most this many 64-bit rows, regardless of benchmark
# size. Each seed sets three bits in one row, selected by the hash bits at these shifts.
FILTER_ROWS = 1 << 22
FILTER_SHIFTS = (40, 46, 52)


@dataclass(frozen=True)
class Overlap:
    """Contamination criteria: `window` consecutive words with at most `substitutions` mismatches.

    For every combination of substitutions, one of the `masks` must fit in the window without selecting
    a substituted word. This is validated on construction, so seeding produces no false negatives.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110101")

    def __post_init__(self) -> None:
        placements = [
            {start + offset for offset in offsets}
            for offsets in self.shapes
            for start in range(self.window - offsets[-1])
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(f"no mask survives substitutions at {substituted}")

    @property
    def shapes(self) -> list[list[int]]:
        """The offsets that each mask selects."""
        return [
            [offset for offset, bit in enumerate(mask.strip("0")) if bit == "1"]
            for mask in self.masks
        ]


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, overlap: Overlap = Overlap()
) -> DataFrame:
    """Find the distinct overlaps between documents and benchmark items (`item_id`, `text`).

    Words are lowercased runs of letters and digits. An ungapped alignment must match at least
    `window - substitutions` of `window` consecutive words. An item with fewer words must match in
    full; one shorter than every mask (seven words) is insufficient evidence and never matches.

    Returns `doc_id`, `item_id`, `matched_words` for the whole alignment, and the 0-based `first_word`
    and `last_word` of the overlap in the document. Null texts are treated as empty, and
    documents with a null id are skipped.
    """
    documents = documents.select("doc_id", "text").dropna()
    items = benchmark.select(
        "item_id", F.xxhash64("text").alias("version"), "text"
    ).distinct()
    items = materialize(
        items.select("item_id", "version", _word_hashes().alias("words"))
    )
    alignments = materialize(_alignments(documents, items, overlap))
    candidates = filter_by_keys(documents, alignments, ["doc_id"]).select(
        "doc_id", _word_hashes().alias("doc_words")
    )
    aligned_pairs = alignments.join(items, "version").join(candidates, "doc_id")
    # Materialize before filtering, or predicate pushdown would repeat the comparison for every word.
    return (
        materialize(_compare_alignments(aligned_pairs, overlap))
        .dropna(subset="first_word")
        .distinct()
    )


def contamination(
    documents: DataFrame, benchmark: DataFrame, overlap: Overlap = Overlap()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the best match for each row of `documents`.

    The best match is `item_id` and `matched_words` (null and 0 if clean); ties go to the lowest `item_id`.
    Rows with the same id get the same result.
    """
    best_match = F.min_by("item_id", F.struct(-F.col("matched_words"), "item_id"))
    overlap_stats = (
        find_overlaps(documents, benchmark, overlap)
        .groupBy("doc_id")
        .agg(
            F.count_distinct(F.struct("item_id")).alias("n_items"),
            best_match.alias("item_id"),
            F.max("matched_words").alias("matched_words"),
        )
    )
    return (
        documents.select("doc_id")
        .join(materialize(overlap_stats), "doc_id", "left")
        .fillna(0, ["n_items", "matched_words"])
        .select(
            "doc_id",
            (F.col("n_items") > 0).alias("contaminated"),
            *overlap_stats.columns[1:],
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, overlap: Overlap = Overlap()
) -> DataFrame:
    """Drop documents whose id has an overlap with the benchmark, preserving all columns."""
    return filter_by_keys(
        documents, find_overlaps(documents, benchmark, overlap), ["doc_id"], keep=False
    )


def _word_hashes() -> Column:
    words = F.regexp_extract_all(F.lower(sanitize_text()), F.lit(WORD), 0)
    return F.transform(words, lambda word: F.xxhash64(word))


def _seeds(rows: DataFrame, key: str, overlap: Overlap) -> DataFrame:
    """Return `key`, `position` and `seed` for each mask at every position where it fits in `words`."""
    position = F.col("position")
    n_words = F.size("words")
    seeds = [
        F.when(
            position + offsets[-1] < n_words,
            F.xxhash64(
                F.lit(mask_index),
                *(F.get("words", position + offset) for offset in offsets),
            ),
        )
        for mask_index, offsets in enumerate(overlap.shapes)
    ]
    positions = rows.select(
        key, "words", F.explode(F.sequence(F.lit(0), n_words)).alias("position")
    )
    return positions.select(
        key, position, F.explode(F.array(*seeds)).alias("seed")
    ).dropna(subset="seed")


def _alignments(documents: DataFrame, items: DataFrame, overlap: Overlap) -> DataFrame:
    """Return candidate alignments: `doc_id`, item `version` and the `shift` that aligns a shared seed.

    The Bloom filter drops nearly all document seeds before the shuffle.
    """
    item_seeds = _seeds(items, "version", overlap).withColumnRenamed(
        "position", "item_position"
    )
    bucket = F.pmod("seed", F.lit(FILTER_ROWS)).alias("row")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {n}) & 63))" for n in FILTER_SHIFTS
        )
    )
    bloom_filter = item_seeds.groupBy(bucket).agg(F.bit_or(bitmask).alias("bits"))
    candidate_seeds = (
        _seeds(
            documents.select("doc_id", _word_hashes().alias("words")), "doc_id", overlap
        )
        .select("*", bucket)
        .join(F.broadcast(bloom_filter), "row")
        .filter(F.col("bits").bitwiseAND(bitmask) == bitmask)
    )
    shift = F.col("position") - F.col("item_position")
    return (
        candidate_seeds.join(item_seeds, "seed")
        .select("doc_id", "version", shift.alias("shift"))
        .distinct()
    )


def _compare_alignments(aligned_pairs: DataFrame, overlap: Overlap) -> DataFrame:
    """Compute the `find_overlaps` columns. `first_word` and `last_word` are null if no window matches."""
    shift = F.col("shift")
    match_positions = F.col("equal")
    min_matches = F.least(
        F.lit(overlap.window - overlap.substitutions), F.size("words")
    )

    def get_match_position(word: Column, index: Column) -> Column:
        return F.when(
            F.get("passage", F.least(shift, F.lit(0)) + index) == word, shift + index
        )

    def get_match_span(first: Column, index: Column) -> Column:
        last = F.get(match_positions, index + min_matches - 1)
        return F.when(last - first < overlap.window, F.array(first, last))

    # Using a generator evaluates the slice within the join, so long texts are not copied for every hit.
    passage = F.explode(
        F.array(F.slice("doc_words", F.greatest(shift, F.lit(0)) + 1, F.size("words")))
    )
    return (
        aligned_pairs.withColumn("passage", passage)
        .withColumn("equal", F.array_compact(F.transform("words", get_match_position)))
        .withColumn(
            "ends",
            F.flatten(F.array_compact(F.transform(match_positions, get_match_span))),
        )
        .select(
            "doc_id",
            "item_id",
            F.size(match_positions).cast("long").alias("matched_words"),
            F.array_min("ends").alias("first_word"),
            F.array_max("ends").alias("last_word"),
        )
    )
