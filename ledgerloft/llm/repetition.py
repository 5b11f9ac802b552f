"""Quality rules for rejecting short or repetitive texts."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloft.llm.arrays import Words, to_list_array, lengths_to_offsets
from ledgerloft.llm.documents import sanitize_text
from ledgerloft.llm.suffix_array import span_coverage_mask, maximal_repeats
from ledgerloft.llm.workers import with_arrow_udf_columns

SYMBOL_PATTERN = "[#*$%&|<>]"
BASE_WINDOW_WORDS = 5
METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "longest_repeat long, covered_chars long, repeat_spans array<struct<start: long, length: long>>"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Length and repetition thresholds. Repeats shorter than `min_repeat_words` don't count toward coverage."""

    min_words: int = 10
    max_repeat_word_percent: int = 20
    min_repeat_words: int = 8
    max_covered_percent: int = 20
    max_longest_repeat: int = 100


def apply_rules(
    documents: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Compute metrics over each full text and evaluate the rules. Words are split on ASCII whitespace.

    Adds these columns:
    - `n_words`, `word_chars` (code points in words) and `n_symbols` (see `SYMBOL_PATTERN`);
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: number of words in five-word windows that occur at least twice;
    - `longest_repeat`: length in words of the longest sequence that occurs at least twice;
    - `repeat_spans`: union of the maximal repeats, as zero-based word offsets and lengths;
    - `covered_chars`: number of code points in the words of those spans;
    - `base_failed`: true if there are too few words, or too many in repeated windows;
    - `kept`: true if the text passes the base rules and the coverage and longest-repeat thresholds.

    A null text has no words and fails. Rows are evaluated independently, so duplicates are preserved.
    A value equal to its threshold passes.
    """
    compute_metrics = partial(_compute_metrics, min_repeat_words=rules.min_repeat_words)
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_word_percent * n_words
    )
    within_limits = (F.col("longest_repeat") <= rules.max_longest_repeat) & (
        100 * F.col("covered_chars") <= rules.max_covered_percent * F.col("word_chars")
    )
    metrics_df = with_arrow_udf_columns(
        documents, compute_metrics, METRICS_SCHEMA, sanitize_text()
    )
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_limits}
    )


def _compute_metrics(texts: pa.Array, min_repeat_words: int) -> list:
    words = Words.split(texts)
    lines = Words.lines(texts)
    starts, lengths = maximal_repeats(words.codes, words.owners)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, words.owners[starts], lengths)
    in_repeated_window, is_covered = (
        span_coverage_mask(
            starts[lengths >= min_length],
            lengths[lengths >= min_length],
            len(words.codes),
        )
        for min_length in (BASE_WINDOW_WORDS, min_repeat_words)
    )
    return [
        words.counts,
        words.total(words.lengths),
        words.total(
            words.each(pc.count_substring_regex(words.vocabulary, SYMBOL_PATTERN))
        ),
        lines.counts - lines.distinct_counts(),
        words.total(in_repeated_window),
        longest_repeat,
        words.total(words.lengths * is_covered),
        _covered_spans(words, is_covered),
    ]


def _covered_spans(words: Words, is_covered: np.ndarray) -> pa.ListArray:
    """Return the contiguous spans of covered words in each text."""
    masked_text_indices = np.where(is_covered, words.owners, -1)
    span_starts = np.flatnonzero(
        is_covered & (np.diff(masked_text_indices, prepend=-1) != 0)
    )
    span_ends = np.flatnonzero(
        is_covered & (np.diff(masked_text_indices, append=-1) != 0)
    )
    text_indices = words.owners[span_starts]
    fields = [
        span_starts - lengths_to_offsets(words.counts)[text_indices],
        span_ends - span_starts + 1,
    ]
    spans = pa.StructArray.from_arrays(fields, ["start", "length"])
    return to_list_array(spans, np.bincount(text_indices, minlength=words.n_texts))
