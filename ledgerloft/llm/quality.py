"""Text quality classification using an additive model over language-agnostic style features."""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from ledgerloft.llm.additive_model import AdditiveModel, Boosting, fit_additive_model
from ledgerloft.llm.arrays import Words, code_points, all_unicode_characters
from ledgerloft.llm.documents import labelled_texts, sanitize_text
from ledgerloft.llm.workers import arrow_udf_columns, with_arrow_udf_columns

CHARACTER_KINDS = (
    "symbol",
    "small_letter",
    "capital",
    "digit",
    "space",
    "comma",
    "stop",
    "exclamation",
)
# Sentence punctuation of the Latin, Arabic, Indic and East Asian scripts.
PUNCTUATION = {"comma": ",;:،、，", "stop": ".।。", "exclamation": "!?¡¿؟！？"}
FEATURES = (
    "log_words",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "log_words_per_line",
    "repeated_line_share",
    *(f"{kind}_share" for kind in CHARACTER_KINDS),
)
SHORT_WORD, LONG_WORD = 3, 20


@dataclass(frozen=True)
class QualityClassifier:
    """Scores texts with an additive model over `FEATURES`, stored as a few kilobytes of lookup tables."""

    model: AdditiveModel

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_training_rows: int = 100_000,
        boosting: Boosting = Boosting(),
    ) -> "QualityClassifier":
        """Train on the documents that `labels` (`doc_id`, `label`) marks as good (1) or bad (0).

        Features are computed on the executors, and the trees are fitted on at most
        `max_training_rows` rows. Null labels and duplicate rows are dropped. With no training
        examples, every score is 0.5.
        """
        examples, _ = labelled_texts(documents, labels, max_training_rows)
        schema = ", ".join(f"{name} double" for name in FEATURES)
        features_df = with_arrow_udf_columns(
            examples, lambda texts: text_features(texts).T, schema, examples["text"]
        )
        sample = features_df.drop("text").distinct().limit(max_training_rows).toArrow()
        sample = sample.sort_by([("doc_id", "ascending"), ("label", "ascending")])
        features = np.column_stack([sample[name].to_numpy() for name in FEATURES])
        return cls(fit_additive_model(features, sample["label"].to_numpy(), boosting))

    def score(self, documents: DataFrame) -> DataFrame:
        """Add `score`, the probability that the full text is high quality. Null text is treated as empty."""
        return documents.withColumn("score", self._score(documents.sparkSession))

    def keep(self, documents: DataFrame, min_score: float) -> DataFrame:
        """Filter to rows that score at least `min_score`, without adding columns."""
        return documents.filter(self._score(documents.sparkSession) >= min_score)

    def _score(self, spark: SparkSession) -> Column:
        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            return [self.model.probabilities(text_features(texts))]

        return arrow_udf_columns(spark, score_batch, "score double", sanitize_text())[
            "score"
        ]


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of `FEATURES` per text. All features are 0 for an empty text."""
    words = Words.split(texts)
    lines = Words.lines(texts)
    n_words = np.maximum(words.counts, 1)
    n_lines = np.maximum(lines.counts, 1)
    text_indices, frequencies = words.frequencies()
    top_word_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_repeats, text_indices, frequencies - 1)
    repeats_previous = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )
    return np.column_stack(
        [
            np.log1p(words.counts),
            words.total(words.lengths) / n_words,
            words.total(words.lengths <= SHORT_WORD) / n_words,
            words.total(words.lengths >= LONG_WORD) / n_words,
            np.bincount(text_indices, minlength=len(texts)) / n_words,
            top_word_repeats / n_words,
            words.total(repeats_previous) / n_words,
            np.log1p(words.counts / n_lines),
            (lines.counts - lines.distinct_counts()) / n_lines,
            _character_shares(texts),
        ]
    )


def _character_shares(texts: pa.Array) -> np.ndarray:
    codes, lengths = code_points(texts)
    n_kinds = len(CHARACTER_KINDS)
    flat_indices = (
        np.repeat(np.arange(len(texts)) * n_kinds, lengths)
        + _kind_by_code_point()[codes]
    )
    counts = np.bincount(flat_indices, minlength=len(texts) * n_kinds).reshape(
        -1, n_kinds
    )
    return counts / np.maximum(lengths, 1)[:, None]


@cache
def _kind_by_code_point() -> np.ndarray:
    characters = all_unicode_characters()
    selectors = {
        "small_letter": np.char.isalpha(characters),
        "capital": np.char.isupper(characters),
        "digit": np.char.isdigit(characters),
        "space": np.char.isspace(characters),
        **{kind: [ord(mark) for mark in marks] for kind, marks in PUNCTUATION.items()},
    }
    kinds = np.full(len(characters), CHARACTER_KINDS.index("symbol"), np.uint8)
    for kind, selector in selectors.items():
        kinds[selector] = CHARACTER_KINDS.index(kind)
    return kinds
