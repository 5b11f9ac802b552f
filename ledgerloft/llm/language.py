"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloft.errors import TrainingDataError
from ledgerloft.llm.arrays import (
    code_points,
    all_unicode_characters,
    lengths_to_offsets,
)
from ledgerloft.llm.documents import sanitize_text
from ledgerloft.llm.workers import arrow_udf_columns, iter_chunks, prepare_workers

UNDETERMINED = "und"
# The matrix is capped at 2**24 cells (64 MB), so more languages means fewer buckets per language.
MATRIX_BITS = 24
MIN_BUCKET_BITS = 10
SPACE = ord(" ")
# An odd constant with well-mixed bits: a prime near 2**32 divided by the golden ratio.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class CharNgramHasher:
    """Hashes character n-grams of lowercased letters, with a single space at each word boundary."""

    longest: int = 3
    bucket_bits: int = 16

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bucket indices of all n-grams and the offset of each text, in CSR layout.

        A text with no letters produces no n-grams.
        """
        codes, lengths = code_points(
            pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
        )
        is_letter = _is_letter_by_code_point()[codes]
        positions = np.flatnonzero(is_letter | np.roll(is_letter, -1))
        symbols = np.where(is_letter, codes, np.uint32(SPACE))[positions]
        offsets = np.searchsorted(positions, lengths_to_offsets(lengths))
        remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(positions))
        buckets = np.empty((len(positions), self.longest), np.intp)
        hashes = np.ones(len(positions), np.uint32)
        for shift in range(self.longest):
            next_symbols = np.where(
                remaining > shift, np.roll(symbols, -shift), np.uint32(SPACE)
            )
            hashes = (hashes + next_symbols) * HASH_MULTIPLIER
            buckets[:, shift] = hashes >> np.uint32(32 - self.bucket_bits)
        return buckets.ravel(), offsets * self.longest


@dataclass(frozen=True)
class LanguageIdentifier:
    """Naive Bayes model with a log prior and a row of n-gram log-probabilities per language, in sorted order."""

    grams: CharNgramHasher
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        grams: CharNgramHasher = CharNgramHasher(),
        smoothing: float = 0.1,
    ) -> "LanguageIdentifier":
        """Fit on the n-gram counts of all documents with a non-null `lang`, including duplicate rows.

        Counts are pre-aggregated per task, so no text is shuffled and common languages cause no skew.
        Raises `TrainingDataError` if `lang` has too many distinct values to be a language column.
        """
        prepare_workers(documents.sparkSession)
        labelled = documents.select(
            F.col("lang").cast("string"), sanitize_text().alias("text")
        ).dropna()
        max_languages = 1 << (MATRIX_BITS - MIN_BUCKET_BITS)
        doc_counts = dict(
            sorted(labelled.groupBy("lang").count().limit(max_languages + 1).collect())
        )
        if len(doc_counts) > max_languages:
            raise TrainingDataError(f"lang has over {max_languages} different values")
        max_bucket_bits = MATRIX_BITS - max(len(doc_counts) - 1, 0).bit_length()
        grams = CharNgramHasher(grams.longest, min(grams.bucket_bits, max_bucket_bits))
        count_ngrams = partial(_count_ngrams, grams=grams, languages=list(doc_counts))
        partial_counts = labelled.mapInArrow(count_ngrams, "cell long, count long")
        totals = (
            partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
        )
        counts = np.full((len(doc_counts), 1 << grams.bucket_bits), smoothing)
        counts.ravel()[totals["cell"].to_numpy()] += totals["count"].to_numpy()
        log_probabilities = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
            np.float32
        )
        return cls(
            grams,
            tuple(doc_counts),
            np.log(list(doc_counts.values())),
            log_probabilities,
        )

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add `lang_pred`, `score` (its probability among the trained languages) and `recognised`.

        A text is recognised if it is more likely under that language than under a uniform baseline,
        which rules out unseen scripts. Null texts, texts with no letters, and all texts under a model
        with no languages get `und`, 0 and false. Ties go to the language that sorts first. Each text
        is classified as a whole, and duplicate rows are preserved.
        """
        return documents.withColumns(self._predictions(documents.sparkSession))

    def keep(
        self, documents: DataFrame, min_score: float, languages: Sequence[str] = ()
    ) -> DataFrame:
        """Filter to recognised rows that score at least `min_score` for one of `languages` (any if empty)."""
        predictions = self._predictions(documents.sparkSession)
        is_target_language = predictions["lang_pred"].isin(
            list(languages or self.languages)
        )
        return documents.filter(
            is_target_language
            & predictions["recognised"]
            & (predictions["score"] >= min_score)
        )

    def identify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's most likely language, its probability, and whether it beats a uniform baseline."""
        buckets, offsets = self.grams.of(texts)
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        recognised = np.zeros(len(texts), bool)
        non_empty = np.flatnonzero(np.diff(offsets))
        if self.languages and len(non_empty):
            log_likelihoods = [
                np.add.reduceat(row.take(buckets), offsets[non_empty])
                for row in self.log_probabilities
            ]
            # Every character is counted in n-grams of each length, so scale down to avoid overconfidence.
            logits = (
                np.stack(log_likelihoods, axis=1) / self.grams.longest + self.log_priors
            )
            predictions[non_empty] = np.array(self.languages, object)[
                logits.argmax(axis=1)
            ]
            scores[non_empty] = 1 / np.exp(
                logits - logits.max(axis=1, keepdims=True)
            ).sum(axis=1)
            uniform_baseline = np.diff(offsets)[non_empty] * -np.log(
                1 << self.grams.bucket_bits
            )
            recognised[non_empty] = np.max(log_likelihoods, axis=0) > uniform_baseline
        return predictions, scores, recognised

    def _predictions(self, spark: SparkSession) -> dict[str, Column]:
        broadcast_model = spark.sparkContext.broadcast(self)
        schema = "lang_pred string, score double, recognised boolean"
        return arrow_udf_columns(
            spark,
            lambda texts: broadcast_model.value.identify(texts),
            schema,
            sanitize_text(),
        )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], grams: CharNgramHasher, languages: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield the nonzero cells of one partition's language-by-bucket count matrix."""
    counts = np.zeros((len(languages), 1 << grams.bucket_bits), np.int64)
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            row = counts[languages.index(language.as_py())]
            for chunk in iter_chunks(texts):
                row += np.bincount(grams.of(texts[chunk])[0], minlength=len(row))
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "count": counts.ravel()[cells]})


@cache
def _is_letter_by_code_point() -> np.ndarray:
    return np.char.isalpha(all_unicode_characters())
