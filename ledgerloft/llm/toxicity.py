"""A toxicity classifier: sparse logistic regression over hashed word n-grams and skip-grams.

Features are binary and weights are non-negative, so a toxic phrase contributes equally in long and
short texts and cannot be diluted by benign padding. Hashes use all 64 bits because, in a small hash
space, every long text would collide with some toxic feature.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloft.llm.additive_model import sigmoid
from ledgerloft.llm.arrays import Words, distinct
from ledgerloft.llm.documents import labelled_texts, sanitize_text
from ledgerloft.llm.ftrl import FtrlSettings, prior_log_odds
from ledgerloft.llm.workers import iter_chunks, prepare_workers, with_arrow_udf_columns

SEPARATORS = r"[^\pL\pM\pN]+"
# Unigrams, bigrams, and skip-grams with a gap of one or two words.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 2), (0, 3))
# Word prefixes of this length are also features, to cover inflections not seen in training.
STEM_LETTERS = 5
# A feature is selected only if it occurs in at least this many toxic texts, and either occurs in no
# others or its toxic count exceeds chance by this many standard deviations. The rest are mostly noise.
MIN_TOXIC_TEXTS = 3
MIN_DEVIATIONS = 4
FILTER_BITS = 22


@dataclass(frozen=True)
class FeatureSet:
    """Sorted feature hashes. A feature's index is its position in the array."""

    hashes: np.ndarray

    def found_in(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the text and feature indices of all matches, deduplicated and sorted by text."""
        text_indices, hashes = hash_text_ngrams(texts)
        is_candidate = self._filter[hashes >> np.uint64(64 - FILTER_BITS)]
        text_indices = text_indices[is_candidate]
        hashes = hashes[is_candidate]
        stride = max(len(self.hashes), 1)
        feature_indices = np.searchsorted(self.hashes, hashes) % stride
        return np.divmod(
            distinct(
                (text_indices * stride + feature_indices)[
                    self.hashes[feature_indices] == hashes
                ]
            ),
            stride,
        )

    @cached_property
    def _filter(self) -> np.ndarray:
        """A bitmap of the hash prefixes in the set, which lets most n-grams skip the binary search."""
        bitmap = np.zeros(1 << FILTER_BITS, bool)
        bitmap[self.hashes >> np.uint64(64 - FILTER_BITS)] = True
        return bitmap


@dataclass(frozen=True)
class ToxicityClassifier:
    """A sparse model holding the features and weights that remain nonzero after L1 regularization."""

    features: FeatureSet
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_training_rows: int = 60_000,
        shard_rows: int = 10_000,
        max_weights: int = 1 << 18,
        ftrl: FtrlSettings = FtrlSettings(),
    ) -> "ToxicityClassifier":
        """Train on the documents that `labels` (`doc_id`, `label`) marks as toxic (1) or non-toxic (0).

        At most `max_training_rows` labels are used. Executors fit one model per shard of about
        `shard_rows` examples, and the models are averaged. If L1 regularization leaves more than
        `max_weights` weights, only the largest are kept, which bounds the broadcast size (16 bytes
        per weight). Null labels are ignored, and duplicate IDs use the lexicographically smallest
        text. With no training examples, every score is 0.1.
        """
        prepare_workers(documents.sparkSession)
        examples, n_examples = labelled_texts(documents, labels, max_training_rows)
        shard_id = F.pmod(F.hash("doc_id"), F.lit(max(-(-n_examples // shard_rows), 1)))
        examples = examples.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
        shards = examples.withColumn("shard", shard_id).groupBy("shard")
        shard_weights = shards.applyInArrow(
            lambda shard: _fit_shard(shard, ftrl), "hash long, weight double"
        )
        weight_sums = shard_weights.groupBy("hash").agg(
            F.sum("weight").alias("weight"), F.count("*").alias("shards")
        )
        top_weights = weight_sums.orderBy(
            F.col("hash").isNotNull(), F.desc("weight"), "hash"
        ).limit(max_weights + 1)
        return cls._averaged(top_weights.toArrow())

    def score(self, documents: DataFrame) -> DataFrame:
        """Add `score`, the probability that the full text is toxic. Null and empty texts score lowest."""
        model_bc = documents.sparkSession.sparkContext.broadcast(self)

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            return [model_bc.value.probabilities(texts)]

        return with_arrow_udf_columns(
            documents, score_batch, "score double", sanitize_text()
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity probability of each text."""
        text_indices, feature_indices = self.features.found_in(texts)
        return sigmoid(
            self.intercept
            + np.bincount(text_indices, self.weights[feature_indices], len(texts))
        )

    @classmethod
    def _averaged(cls, weight_sums: pa.Table) -> "ToxicityClassifier":
        """Build the averaged model from weights summed across shards. A null hash marks the intercept."""
        default_intercept = {"weight": prior_log_odds(np.empty(0)), "shards": 1}
        (intercept,) = weight_sums.filter(
            weight_sums["hash"].is_null()
        ).to_pylist() or [default_intercept]
        weight_sums = weight_sums.drop_null()
        hashes = weight_sums["hash"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        weights = weight_sums["weight"].to_numpy()[order] / intercept["shards"]
        return cls(
            FeatureSet(hashes[order]),
            weights,
            intercept["weight"] / intercept["shards"],
        )


def hash_text_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every feature occurrence, ignoring case and punctuation."""
    words = Words.of(pc.split_pattern_regex(pc.utf8_lower(texts), SEPARATORS))
    stem_vocabulary = pc.utf8_replace_slice(words.vocabulary, STEM_LETTERS, 2**31, "-")
    stems = Words(stem_vocabulary, words.codes, words.owners, words.n_texts)
    is_truncated = words.lengths > STEM_LETTERS
    ngrams = [
        (stems.owners[is_truncated], stems.hashes[is_truncated]),
        *map(words.grams, NGRAM_OFFSETS),
    ]
    text_indices, hashes = zip(*ngrams, strict=True)
    return np.concatenate(text_indices), np.concatenate(hashes)


def _fit_shard(examples: pa.Table, ftrl: FtrlSettings) -> pa.Table:
    examples = examples.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    texts = examples["text"].combine_chunks()
    labels = examples["label"].to_numpy()
    features = _recurring_features(texts.filter(labels == 1))
    feature_rows = []
    for chunk in iter_chunks(texts):
        text_indices, feature_indices = features.found_in(texts[chunk])
        feature_rows += np.split(
            feature_indices,
            np.searchsorted(text_indices, np.arange(1, chunk.stop - chunk.start)),
        )
    is_selected = _is_informative(feature_rows, labels, len(features.hashes))
    weights, intercept = ftrl.fit(
        [row[is_selected[row]] for row in feature_rows], labels, len(is_selected)
    )
    nonzero_indices = np.flatnonzero(weights)
    hashes = pa.array(
        [None, *features.hashes[nonzero_indices].view(np.int64).tolist()], pa.int64()
    )
    return pa.table(
        {"hash": hashes, "weight": np.append(intercept, weights[nonzero_indices])}
    )


def _recurring_features(toxic_texts: pa.Array) -> FeatureSet:
    hashes = np.concatenate(
        [hash_text_ngrams(toxic_texts[chunk])[1] for chunk in iter_chunks(toxic_texts)]
    )
    hashes, counts = np.unique(hashes, return_counts=True)
    return FeatureSet(hashes[counts >= MIN_TOXIC_TEXTS])


def _is_informative(
    feature_rows: list[np.ndarray], labels: np.ndarray, n_features: int
) -> np.ndarray:
    clean_counts, toxic_counts = counts = np.zeros((2, n_features))
    for row, label in zip(feature_rows, labels, strict=True):
        counts[label, row] += 1
    expected = (clean_counts + toxic_counts) * labels.mean()
    is_significant = toxic_counts - expected >= MIN_DEVIATIONS * np.sqrt(
        expected * (1 - labels.mean())
    )
    return (toxic_counts >= MIN_TOXIC_TEXTS) & ((clean_counts == 0) | is_significant)
