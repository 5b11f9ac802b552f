"""Predefined corpus queries over a data directory containing `documents`, `labels` and `benchmark`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloft.llm import tokens
from ledgerloft.llm.bpe import Tokenizer
from ledgerloft.llm.decontamination import contamination
from ledgerloft.llm.documents import in_fold
from ledgerloft.llm.jaccard import JaccardJoin
from ledgerloft.llm.language import LanguageIdentifier
from ledgerloft.llm.quality import QualityClassifier
from ledgerloft.llm.repetition import apply_rules
from ledgerloft.llm.shingles import Similarity
from ledgerloft.llm.toxicity import ToxicityClassifier
from ledgerloft.operators.skew import repartition_if_small
from ledgerloft.sources.datasets import read_dataset

MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5
# (number of folds, index of the fold held out from training)
LABEL_HOLDOUT = (5, 0)
LANGUAGE_HOLDOUT = (3, 1)
NEAR_DUPLICATE_SIMILARITY = Similarity(shingle_words=3, min_percent=90)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, its predicted class, and whether its label was held out."""
    documents = read_documents(spark, data_dir)
    classifier = QualityClassifier.fit(
        documents, training_labels(spark, data_dir, "quality")
    )
    return _predictions(classifier.score(documents), MIN_QUALITY)


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics, and whether it passes the rules."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = apply_rules(read_documents(spark, data_dir))
    return evaluated.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "longest_repeat",
        "covered_chars"
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    round_trips = tokens.round_trip(read_documents(spark, data_dir), Tokenizer.load())
    return round_trips.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and identify the matching item."""
    return contamination(
        read_documents(spark, data_dir), read_dataset(spark, data_dir, "benchmark")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, at 90% Jaccard similarity on three-word shingles."""
    return JaccardJoin.of(
        read_documents(spark, data_dir), NEAR_DUPLICATE_SIMILARITY
    ).components()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, its predicted class, and whether its label was held out."""
    documents = read_documents(spark, data_dir)
    classifier = ToxicityClassifier.fit(
        documents, training_labels(spark, data_dir, "toxic")
    )
    return _predictions(classifier.score(documents), MIN_TOXICITY)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, its score, and whether the document was held out."""
    documents = read_documents(spark, data_dir)
    held_out = in_fold(*LANGUAGE_HOLDOUT)
    predictions = LanguageIdentifier.fit(documents.filter(~held_out)).predict(documents)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` dataset, repartitioning by `doc_id` if it is small."""
    return repartition_if_small(read_dataset(spark, data_dir, "documents"), "doc_id")


def training_labels(spark: SparkSession, data_dir: str, label_column: str) -> DataFrame:
    """Read one column of `labels` as `label`, excluding the held-out fold."""
    labels = read_dataset(spark, data_dir, "labels").filter(~in_fold(*LABEL_HOLDOUT))
    return labels.select("doc_id", F.col(label_column).alias("label"))


def _predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", in_fold(*LABEL_HOLDOUT).alias("held_out"), "score", predicted
    )
