"""Corpus pipeline: quality and language filtering, deduplication, decontamination and tokenization.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. `sf_dir`
contains `documents`, used to train the two classifiers, their `labels`, and the `benchmark`. The
filtering stages return rows of `docs` unchanged, including any extra columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from ledgerloft.llm import tokens
from ledgerloft.llm.bpe import Tokenizer
from ledgerloft.llm.decontamination import drop_contaminated
from ledgerloft.llm.jaccard import drop_near_duplicates
from ledgerloft.llm.language import LanguageIdentifier
from ledgerloft.llm.quality import QualityClassifier
from ledgerloft.llm.queries import MIN_QUALITY, read_documents, training_labels
from ledgerloft.llm.shingles import Similarity
from ledgerloft.operators.skew import repartition_if_small
from ledgerloft.reporting import log_message
from ledgerloft.session import build_session
from ledgerloft.sources.datasets import read_dataset
from ledgerloft.sources.folders import new_step_folder, short_lived_steps

MIN_LANGUAGE_SCORE = 0.5
NEAR_DUPLICATES = Similarity(shingle_words=5, min_percent=80)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = training_labels(spark, sf_dir, "quality")
    classifier = QualityClassifier.fit(read_documents(spark, sf_dir), labels)
    return classifier.keep(docs, MIN_QUALITY)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters, an unsupported script, or a low-confidence language prediction."""
    identifier = LanguageIdentifier.fit(read_documents(spark, sf_dir))
    return identifier.keep(docs, MIN_LANGUAGE_SCORE)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs, NEAR_DUPLICATES)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_dataset(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with SHA-256 digests of the ids and the decoded bytes."""
    encoded_df = tokens.round_trip(docs, Tokenizer.load())
    return encoded_df.select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "token_ids"
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("byte_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, writing each result to shared storage and reading it back.

    A stage's intermediate data is deleted before the next stage starts.
    """
    docs = read_dataset(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        stage_path = new_step_folder(spark)
        with short_lived_steps():
            stage(spark, repartition_if_small(docs, "doc_id"), sf_dir).write.mode(
                "append"
            ).parquet(stage_path)
        docs = spark.read.parquet(stage_path)
        log_message("%s left %d documents", stage_name, docs.count())
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and encode a text corpus."
    )
    parser.add_argument(
        "data", help="the folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
