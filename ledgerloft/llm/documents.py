"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether a document belongs to the given fold, based only on a hash of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold


def labelled_texts(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> tuple[DataFrame, int]:
    """Return `doc_id`, `text` and `label` for at most `max_rows` labels, and the number of labels sampled.

    `labels` has `doc_id` and a `label` of 0 or 1; invalid and duplicate rows are dropped. Sampling
    uses a hash of the id, so it does not depend on row order or partitioning.
    """
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).dropna()
    valid_labels = valid_labels.filter(F.col("label").isin(0, 1)).distinct()
    n_labels = valid_labels.count()
    if n_labels > max_rows:
        bucket = F.pmod(F.xxhash64("doc_id"), F.lit(n_labels))
        valid_labels = (
            valid_labels.filter(bucket < 2 * max_rows)
            .orderBy(bucket, "doc_id", "label")
            .limit(max_rows)
        )
    texts = documents.select("doc_id", sanitize_text().alias("text"))
    return texts.join(F.broadcast(valid_labels), "doc_id"), min(n_labels, max_rows)
