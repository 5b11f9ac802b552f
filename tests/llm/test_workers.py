"""Tests that Arrow UDFs receive unsplit values in chunks of bounded byte size."""

import pyarrow.compute as pc

from ledgerloft.llm.workers import BATCH_BYTES, CHUNK_LENGTH, with_arrow_udf_columns


def test_chunks_are_bounded_and_text_larger_than_batch_is_not_split(spark):
    def compute_lengths_and_offsets(texts):
        lengths = pc.binary_length(texts).to_numpy()
        return [lengths, lengths.cumsum() - lengths]

    sizes_df = spark.range(3000, numPartitions=1).selectExpr(
        f"if(id = 1500, {3 * BATCH_BYTES}, id) AS size"
    )
    texts_df = sizes_df.selectExpr("size", "repeat('x', size) AS text")
    rows = (
        with_arrow_udf_columns(
            texts_df,
            compute_lengths_and_offsets,
            "seen long, before long",
            texts_df.text,
        )
        .drop("text")
        .collect()
    )
    assert len(rows) == 3000
    assert all(row.seen == row.size and row.before < CHUNK_LENGTH for row in rows)
