"""Encode a corpus to byte-level BPE token IDs and decode it, without a shuffle."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloft.llm.arrays import to_list_array
from ledgerloft.llm.bpe import ID_BYTES, Tokenizer
from ledgerloft.llm.documents import sanitize_text
from ledgerloft.llm.workers import with_arrow_udf_columns

ENCODED_SCHEMA = "token_ids array<int>, n_tokens long, packed_ids binary"
DECODED_SCHEMA = "decoded binary"


def encode(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `packed_ids` (the IDs as little-endian 32-bit integers).

    Texts are never truncated. Null and empty texts have zero tokens. Special-token strings are
    encoded as ordinary text. Duplicate rows are preserved.
    """
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(tokenizer)
    return with_arrow_udf_columns(
        documents,
        lambda texts: _encode_batch(texts, tokenizer_bc.value),
        ENCODED_SCHEMA,
        sanitize_text(),
    )


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode `token_ids` into `decoded`, which is null if the list is null or has a null or unknown ID.

    The output is binary because a slice of token IDs may end inside a multi-byte character.
    """
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(tokenizer)
    return with_arrow_udf_columns(
        df,
        lambda id_lists: [_decode_batch(id_lists, tokenizer_bc.value)],
        DECODED_SCHEMA,
        F.col("token_ids"),
    )


def round_trip(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add the `encode` and `decode` columns in a single UDF, plus `ids_sha256` and `decoded_sha256`."""
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_and_decode(texts: pa.Array) -> list:
        encoded = _encode_batch(texts, tokenizer_bc.value)
        return [*encoded, _decode_batch(encoded[0], tokenizer_bc.value)]

    digests = {
        "ids_sha256": F.sha2("packed_ids", 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    df = with_arrow_udf_columns(
        documents,
        encode_and_decode,
        f"{ENCODED_SCHEMA}, {DECODED_SCHEMA}",
        sanitize_text(),
    )
    return df.withColumns(digests)


def _encode_batch(
    texts: pa.Array, tokenizer: Tokenizer
) -> tuple[pa.ListArray, np.ndarray, list[bytes]]:
    packed_ids = [tokenizer.encode(text) for text in texts.to_pylist()]
    counts = np.fromiter(map(len, packed_ids), np.int64, len(packed_ids)) // ID_BYTES
    return (
        to_list_array(np.frombuffer(b"".join(packed_ids), "<i4"), counts),
        counts,
        packed_ids,
    )


def _decode_batch(id_lists: pa.ListArray, tokenizer: Tokenizer) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    tokens = tokenizer.spellings.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(tokenizer.spellings)))
    )
    decoded = pc.binary_join(
        to_list_array(tokens, id_lists.value_lengths().fill_null(0).to_numpy()), b""
    )
    return pc.if_else(id_lists.is_valid(), decoded, None)
