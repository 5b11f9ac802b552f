"""Incrementally update token counts after edits, such as redactions, without re-encoding full texts."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloft.llm.bpe import Tokenizer
from ledgerloft.llm.documents import sanitize_text
from ledgerloft.llm.token_tree import PieceCounter, TokenTree
from ledgerloft.llm.workers import with_arrow_udf_columns

TREE_SCHEMA = "struct<chars:array<int>,tokens:array<int>>"
EDITS_SCHEMA = "array<struct<start: long, length: long, text: string>>"


def count_tokens(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add `n_tokens` and `token_tree`, which can be stored with the text for use by `apply_edits`.

    Null and empty texts have zero tokens. Duplicate rows are preserved.
    """
    counter_bc = documents.sparkSession.sparkContext.broadcast(PieceCounter(tokenizer))

    def count_batch(texts: pa.Array) -> list:
        trees = [TokenTree.of(text, counter_bc.value) for text in texts.to_pylist()]
        return [[tree.n_tokens for tree in trees], list(map(vars, trees))]

    return with_arrow_udf_columns(
        documents,
        count_batch,
        f"n_tokens long, token_tree {TREE_SCHEMA}",
        sanitize_text(),
    )


def apply_edits(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Apply the `edits` column, updating `text`, `n_tokens` and the `token_tree` from `count_tokens`.

    An edit (see `EDITS_SCHEMA`) replaces `length` code points at the zero-based offset `start` with
    its `text`. Edits are applied in list order, each to the result of the previous one. Out-of-range
    positions are clamped to the text bounds. A null length or replacement text is treated as empty,
    and a null list, edit or start is a no-op. A null document text becomes an empty string.
    Duplicate rows are preserved.

    If the tree is missing, null or does not match the text length, it is rebuilt first in the same
    pass. Also adds `token_change`, the net change in token count, and `reencoded_chars`, the number
    of characters re-encoded because of the edits.
    """
    counter_bc = df.sparkSession.sparkContext.broadcast(PieceCounter(tokenizer))

    def edit_batch(texts: pa.Array, trees: pa.Array, edits: pa.Array) -> list:
        inputs = zip(
            texts.to_pylist(), _deserialize_trees(trees), edits.to_pylist(), strict=True
        )
        results = [_apply_document_edits(*row, counter_bc.value) for row in inputs]
        return [[result[field_index] for result in results] for field_index in range(5)]

    schema = f"text string, n_tokens long, token_tree {TREE_SCHEMA}, token_change long, reencoded_chars long"
    tree_col = (
        F.col("token_tree")
        if ("token_tree", TREE_SCHEMA) in df.dtypes
        else F.lit(None).cast(TREE_SCHEMA)
    )
    return with_arrow_udf_columns(
        df, edit_batch, schema, sanitize_text(), tree_col, F.col("edits")
    )


def _deserialize_trees(trees: pa.StructArray) -> list[TokenTree | None]:
    sums = zip(
        *(field.to_numpy(zero_copy_only=False) for field in trees.flatten()),
        strict=True,
    )
    return [
        None if chars is None else TokenTree(chars.tolist(), tokens.tolist())
        for chars, tokens in sums
    ]


def _apply_document_edits(
    text: str, tree: TokenTree | None, edits: list | None, counter: PieceCounter
) -> tuple:
    if tree is None or tree.n_chars != len(text):
        tree = TokenTree.of(text, counter)
    initial_tokens, reencoded_chars = tree.n_tokens, 0
    for edit in edits or ():
        if edit is None or edit["start"] is None:
            continue
        start = min(max(edit["start"], 0), len(text))
        n_removed = min(max(edit["length"] or 0, 0), len(text) - start)
        replacement = edit["text"] or ""
        text = text[:start] + replacement + text[start + n_removed :]
        reencoded_chars += tree.update(
            text, start, n_removed, len(replacement), counter
        )
    return (
        text,
        tree.n_tokens,
        vars(tree),
        tree.n_tokens - initial_tokens,
        reencoded_chars,
    )
