"""Corpus test data and helpers. All texts are synthetic, including the corrupted and adversarial ones."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string"
LABELS_SCHEMA = "doc_id long, label int"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One  two",
    "12345 67 !!! ###",
    "no\xa0break\u2003spaces\x1c\x85stay\x00inside",
    "Ünïcödé İstanbul ΣΊΣΥΦΟΣ 漢字かな 🙂👨‍👩‍👧 e\u0301",
    "it's we're they'll'd 'S <|endoftext|>  \n\n  x \n",
    "line\nline\n \n \nline\r\n\nline",
    "a " * 3000,
    "x" * 30_000,
]
# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = (
    "score label count size prefix component node a b words seed position row wanted_id host verdict "
    "found page judged alias n_tokens n_words kept tokens place system frame"
).split()


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    """Generate random words of 2 to 7 letters."""
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of `words` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
    return words


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return create_df(spark, DOCUMENTS_SCHEMA, list(enumerate(texts)))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in `CLASHING_NAMES`."""
    return df.withColumns({name: F.lit("extra") for name in CLASHING_NAMES})


def reference_connected_components(edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
