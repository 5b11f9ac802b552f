"""Near-duplicate detection using an exact Jaccard self-join on word shingles and connected components.

Identical shingle sets are deduplicated first. The rest go through a grouped prefix join, and each
candidate pair is verified against the full texts.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloft.llm import prefix_groups, shingles
from ledgerloft.llm.components import connected_components
from ledgerloft.llm.documents import sanitize_text
from ledgerloft.llm.shingles import Similarity
from ledgerloft.operators.matching import filter_by_keys
from ledgerloft.operators.skew import join_lookup
from ledgerloft.sources.folders import materialize


@dataclass(frozen=True)
class JaccardJoin:
    """A corpus prepared for a Jaccard self-join.

    Null texts, blank texts and rows with a null id never match. Rows that share an id count as one
    document, which matches if any of its texts does. The similarity threshold is inclusive.
    `copies` maps each duplicate `doc_id` to `original`, the smallest id with the same shingle set.
    """

    similarity: Similarity
    texts: DataFrame
    signatures: DataFrame
    copies: DataFrame
    sets: DataFrame

    @classmethod
    def of(
        cls, documents: DataFrame, similarity: Similarity = Similarity()
    ) -> "JaccardJoin":
        """Prepare the join in two passes over the texts: rank the shingles, then extract the prefixes."""
        texts = documents.select("doc_id", sanitize_text().alias("text"))
        signatures = materialize(shingles.signatures(texts, similarity))
        valid = signatures.filter((F.col("size") > 0) & F.col("doc_id").isNotNull())
        canonical_ids = valid.groupBy("fingerprint").agg(
            F.min("doc_id").alias("original"), F.count("*").alias("n")
        )
        canonical_ids = materialize(canonical_ids.filter(F.col("n") > 1))
        duplicates = valid.join(canonical_ids, "fingerprint").filter(
            F.col("doc_id") != F.col("original")
        )
        duplicates = materialize(duplicates.select("doc_id", "fingerprint", "original"))
        deduplicated = filter_by_keys(
            valid, duplicates, ["doc_id", "fingerprint"], keep=False
        )
        sets = prefix_groups.candidate_sets(deduplicated, similarity)
        return cls(similarity, texts, signatures, duplicates.drop("fingerprint"), sets)

    def links(self) -> DataFrame:
        """Return all matching pairs `a` < `b` of distinct sets, each identified by its smallest id.

        The output can be quadratic in the size of a near-duplicate cluster. `components` avoids this.
        """
        return self._links_across(self.sets)

    def components(self) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `component_id` (the component's smallest id) for each row.

        Each set is first compared with a few hubs. The full join then skips pairs that are already
        connected, since they cannot change the components.
        """
        hub_pairs = materialize(prefix_groups.hub_pairs(self.sets, self.similarity))
        texts = materialize(
            self._texts_of(hub_pairs.unpivot([], ["a", "b"], "end", "doc_id"))
        )
        hub_components = connected_components(self._verified(hub_pairs, texts))
        labelled = self.sets.drop("component").join(
            hub_components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        cross_component_edges = self._links_across(materialize(labelled))
        components = connected_components(
            cross_component_edges.union(hub_components).union(self.copies)
        )
        return self.signatures.join(
            components, F.col("doc_id") == F.col("node"), "left"
        ).select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("component", "doc_id").alias("component_id"),
        )

    def _links_across(self, sets: DataFrame) -> DataFrame:
        """Return all matching pairs of sets not already known to share a `component`."""
        pairs, members = prefix_groups.group_pairs(sets, self.similarity)
        texts = materialize(
            shingles.with_parities(self._texts_of(members), self.similarity)
        )
        members = materialize(members.join(texts.drop("text"), "doc_id"))
        candidates = materialize(
            prefix_groups.member_pairs(pairs, members, self.similarity)
        )
        return self._verified(candidates, texts.select("doc_id", "text"))

    def _texts_of(self, ids: DataFrame) -> DataFrame:
        return filter_by_keys(self.texts, ids, ["doc_id"]).distinct()

    def _verified(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the pairs whose full texts meet the similarity threshold.

        Adaptive query execution detects skew by size in bytes, so it would miss a hot key in id-only rows.
        The first join therefore handles skew explicitly; by the second, every row already includes a text.
        """
        pairs = join_lookup(pairs, texts.toDF("a", "a_text"), ["a"], "inner")
        pairs = pairs.join(texts.toDF("b", "b_text"), "b")
        return shingles.where_linked(pairs, "a_text", "b_text", self.similarity).select(
            "a", "b"
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one full row per component: the one with the smallest id, breaking ties by lowest text.

    Rows with no words or a null id belong to no component and are always kept.
    """
    components = JaccardJoin.of(documents, similarity).components()
    id_counts = components.groupBy(
        "doc_id", (F.col("doc_id") == F.col("component_id")).alias("stays")
    ).count()
    duplicate_ids = materialize(
        id_counts.filter(~F.col("stays") | (F.col("count") > 1))
    )
    tied_rows = filter_by_keys(documents, duplicate_ids.filter("stays"), ["doc_id"])
    deduplicated = (
        tied_rows.groupBy("doc_id")
        .agg(F.min_by(F.struct("*"), sanitize_text()).alias("row"))
        .select("row.*")
    )
    return filter_by_keys(documents, duplicate_ids, ["doc_id"], keep=False).union(
        deduplicated
    )
