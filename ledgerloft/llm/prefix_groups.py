"""Candidate generation for a Jaccard join by grouped prefix filtering (Bouros, Ge and Mamoulis, VLDB 2012).

Sets with the same size and prefix form a group, and every filter runs once per pair of groups.
Shingles that appear in only one prefix are dropped first, since they cannot produce a candidate.
As a result, near duplicates that differ only in unique edits fall into the same few groups.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloft.llm.components import distinct_links
from ledgerloft.llm.shingles import Similarity, passes_parity_filter
from ledgerloft.sources.folders import materialize

MAX_HUBS = 4
TILE_SIZE = 1_000
_GROUP_COLUMNS = ("size", "suffix_length", "prefix", "support", "component")


def candidate_sets(signatures: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the sets with enough shared prefix shingles, keeping the `position` and `shingle` of each.

    `support` sums the number of prefixes containing each shared shingle, so it is highest for the most
    central set in a cluster. `component` is null because no matches are known yet.
    """
    shingles = signatures.select(F.explode("prefix").alias("shingle"))
    shared_shingles = materialize(
        shingles.groupBy("shingle").count().filter(F.col("count") > 1)
    )
    keys = ["doc_id", "size", "suffix_length"]
    prefix = F.sort_array(F.collect_set(F.struct("position", "shingle")))
    sets = (
        signatures.select(*keys, F.posexplode("prefix").alias("position", "shingle"))
        .join(shared_shingles, "shingle")
        .groupBy(*keys)
        .agg(prefix.alias("prefix"), F.sum("count").alias("support"))
        .filter(similarity.meets_enough(F.size("prefix").cast("long"), F.col("size")))
    )
    return materialize(sets).withColumn(
        "component", F.lit(None).cast(sets.schema["doc_id"].dataType)
    )


def hub_pairs(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Pair each set `a` with a few likely matches `b`, connecting most near duplicates in linear time.

    A shingle's hub is the highest-support group that contains it. Each set is paired with the leader
    of its own group and of each hub that covers a large enough share of its prefix.
    """
    postings = _postings(_groups(sets))
    posting = F.struct("support", "leader", "position", "size")
    hubs = materialize(postings.groupBy("shingle").agg(F.max(posting).alias("hub")))
    size, hub = F.col("size"), F.col("hub")
    selected_hubs = (
        postings.join(hubs, "shingle")
        .withColumn("hub", F.explode(F.array_distinct(F.array(hub, posting))))
        .groupBy(
            "group",
            (size - F.col("suffix_length")).alias("prefix_length"),
            hub["leader"].alias("b"),
        )
        .agg(
            F.count("*").alias("votes"),
            F.bool_or(
                _passes_length_and_position_filter(posting, hub, similarity)
            ).alias("may_link"),
        )
        .filter(
            F.col("may_link") & (F.col("votes") * MAX_HUBS >= F.col("prefix_length"))
        )
    )
    return distinct_links(
        selected_hubs.join(_members(sets), "group").withColumnRenamed("doc_id", "a")
    )


def group_pairs(sets: DataFrame, similarity: Similarity) -> tuple[DataFrame, DataFrame]:
    """Return the candidate group pairs and the members of those groups.

    Groups already known to be in the same `component` are not paired.
    """
    groups = _groups(sets)
    pairs = _candidate_group_pairs(_postings(groups), similarity)
    n_tiles = F.ceil(F.col("members") / TILE_SIZE).alias("tiles")
    group_info = F.struct(
        "size", "suffix_length", F.col("prefix.shingle").alias("shingles"), n_tiles
    )
    for side, join_key in (("x", "x_group"), ("y", "y_group")):
        pairs = pairs.join(
            groups.select(F.col("group").alias(join_key), group_info.alias(side)),
            join_key,
        )
    # Upper bound: beyond the prefix overlap, only the suffix of the set whose prefix ends first can add overlap.
    prefix_overlap = F.size(F.array_intersect("x.shingles", "y.shingles"))
    max_overlap = prefix_overlap + F.greatest("x.suffix_length", "y.suffix_length")
    pairs = pairs.filter(
        similarity.suffices(max_overlap, F.col("x.size"), F.col("y.size"))
    )
    pairs = materialize(pairs.select("x_group", "y_group", "y.tiles"))
    paired_groups = groups.join(
        pairs.unpivot([], ["x_group", "y_group"], "side", "group"), "group", "left_semi"
    )
    return pairs, materialize(
        _members(sets).join(paired_groups.select("group", n_tiles), "group")
    )


def member_pairs(
    pairs: DataFrame, members: DataFrame, similarity: Similarity
) -> DataFrame:
    """Expand group pairs into member pairs `a` < `b` that pass the parity filter.

    Members of large groups are salted across tiles to avoid join skew.
    """
    member = F.struct("doc_id", "size", "parities")
    left = members.select(F.col("group").alias("x_group"), member.alias("x"))
    salt = F.pmod(F.xxhash64("doc_id"), "tiles").alias("tile")
    right = members.select(F.col("group").alias("y_group"), salt, member.alias("y"))
    return distinct_links(
        pairs.join(left, "x_group")
        .withColumn("tile", _explode_tiles())
        .join(right, ["y_group", "tile"])
        .filter(passes_parity_filter(F.col("x"), F.col("y"), similarity))
        .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
    )


def _groups(sets: DataFrame) -> DataFrame:
    groups = sets.groupBy(*_GROUP_COLUMNS).agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("members")
    )
    return materialize(groups.withColumn("group", F.xxhash64(*_GROUP_COLUMNS)))


def _members(sets: DataFrame) -> DataFrame:
    return sets.select("doc_id", F.xxhash64(*_GROUP_COLUMNS).alias("group"))


def _explode_tiles() -> Column:
    return F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))


def _postings(groups: DataFrame) -> DataFrame:
    return groups.select("*", F.inline("prefix")).drop("prefix")


def _passes_length_and_position_filter(
    x: Column, y: Column, similarity: Similarity
) -> Column:
    """Check whether enough shingles remain from the first shared one onward to meet the threshold."""
    max_overlap = F.least(x["size"] - x["position"], y["size"] - y["position"])
    return similarity.suffices(max_overlap, x["size"], y["size"])


def _candidate_group_pairs(postings: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the (`x_group`, `y_group`) pairs that share a shingle and are not yet connected.

    Only groups outside the component of the shingle's hub probe the index, so an already connected
    cluster adds no work. Groups that share a frequent shingle are salted across tiles.
    """
    shingle_stats = postings.groupBy("shingle").agg(
        F.max_by("component", "support").alias("settled"),
        F.ceil(F.count("*") / TILE_SIZE).alias("tiles"),
    )
    postings = postings.join(materialize(shingle_stats), "shingle")
    posting = F.struct("group", "size", "position", "component", "members")
    probe_side = postings.filter(
        _not_same_component(F.col("component"), F.col("settled"))
    )
    probe_side = probe_side.select(
        "shingle", _explode_tiles().alias("tile"), posting.alias("x")
    )
    index_side = postings.select(
        "shingle", F.pmod("group", "tiles").alias("tile"), posting.alias("y")
    )
    x, y = F.col("x"), F.col("y")
    return (
        probe_side.join(index_side, ["shingle", "tile"])
        .filter(
            _not_same_component(x["component"], y["component"])
            & _passes_length_and_position_filter(x, y, similarity)
        )
        .filter((x["group"] != y["group"]) | (x["members"] > 1))
        .select(F.least("x.group", "y.group"), F.greatest("x.group", "y.group"))
        .toDF("x_group", "y_group")
        .distinct()
    )


def _not_same_component(component: Column, other: Column) -> Column:
    return F.coalesce(component != other, F.lit(True))
