"""Connected components by repeated contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each step relabels every node with its lowest-ordered neighbour, including itself, and drops the
resulting self-loops. Label selection is an aggregation and relabelling is a plain join, so skew from
high-degree nodes is handled by partial aggregation and adaptive query execution. Every step is
materialized to the shared folder, and nothing is collected to the driver.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloft.sources.folders import materialize

# Shallow graphs converge within this many steps. Long chains contract slowly in id order, so
# later steps use random orderings, which need a logarithmic number of steps for any graph.
STEPS_IN_ID_ORDER = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in the (`a`, `b`) edge list with its smallest reachable node as `component`.

    Edges are undirected. Duplicates, self-loops and edges with a null endpoint are ignored.
    """
    steps = []
    edges = materialize(distinct_links(edges))
    while not steps or not edges.isEmpty():
        steps.append(materialize(_first_neighbours(edges, len(steps))))
        edges = materialize(
            distinct_links(
                _relabel_nodes(_relabel_nodes(edges, "a", steps[-1]), "b", steps[-1])
            )
        )
    labels = steps[-1]
    for step in reversed(steps[:-1]):
        labels = _relabel_nodes(step, "component", labels)
    if len(steps) > STEPS_IN_ID_ORDER:
        labels = materialize(labels)
        min_nodes = (
            labels.groupBy("component").agg(F.min("node")).toDF("node", "component")
        )
        labels = _relabel_nodes(labels, "component", materialize(min_nodes))
    return materialize(labels) if len(steps) > 1 else labels


def distinct_links(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate edges, ordering the endpoints so that `a` < `b`."""
    ordered = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    return edges.filter(F.col("a") != F.col("b")).select(*ordered).distinct()


def _first_neighbours(edges: DataFrame, step: int) -> DataFrame:
    """Pick each node's new label. Each random ordering lasts two steps, as a star needs two to collapse."""

    def sort_key(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(endpoint, F.lit(step // 2)).alias("lot"),
            F.col(endpoint).alias("name"),
        )

    label = (
        F.min("a")
        if step < STEPS_IN_ID_ORDER
        else F.min(F.least(sort_key("a"), sort_key("b")))["name"]
    )
    endpoints = edges.withColumn("node", F.explode(F.array("a", "b")))
    return endpoints.groupBy("node").agg(label.alias("component"))


def _relabel_nodes(rows: DataFrame, column: str, names: DataFrame) -> DataFrame:
    names = names.select(
        F.col("node").alias(column), F.col("component").alias("new_name")
    )
    relabelled = rows.join(names, column, "left").withColumn(
        column, F.coalesce("new_name", column)
    )
    return relabelled.select(*rows.columns)
