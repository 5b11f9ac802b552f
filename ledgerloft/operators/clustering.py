"""K-means clustering whose result can be verified from the output DataFrame alone."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloft.functions.names import quoted
from ledgerloft.session import get_shuffle_partitions
from ledgerloft.sources.folders import materialize

# Refinement converges when at most this fraction of rows is closer to another cluster's mean.
CONVERGENCE_TOLERANCE = 0.005

_POINTS_PER_TASK = 10_000


def with_clusters(
    rows: DataFrame, columns: Sequence[str], count: int, seed: int = 42
) -> DataFrame:
    """Add a zero-based `cluster` ID and each row's `squared_distance` to its cluster mean.

    The feature columns must contain finite numbers. All `count` clusters are non-empty if there
    are enough distinct points.
    """
    points = materialize(rows.groupBy(*columns).agg(F.count("*").alias("_weight")))
    num_points = points.count()
    if num_points <= count or count == 1:
        centres = [
            list(point)
            for point in points.select(*columns).orderBy(*columns).take(count)
        ]
    else:
        centres = _fit_centres(points, columns, count, seed, num_points)
    if not centres:
        return rows.withColumns({"cluster": F.lit(0), "squared_distance": F.lit(0.0)})
    centres, means = _refine_centres(points, columns, centres, min(count, num_points))
    clustered_df = rows.withColumn(
        "cluster", _nearest_cluster(_squared_distances(columns, centres))
    )
    return clustered_df.withColumn(
        "squared_distance", F.get(_squared_distances(columns, means), "cluster")
    )


def _fit_centres(
    points: DataFrame, columns: Sequence[str], count: int, seed: int, num_points: int
) -> list[list[float]]:
    """Fit MLlib k-means and return the sorted cluster centres.

    Points are partitioned and sorted by value so that random initialization is reproducible.
    """
    num_partitions = min(
        num_points // _POINTS_PER_TASK + 1, get_shuffle_partitions(points.sparkSession)
    )
    partitioned_df = points.repartition(num_partitions, *columns).sortWithinPartitions(
        *columns
    )
    features_df = partitioned_df.select(
        array_to_vector(F.array(*columns)).alias("features"), "_weight"
    )
    model = KMeans(k=count, weightCol="_weight", seed=seed, maxIter=100, tol=1e-3).fit(
        features_df
    )
    return sorted(centre.tolist() for centre in model.clusterCenters())


def _refine_centres(
    points: DataFrame, columns: Sequence[str], centres: list[list[float]], count: int
) -> tuple[list[list[float]], list[list[float]]]:
    """Run Lloyd iterations until convergence, reinitializing empty clusters.

    Returns the centres used to assign rows and the means of the resulting clusters.
    """
    weight = F.col("_weight")
    weighted_mean_exprs = [
        F.sum(weight * F.col(name)) / F.sum(weight) for name in columns
    ]
    while True:
        assigned_df = points.withColumn(
            "_cluster", _nearest_cluster(_squared_distances(columns, centres))
        )
        means = [
            mean
            for _, *mean in sorted(
                assigned_df.groupBy("_cluster").agg(*weighted_mean_exprs).collect()
            )
        ]
        distances = _squared_distances(columns, means)
        if len(means) < count:
            farthest_first_df = points.orderBy(
                F.array_min(distances).desc(), *columns
            ).select(*columns)
            new_centres = [*means, list(farthest_first_df.first())]
            if new_centres == centres:
                return means, means
            centres = new_centres
            continue
        is_misassigned = F.array_min(distances) < F.get(distances, "_cluster")
        (misassigned_fraction,) = assigned_df.agg(
            F.sum(F.when(is_misassigned, weight).otherwise(0)) / F.sum(weight)
        ).first()
        if misassigned_fraction <= CONVERGENCE_TOLERANCE:
            return centres, means
        centres = means


def _squared_distances(columns: Sequence[str], centres: list[list[float]]) -> Column:
    def squared_distance(centre: list[float]) -> Column:
        pairs = zip(columns, centre, strict=True)
        return F.expr(
            " + ".join(
                f"pow({quoted(name)} - double('{value}'), 2)" for name, value in pairs
            )
        )

    return F.array(*map(squared_distance, centres))


def _nearest_cluster(distances: Column) -> Column:
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
