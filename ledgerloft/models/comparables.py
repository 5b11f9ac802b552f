"""Exact k-nearest-neighbour search over stored listings, without an all-pairs comparison.

Listings in one category (same type and flags) lie in a 2D plane of beds and rating. A hierarchy of
progressively finer grids partitions each plane, and each cell stores the bounding box of its listings.
The search descends the grids and prunes cells that cannot contain a request's neighbours. Each request
is therefore compared with few listings, even if it is an outlier or has an unseen category.
"""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloft.listings.training_set import training_set
from ledgerloft.models.price import PRICE_INPUTS, can_be_scored, request_inputs
from ledgerloft.operators.ordering import top_per_key
from ledgerloft.operators.skew import join_lookup, repartition_by_load
from ledgerloft.sources.folders import materialize

# Cell widths in standard deviations. In the first grid, the whole plane is one cell.
CELL_WIDTHS = (float("inf"), *[16 / 4**level for level in range(20)])
# Stop refining once the largest cell has at most this many listings per requested neighbour.
CELL_FILL = 16
POINTS_PER_TASK = 20_000


def comparable_listings(
    listings: DataFrame, requests: DataFrame, count: int = 5
) -> DataFrame:
    """Return the `count` nearest training listings for each request that can be priced.

    Distances are Euclidean, with each feature scaled by its standard deviation across the listings.
    Ties are broken by ascending listing ID.
    """
    training_df = materialize(training_set(listings))
    layout = PRICE_INPUTS.with_levels_of(training_df).with_scaling_of(training_df)
    point = layout.array()
    axes = range(len(layout.names))
    listing_points = top_per_key(
        training_df, layout.columns, [F.col("listing_id")], count, "rank"
    )
    listing_points = materialize(
        listing_points.select("listing_id", "final_price", point.alias("place"))
    )
    queries = (
        request_inputs(requests)
        .filter(can_be_scored())
        .select("request_id", point.alias("point"))
    )
    queries = materialize(queries.distinct())
    query_points = queries.select("point").distinct()
    query_points = materialize(
        query_points.withColumn("point_id", F.monotonically_increasing_id())
    )

    grids, listing_cells = _build_grids(listing_points, axes, CELL_FILL * count)
    candidates = _candidate_cells(query_points, grids, axes, count).join(
        listing_cells, "cell"
    )
    distance = _euclidean_norm(
        F.col("point")[axis] - F.col("place")[axis] for axis in axes
    )
    candidates = candidates.withColumn("feature_distance", distance)
    order = [F.col("feature_distance"), F.col("listing_id")]
    neighbour = F.struct(
        "comparable_rank", "listing_id", "feature_distance", "final_price"
    )
    nearest = top_per_key(
        candidates, "point_id", order, count, "comparable_rank"
    ).groupBy("point_id", "point")
    neighbour_lists = materialize(nearest.agg(F.collect_list(neighbour).alias("found")))
    return join_lookup(queries, neighbour_lists, ["point"], "inner").select(
        "request_id", F.inline("found")
    )


def _build_grids(
    listing_points: DataFrame, axes: range, max_per_cell: int
) -> tuple[list[DataFrame], DataFrame]:
    """Return each grid's non-empty cells, coarsest first, and the listings with their finest `cell`."""
    bounds = [
        F.array(*[agg_fn(F.col("place")[axis]) for axis in axes]).alias(name)
        for name, agg_fn in (("low", F.min), ("high", F.max))
    ]
    grids, cell = [], F.lit(0)
    for width in CELL_WIDTHS:
        parent_cell = cell
        cell = _cell_id(F.col("place"), width)
        cells = listing_points.groupBy(parent_cell.alias("cell"), cell.alias("subcell"))
        grids.append(materialize(cells.agg(F.count("*").alias("listings"), *bounds)))
        if grids[-1].filter(F.col("listings") > max_per_cell).isEmpty():
            break
    return grids, listing_points.withColumn("cell", cell)


def _candidate_cells(
    query_points: DataFrame, grids: list[DataFrame], axes: range, count: int
) -> DataFrame:
    """Pair each `point` with every `cell` in the finest grid that may contain one of its neighbours.

    The maximum distances to the closest bounding boxes give a radius guaranteed to contain `count`
    listings. Boxes whose minimum distance exceeds that radius are pruned. Rounding cannot drop a
    neighbour, since box and listing distances use the same floating-point operations.
    """
    point = F.col("point")
    low = F.col("low")
    high = F.col("high")
    offsets = [(point[axis] - low[axis], high[axis] - point[axis]) for axis in axes]
    distance_bounds = {
        "begins": _euclidean_norm(
            F.greatest(-to_low, -to_high, F.lit(0.0)) for to_low, to_high in offsets
        ),
        "ends": _euclidean_norm(
            F.greatest(to_low, to_high) for to_low, to_high in offsets
        ),
    }
    point_window = Window.partitionBy("point_id")
    running_count = F.sum("listings").over(point_window.orderBy("ends"))
    radius = F.min(F.when(F.col("held") >= count, F.col("ends"))).over(point_window)

    def prune_cells(pairs: DataFrame) -> DataFrame:
        with_bounds = (
            pairs.withColumns(distance_bounds)
            .withColumn("held", running_count)
            .withColumn("radius", radius)
        )
        within_radius = with_bounds.filter("radius IS NULL OR begins <= radius")
        return within_radius.select("point_id", "point", F.col("subcell").alias("cell"))

    query_points = repartition_by_load(
        query_points, query_points.count(), POINTS_PER_TASK, "point_id"
    )
    # The first grid is small enough to broadcast: one cell per category, at most six types with two flags each.
    candidates = prune_cells(query_points.crossJoin(F.broadcast(grids[0])))
    for grid in grids[1:]:
        candidates = prune_cells(candidates.join(grid, "cell"))
    return candidates


def _cell_id(place: Column, width: float) -> Column:
    category = F.slice(place, 3, F.size(place))
    return F.xxhash64(category, F.floor(place[0] / width), F.floor(place[1] / width))


def _euclidean_norm(deltas: Iterable[Column]) -> Column:
    return F.sqrt(reduce(operator.add, [delta * delta for delta in deltas]))
