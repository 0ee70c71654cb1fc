"""Exact 2D k-nearest-neighbour search without a cross join.

Candidates are counted on progressively finer grids. For each point, cell counts and bounding boxes
are used to prune cells that cannot contain a nearest neighbour. Distances to individual candidates
are computed once the remaining cells are small. Dense clusters and outliers cost the same.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
)

from bondrecon.operators.skew import skew_join, repartition_for_fanout
from bondrecon.storage.scratch import materialize

POINT_COLUMNS = ["group", "x", "y"]

# Each grid level divides the cell width by 2 ** _STEP_BITS.
_STEP_BITS = 2


def find_nearest_neighbours(
    points: DataFrame, candidates: DataFrame, k: int, max_cell: int = 64
) -> DataFrame:
    """Return up to ``k`` nearest candidates in the same group for each distinct point.

    Both inputs need non-null ``group`` and bigint ``x`` and ``y``; candidates also need a unique
    ``id``. Uses Manhattan distance, with ties resolved by the smaller id. The result contains the
    point, the 1-based rank ``place`` and the candidate's other columns. ``max_cell`` is the number
    of candidates per cell at which refinement stops; it does not affect the result.
    """
    payload_columns = [name for name in candidates.columns if name not in POINT_COLUMNS]
    # Among candidates with identical coordinates, only the first k can be nearest neighbours.
    sites = materialize(
        _top_k_per_point(candidates, k, "id")
        .drop("place")
        .withColumnsRenamed({"x": "site_x", "y": "site_y"})
    )

    # Start with one cell per group and an unbounded search radius.
    cell = _cell(None)
    search_cells = repartition_for_fanout(
        points.select(*POINT_COLUMNS).distinct(), "x", "y"
    )
    search_cells = search_cells.withColumns(
        {"cell": cell, "reach": lit(None).cast("long")}
    )
    for shift in _choose_grid_shifts(sites, max_cell):
        search_cells = _refine_search_cells(
            search_cells, _summarise_cells(sites, cell, _cell(shift)), k
        )
        cell = _cell(shift)

    distance = F.abs(col("x") - col("site_x")) + F.abs(col("y") - col("site_y"))
    pairs = skew_join(search_cells, sites.withColumn("cell", cell), ["group", "cell"])
    nearest = _top_k_per_point(
        pairs.filter(_within_search_radius(distance)), k, distance, "id"
    )
    return nearest.select(*POINT_COLUMNS, "place", *payload_columns)


def _top_k_per_point(df: DataFrame, k: int, *order: Column | str) -> DataFrame:
    # Spark applies the limit in each task before the shuffle.
    rank = row_number().over(Window.partitionBy(*POINT_COLUMNS).orderBy(*order))
    return df.withColumn("place", rank).filter(col("place") <= k)


def _cell(shift: int | None) -> Column:
    """Return a site's grid cell of width ``2 ** shift``; ``None`` means a single-cell grid."""
    return struct(
        *(
            (lit(0) if shift is None else shiftright(f"site_{axis}", shift))
            .cast("long")
            .alias(axis)
            for axis in "xy"
        )
    )


def _choose_grid_shifts(sites: DataFrame, max_cell: int) -> list[int]:
    """Return shifts from the finest grid with few cells to the coarsest with few sites per cell."""
    shifts = range(0, 64, _STEP_BITS)
    cell_counts = (
        sites.withColumn(
            "shift", explode(sequence(*map(lit, (0, shifts[-1], _STEP_BITS))))
        )
        .groupBy("shift", "group", expr("site_x >> shift"), expr("site_y >> shift"))
        .count()
    )
    group_stats = cell_counts.groupBy("shift", "group").agg(
        F.count("*").alias("cells"), F.max("count").alias("fullest")
    )
    grid_stats = (
        group_stats.groupBy("shift").agg(F.max("cells"), F.max("fullest")).collect()
    )

    end_shift = max(
        (shift for shift, _, max_sites in grid_stats if max_sites <= max_cell),
        default=0,
    )
    start_shift = min(
        (shift for shift, count, _ in grid_stats if count <= max_cell),
        default=end_shift,
    )
    return [
        shift
        for shift in reversed(shifts)
        if end_shift <= shift <= max(start_shift, end_shift)
    ]


def _summarise_cells(
    sites: DataFrame, coarse_cell: Column, fine_cell: Column
) -> DataFrame:
    return sites.groupBy(
        "group", coarse_cell.alias("cell"), fine_cell.alias("fine_cell")
    ).agg(
        F.count("*").alias("sites"),
        *(F.min(f"site_{axis}").alias(f"low_{axis}") for axis in "xy"),
        *(F.max(f"site_{axis}").alias(f"high_{axis}") for axis in "xy"),
    )


def _refine_search_cells(
    search_cells: DataFrame, cell_stats: DataFrame, k: int
) -> DataFrame:
    """Tighten each point's search radius and replace its cells with the subcells within it."""
    min_distance = max_distance = lit(0)
    for axis in "xy":
        low_gap = col(f"low_{axis}") - col(axis)
        high_gap = col(axis) - col(f"high_{axis}")
        min_distance += greatest(low_gap, high_gap, lit(0))
        max_distance -= least(low_gap, high_gap)

    point_window = Window.partitionBy(*POINT_COLUMNS)
    # The search radius is the smallest distance guaranteed to contain k candidates.
    radius = F.min(when(col("sites_within") >= k, max_distance)).over(point_window)
    return (
        skew_join(search_cells, cell_stats, ["group", "cell"])
        .filter(_within_search_radius(min_distance))
        .withColumn(
            "sites_within", F.sum("sites").over(point_window.orderBy(max_distance))
        )
        .withColumn("reach", radius)
        .filter(_within_search_radius(min_distance))
        .select(*POINT_COLUMNS, col("fine_cell").alias("cell"), "reach")
    )


def _within_search_radius(distance: Column) -> Column:
    return isnull("reach") | (distance <= col("reach"))
