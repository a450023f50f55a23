"""Exact geospatial neighbour searches that avoid all-pairs comparisons in dense areas.

Space is divided into a hierarchical grid of cubic cells. A search joins each query point to the summaries
(point count and bounding box) of nearby cells, resolves the cells it can from the summary alone, compares
individual points in sparse cells, and subdivides dense ones. All joins are equi-joins on
cell IDs, and points with identical coordinates are treated as one location (``place``) throughout.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import product
from math import sqrt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    col,
    concat_ws,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from pumpledger.functions.geo import (
    EARTH_RADIUS_M,
    chord_distance,
    arc_to_chord,
    distance_m,
    vector_norm,
    to_cartesian,
)
from pumpledger.operators.components import with_component
from pumpledger.operators.ranking import top_per_key
from pumpledger.session import materialize, materialize_with_metrics

# Cell edge lengths in metres, from a cube enclosing the Earth down to one smaller than a station forecourt.
_CELL_SIZES_M = tuple(2**power for power in (24, 21, 18, 16, 14, 12, 10, 8, 6, 4))
# Distances are compared in whole metres, so bounds are widened by more than a metre.
_TOLERANCE_M = 1.5
# Most points have a competitor within the first radius; only unmatched points fall back to a global search.
_SEARCH_RADII_M = (8_000, 4 * EARTH_RADIUS_M)


class SplitThresholds(NamedTuple):
    """Point counts above which a cell or tile is split. These affect performance only, never the result."""

    cell_points: int = 32
    tile_points: int = 1_024


class Neighbourhoods(NamedTuple):
    """The neighbours of each location, with clusters referenced by group ID instead of point by point.

    ``reach`` (``place``, ``group``) lists disjoint groups that together contain exactly the locations within
    the radius of ``place``, including itself. A group is either a single location, identified by its ``place``
    key, or a cluster whose members are listed in ``crowds`` (``place``, ``group``).
    """

    reach: DataFrame
    crowds: DataFrame


class _SearchResult(NamedTuple):
    """The (query point, cell) pairs that weren't subdivided, and the edge length of each grid level visited."""

    cells: DataFrame
    edges: list[int]

    def homes(self) -> Column:
        """Explode to one row per visited grid level, with the ID of the cell containing ``at``."""
        return explode(array(*map(_containing_cell, self.edges))).alias("cell")


def with_location(df: DataFrame) -> DataFrame:
    """Add ``place``, a key built from ``latitude`` and ``longitude``, and ``at``, the Cartesian position."""
    coordinates = ("latitude", "longitude")
    return df.withColumns(
        {"place": concat_ws(",", *coordinates), "at": to_cartesian(*coordinates)}
    )


def find_neighbourhoods(
    points: DataFrame, radius_m: float, thresholds: SplitThresholds = SplitThresholds()
) -> Neighbourhoods:
    """Find the locations within ``radius_m`` of each location in ``points``, the output of `with_location`."""
    locations = points.select("place", "at").distinct()

    def close_covered_cells(cells: DataFrame, edge: int) -> DataFrame:
        is_covered_cluster = (col("population") > 1) & (
            col("farthest") <= arc_to_chord(radius_m) - _TOLERANCE_M
        )
        return cells.withColumn("is_open", ~is_covered_cluster)

    search = _search_grid(
        locations, locations, radius_m, close_covered_cells, thresholds
    )
    singleton_groups = _expand_open_cells(search, locations, radius_m).select(
        "place", col("other.place").alias("group")
    )
    covered_cells = search.cells.where(~col("is_open"))
    cluster_members = locations.select("place", search.homes()).join(
        covered_cells.select("cell").distinct(), "cell", "left_semi"
    )
    output_cols = ("place", col("cell").cast("string").alias("group"))
    return Neighbourhoods(
        singleton_groups.unionByName(covered_cells.select(*output_cols)),
        cluster_members.select(*output_cols),
    )


def with_tile(
    points: DataFrame,
    key: str,
    radius_m: float,
    thresholds: SplitThresholds = SplitThresholds(),
) -> DataFrame:
    """Add ``tile``, a bounded-size bucket of points from one area, and ``seat``, each point's row number in it.

    Areas are much wider than the radius, so a location's neighbours span only a few tiles.
    """
    edge = min(
        (edge for edge in _CELL_SIZES_M if edge >= 8 * radius_m),
        default=_CELL_SIZES_M[0],
    )
    points_with_area = points.withColumn("area", _containing_cell(edge))
    tile_counts = points_with_area.groupBy("area").agg(
        ceil(count("*") / thresholds.tile_points).alias("tiles")
    )
    tile = xxhash64("area", pmod(xxhash64(key), "tiles")).alias("tile")
    tiled = points_with_area.join(tile_counts, "area").select(*points.columns, tile)
    return tiled.withColumn(
        "seat", row_number().over(Window.partitionBy("tile").orderBy(key))
    )


def with_spatial_component(
    points: DataFrame,
    link_distance_m: float,
    thresholds: SplitThresholds = SplitThresholds(),
) -> DataFrame:
    """Add ``component``, the connected component ID when points at most ``link_distance_m`` apart are linked.

    The points in a cell whose diagonal is within the link distance form a clique. The search therefore needs
    only one link between two cliques, and prunes their remaining candidate pairs as soon as it finds one.
    """
    safe_chord_m = arc_to_chord(link_distance_m) - _TOLERANCE_M
    clique_edge = max(
        (edge for edge in _CELL_SIZES_M if edge * sqrt(3) <= safe_chord_m), default=0
    )
    points = points.withColumn(
        "clique", _containing_cell(clique_edge) if clique_edge else col("place")
    )
    locations = points.select("clique", "at").distinct()
    links = []

    def link_cliques_and_prune(cells: DataFrame, edge: int) -> DataFrame:
        if edge > clique_edge:
            return cells
        candidates = cells.withColumn("other_clique", col("witness.clique")).where(
            "clique < other_clique"
        )
        confirmed_links = (
            candidates.where(chord_distance("at", "witness.at") <= safe_chord_m)
            .select("clique", "other_clique")
            .distinct()
        )
        links.append(materialize(confirmed_links))
        return candidates.join(links[-1], confirmed_links.columns, "left_anti")

    search = _search_grid(
        locations,
        locations,
        link_distance_m,
        link_cliques_and_prune,
        thresholds,
        [F.min(struct("clique", "at")).alias("witness")],
    )
    links.append(
        _expand_open_cells(search, locations, link_distance_m)
        .where("clique < other.clique")
        .select("clique", "other.clique")
    )
    return with_component(
        points, "clique", reduce(DataFrame.union, links).toDF("a", "b")
    ).drop("clique")


def with_nearest_other_label(
    points: DataFrame,
    key: str,
    label: str,
    thresholds: SplitThresholds = SplitThresholds(),
) -> DataFrame:
    """Add ``nearest``: the ``distance_m``, ``key`` and ``label`` of the closest point with a different label.

    ``points`` must come from `with_location`. The search has no distance limit, ties go to the smallest
    key, and ``nearest`` is null only if no point has a different label.
    """
    query_points = materialize(
        points.groupBy("place", "at", label).agg(F.min(key).alias(key))
    )
    # For any query label, the best match at a location is among that location's first two labels by key.
    targets = top_per_key(query_points, ["place"], [key], 2, "rank").select(
        "at", key, label
    )
    representative = struct(label, "at")
    representative_aggs = [
        F.min(representative).alias("first_witness"),
        F.max(representative).alias("last_witness"),
    ]

    def prune_cells(cells: DataFrame, edge: int) -> DataFrame:
        """Drop cells that contain no different label or are farther away than a known candidate."""
        candidate_distances = [
            when(col(name)[label] != col(label), chord_distance("at", f"{name}.at"))
            for name in ("first_witness", "last_witness")
        ]
        candidate_cells = cells.withColumn("known", least(*candidate_distances)).where(
            col("known").isNotNull()
        )
        bounded = candidate_cells.withColumn(
            "reach",
            least("reach", F.min("known").over(Window.partitionBy(key)) + _TOLERANCE_M),
        )
        return bounded.where("closest <= reach")

    match = struct(
        "distance_m", col("other")[key].alias(key), col("other")[label].alias(label)
    )
    nearest_matches = []
    for radius_m in _SEARCH_RADII_M:
        search = _search_grid(
            query_points,
            targets,
            radius_m,
            prune_cells,
            thresholds,
            representative_aggs,
        )
        candidates = _expand_open_cells(search, targets, radius_m).where(
            col("other")[label] != col(label)
        )
        nearest_matches.append(
            materialize(
                candidates.groupBy("place", label).agg(F.min(match).alias("nearest"))
            )
        )
        query_points = query_points.join(
            nearest_matches[-1], ["place", label], "left_anti"
        )
    return points.join(
        reduce(DataFrame.unionByName, nearest_matches), ["place", label], "left"
    )


def _search_grid(
    query_points: DataFrame,
    targets: DataFrame,
    radius_m: float,
    prune: Callable[[DataFrame, int], DataFrame],
    thresholds: SplitThresholds,
    extra_aggs: Sequence[Column] = (),
) -> _SearchResult:
    """Pair each query point with progressively smaller cells of targets within the radius.

    ``prune`` receives each pair with ``closest`` and ``farthest``, the distance bounds for the cell's points. It may
    drop pairs, clear ``is_open`` on those that need no refinement, and reduce the search radius (``reach``).
    """
    padded_radius_m = radius_m + _TOLERANCE_M
    parent_edge = min(
        (edge for edge in _CELL_SIZES_M if edge >= 2 * padded_radius_m),
        default=_CELL_SIZES_M[0],
    )
    frontier = query_points.withColumns(
        {
            "reach": lit(padded_radius_m),
            "parent": explode(_neighbouring_cells(padded_radius_m, parent_edge)),
        }
    )
    bounding_box = [
        expr("struct(min(at.x) AS x, min(at.y) AS y, min(at.z) AS z) AS low"),
        expr("struct(max(at.x) AS x, max(at.y) AS y, max(at.z) AS z) AS high"),
    ]
    pair_cols = {
        "closest": vector_norm(
            "greatest(low.{axis} - at.{axis}, at.{axis} - high.{axis}, 0)"
        ),
        "farthest": vector_norm(
            "greatest(at.{axis} - low.{axis}, high.{axis} - at.{axis})"
        ),
        "is_open": lit(True),
    }

    levels = {}
    for edge in _CELL_SIZES_M[_CELL_SIZES_M.index(parent_edge) :]:
        cells = targets.groupBy(
            _containing_cell(parent_edge).alias("parent"),
            _containing_cell(edge).alias("cell"),
        ).agg(count("*").alias("population"), *bounding_box, *extra_aggs)
        candidates = (
            frontier.join(cells, "parent")
            .withColumns(pair_cols)
            .where("closest <= reach")
        )
        should_split = (
            col("is_open")
            & (col("population") > thresholds.cell_points)
            & lit(edge > _CELL_SIZES_M[-1])
        )
        pairs = prune(candidates, edge).select(
            *query_points.columns,
            "cell",
            "reach",
            "is_open",
            should_split.alias("splits"),
        )
        materialized_pairs, metrics = materialize_with_metrics(
            pairs, crowded=bool_or("splits")
        )
        levels[edge] = materialized_pairs.where(~col("splits"))
        if not metrics["crowded"]:
            break
        frontier = materialized_pairs.where("splits").select(
            *query_points.columns, "reach", col("cell").alias("parent")
        )
        parent_edge = edge
    return _SearchResult(reduce(DataFrame.union, levels.values()), list(levels))


def _expand_open_cells(
    search: _SearchResult, targets: DataFrame, radius_m: float
) -> DataFrame:
    """Join each query point to the targets (``other``) in its open cells that lie within the radius."""
    targets_by_cell = targets.select(
        search.homes(), struct(*targets.columns).alias("other")
    )
    endpoints = ("at", "other.at")
    pairs = (
        search.cells.where("is_open")
        .join(targets_by_cell, "cell")
        .where(chord_distance(*endpoints) <= col("reach"))
    )
    return pairs.withColumn("distance_m", distance_m(*endpoints)).where(
        col("distance_m") <= radius_m
    )


def _cell_id(edge: int, offsets: Sequence[float]) -> Column:
    """Return the ID of the cell containing ``at`` shifted by ``offsets``. IDs are unique across all grid levels."""
    cells_per_axis = _CELL_SIZES_M[0] // edge
    id_expr = "1L"
    for axis, offset in zip("xyz", offsets):
        index = f"floor((at.{axis} + {offset + _CELL_SIZES_M[0] / 2}D) / {edge})"
        id_expr = f"({id_expr} * {cells_per_axis} + least(greatest({index}, 0), {cells_per_axis - 1}))"
    return expr(id_expr)


def _containing_cell(edge: int) -> Column:
    """Return the ID of the cell containing ``at``."""
    return _cell_id(edge, (0, 0, 0))


def _neighbouring_cells(radius_m: float, edge: int) -> Column:
    """Return up to eight cell IDs covering ``radius_m`` around ``at``. ``edge`` must be at least twice the radius."""
    return array_distinct(
        array(
            *(
                _cell_id(edge, corner)
                for corner in product((-radius_m, radius_m), repeat=3)
            )
        )
    )
