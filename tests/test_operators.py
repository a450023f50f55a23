"""Tests comparing the generic operators with brute-force results on skewed, chained and sparse inputs."""

import math
from collections import defaultdict
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    expr,
    lit,
    sort_array,
    spark_partition_id,
)

from pumpledger.models.quotes import quoted_prices
from pumpledger.models.staging import price_series
from pumpledger.models.stations import station_dimension
from pumpledger.operators.components import with_component
from pumpledger.operators.pairs import salted_join
from pumpledger.operators.quantiles import with_median
from pumpledger.operators.ranking import banded_rank, latest_per_key, latest_series
from pumpledger.operators.series import as_of_join
from pumpledger.operators.spatial import (
    SplitThresholds,
    with_nearest_other_label,
    find_neighbourhoods,
    with_spatial_component,
    with_location,
)
from pumpledger.reports import competition
from pumpledger.schemas import RAW
from tests.support.compare import assert_same_rows, read_tables, run_specification
from tests.support.rows import make_arrow_table, make_df, make_raw_row, staged, values

# Force cells to split as deeply as they would on a dense nationwide dataset.
EAGER_SPLIT_RULE = SplitThresholds(cell_points=2)
POINTS_SCHEMA = "id int, label string, latitude double, longitude double"


def make_scattered_points() -> list[tuple]:
    """Generate antimeridian, polar and single-label clusters, plus co-located and isolated points."""
    rng = Random(4)
    clusters = [
        (51.5, 0, 0.05, "abc"),
        (0, 180, 0.02, "ab"),
        (89.99, 0, 0.01, "ab"),
        (-30, 20, 0.01, "a"),
    ]
    points = [
        (
            rng.choice(labels),
            lat + rng.uniform(-spread, spread),
            (lon + rng.uniform(-spread, spread)) % 360 - 180,
        )
        for lat, lon, spread, labels in [
            *clusters,
            (0, 0, 0.02, "ab"),
            (10, 10, 0, "abc"),
            (0, 0, 89, "ab"),
        ]
        for _ in range(30)
    ]
    return [
        (point_id, *point)
        for point_id, point in enumerate(rng.sample(points, len(points)))
    ]


def haversine_metres(point_a: tuple, point_b: tuple) -> int:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*point_a[2:], *point_b[2:]))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return round(
        2
        * 6_371_000
        * math.asin(min(1, math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term)))
    )


@pytest.mark.parametrize("rule", [SplitThresholds(), EAGER_SPLIT_RULE])
def test_nearest_other_label_is_found_at_any_distance(spark, rule):
    points = make_scattered_points()
    expected = [
        min(
            (haversine_metres(point, other), other[0])
            for other in points
            if other[1] != point[1]
        )
        for point in points
    ]
    nearest_df = with_nearest_other_label(
        with_location(make_df(spark, POINTS_SCHEMA, points)), "id", "label", rule
    )
    assert [
        (nearest["distance_m"], nearest["id"])
        for _, nearest in values(nearest_df, "id", "nearest")
    ] == expected


def test_nearest_other_label_handles_antipodal_and_missing_neighbours(spark):
    points_df = with_location(
        make_df(spark, POINTS_SCHEMA, [(1, "a", 10.0, 20.0), (2, "b", -10.0, -160.0)])
    )
    assert (
        values(with_nearest_other_label(points_df, "id", "label"), "nearest.distance_m")
        == [(20_015_087,)] * 2
    )
    assert values(
        with_nearest_other_label(points_df.where("id = 1"), "id", "label"), "nearest.id"
    ) == [(None,)]


def test_neighbourhoods_contain_each_location_within_radius_exactly_once(spark):
    points_df = with_location(make_df(spark, POINTS_SCHEMA, make_scattered_points()))
    locations = set(
        values(
            points_df.withColumn("label", lit("")),
            "place",
            "label",
            "latitude",
            "longitude",
        )
    )
    neighbourhoods = find_neighbourhoods(points_df, 3_000, EAGER_SPLIT_RULE)
    group_members = defaultdict(list)
    for location, group in values(neighbourhoods.crowds):
        group_members[group].append(location)
    actual = sorted(
        (location, other)
        for location, group in values(neighbourhoods.reach)
        for other in group_members.get(group, [group])
    )
    assert actual == sorted(
        (a[0], b[0])
        for a in locations
        for b in locations
        if haversine_metres(a, b) <= 3_000
    )


@pytest.mark.parametrize("link_m", [0, 600, 1_900])
def test_spatial_components_match_brute_force(spark, link_m):
    points, components = make_scattered_points(), []
    for point in points:
        adjacent = [
            component
            for component in components
            if any(haversine_metres(point, other) <= link_m for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [{point}.union(*adjacent)]
    labelled_df = with_spatial_component(
        with_location(make_df(spark, POINTS_SCHEMA, points)), link_m, EAGER_SPLIT_RULE
    )
    actual = (
        labelled_df.groupBy("component").agg(sort_array(collect_list("id"))).collect()
    )
    assert sorted(ids for _, ids in actual) == sorted(
        sorted(point[0] for point in component) for component in components
    )


def test_dense_cluster_avoids_quadratic_pair_expansion(spark):
    rng = Random(5)
    points = [
        (point_id, "a", 51.5 + rng.random() / 200, rng.random() / 200)
        for point_id in range(3_000)
    ]
    assert find_neighbourhoods(
        with_location(make_df(spark, POINTS_SCHEMA, points)), 2_000
    ).reach.count() <= 8 * len(points)


def test_local_reports_are_independent_of_cell_split_depth(spark, data_root):
    tables = read_tables(str(data_root / "sf0.001"))
    stations_df = spark.createDataFrame(
        run_specification("station_dimension", **tables)
    )
    quotes_df = spark.createDataFrame(run_specification("fuel_quotes", **tables))
    positions_df = competition.local_price_position(
        quotes_df, stations_df, rule=EAGER_SPLIT_RULE
    )
    assert_same_rows(positions_df, run_specification("local_price_position", **tables))
    assert_same_rows(
        competition.local_markets(stations_df, rule=EAGER_SPLIT_RULE),
        run_specification("local_markets", **tables),
    )


def test_price_positions_match_spec_when_dense_and_colocated_points_span_tiles(spark):
    rng = Random(6)
    rows = [
        make_raw_row(
            str(site),
            day_num,
            rng.choice([0, 139.9, 141.9]),
            150,
            latitude=str(lat),
            longitude=str(lon),
        )
        for site, _, lat, lon in make_scattered_points()
        for day_num in (1, 2, 40)
    ]
    staged_df = staged(spark, rows)
    thresholds = SplitThresholds(cell_points=8, tile_points=4)
    quotes_df = quoted_prices(price_series(staged_df))
    positions_df = competition.local_price_position(
        quotes_df, station_dimension(staged_df), rule=thresholds
    )
    assert_same_rows(
        positions_df,
        run_specification(
            "local_price_position", raw_prices=make_arrow_table(RAW, rows)
        ),
    )


@pytest.mark.parametrize("crowd_rows", [0, 150, 1_000])
def test_latest_series_matches_latest_per_key_at_any_skew_threshold(spark, crowd_rows):
    rng = Random(7)
    choices = (
        [None, None, None, "", "a", "b"],
        range(30),
        [None, 1, 2, 2],
        [None, 1, 2],
    )
    rows = [tuple(map(rng.choice, choices)) for _ in range(600)]
    df = make_df(spark, "key string, step int, time int, value int", rows)
    latest_df = latest_series(df, "key", "step", "time", ["value"], crowd_rows)
    assert_same_rows(latest_df, latest_per_key(df, ["key", "step"], "time", ["value"]))


def test_connected_components_handle_long_chains_and_large_stars(spark):
    chain = range(0, 3_000)
    star = range(3_000, 5_000)
    cycle = range(5_000, 5_003)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[-1]) for leaf in star),
        *zip(cycle, [*cycle[1:], cycle[0]]),
    ]
    labelled_df = with_component(
        spark.range(5_004), "id", make_df(spark, "a long, b long", edges)
    )
    components_df = labelled_df.groupBy("component").agg(
        F.min("id").alias("first"), F.max("id").alias("last"), count("*")
    )
    expected = [
        (nodes[0], nodes[-1], len(nodes)) for nodes in (chain, star, cycle, [5_003])
    ]
    assert values(components_df.drop("component")) == expected


def test_salted_join_matches_plain_join_and_spreads_skewed_key_across_partitions(spark):
    left_df = spark.range(600).selectExpr("if(id < 500, 0, id) AS key", "id AS one")
    right_df = left_df.withColumnRenamed("one", "other")
    joined_df = salted_join(left_df, right_df, ["key"])
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    assert max(values(joined_df.groupBy(spark_partition_id()).count(), "count")) < (
        500 * 500 * 0.6,
    )


def test_banded_rank_matches_standard_rank(spark):
    rng = Random(6)
    rows = [(rng.choice("aab"), rng.randint(-50, 50)) for _ in range(300)]
    ranked_df = banded_rank(
        make_df(spark, "key string, value int", rows),
        ["key"],
        "value",
        expr("value div 7"),
        "rank",
    )
    expected = [
        (key, value, 1 + sum(row[0] == key and row[1] < value for row in rows))
        for key, value in rows
    ]
    assert values(ranked_df) == sorted(expected)


def test_histogram_medians_are_exact(spark):
    rng = Random(7)
    groups = {size: rng.choices(range(6), k=size) for size in range(1, 30)}
    df = make_df(
        spark,
        "key int, value int",
        [(key, value) for key in groups for value in groups[key]],
    )
    medians_df = with_median(
        df.groupBy("key", "value").count(), ["key"], "value", "median"
    )
    assert dict(values(medians_df, "key", "median")) == {
        key: median(group) for key, group in groups.items()
    }


def test_as_of_join_matches_latest_row_at_or_before_lookup_time(spark):
    left_df = make_df(
        spark,
        "key string, at int, tag int",
        [("a", 0, 1), ("a", 1, 2), ("a", 9, 3), ("b", 9, 4)],
    )
    right_df = make_df(
        spark,
        "key string, at int, value string",
        [("a", 1, "first"), ("a", 5, None), ("a", 10, "later")],
    )
    assert values(as_of_join(left_df, right_df, ["key"], "at"), "tag", "value") == [
        (2, "first"),
        (3, None),
    ]
