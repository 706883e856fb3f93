"""Test operators against brute-force reference implementations."""

import heapq
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from haulstream.operators import graph, keyed, ordered, quantiles
from haulstream.operators.nearest import nearest_site
from haulstream.operators.spellings import match_spellings
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize("session", ["spark", "sliced_spark"])
@pytest.mark.parametrize("keys", [["key"], []])
def test_window_measures_match_brute_force(session, keys, request):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"k{rng.randrange(40)}"]),
            rng.choice([None, 1, 1, 2]),
            tiebreaker,
            rng.choice([None, tiebreaker % 17]),
        )
        for tiebreaker in rng.sample(range(1000), 300)
    ]
    result_df = ordered.with_window_measures(
        request.getfixturevalue(session).createDataFrame(
            rows, "key string, time int, tie int, value int"
        ),
        keys,
        ["time", "tie"],
        number=ordered.row_number(),
        so_far=ordered.running_sum(F.col("tie")),
        total=ordered.group_sum(F.col("tie")),
        highest=ordered.max_before(F.col("value")),
        before=ordered.previous_row("value"),
        after=ordered.next_row("value"),
    )
    groups, expected = defaultdict(list), []
    for row in sorted(rows, key=lambda row: (row[1] or 0, row[2])):
        groups[row[0] if keys else None].append(row)
    for group in groups.values():
        tiebreakers, values = [row[2] for row in group], [row[3] for row in group]
        padded = [None, *[{"value": value} for value in values], None]
        for i, row in enumerate(group):
            prior_max = max(
                (value for value in values[:i] if value is not None), default=None
            )
            expected.append(
                (
                    *row,
                    i + 1,
                    sum(tiebreakers[: i + 1]),
                    sum(tiebreakers),
                    prior_max,
                    padded[i],
                    padded[i + 2],
                )
            )
    assert_same_rows(
        [row.asDict(recursive=True).values() for row in result_df.collect()], expected
    )


def test_window_measures_distribute_skewed_key_and_timestamp_across_tasks(sliced_spark):
    skewed_df = sliced_spark.range(20_000).select(
        F.lit("hot").alias("key"), F.lit(0).alias("time"), "id"
    )
    result_df = ordered.with_window_measures(
        skewed_df, ["key"], ["time", "id"], number=ordered.row_number()
    )
    partition_stats = (
        result_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.bool_and(F.col("number") == F.col("id") + 1))
        .collect()
    )
    assert all(
        is_correct and row_count < 3_000 for _, row_count, is_correct in partition_stats
    )


def test_exact_quantiles(sliced_spark):
    rng = random.Random(5)
    groups = {
        None: [7.0],
        "copies": [1.0] * 90 + [2.0] * 10,
        "spread": [rng.uniform(-9, 9) for _ in range(57)],
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("nothing", None)]
    result_df = quantiles.exact_quantiles(
        sliced_spark.createDataFrame(rows, "key string, x double"),
        ["key"],
        F.col("x"),
        median=quantiles.interpolated_quantile(0.5),
        tail=quantiles.interpolated_quantile(0.9),
        rank=quantiles.nearest_rank_quantile(9, 10),
    )
    expected = [
        (
            key,
            len(values),
            *np.quantile(values, [0.5, 0.9]).tolist(),
            sorted(values)[-(-9 * len(values) // 10) - 1],
        )
        for key, values in groups.items()
    ]
    assert_same_rows(result_df, expected)


def test_upsert_overwrites_with_nulls(spark):
    target_df, changes_df = (
        spark.createDataFrame(rows, "key int, value string")
        for rows in ([(1, "a"), (2, "b")], [(2, None), (3, "c")])
    )
    assert_same_rows(
        keyed.keyed_upsert(target_df, changes_df, ["key"]),
        [(1, "a"), (2, None), (3, "c")],
    )


def test_apply_updates_uses_latest_update_and_ignores_unmatched_keys(spark):
    target_df = spark.createDataFrame(
        [(1, "a", 10), (2, "b", 20)], "key int, name string, price int"
    )
    updates_df = spark.createDataFrame(
        [(1, 2, None), (1, 1, 11), (9, 3, 99)], "key int, step int, price int"
    )
    assert_same_rows(
        keyed.apply_updates(target_df, updates_df, "key", ["step"], ["price"]),
        [(1, "a", None, 2), (2, "b", 20, 0)],
    )


def test_new_ids_continue_from_max_id_or_start_at_one(spark):
    target_df = spark.createDataFrame([(7, "old")], "id long, name string")
    new_df = spark.createDataFrame([("b",), ("a",)], "name string")
    assert_same_rows(
        keyed.append_with_ids(target_df, new_df, "id", ["name"]),
        [(7, "old"), (8, "a"), (9, "b")],
    )
    assert_same_rows(
        keyed.append_with_ids(target_df.limit(0), new_df, "id", ["name"]),
        [(1, "a"), (2, "b")],
    )


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    edges = (
        [(n, n + 1) for n in range(500)]
        + [(1000, n) for n in range(1001, 1200)]
        + [(2000, 2000)]
    )
    components = defaultdict(set)
    result_df = graph.connected_components(
        spark.createDataFrame(edges * 2, "source int, target int")
    )
    for node, component in result_df.collect():
        components[component].add(node)
    assert sorted(components.values(), key=min) == [
        set(range(501)),
        set(range(1000, 1200)),
        {2000},
    ]


def test_shortest_paths_match_dijkstra(spark):
    rng = random.Random(11)
    edges = [
        (rng.randrange(40), rng.randrange(40), float(rng.randint(1, 4)))
        for _ in range(90)
    ] + [(77, 0, 1.0)]
    expected, queue = {}, [(0.0, 0, 0)]
    while queue:
        distance, hops, node = heapq.heappop(queue)
        if node not in expected:
            expected[node] = (node, distance, hops)
            for _, target, weight in (edge for edge in edges if edge[0] == node):
                heapq.heappush(queue, (distance + weight, hops + 1, target))
    result_df = graph.shortest_paths(
        spark.createDataFrame(edges, "source long, target long, length double"),
        spark.range(1).toDF("node"),
    )
    assert len(expected) > 20
    assert_same_rows(result_df, expected.values())


def test_page_rank_matches_power_iteration(spark):
    edges = [(0, 1, 3), (0, 2, 1), (1, 1, 2), (1, 3, 1), (4, 0, 5)]
    weights = np.zeros((5, 5))
    for source, target, weight in edges:
        weights[source, target] = weight
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(5, 0.2)
    for _ in range(7):
        scores = 0.15 / 5 + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    result_df = graph.page_rank(
        spark.createDataFrame(edges, "source int, target int, weight long"),
        iterations=7,
    )
    assert_same_rows(result_df, enumerate(scores.tolist()))


@pytest.mark.parametrize("sites_per_box", [3, 1000])
def test_nearest_site_handles_dense_clusters_pole_and_antimeridian(
    spark, sites_per_box
):
    rng = random.Random(7)

    def jitter_point(lat, lon, spread):
        return (
            min(90.0, lat + rng.uniform(-spread, spread)),
            (lon + rng.uniform(-spread, spread) + 180) % 360 - 180,
        )

    def haversine_km(a, b):
        hav_lat, hav_lon = (
            math.sin(math.radians(y - x) / 2) ** 2 for x, y in zip(a, b)
        )
        return (
            2
            * 6371
            * math.asin(
                math.sqrt(
                    hav_lat
                    + math.cos(math.radians(a[0]))
                    * math.cos(math.radians(b[0]))
                    * hav_lon
                )
            )
        )

    areas = [
        (12.0, 77.0, 0.0005),
        (12.0, 77.1, 0.05),
        (-16.0, 180.0, 0.03),
        (89.97, 0.0, 0.02),
    ]
    sites = [
        (f"s{rng.randrange(500):03}", jitter_point(*area))
        for area in areas
        for _ in range(60)
    ]
    sites += [("a twin", sites[0][1])]
    positions = [
        jitter_point(lat, lon, 0.09) for lat, lon, _ in areas for _ in range(40)
    ] + [
        sites[0][1],
        (89.99, 180.0),
        (0.1, 0.1),
    ]
    expected = []
    for position_id, position in enumerate(positions):
        distance, name = min(
            (haversine_km(position, point), name) for name, point in sites
        )
        expected.append(
            (position_id, name, distance)
            if distance <= 5
            else (position_id, None, None)
        )

    point_ddl = "point struct<lat: double, lon: double>"
    positions_df = spark.createDataFrame(
        list(enumerate(positions)), f"id int, {point_ddl}"
    )
    assert_same_rows(
        nearest_site(
            positions_df,
            spark.createDataFrame(sites, f"name string, {point_ddl}"),
            5.0,
            sites_per_box,
        ),
        expected,
    )


def test_match_spellings_merges_variants_and_keeps_distinct_sites_separate(spark):
    canonical = "Rabirubi Entrepôt, North"
    # The misspellings are synthetic test data.
    variants = [
        ("RABIRUBI ENTREPOT,NORTH ", None),
        ("Rabiurbi Entrpôt, North", "7"),
        ("Rabirbi Entrepôt, North", None),
    ]
    non_matches = [
        ("Rabirudi Entrepôt, North", "8"),
        ("Quite Another Yard", "7"),
        ("Rabirubi Entrepôt 2, North", None),
        ("??", None),
    ]
    mentions_df = spark.createDataFrame(
        [(canonical, "7")] * 9 + variants + non_matches, "name string, code string"
    )
    expected = (
        [(canonical, canonical, 9)]
        + [(name, canonical, 1) for name, _ in variants]
        + [(name, name, 1) for name, _ in non_matches]
    )
    assert_same_rows(match_spellings(mentions_df, ["code"]), expected)


def test_variant_matches_despite_more_frequent_names_with_same_code(spark):
    # The names and the misspelling are synthetic test data.
    frequent_names = [
        "Southfield Depot",
        "Northgate Warehousing and Freight",
        "Old Harbour Road Warehouse",
    ]
    mentions = [*frequent_names * 50, *["Northgate Warehouse"] * 2, "Northgate Warehse"]
    df = spark.createDataFrame(
        [(name, "000") for name in mentions], "name string, code string"
    )
    matched_df = match_spellings(df, ["code"])
    assert_same_rows(
        matched_df.where("name <> standard_name"),
        [("Northgate Warehse", "Northgate Warehouse", 1)],
    )


@pytest.mark.parametrize("busier", [[], ["Southfield Depot"]])
def test_variant_matches_when_two_or_three_spellings_share_blocking_key(spark, busier):
    # The names and the misspelling are synthetic test data.
    mentions = [*busier * 50, *["Northgate Warehouse"] * 2, "Northgate Warehse"]
    df = spark.createDataFrame(
        [(name, None, "1,2") for name in mentions],
        "name string, code string, place string",
    )
    matched_df = match_spellings(df, ["code", "place"])
    expected = [
        ("Northgate Warehouse", "Northgate Warehouse", 2),
        ("Northgate Warehse", "Northgate Warehouse", 1),
    ]
    assert_same_rows(matched_df, expected + [(name, name, 50) for name in busier])
