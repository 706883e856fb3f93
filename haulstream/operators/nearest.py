"""Exact geospatial nearest-neighbour search, implemented as equi-joins on grid cells (the ``box`` column).

Each position is compared only with sites within the search radius of its cell. Dense cells are recursively
subdivided, and a position probes only the child cells that could contain its nearest site. This keeps the work per
position small regardless of site density.

Each cell is joined as a single row holding a small array of its sites or child cells. The array is filtered within
the same stage, so rejected pairs are never sorted or shuffled. Stages that sort positions scale their task count
with the number of positions, which keeps memory per task bounded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from haulstream.functions.geo import cartesian_km, great_circle_km
from haulstream.operators.lookup import lookup_join
from haulstream.staging import materialize, materialize_and_measure

_AXES = ("x", "y", "z")

# Rounding tolerance for distance bounds, and the size below which cells are not subdivided.
_MILLIMETRE_IN_KM = 1e-6

_PROBES_PER_TASK = 200_000


def nearest_site(
    positions: DataFrame,
    sites: DataFrame,
    radius_km: float,
    max_sites_per_cell: int = 32,
) -> DataFrame:
    """Return ``site_name`` and ``site_km`` of the nearest site for each ``id`` and ``point`` in ``positions``.

    Both are null if no site is within ``radius_km``. ``sites`` has ``name`` and ``point``; ties go to the smallest name.
    """
    search_radius = radius_km + _MILLIMETRE_IN_KM
    cell_size = 2 * search_radius
    sites = materialize(_replicate_to_grid_cells(sites, search_radius, cell_size))
    probes, probe_count = materialize_and_measure(
        positions.select("id", "point"), F.count("*")
    )
    probes = probes.withColumns(cartesian_km(F.col("point")))
    probes = probes.withColumns(
        {"box": F.xxhash64(*_grid_cell(cell_size)), "bound": F.lit(search_radius)}
    )

    candidates, candidate_count = [], probe_count
    while cell_size > _MILLIMETRE_IN_KM:
        dense_cells = (
            sites.groupBy("box").count().where(F.col("count") > max_sites_per_cell)
        )
        dense_cells, dense_cell_count = materialize_and_measure(
            dense_cells.select("box"), F.count("*")
        )
        if not dense_cell_count:
            break
        candidates.append(
            _find_nearest_candidates(
                probes,
                sites.join(dense_cells, "box", "left_anti").groupBy("box"),
                probe_count,
            )
        )
        cell_size /= 4
        child_cell_columns = {
            "parent": F.col("box"),
            "box": F.xxhash64(*_grid_cell(cell_size)),
        }
        child_sites = sites.join(dense_cells, "box", "left_semi").withColumns(
            child_cell_columns
        )
        probes = _refine_probes(probes, child_sites, probe_count)
        # Before the first subdivision each position is in a single cell, so there is nothing to prune.
        probes = materialize(
            probes if len(candidates) == 1 else _prune_probes(probes, probe_count)
        ).drop("to_box")
        probe_count = probes.count()
        candidate_count += probe_count
        sites = materialize(child_sites.drop("parent").distinct())
    # A minimum-size cell can hold an unbounded number of sites, so avoid collecting them into one array.
    grouped_sites = (
        sites.groupBy("box")
        if cell_size > _MILLIMETRE_IN_KM
        else sites.groupBy("box", "site")
    )
    candidates.append(_find_nearest_candidates(probes, grouped_sites, probe_count))

    all_candidates = reduce(DataFrame.unionByName, candidates).repartition(
        _task_count(candidate_count), "id"
    )
    nearest = all_candidates.groupBy("id").agg(F.min("nearest").alias("nearest"))
    nearest = nearest.withColumn(
        "nearest", F.when(F.col("nearest.site_km") <= radius_km, F.col("nearest"))
    )
    return nearest.select("id", "nearest.site_name", "nearest.site_km")


def _replicate_to_grid_cells(
    sites: DataFrame, search_radius: float, cell_size: float
) -> DataFrame:
    """Deduplicate sites by point, keeping the smallest name, and replicate each to the eight cells its radius spans."""
    points = sites.groupBy(F.col("point").alias("site")).agg(
        F.min("name").alias("site_name")
    )
    points = points.withColumns(cartesian_km(F.col("site")))
    for axis in _AXES:
        cell_range = F.sequence(
            F.floor((F.col(axis) - search_radius) / cell_size),
            F.floor((F.col(axis) + search_radius) / cell_size),
        )
        points = points.withColumn(f"cell_{axis}", F.explode(cell_range))
    return points.select(
        "site",
        "site_name",
        *_AXES,
        F.xxhash64(*[f"cell_{axis}" for axis in _AXES]).alias("box"),
    )


def _find_nearest_candidates(
    probes: DataFrame, grouped_sites: GroupedData, probe_count: int
) -> DataFrame:
    """Find each probe's nearest sites per site group in its cell. Unmatched probes keep one row with a null ``nearest``.

    Chord distance gives the same ranking as great-circle distance and is cheaper, so it is used to prefilter sites.
    """
    sites_by_cell = grouped_sites.agg(
        F.collect_list(F.struct("site", "site_name", *_AXES)).alias("sites")
    ).select("box", "sites")
    entry = F.col("entry")
    site_km = great_circle_km(F.col("point"), entry["site"])
    candidate = F.struct(
        site_km.alias("site_km"), entry["site_name"].alias("site_name")
    )
    return (
        lookup_join(
            probes,
            materialize(sites_by_cell),
            ["box"],
            "left",
            tasks=_task_count(probe_count),
        )
        .withColumn(
            "bound",
            F.array_min(F.transform("sites", _chord_distance_km)) + _MILLIMETRE_IN_KM,
        )
        .withColumn("entry", F.explode_outer("sites"))
        .where(F.isnull(entry) | (_chord_distance_km(entry) <= F.col("bound")))
        .select("id", F.when(F.isnotnull(entry), candidate).alias("nearest"))
    )


def _chord_distance_km(site: Column) -> Column:
    return F.sqrt(sum((site[axis] - F.col(axis)) ** 2 for axis in _AXES))


def _task_count(probe_count: int) -> int:
    return probe_count // _PROBES_PER_TASK + 1


def _grid_cell(cell_size: float) -> list[Column]:
    return [F.floor(F.col(axis) / cell_size) for axis in _AXES]


def _refine_probes(probes: DataFrame, sites: DataFrame, probe_count: int) -> DataFrame:
    """Expand each probe to the child cells within its ``bound``, the distance to the nearest site seen so far."""
    bounding_boxes = sites.groupBy("parent", "box").agg(
        F.struct(*[F.min(axis).alias(axis) for axis in _AXES]).alias("low"),
        F.struct(*[F.max(axis).alias(axis) for axis in _AXES]).alias("high"),
        F.struct(
            *[F.min_by(axis, F.xxhash64(*_AXES)).alias(axis) for axis in _AXES]
        ).alias("some_site"),
    )
    cells_by_parent = bounding_boxes.groupBy("parent").agg(
        F.collect_list(F.struct("box", "low", "high")).alias("boxes"),
        F.collect_list("some_site").alias("some_sites"),
    )
    axis_offsets = [
        F.greatest(F.col("low")[axis] - F.col(axis), F.col(axis) - F.col("high")[axis])
        for axis in _AXES
    ]
    distance_to_box = F.sqrt(
        sum(F.greatest(offset, F.lit(0.0)) ** 2 for offset in axis_offsets)
    )
    parent_probes = probes.withColumnRenamed("box", "parent")
    return (
        lookup_join(
            parent_probes,
            materialize(cells_by_parent),
            ["parent"],
            tasks=_task_count(probe_count),
        )
        .withColumn(
            "bound",
            F.least(
                "bound",
                F.array_min(F.transform("some_sites", _chord_distance_km))
                + _MILLIMETRE_IN_KM,
            ),
        )
        .select("*", F.inline("boxes"))
        .select(*probes.columns, distance_to_box.alias("to_box"))
        .where(F.col("to_box") <= F.col("bound"))
    )


def _prune_probes(probes: DataFrame, probe_count: int) -> DataFrame:
    """Tighten ``bound`` to the minimum across each position's probes, and drop probes whose cell lies beyond it."""
    min_bound = F.min("bound").over(Window.partitionBy("id"))
    repartitioned = probes.repartition(_task_count(probe_count), "id")
    return repartitioned.withColumn("bound", min_bound).where(
        F.col("to_box") <= F.col("bound")
    )
