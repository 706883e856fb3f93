"""Clustering of reported truck positions into operating zones, treating degrees as planar coordinates."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstream.feeds.trips import (
    COORDINATE_COLUMNS,
    filter_valid_positions,
    read_trips,
)
from haulstream.sources.files import Folder
from haulstream.staging import materialize, new_path


def train_zone_model(
    positions: DataFrame, path: str, num_zones: int = 20, seed: int = 0
) -> None:
    """Run k-means on ``curr_lat`` and ``curr_lon``, and save up to ``num_zones`` centroids to a new directory."""
    centroids = []
    if not positions.isEmpty():
        features = VectorAssembler(
            inputCols=list(COORDINATE_COLUMNS), outputCol="features"
        ).transform(positions)
        centroids = [
            centroid.tolist()
            for centroid in KMeans(k=num_zones, seed=seed, tol=0.01)
            .fit(features)
            .clusterCenters()
        ]
    Folder(positions.sparkSession, path).write_json("centres.json", sorted(centroids))


def assign_zones(positions: DataFrame, path: str) -> DataFrame:
    """Add ``zone_no``, ``centre_lat`` and ``centre_lon`` of the nearest saved centroid, without a shuffle."""
    centroids = Folder(positions.sparkSession, path).read_json("centres.json")
    lat, lon = map(F.col, COORDINATE_COLUMNS)
    squared_distances = F.array(
        *[
            (lat - zone_lat) ** 2 + (lon - zone_lon) ** 2
            for zone_lat, zone_lon in centroids
        ]
    ).cast("array<double>")
    zone_no = (F.array_position("_gaps", F.array_min("_gaps")) - 1).cast("int")
    centroid = F.get(F.lit(centroids).cast("array<array<double>>"), "zone_no")
    with_zone = (
        positions.withColumn("_gaps", squared_distances)
        .withColumn("zone_no", zone_no)
        .drop("_gaps")
    )
    return with_zone.withColumns({"centre_lat": centroid[0], "centre_lon": centroid[1]})


def run_gps_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the reported positions into 20 zones, and assign each to its zone."""
    path = new_path(spark, "zones")
    positions = materialize(
        filter_valid_positions(read_trips(spark, data_dir)).select(
            "row_id", *COORDINATE_COLUMNS
        )
    )
    train_zone_model(positions, path)
    return assign_zones(positions, path)
