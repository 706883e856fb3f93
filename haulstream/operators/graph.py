"""Graph algorithms implemented as iterative joins and aggregations.

Each iteration is materialized to shared storage, so lineage stays short and executor loss costs at most one iteration.
Adjacency lists are never collected: high-degree nodes (hubs) are aggregated map-side, and their edges salted in joins.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from haulstream.operators.lookup import SALT, HotKeys, hot_key_threshold
from haulstream.staging import materialize, materialize_and_measure, new_path

# With a fixed hash, a star graph contracts in two steps. Periodic reseeding keeps any topology from staying slow.
_STEPS_PER_HASH = 4


class SaltedEdges:
    """Directed edges prepared for iterative joins. Hubs are detected and their edges salted once, up front."""

    def __init__(self, edges: DataFrame):
        edges = materialize(edges.withColumnRenamed("source", "node"))
        out_degrees = edges.groupBy("node").count()
        self._hubs = HotKeys.listed(
            out_degrees.where(F.col("count") > hot_key_threshold(edges, edges.count())),
            ["node"],
        )
        self._links = self._hubs.spread(edges, F.hash("target"))

    def follow(self, nodes: DataFrame) -> DataFrame:
        """Join each row of ``nodes`` to the outgoing edges of its ``node``, adding the edge columns."""
        return self._hubs.repeat(nodes).join(self._links, ["node", SALT]).drop(SALT)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component`` (a member's id), given undirected ``source``/``target`` edges.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the lowest-hash node among
    itself and its neighbours. The graph shrinks by a constant fraction per iteration, regardless of its diameter.
    """
    contractions: list[tuple[DataFrame, DataFrame | None]] = []
    edges = edges.select("source", "target")
    edge_count = None
    while edge_count != 0:
        degree_stats = F.struct(F.sum("degree"), F.max("degree"))
        representatives = _min_hash_neighbours(
            edges, seed=len(contractions) // _STEPS_PER_HASH
        )
        mapping, (total_degree, max_degree) = materialize_and_measure(
            representatives, degree_stats
        )
        hub_threshold = hot_key_threshold(edges, total_degree or 0)
        hubs = (
            mapping.where(F.col("degree") > hub_threshold)
            if total_degree and max_degree > hub_threshold
            else None
        )
        contractions.append((mapping := mapping.drop("degree"), hubs))
        relabelled = _relabel_endpoint(
            _relabel_endpoint(edges, "source", "target", mapping, hubs),
            "target",
            "source",
            mapping,
            hubs,
        )
        new_source = F.col("new_source")
        new_target = F.col("new_target")
        contracted = relabelled.where(new_source != new_target).select(
            F.least(new_source, new_target), F.greatest(new_source, new_target)
        )
        edges, edge_count = materialize_and_measure(
            contracted.toDF("source", "target").distinct(), F.count("*")
        )

    # Only hubs can absorb many nodes in one iteration, so only they need salting when unwinding the contractions.
    components, _ = contractions.pop()
    for mapping, hubs in reversed(contractions):
        resolved = _relabel_endpoint(mapping, "component", "node", components, hubs)
        components = resolved.select(
            "node", F.coalesce("new_component", "component").alias("component")
        )
    return materialize(components)


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = ("source", "target")
    hashed = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"), F.col(endpoint).alias("id")
        )
        for endpoint in endpoints
    ]
    candidates = edges.select(
        F.explode(F.array(*endpoints)).alias("node"), F.least(*hashed).alias("lowest")
    )
    return candidates.groupBy("node").agg(
        F.min("lowest")["id"].alias("component"), F.count("*").alias("degree")
    )


def _relabel_endpoint(
    edges: DataFrame,
    endpoint: str,
    other_endpoint: str,
    mapping: DataFrame,
    hubs: DataFrame | None,
) -> DataFrame:
    """Add ``new_<endpoint>`` by looking up the node in ``mapping``. Hub edges are salted by their other endpoint."""
    labels = mapping.toDF(endpoint, f"new_{endpoint}")
    if hubs is None:
        return edges.join(labels, endpoint, "left")
    hot_keys = HotKeys.listed(hubs.select(F.col("node").alias(endpoint)), [endpoint])
    return (
        hot_keys.spread(edges, F.hash(other_endpoint))
        .join(hot_keys.repeat(labels), [endpoint, SALT], "left")
        .drop(SALT)
    )


def shortest_paths(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return the minimum ``length`` and fewest ``hops`` at that length for each ``node`` reachable from ``start_nodes``.

    ``edges`` are directed, with ``source``, ``target`` and a positive ``length``. Each iteration extends and writes
    only the frontier of paths that improve on all known ones, until the frontier is empty.
    """
    spark = edges.sparkSession
    paths_dir = new_path(edges.sparkSession, "paths")
    out_edges = SaltedEdges(edges.select("source", "target", "length"))
    frontier = start_nodes.select(
        "node",
        F.struct(F.lit(0.0).alias("length"), F.lit(0).alias("hops")).alias("path"),
    )
    reader = spark.read.schema(frontier.schema).option("recursiveFileLookup", True)
    for hops in count(1):
        observation = Observation()
        frontier.observe(observation, F.count("*").alias("paths")).write.parquet(
            f"{paths_dir}/{hops}"
        )
        known_paths = reader.parquet(paths_dir)
        if not observation.get["paths"]:
            return (
                known_paths.groupBy("node")
                .agg(F.min("path").alias("path"))
                .select("node", "path.*")
            )
        paths_by_target = out_edges.follow(
            reader.parquet(f"{paths_dir}/{hops}")
        ).groupBy("target")
        candidate = F.struct(
            F.min(F.col("path.length") + F.col("length")).alias("length"),
            F.lit(hops).alias("hops"),
        )
        is_dominated = (F.col("target") == F.col("node")) & (
            F.col("path") <= F.col("offer")
        )
        frontier = (
            paths_by_target.agg(candidate.alias("offer"))
            .join(known_paths, is_dominated, "left_anti")
            .toDF("node", "path")
        )


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return the PageRank ``score`` of each ``node``, given directed edges with ``source``, ``target`` and ``weight``.

    Scores sum to 1. Dangling nodes (no outgoing edges) distribute their score uniformly across all nodes.
    """
    endpoints = edges.select(F.col("source").alias("node"), "weight").union(
        edges.select("target", F.lit(0))
    )
    outflows = endpoints.groupBy("node").agg(F.sum("weight").alias("outflow"))
    nodes, node_count = materialize_and_measure(outflows, F.count("*"))
    out_edges = SaltedEdges(edges)
    uniform_score = 1 / max(node_count, 1)
    dangling_mass_expr = F.coalesce(
        F.sum(F.when(F.col("outflow") == 0, F.col("score"))), F.lit(0.0)
    )

    scores, dangling_mass = materialize_and_measure(
        nodes.withColumn("score", F.lit(uniform_score)), dangling_mass_expr
    )
    for _ in range(iterations):
        base_scores = nodes.withColumn(
            "score", F.lit((1 - damping + damping * dangling_mass) * uniform_score)
        )
        contributions = out_edges.follow(scores).select(
            "target",
            F.lit(0),
            damping * F.col("score") * F.col("weight") / F.col("outflow"),
        )
        new_scores = (
            base_scores.union(contributions)
            .groupBy("node")
            .agg(F.sum("outflow").alias("outflow"), F.sum("score").alias("score"))
        )
        scores, dangling_mass = materialize_and_measure(new_scores, dangling_mass_expr)
    return scores.drop("outflow")
