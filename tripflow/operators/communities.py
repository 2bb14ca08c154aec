"""Detect communities of cells in the trip network so that most trips stay within a community.

The objective is modularity (Newman and Girvan, 2004). Communities start as square blocks. Cells
then move to their most strongly connected community, as in the Louvain method, and finally whole
communities are merged.
"""

from itertools import chain, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.geometry import encode_cell_id, decode_cell_id
from tripflow.operators.network import (
    BROADCAST_LIMIT_NODES,
    Network,
    open_network,
    trip_links,
)
from tripflow.storage.workspace import (
    free,
    materialize,
    materialize_with_metrics,
    materialize_as_table,
)

# Stop moving cells once two sweeps, one per half of the cells, gain less modularity than this.
_MIN_SWEEP_GAIN = 0.002


def detect_communities(
    trips: DataFrame,
    cells_per_degree: int,
    block_cells: int = 20,
    min_gain: float = 0.0005,
    broadcast_limit: int = BROADCAST_LIMIT_NODES,
) -> DataFrame:
    """Assign each cell to a community, identified by the community's south-westernmost cell.

    The modularity is at least that of the initial blocks of ``block_cells`` cells per side, and
    merging any two communities would not increase it by more than ``min_gain``.
    """
    directed_edges = trip_links(trips, cells_per_degree).filter("source != target")
    # Edges are undirected. A zero-weight self-loop keeps each cell's current community a candidate.
    edges = (
        directed_edges.selectExpr(
            "least(source, target) AS a", "greatest(source, target) AS b"
        )
        .groupBy("a", "b")
        .count()
        .selectExpr("stack(2, a, b, b, a) AS (source, target)", "count AS weight")
    )
    edges = materialize(edges)
    block_id = encode_cell_id(
        *(F.floor(axis / block_cells) for axis in decode_cell_id(F.col("node")))
    )
    assignments, metrics = materialize_with_metrics(
        edges.groupBy(F.col("target").alias("node"))
        .agg(F.sum("weight").alias("degree"))
        .withColumn("community", block_id),
        ends=F.sum("degree"),
    )
    if metrics["ends"]:
        self_loops = assignments.select("node", "node", F.lit(0))
        with open_network(edges.union(self_loops), broadcast_limit) as network:
            assignments = _move_cells(network, assignments, metrics["ends"])
            assignments = _merge_communities(
                network, assignments, metrics["ends"], min_gain
            )

    labels = assignments.groupBy("community").agg(F.min("node").alias("name"))
    return assignments.join(labels, "community").select(
        *decode_cell_id(F.col("node")), *decode_cell_id(F.col("name"), "community")
    )


def _move_cells(
    network: Network, assignments: DataFrame, total_degree: int
) -> DataFrame:
    """Move cells between communities until modularity converges, and return the best assignments.

    Sweeps alternate between two halves of the cells so that neighbours do not swap indefinitely.
    """
    best_assignments = assignments
    scores = []
    checkpoints = []
    for sweep in count():
        candidates = assignments.withColumnRenamed("community", "option")
        community_degrees = candidates.groupBy("option").agg(
            F.sum("degree").alias("total")
        )
        is_current = F.col("option") == F.col("community")
        others_degree = F.col("total") - F.when(is_current, F.col("degree")).otherwise(
            0
        )
        score = (
            F.col("weight") - F.col("degree") / total_degree * others_degree
        ) / total_degree
        best_moves, metrics = materialize_with_metrics(
            network.send(candidates.drop("degree"))
            .groupBy("node", "option")
            .agg(F.sum("weight").alias("weight"))
            .join(network.small(assignments), "node")
            .join(network.small(community_degrees), "option")
            .groupBy(*assignments.columns)
            .agg(
                F.sum(F.when(is_current, score)).alias("own_fit"),
                F.max(F.struct(score, is_current, "option")).option.alias("choice"),
            ),
            materialize_as_table,
            # This sum differs from the modularity by a constant.
            fit=F.sum("own_fit"),
        )
        scores.append(metrics["fit"])
        if scores[-1] == max(scores):
            best_assignments = assignments
            free(*checkpoints[:-1])
        checkpoints.append(best_moves)
        if sweep >= 2 and max(scores) - max(scores[:-2]) < _MIN_SWEEP_GAIN:
            return best_assignments
        can_move = F.pmod(F.xxhash64("node"), 2) == sweep % 2
        community = F.when(can_move, F.col("choice")).otherwise(F.col("community"))
        assignments = best_moves.select("node", "degree", community.alias("community"))


def _merge_communities(
    network: Network, assignments: DataFrame, total_degree: int, min_gain: float
) -> DataFrame:
    """Greedily merge community pairs until no merge increases modularity by more than ``min_gain``.

    A merge gains less than the pair's share of all trips, so fewer than ``1 / min_gain`` pairs
    can qualify. Only those are collected to the driver.
    """
    while True:
        degree_shares = assignments.groupBy("community").agg(
            (F.sum("degree") / total_degree).alias("share")
        )
        gain = 2 * (
            F.col("weight") / total_degree - F.col("share") * F.col("other_share")
        )
        pairs = (
            network.send(assignments.select("node", F.col("community").alias("other")))
            .join(network.small(assignments), "node")
            .filter("community < other")
            .groupBy("community", "other")
            .agg(F.sum("weight").alias("weight"))
            .join(network.small(degree_shares), "community")
            .join(network.small(degree_shares.toDF("other", "other_share")), "other")
            .select(gain.alias("gain"), "community", "other")
            .filter(F.col("gain") > min_gain)
        )
        merged_into: dict[int, int] = {}
        for _, community, other in sorted(pairs.collect(), reverse=True):
            if community not in merged_into and other not in merged_into:
                merged_into[community] = merged_into[other] = community
        if not merged_into:
            return assignments
        id_map = F.create_map(*map(F.lit, chain(*merged_into.items()))).cast(
            "map<bigint, bigint>"
        )
        merged_id = F.coalesce(F.try_element_at(id_map, "community"), "community")
        assignments = materialize(assignments.withColumn("community", merged_id))
