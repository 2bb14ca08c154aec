"""Connected components of a large graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.frames import join_skewed
from tripflow.storage.scratch import ScratchScope, MaterializedTable


def connected_components(
    scratch: ScratchScope, edge_list: DataFrame
) -> MaterializedTable:
    """Map each ``node`` in a two-column edge list to ``root``, the minimum node in its component.

    Root nodes have no output row. Large-star and small-star steps alternate until every component
    is a star (Kiveris et al., 2014). Both need only each node's minimum neighbour, which is
    partially aggregated map-side, so high-degree nodes do not cause skew.
    """
    src, dst = (edge_list[i] for i in range(2))
    without_self_loops = edge_list.filter(src != dst)
    canonical_edges = without_self_loops.select(F.greatest(src, dst), F.least(src, dst))
    edges = scratch.store(canonical_edges.toDF("node", "root").distinct())
    step = _large_star
    next_step = _small_star
    unchanged_steps = 0
    while edges.count and unchanged_steps < 2:
        least = scratch.store(
            edges.rows.groupBy(F.col("node").alias("centre")).agg(
                F.min("root").alias("least")
            )
        )
        updated = (
            step(edges.rows, least)
            .groupBy("node", "root")
            .agg(F.max("moved").alias("moved"))
        )
        prev_edges = edges
        edges = scratch.store(updated, moved=F.count_if("moved"))
        scratch.free(prev_edges, least)
        unchanged_steps = 0 if edges.measures["moved"] else unchanged_steps + 1
        step, next_step = next_step, step
    return edges.select("node", "root")


def _large_star(edges: DataFrame, least: MaterializedTable) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = join_skewed(
        edges.withColumnRenamed("root", "centre"), least, "centre", how="left"
    )
    return joined.select(
        "node",
        F.coalesce("least", "centre").alias("root"),
        F.isnotnull("least").alias("moved"),
    )


def _small_star(edges: DataFrame, least: MaterializedTable) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    changed = F.col("root") != F.col("least")
    return join_skewed(
        edges.withColumnRenamed("node", "centre"), least, "centre"
    ).select(
        F.when(changed, F.col("root")).otherwise(F.col("centre")).alias("node"),
        F.col("least").alias("root"),
        changed.alias("moved"),
    )
