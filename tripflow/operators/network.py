"""Iterative graph algorithms on the network of trips between grid cells."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.clock import HOUR, MINUTE
from tripflow.functions.geometry import Point, encode_cell_id, decode_cell_id, grid_cell
from tripflow.functions.trips import dropoff_point, duration_seconds, pickup_point
from tripflow.operators.records import filter_routed_trips
from tripflow.operators.summaries import compute_median_bounds
from tripflow.session import session_settings
from tripflow.storage.workspace import free, materialize, materialize_with_metrics

BROADCAST_LIMIT_NODES = 1_000_000
_LINKS_PER_PARTITION = 50_000
_STEPS_PER_CHECK = 6
_MAX_ACCELERATED_CHECKS = 20
# Virtual node through which PageRank teleports are routed. Its ID is below every cell ID.
_TELEPORT_NODE = -(2**62)
_TELEPORT_RETAINED_SHARE = 0.25
# A path's seconds and link count are packed into one integer, so that a minimum orders by both.
_LINK_COUNT_BITS = 24


@dataclass(frozen=True)
class Network:
    """A directed graph of (``source``, ``target``, ``weight``) links, partitioned by target."""

    links: DataFrame
    broadcastable: bool

    def small(self, nodes: DataFrame) -> DataFrame:
        """Add a broadcast hint to a table of at most one row per node, or a merge hint if large."""
        return F.broadcast(nodes) if self.broadcastable else nodes.hint("merge")

    def send(self, values: DataFrame) -> DataFrame:
        """Return each link as ``node`` (its target) and ``weight``, joined to its source's values.

        If the values can be broadcast, grouping the result by ``node`` needs no shuffle.
        """
        sources = self.small(values.withColumnRenamed("node", "source"))
        return self.links.join(sources, "source").withColumnRenamed("target", "node")

    def propagate(self, values: DataFrame, agg_expr: Column) -> DataFrame:
        """Run several supersteps, setting each node's ``value`` to ``agg_expr`` over its messages.

        A node's initial value is kept as ``before``, alongside its other columns.
        """
        updated = values
        for _ in range(_STEPS_PER_CHECK):
            updated = self.send(updated).groupBy("node").agg(agg_expr.alias("value"))
        return updated.join(
            self.small(values.withColumnRenamed("value", "before")), "node", "left"
        )


@contextmanager
def open_network(links: DataFrame, broadcast_limit: int) -> Iterator[Network]:
    """Yield a network whose links are checkpointed, and cached until the context exits."""
    spark = links.sparkSession
    links = materialize(links)
    link_count, node_count = links.agg(F.count("*"), F.count_distinct("target")).first()
    max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(link_count // _LINKS_PER_PARTITION + 1, max_partitions)
    links = links.repartition(num_partitions, "target")
    # Disable AQE: sizes are known, and replanning after each step would cost more than the step.
    static_plan_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.broadcastTimeout": -1,
    }
    with session_settings(spark, static_plan_conf):
        try:
            yield Network(links.persist(), broadcastable=node_count <= broadcast_limit)
        finally:
            links.unpersist()


def trip_links(trips: DataFrame, cells_per_degree: int) -> DataFrame:
    """Add ``source`` and ``target`` cell IDs to fleet trips with a valid pickup and drop-off."""
    return filter_routed_trips(trips).withColumns(
        {
            "source": encode_cell_id(*grid_cell(pickup_point(), cells_per_degree)),
            "target": encode_cell_id(*grid_cell(dropoff_point(), cells_per_degree)),
        }
    )


def compute_pagerank(
    trips: DataFrame,
    cells_per_degree: int,
    damping: float = 0.85,
    tolerance: float = 5e-9,
    broadcast_limit: int = BROADCAST_LIMIT_NODES,
) -> DataFrame:
    """Compute the weighted PageRank of each cell where a trip starts or ends (Brin and Page, 1998).

    Iterates until no rank's relative change between two convergence checks exceeds ``tolerance``.
    """
    routes = materialize(
        trip_links(trips, cells_per_degree).groupBy("source", "target").count()
    )
    is_self_loop = F.col("source") == F.col("target")
    endpoints = routes.select(
        F.col("source").alias("node"),
        "count",
        F.when(is_self_loop, F.col("count")).alias("staying"),
    ).unionByName(
        routes.select(F.col("target").alias("node")), allowMissingColumns=True
    )
    cells, metrics = materialize_with_metrics(
        endpoints.groupBy("node").agg(
            F.sum("count").alias("starting"),
            (1 - F.zeroifnull(damping * F.sum("staying") / F.sum("count"))).alias(
                "leaves"
            ),
        ),
        count=F.count("*"),
    )
    cell_count = max(metrics["count"], 1)

    # Route teleports through a virtual node and fold self-loops into a longer holding time, so a
    # step is a single join and sum. The virtual node retains a share to stop ranks oscillating.
    teleport = F.lit(_TELEPORT_NODE)
    teleport_prob = F.when(F.isnull("starting"), 1).otherwise(1 - damping)
    transition_prob = damping * F.col("count") / F.col("starting")
    links = (
        routes.filter(~is_self_loop)
        .join(cells, F.col("source") == F.col("node"))
        .select("source", "target", (transition_prob / F.col("leaves")).alias("weight"))
        .union(cells.select("node", teleport, teleport_prob / F.col("leaves")))
        .union(
            cells.select(
                teleport, "node", F.lit((1 - _TELEPORT_RETAINED_SHARE) / cell_count)
            )
        )
        .union(
            trips.sparkSession.range(1).select(
                teleport, teleport, F.lit(_TELEPORT_RETAINED_SHARE)
            )
        )
    )
    with open_network(links, broadcast_limit) as network:
        steady_state = _solve_steady_state(network, cells, 1 / cell_count, tolerance)

    raw_rank = F.col("value") / F.col("leaves")
    ranks, metrics = materialize_with_metrics(
        steady_state.join(cells, "node"), total=F.sum(raw_rank)
    )
    normalised_rank = raw_rank / (metrics["total"] or 1.0)
    return ranks.select(
        *decode_cell_id(F.col("node")), normalised_rank.alias("flow_rank")
    )


def _solve_steady_state(
    network: Network, nodes: DataFrame, uniform_rank: float, tolerance: float
) -> DataFrame:
    """Compute each node's steady-state ``value`` by power iteration.

    After each check, Anderson acceleration (Anderson, 1965) mixes the last two results to minimise
    the residual, halving the steps. If that stalls, plain iteration takes over and always converges.
    """
    value = F.col("value")
    residual = F.col("value") - F.col("before")
    scale = F.abs(value) + uniform_rank
    residual_delta = (residual - F.col("last_change")) / scale
    null_double = F.lit(None).cast("double")
    state = nodes.select("node", F.lit(uniform_rank), null_double, null_double)
    ranks = None
    for iteration in count():
        previous_ranks = ranks
        state = state.toDF("node", "value", "last_value", "last_change")
        ranks, metrics = materialize_with_metrics(
            network.propagate(state, F.sum(value * F.col("weight"))),
            moving=F.count_if(~(F.abs(residual) <= tolerance * value).eqNullSafe(True)),
            mix=F.try_divide(
                F.sum(residual_delta * residual / scale),
                F.sum(residual_delta * residual_delta),
            ),
        )
        free(previous_ranks)
        if not metrics["moving"]:
            return ranks.select("node", value)
        mixing_weight = (
            (metrics["mix"] or 0) if iteration < _MAX_ACCELERATED_CHECKS else 0
        )
        accelerated_value = value - mixing_weight * (
            value - F.coalesce("last_value", value)
        )
        state = ranks.select("node", accelerated_value, value, residual)


def compute_shortest_travel_times(
    trips: DataFrame,
    destination: Point,
    cells_per_degree: int,
    plausible_seconds: tuple[int, int] = (MINUTE, 3 * HOUR),
    broadcast_limit: int = BROADCAST_LIMIT_NODES,
) -> DataFrame:
    """Compute each cell's shortest travel time to a destination, breaking ties by fewest links.

    A link's weight is the lower median duration of its trips. Bellman-Ford propagates costs
    backwards from the destination until none improves.
    """
    durations = trip_links(trips, cells_per_degree).withColumn(
        "seconds", duration_seconds()
    )
    valid_trips = durations.filter("source != target").filter(
        F.col("seconds").between(*plausible_seconds)
    )
    dest_node = encode_cell_id(
        *grid_cell(Point(*map(F.lit, destination)), cells_per_degree)
    )
    costs = trips.sparkSession.range(1).select(
        dest_node.alias("node"), F.lit(0).alias("value")
    )
    reversed_links = (
        compute_median_bounds(valid_trips, ["source", "target"], "seconds")
        .select("target", "source", F.shiftleft("lower", _LINK_COUNT_BITS) + 1)
        .union(costs.select("node", "node", "value"))
        .toDF("source", "target", "weight")
    )
    min_cost = F.min(F.expr("value + weight"))
    improved_count = F.count_if(F.expr("NOT value <=> before"))
    with open_network(reversed_links, broadcast_limit) as network:
        while True:
            new_costs = network.propagate(costs.select("node", "value"), min_cost)
            new_costs, metrics = materialize_with_metrics(
                new_costs, improved=improved_count
            )
            free(costs)
            costs = new_costs
            if not metrics["improved"]:
                break
    return costs.select(
        *decode_cell_id(F.col("node")),
        F.shiftright("value", _LINK_COUNT_BITS).alias("travel_seconds"),
        (F.col("value") % 2**_LINK_COUNT_BITS).cast("int").alias("link_count"),
    )
