"""URL filtering by score propagation over the host graph, using only built-in Spark functions.

Rules classify a subset of URLs, whose hosts become seeds. Trust propagates forward along links from
allowed seeds, since good hosts link to good hosts. Distrust propagates backward from blocked seeds,
since linking to a bad host is what makes a host suspicious. Both scores are personalised PageRank,
and together they classify any of a host's URLs that match no rule.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm import urls
from tripflow.llm.frames import join_uniform, join_skewed
from tripflow.llm.urls import ALLOW, BLOCK, UrlRule
from tripflow.storage.scratch import ScratchScope, MaterializedTable, store

_SCORE_COLUMNS = ("trust", "distrust")
_CHECKPOINT_INTERVAL = 5


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for score propagation and the blocking threshold.

    Paths of up to ``iterations`` links are followed, which truncates at most
    ``damping ** (iterations + 1)`` of the random walk's probability mass. A host is blocked if its
    distrust exceeds its trust and is at least ``min_distrust``, where 1 is the mean over all hosts.
    A host with more than ``edges_per_part`` edges has them split across multiple tasks.
    """

    damping: float = 0.85
    iterations: int = 20
    min_distrust: float = 1.0
    edges_per_part: int = 200_000


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    config: PropagationConfig = PropagationConfig(),
    link_parent_domains: bool = True,
) -> DataFrame:
    """Assign an ``allow`` or ``block`` verdict to each row of page_id, url and html.

    The output also includes ``page_id``, ``host``, ``path``, the name of the longest matching
    ``rule`` (or null), and the host's ``trust`` and ``distrust``. A matching rule takes precedence
    over the scores. A host's seed weights are the fractions of its pages that rules allow or block.
    Edges are the hyperlinks between hosts. ``link_parent_domains`` adds a bidirectional edge
    between each host and its parent domain, so hosts with the same owner share their reputation.

    A url that is null or has no host is excluded from the graph and allowed. Null html has no
    links, and null or duplicate ids pass through. Other columns are ignored, and empty input
    produces empty output.
    """
    parsed_pages = pages.select(
        "page_id",
        urls.url_host(F.col("url")).alias("host"),
        urls.url_path(F.col("url")).alias("path"),
        "html",
    ).withColumn("rule", urls.matching_rule(F.col("host"), F.col("path"), rules))
    pages_with_host = parsed_pages.filter(F.col("host") != "")
    seeds = pages_with_host.groupBy("host").agg(
        _verdict_fraction(ALLOW).alias("trust"),
        _verdict_fraction(BLOCK).alias("distrust"),
    )
    scores = score_hosts(
        extract_host_edges(pages_with_host, link_parent_domains), seeds, config
    )

    scored_pages = join_skewed(
        parsed_pages.drop("html"), scores, "host", how="left"
    ).fillna(0.0, _SCORE_COLUMNS)
    distrust = F.col("distrust")
    is_suspect = (distrust >= config.min_distrust) & (distrust > F.col("trust"))
    return scored_pages.select(
        "page_id",
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        F.coalesce("rule.verdict", F.when(is_suspect, BLOCK).otherwise(ALLOW)).alias(
            "verdict"
        ),
        *_SCORE_COLUMNS,
    )


def extract_host_edges(pages: DataFrame, link_parent_domains: bool = True) -> DataFrame:
    """Extract distinct (``source``, ``target``) host edges from ``host`` and ``html`` columns."""
    edges = pages.select(
        F.col("host").alias("source"),
        F.explode(urls.linked_hosts(F.col("html"))).alias("target"),
    )
    if link_parent_domains:
        parent_edges = (
            pages.select("host")
            .distinct()
            .withColumn("up", urls.parent_domain(F.col("host")))
        )
        edges = edges.union(parent_edges).union(parent_edges.select("up", "host"))
    return edges.filter(F.col("source") != F.col("target")).distinct()


def score_hosts(
    edges: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> MaterializedTable:
    """Compute ``trust`` and ``distrust`` for every ``host`` in the edges or seeds.

    ``seeds`` has the same three columns and holds the restart weights for the two random walks; a
    walk also restarts at a dangling node. Each score is normalised to a mean of 1, so thresholds
    are independent of graph size. A score with no seeds is 0 for every host.
    """
    with ScratchScope() as scratch:
        nodes, weighted_edges = _build_walk_graph(
            scratch, edges, seeds, config.edges_per_part
        )
        seed_scores = nodes.rows.select(
            "kind", "host", "parts", F.col("seed").alias("score")
        )
        scores, previous_checkpoints = seed_scores, []
        for iteration in range(1, config.iterations + 1):
            scores = _propagate_scores(
                scores, weighted_edges, seed_scores, config.damping
            )
            if iteration % _CHECKPOINT_INTERVAL == 0 and iteration < config.iterations:
                checkpoint = scratch.store(scores)
                scratch.free(*previous_checkpoints)
                scores, previous_checkpoints = checkpoint.rows, [checkpoint]

        score_sums = (
            F.sum(F.when(F.col("kind") == k, F.col("score"))).alias(k)
            for k in _SCORE_COLUMNS
        )
        raw = scratch.store(
            scores.groupBy("host").agg(*score_sums),
            **{k: F.sum(k) for k in _SCORE_COLUMNS},
        )
        scaled = {
            kind: F.col(kind) * (raw.count / (raw.measures[kind] or 1))
            for kind in _SCORE_COLUMNS
        }
        return store(raw.rows.withColumns(scaled))


def _verdict_fraction(verdict: str) -> Column:
    return F.count_if(F.col("rule.verdict") == verdict) / F.count("*")


def _build_walk_graph(
    scratch: ScratchScope, edges: DataFrame, seeds: DataFrame, edges_per_part: int
) -> tuple[MaterializedTable, MaterializedTable]:
    """Build nodes and weighted edges for both walks, tagged by ``kind`` so they run together."""
    edges = scratch.store(edges.select("source", "target")).rows
    forward_edges = edges.select(F.lit("trust"), "source", "target").toDF(
        "kind", "host", "next"
    )
    walk_edges = forward_edges.union(
        edges.select(F.lit("distrust"), "target", "source")
    )
    node_records = (
        seeds.unpivot("host", list(_SCORE_COLUMNS), "kind", "seed")
        .unionByName(walk_edges, allowMissingColumns=True)
        .unionByName(
            walk_edges.select("kind", F.col("next").alias("host")),
            allowMissingColumns=True,
        )
    )
    nodes = scratch.store(
        node_records.groupBy("kind", "host")
        .agg(
            F.coalesce(F.sum("seed"), F.lit(0.0)).alias("seed"),
            F.count("next").alias("degree"),
        )
        .withColumn("parts", F.ceil(F.col("degree") / edges_per_part))
    )
    weighted_edges = join_skewed(walk_edges, nodes, "kind", "host").select(
        "kind",
        "host",
        F.pmod(F.xxhash64("next"), "parts").alias("part"),
        "next",
        (1 / F.col("degree")).alias("weight"),
    )
    return nodes, scratch.store(weighted_edges)


def _propagate_scores(
    scores: DataFrame, edges: MaterializedTable, seed_scores: DataFrame, damping: float
) -> DataFrame:
    """Run one PageRank iteration: sum each node's seed weight and damped incoming scores."""
    senders = scores.filter("parts > 0 AND score > 0").select(
        "kind",
        "host",
        "score",
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
    )
    contributions = join_uniform(senders, edges, "kind", "host", "part").select(
        "kind",
        F.col("next").alias("host"),
        (damping * F.col("score") * F.col("weight")).alias("score"),
    )
    by_node = seed_scores.unionByName(contributions, allowMissingColumns=True).groupBy(
        "kind", "host"
    )
    return by_node.agg(F.max("parts").alias("parts"), F.sum("score").alias("score"))
