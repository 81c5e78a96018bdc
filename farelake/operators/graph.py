"""PageRank and connected components on an edge list (`source`, `target`), implemented as joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from farelake.operators.joins import Lookup, lookup_join
from farelake.scratch import carry_over, materialize_with_metric

TOLERANCE = 1e-9
# Iterations per pass. Scores are materialized and checked for convergence once per pass.
STEPS_PER_PASS = 6


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute the PageRank `score` of each `node` from edges with a `weight` column.

    Dangling nodes distribute their score across all nodes. The scores are the normalised solution of
    x = 1 + damping * P^T x, solved iteratively. All iterations in a pass reuse one shuffle of the edges. After each
    pass, the scores are rescaled so that the graph's total outflow equals its inflow, which removes the
    slowest-decaying error component. Stops when the L1 change over a pass is within `tolerance` of the total score.
    """
    edges = carry_over(edges)
    endpoints = edges.select(col("source").alias("node"), "weight").union(
        edges.select("target", lit(0))
    )
    nodes = endpoints.groupBy("node").agg(F.sum("weight").alias("outgoing"))
    scores = carry_over(nodes.withColumn("score", lit(1.0)))
    links = lookup_join(
        edges.withColumnRenamed("source", "node"), scores, ["node"], "inner"
    )
    links = carry_over(
        links.select(
            "node", "target", (damping * col("weight") / col("outgoing")).alias("share")
        )
    )

    score = col("score")
    outflow = F.sum(score * when(col("outgoing") > 0, 1 - damping).otherwise(1))
    metrics = struct(
        F.sum(F.abs(score - col("before"))), F.sum(score), count("*") / outflow
    )
    while True:
        base_scores = scores.withColumns({"before": score, "score": lit(1.0)})
        for _ in range(STEPS_PER_PASS):
            contributions = links.join(scores.hint("shuffle_hash"), "node").select(
                "target", score * col("share")
            )
            inflow = base_scores.unionByName(
                contributions.toDF("node", "score"), allowMissingColumns=True
            )
            scores = inflow.groupBy("node").agg(
                *(F.sum(name).alias(name) for name in ("outgoing", "score", "before"))
            )
        scores, (delta, total, scale) = materialize_with_metric(
            scores, metrics, carry_over
        )
        if not total or delta <= tolerance * total:
            return scores.select("node", (score / lit(total)).alias("score"))
        scores = scores.withColumn("score", score * scale)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with its `component`, identified by one of the component's nodes.

    Contracts the graph until no edges remain. Each pass orders the nodes randomly and relabels every node with the
    minimum node within two hops. Stars collapse in one pass, and long chains take logarithmically many
    passes (Łącki, Mirrokni and Włodarczyk, "Connected components at scale via local contractions", 2018).
    """
    mappings = []
    while True:
        edges, edge_count = materialize_with_metric(
            _to_undirected(edges), count("*"), carry_over
        )
        if not edge_count:
            break
        mappings.append(_min_within_two_hops(edges, seed=len(mappings)))
        edges = _relabel_nodes(
            _relabel_nodes(edges, "source", mappings[-1]), "target", mappings[-1]
        )
    # Compose the mappings in reverse order, because those from later passes are smaller.
    labels = mappings.pop() if mappings else None
    for mapping in reversed(mappings):
        labels = Lookup(
            _relabel_nodes(mapping.rows.toDF("node", "name"), "name", labels).toDF(
                "_old", "_new"
            ),
            ["_old"],
        )
    return (labels.rows if labels else edges).toDF("node", "component")


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = least("source", "target").alias("source"), greatest(
        "source", "target"
    ).alias("target")
    return edges.filter(col("source") != col("target")).select(*endpoints).distinct()


def _min_within_two_hops(edges: DataFrame, seed: int) -> Lookup:
    def select_min_label(candidates: DataFrame) -> Lookup:
        sort_keys = (
            struct(xxhash64(column, lit(seed)), col(column).alias("name"))
            for column in edges.columns
        )
        return Lookup(
            candidates.groupBy("node")
            .agg(F.min(least(*sort_keys))["name"])
            .toDF("_old", "_new"),
            ["_old"],
        )

    incident_edges = edges.withColumn("node", explode(array("source", "target")))
    one_hop_min = select_min_label(incident_edges)
    return select_min_label(
        _relabel_nodes(
            _relabel_nodes(incident_edges, "source", one_hop_min), "target", one_hop_min
        )
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: Lookup) -> DataFrame:
    joined = mapping.attach(df.withColumn("_old", col(column)))
    return joined.withColumn(column, coalesce("_new", column)).select(*df.columns)
