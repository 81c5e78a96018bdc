"""Near-duplicate document clustering, using Order MinHash for candidates and banded alignment for verification.

Two texts match if both the Jaccard similarity of their occurrence-labelled word k-mers and their edit similarity,
1 - word edits / word count of the longer text, are at least `similarity`. Texts with the same passages in a
different order therefore do not match. A cluster is a connected component of the match graph.

Exact duplicates are collapsed first. Each text is then verified against the most central text in each of its
buckets, which merges nearly all of a large cluster in linear time. The remaining texts become pivots, a bounded
number per iteration, until no clusters can be merged. Two exact bounds, based on k-mers unique to one text and on
parity bits, prune only pairs that cannot match, so no candidate match between clusters is skipped.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from farelake.llm import order_minhash
from farelake.llm.corpus import text_hash, select_texts
from farelake.llm.tasks import map_rows
from farelake.operators.graph import connected_components
from farelake.operators.joins import Lookup, lookup_join
from farelake.operators.ranking import top_per_group
from farelake.scratch import carry_over, materialize_with_metric

# Approximate number of pivots per bucket in the first iteration. Doubles with each further iteration.
PIVOTS = 1024
PARITY_WORDS = 32
# Texts with at most this many k-mers get additional buckets from a sketch with fewer picks.
SHORT_KMERS = 64
_EPSILON = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Texts that share s of their u k-mers, in the same order, collide in a hash table with probability C(s, picks) /
    C(u, picks). For long texts this is close to J^picks at Jaccard similarity J, but for short texts it is much
    lower, so they get a second sketch with `short_picks`. With the defaults, the false negative rate is 3 per
    million for long pairs at exactly 0.8, and below 6 per million at any length.
    """

    similarity: float = 0.8
    kmer_words: int = 5
    picks: int = 5
    tables: int = 32

    @property
    def unshared(self) -> float:
        """The maximum fraction of two matching texts' k-mers that can occur in only one of them."""
        return (1 - self.similarity) / (1 + self.similarity) + _EPSILON

    @property
    def short_picks(self) -> int:
        """The largest number of picks at which matching short texts collide at least as often as long ones."""
        overlaps = [
            (math.ceil(self.similarity * size - _EPSILON), size)
            for size in range(1, 2 * SHORT_KMERS)
        ]

        def meets_recall_target(picks: int) -> bool:
            return all(
                shared >= picks
                and math.comb(shared, picks) / math.comb(size, picks)
                >= self.similarity**self.picks
                for shared, size in overlaps
                if shared < size
            )

        return max(filter(meets_recall_target, range(1, self.picks + 1)), default=1)


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id` with its cluster's smallest id (`class_id`) and row count (`class_size`).

    Case and ASCII punctuation are ignored. Null, empty and blank texts form one cluster; a text shorter than a
    k-mer matches only its exact duplicates. Duplicate rows are preserved, and other columns are dropped.
    """
    return _assign_clusters(docs, config).select(
        "doc_id", col("first.doc_id").alias("class_id"), "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one full row per cluster, the one with the smallest id, even if the input has duplicate rows."""
    keys = ["doc_id", "text_hash"]
    duplicates = _assign_clusters(docs, config).filter(col("class_size") > 1)
    keep_flags = duplicates.groupBy(
        *keys, (struct(*keys) == col("first")).alias("stays")
    ).count()
    flagged = lookup_join(
        select_texts(docs, text_hash(), struct("*").alias("row")).drop("text"),
        keep_flags,
        keys,
    )
    unique_rows = flagged.filter(
        col("stays").isNull() | (col("stays") & (col("count") == 1))
    )
    repeated_rows = flagged.filter(col("stays") & (col("count") > 1))
    deduplicated = top_per_group(
        repeated_rows, keys, [col("row").cast("string")], 1, "rank"
    )
    return unique_rows.select("row.*").union(deduplicated.select("row.*"))


def _assign_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's `doc_id` and `text_hash`, those of its cluster representative (`first`), and `class_size`."""
    sketches = carry_over(
        _compute_sketches(docs, config).withColumn("row", monotonically_increasing_id())
    )
    digest_groups = sketches.groupBy("digest").agg(
        F.min("row").alias("original"), F.count("*").alias("copies")
    )
    rows = lookup_join(sketches, digest_groups.filter(col("copies") > 1), ["digest"])
    rows = rows.withColumn("node", coalesce("original", "row"))
    labels = _compute_cluster_labels(
        docs, rows.filter(col("node") == col("row")), config
    )

    rows = lookup_join(rows.select("doc_id", "text_hash", "node"), labels, ["node"])
    rows = rows.select("doc_id", "text_hash", coalesce("class", "node").alias("class"))
    row_key = struct("doc_id", "text_hash")
    min_key = min_by(row_key, struct(col("doc_id").isNull(), row_key)).alias("first")
    clusters = (
        rows.groupBy("class")
        .agg(min_key, F.count("*").alias("class_size"))
        .filter(col("class_size") > 1)
    )
    singleton_defaults = {
        "first": coalesce("first", row_key),
        "class_size": coalesce("class_size", lit(1)),
    }
    return lookup_join(rows, clusters, ["class"]).withColumns(singleton_defaults)


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_rows(rows: Iterator[dict]) -> Iterator[dict]:
        sketcher = order_minhash.Sketcher(config.tables, config.picks)
        short_sketcher = order_minhash.Sketcher(config.tables, config.short_picks)
        for row in rows:
            words = order_minhash.tokenize(row.pop("text"))
            kmers = order_minhash.labelled_kmers(
                order_minhash.hash_words(words), config.kmer_words
            )
            buckets = sketcher.sketch(kmers)
            if len(kmers) <= SHORT_KMERS:
                buckets = np.union1d(buckets, short_sketcher.sketch(kmers))
            yield row | {
                "digest": xxh3_128_digest(b" ".join(words)),
                "buckets": buckets,
            }

    schema = "doc_id bigint, text_hash bigint, digest binary, buckets array<bigint>"
    return map_rows(select_texts(docs, text_hash()), sketch_rows, schema)


def _compute_cluster_labels(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the cluster label (`class`) of each distinct text (`node`) that shares a bucket with another."""
    exploded = nodes.select(
        "node", "doc_id", "text_hash", explode("buckets").alias("bucket")
    )
    shared_buckets = exploded.groupBy("bucket").count().filter(col("count") > 1)
    members = carry_over(lookup_join(exploded, shared_buckets, ["bucket"], "inner"))
    # Total bucket size approximates centrality: texts in larger buckets are more similar to the other members.
    candidates = members.groupBy("node", "doc_id", "text_hash").agg(
        F.sum("count").alias("centrality")
    )
    candidates = lookup_join(
        select_texts(docs, text_hash()), candidates, ["doc_id", "text_hash"], "inner"
    )
    unique_candidates = top_per_group(candidates, ["node"], ["text_hash"], 1, "rank")
    words = carry_over(_words(unique_candidates, config))

    states = Lookup(
        _compute_similarity_bounds(words, config).withColumn("class", col("node")),
        ["node"],
    )
    members = states.attach(members.select("bucket", "node"), "inner")
    pivots = members.groupBy("bucket").agg(
        F.max(struct("centrality", "node"))["node"].alias("node")
    )
    states = _verify_against_pivots(members, pivots, states, words, config)
    for iteration in count():
        members = _unresolved_members(
            states.attach(members.select("bucket", "node"), "inner")
        )
        members, max_unresolved = materialize_with_metric(
            members, F.max("outsiders"), carry_over
        )
        pivot_budget = PIVOTS * 2**iteration
        is_pivot = col("is_outsider") & (
            pmod(xxhash64("node", lit(iteration)), "outsiders") < pivot_budget
        )
        if max_unresolved:
            states = _verify_against_pivots(
                states.attach(members, "inner"),
                members.filter(is_pivot),
                states,
                words,
                config,
            )
        if (max_unresolved or 0) <= pivot_budget:
            return states.rows.select("node", "class")
        members = members.filter(~is_pivot)


def _words(rows: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each `node`'s hashed `words`, with the `size` and `parity` bits of its k-mer set."""

    def hash_rows(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            words = order_minhash.hash_words(order_minhash.tokenize(row.pop("text")))
            kmers = order_minhash.labelled_kmers(words, config.kmer_words)
            parity = order_minhash.parity_bits(kmers, PARITY_WORDS)
            yield row | {"words": words.tobytes(), "size": len(kmers), "parity": parity}

    schema = "node bigint, centrality bigint, words binary, size bigint, parity array<bigint>"
    return map_rows(rows.select("node", "centrality", "text"), hash_rows, schema)


def _compute_similarity_bounds(words: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each `node`'s `size`, `parity` and `slack`. Two nodes can match only if their total slack is >= 0.

    A k-mer unique to one candidate is never shared, so it counts against the mismatch budget. This prunes texts
    that share only boilerplate, and the outliers of a large cluster, without a pairwise comparison.
    """

    def extract_kmers(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            kmers = order_minhash.labelled_kmers(
                np.frombuffer(row["words"], np.uint64), config.kmer_words
            )
            yield {"node": row["node"], "kmers": kmers.view(np.int64)}

    kmers = map_rows(
        words.select("node", "words"), extract_kmers, "node bigint, kmers array<bigint>"
    )
    kmer_counts = kmers.withColumn("kmer", explode("kmers")).groupBy("kmer")
    kmer_counts = kmer_counts.agg(
        F.min("node").alias("node"), F.count("*").alias("holders")
    )
    unique_counts = (
        kmer_counts.filter(col("holders") == 1)
        .groupBy("node")
        .agg(F.count("*").alias("private"))
    )
    node_stats = words.join(unique_counts, "node", "left").fillna({"private": 0})
    candidates = node_stats.filter(
        col("private") <= (1 - config.similarity + _EPSILON) * col("size")
    )
    slack = config.unshared * col("size") - col("private")
    return candidates.select(
        "node", "centrality", "size", "parity", slack.alias("slack")
    )


def _unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members with enough slack to match a text from another cluster in the same bucket.

    A bucket's `leader` is the cluster with the most slack. Any new match must involve one of the `outsiders`,
    the members of the other clusters.
    """
    clusters = members.groupBy("bucket", "class").agg(
        F.max("slack").alias("slack"), F.count("*").alias("members")
    )
    leaders = top_per_group(
        clusters, ["bucket"], [desc("slack"), "class"], 2, "rank"
    ).groupBy("bucket")
    leaders = leaders.agg(
        min_by("class", "rank").alias("leader"),
        min_by("members", "rank").alias("insiders"),
        F.max("slack").alias("best"),
        F.max(when(col("rank") == 2, col("slack"))).alias("second"),
    )
    unresolved = leaders.filter(col("best") + col("second") >= 0).join(
        members.groupBy("bucket").count(), "bucket"
    )
    is_non_leader = col("class") != col("leader")
    non_leader_count = col("count") - col("insiders")
    max_other_slack = when(is_non_leader, col("best")).otherwise(col("second"))
    candidates = lookup_join(members, unresolved, ["bucket"], "inner").filter(
        col("slack") + max_other_slack >= 0
    )
    return candidates.select(
        "bucket",
        "node",
        is_non_leader.alias("is_outsider"),
        non_leader_count.alias("outsiders"),
    )


def _verify_against_pivots(
    members: DataFrame,
    pivots: DataFrame,
    states: Lookup,
    words: DataFrame,
    config: SimilarityConfig,
) -> Lookup:
    """Verify each member against its bucket's candidate pivots and return the node states with clusters merged."""
    pivots = states.attach(pivots.select("bucket", "node"), "inner")
    pivots = pivots.select("bucket", struct(*states.rows.columns).alias("pivot"))
    candidates = lookup_join(members, pivots, ["bucket"], "inner").filter(
        _is_candidate_pair(config)
    )
    sides = struct("node", "class"), struct("pivot.node", "pivot.class")
    pairs = candidates.select(
        least(*sides).alias("one"), greatest(*sides).alias("other")
    ).select("one.*", "other.*")
    components = connected_components(
        _verified_edges(
            pairs.toDF("node", "source", "other", "target").distinct(), words, config
        )
    )
    merged = lookup_join(
        states.rows, components.withColumnRenamed("node", "class"), ["class"]
    )
    return Lookup(
        merged.withColumn("class", coalesce("component", "class")).drop("component"),
        ["node"],
    )


def _is_candidate_pair(config: SimilarityConfig) -> Column:
    hamming_sql = " + ".join(
        f"bit_count(get(parity, {i}) ^ get(pivot.parity, {i}))"
        for i in range(PARITY_WORDS)
    )
    return (
        (col("class") != col("pivot.class"))
        & (col("slack") + col("pivot.slack") >= 0)
        & (expr(hamming_sql) <= config.unshared * (col("size") + col("pivot.size")))
    )


def _verified_edges(
    pairs: DataFrame, words: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the `source` and `target` clusters of the pairs that pass the exact Jaccard and edit distance checks."""

    def verify_pairs(pairs: Iterator[dict]) -> Iterator[dict]:
        for pair in pairs:
            sequences = [
                np.frombuffer(pair.pop(side), np.uint64)
                for side in ("words", "other_words")
            ]
            kmers = (
                order_minhash.labelled_kmers(sequence, config.kmer_words)
                for sequence in sequences
            )
            max_edits = math.floor(
                (1 - config.similarity + _EPSILON) * max(map(len, sequences))
            )
            passes_jaccard = order_minhash.jaccard(*kmers) >= config.similarity
            if (
                passes_jaccard
                and order_minhash.banded_distance(*sequences, max_edits) is not None
            ):
                yield pair

    # The centre of a large cluster is a hot key in these joins; adaptive query execution handles the skew.
    words = words.select("node", "words")
    pairs_with_words = pairs.join(words, "node").join(
        words.toDF("other", "other_words"), "other"
    )
    return map_rows(pairs_with_words, verify_pairs, "source bigint, target bigint")
