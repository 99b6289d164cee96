"""Extract the dense k-core of the rating matrix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.ratings import RATING_KEY
from halfstar.operators.joins import Lookup, attach, union_by_name
from halfstar.operators.totals import counts_by_id
from halfstar.sources.scratch import materialize, release

MIN_PAIRS = 10


def compute_k_core(ratings: DataFrame, min_pairs: int = MIN_PAIRS) -> DataFrame:
    """Find the largest user-movie subgraph in which every node has degree at least ``min_pairs``.

    Edges are distinct (user, movie) pairs. Returns ``side``, ``id`` and the degree ``n`` within the
    core. Nodes below the threshold are pruned until none remain. Each iteration only subtracts the
    edges of the newly pruned nodes, which soon become few enough to broadcast. The edge list is
    compacted whenever half of its edges have been removed.
    """
    edges = Lookup.build(ratings.select(*RATING_KEY).distinct(), *RATING_KEY)
    degrees = materialize(counts_by_id(edges.rows))
    is_low_degree = F.col("n") < min_pairs
    while True:
        n_nodes, n_pruned, degree_sum = degrees.agg(
            F.count("*"), F.count_if(is_low_degree), F.sum("n")
        ).first()
        if n_pruned == 0:
            release(edges.rows)
            return degrees
        if degree_sum <= edges.n_rows:
            nodes = Lookup(degrees.drop("n"), ("side", "id"), n_nodes)
            old_edges = edges.rows
            active_edges = attach(
                old_edges, nodes.side("user"), nodes.side("movie"), how="semi"
            )
            edges = Lookup.build(active_edges, *RATING_KEY)
            release(old_edges)
        pruned = Lookup(
            degrees.filter(is_low_degree).drop("n"), ("side", "id"), n_pruned
        )
        decrements = (
            attach(edges.rows, pruned.side(side), how="semi").selectExpr(
                f"'{other}' AS side", f"{other}_id AS id", "-1L AS n", "false AS alive"
            )
            for side, other in (("user", "movie"), ("movie", "user"))
        )
        updated_degrees = materialize(
            union_by_name(
                degrees.filter(~is_low_degree).withColumn("alive", F.lit(True)),
                *decrements,
            )
            .groupBy("side", "id")
            .agg(F.sum("n").alias("n"), F.bool_or("alive").alias("alive"))
            .filter("alive")
            .drop("alive")
        )
        release(degrees)
        degrees = updated_degrees
