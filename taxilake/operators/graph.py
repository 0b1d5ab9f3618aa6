"""PageRank over a weighted edge table, as iterated DataFrame joins.

Edges are normalised once (``w(u,v) / W(u)``) and checkpointed. Mass of nodes
without out-edges is spread evenly, exactly like the teleport term, so the
scores are proportional to the solution of the iteration that simply drops
that mass; the library iterates the latter, which needs no global sum inside
a step, and normalises once at the end. Each step joins the rank vector to
the edges and sums contributions per destination. Several steps run in one
plan; the last step of each round is a reliable checkpoint (so the plan never
grows with the number of steps) and its total change decides convergence.
The rank vector is broadcast only when its node count is within the
broadcast limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import BROADCAST_ROW_LIMIT


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 1000,
             steps_per_round: int = 10) -> DataFrame:
    """Scores ``(node, score)`` of a graph given as ``(src, dst, weight)`` rows.

    Iterates ``r(v) = (1-d)/N + d * (sum_u r(u) w(u,v)/W(u) + dangling/N)``
    from ``1/N`` until the total absolute change of one step is below ``tol``.
    """
    spark = edges.sparkSession
    edges = edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    out_w = edges.groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("out_weight"))
    nodes = (edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node")))
             .distinct().checkpoint())
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node int, score double")
    # Partitioned by destination once: each step then sums contributions per
    # destination inside the edge partitions, with no shuffle of the edges.
    norm = (edges.join(out_w.withColumnRenamed("node", "src"), "src")
            .select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("p"))
            .repartition("dst")
            .checkpoint())
    small = n <= BROADCAST_ROW_LIMIT

    def side(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small else df

    def contributions(ranks: DataFrame) -> DataFrame:
        return (norm.join(side(ranks.select(F.col("node").alias("src"), "score")), "src")
                .groupBy(F.col("dst").alias("node"))
                .agg(F.sum(F.col("p") * F.col("score")).alias("c")))

    def score(contrib_col: str = "c") -> F.Column:
        return F.lit((1.0 - damping) / n) + F.lit(damping) * F.coalesce(F.col(contrib_col), F.lit(0.0))

    def step(ranks: DataFrame) -> DataFrame:
        # Reads the previous ranks once, so many steps chain linearly in one plan.
        return nodes.join(side(contributions(ranks)), "node", "left").select("node", score().alias("score"))

    ranks = nodes.select("node", F.lit(1.0 / n).alias("score")).checkpoint()
    done = 0
    while done < max_iter:
        rounds = min(steps_per_round, max_iter - done)
        for _ in range(rounds - 1):
            ranks = step(ranks)
        ranks = ranks.checkpoint()
        new = (ranks.join(side(contributions(ranks)), "node", "left")
               .select("node", F.col("score").alias("old"), score().alias("score"))
               .checkpoint())
        done += rounds
        delta, total = new.agg(F.sum(F.abs(F.col("score") - F.col("old"))), F.sum("score")).first()
        ranks = new.select("node", "score")
        if delta < tol * total:
            break
    else:
        raise RuntimeError(f"scores still change by {delta} after {max_iter} steps")
    total = ranks.agg(F.sum("score")).first()[0]
    return ranks.select("node", (F.col("score") / F.lit(total)).alias("score"))
