"""PageRank of pickup zones over the trip-flow graph, as iterated DataFrame joins.

Nodes are zone ids; each trip is an edge from its pickup zone to its dropoff
zone.  Edges are aggregated once into weighted (src, dst, share) rows, so an
iteration joins the ranks with that small edge table and sums per destination.
Every few iterations the ranks are checkpointed to the shared checkpoint folder,
which cuts the lineage and lets a lost executor recompute only from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def zone_flow_rank(trips: DataFrame, damping: float = 0.85, tol: float = 1e-9, max_iter: int = 300,
                   check_every: int = 10) -> DataFrame:
    """Stationary ranks of the damped random walk over zone-to-zone trips.

    With probability ``damping`` the walk follows an out-edge in proportion to its
    trip count, otherwise it jumps to a uniform node; nodes without out-edges always
    jump.  Iterates until the L1 change over one step is below ``tol``; the
    distance to the fixed point is then at most ``tol * damping / (1 - damping)``.
    """
    pairs = trips.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull()).select(
        F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst"))
    weights = pairs.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w"))
    out = weights.groupBy("src").agg(F.sum("w").alias("out_trips"))
    edges = (weights.join(out, "src").select("src", "dst", (F.col("w") / F.col("out_trips")).alias("share"))
             .checkpoint())
    nodes = (weights.select(F.col("src").alias("zone_id")).union(weights.select(F.col("dst").alias("zone_id")))
             .distinct().checkpoint())
    n = nodes.count()
    if n == 0:
        return nodes.select("zone_id", F.lit(0).cast("bigint").alias("out_trips"), F.lit(0.0).alias("rank"))
    # Iterate x = d * M x + (1 - d) / n with dangling columns left empty; with a
    # uniform jump vector the normalised fixed point of this linear system is the
    # walk's stationary vector, so no global sum is needed inside the loop.
    ranks = nodes.select("zone_id", F.lit(1.0 / n).alias("rank"))
    jump = nodes.select(F.col("zone_id").alias("dst"), F.lit((1.0 - damping) / n).alias("c"))
    for i in range(1, max_iter + 1):
        # The uniform jump is one more row per node in the same aggregation, so an
        # iteration is one join with the edges and one grouped sum.
        walked = edges.join(ranks.withColumnRenamed("zone_id", "src"), "src").select(
            "dst", (F.col("rank") * F.col("share") * damping).alias("c"))
        new = (walked.unionByName(jump).groupBy("dst").agg(F.sum("c").alias("rank"))
               .withColumnRenamed("dst", "zone_id"))
        if i % check_every == 0:
            new = new.checkpoint()
            delta = (new.join(ranks.withColumnRenamed("rank", "old"), "zone_id")
                     .agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0])
            ranks = new
            if delta is not None and delta < tol:
                break
        else:
            ranks = new
    else:
        raise RuntimeError(f"ranks still moved by more than {tol} after {max_iter} iterations")
    total = ranks.agg(F.sum("rank")).first()[0]
    ranks = ranks.select("zone_id", (F.col("rank") / F.lit(total)).alias("rank"))
    return (ranks.join(out.withColumnRenamed("src", "zone_id"), "zone_id", "left")
            .select(F.col("zone_id").cast("int"), F.coalesce("out_trips", F.lit(0)).cast("bigint").alias("out_trips"),
                    "rank"))
