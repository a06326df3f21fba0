"""Shards of nearly equal bytes by a k-d tree over document metadata.

The tree starts with all rows and keeps splitting: the node's widest metadata dimension is cut at the weighted
median of sizes, until a leaf holds its share of bytes. Shards therefore cover narrow ranges of language and
length, so a reader that filters on them opens few shards.

Medians come from histograms that Spark aggregates over all rows; only the bins reach the driver, at most
``BINS`` for each node being cut. A bin that holds the median is cut again until the error is under
``TOLERANCE`` of a shard. Ties along a dimension are ordered by a digest of the text and then of the id, so a
value that a third of the rows share splits as well as any other and equal texts mostly share a shard.

Null texts have no bytes. Null metadata counts as the lowest value. Repeated rows are all kept, each with a slot
of its own. An empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 1024
TOLERANCE = 0.002
SCALE = 1 << 20  # steps of a dimension; below them, ties are told apart by TIES further steps
TIES = 1 << 32
ROW_OVERHEAD = 16


@dataclass
class Node:
    """A part of the tree that is to become ``shards`` shards; a split sends ``coordinate < cut`` to the left."""

    first: int
    shards: int
    dimension: str = ""
    cut: int = 0
    children: list[Node] = field(default_factory=list)


def category(column: Column) -> Column:
    """A step for each value of a text column; equal values share it."""
    return F.when(column.isNull(), 0).otherwise(1 + F.pmod(F.xxhash64(column), F.lit(SCALE - 1)))


def magnitude(column: Column) -> Column:
    """Steps of a count or size on a logarithmic scale."""
    return F.coalesce(F.least(F.lit(SCALE - 1), (F.log2(F.greatest(column, F.lit(0)) + 1) * (SCALE // 40)).cast("long")), F.lit(0))


def measured(documents: DataFrame, dimensions: dict[str, Column], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, size, text_crc32, one coordinate per dimension): all that sharding needs, without the texts."""
    payload = F.coalesce(F.col(text_column), F.lit(""))
    ties = F.crc32(payload) * 0 + F.shiftrightunsigned(F.xxhash64(payload), 44) * 4096 + F.shiftrightunsigned(F.xxhash64(F.col(id_column)), 52)
    return documents.select(
        F.col(id_column).alias("id"),
        (F.octet_length(payload) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(payload).alias("text_crc32"),
        *[(steps.cast("long") * TIES + ties).alias(name) for name, steps in dimensions.items()],
    )


def _leaf(node: Node) -> Column:
    """First shard number of the leaf that a row falls into, as one nested expression."""
    if not node.children:
        return F.lit(node.first)
    left, right = node.children
    return F.when(F.col(node.dimension) < node.cut, _leaf(left)).otherwise(_leaf(right))


def grow(rows: DataFrame, dimensions: list[str], shards: int) -> Node:
    """Split level by level; all nodes of a level share each pass over the rows."""
    root = Node(0, shards)
    level = [root] if shards > 1 else []
    while level:
        placed = rows.withColumn("node", _leaf(root)).where(F.col("node").isin([node.first for node in level]))
        spans = placed.groupBy("node").agg(F.sum("size").alias("size"), *[f(name).alias(f"{f.__name__}_{name}") for name in dimensions for f in (F.min, F.max)])
        found = {row["node"]: row for row in spans.collect()}
        open_cuts = {}
        for node in level:
            row = found.get(node.first)
            width = {name: (row[f"max_{name}"] // TIES - row[f"min_{name}"] // TIES) if row else 0 for name in dimensions}
            node.dimension = max(dimensions, key=lambda name: width[name])
            if row:
                open_cuts[node.first] = [row[f"min_{node.dimension}"], row[f"max_{node.dimension}"], row["size"] * (node.shards // 2) / node.shards, row["size"] / node.shards * TOLERANCE]
        by_node = {node.first: node for node in level}
        while open_cuts:
            cases = F.lit(None).cast("long")
            for first, (low, high, _, _) in open_cuts.items():
                value, step = F.col(by_node[first].dimension), max(1, (high - low) // BINS + 1)
                cases = F.when((F.col("node") == first) & value.between(low, high), F.floor((value - low) / F.lit(step))).otherwise(cases)
            chosen = F.lit(None).cast("long")
            for first in open_cuts:
                chosen = F.when(F.col("node") == first, F.col(by_node[first].dimension)).otherwise(chosen)
            bins = placed.select("node", "size", cases.alias("bin"), chosen.alias("value")).where("bin IS NOT NULL")
            counted = bins.groupBy("node", "bin").agg(F.sum("size").alias("size"), F.min("value").alias("low"), F.max("value").alias("high")).collect()
            for first in list(open_cuts):
                _, _, wanted, slack = open_cuts[first]
                own = sorted((row for row in counted if row["node"] == first), key=lambda row: row["low"])
                for row in own:
                    if wanted < row["size"]:
                        break
                    wanted -= row["size"]
                nearest = min(wanted, row["size"] - wanted)
                if nearest <= slack or row["low"] == row["high"]:
                    by_node[first].cut = row["low"] if wanted <= row["size"] - wanted else row["high"] + 1
                    del open_cuts[first]
                else:
                    open_cuts[first] = [row["low"], row["high"], wanted, slack]
        for node in level:
            left = node.shards // 2
            node.children = [Node(node.first, left), Node(node.first + left, node.shards - left)]
        level = [child for node in level for child in node.children if child.shards > 1]
    return root


def assign(rows: DataFrame, dimensions: list[str], shards: int, lanes: int = 64) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, the row's gapless place in its shard from 0.

    Places are counted in ``lanes`` parts of each shard and shifted by the sizes of the parts before, so no
    task orders a whole shard.
    """
    from pyspark.sql import Window

    placed = rows.withColumn("shard", _leaf(grow(rows, dimensions, shards))).withColumn("lane", F.pmod(F.xxhash64("id", "text_crc32"), F.lit(lanes)))
    sizes = placed.groupBy("shard", "lane").agg(F.count("*").alias("held"))
    before = Window.partitionBy("shard").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("shard", "lane", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("shift"))
    within = F.row_number().over(Window.partitionBy("shard", "lane").orderBy("id", "text_crc32")) - 1
    numbered = placed.withColumn("within", within)
    return numbered.join(F.broadcast(shifts), ["shard", "lane"]).withColumn("slot", F.col("within") + F.col("shift")).drop("lane", "within", "shift")


def shards_for(rows: DataFrame, target_bytes: int) -> int:
    """How many shards bring each to about ``target_bytes``."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    return max(1, -(-total // target_bytes))
