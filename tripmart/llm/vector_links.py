"""Near-duplicate vectors by neighbour descent: links between vectors of one label at or over a cosine.

1. Equal vectors become one with a weight. Each starts with neighbours from random-sign buckets of its label. All
   vectors of a bucket are compared; large buckets are cut into blocks whose pairs are separate tasks.
2. Descent: neighbours of neighbours are compared, and each vector keeps its nearest, until rounds stop finding
   nearer ones.
3. A list of nearest neighbours may be full of links and miss others. So each comparison also ties together all
   vectors that its links join, at one row per vector, however many links there are. Ties and links of the lists
   make the components. Both ends of a link are in one component, so links are counted by comparing its members
   block by block, in double precision. Only counts leave the tasks, never the pairs.
4. Audit: vectors drawn by a hash of the id are compared with all others. If less than ``recall`` of their links lie
   within components, the search runs again with fewer, larger buckets, in the end with one per label.

The number of buckets follows from the size of each label, and the number of tables from the number of buckets: two
vectors at the least cosine share a bucket of some table with a chance over ``recall``. So links are found however
rare they are, also where the audit draws none.

Vectors that are null, zero, or hold null or non-finite numbers link with nothing, as do vectors without a label and
vectors of different lengths. Ids must be unique.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.components import components, whole_groups
from tripmart.operators.broadcast import bounded_broadcast

NEIGHBOURS = 10
BUCKET_ROWS = 24
BLOCK = 512
KEYS_TO_BROADCAST = 1_000_000
AUDITED = 512
MOST_TABLES = 64
MOST_BITS = 24


def _unit(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision of a batch of equal lengths."""
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole key groups, apart by the length of their vectors."""
    for table in whole_groups(batches, "key"):
        sizes = pc.list_value_length(table["vector"]).to_numpy()
        for size in np.unique(sizes):
            yield table.filter(pa.array(sizes == size))


def tables_for(least: float, recall: float, tables: int) -> list[int]:
    """Tables needed with 0, 1, 2, ... bits a bucket, as far as ``MOST_TABLES`` or ``tables`` suffice.

    A link at the least cosine is missed by all of them with at most a tenth of the chance that ``recall`` leaves, so
    that bad luck doesn't take the found share below it. One bucket for all needs one table.
    """
    same_side = 1 - np.arccos(np.clip(least, -1, 1)) / np.pi
    needed = [1]
    for bits in range(1, MOST_BITS + 1):
        missed = 1 - same_side**bits
        enough = 1 if missed <= 0 else np.inf if missed >= 1 or recall >= 1 else np.ceil(np.log((1 - recall) / 10) / np.log(missed))
        if enough > max(MOST_TABLES, tables):
            break
        needed.append(max(tables, int(enough)))
    return needed


def _buckets(needed: list[int], seed: int):
    """(key, id, group, vector) of each vector in each table of its label; near vectors mostly share a key."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size in np.unique(sizes := np.asarray(batch["vector"].value_lengths())):
                rows = batch.filter(pa.array(sizes == size))
                units, groups, bits = _unit(rows["vector"]), rows["group"].to_numpy(), rows["bits"].to_numpy()
                tables = np.array(needed)[bits]
                for table in range(tables.max()):
                    planes = np.random.default_rng([seed, size, table]).normal(size=(size, len(needed) - 1))
                    codes = (units @ planes > 0) @ (1 << np.arange(len(needed) - 1, dtype=np.int64)) & ((1 << bits) - 1)
                    keys = groups ^ ((codes * max(needed) + table + 1) * np.int64(0x9E3779B97F4A7C1 | 1))
                    dealt = pa.RecordBatch.from_arrays([pa.array(keys), rows["id"], rows["group"], rows["vector"]], ["key", "id", "group", "vector"])
                    yield dealt.filter(pa.array(table < tables))

    return deal


def _block_pairs(rows: DataFrame, sizes: DataFrame, key: str) -> DataFrame:
    """Rows under the key of each pair of blocks they take part in; ``sizes`` has the blocks of keys with several."""
    dealt = rows.join(sizes, key, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    pair = F.xxhash64(key, F.least("block", "other"), F.greatest("block", "other"))
    return dealt.withColumn("left", F.col("block") <= F.col("other")).withColumn("key", pair).drop("blocks", "block", "other").repartition("key").sortWithinPartitions("key")


def _several_blocks(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).where("blocks > 1").checkpoint()


def _ties(near: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(first, others) of each set of rows that links join, directly or through others."""
    left = near.any(axis=1)
    while left.any():
        first = int(left.argmax())
        left[first] = False
        reached, fresh = [], np.array([first])
        while len(fresh := np.flatnonzero(near[fresh].any(axis=0) & left)):
            left[fresh] = False
            reached.append(fresh)
        yield first, np.concatenate(reached)


def _near(floor: float, least: float):
    """Nearest neighbours of each vector within its block pair, and ties (without a cosine) of those that links join."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _by_length(batches):
            keys, groups, ids = (table[column].to_numpy() for column in ("key", "group", "id"))
            units = _unit(table["vector"].combine_chunks())
            edges = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]), [True]]))
            out = [(ids[:0], ids[:0], np.zeros(0))]
            for begin, end in zip(edges[:-1], edges[1:]):
                own = slice(begin, end)
                cosines = units[own] @ units[own].T
                np.fill_diagonal(cosines, -2)
                cosines[groups[own][:, None] != groups[own][None]] = -2
                close = np.flatnonzero(cosines.max(axis=1) >= floor)
                if not len(close):
                    continue
                cosines, names = cosines[np.ix_(close, close)], ids[own][close]
                top = np.argsort(-cosines, axis=1)[:, :NEIGHBOURS]
                rows, columns = np.nonzero(np.take_along_axis(cosines, top, axis=1) >= floor)
                out.append((names[rows], names[top[rows, columns]], cosines[rows, top[rows, columns]]))
                out += [(names[others], np.full(len(others), names[first]), np.full(len(others), np.nan)) for first, others in _ties(cosines >= least)]
            a, b, cosine = (np.concatenate(part) for part in zip(*out))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(cosine, from_pandas=True)], ["a", "b", "cosine"])

    return search


def _count(least: float):
    """Links of each vector to others between two blocks of a component; rows come sorted by block pair."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _by_length(batches):
            keys, sides, ids, weights = (table[column].to_numpy() for column in ("key", "left", "id", "weight"))
            units = _unit(table["vector"].combine_chunks())
            edges = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]), [True]]))
            links = np.zeros(len(ids), dtype=np.int64)
            for begin, end in zip(edges[:-1], edges[1:]):
                left, right = begin + np.flatnonzero(sides[begin:end]), begin + np.flatnonzero(~sides[begin:end])
                if len(right):
                    near = units[left] @ units[right].T >= least
                    links[left] += near @ weights[right]
                    links[right] += weights[left] @ near
                else:
                    near = units[left] @ units[left].T >= least
                    np.fill_diagonal(near, False)
                    links[left] += near @ weights[left]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links)], ["id", "links"])

    return search


def _cosines(pairs: DataFrame, vectors: DataFrame, floor: float) -> DataFrame:
    @F.arrow_udf("double")
    def cosine(ours: pa.Array, theirs: pa.Array) -> pa.Array:
        sizes, found = np.asarray(ours.value_lengths()), np.zeros(len(ours))
        for size in np.unique(sizes):
            own = pa.array(sizes == size)
            found[sizes == size] = (_unit(ours.filter(own)) * _unit(theirs.filter(own))).sum(axis=1)
        return pa.array(found)

    ours = vectors.select(F.col("id").alias("a"), F.col("vector").alias("ours"))
    theirs = vectors.select(F.col("id").alias("b"), F.col("vector").alias("theirs"))
    return pairs.join(ours, "a").join(theirs, "b").select("a", "b", cosine("ours", "theirs").alias("cosine")).where(F.col("cosine") >= floor)


def _nearest(edges: DataFrame) -> DataFrame:
    order = Window.partitionBy("a").orderBy(F.desc("cosine"), "b")
    return edges.groupBy("a", "b").agg(F.max("cosine").alias("cosine")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= NEIGHBOURS).drop("rank")


def link(embeddings: DataFrame, least: float = 0.98, recall: float = 0.99, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label", tables: int = 10, rounds: int = 2, seed: int = 11) -> DataFrame:
    """(id, n_links, component_id, kept) of every vector."""
    rows = embeddings.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), F.col(label_column).alias("label")).checkpoint()
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    given = rows.where(F.col("label").isNotNull() & fine).select("id", "vector", F.xxhash64("label", F.size("vector")).alias("group")).checkpoint()
    weighted = given.groupBy("group", "vector").agg(F.min("id").alias("id"), F.count("*").alias("weight")).checkpoint()
    vectors = weighted.select("id", "vector", "group")
    needed = tables_for(least, recall, tables)
    sizes = bounded_broadcast(vectors.groupBy("group").agg(F.count("*").alias("size")).checkpoint(), KEYS_TO_BROADCAST)
    sized = vectors.join(sizes, "group").select("id", "vector", "group", F.greatest(F.lit(0), F.floor(F.log2(F.col("size") / BUCKET_ROWS))).alias("bits")).checkpoint()
    # Two vectors that link with the same one are at most twice a link's angle apart.
    floor = 2 * least * least - 1
    ties = None
    while True:
        dealt = sized.withColumn("bits", F.least("bits", F.lit(len(needed) - 1).cast("long"))).mapInArrow(_buckets(needed, seed), "key long, id long, group long, vector array<float>")
        large = bounded_broadcast(_several_blocks(dealt, "key"), KEYS_TO_BROADCAST)
        found = _block_pairs(dealt, large, "key").mapInArrow(_near(floor, least), "a long, b long, cosine double").checkpoint()
        tied = found.where("cosine IS NULL").select("a", "b")
        ties = tied if ties is None else ties.unionByName(tied)
        graph = _nearest(found.where("cosine IS NOT NULL")).checkpoint()
        for _ in range(rounds):
            both = graph.select("a", "b").unionByName(graph.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
            beyond = graph.select(F.col("a").alias("via"), F.col("b").alias("a")).unionByName(graph.select(F.col("b").alias("via"), "a")).join(graph.select(F.col("a").alias("via"), "b"), "via")
            fresh = beyond.where("a != b").select("a", "b").distinct().join(both, ["a", "b"], "left_anti")
            better = _nearest(graph.unionByName(_cosines(fresh, vectors, floor))).checkpoint()
            gained = better.join(graph, ["a", "b"], "left_anti").count()
            graph = better
            if not gained:
                break
        tied = components(graph.where(F.col("cosine") >= least).select("a", "b").unionByName(ties)).checkpoint()
        if len(needed) == 1 or _audit(vectors, tied, least) >= recall:
            break
        needed, seed = needed[: len(needed) // 2], seed + 1
    members = tied.withColumnRenamed("node", "id").join(weighted.drop("group"), "id")
    large = bounded_broadcast(_several_blocks(tied, "component"), KEYS_TO_BROADCAST)
    links = _block_pairs(members, large, "component").select("key", "left", "id", "weight", "vector").mapInArrow(_count(least), "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))
    scored = weighted.select("id", "weight").join(links, "id", "left").join(tied.withColumnRenamed("node", "id"), "id", "left")
    scored = scored.select(F.col("id").alias("first"), (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")).checkpoint()
    copies = weighted.where("weight > 1").select("group", "vector", F.col("id").alias("first"))
    firsts = given.join(copies, ["group", "vector"], "left").select("id", F.coalesce("first", "id").alias("first")).checkpoint()
    result = rows.select("id").join(firsts.join(scored, "first").drop("first"), "id", "left")
    component = F.coalesce("component", "id")
    return result.select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept"))


def _audit(vectors: DataFrame, tied: DataFrame, least: float) -> float:
    """Share of the true links of ``AUDITED`` vectors whose ends lie in one component."""
    placed = vectors.join(tied.withColumnRenamed("node", "id"), "id", "left").select("id", "vector", "group", F.coalesce("component", "id").alias("component"))
    asked = placed.orderBy(F.xxhash64("id"), "id").limit(AUDITED).toArrow().combine_chunks()
    if not asked.num_rows:
        return 1.0
    queries = vectors.sparkSession.sparkContext.broadcast(asked)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = queries.value
        sizes = np.asarray(asked["vector"].combine_chunks().value_lengths())
        for batch in batches:
            own_sizes, true, held = np.asarray(batch["vector"].value_lengths()), 0, 0
            for size in np.unique(own_sizes):
                ours, theirs = asked.filter(pa.array(sizes == size)), batch.filter(pa.array(own_sizes == size))
                if ours.num_rows:
                    near = _unit(ours["vector"].combine_chunks()) @ _unit(theirs["vector"]).T >= least
                    near &= (ours["group"].to_numpy()[:, None] == theirs["group"].to_numpy()) & (ours["id"].to_numpy()[:, None] != theirs["id"].to_numpy())
                    true += int(near.sum())
                    held += int((near & (ours["component"].to_numpy()[:, None] == theirs["component"].to_numpy())).sum())
            yield pa.RecordBatch.from_arrays([pa.array([true]), pa.array([held])], ["links", "held"])

    true, held = placed.mapInArrow(compare, "links long, held long").agg(F.sum("links"), F.sum("held")).first()
    return held / true if true else 1.0
