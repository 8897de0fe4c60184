"""Near-duplicate groups of embedding vectors from a forest of random-projection trees.

A tree cuts the vectors in two along a random direction, at the median, and each half again
until a leaf holds few of them. Vectors close to a cut go down both sides, so that near
neighbours seldom part. Several trees, each with directions of its own, catch what one of
them parts: trees are added until pairs that are only just similar enough share a leaf as
often as asked for, tried out on a sample.

Vectors are compared within leaves alone, all with all, in blocks of bounded size. A pair
that shares several leaves counts in the first of them, so links are counted exactly without
listing pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common_keys import join_per_key
from fleetlens.llm.links import components, smallest_reached
from fleetlens.session import cut_lineage

STRIP_ROWS = 256


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length one in double precision; none may be zero."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(float)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class ProjectionTree:
    """One random-projection tree over unit vectors; all nodes of a level share a direction."""

    def __init__(self, sample: np.ndarray, leaf_rows: float, overlap: float, seed: int):
        random = np.random.default_rng(seed)
        self.overlap = overlap
        self.directions, self.cuts, self.children = [], [np.nan], [(0, 0)]
        level = [(0, np.arange(len(sample)))]
        while level := [(node, rows) for node, rows in level if len(rows) > leaf_rows]:
            self.directions.append(random.standard_normal(sample.shape[1]))
            along, below = sample @ self.directions[-1], []
            for node, rows in level:
                place = along[rows]
                cut = float(np.median(place))
                sides = rows[place <= cut + overlap], rows[place >= cut - overlap]
                # Vectors too close to each other to be told apart stay in one leaf.
                if max(map(len, sides)) <= 0.9 * len(rows):
                    self.cuts[node] = cut
                    self.children[node] = len(self.cuts), len(self.cuts) + 1
                    below += zip(self.children[node], sides)
                    self.cuts += [np.nan] * 2
                    self.children += [(0, 0)] * 2
            level = below
        self.cuts, self.children = np.array(self.cuts), np.array(self.children)

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index pairs (vector, leaf), at least one for each vector."""
        row, node = np.arange(len(vectors)), np.zeros(len(vectors), dtype=np.int64)
        found = []
        for direction in [*self.directions, None]:
            inner = ~np.isnan(self.cuts[node])
            found.append((row[~inner], node[~inner]))
            row, node = row[inner], node[inner]
            if direction is None or not len(row):
                break
            beyond = (vectors @ direction)[row] - self.cuts[node]
            left, right = beyond <= self.overlap, beyond >= -self.overlap
            row, node = (np.concatenate([row[left], row[right]]),
                         np.concatenate([self.children[node[left], 0], self.children[node[right], 1]]))
        rows, leaves = map(np.concatenate, zip(*found))
        return rows, leaves


def grow_forest(sample: np.ndarray, leaf_rows: float, threshold: float, recall: float, most_trees: int = 100,
                trials: int = 4000) -> list[ProjectionTree]:
    """Trees in which ``recall`` of all pairs with a cosine of ``threshold`` share a leaf."""
    random = np.random.default_rng(0)
    here = sample[random.integers(len(sample), size=trials)]
    aside = random.standard_normal(here.shape)
    aside -= (aside * here).sum(axis=1, keepdims=True) * here
    if sample.shape[1] > 1:
        there = threshold * here + np.sqrt(1 - threshold ** 2) * unit(aside)
    else:
        there = here
    overlap = np.sqrt(2 - 2 * threshold) / 3
    forest, parted = [], np.full(trials, True)
    while parted.mean() > 1 - recall and len(forest) < most_trees:
        tree = ProjectionTree(sample, leaf_rows, overlap, seed=len(forest) + 1)
        codes = [row * len(tree.cuts) + leaf for row, leaf in (tree.leaves(here), tree.leaves(there))]
        parted[np.intersect1d(*codes) // len(tree.cuts)] = False
        forest.append(tree)
    return forest


def _matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _with_leaves(distinct: DataFrame, forest: list[ProjectionTree]) -> DataFrame:
    """Vectors with all their ``leaves``, numbered through over the trees."""
    first = np.cumsum([0, *(len(tree.cuts) for tree in forest)])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = unit(_matrix(batch.column("vector")))
            rows, leaves = zip(*(tree.leaves(vectors) for tree in forest))
            rows, leaves = np.concatenate(rows), np.concatenate([n + leaf for n, leaf in zip(first, leaves)])
            order = np.lexsort((leaves, rows))
            starts = np.searchsorted(rows[order], np.arange(batch.num_rows + 1))
            lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(leaves[order], pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "leaves"])

    kept = distinct.select("node", "copies", "vector")
    vector_type = kept.schema["vector"].dataType.simpleString()
    return kept.mapInArrow(place, f"node long, copies long, vector {vector_type}, leaves array<int>")


def _compare_leaf(threshold: float) -> Callable:
    """Counts the links of a leaf's vectors that share no earlier leaf, and connects them."""
    def compare(rows: pa.Table) -> pa.Table:
        leaf, part, other = (rows[c][0].as_py() for c in ("leaf", "i", "j"))
        vectors, copies = unit(_matrix(rows["vector"])), rows["copies"].to_numpy().astype(float)
        lists = rows["leaves"].combine_chunks()
        owner, held = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()
        names, column = np.unique(held[held < leaf], return_inverse=True)
        earlier = np.zeros((len(rows), len(names)), dtype=np.float32)
        earlier[owner[held < leaf], column] = 1

        own = np.flatnonzero(rows["part"].to_numpy() == part)
        met = own if part == other else np.flatnonzero(rows["part"].to_numpy() == other)
        links, root = np.zeros(len(rows)), np.arange(len(rows))
        for start in range(0, len(own), STRIP_ROWS):
            strip = own[start:start + STRIP_ROWS]
            near = vectors[strip] @ vectors[met].T >= threshold
            near &= strip[:, None] != met
            if near.any():
                near &= earlier[strip] @ earlier[met].T == 0
                links[strip] += near @ copies[met]
                if part != other:
                    links[met] += copies[strip] @ near
                a, b = np.nonzero(near)
                root = smallest_reached(np.concatenate([np.arange(len(rows)), strip[a]]),
                                        np.concatenate([root, met[b]]), len(rows))
        node, linked = rows["node"].to_numpy(), links > 0
        return pa.table({"node": node[linked], "links": links[linked].astype(np.int64), "root": node[root[linked]]})
    return compare


def _links(distinct: DataFrame, threshold: float, recall: float, leaf_rows: int, sample_rows: int) -> DataFrame:
    """Link counts and enough links to connect every group: (node, links, root), nodes repeated."""
    # All vectors of a corpus have one length; the odd ones out are left alone.
    usual = distinct.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if usual is None:
        return distinct.sparkSession.createDataFrame([], "node long, links long, root long")
    same_size = distinct.where(F.size("vector") == usual["size"])
    part = min(1.0, sample_rows / usual["count"])
    drawn = same_size.where(F.pmod(F.xxhash64("node"), F.lit(1 << 30)) < int(part * (1 << 30))) if part < 1 else same_size
    sample = unit(np.array([row.vector for row in drawn.select("vector").limit(2 * sample_rows).collect()]))
    forest = grow_forest(sample, max(leaf_rows * part, 30), threshold, recall)

    placed = cut_lineage(_with_leaves(same_size, forest))
    leafed = placed.select("node", "copies", "vector", "leaves", F.explode("leaves").alias("leaf"))
    # A leaf that holds more than planned is compared in blocks: part i with part j.
    full = (placed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count()
            .where(F.col("count") > 2 * leaf_rows)
            .select("leaf", F.ceil(F.col("count") / leaf_rows).cast("int").alias("parts")))
    blocks = (leafed.join(F.broadcast(full), "leaf", "left")
              .withColumn("parts", F.coalesce("parts", F.lit(1)))
              .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("node", "copies", "vector", "leaves", "leaf", "part",
                      F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j")))
    return blocks.groupBy("leaf", "i", "j").applyInArrow(_compare_leaf(threshold), "node long, links long, root long")


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           threshold: float = 0.9, recall: float = 0.995, leaf_rows: int = 2048,
                           sample_rows: int = 20_000) -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    Vectors whose cosine is ``threshold`` or more are linked; ``n_links`` counts the other
    vectors linked directly, equal ones included. ``component_id`` is the smallest id that
    links reach, the vector's own included, and ``kept`` marks the vector that has it. No link
    is below the threshold; of those right at it, ``recall`` are found, of closer ones more.

    Vectors that are null, empty or zero, or hold a null or non-finite component, have no
    links. Those with another length than most are linked to equal ones only. Repeated rows
    stay repeated and are linked to each other; a null id never names a group that has another.
    """
    endless = F.lit(float("inf"))
    usable = F.coalesce(
        F.forall(vector_col, lambda x: F.coalesce(F.abs(x), endless) < endless) & F.exists(vector_col, lambda x: x != 0),
        F.lit(False))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), usable.alias("usable"),
                          F.xxhash64(vector_col).alias("hash"), F.xxhash64(F.reverse(vector_col)).alias("back"))
    # Equal vectors are compared as one. The numbers are final once stored.
    distinct = cut_lineage(
        rows.where("usable").groupBy("hash", "back").agg(
            F.min("id").alias("first"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
        .withColumn("node", F.monotonically_increasing_id()))
    found = cut_lineage(_links(distinct, threshold, recall, leaf_rows, sample_rows))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(found.where("node != root").select(F.col("node").alias("a"), F.col("root").alias("b")).distinct())
    grouped = cut_lineage(distinct.drop("vector").join(counts, "node", "left").join(roots, "node", "left").select(
        "hash", "back", "first", "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "node").alias("root")))
    smallest = cut_lineage(grouped.groupBy("root").agg(F.min("first").alias("component_id"), F.count("*").alias("size")))
    known = cut_lineage(join_per_key(grouped.drop("first"), smallest, ["root"], "size").drop("root"))
    joined = join_per_key(rows.where("usable").select("id", "hash", "back"), known, ["hash", "back"], "copies")
    alone = rows.where("not usable").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return joined.select("id", "n_links", "component_id").union(alone).select(
        F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def near_duplicate_vectors_job(spark, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the embeddings table."""
    return near_duplicate_vectors(spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet"))
