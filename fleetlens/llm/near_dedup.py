"""Near-duplicate groups of documents from SimHash fingerprints.

A fingerprint has one bit per position that is set in more than half of the hashed
word shingles. Fingerprints that differ in at most ``radius`` bits are linked, and a
group is everything that links reach.

Finding the links: 64 bits are cut into ``radius + 2`` blocks. Two fingerprints within
the radius agree on at least two whole blocks, so every linked pair shares one
block-pair key. The fingerprints of one key form a shard; each shard becomes a BK-tree
(children keyed by their Hamming distance to the parent), and a search follows only the
edges whose distance lies within the radius of the query's own. Shards beyond
``shard_size`` are cut into slices, and the tree of each slice is sent to the other
slices of its shard, so no task holds more than two slices.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common_keys import join_per_key
from fleetlens.llm.links import components, smallest_reached
from fleetlens.session import cut_lineage

HASH_SEED = 42
#: Tiles of up to so many fingerprints are searched together, larger ones one by one to save memory.
SMALL_TILE = 64


def simhash(text: str | None, shingle_words: int) -> int:
    """The unsigned 64-bit fingerprint of one text; zero without any word.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A text
    with fewer words than a shingle has one shingle: all its words.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    hashes = [digest(s, HASH_SEED) for s in shingles] or [digest(b" ".join(words), HASH_SEED)]
    # Big-endian bytes, so that the first unpacked bit is the highest one.
    bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(bits), 255):  # a byte holds sums of up to 255 rows
        counts += np.add.reduce(bits[start:start + 255], axis=0, dtype=np.uint8)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """The SimHash of a text column as a signed long (the same 64 bits)."""
    @F.pandas_udf("long")
    def of_batch(texts: pd.Series) -> pd.Series:
        values = np.fromiter((simhash(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))
    return of_batch(text)


def _starts(keys: np.ndarray) -> np.ndarray:
    """Marks the first of each run of equal keys."""
    first = np.ones(len(keys), dtype=bool)
    first[1:] = keys[1:] != keys[:-1]
    return first


class BKTree:
    """A BK-tree over distinct 64-bit fingerprints, or one for each group of them, in flat arrays.

    The first value of every subtree is its root; the others go below it, grouped by
    their distance to it. ``edges[node, distance]`` is the child at that distance. The
    values of a group come one after the other, so the first one is the root of its tree.
    """

    def __init__(self, values: np.ndarray, groups: np.ndarray | None = None):
        self.values = values
        self.edges = np.full((len(values), 65), -1, dtype=np.int32)
        members = np.arange(len(values))
        subtree = np.zeros(len(values), dtype=np.int64) if groups is None else groups
        while len(members):  # one level of all trees at a time
            is_root = _starts(subtree)
            root, rest = members[is_root][np.cumsum(is_root) - 1][~is_root], members[~is_root]
            subtree = root * 65 + np.bitwise_count(values[rest] ^ values[root])
            order = np.argsort(subtree, kind="stable")
            members, subtree = rest[order], subtree[order]
            child = _starts(subtree)
            self.edges[subtree[child] // 65, subtree[child] % 65] = members[child]

    def within(self, queries: np.ndarray, radius: int, roots: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Index pairs (query, value) at most ``radius`` bits apart, in the tree of each query's root."""
        found_queries, found_nodes = [], []
        query = np.arange(len(queries))
        node = np.zeros(len(queries), dtype=np.int32) if roots is None else roots
        reach = np.arange(-radius, radius + 1)
        while len(query):
            distance = np.bitwise_count(queries[query] ^ self.values[node]).astype(np.int64)
            near = distance <= radius
            found_queries.append(query[near])
            found_nodes.append(node[near])
            edge = distance[:, None] + reach
            child = np.where((edge > 0) & (edge <= 64), self.edges[node[:, None], edge.clip(0, 64)], -1)
            row, column = np.nonzero(child >= 0)
            query, node = query[row], child[row, column]
        if not found_queries:
            return query, node
        return np.concatenate(found_queries), np.concatenate(found_nodes)


def _tile_links(values: np.ndarray, home: np.ndarray, tile: np.ndarray, radius: int) -> pd.DataFrame:
    """Links between the fingerprints of each tile: each to the smallest one it reaches there."""
    order = np.lexsort((values, tile))
    signed, home, tile = values[order], home[order], tile[order]
    values = signed.view(np.uint64)
    # Where two slices meet, the tree of one is searched with the fingerprints of the other.
    rows = np.flatnonzero(home)
    asking = np.flatnonzero(np.isin(tile, tile[rows]) & ~(home & np.isin(tile, tile[~home])))
    found, node = BKTree(values[rows], tile[rows]).within(
        values[asking], radius, np.searchsorted(tile[rows], tile[asking]))
    root = smallest_reached(asking[found], rows[node], len(values))
    linked = root != np.arange(len(values))
    return pd.DataFrame({"a": signed[linked], "b": signed[root[linked]]})


def _links(distinct: DataFrame, radius: int, shard_size: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints, enough to connect every group."""
    bounds = [64 * i // (radius + 2) for i in range(radius + 3)]

    def block(i: int) -> Column:
        width = bounds[i + 1] - bounds[i]
        return F.shiftrightunsigned("fp", bounds[i]).bitwiseAND(F.lit((1 << width) - 1))

    keys = F.array(*[
        F.struct(F.lit(n).alias("pair"),
                 F.shiftleft(block(i), 32).bitwiseOR(block(j)).alias("bits"))
        for n, (i, j) in enumerate(combinations(range(radius + 2), 2))])
    keyed = distinct.select("fp", F.explode(keys).alias("key")).select("fp", "key.*")
    slices = (keyed.groupBy("pair", "bits").count().where("count > 1")
              .select("pair", "bits", F.ceil(F.col("count") / shard_size).cast("int").alias("slices")))
    sliced = keyed.join(slices, ["pair", "bits"]).withColumn(
        "slice", F.pmod(F.xxhash64("fp"), F.col("slices")).cast("int"))
    # Slice i meets slice j >= i; the tile (i, j) holds the tree of i and the queries of j.
    tiles = sliced.select(
        "fp", "pair", "bits", "slice",
        F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("other")).select(
        "fp", "pair", "bits",
        F.least("slice", "other").alias("i"), F.greatest("slice", "other").alias("j"),
        (F.col("slice") <= F.col("other")).alias("home"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tile_key, held = ["pair", "bits", "i", "j"], None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            change = (held[tile_key] != held[tile_key].shift()).any(axis=1).to_numpy()
            starts = np.flatnonzero(change)
            if len(starts) > 1:  # the last tile may go on in the next batch
                yield from _of_tiles(held.iloc[:starts[-1]], starts[:-1], radius)
                held = held.iloc[starts[-1]:]
        if held is not None and len(held):
            yield from _of_tiles(held, np.array([0]), radius)

    return (tiles.repartition("pair", "bits", "i", "j")
            .sortWithinPartitions("pair", "bits", "i", "j")
            .mapInPandas(search, "a long, b long").distinct())


def _of_tiles(rows: pd.DataFrame, starts: np.ndarray, radius: int) -> Iterator[pd.DataFrame]:
    """Links of consecutive tiles; all tiles of two fingerprints, and all small ones, in one step."""
    sizes = np.diff(np.r_[starts, len(rows)])
    values, home = rows["fp"].to_numpy(), rows["home"].to_numpy()
    pairs = starts[sizes == 2]
    a, b = values[pairs], values[pairs + 1]
    near = np.bitwise_count((a ^ b).view(np.uint64)) <= radius
    yield pd.DataFrame({"a": np.maximum(a, b)[near], "b": np.minimum(a, b)[near]})
    tile, size = np.repeat(np.arange(len(sizes)), sizes), np.repeat(sizes, sizes)
    small = (size > 2) & (size <= SMALL_TILE)
    yield _tile_links(values[small], home[small], tile[small], radius)
    for large in np.flatnonzero(sizes > SMALL_TILE):
        part = slice(starts[large], starts[large] + sizes[large])
        yield _tile_links(values[part], home[part], tile[part], radius)


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 4, radius: int = 4,
                          shard_size: int = 4096) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest id that links reach, the document's own included.
    Null and blank texts have fingerprint zero and are linked like any other. Repeated
    rows stay repeated; a null id stays, and never names a group that has another id.
    """
    prints = cut_lineage(docs.select(
        F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fp")))
    distinct = cut_lineage(prints.groupBy("fp").agg(F.min("id").alias("first"), F.count("*").alias("copies")))
    roots = components(_links(distinct, radius, shard_size))
    # Only fingerprints with a link are in roots; each other one is its own group.
    grouped = cut_lineage(distinct.join(roots, F.col("fp") == F.col("node"), "left").select(
        "fp", "first", "copies", F.coalesce("root", "fp").alias("root")))
    smallest = cut_lineage(grouped.groupBy("root").agg(F.min("first").alias("component_id"), F.count("*").alias("size")))
    groups = cut_lineage(join_per_key(grouped.select("fp", "copies", "root"), smallest, ["root"], "size").drop("root"))
    return join_per_key(prints, groups, ["fp"], "copies").select(
        F.col("id").alias(id_col), F.col("fp").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the smallest id."""
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, radius)
    dropped = groups.where(F.col(id_col) != F.col("component_id")).select(
        F.col(id_col).alias("copy")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"))
    return rows.join(dropped, F.col("id") == F.col("copy"), "left_anti").select("row.*")


def near_duplicates_job(spark, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table, fingerprints in hexadecimal."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    return near_duplicate_groups(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")
