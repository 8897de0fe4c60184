"""Finds passages of evaluation items inside documents.

A document window as long as an item is compared with that item in two steps. The
window's SimHash must lie within ``radius`` bits of the item's; fingerprints are looked
up in a multi-index of ``radius + 1`` blocks, of which at least one agrees exactly for
every fingerprint in reach, so the lookup misses none. What it finds is then verified
by the exact similarity of the two shingle sets, plain or weighted, whichever is larger.
Shingles that many items share weigh less, and none that an item lacks outweighs its own.

Only windows that share a shingle with an item can pass that last step. One
Aho-Corasick scan over all shingles of all items finds these places in linear time, and
windows are built around them alone.

Items are spread over slices of at most ``slice_chars`` characters. Each task holds one
slice; a larger collection of items takes more passes over the documents, not more
memory.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import cut_lineage

FOUND = "id long, item_id long, similarity double, start_word long, n_words long"


def shingles(words: list[str], size: int) -> list[str]:
    """Runs of ``size`` words joined by a space; all words where there are fewer."""
    return [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]


def _bits(runs: list[str]) -> np.ndarray:
    """+1/-1 votes of each shingle's 64 hash bits; they depend on no other item."""
    hashes = np.array([xxhash.xxh64_intdigest(s) for s in runs], dtype=">u8")
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1) * 2.0 - 1.0


def _fingerprints(sums: np.ndarray) -> list[int]:
    return np.packbits(sums > 0, axis=1).view(">u8").ravel().tolist()


def _signed_hash(shingle: str) -> int:
    """64 bits as Spark's long holds them."""
    value = xxhash.xxh64_intdigest(shingle)
    return value - (value >> 63 << 64)


class HammingIndex:
    """Fingerprints findable by any one of ``radius + 1`` equal blocks of bits."""

    def __init__(self, radius: int):
        self.radius = radius
        edges = [64 * i // (radius + 1) for i in range(radius + 2)]
        self.blocks = [(low, (1 << (high - low)) - 1) for low, high in zip(edges, edges[1:])]
        self.tables: list[dict[int, list]] = [defaultdict(list) for _ in self.blocks]

    def add(self, fingerprint: int, item: int) -> None:
        for table, (shift, mask) in zip(self.tables, self.blocks):
            table[fingerprint >> shift & mask].append((fingerprint, item))

    def within(self, fingerprint: int) -> set[int]:
        return {item for table, (shift, mask) in zip(self.tables, self.blocks)
                for other, item in table.get(fingerprint >> shift & mask, ())
                if (other ^ fingerprint).bit_count() <= self.radius}


class ItemMatcher:
    """One slice of items, ready to be searched for in texts.

    ``uses`` counts the items of all slices that hold a shingle, by its hash; a shingle
    that is missing there has one.
    """

    def __init__(self, items: list[tuple[int, str]], uses: dict[int, int], shingle_words: int,
                 radius: int, min_similarity: float):
        self.size, self.min_similarity = shingle_words, min_similarity
        words = {i: text.lower().split() for i, text in items}
        self.runs = {i: Counter(shingles(w, shingle_words)) for i, w in words.items() if w}
        self.lengths = {i: len(words[i]) for i in self.runs}
        # A shingle that many items share says little about any one of them.
        self.weights = {s: 1.0 / uses.get(_signed_hash(s), 1) for runs in self.runs.values() for s in runs}
        self.least = {i: min(self.weights[s] for s in runs) for i, runs in self.runs.items()}
        self.indexes: dict[int, HammingIndex] = {}
        holders = defaultdict(list)
        for item, runs in self.runs.items():
            index = self.indexes.setdefault(self.lengths[item], HammingIndex(radius))
            index.add(_fingerprints(_bits(list(runs.elements())).sum(0)[None])[0], item)
            for s in runs:
                holders[s].append(item)
        self.automaton = ahocorasick.Automaton()
        for s, having in holders.items():
            self.automaton.add_word(f" {s} ", (s.count(" ") + 1, having))
        if holders:
            self.automaton.make_automaton()

    def similarity(self, item: int, window: list[str]) -> float:
        """Jaccard similarity of the two shingle multisets, plain or weighted.

        The plain one finds copies changed in what sets the item apart, the weighted one
        those changed in what it shares with other items.
        """
        mine, theirs = self.runs[item], Counter(window)
        both = {s: min(n, theirs[s]) for s, n in mine.items() if s in theirs}
        common = sum(both.values())
        foreign = len(window) - common
        weighted = sum(self.weights[s] * n for s, n in both.items())
        own = sum(self.weights[s] * n for s, n in mine.items())
        return max(common / (mine.total() + foreign), weighted / (own + self.least[item] * foreign))

    def search(self, text: str) -> list[tuple[int, float, int, int]]:
        """The best window of every item found: item, similarity, first word, words."""
        if not self.runs:
            return []
        words = text.lower().split()
        joined = f" {' '.join(words)} "
        hits = [(end, found) for end, found in self.automaton.iter(joined)]
        if not hits:
            return []
        spaces = np.flatnonzero(np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4") == 32)
        places = defaultdict(set)  # window length -> first words of the shared shingles
        for end, (length, having) in hits:
            first = int(np.searchsorted(spaces, end)) - length
            for n in {self.lengths[i] for i in having}:
                places[n].add(first)
        best: dict[int, tuple] = {}
        for n, firsts in places.items():
            starts = sorted({s for f in firsts for s in range(max(0, f - n + 1), f + 1)
                             if s + n <= len(words)} or {0})
            for low, high in _runs_of(starts):
                self._windows(words, low, high, n, best)
        return [(item, -key[0], key[1], n) for item, (key, n) in best.items()]

    def _windows(self, words: list[str], low: int, high: int, n: int, best: dict) -> None:
        """Compare the ``n``-word windows that start at words ``low`` to ``high``."""
        size = min(self.size, n)
        runs = shingles(words[low:high + n], size)
        width = n - size + 1
        sums = np.vstack([np.zeros((1, 64)), _bits(runs).cumsum(0)])
        sums = sums[width:] - sums[:-width] if len(runs) >= width else sums[-1:]
        for offset, fingerprint in enumerate(_fingerprints(sums)):
            for item in self.indexes[n].within(fingerprint):
                found = self.similarity(item, runs[offset:offset + width])
                key = (-found, low + offset)
                if found >= self.min_similarity and (item not in best or key < best[item][0]):
                    best[item] = (key, n)


def _runs_of(numbers: list[int]) -> Iterator[tuple[int, int]]:
    """First and last of each run of consecutive numbers."""
    cuts = np.flatnonzero(np.diff(numbers) > 1) + 1
    for run in np.split(np.array(numbers), cuts):
        yield int(run[0]), int(run[-1])


def find_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", item_id_col: str = "item_id",
                  item_text_col: str = "text", shingle_words: int = 5, radius: int = 22,
                  min_similarity: float = 0.8, slice_chars: int = 8_000_000) -> DataFrame:
    """One row per document and item found in it, with the best window.

    Words are separated by white space and compared in lower case. Items without words
    are never found; an item shorter than a shingle must occur as a whole. Null texts
    hold nothing. Repeated documents or items give repeated rows only for documents.
    """
    spark = docs.sparkSession
    texts = items.select(F.col(item_id_col).cast("long").alias("id"), F.col(item_text_col).alias("text")).where(
        "id is not null and text is not null").distinct()
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    slices = -(-chars // slice_chars) or 1
    part_of = F.pmod(F.xxhash64("id"), F.lit(slices))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(i, _signed_hash(s)) for i, text in zip(batch["id"], batch["text"])
                                if (words := text.lower().split()) for s in set(shingles(words, shingle_words))],
                               columns=["id", "run"])

    held_runs = texts.mapInPandas(hashed, "id long, run long").distinct()
    counted = cut_lineage(held_runs.groupBy("run").agg(F.count("*").alias("uses")).where("uses > 1"))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("text is not null")

    def searched(part: int) -> DataFrame:
        held = texts.where(part_of == part).collect()
        uses = (counted if slices == 1 else counted.join(held_runs.where(part_of == part), "run", "left_semi")).collect()
        shared = spark.sparkContext.broadcast(([(r.id, r.text) for r in held], {r.run: r.uses for r in uses}))

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            matcher = ItemMatcher(*shared.value, shingle_words, radius, min_similarity)
            for batch in batches:
                yield pd.DataFrame(
                    [(doc, *found) for doc, text in zip(batch["id"].astype(object), batch["text"])
                     for found in matcher.search(text)],
                    columns=["id", "item_id", "similarity", "start_word", "n_words"])

        return rows.mapInPandas(search, FOUND)

    found = searched(0)
    for part in range(1, slices):
        found = found.union(searched(part))
    return found.withColumnRenamed("id", id_col)


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the documents that contain a passage of any item."""
    found = find_passages(docs, items, id_col).select(F.col(id_col).alias("leak")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"))
    return rows.join(found, F.col("id") == F.col("leak"), "left_anti").select("row.*")


def contaminated_documents_job(spark, tables_dir: str) -> DataFrame:
    """Every passage of the benchmark table found in the documents table."""
    tables = tables_dir.rstrip("/")
    return find_passages(spark.read.parquet(f"{tables}/documents.parquet"),
                         spark.read.parquet(f"{tables}/benchmark.parquet"))
