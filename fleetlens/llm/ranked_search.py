"""Ranks documents for short query texts by the terms they share.

Terms are dealt to owners, each of which holds about the same number of postings, the
rarest terms first. A bundle of items visits one owner after the other and carries the
scores of the documents found so far. Every stage groups the carried scores with the
owner's postings by block of documents and adds what the owner's terms contribute, in
whole numbers; the best documents are selected after the last owner.

Between two stages a document leaves the bundle once it can no longer be among its block's
best: if enough others already score higher than it could with all terms still to come.
That changes no result, and common terms, whose owners come last, bring in few documents
that nothing else speaks for.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from fleetlens.session import fresh_work_dir

#: Bytes as terms see them: A-Z in lower case, all ASCII but letters and digits a space.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
#: Stands for a term in the row that holds a document's length.
LENGTH = -1


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order, repeats included."""
    return (text or b"").translate(TERM_BYTES).split()


class ItemTerms:
    """The distinct terms of a bundle of items, numbered, with the items that hold them."""

    def __init__(self, texts: list[bytes | None]):
        held = [Counter(terms_of(text)) for text in texts]
        self.items = len(texts)
        self.numbers = {term: n for n, term in enumerate(sorted(set().union(*held)))}
        entries = sorted((self.numbers[term], item, times) for item, terms in enumerate(held)
                         for term, times in terms.items())
        self.term, self.item, self.times = np.array(entries, dtype=np.int64).reshape(-1, 3).T
        self.start = np.searchsorted(self.term, np.arange(len(self.numbers) + 1))


def _postings(docs: DataFrame, id_col: str, text_col: str, numbers: dict[bytes, int]) -> DataFrame:
    """A row for each document and item term in it, and one for each document's length."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, term, times, length = [], [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                terms = terms_of(text)
                if terms:
                    found = Counter(map(numbers.get, terms))
                    found.pop(None, None)
                    place += [i] * (len(found) + 1)
                    length += [len(terms)] * (len(found) + 1)
                    term += [LENGTH, *found]
                    times += [0, *found.values()]
            at = pa.array(place, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(at), batch.column("id").take(at), pa.array(term, pa.int32()),
                 pa.array(times, pa.int64()), pa.array(length, pa.int64())], ["row", "id", "term", "times", "length"])

    # Ids may repeat, so rows get a number; it is final once the postings are stored.
    return docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                       F.col(text_col).cast("binary").alias("text")).mapInArrow(
        count, f"row long, id {id_type}, term int, times long, length long")


def _owner_stage(items: ItemTerms, weight: np.ndarray, to_come: np.ndarray, best: int) -> Callable:
    """A function that adds one owner's contributions to the scores of a block of documents.

    ``to_come`` has, by item, the most that the owners after this one can add to a document.
    """
    def add(carried: pa.Table, postings: pa.Table) -> pa.Table:
        rows = np.concatenate([carried["row"].to_numpy(), postings["row"].to_numpy()])
        known, first, doc = np.unique(rows, return_index=True, return_inverse=True)
        scores = np.zeros((len(known), items.items), dtype=np.int64)
        scores[doc[:len(carried)], carried["item"].to_numpy()] = carried["score"].to_numpy()

        term = postings["term"].to_numpy()
        holders = items.start[term + 1] - items.start[term]
        posting = np.repeat(np.arange(len(term)), holders)
        entry = np.arange(len(posting)) + np.repeat(items.start[term] - np.cumsum(holders) + holders, holders)
        value = weight[term] * postings["part"].to_numpy()
        np.add.at(scores, (doc[len(carried):][posting], items.item[entry]), value[posting] * items.times[entry])

        bar = np.partition(scores, -best, axis=0)[-best] if len(known) >= best else 0
        doc, item = np.nonzero((scores > 0) & (scores + to_come >= bar))
        ids = pa.chunked_array([*carried["id"].chunks, *postings["id"].chunks], carried.schema.field("id").type)
        block = pa.chunked_array([*carried["block"].chunks, *postings["block"].chunks], pa.int32())
        return pa.table({"block": block.take(first[doc]), "item": pa.array(item, pa.int32()),
                         "row": known[doc], "id": ids.take(first[doc]), "score": scores[doc, item]})
    return add


def _rank_bundle(docs: DataFrame, items: list[Row], id_col: str, text_col: str, best: int, owners: int,
                 block_cells: int) -> DataFrame:
    """The best documents for rows (item_id, text): place in ``items``, rank, id and score."""
    spark = docs.sparkSession
    bundle = ItemTerms([item.text for item in items])
    folder = fresh_work_dir(spark, "postings")
    _postings(docs, id_col, text_col, bundle.numbers).write.parquet(folder)
    stored = spark.read.parquet(folder)

    documents, total = stored.where(F.col("term") == LENGTH).agg(F.count("*"), F.sum("length")).first()
    blocks = -(-documents * len(items) // block_cells) or 1
    measure = f"(75 + (25 * length * {documents}L) div {total or 1}L)"
    postings = stored.where(F.col("term") != LENGTH).select(
        F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int").alias("block"), "row", "id", "term",
        F.expr(f"(1000000000L * times) div (1000 * times + 12 * {measure})").alias("part"))

    # At most one row a term of the bundle.
    held = postings.groupBy("term").agg(F.count("*").alias("n"), F.max("part").alias("most")).toPandas().sort_values(
        ["n", "term"])
    weight, most = np.zeros((2, len(bundle.numbers)), dtype=np.int64)
    weight[held["term"]] = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held["n"]]
    most[held["term"]] = held["most"]
    so_far = held["n"].cumsum() - held["n"]
    held["owner"] = (so_far * owners // max(int(held["n"].sum()), 1)).astype("int32")
    owner = np.full(len(bundle.numbers), -1)
    owner[held["term"]] = held["owner"]
    owned = F.broadcast(spark.createDataFrame(held[["term", "owner"]], "term int, owner int"))
    most_added = (weight * most)[bundle.term] * bundle.times

    def visit(carried: DataFrame, number: int) -> DataFrame:
        later = owner[bundle.term] > number
        to_come = np.zeros(len(items), dtype=np.int64)
        np.add.at(to_come, bundle.item[later], most_added[later])
        own = postings.join(owned.where(F.col("owner") == number), "term").select(*postings.columns)
        return carried.groupBy("block").cogroup(own.groupBy("block")).applyInArrow(
            _owner_stage(bundle, weight, to_come, best), carried.schema)

    id_type = docs.schema[id_col].dataType.simpleString()
    nothing = spark.createDataFrame([], f"block int, item int, row long, id {id_type}, score long")
    highest = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"), "row")
    return reduce(visit, range(owners), nothing).withColumn("rank", F.row_number().over(highest)).where(
        F.col("rank") <= best)


def rank_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_id_col: str = "item_id", item_text_col: str = "text", best: int = 20, owners: int = 4,
                   bundle_chars: int = 1_000_000, block_cells: int = 250_000) -> DataFrame:
    """The ``best`` documents for each item: item id, ``rank`` from 1, document id and ``score``.

    Rarer terms weigh more, repeats in a long document less. Equal scores are ranked by
    ascending document id, null last. Documents without a term of the item are left out, so an
    item can have fewer rows or none; null and empty texts have no terms. Repeated rows, of
    documents as of items, count and are ranked one by one.

    Items come in bundles of about ``bundle_chars`` characters. Each bundle takes one pass over
    the documents, and a task holds scores for ``block_cells`` pairs of items and documents.
    """
    spark = docs.sparkSession
    texts = items.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).cast("binary").alias("text"))
    bundles = -(-(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // bundle_chars) or 1
    number = F.pmod(F.xxhash64("item_id", "text"), F.lit(bundles))
    item_type = texts.schema["item_id"].dataType.simpleString()
    ranked = []
    for n in range(bundles):
        bundle = texts.where(number == n).collect()
        names = spark.createDataFrame([(i, item.item_id) for i, item in enumerate(bundle)], f"item int, item_id {item_type}")
        ranked.append(_rank_bundle(docs, bundle, id_col, text_col, best, owners, block_cells).join(
            F.broadcast(names), "item").select(
            F.col("item_id").alias(item_id_col), "rank", F.col("id").alias(id_col), "score"))
    return reduce(DataFrame.union, ranked)


def ranked_documents_job(spark, tables_dir: str) -> DataFrame:
    """The 20 highest-ranked documents for every benchmark item."""
    tables_dir = tables_dir.rstrip("/")
    return rank_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                          spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
