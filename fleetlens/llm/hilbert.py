"""Shards rows along a Hilbert curve over several metadata columns.

Each column is quantised to a few bits, which places a row in a cell of a grid. The
curve visits all cells so that neighbours on it are neighbours in every dimension.
Rows are sorted by their cell's place on the curve and cut into runs of equal length, so
that each shard covers a small range of every column and filters on any of them can skip
most shards.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import fresh_work_dir

#: The most rows that are numbered together, unless many share an id.
PIECE_ROWS = 10_000


def curve_index(cell: tuple[int, ...], bits: int) -> int:
    """The place of a grid cell on the Hilbert curve of its dimension.

    Walks from the coarsest to the finest halving of the grid. At each level the cell's
    half-spaces, seen in the orientation of the current sub-cube, give the next digits;
    the sub-cube's entry corner and direction then set the orientation for the level
    below.
    """
    n, place, entry, direction = len(cell), 0, 0, 0
    mask = (1 << n) - 1

    def rotated(value: int, by: int) -> int:
        by %= n
        return (value >> by | value << (n - by)) & mask

    for level in range(bits - 1, -1, -1):
        corner = sum((x >> level & 1) << i for i, x in enumerate(cell))
        gray = rotated(corner ^ entry, direction + 1)
        digit = gray
        for shift in range(1, n):
            digit ^= gray >> shift
        place = place << n | digit
        start = 0 if digit == 0 else (digit - 1) // 2 * 2
        entry ^= rotated(start ^ start >> 1, -(direction + 1))
        if digit:
            odd = digit if digit % 2 else digit - 1
            direction += (~odd & odd + 1).bit_length() - 1
        direction = (direction + 1) % n
    return place


def _levels(docs: DataFrame, column: str, bits: int) -> Column:
    """A column as a number of ``bits`` bits: numbers by quantile, others by checksum."""
    kind = dict(docs.dtypes)[column]
    if kind in ("tinyint", "smallint", "int", "bigint", "float", "double") or kind.startswith("decimal"):
        steps = 1 << bits
        cuts = docs.select(F.col(column).cast("double").alias("x")).approxQuantile(
            "x", [i / steps for i in range(1, steps)], 0.001)
        above = [F.when(F.col(column) > cut, 1).otherwise(0) for cut in cuts]
        return sum(above, F.lit(0))
    text = F.coalesce(F.col(column).cast("string"), F.lit(""))
    return F.pmod(F.xxhash64(text), F.lit(1 << bits)).cast("int")


def _in_order(rows: DataFrame) -> tuple[DataFrame, int]:
    """``rows`` with ``at``, their number from 0 by ``place``, ``tie``, ``id`` and ``rest``, and how many there are.

    The rows of a place are cut into pieces along ``tie``, a hash, so that a piece has some
    thousand rows. Counting the pieces tells at which number each begins. Rows are then
    numbered within their piece, in one shuffle, and need not be stored for it.
    """
    sizes = dict(rows.groupBy("place").count().collect())
    bits = F.lit([(sizes.get(place, 0) // PIECE_ROWS).bit_length() for place in range(max(sizes, default=0) + 1)])
    # The leading bits of a signed hash are in its order.
    pieces = rows.withColumn("piece", F.call_function("shiftright", F.col("tie"), 63 - F.get(bits, F.col("place"))))
    counts = sorted(tuple(r) for r in pieces.groupBy("place", "piece").count().collect())
    starts = list(accumulate((n for *_, n in counts), initial=0))
    begins = rows.sparkSession.createDataFrame([(place, piece, start) for (place, piece, _), start in zip(counts, starts)],
                                               "place int, piece long, begin long")
    within = Window.partitionBy("begin").orderBy("tie", "id", "rest")
    return (pieces.join(F.broadcast(begins), ["place", "piece"]).repartitionByRange("begin")
            .withColumn("at", F.col("begin") + F.row_number().over(within) - 1)), starts[-1]


def hilbert_shards(docs: DataFrame, dimensions: list[str], shards: int = 16, bits: int = 4,
                   id_col: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, the row's place in its shard.

    Shard sizes differ by at most one row. Rows of one cell are ordered by a hash of
    their id, so a cell that holds a large share of all rows is still spread over many
    tasks. Nulls take the lowest level of a number and the level of an empty text.
    Columns already named ``shard`` or ``slot`` are replaced.
    """
    grid = 1 << bits
    cells = [tuple(n // grid ** i % grid for i in range(len(dimensions)))
             for n in range(grid ** len(dimensions))]
    places = F.lit([curve_index(cell, bits) for cell in cells])
    cell = sum((_levels(docs, c, bits) * grid ** i for i, c in enumerate(dimensions)), F.lit(0))
    # Rows that share an id keep their order whenever they are read.
    rest = F.xxhash64(*[name for name, kind in docs.dtypes if "map<" not in kind])
    ordered, total = _in_order(docs.select(
        F.struct("*").alias("row"), F.get(places, cell).alias("place"), F.xxhash64(id_col).alias("tie"),
        F.col(id_col).alias("id"), rest.alias("rest")))
    total = max(total, 1)
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")]
    return (ordered.select("row", "at").withColumn("shard", F.expr(f"cast(at * {shards} div {total} as int)"))
            .select(*kept, "shard", F.expr(
                f"at - (shard * {total}L + {shards - 1}) div {shards}").alias("slot")))


def stored_shards(docs: DataFrame, dimensions: list[str]) -> DataFrame:
    """Whole rows written as Parquet, one folder a shard, and read from there."""
    sharded = hilbert_shards(docs, dimensions)
    folder = f"{fresh_work_dir(docs.sparkSession, 'shards')}/rows"
    sharded.write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema(sharded.schema).parquet(folder)


def sharded_documents_job(spark, tables_dir: str) -> DataFrame:
    """The documents table in 16 shards by language, source and length."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    rows = docs.withColumn("bytes", F.octet_length(text).cast("long"))
    return stored_shards(rows, ["lang", "source", "bytes"]).select(
        "doc_id", (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
