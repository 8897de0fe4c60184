"""Global ranking without a single-partition window over the data.

``RANK() OVER (ORDER BY x DESC)`` has no PARTITION BY, so Spark would move every
row into one task to evaluate it. Here the rank is computed as what it is,
``1 + number of rows with a strictly larger x``, in one distributed plan:

1. a histogram of distinct values (map-side combined, so ties collapse early);
2. approximate quantiles cut the values into value-range slices; the cuts (at
   most ``slices - 1`` numbers) are fetched once, or observed while the input
   is materialised, and inlined as literals, so every later use sees the same
   slicing even if a stage is recomputed;
3. the slice totals, at most ``slices + 1`` rows, give each slice's offset; this
   tiny table is the only thing ordered in one task, and it is broadcast back;
4. inside each slice a running sum over the larger values finishes the count.

The histogram is read more than once, so the input should be cheap to re-read
(for example a checkpointed aggregate).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F


#: Value ranges ranked in parallel. Every value is compared with all cuts, so the number
#: does not follow the cluster's size.
SLICES = 256


def _probabilities(slices: int) -> list[float]:
    return [i / slices for i in range(1, slices)]


def observe_cuts(df: DataFrame, column: str, slices: int) -> tuple[DataFrame, Observation]:
    """``df`` with an observation that collects the slice cuts of ``column``
    while the next action on it runs, so a caller that materialises ``df``
    anyway gets the cuts without another pass."""
    observation = Observation(f"cuts-{uuid.uuid4().hex}")
    metric = F.percentile_approx(F.col(column).cast("double"), _probabilities(slices)).alias("cuts")
    return df.observe(observation, metric), observation


def rank_descending(df: DataFrame, column: str, out: str = "rank",
                    slices: int = SLICES, cuts: list[float] | None = None) -> DataFrame:
    """Adds ``out``: the standard (gapped) rank of numeric ``column``, largest
    first; nulls share the rank after the last non-null value.

    ``cuts`` are slice boundaries already known (see :func:`observe_cuts`);
    without them they are computed from the distinct values first.
    """
    value = F.col(column)
    hist = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))

    if cuts is None:
        cuts = hist.select(F.percentile_approx(value.cast("double"),
                                               _probabilities(slices))).first()[0]
    cuts = F.array(*[F.lit(float(c)) for c in sorted(set(cuts or []))]).cast("array<double>")
    # Slice 0 holds the largest values; a larger value never lands in a later slice.
    slice_of = F.when(value.isNull(), F.lit(slices)).otherwise(
        F.size(F.filter(cuts, lambda c: c > value.cast("double"))))
    sliced = hist.withColumn("_slice", slice_of)

    # At most slices + 1 rows: ordering them in one task is bounded by design.
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sliced.groupBy("_slice").agg(F.sum("_n").alias("_total")).select(
        "_slice", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))

    inside = Window.partitionBy("_slice").orderBy(value.desc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    ranks = sliced.join(F.broadcast(offsets), "_slice").select(
        F.col(column).alias("_value"),
        (F.lit(1) + F.col("_offset") + F.coalesce(F.sum("_n").over(inside), F.lit(0)))
        .cast("int").alias(out))
    return df.join(ranks, df[column].eqNullSafe(ranks["_value"]), "inner").drop("_value")
