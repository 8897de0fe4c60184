"""Tables that a stream fills batch by batch, exactly once and without deleting anything.

Each attempt of a micro-batch writes its rows to a new folder
``<target>/part=batch-<id>/attempt=<uuid>`` and then records the attempt in ``<target>/_commits``.
A replayed batch that already has a commit writes nothing; readers keep the rows of one
committed attempt per batch, so a partial or repeated attempt is never read.

Batches are merged by the hundred: the first batch of a hundred stores all rows of the
hundred before it in a few large files, recorded in ``<target>/_merges``. Readers open these
and the batches since, so what they list does not grow with every batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.tables import read_if_present


@dataclass(frozen=True)
class BatchTable:
    """A table at ``target`` with the columns of ``schema``.

    ``merge`` turns the rows of several batches into one row per key; without it all rows
    are kept. A ``cumulative`` table holds the latest state of its keys: each merge also takes
    in the one before, and only the newest is read. ``partition_by`` names a date column whose
    values get folders of their own.
    """
    target: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    cumulative: bool = False
    partition_by: str | None = None
    merged_batches: int = 100

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store one micro-batch's rows unless that batch is already committed."""
        spark = rows.sparkSession
        group, place = divmod(batch_id, self.merged_batches)
        if self._recorded(spark, f"_commits/group={group}/batch_id={batch_id}"):
            return
        if group and not place and not self._recorded(spark, f"_merges/group={group - 1}"):
            paths = self._paths(spark) if self.cumulative else self._batches(spark, group - 1)
            self._store(self._rows(spark, paths).hint("rebalance"), f"part=merged-{group - 1}", f"_merges/group={group - 1}")
        self._store(rows, f"part=batch-{batch_id}", f"_commits/group={group}/batch_id={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """The committed rows of all micro-batches."""
        return self._rows(spark, self._paths(spark))

    def _rows(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        if not paths:
            return spark.createDataFrame([], self.schema)
        rows = spark.read.schema(self.schema).option("basePath", self.target).parquet(*paths).select(*spark.createDataFrame([], self.schema).columns)
        return self.merge(rows) if self.merge else rows

    def _recorded(self, spark: SparkSession, record: str) -> bool:
        """Whether the record exists, from a file listing (no Spark job). One interrupted
        mid-write leaves no listed file and does not count."""
        return bool(read_if_present(spark, f"{self.target}/{record}", "attempt string").inputFiles())

    def _store(self, rows: DataFrame, folder: str, record: str) -> None:
        attempt = uuid.uuid4().hex
        writer = rows.write.mode("errorifexists")
        if self.partition_by:
            writer = writer.partitionBy(self.partition_by)
        writer.parquet(f"{self.target}/{folder}/attempt={attempt}")
        rows.sparkSession.createDataFrame([(attempt,)], "attempt string").coalesce(1).write.mode("append").parquet(
            f"{self.target}/{record}")

    def _attempts(self, spark: SparkSession, records: str, number: str) -> dict[int, str]:
        """The attempt to read for each batch or merge recorded below ``records``."""
        found = read_if_present(spark, f"{self.target}/{records}", f"attempt string, {number} int")
        if not found.inputFiles():
            return {}
        return dict(found.groupBy(number).agg(F.min("attempt")).collect())

    def _batches(self, spark: SparkSession, group: int) -> list[str]:
        batches = self._attempts(spark, f"_commits/group={group}", "batch_id")
        return [f"{self.target}/part=batch-{n}/attempt={batches[n]}" for n in sorted(batches)]

    def _paths(self, spark: SparkSession) -> list[str]:
        merges = self._attempts(spark, "_merges", "group")
        newest = max(merges, default=-1)
        read = [newest] if self.cumulative and merges else sorted(merges)
        # Until the next merge is done, batches of two groups can be waiting for it.
        return [f"{self.target}/part=merged-{n}/attempt={merges[n]}" for n in read] + [
            path for group in (newest + 1, newest + 2) for path in self._batches(spark, group)]


def stream_reader(spark: SparkSession, schema: str, max_files_per_trigger: int | None):
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader
