"""Relational table scans.

Tables come either from Parquet (one ``<name>.parquet`` file or folder per table
under a base path) or from a JDBC database. In both cases the schema is the one
the source declares: Parquet footers or the database catalogue, never inference
from the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Slicing:
    """How to split a JDBC read into parallel slices.

    Spark turns this into ``slices`` range predicates on ``column`` (a numeric,
    date or timestamp column; give date and timestamp bounds as ISO text). The
    first slice also takes rows below ``lower`` and null values, the last rows at
    or above ``upper``, so the bounds only steer the split and never drop a row.
    """
    column: str
    lower: int | str
    upper: int | str
    slices: int


def table_path(base: str, table: str) -> str:
    return f"{base.rstrip('/')}/{table}.parquet"


def table_pattern(base: str, table: str) -> str:
    """A path pattern that only the table's own path matches.

    Streams refuse the plain path of a single file but read a pattern, whether the
    table is one file or a folder of files.
    """
    path = table_path(base, table)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, base: str, table: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """A Parquet table below ``base``; ``columns`` prunes the scan up front."""
    df = spark.read.parquet(table_path(base, table))
    return df.select(*columns) if columns else df


def read_if_present(spark: SparkSession, path: str, schema: str, file_format: str = "parquet") -> DataFrame:
    """The rows stored below ``path``, or none if nothing was written there yet.

    Any other failure to read is raised: it must not pass for an empty table.
    """
    try:
        return spark.read.schema(schema).format(file_format).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def scan_table(spark: SparkSession, source: str, table: str, slicing: Slicing | None = None,
               properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` from ``source`` in parallel slices with the source's schema.

    ``source`` is a JDBC URL (``jdbc:...``) or a Parquet base path. Parquet reads
    split by file blocks (``spark.sql.files.maxPartitionBytes``); JDBC reads split
    by ``slicing`` when given, otherwise run as one query.
    """
    if source.startswith("jdbc:"):
        # Stored times are wall-clock values without a zone; keep them so.
        props = {"preferTimestampNTZ": "true", **(properties or {})}
        if slicing is None:
            return spark.read.jdbc(source, table, properties=props)
        return spark.read.jdbc(source, table, column=slicing.column,
                               lowerBound=slicing.lower, upperBound=slicing.upper,
                               numPartitions=slicing.slices, properties=props)
    return read_table(spark, source, table)
