"""Landed location reports, read in batch or as a stream with the declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.tables import read_if_present

#: The location report as it lands: free-text place, its parsed parts, the report
#: time and the landing time (wall clock, UTC).
LOCATION_SCHEMA = (
    "report_id bigint, loc_desc string, city string, state string, zip string, "
    "distance double, direction string, location_ts timestamp_ntz, received_at timestamp_ntz"
)

#: Text form of report times in landed JSON files.
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def parse_report_lines(lines: DataFrame) -> DataFrame:
    """The columns of :data:`LOCATION_SCHEMA` from text lines (``value``), and ``rejected``.

    A line must be exactly one JSON object whose values fit their columns. Any other line
    gives nulls and stands as it is in ``rejected``, which is null for good ones.
    """
    options = {"columnNameOfCorruptRecord": "_broken", "timestampNTZFormat": JSON_TIME_FORMAT}
    read = lines.select("value", F.from_json("value", f"{LOCATION_SCHEMA}, _broken string", options).alias("report"))
    # Spark reads the first object of a line and ignores what follows; in brackets it can't.
    alone = F.concat(F.lit("["), "value", F.lit("]"))
    good = (F.ltrim("value").startswith("{") & F.col("report._broken").isNull()
            & F.try_parse_json(alone).isNotNull() & (F.json_array_length(alone) == 1))
    columns = [c.split()[0] for c in LOCATION_SCHEMA.split(", ")]
    return read.withColumn("good", F.coalesce(good, F.lit(False))).select(
        *[F.when(F.col("good"), F.col("report")[c]).alias(c) for c in columns],
        F.when(~F.col("good"), F.col("value")).alias("rejected"))


def read_location_reports(spark: SparkSession, path: str, file_format: str = "json",
                          streaming: bool = False, file_glob: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Location reports under ``path`` with :data:`LOCATION_SCHEMA`, never inferred.

    ``file_format`` is ``json`` (one report per line) or ``parquet``. Lines that can't be
    read are left out; ``land_location_reports`` keeps them. With ``streaming`` the folder is
    read incrementally as files land; ``file_glob`` restricts which files of the folder count
    as reports.
    """
    reader = spark.readStream if streaming else spark.read
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_format == "json":
        return parse_report_lines(reader.format("text").load(path)).where("rejected is null").drop("rejected")
    return reader.schema(LOCATION_SCHEMA).format(file_format).load(path)


def land_location_reports(spark: SparkSession, path: str, target: str) -> None:
    """Add the JSON lines under ``path`` to two tables below ``target``: reports and rejects."""
    parsed = parse_report_lines(spark.read.text(path))
    table = F.when(F.col("rejected").isNull(), "reports").otherwise("rejects")
    parsed.withColumn("table", table).write.mode("append").partitionBy("table").parquet(target)


def read_landed_reports(spark: SparkSession, target: str) -> DataFrame:
    """The reports that ``land_location_reports`` has stored."""
    return read_if_present(spark, f"{target}/table=reports", LOCATION_SCHEMA)


def read_rejected_lines(spark: SparkSession, target: str) -> DataFrame:
    """The lines that it could not read, as they landed: ``line``."""
    return read_if_present(spark, f"{target}/table=rejects", "rejected string").withColumnRenamed("rejected", "line")


def write_location_reports_json(df: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Land reports as JSON lines (nulls kept, microsecond ISO times)."""
    (df.write.mode("errorifexists")
        .option("maxRecordsPerFile", rows_per_file)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .option("ignoreNullFields", "false")
        .json(path))
