"""Finds credentials in documents, scanning each distinct content once.

Every version of a document is addressed by the SHA-256 of its text. A ledger holds the
findings of all contents scanned so far, by content and rule version; only pairs missing
there are scanned, and the findings are joined back to every document that has or had
the content. A new rule version scans everything again, a new copy of a known text
nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common_keys import join_per_key
from fleetlens.session import cut_lineage, fresh_work_dir
from fleetlens.sources.tables import read_if_present

#: Kind, pattern, the group that holds the secret and its least length. Key letters match
#: in either case; a run that is too short is passed over as a whole.
RULES = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Names the rules as they are; any change gives another version.
RULE_VERSION = hashlib.sha256(repr(RULES).encode()).hexdigest()[:16]

LEDGER_SCHEMA = ("blob string, rules string, findings array<struct<start: int, rank: int, "
                 "kind: string, end: int>>")


def _findings(text: Column, rank: int) -> Column:
    """Spans of one rule's matches, in code points from 0, the end exclusive.

    The texts between the matches and the matches themselves alternate, so adding up
    their lengths gives every position.
    """
    kind, pattern, group, least = RULES[rank]
    pattern = F.lit(pattern)
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("before"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, pattern, F.lit(group)).alias("secret"))
    none = F.lit([]).cast("array<struct<start: int, rank: int, kind: string, end: int>>")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                        end.alias("end"))
        return F.struct(end.alias("at"), F.when(
            F.length(part["secret"]) >= least, F.concat(state["spans"], F.array(span)))
            .otherwise(state["spans"]).alias("spans"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add,
                        lambda state: state["spans"])
    return F.when(text.rlike(RULES[rank][1]), found).otherwise(none)


def scan_versions(versions: DataFrame, ledger_dir: str, text_col: str = "text") -> DataFrame:
    """``versions`` without their text, with ``blob`` and its ``findings``.

    ``versions`` has one row per version of a document, whatever its other columns;
    columns named ``blob`` or ``findings`` are replaced. ``ledger_dir`` may be missing or
    hold earlier runs; the contents new to it are scanned and appended. A null text
    counts as empty. Findings are in order of their start.
    """
    spark = versions.sparkSession
    blob = F.sha2(F.col("text"), 256).alias("blob")
    text = F.coalesce(F.col(text_col), F.lit("")).alias("text")
    known = read_if_present(spark, ledger_dir, LEDGER_SCHEMA).where(F.col("rules") == RULE_VERSION)
    unseen = (versions.select(text).distinct().select("text", blob)
              .join(known.select("blob"), "blob", "left_anti"))
    spans = F.sort_array(F.concat(*[_findings(F.col("text"), i) for i in range(len(RULES))]))
    unseen.select("blob", F.lit(RULE_VERSION).alias("rules"), spans.alias("findings")).write.mode(
        "append").parquet(ledger_dir)

    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_dir).where(F.col("rules") == RULE_VERSION)
    kept = [c for c in versions.columns if c not in (text_col, "blob", "findings")]
    addressed = cut_lineage(versions.select(*kept, F.sha2(F.coalesce(text_col, F.lit("")), 256).alias("blob")))
    # Two runs at once can both add a content; its findings are the same in either.
    found = cut_lineage(addressed.groupBy("blob").agg(F.count("*").alias("_versions")).join(
        ledger.dropDuplicates(["blob"]).select("blob", "findings"), "blob"))
    return join_per_key(addressed, found, ["blob"], "_versions").select(*kept, "blob", "findings")


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in the documents table: counts by kind and their spans."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet").select("doc_id", "text")
    found = scan_versions(docs, fresh_work_dir(spark, "secret-ledger"))
    spans = F.array_join(F.transform("findings", lambda f: F.concat_ws(
        ":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(rule[0]) for rule in RULES],
                        F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
