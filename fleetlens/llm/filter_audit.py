"""What each of several document filters removes, in every order they can be applied in.

Each filter stores the ids of the documents that fail it in a table of its own. The rest is
worked out from these tables: a document survives a prefix of filters if no table of the
prefix has it (left anti join), the next filter removes the survivors in its own table (left
semi join), and is redundant for its others.

Survivors depend on which filters came before, not on their order, so five filters have 32
prefixes to look at instead of 120 orders. Documents alike in part, labels and failed filters
share one fate; one of each kind stands for all in the joins and carries their number.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import combinations, permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.common_keys import join_per_key
from fleetlens.session import cut_lineage, fresh_work_dir
from fleetlens.sources.tables import read_if_present

#: White space between words.
SPACE = r"[\x20\x09-\x0d]+"


def text_rules(text: Column) -> dict[str, Column]:
    """When a text fails each filter that looks at it alone.

    A: fewer than 100 words. B: under 80 % of the words are distinct. C: over 10 % of the
    characters are capital letters A-Z. D: it holds one of the characters ``#$%&*|``.
    """
    words = F.array_remove(F.split(text, SPACE), "")
    # A one-element array names the two counts, so that the text is split once.
    counts = F.transform(F.array(words), lambda w: F.struct(
        F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct")))[0]
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {"A": counts["all"] < 100, "B": counts["distinct"] * 100 < counts["all"] * 80,
            "C": capitals * 100 > F.length(text) * 10, "D": text.rlike(r"[#$%&*|]")}


def _later_copies(docs: DataFrame) -> DataFrame:
    """The documents whose text a smaller id has as well."""
    per_text = cut_lineage(docs.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1"))
    return join_per_key(docs.select("id", "row", "part", "digest"), per_text, ["digest"], "n").where("id > first")


def store_failures(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text",
                   part_col: str = "lang") -> DataFrame:
    """Write the failing ids of filters A to E, a folder for each; return the ``documents`` per part.

    E: a smaller id has the same text. A null text is empty, a null part an empty string. The
    tables have the columns ``id``, ``part`` and ``row``, which tells apart rows that share an id.
    """
    rules = text_rules(F.col("text"))
    read = cut_lineage(
        docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                    F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .select("id", F.monotonically_increasing_id().alias("row"), "part", F.unhex(F.sha2("text", 256)).alias("digest"),
                F.array_compact(F.array(*[F.when(fails, F.lit(name)) for name, fails in rules.items()])).alias("failed")))
    failing = read.select("id", "row", "part", F.explode("failed").alias("filter")).union(
        _later_copies(read).select("id", "row", "part", F.lit("E")))
    failing.write.partitionBy("filter").parquet(folder)
    return read.groupBy("part").agg(F.count("*").alias("documents"))


def _kinds(failures: Mapping[str, DataFrame], labels: DataFrame, id_col: str, good_col: str, toxic_col: str) -> DataFrame:
    """How many documents are alike in part, failed filters and labels."""
    every = reduce(DataFrame.union, (ids.select("id", "row", "part", F.lit(name).alias("filter"))
                                     for name, ids in failures.items()))
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max(F.col(good_col) == 1).alias("good"), F.max(F.col(toxic_col) == 1).alias("toxic"))
    no = F.lit(False)
    return (every.groupBy("id", "row", "part").agg(F.sort_array(F.collect_set("filter")).alias("failed"))
            .join(marks, "id", "left")
            .groupBy("part", "failed", F.coalesce("good", no).alias("good"), F.coalesce("toxic", no).alias("toxic"))
            .agg(F.count("*").alias("n")).withColumn("kind", F.struct("part", "failed", "good", "toxic")))


def audit_filters(failures: Mapping[str, DataFrame], totals: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                  good_col: str = "quality", toxic_col: str = "toxic") -> DataFrame:
    """What every filter does at every step of every order.

    ``failures`` has, by filter name, the documents that fail it, as ``store_failures`` writes
    them, and ``totals`` all ``documents`` per part. There is one row per part, ``filter_order``
    (the names in a row) and ``step``: the documents ``kept`` after the step, ``removed`` by it,
    ``redundant`` (failing its filter, but removed before), failing no other filter
    (``unique_fails``), and the removed ones that are labelled good or toxic. ``shapley`` is what
    the step's filter removes, summed over all orders.

    Every row of a document counts, also where ids repeat. Documents without a label are neither
    good nor toxic; if labels repeat, one of them is enough.
    """
    spark, names = totals.sparkSession, sorted(failures)
    prefixes = {"".join(p): p for n in range(len(names) + 1) for p in combinations(names, n)}
    kinds = cut_lineage(_kinds(failures, labels, id_col, good_col, toxic_col))
    fails = kinds.select("kind", F.explode("failed").alias("filter"))
    member_of = spark.createDataFrame([(p, f) for p, parts in prefixes.items() for f in parts], "prefix string, filter string")
    next_after = spark.createDataFrame(
        [(p, f, factorial(len(parts)) * factorial(len(names) - 1 - len(parts)), len(parts) == len(names) - 1)
         for p, parts in prefixes.items() for f in names if f not in parts],
        "prefix string, filter string, orders long, others_first boolean")

    # Which kinds each prefix removes, whom it leaves, and what the next filter finds in either.
    removed_by = fails.join(F.broadcast(member_of), "filter")
    everyone = kinds.select("kind", "part", "good", "toxic", "n", F.explode(F.lit(list(prefixes))).alias("prefix"))
    survivors = everyone.join(removed_by, ["kind", "prefix"], "left_anti")
    gone = everyone.join(removed_by, ["kind", "prefix"], "left_semi")

    def caught(among: DataFrame, removed: bool) -> DataFrame:
        return among.join(F.broadcast(next_after), "prefix").join(fails, ["kind", "filter"], "left_semi").select(
            "part", "prefix", "filter", "good", "toxic", "n", F.lit(removed).alias("now"))

    def number(of: Column) -> Column:
        return F.sum(F.when(of, F.col("n")).otherwise(0))

    found = caught(survivors, True).union(caught(gone, False)).groupBy("part", "prefix", "filter").agg(
        number(F.col("now")).alias("removed"), number(~F.col("now")).alias("redundant"),
        number(F.col("now") & F.col("good")).alias("good_lost"), number(F.col("now") & F.col("toxic")).alias("toxic_lost"))
    lost = gone.groupBy("part", "prefix").agg(F.sum("n").alias("lost"))

    counts = ["removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    own = Window.partitionBy("part", "filter")
    steps = (totals.select("part", "documents", F.explode(F.lit(list(prefixes))).alias("prefix"))
             .join(F.broadcast(next_after), "prefix")
             .join(found, ["part", "prefix", "filter"], "left").join(lost, ["part", "prefix"], "left")
             .na.fill(0, ["removed", "redundant", "good_lost", "toxic_lost", "lost"])
             .withColumn("kept", F.col("documents") - F.col("lost") - F.col("removed"))
             .withColumn("unique_fails", F.max(F.when(F.col("others_first"), F.col("removed"))).over(own))
             .withColumn("shapley", F.sum(F.col("removed") * F.col("orders")).over(own)))
    orders = spark.createDataFrame(
        [("".join(order), n + 1, "".join(sorted(order[:n])), order[n]) for order in permutations(names) for n in range(len(names))],
        "filter_order string, step int, prefix string, filter string")
    return steps.join(F.broadcast(orders), ["prefix", "filter"]).select("part", "filter_order", "step", "kept", *counts)


def filter_audit_job(spark, tables_dir: str) -> DataFrame:
    """Five filters on the documents table, per language, in all 120 orders."""
    tables_dir, folder = tables_dir.rstrip("/"), fresh_work_dir(spark, "failing-ids")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    totals = store_failures(docs, folder)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    failures = {name: read_if_present(spark, f"{folder}/filter={name}", f"id {id_type}, row long, part string") for name in "ABCDE"}
    return audit_filters(failures, totals, spark.read.parquet(f"{tables_dir}/labels.parquet"))
