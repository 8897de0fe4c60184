"""Removes lines whose template already occurred in an earlier document.

Lines go down a tree of fixed depth: by their number of tokens, then by their leading
tokens, then by what remains. Variable fields are generalised: every token with a digit
is one wildcard, and the tokens after the leading ones are cut into five parts, of
which any one may vary as a whole. Two lines share a template if they agree on all
else, that is on at least four fifths of their tokens.

Templates are compared by hash alone. A template found in several documents stays in
the one with the smallest id and is dropped from the others. The less a line says, the
more documents must hold it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.session import cut_lineage

PARTS = 5


#: White space of all scripts; explicit ranges match faster than character properties.
SPACE = r"\s\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Thai to Burmese, Khmer, Japanese and Chinese are written without spaces; each letter is a token.
UNSPACED = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\x{20000}-\x{3ffff}"
#: Characters that say as much as one token.
TOKEN_CHARS = 8


def _tokens(line: Column, min_tokens: int) -> Column:
    """The line's tokens between white space, those with a digit as one wildcard.

    A short line of nothing but wildcards has no template; its tokens stay as they are.
    """
    words = F.when(line.rlike(f"[{UNSPACED}]"), F.split(line, rf"[{SPACE}]+|(?<=[{UNSPACED}])|(?=[{UNSPACED}])")
                   ).otherwise(F.split(line, f"[{SPACE}]+"))
    words = F.array_remove(words, "")
    masked = F.transform(F.array(words), lambda tokens: F.when(
        (F.size(tokens) < min_tokens) & F.forall(tokens, lambda token: token.rlike("[0-9]")), tokens).otherwise(
        F.transform(tokens, lambda token: F.when(token.rlike("[0-9]"), "<*>").otherwise(token))))
    return F.when(line.rlike("[0-9]"), masked[0]).otherwise(words)


def documents_needed(tokens: Column, min_tokens: int) -> Column:
    """How many documents must hold a line before it counts as recurring.

    Two for lines of ``min_tokens`` tokens or as many characters as those have, and one
    more for each token that is missing.
    """
    enough = (F.size(tokens) >= min_tokens) | (F.length(F.array_join(tokens, "")) >= min_tokens * TOKEN_CHARS)
    return F.when(enough, 2).otherwise(2 + min_tokens - F.size(tokens))


def template_keys(tokens: Column, leading: int, min_tokens: int) -> Column:
    """Hashes of the templates that a line belongs to.

    The first is the line itself with its masked fields; lines of ``min_tokens`` tokens
    or more also belong to one template for each part that may vary.
    """
    count = F.size(tokens)
    rest = count - leading

    def part(i: int) -> Column:
        start = F.floor(rest * i / PARTS).cast("int")
        end = F.floor(rest * (i + 1) / PARTS).cast("int")
        return F.xxhash64(F.slice(tokens, leading + 1 + start, end - start))

    def keys(hashes: Column) -> Column:
        head = [count, F.xxhash64(F.slice(tokens, 1, leading))]
        parts = [hashes[i] for i in range(PARTS)]
        return F.array(F.xxhash64(*head, *parts), *[
            F.xxhash64(*head, F.lit(i), *parts[:i], *parts[i + 1:]) for i in range(PARTS)])

    # A one-element array names the part hashes, so that each is computed once.
    general = F.transform(F.array(F.array(*[part(i) for i in range(PARTS)])), keys)[0]
    # With fewer tokens than parts after the leading ones, each part is one token or none.
    return F.when(count >= F.lit(max(min_tokens, leading + 1, PARTS)), general).otherwise(
        F.array(F.xxhash64(count, tokens)))


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", leading: int = 3,
                min_tokens: int = 5) -> DataFrame:
    """``docs`` with recurring lines removed, and the number of ``dropped_lines``.

    Lines of fewer than ``min_tokens`` tokens say little: they go where more documents
    hold them (see ``documents_needed``), or where all longer lines of their document were
    dropped and they occurred earlier as well. Blank lines stay. A null text stays null.
    Repeated rows of one id count as one document; rows without an id stay as they are. A
    document can end up empty, never missing. A column already named ``dropped_lines`` is
    replaced.
    """
    # A one-element array names the tokens of a line, so that they are split once.
    described = F.transform(F.array(_tokens(F.col("_line"), min_tokens)), lambda tokens: F.struct(
        documents_needed(tokens, min_tokens).alias("_needed"),
        template_keys(tokens, leading, min_tokens).alias("keys")))
    lines = cut_lineage(
        docs.where(F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("_id"), F.posexplode(F.split(text_col, "\n")).alias("_at", "_line"))
        .where(F.col("_line").rlike(f"[^{SPACE}]"))
        .select("_id", "_at", F.inline(described)))
    keyed = lines.select("_id", "_at", "_needed", F.explode("keys").alias("_key"))
    long = (keyed.where("_needed = 2").groupBy("_key").agg(F.min("_id").alias("_first"), F.max("_id").alias("_last"))
            .where("_first < _last").select("_key", "_first", F.lit(True).alias("_enough")))
    short = (keyed.where("_needed > 2").select("_key", "_id", "_needed").distinct()
             .groupBy("_key").agg(F.min("_id").alias("_first"), F.count("*").alias("_held"), F.max("_needed").alias("_least"))
             .where("_held > 1").select("_key", "_first", F.expr("_held >= _least").alias("_enough")))
    # Stored, so that the join shuffles both sides and Spark can split the rows of a very common line.
    recurring = cut_lineage(long.union(short))
    later = keyed.join(recurring, "_key").where("_id > _first").groupBy("_id").agg(
        F.collect_set(F.when(F.col("_enough"), F.col("_at"))).alias("_recurring"),
        F.collect_set(F.when(~F.col("_enough"), F.col("_at"))).alias("_repeated"),
        F.max(F.col("_needed") == 2).alias("_lost_long"))

    joined = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id")).join(
        later.hint("shuffle_hash"), F.col("id") == F.col("_id"), "left")
    changed = F.size("_recurring") > 0
    every = F.split(F.col("row")[text_col], "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(every) - 1), F.col("_recurring"))
    lines_left = F.transform("left", lambda i: F.struct(i.alias("at"), F.get("every", i).alias("line")))
    emptied = F.col("_lost_long") & ~F.exists(
        "rest", lambda r: documents_needed(_tokens(r["line"], min_tokens), min_tokens) == 2)
    final = F.when(emptied, F.filter("rest", lambda r: ~F.array_contains("_repeated", r["at"]))
                   ).otherwise(F.col("rest"))
    # Each step names its result, so that none is computed twice.
    rebuilt = (joined.withColumn("every", F.when(changed, every)).withColumn("left", F.when(changed, left))
               .withColumn("rest", lines_left).withColumn("final", final))
    text = F.when(changed, F.array_join("final.line", "\n")).otherwise(F.col("row")[text_col])
    return rebuilt.select(
        *[(text if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns if c != "dropped_lines"],
        F.when(changed, F.size("every") - F.size("final")).otherwise(0).alias("dropped_lines"))


def deduplicated_lines_job(spark, tables_dir: str) -> DataFrame:
    """The documents table without recurring lines."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    return dedup_lines(docs.select("doc_id", "text"))
