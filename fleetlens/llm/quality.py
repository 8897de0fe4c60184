"""A document quality score made of weighted rules, learnt from labelled documents.

Shallow trees are grown on text statistics. Every path from a root to a node is a rule,
a conjunction of thresholds; logistic regression with a lasso penalty weighs the rules
and drops most of them. What remains compiles to one Spark column expression, so that
scoring runs inside the scan of the documents.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.session import cut_lineage

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = ("the", "and", "of", "to", "in", "is", "that", "for", "with", "der", "die", "und",
              "das", "von", "nicht", "mit", "les", "des", "et", "est", "une", "que", "los", "las",
              "el", "y", "en", "la", "de", "le")


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text; a null or empty text has defined values too."""
    text = F.coalesce(text, F.lit(""))
    words = F.split(text, "[ \\n]+")
    chars = F.greatest(F.length(text), F.lit(1))

    def share(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / chars

    return {
        "chars": F.length(text).cast("double"),
        "mean_word": chars / F.size(words),
        "distinct_words": F.size(F.array_distinct(words)) / F.size(words),
        "upper": share("\\p{Lu}"),
        "marks": share("[#$%&*!|<>{}=~^\\\\]"),
        "digits": share("[0-9]"),
        "sentence_ends": share("[.?!](?=\\s|$)"),
        "stop_words": F.regexp_count(text, F.lit(f" ({'|'.join(STOP_WORDS)})(?= )")) / F.size(words),
    }


@dataclass(frozen=True)
class Rule:
    """A conjunction of (statistic, "<=" or ">", threshold), with its weight."""

    conditions: tuple[tuple[str, str, float], ...]
    weight: float = 0.0

    def column(self) -> Column:
        return reduce(and_, [F.col(name) <= value if sign == "<=" else F.col(name) > value
                             for name, sign, value in self.conditions])


@dataclass(frozen=True)
class QualityModel:
    """An intercept and weighted rules; without rules every document scores alike."""

    intercept: float
    rules: list[Rule] = field(default_factory=list)

    def score(self, docs: DataFrame, text_col: str = "text", score_col: str = "score") -> DataFrame:
        """``docs`` with a score from 0 to 1, higher for better documents."""
        names = sorted({name for rule in self.rules for name, _, _ in rule.conditions})
        statistics = text_statistics(F.col(text_col))
        held = F.struct(*[statistics[n].alias(n) for n in names]) if names else F.lit(None)

        def total(stats: Column) -> Column:
            return sum((F.when(reduce(and_, [
                stats[n] <= v if sign == "<=" else stats[n] > v for n, sign, v in rule.conditions]),
                rule.weight).otherwise(0.0) for rule in self.rules), F.lit(self.intercept))

        # A one-element array gives the statistics a name, so each is computed once a row.
        logit = F.transform(F.array(held), total)[0]
        return docs.withColumn(score_col, 1 / (1 + F.exp(-logit)))


def _paths(tree: str, names: list[str]) -> set[tuple[tuple[str, str, float], ...]]:
    """The conjunctions leading to each node of a printed decision tree."""
    found, path = set(), []
    for line in tree.splitlines():
        branch = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if branch:
            indent, feature, sign, value = branch.groups()
            path = [(depth, c) for depth, c in path if depth < len(indent)]
            path.append((len(indent), (names[int(feature)], sign, float(value))))
            found.add(tuple(condition for _, condition in path))
    return found


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", max_labelled: int = 20_000, trees: int = 12,
                depth: int = 3, penalty: float = 0.002) -> QualityModel:
    """Learn a model from the labels 1 (good) and 0.

    Uses at most ``max_labelled`` labelled documents, those with the smallest hash of
    their id; their statistics come from whole texts. Null labels are left out. With
    labels of one kind only, or none, the score is the smoothed share of good ones.
    """
    chosen = (labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("label"))
        .orderBy(F.xxhash64("_id"), "_id").limit(max_labelled))
    statistics = text_statistics(F.col("_text"))
    rows = docs.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("_text")).join(
        F.broadcast(chosen), F.col("_doc") == F.col("_id"))
    # The sample is bounded, so its statistics fit one partition.
    known = cut_lineage(rows.select("label", *[c.alias(n) for n, c in statistics.items()]).repartition(1))
    good, total = known.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count("*")).first()
    if good in (0, total):
        return QualityModel(math.log((good + 1) / (total - good + 1)))

    names = list(statistics)
    features = VectorAssembler(inputCols=names, outputCol="features").transform(known)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, labelCol="label",
                                    featureSubsetStrategy="onethird").fit(features)
    rules = [Rule(path) for path in sorted({p for tree in forest.trees
                                            for p in _paths(tree.toDebugString, names)})]
    held = known.select("label", *[r.column().cast("double").alias(f"r{i}") for i, r in enumerate(rules)])
    held = VectorAssembler(inputCols=held.columns[1:], outputCol="features").transform(held)
    fitted = LogisticRegression(labelCol="label", elasticNetParam=1.0, regParam=penalty, maxIter=40,
                                tol=1e-4, standardization=False).fit(cut_lineage(held.select("label", "features")))
    return QualityModel(float(fitted.intercept), [
        Rule(rule.conditions, float(weight))
        for rule, weight in zip(rules, fitted.coefficients.toArray()) if weight])


#: Documents scoring at least this count as good.
THRESHOLD = 0.3


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept out of training: one in five, by a checksum of its id."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``score``, from a model learnt on the labels that are not held out."""
    return fit_quality(docs, labels.where(~held_out())).score(docs)


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those scoring below :data:`THRESHOLD`."""
    # Packed into one column, so that no column of the caller's meets the score.
    rows = docs.select(F.struct("*").alias("row"), F.col("text").alias("text"))
    scored = fit_quality(docs, labels.where(~held_out())).score(rows)
    return scored.where(F.col("score") >= THRESHOLD).select("row.*")


def quality_scores_job(spark, tables_dir: str) -> DataFrame:
    """Scores of the documents table, learnt from the labels table."""
    tables = tables_dir.rstrip("/")
    scored = score_documents(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"),
                             spark.read.parquet(f"{tables}/labels.parquet"))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
