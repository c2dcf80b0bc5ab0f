"""Quality classifier: a sparse ensemble of readable rules over text statistics.

Shallow trees fitted to labelled texts give the candidate rules: each path from the
root to a node is a conjunction such as ``symbols > 0.2 and distinct <= 0.6``. A
logistic regression with a lasso penalty then weighs the rules and drops most of
them. What remains is one Spark column expression, so scoring a corpus runs in the
JVM within its scan.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timeclerk.llm.tables import read, saved
from timeclerk.llm.words import text_or_empty, word_count

#: Labelled texts that a fit uses at most; enough for rules this simple.
MAX_TRAINING_ROWS = 20_000
TREES = 24
DEPTH = 3
LASSO = 5e-4
STATISTICS = ["words", "word_length", "symbols", "capitals", "marks", "digits", "distinct", "distinct_lines"]


def statistics(text: Column) -> Column:
    """The ``STATISTICS`` of a text as an array; a null counts as empty."""
    text = text_or_empty(text)
    words, length = word_count(text), F.length(text)
    share = lambda pattern, of: F.regexp_count(text, F.lit(pattern)) / F.greatest(of, F.lit(1))
    distinct = lambda parts: F.size(F.array_distinct(parts)) / F.greatest(F.size(parts), F.lit(1))
    return F.array(
        F.log1p(words),
        length / F.greatest(words, F.lit(1)),
        share(r"[#*$%&|<>{}\\^~=_]", words),
        share(r"\p{Lu}", length),
        share(r"[!?.,;:]", words),
        share(r"[0-9]", length),
        distinct(F.split(text, r"[\x20\x09-\x0D]+")),
        distinct(F.split(text, "\n")),
    ).cast("array<double>")


@dataclass(frozen=True)
class Rule:
    """A conjunction of (statistic, whether above, threshold), and its weight."""

    tests: tuple[tuple[int, bool, float], ...]
    weight: float = 0.0

    def holds(self, values: Column) -> Column:
        return reduce(and_, [values[i] > at if above else values[i] <= at for i, above, at in self.tests])

    def __str__(self) -> str:
        return " and ".join(f"{STATISTICS[i]} {'>' if above else '<='} {at:.4g}" for i, above, at in self.tests)


@dataclass(frozen=True)
class RuleEnsemble:
    rules: tuple[Rule, ...]
    intercept: float

    def score(self, values: Column) -> Column:
        """Probability of good quality, from the array of statistics."""
        total = F.lit(self.intercept)
        for rule in self.rules:
            total = total + F.when(rule.holds(values), rule.weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def tree_rules(description: str) -> set[Rule]:
    """Every path of the trees that ``toDebugString`` describes, as a rule.

    A line's indent is its depth. The right branch of a node repeats its test negated,
    and says nothing new for a path of one test.
    """
    rules, path = set(), []
    for line in description.splitlines():
        found = re.match(r"(\s*)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if not found:
            continue
        indent, feature, sign, at = found.groups()
        path = [p for p in path if p[0] < len(indent)] + [(len(indent), (int(feature), sign == ">", float(at)))]
        if len(path) > 1 or sign == ">":
            rules.add(Rule(tuple(sorted({test for _, test in path}))))
    return rules


def fit(labelled: DataFrame, seed: int = 11) -> RuleEnsemble:
    """Rules from ``labelled``: an array ``statistics`` and a ``label`` of 0 or 1.

    With one class only, or no rows, every text gets the share of label 1 (one half
    without rows), kept away from 0 and 1.
    """
    n, good = labelled.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if good in (0, n):
        share = (good + 1) / (n + 2)
        return RuleEnsemble((), math.log(share / (1 - share)))
    rows = labelled.select("statistics", F.col("label").cast("double").alias("label"))
    points = rows.withColumn("features", array_to_vector("statistics")).persist()
    trees = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=seed, subsamplingRate=0.7).fit(points)
    rules = sorted(tree_rules(trees.toDebugString), key=str)
    held = F.array(*[rule.holds(F.col("statistics")).cast("double") for rule in rules])
    checked = points.select("label", array_to_vector(held).alias("features")).persist()
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, standardization=False, maxIter=60).fit(checked)
    points.unpersist()
    checked.unpersist()
    weighted = [Rule(rule.tests, float(w)) for rule, w in zip(rules, lasso.coefficients) if w]
    return RuleEnsemble(tuple(weighted), float(lasso.intercept))


def training_rows(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Statistics and labels of at most ``max_rows`` labelled texts, always the same ones."""
    chosen = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .select("doc_id", "label")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(max_rows)
    )
    return docs.join(F.broadcast(chosen), "doc_id").select(statistics(F.col("text")).alias("statistics"), "label")


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its quality score; a third of the labels are held out."""
    docs = read(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = read(spark, data_dir, "labels").filter(~held_out).withColumnRenamed("quality", "label")
    model = fit(saved(training_rows(docs, labels), "quality-training"))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), statistics(F.col("text")).alias("statistics")
    ).select("doc_id", "held_out", model.score(F.col("statistics")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
