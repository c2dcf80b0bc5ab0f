"""What each of several text filters removes, alone and after others, in every order.

1. Each document gets the set of filters that it fails. That decides for every subset of
   the filters whether the document survives it: with five filters a word of 32 bits.
2. Bit by bit, the words of a part are summed with carry-save adders, which turn three
   words into a sum and a carry. That gives the survivors of all subsets at once.
3. What an order of the filters keeps and removes at each step are differences of those
   32 numbers, so no order is applied to the documents themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timeclerk.llm.tables import read, saved
from timeclerk.llm.words import split_words, text_key

#: A: few words. B: few different words. C: many capitals. D: symbols. E: a copy.
FILTERS = "ABCDE"
LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"

SUBSETS = 1 << len(FILTERS)
#: For each set of failed filters, the word whose bits are the subsets that a document survives.
SURVIVAL = np.array(
    [sum(1 << subset for subset in range(SUBSETS) if not subset & failed) for failed in range(SUBSETS)], np.uint32
)
COUNTED = ["survivors", "good", "toxic"]


def _failed_on_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The filters A to D that each text fails, as bits from the lowest."""
    for texts in batches:
        failed = []
        for text in texts:
            text = text or ""
            data, words = text.encode("utf-8", "surrogatepass"), split_words(text)
            capitals = len(data) - len(data.translate(None, CAPITALS))
            failed.append(
                (len(words) < LEAST_WORDS)
                | (100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words)) << 1
                | (100 * capitals > MOST_CAPITALS_PERCENT * len(text)) << 2
                | (len(data.translate(None, SYMBOLS)) < len(data)) << 3
            )
        yield pd.Series(failed, dtype="int32")


def failed_filters(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ``part``) with ``failed``, the bits of all five filters.

    A text fails E if a smaller doc_id has the same one, whatever else that document fails.
    """
    on_text = F.pandas_udf(_failed_on_text, "int")
    keyed = saved(docs.select("doc_id", "part", text_key(F.col("text")).alias("key"), on_text("text").alias("failed")), "filter-failures")
    copied = keyed.groupBy("key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    is_copy = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))
    return keyed.join(copied, "key", "left").select(
        "doc_id", "part", (F.col("failed") + is_copy.cast("int") * F.lit(1 << 4)).alias("failed")
    )


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of the words have each bit set, lowest bit first."""
    counts, weight = np.zeros(SUBSETS, np.int64), 1
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[: 3 * third].reshape(3, third)
            either = a ^ b
            carries.append(a & b | c & either)
            words = np.concatenate([either ^ c, words[3 * third :]])
        for word in words.tolist():
            counts += weight * np.array([word >> bit & 1 for bit in range(SUBSETS)])
        words, weight = np.concatenate(carries) if carries else words[:0], 2 * weight
    return counts


def _count_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for part, rows in batch.groupby("part"):
            words = SURVIVAL[rows["failed"].to_numpy()]
            chosen = [words, words[rows["good"].to_numpy()], words[rows["toxic"].to_numpy()]]
            counts = dict(zip(COUNTED, map(positional_counts, chosen)))
            yield pd.DataFrame({"part": part, "subset": np.arange(SUBSETS), **counts})


def subset_survivors(docs: DataFrame) -> DataFrame:
    """Per ``part`` one array for each of ``COUNTED``: the documents that survive each subset.

    ``docs`` has ``part``, ``failed``, ``good`` and ``toxic``, none of them null.
    """
    counts = docs.mapInPandas(_count_batches, "part string, subset int, survivors long, good long, toxic long")
    summed = counts.groupBy("part", "subset").agg(*[F.sum(name).alias(name) for name in COUNTED])
    in_order = F.array_sort(F.collect_list(F.struct("subset", *COUNTED)))
    return summed.groupBy("part").agg(in_order.alias("by")).select("part", *[F.col(f"by.{name}").alias(name) for name in COUNTED])


def _steps(spark: SparkSession) -> DataFrame:
    """Every step of every order: its filter, and the subsets before and after it."""
    rows = []
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            own = 1 << FILTERS.index(name)
            rows.append((len(rows), "".join(order), step, own, before, before | own))
            before |= own
    return spark.createDataFrame(rows, "place int, filter_order string, step int, own int, before int, after int")


def audit_filters(docs: DataFrame) -> DataFrame:
    """For every part, order of the filters and step: what the filter does there.

    ``docs`` is as for ``subset_survivors``. Counts are of documents of the part: ``kept``
    after the step, ``removed`` by it, ``redundant`` ones that fail the filter but were
    removed earlier, ``unique_fails`` that fail no other filter, ``good_lost`` and
    ``toxic_lost`` among the removed, and ``shapley``, what the filter removes in all
    orders together. Equal rows count each; a table without rows has no parts.
    """
    steps = _steps(docs.sparkSession)
    places = F.explode(F.sequence(F.lit(0), F.lit(steps.count() - 1))).alias("place")
    rows = subset_survivors(docs).select("*", places).join(F.broadcast(steps), "place")

    def at(name: str, subset) -> F.Column:
        return F.get(F.col(name), subset if isinstance(subset, F.Column) else F.lit(subset))

    def lost(name: str) -> F.Column:
        return at(name, F.col("before")) - at(name, F.col("after"))

    every = SUBSETS - 1
    removed = lost("survivors")
    own = F.col("own")
    found = rows.select(
        "part",
        "filter_order",
        "step",
        at("survivors", F.col("after")).alias("kept"),
        removed.alias("removed"),
        (at("survivors", 0) - at("survivors", own) - removed).alias("redundant"),
        (at("survivors", F.lit(every) - own) - at("survivors", every)).alias("unique_fails"),
        lost("good").alias("good_lost"),
        lost("toxic").alias("toxic_lost"),
        "own",
    )
    return found.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents by language, with the labels that are known.

    Null texts count as empty and a null language as an empty one. A document is good or
    toxic if any label of its doc_id says so.
    """
    docs = read(spark, data_dir, "documents")
    failed = failed_filters(docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("part")))
    labels = read(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    marked = failed.join(labels, "doc_id", "left")
    return audit_filters(
        marked.select("part", "failed", *[F.coalesce(name, F.lit(False)).alias(name) for name in ("good", "toxic")])
    )
