"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a line of slots, each worth one block of words. Slot ``i`` has the
point ``frac(i * golden ratio)``; the source in whose cumulative share the point
falls fills the slot. Such points spread so evenly that every stretch of the mix
holds the sources in their target shares.

Each source's documents are shuffled, laid end to end and cut into blocks of equal
words. The slots of a source, ranked, take its blocks in turn and start over when
they are used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timeclerk.llm.tables import read, saved
from timeclerk.llm.words import word_count

GOLDEN = 0.6180339887498949
#: Words of a block. Each source comes within a few blocks of its target.
BLOCK_WORDS = 128
#: Cells of equal width that cut the shares, to join points and sources by equality.
CELLS = 4_096
#: Stretches into which long orders are cut to number and sum them in parallel.
STRETCHES = 1_024
WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2


def targets(sizes: DataFrame, weights: Column, share: float = TOTAL_SHARE) -> DataFrame:
    """The words that each source gives, from its ``source`` and ``source_size``.

    ``share`` of all words are shared by ``weights``. No source gives more than
    ``MOST_REPEATS`` times its size; what that leaves over goes to the others by
    weight. The sources that stop there are those with the least size for their
    weight, so one pass in that order settles all of them.
    """
    everything = Window.partitionBy()
    fill = Window.orderBy("per_weight", "source").rowsBetween(Window.unboundedPreceding, -1)
    capped = (
        sizes.withColumn("weight", weights)
        .withColumn("cap", (MOST_REPEATS * F.col("source_size")).cast("double"))
        .withColumn("per_weight", F.col("cap") / F.col("weight"))
        .withColumn("total", share * F.sum("source_size").over(everything))
        .withColumn("left", F.col("total") - F.coalesce(F.sum("cap").over(fill), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(fill), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.col("open"))
        .withColumn("stops", F.col("per_weight") <= F.col("level"))
        .withColumn("rest_level", F.max(F.when(~F.col("stops"), F.col("level"))).over(everything))
    )
    target = F.when(F.col("stops"), F.col("cap")).otherwise(F.col("weight") * F.col("rest_level"))
    return capped.select("source", "source_size", target.alias("target"))


def ranks(rows: DataFrame, by: list[str], stretch: Column, order: list[str], amount: Column) -> DataFrame:
    """``rows`` with ``before``: the sum of ``amount`` over the rows before them in ``by``.

    The order is first that of ``stretch``, then ``order``. A stretch is summed by
    one task, and the sums of stretches, few, give where each begins; so a ``by`` that
    holds most rows is still spread over many tasks.
    """
    rows = rows.withColumn("stretch", stretch).withColumn("amount", amount)
    earlier = Window.partitionBy(*by).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(*by, "stretch")
        .agg(F.sum("amount").alias("stretch_sum"))
        .select(*by, "stretch", F.coalesce(F.sum("stretch_sum").over(earlier), F.lit(0)).alias("start"))
    )
    within = Window.partitionBy(*by, "stretch").orderBy(*order)
    so_far = F.sum("amount").over(within.rowsBetween(Window.unboundedPreceding, -1))
    return (
        rows.withColumn("within", F.coalesce(so_far, F.lit(0)))
        .join(starts, [*by, "stretch"])
        .withColumn("before", F.col("start") + F.col("within"))
        .drop("stretch", "amount", "start", "within")
    )


def schedule(sources: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix: each ``slot`` with its ``source_no``, its rank there and the ``block`` it takes.

    ``sources`` has ``source_no``, ``source_size`` and ``target``.
    """
    total = sources.agg(F.sum("target")).first()[0] or 0.0
    share = Window.orderBy("source_no")
    high = F.sum("target").over(share) / F.lit(total or 1.0)
    bounds = (
        sources.filter("target > 0")
        .withColumn("high", high)
        .withColumn("low", F.coalesce(F.lag("high").over(share), F.lit(0.0)))
        .withColumn("high", F.when(F.lead("high").over(share).isNull(), 2.0).otherwise(F.col("high")))
        .withColumn("last_cell", F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1)))
        .withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.col("last_cell"))))
        .withColumn("blocks", F.ceil(F.col("source_size") / block_words))
        .select("source_no", "blocks", "low", "high", "cell")
    )
    n_slots = round(total / block_words)
    points = sources.sparkSession.range(n_slots).select(
        F.col("id").alias("slot"), (F.col("id") * GOLDEN - F.floor(F.col("id") * GOLDEN)).alias("point")
    )
    filled = (
        points.withColumn("cell", F.floor(F.col("point") * CELLS))
        .join(bounds, "cell")
        .filter("point >= low AND point < high")
        .select("slot", "source_no", "blocks")
    )
    width = max(1, -(-n_slots // STRETCHES))
    ranked = ranks(filled, ["source_no"], F.floor(F.col("slot") / width), ["slot"], F.lit(1))
    return ranked.filter(F.col("before") < MOST_REPEATS * F.col("blocks")).select(
        "slot", "source_no", F.col("before").alias("rank"), F.pmod("before", "blocks").alias("block")
    )


def mix(docs: DataFrame, key: Column, source: Column, size: Column, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` as a struct column ``row`` with ``size``, ``source_size``, ``target``, ``taken``.

    ``taken`` is how many words of the document the mix takes, repeats counted; never
    more than ``MOST_REPEATS`` times its size. ``key`` decides the shuffled order of a
    source, the same in every run. Rows without words, and null sizes, take part in
    nothing and get 0. A null source is a source of its own, the last. Equal rows are
    documents of their own. An empty table gives an empty result.
    """
    rows = docs.select(
        F.struct("*").alias("row"),
        source.alias("source"),
        F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        F.xxhash64(key, F.lit(7)).alias("shuffled"),
    )
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = totals.withColumn(
        "source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("source_no") % len(WEIGHTS) + 1).cast("int"))
    sources = targets(numbered.withColumn("source", F.col("source_no")), weight)
    sources = sources.withColumnRenamed("source", "source_no").join(numbered.select("source_no", "source"), "source_no")
    sources = saved(sources, "mix-sources")
    placed = rows.join(
        sources.select(F.col("source").alias("name"), "source_no", "source_size", "target"),
        F.col("source").eqNullSafe(F.col("name")),
    ).drop("source", "name")
    stretch = F.shiftrightunsigned("shuffled", 64 - STRETCHES.bit_length() + 1)
    lined = ranks(placed, ["source_no"], stretch, ["shuffled", "size", F.xxhash64("row")], F.col("size"))
    first, last = F.floor(F.col("before") / block_words), F.floor((F.col("before") + F.col("size") - 1) / block_words)
    pieces = (
        lined.withColumn("block", F.explode_outer(F.when(F.col("size") > 0, F.sequence(first, last))))
        .withColumn(
            "words",
            F.least(F.col("before") + F.col("size"), (F.col("block") + 1) * block_words)
            - F.greatest(F.col("before"), F.col("block") * block_words),
        )
    )
    uses = schedule(sources, block_words).groupBy("source_no", "block").agg(F.count("*").alias("uses"))
    return (
        pieces.join(uses, ["source_no", "block"], "left")
        .groupBy("row", "size", "source_size", "target", "source_no", "before")
        .agg(F.coalesce(F.sum(F.col("words") * F.col("uses")), F.lit(0)).alias("taken"), F.count("*").alias("n"))
        # Equal rows without words lie at the same place and were grouped as one.
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.when(F.col("size") > 0, 1).otherwise(F.col("n").cast("int")))))
        .select("row", "size", "source_size", "target", "taken")
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the words that the mix takes of each."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    docs = saved(docs, "mix-sizes")
    return mix(docs, F.col("doc_id"), F.col("source"), F.col("size")).select(
        "row.doc_id", "size", "source_size", "target", "taken", "row.source"
    )


def repeat_as_mixed(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``source``, ``text``), each row as often as the mix takes it.

    Words taken, over the document's size, round to 0, 1 or 2 times; half a time counts.
    Only ids and sizes are ordered and joined; texts move once.
    """
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "source", "text").alias("key"))
    sizes = keyed.select("key", F.col("row.source").alias("source"), word_count(F.col("row.text")).alias("size"))
    mixed = mix(saved(sizes, "mix-sizes"), F.col("key"), F.col("source"), F.col("size"))
    times = mixed.groupBy("row.key").agg(F.round(F.sum("taken") / F.sum("size")).cast("int").alias("times"))
    return (
        keyed.join(times.filter("times > 0"), "key")
        .withColumn("time", F.explode(F.sequence(F.lit(1), F.col("times"))))
        .select("row.*")
    )
