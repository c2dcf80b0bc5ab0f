"""Near duplicates by two-word shingles, found with an LSH forest.

1. Every different text gets MinHash values. Each order of the forest sorts the texts by
   eight of them. Texts that share the first four lie in one region of the order.
2. The orders are range-partitioned by Spark and read row by row. Where a region is
   sparse, sharing four values is enough to compare two signatures. Where it is dense,
   texts whose longer common prefixes put them next to each other gather behind one
   leader, and only leaders are compared with what follows.
3. Texts with similar signatures are candidates. Connected ones are compared on their whole
   sets of shingles, in blocks: first with the texts of their block and a few that visit
   every block, then those not yet in the largest class with all blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from timeclerk.llm.components import connected_components
from timeclerk.llm.tables import read, saved
from timeclerk.llm.words import split_words, text_key

SHINGLE_WORDS = 2
LEAST_PERCENT = 80
#: Two texts at the threshold share no region, and are missed, once in 300,000 times.
ORDERS, ORDER_VALUES, REGION_VALUES = 24, 8, 4
VALUES = ORDERS * ORDER_VALUES
#: Texts with so equal signatures gather behind one leader, and follow it alone. One that is
#: near to a follower is then at least half as near to the leader.
FOLLOWS = 0.85
CANDIDATE = 0.45
BLOCK_TEXTS = 512
#: About so many texts of a component that needs several blocks visit each block.
VISITORS = 32

_random = np.random.default_rng(1205)
FACTORS = _random.integers(0, 1 << 31, VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
TERMS = _random.integers(0, 1 << 32, VALUES, dtype=np.uint32)
REGION_FACTORS = _random.integers(0, 1 << 63, REGION_VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
REGION_TERMS = _random.integers(0, 1 << 63, ORDERS, dtype=np.uint64)
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def shingle_set(text: str | None) -> np.ndarray:
    """The different two-word shingles as hashes; a single word is one of its own."""
    words = split_words(text)
    if len(words) == 1:
        words.append(b"")
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    mixed = (hashes[:-1] ^ hashes[:-1] >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]
    return np.unique((mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9))


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    parts = (short[begin : begin + 2048, None] * FACTORS + TERMS for begin in range(0, len(short), 2048))
    return np.min([part.min(axis=0) for part in parts], axis=0)


def _sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Per text its number of shingles, signature (a byte of each value) and regions."""
    for texts in batches:
        rows = []
        for text in texts:
            shingles = shingle_set(text)
            if not len(shingles):
                rows.append((0, None, None))
                continue
            values = min_hashes(shingles)
            first = values.reshape(ORDERS, ORDER_VALUES)[:, :REGION_VALUES].astype(np.uint64)
            regions = ((first ^ first >> np.uint64(15)) * REGION_FACTORS).sum(axis=1, dtype=np.uint64) + REGION_TERMS
            rows.append((len(shingles), (values >> np.uint32(8)).astype(np.uint8).tobytes(), regions.view(np.int64)))
        yield pd.DataFrame(rows, columns=["n_shingles", "signature", "regions"])


class _Region:
    """The leaders of the region that is being read, and which of them are connected."""

    def __init__(self, region: int | None = None) -> None:
        self.region, self.ids, self.signatures, self.groups = region, [], [], []

    def add(self, ids: np.ndarray, signatures: np.ndarray) -> list[tuple[bytes, bytes]]:
        """Links of further texts to leaders; texts that follow none become leaders.

        A link comes only if it connects what no earlier one does, so there are fewer
        links than texts.
        """
        links, place = [], 0
        rows, groups = np.arange(len(ids)), np.full(len(ids), -1)
        while len(rows):
            if place == len(self.ids):
                self.ids.append(ids[rows[0]])
                self.signatures.append(signatures[rows[0]])
                self.groups.append(groups[rows[0]] if groups[rows[0]] >= 0 else place)
                rows = rows[1:]
            equal = (signatures[rows] == self.signatures[place]).mean(axis=1)
            near, own = rows[equal >= CANDIDATE], self.groups[place]
            new = near[groups[near] < 0]
            links += [(self.ids[place], one) for one in ids[new]]
            groups[new] = own
            for other in set(groups[near].tolist()) - {own}:
                links.append((self.ids[place], ids[near[groups[near] == other][0]]))
                self.groups = [own if group == other else group for group in self.groups]
                groups[groups == other] = own
            rows = rows[equal < FOLLOWS]
            place += 1
        return links


def _read_orders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Candidate links in one range of the sorted orders.

    The range may begin or end within a region. The leaders of its first and last
    region are returned with the region, to be linked with those of other ranges.
    """
    current, first = _Region(), None
    for batch in batches:
        regions, ids = batch["region"].to_numpy(), batch["id"].to_numpy()
        signatures = np.frombuffer(b"".join(batch["signature"]), np.uint8).reshape(-1, VALUES)
        links, open_ends = [], []
        edges = np.flatnonzero(np.diff(regions)) + 1
        for begin, end in pairwise([0, *edges.tolist(), len(batch)]):
            if regions[begin] != current.region or current.region is None:
                if first is None and current.region is not None:
                    first = current.region
                    open_ends += [(one, None, first) for one in current.ids]
                current = _Region(regions[begin])
            links += current.add(ids[begin:end], signatures[begin:end])
        yield pd.DataFrame([*((a, b, None) for a, b in links), *open_ends], columns=["a", "b", "region"])
    yield pd.DataFrame([(one, None, current.region) for one in current.ids], columns=["a", "b", "region"])


def candidate_links(signed: DataFrame) -> DataFrame:
    """``a`` and ``b``: texts whose signatures are similar, enough of them to connect all such.

    ``signed`` has ``id``, ``signature`` and ``regions``.
    """
    keys = signed.select("id", F.posexplode("regions").alias("order", "region"))
    shared = keys.groupBy("region").agg(F.count("*").alias("n")).filter("n > 1").select("region")
    rest = F.substring("signature", F.col("order") * ORDER_VALUES + REGION_VALUES + 1, F.lit(ORDER_VALUES - REGION_VALUES))
    orders = keys.join(shared, "region").join(signed.select("id", "signature"), "id").select("region", rest.alias("rest"), "id", "signature")
    ranges = orders.repartitionByRange("region", "rest", "id").sortWithinPartitions("region", "rest", "id")
    found = saved(ranges.mapInPandas(_read_orders, "a binary, b binary, region long").distinct(), "forest-links")
    ends = found.filter("b is null")
    across = ends.join(ends.groupBy("region").agg(F.min("a").alias("least")), "region").filter("a <> least")
    return found.filter("b is not null").select("a", "b").union(across.select("a", "least"))


def _connect(group: pd.DataFrame) -> pd.DataFrame:
    """Links that connect all texts of the group which are near, by their whole sets."""
    group = group.drop_duplicates("id")
    sets = [shingle_set(text) for text in group["text"]]
    sizes = np.array([len(one) for one in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.cumsum(sizes) - sizes
    known, root = np.zeros(len(codes), bool), np.arange(len(sets))
    for i in range(len(sets) - 1):
        if (root[i + 1 :] == root[i]).all():
            continue
        own, after = codes[starts[i] : starts[i] + sizes[i]], starts[i + 1]
        known[own] = True
        common = np.add.reduceat(known[codes[after:]], starts[i + 1 :] - after, dtype=np.int64)
        known[own] = False
        near = 100 * common >= LEAST_PERCENT * (sizes[i] + sizes[i + 1 :] - common)
        joined = np.append(root[i + 1 :][near], root[i])
        root[np.isin(root, joined)] = joined.min()
    ids = group["id"].to_numpy()
    linked = root != np.arange(len(sets))
    return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]})


def _compare(texts: DataFrame, members: DataFrame, visitors: DataFrame) -> DataFrame:
    """Links within each block of a component together with each seat of its visitors."""
    seats = visitors.select("component", "seat").distinct()
    at_home = members.join(seats, "component", "left").select("id", "component", "block", F.coalesce("seat", F.lit(0)).alias("seat"))
    blocks = members.select("component", "block").distinct()
    on_visit = visitors.select("id", "component", "seat").join(blocks, "component").select("id", "component", "block", "seat")
    met = at_home.union(on_visit).join(texts, "id")
    return saved(met.groupBy("component", "block", "seat").applyInPandas(_connect, "a binary, b binary"), "near-links")


def _part(id_: str, parts) -> F.Column:
    return F.pmod(F.xxhash64(id_), F.ceil(parts)).cast("int")


def near_classes(texts: DataFrame, links: DataFrame) -> DataFrame:
    """``id`` and ``component`` of every text that is connected to others by near ones.

    ``texts`` has ``id`` and ``text`` for every end of the candidate ``links``.
    """
    candidates = saved(connected_components(links), "forest-candidates")
    # The candidates grow with the corpus, so they aren't broadcast at any size.
    chosen = texts.join(candidates.select("id").hint("merge"), "id", "left_semi")
    texts = saved(chosen.dropDuplicates(["id"]), "forest-texts")
    sizes = candidates.groupBy("component").agg(F.count("*").alias("n"))
    members = saved(candidates.join(sizes, "component").withColumn("block", _part("id", F.col("n") / BLOCK_TEXTS)), "forest-blocks")
    in_blocks = members.filter(F.col("n") > BLOCK_TEXTS)
    visits = F.pmod(F.xxhash64("id", F.lit(1)), F.floor(F.col("n") / VISITORS)) == 0
    near = _compare(texts, members, in_blocks.filter(visits).withColumn("seat", F.lit(0)))
    classes = saved(connected_components(near), "forest-classes")

    placed = in_blocks.join(classes.withColumnRenamed("component", "class"), "id", "left").withColumn("class", F.coalesce("class", "id"))
    counts = placed.groupBy("component", "class").agg(F.count("*").alias("size"))
    largest = counts.groupBy("component").agg(
        F.max(F.struct("size", "class")).alias("largest"), F.sum("size").alias("n")
    ).select("component", F.col("largest.class").alias("class"), (F.col("n") - F.col("largest.size")).alias("others"))
    others = placed.drop("n").join(largest.select("component", "others"), "component").join(largest, ["component", "class"], "left_anti")
    visiting = saved(others.withColumn("seat", _part("id", F.col("others") / BLOCK_TEXTS)).select("id", "component", "seat"), "forest-others")
    if visiting.isEmpty():
        return classes
    again = in_blocks.join(visiting.select("component").distinct(), "component", "left_semi")
    return connected_components(near.union(_compare(texts, again, visiting)))


def document_near_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the component of near documents that it belongs to."""
    return near_components(read(spark, data_dir, "documents"))


def near_components(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of each row of ``docs``.

    Documents are linked if at least 80% of their joint two-word shingles are in both,
    with A to Z in lower case. ``component_id`` is the least doc_id that links lead to and
    ``kept`` marks the document that has it. A text of one word has one shingle. Null texts
    and texts without words are linked with nothing, not even with each other. Repeated rows
    are linked like any other copies. A null doc_id is never the least unless all are null,
    and such a document is not kept.
    """
    lower = F.translate("text", CAPITALS, SMALL)
    docs = docs.select("doc_id", lower.alias("text")).withColumn("id", text_key(F.col("text")))
    sign = F.pandas_udf(_sign, "n_shingles long, signature binary, regions array<long>")
    rows = saved(docs.select("doc_id", "id", sign("text").alias("found")), "forest-rows")
    signed = saved(
        rows.groupBy("id").agg(F.any_value("found").alias("found"), F.min("doc_id").alias("least")).select("id", "least", "found.*"),
        "forest-signatures",
    )
    classes = near_classes(docs.select("id", "text"), candidate_links(signed.filter("n_shingles > 0")))
    texts = signed.select("id", "least", "n_shingles").join(classes, "id", "left").withColumn("component", F.coalesce("component", "id"))
    texts = saved(texts, "forest-components")
    named = texts.join(texts.groupBy("component").agg(F.min("least").alias("component_id")), "component")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (
        rows.select("doc_id", "id")
        .join(named.select("id", "n_shingles", "component_id"), "id")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
    )
