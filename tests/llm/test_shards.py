import itertools
import random

from pyspark.sql import functions as F

from timeclerk.llm import shards


def best_by_trying(sizes, n_shards):
    """The smallest largest shard over every way to cut."""
    places = range(len(sizes) + 1)
    return min(
        max(sum(sizes[a:b]) for a, b in zip((0, *cuts), (*cuts, len(sizes))))
        for cuts in itertools.combinations_with_replacement(places, n_shards - 1)
    )


def test_capacity_is_the_smallest_possible_and_cuts_keep_to_it():
    rng = random.Random(4)
    for _ in range(150):
        sizes = [rng.choice([0, 1, 2, 5, 30]) for _ in range(rng.randint(1, 9))]
        n = rng.randint(1, 4)
        best = best_by_trying(sizes, n)
        array = shards.np.array(sizes)
        assert shards.smallest_capacity(array, n) == best
        placed = shards.cut(array, n).tolist()
        assert placed == sorted(placed) and max(placed) < n
        assert max(sum(s for s, p in zip(sizes, placed) if p == k) for k in range(n)) == best


def test_rows_with_copies_nulls_and_clashing_names(spark):
    rows = [(i % 90 if i % 11 else None, f"text {i % 40}" if i % 7 else None, 5) for i in range(400)] + [(1, "hot", 5)] * 300
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard long")
    size = F.length("text")
    placed = shards.assign_shards(docs, F.col("text"), size, 5).select("row.text", "row.doc_id", "shard", "slot").collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in placed) == sorted((str(a), str(b)) for a, b, _ in rows)
    by_text, by_shard = {}, {}
    for r in placed:
        by_text.setdefault(r.text, set()).add(r.shard)
        by_shard.setdefault(r.shard, []).append(r.slot)
    assert all(len(found) == 1 for found in by_text.values())
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    assert shards.assign_shards(docs.limit(0), F.col("text"), size).count() == 0
