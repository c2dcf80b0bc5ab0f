import pytest
from pyspark.sql import functions as F

from timeclerk.llm import mixing


def shared_by_rounds(sizes, weights, total):
    """Targets found step by step: share what is left by weight, stop at the cap, repeat."""
    target = [0.0] * len(sizes)
    open_, left = set(range(len(sizes))), total
    while open_:
        level = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if 2 * sizes[i] <= level * weights[i]}
        for i in full or open_:
            target[i] = 2.0 * sizes[i] if full else level * weights[i]
        if not full:
            break
        left -= sum(target[i] for i in full)
        open_ -= full
    return target


@pytest.mark.parametrize("sizes", [[100, 100, 100], [1000, 3, 50, 70, 2], [0, 10, 900], [5], [0, 0]])
def test_targets_match_sharing_step_by_step(spark, sizes):
    weights = [[3.0, 1.0, 2.0][i % 3] for i in range(len(sizes))]
    rows = spark.createDataFrame(list(zip(range(len(sizes)), sizes, weights)), "source int, source_size long, weight double")
    found = {r.source: r.target for r in mixing.targets(rows, F.col("weight")).collect()}
    assert [found[i] for i in range(len(sizes))] == pytest.approx(shared_by_rounds(sizes, weights, 1.5 * sum(sizes)))


def mixed(docs, block_words=16):
    df = mixing.mix(docs, F.col("doc_id"), F.col("source"), F.col("size"), block_words)
    return df.select("row.doc_id", "row.source", "size", "source_size", "target", "taken").collect()


def test_sources_come_near_their_targets_without_overuse(spark):
    rows = [(i, "big", 300 + i % 50, 1) for i in range(300)] + [(i, None, 20, 1) for i in range(200)]
    rows += [(5, "small", 40, 1)] * 30 + [(None, "small", None, 1), (None, "small", 0, 1), (7, "long", 40_000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, target int").repartition(7)
    result = mixed(docs)
    assert len(result) == len(rows)
    assert all(0 <= r.taken <= 2 * r.size for r in result)
    for source in ["big", "small", "long", None]:
        own = [r for r in result if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 6 * 16
    as_text = lambda found: sorted(map(str, found))
    assert as_text(mixed(docs.repartition(3))) == as_text(result)


def test_an_empty_table_and_texts_without_words(spark):
    docs = spark.createDataFrame([(1, "a", 0)], "doc_id long, source string, size long")
    assert [r.taken for r in mixed(docs)] == [0]
    assert [r.taken for r in mixed(docs.union(docs))] == [0, 0]
    assert mixed(docs.limit(0)) == []


def test_the_schedule_spreads_each_source_evenly(spark):
    sources = spark.createDataFrame([(0, 8_000, 6_000.0), (1, 2_000, 2_000.0)], "source_no int, source_size long, target double")
    slots = {r.slot: r for r in mixing.schedule(sources, 10).collect()}
    assert len(slots) == 800
    for start in range(0, 800, 40):
        assert abs(sum(slots[i].source_no for i in range(start, start + 40)) - 10) <= 2
    assert max(r["rank"] for r in slots.values() if r.source_no == 0) >= 597
