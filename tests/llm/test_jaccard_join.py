import random

import pytest
from pyspark.sql import functions as F

from timeclerk.llm import components, jaccard_join as join
from timeclerk.llm.words import split_words


def invented(rng, n):
    """Made-up words for the tests."""
    return ["".join(rng.choices("abcdefgh", k=rng.randint(3, 7))) for _ in range(n)]


def shingle_set(text):
    words = split_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(texts):
    """Links and classes from comparing every pair of different texts."""
    different = sorted({t or "" for t in texts})
    sets = {t: shingle_set(t) for t in different}
    near = {t: set() for t in different}
    for i, a in enumerate(different):
        for b in different[:i]:
            both = len(sets[a] & sets[b])
            if both and both >= 0.8 * (len(sets[a]) + len(sets[b]) - both):
                near[a].add(b)
                near[b].add(a)
    label = {t: t for t in different}
    for _ in different:
        for a in different:
            label[a] = min([label[a], *(label[b] for b in near[a])])
    return near, label


def rows_with_near_copies(seed):
    rng = random.Random(seed)
    texts = [None, "", " ", "one two", "one  two", "one two", "a b c d e", "a b c d e f"]
    base = invented(rng, 120)
    for i in range(60):
        words = list(base)
        for _ in range(i % 6):
            words[rng.randrange(len(words))] = "x" + str(rng.randrange(99))
        texts.append(" ".join(words[i % 3 :]))
    for _ in range(40):
        texts.append(" ".join(invented(rng, rng.randint(1, 90))))
    texts += texts[20:50] + [" ".join(invented(rng, 30_000))] * 2
    return [(i if i % 13 else None, text, "clash") for i, text in enumerate(texts)]


@pytest.mark.parametrize("block", [256, 9])
def test_links_and_classes_match_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(join, "BLOCK_TEXTS", block)
    rows = rows_with_near_copies(block)
    docs = spark.createDataFrame(rows, "doc_id long, text string, class string").repartition(5)
    near, label = expected([text for _, text, _ in rows])
    id_ = F.xxhash64(F.coalesce("text", F.lit("")))
    texts = docs.select(id_.alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    ids = {r.text: r.id for r in texts.collect()}
    found = {r.id: r for r in join.near_duplicates(texts).collect()}
    for text, others in near.items():
        assert (found[ids[text]].linked_texts if ids[text] in found else 0) == len(others)
    classes = {}
    for text in near:
        classes.setdefault(found[ids[text]]["class"] if ids[text] in found else ids[text], set()).add(label[text])
    assert all(len(labels) == 1 for labels in classes.values()) and len(classes) == len(set(label.values()))

    kept = join.keep_one_of_each_class(docs)
    assert kept.columns == docs.columns
    assert sorted(label[r.text or ""] for r in kept.collect()) == sorted(set(label.values()))


def test_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert join.keep_one_of_each_class(docs).count() == 0


def test_pruning_keeps_pairs_that_could_reach_the_threshold():
    least = join.least_matches()
    assert least[24] < 0.8 * 24 and least[192] / 192 > 0.6
    assert list(least) == list(range(24, 193, 24))


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (5, 4), (200, 200)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long"))
    expected = {(i, 0) for i in range(31)} | {(i, 100) for i in range(100, 140)}
    assert sorted(map(tuple, found.collect())) == sorted(expected)
