import re

import numpy as np
import pytest

from timeclerk.llm import lsh_forest

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words)} if len(words) == 1 else set(zip(words, words[1:]))


def brute_force(docs):
    """Compares all pairs; returns shingles, component and kept for each row in turn."""
    sets = [shingles(text) for _, text in docs]
    root = list(range(len(docs)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and sets[j] and 100 * len(one & sets[j]) >= 80 * len(one | sets[j]) and root[i] != root[j]:
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    rows = []
    for i, (doc_id, _) in enumerate(docs):
        ids = [other for (other, _), r in zip(docs, root) if r == root[i] and other is not None]
        least = min(ids, default=None) if sets[i] else doc_id
        rows.append((doc_id, len(sets[i]), least, doc_id is not None and doc_id == least))
    return rows


def as_rows(frame):
    return sorted(map(tuple, frame.select("doc_id", "n_shingles", "component_id", "kept").collect()), key=repr)


def some_documents(families=12, copies=14):
    """Made-up texts with changed words, some of them just at the threshold."""
    random = np.random.default_rng(8)
    texts = [None, "", " \t\n", None, "One", "one", "one\x0btwo", "ONE two ", "one two three", "É é", "é É"]
    for family in range(families):
        base = [f"f{family}w{i}" for i in random.integers(0, 900, random.choice([9, 41, 300]))]
        for _ in range(copies):
            words = list(base)
            for place in random.integers(0, len(words), max(1, len(words) * random.integers(0, 9) // 80)):
                words[place] = f"x{random.integers(0, 1000)}"
            texts.append(" ".join(words))
    texts.append(" ".join(["again"] * 30_000))
    ids = [int(i) for i in random.permutation(len(texts))]
    docs = list(zip(ids, texts))
    return [*docs, docs[20], docs[20], (None, texts[30]), (None, "alone here"), (ids[1], "another text")]


@pytest.mark.parametrize("block, visitors", [(512, 32), (5, 2)])
def test_same_components_as_all_pairs(spark, monkeypatch, block, visitors):
    """Also where components need many blocks."""
    monkeypatch.setattr(lsh_forest, "BLOCK_TEXTS", block)
    monkeypatch.setattr(lsh_forest, "VISITORS", visitors)
    docs = some_documents()
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as id", "2 as component", "'a' as signature")
    assert as_rows(lsh_forest.near_components(frame)) == sorted(brute_force(docs), key=repr)


def test_empty_table(spark):
    assert lsh_forest.near_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_whole_table(spark, data_dir):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()]
    assert as_rows(lsh_forest.document_near_components(spark, data_dir)) == sorted(brute_force(docs), key=repr)
