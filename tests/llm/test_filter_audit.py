import re
from itertools import permutations

import numpy as np
import pytest

from timeclerk.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(docs, labels):
    """Every order applied to the documents one filter after the other."""
    texts = [(doc_id, text or "", lang or "") for doc_id, text, lang in docs]

    def fails(doc_id, text):
        words = WORD.findall(text)
        return {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any(other == text and i is not None and doc_id is not None and i < doc_id for i, other, _ in texts),
        }

    good = {i for i, quality, _ in labels if quality == 1 and i is not None}
    toxic = {i for i, _, mark in labels if mark == 1 and i is not None}
    rows, removed_in_all = {}, {}
    for part in {lang for _, _, lang in texts}:
        own = [(i, fails(i, text)) for i, text, lang in texts if lang == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [(i, f) for i, f in left if f[name]]
                left = [(i, f) for i, f in left if not f[name]]
                failing = [f for _, f in own if f[name]]
                rows[part, "".join(order), step] = [
                    len(left),
                    len(gone),
                    len(failing) - len(gone),
                    sum(sum(f.values()) == 1 for f in failing),
                    sum(i in good for i, _ in gone),
                    sum(i in toxic for i, _ in gone),
                ]
                removed_in_all[part, name] = removed_in_all.get((part, name), 0) + len(gone)
    return {key: (*row, removed_in_all[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def some_documents():
    """Made-up texts that fail the filters in many combinations, copies among them."""
    random = np.random.default_rng(5)
    texts = [None, "", " \n", "é" * 3]
    for _ in range(60):
        words = [f"w{i}" for i in random.integers(0, random.choice([60, 5000]), random.choice([40, 99, 100, 180]))]
        text = " ".join(words)
        if random.random() < 0.3:
            text = text.upper()
        if random.random() < 0.3:
            text += " 5% & more"
        texts.append(text)
    texts += [texts[i] for i in random.integers(0, len(texts), 40)]
    ids = [int(i) for i in random.permutation(len(texts))]
    docs = [(i, text, ["en", "de", None, ""][i % 4]) for i, text in zip(ids, texts)]
    return [*docs, docs[7], docs[7], (None, texts[5], "en"), (3, "a second text", "de")]


@pytest.fixture()
def folder(spark, tmp_path):
    docs = some_documents()
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 90)] + [(4, 1, 1), (4, 0, None), (None, 1, 1), (5, None, 0)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string").selectExpr(
        "*", "1 as part", "2 as failed", "'x' as key"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path), docs, labels


def test_every_order_counts_as_if_applied(spark, folder):
    path, docs, labels = folder
    rows = filter_audit.document_filter_audit(spark, path).collect()
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in rows}
    assert len(found) == len(rows)
    assert found == brute_force(docs, labels)


def test_positional_counts():
    words = np.random.default_rng(1).integers(0, 1 << 32, 10_007, dtype=np.uint32)
    bits = (words[:, None] >> np.arange(32, dtype=np.uint32)) & 1
    assert (filter_audit.positional_counts(words) == bits.sum(axis=0)).all()
    assert filter_audit.positional_counts(words[:0]).sum() == 0


def test_empty_table(spark):
    none = spark.createDataFrame([], "part string, failed int, good boolean, toxic boolean")
    assert filter_audit.audit_filters(none).count() == 0
