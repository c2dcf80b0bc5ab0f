import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from timeclerk.llm import passages


def invented(rng, n):
    """Made-up words for the tests."""
    return ["".join(rng.choices("abcdefghij", k=rng.randint(4, 8))) for _ in range(n)]


def test_compact_windows_match_trying_every_place():
    rng = np.random.default_rng(1)
    for _ in range(300):
        values = rng.integers(0, 12, rng.integers(1, 40)).astype(np.uint64)
        length = int(rng.integers(2, 8))
        expected = set()
        for place in np.flatnonzero(values):
            left = right = int(place)
            while left and values[left - 1] > values[place]:
                left -= 1
            while right + 1 < len(values) and values[right + 1] >= values[place]:
                right += 1
            if right - left + 1 >= length:
                expected.add((left, int(place), right))
        assert set(passages.compact_windows(values, length)) == expected


def test_runs_join_over_a_changed_word_only():
    known = np.array([True] * 40 + [False] * 5 + [True] * 40 + [False] * 60 + [True] * 30)
    assert passages.shared_runs(known) == [(0, 89)]


def test_planted_passages_are_found_and_cut_once(spark):
    rng = random.Random(8)
    shared, other = invented(rng, 70), invented(rng, 60)
    changed = list(shared)
    changed[35] = "different"
    texts = [invented(rng, 80) + shared + invented(rng, 90) for _ in range(25)]
    texts += [invented(rng, 30) + changed, other + invented(rng, 20), invented(rng, 9) + other]
    clean = [invented(rng, 200) for _ in range(20)] + [invented(rng, 20) + shared[:35], invented(rng, 4) * 100]
    rows = [(i, "  " + "\n".join(words), "clash") for i, words in enumerate(texts + clean)]
    rows += [(None, None, "clash"), (1000, "", "clash"), (1001, " ".join(invented(rng, 30_000)), "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, doc string").repartition(6)
    after = passages.remove_repeated_passages(docs)
    assert after.columns == docs.columns
    left = {r.doc_id: r.text for r in after.collect()}
    assert len(left) == len(rows)
    before = {doc_id: text for doc_id, text, _ in rows}
    cut = {i for i in left if left[i] != before[i]}
    assert cut <= set(range(28)) and len(cut & set(range(26))) == 25 and len(cut & {26, 27}) == 1
    for words, ids in ((shared, range(25)), (other, (26, 27))):
        assert sum("\n".join(words) in left[i] for i in ids) <= 1
    assert all(len(before[i].split()) - len(left[i].split()) in (60, 70, 71, 72) for i in cut)
    assert passages.remove_repeated_passages(docs.filter(F.lit(False))).count() == 0


def test_cutting_words_keeps_the_rest_as_it_was():
    assert passages.cut_words(" a  b\tc d ", [(1, 3)]) == " a  d "
    assert passages.cut_words("a b c d", [(0, 2), (1, 4)]) == ""


def test_passages_of_frequent_lines_are_found(spark):
    rng = random.Random(4)
    texts, pairs = [], []
    passages_ = [[invented(rng, 20) for _ in range(3)] for _ in range(40)]
    for lines in passages_:
        texts += [invented(rng, 60) + line + invented(rng, 60) for line in lines]
    for lines in passages_:
        pairs.append((len(texts), len(texts) + 1))
        texts += [invented(rng, 60) + sum(lines, []) + invented(rng, 60) for _ in range(2)]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc long, text string")
    found = {(r.first, r.doc): (r.begin, r.end) for r in passages.repeated_passages(docs).collect()}
    assert found == {pair: (60, 120) for pair in pairs}


def test_short_passages_with_changed_words_are_found(spark):
    rng = random.Random(6)
    texts = []
    for n_words, places in [(50, [25])] * 100 + [(60, [20, 40])] * 100:
        passage = invented(rng, n_words)
        changed = ["different" if i in places else word for i, word in enumerate(passage)]
        texts += [invented(rng, 60) + words + invented(rng, 60) for words in (passage, changed)]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc long, text string")
    found = {(r.first, r.doc) for r in passages.repeated_passages(docs).collect()}
    pairs = {(i, i + 1) for i in range(0, len(texts), 2)}
    assert found <= pairs and len(found) >= 0.98 * len(pairs)


def test_ranges_merge_within_their_group_only():
    groups, begins, ends = np.array([0, 1, 0, 0, 1]), np.array([5, 0, 0, 20, 9]), np.array([12, 9, 6, 30, 12])
    merged = zip(*(part.tolist() for part in passages.merged(groups, begins, ends)))
    assert list(merged) == [(0, 0, 12), (0, 20, 30), (1, 0, 9), (1, 9, 12)]


def test_stretches_linked_to_many_documents_pass_on_in_parts(monkeypatch):
    monkeypatch.setattr(passages, "MOST_CHARACTERS", 1000)
    text = " ".join(invented(random.Random(2), 100))
    stretches = [{"first": first, "low": 0, "high": 95} for first in range(50)]
    batch = pd.DataFrame({"doc": [77], "text": [text], "stretches": [stretches], "copies": [None]})
    parts = list(passages._passages(iter([batch])))
    assert max(map(len, parts)) <= 2
    assert pd.concat(parts).values.tolist() == [[77, first, 0, text] for first in range(50)]
    assert sum(map(len, passages._runs(iter([batch])))) == 50 * 51


def test_texts_are_cut_once_for_a_filter_too(spark):
    rng = random.Random(5)
    shared = invented(rng, 60)
    docs = spark.createDataFrame([(i, " ".join(invented(rng, 9) + shared)) for i in range(3)], "doc_id long, text string")
    left = passages.remove_repeated_passages(docs).withColumn("n", F.length("text")).filter("n > 0")
    assert left._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert sorted(len(r.text.split()) for r in left.collect()) == [9, 9, 69]


def test_near_copies_of_frequent_lines_are_all_found(spark):
    rng = random.Random(11)
    texts, pairs = [], []
    passages_ = [[invented(rng, 17) for _ in range(4)] for _ in range(200)]
    for lines in passages_:
        texts += [invented(rng, 60) + line + invented(rng, 60) for line in lines]
    for lines in passages_:
        pairs.append((len(texts), len(texts) + 1))
        passage = sum(lines, [])
        changed = [*passage[:33], "different", *passage[34:]]
        texts += [invented(rng, 60) + words + invented(rng, 60) for words in (passage, changed)]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc long, text string")
    found = {(r.first, r.doc): (r.begin, r.end) for r in passages.repeated_passages(docs).collect()}
    assert found == {pair: (60, 128) for pair in pairs}


def test_words_are_listed_for_their_first_holder():
    ranges = [(7, 0, 60), (3, 10, 70), (5, 10, 65), (9, 0, 70)]
    assert passages.first_holders(ranges) == [(3, 10, 70), (7, 0, 60)]


def test_a_document_with_fewer_shingles_never_has_more():
    rng = np.random.default_rng(3)
    for _ in range(300):
        known = np.repeat(rng.random(30) < 0.8, rng.integers(1, 9, 30))
        covered = np.repeat(rng.random(len(known) // 20 + 2) < 0.5, 20)[: len(known) + 4]
        part = known & (rng.random(len(known)) < 0.98)
        if any(not covered[begin:end].all() for begin, end in passages.shared_runs(part)):
            assert passages.may_hold_more(known, covered)
    assert not passages.may_hold_more(np.ones(45, bool), np.zeros(49, bool))


def test_only_shingles_that_compared_holders_lack_are_looked_up():
    places, frequency = np.arange(100), np.full(100, 5000)
    firsts = np.full((100, 2), 3)
    found, others = passages.compare_at_hand(9, places, places + 700, frequency, firsts)
    assert found == [(3, 0, 104)] and len(others) == 0
    # Two frequent phrases, each too short for a passage, and each with a holder of its own.
    firsts[:40], firsts[40:] = 3, 4
    frequency[40:80] = 20
    found, others = passages.compare_at_hand(9, places[:80], places[:80] + 700, frequency[:80], firsts[:80])
    assert found == [] and 0 < len(others) <= 40 and others.min() >= 740
