import random

from pyspark.sql import functions as F

from timeclerk.llm import quality_classifier as classifier

PARTS = "an the or sti en wha ble ing ou re tion es hea ly nd at sh is to con".split()


def invented(rng, good):
    """Made-up prose, or the same with junk symbols, for the tests."""
    words = ["".join(rng.choices(PARTS, k=rng.randint(1, 3))) for _ in range(rng.randint(20, 90))]
    return " ".join(words if good else [w + rng.choice(["%%%", "***", ""]) for w in words])


def test_tree_paths_become_rules():
    tree = """  Tree 0 (weight 1.0):
    If (feature 2 <= 0.5)
     If (feature 0 <= 1.25)
      Predict: 0.0
     Else (feature 0 > 1.25)
      Predict: 1.0
    Else (feature 2 > 0.5)
     Predict: 0.0"""
    tests = {rule.tests for rule in classifier.tree_rules(tree)}
    assert tests == {((2, True, 0.5),), ((0, False, 1.25), (2, False, 0.5)), ((0, True, 1.25), (2, False, 0.5))}


def test_rules_learned_from_some_texts_hold_for_others(spark):
    rng = random.Random(2)
    rows = [(i, invented(rng, i % 3 > 0), int(i % 3 > 0), "clash") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good int, score string")
    labels = docs.filter("doc_id < 600").select("doc_id", F.col("good").alias("label"))
    model = classifier.fit(classifier.training_rows(docs.drop("good"), labels, max_rows=500))
    assert 0 < len(model.rules) < 60
    scored = docs.filter("doc_id >= 600").withColumn("p", model.score(classifier.statistics(F.col("text"))))
    right = scored.filter((F.col("p") >= 0.5) == (F.col("good") == 1)).count()
    assert right >= 0.97 * 300


def test_texts_without_content_and_fits_without_choice(spark):
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "x " * 100_000), (3, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (3, 1), (None, 0), (2, None)], "doc_id long, label int")
    model = classifier.fit(classifier.training_rows(odd, labels))
    scores = [r.p for r in odd.select(model.score(classifier.statistics(F.col("text"))).alias("p")).collect()]
    assert len(scores) == 4 and all(0.5 < p < 1 for p in scores)
    assert classifier.fit(classifier.training_rows(odd.limit(0), labels)).intercept == 0
