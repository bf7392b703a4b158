from pyspark.sql import functions as F

from carelake.llm import quality


def _corpus(spark, n=400):
    """Texts made up for the test: plain sentences, and lists of broken symbols."""
    rows = []
    for i in range(n):
        good = " ".join(f"w{(i * 7 + k * k) % 97}ord" for k in range(30)) + "."
        bad = " ".join(f"w{(i + k) % 5}### |" for k in range(30))
        rows.append((i, good if i % 3 else bad, int(i % 3 > 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int")


def test_learns_a_planted_rule(spark):
    docs = _corpus(spark)
    model = quality.fit_rules(docs.drop("quality"), docs.select("doc_id", "quality").where("doc_id % 4 <> 2"))
    assert 0 < len(model.weights) < 100
    scored = quality.score_quality(docs, model).join(docs.select("doc_id", "quality"), "doc_id").where("doc_id % 4 = 2")
    assert scored.where((F.col("score") >= 0.7).cast("int") != F.col("quality")).count() == 0
    kept = quality.keep_good(docs.withColumn("statistics", F.lit(1)), model, 0.7)
    assert kept.columns == [*docs.columns, "statistics"]
    assert kept.where("quality = 0").count() == 0 and kept.count() == docs.where("quality = 1").count()


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (None, ""), (3, "a " * 100_000), (4, "\n\n")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (9, 5)], "doc_id long, quality int")
    model = quality.fit_rules(docs, labels)
    assert [r.score for r in quality.score_quality(docs, model).collect()] == [0.5] * 5
    one = quality.fit_rules(docs, spark.createDataFrame([(3, 1)], "doc_id long, quality int"))
    assert quality.keep_good(docs, one, 0.7).count() == 5
    assert quality.score_quality(docs.limit(0), model).count() == 0


def test_paths_of_a_printed_tree():
    text = """forest
  Tree 0 (weight 1.0):
    If (feature 0 <= 0.5)
     If (feature 2 <= 3.0)
      Predict: 0.0
     Else (feature 2 > 3.0)
      Predict: 1.0
    Else (feature 0 > 0.5)
     Predict: 1.0
"""
    low = (0, "<=", 0.5)
    assert quality.tree_rules(text) == [(low,), (low, (2, "<=", 3.0)), (low, (2, ">", 3.0)), ((0, ">", 0.5),)]
