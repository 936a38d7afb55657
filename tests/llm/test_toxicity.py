import numpy as np

from dealscope.llm.toxicity import SeverityModel, score_severity, train
from pyspark.sql import functions as F


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    model = train(docs, labels.where("doc_id % 4 != 0"))
    rows = score_severity(docs.join(labels.where("doc_id % 4 = 0"), "doc_id"), model).select("toxic", "is_toxic", "severity").collect()
    hit = sum(r.toxic and r.is_toxic for r in rows)
    flagged, toxic = sum(r.is_toxic for r in rows), sum(r.toxic for r in rows)
    print("precision", hit / flagged, "recall", hit / toxic, len(rows))
    assert hit / flagged > 0.9 and hit / toxic > 0.85


def test_thresholds_order_the_grades():
    rng = np.random.default_rng(1)
    grade = rng.integers(0, 4, 600)
    # Word 7 is as frequent as the grade is high; the rest is noise.
    lists = [np.unique(np.concatenate([rng.integers(100, 400, 12), 7 + np.arange(g)])) for g in grade]
    model = SeverityModel(4).fit(np.concatenate(lists), np.array([len(x) for x in lists]), grade)
    assert (np.diff(model.thresholds) > 0).all()
    score = np.array([model.weights[x].sum() / len(x) ** 0.5 for x in lists])
    assert all(score[grade == k].mean() > score[grade == k - 1].mean() + 0.5 for k in (1, 2, 3))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "!!", "x"), (4, "fine words", "x"), (4, "fine words", "x"), (None, "word " * 50000, None)], "doc_id long, text string, severity string")
    labels = spark.createDataFrame([(4, 1), (4, None), (None, 1), (9, 0)], "doc_id long, toxic int")
    rows = score_severity(docs, train(docs, labels)).collect()
    assert len(rows) == 6 and all(r.severity == 0 for r in rows if r.doc_id in (1, 2, 3))
    assert score_severity(docs.limit(0), train(docs.limit(0), labels.limit(0))).count() == 0
