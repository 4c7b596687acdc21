import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meridian.llm import toxicity

DOCS = "doc_id long, text string, source string"
LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts: the words "grubbel" and "snark" stand for insults, and only half of the texts are labelled."""
    rng = random.Random(5)
    plain = [f"w{k}" for k in range(200)]
    docs, labels, toxic = [], [], set()
    for doc_id in range(600):
        text = [rng.choice(plain) for _ in range(30)]
        if doc_id % 4 == 0:
            toxic.add(doc_id)
            text[3:3] = ["You", "Grubbel", "snark"]
        docs.append((doc_id, " ".join(text), "web"))
        if doc_id % 8 < 4:
            labels.append((doc_id, 1, int(doc_id in toxic)))
    return docs, labels, toxic


def test_finds_toxic_texts_that_nobody_labelled(spark, corpus):
    docs, labels, toxic = corpus
    odd = [(1_000, None, "a"), (1_001, "", None), (None, "you grubbel snark", "b"), (1_002, "w1 " * 200_000 + "you grubbel snark", "c")]
    table = spark.createDataFrame(docs + odd, DOCS)
    model = toxicity.train_toxicity(table, spark.createDataFrame(labels, LABELS))
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(table, *model).collect()}
    assert len(found) == len(docs) + len(odd) and all(0 <= x <= 1 for x in found.values())
    assert {k for k, score in found.items() if score >= toxicity.THRESHOLD} == toxic | {None, 1_002}
    assert found[1_000] == found[1_001]
    kept = toxicity.without_toxic(table, spark.createDataFrame(labels, LABELS))
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({k for k, *_ in docs} - toxic | {1_000, 1_001})


def test_empty_tables_and_no_toxic_label(spark, corpus):
    docs, labels, _ = corpus
    table, marks = spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS)
    for none in (marks.filter("false"), marks.withColumn("toxic", F.lit(0)), marks.withColumn("toxic", F.lit(None).cast("int"))):
        assert toxicity.without_toxic(table, none).count() == len(docs)
    assert toxicity.without_toxic(table.filter("false"), marks).count() == 0


def test_risk_of_unlabelled_texts_is_corrected():
    # Feature 0 marks toxic texts; half of them are among the unlabelled ones.
    positive = np.r_[np.ones(50, bool), np.zeros(250, bool)]
    rows = np.arange(300)
    columns = np.r_[np.zeros(100, int), np.ones(200, int)]
    weights = toxicity.fit_weights(positive, rows, columns, 2, prior=0.2)
    assert weights[0] + weights[-1] > 1 and weights[1] + weights[-1] < -1


def test_held_out_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    marks = spark.read.parquet(os.path.join(tables, "labels.parquet")).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    counts = {(r.toxic, r.predicted): r["count"] for r in toxicity.toxicity_query(spark, tables).filter("held_out")
              .join(marks, "doc_id").groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] >= 0.9 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts.get((0, 1), 0) <= 0.02 * counts[0, 0]
