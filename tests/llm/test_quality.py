"""Quality scores: held-out accuracy, odd rows, and the isotonic fit."""

import numpy as np
from conftest import data

from orderbase.llm.quality import isotonic, quality_scores
from orderbase.llm.queries import document_quality


def test_held_out_documents_are_classified(spark):
    labels = spark.read.parquet(data("sf0.1") + "/labels.parquet")
    scores = document_quality(spark, data("sf0.1"))
    rows = scores.where("held_out").join(labels, "doc_id").select("predicted", "quality").collect()
    assert len(rows) > 500
    for label in (0, 1):
        own = [r.predicted == label for r in rows if r.quality == label]
        assert sum(own) >= 0.97 * len(own)


def test_every_row_gets_a_score(spark):
    good, bad = "The river ran past the old mill and on to the sea.", "@@@ ### !!! ||| $$$ %%% &&& *** !!!"
    rows = [(i, good if i % 2 else bad, "x") for i in range(60)]
    rows += [(100, None, "x"), (101, "", None), (None, good, "x"), (1, good, "x"), (102, good * 20_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame(
        [(i, i % 2) for i in range(60)] + [(None, 1), (100, None), (999, 0)], "doc_id long, label int"
    )
    scores = quality_scores(docs, labels).collect()
    assert len(scores) == len(rows)
    assert all(0 <= s.score <= 1 for s in scores)
    of = {s.doc_id: s.score for s in scores}
    assert of[1] > 0.8 > 0.2 > of[2]
    assert of[None] == of[1] and of[100] == of[101]


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, label int")
    assert [tuple(r) for r in quality_scores(docs, labels).collect()] == [(1, 0.5)]
    assert quality_scores(docs.limit(0), labels).count() == 0


def test_isotonic_pools_violators():
    x, y = isotonic(np.array([1.0, 2, 3, 4]), np.array([0.0, 1, 0, 1]), np.ones(4))
    assert x.tolist() == [1, 2.5, 4] and y.tolist() == [0, 0.5, 1]
