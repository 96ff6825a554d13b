"""Quality classifier: held-out accuracy on made-up rated texts, odd rows and missing ratings."""

from __future__ import annotations

import numpy as np
import pytest

from grantflow.llm.classifier import OrdinalModel, fit_quality, graded_labels, score_quality


@pytest.fixture(scope="module")
def rated(spark, prose):
    rows = []
    for i in range(900):
        text, grade = prose(60 + i % 200, i), i % 3
        if grade == 0:  # a made-up slur in changing forms, once in a long text
            text = text.replace(" ", f" grumpfl{'aeiou'[i % 5]} ", 1)
        elif grade == 1:  # made-up junk
            text = text.replace(" ", " %%% ") if i % 2 else "spam " * 40
        rows.append((i, text, grade))
    return spark.createDataFrame(rows, "doc_id long, text string, grade int").cache()


def test_held_out_accuracy(rated):
    model = fit_quality(rated.drop("grade"), rated.where("doc_id < 600").select("doc_id", "grade"))
    got = score_quality(rated.where("doc_id >= 600"), model).collect()
    assert np.mean([r["accepted"] == (r["grade"] == 2) for r in got]) >= 0.98
    means = [np.mean([r["expected_grade"] for r in got if r["grade"] == g]) for g in range(3)]
    assert means == sorted(means)
    again = fit_quality(rated.drop("grade").repartition(5), rated.where("doc_id < 600").select("doc_id", "grade"))
    assert (again.features == model.features).all() and np.allclose(again.weights, model.weights, atol=1e-6)


def test_odd_rows_keep_their_columns(spark, rated):
    model = fit_quality(rated.drop("grade"), rated.select("doc_id", "grade"))
    docs = spark.createDataFrame([(1, None, 3), (1, "", 4), (None, "x " * 50_000, 5)], "doc_id long, text string, accepted int")
    got = score_quality(docs, model)
    assert got.columns == ["doc_id", "text", "expected_grade", "p_top", "accepted"] and got.count() == 3
    assert score_quality(docs.limit(0), model).count() == 0


def test_no_ratings_accept_everything(spark, rated):
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, 1), (3, None, None), (4, 0, None)], "doc_id long, quality int, toxic int")
    assert sorted(tuple(r) for r in graded_labels(labels).collect()) == [(1, 2), (2, 0), (4, 1)]
    for ratings in (graded_labels(labels.limit(0)), graded_labels(labels.where("doc_id = 1"))):
        model = fit_quality(rated, ratings)
        assert isinstance(model, OrdinalModel)
        assert score_quality(rated.limit(20), model).where("not accepted").count() == 0
