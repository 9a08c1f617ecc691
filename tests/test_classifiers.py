"""The choice of a classifier agrees with its parts, and the saved model scores as the chosen one did."""

import random

import pytest

from larkspur.operators.ml import deterministic_split, naive_bayes_scores
from larkspur.plans.classifiers import choose_classifier, compare_classifiers, load_classifier
from larkspur.plans.points import naive_bayes_accuracy

POINTS = "point_id long, label double, features array<double>"


def made_up_points(n, flip=0.0):
    """Invented points whose label says which of two features is greater."""
    pick = random.Random(3)
    for i in range(n):
        x = [pick.random() for _ in range(10)]
        yield i, float((x[0] > x[1]) != (pick.random() < flip)), x


def accuracy(rows):
    rows = rows.collect()
    return sum(r.prediction == r.label for r in rows) / len(rows)


def test_choice_and_saved_model(spark, scratch):
    points = spark.createDataFrame(list(made_up_points(400, 0.05)), POINTS)
    found = {r.model: r for r in compare_classifiers(points, scratch).collect()}
    (best,) = [r for r in found.values() if r.chosen]
    assert len(found) == 4 and best.cv_accuracy == max(r.cv_accuracy for r in found.values()) > 0.85
    train, test = deterministic_split(points, "point_id")
    assert accuracy(load_classifier(spark, scratch, best.model)(test)) == best.test_accuracy
    folds = [(train.where(f"point_id % 5 <> {k}"), train.where(f"point_id % 5 = {k}")) for k in range(3)]
    right = sum(round(accuracy(naive_bayes_scores(rest)(fold)) * fold.count()) for rest, fold in folds)
    assert found["naive_bayes_classify"].cv_accuracy == pytest.approx(right / 240)


def test_whole_table(spark, data_root, scratch):
    found = {r.model: r for r in choose_classifier(spark, f"{data_root}/sf0.001", scratch).collect()}
    bayes = naive_bayes_accuracy(spark, f"{data_root}/sf0.001").first()
    assert found["naive_bayes_classify"].test_accuracy == pytest.approx(bayes.accuracy)


def test_no_points(spark, scratch):
    assert compare_classifiers(spark.createDataFrame([], POINTS), scratch).count() == 0
