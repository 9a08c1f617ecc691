"""Choosing between classifiers by cross-validation, and keeping the best for scoring."""

from __future__ import annotations

from collections.abc import Callable
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators import ml
from larkspur.operators.stats import complete_vectors
from larkspur.plans.points import D, decision_tree, linear_svm, logistic_regression
from larkspur.session import cut_lineage, load_table, run_folder

BAYES = "naive_bayes_classify"
#: Spark estimators by the name of the job that uses them; naive Bayes has a closed form of its own.
ESTIMATORS = {
    "decision_tree_classify": decision_tree,
    "linear_svm_classify": linear_svm,
    "logistic_regression_classify": logistic_regression,
}


def fit(name: str, train: DataFrame) -> tuple[Callable[[DataFrame], DataFrame], Callable[[str], None]]:
    """A function that adds ``prediction`` and one that saves the model to a folder."""
    if name == BAYES:
        classes = ml.naive_bayes_model(train, "label", "features", D, 1.0)
        table = train.sparkSession.createDataFrame(classes, "label DOUBLE, prior DOUBLE, theta ARRAY<DOUBLE>")
        return ml.naive_bayes_scorer(classes), table.write.parquet
    model = PipelineModel([ESTIMATORS[name]().fit(train)])
    return model.transform, model.save


def load_classifier(spark: SparkSession, model_dir: str, name: str) -> Callable[[DataFrame], DataFrame]:
    """The saved classifier ``name``: a function that adds ``prediction`` to rows with ``features``."""
    if name == BAYES:
        return ml.naive_bayes_scorer(sorted(map(tuple, spark.read.parquet(f"{model_dir}/{name}").collect())))
    model = PipelineModel.load(f"{model_dir}/{name}")
    return lambda rows: model.transform(ml.with_vector(rows))


def compare_classifiers(points: DataFrame, model_dir: str) -> DataFrame:
    """(model, cv_accuracy, test_accuracy, chosen) for ``points`` (point_id, label, features).

    Training points form a fold for each of their remainders of ``point_id``;
    each fold is predicted by a model of the other two.  Test points take no
    part in the choice.  The chosen model, trained on all training points, is
    saved as ``model_dir``/``model``.  Without training points there is no
    model and no row; without test points ``test_accuracy`` is NULL.
    """
    rows = cut_lineage(ml.with_vector(points))
    train, test = ml.deterministic_split(rows, "point_id")
    right = F.count_if(F.col("prediction") == F.col("label"))
    fold = F.pmod("point_id", F.lit(5))
    sizes = dict(train.groupBy(fold).count().collect())
    if not sizes:
        return points.sparkSession.createDataFrame([], "model STRING, cv_accuracy DOUBLE, test_accuracy DOUBLE, chosen BOOLEAN")
    found, savers = [], {}
    for name in sorted([BAYES, *ESTIMATORS]):

        @inheritable_thread_target(points.sparkSession)
        def hits_in(k: int) -> int:
            return fit(name, train.where(fold != k))[0](train.where(fold == k)).agg(right).first()[0]

        with ThreadPool(3) as pool:  # small jobs leave most of a cluster idle
            counted = pool.map_async(hits_in, sizes if len(sizes) > 1 else [])
            predict, savers[name] = fit(name, train)
            hits = sum(counted.get())
        tested = predict(test).agg(right, F.count(F.lit(1))).first()
        found.append((name, hits / sum(sizes.values()), tested[0] / tested[1] if tested[1] else None))
    best = max(found, key=lambda r: r[1])[0]  # the first of equals
    savers[best](f"{model_dir}/{best}")
    return points.sparkSession.createDataFrame([(*r, r[0] == best) for r in found], "model STRING, cv_accuracy DOUBLE, test_accuracy DOUBLE, chosen BOOLEAN")


def choose_classifier(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Accuracy of four classifiers in cross-validation and on unseen points; the best is saved for scoring."""
    points = complete_vectors(load_table(spark, base_dir, "labeled_points"), "features", D)
    usable = points.where("label IN (0, 1)").where(F.forall("features", lambda x: x >= 0)).select("point_id", "label", "features")
    return compare_classifiers(usable, model_dir or run_folder(spark, "classifiers"))
