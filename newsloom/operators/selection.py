"""Choosing a category classifier by cross-validation."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .classify import Classifier
from .features import text_stages

FOLDS = 3


def text_classifier(estimator: Estimator, num_features: int) -> Classifier:
    """``estimator`` on hashed words of segmented titles; all that is fitted sees the given rows only."""
    *hashing, weights = text_stages(num_features)

    def learn(train: DataFrame) -> PipelineModel:
        labels = StringIndexer(inputCol="label", outputCol="label_idx").fit(train)
        fitted = Pipeline(stages=[weights, estimator]).fit(labels.transform(train))
        back = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=labels.labels)
        return PipelineModel(stages=[*fitted.stages, back])

    return Classifier(PipelineModel(stages=hashing), ("tf",), learn)


def text_candidates() -> dict[str, Classifier]:
    """Classifiers to compare: naive Bayes learns from few titles, a linear model on weighted words gains with many."""
    return {
        "naive_bayes": text_classifier(NaiveBayes(featuresCol="tf", labelCol="label_idx", smoothing=0.5), 1 << 15),
        "logistic": text_classifier(LogisticRegression(featuresCol="tfidf", labelCol="label_idx", regParam=0.02,
                                                       maxIter=25), 1 << 13),
    }


def fold_of(key: Column) -> Column:
    """The fold of a row, from its key alone."""
    return F.pmod(F.xxhash64(key), F.lit(FOLDS)).cast("int")


def accuracy(model: PipelineModel, rows: DataFrame) -> float:
    """The share of ``rows`` whose label is predicted; 0 if there are none."""
    hit = (F.col("predicted_label") == F.col("label")).cast("double")
    return model.transform(rows).agg(F.coalesce(F.avg(hit), F.lit(0.0))).first()[0]


def mean_accuracy(classifier: Classifier, train: DataFrame) -> float:
    """The mean accuracy over folds of ``train``, each predicted by a model fitted to the others.

    Titles are cut and hashed once for all folds, and the folds are fitted side by side: most steps of a fit are
    too short to keep a cluster busy.
    """
    folded = classifier.prepared(train.withColumn("fold", fold_of(F.col("doc_id"))), "fold").persist()

    def tested(i: int) -> float:
        return accuracy(classifier.learn(folded.where(F.col("fold") != i)), folded.where(F.col("fold") == i))

    try:
        with ThreadPool(FOLDS) as pool:
            return sum(pool.map(inheritable_thread_target(train.sparkSession)(tested), range(FOLDS))) / FOLDS
    finally:
        folded.unpersist()


def select_classifier(train: DataFrame, candidates: dict[str, Classifier]) -> tuple[str, dict[str, float]]:
    """The candidate with the greatest mean accuracy over folds of ``train`` (``doc_id``, ``label``, ``title``), and all means.

    Equal means go to the name that comes first.
    """
    means = {name: mean_accuracy(classifier, train) for name, classifier in candidates.items()}
    return min(means, key=lambda name: (-means[name], name)), means
