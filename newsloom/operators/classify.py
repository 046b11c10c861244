"""Decision-tree category classifier: fit, evaluate, save, load and score.

The saved artefact is one ``PipelineModel``: text stages (tokenizer, hashed
counts, fitted IDF weights), the fitted bucket indexer, the fitted label
encoder, the tree, and a stage mapping predictions back to label text.  Any
table with a segmented ``title`` column can be scored with it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .features import split_column, text_stages

TREE_PARAMS = {"impurity": "gini", "maxDepth": 5, "maxBins": 32}


@dataclass
class Evaluation:
    n_train: int
    n_test: int
    accuracy: float
    depth: int
    num_nodes: int


@dataclass(frozen=True)
class Classifier:
    """A way to learn labels: ``prepare`` turns each row into ``inputs`` by itself, ``learn`` fits to prepared rows.

    Rows that several models are fitted to need to be prepared only once.
    """

    prepare: PipelineModel
    inputs: tuple[str, ...]
    learn: Callable[[DataFrame], PipelineModel]

    def prepared(self, rows: DataFrame, *keep: str) -> DataFrame:
        return self.prepare.transform(rows).select("label", *self.inputs, *keep)

    def fit(self, rows: DataFrame) -> PipelineModel:
        """One model, all steps included, that labels any table with a segmented ``title``."""
        train = self.prepared(rows).persist()
        try:
            return PipelineModel(stages=[*self.prepare.stages, *self.learn(train).stages])
        finally:
            train.unpersist()


def tree_stage(model: PipelineModel):
    """The fitted decision tree inside a pipeline model."""
    return next(s for s in model.stages if hasattr(s, "numNodes"))


def fit_text_classifier(corpus: DataFrame, num_features: int = 20, seed: int = 42,
                        train_share: float = 0.7, max_categories: int = 4) -> tuple[PipelineModel, DataFrame]:
    """Fit the category pipeline on a segmented corpus ``(doc_id, label, title)``.

    IDF weights and the bucket indexer are fitted on all rows (as the
    original feature script did); labels are encoded over labelled rows; the
    tree sees labelled training rows only.  Returns the model and the
    labelled rows with their ``split``.
    """
    labelled = corpus.where(F.col("label").isNotNull()).withColumn("split", split_column(F.col("doc_id"), seed,
                                                                                          train_share))
    tree = tree_classifier(corpus, num_features, seed, max_categories)
    return tree.fit(labelled.where(F.col("split") == "train")), labelled


def tree_classifier(corpus: DataFrame, num_features: int = 20, seed: int = 42,
                    max_categories: int = 4) -> Classifier:
    """The category tree, to be fitted to labelled rows, with weights and encodings of the whole ``corpus``."""
    text_model = Pipeline(stages=text_stages(num_features)).fit(corpus)
    indexer = VectorIndexer(inputCol="tfidf", outputCol="indexed", maxCategories=max_categories,
                            handleInvalid="keep").fit(text_model.transform(corpus))
    labels = StringIndexer(inputCol="label", outputCol="label_idx", stringOrderType="frequencyDesc",
                           handleInvalid="error").fit(corpus.where(F.col("label").isNotNull()))
    prepared = PipelineModel(stages=[*text_model.stages, indexer, labels])
    back = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=labels.labels)

    def learn(train: DataFrame) -> PipelineModel:
        tree = DecisionTreeClassifier(featuresCol="indexed", labelCol="label_idx", seed=seed, **TREE_PARAMS).fit(train)
        return PipelineModel(stages=[tree, back])

    return Classifier(prepared, ("indexed", "label_idx"), learn)


def evaluate(model: PipelineModel, labelled: DataFrame) -> Evaluation:
    """Counts, test accuracy and tree shape for a fitted model."""
    scored = model.transform(labelled.where(F.col("split") == "test"))
    stats = labelled.groupBy().agg(
        F.sum((F.col("split") == "train").cast("long")).alias("n_train"),
        F.sum((F.col("split") == "test").cast("long")).alias("n_test")).first()
    acc = scored.agg(F.avg((F.col("predicted_label") == F.col("label")).cast("double"))).first()[0]
    tree = tree_stage(model)
    return Evaluation(int(stats.n_train or 0), int(stats.n_test or 0), float(acc or 0.0), tree.depth, tree.numNodes)


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Score rows holding a segmented ``title``; adds ``predicted_label``."""
    keep = df.columns
    return model.transform(df).select(*keep, "predicted_label")


def fit_vector_classifier(samples: DataFrame, seed: int = 42, train_share: float = 0.7,
                          max_categories: int = 4) -> tuple[PipelineModel, DataFrame]:
    """Tree on ready-made vectors ``(sample_id, label, features)``."""
    data = samples.withColumn("split", split_column(F.col("sample_id"), seed, train_share))
    labels = StringIndexer(inputCol="label", outputCol="label_idx", stringOrderType="frequencyDesc").fit(data)
    indexer = VectorIndexer(inputCol="features", outputCol="indexed", maxCategories=max_categories,
                            handleInvalid="keep").fit(data)
    prepared = PipelineModel(stages=[labels, indexer])
    train = prepared.transform(data.where(F.col("split") == "train")).select("indexed", "label_idx").persist()
    try:
        tree = DecisionTreeClassifier(featuresCol="indexed", labelCol="label_idx", seed=seed,
                                      **TREE_PARAMS).fit(train)
    finally:
        train.unpersist()
    return PipelineModel(stages=[labels, indexer, tree]), data


def evaluate_vectors(model: PipelineModel, data: DataFrame) -> Evaluation:
    scored = model.transform(data.where(F.col("split") == "test"))
    stats = data.groupBy().agg(
        F.sum((F.col("split") == "train").cast("long")).alias("n_train"),
        F.sum((F.col("split") == "test").cast("long")).alias("n_test")).first()
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label_idx")).cast("double"))).first()[0]
    tree = tree_stage(model)
    return Evaluation(int(stats.n_train or 0), int(stats.n_test or 0), float(acc or 0.0), tree.depth, tree.numNodes)
