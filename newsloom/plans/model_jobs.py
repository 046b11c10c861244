"""Feature, classifier and clustering jobs over the segmented title corpus."""

from __future__ import annotations

import hashlib
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import text
from ..operators import classify, features, segment, selection
from ..operators.small import size_checked_broadcast
from ..session import ensure_checkpoint_dir, work_path
from ..sources import libsvm
from ..tables import read_table

NUM_FEATURES = 20          # width of the original feature script
CLUSTER_FEATURES = 1024    # wider hashing for clustering
STOPWORD_BROADCAST_ROWS = 1_000_000


def _corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "title_corpus")


def tfidf_features(spark: SparkSession, data_dir: str, num_features: int = NUM_FEATURES) -> DataFrame:
    """Hashed term counts and TF-IDF weights of every corpus title, per bucket."""
    corpus = _corpus(spark, data_dir)
    model = features.fit_tfidf(corpus, num_features)
    return features.bucket_rows(model.transform(corpus))


def idf_weights(spark: SparkSession, data_dir: str, num_features: int = NUM_FEATURES) -> DataFrame:
    """Fitted document frequency and IDF of every bucket."""
    model = features.fit_tfidf(_corpus(spark, data_dir), num_features)
    return features.idf_table(spark, model)


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus categories numbered by falling frequency (the label encoding)."""
    return features.label_index(_corpus(spark, data_dir))


LABEL_INDEX_SQL = """
SELECT label, n, CAST(row_number() OVER (ORDER BY n DESC, label ASC) - 1 AS DOUBLE) AS idx
FROM (SELECT label, count(*) AS n FROM title_corpus WHERE label IS NOT NULL GROUP BY label)
"""


def feature_categories(spark: SparkSession, data_dir: str, num_features: int = NUM_FEATURES,
                       max_categories: int = 4) -> DataFrame:
    """Buckets the classifier treats as categorical, with their category codes."""
    corpus = _corpus(spark, data_dir)
    model = features.fit_tfidf(corpus, num_features)
    return features.categorical_buckets(model.transform(corpus), "tfidf", max_categories)


def train_test_split(spark: SparkSession, data_dir: str, seed: int = 42, train_share: float = 0.7) -> DataFrame:
    """Reproducible ~70/30 assignment of every corpus row."""
    return _corpus(spark, data_dir).select(
        "doc_id", features.split_column(F.col("doc_id"), seed, train_share).alias("split"))


TRAIN_TEST_SPLIT_SQL = """
SELECT doc_id, CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(doc_id AS VARCHAR)), 1, 8)) AS UBIGINT) % 100 < 70
                    THEN 'train' ELSE 'test' END AS split
FROM title_corpus
"""


def word_counts_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and containing documents of every token per category."""
    corpus = _corpus(spark, data_dir).where(F.col("label").isNotNull())
    per_doc = corpus.select("doc_id", "label", F.explode(features.token_column("title")).alias("word")).groupBy(
        "doc_id", "label", "word").agg(F.count(F.lit(1)).alias("c"))
    return per_doc.groupBy("label", "word").agg(
        F.sum("c").cast("bigint").alias("n"), F.count(F.lit(1)).alias("docs"))


WORD_COUNTS_BY_LABEL_SQL = r"""
WITH t AS (SELECT doc_id, label, unnest(regexp_split_to_array(lower(coalesce(title, '')), '[\x09-\x0D\x20]+')) AS word
           FROM title_corpus WHERE label IS NOT NULL)
SELECT label, word, count(*) AS n, count(DISTINCT doc_id) AS docs FROM t WHERE word <> '' GROUP BY label, word
"""


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus tokens without stop words, original order and repeats kept.

    Tokens are exploded with their positions, anti-joined to the stop set
    (broadcast only after a size check) and gathered back in order.
    """
    corpus = _corpus(spark, data_dir)
    stop = read_table(spark, data_dir, "stopwords").select(
        F.lower(F.regexp_replace("word", r"^\s+|\s+$", "")).alias("word")).where(F.col("word") != "").distinct()
    toks = corpus.select("doc_id", F.posexplode(features.token_column("title")).alias("pos", "word"))
    kept = toks.join(size_checked_broadcast(stop, STOPWORD_BROADCAST_ROWS), "word", "left_anti")
    gathered = kept.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("pos", "word"))).alias("pw"))
    docs = corpus.select("doc_id")
    return docs.join(gathered, "doc_id", "left").select(
        "doc_id", F.coalesce(F.col("pw.word"), F.array().cast("array<string>")).alias("words"))


REMOVE_STOPWORDS_SQL = r"""
WITH s AS (SELECT DISTINCT lower(trim(word, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS w
           FROM stopwords),
q AS (SELECT coalesce(list(w), []) AS sl FROM s WHERE w <> ''),
t AS (SELECT doc_id, list_filter(regexp_split_to_array(lower(coalesce(title, '')), '[\x09-\x0D\x20]+'),
                                 lambda x: x <> '') AS toks FROM title_corpus)
SELECT doc_id, list_filter(toks, lambda x: NOT list_contains(q.sl, x)) AS words FROM t, q
"""


def model_dir_for(spark: SparkSession, data_dir: str, name: str = "category_classifier") -> str:
    """Where a model trained on ``data_dir`` is saved under the shared work folder."""
    where = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    key = hashlib.sha1(where.encode()).hexdigest()[:12]
    return work_path(spark, "models", f"{name}-{key}")


def train_category_model(spark: SparkSession, data_dir: str, model_dir: str | None = None):
    """Fit the category pipeline on the corpus, save it, return (model, labelled rows, path)."""
    path = model_dir or model_dir_for(spark, data_dir)
    model, labelled = classify.fit_text_classifier(_corpus(spark, data_dir), NUM_FEATURES)
    model.write().overwrite().save(path)
    return model, labelled, path


def saved_category_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> PipelineModel:
    """Load the saved category model, training and saving it first if its folder does not exist.

    A folder that holds no readable model raises and is left as it is.
    """
    path = model_dir or model_dir_for(spark, data_dir)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        train_category_model(spark, data_dir, path)
    return PipelineModel.load(path)


def category_classifier(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train, evaluate on held-out rows and save the category classifier."""
    model, labelled, _ = train_category_model(spark, data_dir, model_dir)
    ev = classify.evaluate(model, labelled)
    return spark.createDataFrame(
        [(ev.n_train, ev.n_test, ev.accuracy, 1.0 - ev.accuracy, ev.depth, ev.num_nodes, NUM_FEATURES)],
        "n_train bigint, n_test bigint, accuracy double, test_error double, depth int, num_nodes int, "
        "num_features int")


def classifier_selection(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Compare category classifiers by cross-validation, test the best on held-out rows and save it.

    ``reference`` is the 20-bucket tree of :func:`category_classifier`.  Test rows take no part in the choice.  The saved
    model labels any table with a segmented ``title``.
    """
    corpus = _corpus(spark, data_dir)
    labelled = corpus.where("label is not null").withColumn("split", features.split_column(F.col("doc_id")))
    train = labelled.where("split = 'train'").drop("split")
    candidates = {"reference": classify.tree_classifier(corpus, NUM_FEATURES), **selection.text_candidates()}
    best, means = selection.select_classifier(train, candidates)
    model = candidates[best].fit(train)
    model.write().save(model_dir or work_path(spark, "models", "selected", fresh=True))
    test = selection.accuracy(model, labelled.where("split = 'test'"))
    return spark.createDataFrame([(name, mean, name == best, test if name == best else None) for name, mean in means.items()],
                                 "candidate string, cv_accuracy double, chosen boolean, test_accuracy double")


def tree_summary(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """The saved classifier's tree: its depth and size and the buckets it splits on.

    The saved tree is a Parquet table of nodes; split nodes are grouped by
    their bucket with Spark.  ``importance`` is the bucket's share of the
    tree's total gain weighted by the rows reaching each split (Spark's
    feature importance for one tree).  One row per bucket used in a split,
    ranked by importance, with the tree's depth and node count alongside.  A
    tree of a single leaf gives one row without a bucket.
    """
    path = model_dir or model_dir_for(spark, data_dir)
    model = saved_category_model(spark, data_dir, path)
    tree = classify.tree_stage(model)
    if not tree.depth:  # one leaf: no bucket to report
        return spark.createDataFrame([(None, None, None, None, 0, 1)],
                                     "rank int, bucket int, splits bigint, importance double, depth int, num_nodes int")
    nodes = spark.read.parquet(f"{path}/stages/*_DecisionTreeClassifier_*/data")
    splits = nodes.where(F.col("leftChild") >= 0).select(
        F.col("split.featureIndex").alias("bucket"), (F.col("gain") * F.col("rawCount")).alias("weighted"))
    per_bucket = splits.groupBy("bucket").agg(F.count(F.lit(1)).alias("splits"), F.sum("weighted").alias("g"))
    # One row per bucket of the model's width: the ranking window is bounded by num_features.
    everything = Window.partitionBy(F.lit(0))
    ranked = Window.orderBy(F.col("g").desc(), F.col("bucket").asc())
    return per_bucket.select(
        F.row_number().over(ranked).cast("int").alias("rank"), F.col("bucket").cast("int"),
        F.col("splits").cast("bigint"), (F.col("g") / F.sum("g").over(everything)).alias("importance"),
        F.lit(tree.depth).cast("int").alias("depth"), F.lit(tree.numNodes).cast("int").alias("num_nodes"))


def classifier_predictions(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Held-out corpus rows scored by the saved classifier."""
    model = saved_category_model(spark, data_dir, model_dir)
    test = _corpus(spark, data_dir).where(F.col("label").isNotNull()).where(
        features.split_column(F.col("doc_id")) == "test")
    scored = classify.predict(model, test)
    return scored.select("doc_id", "label", "predicted_label",
                         (F.col("predicted_label") == F.col("label")).alias("correct"))


def segmented_titles(raw: DataFrame, lexicon: DataFrame, col: str = "title") -> DataFrame:
    """``(raw, title)``: each distinct raw title cleaned and segmented, words joined by spaces."""
    distinct = raw.select(F.col(col).alias("raw")).where(F.col("raw").isNotNull()).distinct().withColumn(
        "text", text.clean_title(F.col("raw")))
    return segment.with_words(distinct, lexicon).select("raw", F.array_join("words", " ").alias("title"))


def predict_request_labels(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Category predictions for user-submitted raw titles (NULL for blank ones)."""
    model = saved_category_model(spark, data_dir, model_dir)
    requests = read_table(spark, data_dir, "predict_requests")
    blank = F.col("title").isNull() | F.col("title").rlike(r"^\s*$")
    to_score = requests.where(~blank)
    seg = segmented_titles(to_score, read_table(spark, data_dir, "lexicon"))
    scored = classify.predict(model, seg).select("raw", "predicted_label")
    return requests.join(scored, requests["title"] == scored["raw"], "left").select(
        "request_id", "title", F.when(~blank, F.col("predicted_label")).alias("predicted_label"))


def headline_label_predictions(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Every distinct crawled title scored; how many of its rows carry the predicted label."""
    model = saved_category_model(spark, data_dir, model_dir)
    h = read_table(spark, data_dir, "headlines").where(F.col("title").isNotNull())
    seg = segmented_titles(h, read_table(spark, data_dir, "lexicon"))
    scored = classify.predict(model, seg).select(F.col("raw").alias("title"), "predicted_label")
    # Count per (title, label) first so the join sees one row per pair, not per crawl row.
    per_label = h.groupBy("title", "label").agg(F.count(F.lit(1)).alias("c"))
    joined = per_label.join(scored, "title")
    return joined.groupBy("title", "predicted_label").agg(
        F.sum("c").cast("bigint").alias("n_rows"),
        F.sum(F.when(F.col("label") == F.col("predicted_label"), F.col("c")).otherwise(0)).cast("bigint").alias(
            "agree"))


def vector_classifier(spark: SparkSession, data_dir: str, num_features: int = 100) -> DataFrame:
    """Tree trained and evaluated on LIBSVM sample vectors."""
    parsed = libsvm.parse_libsvm(read_table(spark, data_dir, "vector_samples"))
    # Parsed once and kept for the label encoder, bucket indexer, tree and
    # evaluation passes, each of which would otherwise re-parse every line.
    samples = libsvm.to_dense_features(parsed, num_features).select("sample_id", "label", "features").persist()
    try:
        model, data = classify.fit_vector_classifier(samples)
        ev = classify.evaluate_vectors(model, data)
    finally:
        samples.unpersist()
    return spark.createDataFrame(
        [(ev.n_train, ev.n_test, ev.accuracy, 1.0 - ev.accuracy, ev.depth, ev.num_nodes)],
        "n_train bigint, n_test bigint, accuracy double, test_error double, depth int, num_nodes int")


def cluster_titles(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 42,
                   num_features: int = CLUSTER_FEATURES, max_iter: int = 1000) -> DataFrame:
    """k-means topic clusters over unit-length TF-IDF vectors, run to a fixed point."""
    ensure_checkpoint_dir(spark)
    corpus = _corpus(spark, data_dir)
    stages = features.text_stages(num_features) + [Normalizer(inputCol="tfidf", outputCol="unit", p=2.0)]
    vectors = Pipeline(stages=stages).fit(corpus).transform(corpus).select("doc_id", "unit").persist()
    try:
        # Iterates until no centre moves by more than the noise of summing in another order.
        km = KMeans(featuresCol="unit", k=k, seed=seed, maxIter=max_iter, tol=1e-10).fit(vectors)
        if km.summary.numIter >= max_iter:
            raise RuntimeError(f"title clusters still move after {max_iter} iterations")
        out = km.transform(vectors).select("doc_id", F.col("prediction").cast("int").alias("cluster_id"))
        # The result is cut from the cached vectors before they are released.
        return out.checkpoint(eager=True)
    finally:
        vectors.unpersist()
