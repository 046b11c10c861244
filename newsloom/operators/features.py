"""Text features: tokens, hashed term counts, IDF weights, label and bucket encodings.

Tokens are the lower-cased title split on ASCII white space with empty tokens
dropped (a NULL title has none).  A token's bucket is Spark's HashingTF
bucket: MurmurHash3 x86 32-bit of its UTF-8 bytes with seed 42, modulo the
width.  IDF is ``ln((N + 1) / (df + 1))`` per bucket.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import title_tokens

# Java's \s is exactly ASCII white space: space, \t, \n, \x0B, \f, \r.
ASCII_WHITESPACE_REGEX = "\\s+"


def text_stages(num_features: int, input_col: str = "title") -> list:
    """Unfitted stages: NULL guard, tokenizer, hashed term counts, IDF."""
    guard = SQLTransformer(statement=f"SELECT *, coalesce({input_col}, '') AS _text FROM __THIS__")
    tokenizer = RegexTokenizer(inputCol="_text", outputCol="words", pattern=ASCII_WHITESPACE_REGEX,
                               gaps=True, toLowercase=True, minTokenLength=1)
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features)
    idf = IDF(inputCol="tf", outputCol="tfidf")
    return [guard, tokenizer, tf, idf]


def fit_tfidf(corpus: DataFrame, num_features: int = 20) -> PipelineModel:
    """Fit tokenizer, hashing and IDF weights on every row of ``corpus``."""
    return Pipeline(stages=text_stages(num_features)).fit(corpus)


def bucket_rows(featurized: DataFrame, key: str = "doc_id") -> DataFrame:
    """``(key, bucket, tf, tfidf)`` for every bucket with a positive count."""
    arrays = featurized.select(key, F.arrays_zip(vector_to_array("tf").alias("tf"),
                                                 vector_to_array("tfidf").alias("tfidf")).alias("z"))
    return arrays.select(key, F.posexplode("z").alias("bucket", "v")).where(F.col("v.tf") > 0).select(
        key, F.col("bucket").cast("int"), F.col("v.tf").alias("tf"), F.col("v.tfidf").alias("tfidf"))


def idf_table(spark, model: PipelineModel) -> DataFrame:
    """``(bucket, doc_freq, idf)`` for every bucket of a fitted text pipeline.

    The table has one row per bucket of the model's width, which the model
    already holds on the driver.
    """
    idf_model = model.stages[-1] if hasattr(model.stages[-1], "docFreq") else next(
        s for s in model.stages if hasattr(s, "docFreq"))
    rows = [(i, int(d), float(w)) for i, (d, w) in enumerate(zip(idf_model.docFreq, idf_model.idf.toArray()))]
    return spark.createDataFrame(rows, "bucket int, doc_freq bigint, idf double")


def label_index(df: DataFrame, label_col: str = "label") -> DataFrame:
    """``(label, n, idx)``: labels numbered by falling count, ties by label.

    The window runs over one row per distinct label, the same set the label
    encoder keeps in memory.
    """
    counts = df.where(F.col(label_col).isNotNull()).groupBy(label_col).agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.col("n").desc(), F.col(label_col).asc())
    return counts.select(label_col, "n", (F.row_number().over(w) - 1).cast("double").alias("idx"))


def categorical_buckets(featurized: DataFrame, vec_col: str = "tfidf", max_categories: int = 4) -> DataFrame:
    """``(bucket, value, category)`` for slots with at most ``max_categories`` values.

    Codes follow the feature indexer: 0.0 first when present, then the other
    values ascending.  A slot absent from a sparse vector counts as 0.0.
    Distinct values are counted per slot with an aggregate (partial counts
    map-side), so a slot with millions of distinct values never sits in one
    task; only the few values of the kept slots are ranked.
    """
    values = featurized.select(F.posexplode(vector_to_array(vec_col)).alias("bucket", "value")).distinct()
    kept = values.groupBy("bucket").agg(F.count(F.lit(1)).alias("k")).where(
        F.col("k") <= max_categories).select("bucket")
    small = values.join(kept, "bucket", "left_semi")
    order = Window.partitionBy("bucket").orderBy((F.col("value") != 0.0).asc(), F.col("value").asc())
    return small.select(F.col("bucket").cast("int"), "value",
                        (F.row_number().over(order) - 1).cast("int").alias("category"))


def split_column(key: Column, seed: int = 42, train_share: float = 0.7) -> Column:
    """'train' or 'test' from ``md5('<seed>:<key>')``: reproducible anywhere.

    The first 8 hex digits of the digest, read as a number modulo 100, below
    ``100 * train_share`` mean train.  The result depends on seed and key only.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % 100
    return F.when(bucket < int(round(train_share * 100)), F.lit("train")).otherwise(F.lit("test"))


def token_column(col: str = "title") -> Column:
    """The tokenizer's output as a plain column expression (for counting words)."""
    return title_tokens(F.col(col))
