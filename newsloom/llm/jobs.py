"""Jobs over the stored tables: each applies one operator with production settings to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm.classifier import classify_quality, fit_quality
from newsloom.llm.language_model import score_texts
from newsloom.llm.leaks import leaked_items
from newsloom.llm.licenses import find_licenses
from newsloom.llm.lines import remove_repeated_lines
from newsloom.llm.packing import pack_documents
from newsloom.llm.phrases import mine_phrases
from newsloom.llm.quality import score_quality
from newsloom.llm.search import search_documents
from newsloom.llm.similar import similar_documents
from newsloom.llm.substrings import remove_repeated_passages
from newsloom.tables import read_table


def vocabulary() -> str:
    """The rank file of the byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document placed in token sequences of 1024 ids."""
    return pack_documents(read_table(spark, data_dir, "documents"), vocabulary())


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates of every document, by five-word shingles and a similarity of 0.8."""
    return similar_documents(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of 50 words that an earlier one has are gone."""
    kept = remove_repeated_passages(read_table(spark, data_dir, "documents"), length=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that stand earlier, and the number of lines taken out."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents"), count="n_removed_lines")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, perplexity and verdict of the quality rules for every document."""
    return (score_quality(read_table(spark, data_dir, "documents"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    "kept", "language", "perplexity"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with a passage of a benchmark item, and the item."""
    return leaked_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in the documents."""
    return find_licenses(read_table(spark, data_dir, "documents"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a language model trained on four fifths of them."""
    return score_texts(read_table(spark, data_dir, "documents"), vocabulary())


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each document is of good quality, learned from the labels of four fifths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    return classify_quality(docs, fit_quality(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item, rare shared terms counting most."""
    return search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most beyond chance."""
    return mine_phrases(read_table(spark, data_dir, "documents"))
