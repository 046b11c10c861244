"""Training corpus from raw documents: clean, deduplicate, decontaminate and pack.

Each stage takes the documents that the one before kept, and all but the last return the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm.jobs import vocabulary
from newsloom.llm.leaks import without_leaks
from newsloom.llm.lines import remove_repeated_lines
from newsloom.llm.packing import pack_documents
from newsloom.llm.quality import keep_good_documents
from newsloom.llm.similar import distinct_documents
from newsloom.llm.stored import stored
from newsloom.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the repetition, length and perplexity rules."""
    return keep_good_documents(docs)


def lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that stand earlier; those without a word left go, null texts too."""
    cut = remove_repeated_lines(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" not in docs.columns:
        return cut
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of every class of near-duplicates."""
    return distinct_documents(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every piece of a document in sequences of 1024 token ids."""
    return pack_documents(docs, vocabulary())


STAGES = [("quality", quality), ("lines", lines), ("near_duplicates", near_duplicates),
          ("decontamination", decontamination), ("packing", packing)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents, each result written before the next stage reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
