"""From raw documents to packed training sequences.

Five stages, each a function of ``(spark, docs, folder)`` on the documents that the stage before it kept: drop
toxic documents, drop documents of poor quality, remove lines that recur across documents, keep one document of
each group of near duplicates, and pack the rest into sequences.  ``folder`` holds the tables ``documents`` and
``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chromaflow.llm import bpe, line_templates, ngram_join, packing, quality, queries, toxicity
from chromaflow.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return toxicity.reject_toxic(docs, queries.toxicity_model(spark, docs, folder))


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality.keep_good(docs)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Copies keep the lines they share with their original, as the next stage removes them whole; documents left without a word go."""
    cleaned = line_templates.drop_recurring_lines(docs, copies=0.8)
    cleaned = cleaned.where((F.col("dropped_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return ngram_join.keep_one_of_each_group(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack(docs, bpe.default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("line dedup", drop_recurring_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of ``folder``; each stage's result is written to the shared work folder."""
    docs, path = queries.table(spark, folder, "documents"), new_work_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
