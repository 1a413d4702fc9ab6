"""From raw documents to packed training sequences, in stages that can be run one by one.

Each stage takes ``(spark, docs, root)``, where ``docs`` is what the stage before it
kept and ``root`` the folder of the other tables. All but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.llm import decontamination, jaccard_join, jobs, line_quality, packing, secret_scan
from squall.session import work_path
from squall.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents of good quality, as the labels mark it."""
    return line_quality.keep_good(docs, line_quality.learn_quality(docs, read_table(spark, root, "labels")))


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard_join.keep_one_of_each(docs)


def unseen_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.keep_clean(docs, read_table(spark, root, "benchmark"))


def redacted_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with a mark in the place of each secret."""
    clean = secret_scan.redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The pieces of the training sequences."""
    return packing.pack_documents(docs, jobs.tokenizer_file(jobs.WORD_TOKENIZER, None))


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("decontamination", unseen_documents),
    ("secrets", redacted_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``; each result is stored and read again."""
    path, docs = work_path(spark, "pipeline"), read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, root)
        result.write.parquet(f"{path}/{number}")
        docs = spark.read.schema(result.schema).parquet(f"{path}/{number}")
    return docs
