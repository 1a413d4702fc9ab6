"""Corpus jobs over a folder of tables: ``job(spark, root)`` reads its tables whole and returns one row per result.

Tokenizer files are looked up in ``tokenizers``, by default the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.llm import (copy_components, decontamination, jaccard_join, language_id, line_quality, packing, piece_counts, secret_scan, token_store,
                        vector_codes, vector_tree, whitening)
from squall.session import work_path
from squall.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_file(name: str, tokenizers: str | None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document, from the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def token_files(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Store the corpus as token ids and return what the files hold of each document."""
    path = work_path(spark, "tokens")
    token_store.write_token_files(read_table(spark, root, "documents"), path, tokenizer_file(WORD_TOKENIZER, tokenizers))
    return token_store.token_digests(spark, path)


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return jaccard_join.near_duplicates(read_table(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from two of three folds of the labels."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = line_quality.learn_quality(docs, labels.where(fold(F.col("doc_id"), 3) != 1))
    return line_quality.score_quality(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in the benchmark, and which items it holds."""
    found = decontamination.contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_pattern = F.filter("spans", lambda s: s["kind"] != "literal")
    return secret_scan.scan_secrets(read_table(spark, root, "documents")).select(
        "doc_id", number("assign"), number("access"), number("hex"),
        F.sha2(listed(by_pattern).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three of four folds."""
    docs = read_table(spark, root, "documents")
    model = language_id.learn_languages(docs.where(fold(F.col("doc_id"), 4) != 2))
    return language_id.identify_languages(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score", "rejected")


def vector_neighbours(spark: SparkSession, root: str, every: int = 20) -> DataFrame:
    """The 20 nearest vectors of each vector whose id is divisible by ``every``."""
    return vector_tree.nearest_vectors(read_table(spark, root, "embeddings"), F.col("vec_id") % every == 0)


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Training sequences of 2048 tokens from all documents, one row per piece."""
    return packing.pack_documents(read_table(spark, root, "documents"), tokenizer_file(WORD_TOKENIZER, tokenizers))


def piece_totals(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Number of unigram pieces of every document."""
    vocabulary = piece_counts.load_vocabulary(tokenizer_file(PIECE_MODEL, tokenizers))
    return piece_counts.count_pieces(read_table(spark, root, "documents"), vocabulary)


def near_copy_components(spark: SparkSession, root: str) -> DataFrame:
    """Group of near copies of every document; the first of each group is kept."""
    found = copy_components.near_copy_components(read_table(spark, root, "documents"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def vector_code_table(spark: SparkSession, root: str) -> DataFrame:
    """Every vector as 16 codes of a byte, with the error in all and per label."""
    codes, books = vector_codes.compress_vectors(read_table(spark, root, "embeddings"))
    by_label = codes.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, codes.label.eqNullSafe(by_label.same_label)).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.sha2(F.lit(books.text()).cast("binary"), 256).alias("codebooks_sha256"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates of every vector on the eight leading components, with unit covariance."""
    return whitening.whiten_vectors(read_table(spark, root, "embeddings"))
