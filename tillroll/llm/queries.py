"""Runnable corpus jobs: each takes a session and the folder of tables and returns one row per document or match."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import alignment, bpe, licenses, lines, mixing, mixture, neighbours, passages, quality, ranking, secrets, simhash, toxicity
from tillroll.sources.tables import read_table


def fold(doc_id: str = "doc_id", parts: int = 5) -> Column:
    """Stable part number of a document, for holding parts of a corpus out of training."""
    return F.crc32(F.col(doc_id).cast("string")) % parts


def vocabulary_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary, by default the byte-level BPE one, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled documents outside part 0."""
    docs, labels = read_table(spark, sf_dir, "documents").select("doc_id", "text"), read_table(spark, sf_dir, "labels")
    weights = toxicity.train(docs, labels.where(fold() != 0), "toxic")
    return toxicity.scores(docs, weights).select(
        "doc_id", (fold() == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest document id of its near-duplicate group."""
    found = simhash.near_duplicates(read_table(spark, sf_dir, "documents"), shingle=3, max_bits=3)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials found in every document: counts by kind, a digest of the strong matches, and all spans."""
    found = secrets.find_secrets(read_table(spark, sf_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"),
                        *[secrets.kind_count("strong", k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        F.sha2("strong_list", 256).alias("base_sha256"), F.col("all_list").alias("spans"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures of every document and whether it and the source it comes from pass the quality rules."""
    judged = quality.judge(read_table(spark, sf_dir, "documents"), host="source")
    return judged.select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         F.col("failed").alias("base_failed"), "kept")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words a mix of all sources, weighted 5, 2, 1 in turn, takes from every document."""
    return mixing.mix(read_table(spark, sf_dir, "documents")).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of the tokens and of the text decoded from them."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode(docs, vocabulary_file()).drop("text")
    listed = F.array_join(F.col("tokens").cast("array<string>"), ",")
    return bpe.decode(encoded, vocabulary_file()).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding, by cosine."""
    found = neighbours.nearest(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")


def license_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License notices in all documents, with the share of the notice that is there and where."""
    return licenses.find_notices(read_table(spark, sf_dir, "documents")).withColumnRenamed("id", "doc_id")


def text_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """log10 probability and bits per byte of every document under models learnt from the documents outside part 1."""
    found = mixture.score(read_table(spark, sf_dir, "documents"), fold() != 1)
    return found.select(F.col("id").alias("doc_id"), (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known",
                        "train_tokens", "base_score", "score", "n_bytes", "bits", "bits_per_byte")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document lies in passages of 200 bytes that occur elsewhere, and a digest of the rest."""
    left = passages.drop_repeats(read_table(spark, sf_dir, "documents"), length=200)
    return left.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many lines every document loses because three or more documents hold them, and a digest of the rest."""
    docs = read_table(spark, sf_dir, "documents")
    left = lines.clean(lines.index_lines(docs, least=3, shortest=20), docs)
    return left.select(F.col("id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents that score highest for the text of every benchmark item."""
    index = ranking.index_documents(read_table(spark, sf_dir, "documents"))
    found = ranking.search(index, read_table(spark, sf_dir, "benchmark"), k=20)
    return found.select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def token_alignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, with a digest of the groups they form."""
    found = alignment.align(read_table(spark, sf_dir, "documents"), vocabulary_file(), vocabulary_file("piece_bpe_32k.model"))
    return found.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        F.coalesce(F.sha2("groups", 256), F.lit("")).alias("groups_sha256"))
