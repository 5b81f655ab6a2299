"""Corpus queries over stored tables, each a function of (spark, folder).

They apply the operators of this package to whole tables and reduce texts,
token lists and spans to digests that are small enough to compare.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm import (
    backoff_model,
    contamination,
    languages,
    licences,
    shards,
    simhash,
    substrings,
    token_alignment,
    token_automaton,
    token_files,
    top_products,
    whitening,
)
from runlens.session import new_run_dir
from runlens.sources.tables import read_table


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("group_id").alias("component_id"),
    )


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much of it earlier documents already have, and a digest of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return substrings.without_repeats(docs).select(
        "document.doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model learnt from nine tenths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scores = backoff_model.score_texts(docs, training=~held_out).withColumnRenamed("id", "doc_id")
    return scores.select("doc_id", held_out.alias("held_out"), *[c for c in scores.columns if c != "doc_id"])


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file, by default in the folder that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level BPE tokens and of the text they decode to."""
    docs = read_table(spark, folder, "documents")
    coded = token_automaton.encode_and_decode(docs, tokenizer_file("byte_bpe_50k.json"))
    return coded.select(
        F.col("id").alias("doc_id"),
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def stored_tokens(spark: SparkSession, folder: str, end_id: int = 2) -> DataFrame:
    """Writes all documents as token files and reads back where each document lies."""
    path = new_run_dir(spark, "tokens")
    token_files.write_tokens(read_table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id)
    sums = token_files.checksums(token_files.read_tokens(spark, path))
    return token_files.with_starts(sums, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.col("crc32").alias("ids_crc32")
    )


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents."""
    return licences.licence_notices(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deals all documents into 16 shards of nearly equal size in bytes."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return shards.sharded(docs, F.col("doc_id"), F.col("size")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_vectors(spark: SparkSession, folder: str, k: int = 20, every: int = 20) -> DataFrame:
    """For every 20th vector, the 20 others with the largest inner products."""
    vectors = read_table(spark, folder, "embeddings")
    found = top_products.top_products(vectors, F.col("vec_id") % every == 0, k, scale=64)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every web page, from its text, markup, address and host."""
    docs = read_table(spark, folder, "documents")
    model = languages.TextModel.fit(docs, "text", "lang", "doc_id")
    pages = read_table(spark, folder, "pages")
    html = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&[a-z]+;", " ")
    declared = F.lower(F.regexp_extract("html", r"(?i)<html[^>]*\blang\s*=\s*[\"']?([a-z]+)", 1))
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://(?:[^/@]*@)?([^/:?#]+)", 1))
    return languages.identify_languages(
        pages,
        model,
        id_col="page_id",
        text=html,
        declared=F.nullif(declared, F.lit("")),
        suffix=F.nullif(F.regexp_extract(host, r"\.([a-z]+)$", 1), F.lit("")),
        host=F.nullif(host, F.lit("")),
    ).withColumnRenamed("id", "page_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every place where a document holds a benchmark item."""
    docs, items = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    return contamination.contaminated_spans(docs, items, short_items=True).withColumnRenamed("id", "doc_id")


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How each document's tokens in two vocabularies fit together, and how common these matches are."""
    docs = read_table(spark, folder, "documents")
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    path = new_run_dir(spark, "alignment")
    token_alignment.aligned_tokens(docs, tokenizer_file("byte_bpe_50k.json"), model, digests=True).write.parquet(path)
    stored = spark.read.parquet(path)
    return (
        stored.select("block", "place", F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", F.col("groups").alias("groups_sha256"))
        .join(token_alignment.link_support(stored), ["block", "place"])
        .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    )


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The values of all embeddings on their 32 strongest components, scaled to variance 1."""
    entry = lambda c: F.floor(c.cast("double") * 64) + 1_000_000
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", F.when(whitening.finite(F.col("embedding")), F.transform("embedding", entry)).alias("vector")
    )
    found = whitening.whitened(vectors, "vec_id", "vector")
    deviation = F.aggregate("offsets", F.lit(0).cast("long"), lambda total, o: total + o * o)
    return found.select(
        F.col("id").alias("vec_id"), "n", deviation.alias("deviation"), "explained", "identity_error", F.posexplode("whitened").alias("i", "whitened")
    ).select(
        "vec_id", (F.col("i") + 1).alias("component"), "n", "deviation", "whitened", F.get("explained", F.col("i")).alias("explained"), "identity_error"
    )
