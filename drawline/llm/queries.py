"""The corpus jobs over one folder of tables: each reads whole tables and returns one row per document."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drawline.llm import (
    centroids,
    decontamination,
    language,
    line_dedup,
    mixture,
    near_duplicates,
    order_minhash,
    packing,
    personal_data,
    secret_scan,
    shards,
    token_files,
    whitening,
)
from drawline.llm.vectors import finite, in_steps
from drawline.session import scratch_path

HOLD_OUT = 2  # documents whose crc32(doc_id) leaves this remainder by 4 teach the language network nothing


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def _count(spans: str, kind: str) -> Column:
    """The number of spans of a kind, named after it."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of each document in eight shuffled shards that differ by one document at most."""
    placed = shards.shuffle_into_shards(documents(spark, sf_dir), shards=8)
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 5, 2, 1 and hold 150% of all words."""
    mix = mixture.mixture(documents(spark, sf_dir), weights=(5, 2, 1), share=1.5, most=2.0)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def jaccard_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near duplicates of each document: four-word shingles, a Jaccard similarity of 0.85 or more."""
    found = near_duplicates.near_duplicates(documents(spark, sf_dir), shingle=4, similarity=0.85)
    return found.select("doc_id", "n_shingles", "component_id")


def edit_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order MinHash fingerprints of each document and of an edited version, and how alike they are."""
    return order_minhash.fingerprints_with_edits(documents(spark, sf_dir))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of each document, learnt from those that are not held out."""
    docs = documents(spark, sf_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == HOLD_OUT, F.lit(False))
    net = language.fit(docs.where(~held_out))
    return language.identify(docs.select("doc_id", "text"), net).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The words of each document that lie in ten-word passages of benchmark items."""
    hits = decontamination.benchmark_hits(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The secrets of each document: those of known patterns, and strings that a primed compressor finds new."""
    found = secret_scan.find_secrets(documents(spark, sf_dir))
    known = F.filter("secrets", lambda s: s["kind"] != secret_scan.NOVEL)
    counts = [_count("secrets", kind) for kind in secret_scan.KINDS if kind != secret_scan.NOVEL]
    joined = secret_scan.joined_spans
    return found.select("doc_id", *counts, F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def _tokenizer(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_ids(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Each document's place and checksum in binary token files, written and read back.

    ``tokenizer`` is the path of a tokenizer file, by default byte_bpe_50k.json in the folder TOKENIZER_DIR.
    """
    folder = scratch_path(spark, "tokens")
    return token_files.read_tokens(token_files.write_tokens(documents(spark, sf_dir), folder, _tokenizer(tokenizer), end=0), folder)


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each document loses when lines found in three documents or more stay in one only."""
    left = line_dedup.without_repeated_lines(documents(spark, sf_dir), min_chars=20, min_docs=3)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def personal_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The personal data of each document."""
    found = personal_data.find_personal_data(documents(spark, sf_dir))
    base = [k.name for k in personal_data.KINDS if k.fixed]
    counts = [_count("found", kind) for kind in base]
    joined = secret_scan.joined_spans
    known = F.filter("found", lambda s: s["kind"].isin(base))
    return found.select("doc_id", *counts, F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sixteen whitened coordinates of each embedding, with how well they are whitened and what they explain."""
    whole = F.when(finite("embedding"), in_steps("embedding", steps=64, shift=1_000_000))
    table = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", whole.alias("steps"))
    found = whitening.whiten(table, "steps", components=16)
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("_i", "_c")
    return found.select("row.vec_id", "n", "deviation", "identity_error", each).select(
        "vec_id",
        (F.col("_i") + 1).alias("component"),
        "n",
        "deviation",
        "_c.whitened",
        "_c.explained",
        "identity_error",
    )


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster of each embedding of 64 dimensions after three rounds from sixteen centroids."""
    dims = 64
    usable = F.coalesce((F.size("embedding") == dims) & finite("embedding"), F.lit(False))
    # With numbers up to 2**27, four times a squared distance over 64 dimensions fits 64 bits.
    steps = F.when(usable, in_steps("embedding", steps=64, most=1 << 27))
    table = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", steps.alias("steps"))
    found = centroids.cluster(table, "steps", "vec_id", k=16, rounds=3, seed=1)
    numbers = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", F.sha2(numbers, 256).alias("centroid_sha256")
    )


def packed_sequences(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The place of each document's token ids in sequences of 2,048; ``tokenizer`` as in ``token_ids``."""
    return packing.pack_documents(documents(spark, sf_dir), _tokenizer(tokenizer), capacity=2048)
