"""Jobs of (spark, data_dir) that apply each training-data operator to a whole table."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.centroids import cluster_vectors
from trendlens.llm.decontaminate import find_overlaps
from trendlens.llm.language import held_out, label_languages, train
from trendlens.llm.line_dedup import drop_shared_lines
from trendlens.llm.mixing import mix_sources
from trendlens.llm.personal_data import find_personal_data, span_list
from trendlens.llm.piece_counts import count_pieces
from trendlens.llm.repetition import judge_quality
from trendlens.llm.search import search
from trendlens.llm.sharding import assign_shards
from trendlens.llm.shingle_join import near_duplicates
from trendlens.llm.token_store import read_tokens, write_tokens
from trendlens.session import new_run_dir

SHARDS = [f"shard-{i:03d}" for i in range(256)]
END_ID = 2


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_file() -> str:
    """The word-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def stored_tokens(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write the ids of ``docs`` to a new token store and describe each document from what is read back."""
    path = new_run_dir(spark, "tokens")
    write_tokens(docs, path, tokenizer_file(), END_ID)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's ids lie in the token store, with a checksum of them."""
    return stored_tokens(spark, documents(spark, data_dir))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    docs = documents(spark, data_dir).select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of each document, learned from those that are not held out."""
    docs = documents(spark, data_dir)
    model = train(docs.where(~held_out()))
    return label_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans")


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates(documents(spark, data_dir))


def document_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, one row per document and item."""
    return find_overlaps(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of each document."""
    return assign_shards(documents(spark, data_dir).select("doc_id"), SHARDS).select("doc_id", "slot", "shard")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of word pieces of each document."""
    return count_pieces(documents(spark, data_dir), tokenizer_file())


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts of each document and a digest of its text without the lines that many documents share."""
    kept = drop_shared_lines(documents(spark, data_dir))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdicts of the quality rules for each document."""
    return judge_quality(documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "longest_repeat", "n_long_repeat_words")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much personal data each document holds, and where."""
    found = find_personal_data(documents(spark, data_dir))
    counts = [F.expr(f"cast(size(filter(spans, s -> s.plain AND s.kind = '{k}')) AS long)").alias(f"n_{k}") for k in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(F.expr(span_list("filter(spans, s -> s.plain)")), 256).alias("base_sha256"),
                        F.expr(span_list("spans")).alias("spans"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that come closest to each benchmark item."""
    return search(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of each embedding vector, with the spread of its cluster and of all."""
    found = cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    spread = {row["cluster"]: row["inertia"] for row in found.vectors.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in found.centroids]
    about = spark.createDataFrame([(c, n, sum(spread.values()), digests[c]) for c, n in spread.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.vectors.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
