"""Each text operator over the tables of a data folder.

Every function takes the session and the folder and returns one row per
document, or per match, with digests that tell whether two runs agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm import (
    byte_bpe,
    decontamination,
    exact_dedup,
    language,
    line_dedup,
    ngram_join,
    quality,
    secrets,
    source_divergence,
    token_alignment,
    token_counts,
    vector_search,
)
from gatehouse.llm.texts import held_out_rows, tokenizer_file
from gatehouse.session import new_run_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Quality labels of the documents that models may learn from."""
    labels = table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    return labels.where(~held_out_rows(F.col("doc_id")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a third of the ids is held out of the fit."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = quality.fit(docs, training_labels(spark, folder))
    return docs.select("doc_id", held_out_rows(F.col("doc_id")).alias("held_out"), quality.quality_score(docs, model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def bpe_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, as digests of its ids and of the decoded bytes."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers)
    encoded = byte_bpe.encode(table(spark, folder, "documents"), ranks)
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the pattern kinds, their digest, and all spans."""
    found = secrets.scan_secrets(table(spark, folder, "documents"))
    of_patterns = F.filter("spans", lambda s: s.kind.isin(*secrets.PATTERN_KINDS))
    counts = [secrets.count_of(kind).alias(f"n_{kind}") for kind in secrets.PATTERN_KINDS]
    return found.select("doc_id", *counts, F.sha2(secrets.listed(of_patterns), 256).alias("base_sha256"), secrets.listed(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of the ids is held out of the fit."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = held_out_rows(F.col("doc_id"))
    model = language.fit(docs.where(~held_out))
    return language.predict_language(docs, model).select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score")


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document each one is a copy of, from a new digest index over all of them."""
    found = exact_dedup.deduplicate(table(spark, folder, "documents"), new_run_dir(spark, "digest-index"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Families of documents that share 85 % of their four-word n-grams, directly or over others."""
    return ngram_join.join_ngrams(table(spark, folder, "documents"), words=4, percent=85)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or with few edits."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document, freed of lines that match a line of an earlier document or further up."""
    return line_dedup.remove_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors by inner product of every fiftieth vector, among all others."""
    vectors = table(spark, folder, "embeddings").select("vec_id", "embedding")
    return vector_search.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def aligned_tokenizers(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's tokens by a byte-level and a sentence-piece vocabulary, aligned."""
    files = (tokenizer_file(name, tokenizers) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return token_alignment.alignment_strength(table(spark, folder, "documents"), *files)


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ in their terms, and the terms that mark each source."""
    return source_divergence.divergence(table(spark, folder, "documents"))
