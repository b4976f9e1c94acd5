"""From raw documents to token ids: the stages that prepare a training corpus.

``run`` applies the stages in order.  Each reads all that the one before it kept,
as Parquet; all but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm import byte_bpe, decontamination, line_dedup, ngram_join, quality
from gatehouse.llm.queries import table, training_labels
from gatehouse.llm.texts import few, stored, tokenizer_file


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    model = quality.fit(docs, training_labels(spark, folder))
    return docs.where(quality.quality_score(docs, model) >= 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that match an earlier line; those left without a word go."""
    cleaned = line_dedup.remove_repeated_lines(docs)
    return cleaned.where(F.col("text").rlike(r"\S")).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each family of near copies."""
    families = stored(ngram_join.join_ngrams(docs), "families")
    copies = families.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(few(copies), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return docs.where(F.size(decontamination.benchmark_matches(table(spark, folder, "benchmark"))) == 0)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, packed as training shards hold them."""
    encoded = byte_bpe.encode(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE encoding", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The encoded corpus of the documents in a data folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-").lower())
    return docs
