"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest.  New documents are reduced
to one row per digest, joined to the index by a sort-merge anti-join that leaves
the index where it lies, and only digests not seen before are appended.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.texts import BLANKS, stored, text_or_empty

BUCKETS = 32


def digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the SHA-256 of its text, in which every run of blanks counts as one space."""
    return docs.select("doc_id", F.unhex(F.sha2(F.regexp_replace(text_or_empty(), BLANKS, " "), 256)).alias("digest"))


def open_index(spark: SparkSession, path: str, id_type: str = "bigint", buckets: int = BUCKETS) -> str:
    """Name of the index table over the files at ``path``, which may not exist yet.

    The files outlive the session; a later one opens them with the same number
    of buckets and goes on.
    """
    name = f"digest_index_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id {id_type}, copies BIGINT) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    return name


def deduplicate(docs: DataFrame, path: str, buckets: int = BUCKETS) -> DataFrame:
    """Adds the texts of ``docs`` to the index at ``path`` and tells which documents stay.

    Returns one row for each row of ``docs``: ``doc_id``, ``digest``,
    ``keep_id``, ``group_size`` (rows with this text when it was first added)
    and ``kept``.  Of equal texts in one call the smallest ``doc_id`` stays; a
    text that is in the index already keeps the document it came with.  Null
    counts as the empty text, and all empty texts are copies of each other.  A
    call that is repeated changes nothing.  Other columns are ignored.
    """
    spark = docs.sparkSession
    known = stored(digests(docs), "digests")
    index = open_index(spark, path, dict(known.dtypes)["doc_id"], buckets)
    groups = known.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("copies"))
    fresh = groups.join(spark.table(index).hint("merge"), "digest", "left_anti")
    fresh.repartition(buckets, "digest").sortWithinPartitions("digest").write.insertInto(index)
    spark.catalog.refreshTable(index)
    # Read as plain files both sides are shuffled, so a text with very many copies is split over several tasks.
    entries = spark.read.schema(spark.table(index).schema).parquet(path)
    return known.join(entries, "digest").select(
        "doc_id", "digest", "keep_id", F.col("copies").alias("group_size"), (F.col("doc_id") == F.col("keep_id")).alias("kept")
    )
