"""Newest row per key.

Landed tables repeat keys: loaders re-ingest rows and some rows are exact copies.
Each reader keeps one row per key by an explicit order; the remaining columns, in
column order, break any tie, so the result never depends on partitioning.
Spark plans ``row_number() = 1`` as a window group limit after one shuffle on the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``key``: the first by ``order``, then by all columns descending."""
    keys = [key] if isinstance(key, str) else list(key)
    tie_break = [F.col(c).desc_nulls_last() for c in df.columns if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*order, *tie_break)
    return df.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1).drop("_pick")


def keep_earliest(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``key``: the first by ``order``, then by all columns ascending."""
    keys = [key] if isinstance(key, str) else list(key)
    tie_break = [F.col(c).asc_nulls_first() for c in df.columns if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*order, *tie_break)
    return df.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1).drop("_pick")


def latest_tickets(raw_tickets: DataFrame) -> DataFrame:
    """Newest version of each ticket: greatest ``ingested_at``, then ``updated_at``, then batch."""
    return keep_first(
        raw_tickets,
        "ticket_id",
        [
            F.col("ingested_at").desc_nulls_last(),
            F.col("updated_at").desc_nulls_last(),
            F.col("ingestion_batch_id").desc_nulls_last(),
        ],
    )


def latest_transactions(raw_transactions: DataFrame) -> DataFrame:
    """Newest version of each order: greatest ``updated_at`` (NULL lowest), then ingestion."""
    return keep_first(
        raw_transactions,
        "transaction_id",
        [
            F.col("updated_at").desc_nulls_last(),
            F.col("ingested_at").desc_nulls_last(),
            F.col("ingestion_batch_id").desc_nulls_last(),
        ],
    )


def stored_scans(raw_scans: DataFrame) -> DataFrame:
    """One row per ``scan_id``: the earliest ingested copy, as an insert-if-absent table keeps it."""
    return keep_earliest(raw_scans, "scan_id", [F.col("ingested_at").asc_nulls_last()])


def one_per_key(dim: DataFrame, key: str, newest: str | None = None) -> DataFrame:
    """Collapse a dimension to one row per key so that joins cannot multiply facts.

    Nothing enforces dimension keys; a duplicate would multiply revenue.  The newest
    row by ``newest`` wins, then the greatest in column order.
    """
    order = [F.col(newest).desc_nulls_last()] if newest else []
    return keep_first(dim, key, order)
