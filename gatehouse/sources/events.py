"""Reference dimensions derived from landed event documents.

An event document is a root event or a dated child (``parent_id`` set); each
offers ticket types as an array of structs.  "First seen" orders documents by
``fetched_at`` then ``event_id`` and elements by array position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.categories import seed_category
from gatehouse.functions.expressions import utc_date
from gatehouse.operators.audits import offered_ticket_types


def ticket_type_sync(event_docs: DataFrame) -> DataFrame:
    """The ticket-type dimension: one row per offered id, from its first-seen element."""
    first = F.min(F.struct("fetched_at", "event_id", "pos", "name", "price", "taxRate", "active"))
    return (
        offered_ticket_types(event_docs)
        .filter(F.col("_id").isNotNull())
        .groupBy(F.col("_id").alias("ticket_type_id"))
        .agg(first.alias("f"), F.count(F.lit(1)).alias("occurrences"))
        .select(
            "ticket_type_id",
            F.col("f.name").alias("ticket_name"),
            F.col("f.price").alias("base_price"),
            seed_category(F.col("f.name")).alias("ticket_category"),
            F.coalesce(F.col("f.taxRate"), F.lit(0.0)).alias("tax_rate"),
            F.coalesce(F.col("f.active"), F.lit(True)).alias("is_active"),
            "occurrences",
        )
    )


def event_dimension_sync(event_docs: DataFrame) -> DataFrame:
    """The event-date dimension: each document's id, name, UTC start date and parent."""
    return event_docs.select(
        "event_id",
        F.col("name").alias("event_name"),
        utc_date(F.try_to_timestamp(F.col("start"))).alias("event_date"),
        F.col("start").alias("event_start"),
        F.col("end").alias("event_end"),
        "parent_id",
    )


def event_counts(event_docs: DataFrame) -> DataFrame:
    """Roots (no parent) and dated children among the documents."""
    return event_docs.agg(
        F.count_if(F.col("parent_id").isNull()).alias("root_count"),
        F.count_if(F.col("parent_id").isNotNull()).alias("child_count"),
    )
