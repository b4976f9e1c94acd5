"""Channel and event-dimension maintenance checks.

New sales channels and root events appear in ticket data before anyone
registers them.  These operators find them over the current tickets, so the
reference tables can be completed and unmapped sales do not vanish from reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unknown_channel_check(latest: DataFrame, partners: DataFrame) -> DataFrame:
    """Channels in current tickets that no partner row covers (active or not).

    The sample is the earliest-created ticket of the channel (ties: smallest id).
    """
    known = partners.select("sales_channel_id").distinct()
    ch = F.col("sales_channel_id")
    first = F.min(F.struct("created_at", "ticket_id", "real_price"))
    return (
        latest.filter(ch.isNotNull() & (ch != ""))
        .join(known, "sales_channel_id", "left_anti")
        .groupBy("sales_channel_id")
        .agg(F.count(F.lit(1)).alias("ticket_count"), first.alias("f"))
        .select(
            "sales_channel_id",
            F.col("f.created_at").alias("first_seen_at"),
            F.col("f.ticket_id").alias("sample_ticket_id"),
            F.col("f.real_price").alias("sample_price"),
            "ticket_count",
            F.lit(False).alias("resolved"),
        )
    )


def register_unknown_channels(registered: DataFrame, found: DataFrame) -> DataFrame:
    """Rows to append to the unknown-channel table: channels it does not hold yet.

    Counts of channels already registered stay as first recorded.
    """
    return found.join(registered.select("sales_channel_id"), "sales_channel_id", "left_anti")


def unresolved_channels(unknown: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` newest unresolved unknown channels (ties: smallest channel id)."""
    return (
        unknown.filter(~F.col("resolved"))
        .orderBy(F.col("first_seen_at").desc_nulls_last(), F.col("sales_channel_id"))
        .limit(k)
        .select("sales_channel_id", "first_seen_at", "ticket_count", "sample_ticket_id")
    )


def register_new_root_events(raw_tickets: DataFrame, venue_events: DataFrame, event_docs: DataFrame) -> DataFrame:
    """Root events that tickets reference, the dimension lacks and a landed document describes."""
    root = F.col("root_event_id")
    referenced = (
        raw_tickets.filter(root.isNotNull() & (root != ""))
        .select(root.alias("event_id"))
        .distinct()
    )
    missing = referenced.join(venue_events.select("event_id"), "event_id", "left_anti")
    docs = event_docs.select(
        "event_id",
        F.col("name").alias("event_name"),
        F.try_to_timestamp(F.col("start")).alias("event_start"),
        F.try_to_timestamp(F.col("end")).alias("event_end"),
    )
    return missing.join(docs, "event_id", "inner").select(
        "event_id", "event_name", "event_start", "event_end",
        F.lit(None).cast("bigint").alias("daily_capacity"), F.lit(True).alias("is_active"),
    )
