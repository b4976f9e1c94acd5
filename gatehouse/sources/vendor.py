"""Documents of the ticketing vendor, mapped to raw table rows.

``gatehouse.sources.api_pages`` reads the pages into one document per row; the
mappers here then give the raw table columns under one of three null profiles:

* ``catchup``: values pass through as received;
* ``backfill``: missing required text becomes ``''``, numbers 0, flags false
  and currency ``USD`` (keys and timestamps are left alone);
* ``webhook``: as backfill, and keys default to ``''`` too (see
  ``gatehouse.streaming.webhooks`` for the streamed form).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TICKET_DOC = (
    "_id STRING, transactionId STRING, barcode STRING, secret STRING, customerId STRING, name STRING, "
    "firstname STRING, lastname STRING, email STRING, eventId STRING, rootEventId STRING, ticketTypeId STRING, "
    "ticketName STRING, categoryName STRING, categoryRef STRING, realPrice DOUBLE, regularPrice DOUBLE, "
    "currency STRING, status STRING, type STRING, deliveryType STRING, cartItemId STRING, checkoutId STRING, "
    "origin STRING, salesChannelId STRING, underShopId STRING, sellerId STRING, slotId STRING, "
    "slotStartTime STRING, personalized BOOLEAN, claimed BOOLEAN, expired BOOLEAN, createdAt STRING, "
    "updatedAt STRING"
)
# Line items are declared as text: the JSON reader then keeps each array's own
# text, so the count and the stored JSON come from one fixed-schema read.
TRANSACTION_DOC = (
    "_id STRING, sellerId STRING, customerId STRING, eventId STRING, name STRING, prename STRING, "
    "lastname STRING, email STRING, phone STRING, street STRING, city STRING, state STRING, country STRING, "
    "postal STRING, tickets STRING, currency STRING, regularPrice DOUBLE, realPrice DOUBLE, "
    "paymentCharge DOUBLE, innerCharge DOUBLE, outerCharge DOUBLE, paymentMethod STRING, paymentStatus STRING, "
    "status STRING, origin STRING, salesChannelId STRING, underShop STRING, checkoutId STRING, taxRate DOUBLE, "
    "createdAt STRING, updatedAt STRING"
)
SCAN_DOC = (
    "_id STRING, ticketId STRING, time STRING, eventId STRING, barcode STRING, name STRING, ticketTypeId STRING, "
    "ticketName STRING, deviceId STRING, type STRING, scanResult STRING, sellerId STRING, createdAt STRING, "
    "updatedAt STRING"
)

PROFILES = ("catchup", "backfill", "webhook")


def _text(c: str, profile: str, key: bool = False) -> Column:
    v = F.col(c)
    if profile == "catchup" or (key and profile == "backfill"):
        return v
    return F.coalesce(v, F.lit(""))


def _optional(c: str, profile: str) -> Column:
    v = F.col(c)
    return F.when(v != "", v) if profile == "webhook" else v


def _number(c: str, profile: str) -> Column:
    return F.col(c) if profile == "catchup" else F.coalesce(F.col(c), F.lit(0.0))


def _flag(c: str, profile: str) -> Column:
    return F.col(c) if profile == "catchup" else F.coalesce(F.col(c), F.lit(False))


def _instant(c: str, profile: str, now: datetime | None) -> Column:
    ts = F.try_to_timestamp(F.col(c))
    return F.coalesce(ts, F.lit(now)) if profile == "webhook" and now is not None else ts


def normalize_tickets(docs: DataFrame, batch_id: str, ingested_at: datetime, profile: str = "catchup") -> DataFrame:
    """Ticket documents as the 36 raw ticket columns, with load lineage."""
    if profile not in PROFILES:
        raise ValueError(f"profile must be one of {PROFILES}")
    p = profile
    return docs.select(
        _text("_id", p, key=True).alias("ticket_id"),
        _text("transactionId", p, key=True).alias("transaction_id"),
        _text("barcode", p).alias("barcode"),
        _text("secret", p).alias("secret"),
        _optional("customerId", p).alias("customer_id"),
        _text("name", p).alias("customer_name"),
        _optional("firstname", p).alias("customer_firstname"),
        _optional("lastname", p).alias("customer_lastname"),
        _optional("email", p).alias("customer_email"),
        _text("eventId", p).alias("event_id"),
        _optional("rootEventId", p).alias("root_event_id"),
        _text("ticketTypeId", p).alias("ticket_type_id"),
        _text("ticketName", p).alias("ticket_name"),
        _text("categoryName", p).alias("category_name"),
        _optional("categoryRef", p).alias("category_ref"),
        _number("realPrice", p).alias("real_price"),
        _number("regularPrice", p).alias("regular_price"),
        (F.col("currency") if p == "catchup" else F.coalesce(F.col("currency"), F.lit("USD"))).alias("currency"),
        _text("status", p).alias("status"),
        _text("type", p).alias("ticket_type"),
        _text("deliveryType", p).alias("delivery_type"),
        _optional("cartItemId", p).alias("cart_item_id"),
        _optional("checkoutId", p).alias("checkout_id"),
        _text("origin", p).alias("origin"),
        _optional("salesChannelId", p).alias("sales_channel_id"),
        _optional("underShopId", p).alias("undershop_id"),
        _text("sellerId", p).alias("seller_id"),
        _optional("slotId", p).alias("slot_id"),
        _optional("slotStartTime", p).alias("slot_start_time"),
        _flag("personalized", p).alias("personalized"),
        _flag("claimed", p).alias("claimed"),
        _flag("expired", p).alias("expired"),
        _instant("createdAt", p, ingested_at).alias("created_at"),
        _instant("updatedAt", p, ingested_at).alias("updated_at"),
        F.lit(ingested_at).cast("timestamp").alias("ingested_at"),
        F.lit(batch_id).alias("ingestion_batch_id"),
    )


def normalize_transactions(docs: DataFrame, batch_id: str, ingested_at: datetime, profile: str = "catchup") -> DataFrame:
    """Transaction documents as the 34 raw order columns, with load lineage.

    ``ticket_count`` is the number of line items (not their quantities) and
    ``tickets_json`` their text.  Outside the ``catchup`` profile a missing or
    non-array ``tickets`` counts 0 and is stored as ``[]``.
    """
    if profile not in PROFILES:
        raise ValueError(f"profile must be one of {PROFILES}")
    p = profile
    items = F.col("tickets")
    is_array = F.coalesce(F.ltrim(items).startswith("["), F.lit(False))
    if p == "catchup":
        count, text = F.json_array_length(items), items
    else:
        count = F.when(is_array, F.json_array_length(items)).otherwise(F.lit(0))
        text = F.when(is_array, items).otherwise(F.lit("[]"))
    return docs.select(
        _text("_id", p, key=True).alias("transaction_id"),
        _text("sellerId", p).alias("seller_id"),
        _text("customerId", p).alias("customer_id"),
        _text("eventId", p).alias("event_id"),
        _text("name", p).alias("customer_name"),
        _text("prename", p).alias("customer_firstname"),
        _text("lastname", p).alias("customer_lastname"),
        _text("email", p).alias("customer_email"),
        _optional("phone", p).alias("customer_phone"),
        _optional("street", p).alias("customer_street"),
        _optional("city", p).alias("customer_city"),
        _optional("state", p).alias("customer_state"),
        _optional("country", p).alias("customer_country"),
        _optional("postal", p).alias("customer_postal"),
        count.cast("bigint").alias("ticket_count"),
        (F.col("currency") if p == "catchup" else F.coalesce(F.col("currency"), F.lit("USD"))).alias("currency"),
        _number("regularPrice", p).alias("regular_price"),
        _number("realPrice", p).alias("real_price"),
        _number("paymentCharge", p).alias("payment_charge"),
        _number("innerCharge", p).alias("inner_charge"),
        _number("outerCharge", p).alias("outer_charge"),
        _text("paymentMethod", p).alias("payment_method"),
        _text("paymentStatus", p).alias("payment_status"),
        _text("status", p).alias("status"),
        _text("origin", p).alias("origin"),
        _optional("salesChannelId", p).alias("sales_channel_id"),
        _optional("underShop", p).alias("undershop_id"),
        _optional("checkoutId", p).alias("checkout_id"),
        _number("taxRate", p).alias("tax_rate"),
        text.alias("tickets_json"),
        _instant("createdAt", p, ingested_at).alias("created_at"),
        _instant("updatedAt", p, ingested_at).alias("updated_at"),
        F.lit(ingested_at).cast("timestamp").alias("ingested_at"),
        F.lit(batch_id).alias("ingestion_batch_id"),
    )


def normalize_scans(docs: DataFrame, batch_id: str, ingested_at: datetime, profile: str = "catchup") -> DataFrame:
    """Scan documents as the 16 raw scan columns, with load lineage."""
    if profile not in PROFILES:
        raise ValueError(f"profile must be one of {PROFILES}")
    p = profile
    return docs.select(
        _text("_id", p, key=True).alias("scan_id"),
        _text("ticketId", p, key=True).alias("ticket_id"),
        _instant("time", p, ingested_at).alias("scan_time"),
        _text("eventId", p).alias("event_id"),
        _text("barcode", p).alias("barcode"),
        _text("name", p).alias("customer_name"),
        _text("ticketTypeId", p).alias("ticket_type_id"),
        _text("ticketName", p).alias("ticket_name"),
        _optional("deviceId", p).alias("device_id"),
        _text("type", p).alias("scan_type"),
        _text("scanResult", p).alias("scan_result"),
        _text("sellerId", p).alias("seller_id"),
        _instant("createdAt", p, ingested_at).alias("created_at"),
        _instant("updatedAt", p, ingested_at).alias("updated_at"),
        F.lit(ingested_at).cast("timestamp").alias("ingested_at"),
        F.lit(batch_id).alias("ingestion_batch_id"),
    )

