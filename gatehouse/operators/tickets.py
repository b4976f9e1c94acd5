"""The central ticket fact: one anonymised, priced and classified row per ticket.

Plan shape: the newest ticket rows and the first check-ins are both clustered on
``ticket_id``, so their join reuses one shuffle; the result is shuffled once on
``transaction_id`` for the order join.  The four dimensions are small reference
tables; Catalyst broadcasts them when their size statistics are under
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a shuffle join beyond it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.config import DEFAULT_RULES, VenueRules
from gatehouse.functions import pricing
from gatehouse.functions.expressions import email_hash, local_date, safe_div, utc_date
from gatehouse.operators.dedupe import latest_tickets, latest_transactions, one_per_key, stored_scans

# Columns of the analytics fact, in order.
FACT_COLUMNS = (
    "ticket_id", "transaction_id", "barcode", "customer_id", "customer_email_hash",
    "event_id", "root_event_id", "event_name", "event_date",
    "ticket_type_id", "ticket_name", "ticket_category", "category_name", "slot_start_time",
    "sales_channel_id", "partner_name", "partner_type", "channel_group",
    "gross_price", "real_price", "commission_rate", "net_price", "is_complimentary",
    "status", "origin", "purchased_at", "purchase_date",
    "payment_method", "payment_status", "inner_charge_per_ticket", "outer_charge_per_ticket", "tax_rate",
    "was_redeemed", "first_checkin_at", "checkin_date", "checkin_device", "total_scan_count",
    "ingested_at", "cashflow_status", "refunded_at", "refund_date",
)


def per_ticket(charge: str) -> Column:
    """An order's charge spread over its line items; NULL when the charge or the count is NULL or 0."""
    c = F.col(charge)
    return F.when(c != 0, safe_div(c, "ticket_count"))


def first_checkin(raw_scans: DataFrame) -> DataFrame:
    """Per ticket with an approved scan: first check-in, its device and the check-in count.

    Redelivered scans count once (the earliest ingested copy).  Checkouts are
    ignored for the time and the count.  The device is that of the earliest
    check-in that names one; equal times take the smallest device id.
    """
    scans = stored_scans(raw_scans.select(
        "scan_id", "ticket_id", "scan_time", "device_id", "scan_type", "scan_result", "ingested_at"
    ))
    checkin = F.col("scan_type") == "checkin"
    return (
        scans.filter(F.col("scan_result") == "approved")
        .groupBy("ticket_id")
        .agg(
            F.min(F.when(checkin, F.col("scan_time"))).alias("first_checkin_at"),
            F.min(
                F.when(checkin & F.col("device_id").isNotNull(), F.struct("scan_time", "device_id"))
            )["device_id"].alias("checkin_device"),
            F.count_if(checkin).alias("total_scan_count"),
        )
    )


def active_ticket_types(ticket_types: DataFrame) -> DataFrame:
    tt = one_per_key(ticket_types.filter(F.col("is_active")), "ticket_type_id", newest="updated_at")
    return tt.select(
        "ticket_type_id",
        F.col("ticket_name").alias("type_name"),
        F.col("base_price").alias("type_base_price"),
        F.col("ticket_category").alias("type_category"),
    )


def active_partners(partners: DataFrame) -> DataFrame:
    p = one_per_key(partners.filter(F.col("is_active")), "sales_channel_id", newest="created_at")
    return p.select(
        "sales_channel_id",
        F.col("partner_name").alias("partner_name_ref"),
        F.col("partner_type").alias("partner_type_ref"),
        F.col("commission_rate").alias("partner_commission_rate"),
        "net_multiplier_adult",
        "net_multiplier_other",
    )


def root_events(venue_events: DataFrame) -> DataFrame:
    return one_per_key(venue_events, "event_id").select(
        F.col("event_id").alias("root_event_id"), "event_name"
    )


def event_dates(event_docs: DataFrame) -> DataFrame:
    """Event date of each event document: the UTC date of its start."""
    return event_docs.select(
        "event_id", utc_date(F.try_to_timestamp(F.col("start"))).alias("doc_event_date")
    )


# Reducers that tickets without an order are spread over in the order join.
NULL_ORDER_SPREAD = 256


def priced_tickets(
    raw_tickets: DataFrame,
    raw_transactions: DataFrame,
    ticket_types: DataFrame,
    partners: DataFrame,
    rules: VenueRules = DEFAULT_RULES,
    tickets: DataFrame | None = None,
) -> DataFrame:
    """Newest tickets joined to their newest order, active type and active partner.

    Adds the gross/net pricing, partner attribution, channel group and cash state.
    ``tickets`` may carry an already-joined ticket frame (for example with check-ins).
    """
    t = tickets if tickets is not None else latest_tickets(raw_tickets)
    tx = latest_transactions(raw_transactions).select(
        "transaction_id",
        F.col("customer_email").alias("transaction_email"),
        "payment_method",
        "payment_status",
        "inner_charge",
        "outer_charge",
        "ticket_count",
        F.col("tax_rate").alias("transaction_tax_rate"),
        F.col("updated_at").alias("transaction_updated_at"),
    )
    # Tickets without an order never match one, but a NULL key sends them all to
    # one reducer; a salt on those rows only spreads them (order rows carry 0).
    tid = F.col("transaction_id")
    salt = F.when(tid.isNull(), F.pmod(F.xxhash64("ticket_id"), F.lit(NULL_ORDER_SPREAD))).otherwise(F.lit(0))
    joined = (
        t.withColumn("_salt", salt)
        .join(tx.withColumn("_salt", F.lit(0).cast("bigint")), ["transaction_id", "_salt"], "left")
        .drop("_salt")
        .join(active_ticket_types(ticket_types), "ticket_type_id", "left")
        .join(active_partners(partners), "sales_channel_id", "left")
    )
    based = joined.select("*", *pricing.base_columns(rules))
    return based.select(
        "*",
        F.col("_gross").alias("gross_price"),
        F.col("_name").alias("display_name"),
        F.col("_category").alias("ticket_category"),
        pricing.partner_name().alias("partner_name"),
        pricing.partner_type().alias("partner_type"),
        pricing.net_price().alias("net_price"),
        (F.col("_gross") == 0).alias("is_complimentary"),
        pricing.channel_group(rules).alias("channel_group"),
        pricing.cashflow_status().alias("cashflow_status"),
        pricing.refunded_at().alias("refunded_at"),
        F.coalesce(F.col("partner_commission_rate"), F.lit(0.0)).alias("commission_rate"),
    ).drop(*pricing.BASE_COLUMNS)


def price_and_classify_tickets(
    raw_tickets, raw_transactions, ticket_types, partners, rules: VenueRules = DEFAULT_RULES
) -> DataFrame:
    """Pricing and grouping of every current ticket."""
    return priced_tickets(raw_tickets, raw_transactions, ticket_types, partners, rules).select(
        "ticket_id", "gross_price", "net_price", "is_complimentary",
        "partner_name", "partner_type", "channel_group", "cashflow_status",
    )


def enrich_tickets(
    raw_tickets: DataFrame,
    raw_transactions: DataFrame,
    raw_scans: DataFrame,
    ticket_types: DataFrame,
    partners: DataFrame,
    venue_events: DataFrame,
    event_docs: DataFrame,
    rules: VenueRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the analytics fact from raw tickets, orders, scans and the dimensions.

    Customer identity is reduced to a hash of the e-mail (the order's, else the
    ticket's); names and addresses never leave this function.
    """
    # Both sides are clustered on ticket_id: the join needs no further shuffle.
    t = latest_tickets(raw_tickets).join(first_checkin(raw_scans), "ticket_id", "left")
    p = priced_tickets(None, raw_transactions, ticket_types, partners, rules, tickets=t)
    p = p.join(root_events(venue_events), "root_event_id", "left").join(
        event_dates(event_docs), "event_id", "left"
    )
    checkin_date = local_date(F.col("first_checkin_at"), rules.zone)
    return p.select(
        "ticket_id",
        "transaction_id",
        "barcode",
        "customer_id",
        email_hash(F.coalesce(F.col("transaction_email"), F.col("customer_email"))).alias("customer_email_hash"),
        "event_id",
        "root_event_id",
        "event_name",
        F.coalesce(F.col("doc_event_date"), checkin_date).alias("event_date"),
        "ticket_type_id",
        F.col("display_name").alias("ticket_name"),
        "ticket_category",
        "category_name",
        "slot_start_time",
        "sales_channel_id",
        "partner_name",
        "partner_type",
        "channel_group",
        "gross_price",
        "real_price",
        "commission_rate",
        "net_price",
        "is_complimentary",
        "status",
        "origin",
        F.col("created_at").alias("purchased_at"),
        local_date(F.col("created_at"), rules.zone).alias("purchase_date"),
        "payment_method",
        "payment_status",
        per_ticket("inner_charge").alias("inner_charge_per_ticket"),
        per_ticket("outer_charge").alias("outer_charge_per_ticket"),
        F.col("transaction_tax_rate").alias("tax_rate"),
        F.col("first_checkin_at").isNotNull().alias("was_redeemed"),
        "first_checkin_at",
        checkin_date.alias("checkin_date"),
        "checkin_device",
        F.coalesce(F.col("total_scan_count"), F.lit(0)).cast("bigint").alias("total_scan_count"),
        "ingested_at",
        "cashflow_status",
        "refunded_at",
        local_date(F.col("refunded_at"), rules.zone).alias("refund_date"),
    )
