"""Legacy history folded into fact-shaped ticket rows, and its union with the fact.

The audit export has one line per action; a ticket is its first ``purchased``
line, with the first ``redeemed`` and ``refunded`` times folded in.  One
aggregate per ticket does the fold, so the export is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.config import DEFAULT_RULES, VenueRules
from gatehouse.functions.expressions import local_date
from gatehouse.operators.tickets import FACT_COLUMNS

LEGACY_PREFIX = "TKT-"


def _alnum(c: Column) -> Column:
    return F.regexp_replace(c, r"[^A-Za-z0-9]", "")


def legacy_channel_group() -> Column:
    who = F.col("by_identity")
    return (
        F.when(who.isin("Kiosk User", "Box Office"), F.lit("Retail / Box Office"))
        .when(who == "Ticketure Web", F.lit("Web Sales"))
        .when(who == "Nliven Partner Sales", F.lit("OTA"))
        .otherwise(F.lit("Other"))
    )


def legacy_partner() -> tuple[Column, Column]:
    who = F.col("by_identity")
    name = (
        F.when(who == "Kiosk User", F.lit("Box Office (Kiosk)"))
        .otherwise(F.coalesce(who, F.lit("Unknown")))
    )
    kind = F.when(who == "Nliven Partner Sales", F.lit("ota")).otherwise(F.lit("direct"))
    return name, kind


def legacy_tickets(parsed: DataFrame, rules: VenueRules = DEFAULT_RULES) -> DataFrame:
    """One fact-shaped row per ticket with a purchase line in the typed export."""
    action = F.col("audit_action")
    purchase = F.struct(
        "line_no", "order_number", "event_name", "ticket_group", "ticket_type", "session_time",
        "identity_email_hash", "by_identity", "payment_gateway", "occurred_on", "before_discounts_price",
        "discount_amount", "revenue", "fee_fixed_inside", "fee_percent_inside", "fee_fixed_outside",
        "fee_percent_outside",
    )
    folded = (
        parsed.filter(F.col("scan_code").isNotNull())
        .groupBy("scan_code")
        .agg(
            F.min(F.when(action == "purchased", purchase)).alias("p"),
            F.min(F.when(action == "redeemed", F.col("occurred_on"))).alias("first_checkin_at"),
            F.count_if(action == "redeemed").alias("scan_count"),
            F.min(F.when(action == "refunded", F.col("occurred_on"))).alias("refunded_at"),
        )
        .filter(F.col("p").isNotNull())
        .select("scan_code", "p.*", "first_checkin_at", "scan_count", "refunded_at")
    )
    gross = F.col("before_discounts_price")
    comp = (gross == 0) | F.col("ticket_type").contains("Comp")
    refunded = F.col("refunded_at").isNotNull()
    name, kind = legacy_partner()
    return folded.select(
        F.concat(F.lit(LEGACY_PREFIX), F.col("scan_code")).alias("ticket_id"),
        F.concat(F.lit(LEGACY_PREFIX), F.col("order_number")).alias("transaction_id"),
        F.col("scan_code").alias("barcode"),
        F.lit(None).cast("string").alias("customer_id"),
        F.col("identity_email_hash").alias("customer_email_hash"),
        F.concat(F.lit(LEGACY_PREFIX + "EVENT-"), _alnum(F.col("event_name"))).alias("event_id"),
        F.lit(None).cast("string").alias("root_event_id"),
        F.lit(None).cast("string").alias("event_name"),
        F.lit(None).cast("date").alias("event_date"),
        F.lit(None).cast("string").alias("ticket_type_id"),
        F.col("ticket_group").alias("ticket_name"),
        F.col("ticket_type").alias("ticket_category"),
        F.col("ticket_type").alias("category_name"),
        F.date_format(F.from_utc_timestamp(F.col("session_time"), rules.zone), "HH:mm").alias("slot_start_time"),
        F.concat(F.lit(LEGACY_PREFIX), _alnum(F.col("by_identity"))).alias("sales_channel_id"),
        name.alias("partner_name"),
        kind.alias("partner_type"),
        legacy_channel_group().alias("channel_group"),
        gross.alias("gross_price"),
        gross.alias("real_price"),
        F.try_divide(F.col("discount_amount"), F.when(gross != 0, gross)).alias("commission_rate"),
        F.col("revenue").alias("net_price"),
        comp.alias("is_complimentary"),
        F.when(refunded, F.lit("refunded")).otherwise(F.lit("valid")).alias("status"),
        F.lit("ticketure").alias("origin"),
        F.col("occurred_on").alias("purchased_at"),
        local_date(F.col("occurred_on"), rules.zone).alias("purchase_date"),
        F.col("payment_gateway").alias("payment_method"),
        F.when(refunded, F.lit("refunded")).otherwise(F.lit("paid")).alias("payment_status"),
        (F.col("fee_fixed_inside") + F.col("fee_percent_inside")).alias("inner_charge_per_ticket"),
        (F.col("fee_fixed_outside") + F.col("fee_percent_outside")).alias("outer_charge_per_ticket"),
        F.lit(None).cast("double").alias("tax_rate"),
        F.col("first_checkin_at").isNotNull().alias("was_redeemed"),
        "first_checkin_at",
        local_date(F.col("first_checkin_at"), rules.zone).alias("checkin_date"),
        F.lit(None).cast("string").alias("checkin_device"),
        F.col("scan_count").cast("bigint").alias("total_scan_count"),
        F.lit(None).cast("timestamp").alias("ingested_at"),
        F.when(refunded, F.lit("refunded")).when(comp, F.lit("complimentary")).otherwise(F.lit("paid")).alias(
            "cashflow_status"
        ),
        "refunded_at",
        local_date(F.col("refunded_at"), rules.zone).alias("refund_date"),
    ).select(*FACT_COLUMNS)


def legacy_history_append(fact: DataFrame, legacy: DataFrame) -> DataFrame:
    """The fact plus legacy rows, by column name; a current row wins on a shared id."""
    extra = legacy.join(fact.select("ticket_id"), "ticket_id", "left_anti")
    return fact.unionByName(extra, allowMissingColumns=True)
