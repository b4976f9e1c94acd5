"""The venue's ordered pricing and classification rules as Column expressions.

Each rule list is a ``when`` chain: the first match wins and a NULL condition
never matches.  Inputs are columns of a ticket joined to its active ticket type
(``type_*``), its active partner (``partner_*_ref``) and its latest transaction.
The shared inputs (gross, name, category, repriced, own channel) are computed
once by ``base_columns``; the rules read them by name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatehouse.config import VenueRules


def gross(c=F.col) -> Column:
    """Base price of the active ticket type, else the price paid."""
    return F.coalesce(c("type_base_price"), c("real_price"))


def display_name(c=F.col) -> Column:
    return F.coalesce(c("type_name"), c("ticket_name"))


def category(c=F.col) -> Column:
    return F.coalesce(c("type_category"), F.lit("other"))


def repriced(rules: VenueRules, c=F.col) -> Column:
    """A shop sale whose price moved away from the base price."""
    return (
        c("undershop_id").isNotNull()
        & c("type_base_price").isNotNull()
        & (c("real_price") > 0)
        & (F.abs(c("real_price") - c("type_base_price")) > rules.price_tolerance)
    )


def own_channel(rules: VenueRules, c=F.col) -> Column:
    return c("sales_channel_id").isin(*rules.own_channels)


def base_columns(rules: VenueRules) -> list[Column]:
    """Shared inputs of the rules, computed once per row: gross, name, category, flags."""
    return [
        gross().alias("_gross"),
        display_name().alias("_name"),
        category().alias("_category"),
        repriced(rules).alias("_repriced"),
        own_channel(rules).alias("_own"),
    ]


BASE_COLUMNS = ("_gross", "_name", "_category", "_repriced", "_own")


def partner_name() -> Column:
    return F.when(F.col("partner_name_ref").isNotNull(), F.col("partner_name_ref")).when(
        F.col("_own") & F.col("_repriced"), F.lit("Unattributed Partner")
    )


def partner_type() -> Column:
    return (
        F.when(F.col("partner_type_ref").isNotNull(), F.col("partner_type_ref"))
        .when(F.col("_own") & F.col("_repriced"), F.lit("unattributed"))
        .otherwise(F.lit("unknown"))
    )


def net_price() -> Column:
    """Net after commission: the partner's multiplier, the shop price, or gross."""
    g = F.col("_gross")
    has_partner = F.col("partner_name_ref").isNotNull()
    return (
        F.when(g == 0, F.lit(0.0))
        .when(has_partner & (F.col("_category") == "adult"), g * F.coalesce(F.col("net_multiplier_adult"), F.lit(1.0)))
        .when(has_partner, g * F.coalesce(F.col("net_multiplier_other"), F.lit(1.0)))
        .when(F.col("_own") & F.col("_repriced"), F.col("real_price"))
        .otherwise(g)
    )


def channel_group(rules: VenueRules) -> Column:
    """Nine business groups, first match wins."""
    name = F.lower(F.col("_name"))
    channel = F.col("sales_channel_id")
    return (
        F.when(F.col("_gross") == 0, F.lit("Comp"))
        .when(channel.isin(*rules.box_office_channels), F.lit("Retail / Box Office"))
        .when(F.col("partner_type_ref") == "ota", F.lit("OTA"))
        .when(name.contains("pass"), F.lit("Passes"))
        .when(name.contains("voucher") | name.contains("gift"), F.lit("Vouchers"))
        .when(channel == rules.group_channel, F.lit("Groups"))
        .when((channel == rules.web_channel) & F.col("_repriced"), F.lit("Unattributed Partner"))
        .when(channel == rules.web_channel, F.lit("Web Sales"))
        .otherwise(F.lit("Other"))
    )


REFUND_STATES = ("REFUND", "POS-CANCELED")


def cashflow_status() -> Column:
    """Where the money is: six cash states from the order's payment status."""
    ps = F.col("payment_status")
    return (
        F.when(ps.isin(*REFUND_STATES), F.lit("refund"))
        .when(ps == "DISPUTE", F.lit("dispute"))
        .when(ps == "AWAITING", F.lit("pending"))
        .when(ps.isNull() & (F.col("_gross") == 0), F.lit("comp"))
        .when(ps == "EXTERNAL", F.lit("partner_settlement"))
        .otherwise(F.lit("collected"))
    )


def refunded_at() -> Column:
    return F.when(F.col("payment_status").isin(*REFUND_STATES), F.col("transaction_updated_at"))
