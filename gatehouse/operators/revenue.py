"""Daily sales, attendance and revenue summaries built from the ticket fact.

Three date axes exist and are kept apart: purchase date (sales), check-in date
(attendance) and event date (the day a ticket is for).  Paid means
``is_complimentary`` is false and comp means true; a NULL flag is neither.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.config import DEFAULT_RULES, VenueRules
from gatehouse.functions.expressions import money, money_sum0, safe_div, paid, comp, redeemed
from gatehouse.session import computed_once


#: Fees per ticket are shares of an order's fee, often without an end; six digits would lose a part of each.
FEE = "decimal(28,12)"

REVENUE_KEYS = ("purchase_date", "sales_channel_id", "partner_name", "partner_type", "channel_group")
SUMMARY_COLUMNS = REVENUE_KEYS + (
    "transaction_id", "is_complimentary", "gross_price", "net_price", "inner_charge_per_ticket",
    "outer_charge_per_ticket", "was_redeemed", "checkin_date", "event_date",
)


def _paid_sum(c: str):
    return F.coalesce(F.sum(money(F.when(paid(), F.col(c)))), F.lit(0).cast("decimal(38,6)"))


def daily_revenue_summary(fact: DataFrame) -> DataFrame:
    """13 sales, fee and redemption measures per purchase day and channel.

    Refunded and invalid tickets count: the summary has no status filter.
    Both distinct order counts come from one fold per (channel day, order):
    the second aggregate counts orders as rows, so Spark needs no expansion per
    distinct measure, and every sum is a sum of exact partial sums.
    """
    tid = F.col("transaction_id")
    per_order = fact.groupBy(*REVENUE_KEYS, "transaction_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(paid()).alias("paid_n"),
        F.sum(money(F.when(paid(), F.col("gross_price")))).alias("g"),
        F.sum(money(F.when(paid(), F.col("net_price")))).alias("nt"),
        F.sum(F.coalesce(F.col("inner_charge_per_ticket"), F.lit(0.0)).cast(FEE)).alias("inner"),
        F.sum(F.coalesce(F.col("outer_charge_per_ticket"), F.lit(0.0)).cast(FEE)).alias("outer"),
        F.count_if(paid() & redeemed()).alias("paid_red"),
        F.count_if(comp()).alias("comp_n"),
        F.count_if(comp() & redeemed()).alias("comp_red"),
    )
    paid_n = F.sum("paid_n")
    paid_red = F.sum("paid_red")
    zero = F.lit(0).cast("decimal(38,6)")
    gross = F.coalesce(F.sum("g"), zero)
    net = F.coalesce(F.sum("nt"), zero)
    return per_order.groupBy(*REVENUE_KEYS).agg(
        F.sum("n").alias("tickets_sold"),
        F.count(tid).alias("orders"),
        gross.cast("double").alias("gross_revenue"),
        net.cast("double").alias("net_revenue"),
        (gross - net).cast("double").alias("commission_amount"),
        F.coalesce(F.sum("inner").cast("double"), F.lit(0.0)).alias("inner_fees"),
        F.coalesce(F.sum("outer").cast("double"), F.lit(0.0)).alias("outer_fees"),
        safe_div(gross, paid_n).alias("avg_ticket_price"),
        paid_red.alias("tickets_redeemed"),
        F.count_if(tid.isNotNull() & (F.col("paid_red") > 0)).alias("unique_transactions_redeemed"),
        safe_div(paid_red, paid_n).alias("redemption_rate"),
        F.sum("comp_n").alias("comp_tickets_sold"),
        F.sum("comp_red").alias("comp_tickets_redeemed"),
    )


def daily_capacity_summary(fact: DataFrame) -> DataFrame:
    """Check-ins per visit day: totals, paid and comp, by partner type, redeemed revenue."""
    pt = F.col("partner_type")
    return (
        fact.filter(redeemed())
        .groupBy("checkin_date")
        .agg(
            F.count(F.lit(1)).alias("total_checkins"),
            F.count_if(paid()).alias("paid_checkins"),
            F.count_if(comp()).alias("comp_checkins"),
            F.count_if(pt == "direct").alias("direct_checkins"),
            F.count_if(pt == "hotel").alias("hotel_checkins"),
            F.count_if(pt == "ota").alias("ota_checkins"),
            F.count_if(pt == "group").alias("group_checkins"),
            _paid_sum("gross_price").cast("double").alias("gross_redeemed"),
            _paid_sum("net_price").cast("double").alias("net_redeemed"),
        )
    )


def revenue_by_channel(fact: DataFrame, start: date, end: date) -> DataFrame:
    """Paid-ticket revenue per partner and channel for an inclusive purchase-date range."""
    gross = F.sum(money("gross_price"))
    net = F.sum(money("net_price"))
    tickets = F.count(F.lit(1))
    return (
        fact.filter(paid() & F.col("purchase_date").between(F.lit(start), F.lit(end)))
        .groupBy("partner_name", "partner_type", "sales_channel_id")
        .agg(
            tickets.alias("tickets"),
            F.count_distinct("transaction_id").alias("orders"),
            gross.cast("double").alias("gross"),
            net.cast("double").alias("net"),
            (gross - net).cast("double").alias("commission"),
            safe_div(net, tickets).alias("net_per_ticket"),
            safe_div(net, gross).alias("net_share_of_gross"),
        )
        .orderBy(F.col("net").desc_nulls_last())
    )


def event_date_redemption(fact: DataFrame) -> DataFrame:
    """Per event date: tickets, paid tickets, redeemed paid tickets and their rate."""
    return (
        fact.filter(F.col("event_date").isNotNull())
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("event_tickets"),
            F.count_if(paid()).alias("event_paid"),
            F.count_if(paid() & redeemed()).alias("event_redeemed"),
        )
        .withColumn("event_redemption_rate", safe_div("event_redeemed", "event_paid"))
    )


def activity_dates(fact: DataFrame, budgets: DataFrame) -> DataFrame:
    """Every day with a sale, a check-in or a budget (event dates are not activity)."""
    fact_days = fact.select(F.explode(F.array("purchase_date", "checkin_date")).alias("activity_date"))
    return (
        fact_days.unionByName(budgets.select(F.col("budget_date").alias("activity_date")))
        .filter(F.col("activity_date").isNotNull())
        .distinct()
    )


def redemption_vs_sales(fact: DataFrame, start: date, end: date) -> DataFrame:
    """Every calendar day of a range with sales and check-ins, zero-filled.

    Sales and check-ins come from one pass: each fact row contributes its
    purchase day and its check-in day.
    """
    spark = fact.sparkSession
    days = spark.range(1).select(
        F.explode(
            F.when(F.lit(start) <= F.lit(end), F.sequence(F.lit(start), F.lit(end))).otherwise(
                F.array().cast("array<date>")
            )
        ).alias("day")
    )
    events = fact.select(
        F.explode(
            F.array(
                F.struct(F.col("purchase_date").alias("day"), F.lit(True).alias("sale"), "gross_price", "net_price"),
                F.struct(F.col("checkin_date").alias("day"), F.lit(False).alias("sale"), "gross_price", "net_price"),
            )
        ).alias("e")
    ).select("e.*")
    in_range = events.filter(F.col("day").between(F.lit(start), F.lit(end)))
    sale = F.col("sale")
    per_day = in_range.groupBy("day").agg(
        F.count_if(sale).alias("tickets_sold"),
        F.sum(money(F.when(sale, F.col("gross_price")))).cast("double").alias("gross_sold"),
        F.sum(money(F.when(sale, F.col("net_price")))).cast("double").alias("net_sold"),
        F.count_if(~sale).alias("tickets_redeemed"),
    )
    out = days.join(per_day, "day", "left").select(
        "day",
        F.coalesce("tickets_sold", F.lit(0)).cast("bigint").alias("tickets_sold"),
        F.coalesce("gross_sold", F.lit(0.0)).alias("gross_sold"),
        F.coalesce("net_sold", F.lit(0.0)).alias("net_sold"),
        F.coalesce("tickets_redeemed", F.lit(0)).cast("bigint").alias("tickets_redeemed"),
    )
    return out.withColumn("surplus", F.col("tickets_redeemed") - F.col("tickets_sold"))


def daily_combined_summary(fact: DataFrame, budgets: DataFrame) -> DataFrame:
    """Sales, check-ins, budgets and event-day redemption side by side per activity day.

    ``orders`` adds the per-group distinct counts of the revenue summary, so an
    order spread over two channel groups counts twice, as the daily report does.
    The fact's summary columns are computed once for the four branches.
    """
    fact = computed_once(fact.select(*SUMMARY_COLUMNS))
    sales = (
        daily_revenue_summary(fact)
        .groupBy(F.col("purchase_date").alias("activity_date"))
        .agg(
            F.sum("tickets_sold").alias("tickets_sold"),
            F.sum("orders").alias("orders"),
            F.sum(money("gross_revenue")).cast("double").alias("gross_revenue"),
            F.sum(money("net_revenue")).cast("double").alias("net_revenue"),
        )
    )
    capacity = daily_capacity_summary(fact).select(
        F.col("checkin_date").alias("activity_date"), "total_checkins", "paid_checkins", "comp_checkins"
    )
    budget = budgets.select(
        F.col("budget_date").alias("activity_date"),
        "budgeted_tickets_sold",
        "budgeted_redemptions",
        "budgeted_net_revenue",
    )
    events = event_date_redemption(fact).withColumnRenamed("event_date", "activity_date")
    return (
        activity_dates(fact, budgets)
        .join(sales, "activity_date", "left")
        .join(capacity, "activity_date", "left")
        .join(budget, "activity_date", "left")
        .join(events, "activity_date", "left")
    )


def yoy_weekly_comparison(combined: DataFrame) -> DataFrame:
    """Combined summary keyed by ISO year, ISO week and weekday (Sunday = 1)."""
    d = F.col("activity_date")
    weekday = F.dayofweek(d)
    iso_week = F.weekofyear(d)
    return combined.select(
        "activity_date",
        F.extract(F.lit("YEAROFWEEK"), d).cast("int").alias("iso_year"),
        iso_week.cast("int").alias("iso_week"),
        weekday.cast("int").alias("weekday"),
        F.date_format(d, "EEEE").alias("day_name"),
        (iso_week * 10 + weekday).cast("int").alias("sort_key"),
        "tickets_sold",
        "orders",
        "gross_revenue",
        "net_revenue",
        "total_checkins",
        "budgeted_tickets_sold",
        "budgeted_redemptions",
        "budgeted_net_revenue",
        "event_tickets",
        "event_paid",
        "event_redeemed",
        "event_redemption_rate",
    )


def scanner_issues(fact: DataFrame, as_of: date, rules: VenueRules = DEFAULT_RULES) -> DataFrame:
    """Tickets checked in more than the threshold, first check-in within the look-back."""
    return (
        fact.filter(
            (F.col("total_scan_count") > rules.scan_alert_threshold)
            & (F.col("checkin_date") >= F.date_sub(F.lit(as_of), rules.scan_lookback_days))
        )
        .select(
            "ticket_id", "transaction_id", "ticket_name", "sales_channel_id",
            "first_checkin_at", "checkin_device", "total_scan_count", "purchase_date",
        )
        .orderBy(F.col("total_scan_count").desc(), "ticket_id")
    )


def share_of_total(fact: DataFrame) -> DataFrame:
    """Each channel group's share of all net revenue.

    Rows are aggregated per group first; the total is a window over the few
    aggregated rows, so no unbounded data meets in one task.
    """
    groups = fact.groupBy("channel_group").agg(F.sum(money("net_price")).cast("double").alias("net"))
    total = F.sum("net").over(Window.partitionBy())
    return groups.select(
        "channel_group",
        "net",
        F.when(total > 0, F.col("net") * 100.0 / total).otherwise(F.lit(0.0)).alias("pct_of_total"),
    )


def capacity_utilisation(fact: DataFrame, venue_events: DataFrame) -> DataFrame:
    """Check-ins per root event and day against the event's daily capacity."""
    from gatehouse.operators.dedupe import one_per_key

    capacity = one_per_key(venue_events, "event_id").select(
        F.col("event_id").alias("root_event_id"), F.col("daily_capacity").alias("capacity")
    )
    per_day = fact.filter(redeemed()).groupBy("root_event_id", "checkin_date").agg(F.count(F.lit(1)).alias("checkins"))
    return per_day.join(capacity, "root_event_id", "left").select(
        "root_event_id", "checkin_date", "checkins", "capacity", safe_div("checkins", "capacity").alias("utilisation")
    )


def visit_lag_histogram(fact: DataFrame) -> DataFrame:
    """Redeemed tickets by days from purchase to visit, with their share."""
    lags = fact.filter(redeemed()).groupBy(
        F.datediff("checkin_date", "purchase_date").cast("int").alias("lag_days")
    ).agg(F.count(F.lit(1)).alias("tickets"))
    total = F.sum("tickets").over(Window.partitionBy())
    return lags.select("lag_days", "tickets", (F.col("tickets") / total).alias("share"))


def partner_margins(fact: DataFrame) -> DataFrame:
    """Per partner: paid gross, net, commission kept and margin (net / gross)."""
    gross = F.sum(money("gross_price"))
    net = F.sum(money("net_price"))
    return (
        fact.filter(paid())
        .groupBy("partner_name", "partner_type")
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            gross.cast("double").alias("gross"),
            net.cast("double").alias("net"),
            (gross - net).cast("double").alias("commission"),
            safe_div(net, gross).alias("margin"),
        )
    )


def customer_repeat_visits(fact: DataFrame) -> DataFrame:
    """Orders, tickets and visit days per anonymised customer.

    A walk-in account can hold a large share of all tickets; the aggregate is
    combined map-side, so that customer never gathers its rows in one task.
    """
    return (
        fact.filter(F.col("customer_email_hash").isNotNull())
        .groupBy("customer_email_hash")
        .agg(
            F.count_distinct("transaction_id").alias("orders"),
            F.count(F.lit(1)).alias("tickets"),
            F.count_distinct("checkin_date").alias("visit_days"),
            F.min("purchase_date").alias("first_purchase"),
            F.max("purchase_date").alias("last_purchase"),
        )
    )


def trailing_7day_averages(combined: DataFrame) -> DataFrame:
    """Trailing seven-calendar-day means of tickets, net revenue and check-ins.

    Missing days and NULLs count as 0, so each mean divides by 7.  Each day's
    values are spread to the seven days they belong to and summed there, which
    needs one shuffle on the date and no ordered window over all days.
    """
    base = combined.select(
        "activity_date",
        F.coalesce(F.col("tickets_sold"), F.lit(0)).alias("t"),
        F.coalesce(money("net_revenue"), F.lit(0).cast("decimal(28,6)")).alias("n"),
        F.coalesce(F.col("total_checkins"), F.lit(0)).alias("c"),
    )
    spread = base.select(
        F.explode(F.sequence(F.col("activity_date"), F.date_add(F.col("activity_date"), 6))).alias("day"),
        "t", "n", "c",
    )
    sums = spread.groupBy("day").agg(F.sum("t").alias("t"), F.sum("n").alias("n"), F.sum("c").alias("c"))
    return base.select("activity_date").join(
        sums.withColumnRenamed("day", "activity_date"), "activity_date", "left"
    ).select(
        "activity_date",
        (F.col("t") / 7.0).alias("tickets_7d_avg"),
        (F.col("n").cast("double") / 7.0).alias("net_7d_avg"),
        (F.col("c") / 7.0).alias("checkins_7d_avg"),
    )


def refund_activity(fact: DataFrame) -> DataFrame:
    """Refunds per refund day, channel group and partner: tickets, orders and the money given back.

    Refunded tickets still count as sales on their purchase day; this view puts
    the refunds on the day they happened.
    """
    return (
        fact.filter(F.col("refunded_at").isNotNull())
        .groupBy("refund_date", "channel_group", "partner_name")
        .agg(
            F.count(F.lit(1)).alias("refunded_tickets"),
            F.count_distinct("transaction_id").alias("refunded_orders"),
            F.sum(money("gross_price")).cast("double").alias("gross_refunded"),
            F.sum(money("net_price")).cast("double").alias("net_refunded"),
        )
    )


def cashflow_by_partner(fact: DataFrame) -> DataFrame:
    """Per purchase month, partner and cash state: tickets, orders and the money collected, awaited or given back.

    Complimentary tickets count, missing prices are 0, and refunds stay in the
    month of purchase with positive amounts, so the groups add up to the fact.
    """
    gross, net = money_sum0("gross_price"), money_sum0("net_price")
    keys = [F.trunc("purchase_date", "month").alias("purchase_month"), "partner_name", "partner_type", "cashflow_status"]
    return fact.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("tickets"), F.count_distinct("transaction_id").alias("orders"),
        gross.alias("gross"), net.alias("net"),
        F.coalesce((F.sum(money(F.coalesce("gross_price", F.lit(0.0)))) - F.sum(money(F.coalesce("net_price", F.lit(0.0))))).cast("double"), F.lit(0.0)).alias("commission"),
    )
