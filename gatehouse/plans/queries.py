"""Query entry points: each takes a Spark session and a data folder.

Every function reads the landed tables of ``data_dir`` and returns a lazy
DataFrame; nothing is collected.  Report parameters have defaults so that each
query can run as is; pass other values as keyword arguments.
"""

from __future__ import annotations

import os
import warnings
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.config import DEFAULT_RULES
from gatehouse.operators import (
    audits, channels, dedupe, legacy, maintenance, monitoring, revenue, tickets,
)
from gatehouse.plans import daily, erasure, loads
from gatehouse.session import computed_once, new_run_dir
from gatehouse.sources import api_pages, events, web_reports
from gatehouse.sources import legacy as legacy_source
from gatehouse.sources.tables import Landing, table_path
from gatehouse.streaming import documents

AS_OF = date(2026, 11, 16)
NOW = datetime(2026, 11, 16, 12, tzinfo=timezone.utc)
RANGE_START = date(2026, 10, 1)
RANGE_END = date(2026, 10, 31)


def _fact(land: Landing) -> DataFrame:
    return tickets.enrich_tickets(
        land.raw_tickets, land.raw_transactions, land.raw_scans, land.ticket_types,
        land.partners, land.venue_events, land.event_docs, DEFAULT_RULES,
    )


def fact_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full analytics fact (all columns) built from ``data_dir``."""
    return _fact(Landing(spark, data_dir))


# ---- tickets -------------------------------------------------------------

FACT_OUTPUT = (
    "ticket_id", "transaction_id", "customer_email_hash", "event_id", "root_event_id", "ticket_type_id",
    "sales_channel_id", "partner_name", "partner_type", "gross_price", "real_price", "net_price",
    "is_complimentary", "status", "purchased_at", "purchase_date", "payment_status",
    "inner_charge_per_ticket", "outer_charge_per_ticket", "was_redeemed", "first_checkin_at",
    "checkin_date", "checkin_device", "total_scan_count", "channel_group", "cashflow_status",
    "refunded_at", "event_name", "event_date",
)


def ticket_fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-row-per-ticket fact (see ``plans.daily.build_ticket_fact`` for the write)."""
    return fact_of(spark, data_dir).select(*FACT_OUTPUT)


def price_and_classify_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    land = Landing(spark, data_dir)
    return tickets.price_and_classify_tickets(land.raw_tickets, land.raw_transactions, land.ticket_types, land.partners)


def latest_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe.latest_tickets(Landing(spark, data_dir).raw_tickets)


def latest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe.latest_transactions(Landing(spark, data_dir).raw_transactions)


def first_checkin(spark: SparkSession, data_dir: str) -> DataFrame:
    return tickets.first_checkin(Landing(spark, data_dir).raw_scans)


# ---- revenue and attendance ---------------------------------------------

def daily_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.daily_revenue_summary(fact_of(spark, data_dir))


def daily_capacity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.daily_capacity_summary(fact_of(spark, data_dir))


def revenue_by_channel(spark: SparkSession, data_dir: str, start: date = RANGE_START, end: date = RANGE_END) -> DataFrame:
    return revenue.revenue_by_channel(fact_of(spark, data_dir), start, end)


def event_date_redemption(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.event_date_redemption(fact_of(spark, data_dir))


def redemption_vs_sales(spark: SparkSession, data_dir: str, start: date = RANGE_START, end: date = RANGE_END) -> DataFrame:
    return revenue.redemption_vs_sales(fact_of(spark, data_dir), start, end)


def scanner_issues(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    return revenue.scanner_issues(fact_of(spark, data_dir), as_of)


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.share_of_total(fact_of(spark, data_dir))


def capacity_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    land = Landing(spark, data_dir)
    return revenue.capacity_utilisation(_fact(land), land.venue_events)


def visit_lag_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.visit_lag_histogram(fact_of(spark, data_dir))


def partner_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.partner_margins(fact_of(spark, data_dir))


def customer_repeat_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.customer_repeat_visits(fact_of(spark, data_dir))


def refund_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.refund_activity(fact_of(spark, data_dir))


# ---- morning report -----------------------------------------------------

def _report_days(as_of: date) -> tuple[date, date]:
    """Yesterday, and the same weekday of the week before."""
    return as_of - timedelta(days=1), as_of - timedelta(days=8)


def _fact_of_days(spark: SparkSession, data_dir: str, *days: date) -> DataFrame:
    """The fact as far as these days need it."""
    land = Landing(spark, data_dir)
    return daily.fact_of_tickets(land, daily.tickets_of_days(land, days))


# ---- web and campaigns --------------------------------------------------

def _kept(land: Landing) -> DataFrame:
    return web_reports.replace_date_range(land.web_reports)


def replace_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return _kept(Landing(spark, data_dir))


def decode_web_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return web_reports.decode_web_sessions(_kept(Landing(spark, data_dir)))


def decode_web_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return web_reports.decode_web_purchases(_kept(Landing(spark, data_dir)))


def decode_web_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return web_reports.decode_web_overview(_kept(Landing(spark, data_dir)))


def decode_web_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return web_reports.decode_web_pages(_kept(Landing(spark, data_dir)))


def decode_web_technology(spark: SparkSession, data_dir: str) -> DataFrame:
    return web_reports.decode_web_technology(_kept(Landing(spark, data_dir)))


def decode_web_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    return web_reports.decode_web_acquisition(_kept(Landing(spark, data_dir)))


def decode_search_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    return web_reports.decode_search_analytics(_kept(Landing(spark, data_dir)))


# ---- audits ---------------------------------------------------------------

def _latest(land: Landing) -> DataFrame:
    return dedupe.latest_tickets(land.raw_tickets)


def price_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.price_variance(_latest(Landing(spark, data_dir)))


def shop_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    land = Landing(spark, data_dir)
    return audits.shop_price_summary(_latest(land), dedupe.latest_transactions(land.raw_transactions))


def line_item_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.line_item_price_gaps(dedupe.latest_transactions(Landing(spark, data_dir).raw_transactions))


def pricing_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.pricing_diagnosis(_latest(Landing(spark, data_dir)))


def channel_shop_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.channel_shop_matrix(_latest(Landing(spark, data_dir)))


def hidden_partner_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.hidden_partner_sales(audits.channel_shop_matrix(_latest(Landing(spark, data_dir))))


def missing_channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.missing_channel_report(_latest(Landing(spark, data_dir)))


def channel_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.channel_frequencies(_latest(Landing(spark, data_dir)))


def match_partner_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    land = Landing(spark, data_dir)
    return audits.match_partner_ids(land.partners, _latest(land))


def sample_per_group(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return audits.sample_per_group(_latest(Landing(spark, data_dir)), n)


def ticket_type_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.ticket_type_catalog(Landing(spark, data_dir).event_docs)


def base_price_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.base_price_conflicts(Landing(spark, data_dir).event_docs)


def ticket_type_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    land = Landing(spark, data_dir)
    return audits.ticket_type_categories(land.ticket_types, land.event_docs)


def dimension_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    land = Landing(spark, data_dir)
    return audits.dimension_key_check(land.partners, land.ticket_types, land.venue_events, land.event_docs)


# ---- dimensions and channels ---------------------------------------------

def ticket_type_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.ticket_type_sync(Landing(spark, data_dir).event_docs)


def event_dimension_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.event_dimension_sync(Landing(spark, data_dir).event_docs)


def unknown_channel_check(spark: SparkSession, data_dir: str) -> DataFrame:
    land = Landing(spark, data_dir)
    return channels.unknown_channel_check(_latest(land), land.partners)


def unresolved_channels(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    land = Landing(spark, data_dir)
    return channels.unresolved_channels(channels.unknown_channel_check(_latest(land), land.partners), k)


def register_new_root_events(spark: SparkSession, data_dir: str) -> DataFrame:
    land = Landing(spark, data_dir)
    return channels.register_new_root_events(land.raw_tickets, land.venue_events, land.event_docs)


# ---- loads ----------------------------------------------------------------

def ingest_stats(spark: SparkSession, data_dir: str, batch: str | None = None) -> DataFrame:
    """Load counts of one batch; by default the batch of the newest ticket row."""
    land = Landing(spark, data_dir)
    chosen = batch if batch is not None else maintenance.newest_batch(land.raw_tickets)
    return maintenance.ingest_stats(
        {
            "tickets": (land.raw_tickets, "ticket_id"),
            "transactions": (land.raw_transactions, "transaction_id"),
            "scans": (land.raw_scans, "scan_id"),
        },
        chosen,
    )


def select_ingest_window(
    spark: SparkSession, data_dir: str, start: date = date(2026, 11, 15), end: date = date(2026, 11, 15)
) -> DataFrame:
    return maintenance.select_ingest_window(Landing(spark, data_dir).raw_tickets, start, end)


def parse_legacy_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return legacy_source.legacy_export_columns(legacy_source.parse_legacy_export(Landing(spark, data_dir).legacy_audit))


def _legacy(land: Landing) -> DataFrame:
    return legacy.legacy_tickets(legacy_source.parse_legacy_export(land.legacy_audit))


LEGACY_OUTPUT = (
    "ticket_id", "event_id", "customer_email_hash", "gross_price", "net_price", "is_complimentary",
    "channel_group", "purchased_at", "first_checkin_at", "was_redeemed", "refunded_at", "cashflow_status",
)


def legacy_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return _legacy(Landing(spark, data_dir)).select(*LEGACY_OUTPUT)


def legacy_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    land = Landing(spark, data_dir)
    return legacy.legacy_history_append(_fact(land), _legacy(land))


# ---- pipeline health ------------------------------------------------------

def job_health_from_logs(spark: SparkSession, data_dir: str, now: datetime = monitoring.NOW) -> DataFrame:
    return monitoring.job_health_from_logs(Landing(spark, data_dir).monitor_entries, now)


def transform_run_health(spark: SparkSession, data_dir: str, now: datetime = monitoring.NOW) -> DataFrame:
    entries = Landing(spark, data_dir).monitor_entries
    return monitoring.transform_run_health(entries, monitoring.job_health_from_logs(entries, now))


def data_freshness(spark: SparkSession, data_dir: str, now: datetime = monitoring.NOW) -> DataFrame:
    land = Landing(spark, data_dir)
    return monitoring.data_freshness(
        {
            "raw_tickets": (land.raw_tickets, "ingested_at"),
            "raw_transactions": (land.raw_transactions, "ingested_at"),
            "raw_scans": (land.raw_scans, "ingested_at"),
            "web_reports": (land.web_reports, "fetched_at"),
        },
        now,
    )


def cashflow_by_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.cashflow_by_partner(fact_of(spark, data_dir))


# ---- webhook stream -------------------------------------------------------

def _webhook_secret(secret: str | None = None) -> str:
    """The webhook signing secret: the argument, else ``GATEHOUSE_WEBHOOK_SECRET``.

    The fallback is the signing secret of the synthetic landing data.
    """
    return secret or os.environ.get("GATEHOUSE_WEBHOOK_SECRET", SYNTHETIC_WEBHOOK_SECRET)


# Signing secret of the synthetic landing data; real deployments set their own.
SYNTHETIC_WEBHOOK_SECRET = "whsec_synthetic_4d7e21b9"


# ---- scheduled loads ------------------------------------------------------

def daily_catchup_ingest(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Merge counts of the daily repair window and its dimension steps (the write is ``plans.daily.run_daily_catchup``)."""
    land = Landing(spark, data_dir)
    return daily.merge_stats(daily.catchup_window(land, as_of)).unionByName(daily.dimension_stats(land))


def backfill_history_load(spark: SparkSession, data_dir: str, end: date = AS_OF, months: int = 11) -> DataFrame:
    """Rows per raw table and weekly chunk of a history backfill (the write is ``plans.daily.run_backfill``)."""
    chunks = daily.backfill_chunks(Landing(spark, data_dir), end, months)
    frames = [
        rows.groupBy("chunk", "backfill_batch").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "chunk", "backfill_batch", "rows"
        )
        for name, rows in chunks.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---- loads and published tables ----------------------------------------------


def read_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version of every record in the vendor's landed pages (``plans.loads.merge_api_pages`` merges them)."""
    return api_pages.read_api_pages(Landing(spark, data_dir).api_pages)


def web_report_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads all web and search reports into new tables; rows per table and day, with their last load."""
    return loads.loaded_days(loads.load_web_reports(spark, data_dir, new_run_dir(spark, "web-tables")))


def partner_seed_load(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """The partner dimension as written from the newest seed."""
    return loads.load_partner_seed(spark, data_dir, new_run_dir(spark, "partners"), now)["partners"]


def customer_erasure(spark: SparkSession, data_dir: str, customer_email: str | None = None) -> DataFrame:
    """Writes the raw tables without one customer's records (by default those of the first order); what went from each."""
    email = erasure.first_customer(Landing(spark, data_dir)) if customer_email is None else customer_email
    release = erasure.erase_customer(spark, data_dir, new_run_dir(spark, "erasure"), email)
    return erasure.erasure_report(spark, data_dir, release)
