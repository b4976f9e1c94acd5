"""Jobs that load landed documents and reports into tables, each publishing all of its tables at once."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.operators import maintenance
from gatehouse.plans.releases import Release
from gatehouse.session import new_run_dir
from gatehouse.sources import api_pages, partner_seed, vendor, web_reports
from gatehouse.sources.tables import Landing

#: Search figures are final this many days after the day that they count.
SEARCH_LAG_DAYS = 3


class IncompleteLoad(RuntimeError):
    """A table was not written as its source has it; the earlier version stays current."""


# ---- vendor pages ----------------------------------------------------------

ENDPOINTS = {
    "tickets": ("raw_tickets", "ticket_id", vendor.TICKET_DOC, vendor.normalize_tickets),
    "transactions": ("raw_transactions", "transaction_id", vendor.TRANSACTION_DOC, vendor.normalize_transactions),
    "scans": ("raw_scans", "scan_id", vendor.SCAN_DOC, vendor.normalize_scans),
}


def merge_api_pages(spark: SparkSession, data_dir: str, root: str, batch_id: str, ingested_at: datetime) -> Release:
    """Merges the landed pages into the raw tables and lists what has to be fetched again.

    Publishes ``raw_tickets``, ``raw_transactions`` and ``raw_scans``, in which the
    newest version of each record replaces all stored rows of its id, with
    ``unread_pages`` (bodies without records, and why) and ``short_requests``.
    """
    land = Landing(spark, data_dir)
    release = Release(spark, root)
    for endpoint, (table, key, document, mapped) in ENDPOINTS.items():
        records = mapped(api_pages.documents(land.api_pages, endpoint, document), batch_id, ingested_at)
        release.write(table, maintenance.upsert_by_key(land[table], records, key))
    release.write("unread_pages", api_pages.unread_pages(land.api_pages))
    release.write("short_requests", api_pages.short_requests(land.api_pages))
    return release.publish()


# ---- web and search reports --------------------------------------------------


def web_range(today: date, days: int = 1) -> tuple[date, date]:
    """First and last day that a web-analytics load asks for: the ``days`` before today."""
    return today - timedelta(days=days), today - timedelta(days=1)


def search_range(today: date, days: int | None = None) -> tuple[date, date]:
    """First and last day that a search load asks for: the newest final day but one, or ``days`` back from the final ones."""
    if days is None:
        return (today - timedelta(days=SEARCH_LAG_DAYS + 1),) * 2
    return today - timedelta(days=SEARCH_LAG_DAYS + days), today - timedelta(days=SEARCH_LAG_DAYS)


def load_web_reports(spark: SparkSession, data_dir: str, root: str) -> Release:
    """Writes the seven tables of web and search reports as all loads, run in order, leave them.

    Rows carry the time and the id of their load as ``ingested_at`` and
    ``ingestion_batch_id``, so loading everything again gives the same tables.
    The rows that are left are written once by report; each table then reads its
    own report only.
    """
    land = Landing(spark, data_dir)
    staged = new_run_dir(spark, "web-reports")
    kept = web_reports.replayed_loads(land.web_reports, land.web_loads)
    kept.write.partitionBy("report").parquet(staged)
    kept = spark.read.schema(kept.schema).parquet(staged)
    release = Release(spark, root)
    for table, decode in web_reports.TABLES.items():
        rows = decode(kept, lineage=("load_id", "loaded_at"))
        stamped = maintenance.append_with_lineage(rows, F.col("load_id"), F.col("loaded_at")).drop("load_id", "loaded_at")
        release.write(table, stamped.repartitionByRange("report_date"))
    return release.publish()


def loaded_days(release: Release) -> DataFrame:
    """Rows per table and day, with the last load that has a row there."""
    newest = F.max(F.struct("ingested_at", "ingestion_batch_id"))["ingestion_batch_id"]
    tables = [
        release[table].groupBy(F.lit(table).alias("table_name"), "report_date").agg(F.count("*").alias("row_count"), newest.alias("latest_load_id"))
        for table in release.tables
    ]
    days = tables[0]
    for more in tables[1:]:
        days = days.unionByName(more)
    return days


# ---- partners ----------------------------------------------------------------


def load_partner_seed(spark: SparkSession, data_dir: str, root: str, now: datetime) -> Release:
    """Replaces the partner dimension by the newest seed; fails if not every partner of the seed was written."""
    versions = Landing(spark, data_dir).partner_seed
    release = Release(spark, root)
    release.write("partners", partner_seed.partners_of_seed(versions, now))

    def complete(written: Release) -> None:
        rows, partners = written["partners"].count(), partner_seed.newest_seed(versions).count()
        if rows != partners:
            raise IncompleteLoad(f"{rows} partners written, the seed has {partners}")

    return release.publish(complete)
