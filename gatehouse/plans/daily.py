"""The venue's scheduled jobs: each reads tables, computes, and writes once.

Tables are Parquet folders.  A job that updates a table reads the current
version and writes the next version to a different folder (a job must never
overwrite the folder it reads); the caller decides which folder is current,
for example one folder per run date.  Every job is deterministic, so a job
stopped half-way is simply run again and writes the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.config import DEFAULT_RULES, VenueRules
from gatehouse.operators import audits, channels, dedupe, legacy, maintenance, marketing, revenue, tickets
from gatehouse.sources import budgets, events, web_reports
from gatehouse.sources import legacy as legacy_source
from gatehouse.sources.tables import Landing


class DimensionKeyError(ValueError):
    """A dimension key has more than one active row, which would multiply facts."""


def _distinct_paths(read_from: str | None, write_to: str) -> None:
    if read_from and read_from.rstrip("/") == write_to.rstrip("/"):
        raise ValueError("a job must write a new table folder, not the one it reads")


def _exists(spark: SparkSession, path: str | None) -> bool:
    if not path:
        return False
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return False
        raise


def check_dimension_keys(land: Landing) -> DataFrame:
    """Fail when a dimension key has more than one active row; returns all duplicated keys."""
    dupes = audits.dimension_key_check(land.partners, land.ticket_types, land.venue_events, land.event_docs)
    bad = dupes.filter(F.col("active_rows") > 1).limit(20).collect()
    if bad:
        listed = ", ".join(f"{r['dimension']}:{r['key']}" for r in bad)
        raise DimensionKeyError(f"dimension keys with more than one active row: {listed}")
    return dupes


def write_fact(fact: DataFrame, path: str) -> None:
    """Write the fact partitioned by purchase date and clustered by channel inside each day.

    Range partitioning on (date, channel, ticket) keeps each task's files within
    a few days, and splits a busy day over several tasks instead of one.
    """
    (
        fact.repartitionByRange("purchase_date", "sales_channel_id", "ticket_id")
        .sortWithinPartitions("purchase_date", "sales_channel_id", "was_redeemed", "ticket_id")
        .write.mode("overwrite")
        .partitionBy("purchase_date")
        .parquet(path)
    )


def build_ticket_fact(
    spark: SparkSession,
    data_dir: str,
    output: str,
    current: str | None = None,
    rules: VenueRules = DEFAULT_RULES,
) -> None:
    """Daily fact build: rebuild every current ticket and upsert it into the fact.

    Rows of ``current`` whose ticket is not rebuilt (legacy history) are kept.
    """
    _distinct_paths(current, output)
    land = Landing(spark, data_dir)
    check_dimension_keys(land)
    fresh = tickets.enrich_tickets(
        land.raw_tickets, land.raw_transactions, land.raw_scans, land.ticket_types,
        land.partners, land.venue_events, land.event_docs, rules,
    )
    if _exists(spark, current):
        fresh = maintenance.upsert_by_key(spark.read.parquet(current).select(*fresh.columns), fresh, "ticket_id")
    write_fact(fresh, output)


def touched_tickets(land: Landing, since: datetime) -> DataFrame:
    """Ticket ids whose fact row may have changed: new ticket rows, order rows or scans since ``since``.

    A scan that landed again may have moved to another ticket, so all tickets that its versions name are touched.
    """
    recent = F.col("ingested_at") >= F.lit(since)
    by_ticket = land.raw_tickets.filter(recent).select("ticket_id")
    orders = land.raw_transactions.filter(recent).select("transaction_id").distinct()
    by_order = land.raw_tickets.join(orders, "transaction_id", "left_semi").select("ticket_id")
    scans = land.raw_scans.filter(recent).select("scan_id").distinct()
    by_scan = land.raw_scans.join(scans, "scan_id", "left_semi").select("ticket_id")
    return by_ticket.unionByName(by_order).unionByName(by_scan).distinct()


def tickets_of_days(land: Landing, days: Sequence[date], rules: VenueRules = DEFAULT_RULES) -> DataFrame:
    """Ids of all tickets that may have been bought or first let in on one of these venue days.

    The days become UTC bounds, which Parquet uses to skip files.  A ticket counts
    if any of its versions lies within them, so its newest version may lie elsewhere.
    """

    def within(column: str) -> Column:
        bounds = [(F.to_utc_timestamp(F.lit(str(d)), rules.zone) for d in (day, day + timedelta(days=1))) for day in days]
        return reduce(or_, ((F.col(column) >= start) & (F.col(column) < end) for start, end in bounds))

    bought = land.raw_tickets.where(within("created_at")).select("ticket_id")
    return bought.unionByName(land.raw_scans.where(within("scan_time")).select("ticket_id")).distinct()


def fact_of_tickets(land: Landing, ids: DataFrame, rules: VenueRules = DEFAULT_RULES) -> DataFrame:
    """Fact rows of some tickets, equal to theirs in the whole fact; only their rows, orders and scans are shuffled.

    All versions of a scan are read if one names such a ticket, since a newer one may name another.
    """
    raw_tickets = land.raw_tickets.join(ids, "ticket_id", "left_semi")
    orders = raw_tickets.select("transaction_id").distinct()
    scans = land.raw_scans.join(ids, "ticket_id", "left_semi").select("scan_id").distinct()
    return tickets.enrich_tickets(
        raw_tickets,
        land.raw_transactions.join(orders, "transaction_id", "left_semi"),
        land.raw_scans.join(scans, "scan_id", "left_semi"),
        land.ticket_types, land.partners, land.venue_events, land.event_docs, rules,
    )


def build_ticket_fact_incremental(
    spark: SparkSession,
    data_dir: str,
    output: str,
    current: str,
    since: datetime,
    rules: VenueRules = DEFAULT_RULES,
) -> None:
    """Upsert only the tickets touched since the last build into the current fact.

    Every raw table is still scanned, but only the touched tickets, their orders
    and their scans are shuffled and joined, so a day's work grows with the day's
    changes, not with all history.  Dimensions must be unchanged since the last
    build; after a dimension change run ``build_ticket_fact``.
    """
    _distinct_paths(current, output)
    land = Landing(spark, data_dir)
    check_dimension_keys(land)
    fresh = fact_of_tickets(land, touched_tickets(land, since), rules)
    merged = maintenance.upsert_by_key(spark.read.parquet(current).select(*fresh.columns), fresh, "ticket_id")
    write_fact(merged, output)


def append_legacy_history(
    spark: SparkSession, data_dir: str, current: str, output: str, rules: VenueRules = DEFAULT_RULES
) -> None:
    """Add legacy ticket rows to the fact once: ids already present are never added again."""
    _distinct_paths(current, output)
    land = Landing(spark, data_dir)
    fact = spark.read.parquet(current)
    rows = legacy.legacy_tickets(legacy_source.parse_legacy_export(land.legacy_audit, rules), rules)
    new = maintenance.insert_if_absent(fact, rows.select(*fact.columns), "ticket_id")
    write_fact(fact.unionByName(new), output)


def rebuild_summaries(
    spark: SparkSession, data_dir: str, fact_path: str, out_root: str, as_of: date, rules: VenueRules = DEFAULT_RULES
) -> None:
    """Replace the daily revenue, daily capacity and campaign tables from the written fact.

    The fact is read back once per summary; each summary is one aggregation
    over it, written whole (the tables are rebuilt, not appended).
    """
    fact = spark.read.parquet(fact_path)
    (
        revenue.daily_revenue_summary(fact)
        .repartitionByRange("purchase_date", "sales_channel_id")
        .write.mode("overwrite")
        .partitionBy("purchase_date")
        .parquet(f"{out_root}/daily_revenue_summary")
    )
    revenue.daily_capacity_summary(fact).write.mode("overwrite").parquet(f"{out_root}/daily_capacity_summary")
    land = Landing(spark, data_dir)
    kept = web_reports.replace_date_range(land.web_reports)
    last_click = marketing.last_click_purchases(web_reports.decode_web_purchases(kept))
    attributed = marketing.attribute_purchases(last_click, land.raw_transactions, fact)
    marketing.campaign_attribution(attributed, as_of, rules).write.mode("overwrite").parquet(
        f"{out_root}/campaign_attribution"
    )


def load_budgets(spark: SparkSession, data_dir: str, output: str, rules: VenueRules = DEFAULT_RULES) -> None:
    """Replace the budget table from the two budget sheets."""
    budgets.budget_load(Landing(spark, data_dir).budget_sheet, rules).write.mode("overwrite").parquet(output)


def sync_ticket_types(spark: SparkSession, data_dir: str, current: str, output: str) -> None:
    """Upsert the ticket-type dimension from event documents (whole rows per id)."""
    _distinct_paths(current, output)
    synced = events.ticket_type_sync(Landing(spark, data_dir).event_docs).withColumn(
        "updated_at", F.lit(None).cast("timestamp")
    )
    cur = spark.read.parquet(current)
    maintenance.upsert_by_key(cur, synced.select(*cur.columns), "ticket_type_id").write.mode("overwrite").parquet(output)


def sync_event_dates(spark: SparkSession, data_dir: str, output: str, current: str | None = None) -> None:
    """Column-wise upsert of the event-date dimension: a stored row keeps its parent."""
    _distinct_paths(current, output)
    synced = events.event_dimension_sync(Landing(spark, data_dir).event_docs)
    if _exists(spark, current):
        synced = maintenance.upsert_columns(
            spark.read.parquet(current), synced, "event_id", ["event_name", "event_date", "event_start", "event_end"]
        )
    synced.write.mode("overwrite").parquet(output)


def register_root_events(spark: SparkSession, data_dir: str, output: str) -> None:
    """Append newly referenced root events to the event dimension folder; events it holds already stay as they are."""
    land = Landing(spark, data_dir)
    new = channels.register_new_root_events(land.raw_tickets, land.venue_events, land.event_docs).dropDuplicates(["event_id"])
    if _exists(spark, output):
        new = new.join(spark.read.parquet(output).select("event_id"), "event_id", "left_anti")
    new.write.mode("append").parquet(output)


def record_unknown_channels(spark: SparkSession, data_dir: str, registered: str | None, output: str) -> None:
    """Write the unknown-channel table with newly seen channels added; existing rows untouched."""
    _distinct_paths(registered, output)
    land = Landing(spark, data_dir)
    found = channels.unknown_channel_check(dedupe.latest_tickets(land.raw_tickets), land.partners)
    if _exists(spark, registered):
        cur = spark.read.parquet(registered)
        found = cur.unionByName(channels.register_unknown_channels(cur, found).select(*cur.columns))
    found.write.mode("overwrite").parquet(output)


# ---- daily catch-up and history backfill ---------------------------------

def _instant(day: date) -> datetime:
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc)


def catchup_window(land: Landing, as_of: date, ticket_days: int = 1, scan_days: int = 3) -> dict:
    """Rows the daily repair re-fetches: recently updated tickets and orders, recent scans.

    Returns, per source, (window rows, rows stored before the window, key).
    """
    t_start = _instant(as_of - timedelta(days=ticket_days))
    s_start = _instant(as_of - timedelta(days=scan_days))
    end = _instant(as_of)

    def split(df: DataFrame, ts: str, start: datetime):
        window = df.filter((F.col(ts) >= F.lit(start)) & (F.col(ts) < F.lit(end)))
        stored = df.filter(F.col("ingested_at") < F.lit(start))
        return window, stored

    tw, ts_ = split(land.raw_tickets, "updated_at", t_start)
    xw, xs = split(land.raw_transactions, "updated_at", t_start)
    sw, ss = split(land.raw_scans, "scan_time", s_start)
    return {
        "tickets": (dedupe.latest_tickets(tw), ts_, "ticket_id"),
        "transactions": (dedupe.latest_transactions(xw), xs, "transaction_id"),
        "scans": (dedupe.stored_scans(sw), ss, "scan_id"),
    }


def merge_stats(window: dict) -> DataFrame:
    """Per source: rows fetched, keys new to the stored table, keys updated."""
    frames = []
    for name, (rows, stored, key) in window.items():
        seen = stored.select(key).distinct().withColumn("_seen", F.lit(True))
        frames.append(
            rows.select(key).join(seen, key, "left").agg(
                F.lit(name).alias("source"),
                F.count(F.lit(1)).alias("fetched"),
                F.count_if(F.col("_seen").isNull()).alias("inserted"),
                F.count_if(F.col("_seen")).alias("updated"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def dimension_stats(land: Landing) -> DataFrame:
    """The repair's dimension steps as merge counts.

    ``events``: landed event documents (fetched), root events new to the event
    dimension (inserted, the events the repair registers) and documents of
    events it already holds (updated).  ``unknown_channels``: sales channels in
    current tickets that no partner row covers.
    """
    held = land.venue_events.select("event_id").distinct().withColumn("_held", F.lit(True))
    none = F.lit(0).cast("bigint")
    docs = land.event_docs.select("event_id").distinct().join(held, "event_id", "left").agg(
        F.count(F.lit(1)).alias("fetched"), none.alias("inserted"), F.count_if(F.col("_held")).alias("updated")
    )
    new_events = channels.register_new_root_events(land.raw_tickets, land.venue_events, land.event_docs).agg(
        none.alias("fetched"), F.count(F.lit(1)).alias("inserted"), none.alias("updated")
    )
    # Two one-row counts folded into one row.
    events_row = docs.unionByName(new_events).agg(
        F.lit("events").alias("source"),
        F.sum("fetched").alias("fetched"),
        F.sum("inserted").alias("inserted"),
        F.sum("updated").alias("updated"),
    )
    unknown = channels.unknown_channel_check(dedupe.latest_tickets(land.raw_tickets), land.partners).agg(
        F.lit("unknown_channels").alias("source"),
        F.count(F.lit(1)).alias("fetched"),
        F.count(F.lit(1)).alias("inserted"),
        F.lit(0).cast("bigint").alias("updated"),
    )
    return events_row.unionByName(unknown)


def run_daily_catchup(
    spark: SparkSession, data_dir: str, store: str, output: str, as_of: date, rules: VenueRules = DEFAULT_RULES
) -> DataFrame:
    """Re-merge the recent window into the stored raw tables, then sync dimensions.

    ``store`` holds the current raw tables (``raw_tickets``, ``raw_transactions``,
    ``raw_scans``); the merged tables go to ``output``.  Tickets and orders are
    upserted by key, scans inserted if absent.  Returns the merge counts,
    with the dimension steps' counts (``dimension_stats``) after them.  The event
    dates and unknown channels that ``store`` holds are carried on: parents,
    first counts and resolved flags stay.
    """
    _distinct_paths(store, output)
    land = Landing(spark, data_dir)
    stored = Landing(spark, store)
    window = catchup_window(land, as_of)
    merged = {
        "raw_tickets": maintenance.upsert_by_key(stored.raw_tickets, window["tickets"][0], "ticket_id"),
        "raw_transactions": maintenance.upsert_by_key(stored.raw_transactions, window["transactions"][0], "transaction_id"),
    }
    new_scans = maintenance.insert_if_absent(stored.raw_scans, window["scans"][0], "scan_id")
    merged["raw_scans"] = stored.raw_scans.unionByName(new_scans)
    for name, df in merged.items():
        df.write.mode("overwrite").parquet(f"{output}/{name}.parquet")
    counts = merge_stats(
        {
            "tickets": (window["tickets"][0], stored.raw_tickets, "ticket_id"),
            "transactions": (window["transactions"][0], stored.raw_transactions, "transaction_id"),
            "scans": (window["scans"][0], stored.raw_scans, "scan_id"),
        }
    ).unionByName(dimension_stats(land))
    sync_event_dates(spark, data_dir, f"{output}/event_dates", current=f"{store}/event_dates")
    register_root_events(spark, data_dir, f"{output}/new_root_events")
    record_unknown_channels(spark, data_dir, f"{store}/unknown_channels", f"{output}/unknown_channels")
    return counts


def backfill_chunks(land: Landing, end: date, months: int = 11, rules: VenueRules = DEFAULT_RULES) -> dict:
    """Raw rows of the last ``months`` months before ``end``, labelled by calendar week.

    The first week is taken whole, so a later run names the same chunks and
    replaces each by at least the rows it had.
    """
    start = end - timedelta(days=round(months * 30.44))
    start -= timedelta(days=start.weekday())
    return {
        "raw_tickets": maintenance.week_chunks(land.raw_tickets, start, end, "created_at", rules),
        "raw_transactions": maintenance.week_chunks(land.raw_transactions, start, end, "created_at", rules),
        "raw_scans": maintenance.week_chunks(land.raw_scans, start, end, "scan_time", rules),
    }


def run_backfill(
    spark: SparkSession, data_dir: str, output: str, end: date, loaded_at: datetime, months: int = 11,
    rules: VenueRules = DEFAULT_RULES,
) -> None:
    """Append months of history into raw tables, one weekly chunk per partition.

    Each chunk is stamped with its own batch id and written with dynamic
    partition overwrite on the chunk, so rerunning a chunk replaces it instead
    of appending it twice.
    """
    for name, rows in backfill_chunks(Landing(spark, data_dir), end, months, rules).items():
        stamped = rows.withColumns(
            {"ingested_at": F.lit(loaded_at).cast("timestamp"), "ingestion_batch_id": F.col("backfill_batch")}
        ).drop("chunk")
        (
            stamped.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("backfill_batch")
            .parquet(f"{output}/{name}")
        )
