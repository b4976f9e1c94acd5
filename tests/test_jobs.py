"""Scheduled jobs: reruns, legacy history, summary totals and plan shape."""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import functions as F

from gatehouse.operators import revenue, tickets
from gatehouse.plans import daily, queries
from gatehouse.sources.tables import Landing


def _rows(df):
    return sorted((tuple(r) for r in df.select(sorted(df.columns)).collect()), key=repr)


def test_fact_build_rerun_and_legacy_append_are_idempotent(spark, sf001, scratch_dir):
    v1, v2, v3, v4 = (os.path.join(scratch_dir, f"fact_v{i}") for i in range(1, 5))
    daily.build_ticket_fact(spark, sf001, v1)
    daily.append_legacy_history(spark, sf001, v1, v2)
    daily.append_legacy_history(spark, sf001, v2, v3)
    with_legacy = spark.read.parquet(v2)
    assert with_legacy.count() == spark.read.parquet(v3).count()
    assert with_legacy.count() == with_legacy.select("ticket_id").distinct().count()
    legacy_rows = with_legacy.filter(F.col("ticket_id").startswith("TKT-")).count()
    assert legacy_rows > 0
    # The daily rebuild upserts current tickets and keeps the legacy rows.
    daily.build_ticket_fact(spark, sf001, v4, current=v3)
    rebuilt = spark.read.parquet(v4)
    assert rebuilt.filter(F.col("ticket_id").startswith("TKT-")).count() == legacy_rows
    assert _rows(rebuilt) == _rows(spark.read.parquet(v3))


def test_a_job_never_overwrites_the_folder_it_reads(spark, sf001, scratch_dir):
    path = os.path.join(scratch_dir, "fact")
    try:
        daily.build_ticket_fact(spark, sf001, path, current=path)
    except ValueError:
        return
    raise AssertionError("expected a ValueError")


def test_summaries_add_up_to_the_fact(spark, sf001):
    fact = queries.fact_of(spark, sf001)
    totals = fact.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("was_redeemed")).alias("redeemed"),
        F.sum(F.when(~F.col("is_complimentary"), F.col("net_price").cast("decimal(28,6)"))).alias("net"),
    ).first()
    daily_rev = revenue.daily_revenue_summary(fact).agg(
        F.sum("tickets_sold").alias("n"), F.sum(F.col("net_revenue").cast("decimal(28,6)")).alias("net")
    ).first()
    assert daily_rev.n == totals.n
    assert abs(float(daily_rev.net) - float(totals.net)) < 1e-6
    capacity = revenue.daily_capacity_summary(fact).agg(F.sum("total_checkins")).first()[0]
    assert capacity == totals.redeemed


def test_the_fact_has_one_row_per_ticket_and_does_not_depend_on_partitioning(spark, sf001):
    land = Landing(spark, sf001)
    args = [land.raw_tickets, land.raw_transactions, land.raw_scans, land.ticket_types, land.partners,
            land.venue_events, land.event_docs]
    fact = tickets.enrich_tickets(*args)
    assert fact.count() == land.raw_tickets.select("ticket_id").distinct().count()
    shuffled = tickets.enrich_tickets(*[a.repartition(7) for a in args[:3]], *args[3:])
    assert _rows(fact) == _rows(shuffled)


def test_fact_plan_stays_in_the_jvm_and_broadcasts_small_dimensions(spark, sf001):
    plan = queries.fact_of(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan


def test_date_filters_prune_the_written_fact(spark, sf001, scratch_dir):
    path = os.path.join(scratch_dir, "fact")
    daily.build_ticket_fact(spark, sf001, path)
    fact = spark.read.parquet(path)
    report = revenue.revenue_by_channel(fact, date(2026, 10, 1), date(2026, 10, 31))
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(purchase_date" in plan
    assert "ReadSchema: struct<transaction_id:string,sales_channel_id:string,partner_name:string" in plan
    same = revenue.revenue_by_channel(queries.fact_of(spark, sf001), date(2026, 10, 1), date(2026, 10, 31))
    assert _rows(report) == _rows(same)


def test_summaries_rebuild_replaces_tables(spark, sf001, scratch_dir):
    fact_path = os.path.join(scratch_dir, "fact")
    daily.build_ticket_fact(spark, sf001, fact_path)
    out = os.path.join(scratch_dir, "summaries")
    daily.rebuild_summaries(spark, sf001, fact_path, out, date(2026, 11, 16))
    daily.rebuild_summaries(spark, sf001, fact_path, out, date(2026, 11, 16))
    written = spark.read.parquet(os.path.join(out, "daily_revenue_summary"))
    assert written.count() == revenue.daily_revenue_summary(spark.read.parquet(fact_path)).count()


def test_dimension_check_fails_the_load_on_duplicate_active_keys(spark, odd, scratch_dir):
    try:
        daily.build_ticket_fact(spark, odd, os.path.join(scratch_dir, "fact"))
    except daily.DimensionKeyError as err:
        assert "partners" in str(err) or "ticket_types" in str(err)
        return
    raise AssertionError("expected a DimensionKeyError")


def test_incremental_build_equals_a_full_rebuild(spark, sf001, scratch_dir):
    from datetime import datetime, timezone

    since = datetime(2026, 9, 1, tzinfo=timezone.utc)
    land = Landing(spark, sf001)
    earlier = os.path.join(scratch_dir, "earlier")
    for name in ("raw_tickets", "raw_transactions", "raw_scans"):
        land[name].filter(F.col("ingested_at") < F.lit(since)).write.parquet(os.path.join(earlier, f"{name}.parquet"))
    for name in ("ticket_types", "partners", "venue_events", "event_docs"):
        land[name].write.parquet(os.path.join(earlier, f"{name}.parquet"))
    old_fact = os.path.join(scratch_dir, "fact_old")
    daily.build_ticket_fact(spark, earlier, old_fact)
    incremental = os.path.join(scratch_dir, "fact_incremental")
    daily.build_ticket_fact_incremental(spark, sf001, incremental, current=old_fact, since=since)
    full = os.path.join(scratch_dir, "fact_full")
    daily.build_ticket_fact(spark, sf001, full)
    assert _rows(spark.read.parquet(incremental)) == _rows(spark.read.parquet(full))


def test_catchup_dimension_counts_match_a_direct_count(spark, sf001):
    land = Landing(spark, sf001)
    rows = {r.source: r for r in daily.dimension_stats(land).collect()}
    docs = {r.event_id for r in land.event_docs.select("event_id").collect()}
    held = {r.event_id for r in land.venue_events.select("event_id").collect()}
    referenced = {
        r.root_event_id for r in land.raw_tickets.select("root_event_id").collect() if r.root_event_id
    }
    assert rows["events"].fetched == len(docs)
    assert rows["events"].updated == len(docs & held)
    assert rows["events"].inserted == len((referenced - held) & docs)
    partners = {r.sales_channel_id for r in land.partners.select("sales_channel_id").collect()}
    current = {
        r.sales_channel_id for r in queries.latest_tickets(spark, sf001).select("sales_channel_id").collect()
        if r.sales_channel_id
    }
    assert rows["unknown_channels"].inserted == len(current - partners)


def test_tickets_without_an_order_keep_null_order_fields(spark, odd):
    fact = queries.fact_of(spark, odd)
    orderless = fact.filter(F.col("transaction_id").isNull())
    expected = queries.latest_tickets(spark, odd).filter(F.col("transaction_id").isNull()).count()
    assert expected > 0
    assert orderless.count() == expected
    assert orderless.filter(F.col("payment_status").isNotNull()).count() == 0


def test_the_fact_of_some_days_equals_the_whole_fact_there(spark, odd, scratch_dir):
    from tests.test_releases import data_folder

    # Made-up versions of one ticket: the newest one moves its purchase out of the range, a late scan brings it back in.
    versions = [{"ticket_id": "m", "created_at": f"2026-11-{day}T12:00:00Z", "ingested_at": f"2026-11-{day}T13:00:00Z"} for day in (15, 20)]
    scan = {"scan_id": "s", "ticket_id": "n", "scan_time": "2026-11-16T04:30:00Z", "scan_type": "checkin", "scan_result": "approved", "ingested_at": "2026-11-17T00:00:00Z"}
    empty = {name: [] for name in ("raw_transactions", "ticket_types", "partners", "venue_events", "event_docs")}
    small = data_folder(spark, f"{scratch_dir}/data", raw_tickets=[*versions, {"ticket_id": "n", "created_at": "2026-01-01T00:00:00Z"}, {"ticket_id": "o"}], raw_scans=[scan], **empty)
    ids = daily.tickets_of_days(Landing(spark, small), [date(2026, 11, 15)])
    assert _rows(ids) == [("m",), ("n",)]
    days = [date(2026, 11, 15), date(2026, 11, 8)]
    for folder in (small, odd):
        land = Landing(spark, folder)
        some = daily.fact_of_tickets(land, daily.tickets_of_days(land, days))
        on_days = lambda fact: _rows(fact.where(fact.purchase_date.isin(days) | fact.checkin_date.isin(days)))
        assert on_days(some) == on_days(queries.fact_of(spark, folder)) != []
