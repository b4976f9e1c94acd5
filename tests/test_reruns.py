"""Jobs that write tables can run again, and streams read a table however it is stored."""

from __future__ import annotations

import os
import shutil
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from gatehouse.operators import revenue
from gatehouse.plans import daily, queries
from gatehouse.sources.tables import Landing

LOADED = datetime(2026, 11, 17)


def test_root_events_are_registered_once(spark, sf001, scratch_dir):
    output = os.path.join(scratch_dir, "events")
    for _ in range(2):
        daily.register_root_events(spark, sf001, output)
    ids = [row.event_id for row in spark.read.parquet(output).collect()]
    assert ids and len(ids) == len(set(ids))


def test_backfill_a_day_later_loads_no_row_twice(spark, sf001, scratch_dir):
    output = os.path.join(scratch_dir, "backfill")
    daily.run_backfill(spark, sf001, output, date(2026, 11, 16), LOADED, months=1)
    first = spark.read.parquet(f"{output}/raw_scans")
    before = first.count()
    assert before > 0
    daily.run_backfill(spark, sf001, output, date(2026, 11, 17), LOADED, months=1)
    chunks = daily.backfill_chunks(Landing(spark, sf001), date(2026, 11, 17), 1)["raw_scans"]
    earlier = daily.backfill_chunks(Landing(spark, sf001), date(2026, 11, 16), 1)["raw_scans"]
    expected = chunks.select("scan_id", "ingested_at").union(earlier.select("scan_id", "ingested_at")).distinct().select("scan_id").distinct().count()
    loaded = spark.read.parquet(f"{output}/raw_scans")
    assert loaded.select("scan_id").distinct().count() == expected
    assert loaded.count() == max(before, chunks.count())


def test_catchup_keeps_what_the_store_recorded(spark, sf001, scratch_dir):
    """The resolved flag, the count and the parent are made up for the test."""
    store, output = os.path.join(scratch_dir, "store"), os.path.join(scratch_dir, "out")
    os.mkdir(store)
    for name in ("raw_tickets", "raw_transactions", "raw_scans"):
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), store)
    daily.record_unknown_channels(spark, sf001, None, f"{scratch_dir}/fresh-channels")
    channels = spark.read.parquet(f"{scratch_dir}/fresh-channels")
    channels.withColumns({"ticket_count": F.lit(7).cast("bigint"), "resolved": F.lit(True)}).write.parquet(f"{store}/unknown_channels")
    daily.sync_event_dates(spark, sf001, f"{scratch_dir}/fresh-dates")
    spark.read.parquet(f"{scratch_dir}/fresh-dates").withColumn("parent_id", F.lit("kept")).write.parquet(f"{store}/event_dates")
    daily.run_daily_catchup(spark, sf001, store, output, date(2026, 11, 16))
    after = spark.read.parquet(f"{output}/unknown_channels")
    assert after.count() == channels.count() > 0
    assert {(row.ticket_count, row.resolved) for row in after.collect()} == {(7, True)}
    assert {row.parent_id for row in spark.read.parquet(f"{output}/event_dates").collect()} == {"kept"}


def test_fees_of_thirds_add_up(spark):
    """600 tickets of orders of three, each with a fee of one dollar, make 200 dollars."""
    fact = spark.range(600).select(
        F.lit(date(2026, 1, 1)).alias("purchase_date"), *[F.lit("x").alias(c) for c in ("sales_channel_id", "partner_name", "partner_type", "channel_group")],
        F.floor(F.col("id") / 3).cast("string").alias("transaction_id"), F.lit(False).alias("is_complimentary"), F.lit(False).alias("was_redeemed"),
        *[F.lit(1.0).alias(c) for c in ("gross_price", "net_price")], *[F.lit(1 / 3).alias(f"{c}_charge_per_ticket") for c in ("inner", "outer")],
    )
    row = revenue.daily_revenue_summary(fact).first()
    assert abs(row.inner_fees - 200) < 1e-8 and abs(row.outer_fees - 200) < 1e-8
