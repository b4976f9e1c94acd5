"""Newest row per key and the first check-in per ticket."""

from __future__ import annotations

from gatehouse.operators import dedupe, tickets
from tests.builders import scan, table, ticket, transaction, utc


def test_latest_ticket_prefers_newest_ingestion_then_update_then_batch(spark):
    rows = [
        ticket(status="OLD", ingested_at="2026-01-01T00:00:00Z"),
        ticket(status="NEW", ingested_at="2026-01-02T00:00:00Z", updated_at="2026-01-01T00:00:00Z"),
        ticket(status="TIE_UPDATE", ingested_at="2026-01-02T00:00:00Z", updated_at="2025-12-01T00:00:00Z"),
        ticket(ticket_id="t2", status="A", ingested_at="2026-01-02T00:00:00Z", ingestion_batch_id="b1"),
        ticket(ticket_id="t2", status="B", ingested_at="2026-01-02T00:00:00Z", ingestion_batch_id="b2"),
    ]
    out = {r.ticket_id: r.status for r in dedupe.latest_tickets(table(spark, "raw_tickets", rows)).collect()}
    assert out == {"t1": "NEW", "t2": "B"}


def test_indistinguishable_ticket_rows_resolve_by_column_order(spark):
    rows = [ticket(status="INVALID"), ticket(status="VALID"), ticket(status="VALID")]
    out = dedupe.latest_tickets(table(spark, "raw_tickets", rows)).collect()
    assert [r.status for r in out] == ["VALID"]


def test_latest_transaction_treats_null_update_as_oldest(spark):
    rows = [
        transaction(payment_status="NULL_UPDATE", updated_at=None, ingested_at="2026-03-01T00:00:00Z"),
        transaction(payment_status="REFUND", updated_at="2026-02-01T00:00:00Z"),
    ]
    out = dedupe.latest_transactions(table(spark, "raw_transactions", rows)).collect()
    assert [r.payment_status for r in out] == ["REFUND"]


def test_earliest_check_in_wins_to_the_millisecond(spark):
    rows = [
        scan(scan_id="a", scan_time="2026-02-20T21:56:27.509Z", device_id="iPhone"),
        scan(scan_id="b", scan_time="2026-02-20T21:56:27.507Z", device_id="iPad"),
        scan(scan_id="c", scan_time="2026-02-20T21:56:27.508Z", device_id="iPhone"),
    ]
    r = tickets.first_checkin(table(spark, "raw_scans", rows)).collect()[0]
    assert r.first_checkin_at == utc("2026-02-20T21:56:27.507Z")
    assert r.checkin_device == "iPad"
    assert r.total_scan_count == 3


def test_checkouts_and_denied_scans_are_ignored(spark):
    rows = [
        scan(scan_id="a", scan_time="2026-02-20T18:00:00Z", scan_type="checkout"),
        scan(scan_id="b", scan_time="2026-02-20T17:00:00Z", scan_result="denied"),
        scan(scan_id="c", scan_time="2026-02-20T21:56:27.509Z"),
    ]
    r = tickets.first_checkin(table(spark, "raw_scans", rows)).collect()[0]
    assert r.first_checkin_at == utc("2026-02-20T21:56:27.509Z")
    assert r.total_scan_count == 1


def test_checkout_only_gives_null_check_in(spark):
    r = tickets.first_checkin(table(spark, "raw_scans", [scan(scan_type="checkout")])).collect()[0]
    assert r.first_checkin_at is None and r.total_scan_count == 0


def test_device_is_the_earliest_non_null_one(spark):
    rows = [
        scan(scan_id="a", scan_time="2026-02-20T10:00:00Z", device_id=None),
        scan(scan_id="b", scan_time="2026-02-20T11:00:00Z", device_id="gate-7"),
    ]
    r = tickets.first_checkin(table(spark, "raw_scans", rows)).collect()[0]
    assert r.first_checkin_at == utc("2026-02-20T10:00:00Z")
    assert r.checkin_device == "gate-7"


def test_redelivered_scan_counts_once(spark):
    rows = [scan(ingested_at="2026-02-21T11:00:00Z"), scan(ingested_at="2026-02-22T11:00:00Z")]
    r = tickets.first_checkin(table(spark, "raw_scans", rows)).collect()[0]
    assert r.total_scan_count == 1
