"""Budget sheets, the legacy export and positional web reports."""

from __future__ import annotations

import hashlib
from datetime import date

from gatehouse.operators import legacy
from gatehouse.sources import web_reports
from gatehouse.sources import legacy as legacy_source
from tests.builders import table, utc

BUDGET = "sheet string, line_no bigint, cells array<string>"


def line(sheet, n, cells):
    return {"sheet": sheet, "line_no": n, "cells": cells}


def legacy_line(n, action, when, **kw):
    base = {"line_no": n, "sheet_name": "export.csv", "event_name": "Luminous Halls!", "ticket_group": "GA",
            "ticket_type": "Adult", "scan_code": "000123", "order_number": "9", "occurred_on": when,
            "audit_action": action, "by_identity": " Box Office ", "identity_email": " Ava@Example.COM ",
            "before_discounts_price": "29.00", "discount_amount": "0", "revenue": " 29.00 ",
            "fee_fixed_inside": "1.00", "fee_percent_inside": "0.5", "fee_fixed_outside": "n/a",
            "fee_percent_outside": "0.5"}
    base.update(kw)
    return base


def test_legacy_export_is_typed_hashed_and_cut_at_the_cutover(spark):
    # Made-up audit lines with a personal e-mail address, as the export holds them.
    rows = [
        legacy_line(1, "purchased", "3/25/2024 21:12"),
        legacy_line(2, "purchased", "3/25/2024 21:12"),
        legacy_line(3, "redeemed", "2024-3-28 9:05:01"),
        legacy_line(4, "redeemed", "3/29/2024"),
        legacy_line(5, "refunded", "31/31/2024"),
        legacy_line(6, "purchased", "7/9/2025 10:00", scan_code="000999"),
        legacy_line(7, "purchased", None, scan_code="000777", before_discounts_price="0", identity_email="  "),
    ]
    parsed = legacy_source.parse_legacy_export(table(spark, "legacy_audit", rows))
    by_line = {r.line_no: r for r in parsed.collect()}
    assert sorted(by_line) == [1, 3, 4, 5, 7]
    assert by_line[1].occurred_on == utc("2024-03-25T21:12:00Z")
    assert by_line[3].occurred_on == utc("2024-03-28T09:05:01Z")
    assert by_line[4].occurred_on == utc("2024-03-29T00:00:00Z")
    assert by_line[5].occurred_on is None
    assert by_line[1].revenue == 29.0 and by_line[1].fee_fixed_outside is None
    assert by_line[1].identity_email_hash == hashlib.sha256(b"ava@example.com").hexdigest()
    assert by_line[7].identity_email_hash is None
    assert "identity_email" not in parsed.columns
    facts = {r.ticket_id: r for r in legacy.legacy_tickets(parsed).collect()}
    assert sorted(facts) == ["TKT-000123", "TKT-000777"]
    t = facts["TKT-000123"]
    assert t.event_id == "TKT-EVENT-LuminousHalls" and t.channel_group == "Retail / Box Office"
    assert t.first_checkin_at == utc("2024-03-28T09:05:01Z") and t.was_redeemed and t.total_scan_count == 2
    assert t.refunded_at is None and t.cashflow_status == "paid" and t.inner_charge_per_ticket == 1.5
    assert t.outer_charge_per_ticket is None
    assert facts["TKT-000777"].cashflow_status == "complimentary"


def report_row(load, report, fetched, idx, dims, metrics):
    return {"load_id": load, "report": report, "fetched_at": fetched, "row_index": idx,
            "dimension_values": dims, "metric_values": metrics}


def test_newest_load_replaces_a_report_day_and_undated_rows_stay(spark):
    rows = [
        report_row("L1", "pages", "2026-01-02T00:00:00Z", 0, ["20260101", "/a", "A"], ["1"]),
        report_row("L1", "pages", "2026-01-02T00:00:00Z", 1, ["20260102", "/a", "A"], ["2"]),
        report_row("L2", "pages", "2026-01-03T00:00:00Z", 0, ["20260101", "/a", "A"], ["10"]),
        report_row("L2", "pages", "2026-01-03T00:00:00Z", 1, ["junk", "/a", "A"], ["3"]),
        report_row("L1", "pages", "2026-01-02T00:00:00Z", 2, ["junk"], ["4"]),
    ]
    kept = web_reports.replace_date_range(table(spark, "web_reports", rows))
    assert sorted((r.load_id, r.row_index) for r in kept.collect()) == [("L1", 1), ("L1", 2), ("L2", 0), ("L2", 1)]
    pages = {r.report_date: r for r in web_reports.decode_web_pages(kept).collect()}
    assert pages[date(2026, 1, 1)].page_views == 10 and pages[date(2026, 1, 1)].active_users == 0


def test_short_and_bad_positions_take_defaults(spark):
    rows = [report_row("L1", "sessions", "2026-01-02T00:00:00Z", 0, ["20260101", "google"], ["5", "x", "1.5"]),
            report_row("L1", "search", "2026-01-02T00:00:00Z", 1, ["2026-01-01", "tickets"], ["3"])]
    kept = web_reports.replace_date_range(table(spark, "web_reports", rows))
    s = web_reports.decode_web_sessions(kept).first()
    assert (s.source, s.medium, s.sessions, s.engaged_sessions, s.total_users) == ("google", "(not set)", 5, 0, 0)
    q = web_reports.decode_search_analytics(kept).first()
    assert (q.query, q.page, q.clicks, q.position) == ("tickets", "", 3.0, 0.0)
