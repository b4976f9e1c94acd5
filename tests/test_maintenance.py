"""Table maintenance: upserts, insert-if-absent, range replacement, load counts."""

from __future__ import annotations

from datetime import date

from gatehouse.operators import maintenance
from tests.builders import frame, table, ticket

KV = "k string, v string, d date"


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_upsert_replaces_whole_rows_inserts_new_and_deletes_nothing(spark):
    target = frame(spark, KV, [{"k": "a", "v": "1", "d": "2026-01-01"}, {"k": "b", "v": "2", "d": "2026-01-02"}])
    source = frame(spark, KV, [{"k": "b", "v": None, "d": None}, {"k": "c", "v": "3", "d": "2026-01-03"}])
    once = maintenance.upsert_by_key(target, source, "k")
    assert rows(once, "k", "v") == [("a", "1"), ("b", None), ("c", "3")]
    twice = maintenance.upsert_by_key(once, source, "k")
    assert rows(twice, "k", "v", "d") == rows(once, "k", "v", "d")


def test_upsert_with_empty_source_is_a_no_op(spark):
    target = frame(spark, KV, [{"k": "a", "v": "1"}])
    assert rows(maintenance.upsert_by_key(target, frame(spark, KV, []), "k"), "k", "v") == [("a", "1")]


def test_column_upsert_keeps_the_stored_parent(spark):
    schema = "event_id string, event_name string, parent_id string"
    target = frame(spark, schema, [{"event_id": "e1", "event_name": "Old", "parent_id": "root"}])
    source = frame(spark, schema, [{"event_id": "e1", "event_name": "New", "parent_id": None},
                                   {"event_id": "e2", "event_name": "Other", "parent_id": "root"}])
    out = maintenance.upsert_columns(target, source, "event_id", ["event_name"])
    assert rows(out, "event_id", "event_name", "parent_id") == [("e1", "New", "root"), ("e2", "Other", None)]


def test_insert_if_absent_keeps_the_first_write(spark):
    target = frame(spark, KV, [{"k": "a", "v": "first"}])
    source = frame(spark, KV, [{"k": "a", "v": "second"}, {"k": "b", "v": "new"}])
    assert rows(maintenance.insert_if_absent(target, source, "k"), "k", "v") == [("b", "new")]


def test_range_replacement_clears_the_range_keeps_undated_rows_and_is_idempotent(spark):
    target = frame(spark, KV, [
        {"k": "a", "v": "old", "d": "2026-01-01"}, {"k": "b", "v": "old", "d": "2026-01-05"},
        {"k": "c", "v": "undated", "d": None}, {"k": "d", "v": "outside", "d": "2026-02-01"}])
    source = frame(spark, KV, [{"k": "a", "v": "new", "d": "2026-01-01"}])
    start, end = date(2026, 1, 1), date(2026, 1, 31)
    once = maintenance.replace_date_range(target, source, "d", start, end)
    assert rows(once, "k", "v") == [("a", "new"), ("c", "undated"), ("d", "outside")]
    twice = maintenance.replace_date_range(once, source, "d", start, end)
    assert rows(twice, "k", "v") == rows(once, "k", "v")
    appended = maintenance.replace_date_range(target, source, "d", start, end, skip_delete=True)
    assert len(appended.collect()) == 5


def test_ingest_stats_counts_new_and_seen_keys(spark):
    raw = table(spark, "raw_tickets", [
        ticket(ticket_id="a", ingested_at="2026-01-01T00:00:00Z", ingestion_batch_id="old"),
        ticket(ticket_id="a", ingested_at="2026-01-02T00:00:00Z", ingestion_batch_id="b"),
        ticket(ticket_id="n", ingested_at="2026-01-02T00:00:00Z", ingestion_batch_id="b"),
        ticket(ticket_id="n", ingested_at="2026-01-02T00:00:01Z", ingestion_batch_id="b"),
    ])
    empty = table(spark, "raw_scans", [])
    out = {r.source: (r.fetched, r.inserted, r.updated) for r in maintenance.ingest_stats(
        {"tickets": (raw, "ticket_id"), "scans": (empty, "scan_id")}, "b").collect()}
    assert out == {"tickets": (3, 1, 1), "scans": (0, 0, 0)}


def test_ingest_window_labels_weekly_chunks(spark):
    raw = table(spark, "raw_tickets", [
        ticket(ticket_id="a", updated_at="2026-01-01T12:00:00Z"),
        ticket(ticket_id="b", updated_at="2026-01-09T12:00:00Z"),
        ticket(ticket_id="c", updated_at="2026-01-01T02:00:00Z"),  # still Dec 31 in New York
    ])
    out = maintenance.select_ingest_window(raw, date(2026, 1, 1), date(2026, 1, 31))
    assert rows(out, "ticket_id", "chunk") == [("a", 0), ("b", 1)]
