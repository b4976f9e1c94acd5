"""Deletion of a customer from all landed tables."""

from __future__ import annotations

import json

from gatehouse.plans import erasure
from gatehouse.sources.tables import Landing
from tests.test_releases import data_folder, page, rows_of

WHO = "ann@example.test"  # made-up addresses throughout


def landed(spark, scratch_dir: str) -> str:
    event = lambda data: {"received_at": "2026-03-01T00:00:00Z", "body": data if isinstance(data, str) else json.dumps({"type": "x", "data": data})}
    return data_folder(
        spark, f"{scratch_dir}/data",
        raw_transactions=[{"transaction_id": "o1", "customer_email": f"\t{WHO.upper()} "}, {"transaction_id": "o1"}, {"transaction_id": "o2", "customer_email": f"jo{WHO}"}],
        raw_tickets=[{"ticket_id": "t1", "customer_email": WHO}, {"ticket_id": "t1", "customer_email": ""}, {"ticket_id": "t2", "transaction_id": "o1"}],
        raw_scans=[{"scan_id": "s1", "ticket_id": "t1"}, {"scan_id": "s2", "ticket_id": "t2"}],
        legacy_audit=[{"line_no": 1, "identity_email": f"{WHO} "}, {"line_no": 2}],
        webhook_envelopes=[
            event({"ticket": {"_id": "t9", "email": f" {WHO}\t"}}), event({"scan": {"_id": "s1", "ticketId": "t1"}}), event({"transaction": {"_id": "o1"}}),
            event({"ticket": {"_id": "t2", "email": f"jo{WHO}"}}), event("broken"), event(f"broken {WHO}"),
        ],
        api_pages=[
            page(1, {"rows": [{"_id": "t1"}, {"_id": "t2", "n": 1.5}, {"_id": "t8", "email": WHO}], "total": 9}),
            page(2, '{"rows":[ {"_id":"t2"} ], "total":1}'), page(3, f'{{"rows":[{{"email":"{WHO}"'), page(4, "{"),
        ],
    )


def test_all_versions_events_and_pages_of_a_customer_go(spark, scratch_dir):
    data = landed(spark, scratch_dir)
    release = erasure.erase_customer(spark, data, f"{scratch_dir}/out", f" {WHO}\t")
    assert rows_of(erasure.erasure_report(spark, data, release)) == [
        ("legacy_audit", 1, 1), ("raw_scans", 1, 1), ("raw_tickets", 2, 1), ("raw_transactions", 2, 1)]
    bodies = [row.body for row in release["webhook_envelopes"].collect()]
    assert sorted(bodies) == ["broken", json.dumps({"type": "x", "data": {"ticket": {"_id": "t2", "email": f"jo{WHO}"}}})]
    pages = {row.page_id: row.body for row in release["api_pages"].collect()}
    assert json.loads(pages.pop(1)) == {"rows": [{"_id": "t2", "n": 1.5}], "total": 9}
    assert pages == {2: '{"rows":[ {"_id":"t2"} ], "total":1}', 4: "{"}


def test_an_unknown_or_blank_address_deletes_nothing(spark, scratch_dir):
    data = landed(spark, scratch_dir)
    assert erasure.first_customer(Landing(spark, data)) == f"\t{WHO.upper()} "
    for email in ("nobody@example.test", " ", None):
        release = erasure.erase_customer(spark, data, f"{scratch_dir}/out", email)
        assert [row.rows_deleted for row in erasure.erasure_report(spark, data, release).collect()] == [0] * 4
        assert release["webhook_envelopes"].count() == 6 and release["api_pages"].count() == 4
