"""Mapping of vendor documents, bulk export round trips and report recipients."""

from __future__ import annotations

import json
import os
from datetime import datetime, timezone

import pytest
from gatehouse.plans import queries
from gatehouse.sources import api_pages, schemas, vendor
from tests.builders import table

LOADED = datetime(2026, 3, 2, 6, 0, tzinfo=timezone.utc)


def landed(spark, endpoint: str, *bodies: dict):
    """Made-up response pages of one endpoint."""
    rows = [{"page_id": k, "endpoint": endpoint, "fetched_at": "2026-03-02T05:00:00Z", "body": json.dumps(body)} for k, body in enumerate(bodies)]
    return table(spark, "api_pages", rows)


def test_pages_with_rows_or_docs_flatten_and_profiles_fill_defaults(spark):
    # Made-up vendor responses: one page under "rows", one under "docs".
    doc = {"_id": "t1", "transactionId": "x1", "underShopId": "", "realPrice": 26.0, "createdAt": "2026-03-01T10:00:00Z"}
    pages = landed(spark, "tickets", {"rows": [doc, {"_id": "t2"}], "total": 3}, {"docs": [{"_id": "t3", "currency": "EUR"}], "total": 3})
    docs = api_pages.documents(pages, "tickets", vendor.TICKET_DOC)
    assert sorted(r["_id"] for r in docs.collect()) == ["t1", "t2", "t3"]
    catchup = {r.ticket_id: r for r in vendor.normalize_tickets(docs, "catchup-1", LOADED, "catchup").collect()}
    assert catchup["t2"].real_price is None and catchup["t2"].currency is None and catchup["t1"].undershop_id == ""
    backfill = {r.ticket_id: r for r in vendor.normalize_tickets(docs, "backfill-1", LOADED, "backfill").collect()}
    assert backfill["t2"].real_price == 0.0 and backfill["t2"].currency == "USD" and backfill["t2"].status == ""
    assert backfill["t2"].transaction_id is None and backfill["t2"].created_at is None
    assert backfill["t3"].currency == "EUR"
    webhook = {r.ticket_id: r for r in vendor.normalize_tickets(docs, "webhook", LOADED, "webhook").collect()}
    assert webhook["t1"].undershop_id is None and webhook["t2"].transaction_id == ""
    assert webhook["t2"].created_at == LOADED.replace(tzinfo=None)


def test_transaction_pages_count_line_items_and_keep_their_text(spark):
    # Made-up vendor orders: two line items, an empty list, and one without the field.
    items = [{"ticketTypeId": "tt1", "amount": 2, "price": 26.5}, {"ticketTypeId": "tt2", "amount": 1, "price": 0}]
    pages = landed(spark, "transactions", {"docs": [
        {"_id": "x1", "email": "a@example.com", "tickets": items, "paymentCharge": 1.5, "underShop": "u1"},
        {"_id": "x2", "tickets": []},
        {"_id": "x3", "phone": ""},
    ], "total": 3})
    docs = api_pages.documents(pages, "transactions", vendor.TRANSACTION_DOC)
    catchup = vendor.normalize_transactions(docs, "catchup-1", LOADED, "catchup")
    assert catchup.schema.simpleString() == spark.createDataFrame([], schemas.SCHEMAS["raw_transactions"]).schema.simpleString()
    rows = {r.transaction_id: r for r in catchup.collect()}
    assert rows["x1"].ticket_count == 2 and json.loads(rows["x1"].tickets_json) == items
    assert rows["x1"].undershop_id == "u1" and rows["x1"].payment_charge == 1.5
    assert rows["x2"].ticket_count == 0 and rows["x2"].tickets_json == "[]"
    assert rows["x3"].ticket_count is None and rows["x3"].tickets_json is None and rows["x3"].customer_phone == ""
    backfill = {r.transaction_id: r for r in vendor.normalize_transactions(docs, "b", LOADED, "backfill").collect()}
    assert backfill["x3"].ticket_count == 0 and backfill["x3"].tickets_json == "[]"
    assert backfill["x3"].customer_email == "" and backfill["x3"].tax_rate == 0.0 and backfill["x3"].currency == "USD"
    assert backfill["x3"].customer_phone == ""
    webhook = {r.transaction_id: r for r in vendor.normalize_transactions(docs, "w", LOADED, "webhook").collect()}
    assert webhook["x3"].customer_phone is None
