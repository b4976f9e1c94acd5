"""One explicit schema per landed table, as Spark DDL.

Reading with a fixed schema skips footer inference, keeps streaming reads
stable, and makes a drifted file fail loudly instead of changing types.
"""

from __future__ import annotations

_TICKET_PEOPLE = (
    "customer_id STRING, customer_name STRING, customer_firstname STRING, customer_lastname STRING, "
    "customer_email STRING"
)
_LINEAGE = "created_at TIMESTAMP, updated_at TIMESTAMP, ingested_at TIMESTAMP, ingestion_batch_id STRING"

SCHEMAS: dict[str, str] = {
    "raw_tickets": (
        "ticket_id STRING, transaction_id STRING, barcode STRING, secret STRING, " + _TICKET_PEOPLE + ", "
        "event_id STRING, root_event_id STRING, ticket_type_id STRING, ticket_name STRING, category_name STRING, "
        "category_ref STRING, real_price DOUBLE, regular_price DOUBLE, currency STRING, status STRING, "
        "ticket_type STRING, delivery_type STRING, cart_item_id STRING, checkout_id STRING, origin STRING, "
        "sales_channel_id STRING, undershop_id STRING, seller_id STRING, slot_id STRING, slot_start_time STRING, "
        "personalized BOOLEAN, claimed BOOLEAN, expired BOOLEAN, " + _LINEAGE
    ),
    "raw_transactions": (
        "transaction_id STRING, seller_id STRING, customer_id STRING, event_id STRING, customer_name STRING, "
        "customer_firstname STRING, customer_lastname STRING, customer_email STRING, customer_phone STRING, "
        "customer_street STRING, customer_city STRING, customer_state STRING, customer_country STRING, "
        "customer_postal STRING, ticket_count BIGINT, currency STRING, regular_price DOUBLE, real_price DOUBLE, "
        "payment_charge DOUBLE, inner_charge DOUBLE, outer_charge DOUBLE, payment_method STRING, "
        "payment_status STRING, status STRING, origin STRING, sales_channel_id STRING, undershop_id STRING, "
        "checkout_id STRING, tax_rate DOUBLE, tickets_json STRING, " + _LINEAGE
    ),
    "raw_scans": (
        "scan_id STRING, ticket_id STRING, scan_time TIMESTAMP, event_id STRING, barcode STRING, "
        "customer_name STRING, ticket_type_id STRING, ticket_name STRING, device_id STRING, scan_type STRING, "
        "scan_result STRING, seller_id STRING, " + _LINEAGE
    ),
    "webhook_envelopes": "body STRING, signature STRING, received_at TIMESTAMP",
    "web_reports": (
        "load_id STRING, report STRING, fetched_at TIMESTAMP, row_index BIGINT, "
        "dimension_values ARRAY<STRING>, metric_values ARRAY<STRING>"
    ),
    "legacy_audit": (
        "line_no BIGINT, sheet_name STRING, seller STRING, event_name STRING, ticket_group STRING, "
        "ticket_type STRING, gl_code STRING, session_time STRING, identity_name STRING, identity_email STRING, "
        "cart_number STRING, order_number STRING, scan_code STRING, occurred_on STRING, audit_action STRING, "
        "by_identity STRING, payment_gateway STRING, before_discounts_price STRING, discount_amount STRING, "
        "fee_fixed_inside STRING, fee_percent_inside STRING, fee_fixed_outside STRING, fee_percent_outside STRING, "
        "before_fees_price STRING, after_fees_price STRING, revenue STRING, fee_refund_fixed STRING, "
        "fee_refund_percent STRING, checkout_rules STRING, code_groups STRING, codes STRING"
    ),
    "monitor_entries": (
        "entry_id BIGINT, job STRING, ts TIMESTAMP, kind STRING, severity STRING, state STRING, message STRING"
    ),
    "partners": (
        "sales_channel_id STRING, partner_name STRING, partner_type STRING, connection_type STRING, "
        "commission_rate DOUBLE, net_multiplier_adult DOUBLE, net_multiplier_other DOUBLE, is_active BOOLEAN, "
        "created_at TIMESTAMP"
    ),
    "ticket_types": (
        "ticket_type_id STRING, ticket_name STRING, base_price DOUBLE, ticket_category STRING, tax_rate DOUBLE, "
        "is_active BOOLEAN, updated_at TIMESTAMP"
    ),
    "event_docs": (
        "event_id STRING, name STRING, start STRING, `end` STRING, parent_id STRING, "
        "ticket_types ARRAY<STRUCT<_id: STRING, name: STRING, price: DOUBLE, amount: BIGINT, active: BOOLEAN, "
        "taxRate: DOUBLE, categoryRef: STRING>>, fetched_at TIMESTAMP"
    ),
    "venue_events": (
        "event_id STRING, event_name STRING, event_start TIMESTAMP, event_end TIMESTAMP, daily_capacity BIGINT, "
        "is_active BOOLEAN"
    ),
    "budget_sheet": "sheet STRING, line_no BIGINT, cells ARRAY<STRING>",
    "api_pages": "page_id BIGINT, endpoint STRING, request_id STRING, skip BIGINT, fetched_at TIMESTAMP, body STRING",
    "partner_seed": "seed_id STRING, uploaded_at TIMESTAMP, content STRING",
    "web_loads": "load_id STRING, start_date DATE, end_date DATE, fetched_at TIMESTAMP",
}
