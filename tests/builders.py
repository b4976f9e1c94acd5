"""Small made-up tables for unit tests, with every column of the real schema.

Rows are dicts; missing columns are NULL.  Timestamps may be given as ISO
strings and are read as UTC.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructType, TimestampType

from gatehouse.sources.schemas import SCHEMAS


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(timezone.utc)


def utc(text: str) -> datetime:
    """A UTC instant as Spark returns it to Python (naive, in the pinned UTC zone)."""
    return ts(text).replace(tzinfo=None)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = StructType.fromDDL(SCHEMAS[name])
    return frame(spark, schema, rows)


def frame(spark: SparkSession, schema: StructType | str, rows: list[dict]) -> DataFrame:
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    out = []
    for r in rows:
        values = []
        for f in schema.fields:
            v = r.get(f.name)
            if isinstance(v, str) and isinstance(f.dataType, TimestampType):
                v = ts(v)
            if isinstance(v, str) and isinstance(f.dataType, DateType):
                v = date.fromisoformat(v)
            values.append(v)
        out.append(tuple(values))
    return spark.createDataFrame(out, schema)


def ticket(**kw) -> dict:
    base = {
        "ticket_id": "t1", "transaction_id": "x1", "customer_email": "a@example.test", "event_id": "e1",
        "root_event_id": "r1", "ticket_type_id": "tt1", "ticket_name": "Adult", "real_price": 26.0,
        "regular_price": 30.0, "status": "VALID", "sales_channel_id": "sch-web",
        "created_at": "2026-02-20T15:30:00Z", "updated_at": "2026-02-20T15:30:00Z",
        "ingested_at": "2026-02-21T11:00:00Z", "ingestion_batch_id": "catchup-20260221-1",
    }
    base.update(kw)
    return base


def transaction(**kw) -> dict:
    base = {
        "transaction_id": "x1", "customer_email": "a@example.test", "ticket_count": 1, "real_price": 52.0,
        "regular_price": 60.0, "inner_charge": 1.56, "outer_charge": 2.08, "payment_status": "RECEIVED",
        "checkout_id": "co-1", "created_at": "2026-02-20T15:30:00Z", "updated_at": "2026-02-20T15:30:00Z",
        "ingested_at": "2026-02-21T11:00:00Z", "ingestion_batch_id": "catchup-20260221-1",
    }
    base.update(kw)
    return base


def scan(**kw) -> dict:
    base = {
        "scan_id": "s1", "ticket_id": "t1", "scan_time": "2026-02-20T19:05:32.534Z", "device_id": "gate-1",
        "scan_type": "checkin", "scan_result": "approved", "ingested_at": "2026-02-21T11:00:00Z",
        "ingestion_batch_id": "catchup-20260221-1",
    }
    base.update(kw)
    return base


def ticket_type(**kw) -> dict:
    base = {"ticket_type_id": "tt1", "ticket_name": "Adult", "base_price": 26.0, "ticket_category": "adult",
            "tax_rate": 0.0, "is_active": True, "updated_at": "2026-01-01T00:00:00Z"}
    base.update(kw)
    return base


def partner(**kw) -> dict:
    base = {"sales_channel_id": "sch_p1", "partner_name": "Partner One", "partner_type": "ota",
            "net_multiplier_adult": 0.8, "net_multiplier_other": 0.7, "is_active": True,
            "created_at": "2025-01-01T00:00:00Z"}
    base.update(kw)
    return base
