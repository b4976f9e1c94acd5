"""The old ticketing system's audit export, typed line by line.

The export has one line per action per ticket, all cells as text.  Cells are
trimmed (blank is NULL), money cells become doubles (bad values NULL), times are
read in three layouts as UTC, e-mails are replaced by their hash, repeated lines
count once, and lines dated on or after the cutover are dropped (undated lines stay).
"""

from __future__ import annotations

from datetime import datetime, time, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.config import DEFAULT_RULES, VenueRules
from gatehouse.functions.expressions import blank_to_null, email_hash

# Money cells of the export.
MONEY_CELLS = (
    "before_discounts_price", "discount_amount", "fee_fixed_inside", "fee_percent_inside",
    "fee_fixed_outside", "fee_percent_outside", "before_fees_price", "after_fees_price",
    "revenue", "fee_refund_fixed", "fee_refund_percent",
)
TIME_CELLS = ("session_time", "occurred_on")
# Time layouts of the export, tried in this order; values carry no zone and are UTC.
TIME_LAYOUTS = ("M/d/yyyy H:mm", "yyyy-M-d H:mm:ss", "M/d/yyyy")


def parse_time(c: Column) -> Column:
    """First layout that parses, read as UTC whatever the session zone; else NULL."""
    utc = F.concat(c, F.lit(" +0000"))
    return F.coalesce(*[F.try_to_timestamp(utc, F.lit(f"{layout} Z")) for layout in TIME_LAYOUTS])


def parse_legacy_export(legacy_audit: DataFrame, rules: VenueRules = DEFAULT_RULES) -> DataFrame:
    """All typed columns of each distinct line, e-mail hashed, post-cutover lines dropped."""
    content = [c for c in legacy_audit.columns if c != "line_no"]
    distinct = legacy_audit.groupBy(*content).agg(F.min("line_no").alias("line_no"))
    text = [c for c in content if c not in MONEY_CELLS and c not in TIME_CELLS and c != "identity_email"]
    typed = distinct.select(
        "line_no",
        *[blank_to_null(c).alias(c) for c in text],
        *[blank_to_null(c).try_cast("double").alias(c) for c in MONEY_CELLS],
        *[parse_time(blank_to_null(c)).alias(c) for c in TIME_CELLS],
        F.when(blank_to_null("identity_email").isNotNull(), email_hash("identity_email")).alias("identity_email_hash"),
    )
    cutoff = F.lit(datetime.combine(rules.legacy_cutover, time(0), tzinfo=timezone.utc))
    kept = typed.filter(F.col("occurred_on").isNull() | (F.col("occurred_on") < cutoff))
    return kept.withColumn("source_sheet", F.col("sheet_name"))


def legacy_export_columns(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        "line_no", "scan_code", "audit_action", "occurred_on", "session_time", "identity_email_hash",
        "by_identity", "before_discounts_price", "revenue", "source_sheet",
    )
