"""Deletion of one customer's records, on the customer's request.

Orders and tickets go with all their versions, as soon as one version has the
customer's address; scans go with their tickets.  Landed envelopes and response
pages are cleaned as well, since a replay would bring the records back.  The
analytics fact stays: it holds no address, only its hash.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.functions.expressions import blank_to_null
from gatehouse.plans.releases import Release
from gatehouse.sources.api_pages import parsed_pages, text_at
from gatehouse.sources.tables import Landing

RAW = ("raw_tickets", "raw_transactions", "raw_scans", "legacy_audit")


def address(text: Column | str) -> Column:
    """An e-mail address as it is compared: without surrounding white space, in lower case; blank is NULL."""
    return F.lower(blank_to_null(text))


def first_customer(land: Landing) -> str | None:
    """Address on the order with the smallest id that has one; the smallest, if its rows differ."""
    known = land.raw_transactions.where(blank_to_null("customer_email").isNotNull())
    first = known.agg(F.min(F.struct("transaction_id", "customer_email")).alias("first")).first()["first"]
    return first and first["customer_email"]


class Customer:
    """One customer's address and the ids of the customer's orders and tickets."""

    def __init__(self, land: Landing, email: str | None):
        self.email = address(F.lit(email))
        self.text = (email or "").strip().lower()
        self.orders = land.raw_transactions.where(address("customer_email") == self.email).select("transaction_id").distinct()
        self.tickets = land.raw_tickets.where(address("customer_email") == self.email).select("ticket_id").distinct()
        self.ids = self.orders.toDF("id").unionByName(self.tickets.toDF("id"))

    def named_in(self, body: str) -> Column:
        """Whether a text has the address anywhere, and not as a part of a longer one."""
        if not self.text:
            return F.lit(False)
        return F.lower(F.coalesce(F.col(body), F.lit(""))).rlike(rf"(?<![\w.%+-]){re.escape(self.text)}(?![\w-]|\.\w)")

    def rows_kept(self, land: Landing) -> dict[str, DataFrame]:
        return {
            "raw_tickets": land.raw_tickets.join(self.tickets, "ticket_id", "left_anti").select(land.raw_tickets.columns),
            "raw_transactions": land.raw_transactions.join(self.orders, "transaction_id", "left_anti").select(land.raw_transactions.columns),
            "raw_scans": land.raw_scans.join(self.tickets, "ticket_id", "left_anti").select(land.raw_scans.columns),
            "legacy_audit": land.legacy_audit.where(~F.coalesce(address("identity_email") == self.email, F.lit(False))),
        }

    def envelopes_kept(self, envelopes: DataFrame) -> DataFrame:
        """Change events that neither name the address nor concern one of the customer's orders or tickets."""
        parsed = envelopes.where(~self.named_in("body")).withColumn("event", F.try_parse_json("body"))
        kinds = ("$.data.ticket", "$.data.transaction", "$.data.scan", "$.data")
        for field in ("_id", "ticketId"):
            parsed = parsed.withColumn("id", F.coalesce(*(text_at("event", f"{kind}.{field}") for kind in kinds))).join(self.ids, "id", "left_anti")
        return parsed.select(envelopes.columns)

    def pages_kept(self, pages: DataFrame) -> DataFrame:
        """Response pages without the customer's records; other pages stay byte for byte, unreadable ones with the address go."""
        parsed = parsed_pages(pages)
        records = parsed.select("page_id", F.posexplode("records").alias("place", "record"))
        by_email = records.where(address(text_at("record", "$.email")) == self.email).select("page_id", "place")
        named = records.select("page_id", "place", F.explode(F.array(text_at("record", "$._id"), text_at("record", "$.ticketId"))).alias("id"))
        by_id = named.join(self.ids, "id", "left_semi").select("page_id", "place")
        gone = by_email.unionByName(by_id).groupBy("page_id").agg(F.collect_set("place").alias("gone"))
        left = F.filter("records", lambda record, place: ~F.array_contains("gone", place))
        body = F.when(F.col("gone").isNull(), F.col("body")).otherwise(F.to_json(F.struct(left.alias("rows"), "total")))
        readable = F.col("records").isNotNull() | ~self.named_in("body")
        return parsed.where(readable).join(gone, "page_id", "left").withColumn("body", body).select(pages.columns)


def erase_customer(spark: SparkSession, data_dir: str, root: str, email: str | None) -> Release:
    """Writes the raw tables, envelopes and response pages without one customer's records, and publishes them together.

    A blank or unknown address deletes nothing, and a second run nothing more.
    """
    land = Landing(spark, data_dir)
    customer = Customer(land, email)
    release = Release(spark, root)
    for table, rows in customer.rows_kept(land).items():
        release.write(table, rows)
    release.write("webhook_envelopes", customer.envelopes_kept(land.webhook_envelopes))
    release.write("api_pages", customer.pages_kept(land.api_pages))
    return release.publish()


def erasure_report(spark: SparkSession, data_dir: str, release: Release) -> DataFrame:
    """Rows deleted from and kept in each raw table."""
    land = Landing(spark, data_dir)
    counts = []
    for table in RAW:
        versions = land[table].select(F.lit(1).alias("before"), F.lit(0).alias("after")).unionAll(release[table].select(F.lit(0), F.lit(1)))
        before, after = (F.coalesce(F.sum(version), F.lit(0)).cast("bigint") for version in ("before", "after"))
        counts.append(versions.agg(F.lit(table).alias("table_name"), (before - after).alias("rows_deleted"), after.alias("rows_kept")))
    report = counts[0]
    for more in counts[1:]:
        report = report.unionByName(more)
    return report
