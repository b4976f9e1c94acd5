"""Landed response pages of the ticketing vendor.

A page's ``body`` is JSON text with its records in ``rows``, or in ``docs`` if
there are no ``rows``, and the number of records that the request has in all in
``total``.  Requests overlap, pages are fetched twice and some bodies are broken,
so records are read from whatever pages are sound, each in its newest version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_at(value: str, path: str) -> Column:
    """Text below ``path`` of a parsed JSON value; NULL where it is missing or null."""
    return F.try_variant_get(F.col(value), path, "string")


def typed_at(value: str, path: str, kind: str) -> Column:
    """A value below ``path``, read from its text; NULL where it can't be read as ``kind``."""
    text = text_at(value, path)
    return F.try_to_timestamp(text) if kind == "timestamp" else text.try_cast(kind)


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Every page with its ``records`` (NULL if the body has none), its ``total`` and the ``reason`` for having no records."""
    body = F.when(F.col("body").rlike(r"\}\s*$"), F.try_parse_json("body"))  # the parser ignores what follows an object
    rows = F.try_variant_get("parsed", "$.rows", "variant")
    found = F.when(rows.isNull() | F.is_variant_null(rows), F.try_variant_get("parsed", "$.docs", "variant")).otherwise(rows)
    return (
        pages.withColumn("parsed", body)
        .withColumn("records", F.try_variant_get(found, "$", "array<variant>"))
        .withColumn("total", typed_at("parsed", "$.total", "bigint"))
        .withColumn("reason", F.when(F.col("parsed").isNull(), "not a JSON object").when(F.col("records").isNull(), "no records"))
        .drop("parsed")
    )


def newest_records(pages: DataFrame, fields: dict[str, Column]) -> DataFrame:
    """One row per endpoint and record id, with ``fields`` as the record's newest page has them.

    ``fields`` are expressions over ``record``.  The newest page has the greatest
    ``fetched_at``, then ``page_id``; within a page the last occurrence counts.
    Versions are compared while rows are still on the reading side, so only one
    row per record and task is shuffled.
    """
    records = parsed_pages(pages).select("endpoint", "page_id", "fetched_at", F.posexplode("records").alias("place", "record"))
    versions = records.withColumn("record_id", text_at("record", "$._id")).where(F.col("record_id") != "").select(
        "endpoint", "record_id", F.struct("fetched_at", "page_id", "place", *(field.alias(name) for name, field in fields.items())).alias("version")
    )
    newest = versions.groupBy("endpoint", "record_id").agg(F.max("version").alias("version"))
    return newest.select("endpoint", "record_id", "version.page_id", "version.fetched_at", *(F.col("version")[name].alias(name) for name in fields))


def read_api_pages(pages: DataFrame) -> DataFrame:
    """Every ticket, order and scan of the landed pages, once and in its newest version."""
    text = {"event_id": "eventId", "sales_channel_id": "salesChannelId", "status": "status"}
    fields = {name: text_at("record", f"$.{field}") for name, field in text.items()}
    fields["real_price"] = typed_at("record", "$.realPrice", "double")
    fields |= {name: typed_at("record", f"$.{field}", "timestamp") for name, field in (("created_at", "createdAt"), ("updated_at", "updatedAt"))}
    return newest_records(pages, fields)


def documents(pages: DataFrame, endpoint: str, document_schema: str) -> DataFrame:
    """The newest version of an endpoint's records as whole documents, for the mappers of ``gatehouse.sources.vendor``."""
    kinds = dict(field.strip().split(" ", 1) for field in document_schema.split(","))
    fields = {name: text_at("record", f"$.{name}") if kind == "STRING" else typed_at("record", f"$.{name}", kind) for name, kind in kinds.items()}
    return newest_records(pages.where(F.col("endpoint") == endpoint), fields).select(*kinds)


def unread_pages(pages: DataFrame) -> DataFrame:
    """Pages without records to read, with the reason, so that they can be fetched again."""
    return parsed_pages(pages).where(F.col("reason").isNotNull()).select("page_id", "endpoint", "request_id", "skip", "fetched_at", "reason", "body")


def short_requests(pages: DataFrame) -> DataFrame:
    """Requests whose pages hold fewer different records than their total, or that have no total at all."""
    parsed = parsed_pages(pages)
    totals = parsed.groupBy("endpoint", "request_id").agg(F.max("total").alias("total"))
    records = parsed.select("endpoint", "request_id", F.explode("records").alias("record"))
    held = records.withColumn("record_id", text_at("record", "$._id")).where(F.col("record_id") != "").groupBy("endpoint", "request_id").agg(F.count_distinct("record_id").alias("held"))
    both = totals.join(held, ["endpoint", "request_id"], "left").na.fill(0, ["held"])
    return both.where(F.col("total").isNull() | (F.col("held") < F.col("total"))).select("endpoint", "request_id", "held", "total")
