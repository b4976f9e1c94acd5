"""Field-level audits of the entity documents carried by webhook envelopes."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# Top-level fields of a ticket document that the ticket table stores.
KNOWN_TICKET_FIELDS = (
    "_id", "transactionId", "barcode", "secret", "customerId", "name", "firstname", "lastname", "email",
    "eventId", "rootEventId", "ticketTypeId", "ticketName", "categoryName", "categoryRef", "realPrice",
    "regularPrice", "currency", "status", "type", "deliveryType", "cartItemId", "checkoutId", "origin",
    "salesChannelId", "underShopId", "sellerId", "slotId", "slotStartTime", "personalized", "claimed",
    "expired", "createdAt", "updatedAt",
)


def document_text(triaged: DataFrame) -> Column:
    """The entity document's JSON text as received (wrapped, or bare in ``data``)."""
    body = F.col("body")
    wrapped = F.when(F.col("entity") == "ticket", F.get_json_object(body, "$.data.ticket")).when(
        F.col("entity") == "transaction", F.get_json_object(body, "$.data.transaction")
    ).when(F.col("entity") == "scan", F.get_json_object(body, "$.data.scan")).when(
        F.col("entity") == "event", F.get_json_object(body, "$.data.event")
    )
    return F.coalesce(wrapped, F.get_json_object(body, "$.data"))


def schema_drift(triaged: DataFrame) -> DataFrame:
    """Top-level ticket fields outside the stored field list, per channel (case-sensitive)."""
    tickets = triaged.filter((F.col("outcome") == "accepted") & (F.col("entity") == "ticket"))
    text = F.get_json_object(F.col("body"), "$.data.ticket")
    known = F.array(*[F.lit(k) for k in KNOWN_TICKET_FIELDS])
    extra = tickets.select(
        F.get_json_object(F.col("body"), "$.data.ticket.salesChannelId").alias("sales_channel_id"),
        F.explode(F.array_except(F.coalesce(F.json_object_keys(text), F.array().cast("array<string>")), known)).alias("key"),
    )
    return extra.groupBy("sales_channel_id", "key").agg(F.count(F.lit(1)).alias("documents"))


def _walk(node, path: str, token: str, prefix: str, out: list) -> None:
    if isinstance(node, dict):
        for k, v in node.items():
            p = f"{path}.{k}" if path else k
            if token in k.lower() or (isinstance(v, str) and v.startswith(prefix)):
                out.append([p, v if isinstance(v, str) or v is None else json.dumps(v, separators=(",", ":"), ensure_ascii=False)])
            _walk(v, p, token, prefix, out)
    elif isinstance(node, list):
        for i, v in enumerate(node):
            p = f"{path}[{i}]"
            if isinstance(v, str) and v.startswith(prefix):
                out.append([p, v])
            _walk(v, p, token, prefix, out)


def matching_fields(token: str, prefix: str):
    """Vectorised helper: JSON text -> JSON-encoded [path, value] pairs that match."""

    @pandas_udf("array<string>")
    def match(texts: pd.Series) -> pd.Series:
        def one(text):
            if text is None:
                return []
            try:
                doc = json.loads(text)
            except ValueError:
                return []
            out: list = []
            _walk(doc, "", token, prefix, out)
            return [json.dumps(pair) for pair in out]

        return texts.map(one)

    return match


def search_document_fields(triaged: DataFrame, token: str = "shop", prefix: str = "us_") -> DataFrame:
    """Fields at any depth whose lower-cased key contains ``token`` or whose text starts with ``prefix``.

    Paths join keys with ``.`` and array positions as ``[i]``.  Redelivered
    bodies give the same fields and count once.
    """
    docs = triaged.filter(F.col("outcome") == "accepted").select(
        "body", "entity_id", document_text(triaged).alias("doc")
    ).dropDuplicates(["body"])
    pairs = docs.select(
        "body", "entity_id", F.explode(matching_fields(token.lower(), prefix)(F.col("doc"))).alias("pair")
    ).select("body", "entity_id", F.from_json("pair", "array<string>").alias("pv"))
    return (
        pairs.select("body", "entity_id", F.col("pv")[0].alias("path"), F.col("pv")[1].alias("value"))
        .dropDuplicates(["body", "path", "value"])
        .select("entity_id", "path", "value")
    )
