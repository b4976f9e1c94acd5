"""Access to the landed tables of one data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Known tables are read with their fixed schema; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatehouse.sources.schemas import SCHEMAS

# Tables a data folder may hold.
RAW_TABLES = (
    "raw_tickets",
    "raw_transactions",
    "raw_scans",
    "webhook_envelopes",
    "web_reports",
    "legacy_audit",
    "monitor_entries",
    "api_pages",
    "web_loads",
)
DIMENSION_TABLES = ("partners", "ticket_types", "event_docs", "venue_events", "budget_sheet", "email_recipients", "partner_seed")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


class Landing:
    """The tables of one data folder, read lazily and at most once per instance."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            reader = self.spark.read
            if name in SCHEMAS:
                reader = reader.schema(SCHEMAS[name])
            self._frames[name] = reader.parquet(table_path(self.data_dir, name))
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]
