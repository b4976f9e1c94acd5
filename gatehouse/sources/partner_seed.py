"""The partner dimension from the versions of its seed file.

Each version holds all partners as one JSON array.  The newest version that is
an array counts, alone; its objects become the rows of the dimension.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.sources.api_pages import text_at, typed_at

TEXTS = ("sales_channel_id", "partner_name", "partner_type", "connection_type")
NUMBERS = ("commission_rate", "net_multiplier_adult", "net_multiplier_other")


def newest_seed(versions: DataFrame) -> DataFrame:
    """The objects of the newest version whose content is a JSON array, one row each."""
    content = F.when(F.col("content").rlike(r"\]\s*$"), F.try_parse_json("content"))
    arrays = versions.select("uploaded_at", "seed_id", F.try_variant_get(content, "$", "array<variant>").alias("partners"))
    newest = arrays.where(F.col("partners").isNotNull()).orderBy(F.desc("uploaded_at"), F.desc("seed_id")).limit(1)
    partners = newest.select(F.explode("partners").alias("partner"))
    return partners.where(F.schema_of_variant("partner").startswith("OBJECT"))


def partners_of_seed(versions: DataFrame, now: datetime) -> DataFrame:
    """The partner dimension: every row active and stamped with ``now``; what an object lacks is NULL."""
    return newest_seed(versions).select(
        *(text_at("partner", f"$.{name}").alias(name) for name in TEXTS),
        *(typed_at("partner", f"$.{name}", "double").alias(name) for name in NUMBERS),
        text_at("partner", "$.notes").alias("notes"),
        F.lit(True).alias("is_active"),
        F.lit(now).cast("timestamp").alias("created_at"),
        F.lit(now).cast("timestamp").alias("updated_at"),
    )
