"""Web-analytics and search reports landed as positional rows.

Each landed row holds ``dimension_values`` and ``metric_values`` as lists of
strings in the order the report requested them.  A decoder is a column spec:
names by position, with a default for short lists and for values that do not
parse.  Dimension 0 is the date (``yyyyMMdd``; ``yyyy-MM-dd`` for search).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_SET = "(not set)"

# Column specs per report: dimensions after the date, then (metric, type) pairs.
SESSIONS_DIMS = ("source", "medium", "campaign", "default_channel_group", "device_category", "country", "city", "landing_page")
SESSIONS_METRICS = (
    ("sessions", "bigint"), ("engaged_sessions", "bigint"), ("total_users", "bigint"), ("new_users", "bigint"),
    ("page_views", "bigint"), ("avg_session_duration", "double"), ("bounce_rate", "double"),
    ("conversions", "bigint"), ("event_count", "bigint"),
)
PURCHASES_DIMS = ("transaction_id", "source", "medium", "campaign", "default_channel_group", "device_category", "country", "city")
PURCHASES_METRICS = (("items_purchased", "bigint"), ("purchase_revenue", "double"))
OVERVIEW_MAIN_METRICS = (
    ("active_users", "bigint"), ("active_1_day_users", "bigint"), ("active_7_day_users", "bigint"),
    ("active_28_day_users", "bigint"), ("total_users", "bigint"), ("new_users", "bigint"), ("sessions", "bigint"),
    ("engaged_sessions", "bigint"), ("avg_session_duration", "double"), ("page_views", "bigint"),
)
OVERVIEW_EXTRA_METRICS = (
    ("engagement_rate", "double"), ("conversions", "bigint"), ("user_engagement_duration", "double"),
    ("event_count", "bigint"), ("total_users", "bigint"), ("new_users", "bigint"),
)
PAGES_DIMS = ("page_path", "page_title")
PAGES_METRICS = (
    ("page_views", "bigint"), ("active_users", "bigint"), ("new_users", "bigint"), ("engaged_sessions", "bigint"),
    ("avg_session_duration", "double"), ("bounce_rate", "double"), ("conversions", "bigint"), ("event_count", "bigint"),
)
TECHNOLOGY_DIMS = ("device_category", "operating_system", "browser", "screen_resolution")
TECHNOLOGY_METRICS = (
    ("sessions", "bigint"), ("total_users", "bigint"), ("new_users", "bigint"), ("engaged_sessions", "bigint"),
    ("avg_session_duration", "double"), ("bounce_rate", "double"), ("conversions", "bigint"),
)
ACQUISITION_DIMS = ("first_user_source", "first_user_medium", "first_user_campaign", "first_user_channel_group")
ACQUISITION_METRICS = (
    ("new_users", "bigint"), ("total_users", "bigint"), ("sessions", "bigint"), ("engaged_sessions", "bigint"),
    ("conversions", "bigint"), ("user_engagement_duration", "double"),
)
SEARCH_KEYS = ("query", "page", "device", "country")
SEARCH_METRICS = (("clicks", "double"), ("impressions", "double"), ("ctr", "double"), ("position", "double"))


def report_date(report: Column | None = None) -> Column:
    """Date in dimension 0: ``yyyy-MM-dd`` for search, ``yyyyMMdd`` otherwise; NULL if invalid."""
    d0 = F.get(F.col("dimension_values"), 0)
    r = F.col("report") if report is None else report
    return F.when(r == "search", F.try_to_date(d0, "yyyy-MM-dd")).otherwise(
        F.try_to_date(d0, "yyyyMMdd")
    )


def replace_date_range(web_reports: DataFrame) -> DataFrame:
    """Rows that survive reloads: per (report, date), only the newest load's rows.

    The newest load is the greatest ``fetched_at``, then the greatest ``load_id``.
    Rows whose date does not parse are all kept.  The winners are one row per
    (report, date); their join back to the rows is broadcast while small.
    """
    dated = web_reports.withColumn("report_date", report_date())
    winners = (
        dated.filter(F.col("report_date").isNotNull())
        .groupBy("report", "report_date")
        .agg(F.max(F.struct("fetched_at", "load_id")).alias("_w"))
        .select("report", "report_date", F.col("_w.fetched_at").alias("_f"), F.col("_w.load_id").alias("_l"))
    )
    kept = dated.join(winners, ["report", "report_date"], "inner").filter(
        (F.col("fetched_at") == F.col("_f")) & (F.col("load_id") == F.col("_l"))
    ).drop("_f", "_l")
    return kept.unionByName(dated.filter(F.col("report_date").isNull()))


def replayed_loads(web_reports: DataFrame, web_loads: DataFrame) -> DataFrame:
    """Rows that are left when all loads run in order, each clearing its date range before it appends its rows.

    Loads run in order of ``fetched_at``, then ``load_id``.  A row is cleared by any
    later load whose range covers its date, even by one that returned nothing, so
    only the last load that covers a date matters.  A load that isn't listed
    clears nothing.  Adds ``report_date`` and ``loaded_at``; rows without a valid
    date are left out.
    """
    days = web_loads.where("start_date <= end_date").select(
        F.explode(F.sequence("start_date", "end_date")).alias("report_date"), F.struct("fetched_at", "load_id").alias("load")
    )
    last = days.groupBy("report_date").agg(F.max("load").alias("last"))
    ran = web_loads.select("load_id", F.col("fetched_at").alias("ran_at"))
    rows = web_reports.withColumn("report_date", report_date()).where(F.col("report_date").isNotNull()).join(ran, "load_id", "left")
    rows = rows.withColumn("loaded_at", F.coalesce("ran_at", "fetched_at")).drop("ran_at").join(last, "report_date", "left")
    return rows.where(F.col("last").isNull() | (F.struct(F.col("loaded_at").alias("fetched_at"), "load_id") >= F.col("last"))).drop("last")


def _dims(names, default: str = NOT_SET, start: int = 1) -> list[Column]:
    v = F.col("dimension_values")
    return [F.coalesce(F.get(v, i + start), F.lit(default)).alias(n) for i, n in enumerate(names)]


def _metrics(spec) -> list[Column]:
    v = F.col("metric_values")
    zero = {"bigint": F.lit(0).cast("bigint"), "double": F.lit(0.0)}
    return [F.coalesce(F.get(v, i).try_cast(t), zero[t]).alias(n) for i, (n, t) in enumerate(spec)]


def _decode(kept: DataFrame, report: str, dims, metrics, lineage: Sequence[str], default: str = NOT_SET) -> DataFrame:
    return kept.filter((F.col("report") == report) & F.col("report_date").isNotNull()).select(
        "report_date", *_dims(dims, default), *_metrics(metrics), *lineage
    )


def decode_web_sessions(kept: DataFrame, lineage: Sequence[str] = ()) -> DataFrame:
    return _decode(kept, "sessions", SESSIONS_DIMS, SESSIONS_METRICS, lineage)


def decode_web_purchases(kept: DataFrame, lineage: Sequence[str] = ()) -> DataFrame:
    """Purchase rows with a usable transaction id; repeated purchases stay."""
    rows = _decode(kept, "purchases", PURCHASES_DIMS, PURCHASES_METRICS, lineage)
    return rows.filter(~F.col("transaction_id").isin("", NOT_SET))


def decode_web_pages(kept: DataFrame, lineage: Sequence[str] = ()) -> DataFrame:
    return _decode(kept, "pages", PAGES_DIMS, PAGES_METRICS, lineage)


def decode_web_technology(kept: DataFrame, lineage: Sequence[str] = ()) -> DataFrame:
    return _decode(kept, "technology", TECHNOLOGY_DIMS, TECHNOLOGY_METRICS, lineage)


def decode_web_acquisition(kept: DataFrame, lineage: Sequence[str] = ()) -> DataFrame:
    return _decode(kept, "acquisition", ACQUISITION_DIMS, ACQUISITION_METRICS, lineage)


def decode_search_analytics(kept: DataFrame, lineage: Sequence[str] = ()) -> DataFrame:
    """Search rows: missing keys are empty strings, missing metrics 0."""
    return _decode(kept, "search", SEARCH_KEYS, SEARCH_METRICS, lineage, default="")


def decode_web_overview(kept: DataFrame, lineage: Sequence[str] = ()) -> DataFrame:
    """One row per day (and load, if ``lineage`` names one): the main overview report left-joined to the extra one.

    Returning users are max(0, total - new), from the extra report when it has
    the day, else from the main one.  Missing extras are 0.
    """
    from gatehouse.operators.dedupe import keep_earliest

    key = ["report_date", *lineage]
    main = keep_earliest(
        kept.filter((F.col("report") == "overview_main") & F.col("report_date").isNotNull()),
        key,
        [F.col("row_index")],
    ).select(*key, *_metrics(OVERVIEW_MAIN_METRICS))
    extra_cols = _metrics(OVERVIEW_EXTRA_METRICS)
    extra = keep_earliest(
        kept.filter((F.col("report") == "overview_extra") & F.col("report_date").isNotNull()),
        key,
        [F.col("row_index")],
    ).select(
        *key,
        *[c.alias(f"x_{n}") for c, (n, _) in zip(extra_cols, OVERVIEW_EXTRA_METRICS)],
        F.lit(True).alias("x_present"),
    )
    j = main.join(extra, key, "left")
    has_x = F.col("x_present").isNotNull()
    returning = F.when(
        has_x, F.greatest(F.lit(0).cast("bigint"), F.col("x_total_users") - F.col("x_new_users"))
    ).otherwise(F.greatest(F.lit(0).cast("bigint"), F.col("total_users") - F.col("new_users")))
    return j.select(
        "report_date", "active_users", "active_1_day_users", "active_7_day_users", "active_28_day_users",
        "total_users", "new_users", returning.alias("returning_users"), "sessions", "engaged_sessions",
        "avg_session_duration", "page_views",
        F.coalesce("x_engagement_rate", F.lit(0.0)).alias("engagement_rate"),
        F.coalesce("x_conversions", F.lit(0).cast("bigint")).alias("conversions"),
        F.coalesce("x_user_engagement_duration", F.lit(0.0)).alias("user_engagement_duration"),
        F.coalesce("x_event_count", F.lit(0).cast("bigint")).alias("event_count"),
        *lineage,
    )


#: The tables that web and search reports are kept in, with the decoder of each.
TABLES = {
    "sessions": decode_web_sessions,
    "purchases": decode_web_purchases,
    "overview": decode_web_overview,
    "pages": decode_web_pages,
    "technology": decode_web_technology,
    "acquisition": decode_web_acquisition,
    "search": decode_search_analytics,
}
