"""Pipeline health from job logs, transform runs and table freshness.

Monitor entries hold log lines (``kind = 'log'``) and scheduled-run records
(``kind = 'run'``).  The expected job lists are parameters; each expected job
gets a row even when it left no entry.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

NOW = datetime(2026, 11, 16, 12, 0, tzinfo=timezone.utc)

# Jobs that write logs, in report order.
LOG_JOBS = ("ticketing-ingest", "web-ingest", "search-ingest", "ticketing-webhook", "daily-digest", "chat-summary")
# Scheduled warehouse transforms, in report order.
TRANSFORMS = (
    "Transform 1: Tickets",
    "Transform 2: Daily Revenue",
    "Transform 3: Daily Capacity",
    "Transform 4: Campaign Attribution",
)
MESSAGE_CHARS = 200


def _job_list(spark, jobs) -> DataFrame:
    return spark.createDataFrame([(j,) for j in jobs], StructType([StructField("job", StringType(), False)]))


def job_health_from_logs(
    entries: DataFrame, now: datetime = NOW, jobs=LOG_JOBS, window_hours: int = 3
) -> DataFrame:
    """Per expected job over the last hours: FAILED on any error, OK on a completion line, else NO_RUN."""
    start = F.lit(now) - F.expr(f"INTERVAL {window_hours} HOURS")
    recent = entries.filter(
        (F.col("kind") == "log") & (F.col("ts") > start) & (F.col("ts") <= F.lit(now)) & F.col("job").isin(*jobs)
    )
    per_job = recent.groupBy("job").agg(
        F.max(F.col("severity") == "ERROR").alias("_error"),
        F.max(F.coalesce(F.col("message").startswith("Complete:"), F.lit(False))).alias("_complete"),
        F.max(F.struct("ts", "entry_id", "message")).alias("_last"),
    )
    listed = _job_list(entries.sparkSession, jobs).join(per_job, "job", "left")
    status = (
        F.when(F.coalesce(F.col("_error"), F.lit(False)), F.lit("FAILED"))
        .when(F.coalesce(F.col("_complete"), F.lit(False)), F.lit("OK"))
        .otherwise(F.lit("NO_RUN"))
    )
    return listed.select(
        "job",
        status.alias("status"),
        F.substring(F.col("_last.message"), 1, MESSAGE_CHARS).alias("last_message"),
        F.col("_last.ts").alias("last_ts"),
    )


def transform_run_health(entries: DataFrame, log_health: DataFrame, transforms=TRANSFORMS) -> DataFrame:
    """Latest run state per transform, with the failure count over runs and job logs."""
    runs = entries.filter((F.col("kind") == "run") & F.col("job").isin(*transforms))
    latest = runs.groupBy("job").agg(F.max(F.struct("ts", "entry_id", "state")).alias("_r"))
    listed = _job_list(entries.sparkSession, transforms).join(latest, "job", "left")
    state = F.col("_r.state")
    status = (
        F.when(F.col("_r").isNull(), F.lit("NO_RUN"))
        .when(state == "FAILED", F.lit("FAILED"))
        .otherwise(F.lit("OK"))
    )
    per_transform = listed.select(
        "job", status.alias("status"), state.alias("state"), F.col("_r.ts").alias("run_time")
    )
    # Both inputs are a handful of rows (one per listed job); the count is a window over them.
    stacked = per_transform.withColumn("_transform", F.lit(True)).unionByName(
        log_health.select("status").withColumn("_transform", F.lit(False)), allowMissingColumns=True
    )
    failures = F.count_if(F.col("status") == "FAILED").over(Window.partitionBy())
    return (
        stacked.withColumn("failures", failures)
        .filter(F.col("_transform"))
        .select("job", "status", "state", "run_time", "failures")
    )


def data_freshness(tables: dict[str, DataFrame], now: datetime = NOW, stale_hours: float = 26.0) -> DataFrame:
    """Age of the newest landed row per table, stale beyond the threshold or when empty."""
    frames = []
    for name, (df, column) in tables.items():
        frames.append(
            df.filter(F.col(column) <= F.lit(now)).agg(F.max(column).alias("newest")).select(
                F.lit(name).alias("table_name"), "newest"
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    age = (F.unix_micros(F.lit(now)) - F.unix_micros(F.col("newest"))) / 3.6e9
    return out.select(
        "table_name", "newest", age.alias("age_hours"), (F.col("newest").isNull() | (age > stale_hours)).alias("stale")
    )
