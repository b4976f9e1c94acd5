"""Table maintenance as pure (target, source) -> DataFrame functions.

Parquet has no MERGE or DELETE, so each maintenance step computes the new
table contents and a plain Spark write replaces the table (see
``gatehouse.plans.store``).  Every function is deterministic: running it again on
the same inputs gives the same rows, which is what makes reruns safe.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.config import DEFAULT_RULES, VenueRules
from gatehouse.functions.expressions import local_date


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def upsert_by_key(target: DataFrame, source: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Matched rows are replaced whole (NULLs included), new keys inserted, nothing deleted.

    The source must hold one row per key; an empty source leaves the target as is.
    """
    keys = _keys(key)
    kept = target.join(source.select(*keys), keys, "left_anti")
    return kept.unionByName(source.select(*target.columns), allowMissingColumns=False)


def upsert_columns(target: DataFrame, source: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """On a match only ``columns`` change; other columns of the stored row survive.

    New keys are inserted with the source's values (NULL where the source has none).
    """
    s = source.select(key, *columns, F.lit(True).alias("_in_source"))
    t = target.withColumn("_in_target", F.lit(True))
    j = t.join(s.select(key, *[F.col(c).alias(f"_src_{c}") for c in columns], "_in_source"), key, "full_outer")
    out = []
    for c in target.columns:
        if c == key:
            out.append(F.col(key))
        elif c in columns:
            out.append(F.when(F.col("_in_source"), F.col(f"_src_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def insert_if_absent(target: DataFrame, source: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows of ``source`` whose key the target lacks: the rows to append.  First write wins."""
    keys = _keys(key)
    return source.join(target.select(*keys).distinct(), keys, "left_anti")


def replace_date_range(
    target: DataFrame, source: DataFrame, date_col: str, start: date, end: date, skip_delete: bool = False
) -> DataFrame:
    """Delete the inclusive date range from the target, then add the source rows.

    Rows with a NULL date are never deleted.  ``skip_delete`` turns it into an append.
    """
    d = F.col(date_col)
    kept = target if skip_delete else target.filter(d.isNull() | ~d.between(F.lit(start), F.lit(end)))
    return kept.unionByName(source, allowMissingColumns=True)


def append_with_lineage(rows: DataFrame, batch_id: str | Column, ingested_at: datetime | Column) -> DataFrame:
    """Stamp the load's time and batch id, given as values or as columns, on rows about to be appended."""
    return rows.withColumns(
        {"ingested_at": F.lit(ingested_at).cast("timestamp"), "ingestion_batch_id": F.lit(batch_id)}
    )


def newest_batch(raw: DataFrame) -> Column:
    """The batch id of the most recently ingested row, as a scalar subquery."""
    return raw.select(F.max_by("ingestion_batch_id", F.struct("ingested_at", "ingestion_batch_id"))).scalar()


def ingest_stats(sources: dict[str, tuple[DataFrame, str]], batch: str | Column) -> DataFrame:
    """Per source: rows fetched by a batch, keys new to the table, keys already present.

    A key is present when a row with it was ingested before the batch's first
    row; a key matched again counts as updated even when nothing changed.  The
    batch start is a scalar subquery, evaluated once and used as a literal.
    """
    batch_col = F.lit(batch) if isinstance(batch, str) else batch
    frames = []
    for name, (df, key) in sources.items():
        rows = df.filter(F.col("ingestion_batch_id") == batch_col)
        start = rows.select(F.min("ingested_at")).scalar()
        fetched = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        earlier = df.filter(F.col("ingested_at") < start).select(key).distinct().withColumn("_seen", F.lit(True))
        frames.append(
            fetched.join(earlier, key, "left").agg(
                F.lit(name).alias("source"),
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("fetched"),
                F.count_if(F.col("_seen").isNull()).alias("inserted"),
                F.count_if(F.col("_seen")).alias("updated"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def select_ingest_window(
    raw: DataFrame, start: date, end: date, ts_col: str = "updated_at", rules: VenueRules = DEFAULT_RULES
) -> DataFrame:
    """Rows whose business date of ``ts_col`` lies in [start, end], with their weekly chunk.

    ``chunk`` = floor(days since start / 7), the index of the backfill week.
    """
    day = local_date(F.col(ts_col), rules.zone)
    return raw.filter(day.between(F.lit(start), F.lit(end))).withColumn(
        "chunk", F.floor(F.datediff(day, F.lit(start)) / 7).cast("int")
    )


def week_chunks(raw: DataFrame, start: date, end: date, ts_col: str = "created_at",
                rules: VenueRules = DEFAULT_RULES) -> DataFrame:
    """Rows of [start, end] labelled with their weekly backfill chunk and its batch id.

    The batch id names the chunk's first day (``backfill-YYYYMMDD``), so a rerun
    of a chunk replaces exactly that chunk.
    """
    rows = select_ingest_window(raw, start, end, ts_col, rules)
    chunk_start = F.date_add(F.lit(start), F.col("chunk") * 7)
    return rows.withColumn("backfill_batch", F.concat(F.lit("backfill-"), F.date_format(chunk_start, "yyyyMMdd")))
