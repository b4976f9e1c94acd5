"""Helpers that the text operators share."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from gatehouse.session import work_root

#: White space as the operators on words understand it: space and the ASCII controls tab to carriage return.
BLANKS = r"[\x20\x09-\x0D]+"


#: Rows of ids up to which they are sent to every task.
BROADCAST_ROWS = 1_000_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_or_empty(name: str = "text") -> Column:
    """The text column, with null as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet into the shared work folder and read back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation, and
    the file sizes let Spark choose later joins by what is really there.
    """
    spark: SparkSession = df.sparkSession
    path = f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def few(df: DataFrame) -> DataFrame:
    """``df``, marked for broadcasting if it has few rows; beyond that number joins shuffle both sides.

    For narrow tables only, whose rows hold ids.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def held_out_rows(key: Column) -> Column:
    """True for the third of rows that no model is fitted on, chosen by the CRC of the key's text."""
    return F.crc32(key.cast("string").cast("binary")) % 3 == 1


def text_function(make: Callable[[], Callable[[list[str]], object]], returns: DataType | str) -> Callable[..., Column]:
    """A Column function over texts, evaluated in Arrow batches.

    ``make`` runs once in each Python worker and returns the function that maps
    a list of texts to a list of results (or to a frame, for a struct).  Texts
    are handed over in slices of about four million characters, and the results
    of a slice are passed on before the next one is taken, so a worker never
    holds the results of a whole Arrow batch.
    """

    def batches(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        apply = make()
        for column in columns:
            for part in slices(column.tolist()):
                results = apply(part)
                yield results if isinstance(results, pd.DataFrame) else pd.Series(list(results))

    def frames(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        yield from batches(columns)

    struct = str(returns if isinstance(returns, str) else returns.simpleString()).startswith("struct")
    return F.pandas_udf(frames if struct else batches, returns)


def slices(texts: list[str], chars: int = 4_000_000) -> Iterator[list[str]]:
    """Consecutive parts of a list, each of at most ``chars`` characters or of one text."""
    part: list[str] = []
    size = 0
    for text in texts:
        if part and size + len(text) > chars:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part
