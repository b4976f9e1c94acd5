"""Byte-level BPE encoding of long texts in overlapping chunks, and decoding.

A long text is cut into chunks that overlap.  Each chunk is split into
pre-tokens on its own, in parallel; inside an overlap, the scans of both chunks
find the same pre-token boundary again, and the text is stitched there.  What
lies between two stitches is encoded as one piece.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.texts import text_function, text_or_empty
from gatehouse.llm.token_counts import SPLIT

CHUNK_CHARS = 16_384
OVERLAP_CHARS = 1_024
#: Short texts whose ids a task holds at once.
ROWS_AT_ONCE = 500


class Codec:
    """Encodes texts to packed token ids and back, by the ranks of a vocabulary file."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={}
        )

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def decode(self, ids: bytes) -> bytes:
        """The raw bytes that the ids stand for, one after another."""
        return self.encoding.decode_bytes(np.frombuffer(ids, "<u4").tolist())


def resynchronised(text: str, start: int, end: int, pattern=regex.compile(SPLIT)) -> int | None:
    """The first boundary after ``start`` where scans from any earlier point agree.

    No pre-token holds white space after another character, so a boundary at
    such a place is found by every scan, wherever it began; text before and
    after it can be encoded apart.
    """
    for match in pattern.finditer(text, start, end):
        at = match.start()
        if at > start and text[at].isspace() and not text[at - 1].isspace():
            return at
    return None


def encode_chunk(codec: Codec, text: str, first: bool, last: bool, chunk: int, overlap: int) -> tuple:
    """The piece that a chunk is responsible for: its ids, or its text if an end is still open."""
    begin = 0 if first else resynchronised(text, 0, overlap)
    end = len(text) if last else resynchronised(text, chunk, len(text))
    part = text[begin or 0 : chunk if end is None else end]
    closed = begin is not None and end is not None
    return codec.encode(part) if closed else None, None if closed else part, end is not None


def joined(codec: Codec, parts: list) -> bytes:
    """Ids of a whole text from those of its chunks, in order; open pieces are encoded together."""
    ids, waiting = [], []
    for part in parts:
        if part["ids"] is not None:
            ids.append(part["ids"])
            continue
        waiting.append(part["open"])
        if part["closes"]:
            ids.append(codec.encode("".join(waiting)))
            waiting = []
    return b"".join(ids)


def whole_texts(codec: Codec, batch: pa.RecordBatch, rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """``doc_id`` and ``ids`` of a batch of texts, a few rows at a time: only these are Python strings."""
    for start in range(0, batch.num_rows, rows):
        part = batch.slice(start, rows)
        ids = pa.array([codec.encode(text) for text in part.column("text").to_pylist()], pa.binary())
        yield pa.record_batch([part.column("doc_id"), ids], names=["doc_id", "ids"])


def encode(docs: DataFrame, ranks: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Token ids of every text by the rank file at ``ranks``: ``doc_id`` and ``ids``.

    ``ids`` is binary, little-endian unsigned 32-bit integers, as training
    shards hold them.  There is one row for each row of ``docs``, repeated rows
    included; null counts as the empty text, which has no ids.  Other columns
    are ignored.  A text that has no white space in an overlap is encoded whole
    across it.
    """
    with open(ranks, "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    id_type = dict(texts.dtypes)["doc_id"]
    is_long = F.length("text") > chunk + overlap

    def encoded_whole(batches):
        codec = Codec(vocabulary.value)
        for batch in batches:
            yield from whole_texts(codec, batch)

    short = texts.where(~is_long).mapInArrow(encoded_whole, f"doc_id {id_type}, ids binary")

    def chunks_encoded(frames):
        codec = Codec(vocabulary.value)
        for frame in frames:
            rows = [
                encode_chunk(codec, text, k == 0, k == n - 1, chunk, overlap)
                for text, k, n in zip(frame["text"], frame["chunk"], frame["chunks"])
            ]
            parts = pd.DataFrame(rows, columns=["ids", "open", "closes"])
            yield pd.concat([frame[["doc_id", "text_key", "chunk"]].reset_index(drop=True), parts], axis=1)

    pieces = (
        texts.where(is_long)
        .select("doc_id", F.xxhash64("text").alias("text_key"), F.expr(f"regexp_extract_all(text, '(?s).{{1,{chunk}}}', 0)").alias("cut"))
        .select("doc_id", "text_key", F.size("cut").alias("chunks"), F.posexplode(with_overlap(F.col("cut"), overlap)).alias("chunk", "text"))
        .repartition("doc_id", "text_key", "chunk")
        .mapInPandas(chunks_encoded, f"doc_id {id_type}, text_key long, chunk int, ids binary, open string, closes boolean")
    )

    def stitched(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = Codec(vocabulary.value)
        for column in columns:
            yield pd.Series([joined(codec, parts) for parts in column], dtype=object)

    stitch = F.pandas_udf(stitched, "binary")
    # Copies of a row have equal chunks: the set holds each once, and the first chunk tells how many there are.
    long = (
        pieces.groupBy("doc_id", "text_key")
        .agg(F.sort_array(F.collect_set(F.struct("chunk", "ids", "open", "closes"))).alias("parts"), F.count_if(F.col("chunk") == 0).cast("int").alias("copies"))
        .select("doc_id", "copies", stitch("parts").alias("ids"))
        .select("doc_id", F.explode(F.array_repeat("ids", F.col("copies"))).alias("ids"))
    )
    return short.unionByName(long)


def with_overlap(cut: Column, overlap: int) -> Column:
    """Each part of a cut text, followed by the start of the next part."""
    return F.transform(cut, lambda part, k: F.concat(part, F.coalesce(F.substring(F.get(cut, k + 1), 1, overlap), F.lit(""))))


def list_of(function):
    return lambda values: [function(value) for value in values]


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """The bytes that each row's ``ids`` stand for: all columns, and ``decoded`` (binary)."""
    with open(ranks, "rb") as file:
        vocabulary = encoded.sparkSession.sparkContext.broadcast(file.read())
    bytes_of = text_function(lambda: list_of(Codec(vocabulary.value).decode), "binary")
    return encoded.withColumn("decoded", bytes_of("ids"))
