"""Alignment of two tokenizers' tokens over the same text, and how often tokens meet.

Both token sequences are given by the byte offsets where their tokens end.  Where
two tokens end together, the text is cut into groups.  Most groups pair one token
with one, so the distance between the two positions stays the same over long
stretches: these are jumped by comparing ever longer slices of both end arrays at
that distance.  Only where they differ are single tokens stepped over, which gives
the distance for the next stretch.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gatehouse.llm.texts import slices, stored
from gatehouse.llm.token_counts import SPLIT, UNSETTLED, byte_characters

#: Characters that are tokenized at once; bounds the memory of a task.
SLICE_CHARS = 1_000_000

ALIGNED = "n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>"


def common_ends(a: list[int], b: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and in ``b`` of the ends that both hold.  Both ascend and have the same last value."""
    runs = [(0, 0, 0)]
    i = j = 0
    n = len(a)
    while i < n:
        end_a, end_b = a[i], b[j]
        if end_a == end_b:
            # Probe at this distance between the positions: one, two, four more ends at once, as long as all agree.
            run = probe = 1
            while i + run < n and a[i + run : i + run + probe] == b[j + run : j + run + probe]:
                run += probe
                probe *= 2
            while probe > 1:  # the first difference lies within the last probe
                probe //= 2
                if a[i + run : i + run + probe] == b[j + run : j + run + probe]:
                    run += probe
            run = min(run, n - i)
            runs.append((i, j, run))
            i += run
            j += run
        elif end_a < end_b:
            i += 1
        else:
            j += 1
    first_a, first_b, size = np.array(runs).T
    within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    return np.repeat(first_a, size) + within, np.repeat(first_b, size) + within


class Aligned(NamedTuple):
    """Tokens of one text, how many groups they form, the groups' digest and the linked pairs of ids."""

    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    groups_sha256: str = ""
    links: np.ndarray = np.empty(0, np.int64)


class Aligner:
    """Encodes texts with a byte-level tokenizer (A) and a sentence-piece model (B) and aligns the tokens."""

    def __init__(self, byte_level: str, pieces: bytes):
        definition = json.loads(byte_level)
        special = {t["id"]: t["content"].encode() for t in definition.get("added_tokens", [])}
        vocabulary = {at: entry for entry, at in definition["model"]["vocab"].items()} | special
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        self.bytes_a = [vocabulary[at] if at in special else bytes(byte_of[c] for c in vocabulary[at]) for at in range(len(vocabulary))]
        self.b = SentencePieceProcessor(model_proto=pieces)
        self.bytes_b = [self.piece_bytes(at) for at in range(self.b.get_piece_size())]
        self.size_a, self.size_b = (np.fromiter(map(len, known), np.int64, len(known)) for known in (self.bytes_a, self.bytes_b))
        # Ids follow the order of the merge rules, so they serve as ranks of the faster encoder.
        ranks = {entry: at for at, entry in enumerate(self.bytes_a) if at not in special}
        self.a = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.byte_level = byte_level
        # Ids as they are listed: followed by a comma within a side, by "|" between the sides, by ";" between groups.
        self.listed = np.array([f"{at}{mark}".encode() for mark in ",|;" for at in range(max(len(self.bytes_a), len(self.bytes_b)))])

    def piece_bytes(self, at: int) -> bytes:
        piece = self.b.id_to_piece(at)
        return bytes([int(piece[1:-1], 16)]) if self.b.is_byte(at) else piece.replace("▁", " ").encode()

    @cached_property
    def library(self) -> Tokenizer:
        """The tokenizer's own library, for characters on whose class its split pattern's versions may differ."""
        library = Tokenizer.from_str(self.byte_level)
        library.encode_special_tokens = True
        return library

    def ids_a(self, text: str) -> list[int]:
        if UNSETTLED.search(text):
            return self.library.encode(text, add_special_tokens=False).ids
        return self.a.encode_ordinary(text)

    def __call__(self, texts: list[str]) -> list[Aligned]:
        by_b = self.b.encode(texts, num_threads=1)
        return [self.align(f" {text}", b) if text else Aligned() for text, b in zip(texts, by_b)]

    def align(self, text: str, ids_b: list[int]) -> Aligned:
        ids_a, whole = self.ids_a(text), text.encode()
        if any(b"".join(map(known.__getitem__, ids)) != whole for known, ids in ((self.bytes_a, ids_a), (self.bytes_b, ids_b))):
            return Aligned()
        a, b = np.array(ids_a, np.int64), np.array(ids_b, np.int64)
        at_a, at_b = common_ends(np.cumsum(self.size_a[a]).tolist(), np.cumsum(self.size_b[b]).tolist())
        return Aligned(len(a), len(b), len(at_a), self.digest(a, b, at_a, at_b), a[at_a] << 32 | b[at_b])

    def digest(self, a: np.ndarray, b: np.ndarray, at_a: np.ndarray, at_b: np.ndarray) -> str:
        """SHA-256 of the groups, listed as ``a1,a2|b1;a3|b2,b3``."""
        marks = len(self.listed) // 3
        a, b = a.copy(), b.copy()
        a[at_a] += marks
        b[at_b] += 2 * marks
        # A group's A tokens follow all earlier B tokens; its B tokens follow all A tokens so far.
        before = np.repeat(np.append(0, at_b[:-1] + 1), np.diff(at_a, prepend=-1))
        so_far = np.repeat(at_a + 1, np.diff(at_b, prepend=-1))
        both = np.empty(len(a) + len(b), np.int64)
        both[np.arange(len(a)) + before] = a
        both[np.arange(len(b)) + so_far] = b
        listed = self.listed[both].tobytes().translate(None, b"\0")  # numpy fills short entries up with zero bytes
        return hashlib.sha256(listed[:-1]).hexdigest()


def align_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Aligned tokens of every text: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``groups_sha256`` and ``links``.

    ``byte_level`` is the path of a byte-level BPE file (tokenizer A, which gets
    the text after a space), ``pieces`` that of a sentence-piece model (B, which
    adds the space itself).  Strings of special tokens are plain text.  ``links``
    holds, for each place where an A and a B token end together, the A id times
    2**32 plus the B id.

    There is one row for each row of ``docs``, repeated rows included; other
    columns are ignored.  Texts that are null or empty, or that one of the
    tokenizers doesn't give back byte for byte, have no tokens: zeros, an empty
    digest and no links.
    """
    context = docs.sparkSession.sparkContext
    with open(byte_level, encoding="utf-8") as first, open(pieces, "rb") as second:
        files = context.broadcast((first.read(), second.read()))

    def aligned(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        align = Aligner(*files.value)
        for frame in frames:
            start = 0
            for texts in slices(frame["text"].tolist(), SLICE_CHARS):
                rows = pd.DataFrame(align(texts), columns=Aligned._fields)
                rows.insert(0, "doc_id", frame["doc_id"].iloc[start : start + len(texts)].to_numpy())
                start += len(texts)
                yield rows

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(aligned, f"doc_id {dict(texts.dtypes)['doc_id']}, {ALIGNED}")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in all texts, and whether no A id is linked more often to its B id.

    Two tokens that end together hold the same bytes up to the start of the
    shorter one, so one is an ending of the other.  A vocabulary has few such
    pairs: at most the bytes of all its tokens, and those of the other's,
    however large the corpus is.
    """
    counts = aligned.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    to_b = F.col("pair").bitwiseAND(0xFFFFFFFF)
    most = counts.groupBy(to_b.alias("b")).agg(F.max("n").alias("most"))
    return counts.withColumn("b", to_b).join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def alignment_strength(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Aligned tokens of every text, weighed by how often the same ids meet in the whole corpus.

    Columns as of ``align_tokens``, with ``links`` replaced by ``n_links``,
    ``n_best`` (links that are the most frequent ones of their B id, ties
    included) and ``count_sum`` (the links' corpus-wide counts, added up).
    """
    aligned = stored(align_tokens(docs, byte_level, pieces), "aligned")
    pairs = pair_counts(aligned).toPandas().sort_values("pair")
    known = docs.sparkSession.sparkContext.broadcast(tuple(pairs[name].to_numpy() for name in ("pair", "n", "best")))

    def weighed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair, n, best = known.value
        for frame in frames:
            found = (np.searchsorted(pair, links) for links in frame.pop("links"))
            weights = [(len(at), best[at].sum(), n[at].sum()) for at in found]
            yield frame.join(pd.DataFrame(weights, frame.index, ["n_links", "n_best", "count_sum"]))

    figures = aligned.mapInPandas(weighed, aligned.drop("links").schema.add("n_links", "long").add("n_best", "long").add("count_sum", "long"))
    return figures.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
