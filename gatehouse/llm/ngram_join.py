"""Similarity join of documents on word n-grams with vertical partitioning.

All n-grams have one global order, the common ones last.  Documents whose first
n-grams in this order share none can't be similar, so only those that do are
compared.  For the comparison the order is cut into fragments: the overlap of
two documents is counted in each fragment apart, and summed per pair.

Copies and large families of near copies don't lead to all their pairs.  Equal
sets of n-grams are one set; every set is first compared with the most central one
near it, and after that only sets of different components are compared.

N-grams are as large as the texts, so they are moved only for pairs whose parity
bitmaps, some thirty times smaller, leave it open whether they are similar enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.llm.components import connected_components
from gatehouse.llm.texts import few, stored

FRAGMENTS = 8
#: Counters of the sketch that tells common n-grams from rare ones, as a power of two.
COUNTER_BITS = 20
BLOCK = 1 << 14
CACHED_WORDS = 500_000

MIX = np.uint64(0x9E3779B97F4A7C15)


class Shingler:
    """Hashes the n-grams of a text: lower-case A-Z, words between blanks, all distinct n-grams."""

    def __init__(self, words: int):
        self.words = words
        self.known: dict[bytes, int] = {}

    def of_word(self, word: bytes) -> int:
        found = self.known.get(word)
        if found is None:
            found = self.known[word] = xxhash.xxh3_64_intdigest(word)
        return found

    def __call__(self, text: str | None) -> np.ndarray:
        """Sorted 64-bit hashes; a text with fewer words is one n-gram, one without words has none."""
        words = (text or "").encode().lower().split()
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        hashes = np.fromiter(map(self.of_word, words), np.uint64, len(words))
        if not hashes.size:
            return hashes
        size = min(self.words, hashes.size)
        last = hashes.size - size + 1
        total = np.full(last, size, np.uint64)
        for k in range(size):
            total = (total ^ hashes[k : k + last]) * MIX
            total ^= total >> np.uint64(29)
        return np.unique(total)


def set_id(shingles: np.ndarray) -> int:
    """A signed 64-bit digest of a set of n-grams."""
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).astype(np.int64)))


def parity_bits(shingles: np.ndarray) -> bytes:
    """One to two bits for each n-gram; every n-gram flips one of them, so two sets differ in at least as many n-grams as bits."""
    count = max(64, 1 << int(shingles.size).bit_length())
    odd = np.bincount((shingles & np.uint64(count - 1)).astype(np.int64), minlength=count) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """A lower bound of the number of n-grams that only one of two sets has, from their bitmaps."""
    short, long = sorted((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)), key=len)
    folded = np.bitwise_xor.reduce(long.reshape(-1, short.size), axis=0)
    return int(np.bitwise_count(folded ^ short).sum())


def described(docs: DataFrame, words: int) -> DataFrame:
    """Size, digest and bitmap of every document's set, and counts of n-grams by hash, in one pass over the texts.

    Rows with ``block`` hold counters of one task: how many sets have an n-gram
    in each bucket.
    """

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler, counts = Shingler(words), np.zeros(1 << COUNTER_BITS, np.int32)
        for frame in frames:
            rows = []
            for text in frame["text"]:
                shingles = shingler(text)
                counts[shingles >> np.uint64(64 - COUNTER_BITS)] += 1
                rows.append((shingles.size, set_id(shingles), parity_bits(shingles)) if shingles.size else (0, None, None))
            # A column of its own type: beside nulls, plain integers would be rounded to floats.
            keys = pd.array([key for _, key, _ in rows], dtype="Int64")
            yield pd.DataFrame({"doc_id": frame["doc_id"], "n": [r[0] for r in rows], "set": keys, "bits": [r[2] for r in rows], "block": None, "counts": None})
        blocks = counts.reshape(-1, BLOCK)
        used = np.flatnonzero(blocks.any(1))
        yield pd.DataFrame({"doc_id": None, "n": 0, "set": None, "bits": None, "block": used, "counts": [blocks[k].tobytes() for k in used]})

    id_type = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInPandas(describe, f"doc_id {id_type}, n long, set long, bits binary, block long, counts binary")


def commonness(rows: DataFrame) -> np.ndarray:
    """Binary logarithm of each bucket's count over all documents: one byte for each counter."""

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for frame in frames:
            for block, counts in zip(frame["block"], frame["counts"]):
                totals[block] = totals.get(block, 0) + np.frombuffer(counts, np.int32).astype(np.int64)
        yield pd.DataFrame({"block": list(totals), "levels": [np.ceil(np.log2(t + 1)).astype(np.uint8).tobytes() for t in totals.values()]})

    counters = rows.where(F.col("block").isNotNull()).select("block", "counts").repartition("block")
    levels = np.zeros((1 << COUNTER_BITS) // BLOCK * BLOCK, np.uint8).reshape(-1, BLOCK)
    for row in counters.mapInPandas(add, "block long, levels binary").collect():
        levels[row.block] = np.frombuffer(row.levels, np.uint8)
    return levels.ravel()


def prefixes(docs: DataFrame, words: int, percent: int, levels: np.ndarray) -> DataFrame:
    """The first n-grams of each set in the global order: ``gram``, ``set``, ``n``, ``at``, ``indexed``.

    Two sets that are similar enough share an n-gram that is among the first of
    the larger and among the still fewer ``indexed`` ones of the smaller.
    """
    shared = docs.sparkSession.sparkContext.broadcast(levels)

    def first_grams(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler, seen, levels = Shingler(words), set(), shared.value
        for frame in frames:
            parts = []
            for text in frame["text"]:
                shingles = shingler(text)
                if not (n := shingles.size) or (key := set_id(shingles)) in seen:
                    continue
                seen.add(key)
                level = levels[shingles >> np.uint64(64 - COUNTER_BITS)].astype(np.uint64)
                length = n - -(-percent * n // 100) + 1
                ordered = (level << np.uint64(57)) | (shingles >> np.uint64(7))
                grams = np.sort(np.partition(ordered, length - 1)[:length]).astype(np.int64)
                parts.append((grams, key, n, n - -(-2 * percent * n // (100 + percent)) + 1))
            sizes = [p[0].size for p in parts]
            if not parts:
                continue
            at = np.concatenate([np.arange(k) for k in sizes])
            yield pd.DataFrame({
                "gram": np.concatenate([p[0] for p in parts]),
                "set": np.repeat(np.array([p[1] for p in parts], np.int64), sizes),
                "n": np.repeat(np.array([p[2] for p in parts], np.int32), sizes),
                "at": at.astype(np.int32),
                "indexed": at < np.repeat([p[3] for p in parts], sizes),
            })

    return docs.select("text").mapInPandas(first_grams, "gram long, set long, n int, at int, indexed boolean")


def possible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs of sets (``a``, ``b``) that their sizes and bitmaps don't rule out."""

    @F.pandas_udf("long")
    def difference(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([least_difference(x, y) for x, y in zip(left, right)], dtype="int64")

    known = sets.select("set", "n", "bits")
    both = pairs.join(known.toDF("a", "na", "left"), "a").join(known.toDF("b", "nb", "right"), "b")
    total = F.col("na") + F.col("nb")
    return both.where((100 + percent) * (total - difference("left", "right")) >= 2 * percent * total).select("a", "b")


def similar(pairs: DataFrame, docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs of sets (``a``, ``b``) whose similarity reaches the threshold.

    Each set's n-grams are cut into fragments of the global hash order; a pair's
    overlap is counted per fragment and summed.  The fragments of ``b`` go straight
    to those of ``a``.  Rows that repeat a ``doc_id`` repeat a fragment's count,
    which is taken once, and only texts with the wanted set are cut.
    """
    pairs = stored(possible(pairs, sets, percent), "candidates")
    names = sets.select("set", "doc_id")

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(words)
        for frame in frames:
            rows = []
            for a, key, text in zip(frame["a"], frame["set"], frame["text"]):
                shingles = shingler(text)
                if not shingles.size or set_id(shingles) != key:
                    continue
                edges = np.searchsorted(shingles >> np.uint64(61), np.arange(FRAGMENTS + 1))
                rows += [(a, k, key, shingles.size, shingles[i:j].tobytes()) for k, (i, j) in enumerate(zip(edges, edges[1:])) if j > i]
            yield pd.DataFrame(rows, columns=["a", "fragment", "set", "n", "grams"])

    def fragments(wanted: DataFrame) -> DataFrame:
        named = stored(wanted.join(names, "set"), "involved")
        texts = docs.select("doc_id", "text").join(few(named), "doc_id").select("a", "set", "text")
        return texts.mapInPandas(cut, "a long, fragment int, set long, n long, grams binary")

    @F.pandas_udf("long")
    def shared(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True).size for x, y in zip(left, right)], dtype="int64")

    left = fragments(pairs.select("a", F.col("a").alias("set")).distinct()).select("a", "fragment", F.col("n").alias("na"), F.col("grams").alias("left"))
    right = fragments(pairs.select("a", F.col("b").alias("set"))).select("a", "fragment", F.col("set").alias("b"), F.col("n").alias("nb"), F.col("grams").alias("right"))
    overlap = left.join(right, ["a", "fragment"]).select("a", "b", "na", "nb", "fragment", shared("left", "right").alias("both"))
    counted = overlap.distinct().groupBy("a", "b", "na", "nb").agg(F.sum("both").alias("both"))
    return counted.where(100 * F.col("both") >= percent * (F.col("na") + F.col("nb") - F.col("both"))).select("a", "b")


def join_ngrams(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents whose distinct word n-grams have a Jaccard similarity of ``percent`` or more.

    Returns ``doc_id``, ``n_shingles`` (size of the set) and ``component_id``,
    the smallest ``doc_id`` that links lead to, itself included; one row for each
    row of ``docs``.  A text with fewer words than ``words`` is one n-gram.  Null
    texts and texts without words have no n-grams and link with nothing.  Other
    columns are ignored.  Sets are known by 64-bit digests.
    """
    rows = stored(described(docs, words), "sets")
    known = rows.where(F.col("block").isNull()).select("doc_id", "n", "set", "bits")
    sets = stored(known.where(F.col("set").isNotNull()).groupBy("set", "n", "bits").agg(F.min("doc_id").alias("doc_id")), "classes")

    per_gram = Window.partitionBy("gram")
    postings = prefixes(docs, words, percent, commonness(rows))
    shared = stored(
        postings.withColumn("low", F.min("set").over(per_gram)).withColumn("high", F.max("set").over(per_gram))
        .where("low <> high").select("gram", "set", "n", "at", "indexed"),
        "postings",
    )
    links = stored(similar(stars(shared, percent), docs, sets, words, percent), "links")
    labels = connected_components(links)
    rest = similar(unlinked(shared, labels, percent), docs, sets, words, percent)
    names = sets.select(F.col("set").alias("node"), "doc_id")
    all_links = links.union(rest).join(names.toDF("a", "doc_a"), "a").join(names.toDF("b", "doc_b"), "b")
    components = connected_components(all_links.select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b")))
    classes = sets.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("set", F.coalesce("component", "doc_id").alias("component"))
    return known.join(classes, "set", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def stars(shared: DataFrame, percent: int) -> DataFrame:
    """One candidate pair for each set: itself and the most central set that it shares first n-grams with.

    An original is more central than its edited copies: few of its n-grams are its own.
    """
    share = shared.groupBy("set").agg((F.count("*") / (F.first("n") * (100 - percent) + 100)).alias("share"))
    center = Window.partitionBy("gram")
    near = (
        shared.join(share, "set")
        .withColumn("center", F.max(F.struct("share", "set", "n")).over(center))
        .select("set", "n", F.col("center.set").alias("center"), F.col("center.n").alias("m"))
        .where((F.col("set") != F.col("center")) & (100 * F.least("n", "m") >= percent * F.greatest("n", "m")))
    )
    best = near.groupBy("set", "center").count().groupBy("set").agg(F.max_by("center", F.struct("count", "center")).alias("center"))
    return best.select(F.col("center").alias("a"), F.col("set").alias("b"))


def unlinked(shared: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs of sets that share a first n-gram but no component yet."""
    labelled = shared.select("gram", "set", "n", "at", "indexed").join(labels.toDF("set", "label"), "set", "left").withColumn("label", F.coalesce("label", "set"))
    several = labelled.groupBy("gram").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high").select("gram")
    open_rows = stored(labelled.join(several, "gram", "left_semi"), "open-postings")
    a, b = open_rows.where("indexed").alias("a"), open_rows.alias("b")
    # What two sets can share from here on is bounded by the shorter rest behind the common n-gram.
    rest = F.least(F.col("a.n") - F.col("a.at"), F.col("b.n") - F.col("b.at"))
    ordered = (F.col("a.n") < F.col("b.n")) | ((F.col("a.n") == F.col("b.n")) & (F.col("a.set") < F.col("b.set")))
    possible = (100 * F.col("a.n") >= percent * F.col("b.n")) & ((100 + percent) * rest >= percent * (F.col("a.n") + F.col("b.n")))
    same_gram = F.col("a.gram") == F.col("b.gram")
    return a.join(b, same_gram & ordered & possible & (F.col("a.label") != F.col("b.label"))).select(F.col("a.set").alias("a"), F.col("b.set").alias("b")).distinct()
