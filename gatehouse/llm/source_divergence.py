"""How the sources of a language differ in the terms they use, and by which terms.

Each source's term frequencies are compared with those of every other source and
with those of its whole language.  The terms that mark a source most are found by
dominance: a term that is more frequent in the source and rarer in the language
than another can't mark it less.  Every partition keeps the terms that fewer than
k others dominate; only these meet, and are ranked exactly.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.llm.texts import stored

MIN_DOCUMENTS = 10
TOP_TERMS = 10

#: Frequencies are whole numbers out of this many.
SCALE = 1_000_000_000

#: Distinct terms that a task gathers before it hands on their counts; each takes some 400 bytes of its memory.
GATHERED_TERMS = 200_000
#: Rows of counts that are compared in one task.
BUCKET_ROWS = 500_000
#: Rows from which the undominated terms are chosen at once; small batches would cost more for each source than for their rows.
COMPARED_ROWS = 100_000
#: Frequencies, by term and source, that are compared at once.
TABLE_CELLS = 1_000_000

#: Upper-case ASCII letters become lower-case; letters and all bytes of non-ASCII characters stay; the rest parts terms.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower())

GROUP = ["lang", "source"]


def terms_of(text: str) -> list[bytes]:
    return text.encode().translate(TERM_BYTES).split()


def partial_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences and documents of each term by language and source, as far as one task has read."""
    counted: defaultdict = defaultdict(lambda: (Counter(), Counter()))

    def gathered() -> pd.DataFrame:
        rows = [(*key, term.decode(), n, present[term]) for key, (total, present) in counted.items() for term, n in total.items()]
        counted.clear()
        return pd.DataFrame(rows, columns=[*GROUP, "term", "n", "documents"])

    distinct = 0
    for frame in frames:
        for lang, source, text in zip(*(frame[name] for name in (*GROUP, "text"))):
            total, present = counted[lang, source]
            terms, known = terms_of(text), len(total)
            total.update(terms)
            present.update(set(terms))
            distinct += len(total) - known
            if distinct > GATHERED_TERMS:  # a frame of many texts may hold far more terms than that
                yield gathered()
                distinct = 0
    yield gathered()


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, its occurrences ``n`` and its ``documents``."""
    partial = docs.mapInPandas(partial_counts, "lang string, source string, term string, n long, documents long")
    # Tasks have summed their terms already: summing again before the shuffle takes longer than moving the rows.
    return partial.repartition(*GROUP, "term").groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def frequency(count: Column, total: Column, terms: Column) -> Column:
    """1 + SCALE * (count + 2) / (total + 2 * terms), rounded down; decimals hold the product of any count."""
    return 1 + F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * (count + 2).cast("decimal(20,0)"), (total + 2 * terms).cast("decimal(20,0)"))


def gain(p, q):
    """(p - q)**2 / (p + q), rounded down, for whole numbers up to about SCALE."""
    return (p - q) ** 2 // (p + q)


def undominated(rows: pd.DataFrame, k: int, block: int = 1_000) -> pd.DataFrame:
    """Terms of one source that fewer than ``k`` others dominate.

    A term dominates those that come later, are at most as frequent in the source
    and at least as frequent in the language.  In the order of terms, all that
    dominate a term stand before it; if there are ``k``, then ``k`` of them are
    kept themselves, so only kept terms have to be compared.
    """
    rows = rows.iloc[pc.sort_indices(pa.array(rows["term"], pa.string())).to_numpy()]  # Arrow compares strings by their UTF-8
    own, all_of_lang = rows["n"].to_numpy(), rows["lang_n"].to_numpy()
    kept = np.empty(0, np.int64)
    for start in range(0, len(rows), block):
        at = np.arange(start, min(start + block, len(rows)))
        above = ((own[kept] >= own[at, None]) & (all_of_lang[kept] <= all_of_lang[at, None])).sum(axis=1)
        for i in at[above < k]:
            if np.count_nonzero((own[kept] >= own[i]) & (all_of_lang[kept] <= all_of_lang[i])) < k:
                kept = np.append(kept, i)
    return rows.iloc[kept]


def gathered_rows(frames: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """The same rows in frames of at least that many, the last one aside."""
    part: list[pd.DataFrame] = []
    for frame in frames:
        part.append(frame)
        if sum(map(len, part)) >= rows:
            yield pd.concat(part)
            part = []
    if part:
        yield pd.concat(part)


def skyband(k: int):
    """The undominated terms of every source, of the rows that one partition holds."""

    def of_partition(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: dict[tuple, pd.DataFrame] = {}
        for frame in gathered_rows(frames, COMPARED_ROWS):
            for key, rows in frame.groupby(GROUP):
                kept[key] = undominated(pd.concat([kept[key], rows]) if key in kept else rows, k)
        yield from kept.values()

    return of_partition


def pair_gains(key: tuple, counts: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """Gains between every two sources of a language, summed over the terms of one bucket."""
    term, terms = pd.factorize(counts["term"])
    place = pd.Index(groups["source"]).get_indexer(counts["source"])
    absent, p = groups["p0"].to_numpy(np.int64), counts["p"].to_numpy(np.int64)
    sums = np.zeros((len(groups), len(groups)), np.int64)
    step = max(1, TABLE_CELLS // len(groups))
    for start in range(0, len(terms), step):
        own = (term >= start) & (term < start + step)
        table = np.tile(absent, (min(step, len(terms) - start), 1))
        table[term[own] - start, place[own]] = p[own]
        for i in range(len(groups)):
            sums[i] += gain(table[:, [i]], table).sum(axis=0)
    names = groups["source"].to_numpy()
    return pd.DataFrame({"lang": key[0], "source": np.repeat(names, len(names)), "item": np.tile(names, len(names)), "value": sums.reshape(-1)})


def divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, k: int = TOP_TERMS) -> DataFrame:
    """What sets the sources of each language apart: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    Terms are runs of ASCII letters and non-ASCII characters; only A to Z are
    lower-cased.  A language keeps the terms of at least ``min_documents`` of its
    documents.  Frequencies are smoothed by two occurrences and the gain between
    two of them is their squared difference over their sum, all in whole numbers.

    Rows of part ``pair`` give each source every other source of its language, by
    the gains of all terms; those of part ``term`` the ``k`` terms that are more
    frequent in the source than in its language, by their gain.  Ranks start at 1;
    ties go to the item that comes first in UTF-8.

    Null in ``text``, ``lang`` or ``source`` counts as the empty string, repeated
    rows count as often as they occur, and other columns are ignored.  A source
    without terms is compared all the same; a language without kept terms has
    gains of 0, a language of one source no pairs, an empty table no rows.
    """
    docs = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in (*GROUP, "text")))
    counts = stored(term_counts(docs), "term-counts")
    of_lang = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
    of_lang = of_lang.where(F.col("documents") >= min_documents).drop("documents")
    kept = stored(counts.drop("documents").join(of_lang, ["lang", "term"]), "kept-terms")

    langs = of_lang.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = kept.groupBy(*GROUP).agg(F.sum("n").alias("total"))
    groups = docs.select(*GROUP).distinct().join(langs, "lang", "left").join(totals, GROUP, "left").na.fill(0, ["terms", "lang_total", "total"])
    groups = stored(groups.withColumn("p0", F.when(F.col("terms") > 0, frequency(F.lit(0), F.col("total"), F.col("terms")))), "sources")
    rated = kept.join(groups, GROUP).withColumn("p", frequency(F.col("n"), F.col("total"), F.col("terms")))

    buckets = max(1, -(-kept.count() // BUCKET_ROWS))
    bucket = F.pmod(F.xxhash64("term"), F.lit(buckets)).alias("bucket")
    in_buckets = groups.where("terms > 0").withColumn("bucket", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))))
    gains = (
        rated.select(*GROUP, "term", "p", bucket).groupBy("lang", "bucket")
        .cogroup(in_buckets.select(*GROUP, "p0", "bucket").groupBy("lang", "bucket"))
        .applyInPandas(pair_gains, "lang string, source string, item string, value long")
    )
    others = groups.select(*GROUP).join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    pairs = others.join(gains.groupBy(*GROUP, "item").agg(F.sum("value").alias("value")), [*GROUP, "item"], "left").na.fill(0, ["value"])

    q = frequency(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    typical = rated.withColumn("q", q).where("p > q").select(*GROUP, "term", "n", "lang_n", "p", "q")
    best = typical.mapInPandas(skyband(k), typical.schema)
    terms = best.select(*GROUP, F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        by_value = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
        return rows.select(*GROUP, F.lit(part).alias("part"), "item", "value", F.row_number().over(by_value).alias("rank"))

    return ranked(pairs, "pair").unionByName(ranked(terms, "term").where(F.col("rank") <= k))
