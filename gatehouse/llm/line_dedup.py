"""Near-duplicate lines by an exact set-similarity join, in DataFrame operations only.

A line's tokens are its sequences of five words.  They are ordered by rarity,
rare ones first, so two similar lines must share one of their first tokens;
length, position of shared tokens and a bitmap of all tokens rule out most of the
pairs left, and the similarity of the rest is computed.  A line that has an earlier match is removed.
A line with fewer words, or in a script without spaces, is one token.

Equal lines are one before any shuffle, and a line is first compared with a few
candidates; only if none of them removes it are all others compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.llm.texts import few, stored

#: Buckets in which tokens are counted by hash, to tell common ones from rare ones.
BUCKETS = 1 << 16
#: 64-bit parts of the bitmap of a line's tokens; a power of two.
BITMAP_PARTS = 4
#: Lines just before a line that are among its first candidates.
NEAREST = 3


def split_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line`` (its number from 0) and ``said``, its text with spaces as the only blanks."""
    spaced = F.regexp_replace("text", r"[\x09\x0B-\x0D]", " ")  # once for each text; splitting at one character is faster
    return docs.select("doc_id", F.posexplode_outer(F.split(spaced, "\n")).alias("line", "said"))


def hashed_words(lines: DataFrame) -> DataFrame:
    """``lines`` with ``word``, the hashes of their words, in place of ``said``; none for lines without words."""
    word = F.transform(F.array_remove(F.split("said", " "), ""), lambda w: F.xxhash64(w)).alias("word")
    # A condition on the words would be checked below this step, which would split and hash every line twice.
    return lines.where(F.trim("said") != "").select(*[c for c in lines.columns if c != "said"], word)


def starts(words: int) -> Column:
    """Where the sequences of a line start; a shorter line is one sequence."""
    return F.sequence(F.lit(0), F.greatest(F.size("word") - words, F.lit(0)))


def token_at(start: Column, words: int) -> Column:
    """Hash of the sequence that starts there; words beyond the end are null and don't count."""
    return F.xxhash64(F.get("word", start), *[F.get("word", start + k) for k in range(1, words)])


def with_tokens(lines: DataFrame, words: int) -> DataFrame:
    """``lines`` with the ``hashes`` of their distinct word sequences in place of ``said``."""
    hashes = F.array_distinct(F.transform(starts(words), lambda start: token_at(start, words))).alias("hashes")
    return hashed_words(lines).select(*[c for c in lines.columns if c != "said"], hashes)


def lines_of(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``line`` and ``hashes`` of all lines that have words."""
    return with_tokens(split_lines(docs), words)


def mixed_bits(hashes: Column, count: int) -> Column:
    """A number below ``count``, a power of two, from the last bits of a token's hash."""
    return hashes.bitwiseAND(count - 1).cast("int")


def commonness(docs: DataFrame, words: int) -> Column:
    """An array literal: for each bucket of token hashes, the binary logarithm of its number of tokens, as the first byte of a key."""
    each = hashed_words(split_lines(docs)).select("word", F.explode_outer(starts(words)).alias("start"))
    counts = (
        each.groupBy(mixed_bits(token_at(F.col("start"), words), BUCKETS).alias("bucket"))
        .agg(F.ceil(F.log2(F.count("*") + 1)).alias("level")).collect()
    )
    levels = dict(map(tuple, counts))
    return F.split(F.lit(",".join(str(levels.get(k, 0) << 56) for k in range(BUCKETS))), ",").cast("array<bigint>")


def by_rarity(hashes: Column, levels: Column) -> Column:
    """Token keys in their global order: the level of the token's bucket, then its hash."""
    key = lambda h: F.get(levels, mixed_bits(h, BUCKETS)).bitwiseOR(F.shiftrightunsigned(h, 8))
    return F.sort_array(F.transform(hashes, key))


def tokens_of(ids: DataFrame, docs: DataFrame, places: DataFrame, words: int, versions: bool) -> DataFrame:
    """``id`` and all token ``hashes`` of the given lines, read again from the documents that hold them.

    Only the given lines are split into words.  A place is one line unless documents have ``versions``, rows that
    share a ``doc_id``: only then are the tokens shuffled to keep one row for each line.
    """
    wanted = stored(ids.join(places, "id"), "wanted-lines")
    texts = docs.select("doc_id", "text").join(few(wanted.select("doc_id").distinct()), "doc_id", "left_semi")
    tokens = with_tokens(split_lines(texts).join(few(wanted), ["doc_id", "line"]), words).select("id", "hashes")
    return stored(tokens.dropDuplicates(["id"]) if versions else tokens, "line-tokens")


def matching(pairs: DataFrame, tokens: DataFrame, percent: int) -> DataFrame:
    """The ``id`` of each ``later`` line whose Jaccard similarity to its ``earlier`` one is ``percent`` or more."""
    both = pairs.join(tokens.toDF("earlier", "a"), "earlier").join(tokens.toDF("later", "b"), "later").withColumn("shared", F.size(F.array_intersect("a", "b")))
    return both.where(100 * F.col("shared") >= percent * (F.size("a") + F.size("b") - F.col("shared"))).select(F.col("later").alias("id")).distinct()


def repeated_lines(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """``doc_id`` and ``repeated``: the numbers of its lines that match an earlier line.

    Only documents with such lines appear; see :func:`remove_repeated_lines`.
    """
    levels = commonness(docs, words)
    size = F.size("hashes")
    lines = stored(
        lines_of(docs, words)
        .select("doc_id", "line", size.alias("n"), by_rarity(F.col("hashes"), levels).alias("keys"))
        .select("doc_id", "line", F.xxhash64("keys").alias("id"), "n", F.slice("keys", 1, F.expr(f"n - cast(ceil({percent} * n / 100) as int) + 1")).alias("first")),
        "lines",
    )
    distinct = lines.groupBy("id").agg(F.min(F.struct("doc_id", "line")).alias("place"), F.first("n").alias("n"), F.first("first").alias("first"))
    per_key = Window.partitionBy("key")
    shared = stored(
        distinct.select("id", "place", "n", F.posexplode("first").alias("at", "key"))
        .withColumn("low", F.min("id").over(per_key)).withColumn("high", F.max("id").over(per_key))
        .where("low <> high").select("key", "id", "place", "n", "at"),
        "line-postings",
    )
    places = lines.groupBy("id").agg(F.min(F.struct("doc_id", "line")).alias("place")).select("id", "place.*")
    places = stored(places, "places")
    versions = not docs.groupBy("doc_id").count().where("count > 1").isEmpty()
    tokens = tokens_of(shared.select("id").distinct(), docs, places, words, versions)
    removed = stored(matching(stored(first_candidates(shared, percent), "line-pairs"), tokens, percent), "removed")
    still_open = stored(shared.join(removed, "id", "left_anti").select("key").distinct(), "open-keys")
    shared = stored(shared.join(still_open, "key", "left_semi"), "open-postings")
    bits = stored(bitmaps(tokens.join(shared, "id", "left_semi")), "line-bitmaps")
    rest = matching(stored(others(shared.join(bits, "id"), removed, percent), "line-pairs"), tokens, percent)
    removed = removed.union(rest).distinct().withColumn("matched", F.lit(True))
    return (
        lines.select("doc_id", "line", "id")
        .join(places.select("id", F.struct("doc_id", "line").alias("place")), "id")
        .join(removed, "id", "left")
        .where(F.col("matched") | (F.col("place") != F.struct("doc_id", "line")))
        .groupBy("doc_id").agg(F.collect_set("line").alias("repeated"))
    )


def can_match(a: Column, b: Column, percent: int) -> Column:
    """Whether length, and position of a shared token, let two lines be similar enough; both have ``n`` and ``at``."""
    rest = F.least(a["n"] - a["at"], b["n"] - b["at"])
    long_enough = 100 * F.least(a["n"], b["n"]) >= percent * F.greatest(a["n"], b["n"])
    return long_enough & ((100 + percent) * rest >= percent * (a["n"] + b["n"]))


def first_candidates(shared: DataFrame, percent: int) -> DataFrame:
    """A few earlier lines to compare each line with first, for each of its first tokens.

    They are the most central earlier line, which has the fewest rarer tokens of its
    own, and the nearest ones before it.  In a large family of edited copies nearly
    every line that has a match has one among these, so their number stays linear.
    """
    order = Window.partitionBy("key").orderBy("place", "id")
    line = F.struct("at", "place", "id", "n")
    central = F.min(line).over(order.rowsBetween(Window.unboundedPreceding, -1))
    before = F.array(central, *[F.lag(line, k).over(order) for k in range(1, NEAREST + 1)])
    near = shared.select(line.alias("later"), before.alias("before")).select("later", F.explode_outer("before").alias("earlier"))
    return near.where(can_match(F.col("earlier"), F.col("later"), percent)).select(F.col("earlier.id").alias("earlier"), F.col("later.id").alias("later")).distinct()


def bitmaps(tokens: DataFrame) -> DataFrame:
    """``id`` and ``bits``: each token flips one of the bits, so sets differ in at least as many tokens as bits."""
    place = mixed_bits(F.col("hash"), 64 * BITMAP_PARTS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place % 64)
    parts = [F.bit_xor(F.when(F.floor(place / 64) == k, bit).otherwise(0)).alias(f"part{k}") for k in range(BITMAP_PARTS)]
    each = tokens.select("id", F.explode_outer("hashes").alias("hash"))
    return each.groupBy("id").agg(*parts).select("id", F.struct(*[f"part{k}" for k in range(BITMAP_PARTS)]).alias("bits"))


def others(shared: DataFrame, removed: DataFrame, percent: int) -> DataFrame:
    """All candidates of the lines that aren't removed yet, after the length, position and bitmap filters."""
    a, b = shared.alias("a"), shared.join(removed, "id", "left_anti").alias("b")
    total = F.col("a.n") + F.col("b.n")
    # The shorter line shares a token among fewer of its first ones than the longer line does.
    indexed = F.when(F.col("a.n") <= F.col("b.n"), F.struct("a.n", "a.at")).otherwise(F.struct("b.n", "b.at"))
    among_first = indexed["at"] <= indexed["n"] - F.ceil(2 * percent * indexed["n"] / (100 + percent))
    unlike = sum(F.bit_count(F.col(f"a.bits.part{k}").bitwiseXOR(F.col(f"b.bits.part{k}"))) for k in range(BITMAP_PARTS))
    alike_enough = (100 + percent) * (total - unlike) >= 2 * percent * total
    sides = [F.struct(f"{side}.n", f"{side}.at") for side in "ab"]
    possible = can_match(*sides, percent) & among_first & alike_enough
    return a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.place") < F.col("b.place")) & possible).select(F.col("a.id").alias("earlier"), F.col("b.id").alias("later")).distinct()


def remove_repeated_lines(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """All columns of ``docs``, with ``text`` freed of lines that match an earlier one.

    A line matches where the Jaccard similarity of the sets of sequences of
    ``words`` words is ``percent`` or more; words stand between blanks.  Earlier means a smaller ``doc_id``, or a line further up
    in the same document.  Whether the earlier line stays itself doesn't matter.
    Lines with fewer than ``words`` words match only with the same words; lines
    without words stay.  Null and empty texts stay as they are.  Rows that share a ``doc_id`` are one document in
    several versions and are treated alike.  Lines are known by 64-bit digests.
    """
    found = stored(repeated_lines(docs, percent, words), "repeated").toDF("_doc_id", "_repeated")
    kept = F.filter(F.split("text", "\n"), lambda line, k: ~F.array_contains("_repeated", k))
    text = F.when(F.col("_repeated").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return docs.join(few(found), F.col("doc_id") == F.col("_doc_id"), "left").select(*[text.alias("text") if c == "text" else F.col(c) for c in docs.columns])
