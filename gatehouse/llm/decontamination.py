"""Search for benchmark items in documents with the q-gram lemma.

A passage that differs from an item of n characters by at most k edits shares
at least n - q + 1 - kq of its q-grams, and all of them near one diagonal.  So
shared q-grams are counted in overlapping bands of diagonals, and only where the
count reaches this bound is the passage aligned with the item, inside its band.

Texts also quote items in part, or lose single lines of them.  Where enough
q-grams of an item lie close together, those on near diagonals are joined to
parts, each part is aligned by itself, and half of the item is enough.

Separators and table rules repeat the same few q-grams, and each would meet all its
repeats in the items.  Both sides therefore count a pattern's repeats once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.texts import text_function, text_or_empty

Q = 12
#: Items shorter than this are too common as phrases to tell a leak.
LEAST_CHARS = 25
#: Characters of an item between two shared q-grams, up to which both can belong to one part; tried in turn.
GAPS = (3 * Q, Q + 1, 1)
#: How far the diagonals of neighbours in one part can lie apart.
DRIFT = 3
#: Characters of benchmark items that are sent to the tasks at once; a larger benchmark is searched in several blocks.
BLOCK_CHARS = 4_000_000
FILTER_BITS = 22
#: Longest pattern, in characters, whose immediate repeats count once.
PERIOD = 8


def normal_codes(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case code points with each run of blanks as one space, and where each stood in the text."""
    low = text.lower()
    if len(low) != len(text):  # some capitals become two characters
        low = "".join(c.lower()[0] for c in text)
    codes = np.frombuffer(low.encode("utf-32-le", "surrogatepass"), np.uint32)
    blank = (codes == 32) | ((codes >= 9) & (codes <= 13))
    kept = np.flatnonzero(~(blank & np.append(False, blank[:-1])))
    return without_repeats(np.where(blank, np.uint32(32), codes)[kept], kept)


def without_repeats(codes: np.ndarray, origin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both arrays without the characters that end a q-gram equal to one that began up to ``PERIOD`` characters before.

    A row of dashes shrinks to twelve characters, words and numbers stay.
    """
    again = np.zeros(codes.size, bool)
    grams = gram_hashes(codes)
    for period in range(1, min(PERIOD, grams.size - 1) + 1):
        again[Q - 1 + period :] |= grams[period:] == grams[:-period]
    return (codes[~again], origin[~again]) if again.any() else (codes, origin)


def gram_hashes(codes: np.ndarray) -> np.ndarray:
    """Hash of the twelve characters from each position on."""
    if codes.size < Q:
        return codes[:0]
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]
    fours = (pairs[:-2] ^ (pairs[:-2] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + pairs[2:]
    fours ^= fours >> np.uint32(13)
    return (fours[:-8] * np.uint32(0xC2B2AE35) + fours[4:-4]) * np.uint32(0x27D4EB2F) + fours[8:]


@dataclass(frozen=True)
class Match:
    edits: int
    start: int
    end: int


def aligned(item: np.ndarray, text: np.ndarray, low: int, high: int, budget: int) -> Match | None:
    """The best place of a whole item in a text on the diagonals ``low`` to ``high``, within the budget.

    Cells are addressed by row and diagonal: cell d of row i stands for the
    first i characters of the item and a passage that ends before i + d.
    """
    diagonals = np.arange(low, high + 1)
    far = item.size + 1
    cost = np.where((diagonals >= 0) & (diagonals <= text.size), 0, far)
    begin = diagonals.copy()
    width = diagonals.size
    for i, char in enumerate(item):
        at = diagonals + i
        inside = (at >= 0) & (at < text.size)
        step = np.where(inside, cost + (text[np.clip(at, 0, text.size - 1)] != char), far)
        skipped = np.append(cost[1:] + 1, far)
        skipped[(at + 1 > text.size) | (at + 1 < 0)] = far
        start = np.where(step <= skipped, begin, np.append(begin[1:], 0))
        best = np.minimum(step, skipped)
        # Characters that only the text has: the cheapest cell to the left, plus its distance.
        order = np.arange(width)
        reach = (best - order) * width - order
        source = -np.minimum.accumulate(reach) % width
        cost = np.minimum(best[source] + order - source, far)
        begin = start[source]
    if cost.min() > budget:
        return None
    found = int(cost.argmin())
    return Match(int(cost[found]), int(begin[found]), int(diagonals[found]) + item.size)


class Searcher:
    """All q-grams of a block of items, and the search for them."""

    def __init__(self, items: list[tuple], edit_share: float):
        self.edit_share = edit_share
        coded = [(key, normal_codes(text)[0]) for key, text in items]
        coded = [(key, codes) for key, codes in coded if codes.size >= Q + PERIOD]
        self.ids = [key for key, _ in coded]
        self.codes = [codes for _, codes in coded]
        size = np.array([c.size for c in self.codes], np.int64)
        self.budget = np.minimum((edit_share * size).astype(np.int64), (size - Q) // Q)
        self.bound = size - Q + 1 - Q * self.budget
        self.width = self.budget + 1
        self.size = size
        grams = [gram_hashes(c) for c in self.codes]
        sizes = np.array([g.size for g in grams], np.int64)
        item = np.repeat(np.arange(len(grams)), sizes)
        at = np.arange(item.size) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        hashes = np.concatenate([np.zeros(0, np.uint32), *grams])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.item, self.at = hashes[order], item[order], at[order]
        self.seen = np.zeros(1 << FILTER_BITS, bool)
        self.seen[self.hashes >> np.uint32(32 - FILTER_BITS)] = True

    def shared(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Item, place in the item and place in the text of each shared q-gram."""
        position = np.flatnonzero(self.seen[hashes >> np.uint32(32 - FILTER_BITS)])
        first = np.searchsorted(self.hashes, hashes[position], "left")
        count = np.searchsorted(self.hashes, hashes[position], "right") - first
        total = int(count.sum())
        entry = np.repeat(first - np.append(0, np.cumsum(count)[:-1]), count) + np.arange(total)
        return self.item[entry], self.at[entry], np.repeat(position, count)

    def regions(self, item: np.ndarray, at: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Item and band of each region that shares enough q-grams, as rows."""
        band = (position - at) // self.width[item]
        keys, shared = np.unique((item << 40) + band + (1 << 39), return_counts=True)
        # A band of double width begins at every band, so no region is cut by an edge.
        following = np.append((keys[1:] == keys[:-1] + 1) * shared[1:], 0) if keys.size else shared
        item = keys >> 40
        before = np.append(False, keys[1:] == keys[:-1] + 1) if keys.size else keys
        enough = (shared + following >= self.bound[item]) | (before & (shared >= self.bound[item]))
        return np.stack([item, (keys & ((1 << 40) - 1)) - (1 << 39)], 1)[enough]

    def passages(self, item: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Item and first character of each passage that may hold half of the item in parts, as rows.

        A passage has four times the item's length and begins at every half of
        that.  A part has two q-grams for each 25 characters, or three for 50.
        """
        keys, shared = np.unique((item << 40) + position // (2 * self.size[item]), return_counts=True)
        following = np.append((keys[1:] == keys[:-1] + 1) * shared[1:], 0) if keys.size else shared
        item = keys >> 40
        enough = (shared + following > self.size[item] // (2 * LEAST_CHARS)) & (self.size[item] >= 2 * LEAST_CHARS)
        return np.stack([item, (keys & ((1 << 40) - 1)) * 2 * self.size[item]], 1)[enough]

    def in_parts(self, item: int, text: np.ndarray, at: np.ndarray, position: np.ndarray) -> Match | None:
        """An item of which the text holds at least half, in parts that share the given q-grams.

        The edits are those inside the parts and the characters that are in none.
        """
        codes = self.codes[item]
        held, edits, start, end = np.zeros(codes.size, bool), 0, text.size, 0
        diagonal = position - at
        order = np.argsort(diagonal, kind="stable")
        group = np.cumsum(np.diff(diagonal[order], prepend=diagonal[order[0]]) > DRIFT)
        order = order[np.lexsort((at[order], group))]
        at, diagonal = at[order], diagonal[order]
        for gap in GAPS:
            edges = np.flatnonzero((np.diff(group, prepend=-1) > 0) | (np.diff(at, prepend=0) > gap))
            for i, j in zip(edges, np.append(edges[1:], at.size)):
                first, last = int(at[i]), int(at[j - 1]) + Q
                if last - first < LEAST_CHARS or held[first:last].all():
                    continue
                budget = int(self.edit_share * (last - first))
                near = diagonal[i:j] + first
                match = aligned(codes[first:last], text, int(near.min()) - budget, int(near.max()) + budget, budget)
                if match:
                    held[first:last] = True
                    edits, start, end = edits + match.edits, min(start, match.start), max(end, match.end)
        missing = int(codes.size - held.sum())
        return Match(missing + edits, start, end) if 2 * missing <= codes.size else None

    def __call__(self, text: str) -> list[dict]:
        """The best match of each item that the text holds."""
        codes, origin = normal_codes(text)
        best: dict[int, Match] = {}
        items, at, position = self.shared(gram_hashes(codes))
        for item, band in self.regions(items, at, position):
            if item in best and best[item].edits == 0:
                continue
            width, budget = int(self.width[item]), int(self.budget[item])
            low = int(band) * width - budget
            match = aligned(self.codes[item], codes, low, low + 2 * width + 2 * budget, budget)
            if match and (item not in best or match.edits < best[item].edits):
                best[item] = match
        whole = set(best)
        for item, first in self.passages(items, position):
            if item in whole:
                continue
            inside = (items == item) & (position >= first) & (position < first + 4 * self.size[item])
            match = self.in_parts(item, codes, at[inside], position[inside])
            if match and (item not in best or match.edits < best[item].edits):
                best[item] = match
        return [
            {"item_id": self.ids[k], "edits": m.edits, "start": int(origin[m.start]), "end": int(origin[m.end - 1]) + 1} for k, m in sorted(best.items())
        ]


def blocks(benchmark: DataFrame) -> list[list[tuple]]:
    """The benchmark's items in blocks of bounded size; the driver holds one at a time per call of the list."""
    items = benchmark.select("item_id", "text").where(F.length("text") >= LEAST_CHARS).distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = -(-chars // BLOCK_CHARS)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, count)))
    return [[tuple(row) for row in items.where(part == k).orderBy("item_id", "text").collect()] for k in range(count)]


def benchmark_matches(benchmark: DataFrame, edit_share: float = 0.06) -> Column:
    """Items of ``benchmark`` (``item_id``, ``text``) in a row's ``text``.

    An array of ``item_id``, ``edits``, ``start`` and ``end`` in code points,
    empty where nothing matches: an item counts as found where a passage equals
    it but for case, blanks and edits of at most ``edit_share`` of its length, or where
    parts of 25 characters or more, each as equal, hold at least half of it close
    together.  Then ``edits`` also counts its characters outside the parts, and ``start``
    and ``end`` enclose them.  Immediate repeats of up to eight characters, as in
    separators, count once.  Items shorter than 25 characters, and those of hardly
    more than blanks or one repeated pattern, are not looked for.
    Null and empty texts hold none.
    """
    item_type = dict(benchmark.dtypes)["item_id"]
    returns = f"array<struct<item_id:{item_type},edits:int,start:int,end:int>>"
    found = []
    for items in blocks(benchmark):
        shared = benchmark.sparkSession.sparkContext.broadcast(items)

        def search(shared=shared):
            searcher = Searcher(shared.value, edit_share)
            return lambda texts: [searcher(text) for text in texts]

        found.append(text_function(search, returns)(text_or_empty()))
    return reduce(lambda a, b: F.concat(a, b), found) if found else F.array().cast(returns)


def find_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.06) -> DataFrame:
    """One row for each document and benchmark item in it: ``doc_id``, ``item_id``, ``edits``, ``start``, ``end``.

    Only documents with a match appear; see :func:`benchmark_matches`.  Repeated
    rows of ``docs`` give repeated matches; other columns are ignored.
    """
    return docs.select("doc_id", F.explode(benchmark_matches(benchmark, edit_share)).alias("match")).select("doc_id", "match.*")
