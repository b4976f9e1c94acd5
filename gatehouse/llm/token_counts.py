"""Token counts by rank-synchronous merging of ragged numpy arrays.

A byte-level BPE vocabulary is applied to many pre-tokens at once: their bytes
lie one after another in one array, and in each step every pre-token merges its
lowest-ranked pair.  Only the number of symbols that survive is kept.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from heapq import heapify, heappop, heappush

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.texts import text_function, text_or_empty

#: How byte-level vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters beyond these ranges may belong to different classes in different
#: Unicode versions; texts that hold one are split by the tokenizer's own library.
UNSETTLED = re.compile(r"[^\u0000-\u0557\u2010-\u2027\u2030-\u205e\u3041-\u3096\u4e00-\u9fa5\uac00-\ud7a3]")

NEVER = np.iinfo(np.int64).max
CACHED_PIECES = 400_000
#: Bytes from which a piece is merged with an index of its pairs by rank, instead of looking at all its symbols in each step.
LONG_PIECE = 2_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(spare)) for b in range(256)]


class PairMerger:
    """The merge rules of a byte-level BPE vocabulary as arrays."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.of_byte = np.array([vocab[c] for c in byte_characters()], np.int64)
        keys = np.array([(vocab[a] << 32) | vocab[b] for a, b in merges], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.rank = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank]
        self.rules = dict(zip(keys.tolist(), range(len(keys))))

    def ranks(self, symbols: np.ndarray) -> np.ndarray:
        """Rank of each symbol's pair with its successor; NEVER where no rule merges it."""
        pairs = (symbols[:-1] << 32) | symbols[1:]
        at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        return np.append(np.where(self.keys[at] == pairs, self.rank[at], NEVER), NEVER)

    def count_long(self, piece: bytes) -> int:
        """Symbols left of one long piece: each step merges the lowest rank at all its places, and ranks only the pairs beside them."""
        symbols = self.of_byte[np.frombuffer(piece, np.uint8)].tolist()
        left = end = len(symbols)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        places: dict[int, list[int]] = defaultdict(list)
        for i in range(end - 1):
            if (rank := self.rules.get((symbols[i] << 32) | symbols[i + 1])) is not None:
                places[rank].append(i)
        lowest = list(places)
        heapify(lowest)
        while lowest:
            rank = heappop(lowest)
            for i in sorted(places.pop(rank)):
                j = after[i]
                if j == end or symbols[i] < 0 or self.rules.get((symbols[i] << 32) | symbols[j]) != rank:
                    continue  # an earlier merge took one of the two
                symbols[i], symbols[j] = int(self.merged[rank]), -1
                after[i] = after[j]
                if after[i] < end:
                    before[after[i]] = i
                left -= 1
                for a, b in ((before[i], i), (i, after[i])):
                    if a >= 0 and b < end and (new := self.rules.get((symbols[a] << 32) | symbols[b])) is not None:
                        if new not in places:
                            heappush(lowest, new)
                        places[new].append(a)
        return left

    def count(self, pieces: list[bytes]) -> np.ndarray:
        """Number of symbols left of each non-empty piece after all merges."""
        long = np.array([len(p) >= LONG_PIECE for p in pieces], bool)
        if long.any():
            counts = np.zeros(len(pieces), np.int64)
            counts[long] = [self.count_long(p) for p in pieces if len(p) >= LONG_PIECE]
            counts[~long] = self.count([p for p in pieces if len(p) < LONG_PIECE])
            return counts
        counts = np.fromiter(map(len, pieces), np.int64, len(pieces))
        symbols = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), counts)
        while symbols.size:
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            rank = self.ranks(symbols)
            rank[first[1:] - 1] = NEVER  # a piece's last symbol has no successor
            size = np.diff(np.append(first, symbols.size))
            lowest = np.repeat(np.minimum.reduceat(rank, first), size)
            hits = np.flatnonzero((rank == lowest) & (lowest != NEVER))
            if not hits.size:
                break
            # In a run like "aaa" the pairs overlap: every other one merges, from the left.
            order = np.arange(hits.size)
            run = np.maximum.accumulate(np.where(np.append(True, np.diff(hits) != 1), order, 0))
            hits = hits[(order - run) % 2 == 0]
            symbols[hits] = self.merged[rank[hits]]
            np.subtract.at(counts, owner[hits], 1)
            keep = lowest != NEVER
            keep[hits + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return counts


class TokenCounter:
    """Counts tokens as the tokenizer file's own library would, special strings included."""

    def __init__(self, definition: str):
        data = json.loads(definition)
        self.merger = PairMerger(data["model"])
        special = [t["content"] for t in data.get("added_tokens", [])]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.split = regex.compile(SPLIT)
        self.definition = definition
        self.library = None
        self.known: dict[str, int] = {}

    def pieces(self, text: str) -> list[str]:
        if not UNSETTLED.search(text):
            return self.split.findall(text)
        if self.library is None:
            from tokenizers import Tokenizer

            self.library = Tokenizer.from_str(self.definition).pre_tokenizer
        return [text[a:b] for _, (a, b) in self.library.pre_tokenize_str(text)]

    def __call__(self, texts: list[str]) -> list[int]:
        totals, split = [], []
        for text in texts:
            parts = self.special.split(text) if self.special else [text]
            totals.append(len(parts) - 1)
            split.append([p for part in parts if part for p in self.pieces(part)])
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        if new := list({p for pieces in split for p in pieces} - self.known.keys()):
            self.known.update(zip(new, self.merger.count([p.encode() for p in new]).tolist()))
        count = self.known.__getitem__
        return [n + sum(map(count, pieces)) for n, pieces in zip(totals, split)]


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """Tokens of every text by the byte-level BPE file at ``tokenizer``.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens), one row for each row of ``docs``; a null text
    counts as empty and has no tokens.  Other columns are ignored, repeated rows
    stay, and a text without white space is one piece however long it is.

    The file is read once, where the query is planned, and sent to the workers.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    tokens = text_function(lambda: TokenCounter(definition.value), "long")
    text = text_or_empty()
    return (
        docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens"))
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
