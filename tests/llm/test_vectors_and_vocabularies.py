"""Nearest vectors, aligned tokenizers and source differences, each against a plain version."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from gatehouse.llm import source_divergence
from gatehouse.llm.source_divergence import divergence
from gatehouse.llm.token_alignment import alignment_strength, common_ends
from gatehouse.llm.vector_search import nearest

VECTORS = "extra string, vec_id long, embedding array<double>"


def rows_of(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def plain_nearest(vectors: dict, queries: list, k: int) -> list[tuple]:
    whole = {i: [int(np.floor(256 * x)) for x in v] for i, v in vectors.items()}
    rows = []
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        rows += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(rows)


def test_nearest_vectors_equal_a_full_comparison_over_shards_blocks_ties_and_copies(spark):
    random.seed(5)
    vectors = {i: [random.gauss(i % 4, 1) for _ in range(6)] for i in range(600)}
    vectors |= {i: [1.0, 0.5, 0.0, 0.0, 2.0, 1.0] for i in range(600, 900)}  # copies tie
    rows = [("x", i, v) for i, v in vectors.items()]
    unusable = [("x", 5000, None), ("x", 5050, [1.0, None]), ("x", 5100, [float("nan")]), ("x", 5150, [float("inf")]), ("x", None, [9.0])]
    table = spark.createDataFrame(rows + rows[:50] + unusable, VECTORS)
    found = nearest(table, table.where("vec_id % 50 = 0"), k=5, shard_rows=300, block_rows=10)
    assert rows_of(found) == plain_nearest(vectors, [i for i in vectors if i % 50 == 0], 5)


def test_nearest_vectors_of_odd_sizes(spark):
    few = {0: [1e12, -3.0], 1: [1e12], 2: [], 3: [0.5, 0.5, 0.5]}
    table = spark.createDataFrame([("x", i, v) for i, v in few.items()], VECTORS)
    largest = 2**63 - 1  # the score of the two long vectors is beyond a long
    assert rows_of(nearest(table, table, k=1)) == [(0, 1, 1, largest), (1, 1, 0, largest), (2, 1, 0, 0), (3, 1, 1, 128 * 256 * 10**12)]
    assert nearest(table.where("false"), table, k=1).count() == nearest(table, table.where("false"), k=1).count() == 0


def test_common_ends_are_those_that_both_lists_hold():
    random.seed(3)
    for _ in range(500):
        size = random.randint(1, 60)
        a, b = (sorted({*random.sample(range(1, size + 1), random.randint(0, size)), size}) for _ in range(2))
        at_a, at_b = common_ends(a, b)
        assert [a[i] for i in at_a] == [b[j] for j in at_b] == sorted({*a} & {*b})
    assert [len(at) for at in common_ends([], [])] == [0, 0]


def plain_alignment(texts: dict) -> list[tuple]:
    """Groups from the sets of byte offsets where tokens end."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows, pairs = {}, Counter()
    for key, text in texts.items():
        ends = []
        ids_a = a.encode(f" {text}", add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        # The texts are ASCII without line breaks, so every token is as long as its characters.
        for ids, word in ((ids_a, lambda i: a.decode([i], skip_special_tokens=False)), (ids_b, lambda i: b.id_to_piece(i).replace("▁", " "))):
            ends.append(np.cumsum([len(word(i)) for i in ids]).tolist())
        cuts = sorted({*ends[0]} & {*ends[1]})
        links = [(ids_a[ends[0].index(c)], ids_b[ends[1].index(c)]) for c in cuts]
        listed = []
        for low, high in zip([0, *cuts], cuts):
            sides = [",".join(str(i) for i, e in zip(ids, at) if low < e <= high) for ids, at in zip((ids_a, ids_b), ends)]
            listed.append("|".join(sides))
        pairs.update(links)
        rows[key] = len(ids_a), len(ids_b), links, hashlib.sha256(";".join(listed).encode()).hexdigest() if listed else ""
    most = Counter()
    for (_, to), n in pairs.items():
        most[to] = max(most[to], n)
    return sorted(
        (key, n_a, n_b, len(links), len(links), sum(pairs[x] == most[x[1]] for x in links), sum(pairs[x] for x in links), digest)
        for key, (n_a, n_b, links, digest) in rows.items()
    )


@pytest.fixture(scope="module")
def tokenizers() -> tuple[str, str]:
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def test_alignment_equals_the_common_offsets(spark, tokenizers):
    texts = {
        1: "The quick brown fox jumps over the lazy dog, unbelievably antidisestablishmentarian.",
        2: "",
        3: None,
        4: "<|endoftext|> and </s> are plain text here",  # made up: strings of special tokens
        5: "x" * 5_000 + "  two  spaces and  more  ",
        6: "the the the dog",
    }
    table = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, links int")
    assert rows_of(alignment_strength(table, *tokenizers)) == plain_alignment(texts)


def test_alignment_of_other_scripts_repeated_rows_and_no_rows(spark, tokenizers):
    table = spark.createDataFrame([(1, "naïve\n東京 🦊"), (1, "naïve\n東京 🦊"), (2, "a▁b")], "doc_id long, text string")
    first, second, changed = rows_of(alignment_strength(table, *tokenizers))
    assert first == second and first[1] > 0 and first[4] <= first[6]
    assert changed == (2, 0, 0, 0, 0, 0, 0, "")  # the piece model reads this sign as a space
    assert alignment_strength(table.where("false"), *tokenizers).count() == 0


def plain_divergence(docs: list[tuple], min_documents: int, k: int) -> list[tuple]:
    lower = {at: at + 32 for at in range(65, 91)}
    counts, held = {}, {}
    for text, lang, source in docs:
        terms = [t.translate(lower) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts.setdefault((lang or "", source or ""), Counter()).update(terms)
        held.setdefault(lang or "", Counter()).update({*terms})

    def gain(p, q):
        return (p - q) ** 2 // (p + q)

    rows = []
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= min_documents]
        own = {source: counts[lang, source] for at, source in counts if at == lang}

        def rates(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}

        of_lang = rates(sum(own.values(), Counter()))
        rated = {source: rates(count) for source, count in own.items()}
        for source, p in rated.items():
            parts = {
                "pair": [(-sum(gain(p[t], q[t]) for t in kept), other.encode()) for other, q in rated.items() if other != source],
                "term": [(-gain(p[t], of_lang[t]), t.encode()) for t in kept if own[source][t] and p[t] > of_lang[t]],
            }
            for part, items in parts.items():
                ranked = sorted(items)[: k if part == "term" else None]
                rows += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return sorted(rows)


def test_source_differences_equal_plain_counts(spark):
    random.seed(11)
    words = [a + b for a in ("ka", "Lo", "mé", "TI", "zu", "東") for b in ("n", "ra", "s", "Ü", "qu", "x7y")]
    docs = []
    for _ in range(400):
        source = random.choice(["web", "web", "web", "books", "news", "", None])
        own = random.sample(words, 12) + words[: 6 if source == "web" else 2]
        docs.append((" ".join(random.choices(own, k=random.randint(0, 30))), random.choice(["en", "en", "de", None]), source))
    docs += docs[:30] + [(None, "en", "silent"), ("only here", "fr", "one"), ("", "fr", "two")]
    table = spark.createDataFrame([(*d, 1) for d in docs], "text string, lang string, source string, term int")
    assert rows_of(divergence(table, min_documents=10, k=3)) == plain_divergence(docs, 10, 3)
    assert divergence(table.where("false")).count() == 0


def test_counts_of_one_large_frame_are_handed_on_in_parts(monkeypatch):
    monkeypatch.setattr(source_divergence, "GATHERED_TERMS", 50)
    letters = "abcdefghij"
    texts = [f"{a}{b} {b}{a} all" for a in letters for b in letters]
    parts = list(source_divergence.partial_counts(iter([pd.DataFrame({"lang": "en", "source": "web", "text": texts})])))
    assert len(parts) > 1 and max(map(len, parts)) <= 53
    summed = pd.concat(parts).groupby("term")[["n", "documents"]].sum()
    assert tuple(summed.loc["all"]) == (100, 100) and tuple(summed.loc["ab"]) == (2, 2) and tuple(summed.loc["aa"]) == (2, 1)


def test_undominated_terms_are_chosen_from_many_batches_at_once(monkeypatch):
    calls, choose = [], source_divergence.undominated
    monkeypatch.setattr(source_divergence, "undominated", lambda rows, k: calls.append(len(rows)) or choose(rows, k))
    rows = pd.DataFrame({"lang": "en", "source": ["web", "book"] * 50, "term": [f"t{i:02}" for i in range(100)], "n": range(100, 0, -1), "lang_n": 100})
    found = pd.concat(source_divergence.skyband(2)(rows[i : i + 10] for i in range(0, 100, 10)))
    assert calls == [50, 50] and sorted(found["term"]) == ["t00", "t01", "t02", "t03"]
