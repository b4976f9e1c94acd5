"""The per-document text operators against the libraries and plain Python they must agree with."""

from __future__ import annotations

import base64
import hashlib
import json
import os
import random
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, pre_tokenizers

from gatehouse.llm import byte_bpe, language, quality, secrets, token_counts
from gatehouse.llm.texts import text_function, tokenizer_file

#: Made-up texts with odd white space, contractions, scripts, runs and special strings.
TEXTS = [
    None, "", " ", "\n\n", "a", "don't we'll 'r 'd", "  lead and trail  ", "tab\there\r\n\r\n next", "x" * 3000, "aaa aaaa aaaaa " * 40,
    "übergröße élève 123 4567 £€", "日本語のテキスト と 漢字", "emoji 👩‍👩‍👧 mix   sep", "a<|endoftext|>b <|endoftext|><|endoftext|>", "ՠֈ ₏ x\u0085y",
    "word " * 900 + "\n" * 30 + "end", "\x1c\x1d a \x00 b",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "clash", 1) for k, text in enumerate([*TEXTS, TEXTS[9]])] + [(9, TEXTS[9], "clash", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, ids int").repartition(3)


def test_token_counts_equal_the_library(docs):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = token_counts.count_tokens(docs, path, limit=100).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        text = (TEXTS + [TEXTS[9]])[row.doc_id] or ""
        expected = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_tokens, row.n_bytes, row.over_limit) == (expected, len(text.encode()), expected > 100), text[:40]


def test_long_words_have_the_library_s_count():
    path = tokenizer_file("byte_bpe_50k.json")
    draw = random.Random(4)
    long = ["".join(draw.choices("ACGT", k=200_000)), "".join(draw.choices("etaoinshr", k=5_000)), "a" * 4_001, "aab" * 1_500, "é" * 1_501, "the" * 900]
    with open(path, encoding="utf-8") as file:
        counted = token_counts.TokenCounter(file.read())([*long, "short"])
    library = Tokenizer.from_file(path)
    assert counted == [len(library.encode(text, add_special_tokens=False).ids) for text in [*long, "short"]]


def test_settled_characters_have_one_class_in_both_libraries():
    """Texts of these characters are split by one library as by the other."""
    settled = "".join(c for c in map(chr, [*range(0xD800), *range(0xE000, 0x11000)]) if not token_counts.UNSETTLED.match(c))
    for pattern in (r"\p{L}", r"\p{N}", r"\s"):
        kept = pre_tokenizers.Split(Regex(pattern), "removed").pre_tokenize_str(settled)
        assert "".join(part for part, _ in kept) == regex.sub(pattern, "", settled)


@pytest.mark.parametrize(("chunk", "overlap"), [(16_384, 1_024), (50, 20), (7, 3)])
def test_chunked_encoding_equals_whole_encoding(docs, chunk, overlap):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in file)}
    whole = tiktoken.Encoding("whole", pat_str=token_counts.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(docs, path, chunk, overlap), path).collect()
    assert sorted(row.doc_id for row in rows) == sorted([*range(len(TEXTS) + 1), 9])
    for row in rows:
        text = (TEXTS + [TEXTS[9]])[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == whole.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_short_texts_are_encoded_a_few_at_a_time():
    with open(tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb") as file:
        codec = byte_bpe.Codec(file.read())
    texts = [text or "" for text in TEXTS]
    batch = pa.record_batch({"doc_id": list(range(len(texts))), "text": texts})
    parts = list(byte_bpe.whole_texts(codec, batch, rows=4))
    assert max(part.num_rows for part in parts) == 4
    assert [row for part in parts for row in part["ids"].to_pylist()] == [codec.encode(text) for text in texts]


def test_results_are_passed_on_before_more_texts_are_taken():
    taken = []
    lengths = text_function(lambda: lambda texts: taken.append(len(texts)) or [len(t) for t in texts], "long")
    results = lengths.func(iter([pd.Series(["x" * 3_000_000] * 3)]))
    assert next(results).tolist() == [3_000_000] and taken == [1]
    assert [n for part in results for n in part] == [3_000_000] * 2


def der(tag: int, content: bytes) -> bytes:
    size = len(content)
    return bytes([tag]) + (bytes([size]) if size < 128 else b"\x82" + size.to_bytes(2, "big")) + content


def test_secrets_are_confirmed_by_structure(spark):
    """All credentials here are made up for the test."""
    draw = random.Random(5)
    number = lambda n: der(2, bytes(draw.randrange(1, 120) for _ in range(n)))
    rsa = der(0x30, der(2, b"\0") + b"".join(number(n) for n in (128, 3, 128, 64, 64, 64, 64, 64)))
    broken = rsa[:4] + b"\x05" + rsa[5:]
    ssh = b"openssh-key-v1\0" + b"".join(len(x).to_bytes(4, "big") + x for x in (b"none", b"none", b"")) + (1).to_bytes(4, "big") + b"".join(len(x).to_bytes(4, "big") + x for x in (b"p" * 51, b"s" * 90))
    wrapped = "\n".join(re.findall(".{1,64}", base64.b64encode(rsa).decode()))
    web = lambda x: base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
    escaped, indented = wrapped.replace("\n", "\\n"), wrapped.replace("\n", "\n    ")
    token = f"{web({'alg': 'HS256', 'typ': 'JWT'})}.{web({'sub': 7})}.c2lnbmF0dXJl"
    texts = {
        "pem": (f"-----BEGIN KEY-----\n{wrapped}\n-----END", [("private_key", wrapped)]),
        "json": (f'{{"key": "-----BEGIN KEY-----\\n{escaped}\\n-----END"}}', [("private_key", escaped)]),
        "env": (f'KEY="{escaped}"'.replace("\\n", "\\r\\n"), [("private_key", escaped.replace("\\n", "\\r\\n"))]),
        "yaml": (f"key: |\n    -----BEGIN KEY-----\n    {indented}\n    -----END", [("private_key", indented)]),
        "behind": (f"    {'Zm9v' * 16}\n    {indented}", [("private_key", indented)]),
        "hex": (f"é {rsa.hex()}", [("hex", rsa.hex()), ("private_key", rsa.hex())]),
        "ssh": (f"k {base64.b64encode(ssh).decode()} end", [("private_key", base64.b64encode(ssh).decode())]),
        "broken": (base64.b64encode(broken).decode(), []),
        "jwt": (f"see {token}.", [("signed_token", token)]),
        "not a header": (f"{web({'name': 'x'})}.abc.def", []),
        "assign": ('API_key = "abc.def" and ſecret=abcdefg token: ab', [("assign", 'API_key = "abc.def')]),
        "consumed": ("password=token:abcdefgh", []),
        "access": ("AKIA" + "Z9" * 8 + " AKIA123", [("access", "AKIA" + "Z9" * 8)]),
        "none": (None, []),
        "empty": ("", []),
    }
    docs = spark.createDataFrame([(k, t, None) for k, (t, _) in texts.items()], "doc_id string, text string, spans string")
    for row in secrets.scan_secrets(docs).collect():
        text, expected = texts[row.doc_id]
        assert [(s.kind, text[s.start : s.end]) for s in row.spans] == expected, row.doc_id


def test_quality_scores_hold_on_held_out_rows(spark):
    """Made-up good and shouted texts; ids from 300 on are not learnt from."""
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("aeioutnrs") for _ in range(draw.randint(2, 8)))
    texts = []
    for k in range(400):
        text = " ".join(word() for _ in range(draw.randint(5, 80)))
        texts.append((k, text.upper() + "!!" if k % 4 == 0 else text, int(k % 4 != 0), "x"))
    docs = spark.createDataFrame([*texts, (900, None, None, "x"), (901, "", None, "x"), (902, "z" * 50_000, None, "x")], "doc_id long, text string, label int, score string")
    model = quality.fit(docs.select("doc_id", "text"), docs.where("doc_id < 300").select("doc_id", "label"))
    rows = docs.select("doc_id", "label", quality.quality_score(docs, model).alias("s")).collect()
    assert all(0 <= row.s <= 1 for row in rows) and len(rows) == 403
    tested = [row for row in rows if 300 <= row.doc_id < 400]
    assert sum((row.s >= 0.5) == row.label for row in tested) >= 97


def test_factorisation_machine_equals_the_sum_over_pairs():
    draw = np.random.default_rng(1)
    weights, factors = draw.normal(size=quality.FEATURES), draw.normal(size=(quality.FEATURES, 3))
    machine = quality.Machine(0.3, weights, factors, np.zeros(quality.STRUCTURE), np.ones(quality.STRUCTURE))
    ids, x = np.array([3, 9, 70, 5, 9]), np.array([0.5, 1.0, -2.0, 1.5, 0.25])
    plain = lambda i, v: 0.3 + sum(weights[i] * v) + sum(factors[i[a]] @ factors[i[b]] * v[a] * v[b] for a in range(len(i)) for b in range(a))
    assert np.allclose(machine.margins(ids, x, np.array([0, 3])), [plain(ids[:3], x[:3]), plain(ids[3:], x[3:])])


def test_quality_without_labels_gives_even_odds(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([(1, None)], "doc_id long, label int")
    model = quality.fit(docs, none)
    assert docs.select(quality.quality_score(docs, model)).first()[0] == 0.5


def test_languages_are_told_apart(spark):
    """Made-up words from two sets of syllables."""
    draw = random.Random(4)
    syllables = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ver", "ung", "ein"]}
    text = lambda lang: " ".join("".join(draw.choices(syllables[lang], k=3)) for _ in range(30))
    rows = [(k, text(lang := "ab"[k % 2] * 2), lang, "x") for k in range(120)]
    odd = [(200, None, "aa", "x"), (201, "12 !? ½ ² ①", "bb", "x"), (202, "", None, "x"), (203, text("aa") * 300, None, "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score string")
    model = language.fit(docs.where("doc_id < 60 or doc_id = 201"), sample_rows=40, landmarks=12)
    found = {row.doc_id: row for row in language.predict_language(docs, model).collect()}
    assert len(found) == 124 and all(0 <= row.score <= 1 for row in found.values())
    assert [found[k].lang for k in (200, 201, 202, 203)] == ["und", "und", "und", "aa"]
    assert all(found[k].lang == lang for k, _, lang, _ in rows[60:])
    untaught = language.fit(docs.where("doc_id < 0"))
    assert {row.lang for row in language.predict_language(docs, untaught).collect()} == {"und"}


@pytest.mark.parametrize("operator", ["secrets", "tokens", "encode"])
def test_empty_tables_give_empty_results(spark, operator):
    empty = spark.createDataFrame([], "doc_id long, text string")
    run = {
        "secrets": lambda: secrets.scan_secrets(empty),
        "tokens": lambda: token_counts.count_tokens(empty, tokenizer_file("byte_bpe_50k.json")),
        "encode": lambda: byte_bpe.encode(empty, tokenizer_file("byte_bpe_multi_50k.tiktoken")),
    }[operator]
    assert run().collect() == []
