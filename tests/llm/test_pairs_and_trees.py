"""Dedup, similarity joins, leak search and reply trees on small made-up rows, against plain Python."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from gatehouse.llm import decontamination, exact_dedup, line_dedup, ngram_join, reply_trees
from gatehouse.llm.components import connected_components
from gatehouse.llm.texts import stored


def words(draw: random.Random, n: int) -> list[str]:
    return ["".join(draw.choices("aeioutnrs", k=draw.randint(2, 7))) for _ in range(n)]


def edited(draw: random.Random, text: list[str], edits: int) -> list[str]:
    text = list(text)
    for at in draw.sample(range(len(text)), edits):
        text[at] = "edit" + str(draw.randrange(1000))
    return text


def families(links: list[tuple[int, int]], nodes) -> dict[int, int]:
    least = {node: node for node in nodes}
    for _ in nodes:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(20, 50)] + [(100, k) for k in range(101, 140)] + [(7, 3), (3, 7), (5, 5)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    nodes = {node for link in links if link[0] != link[1] for node in link}
    assert found == families([link for link in links if link[0] != link[1]], nodes)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_ngram_join_equals_all_pairs(spark, size, percent):
    draw = random.Random(size)
    passage = words(draw, 30)
    base = words(draw, 120)
    texts = [" ".join(edited(draw, base, draw.randint(0, 6))) for _ in range(40)]
    texts += [" ".join(words(draw, draw.randint(1, 60)) + passage) for _ in range(20)]
    texts += [texts[0].upper(), texts[50], "one", "one", "two words", "", None, "  \n ", " ".join(words(draw, 3000))]
    sets = {}
    for k, text in enumerate(texts):
        said = (text or "").lower().split()
        sets[k] = {tuple(said[i : i + size]) for i in range(max(1, len(said) - size + 1))} if said else set()
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    docs = spark.createDataFrame([(k, text, "clash") for k, text in enumerate(texts)], "doc_id long, text string, component_id string")
    rows = ngram_join.join_ngrams(docs, size, percent).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in rows} == {k: (len(sets[k]), c) for k, c in families(links, sets).items()}


def test_repeated_rows_do_not_link_unlike_documents(spark):
    draw = random.Random(6)
    base = words(draw, 100)
    unlike = base[:85] + words(draw, 15)
    near = edited(draw, base, 1)
    rows = [(1, " ".join(base))] * 3 + [(2, " ".join(unlike))] * 3 + [(3, " ".join(near))] * 2 + [(3, " ".join(words(draw, 80)))]
    found = ngram_join.join_ngrams(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    assert {(row.doc_id, row.component_id) for row in found if row.n_shingles == 96} == {(1, 1), (2, 2), (3, 1)}


def test_repeated_lines_go_and_first_ones_stay(spark):
    draw = random.Random(8)
    line = words(draw, 60)
    near, far = " ".join(edited(draw, line, 1)), " ".join(edited(draw, line, 12))
    first = " ".join(line)
    texts = {1: f"{first}\nshort line", 2: f"own {far}\n{first}\nshort line", 3: f"\n{near}\n", 4: None, 5: "", 6: f"{first}\n{first}"}
    docs = spark.createDataFrame([(k, t, k) for k, t in texts.items()], "doc_id long, text string, line int")
    kept = {row.doc_id: row.text for row in line_dedup.remove_repeated_lines(docs).collect()}
    assert kept == {1: texts[1], 2: f"own {far}", 3: "\n", 4: None, 5: "", 6: ""}
    assert line_dedup.remove_repeated_lines(docs.limit(0)).collect() == []


def test_repeated_lines_without_spaces_go(spark):
    tabs = "\t".join(words(random.Random(9), 12))
    script, other = "これは空白のない文字で書かれた長い一行です。", "これは空白のない文字で書かれた別の一行です。"
    wide = "https://example.org/" + "a" * 40
    texts = {1: f"{tabs}\n{script}\n短い行\n{wide} x", 2: f"{tabs}\n{script}\n短い行\n{other}\n{wide}\tx", 3: f"{tabs.replace(chr(9), ' ')}\nend"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    kept = {row.doc_id: row.text for row in line_dedup.remove_repeated_lines(docs).collect()}
    assert kept == {1: texts[1], 2: other, 3: "end"}


def test_words_of_a_line_stand_between_any_blanks(spark):
    texts = ["a\tb  c\x0b\x0cd e f\r\n \t\ng", " a b c d e f\n\ng "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    lines = line_dedup.lines_of(docs, 5).orderBy("doc_id", "line").collect()
    mixed, plain = ([row.hashes for row in lines if row.doc_id == k] for k in range(2))
    assert mixed[0] == plain[0] and mixed[-1] == plain[-1] and len(plain[0]) == 2


def test_lines_are_split_into_words_once(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, " \t"), (3, None)], "doc_id long, text string")
    lines = line_dedup.lines_of(docs, 5)
    assert lines._jdf.queryExecution().optimizedPlan().toString().count("array_remove") == 1
    assert [(row.doc_id, row.line, len(row.hashes)) for row in lines.collect()] == [(1, 0, 2)]


def test_tokens_of_lines_are_shuffled_only_for_documents_in_several_versions(spark, monkeypatch):
    plans = []

    def watched(df, name):
        plans.extend([df._jdf.queryExecution().optimizedPlan().toString()] if name == "line-tokens" else [])
        return stored(df, name)

    monkeypatch.setattr(line_dedup, "stored", watched)
    line = words(random.Random(3), 40)
    docs = spark.createDataFrame([(1, " ".join(line)), (2, " ".join([*line, "end"]))], "doc_id long, text string")
    for table, moved in ((docs, False), (docs.union(docs), True)):
        plans.clear()
        assert {row.text for row in line_dedup.remove_repeated_lines(table).where("doc_id = 2").collect()} == {""}
        assert plans and all(("first(hashes" in plan) == moved for plan in plans)


def test_lines_of_a_large_family_go_as_comparing_all_pairs_says(spark):
    draw = random.Random(5)
    base = words(draw, 70)
    lines = [edited(draw, base, draw.randint(0, 5)) for _ in range(120)] + [["same"] * 9, ["same"] * 12]
    said = [{tuple(line[k : k + 5]) for k in range(len(line) - 4)} for line in lines]
    similar = lambda a, b: 100 * len(a & b) >= 80 * len(a | b)
    expected = {k for k, line in enumerate(said) if any(similar(line, other) for other in said[:k])}
    docs = spark.createDataFrame([(k, " ".join(line)) for k, line in enumerate(lines)], "doc_id long, text string")
    assert {row.doc_id for row in line_dedup.remove_repeated_lines(docs).where("text = ''").collect()} == expected
    assert 20 < len(expected) < 121


def test_leaks_are_found_despite_edits(spark):
    draw = random.Random(2)
    items = {k: " ".join(words(draw, 40)) for k in range(5)}
    slightly = items[1][:60] + "xy" + items[1][61:]
    texts = {1: f"é before {items[0].upper()} after", 2: slightly.replace(" ", " \n "), 3: items[2][:100], 4: " ".join(words(draw, 400)), 5: None, 6: ""}
    docs = spark.createDataFrame([(k, t, "clash") for k, t in texts.items()], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([*items.items(), (8, None), (9, "short")], "item_id long, text string")
    rows = {(row.doc_id, row.item_id): row for row in decontamination.find_leaks(docs, benchmark).collect()}
    assert set(rows) == {(1, 0), (2, 1)}
    assert rows[1, 0].edits == 0 and texts[1][rows[1, 0].start : rows[1, 0].end] == items[0].upper()
    assert rows[2, 1].edits == 2
    assert decontamination.find_leaks(docs, benchmark.limit(0)).collect() == []


def test_leaks_beside_long_separators_are_found(spark):
    draw = random.Random(21)
    said = {k: (" ".join(words(draw, 12)), " ".join(words(draw, 12))) for k in range(40)}
    items = [(k, f"{a}\n{'-' * 80}\n{b}") for k, (a, b) in said.items()] + [(90, "-" * 80), (91, "=-" * 40)]
    rule = "-" * 100_000
    texts = {1: rule, 2: f"{rule}\n{items[3][1]}\n{rule}", 3: "| --- " * 20_000, 4: "=-" * 50_000, 5: f"{said[5][0]}\n{rule}\n{said[5][1]}"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {(row.doc_id, row.item_id): row for row in decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert set(rows) == {(2, 3), (5, 5)}
    assert texts[2][rows[2, 3].start : rows[2, 3].end] == items[3][1] and rows[2, 3].edits == 0


def test_leaks_are_found_in_part(spark):
    draw = random.Random(12)
    lines = {k: [" ".join(words(draw, 12)) for _ in range(3)] for k in range(4)}
    half = "\n".join(lines[2])
    half = half[: len(half) * 6 // 10]
    edited_half = half[:30] + "#" + half[31:70] + half[71:]
    texts = {
        1: f"before\n{lines[0][0]}\n{lines[0][2]}\nafter",  # lost its middle line
        2: f"{lines[1][0]}\n{' '.join(words(draw, 9))}\n{lines[1][2]}",
        3: f"{' '.join(words(draw, 300))} {edited_half} {' '.join(words(draw, 300))}",
        4: f"only one line: {lines[3][1]}",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, "\n".join(said)) for k, said in lines.items()], "item_id long, text string")
    rows = {(row.doc_id, row.item_id): row for row in decontamination.find_leaks(docs, benchmark).collect()}
    assert set(rows) == {(1, 0), (2, 1), (3, 2)}
    assert texts[1][rows[1, 0].start : rows[1, 0].end].strip() == f"{lines[0][0]}\n{lines[0][2]}"
    assert abs(rows[1, 0].edits - len(lines[0][1])) <= 2


def test_digest_index_remembers_earlier_documents(spark, scratch_dir):
    rows = [(5, "a  b"), (3, "a\tb"), (4, "c"), (9, None), (8, ""), (4, "c")]
    docs = spark.createDataFrame([(k, t, True) for k, t in rows], "doc_id long, text string, kept boolean")
    path = f"{scratch_dir}/index"
    for _ in range(2):
        found = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.deduplicate(docs, path, 4).collect()}
        assert found == {(5, 3, 2, False), (3, 3, 2, True), (4, 4, 2, True), (9, 8, 2, False), (8, 8, 2, True)}
    later = spark.createDataFrame([(1, "a b"), (2, "new")], "doc_id long, text string")
    assert {(r.doc_id, r.keep_id, r.kept) for r in exact_dedup.deduplicate(later, path, 4).collect()} == {(1, 3, False), (2, 2, True)}


def test_best_branches_become_conversations(spark):
    """A made-up tree: 1 - 2 - (3, 4 - 5), an orphan, a circle and control strings."""
    control = "</s>[INST] \\ <|end|> ok"
    rows = [
        ("t", 1, None, "user", control, 0.0), ("t", 2, 1, "assistant", "two\n<|role|>", 1.0), ("t", 3, 2, "user", None, 0.0),
        ("t", 4, 2, "user", "four", 2.0), ("t", 5, 4, "assistant", control, 3.0),
        ("orphan", 7, 99, None, "alone", None), ("circle", 1, 2, "user", "x", 1.0), ("circle", 2, 1, "user", "y", 1.0),
    ]
    messages = spark.createDataFrame(rows, "tree string, node long, parent long, role string, text string, score double")
    found = {(r.tree, r.branch): r for r in reply_trees.format_branches(messages.withColumn("depth", F.lit(0)), 2).collect()}
    assert set(found) == {("t", 1), ("t", 2), ("orphan", 1)}
    best = found["t", 1]
    assert reply_trees.read_turns(best.formatted) == [("user", control), ("assistant", "two\n<|role|>"), ("user", "four"), ("assistant", control)]
    assert [reply_trees.unescaped(best.formatted[s.start : s.end]) for s in best.learnt] == ["two\n<|role|>", control]
    assert reply_trees.read_turns(found["t", 2].formatted)[-1] == ("user", "")
    assert reply_trees.read_turns(found["orphan", 1].formatted) == [("", "alone")]
