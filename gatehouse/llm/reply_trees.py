"""Chat formatting from trees of replies.

Self-joins that double their reach each time find the way from every message to
its root, and the score of every branch; the best branches of a tree are then
written out as conversations.  A conversation of n turns takes about log2(n)
joins each way.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.llm.texts import stored, text_or_empty

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"
#: Control strings of this template and of other common ones, none of which may appear in a formatted text.
RESERVED = (ROLE, TEXT, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
LEARNT_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """Text in which a backslash parts every control string, and every backslash is doubled."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for control in RESERVED:
        text = F.replace(text, F.lit(control), F.lit(f"{control[0]}\\{control[1:]}"))
    return text


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    turns = (turn.removeprefix(ROLE).split(TEXT) for turn in formatted.split(END)[:-1])
    return [(unescaped(role), unescaped(text)) for role, text in turns]


def ancestors(messages: DataFrame) -> list[DataFrame]:
    """For k = 0, 1, ...: each message's ancestor 2**k steps up, and the score and length of the steps.

    ``up`` is null where the way ends earlier; in the last table it always is.
    Messages whose parents form a circle reach no root and are left out there.
    """
    parents = messages.select("tree", F.col("node").alias("up"))
    step = (
        messages.select("tree", "node", F.col("parent").alias("up"), F.coalesce("score", F.lit(0.0)).alias("total"), F.lit(1).alias("steps"))
        .join(parents.withColumn("known", F.lit(True)), ["tree", "up"], "left")
        .select("tree", "node", F.when(F.col("known"), F.col("up")).alias("up"), "total", "steps")
    )
    levels, open_before = [], -1
    while True:
        step = stored(step, "ancestors")
        levels.append(step)
        still_open = step.where(F.col("up").isNotNull()).count()
        if still_open in (0, open_before):
            levels[-1] = step.where(F.col("up").isNull())
            return levels
        open_before = still_open
        above = step.select("tree", F.col("node").alias("up"), F.col("up").alias("up2"), F.col("total").alias("total2"), F.col("steps").alias("steps2"))
        step = step.join(above, ["tree", "up"], "left").select(
            "tree", "node", F.col("up2").alias("up"), (F.col("total") + F.coalesce("total2", F.lit(0.0))).alias("total"), (F.col("steps") + F.coalesce("steps2", F.lit(0))).alias("steps")
        )


def best_paths(messages: DataFrame, branches: int) -> DataFrame:
    """Messages of each tree's best branches: ``tree``, ``branch`` (1 is best), ``node``, ``depth``."""
    levels = ancestors(messages)
    answered = messages.where(F.col("parent").isNotNull()).select("tree", F.col("parent").alias("node")).distinct()
    ranked = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("steps")), "node")
    path = (
        levels[-1].join(answered, ["tree", "node"], "left_anti")
        .withColumn("branch", F.row_number().over(ranked))
        .where(F.col("branch") <= branches)
        .select("tree", "branch", "node", F.col("steps").alias("depth"))
    )
    # Each distance from the leaf is one sum of powers of two, so every ancestor is added once.
    for k, level in enumerate(levels[:-1]):
        higher = path.join(level.where(F.col("up").isNotNull()), ["tree", "node"]).select("tree", "branch", F.col("up").alias("node"), (F.col("depth") - 2**k).alias("depth"))
        path = stored(path.unionByName(higher), "paths")
    return path


def format_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Formats the best branches of each reply tree as conversations.

    ``messages`` has ``tree``, ``node`` (unique in its tree), ``parent`` (null
    for a root), ``role``, ``text`` and ``score``.  Branches run from a root to
    a message without replies and rank by their mean score, then by the leaf's
    id.  Returns ``tree``, ``branch``, ``formatted`` and ``learnt``: an array of
    ``start`` and ``end`` in code points of the assistant's texts, on which a
    training loss is taken.  Null roles, texts and scores count as empty and 0; a
    message whose parent is missing is a root; messages in a circle are left
    out; of rows that share a node the smallest counts.  Other columns are ignored.
    """
    first = F.min(F.struct("parent", "role", "text", "score"))
    messages = messages.groupBy("tree", "node").agg(first.alias("m")).select("tree", "node", "m.*")
    head = F.concat(F.lit(ROLE), escaped(text_or_empty("role")), F.lit(TEXT))
    body = escaped(text_or_empty("text"))
    before = Window.partitionBy("tree", "branch").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    turns = (
        best_paths(messages, branches)
        .join(messages.select("tree", "node", "role", head.alias("head"), body.alias("body")), ["tree", "node"])
        .withColumn("from", F.coalesce(F.sum(F.length("head") + F.length("body") + len(END)).over(before), F.lit(0)) + F.length("head"))
    )
    learnt = F.when(F.col("role") == LEARNT_ROLE, F.struct(F.col("from").alias("start"), (F.col("from") + F.length("body")).alias("end")))
    return (
        turns.groupBy("tree", "branch")
        .agg(F.sort_array(F.collect_list(F.struct("depth", F.concat("head", "body", F.lit(END)).alias("turn")))).alias("turns"), F.sort_array(F.collect_list(learnt)).alias("learnt"))
        .select("tree", "branch", F.array_join("turns.turn", "").alias("formatted"), "learnt")
    )
