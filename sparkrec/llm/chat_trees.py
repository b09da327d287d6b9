"""Reply trees: rank their branches and format each chosen one as a chat."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkrec.llm.stage_tables import StageTables

START, END = "<|im_start|>", "<|im_end|>"
FORMATTED = "tree bigint, branch int, leaf bigint, score double, n_turns bigint, formatted string, loss_spans array<struct<start: bigint, end: bigint>>"


def escape(text: str) -> str:
    r"""Put a backslash into every ``<|``, so that no control string remains.

    ``<|`` becomes ``<\|`` and ``<\|`` becomes ``<\\|``, so ``unescape`` gives
    back the same text.
    """
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_turns(turns: list[tuple[str, str]], learned: str = "assistant") -> tuple[str, list[dict]]:
    """One conversation as text, and the spans of the turns to learn from.

    Roles lose nothing either: their line breaks and backslashes are escaped.
    """
    parts, spans, at = [], [], 0
    for role, text in turns:
        head = START + escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
        body = escape(text)
        if role == learned:
            spans.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts += [head, body, END + "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that ``format_turns`` was given."""
    turns = []
    for turn in formatted.split(END + "\n")[:-1]:
        role, _, text = turn.removeprefix(START).partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
        turns.append((role, unescape(text)))
    return turns


def _same(a: str, b: str) -> Column:
    return F.col(a).eqNullSafe(F.col(b))


def ranked_paths(messages: DataFrame, branches: int, tables: StageTables) -> DataFrame:
    """Every message of each tree's best root-to-leaf paths.

    ``messages`` has ``tree``, ``node``, ``parent`` and ``score``. A path's
    score is the sum over its messages; ties go to the smaller leaf. Returns
    ``tree``, ``branch`` (from 1), ``leaf``, ``path_score``, ``node`` and
    ``up``, the steps from the leaf.

    Self-joins double the distance that each pointer to an ancestor spans, so
    a conversation of a thousand turns takes ten rounds.
    """
    known = messages.select(F.col("tree").alias("t"), F.col("node").alias("n"))
    nodes = messages.join(known, _same("tree", "t") & (F.col("parent") == F.col("n")), "left").select(
        "tree", "node", F.when(F.col("node") != F.col("n"), F.col("n")).alias("above"), F.coalesce("score", F.lit(0.0)).alias("total"))
    jumps = [tables.keep("jumps", nodes)]
    climbing = None
    while (left := jumps[-1].where("above is not null").count()) and left != climbing:
        climbing = left
        own, far = jumps[-1].alias("own"), jumps[-1].alias("far")
        jumps.append(tables.keep("jumps", own.join(far, _same("own.tree", "far.tree") & (F.col("own.above") == F.col("far.node")), "left").select(
            "own.tree", "own.node", "far.above", (F.col("own.total") + F.coalesce("far.total", F.lit(0.0))).alias("total"))))
    parents = jumps[0].where("above is not null").select(F.col("tree").alias("t"), F.col("above").alias("n")).distinct()
    leaves = jumps[-1].where("above is null").join(parents, _same("tree", "t") & (F.col("node") == F.col("n")), "left_anti")
    best = Window.partitionBy("tree").orderBy(F.col("total").desc(), "node")
    paths = leaves.withColumn("branch", F.row_number().over(best)).where(F.col("branch") <= branches).select(
        "tree", "branch", F.col("node").alias("leaf"), F.col("total").alias("path_score"), "node", F.lit(0).cast("long").alias("up"))
    for power, jump in enumerate(jumps):
        step = jump.where("above is not null").select(F.col("tree").alias("t"), F.col("node").alias("n"), "above")
        higher = paths.join(step, _same("tree", "t") & (F.col("node") == F.col("n"))).select(
            "tree", "branch", "leaf", "path_score", F.col("above").alias("node"), (F.col("up") + (1 << power)).alias("up"))
        paths = tables.keep("paths", paths.union(higher))
    return paths


def format_trees(messages: DataFrame, branches: int = 1, learned: str = "assistant") -> DataFrame:
    """One formatted conversation for each of a tree's best branches.

    ``messages`` has ``tree``, ``node`` (unique in its tree), ``parent``,
    ``role``, ``text`` and ``score``. A message without a parent, or whose
    parent is missing, is a root; messages that reply to each other in a
    circle have no root and are left out. Null roles and texts are empty,
    null scores 0; a null tree is one tree. ``loss_spans`` are the places, in
    code points, of the texts by the ``learned`` role.
    """
    tables = StageTables(messages.sparkSession)
    messages = tables.keep("messages", messages.select(
        F.col("tree").cast("long").alias("tree"), F.col("node").cast("long").alias("node"), F.col("parent").cast("long").alias("parent"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), F.col("score").cast("double").alias("score")))
    paths = ranked_paths(messages.select("tree", "node", "parent", "score"), branches, tables)
    said = messages.select(F.col("tree").alias("t"), F.col("node").alias("n"), "role", "text")
    turns = paths.join(said, _same("tree", "t") & (F.col("node") == F.col("n"))).groupBy("tree", "branch", "leaf", "path_score").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("up")).alias("place"), "role", "text"))).alias("turns"))

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = [format_turns([(t["role"], t["text"]) for t in turns], learned) for turns in batch["turns"]]
            yield pd.DataFrame({
                "tree": batch["tree"], "branch": batch["branch"], "leaf": batch["leaf"], "score": batch["path_score"],
                "n_turns": batch["turns"].map(len), "formatted": [text for text, _ in made], "loss_spans": [spans for _, spans in made]})

    return turns.mapInPandas(build, FORMATTED)


def reply_chain(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Linear conversations as reply trees: each row answers the one before.

    Rows are ordered by turn (null first), then role and text, so rows that
    repeat a turn follow each other.
    """
    order = Window.partitionBy(conversation).orderBy(turn, "role", "text")
    numbered = turns.withColumn("node", F.row_number().over(order))
    return numbered.select(
        F.col(conversation).alias("tree"), "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What each formatted conversation says, read back from its text.

    Digests of all turns, and of the unescaped text under the loss spans.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            turns = [read_turns(text) for text in batch["formatted"]]
            loss = ["".join(unescape(text[s["start"]:s["end"]]) for s in spans) for text, spans in zip(batch["formatted"], batch["loss_spans"])]
            yield pd.DataFrame({
                "conv_id": batch["tree"], "n_turns": list(map(len, turns)),
                "turns_sha256": [digest("".join(f"{role}\n{text}\n" for role, text in t)) for t in turns],
                "loss_chars": list(map(len, loss)), "loss_sha256": list(map(digest, loss)), "formatted_chars": batch["formatted"].map(len)})

    return formatted.mapInPandas(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
