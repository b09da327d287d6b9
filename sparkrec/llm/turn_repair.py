"""Damaged conversations made well-formed again at the least cost.

A well-formed conversation is empty, or an optional system turn followed by
pairs of a user and an assistant turn. Turns are kept, given another role,
deleted or inserted; the letters K, R, D and I of the edits in order are the
conversation's audit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkrec.llm.mixing import SPACES
from sparkrec.llm.stage_tables import StageTables

#: Digits of the edits' letters, in ASCII order; 0 pads the end of an audit.
DIGITS = {"D": 1, "I": 2, "K": 3, "R": 4}
DIGIT_BITS = 3
#: What a conversation may end in so far, and the role that must come next.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}


@lru_cache(maxsize=100_000)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """The least cost of the edits that mend ``turns``, and their audit.

    ``turns`` has a letter per turn: the role's initial (``s``, ``u``, ``a``
    or ``o`` for any other), in upper case if the text is cut off, and ``x``
    for a turn that must go. Of equally cheap audits the least in ASCII order
    is taken.

    A list of edits weighs one whole number: its high digits are the cost, the
    low ones the audit's letters, each at its own place, with zeros after the
    end. The lesser number is then the better list, and the least weight from
    each turn and state to the end follows from those of the next turn.
    """
    places = 3 * len(turns) + 2  # at most two inserted turns before each turn and at the end
    low = DIGIT_BITS * places
    audit, never = (1 << low) - 1, 1 << (low + 64)

    def first(letter: str, cost: int, rest: int) -> int:
        """The weight of an edit followed by those that ``rest`` weighs."""
        return (rest >> low) + cost << low | DIGITS[letter] << low - DIGIT_BITS | (rest & audit) >> DIGIT_BITS

    def with_inserted(weights: list[int]) -> list[int]:
        for _ in range(2):
            weights = [min(w, first("I", 2, weights[NEXT[state]])) for state, w in enumerate(weights)]
        return weights

    weights = with_inserted([0, never, never, 0])
    for turn in reversed(turns):
        before = []
        for state, rest in enumerate(weights):
            options = [first("D", 3, rest)]
            if turn != "x":
                cut_off, following = int(turn.isupper()), NEXT[state]
                options.append(first("R", 2 + cut_off, weights[following]))
                if turn.lower() == ROLES[following][0]:
                    options.append(first("K", cut_off, weights[following]))
                elif turn.lower() == "s" and state == START:
                    options.append(first("K", cut_off, weights[SYSTEM]))
            before.append(min(options))
        weights = with_inserted(before)
    letters = {digit: letter for letter, digit in DIGITS.items()}
    digits = (weights[START] >> shift & 7 for shift in range(low - DIGIT_BITS, -1, -DIGIT_BITS))
    return weights[START] >> low, "".join(letters[d] for d in digits if d)


def conversation_edits(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Faults of every conversation and its cheapest repair, one row each.

    Turns stand in the order of ``turn`` (nulls first), then role and text. A
    turn's first fault counts: ``blank`` (no character but ASCII spaces),
    ``duplicate`` (role and text stood earlier in the conversation) or
    ``truncated`` (the last such character is not one of ``.!?``). ``gaps``
    counts missing turn numbers and ``illegal`` neighbouring turns whose roles
    may not follow each other. Keeping a turn costs 0, another role 2, deleting
    3, inserting 2, and a truncated turn that stays 1 more; blank and repeated
    turns are deleted. Null roles and texts are empty ones; a null conversation
    is one of its own.

    Only one letter per turn is gathered in one place, never the texts.
    """
    rows = turns.select(
        F.col(conversation).alias("conv"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    initial, trimmed = F.substring("role", 1, 1), F.rtrim("text", F.lit(SPACES))
    order = Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    alike = Window.partitionBy("conv", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    fault = F.when(trimmed == "", "blank").when(F.row_number().over(alike) > 1, "duplicate").when(
        ~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated")
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    judged = rows.withColumn("fault", fault).select(
        "conv", "turn", "fault", F.row_number().over(order).alias("place"),
        F.concat(F.lag(initial).over(order), initial).alias("pair"), F.lag("turn").over(order).alias("last_turn"),
        F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter).alias("letter"))
    new_turn = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("last_turn"))
    counts = judged.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if(new_turn), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.coalesce(F.col("fault") == name, F.lit(False))).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.count_if(F.coalesce(~F.col("pair").isin("su", "ua", "au"), F.lit(False))).alias("illegal"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "letter"))), lambda x: x["letter"]), "").alias("letters"))

    @F.pandas_udf("cost long, audit string")
    def edits(letters: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cheapest_edits(x) for x in letters], columns=["cost", "audit"])

    return counts.withColumn("edits", edits("letters")).select(
        F.col("conv").alias(conversation), "gaps", "blank", "duplicate", "truncated", "illegal", "edits.cost", "edits.audit")


def _mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repaired turns of conversations that each begin with their audit."""
    conv, audit, at, state, place = None, "", 0, START, 0
    out: list[tuple] = []

    def put(role: str, text: str) -> None:
        nonlocal place, state
        state = SYSTEM if state == START and role[:1] == "s" else NEXT[state]
        out.append((conv, place, role, text))
        place += 1

    def insert() -> None:
        nonlocal at
        while audit[at:at + 1] == "I":
            at += 1
            put(ROLES[NEXT[state]], "")

    for batch in batches:
        kind = batch.schema.field("conv").type
        for row in zip(*(batch.column(c).to_pylist() for c in ("conv", "audit", "role", "text"))):
            insert()
            if row[1] is not None:
                conv, audit, at, state, place = row[0], row[1], 0, START, 0
                continue
            edit, at = audit[at], at + 1
            if edit != "D":
                put(row[2] if edit == "K" else ROLES[NEXT[state]], row[3])
        yield _turn_batch(out, kind)
        out.clear()
    insert()
    if out:
        yield _turn_batch(out, kind)


def _turn_batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    convs, places, roles, texts = zip(*rows) if rows else ((), (), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(convs, kind), pa.array(places, pa.int64()), pa.array(roles, pa.string()), pa.array(texts, pa.string())],
        names=["conv", "place", "role", "text"])


def repaired_turns(
    turns: DataFrame, edits: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
) -> DataFrame:
    """The turns ``conv``, ``place``, ``role``, ``text`` after ``edits``, the
    result of :func:`conversation_edits`.

    The turns of a conversation come one after another in one task, which
    holds no more of them than an Arrow batch at a time.
    """
    kind = turns.schema[conversation].dataType.simpleString()
    rows = turns.select(
        F.col(conversation).alias("conv"), F.lit(1).alias("part"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.lit(None).cast("string").alias("audit"))
    heads = edits.select(
        F.col(conversation).alias("conv"), F.lit(0).alias("part"), F.lit(None).cast(turns.schema[turn].dataType).alias("turn"),
        F.lit("").alias("role"), F.lit("").alias("text"), "audit")
    # Turns meet their audit by a shuffle of both, not by a join, which could be split within a conversation.
    ordered = heads.union(rows).repartition("conv").sortWithinPartitions("conv", "part", F.col("turn").asc_nulls_first(), "role", "text")
    return ordered.select("conv", "audit", "role", "text").mapInArrow(_mend, f"conv {kind}, place long, role string, text string")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, digest, kind = None, None, None
    done: list[tuple] = []
    for batch in batches:
        kind = batch.schema.field("conv").type
        for owner, place, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv", "place", "role", "text"))):
            if place == 0:
                if digest is not None:
                    done.append((conv, digest.hexdigest()))
                conv, digest = owner, hashlib.sha256()
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], kind), pa.array([d for _, d in done], pa.string())], names=["conv", "digest"])
        done.clear()
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([conv], kind), pa.array([digest.hexdigest()])], names=["conv", "digest"])


def repair_report(turns: DataFrame, conversations: DataFrame | None = None, conversation: str = "conv_id", **columns: str) -> DataFrame:
    """:func:`conversation_edits` with ``repaired_sha256``, the digest of the
    repaired ``role:text`` lines.

    ``conversations`` may name further conversations to report, of which no
    turn is left: they have no faults, no cost and an empty text.
    """
    tables = StageTables(turns.sparkSession)
    edits = tables.keep("edits", conversation_edits(turns, conversation, **columns))
    mended = repaired_turns(turns, edits, conversation, **columns)
    # Both steps run in the same tasks, so each conversation's turns arrive in order.
    digests = mended.mapInArrow(_digest, f"conv {turns.schema[conversation].dataType.simpleString()}, digest string")
    wanted = edits.select(conversation) if conversations is None else conversations.select(conversation).union(edits.select(conversation)).distinct()
    same = lambda other, name: F.col("wanted").eqNullSafe(other[name])
    joined = wanted.withColumnRenamed(conversation, "wanted").join(edits, same(edits, conversation), "left").join(digests, same(digests, "conv"), "left")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    report = tables.keep("report", joined.select(
        F.col("wanted").alias(conversation), *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
    tables.drop_all_but_last()
    return report
