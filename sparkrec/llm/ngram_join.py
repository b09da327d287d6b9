"""Near-duplicate texts by the Jaccard similarity of their word shingles."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkrec.llm.components import connected_components
from sparkrec.llm.stage_tables import StageTables
from sparkrec.llm.text_arrays import ASCII_SPACE, FOLDED_CODES, JoinedTexts, mix, spans, text_chunks

#: Up to this many ids (8 bytes each) go to the tasks that read texts again;
#: beyond it the texts are shuffled to them.
MOST_BROADCAST_IDS = 2_000_000
#: Token orders besides the one by frequency.
FURTHER_ORDERS = 2
#: Texts per prefix shingle that the others are compared with before all pairs.
CENTRES = 16


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """For every text, the sorted hashes (63 bits) of its distinct shingles.

    Words lie between ASCII spaces, with A to Z in lower case. A text with
    fewer words than a shingle has one shingle, its whole sequence.
    """
    joined = JoinedTexts(texts)
    joined.hash_with(FOLDED_CODES[joined.bytes])
    starts, ends = spans(~ASCII_SPACE[joined.bytes])
    hashes = joined.span_hashes(starts, ends)
    factors = mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    count = max(0, len(hashes) - words + 1)
    runs = np.zeros(count, dtype=np.uint64)
    for n in range(words):
        runs += hashes[n:n + count] * factors[n]
    runs = mix(runs) >> np.uint64(1)
    bounds = np.searchsorted(starts, np.append(joined.starts, len(joined.bytes)))
    sets = []
    for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
        if b - a >= words or a == b:
            sets.append(np.unique(runs[a:max(a, b - words + 1)]))
        else:
            sets.append(mix(np.array([(hashes[a:b] * factors[: b - a]).sum() + np.uint64(b - a)])) >> np.uint64(1))
    return sets


def _parities(shingles: np.ndarray) -> np.ndarray:
    """512 bits: whether an odd number of shingles has each value of the last 9 bits.

    Two sets differ in at least as many shingles as their parities in bits.
    """
    odd = np.bincount((shingles & np.uint64(511)).astype(np.int64), minlength=512) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether sizes and parities leave room for the similarity."""
    x, y = F.col(f"{a}.size"), F.col(f"{b}.size")
    apart = sum(F.bit_count(F.col(f"{a}.parities")[n].bitwiseXOR(F.col(f"{b}.parities")[n])) for n in range(8))
    return (F.least(x, y) * 100 >= F.greatest(x, y) * percent) & (apart * (100 + percent) <= (x + y) * (100 - percent))


def least_overlap(size: int, percent: int) -> int:
    """Shingles that a set of ``size`` must share with any set it links to."""
    return -(-percent * size // 100)


def _prefix_column(size: Column, percent: int) -> Column:
    return size - F.ceil(F.lit(percent) * size / 100) + 1


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _set_rows(rows: DataFrame, words: int, percent: int, region: float, whole: bool) -> DataFrame:
    """Each text's set: its key and size, and its first shingles by hash.

    ``shingles`` holds those in the lowest ``region`` of hashes, or all with
    ``whole``, which also gives the prefixes under the further orders.
    """
    limit = np.uint64(min(int(region * 2**63), 2**63 - 1))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in text_chunks(batch.column(1)):
                sets = shingle_sets(texts, words)
                prefix = [len(s) - least_overlap(len(s), percent) + 1 if len(s) else 0 for s in sets]
                keys = [int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True) if len(s) else None for s in sets]
                shown = sets if whole else [s[: int(np.searchsorted(s, limit))] for s in sets]
                columns = [batch.column(0).slice(at, len(texts)), pa.array(keys, pa.int64()), pa.array([len(s) for s in sets], pa.int64()), _lists(shown)]
                names = ["id", "set_key", "size", "shingles"]
                if whole:
                    columns.append(_lists([_parities(s) for s in sets]))
                    names.append("parities")
                    for order in range(FURTHER_ORDERS):
                        salt = mix(np.array([order + 1]))
                        columns.append(_lists([s[np.argsort(mix(s ^ salt))[:p]] for s, p in zip(sets, prefix)]))
                        names.append(f"prefix_{order}")
                at += len(texts)
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = "id long, set_key long, size long, shingles array<long>"
    if whole:
        schema += ", parities array<long>" + "".join(f", prefix_{n} array<long>" for n in range(FURTHER_ORDERS))
    return rows.mapInArrow(build, schema)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(a) for a in arrays])))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), _signed(np.concatenate(arrays)) if arrays else pa.array([], pa.int64()))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int, tables: StageTables) -> DataFrame:
    """The pairs ``a``, ``b`` of set keys that are similar enough.

    A pair must first share a shingle in its prefixes under every further
    order; only then are the whole sets compared.
    """
    orders = [f"prefix_{n}" for n in range(FURTHER_ORDERS)]
    side = lambda name, columns: sets.select(F.col("set_key").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in columns])
    shared = [F.arrays_overlap(f"a_{c}", f"b_{c}") for c in orders]
    close = pairs.join(side("a", orders), "a").join(side("b", orders), "b").where(shared[0])
    for condition in shared[1:]:
        close = close.where(condition)
    close = tables.keep("close", close.select("a", "b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (v.values.to_numpy() for v in (x, y))
                common = len(np.intersect1d(x, y, assume_unique=True))
                kept.append(100 * common >= percent * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(kept, pa.bool_()))

    both = close.join(side("a", ["shingles"]), "a").join(side("b", ["shingles"]), "b")
    return tables.keep("links", both.select("a", "b", "a_shingles", "b_shingles").mapInArrow(compare, "a long, b long"))


def _enough_alone(shingles: DataFrame) -> DataFrame:
    """Per set, how many of its shingles no other set of the table holds."""
    held = shingles.groupBy("shingle").agg(F.min("set_key").alias("set_key"), F.max("set_key").alias("last"))
    return held.where("set_key = last").groupBy("set_key").agg(F.count("*").alias("alone"))


def near_duplicate_classes(
    rows: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` for every row.

    Two texts link when their shared shingles are at least ``percent`` of all
    shingles of both; ``component_id`` is the smallest key reachable by
    links. Equal texts link. Texts without words, null texts and rows with a
    null key link with nothing, and their component is their own key.

    A set can only link to one that shares a shingle in its prefix, its first
    few shingles in an order that holds for all texts, and this is true of
    every such order. The first order puts shingles that no other text holds
    in front: most texts have enough of them to be done, and more have once
    those are gone. For the rest, rare shingles come first, and pairs with a
    common prefix shingle must also share one under two random orders before
    they are compared.

    A shingle shared by many texts does not make all their pairs. Each text
    is first compared with one text per prefix shingle, then with a few more
    where components still meet; pairs are then formed only between texts of
    different components, once each, and only if their sizes and parity bits
    leave room for the similarity. Equal sets are one set.
    """
    spark = rows.sparkSession
    tables = StageTables(spark)
    texts = rows.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    region = min(1.0, 2.0 * (100 - percent) / 100)
    limit = min(int(region * 2**63), 2**63 - 1)
    sets = tables.keep("sets", _set_rows(texts, words, percent, region, whole=False))

    prefix = _prefix_column(F.col("size"), percent)
    alone = _enough_alone(sets.where("id is not null").select("set_key", F.explode("shingles").alias("shingle")))
    firsts = sets.where("id is not null and size > 0").groupBy("set_key").agg(F.min("id").alias("id"), F.min("size").alias("size"))
    open_ids = tables.keep("open", firsts.join(alone, "set_key", "left").where(F.coalesce("alone", F.lit(0)) < prefix).select("id"))
    sets = tables.keep("keys", sets.select("id", "set_key", "size"))
    tables.drop("sets")

    chosen = open_ids if open_ids.count() > MOST_BROADCAST_IDS else F.broadcast(open_ids)
    again = tables.keep("again", _set_rows(texts.join(chosen, "id", "left_semi"), words, percent, region, whole=True))
    if again.select("set_key").distinct().count() < again.count():  # some id stands in several rows
        again = tables.keep("again", again.dropDuplicates(["set_key"]))
    wider = again.select("set_key", F.explode("shingles").alias("shingle")).where(F.col("shingle") < min(int(3.5 * region * 2**63), 2**63 - 1))
    alone = _enough_alone(wider)
    whole = tables.keep("whole", again.join(alone, "set_key", "left").where(F.coalesce("alone", F.lit(0)) < prefix).drop("alone", "id"))
    tables.drop("again")

    inside = F.size(F.filter("shingles", lambda x: x < limit))
    shingles = whole.select("set_key", "size", F.explode(F.slice("shingles", F.lit(1), F.greatest(inside, prefix.cast("int")))).alias("shingle"))
    frequency = shingles.groupBy("shingle").agg(F.count("*").alias("texts"))
    outside = F.col("shingle") >= limit
    order = Window.partitionBy("set_key").orderBy(outside, F.when(~outside, F.col("texts")), "shingle")
    prefixes = tables.keep("prefixes", shingles.join(frequency, "shingle").withColumn("place", F.row_number().over(order)).where(
        (F.col("place") <= prefix) & (F.col("texts") > 1)).select("shingle", "set_key"))
    known = whole.join(prefixes.groupBy("set_key").agg(F.collect_list("shingle").alias("prefix")), "set_key").select("set_key", "size", "parities", "prefix")

    first = prefixes.groupBy("shingle").agg(F.min("set_key").alias("first"))
    stars = prefixes.join(first, "shingle").where("set_key <> first").select(F.col("set_key").alias("a"), F.col("first").alias("b")).distinct()
    x, y = known.alias("x"), known.alias("y")
    stars = stars.join(x, F.col("a") == F.col("x.set_key")).join(y, (F.col("b") == F.col("y.set_key")) & _may_link("x", "y", percent)).select("a", "b")
    links = _verified(stars, whole, percent, tables)
    found = connected_components(links, tables)

    # Texts of a large group of near copies seldom all link to one of them. A
    # few more centres per shingle join most, before all pairs that are left.
    for centres in (CENTRES, None):
        # Only prefix shingles that still join several components can add links.
        placed = prefixes.join(found, F.col("set_key") == F.col("node"), "left").select(
            "shingle", "set_key", F.coalesce("component", "set_key").alias("component"))
        mixed = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        placed = tables.keep("mixed", placed.join(mixed.select("shingle"), "shingle", "left_semi").join(known, "set_key"))
        a, b = placed.alias("a"), placed.alias("b")
        apart = F.col("a.component") < F.col("b.component")
        if centres:
            lowest = Window.partitionBy("shingle").orderBy("set_key")
            b = placed.withColumn("place", F.row_number().over(lowest)).where(F.col("place") <= centres).alias("b")
            apart = F.col("a.component") != F.col("b.component")
        once = F.array_min(F.array_intersect("a.prefix", "b.prefix")) == F.col("a.shingle")
        across = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & apart & _may_link("a", "b", percent) & once)
        more = _verified(across.select(F.col("a.set_key").alias("a"), F.col("b.set_key").alias("b")), whole, percent, tables)
        links = links.union(more)
        found = connected_components(links, tables)

    grouped = sets.select("id", "set_key", "size").join(found, F.col("set_key") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "set_key"))
    lowest = grouped.where("id is not null").groupBy("component").agg(F.min("id").alias("low"))
    joined = grouped.join(lowest, "component", "left").select(
        F.col("id").alias(key), F.col("size").alias("n_shingles"),
        F.when(F.col("id").isNull() | (F.col("size") == 0), F.col("id")).otherwise(F.col("low")).alias("component_id"))
    classes = tables.keep("classes", joined)
    tables.drop_all_but_last()
    return classes
