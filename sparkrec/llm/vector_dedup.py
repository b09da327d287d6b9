"""Near-duplicate embeddings by sorted passes over random hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.llm.components import connected_components
from sparkrec.llm.running_totals import running_totals
from sparkrec.llm.stage_tables import StageTables

#: Vectors of an order that are compared in one group, and vectors of a class;
#: larger classes are split into parts.
BLOCK = 2048
#: Passes of which each label gets the least number that suffices.
TRIAL_PASSES = 2
PASSES = (2, 4, 8, 12, 16, 24, 32, 48, 64, 96, 128)
#: Parts of a class, unless they would hold more than ``PART_NUMBERS`` numbers.
PARTS = 16
PART_NUMBERS = 1 << 21
#: Cosines held at a time.
COSINES = 1 << 21


def _units(vectors: pd.Series) -> np.ndarray:
    raw = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    return raw / np.linalg.norm(raw, axis=1, keepdims=True)


def _usable(vector: str) -> Column:
    numbers = F.col(vector)
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return numbers.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(numbers, lambda x: x != 0)


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` after the classes of every ``a`` and its ``b`` become one."""
    while len(a):
        x, y = root[a], root[b]
        root[np.maximum(x, y)] = np.minimum(x, y)
        while (root != root[root]).any():
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root


def _compare(left: np.ndarray, right: np.ndarray | None, copies: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of every vector, and the first vector of its class.

    Compares ``left`` with ``right``, or with itself if that is None.
    ``copies`` and the results are for the vectors of both, ``left`` first.
    """
    start = 0 if right is None else len(left)
    others = left if right is None else right
    links, root = np.zeros(len(copies)), np.arange(len(copies))
    step = max(1, COSINES // len(others))
    for at in range(0, len(left), step):
        close = left[at:at + step] @ others.T >= similarity
        own = np.arange(at, at + len(close))
        if right is None:
            close[own - at, own] = False
        if not close.any():
            continue
        counted = close.astype(np.float64)
        links[own] += counted @ copies[start:]
        if right is not None:
            links[start:] += copies[own] @ counted
        a, b = np.nonzero(close & (root[own][:, None] != root[start:]))
        root = _join(root, a + at, b + start)
    return links.astype(np.int64), root


def _agreement(far: np.ndarray, similarity: float) -> np.ndarray:
    """The chance that two vectors at the threshold agree in a random bit.

    ``far`` is their squared distance from the centre that was subtracted from
    them: the nearer they are to it, the wider the angle between them there.
    """
    cosine = 1 - (1 - similarity) / np.maximum(far, 1e-9)
    return 1 - np.arccos(np.clip(cosine, -1, 1)) / np.pi


def _hashes(similarity: float):
    """For every pass of a vector, 63 random bits of it, and ``_agreement`` there."""
    def hash_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["vector"].map(len)):
                apart = _units(part["vector"]) - np.stack(part["centre"])
                agree = _agreement((apart * apart).sum(axis=1), similarity)
                for number in range(part["first"].min(), part["last"].max()):
                    own = ((part["first"] <= number) & (number < part["last"])).to_numpy()
                    planes = np.random.default_rng([number, size]).standard_normal((size, 63))
                    bits = (apart[own] @ planes > 0).astype(np.int64) @ (1 << np.arange(62, -1, -1, dtype=np.int64))
                    yield part.loc[own, ["node", "of"]].assign(pass_no=number, bits=bits, agree=agree[own])
    return hash_all


def _neighbours(similarity: float, window: int):
    """Links between close neighbours in one block of an order.

    The first of the two kinds of rows joins a vector to the first of its class
    in the block; the other (with ``vectors``) adds up, over the block's own
    vectors, the chance that each number of passes misses a pair of theirs.
    """
    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("before")
        units, nodes = _units(group.column("vector").to_pandas()), group.column("node").to_numpy()
        bits, agree, borrowed = (group.column(c).to_numpy() for c in ("bits", "agree", "borrowed"))
        a, b = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
        for gap in range(1, min(window, len(nodes) - 1) + 1):
            close = np.flatnonzero(np.einsum("ij,ij->i", units[:-gap], units[gap:]) >= similarity)
            a.append(close), b.append(close + gap)
        root = _join(np.arange(len(nodes)), np.concatenate(a), np.concatenate(b))
        linked = np.flatnonzero(root != np.arange(len(nodes)))
        # A vector whose window ends at one it links to is surrounded by its own class.
        missed = np.zeros((len(nodes), len(PASSES)))
        if len(nodes) > window:
            same = 63 - np.frexp((bits[:-window] ^ bits[window:]).astype(np.float64))[1]
            found = agree[:-window] ** (np.maximum(same, 0) + 1)
            inside = np.einsum("ij,ij->i", units[:-window], units[window:]) >= similarity
            missed[:-window] = np.where(inside[:, None], 0, (1 - found[:, None]) ** np.array(PASSES))
        own = ~borrowed
        return pa.table({
            "of": pa.array([group.column("of")[0].as_py()] * (len(linked) + 1), pa.int64()),
            "a": pa.array([*nodes[linked].tolist(), None], pa.int64()), "b": pa.array([*nodes[root[linked]].tolist(), None], pa.int64()),
            "vectors": pa.array([None] * len(linked) + [int(own.sum())], pa.int64()),
            "missed": pa.array([None] * len(linked) + [missed[own].sum(axis=0).tolist()], pa.list_(pa.float64()))})
    return compare


def _run_passes(rows: DataFrame, similarity: float, window: int, tables: StageTables) -> DataFrame:
    """``_neighbours`` of all ``rows`` in their passes from ``first`` to before ``last``."""
    keyed = rows.select("node", "of", "vector", "centre", "first", "last").mapInPandas(
        _hashes(similarity), "node long, of long, pass_no int, bits long, agree double").withColumn("step", F.lit(1))
    placed = running_totals(keyed, ["pass_no", "of"], ["bits", "node"], "step", tables)
    # Each block also gets the first vectors of the next one.
    block = F.floor(F.col("before") / BLOCK)
    lent = (block > 0) & (F.col("before") % BLOCK < window)
    blocks = F.when(lent, F.array(F.struct(block.alias("block"), F.lit(False).alias("borrowed")), F.struct((block - 1).alias("block"), F.lit(True).alias("borrowed")))
                    ).otherwise(F.array(F.struct(block.alias("block"), F.lit(False).alias("borrowed"))))
    spread = placed.select("node", "pass_no", "of", "bits", "agree", "before", F.inline(blocks)).join(rows.select("node", "vector"), "node")
    return tables.keep("neighbours", spread.groupBy("pass_no", "of", "block").applyInArrow(
        _neighbours(similarity, window), "of long, a long, b long, vectors long, missed array<double>"))


def _centres(same: DataFrame) -> DataFrame:
    """The mean of the unit vectors of every label."""
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    values = same.withColumn("norm", norm).select("of", "norm", F.posexplode("vector").alias("at", "x"))
    means = values.groupBy("of", "at").agg(F.avg(F.col("x").cast("double") / F.col("norm")).alias("mean"))
    return means.groupBy("of").agg(F.transform(F.sort_array(F.collect_list(F.struct("at", "mean"))), lambda p: p["mean"]).alias("centre"))


def _compared(members: DataFrame, similarity: float, tables: StageTables) -> DataFrame:
    """``node``, ``links`` and ``first`` from all pairs of each group ``of`` of ``members``.

    A large group is dealt into parts, and each pair of parts is compared on
    its own. That gives the links of every vector and, instead of a list of
    pairs, one link from each vector to the first of its class there.
    """
    numbers = F.count("*") * F.max(F.size("vector"))
    large = members.groupBy("of").agg(F.count("*").alias("size"), F.greatest(
        F.ceil(numbers / PART_NUMBERS), F.least(F.lit(PARTS), F.ceil(F.count("*") / BLOCK))).cast("int").alias("parts"))
    sized = members.join(large.where(F.col("size") > BLOCK).drop("size"), "of", "left")
    # Small groups are compared several at a time, a large one in pairs of parts.
    parts = F.coalesce("parts", F.lit(1))
    part = F.pmod(F.xxhash64("vector"), parts).cast("int")
    few = F.lit(int(4 * members.count() // BLOCK) + 1)
    pairs = F.transform(F.sequence(F.lit(0), parts - 1), lambda other: F.struct(
        F.least(part, other).alias("i"), F.greatest(part, other).alias("j")))
    spread = sized.select(
        "node", "copies", "of", "vector", part.alias("part"), F.explode(pairs).alias("pair"),
        F.when(parts == 1, F.pmod(F.xxhash64("of"), few)).otherwise(F.col("of")).alias("batch"), (parts == 1).alias("small"))

    def compare(group: pa.Table) -> pa.Table:
        nodes, links, first = [], [], []
        for _, members in group.to_pandas().groupby("of"):
            members = members.sort_values(["part", "node"])
            units, own, pair = _units(members["vector"]), members["part"].to_numpy(), members["pair"].iloc[0]
            split = np.searchsorted(own, pair["i"], side="right")
            if pair["i"] != pair["j"] and split in (0, len(own)):
                continue
            right = None if pair["i"] == pair["j"] else units[split:]
            found, root = _compare(units[:split], right, members["copies"].to_numpy(dtype=np.float64), similarity)
            linked, node = found > 0, members["node"].to_numpy()
            nodes.append(node[linked]), links.append(found[linked]), first.append(node[root][linked])
        none = np.empty(0, dtype=np.int64)
        return pa.table({"node": np.concatenate([none, *nodes]), "links": np.concatenate([none, *links]), "first": np.concatenate([none, *first])})

    return tables.keep("compared", spread.groupBy("small", "batch", "pair").applyInArrow(compare, "node long, links long, first long"))


def near_vector_classes(
    rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    similarity: float = 0.93, window: int = 64, missed: float = 0.01,
) -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Vectors link when their labels are equal and their cosine, in double
    precision, is at least ``similarity``. Rows with a null label or key, or
    with a vector that is null, zero, or holds null or non-finite numbers,
    link with nothing; vectors of different lengths never link.

    Equal vectors are one vector with a count. In every pass the vectors of a
    label, less their mean, are sorted by the bits of random hyperplanes, and
    each is compared with the next ``window`` ones. Every close pair of a
    window joins classes, over all passes. Two trial passes show how many bits
    neighbours share; each label then gets so many passes that a pair at the
    threshold is missed with a chance of about ``missed``. A label so crowded
    that the most passes are too few is compared pair by pair instead.

    Links are then counted between all vectors of a class, in blocks of pairs.
    ``kept`` marks the smallest key of each class.
    """
    tables = StageTables(rows.sparkSession)
    usable = _usable(vector) & F.col(label).isNotNull() & F.col(key).isNotNull()
    good = rows.where(usable).select(F.col(key).alias("id"), F.struct(label, F.size(vector)).alias("of"), F.col(vector).alias("vector"))
    same = tables.keep("same", good.groupBy("of", "vector").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
                       .select("node", "copies", F.xxhash64("of").alias("of"), "vector"))
    centred = tables.keep("centred", same.join(_centres(same), "of"))
    trial = _run_passes(centred.withColumns({"first": F.lit(0), "last": F.lit(TRIAL_PASSES)}), similarity, window, tables)
    chance = [F.sum(F.get("missed", F.lit(n))) / F.sum("vectors") for n in range(len(PASSES))]
    needed = F.coalesce(*[F.when(c <= missed, passes) for c, passes in zip(chance, PASSES)])
    passes = tables.keep("passes", trial.where("vectors is not null").groupBy("of").agg(needed.alias("last")))
    further = centred.join(passes.where(F.col("last") > TRIAL_PASSES), "of").withColumn("first", F.lit(TRIAL_PASSES))
    near = trial.unionByName(_run_passes(further, similarity, window, tables)).where("a is not null").select("a", "b")
    crowded = same.join(passes.where("last is null"), "of", "left_semi")
    all_pairs = _compared(crowded, similarity, tables).select(F.col("node").alias("a"), F.col("first").alias("b"))
    found = tables.keep("found", connected_components(near.union(all_pairs), tables))

    members = found.union(found.select("component", "component").distinct()).withColumnRenamed("component", "of")
    linked = _compared(same.drop("of").join(members, "node"), similarity, tables).groupBy("node").agg(F.sum("links").alias("links"))
    classes = same.join(found, "node", "left").join(linked, "node", "left").select(
        "of", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    every = rows.select(F.col(key).alias("id"), F.when(usable, F.xxhash64(F.struct(label, F.size(vector)))).alias("of"), F.col(vector).alias("vector"))
    result = every.join(classes, ["of", "vector"], "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    result = tables.keep("classes", result.withColumn("kept", F.col(key).eqNullSafe(F.col("component_id"))))
    tables.drop_all_but_last()
    return result
