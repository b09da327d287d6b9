"""Hard negatives: vectors of other labels that score almost as high as a positive.

Vectors lie in blocks along a Hilbert curve, each with the least and greatest
value of every dimension. Interval arithmetic on these bounds a block's inner
products with an anchor, and only blocks that can hold a wanted score are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.llm.stage_tables import StageTables
from sparkrec.operators.ranking import top_k_per_group

#: Vectors in a block, anchors in a chunk that is compared with blocks at once,
#: and blocks whose bounds are looked at together.
BLOCK, CHUNK, ZONES = 1024, 256, 1024
#: Cells along each side of the Hilbert curve, as a power of 2.
CURVE_BITS = 4
#: Scores are whole numbers below this, so that they are exact as doubles.
MOST_SCORE = 1 << 53

Batches = Iterator[pa.RecordBatch]
BLOCKS = (
    "block long, size int, label_low long, label_high long, low array<long>, high array<long>, "
    "ids array<long>, labels array<long>, numbers binary, asked array<int>, floors array<long>"
)
WINDOWS = "array<struct<name:long,low:long,high:long>>"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along a Hilbert curve, as rows of bytes that sort in its order.

    ``cells`` has a row per point and a column per dimension, with values below
    ``2 ** bits``. Going from high bits to low, a set bit mirrors the finer
    bits of the first dimension and a clear one swaps them with those of its
    own; the result in Gray code, bit by bit over all dimensions, is the place.
    """
    at = np.ascontiguousarray(cells.T).astype(np.int64)
    for level in range(bits - 1, 0, -1):
        finer = (1 << level) - 1
        for own in at:
            is_set = (own >> level & 1).astype(bool)
            swap = np.where(is_set, 0, (at[0] ^ own) & finer)
            at[0] ^= np.where(is_set, finer, swap)
            own ^= swap
    at = np.bitwise_xor.accumulate(at, axis=0)
    turn = np.zeros(at.shape[1], dtype=np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(at[-1] >> level & 1, (1 << level) - 1, 0)
    at ^= turn
    planes = np.concatenate([at >> level & 1 for level in range(bits - 1, -1, -1)])
    return np.packbits(planes.T.astype(np.uint8), axis=1)


def _matrix(numbers: bytes, rows: int, size: int) -> np.ndarray:
    width = len(numbers) // max(1, rows * size) or 8
    return np.frombuffer(numbers, dtype=f"<i{width}").reshape(rows, size).astype(np.float64)


def _packed(matrix: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as all of them need."""
    most = np.abs(matrix).max(initial=0)
    if matrix.shape[1] * most * most >= MOST_SCORE:
        raise ValueError("the vectors' numbers are too large for exact scores")
    return matrix.astype("<i2" if most < 1 << 15 else "<i4" if most < 1 << 31 else "<i8").tobytes()


def _keys(least: float, most: float, scale: int) -> Callable[[Batches], Batches]:
    def place(batches: Batches) -> Batches:
        for batch in batches:
            vectors = batch.column("vector")
            sizes = np.asarray(vectors.value_lengths())
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                raw = own.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(own), size).astype(np.float64)
                cells = ((raw - least) / max(most - least, 1e-300) * (1 << CURVE_BITS)).clip(0, (1 << CURVE_BITS) - 1)
                keys = hilbert_keys(cells, CURVE_BITS) if size else np.zeros((len(own), 0), dtype=np.uint8)
                numbers = [_packed(row[None]) for row in np.floor(scale * raw)]
                yield pa.RecordBatch.from_arrays(
                    [own.column("id"), own.column("label"), own.column("asked"), pa.array(np.full(len(own), size), pa.int32()),
                     pa.array([k.tobytes() for k in keys], pa.binary()), pa.array(numbers, pa.binary())],
                    names=["id", "label", "asked", "size", "place", "numbers"])
    return place


def _blocks(wanted: int, most: int) -> Callable[[Batches], Batches]:
    """Blocks of up to ``most`` vectors, in the order in which they come. An anchor's floor
    is its ``wanted``-th best score with its own label in its own block."""
    def block(number: int, size: int, rows: list[tuple]) -> pa.RecordBatch:
        ids, labels = (np.array([r[n] for r in rows], dtype=np.int64) for n in (0, 1))
        asked = np.flatnonzero([r[2] for r in rows])
        matrix = np.concatenate([_matrix(r[4], 1, size) for r in rows])
        scores = np.where((labels[asked][:, None] == labels) & (ids[asked][:, None] != ids), matrix[asked] @ matrix.T, -MOST_SCORE)
        floors = np.partition(scores, -wanted, axis=1)[:, -wanted] if len(rows) >= wanted else np.full(len(asked), -MOST_SCORE)
        values = [number, size, labels.min(), labels.max(), matrix.min(axis=0).astype(np.int64), matrix.max(axis=0).astype(np.int64),
                  ids, labels, _packed(matrix), asked.astype(np.int32), floors.astype(np.int64)]
        return pa.RecordBatch.from_pylist([dict(zip(SCHEMA.names, values))], schema=SCHEMA)

    def build(batches: Batches) -> Batches:
        number, rows = TaskContext.get().partitionId() << 32, []
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("id", "label", "asked", "size", "numbers"))):
                if rows and (len(rows) == most or row[3] != rows[0][3]):
                    yield block(number, rows[0][3], rows)
                    number, rows = number + 1, []
                rows.append(row)
        if rows:
            yield block(number, rows[0][3], rows)
    return build


_LONGS = pa.list_(pa.int64())
SCHEMA = pa.schema([
    ("block", pa.int64()), ("size", pa.int32()), ("label_low", pa.int64()), ("label_high", pa.int64()), ("low", _LONGS), ("high", _LONGS),
    ("ids", _LONGS), ("labels", _LONGS), ("numbers", pa.binary()), ("asked", pa.list_(pa.int32())), ("floors", _LONGS)])
_ANCHORS = pa.schema([
    ("chunk", pa.int64()), ("anchor", pa.int64()), ("label", pa.int64()), ("size", pa.int32()), ("numbers", pa.binary()), ("floor", pa.int64())])


def _anchors(most: int) -> Callable[[Batches], Batches]:
    """The anchors of all blocks, in chunks of up to ``most`` in the order of the curve."""
    def pick(batches: Batches) -> Batches:
        first, count = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                matrix = _matrix(row["numbers"], len(row["ids"]), row["size"])
                for at, floor in zip(row["asked"], row["floors"]):
                    out.append({"chunk": first + count // most, "anchor": row["ids"][at], "label": row["labels"][at],
                                "size": row["size"], "numbers": _packed(matrix[at:at + 1]), "floor": floor})
                    count += 1
            yield pa.RecordBatch.from_pylist(out, schema=_ANCHORS)
    return pick


def anchors_of(blocks: DataFrame) -> DataFrame:
    """The anchors in the blocks, each with one window: all scores from its floor up."""
    anchors = blocks.where(F.size("asked") > 0).mapInArrow(
        _anchors(CHUNK), "chunk long, anchor long, label long, size int, numbers binary, floor long")
    return anchors.withColumn("windows", F.array(F.struct(
        F.lit(0).cast("long").alias("name"), F.col("floor").alias("low"), F.lit(MOST_SCORE).alias("high")))).drop("floor")


def in_chunks(anchors: DataFrame) -> DataFrame:
    """One row for each chunk of anchors."""
    return anchors.groupBy("chunk", "size").agg(F.collect_list(F.struct("anchor", "label", "numbers", "windows")).alias("anchors"))


def _chunk(anchors: list[dict], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Vectors, labels and windows (their names, least and greatest scores) of a
    chunk; anchors with fewer windows than others get ones that no score meets."""
    matrix = np.concatenate([_matrix(a["numbers"], 1, size) for a in anchors])
    most = max(len(a["windows"]) for a in anchors)
    windows = [[(w["name"], w["low"], w["high"]) for w in a["windows"]] + [(0, 1, 0)] * (most - len(a["windows"])) for a in anchors]
    names, low, high = np.array(windows, dtype=np.int64).reshape(len(anchors), most, 3).transpose(2, 0, 1)
    return matrix, np.array([a["label"] for a in anchors]), names, low, high


def _choose(same_label: bool) -> Callable[[Batches], Batches]:
    """For each chunk and block, the anchors with a window that the block's bounds meet."""
    def choose(batches: Batches) -> Batches:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                vectors, labels, _, low, high = _chunk(row["anchors"], row["size"])
                zones = row["zones"]
                least, most = (np.array([z[side] for z in zones], dtype=np.float64).reshape(len(zones), row["size"]).T for side in ("low", "high"))
                above, below = np.maximum(vectors, 0), np.minimum(vectors, 0)
                lower, upper = above @ least + below @ most, above @ most + below @ least
                first, last = (np.array([z[side] for z in zones]) for side in ("label_low", "label_high"))
                own = labels[:, None]
                needed = (first <= own) & (own <= last) if same_label else ~((first == own) & (own == last))
                needed &= ((upper[:, None] >= low[:, :, None]) & (lower[:, None] <= high[:, :, None]) & (low <= high)[:, :, None]).any(axis=1)
                for at in np.flatnonzero(needed.any(axis=0)):
                    out.append({"chunk": row["chunk"], "block": zones[at]["block"], "members": np.flatnonzero(needed[:, at])})
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema([("chunk", pa.int64()), ("block", pa.int64()), ("members", pa.list_(pa.int32()))]))
    return choose


def _score(same_label: bool, wanted: int) -> Callable[[Batches], Batches]:
    """The ``wanted`` best rows of a block for every window of the anchors that need it."""
    def score(batches: Batches) -> Batches:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                vectors, own, names, low, high = _chunk([row["anchors"][m] for m in row["members"]], row["size"])
                anchors = np.array([row["anchors"][m]["anchor"] for m in row["members"]])
                ids, labels = np.array(row["ids"]), np.array(row["labels"])
                order = np.argsort(-ids, kind="stable")
                ids, labels = ids[order], labels[order]
                scores = vectors @ _matrix(row["numbers"], len(ids), row["size"])[order].T
                fits = ((own[:, None] == labels) == same_label) & (anchors[:, None] != ids)
                for n in range(low.shape[1]):
                    inside = np.where(fits & (scores >= low[:, n, None]) & (scores <= high[:, n, None]), scores, -np.inf)
                    # Of equal scores the later column, that is the smaller id, comes first.
                    best = np.argsort(inside, axis=1, kind="stable")[:, -wanted:]
                    value = np.take_along_axis(inside, best, axis=1)
                    a, b = np.nonzero(value > -np.inf)
                    found.append((anchors[a], names[a, n], ids[best[a, b]], value[a, b].astype(np.int64)))
            columns = [np.concatenate([np.empty(0, dtype=np.int64), *c]) for c in zip(*found)] or [np.empty(0, dtype=np.int64)] * 4
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["anchor", "name", "found", "score"])
    return score


def blocks_to_read(chunks: DataFrame, blocks: DataFrame, same_label: bool) -> DataFrame:
    """``chunk``, ``block`` and ``members``: which anchors of which chunk need a block.

    Every chunk meets the bounds of all blocks, a group of them at a time.
    """
    groups = blocks.count() // ZONES + 1
    zones = blocks.groupBy(F.pmod(F.xxhash64("block"), F.lit(groups)).alias("zone_group"), "size").agg(
        F.collect_list(F.struct("block", "label_low", "label_high", "low", "high")).alias("zones"))
    spread = chunks.withColumn("zone_group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
    return spread.join(zones, ["zone_group", "size"]).select("chunk", "size", "anchors", "zones").mapInArrow(
        _choose(same_label), "chunk long, block long, members array<int>")


def _search(anchors: DataFrame, blocks: DataFrame, same_label: bool, wanted: int, tables: StageTables) -> DataFrame:
    """The ``wanted`` best rows with scores in each window of every anchor."""
    chunks = tables.keep("chunks", in_chunks(anchors))
    reads = tables.keep("reads", blocks_to_read(chunks, blocks, same_label))
    rows = reads.join(chunks, "chunk").join(blocks.select("block", "ids", "labels", "numbers"), "block")
    found = rows.select("size", "members", "anchors", "ids", "labels", "numbers").mapInArrow(
        _score(same_label, wanted), "anchor long, name long, found long, score long")
    return top_k_per_group(found, ["anchor", "name"], "score", wanted, "found", "rank")


def vector_blocks(rows: DataFrame, scale: int, wanted: int, tables: StageTables) -> DataFrame:
    """Blocks of the rows ``id``, ``label``, ``asked``, ``vector``, by label and along the curve."""
    least, most = rows.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    keyed = rows.mapInArrow(_keys(least or 0.0, most or 0.0, scale), "id long, label long, asked boolean, size int, place binary, numbers binary")
    order = ["size", "label", "place", "id"]
    return tables.keep("blocks", keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_blocks(wanted, BLOCK), BLOCKS))


def hard_negatives(
    rows: DataFrame, asked: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256,
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    Anchors are the rows for which ``asked`` holds. Vectors are rounded down to
    whole numbers after multiplying by ``scale``; a score is their inner
    product with the anchor's. An anchor's positives are the ``positives``
    other rows of its label with the highest scores; for each of them, the
    ``negatives`` rows of other labels with the highest scores from
    ``least_percent`` to 100 percent of its score are returned. Of equal scores
    that with the smaller key comes first.

    Rows with a null key, label or vector, or with null or non-finite numbers,
    take no part, and vectors of different lengths have no score. Where a key
    is repeated, its least label and vector count.
    """
    tables = StageTables(rows.sparkSession)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col(key).cast("long").alias("id"), F.xxhash64(label).alias("label"), F.coalesce(asked, F.lit(False)).alias("asked"),
        F.col(vector).cast("array<double>").alias("vector"))
    single = good.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"), F.max("asked").alias("asked")).select("id", "row.*", "asked")
    blocks = vector_blocks(tables.keep("vectors", single), scale, positives, tables)
    anchors = tables.keep("anchors", anchors_of(blocks))
    best = tables.keep("positives", _search(anchors, blocks, True, positives, tables))
    low = F.ceil(F.col("score") * least_percent / F.lit(100).cast("decimal(3,0)")).cast("long")
    windows = best.where("score >= 0").groupBy("anchor").agg(F.collect_list(F.struct(
        F.col("found").alias("name"), low.alias("low"), F.col("score").alias("high"))).cast(WINDOWS).alias("windows"))
    close = _search(anchors.drop("windows").join(windows, "anchor"), blocks, False, negatives, tables)
    of = best.select(F.col("anchor").alias("of"), F.col("found").alias("positive_id"), F.col("score").alias("positive_score"))
    result = tables.keep("negatives", close.join(of, (F.col("anchor") == F.col("of")) & (F.col("name") == F.col("positive_id"))).select(
        F.col("anchor").alias("anchor_id"), "positive_id", F.col("rank").cast("int").alias("rank"), F.col("found").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score")))
    tables.drop_all_but_last()
    return result
