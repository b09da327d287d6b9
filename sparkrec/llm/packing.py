"""Pack documents into fixed-length token sequences with a steady source mix."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkrec.llm.running_totals import running_totals
from sparkrec.llm.stage_tables import StageTables
from sparkrec.llm.text_arrays import text_chunks
from sparkrec.llm.token_ids import load_tokenizer

PIECES = pa.schema([
    ("key", pa.int64()), ("source", pa.string()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.list_(pa.int32())),
])


def tokenised(rows: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """``rows`` with their texts as token ids (``ids``, 32-bit) and a count."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        end = np.array([end_id], dtype=np.uint32)
        for batch in batches:
            at = 0
            for texts in text_chunks(batch.column("text")):
                ids = [np.concatenate((x, end)) for x in tokenizer.encode(texts)]
                part = batch.slice(at, len(texts))
                at += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), part.column("source"), part.column("bin"), pa.array([x.astype("<u4").tobytes() for x in ids]), pa.array([len(x) for x in ids])],
                    names=["key", "source", "bin", "ids", "tokens"])

    return rows.mapInArrow(encode, "key long, source string, bin long, ids binary, tokens long")


def window_sizes(tokens: int, window: int) -> list[int]:
    """Full windows, then powers of two for the rest, so that none is padded."""
    rest = tokens % window
    return [window] * (tokens // window) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def deal(queues: list[list[int]], shares: np.ndarray, owed: np.ndarray, window: int, least: int) -> Iterator[tuple[int, int, int, int]]:
    """Fill windows from source queues by deficit round-robin.

    ``queues`` holds document lengths per source. Every window adds each
    source's share of it to what the source is owed. Sources that are owed at
    least ``least`` tokens take turns; each gives what it is owed, up to the
    end of its document or window. If none is owed that much, the one owed
    most gives ``least`` tokens. What remains owed carries into the next
    window. Yields source, tokens, window number and window size.
    """
    owed, left = owed.astype(float).copy(), [list(reversed(q)) for q in queues]
    active = np.array([bool(q) for q in queues])
    turn = -1
    for number, size in enumerate(window_sizes(sum(map(sum, queues)), window)):
        room, given = size, False
        while room:
            if not given:
                owed += np.where(active, shares / shares[active].sum(), 0.0) * size
                given = True
            ready = np.flatnonzero(active & (owed >= least))
            if len(ready):
                later = ready[ready > turn]
                turn = int(later[0] if len(later) else ready[0])
            else:
                turn = int(np.argmax(np.where(active, owed, -np.inf)))
            queue = left[turn]
            take = min(room, queue[-1], max(least, int(owed[turn])))
            yield turn, take, number, size
            owed[turn] -= take
            room -= take
            queue[-1] -= take
            if not queue[-1]:
                queue.pop()
                active[turn] = bool(queue)


def pack_documents(
    rows: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text", source: str = "source",
    end_id: int = 1, window: int = 2048, least: int = 256, with_ids: bool = True, bin_bytes: int = 8 << 20,
) -> DataFrame:
    """Cut documents into pieces and place them in sequences.

    A document is its token ids and ``end_id``; null texts are empty. Every
    sequence holds ``window`` tokens, or a power of two at the end of a bin,
    so none needs padding. In each sequence the sources have their share of
    all tokens, to within about ``least`` tokens per source, and what a
    source is owed carries over to the next one.

    Documents are spread over bins of about ``bin_bytes`` of text at random,
    and each bin is packed by one task. What a source is owed at the start of
    a bin, and the number of its first sequence, follow from the token counts
    of the earlier bins. Returns one row per piece: the key, source, start in
    the document, length, CRC-32 of its ids (little-endian 32-bit), tokens of
    the document, sequence, offset in it, and the ids unless ``with_ids`` is
    false. Keys may repeat or be null; null sources are one source.
    """
    tables = StageTables(rows.sparkSession)
    size = rows.agg(F.sum(F.octet_length(text))).first()[0] or 0
    bins = int(size // bin_bytes) + 1
    spread = F.pmod(F.xxhash64(F.monotonically_increasing_id(), key), F.lit(bins))
    documents = tables.keep("tokens", tokenised(
        rows.select(F.col(key).cast("long").alias("key"), F.col(source).cast("string").alias("source"), spread.alias("bin"), F.col(text).alias("text")),
        tokenizer_path, end_id))

    counts = tables.keep("counts", documents.groupBy("bin", "source").agg(F.sum("tokens").alias("given")))
    total = counts.agg(F.sum("given")).first()[0] or 1
    shares = counts.groupBy("source").agg((F.sum("given") / total).alias("share"))
    whole = counts.groupBy("bin").agg(F.sum("given").alias("bin_tokens")).withColumn(
        "sequences", F.floor(F.col("bin_tokens") / window) + F.bit_count(F.col("bin_tokens") % window))
    before = running_totals(whole, [], ["bin"], "bin_tokens", tables).withColumnRenamed("before", "tokens_before")
    before = running_totals(before, [], ["bin"], "sequences", tables).withColumnRenamed("before", "first_sequence")
    earlier = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    given = counts.withColumn("given_before", F.coalesce(F.sum("given").over(earlier), F.lit(0)))
    plan = given.join(before, "bin").join(shares.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).select(
        "bin", "source", "share", (F.col("share") * F.col("tokens_before") - F.col("given_before")).alias("owed"), "first_sequence")

    def pack(documents: pa.Table, plan: pa.Table) -> pa.Table:
        sources = plan.column("source").to_pylist()
        number = {s: n for n, s in enumerate(sources)}
        keys, ids = documents.column("key").to_pylist(), documents.column("ids").to_pylist()
        members: list[list[int]] = [[] for _ in sources]
        for row, s in enumerate(documents.column("source").to_pylist()):
            members[number[s]].append(row)
        queues = [[len(ids[row]) // 4 for row in rows] for rows in members]
        at, start = [0] * len(sources), [0] * len(sources)
        first = plan.column("first_sequence")[0].as_py() if len(plan) else 0
        made: list[list] = []
        filled = {"window": -1, "offset": 0}
        shares, owed = (plan.column(c).to_numpy() for c in ("share", "owed"))
        for s, take, window_number, _ in deal(queues, shares, owed, window, least):
            if window_number != filled["window"]:
                filled = {"window": window_number, "offset": 0}
            row = members[s][at[s]]
            last = made[-1] if made else None
            if last and last[0] == row and last[4] == first + window_number:
                last[3] += take
            else:
                made.append([row, s, start[s], take, first + window_number, filled["offset"]])
            filled["offset"] += take
            start[s] += take
            if start[s] == len(ids[row]) // 4:
                at[s], start[s] = at[s] + 1, 0
        cut = [ids[row][4 * begin:4 * (begin + length)] for row, _, begin, length, _, _ in made]
        row, s, begin, length, sequence, offset = ([m[i] for m in made] for i in range(6))
        return pa.Table.from_arrays([
            pa.array([keys[r] for r in row], pa.int64()), pa.array([sources[x] for x in s], pa.string()), pa.array(begin, pa.int64()),
            pa.array(length, pa.int64()), pa.array([zlib.crc32(c) for c in cut], pa.int64()), pa.array([len(ids[r]) // 4 for r in row], pa.int64()),
            pa.array(sequence, pa.int64()), pa.array(offset, pa.int64()),
            pa.array([np.frombuffer(c, dtype=np.int32) for c in cut] if with_ids else [None] * len(cut), pa.list_(pa.int32())),
        ], schema=PIECES)

    packed = documents.groupBy("bin").cogroup(plan.groupBy("bin")).applyInArrow(
        pack, "key long, source string, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<int>")
    packed = packed.withColumnsRenamed({"key": key, "source": source})
    return packed if with_ids else packed.drop("ids")
