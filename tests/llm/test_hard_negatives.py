"""Hard negatives against all scores, and what the blocks' bounds leave out."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from sparkrec.llm import hard_negatives as mining
from sparkrec.llm.stage_tables import StageTables

ROWS = "vec_id long, embedding array<float>, label int"


def by_all_scores(rows: list[tuple]) -> set[tuple]:
    usable = {i: (np.floor(256 * np.float32(v).astype(float)).astype(int), k) for i, v, k in rows
              if k is not None and v is not None and None not in v and np.isfinite(v).all()}
    out = set()
    for anchor, (vector, label) in usable.items():
        if anchor % 10:
            continue
        scores = sorted((-int(v @ vector), i, k) for i, (v, k) in usable.items() if i != anchor and len(v) == len(vector))
        for positive, i, _ in [s for s in scores if s[2] == label][:5]:
            fit = [(s, j) for s, j, k in scores if k != label and 80 * -positive <= 100 * -s <= 100 * -positive][:5]
            out |= {(anchor, i, n, j, -positive, -s) for n, (s, j) in enumerate(fit, start=1)}
    return out


def vectors(seed: int, count: int, around: int, by: float) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((around, 8))
    return centres[rng.integers(around, size=count)] + by * rng.standard_normal((count, 8))


def test_negatives_match_all_scores(spark, monkeypatch):
    monkeypatch.setattr(mining, "BLOCK", 16), monkeypatch.setattr(mining, "CHUNK", 7), monkeypatch.setattr(mining, "ZONES", 5)
    coarse = np.round(vectors(1, 300, 12, 0.2), 1).astype(np.float32)  # many equal scores
    rows = [(i, v.tolist(), int(i % 3 == 0) + int(i > 250)) for i, v in enumerate(coarse)]
    rows += [(1000 + i, v, k) for i, (v, k) in enumerate([
        (rows[0][1], 7), (None, 1), ([float("nan")] * 8, 1), ([None] * 8, 1), (rows[3][1], None), ([0.0] * 8, 1), ([1.0, 2.0], 1), ([1.0, 1.0], 2), ([], 1), ([], 2)])]
    frame = spark.createDataFrame([*rows, rows[10], rows[20]], ROWS)
    got = mining.hard_negatives(frame, F.col("vec_id") % 10 == 0)
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) and set(found) == by_all_scores(rows)
    assert mining.hard_negatives(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_bounds_leave_out_most_blocks_of_clustered_vectors(spark, monkeypatch):
    monkeypatch.setattr(mining, "BLOCK", 32)
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors(2, 4000, 60, 0.02))]
    frame = spark.createDataFrame(rows, ROWS).select(
        F.col("vec_id").alias("id"), F.col("label").cast("long").alias("label"), (F.col("vec_id") % 100 == 0).alias("asked"), F.col("embedding").cast("array<double>").alias("vector"))
    blocks = mining.vector_blocks(frame, 256, 5, StageTables(spark))
    reads = mining.blocks_to_read(mining.in_chunks(mining.anchors_of(blocks)), blocks, True)
    needed = reads.agg(F.sum(F.size("members"))).first()[0]
    assert needed < 0.25 * 40 * blocks.count()


def test_the_curve_visits_neighbours_in_turn():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = [k.tobytes() for k in mining.hilbert_keys(cells, 3)]
    path = cells[sorted(range(512), key=keys.__getitem__)]
    assert len(set(keys)) == 512
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
