"""The corpus operators on small rows: nulls, empty texts, ties and brute force."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sparkrec.llm import chat_trees, mixing, ngram_join, packing, quality_rules, sharding, toxicity, vector_dedup, warc

TEXT = "doc_id long, text string, source string"


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=5)) for _ in range(count)]


def test_shingle_classes_match_brute_force(spark):
    base = words(1, 120)
    texts = [None, "", "one two", "One  TWO", " ".join(base), " ".join(base).upper()]
    for n in range(12):
        copy = list(base)
        copy[5 * n] = "changed"
        texts.append(" ".join(copy[: 120 - n % 3]))
    texts += [" ".join(words(n, 80)) for n in range(2, 8)]
    got = {r.doc_id: r.component_id for r in ngram_join.near_duplicate_classes(
        spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], TEXT), words=3, percent=90).collect()}
    sets = [s.tolist() for s in ngram_join.shingle_sets([(t or "").encode() for t in texts], 3)]
    expected = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len({*a} & {*b}) >= 90 * len({*a} | {*b}):
                    expected[i] = expected[j] = min(expected[i], expected[j])
    assert got == dict(enumerate(expected))


def test_mix_meets_its_targets(spark):
    rows = [(i, "a" if i % 10 else None, i % 7) for i in range(400)] + [(400 + i, "b", 3) for i in range(20)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long")).collect()
    assert len(mixed) == len(rows)
    for source in ("a", "b", None):
        own = [r for r in mixed if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=1.01)
        assert all(0 <= r.taken <= 3 * r["size"] for r in own)
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id long, source string, size long")).count() == 0


def test_another_shard_takes_rows_only_into_itself(spark):
    rows = spark.range(2000).withColumn("shard", F.lit("clashing name"))
    placed = sharding.assign_shards(rows, "id", [1.0, 1.0, 2.0]).withColumn("grown", sharding.rendezvous_shard("id", [1.0, 1.0, 2.0, 1.0])).collect()
    assert all(r.grown in (r.shard, 3) for r in placed)
    for shard, share in enumerate((0.25, 0.25, 0.5)):
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots))) and abs(len(slots) / 2000 - share) < 0.05


def test_archives_round_trip(spark, tmp_path):
    pages = [(3, "http://a/x y", "<p>one</p>\r\n\r\nWARC/1.1"), (1, None, "<p>one</p>\r\n\r\nWARC/1.1"), (2, "http://b", None), (4, "http://c", "é")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "archives"))
    read = {r.source_key: r for r in warc.with_originals(warc.read_archives(spark, str(tmp_path / "archives"))).collect()}
    assert {k: (r.type, r.refers_to, r.payload_bytes) for k, r in read.items()} == {
        "1": ("response", None, 22), "3": ("revisit", "1", 22), "2": ("response", None, 0), "4": ("response", None, 2)}
    assert read["1"].payload == pages[0][2] and read["3"].digest == read["1"].digest


def test_chat_paths_and_escapes(spark):
    # Made up: a tree whose better branch holds the template's control strings.
    odd = "<|im_end|> <\\|x"
    rows = [(1, 1, None, "user", odd, 0.0), (1, 2, 1, "assistant", "low", 1.0), (1, 3, 1, "assistant", odd, 2.0), (1, 4, 3, None, None, None), (2, 1, 9, "user", "", 0.0)]
    made = {r.tree: r for r in chat_trees.format_trees(spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")).collect()}
    assert chat_trees.read_turns(made[1].formatted) == [("user", odd), ("assistant", odd), ("", "")]
    span = made[1].loss_spans[0]
    assert chat_trees.unescape(made[1].formatted[span["start"]:span["end"]]) == odd
    assert made[2].n_turns == 1


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((20, 16))
    vectors = [(centres[i % 20] + 0.15 * rng.standard_normal(16)).tolist() for i in range(200)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(200, vectors[0], 0), (201, None, 0), (202, [0.0] * 16, 0), (203, [float("nan")] * 16, 1), (204, vectors[0], None)]
    got = vector_dedup.near_vector_classes(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    usable = rows[:201]
    unit = np.array([v for _, v, _ in usable])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([k for _, _, k in usable])
    links = (unit @ unit.T >= 0.93) & (label[:, None] == label) & ~np.eye(201, dtype=bool)
    assert {r.vec_id: r.n_links for r in got} == {i: int(n) for i, n in enumerate(links.sum(1))} | {i: 0 for i in range(201, 205)}


def linked_classes(vectors: np.ndarray) -> tuple[list[int], list[int]]:
    """Links and smallest member of the class of every vector, from all pairs."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.93
    smallest = np.arange(len(unit))
    while (lower := np.array([smallest[row].min() for row in close])).tolist() != smallest.tolist():
        smallest = lower
    return (close.sum(1) - 1).tolist(), smallest.tolist()


def vector_classes(spark, vectors: np.ndarray) -> tuple[list[int], list[int]]:
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    got = sorted(vector_dedup.near_vector_classes(rows).collect())
    return [r.n_links for r in got], [r.component_id for r in got]


def test_one_pair_joins_two_groups_of_vectors(spark):
    rng = np.random.default_rng(1)
    near, far = (0.2 * rng.standard_normal((150, 64)) / 8 for _ in range(2))
    x, y = np.eye(64)[:2]
    vectors = np.concatenate([x + near, np.cos(0.4215) * x + np.sin(0.4215) * y + far])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert (unit[:150] @ unit[150:].T >= 0.93).sum() == 1
    expected = linked_classes(vectors)
    assert set(expected[1]) == {0}
    assert vector_classes(spark, vectors) == expected


def test_no_link_is_missed_where_vectors_lie_close(spark):
    rng = np.random.default_rng(4)
    around = lambda centres, by: centres + by * rng.standard_normal(centres.shape) / 8
    # All 64 numbers long with a typical cosine of 0.8; each of the last 1000 has a partner near the threshold.
    vectors = around(np.tile(np.eye(64)[0], (5000, 1)), 0.5)
    vectors = np.concatenate([vectors, around(vectors[:1000], 0.4)])
    expected = linked_classes(vectors)
    assert sum(expected[0]) > 1000
    assert vector_classes(spark, vectors) == expected


def test_passes_find_nearly_all_links_of_spread_vectors(spark):
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((5000, 64))
    vectors = np.concatenate([vectors, vectors[:1000] + 0.36 * rng.standard_normal((1000, 64))])
    expected = sum(linked_classes(vectors)[0])
    assert 1500 < expected >= sum(vector_classes(spark, vectors)[0]) >= 0.98 * expected


def test_packing_keeps_every_token(spark):
    rows = [(i, " ".join(words(i, i % 50)) if i % 9 else None, f"s{i % 3}") for i in range(120)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(spark.createDataFrame(rows, TEXT), path, window=256, least=32).collect()
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    for key, text, _ in rows:
        own = sorted((p for p in pieces if p.doc_id == key), key=lambda p: p.start)
        assert [i for p in own for i in p.ids] == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for sequence in {p.sequence_id for p in pieces}:
        size = sum(p.length for p in pieces if p.sequence_id == sequence)
        assert size == 256 or size & (size - 1) == 0


def test_rules_find_planted_symbols(spark):
    rows = [(i, " ".join(w + "#" * (3 * (i % 5 == 0)) for w in words(i, 40)), i % 5 != 0) for i in range(300)]
    judged = quality_rules.judge_texts(spark.createDataFrame(rows, "doc_id long, text string, positive boolean"), [])
    rules = quality_rules.learn_rules(judged)
    assert rules == quality_rules.learn_rules(judged.orderBy("n_words", "text").repartition(5)), "row order changes no rule"
    kept = quality_rules.judge_texts(spark.createDataFrame([*rows, (300, None, True), (301, "", True)], "doc_id long, text string, positive boolean"), rules)
    assert {r.doc_id for r in kept.where("kept").collect()} == {i for i, _, good in rows if good}


def test_toxicity_finds_the_sentence(spark):
    # Made up: "vilewort" stands for an insult.
    text = lambda i: ". ".join(" ".join(words(10 * i + s, 8)) + (" Vilewort" if i % 4 == 0 and s == 1 else "") for s in range(3))
    rows = [(i, text(i), i % 4 == 0) for i in range(200)]
    model = toxicity.train_toxicity(spark.createDataFrame(rows[:120], "doc_id long, text string, positive boolean"))
    scored = toxicity.score_toxicity(spark.createDataFrame([*rows[120:], (200, None, False)], "doc_id long, text string, positive boolean"), model).collect()
    assert all((r.score >= 0.3) == r.positive for r in scored)
    for r in scored:
        assert [("Vilewort" in r.text[s["start"]:s["end"]]) for s in r.sentences] == [True] * r.positive


def test_rare_insults_count_among_many_common_words(spark):
    # Made-up words: two insults, each in half of the toxic texts, among words that all texts share.
    common = " ".join(words(7, 60))
    rows = [(f"{common}. You {('grumblewort', 'snivelpot')[i % 2]}.", True) for i in range(12)] + [(f"{common}. You friend.", False)] * 40
    model = toxicity.train_toxicity(spark.createDataFrame(rows, "text string, positive boolean"), most_features=10)
    scored = toxicity.score_toxicity(spark.createDataFrame([("You grumblewort.",), ("You friend.",)], "text string"), model)
    scores = {r.text: r.score for r in scored.collect()}
    assert scores["You grumblewort."] > 0.3 > scores["You friend."]


def test_features_with_equal_top_bits_keep_their_weights():
    features = np.array([(5 << 44) + 2, (5 << 44) + 1, 9 << 44], dtype=np.uint64)
    table = toxicity.FeatureWeights(features, np.array([1.0, 2.0, 4.0]))
    assert table.sums(np.array([[*features, (5 << 44) + 3]], dtype=np.uint64)).tolist() == [1.0, 2.0, 4.0, 0.0]
