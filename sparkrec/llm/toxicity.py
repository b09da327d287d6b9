"""Toxic documents and their offending sentences, learned from document labels.

Every sentence gets a probability from the words in it, and a document is
toxic unless all its sentences are harmless: its score is the noisy-or of
theirs. Only documents are labelled, so training finds by itself which
sentences carry a label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrec.llm.stage_tables import StageTables
from sparkrec.llm.text_arrays import FOLDED_CODES, JoinedTexts, spans, text_chunks

#: Features are each word and its first bytes at these lengths, which join the
#: inflected forms of one stem.
STEMS = (3, 4, 5, 6, 7, 8)

LETTERS = np.zeros(256, dtype=bool)
LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True
SENTENCE_END = np.zeros(256, dtype=bool)
SENTENCE_END[[10, 33, 46, 63]] = True


class Sentences:
    """The words of many texts as hashed features, with sentence and text numbers."""

    def __init__(self, texts: list[bytes]):
        joined = JoinedTexts(texts)
        joined.hash_with(FOLDED_CODES[joined.bytes])
        starts, ends = spans(LETTERS[joined.bytes])
        whole = ~joined.span_hashes(starts, ends)
        stems = [joined.span_hashes(starts, np.minimum(starts + n, ends)) * (starts + n <= ends) for n in STEMS]
        self.features = np.stack([whole, *stems])
        ends_at = np.flatnonzero(SENTENCE_END[joined.bytes])
        self.sentence = np.searchsorted(ends_at, starts)
        self.ends_at, self.text_starts, self.bytes = ends_at, joined.starts, joined.bytes
        self.text_of_sentence = np.searchsorted(joined.starts, ends_at, side="right") - 1
        self.text_of_word = np.searchsorted(joined.starts, starts, side="right") - 1


def _counted(sample: DataFrame) -> DataFrame:
    """In how many texts each feature occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for texts in text_chunks(batch.column(0)):
                words = Sentences(texts)
                order = np.argsort(words.text_of_word, kind="stable")
                bounds = np.searchsorted(words.text_of_word[order], np.arange(len(texts) + 1))
                found += [np.unique(words.features[:, a:b]) for a, b in zip(bounds, bounds[1:])]
            features, texts = np.unique(np.concatenate(found or [np.empty(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(features.view(np.int64)), pa.array(texts)], names=["feature", "texts"])

    return sample.select("text").mapInArrow(count, "feature long, texts long").groupBy("feature").agg(F.sum("texts").alias("texts"))


def _toxic_features(sample: DataFrame, least: int, most: int) -> np.ndarray:
    """Features typical of toxic texts, sorted: found in at least ``least`` of
    them and more than twice as often there as in clean ones."""
    sizes = {r["positive"]: r["count"] for r in sample.groupBy("positive").count().collect()}
    if len(sizes) < 2:
        return np.empty(0, dtype=np.uint64)
    toxic = _counted(sample.where("positive")).where((F.col("texts") >= least) & (F.col("feature") != 0))
    clean = _counted(sample.where("not positive")).select("feature", F.col("texts").alias("clean"))
    lift = F.log(F.col("texts") / sizes[True] / ((F.coalesce("clean", F.lit(0)) + 0.5) / sizes[False]))
    typical = toxic.join(clean, "feature", "left").withColumn("lift", lift).where(F.col("lift") > float(np.log(2)))
    best = typical.orderBy((F.col("texts") * F.col("lift")).desc(), "feature").limit(most).select("feature").collect()
    return np.sort(np.array([r["feature"] for r in best], dtype=np.int64).view(np.uint64))


def _bags(sample: DataFrame, known: np.ndarray) -> list:
    """Per text: its label, its number of sentences, and the known features by sentence."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, at = batch.column(1).to_pylist(), 0
            for texts in text_chunks(batch.column(0)):
                words = Sentences(texts)
                place = np.minimum(np.searchsorted(known, words.features), len(known) - 1)
                feature, word = np.nonzero(known[place] == words.features)
                pairs = np.unique(words.sentence[word] * len(known) + place[feature, word])
                sentence, chosen = pairs // len(known), pairs % len(known)
                bounds = np.searchsorted(words.text_of_sentence[sentence], np.arange(len(texts) + 1))
                lists = lambda values: pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, pa.int64()))
                yield pa.RecordBatch.from_arrays([
                    pa.array(labels[at:at + len(texts)]), pa.array(np.bincount(words.text_of_sentence, minlength=len(texts))),
                    lists(sentence), lists(chosen),
                ], names=["positive", "sentences", "sentence", "feature"])
                at += len(texts)

    return sample.select("text", "positive").mapInArrow(collect, "positive boolean, sentences long, sentence array<long>, feature array<long>").collect()


def _fit(bags: list, size: int, rounds: int, penalty: float) -> tuple[np.ndarray, float]:
    """Weights and bias that maximise the likelihood of the document labels."""
    label = np.array([b["positive"] for b in bags], dtype=float)
    text, sentence, feature, known = [], [], [], 0
    for n, bag in enumerate(bags):
        places = {s: known + i for i, s in enumerate(dict.fromkeys(bag["sentence"]))}
        known += len(places)
        text += [n] * len(places)
        sentence += [places[s] for s in bag["sentence"]]
        feature += bag["feature"]
    text, sentence, feature = (np.array(x, dtype=np.int64) for x in (text, sentence, feature))
    plain = np.array([b["sentences"] for b in bags], dtype=float) - np.bincount(text, minlength=len(bags))
    softplus = lambda z: np.logaddexp(0, z)
    sigmoid = lambda z: np.exp(-softplus(-z))
    weights = np.concatenate((np.full(size, 0.5), [-6.0]))
    first, second = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, rounds + 1):
        z = weights[-1] + np.bincount(sentence, weights[feature], minlength=known)
        harmless = np.bincount(text, softplus(z), minlength=len(bags)) + plain * softplus(weights[-1])
        # d(log likelihood)/d(harmless) is p(harmless)/p(toxic) for toxic texts and -1 for clean ones.
        pull = np.where(label > 0, 1 / np.expm1(np.maximum(harmless, 1e-9)), -1.0) / len(bags)
        by_sentence = pull[text] * sigmoid(z)
        gradient = np.concatenate((np.bincount(feature, by_sentence[sentence], minlength=size), [by_sentence.sum() + (pull * plain).sum() * sigmoid(weights[-1])]))
        gradient[:-1] -= penalty * weights[:-1]
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        weights += 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def train_toxicity(
    sample: DataFrame, text: str = "text", least_texts: int = 5, most_features: int = 3000, rounds: int = 300, penalty: float = 1e-5
) -> dict[str, np.ndarray | float]:
    """Features, their weights and a bias, from a bounded sample of documents.

    ``sample`` has the text and ``positive``, true for toxic documents. Spark
    counts the features and picks those typical of toxic documents; the
    driver fits their weights on the sample's sentences. Without both kinds
    of documents the model calls nothing toxic.
    """
    tables = StageTables(sample.sparkSession)
    sample = tables.keep("sample", sample.select(F.col(text).alias("text"), "positive"))
    features = _toxic_features(sample, least_texts, most_features)
    if not len(features):
        return {"features": np.zeros(1, dtype=np.uint64), "weights": np.zeros(1), "bias": -12.0}
    weights, bias = _fit(_bags(sample, features), len(features), rounds, penalty)
    return {"features": features, "weights": weights, "bias": bias}


class FeatureWeights:
    """Weights by feature. A table of the hashes' top bits rules out most words before the search."""

    BITS = 20

    def __init__(self, features: np.ndarray, weights: np.ndarray):
        order = np.argsort(features)
        self.features, self.weights = features[order], weights[order]
        self.taken = np.zeros(1 << self.BITS, dtype=bool)
        self.taken[self.place(features)] = True

    def place(self, features: np.ndarray) -> np.ndarray:
        return (features >> np.uint64(64 - self.BITS)).astype(np.int64)

    def sums(self, features: np.ndarray) -> np.ndarray:
        weights = np.zeros(features.shape)
        likely = self.taken[self.place(features)]
        found = features[likely]
        at = np.minimum(np.searchsorted(self.features, found), len(self.features) - 1)
        weights[likely] = np.where(self.features[at] == found, self.weights[at], 0.0)
        return weights.sum(axis=0)


def score_toxicity(rows: DataFrame, model: dict[str, np.ndarray | float], text: str = "text", offending: float = 0.3) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``sentences`` that offend.

    ``sentences`` lists start, end (in code points) and score of each
    sentence with a score of at least ``offending``. Null and empty texts
    have no sentences and score 0. Columns already so named are replaced.
    """
    rest = [c for c in rows.columns if c not in ("score", "sentences")]
    at = rest.index(text)
    bias = model["bias"]
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def score(texts: list[bytes], table: FeatureWeights) -> tuple[np.ndarray, list]:
        words = Sentences(texts)
        weight = table.sums(words.features)
        told = np.flatnonzero(weight)
        z = bias + np.bincount(words.sentence[told], weight[told], minlength=len(words.ends_at))
        filled = np.bincount(words.sentence, minlength=len(words.ends_at)) > 0
        harmless = np.bincount(words.text_of_sentence, np.logaddexp(0, z) * filled, minlength=len(texts))
        spots: list[list[dict]] = [[] for _ in texts]
        chance = np.exp(-np.logaddexp(0, -z)) * filled
        for s in np.flatnonzero(chance >= offending):
            n = words.text_of_sentence[s]
            begin = max(words.text_starts[n], words.ends_at[s - 1] + 1 if s else 0)
            points = lambda a, b: int(np.count_nonzero((words.bytes[a:b] & 0xC0) != 0x80))
            start = points(words.text_starts[n], begin)
            end = start + points(begin, min(words.ends_at[s] + 1, words.text_starts[n] + len(texts[n])))
            spots[n].append({"start": start, "end": end, "score": float(chance[s])})
        return -np.expm1(-harmless), spots

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = FeatureWeights(model["features"], model["weights"])
        for batch in batches:
            scored = [score(texts, table) for texts in text_chunks(batch.column(at))]
            scores = np.concatenate([s for s, _ in scored]) if scored else np.empty(0)
            spots = pa.array([x for _, found in scored for x in found], type=kind)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores), spots], names=[*batch.schema.names, "score", "sentences"])

    fields = rows.select(*rest).withColumn("score", F.lit(0.0)).withColumn(
        "sentences", F.lit(None).cast("array<struct<start: bigint, end: bigint, score: double>>")).schema
    for field in fields:
        field.nullable = True
    return rows.select(*rest).mapInArrow(add, fields)
