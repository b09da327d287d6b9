"""Decision lists that reject low-quality texts, learned from labelled rows."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.llm.mixing import SPACES, WORD_BREAK
from sparkrec.llm.stage_tables import StageTables

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeat_words(words: Column) -> Column:
    """Words inside five-word windows that occur twice or more."""
    def covered(hashes: Column) -> Column:
        # Equal windows stand side by side once sorted by hash and place.
        pairs = F.sort_array(F.transform(hashes, lambda h, place: F.struct(h.alias("h"), place.alias("place"))))

        def repeated(p: Column) -> Column:
            same = lambda i, j: F.get(p, i)["h"] == F.get(p, j)["h"]
            near = lambda x, i: F.coalesce(same(i, i - 1), F.lit(False)) | F.coalesce(same(i, i + 1), F.lit(False))
            return F.sort_array(F.transform(F.filter(p, near), lambda x: x["place"]))

        # Each window covers its five words, up to where the next one begins.
        step = lambda places: F.aggregate(
            F.transform(places, lambda place, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - place, F.lit(WINDOW)))),
            F.lit(0), lambda a, b: a + b)
        return _let(_let(pairs, repeated), step)

    def count(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - WINDOW)
        hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + n) for n in range(WINDOW)]))
        return _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))

    return F.when(F.size(words) > WINDOW, _let(words, count)).otherwise(0)


def text_statistics(rows: DataFrame, text: str = "text") -> DataFrame:
    """Add counts over the whole text; null counts as an empty text.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a
    word that equal an earlier line) and ``n_repeat_words`` (words in
    five-word windows found twice or more), and for the rules ``n_distinct``
    words and ``n_capitals``, A to Z.
    """
    made = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct", "n_capitals")
    value = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(value, F.lit(SPACES))
    words = F.when(F.length(trimmed) > 0, F.split(trimmed, WORD_BREAK)).otherwise(F.array().cast("array<string>"))
    lines = F.filter(F.split(value, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    stats = F.struct(
        _let(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.size(F.array_distinct(w)).cast("long").alias("n_distinct"),
            _repeat_words(w).cast("long").alias("n_repeat_words"),
        )).alias("w"),
        (F.length(value) - F.length(F.regexp_replace(value, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.length(value) - F.length(F.regexp_replace(value, "[A-Z]", ""))).cast("long").alias("n_capitals"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    )
    return rows.drop(*made).withColumn("text_stats", stats).select(
        *[c for c in rows.columns if c not in made],
        *[F.col(f"text_stats.{'w.' if c in ('n_words', 'word_chars', 'n_distinct', 'n_repeat_words') else ''}{c}").alias(c) for c in made],
    )


#: What rules look at, each a number that does not grow with the text's length.
FEATURES = {
    "symbols per character": "n_symbols / greatest(word_chars, 1)",
    "share of repeated words": "n_repeat_words / greatest(n_words, 1)",
    "repeated lines per word": "n_dup_lines / greatest(n_words, 1)",
    "characters per word": "word_chars / greatest(n_words, 1)",
    "distinct words to the power 3/4 of words": "n_distinct / pow(greatest(n_words, 1), 0.75)",
    "share of distinct words": "n_distinct / greatest(n_words, 1)",
    "share of capitals": "n_capitals / greatest(word_chars, 1)",
}


@dataclass(frozen=True)
class Condition:
    """A threshold on one feature: at least it, or below it."""

    feature: str
    at_least: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value >= self.threshold if self.at_least else value < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<'} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def first_rule(rules: list[Rule]) -> Column:
    """The number, from 1, of the first rule that holds for a row, else null."""
    verdict = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, start=1))):
        holds = rule[0].column()
        for condition in rule[1:]:
            holds = holds & condition.column()
        verdict = F.when(holds, number).otherwise(verdict)
    return verdict


def learn_rules(
    labelled: DataFrame, most_rules: int = 6, most_conditions: int = 3, least_precision: float = 0.98, least_rows: int = 15
) -> list[Rule]:
    """Rules that reject the rows whose ``positive`` is false.

    ``labelled`` has the columns of ``text_statistics`` and ``positive``.
    Sequential covering: a rule grows by the condition with the best gain on
    two thirds of the rows, is cut back to the length that is most precise on
    the other third (a hash of a row's statistics decides, so that copies stay
    together and reruns agree), and is kept if it then covers ``least_rows`` rejected
    rows at ``least_precision``. The next rule learns from the rows that no
    rule covers yet. Each step is one aggregate, which returns counts per
    feature and threshold. An empty table gives no rules.
    """
    tables = StageTables(labelled.sparkSession)
    names = list(FEATURES)
    shares = [0.005, 0.01, 0.02, *(n / 25 for n in range(1, 25)), 0.98, 0.99, 0.995]
    # Exact up to about 100,000 rows, whatever their order; bounded in memory beyond.
    found = labelled.agg(*[F.percentile_approx(F.expr(FEATURES[n]), shares, 100_000).alias(str(i)) for i, n in enumerate(names)]).first()
    if found[0] is None:
        return []
    cuts = [sorted(set(found[i])) for i in range(len(names))]
    place = lambda i: F.size(F.filter(F.array(*map(F.lit, cuts[i])), lambda cut: cut <= F.expr(FEATURES[names[i]])))
    grows = F.pmod(F.xxhash64(*[F.expr(FEATURES[n]) for n in names]), F.lit(3)) > 0
    places = tables.keep("places", labelled.select(
        F.col("positive"), grows.alias("grows"), F.array(*[place(i) for i in range(len(names))]).alias("places"),
    ).coalesce(8))

    def inside(rule: list[tuple[int, bool, int]]) -> Column:
        holds = F.lit(True)
        for i, at_least, cut in rule:
            holds = holds & ((F.col("places")[i] > cut) if at_least else (F.col("places")[i] <= cut))
        return holds

    rules: list[list[tuple[int, bool, int]]] = []
    while len(rules) < most_rules:
        rule: list[tuple[int, bool, int]] = []
        reached = []
        rest = places
        for earlier in rules:
            rest = rest.where(~inside(earlier))
        while True:
            counts = rest.where(inside(rule)).select("positive", "grows", F.posexplode("places").alias("feature", "place")).groupBy(
                "feature", "place").agg(*[F.count_if((F.col("positive") == p) & (F.col("grows") == g)).alias(f"{'good' if p else 'bad'}_{'grow' if g else 'prune'}") for p in (True, False) for g in (True, False)]).collect()
            whole = [r for r in counts if r["feature"] == 0]
            total = {k: sum(r[k] for r in whole) for k in ("good_grow", "bad_grow", "good_prune", "bad_prune")}
            reached.append(total)
            if len(rule) == most_conditions or not total["good_grow"] or not total["bad_grow"]:
                break
            best = _best_condition(counts, total, cuts)
            if best is None:
                break
            rule.append(best)
        lengths = [n for n in range(1, len(rule) + 1) if reached[n]["bad_grow"] + reached[n]["bad_prune"] >= least_rows]
        precision = lambda n, kinds: sum(reached[n][f"bad_{k}"] for k in kinds) / max(1, sum(reached[n][f"{q}_{k}"] for q in ("bad", "good") for k in kinds))
        if not lengths:
            break
        length = max(lengths, key=lambda n: (precision(n, ["prune"]), -n))
        if precision(length, ["grow", "prune"]) < least_precision:
            break
        rules.append(rule[:length])
    return [tuple(Condition(names[i], at_least, float(cuts[i][cut])) for i, at_least, cut in rule) for rule in rules]


def _best_condition(counts: list, total: dict, cuts: list[list[float]]) -> tuple[int, bool, int] | None:
    """The condition with the highest information gain over rejected rows."""
    start = math.log2(total["bad_grow"] / (total["bad_grow"] + total["good_grow"]))
    best, most = None, 1e-9
    for i, thresholds in enumerate(cuts):
        rows = [r for r in counts if r["feature"] == i]
        for cut in range(len(thresholds)):
            for at_least in (True, False):
                held = [r for r in rows if (r["place"] > cut) == at_least]
                bad, good = (sum(r[k] for r in held) for k in ("bad_grow", "good_grow"))
                gain = bad * (math.log2(bad / (bad + good)) - start) if bad else 0.0
                if gain > most:
                    best, most = (i, at_least, cut), gain
    return best


def judge_texts(
    rows: DataFrame, rules: list[Rule], text: str = "text", least_words: int = 10, most_repeated_percent: int = 20
) -> DataFrame:
    """Add the text statistics, ``base_failed``, ``rule`` and ``kept``.

    A text fails the base check with fewer than ``least_words`` words or with
    more than ``most_repeated_percent`` of its words in repeated windows. Of
    the others, those that a rule covers are rejected too; ``rule`` is its
    number. Null and empty texts have no words and fail.
    """
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words"))
    judged = text_statistics(rows.drop("base_failed", "rule", "kept"), text).withColumn("base_failed", failed)
    judged = judged.withColumn("rule", F.when(~F.col("base_failed"), first_rule(rules)))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
