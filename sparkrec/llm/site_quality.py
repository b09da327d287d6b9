"""Quality of documents judged together with the site and section they lie in."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.llm.quality_rules import FEATURES, text_statistics
from sparkrec.llm.stage_tables import StageTables

EVIDENCE = ["log(1 + n_words)", *FEATURES.values()]
#: A prior never counts for more documents than this.
MOST_WEIGHT = 1e9


@dataclass(frozen=True)
class TextModel:
    """The weights of a logistic regression on ``EVIDENCE``."""

    intercept: float
    weights: tuple[float, ...]

    def chance(self) -> Column:
        """The chance that a text with these statistics is good."""
        terms = [F.lit(w) * F.expr(e).cast("double") for w, e in zip(self.weights, EVIDENCE)]
        return 1 / (1 + F.exp(-reduce(lambda a, b: a + b, terms, F.lit(self.intercept))))


def train_evidence(labelled: DataFrame, text: str = "text") -> TextModel:
    """A model of text statistics; ``positive`` marks good texts.

    Without labelled texts, or with labels of one kind, every text has the
    same chance: the share of good ones, or one half.
    """
    rows = text_statistics(labelled.select(F.col(text).alias("text"), F.col("positive").cast("double").alias("label")))
    names = [f"f{n}" for n in range(len(EVIDENCE))]
    rows = StageTables(labelled.sparkSession).keep(
        "evidence", rows.select("label", *[F.expr(e).cast("double").alias(n) for n, e in zip(names, EVIDENCE)]))
    kinds = rows.select("label").distinct().count()
    if kinds < 2:
        return TextModel(0.0 if kinds == 0 else 20.0 * (2 * rows.first()["label"] - 1), (0.0,) * len(EVIDENCE))
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    model = LogisticRegression(regParam=1e-3, maxIter=50).fit(vectors)
    return TextModel(float(model.intercept), tuple(map(float, model.coefficients)))


def site_and_section(url: Column) -> tuple[Column, Column]:
    """The host of a URL in lower case, and the first folder of its path."""
    path = F.try_parse_url(url, F.lit("PATH"))
    return F.lower(F.try_parse_url(url, F.lit("HOST"))), F.nullif(F.regexp_extract(path, "^/([^/]+)/", 1), F.lit(""))


def prior_weight(within: float, between: float, groups: int, members: float, squares: float) -> float:
    """For how many documents the mean above a level of groups counts.

    ``within`` and ``between`` are the mean squares of an analysis of variance
    and ``squares`` corrects for groups of unequal size. If groups differ no
    more than documents within them do by chance, the prior decides alone; if
    they differ much, each group soon speaks for itself.
    """
    if groups < 1 or members <= squares:
        return MOST_WEIGHT
    spread = (between - within) / ((members - squares) / groups)
    return min(MOST_WEIGHT, within / spread) if spread > 0 else MOST_WEIGHT


def site_priors(scored: DataFrame, tables: StageTables) -> tuple[DataFrame, float, float, float]:
    """Sums per section and site, the mean chance of all documents, and how many
    documents it weighs against a site, and a site against its section.

    ``scored`` has ``site``, ``section`` and ``chance``. Sums are combined
    before the shuffle, and one row per section remains.
    """
    sections = scored.groupBy("site", "section").agg(
        F.sum("chance").alias("good"), F.sum(F.col("chance") * F.col("chance")).alias("square"), F.count("*").alias("n"))
    sites = sections.groupBy(F.col("site").alias("of")).agg(F.sum("good").alias("site_good"), F.sum("n").alias("site_n"), F.sum(F.col("n") * F.col("n")).alias("n_squares"))
    sections = tables.keep("sections", sections.join(sites, F.col("site").eqNullSafe(F.col("of"))).drop("of"))
    total = sections.agg(F.sum("good") / F.sum("n"), F.sum("n"), F.count("*")).first()
    if not total[1]:
        return sections, 0.5, MOST_WEIGHT, MOST_WEIGHT
    mean, n, n_sections = map(float, total)
    apart = lambda value, other: (value - other) * (value - other)
    by_section = sections.agg(
        F.sum(F.col("square") - F.col("good") * F.col("good") / F.col("n")),
        F.sum(F.col("n") * apart(F.col("good") / F.col("n"), F.col("site_good") / F.col("site_n"))),
        F.sum(F.col("n") * F.col("n") / F.col("site_n"))).first()
    by_site = sections.select("site", "site_good", "site_n").distinct().agg(
        F.count("*"), F.sum(F.col("site_n") * apart(F.col("site_good") / F.col("site_n"), F.lit(mean))), F.sum(F.col("site_n") * F.col("site_n"))).first()
    within = max(0.0, by_section[0]) / max(1.0, n - n_sections)
    inner, outer = int(n_sections) - by_site[0], by_site[0] - 1
    section_weight = prior_weight(within, by_section[1] / max(1, inner), inner, n, by_section[2])
    site_weight = prior_weight(within, by_site[1] / max(1, outer), outer, n, by_site[2] / n)
    return sections, mean, site_weight, section_weight


def judge_by_site(
    rows: DataFrame, evidence: TextModel, host: str | Column = "source", path: str | Column = "lang", text: str = "text", threshold: float = 0.5,
) -> DataFrame:
    """Add ``chance`` (the text alone), ``site_share``, ``section_share``,
    ``score`` and ``kept``, and drop the text.

    A site's share of good documents is drawn towards that of all documents,
    and a section's towards its site's, the more the fewer documents it has;
    how strongly follows from how much sites and sections differ
    (:func:`prior_weight`). A document takes no part in its own shares.
    ``score`` is the chance that it is good given its text and section: the
    odds from the text times the section's odds over those of all documents.
    Null texts are empty texts; null hosts and paths are groups of their own.
    Columns of the input that have the name of an added one are replaced.
    """
    made = ["chance", "site_share", "section_share", "score", "kept"]
    rest = [c for c in rows.columns if c not in made and c != text]
    # The input's columns travel in one, so that no name of theirs meets one made here.
    plain = rows.select(
        F.struct(F.lit(0), *[F.col(f"`{c}`") for c in rest]).alias("row"), F.col(text).alias("text"),
        (F.col(host) if isinstance(host, str) else host).alias("site"), (F.col(path) if isinstance(path, str) else path).alias("section"))
    tables = StageTables(rows.sparkSession)
    scored = tables.keep("scored", text_statistics(plain).select("row", "site", "section", evidence.chance().alias("chance")))
    sections, mean, site_weight, section_weight = site_priors(scored, tables)
    sections = sections.withColumnsRenamed({"site": "of_site", "section": "of_section"})
    same = F.col("site").eqNullSafe(F.col("of_site")) & F.col("section").eqNullSafe(F.col("of_section"))
    site_share = (F.col("site_good") - F.col("chance") + site_weight * mean) / (F.col("site_n") - 1 + site_weight)
    section_share = (F.col("good") - F.col("chance") + section_weight * F.col("site_share")) / (F.col("n") - 1 + section_weight)
    within = lambda p: F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    logit = lambda p: F.log(within(p) / (1 - within(p)))
    odds = logit(F.col("chance")) + logit(F.col("section_share")) - logit(F.lit(mean))
    judged = scored.join(sections, same).withColumn("site_share", site_share).withColumn("section_share", section_share).withColumn("score", 1 / (1 + F.exp(-odds)))
    result = tables.keep("judged", judged.select(
        *[F.col("row").getField(c).alias(c) for c in rest], "chance", "site_share", "section_share", "score", (F.col("score") >= threshold).alias("kept")))
    tables.drop_all_but_last()
    return result
