"""Site and section priors against plain sums, on sparse, null and empty groups."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkrec.llm import site_quality

#: The chance of a text is its number of words over 100: these are the odds' logarithm.
BY_LENGTH = site_quality.TextModel(-3.0, (1.0, *[0.0] * 7))


def chance(text: str | None) -> float:
    return 1 / (1 + math.exp(3 - math.log(1 + len((text or "").split()))))


def test_scores_match_plain_sums(spark):
    rng = np.random.default_rng(1)
    rows = []
    for site, typical in (("a", 5), ("b", 60), ("c", 20), (None, 30)):
        for section in ("x", "y", None):
            rows += [(site, section, "w " * int(max(0, rng.normal(typical + (section == "x") * 20, 4)))) for _ in range(12)]
    rows += [("sparse", "x", "w " * 40), ("a", "x", None)]
    frame = spark.createDataFrame(rows, "host string, path string, text string").withColumns(
        {c: F.lit("clash") for c in ("n_words", "features", "f0", "probability", "site", "section", "chance", "row")})
    got = site_quality.judge_by_site(frame, BY_LENGTH, "host", "path").collect()
    assert got[0].n_words == "clash" and got[0].site == "clash" and got[0].row == "clash"

    chances = [chance(t) for _, _, t in rows]
    of = lambda *want: [c for c, r in zip(chances, rows) if r[:len(want)] == want]
    mean, n = np.mean(chances), len(rows)
    sites, sections = {r[:1] for r in rows}, {r[:2] for r in rows}
    square = lambda groups, of_mean: sum(len(of(*g)) * (np.mean(of(*g)) - of_mean(g)) ** 2 for g in groups)
    within = sum(np.var(of(*g)) * len(of(*g)) for g in sections) / (n - len(sections))

    def weight(between, groups, squares):
        spread = (between / groups - within) / ((n - squares) / groups)
        return within / spread if spread > 0 else site_quality.MOST_WEIGHT

    of_site = weight(square(sites, lambda g: mean), len(sites) - 1, sum(len(of(*g)) ** 2 for g in sites) / n)
    of_section = weight(square(sections, lambda g: np.mean(of(g[0]))), len(sections) - len(sites), sum(len(of(*g)) ** 2 / len(of(g[0])) for g in sections))
    assert of_site < 50
    expected = []
    for (site, section, _), own in zip(rows, chances):
        share = (sum(of(site)) - own + of_site * mean) / (len(of(site)) - 1 + of_site)
        part = (sum(of(site, section)) - own + of_section * share) / (len(of(site, section)) - 1 + of_section)
        odds = own / (1 - own) * part / (1 - part) / (mean / (1 - mean))
        expected.append((own, share, part, odds / (1 + odds)))
    assert sorted((r.chance, r.site_share, r.section_share, r.score) for r in got) == [pytest.approx(e) for e in sorted(expected)]


def test_a_sparse_site_takes_the_common_share(spark):
    rows = [("ab"[n % 2], "x", "w " * (10 + 50 * (n % 2))) for n in range(200)] + [("new", "x", "w " * 20)]
    got = site_quality.judge_by_site(spark.createDataFrame(rows, "source string, lang string, text string"), BY_LENGTH).collect()
    mean = np.mean([chance(t) for _, _, t in rows])
    assert next(r for r in got if r.source == "new").section_share == pytest.approx(mean)


def test_sites_of_urls(spark):
    urls = [("HTTPS://Www.Example.org/news/a.html?x=/b/",), ("http://example.org/a.html",), ("no url",), (None,)]
    site, section = site_quality.site_and_section(F.col("url"))
    got = spark.createDataFrame(urls, "url string").select(site.alias("s"), section.alias("p")).collect()
    assert [tuple(r) for r in got] == [("www.example.org", "news"), ("example.org", None), (None, None), (None, None)]


def test_training_and_tables_without_rows(spark):
    texts = [("good words of many kinds here", True), ("# # # #", False)] * 20
    model = site_quality.train_evidence(spark.createDataFrame(texts, "text string, positive boolean"))
    rows = spark.createDataFrame([(n, "s", "l", t) for n, (t, _) in enumerate(texts)], "doc_id long, source string, lang string, text string")
    assert {r.doc_id for r in site_quality.judge_by_site(rows, model).where("kept").collect()} == set(range(0, 40, 2))
    assert site_quality.judge_by_site(rows.limit(0), model).count() == 0
    for labels in ([], texts[:1], texts[1:2]):
        one = site_quality.train_evidence(spark.createDataFrame(labels, "text string, positive boolean"))
        assert set(one.weights) == {0.0}
