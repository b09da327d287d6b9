"""Benchmark passages in documents against a plain search of every window."""

from __future__ import annotations

import random
import re

from sparkrec.llm import contamination

DOCUMENTS, ITEMS = "doc_id long, text string, items string", "item_id long, text string"


def split(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def by_search(text: str | None, items: list[tuple]) -> tuple[int, int, list[str]]:
    words, hit, found = split(text), set(), set()
    for item, passage in items:
        own = split(passage)
        size = min(10, len(own))
        for window in {tuple(own[n:n + size]) for n in range(len(own) - size + 1)} if own else ():
            for at in range(len(words) - size + 1):
                if tuple(words[at:at + size]) == window:
                    hit.update(range(at, at + size))
                    found.add("" if item is None else str(item))
    return len(words), len(hit), sorted(found)


def made_up(seed: int) -> tuple[list[tuple], list[tuple]]:
    """Documents over few words, so that parts of passages occur by chance everywhere."""
    rng = random.Random(seed)
    some = lambda n: [rng.choice(["the", "Of", "É", "é", "x1", "on", "we"]) for _ in range(n)]
    items = [(n, " ".join(some(rng.choice([1, 2, 3, 9, 10, 14, 40])))) for n in range(3, 25)]
    items += [(30, items[20][1]), (30, "other " + items[19][1]), (None, "nameless item"), (31, None), (32, " .,"), (33, items[-1][1])]
    documents = [(n, " ".join(some(rng.choice([0, 1, 5, 60]))), "x") for n in range(60)]
    for n in range(60, 100):
        passage = rng.choice(items[:24])[1].replace(" ", rng.choice([" ", ", ", "\n- "]))
        documents.append((n, " ".join([*some(4), passage.upper(), *some(3)]), "x"))
    documents += [(101, None, None), (102, "", None), (103, "Nameless, item!" * 500, None), (103, "nothing", None), (None, "nameless item", None)]
    return documents, items


def check(spark, documents, items):
    got = contamination.find_contamination(spark.createDataFrame(documents, DOCUMENTS), spark.createDataFrame(items, ITEMS)).collect()
    key = lambda r: repr(r)
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got), key=key) == sorted(
        ((doc, *by_search(text, items)) for doc, text, _ in documents), key=key)
    assert all(r.n_items == len(r["items"]) for r in got)


def test_hits_match_a_plain_search(spark):
    check(spark, *made_up(1))


def test_hits_are_the_same_when_nothing_is_broadcast(spark, monkeypatch):
    monkeypatch.setattr(contamination, "MOST_BROADCAST_SHINGLES", 0)
    monkeypatch.setattr(contamination, "MOST_BROADCAST_BYTES", 0)
    check(spark, *made_up(2))


def test_no_items_and_no_documents(spark):
    documents, items = made_up(3)
    check(spark, documents, [])
    check(spark, documents, [(1, "")])
    check(spark, [], items)
