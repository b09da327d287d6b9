"""Benchmark passages in documents, found by an exact prefix-filtered join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.llm.stage_tables import StageTables

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: The ASCII characters between words: all but letters and digits.
BREAKS = "".join(c for c in map(chr, range(128)) if not c.isalnum())

#: Words of a shingle, or all words of an item that has fewer.
SHINGLE = 3
#: Up to this many shingles of the items (8 bytes each) go to every task that
#: reads documents; beyond it the documents' shingles are shuffled to them.
MOST_BROADCAST_SHINGLES = 1_000_000
#: Up to this many bytes of passages to verify go to the tasks that read the
#: documents again; beyond it texts are shuffled to their passages.
MOST_BROADCAST_BYTES = 32_000_000


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def text_words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, with A to Z in lower case."""
    spaced = F.translate(F.coalesce(text, F.lit("")), BREAKS + LETTERS, " " * len(BREAKS) + LETTERS.lower())
    return F.array_remove(F.split(spaced, " "), "")


def _shingles(words: Column, size: int) -> Column:
    """A hash for each run of ``size`` words, in order; none if there are fewer."""
    starts = F.sequence(F.lit(0), F.size(words) - size)
    hashes = F.transform(starts, lambda at: F.xxhash64(F.lit(size), *[F.get(words, at + n) for n in range(size)]))
    return F.when(F.size(words) >= size, hashes).otherwise(F.array().cast("array<long>"))


def item_windows(items: DataFrame, item: str, text: str, window: int) -> DataFrame:
    """``item``, ``passage``, ``at`` and ``length`` of every window, and its ``shingles``.

    A window is a run of ``window`` words of an item, or all of them if there
    are fewer; ``passage`` has the item's words between single spaces.
    """
    words = items.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), text_words(F.col(text)).alias("words"))
    length = F.least(F.size("words"), F.lit(window))
    runs = F.when(length >= SHINGLE, _shingles(F.col("words"), SHINGLE))
    for size in range(1, SHINGLE):
        runs = runs.when(length == size, _shingles(F.col("words"), size))
    return (
        words.where(F.size("words") > 0)
        .select("item", F.array_join("words", " ").alias("passage"), length.alias("length"), runs.alias("runs"),
                F.explode(F.sequence(F.lit(0), F.size("words") - length)).alias("at"))
        .select("item", "passage", "length", "at", F.slice("runs", F.col("at") + 1, F.greatest(F.col("length") - SHINGLE + 1, F.lit(1))).alias("shingles"))
        .distinct()
    )


def _covered(hits: Column) -> Column:
    """Words under at least one of the hits, which are sorted by their start."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
    step = lambda so_far, hit: F.struct(
        F.greatest(so_far["end"], hit["start"] + hit["length"]).alias("end"),
        (so_far["words"] + F.greatest(F.lit(0), hit["start"] + hit["length"] - F.greatest(so_far["end"], hit["start"]))).alias("words"))
    return F.aggregate(hits, start, step, lambda so_far: so_far["words"])


def find_contamination(
    documents: DataFrame, items: DataFrame, window: int = 10,
    key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """``key``, ``n_words``, ``n_hit``, ``n_items`` and ``items`` for every document.

    A document word is hit if it lies in a run of words that equals a window
    of an item (see :func:`item_windows`); ``items`` lists the ids of the items
    with such windows, sorted as strings. Null texts have no words; items
    without words hit nothing, and those without an id count as one with an
    empty id. Documents with the same key are judged each by its own text.

    A window occurs only where its rarest shingle does. So the places of the
    items' shingles in all documents are found first and counted; each window
    is then looked for at the places of its rarest shingle alone, where it must
    also fit between the document's ends, and compared there word by word.
    """
    tables = StageTables(documents.sparkSession)
    windows = tables.keep("windows", item_windows(items, item, item_text, window))
    vocabulary = tables.keep("vocabulary", windows.select(F.explode("shingles").alias("shingle")).distinct())
    sizes = [r[0] for r in windows.select(F.least("length", F.lit(SHINGLE))).distinct().collect()]
    known = F.broadcast(vocabulary) if vocabulary.count() <= MOST_BROADCAST_SHINGLES else vocabulary

    words = text_words(F.col(text))
    placed = _let(words, lambda w: F.struct(F.size(w).alias("n_words"), F.array(*[_shingles(w, size) for size in sizes]).cast("array<array<long>>").alias("runs")))
    read = documents.select(F.col(key).alias("doc"), placed.alias("placed")).select("doc", "placed.n_words", F.explode("placed.runs").alias("run"))
    places = tables.keep("places", read.select("doc", "n_words", F.posexplode("run").alias("place", "shingle")).join(known, "shingle"))

    # Each window's rarest shingle; a window with a shingle that no document has is nowhere.
    counts = places.groupBy("shingle").agg(F.count("*").alias("documents"))
    rarest = (
        windows.select("item", "passage", "length", "at", F.posexplode("shingles").alias("offset", "shingle"))
        .join(counts, "shingle", "left").groupBy("item", "passage", "length", "at")
        .agg(F.min(F.struct("documents", "offset", "shingle")).alias("least"), F.count_if(F.col("documents").isNull()).alias("absent"))
        .where("absent = 0").select("item", "passage", "length", "at", "least.offset", "least.shingle")
    )
    start = F.col("place") - F.col("offset")
    candidates = (
        places.join(rarest, "shingle").where((start >= 0) & (start + F.col("length") <= F.col("n_words")))
        .groupBy("doc", "item", "passage", "length", (start - F.col("at")).alias("shift")).agg(F.collect_set("at").alias("ats"))
    )
    passages = tables.keep("passages", candidates.groupBy("doc").agg(F.collect_list(F.struct("item", "passage", "length", "shift", "ats")).alias("passages")))
    size = passages.agg(F.sum(F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + 60 + F.octet_length(p["passage"]) + 4 * F.size(p["ats"])))).first()[0] or 0
    found = F.broadcast(passages) if size <= MOST_BROADCAST_BYTES else passages

    def occurring(w: Column, passage: Column) -> Column:
        """Where the windows of one passage stand, after comparing all their words."""
        own = F.split(passage["passage"], " ")
        equal = lambda o: F.transform(
            F.filter(passage["ats"], lambda at: F.slice(w, at + passage["shift"] + 1, passage["length"]) == F.slice(o, at + 1, passage["length"])),
            lambda at: F.struct((at + passage["shift"]).alias("start"), passage["length"].alias("length"), passage["item"].alias("item")))
        return _let(own, equal)

    def judge(w: Column) -> Column:
        hits = F.when(F.col("passages").isNotNull(), F.sort_array(F.flatten(F.transform("passages", lambda p: occurring(w, p)))))
        return F.struct(F.size(w).cast("long").alias("n_words"), hits.alias("hits"))

    rows = documents.select(F.col(key).alias("own"), F.col(text).alias("text"))
    judged = rows.join(found, F.col("own").eqNullSafe(F.col("doc")), "left").select("own", _let(text_words(F.col("text")), judge).alias("judged"))
    ids = F.coalesce(F.array_sort(F.array_distinct(F.transform("judged.hits", lambda hit: hit["item"]))), F.array().cast("array<string>"))
    result = tables.keep("contamination", judged.select(
        F.col("own").alias(key), "judged.n_words", F.coalesce(_covered(F.col("judged.hits")), F.lit(0)).cast("long").alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"), ids.alias("items")))
    tables.drop_all_but_last()
    return result
