"""Mix sources to target weights by cutting each at an exact budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkrec.llm.running_totals import running_totals
from sparkrec.llm.stage_tables import StageTables

#: Up to this many sources, their cuts (some 50 bytes each) go to every task;
#: beyond it rows and cuts are joined by a shuffle.
MOST_BROADCAST_SOURCES = 200_000

#: Space, tab, line feed, vertical tab, form feed and carriage return.
SPACES = " \t\n\x0b\x0c\r"
WORD_BREAK = r"[\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between ASCII spaces; 0 for null."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, WORD_BREAK))).otherwise(0).cast("long")


def cycled_weights(sources: DataFrame, source: str, weights: tuple[int, ...]) -> DataFrame:
    """Weights dealt in turn to the sources in code point order, null last."""
    order = Window.orderBy(F.col(source).asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double"))


def source_targets(sources: DataFrame, most_epochs: int) -> DataFrame:
    """Add ``target``: each source's share of all sizes, by weight.

    A source gives at most ``most_epochs`` times its size; what it cannot
    give is shared among the others by weight. In the end every source gets
    the lesser of its limit and one common rate times its weight, and that
    rate follows from running sums over the sources ordered by the rate at
    which each reaches its limit. One row per source: a small table.
    """
    limit = F.lit(float(most_epochs)) * F.col("source_size")
    everything = Window.partitionBy()
    by_rate = Window.orderBy(F.col("full_at"), F.col("source_size")).rowsBetween(Window.unboundedPreceding, -1)
    rated = (
        sources.withColumn("full_at", limit / F.col("weight"))
        .withColumn("left_over", F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(by_rate), F.lit(0.0)))
        .withColumn("left_weight", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_rate), F.lit(0.0)))
        .withColumn("rate", F.col("left_over") / F.col("left_weight"))
        .withColumn("common", F.max(F.when(F.col("rate") <= F.col("full_at"), F.col("rate"))).over(everything))
    )
    target = F.least(limit, F.coalesce(F.col("common"), F.col("full_at")) * F.col("weight"))
    return rated.withColumn("target", target).drop("full_at", "left_over", "left_weight", "rate", "common")


def source_cuts(
    rows: DataFrame, source: str, size: str, key: str, weights: tuple[int, ...], most_epochs: int, seed: int
) -> DataFrame:
    """One row per source: its size and target, how often it is taken whole,
    and where its random order is cut (``cut_order``, ``cut_share``)."""
    tables = StageTables(rows.sparkSession)
    units = tables.keep(
        "units",
        rows.groupBy(F.col(source).alias("mix_source"), F.xxhash64(F.lit(seed), F.col(key)).alias("mix_order"))
        .agg(F.sum(size).alias("unit_size")),
    )
    totals = units.groupBy("mix_source").agg(F.sum("unit_size").alias("source_size"))
    targets = source_targets(cycled_weights(totals, "mix_source", weights), most_epochs)
    budget = F.floor(F.col("target") + 1e-6)
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("epochs", epochs).withColumn("rest", budget - F.col("epochs") * F.col("source_size"))
    placed = running_totals(units, ["mix_source"], ["mix_order"], "unit_size", tables)
    t, p = targets.alias("t"), placed.alias("p")
    at_cut = (
        F.col("t.mix_source").eqNullSafe(F.col("p.mix_source"))
        & (F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("unit_size"))
    )
    cuts = tables.keep("cuts", t.join(p, at_cut, "left").select(
        "t.mix_source", "source_size", "target", "epochs", F.col("mix_order").alias("cut_order"),
        ((F.col("rest") - F.col("before")) / F.col("unit_size")).alias("cut_share"),
    ))
    tables.drop_all_but_last()
    return cuts


def mix_sources(
    rows: DataFrame, source: str = "source", size: str = "size", key: str = "doc_id",
    weights: tuple[int, ...] = (1, 2, 3), most_epochs: int = 3, seed: int = 17,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to every row.

    ``taken`` is how much of the row's size the mix takes, repeats counted.
    A source whose target is above its size is taken whole as often as it
    fits. The rest of the target is cut from its rows in a random order, a
    hash of the key: rows before the cut are taken once more and the row at
    the cut in part, so that a source's sum meets its target to a word. Rows
    that share a key are cut in equal parts. Rows of size 0 are taken 0 times,
    null sources are one source, null keys one key. The same rows, seed and
    weights give the same mix.

    Only keys and sizes are sorted. The rows themselves meet the cuts, one
    row per source, where they are.
    """
    made = ("mix_source", "source_size", "target", "taken", "epochs", "cut_order", "cut_share")
    rows = rows.drop(*made)
    cuts = source_cuts(rows, source, size, key, weights, most_epochs, seed)
    if cuts.count() <= MOST_BROADCAST_SOURCES:
        cuts = F.broadcast(cuts)
    order = F.xxhash64(F.lit(seed), F.col(key))
    more = (
        F.when(order < F.col("cut_order"), F.col(size))
        .when(order == F.col("cut_order"), F.floor(F.col(size) * F.col("cut_share") + 1e-6))
        .otherwise(0)
    )
    return rows.join(cuts, F.col(source).eqNullSafe(F.col("mix_source"))).select(
        *rows.columns, "source_size", "target", (F.col("epochs") * F.col(size) + more).cast("long").alias("taken"),
    )


def repeat_texts(mixed: DataFrame, text: str = "text", size: str = "size", taken: str = "taken") -> DataFrame:
    """Each row as often as the mix takes it; a last part keeps its first words.

    Rows that are not taken go.
    """
    whole = F.floor(F.col(taken) / F.col(size)).cast("int")
    part = (F.col(taken) % F.col(size)).cast("int")
    copies = mixed.where(F.col(taken) > 0).withColumn(
        "mix_words", F.explode(F.concat(
            F.array_repeat(F.lit(None).cast("int"), whole),
            F.when(part > 0, F.array(part)).otherwise(F.array().cast("array<int>")),
        )),
    )
    before_words = F.split(F.col(text), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    lead = F.when(F.col(text).rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    cut = F.array_join(F.slice(before_words, F.lit(1), F.col("mix_words") + lead), "")
    return copies.withColumn(text, F.when(F.col("mix_words").isNull(), F.col(text)).otherwise(cut)).drop("mix_words")
