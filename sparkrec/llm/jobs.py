"""The corpus operators applied to a folder of tables, one function each.

Every function takes the session and the folder and returns one row per
input row, or per piece of it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.llm import (
    chat_trees, contamination, mixing, ngram_join, packing, quality_rules, sharding, site_quality, toxicity, vector_dedup, warc,
)
from sparkrec.llm.labelled import labelled_sample
from sparkrec.llm.stage_tables import StageTables

#: Labelled documents that a model or a rule list learns from, at most.
MOST_LABELLED = 20_000


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with its offending sentences.

    A quarter of the labels, chosen by document id, is held out from training.
    """
    documents = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    sample = labelled_sample(documents.select("doc_id", "text"), _table(spark, folder, "labels").where(~held_out), "toxic", MOST_LABELLED)
    scored = toxicity.score_toxicity(documents.select("doc_id", "text"), toxicity.train_toxicity(sample))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "sentences")


def learned_quality_rules(documents: DataFrame, labels: DataFrame) -> list[quality_rules.Rule]:
    """Rules that tell low-quality documents, from those that pass the base check."""
    sample = labelled_sample(documents.select("doc_id", "text"), labels, "quality", MOST_LABELLED)
    judged = StageTables(documents.sparkSession).keep("judged", quality_rules.judge_texts(sample, []).drop("text"))
    return quality_rules.learn_rules(judged.where("not base_failed"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the learned rules keep it."""
    documents = _table(spark, folder, "documents")
    rules = learned_quality_rules(documents, _table(spark, folder, "labels"))
    judged = quality_rules.judge_texts(documents.select("doc_id", "text"), rules)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix with source weights 1, 2, 3 takes."""
    documents = _table(spark, folder, "documents")
    sizes = documents.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    sizes = StageTables(spark).keep("sizes", sizes)
    return mixing.mix_sources(sizes).select("doc_id", "size", "source_size", "target", "taken", "source")


def document_shards(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """The shard of every document by its id, and where it goes with one shard more."""
    text = F.coalesce(F.col("text"), F.lit(""))
    documents = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.assign_shards(documents, "doc_id", [1.0] * shards)
    grown = sharding.rendezvous_shard("doc_id", [1.0] * (shards + 1))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", grown.alias("grown_shard"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record as read back from deduplicated WARC archives."""
    tables = StageTables(spark)
    archives = tables.new_path("archives")
    warc.write_archives(_table(spark, folder, "pages"), archives)
    records = tables.keep("records", warc.read_archives(spark, archives, with_payload=False))
    return warc.with_originals(records).select(
        F.col("source_key").cast("long").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"), F.col("refers_to").cast("long").alias("refers_to"), "url",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece."""
    documents = _table(spark, folder, "documents")
    return packing.pack_documents(documents, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", with_ids=False)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share 90% of their three-word shingles."""
    return ngram_join.near_duplicate_classes(_table(spark, folder, "documents"), words=3, percent=90)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of embeddings with the same label and a cosine of 0.93 or more."""
    return vector_dedup.near_vector_classes(_table(spark, folder, "embeddings"))


def documents_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document from its text, its source and its language section."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "source", "lang")
    sample = labelled_sample(documents.select("doc_id", "text"), _table(spark, folder, "labels"), "quality", MOST_LABELLED)
    return site_quality.judge_by_site(documents, site_quality.train_evidence(sample))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of all conversations as read back from their formatted text."""
    return chat_trees.conversation_digests(chat_trees.format_trees(chat_trees.reply_chain(turns)))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat ten words in a row of a benchmark item."""
    found = contamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
