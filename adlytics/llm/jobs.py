"""The operators of this package over a folder of tables, with production parameters."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.llm import (
    bpe,
    chat,
    decontaminate,
    exact_dedup,
    language,
    line_dedup,
    minhash,
    near_duplicates,
    personal_data,
    resampling,
    toxicity,
)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the part of all ids that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == part, F.lit(False))


def vocabulary(path: str | None = None) -> str:
    """The content of a tokenizer's JSON file, by default the one in TOKENIZER_DIR."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text(encoding="utf-8")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its e-mail and IP addresses, card and phone numbers: how many, a digest, and where they stand."""
    found = personal_data.find_personal_data(table(spark, tables_dir, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [
        (F.size("base") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(personal_data.joined(F.col("base")), 256).alias("base_sha256"),
        personal_data.joined(F.concat("base", "found")).alias("spans"),
    )


def repaired_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every turn of every conversation, with the roles in a legal order, as training text."""
    return chat.repair_conversations(table(spark, tables_dir, "conversations"))


def quality_sample(spark: SparkSession, tables_dir: str, examples: int = 20_000) -> DataFrame:
    """Half of the documents, drawn to resemble those labelled as good.

    The target is learned from at most `examples` good documents, chosen by a hash
    of their ids, so the ids are few enough to broadcast and no text is shuffled.
    """
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    ids = labels.where("quality = 1").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples)
    good = docs.join(F.broadcast(ids), "doc_id", "left_semi")
    return resampling.resample(docs, good)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document how likely it is toxic, learned from two thirds of the labelled ones."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    unseen = held_out(F.col("doc_id"), 3, 1)
    costs = toxicity.letter_costs(toxicity.trigram_counts(docs))
    examples = docs.where(~unseen).select("doc_id", "text").join(labels.select("doc_id", "toxic"), "doc_id")
    scored = toxicity.score_toxicity(docs, costs, toxicity.learn(examples, costs))
    return scored.select("doc_id", unseen.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def common_lines_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its number of lines, how many are dropped as common to ten documents or more, and a digest of the rest."""
    kept = line_dedup.drop_common_lines(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number of its tokens, and digests of its token ids and of the text decoded from them."""
    definition = vocabulary()
    encoded = bpe.encode(table(spark, tables_dir, "documents").select("doc_id", "text"), definition)
    decoded = bpe.decode(encoded.select("doc_id", "token_ids"), definition)
    return decoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document which of all documents with its text stays."""
    return exact_dedup.exact_duplicates(table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its group of near duplicates, named by the smallest id in it."""
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents"))


def minhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its group of near duplicates by pairs of words, and whether it is the one that stays."""
    found = minhash.minhash_duplicates(table(spark, tables_dir, "documents"))
    return found.select("*", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its main language, learned from three quarters of the documents with a known one."""
    docs = table(spark, tables_dir, "documents")
    unseen = held_out(F.col("doc_id"), 4, 2)
    langs, profiles = language.language_profiles(docs.where(~unseen))
    return language.identify_languages(docs, langs, profiles).select(
        "doc_id", unseen.alias("held_out"), "lang_pred", "score", "langs"
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which benchmark items occur in which documents, with up to 15 percent of their words changed."""
    return decontaminate.benchmark_passages(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
