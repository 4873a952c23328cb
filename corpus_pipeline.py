"""From raw documents to clean, encoded training texts.

Each stage takes the documents that the one before has kept, and `run` writes
them as Parquet in between, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.llm import bpe, decontaminate, jobs, language, line_dedup, near_duplicates, runs


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose text is in no language.

    The languages are learned from the documents that name theirs. If none
    does, every document stays.
    """
    langs, profiles = language.language_profiles(docs)
    return language.in_known_languages(docs, profiles) if langs else docs


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes out lines that ten documents or more share; documents of which nothing is left go."""
    kept = line_dedup.drop_common_lines(docs).where(F.btrim("text", F.lit(line_dedup.BLANKS)) != "")
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates.

    One without an id stays only if none of its group has one; of several with the same id, one stays.
    """
    files = docs if docs.inputFiles() else runs.stored(docs)
    key = "_row"
    while key in docs.columns:
        key += "_"
    # Ids may be missing or repeated; a row's place in its file names it in every reading.
    rows = files.select("*", F.xxhash64("_metadata.file_path", "_metadata.row_index").alias(key))
    groups = near_duplicates.near_duplicates(rows, id_col=key).select(F.col("doc_id").alias(key), "component_id")
    members = runs.stored(groups.join(rows.select(key, F.col("doc_id").alias("id")), key))
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", key))
    kept = members.groupBy("component_id").agg(first.alias("first"))
    others = members.join(kept.select(f"first.{key}"), key, "left_anti").select(key)
    return rows.join(others, key, "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return decontaminate.without_passages(docs, jobs.table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the token ids of each text, and their number."""
    encoded = bpe.encode(docs, jobs.vocabulary())
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("language", keep_known_languages),
    ("common lines", drop_common_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents` in `sf_dir`."""
    docs = jobs.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with runs.scratch(spark) as kept:
            docs = kept(stage(spark, docs, sf_dir))
    return docs
