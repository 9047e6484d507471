"""Pipeline that turns a table of raw documents into files of training tokens.

``run(spark, data_dir)`` reads ``documents`` and ``benchmark`` from a folder, keeps documents in a
known language, one of each group of near copies, none that quotes the benchmark, mixes the
sources by weight, and writes token ids in that order.  Every stage is written to the shared
folder before the next one reads it, so a lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm import chosen_path, fair_mixing, language_id, packed_ids, suffix_arrays
from tierlake.llm.shared_files import stored


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the languages that labelled documents have, mixed ones included."""
    return language_id.in_known_language(docs, language_id.train(docs), language_id.known_words(docs))


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group linked by a similarity of 0.8 or more."""
    return chosen_path.one_of_each_group(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without ten consecutive words of a benchmark item."""
    return suffix_arrays.without_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The same documents in an order in which sources are interleaved by target weight."""
    return fair_mixing.in_mixed_order(docs)


def token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in files, in the order in which ``docs`` was written; one row per document."""
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long")
    placed = docs.select("*", part.alias("_part"), F.col("_metadata.row_index").alias("_row"))
    return packed_ids.pack_documents(placed, order=("_part", "_row"))


STAGES = [
    ("language identification", known_languages),
    ("near-duplicate join", near_copies),
    ("benchmark decontamination", benchmark_leaks),
    ("source mixing", mixed_sources),
    ("token files", token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
