"""Cleans a corpus and encodes it: five stages over the documents table.

Every stage takes the documents that the one before it kept. ``run`` writes each
stage's result to the cluster's shared folder and reads it back for the next, so
a stage never repeats its predecessors' work.

Every stage takes an empty table. A null text counts as an empty one, which the first
stage drops. Rows with a null doc_id and rows that repeat one are kept or dropped by
their text; near duplicates are only dropped by their doc_id, so those rows stay there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendstate.llm import decontaminate, language, line_dedup, piece_codec, simhash
from spendstate.llm.columns import prepare_text_session, stored
from spendstate.llm.jobs import tokenizer_file


def identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in a language that no label covers, and those without a letter."""
    return language.keep_identified(docs)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that an earlier document holds already."""
    return line_dedup.drop_repeated_lines(docs).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each_group(docs).select(*docs.columns)


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the remaining texts as piece ids."""
    return piece_codec.encode_pieces(docs.select("doc_id", "text"), tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("language", identified_languages),
    ("line_dedup", unrepeated_lines),
    ("near_dedup", one_of_each_group),
    ("decontamination", uncontaminated),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = prepare_text_session(spark).read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
