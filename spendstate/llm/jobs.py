"""The text operators applied to whole tables.

Each job takes a session and the folder of the tables (``documents.parquet``,
``pages.parquet`` and so on) and returns a DataFrame. Files of tokenizers come
from the folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendstate.config import new_run_dir
from spendstate.llm import (
    decontaminate,
    html_extract,
    language,
    line_dedup,
    merkle,
    ngram_model,
    piece_codec,
    simhash,
    token_files,
    toxicity,
    vector_search,
    weak_quality,
    whitening,
)
from spendstate.llm.columns import prepare_text_session

# Documents whose id hashes to this remainder are never learned from, so that
# predictions can be measured on them.
LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 5, 0
TOXICITY_FOLDS, TOXICITY_HELD_OUT = 3, 1
MODEL_FOLDS, MODEL_HELD_OUT = 7, 2
TOXIC_FROM = 0.7
QUERY_EVERY = 50
NEIGHBOURS = 5
# Embeddings are whitened as whole numbers: 1024 steps to a unit, shifted above zero.
WHITENING_STEPS, WHITENING_SHIFT = 1024, 100_000
WHITENED_COMPONENTS = 8


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return prepare_text_session(spark).read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int):
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return html_extract.extract_pages(pages)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from heuristics that vote."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return weak_quality.add_quality(documents, weak_quality.learn_quality(documents))


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token-id files and summarise what they hold."""
    folder = new_run_dir(prepare_text_session(spark), "token-files")
    documents = _table(spark, tables_dir, "documents")
    token_files.write_token_files(documents, tokenizer_file("byte_bpe_50k.json"), folder)
    return token_files.token_checksums(token_files.read_documents(spark, folder))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"))


def encoded_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as piece ids, with the text decoded from them."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return piece_codec.encode_pieces(documents, tokenizer_file("piece_bpe_32k.model"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the labels outside the held-out fold."""
    documents = _table(spark, tables_dir, "documents")
    held_out = _fold(LANGUAGE_FOLDS) == LANGUAGE_HELD_OUT
    filters = language.learn_languages(documents.where(~held_out))
    rows = documents.select("doc_id", held_out.alias("held_out"), "text")
    return language.add_language(rows, filters)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = vector_search.whole_vectors(_table(spark, tables_dir, "embeddings"))
    queries = vectors.where(F.col("vec_id") % QUERY_EVERY == 0)
    return vector_search.top_inner_products(vectors, queries, NEIGHBOURS)


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's line counts and the hash of its text without repeated lines."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = line_dedup.drop_repeated_lines(documents)
    text = F.coalesce("text", F.lit("")).cast("binary")
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(text, 256).alias("kept_sha256"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fold."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").select("doc_id", "toxic")
    held_out = _fold(TOXICITY_FOLDS) == TOXICITY_HELD_OUT
    model = toxicity.learn_toxicity(documents, labels.where(~held_out))
    scored = toxicity.add_toxicity(documents.select("doc_id", held_out.alias("held_out"), "text"), model)
    return scored.select(
        "doc_id", "held_out", "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "passages"
    )


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    documents, benchmark = (_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    found = decontaminate.find_benchmark_passages(documents, benchmark)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main components of every embedding in standard deviations, one per row."""
    vectors = vector_search.whole_vectors(_table(spark, tables_dir, "embeddings"), scale=WHITENING_STEPS)
    vectors = vectors.withColumn("vector", F.transform("vector", lambda x: x + WHITENING_SHIFT))
    model = whitening.fit_whitening(vectors, WHITENED_COMPONENTS)
    shares = (model.variances / model.total_variance).tolist() if model.total_variance else []
    explained = F.array(*map(F.lit, shares)).cast("array<double>")
    return (
        whitening.add_whitened(vectors, model)
        .select("*", F.posexplode("whitened").alias("place", "value"))
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(model.n).cast("bigint").alias("n"),
            "deviation",
            F.col("value").alias("whitened"),
            F.get(explained, "place").alias("explained"),
            F.lit(model.identity_error).alias("identity_error"),
        )
    )


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle proofs of all documents, checked against a copy that lost line breaks.

    In the copy, documents whose id has an even checksum are on a single line. Their
    proofs lead to another root, if they had a line break at all.
    """
    documents = _table(spark, tables_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    joined = F.when(_fold(2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = documents.select(
        F.col("source").alias("family"),
        F.col("doc_id").alias("place"),
        merkle.record_digest(*fields, "text").alias("digest"),
        merkle.record_digest(*fields, joined).alias("claimed"),
    )
    siblings = F.replace(F.array_join("proof", ""), F.lit(merkle.PLACE), F.lit(""))
    return merkle.manifest(leaves).select(
        F.col("place").alias("doc_id"),
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"),
        F.col("folded").alias("folded_root"),
        (F.col("folded") == F.col("root")).alias("verified"),
    )


def scored_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model learned outside the held-out fold."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(_fold(MODEL_FOLDS) == MODEL_HELD_OUT, F.lit(False))
    model = ngram_model.learn_ngrams(documents.where(~held_out))
    return ngram_model.score_texts(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )
