"""The operators applied to whole tables: functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keystamp.llm import (
    contamination,
    licenses,
    mixing,
    near_duplicates,
    repeated_lines,
    repeated_substrings,
    resampling,
    secrets,
    token_files,
    top_products,
    toxicity,
)
from keystamp.session import checkpoint_root, new_work_dir
from keystamp.sources import table_path


END_ID = 2
BEST = 20
DRAWN = 5  # per cent
LEAST_WORDS = 20  # of documents that can be drawn


def vocabulary(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """A tokenizer file's text; its folder is TOKENIZER_DIR unless given."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind and all spans, through a new ledger."""
    checkpoint_root(spark)
    ledger = new_work_dir(spark, "secret-ledger")
    docs = read(spark, folder, "documents").select("doc_id", "text", secrets.blob_of(F.col("text")).alias("blob"))
    secrets.update_ledger(docs.select("blob", F.coalesce("text", F.lit("")).alias("text")), ledger)
    found = secrets.findings_by_path(docs.select("doc_id", "blob"), ledger)
    base = secrets.of_kinds(F.col("found"), secrets.BASE_KINDS)
    return found.select(
        "doc_id",
        *[secrets.count_kind(F.col("found"), k).alias(f"n_{k}") for k in secrets.BASE_KINDS],
        F.sha2(secrets.spans_text(base), 256).alias("base_sha256"),
        secrets.spans_text(F.col("found")).alias("spans"),
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in every document, with the places of the fixed phrases."""
    docs = read(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    return licenses.detect_licenses(docs).select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from every document."""
    docs = read(spark, folder, "documents")
    sizes = docs.select(F.col("doc_id").alias("id"), "source", mixing.word_count(F.col("text")).alias("size"))
    taken = F.col("passes") * F.col("size") + F.col("part")
    return mixing.mix(sizes).select(F.col("id").alias("doc_id"), "size", "source_size", "target", taken.alias("taken"))


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document in the corpus's token files."""
    path = f"{new_work_dir(spark, 'tokens')}/ids"
    token_files.write_token_files(read(spark, folder, "documents").select("doc_id", "text"), path, vocabulary(), END_ID)
    return token_files.with_checksum(token_files.read_token_files(spark, path))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best inner products of every twentieth vector with all others."""
    checkpoint_root(spark)
    vectors = read(spark, folder, "embeddings").select("vec_id", top_products.scaled(F.col("embedding")).alias("weights"))
    return top_products.top_products(vectors, F.col("vec_id") % 20 == 0, BEST)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that lose lines or sentences to earlier ones: the removed spans,
    each with the document that keeps the text."""
    found = repeated_lines.removed_spans(read(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        F.size("removed").cast("long").alias("n_removed"),
        F.array_distinct("removed.kept_in").alias("kept_in"),
        F.col("removed.start").alias("starts"),
        F.col("removed.stop").alias("stops"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in documents, one row for each document and item."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return contamination.find_leaks(docs, read(spark, folder, "benchmark").select("item_id", "text")).drop("text_key")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates; the smallest id of a group is kept."""
    checkpoint_root(spark)
    return near_duplicates.near_duplicates(read(spark, folder, "documents").select("doc_id", "text")).drop("vertex", "text_key")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps once strings of 400 bytes that occur elsewhere are removed."""
    rest = repeated_substrings.without_repeats(read(spark, folder, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return rest.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def label_fold(doc_id: Column) -> Column:
    """Fold 0 is held out, fold 1 sets thresholds, the others train."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5


def toxicity_model(docs: DataFrame, labels: DataFrame) -> tuple[toxicity.Classifier, Column]:
    """A trained classifier and the threshold for the row's language, as a column."""
    fold = label_fold(F.col("doc_id"))
    model = toxicity.fit(docs, labels.where(fold > 1))
    cuts, common = toxicity.language_thresholds(docs.where(fold == 1), labels.where(fold == 1), model)
    cut = F.lit(common)
    for lang, value in cuts.items():
        cut = F.when(F.col("lang") == lang, value).otherwise(cut)
    return model, cut


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; ``flagged`` applies the cut of its language."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    model, cut = toxicity_model(docs, read(spark, folder, "labels"))
    return toxicity.score_texts(docs, model).select(
        "doc_id",
        F.coalesce(label_fold(F.col("doc_id")) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        (F.col("score") >= cut).alias("flagged"),
    )


def benchmark_like_draw(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's resemblance to the benchmark, with the rank of those drawn by it."""
    docs, target = (read(spark, folder, name) for name in ("documents", "benchmark"))
    found = resampling.resample(docs.select("doc_id", "text"), target.select("text"), DRAWN, LEAST_WORDS)
    return found.select("doc_id", "n_features", "weight", "score", F.col("rank").cast("long").alias("rank"), "n_words")
