"""From raw documents to token files: the stages of a training corpus.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written
as Parquet and read again as the next stage's ``docs``.  All but the last
return rows with the columns of ``docs``, whatever other columns those have.

A null or empty text is clean, is no duplicate and no leak, and becomes the end
id alone.  Rows that share an id and a text leave as one at the second stage.
Empty tables pass through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystamp.llm import contamination, mixing, near_duplicates, queries, token_files, toxicity
from keystamp.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents whose toxicity reaches the cut of their language."""
    texts = docs.select("doc_id", "text", "lang")
    model, cut = queries.toxicity_model(texts, queries.read(spark, folder, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), model) < cut)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that hold passages of the benchmark."""
    return contamination.without_leaks(docs, queries.read(spark, folder, "benchmark").select("item_id", "text"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring sources to their target weights: documents are left out or repeated."""
    row = docs.select(F.struct("*").alias("row"))
    sizes = row.select(
        F.col("row.doc_id").alias("id"), F.col("row.source").alias("source"), mixing.word_count(F.col("row.text")).alias("size"), "row"
    )
    return mixing.mixed_rows(sizes).select("row.*")


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the corpus into token files, and read them: (doc_id, start, n_tokens, ids)."""
    path = f"{new_work_dir(spark, 'tokens')}/ids"
    token_files.write_token_files(docs.select("doc_id", "text"), path, queries.vocabulary(), queries.END_ID)
    return token_files.read_token_files(spark, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``."""
    work = new_work_dir(spark, "corpus")
    docs = queries.read(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{work}/stage-{number}")
        docs = spark.read.parquet(f"{work}/stage-{number}")
    return docs
