"""Operators in a session whose Python workers cannot import the package, with
missing labels and very long texts, and the whole pipeline on odd rows.

All texts and labels are made up."""

from __future__ import annotations

import os
import subprocess
import sys

from pyspark.sql import functions as F

import corpus_pipeline
from keystamp.llm import secrets, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

ALONE = """
import sys
sys.path.insert(0, sys.argv[1])
from keystamp.session import local_session
from keystamp.llm import queries, token_files, toxicity
spark = local_session("2", 2)
docs = spark.createDataFrame([(i, f"some text {i % 3} here") for i in range(20)], "doc_id long, text string")
labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(20)], "doc_id long, toxic int")
model = toxicity.fit(docs, labels)
assert toxicity.score_texts(docs, model).where("score between 0 and 1").count() == 20
token_files.write_token_files(docs, sys.argv[2], queries.vocabulary(), 2)
assert token_files.read_token_files(spark, sys.argv[2]).count() == 20
"""


def test_workers_need_no_installed_package(tmp_path):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    run = subprocess.run([sys.executable, "-c", ALONE, ROOT, str(tmp_path / "ids")], cwd=tmp_path, env=env, capture_output=True, text=True)
    assert run.returncode == 0, run.stderr[-3000:]


def test_toxicity_without_usable_labels(spark):
    docs = spark.createDataFrame([(1, "a b", "en"), (2, None, None), (None, "", "en")], "doc_id long, text string, lang string")
    for labels, share in (([], 0), ([(8, 1), (9, 0), (None, 1), (7, None)], 0.5)):
        model = toxicity.fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert all(abs(r.score - share) < 0.01 for r in toxicity.score_texts(docs, model).collect())


def test_long_runs_of_capitals_are_scanned(spark, workdir):
    texts = ["-----BEGIN " + "WORD " * 200_000 + "-----", "x -----BEGIN RSA PRIVATE KEY----- y"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string").withColumn("blob", secrets.blob_of(F.col("text")))
    secrets.update_ledger(rows.select("blob", "text"), workdir)
    got = {r.id: [f.kind for f in r.found] for r in secrets.findings_by_path(rows, workdir).collect()}
    assert got == {0: [], 1: ["pem"]}


def tables(spark, folder: str, docs: list[tuple], items: list[tuple]) -> str:
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_pipeline(spark, tmp_path):
    words = lambda i, n: " ".join(f"w{(i * 7919 + k * k * 31) % 5003}" for k in range(n))
    item = " ".join(f"item{k}" for k in range(30))
    docs = [(i, words(i, 60) + (" grimlo" if i % 5 == 0 else ""), "en", "ab"[i % 2], 1) for i in range(300)]
    copies = [(400 + i, words(1, 60), "en", "a", 1) for i in range(5)]
    odd = [(500, None, None, None, None), (501, "", "en", "a", 0), (502, f"{words(9999, 40)} {item}", "en", "a", 1), (503, "Hi", None, "b", 2)]
    folder = tables(spark, str(tmp_path / "some"), docs + copies + odd, [(1, item), (2, None)])
    got = [r.doc_id for r in corpus_pipeline.run(spark, folder).collect()]
    clean = {i for i in range(300) if i % 5}
    assert not {i for i in got if i < 300 and i % 5 == 0} and len(clean & set(got)) > 0.6 * len(clean)
    assert not {502, *range(400, 405)} & set(got)
    assert corpus_pipeline.run(spark, tables(spark, str(tmp_path / "none"), [], [])).collect() == []
