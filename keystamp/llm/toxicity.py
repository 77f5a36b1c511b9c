"""Toxicity scores from a small convolutional classifier, trained in numpy.

Words are looked up in two hashed embedding tables, so two words that share a
row in one table rarely do in the other.  Filters of several widths slide over
the word vectors; each filter's strongest answer in the whole text goes into a
logistic output.  A text's length therefore does not dilute what it says.

Max pooling trains only the words that win, which at first are arbitrary ones.
The tables thus start from the log-odds of their rows in toxic and clean texts.

Training takes at most ``TOXIC_ROWS`` and ``CLEAN_ROWS`` labelled rows, and
``CHARACTERS`` of each class, chosen by a hash of their id.  Scoring reads every text from start to end.  A score
depends on the text alone.  Languages differ in how well their scores part the
classes, so :func:`language_thresholds` sets a cut for each language on all
labelled rows that training has not seen; a language with few toxic ones gets
the common cut.

Null and empty texts are scored like a text without words.  Rows that share an
id are scored, and learned from, one by one.  Labels without a document count
for the share of toxic texts only; if no document has a label every text scores
that share, and nearly 0 without any label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keystamp.llm.words import WordHasher, slices
from keystamp.session import ship_package

TOXIC_ROWS = 6000
CLEAN_ROWS = 12000
CHARACTERS = 40_000_000
TABLE_BITS = 17
HALF = 4  # dimensions from each table
WIDTHS = (1, 2, 3)
FILTERS = 8
EPOCHS = 4
BATCH = 64
RATE = 0.01
LEAST_TEXTS = 5  # with a word, before its log-odds count
BINS = 100  # of scores, for each unit of log-odds
SLICE = 1 << 18  # bytes of text that are scored together
LEAST_TOXIC = 20  # labelled rows of a language, before it gets its own cut


def word_rows(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of all words, each text followed by an empty gap as wide as the
    filters reach.  Row 0 is the gap.  Returns rows (2, n) and the texts' starts."""
    gap = max(WIDTHS) - 1
    starts = first[:-1] + gap * np.arange(len(first) - 1)
    place = np.arange(len(hashes)) + gap * (np.repeat(np.arange(len(first) - 1), np.diff(first)))
    rows = np.zeros((2, len(hashes) + gap * (len(first) - 1)), np.int32)
    size = np.uint64((1 << TABLE_BITS) - 1)
    rows[0, place] = (hashes & size) % size + np.uint64(1)
    rows[1, place] = ((hashes >> np.uint64(32)) & size) % size + np.uint64(1)
    return rows, starts


@dataclass
class Classifier:
    tables: np.ndarray  # (2, rows, HALF)
    filters: list[np.ndarray]  # for each width (width, 2 * HALF, FILTERS)
    bias: np.ndarray  # (widths * FILTERS)
    weights: np.ndarray  # (widths * FILTERS + 1), the last is the offset

    def answers(self, rows: np.ndarray) -> list[np.ndarray]:
        """Every filter's answer at every word, for each width."""
        vectors = np.concatenate([self.tables[0][rows[0]], self.tables[1][rows[1]]], 1)
        out = []
        for filters in self.filters:
            answer = vectors @ filters[0]
            for k in range(1, len(filters)):
                answer[:-k] += vectors[k:] @ filters[k]
            out.append(answer)
        return out

    def scores(self, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        pooled = np.concatenate([np.maximum.reduceat(a, starts, 0) for a in self.answers(rows)], 1)
        hidden = np.maximum(pooled + self.bias, 0)
        return 1 / (1 + np.exp(-np.clip(hidden @ self.weights[:-1] + self.weights[-1], -30, 30)))


def _start(texts: list[np.ndarray], toxic: np.ndarray) -> Classifier:
    random = np.random.default_rng(5)
    size = (1 << TABLE_BITS) + 1
    tables = random.normal(0, 0.01, (2, size, HALF)).astype(np.float32)
    for t in range(2):
        seen = np.zeros((2, size))
        for rows, y in zip(texts, toxic):
            seen[y, np.unique(rows[t])] += 1
        share = (seen + 0.5) / (np.bincount(toxic, minlength=2)[:, None] + 1)
        odds = np.log(share[1] / share[0])
        tables[t, :, 0] = np.where(seen.sum(0) >= LEAST_TEXTS, np.clip(odds, -2, 4) / 4, 0)
    tables[:, 0] = 0
    filters = [random.normal(0, 0.1, (w, 2 * HALF, FILTERS)).astype(np.float32) for w in WIDTHS]
    for f in filters:
        f[0, [0, HALF]] += 1
    n = len(WIDTHS) * FILTERS
    return Classifier(tables, filters, np.full(n, -1, np.float32), np.append(np.full(n, 0.3), -1).astype(np.float32))


def train(texts: list[np.ndarray], toxic: np.ndarray, toxic_share: float) -> Classifier:
    """Fit on the ``word_rows`` of each text and its label (0 or 1).  ``toxic_share`` is
    the class's share among all labelled rows, which the sample may not keep."""
    toxic_share = np.clip(toxic_share, 1e-3, 1 - 1e-3)
    if not len(texts):
        model = _start([], toxic)
        model.weights[:] = [*[0] * (len(model.weights) - 1), np.log(toxic_share / (1 - toxic_share))]
        return model
    model = _start(texts, toxic)
    dense = [*model.filters, model.bias, model.weights]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in dense]
    random, step = np.random.default_rng(6), 0
    for _ in range(EPOCHS):
        order = random.permutation(len(texts))
        for at in range(0, len(order), BATCH):
            batch = order[at : at + BATCH]
            step += 1
            slopes = [np.zeros_like(p) for p in dense]
            rows = np.concatenate([texts[i] for i in batch], 1)
            ends = np.cumsum([texts[i].shape[1] for i in batch])
            answers = model.answers(rows)
            best = np.array([[a + answer[a:b].argmax(0) for a, b in zip(np.append(0, ends[:-1]), ends)] for answer in answers])
            pooled = np.concatenate([np.take_along_axis(a, b, 0) for a, b in zip(answers, best)], 1) + model.bias
            hidden = np.maximum(pooled, 0)
            score = 1 / (1 + np.exp(-np.clip(hidden @ model.weights[:-1] + model.weights[-1], -30, 30)))
            error = ((score - toxic[batch]) / len(batch)).astype(np.float32)
            slopes[-1][:-1], slopes[-1][-1] = error @ hidden, error.sum()
            back = (error[:, None] * model.weights[:-1]) * (pooled > 0)
            slopes[-2][:] = back.sum(0)
            for k, filters in enumerate(model.filters):
                part = back[:, k * FILTERS : (k + 1) * FILTERS]
                for offset in range(len(filters)):
                    words = np.minimum(best[k] + offset, rows.shape[1] - 1)
                    vectors = np.concatenate([model.tables[t][rows[t][words]] for t in range(2)], 2)
                    slopes[k][offset] = np.einsum("df,dfe->ef", part, vectors)
                    change = -RATE * part[:, :, None] * filters[offset].T[None]
                    for t in range(2):
                        np.add.at(model.tables[t], rows[t][words], change[:, :, t * HALF : (t + 1) * HALF])
            model.tables[:, 0] = 0
            for p, g, (m, v) in zip(dense, slopes, moments):  # Adam
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    sampled = np.clip(toxic.mean(), 1e-3, 1 - 1e-3)
    model.weights[-1] += np.log(toxic_share / (1 - toxic_share)) - np.log(sampled / (1 - sampled))
    return model


def _laid_out(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, ...) with the text's ``word_rows``, one after the
    other in the array ``words``, in its place."""
    ship_package(docs.sparkSession)
    rest = [f for f in docs.schema if f.name != "text"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(keep_punctuation=False)
        for batch in batches:
            w = hasher(batch.column("text"))
            laid = [word_rows(w.hashes[a:b], np.array([0, b - a]))[0].ravel() for a, b in zip(w.first[:-1], w.first[1:])]
            words = pa.array(laid, pa.list_(pa.int32()))
            names = [f.name for f in rest]
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], words], names=[*names, "words"])

    schema = T.StructType([*rest, T.StructField("words", T.ArrayType(T.IntegerType()))])
    return docs.withColumn("text", F.lower("text")).mapInArrow(read, schema)


def _sample(rows: DataFrame, toxic: int, most: int) -> DataFrame:
    """Rows (doc_id, toxic, size) of one class in the order of a hash, up to both bounds."""
    order = [F.xxhash64("doc_id"), F.col("doc_id"), F.col("size")]
    first = rows.where(F.col("toxic") == toxic).orderBy(*order).limit(most)
    # One window over at most ``most`` rows.
    total = F.sum("size").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return first.withColumn("total", total).where(F.col("total") <= CHARACTERS).select("doc_id", "toxic").distinct()


def fit(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Train on ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic)."""
    labels = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    share = labels.agg(F.avg("toxic")).first()[0]
    sized = docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("size")).join(labels, "doc_id")
    chosen = _sample(sized, 1, TOXIC_ROWS).union(_sample(sized, 0, CLEAN_ROWS))
    # At most TOXIC_ROWS + CLEAN_ROWS ids.
    rows = _laid_out(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")).orderBy("doc_id").toArrow()
    # Views of the table that Spark sent; the driver holds the words once.
    texts = [np.asarray(w.values).reshape(2, -1) for w in rows["words"]]
    return train(texts, np.asarray(rows["toxic"]).astype(np.int64), share or 0)


def toxicity(text: Column, model: Classifier) -> Column:
    """The score of each text, between 0 and 1."""
    ship_package(SparkSession.active())

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        hasher, scores = WordHasher(keep_punctuation=False), [np.empty(0)]
        for low, high in slices(texts, SLICE):
            w = hasher(texts.slice(low, high - low))
            scores.append(model.scores(*word_rows(w.hashes, w.first)).astype(np.float64))
        return pa.array(np.concatenate(scores))

    return score(F.lower(text))


def score_texts(docs: DataFrame, model: Classifier) -> DataFrame:
    """``docs`` (text and other columns) -> the other columns and ``score``."""
    return docs.select(*[c for c in docs.columns if c != "text"], toxicity(F.col("text"), model).alias("score"))


def best_cut(bins: pd.DataFrame) -> float:
    """The cut between score bins with the best F1, halfway between the scores on
    either side.  ``bins`` (bin, n, n_toxic, low, high), a bin may have several rows."""
    bins = bins.groupby("bin").agg({"n": "sum", "n_toxic": "sum", "low": "min", "high": "max"}).sort_index(ascending=False)
    hits = bins["n_toxic"].cumsum().to_numpy()
    k = int(np.argmax(2 * hits / (bins["n"].cumsum().to_numpy() + hits[-1])))
    return float((bins["low"].iloc[k] + (bins["high"].iloc[k + 1] if k + 1 < len(bins) else 0)) / 2)


def language_thresholds(docs: DataFrame, labels: DataFrame, model: Classifier) -> tuple[dict[str, float], float]:
    """Cuts by language and the common one, from all rows with a label.  ``docs``
    (doc_id, text, lang) are all scored; use rows that training left out."""
    labels = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    # Scored before the join, so that no text is shuffled.
    rows = score_texts(docs.select("doc_id", "text", "lang"), model).join(labels, "doc_id")
    odds = F.ln("score") - F.ln(F.greatest(1 - F.col("score"), F.lit(1e-15)))
    # Some thousand bins for each language, however many rows there are.
    bins = (
        rows.groupBy("lang", F.floor(BINS * odds).alias("bin"))
        .agg(F.count("*").alias("n"), F.sum("toxic").cast("long").alias("n_toxic"), F.min("score").alias("low"), F.max("score").alias("high"))
        .toPandas()
    )
    if not bins["n_toxic"].any():
        return {}, 0.5
    return {lang: best_cut(b) for lang, b in bins.groupby("lang") if b["n_toxic"].sum() >= LEAST_TOXIC}, best_cut(bins)
