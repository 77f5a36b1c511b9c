"""Exact top-k search by inner product, term at a time.

Vectors are sparse rows of integer weights; a term is a dimension.  Candidates
are cut into blocks, and each block is turned into postings: for each term,
the rows with a weight other than zero, and those weights.  A query walks over
its own terms and adds weight times postings into one dense array of scores
for the block.  The best k of each block are selected by partition, and the
blocks' winners are merged for each query.

Every query meets every candidate once, in a pair of blocks; the work is
queries times candidates by definition, and blocks keep each task small.

Rows without an id, and vectors that are null or hold a null or non-finite
component take no part.  Rows that share an id count as one, with the greatest
of their vectors.  An empty vector scores 0 with everything.  A term that one
vector lacks adds nothing.  Equal scores go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keystamp.session import ship_package

QUERY_BLOCK = 512
CANDIDATE_BLOCK = 8192
SCORED = "query_id long, vec_id long, score long"


def scaled(vector: Column, scale: int = 64) -> Column:
    """floor(scale * x) of each component; null for vectors that take no part."""
    ok = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(ok, F.transform(vector, lambda x: F.floor(scale * x.cast("double")).cast("long")))


def _dense(rows: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(rows), width), np.int64)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def _number_type(queries: np.ndarray, candidates: np.ndarray):
    """The narrowest type in which no sum of products can overflow."""
    top = [max(int(x.max(initial=0)), -int(x.min(initial=0))) for x in (queries, candidates)]
    bound = top[0] * top[1] * queries.shape[1]
    return np.int32 if bound < 2**31 else np.int64 if bound < 2**63 else object


def best_of_block(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's best k of the candidates (columns vec_id and weights)."""
    candidates = candidates.sort_values("vec_id")
    ids = candidates["vec_id"].to_numpy()
    width = max(queries["weights"].map(len).max(), candidates["weights"].map(len).max())
    q, c = _dense(queries["weights"], width), _dense(candidates["weights"], width)
    kind = _number_type(q, c)
    q = q.astype(kind)
    postings = []
    for term in range(width):
        rows = np.flatnonzero(c[:, term])
        # A term that nearly all rows have is added as a whole column.
        full = 4 * len(rows) > len(ids)
        postings.append((slice(None) if full else rows, np.ascontiguousarray(c[:, term] if full else c[rows, term]).astype(kind)))
    scores, out = np.empty(len(ids), kind), []
    for query_id, weights in zip(queries["vec_id"].to_numpy(), q):
        scores[:] = 0
        for term in np.flatnonzero(weights):
            rows, values = postings[term]
            scores[rows] += weights[term] * values
        own = np.searchsorted(ids, query_id)
        others = np.delete(scores, own) if own < len(ids) and ids[own] == query_id else scores
        other_ids = np.delete(ids, own) if others is not scores else ids
        take = np.arange(len(others))
        if len(others) > k:
            least = np.partition(others, len(others) - k)[len(others) - k]
            above = np.flatnonzero(others > least)
            # Rows are in order of id, so the first of the ties are the right ones.
            take = np.concatenate([above, np.flatnonzero(others == least)[: k - len(above)]])
        best = [min(max(int(s), -(2**63)), 2**63 - 1) for s in others[take]] if kind is object else others[take]
        out.append(pd.DataFrame({"query_id": query_id, "vec_id": other_ids[take], "score": best}))
    return pd.concat(out).astype("int64") if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")


def top_products(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``vectors`` (vec_id, weights: array<long>, may be null) ->
    (query_id, rank, vec_id, score) for the rows where ``is_query`` holds."""
    ship_package(vectors.sparkSession)
    rows = (
        vectors.where("vec_id is not null and weights is not null")
        .groupBy("vec_id")
        .agg(F.max("weights").alias("weights"))
        .withColumn("is_query", is_query)
        .checkpoint()
    )
    counts = rows.agg(F.count("*").alias("all"), F.count_if("is_query").alias("queries")).first()
    down, across = -(-counts["queries"] // QUERY_BLOCK), -(-counts["all"] // CANDIDATE_BLOCK)

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(max(1, n))).cast("int")

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(1, n) - 1)))
    queries = rows.where("is_query").select("vec_id", "weights", block(down).alias("down"), every(across).alias("across"))
    candidates = rows.select("vec_id", "weights", block(across).alias("across"), every(down).alias("down"))

    def score(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return best_of_block(left, right, k)

    found = queries.groupBy("down", "across").cogroup(candidates.groupBy("down", "across")).applyInPandas(score, SCORED)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
