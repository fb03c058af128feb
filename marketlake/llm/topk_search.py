"""Exact top-k search by inner product, exhaustively and term at a time.

Vectors are cut into terms (their components); the postings of a term are the weights that the candidates of a block
have in it. Each query scatters its own weight times those postings into a dense array of scores, term after term.
A partial selection keeps the k best candidates of each block, and Spark merges the selections of all blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block; a block of queries meets a block of candidates in one array of scores of 512 x 2,048 numbers.
QUERY_BLOCK, CANDIDATE_BLOCK = 512, 2048
BLOCK = "ids binary, weights binary, size int, terms int"


def quantised(vector: Column, scale: int = 1024) -> Column:
    """Whole-number weights floor(scale * x); NULL if the vector is NULL or holds a NULL or a non-finite number."""
    x = vector.cast("array<double>")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return F.when(usable, F.transform(x, lambda v: F.floor(v * scale)))


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Pack the (id, weights) rows of each partition into blocks of at most ``size`` vectors of equal length."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def block(terms: int) -> pa.RecordBatch:
            parts = waiting.pop(terms)
            ids, weights = (np.concatenate(x) for x in zip(*parts, strict=True))
            if len(ids) > size:
                waiting[terms] = [(ids[size:], weights[size:])]
            ids, weights = ids[:size], weights[:size]
            return pa.RecordBatch.from_pydict({"ids": [ids.tobytes()], "weights": [weights.tobytes()],
                                               "size": pa.array([len(ids)], pa.int32()),
                                               "terms": pa.array([terms], pa.int32())})

        for batch in batches:
            ids, lists = batch["id"].to_numpy(zero_copy_only=False), batch["weights"]
            lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
            flat, ends = lists.flatten().to_numpy(zero_copy_only=False), np.cumsum(lengths)
            for terms in np.unique(lengths):
                own = np.flatnonzero(lengths == terms)
                at = (ends[own] - terms)[:, None] + np.arange(terms)
                waiting.setdefault(int(terms), []).append((ids[own], flat[at]))
                while sum(len(x) for x, _ in waiting.get(int(terms), [])) >= size:
                    yield block(int(terms))
        for terms in list(waiting):
            yield block(terms)

    return rows.mapInArrow(pack, BLOCK)


def accumulate(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Scores of all queries against all candidates, one term after the other, over the non-zero query weights."""
    postings = np.ascontiguousarray(candidates.T)
    scores = np.zeros((len(queries), len(candidates)), dtype=np.int64)
    row = np.empty(len(candidates), dtype=np.int64)
    for weights, own in zip(queries, scores, strict=True):
        for term in np.flatnonzero(weights):
            np.multiply(postings[term], weights[term], out=row)
            own += row
    return scores


def select_best(scores: np.ndarray, ids: np.ndarray, own: int, k: int) -> np.ndarray:
    """Positions of the k best scores, equal ones by smaller id, without the query itself."""
    usable = np.flatnonzero(ids != own)
    if len(usable) > k:
        cut = np.partition(scores[usable], len(usable) - k)[len(usable) - k]
        usable = usable[scores[usable] >= cut]
    return usable[np.lexsort((ids[usable], -scores[usable]))][:k]


def top_k(vectors: DataFrame, queries: Column, k: int = 10, id_col: str = "vec_id", vector: str = "embedding",
          scale: int = 1024) -> DataFrame:
    """The k best candidates of each query: (query_id, rank, id, score), ranks from 1, ties to the smaller id.

    ``queries`` is a condition that picks the rows to search for; every other row is a candidate. Vectors that are
    NULL, have a NULL or non-finite component, or no id take no part. Vectors of different lengths have no common
    space and do not meet. Rows that share an id count as one, with the smallest of their vectors.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), quantised(F.col(vector), scale).alias("weights"),
                          F.coalesce(queries, F.lit(False)).alias("asked")).filter("id IS NOT NULL AND weights IS NOT NULL")
    rows = rows.groupBy("id").agg(F.min("weights").alias("weights"), F.max("asked").alias("asked"))
    # Each block of queries meets each block of candidates once, in one cell of a grid of about two cells per core;
    # the rows of this join are blocks.
    side = math.ceil(math.sqrt(2 * vectors.sparkSession.sparkContext.defaultParallelism))
    lines = F.explode(F.sequence(F.lit(0), F.lit(side - 1)))
    own = F.pmod(F.xxhash64("ids"), F.lit(side)).cast("int")
    asked = _blocks(rows.filter("asked").select("id", "weights"), QUERY_BLOCK)
    asked = asked.select("terms", own.alias("column"), lines.alias("row"), F.col("ids").alias("q_ids"),
                         F.col("weights").alias("q_weights"))
    held = _blocks(rows.select("id", "weights"), CANDIDATE_BLOCK).select("*", own.alias("row"), lines.alias("column"))
    pairs = held.join(asked, ["terms", "row", "column"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                ids, q_ids = (np.frombuffer(r[c], np.int64) for c in ("ids", "q_ids"))
                scores = accumulate(np.frombuffer(r["q_weights"], np.int64).reshape(len(q_ids), r["terms"]),
                                    np.frombuffer(r["weights"], np.int64).reshape(len(ids), r["terms"]))
                best = [select_best(s, ids, q, k) for s, q in zip(scores, q_ids, strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "query_id": np.repeat(q_ids, [len(b) for b in best]), id_col: ids[np.concatenate(best)],
                    "score": np.concatenate([s[b] for s, b in zip(scores, best, strict=True)])})

    found = pairs.mapInArrow(search, f"query_id long, `{id_col}` long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), F.col(id_col))
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", F.col("rank").cast("int").alias("rank"), id_col, "score")
