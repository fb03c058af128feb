"""Hard negatives: rows of another label that score almost as high with an anchor as its best rows of the same label.

Scores are inner products of whole-number weights. Most need not be computed: each vector stores its angles to a few
reference directions, and the angles of two vectors to the same direction bound the angle between them (by the triangle
inequality on the sphere). Times the norms, this gives bounds of their score. Only rows whose bounds overlap a window of
wanted scores are scored.

Anchors and rows meet in a grid of cells, whose sides grow with the square root of the number of rows.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.topk_search import quantised

DIRECTIONS = 8
MEASURED = "id long, label long, asked boolean, terms int, weights binary, angles binary, norm double"
#: More than the rounding errors of two angles, as a share of the product of two norms.
SLACK = 1e-6


def measure(rows: DataFrame) -> DataFrame:
    """Norms, and angles to the directions of a few rows, which any run draws alike."""
    drawn = rows.orderBy(F.xxhash64("id"), "id").limit(DIRECTIONS).select("weights").collect()
    directions: dict[int, list] = {}
    for r in drawn:
        if any(r.weights):
            directions.setdefault(len(r.weights), []).append(np.array(r.weights, float) / np.linalg.norm(r.weights))

    def work(batches):
        for batch in batches:
            vectors = [np.array(w, np.int64) for w in batch["weights"].to_pylist()]
            norms = [float(np.linalg.norm(v)) for v in vectors]
            angles = [np.arccos(np.clip(np.array(directions.get(len(v), np.zeros((0, len(v))))) @ v / (n or 1.0), -1, 1))
                      for v, n in zip(vectors, norms, strict=True)]
            yield pa.RecordBatch.from_pydict({
                "id": batch["id"], "label": batch["label"], "asked": batch["asked"],
                "terms": pa.array([len(v) for v in vectors], pa.int32()), "weights": [v.tobytes() for v in vectors],
                "angles": [a.tobytes() for a in angles], "norm": pa.array(norms, pa.float64())})

    return rows.mapInArrow(work, MEASURED)


class Rows:
    """The rows of one cell as arrays."""

    def __init__(self, table: pa.Table) -> None:
        self.ids, self.labels, self.norms = (table[c].to_numpy() for c in ("id", "label", "norm"))
        self.weights, self.angles = (np.array([np.frombuffer(x, kind) for x in table[c].to_pylist()], kind).reshape(
            table.num_rows, -1 if table.num_rows and table[c][0].as_py() else 0) for c, kind in (("weights", np.int64), ("angles", float)))

    def bounds(self, anchor: Rows, i: int, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest possible scores of the rows ``own`` with an anchor."""
        most = self.norms[own] * anchor.norms[i]
        apart, together = np.abs(self.angles[own] - anchor.angles[i]), self.angles[own] + anchor.angles[i]
        closest = apart.max(axis=1, initial=0.0)
        farthest = np.minimum(together, 2 * np.pi - together).min(axis=1, initial=np.pi)
        return most * np.cos(farthest) - most * SLACK - 1, most * np.cos(closest) + most * SLACK + 1

    def best(self, anchor: Rows, i: int, own: np.ndarray, k: int, windows: list[tuple[int, int]]) -> list[tuple]:
        """For each window of scores, places and scores of the k best of the rows ``own`` in it, ties to smaller ids."""
        if not len(own):
            return [(own, own)] * len(windows)
        low, high = self.bounds(anchor, i, own)
        wanted = np.zeros(len(own), bool)
        for least, most in windows:
            inside = (low >= least) & (high <= most)  # certainly in the window; k of these leave lower rows no place
            cut = np.partition(low[inside], -k)[-k] if inside.sum() >= k else -np.inf
            wanted |= (high >= max(least, cut)) & (low <= most)
        own = own[wanted]
        scores = self.weights[own] @ anchor.weights[i]
        found = []
        for least, most in windows:
            fits = np.flatnonzero((scores >= least) & (scores <= most))
            if len(fits) > k:
                fits = fits[scores[fits] >= np.partition(scores[fits], -k)[-k]]
            fits = fits[np.lexsort((self.ids[own[fits]], -scores[fits]))][:k]
            found.append((own[fits], scores[fits]))
        return found


def hard_negatives(vectors: DataFrame, anchors: Column, label: str | Column = "label", k: int = 5, least_percent: int = 80,
                   id_col: str = "vec_id", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score), ranks from 1.

    ``anchors`` is a condition that picks the anchors. An anchor's positives are its k best other rows of the same
    label. For each positive, the k best rows of other labels that score at most as high as it, and at least
    ``least_percent`` of that, are returned. Ties go to the smaller id. Rows without a label, an id or a vector, or with
    a NULL or non-finite component, take no part. Vectors of different lengths do not meet. Rows that share an id count
    as one, the one with the smallest label and vector.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"),
                          (F.col(label) if isinstance(label, str) else label).cast("long").alias("label"),
                          quantised(F.col(vector), scale).alias("weights"), F.coalesce(anchors, F.lit(False)).alias("asked"))
    rows = rows.dropna(subset=["id", "label", "weights"]).groupBy("id").agg(
        F.min(F.struct("label", "weights")).alias("row"), F.max("asked").alias("asked")).select("id", "row.*", "asked")
    rows = measure(rows)
    total, asked = rows.agg(F.count("*"), F.count_if("asked")).first()
    side = 4 * math.sqrt(max(total, 1))
    columns, lines = math.ceil(total / side) or 1, math.ceil(asked / side) or 1

    def dealt(cells: int, to: str, all_cells: int, copied: str) -> list[Column]:
        return [F.pmod(F.xxhash64("id"), F.lit(cells)).cast("int").alias(to),
                F.explode(F.sequence(F.lit(0), F.lit(all_cells - 1))).alias(copied)]

    cell = ["terms", "line", "column"]
    held = rows.drop("asked").select("*", *dealt(columns, "column", lines, "line")).groupBy(*cell)
    asking = rows.filter("asked").drop("asked")
    asking = asking.toDF(*asking.columns)

    def positives(key: tuple, anchors: pa.Table, table: pa.Table) -> pa.Table:
        own, asked, found = Rows(table), Rows(anchors), []
        for i, (a, name) in enumerate(zip(asked.ids, asked.labels, strict=True)):
            same = np.flatnonzero((own.labels == name) & (own.ids != a))
            [(at, scores)] = own.best(asked, i, same, k, [(-2**63, 2**63 - 1)])
            found += [(int(a), int(own.ids[j]), int(s)) for j, s in zip(at, scores, strict=True)]
        return pa.table([pa.array(x, pa.int64()) for x in zip(*found, strict=True)] or [pa.array([], pa.int64())] * 3,
                        ["anchor_id", "positive_id", "positive_score"])

    near = asking.select("*", *dealt(lines, "line", columns, "column")).groupBy(*cell).cogroup(held).applyInArrow(
        positives, "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k).groupBy("anchor_id").agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))

    def negatives(key: tuple, anchors: pa.Table, table: pa.Table) -> pa.Table:
        own, asked, found = Rows(table), Rows(anchors), []
        for i, best in enumerate(anchors["positives"].to_pylist()):
            others = np.flatnonzero(own.labels != asked.labels[i])
            scores = [p["positive_score"] for p in best]
            windows = [(-(-least_percent * s // 100), s) for s in scores]
            for p, (at, reached) in zip(best, own.best(asked, i, others, k, windows), strict=True):
                found += [(int(asked.ids[i]), p["positive_id"], int(own.ids[j]), p["positive_score"], int(s))
                          for j, s in zip(at, reached, strict=True)]
        return pa.table([pa.array(x, pa.int64()) for x in zip(*found, strict=True)] or [pa.array([], pa.int64())] * 5,
                        ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    asking = asking.join(near, F.col("id") == F.col("anchor_id")).drop("anchor_id")
    found = asking.select("*", *dealt(lines, "line", columns, "column")).groupBy(*cell).cogroup(held).applyInArrow(
        negatives, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")
