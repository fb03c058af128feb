"""Toxicity scores by weak supervision.

Many weak voters look at a text: lexicons of words and word beginnings, and fixed patterns. A generative label model
estimates from their joint votes how often each voter fires on toxic and on clean texts, and how far voters repeat
each other; correlated voters share their weight. A linear classifier is trained on the resulting posterior labels
and scores every whole text.

The lexicons are drawn from a bounded sample of labelled texts: the words and word beginnings that stand out in
toxic ones, in any language.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.batches import bounded_share, map_slices, unit_hash

WORD = re.compile(r"\w+")
#: Lengths of the word beginnings that serve as features beside whole words.
BEGINNINGS = (4, 5, 6)
#: Fixed patterns, for texts in any language that use these English words: an insult, several of them, one aimed at the
#: reader, a threat, and shouting.
INSULTS = frozenset("idiot idiots moron morons stupid loser losers scum trash pathetic worthless disgusting clown dumb retard "
                    "bastard bitch asshole fuck fucking shit whore slut imbecile subhuman vermin".split())
AIMED = re.compile(rf"\b(?:you|your|you're)\b(?:\W+\w+){{0,3}}\W+(?:{'|'.join(sorted(INSULTS))})\b", re.I)
HARM = frozenset("kill hurt destroy hang shoot".split())
THREAT = re.compile(rf"\b(?:{'|'.join(sorted(HARM))}) (?:you|yourself|them all|him|her)\b", re.I)
SHOUTING = re.compile(r"(?:[A-Z]{3,}\W+){5}")
#: Lexicons of each kind.
LEXICONS = 6
PATTERNS = ("insult", "several insults", "aimed insult", "threat", "shouting")


@dataclass
class ToxicityModel:
    """Weight of each feature, and the intercept, of the linear classifier; ``voters`` reports the label model."""
    weights: dict[str, float] = field(default_factory=dict)
    intercept: float = -3.0
    voters: dict[str, tuple[float, float, float]] = field(default_factory=dict)


def word_features(words: set[str]) -> set[str]:
    """The distinct words of a text, each ended by a blank, and their beginnings.

    A beginning that several words share counts once more, with a plus: one such word may be chance.
    """
    found = {w + " " for w in words}
    for n in BEGINNINGS:
        starts = Counter([w[:n] for w in words if len(w) >= n])
        found.update(starts)
        found.update([start + "+" for start, count in starts.items() if count > 1])
    return found


def fired_patterns(text: str, words: set[str]) -> list[bool]:
    insults = len(words & INSULTS)
    return [insults > 0, insults > 1, insults > 0 and bool(AIMED.search(text)),
            not words.isdisjoint(HARM) and bool(THREAT.search(text)), bool(SHOUTING.search(text))]


def read(text: str) -> tuple[set[str], list[bool]]:
    words = {w.group() for w in WORD.finditer(text.lower())}  # a very long text is never held as a list of words
    return word_features(words), fired_patterns(text, words)


def _lexicon(sample: DataFrame, sizes: tuple[int, int], limit: int) -> dict[str, float]:
    """Features that stand out in toxic texts, with their log-likelihood ratio statistic; the ``limit`` clearest."""
    def count(batch: pa.RecordBatch) -> dict:
        seen: dict[str, list[int]] = {}
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
            for f in read(text)[0]:
                seen.setdefault(f, [0, 0])[toxic] += 1
        return {"feature": list(seen), "clean": pa.array([c for c, _ in seen.values()], pa.int64()),
                "toxic": pa.array([t for _, t in seen.values()], pa.int64())}

    counts = map_slices(sample, count, "feature string, clean long, toxic long").groupBy("feature").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    clean, toxic = (float(max(1, n)) for n in sizes)
    both, base = F.col("clean") + F.col("toxic"), toxic / (clean + toxic)
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    strength = 2 * (part(F.col("toxic"), both * base) + part(F.col("clean"), both * (1 - base)))
    # A feature counts if chance would hardly give one so clear among as many features.
    scored = counts.withColumn("strength", strength).filter(F.col("toxic") > F.col("clean"))
    scored = scored.filter(F.col("toxic") >= 3).filter(F.col("strength") > 2 * math.log(100 * (clean + toxic)) - 8)
    return {r["feature"]: r["strength"] for r in scored.orderBy(F.desc("strength"), "feature").limit(limit).collect()}


def label_model(votes: np.ndarray, counts: np.ndarray, labelled: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, ...]:
    """Posterior of the toxic class for each distinct vote pattern, from the patterns and their counts.

    ``labelled`` counts the texts of each pattern that are labelled toxic. They only give the voters' first rates, which
    say which class is the toxic one; a text's own label has no vote. Returns (posterior, rate on toxic, rate on clean,
    weight), the last three by voter. A voter's weight is one over one plus the positive correlations with other voters
    that remain within the two classes.
    """
    counts, voters = counts.astype(float), votes.shape[1]
    prior = labelled.sum() / counts.sum()
    on_toxic, on_clean = (np.clip((n @ votes + 0.5) / (n.sum() + 1), 1e-3, 1 - 1e-3) for n in (labelled, counts - labelled))
    weight = np.full(voters, 1 / voters ** 0.5)
    posterior = np.zeros(len(votes))
    for _ in range(rounds):
        odds = math.log(prior / (1 - prior)) + (weight * np.where(votes, np.log(on_toxic / on_clean),
                                                                  np.log((1 - on_toxic) / (1 - on_clean)))).sum(axis=1)
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        residual, total = np.zeros((voters, voters)), counts.sum()
        for share, rates in ((posterior, on_toxic), (1 - posterior, on_clean)):
            mass = counts * share
            rates[:] = np.clip((mass @ votes + 0.5 * rates) / (mass.sum() + 0.5), 1e-3, 1 - 1e-3)
            off = votes - rates
            residual += (off * mass[:, None]).T @ off / total
        # A voter that catches less than the base rate of clean texts says nothing about toxicity.
        on_toxic[:] = np.maximum(on_toxic, on_clean)
        spread = np.sqrt(np.maximum(np.diag(residual), 1e-9))
        alike = np.clip(residual / spread / spread[:, None], 0, 1)
        weight = 1 / (1 + alike.sum(axis=1) - np.diag(alike))
    return posterior, on_toxic, on_clean, weight


def _drawn(docs: DataFrame, labels: DataFrame | None, text: str, label: str, id_col: str, limit: int) -> tuple[DataFrame, dict]:
    """A sample of distinct labelled texts as (text, toxic), and how many there are of each label.

    Labels are joined with hashes of the texts, so only the texts of the sample are ever moved.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("hash"),
                       *([F.col(label).alias("toxic")] if labels is None else []))
    marks = rows.filter("text IS NOT NULL").drop("text")
    if labels is not None:
        marks = marks.join(labels.select(F.col(id_col).alias("id"), F.col(label).alias("toxic")), "id")
    marks = marks.select("hash", F.col("toxic").cast("int").alias("toxic")).filter("toxic IN (0, 1)").distinct().persist()
    sizes = {r["toxic"]: r["count"] for r in marks.groupBy("toxic").count().collect()}
    share = {1: bounded_share(sizes.get(1, 0), limit // 3), 0: bounded_share(sizes.get(0, 0), limit * 2 // 3)}
    drawn = marks.filter(unit_hash(F.col("hash")) < F.when(F.col("toxic") == 1, share[1]).otherwise(share[0])).collect()
    marks.unpersist()
    drawn = docs.sparkSession.createDataFrame([tuple(r) for r in drawn], "hash long, toxic int")  # about ``limit`` rows
    return rows.select("text", "hash").join(F.broadcast(drawn), "hash").select("text", "toxic").distinct(), sizes


def fit(docs: DataFrame, labels: DataFrame | None = None, text: str = "text", label: str = "toxic", id_col: str = "doc_id",
        sample_rows: int = 6000, lexicon_size: int = 400) -> ToxicityModel:
    """Learn from rows with a text and a label of 0 or 1; rows with NULLs are left out.

    The labels are a column of ``docs``, or of ``labels``, which shares its ids. ``sample_rows`` bounds the training
    sample, a third of which at most is toxic; copies of a text with the same label count once. The labels serve to draw
    the lexicons and to calibrate the voters. Without a toxic row only the neutral starting model is returned.
    """
    sample, sizes = _drawn(docs, labels, text, label, id_col, sample_rows)
    if not sizes.get(1) or not sizes.get(0):
        return ToxicityModel()
    sample = sample.persist()
    kept = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    clean, toxic = kept.get(0, 0), kept.get(1, 0)
    if not clean or not toxic:
        sample.unpersist()
        return ToxicityModel()
    lexicon = _lexicon(sample, (clean, toxic), lexicon_size)
    names = list(lexicon)
    place = {f: i for i, f in enumerate(names)}
    # The lexicons: whole words, beginnings and shared beginnings, each dealt out to several voters by strength, so that
    # a text with two signs usually gets two votes.
    kinds = [f"{'words' if f.endswith(' ') else 'shared beginnings' if f.endswith('+') else 'beginnings'} {i % LEXICONS + 1}"
             for i, f in enumerate(names)]
    lexicons = sorted(set(kinds))

    def vote(batch: pa.RecordBatch) -> dict:
        votes, features = [], []
        for text in batch["text"].to_pylist():
            found, patterns = read(text)
            hits = [place[f] for f in found & place.keys()]
            own = {kinds[i] for i in hits}
            votes.append([k in own for k in lexicons] + patterns)
            x = np.zeros(len(names) + len(patterns))
            x[hits] = 1
            x[len(names):] = patterns
            features.append(x)
        return {"votes": pa.array(votes, pa.list_(pa.bool_())), "x": pa.array(features, pa.list_(pa.float64())), "toxic": batch["toxic"]}

    voted = map_slices(sample, vote, "votes array<boolean>, x array<double>, toxic int").coalesce(4).persist()
    patterns = voted.groupBy("votes").agg(F.count("*").alias("count"), F.sum("toxic").alias("toxic")).orderBy("votes").collect()  # at most one for each combination of votes
    votes = np.array([r["votes"] for r in patterns], dtype=float)
    posterior, on_toxic, on_clean, weight = label_model(votes, *(
        np.array([r[c] for r in patterns]) for c in ("count", "toxic")))
    labels = sample.sparkSession.createDataFrame(
        [(r["votes"], float(y), float(w)) for r, p in zip(patterns, posterior, strict=True)
         for y, w in ((1, p), (0, 1 - p))
         if w > 1e-4], "votes array<boolean>, label double, weight double")
    fitted = LogisticRegression(weightCol="weight", maxIter=40, regParam=1e-3, standardization=False).fit(
        voted.join(F.broadcast(labels), "votes").select(array_to_vector("x").alias("features"), "label", "weight"))
    voted.unpersist()
    sample.unpersist()
    # The sample holds more toxic texts than the table; the intercept is moved back to the table's odds.
    moved = math.log(sizes[1] / sizes[0]) - math.log(toxic / clean)
    weights = dict(zip([*names, *(f"/{p}" for p in PATTERNS)], map(float, fitted.coefficients.toArray()), strict=True))
    return ToxicityModel(weights, float(fitted.intercept) + moved, {
        v: (float(a), float(b), float(c)) for v, a, b, c in zip([*lexicons, *PATTERNS], on_toxic, on_clean, weight, strict=True)})


def probability(text: str | None, model: ToxicityModel) -> float:
    """The classifier's score of one text."""
    found, patterns = read(text or "")
    z = model.intercept + sum(model.weights[f] for f in found & model.weights.keys())
    z += sum(model.weights.get(f"/{p}", 0.0) for p, hit in zip(PATTERNS, patterns, strict=True) if hit)
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def score(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3, text: str = "text",
          id_col: str = "doc_id") -> DataFrame:
    """(id, score, predicted) for every row; a NULL or empty text gets the score of a text without any sign."""
    def work(batch: pa.RecordBatch) -> dict:
        p = np.array([probability(t, model) for t in batch["text"].to_pylist()], dtype=float)
        return {id_col: batch["id"], "score": pa.array(p), "predicted": pa.array((p >= threshold).astype(np.int32))}

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    return map_slices(rows, work, f"`{id_col}` {kind}, score double, predicted int")


def remove_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3, text: str = "text") -> DataFrame:
    """``docs`` without the rows whose text scores at or above the threshold; all columns as they are."""
    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([probability(t, model) < threshold for t in texts], dtype=bool)

    return docs.filter(clean(F.col(text)))
