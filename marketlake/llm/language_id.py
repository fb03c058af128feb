"""Language identification in two steps: the language family first, then the language within the family.

Every decision is a set of one-versus-one linear support vector machines over hashed letter trigrams: between
families, then between the closely related languages of the family that won. Training uses a bounded sample of
labelled texts; prediction reads every whole text as one vectorised table lookup per trigram.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.batches import bounded_share, distinct_texts, map_slices, unit_hash

#: Families of common languages by ISO 639-1 code; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
}
UNDETERMINED = "und"
BUCKETS = 4096
LETTER = re.compile(r"[^\W\d_]")


def family_of(lang: str) -> str:
    return next((family for family, langs in FAMILIES.items() if lang in langs), lang)


@dataclass
class LanguageModel:
    """Families with their languages, and a (weights, intercept) pair for each decision between two of them."""
    members: dict[str, list[str]] = field(default_factory=dict)
    machines: dict[tuple[str, str], tuple[np.ndarray, float]] = field(default_factory=dict)


def trigram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte trigrams of the lower-case texts in one flat array, and the start of each text in it.

    Each text is framed by blanks, so that it has at least one trigram; the two trigrams that reach over the end
    of a text point to the extra bucket ``BUCKETS``, which has no weight.
    """
    framed = [b" %b " % text.lower().encode("utf-8", "replace") for text in texts]
    framed = [x if len(x) > 2 else b"   " for x in framed]
    ends = np.cumsum([len(x) for x in framed])
    flat = np.frombuffer(b"".join(framed) + b"  ", dtype=np.uint8).astype(np.uint32)
    code = flat[:-2] | flat[1:-1] << 8 | flat[2:] << 16
    buckets = (code * np.uint32(2654435761) >> np.uint32(20)).astype(np.int32)
    buckets[ends - 1] = buckets[ends - 2] = BUCKETS
    return buckets, np.concatenate(([0], ends[:-1]))


def trigram_shares(texts: list[str]) -> np.ndarray:
    """One row per text: the share of each bucket among its trigrams, scaled so that margins are near 1."""
    buckets, starts = trigram_buckets(texts)
    rows = np.array([np.bincount(x, minlength=BUCKETS + 1)[:BUCKETS] for x in np.split(buckets, starts[1:])], float)
    return 100 * rows / np.maximum(rows.sum(axis=1, keepdims=True), 1)


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", sample_rows: int = 2400) -> LanguageModel:
    """Learn from rows with a text and a language.

    ``sample_rows`` bounds the training sample: about as many texts of each language, drawn by a hash of the text. Copies
    of a text count once. Without usable rows the model is empty and every text is undetermined.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = distinct_texts(rows, "lang")
    each = max(1, sample_rows // max(1, len(counts)))
    share = F.coalesce(*[F.when(F.col("lang") == k, bounded_share(n, each)) for k, n in counts.items()], F.lit(1.0))

    def features(batch: pa.RecordBatch) -> dict:
        return {"lang": batch["lang"], "x": pa.array(list(trigram_shares(batch["text"].to_pylist())))}

    sample = map_slices(rows.filter(unit_hash(F.col("text")) < share).distinct(), features, "lang string, x array<double>")
    sample = sample.select("lang", array_to_vector("x").alias("features")).persist()
    langs = sorted(r["lang"] for r in sample.select("lang").distinct().collect())
    model = LanguageModel()
    for one in langs:
        model.members.setdefault(family_of(one), []).append(one)

    def machine(a: list[str], b: list[str]) -> tuple[np.ndarray, float]:
        pair = sample.filter(F.col("lang").isin(a + b)).withColumn("label", F.col("lang").isin(a).cast("double"))
        svm = LinearSVC(maxIter=25, regParam=1e-3, standardization=False).fit(pair)
        return np.append(svm.coefficients.toArray(), 0).astype(np.float32), float(svm.intercept)

    for a, b in combinations(sorted(model.members), 2):
        model.machines[a, b] = machine(model.members[a], model.members[b])
    for members in model.members.values():
        for a, b in combinations(members, 2):
            model.machines[a, b] = machine([a], [b])
    sample.unpersist()
    return model


def _winner(options: list[str], margins: dict[tuple[str, str], np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the option with most one-versus-one wins for each text, and its smallest margin."""
    wins = np.zeros((len(options), size))
    least = np.full((len(options), size), 20.0)
    for (i, a), (j, b) in combinations(enumerate(options), 2):
        margin = margins[a, b]
        # Bounded margins break ties between options with as many wins.
        wins[i] += (margin >= 0) + np.tanh(margin) / 100
        wins[j] += (margin < 0) - np.tanh(margin) / 100
        least[i], least[j] = np.minimum(least[i], margin), np.minimum(least[j], -margin)
    best = wins.argmax(axis=0)
    return best, least[best, np.arange(size)]


def predict(texts: list[str | None], model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """Language and confidence (0 to 1) of each text; a text that is NULL or has no letter is undetermined with 0."""
    langs, score = [UNDETERMINED] * len(texts), np.zeros(len(texts))
    known = [i for i, t in enumerate(texts) if t and LETTER.search(t)] if model.members else []
    if not known:
        return langs, score
    buckets, starts = trigram_buckets([texts[i] for i in known])
    n = np.maximum(np.diff(np.append(starts, len(buckets))) - 2, 1)
    margins = {pair: 100 * np.add.reduceat(w[buckets], starts, dtype=float) / n + b
               for pair, (w, b) in model.machines.items()}
    families = sorted(model.members)
    family, sure = _winner(families, margins, len(known))
    for f, name in enumerate(families):
        members = model.members[name]
        lang, within = _winner(members, margins, len(known))
        for k in np.flatnonzero(family == f):
            langs[known[k]] = members[lang[k]]
            score[known[k]] = 1 / (1 + np.exp(-2 * min(sure[k], within[k])))
    return langs, score


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """(id, lang_pred, score) for every row of ``docs``, from its whole text alone."""
    def work(batch: pa.RecordBatch) -> dict:
        langs, score = predict(batch["text"].to_pylist(), model)
        return {id_col: batch["id"], "lang_pred": pa.array(langs, pa.string()), "score": pa.array(score)}

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    return map_slices(rows, work, f"`{id_col}` {kind}, lang_pred string, score double")
