"""Finding passages of benchmark items in documents, copied exactly or with small edits.

By the q-gram lemma, a passage within e edits of an item of m characters shares at least m + 1 - q - q * e character
q-grams with it, and they lie on neighbouring diagonals (place in the text minus place in the item). So shared q-grams
are counted in overlapping bands of diagonals; a band that reaches the bound is a region to verify by an alignment
that stays within the band.

Texts and items are compared in lower case with single blanks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.batches import map_slices

GRAM = 12
#: Characters of benchmark items that are searched for in one pass over the documents; more items take more passes.
PASS_CHARS = 4_000_000
#: Size of the table that tells most q-grams of a text apart from all those of the items.
FILTER_BITS = 22
FACTORS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93)]


def plain(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def gram_codes(chars: np.ndarray) -> np.ndarray:
    """A 64-bit code of the q-gram that starts at each place, put together from codes of 4 and 8 characters."""
    if len(chars) < GRAM:
        return np.zeros(0, np.uint64)
    code = chars.astype(np.uint64) + FACTORS[0]
    pairs = code[:-1] * FACTORS[0] + code[1:]
    fours = pairs[:-2] * FACTORS[1] + pairs[2:]
    eights = fours[:-4] * FACTORS[2] + fours[4:]
    code = (eights[:-4] * FACTORS[3] + fours[8:]) * FACTORS[0]
    code ^= code >> np.uint64(32)
    return code * FACTORS[1]


def edit_budget(length: int, share: float) -> int:
    """Edits allowed for an item: the given share of its length, or fewer where the lemma's bound would be empty."""
    return max(0, min(int(length * share), (length - GRAM) // GRAM))


def aligned_edits(item: np.ndarray, text: np.ndarray, budget: int) -> tuple[int, int]:
    """(edits, end) of the best alignment of the whole item with a part of the text, within the diagonals of the text.

    ``text`` starts ``budget`` characters before the first diagonal of the band. Each row of the table holds one
    character of the item, each column one diagonal.
    """
    width = max(1, len(text) - len(item) + budget + 1)
    padded = np.append(text, np.zeros(len(item) + width, np.uint32))
    steps, cost = np.arange(width), np.zeros(width, np.int64)
    for i, char in enumerate(item):
        matched = cost + (padded[i:i + width] != char)
        matched[:-1] = np.minimum(matched[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(matched - steps) + steps
    best = int(cost.argmin())
    return int(cost[best]), best + len(item)


class BenchmarkIndex:
    """The q-grams of benchmark items, for a search of many texts at once."""

    def __init__(self, items: list[tuple[int, str]], share: float) -> None:
        texts = [(i, plain(t)) for i, t in items]
        self.ids, self.texts = [i for i, t in texts if len(t) >= GRAM], [t for _, t in texts if len(t) >= GRAM]
        chars = [characters(t) for t in self.texts]
        self.length = np.array([len(c) for c in chars], np.int64)
        self.budget = np.array([edit_budget(n, share) for n in self.length], np.int64)
        self.bound = self.length + 1 - GRAM - GRAM * self.budget
        codes = [gram_codes(c) for c in chars]
        code = np.concatenate([np.zeros(0, np.uint64), *codes])
        order = np.argsort(code, kind="stable")
        self.code = code[order]
        self.item = np.repeat(np.arange(len(codes)), [len(c) for c in codes])[order]
        self.place = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(c)) for c in codes)])[order].astype(np.int64)
        self.seen = np.zeros(1 << FILTER_BITS, bool)
        self.seen[self.code >> np.uint64(64 - FILTER_BITS)] = True

    def regions(self, chars: np.ndarray) -> list[tuple[int, int, int]]:
        """(item, first diagonal, last diagonal) of the bands that hold enough shared q-grams."""
        codes = gram_codes(chars)
        near = np.flatnonzero(self.seen[codes >> np.uint64(64 - FILTER_BITS)])
        low, high = (np.searchsorted(self.code, codes[near], side) for side in ("left", "right"))
        hits = high - low
        if not hits.sum():
            return []
        at = np.repeat(low - np.cumsum(hits) + hits, hits) + np.arange(hits.sum())
        item, place = self.item[at], np.repeat(near, hits)
        diagonal = place - self.place[at] + int(self.length.max())
        # Bands are twice as wide as the budget and start every half width, so that one holds any whole passage.
        step = self.budget[item] + 1
        found = []
        for shift in (0, 1):
            band = (diagonal + shift * step) // (2 * step)
            # A place of the text counts once for each band, however often the item repeats the q-gram.
            order = np.lexsort((place, band, item))
            key = np.stack([item, band, place])[:, order]
            key = key[:, np.append(True, (key[:, 1:] != key[:, :-1]).any(axis=0))]
            new = np.append(True, (key[:2, 1:] != key[:2, :-1]).any(axis=0))
            starts = np.flatnonzero(new)
            held = np.diff(np.append(starts, key.shape[1]))
            for i, b in key[:2, starts[held >= self.bound[key[0, starts]]]].T:
                first = int(b * 2 * (self.budget[i] + 1) - shift * (self.budget[i] + 1) - self.length.max())
                found.append((int(i), first, first + 2 * int(self.budget[i]) + 1))
        return found

    def search(self, texts: list[str | None]) -> list[tuple[int, int, int, int]]:
        """(text, item id, edits, end of the passage in the plain text): the best passage of each item in each text."""
        if not self.ids:
            return []
        # The texts are searched as one, far enough apart that no passage reaches from one into the next.
        own, gap = [plain(t) for t in texts], "\n" * (int(self.budget.max()) + GRAM)
        starts = np.cumsum([0, *(len(t) + len(gap) for t in own)])
        joined = gap.join(own) + gap
        chars = characters(joined)
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for i, first, last in self.regions(chars):
            budget, start = int(self.budget[i]), max(0, first - int(self.budget[i]))
            end = max(start, last + int(self.length[i]) + budget)
            exact = joined.find(self.texts[i], start, end)
            if exact >= 0:
                edits, end = 0, exact + int(self.length[i])
            else:
                edits, end = aligned_edits(characters(self.texts[i]), chars[start:end], budget)
                end += start
            if edits <= budget:
                text = int(np.searchsorted(starts, end - 1, "right")) - 1
                hit = edits, end - int(starts[text])
                best[text, i] = min(best.get((text, i), hit), hit)
        return [(text, self.ids[i], *hit) for (text, i), hit in sorted(best.items())]


def contaminated(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.07, text: str = "text",
                 id_col: str = "doc_id", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """(id, text_hash, item_id, edits, passage_end) for each benchmark item found in each document.

    ``edit_share`` is the number of edits allowed for each character of an item. Items shorter than a q-gram are no
    evidence and are left out, as are NULL texts. Items are sent to the executors in passes of bounded size.
    """
    items = benchmark.select(F.col(item_id).cast("long").alias("item"), F.col(item_text).alias("text")).filter(
        "text IS NOT NULL")
    total = items.agg(F.sum(F.length("text")).alias("n")).first()["n"] or 0
    passes = -(-total // PASS_CHARS) or 1
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("hash"), F.col(text).alias("text"))

    def one_pass(index: BenchmarkIndex) -> DataFrame:
        def work(batch: pa.RecordBatch) -> dict:
            found = index.search(batch["text"].to_pylist())
            rows, item, edits, end = (list(x) for x in zip(*found, strict=True)) if found else ([], [], [], [])
            own = batch.take(pa.array(rows, pa.int64()))
            return {id_col: own["id"], "text_hash": own["hash"], "item_id": pa.array(item, pa.int64()),
                    "edits": pa.array(edits, pa.int32()), "passage_end": pa.array(end, pa.int32())}

        return map_slices(rows, work, f"`{id_col}` {kind}, text_hash long, item_id long, edits int, passage_end int")

    found = None
    for k in range(passes):
        part = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k).orderBy("item", "text").collect()
        more = one_pass(BenchmarkIndex([(r["item"], r["text"]) for r in part], edit_share))
        found = more if found is None else found.union(more)
    return found


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.07, text: str = "text",
                        id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the documents that hold a passage of the benchmark; all columns as they are."""
    found = contaminated(docs, benchmark, edit_share, text, id_col).select(
        F.col(id_col).alias("found_id"), F.col("text_hash").alias("found_text")).distinct()
    return docs.join(found, docs[id_col].eqNullSafe(found["found_id"]) & (F.xxhash64(docs[text]) == found["found_text"]),
                     "left_anti")
