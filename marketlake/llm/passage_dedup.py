"""Removal of repeated passages: every exact repeat of at least 20 words, wherever it stands.

1. Blocks of 10 words that do not overlap are the references of a text. A passage of 20 words holds a whole block of
   each place where it stands.
2. Every run of 10 words of every text is probed against the index of reference blocks. A block that is found at
   another place too is an anchor, at each of its places.
3. Anchors are extended: the passages of 20 words around an anchor are compared with those around all other anchors.
   Passages that also stand earlier join up to the longest exact repeats, and their words are removed.

Documents are dealt into slices, and the keys of blocks and passages into ranges. A slice sends each range its distinct
keys, packed, and gets back one bit for each. So a passage that a third of the documents share is one key of each
slice. The sizes of slices and ranges grow with the square root of the text, so that neither outgrows a task.
"""

from __future__ import annotations

import math
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSAGE_WORDS = 20
#: A passage of twice this length holds a whole block, wherever the blocks begin.
BLOCK_WORDS = PASSAGE_WORDS // 2
#: Keys that a slice sends to a range, on average.
KEYS_PER_PART = 128
BYTES_PER_WORD = 6
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BYTE_NUMBERS = np.random.default_rng(20).integers(1, 2**63, 256).astype(np.uint64)
PARTS = "range int, slice int, keys binary, notes binary"
ANSWERS = "step int, range int, slice int, bits binary"
NO_ID = np.iinfo(np.int64).max


def spread(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly over all values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_numbers(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit number for each word of a text in bytes, which depends on the word alone, and where the words begin."""
    inside = np.flatnonzero(~BLANK[text])
    if not len(inside):
        return np.zeros(0, np.uint64), inside
    first = np.flatnonzero(np.append(True, np.diff(inside) > 1))
    place = np.arange(len(inside)) - np.repeat(first, np.diff(np.append(first, len(inside))))
    powers = np.cumprod(np.full(place.max() + 1, MULTIPLIER))
    return spread(np.add.reduceat(BYTE_NUMBERS[text[inside]] * powers[place], first)), inside[first]


class Slice:
    """The texts of one slice in the order of their ids, with the keys of all runs of words."""

    def __init__(self, rows: pa.Table, ranges: int) -> None:
        rows = rows.sort_by([("id", "ascending"), ("text", "ascending")])  # NULL ids come last
        self.ids, self.ranges = rows["id"], ranges
        self.texts = [(t or "").encode("utf-8", "surrogatepass") for t in rows["text"].to_pylist()]
        ends = np.cumsum([len(t) + 1 for t in self.texts])
        self.words, starts = word_numbers(np.frombuffer(b"\n".join(self.texts), np.uint8))
        self.text_of = np.searchsorted(ends, starts, "right")
        self.counts = np.bincount(self.text_of, minlength=len(self.texts))
        self.place = np.arange(len(self.words)) - np.repeat(np.cumsum(self.counts) - self.counts, self.counts)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Where runs of so many words of one text begin, and their keys."""
        count = max(len(self.words) - length + 1, 0)
        at = np.flatnonzero(self.text_of[:count] == self.text_of[length - 1:])
        keys = np.zeros(count, np.uint64)
        for i in range(length):
            keys = keys * MULTIPLIER + self.words[i:count + i]
        return at, spread(keys[at])

    def range_of(self, keys: np.ndarray) -> np.ndarray:
        return ((keys >> np.uint64(32)) * np.uint64(self.ranges) >> np.uint64(32)).astype(np.int64)

    def parts(self, number: int, keys: np.ndarray, sent: np.ndarray, notes: np.ndarray) -> pa.Table:
        """What goes to each range: ``sent`` and ``notes`` of the sorted ``keys``."""
        own, first = np.unique(self.range_of(keys), return_index=True)
        cuts = [*zip(first, np.append(first[1:], len(keys)), strict=True)]
        return pa.table({
            "range": pa.array(own, pa.int32()), "slice": pa.array(np.full(len(own), number), pa.int32()),
            "keys": pa.array([sent[a:b].tobytes() for a, b in cuts], pa.binary()),
            "notes": pa.array([notes[a:b].tobytes() for a, b in cuts], pa.binary())})

    def answered(self, answers: pa.Table, step: int, keys: np.ndarray) -> np.ndarray:
        """The bit of each of the sorted ``keys``, from the answers of all ranges."""
        bits = {r["range"]: r["bits"] for r in answers.to_pylist() if r["step"] == step}
        own, sizes = np.unique(self.range_of(keys), return_counts=True)
        return np.concatenate([np.zeros(0, bool), *(np.unpackbits(np.frombuffer(bits[r], np.uint8), count=n).astype(bool)
                                                    for r, n in zip(own.tolist(), sizes.tolist(), strict=True))])

    def blocks(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where runs of a block's length begin, their distinct keys, and the key of each."""
        at, keys = self.runs(BLOCK_WORDS)
        return at, *np.unique(keys, return_inverse=True)

    def passages(self, answers: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Where passages around anchors begin, their distinct keys, the first place of each, and the key of each."""
        at, keys, own = self.blocks()
        anchors = np.zeros(len(self.words) + 1, np.int64)
        anchors[at + 1] = self.answered(answers, 0, keys)[own]
        anchors = np.cumsum(anchors)
        at, keys = self.runs(PASSAGE_WORDS)
        near = anchors[at + PASSAGE_WORDS - BLOCK_WORDS + 1] > anchors[at]
        return at[near], *np.unique(keys[near], return_index=True, return_inverse=True)


def answer(parts: pa.Table, step: int, found: np.ndarray, sizes: np.ndarray) -> pa.Table:
    """One bit for each key, sent back to the slices."""
    bits = [np.packbits(x).tobytes() for x in np.split(found, np.cumsum(sizes)[:-1])]
    return pa.table({"step": pa.array(np.full(len(bits), step), pa.int32()), "range": parts["range"], "slice": parts["slice"],
                     "bits": pa.array(bits, pa.binary())})


def probe(parts: pa.Table) -> pa.Table:
    """Which runs of words are reference blocks, and stand at more than one place."""
    keys = [np.frombuffer(k, np.uint32) for k in parts["keys"].to_pylist()]
    notes = np.concatenate([np.frombuffer(n, np.uint8) for n in parts["notes"].to_pylist()])
    sizes, probes = np.array([len(k) for k in keys]), np.concatenate(keys)
    index = np.unique(probes[notes & 1 > 0])
    if not len(index):
        return answer(parts, 0, np.zeros(len(probes), bool), sizes)
    at = np.minimum(np.searchsorted(index, probes), len(index) - 1)
    found = index[at] == probes
    places = np.bincount(at[found], 1 + (notes[found] >> 1), minlength=len(index))
    return answer(parts, 0, found & (places[at] > 1), sizes)


def earliest(parts: pa.Table) -> pa.Table:
    """Which passages have their first place of all in the slice that sent them."""
    keys = [np.frombuffer(k, np.uint64) for k in parts["keys"].to_pylist()]
    ids = np.concatenate([np.frombuffer(n, np.int64) for n in parts["notes"].to_pylist()])
    sizes, keys = np.array([len(k) for k in keys]), np.concatenate(keys)
    order = np.lexsort((np.repeat(parts["slice"].to_numpy(), sizes), ids, keys))
    found = np.zeros(len(keys), bool)
    found[order] = np.append(True, keys[order][1:] != keys[order][:-1])
    return answer(parts, 1, found, sizes)


def remove_repeated_passages(docs: DataFrame, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """(id, n_words, n_removed, text): each text without the words of passages that stand earlier too.

    Words are runs of characters other than ASCII white space; those that are left are joined by one space. Earlier
    means in a text with a smaller id, or before in the same text. All passages of 20 words are judged on the input, so
    the first place of a passage stays whole. Ids are whole numbers; rows that share an id are ordered by their texts,
    and a NULL id counts as the largest. A NULL text has no words. Other columns are left out.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, round(math.sqrt(size / BYTES_PER_WORD / KEYS_PER_PART)))
    rows = rows.select(F.pmod(F.xxhash64(F.coalesce(F.col("id").cast("string"), "text")), F.lit(count)).cast("int").alias("slice"), "*")

    def blocks(key: tuple, rows: pa.Table) -> pa.Table:
        own = Slice(rows, count)
        at, keys, which = own.blocks()
        reference = np.bincount(which[own.place[at] % BLOCK_WORDS == 0], minlength=len(keys)) > 0
        notes = reference + 2 * (np.bincount(which, minlength=len(keys)) > 1)
        return own.parts(key[0].as_py(), keys, keys.astype(np.uint32), notes.astype(np.uint8))

    def passages(key: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        own = Slice(rows, count)
        at, keys, first, _ = own.passages(answers)
        ids = own.ids.fill_null(NO_ID).to_numpy()[own.text_of[at[first]]]
        return own.parts(key[0].as_py(), keys, keys, ids)

    def remove(key: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        own = Slice(rows, count)
        at, keys, first, which = own.passages(answers)
        new = np.zeros(len(at), bool)
        new[first] = own.answered(answers, 1, keys)
        ends = np.zeros(len(own.words) + 1, np.int64)
        np.add.at(ends, at[~new], 1)
        np.add.at(ends, at[~new] + PASSAGE_WORDS, -1)
        kept = np.cumsum(ends)[:-1] == 0
        left = np.bincount(own.text_of[kept], minlength=len(own.texts))
        flags = np.split(kept, np.cumsum(own.counts)[:-1])
        texts = [b" ".join(t.split() if n == m else compress(t.split(), keep.tolist())).decode("utf-8", "surrogatepass")
                 for t, keep, n, m in zip(own.texts, flags, own.counts, left, strict=True)]
        return pa.table({"id": own.ids, "n_words": pa.array(own.counts, pa.int64()),
                         "n_removed": pa.array(own.counts - left, pa.int64()), "text": pa.array(texts, pa.string())})

    slices = rows.groupBy("slice")
    anchors = slices.applyInArrow(blocks, PARTS).groupBy("range").applyInArrow(probe, ANSWERS)
    firsts = slices.cogroup(anchors.groupBy("slice")).applyInArrow(passages, PARTS).groupBy("range").applyInArrow(
        earliest, ANSWERS)
    result = slices.cogroup(anchors.union(firsts).groupBy("slice")).applyInArrow(
        remove, "id long, n_words long, n_removed long, text string")
    return result.withColumnRenamed("id", id_col)
