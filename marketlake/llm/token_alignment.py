"""Alignment of the tokens of two tokenizers, and how often their tokens stand for the same text.

The tokens of both tokenizers end at byte offsets of a text. Offsets where both end are shared cuts. They are found by
divide and conquer: bisect for a cut near the middle, then go on with both halves. An interval without a cut is one
group, and its tokens are linked. No token of either vocabulary crosses the blank before a word, so words are aligned
separately, and each distinct word of a pack of documents once at most. All new words of a pack are halved together.

Links are counted over the whole collection: a pair of token ids counts the documents that hold it linked. A pack sends
its distinct pairs, and gets their counts back.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, compress, count, islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlake.llm.batches import stored
from marketlake.llm.pieces import MARK, read_model
from marketlake.llm.token_counts import byte_symbols

#: A blank after a word, with more text behind it. The pattern begins with the blank, which is what is searched for fastest.
WORD_BREAK = re.compile(r" (?<=\S )(?=.)", re.DOTALL)
PACK_ROWS = 400
#: Distinct words of a pack that are encoded and aligned at once, which bounds the memory that their tokens take.
WORDS_AT_ONCE = 5000
#: Aligned words that a task keeps for its next packs. Beyond that, it forgets those that came in one pack only.
KNOWN_WORDS = 200_000
#: Links of a group from which on its distinct ids are paired instead of its tokens.
LARGE_GROUP = 4096
STATISTICS = ["n_a", "n_b", "n_groups", "n_links"]


def shared_cuts(a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of tokens of both sides before each shared cut.

    ``a`` and ``b`` are the end offsets of the tokens, and the known cuts part them into intervals to begin with. Each
    round bisects all intervals: from the middle outwards, until a token's end is found on the other side too.
    """
    found = [(a_cuts, b_cuts)]
    a0, a1, b0, b1 = a_cuts[:-1], a_cuts[1:], b_cuts[:-1], b_cuts[1:]
    while True:
        divisible = (a1 - a0 > 1) & (b1 - b0 > 1)
        a0, a1, b0, b1 = (x[divisible] for x in (a0, a1, b0, b1))
        if not len(a0):
            return tuple(np.sort(np.concatenate(x)) for x in zip(*found, strict=True))
        middle, cut, other = (a0 + a1) // 2, np.zeros_like(a0), np.zeros_like(a0)
        waiting, step = np.arange(len(a0)), 0
        while len(waiting):
            for way in (-step, step):
                i = middle[waiting] + way
                own = (i > a0[waiting]) & (i < a1[waiting]) & (cut[waiting] == 0)
                i, at = i[own], waiting[own]
                j = np.searchsorted(b, a[i - 1])
                same = b[j] == a[i - 1]
                cut[at[same]], other[at[same]] = i[same], j[same] + 1
            step += 1
            waiting = waiting[(cut[waiting] == 0) & (step < a1[waiting] - a0[waiting])]
        halved = cut > 0  # an interval without a cut is a group
        a0, a1, b0, b1, cut, other = (x[halved] for x in (a0, a1, b0, b1, cut, other))
        found.append((cut, other))
        a0, a1, b0, b1 = (np.concatenate(x) for x in ((a0, cut), (cut, a1), (b0, other), (other, b1)))


def linked(a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(group, pair, times) of the links between all tokens of each group; a pair holds both ids in one number."""
    a_size, b_size = np.diff(a_cuts), np.diff(b_cuts)
    large = a_size * b_size > LARGE_GROUP
    group = np.repeat(np.arange(len(a_size)), a_size)
    copies = np.where(large, 0, b_size)[group]
    group = np.repeat(group, copies)
    place = np.arange(len(group)) - np.repeat(np.cumsum(copies) - copies, copies)
    parts = [(group, np.repeat(a, copies) << 32 | b[b_cuts[group] + place], np.ones(len(group), np.int64))]
    for g in np.flatnonzero(large):
        (x, n), (y, m) = (np.unique(ids[cuts[g]:cuts[g + 1]], return_counts=True) for ids, cuts in ((a, a_cuts), (b, b_cuts)))
        parts.append((np.full(len(x) * len(y), g), (x[:, None] << 32 | y).ravel(), (n[:, None] * m).ravel()))
    group, pair, times = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(group, kind="stable") if large.any() else slice(None)
    return group[order], pair[order], times[order]


def spans(ends: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all items of the chosen runs, one run after the other, and the runs' sizes; run i is ends[i]:ends[i + 1]."""
    sizes = ends[chosen + 1] - ends[chosen]
    return np.repeat(ends[chosen] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum()), sizes


class Side:
    """One vocabulary: the bytes of its tokens, and their ids as text after each separator."""

    def __init__(self, content: list[bytes], separators: str) -> None:
        self.content, self.size = content, np.array([len(c) for c in content])
        self.shown = [f"{s}{i}" for s in separators for i in range(len(content))]

    def fits(self, ids: np.ndarray, counts: np.ndarray, words: list[bytes]) -> np.ndarray:
        """Whether the tokens of each word give its bytes."""
        ends, at = np.cumsum(counts), np.array([len(w) for w in words], np.int64)
        total = np.append(0, np.cumsum(self.size[ids]))
        fine = total[ends] - total[ends - counts] == at
        same = np.repeat(fine, counts)
        made = np.frombuffer(b"".join(map(self.content.__getitem__, ids[same].tolist())), np.uint8)
        given = np.frombuffer(b"".join(words if fine.all() else compress(words, fine.tolist())), np.uint8)
        fine[np.repeat(np.flatnonzero(fine), at[fine])[made != given]] = False
        return fine


class Aligner:
    """Aligns texts; created once for each worker and pair of vocabularies."""

    _loaded: dict[tuple[str, str], Aligner] = {}

    def __init__(self, byte_vocabulary: bytes, piece_model: bytes) -> None:
        spec = json.loads(byte_vocabulary)
        if spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("the first vocabulary must be byte-level, without normalisation")
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks keep all cores busy already
        self.first = Tokenizer.from_str(byte_vocabulary.decode())
        self.first.encode_special_tokens = True
        value, content = {c: i for i, c in enumerate(byte_symbols())}, [b""] * self.first.get_vocab_size()
        for name, i in spec["model"]["vocab"].items():
            content[i] = bytes(value[c] for c in name) if set(name) <= value.keys() else b""
        self.a = Side(content, ";,")
        self.second = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        if any(re.search(f"[^{MARK}]{MARK}", n) for n in names):
            raise ValueError("the second vocabulary must not join words")
        self.b = Side([bytes([int(n[3:-1], 16)]) if self.second.is_byte(i) else n.replace(MARK, " ").encode()
                       for i, n in enumerate(names)], "|,")
        self.shown = self.a.shown + self.b.shown
        self.width = np.array([len(s) for s in self.shown])

    @classmethod
    def of(cls, a: tuple[str, bytes], b: tuple[str, bytes]) -> Aligner:
        if (a[0], b[0]) not in cls._loaded:
            cls._loaded[a[0], b[0]] = cls(a[1], b[1])
        return cls._loaded[a[0], b[0]]

    def align_words(self, words: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """For distinct words: numbers of tokens, groups and links, and whether the bytes differ; the groups as text; where
        the links of each word begin and end, their pairs and how often each is linked."""
        spaced = [f" {w}" for w in words]
        encoded = [e.ids for e in self.first.encode_batch_fast(spaced, add_special_tokens=False)]
        sides = [(np.fromiter(chain.from_iterable(ids), np.int64), np.fromiter(map(len, ids), np.int64, len(ids)))
                 for ids in (encoded, self.second.encode(words, num_threads=1))]
        raw = [w.encode("utf-8", "surrogatepass") for w in spaced]
        fine = self.a.fits(*sides[0], raw) & self.b.fits(*sides[1], raw)
        (a, n_a), (b, n_b) = ((ids[np.repeat(fine, n)], n * fine) for ids, n in sides)
        bounds = [np.append(0, np.cumsum(n[fine])) for n in (n_a, n_b)]
        a_cuts, b_cuts = shared_cuts(np.cumsum(self.a.size[a]), np.cumsum(self.b.size[b]), *bounds)
        n_groups = np.zeros(len(words), np.int64)
        n_groups[fine] = np.diff(np.searchsorted(a_cuts, bounds[0]))
        word = np.repeat(np.arange(len(words)), n_groups)
        group, pair, times = linked(a, b, a_cuts, b_cuts)
        ends = np.append(0, np.cumsum(np.bincount(word[group], minlength=len(words))))
        n_links = np.bincount(word, np.diff(a_cuts) * np.diff(b_cuts), len(words)).astype(np.int64)
        # All ids in their order in the text of the groups: those of a group's first side, then those of its second.
        shown = np.empty(len(a) + len(b), np.int64)
        for side, ids, cuts, others, start in ((self.a, a, a_cuts, b_cuts[:-1], 0), (self.b, b, b_cuts, a_cuts[1:], len(self.a.shown))):
            own = np.full(len(ids), start + len(side.content))
            own[cuts[:-1]] = start
            shown[np.arange(len(ids)) + np.repeat(others, np.diff(cuts))] = ids + own
        text = "".join(map(self.shown.__getitem__, shown.tolist()))
        cuts = np.append(0, np.cumsum(self.width[shown]))[np.append(0, np.cumsum(n_a + n_b))].tolist()
        written = [text[i:j] for i, j in zip(cuts, cuts[1:], strict=False)]
        return np.stack([n_a, n_b, n_groups, n_links, ~fine], axis=1), written, ends, pair, times

    def align(self, texts: list[str | None], known: KnownWords | None = None) -> dict:
        """The columns of a pack: statistics of each text, and its links as numbers of the pack's distinct pairs.

        Words that are ``known`` from earlier packs are not aligned again.
        """
        known = known or KnownWords(self)
        own = known.numbered(texts)
        statistics, written, ends, pairs, linked_times = known.aligned
        text = np.repeat(np.arange(len(texts)), [len(w) for w in own])
        used, times = np.unique(text * len(written) + np.fromiter(chain.from_iterable(own), np.int64, len(text)), return_counts=True)
        text, word = np.divmod(used, len(written) or 1)
        sums = np.zeros((len(texts), 5), np.int64)
        np.add.at(sums, text, statistics[word] * times[:, None])
        fine = sums[:, 4] == 0
        text, word, times = (x[fine[text]] for x in (text, word, times))
        # All links of all words, then each pair of a text once.
        at, sizes = spans(ends, word)
        pairs, pair = np.unique(pairs[at], return_inverse=True)
        held, first = np.unique(np.repeat(text, sizes) * len(pairs) + pair, return_inverse=True)
        times = np.bincount(first, np.repeat(times, sizes) * linked_times[at], len(held)).astype(np.int64)
        text, pair = np.divmod(held, len(pairs) or 1)
        groups = ["".join(map(written.__getitem__, w))[1:] if ok else "" for w, ok in zip(own, fine, strict=True)]
        return {"statistics": sums[:, :4] * fine[:, None], "groups": groups, "pairs": pairs,
                "holders": np.bincount(pair, minlength=len(pairs)), "sizes": np.bincount(text, minlength=len(texts)),
                "pair": pair, "times": times}


class KnownWords:
    """Words that an aligner has aligned, by number. Most words of a text are frequent ones, aligned once for many packs."""

    def __init__(self, aligner: Aligner) -> None:
        self.aligner, self.aligned = aligner, None
        self.number: defaultdict[str, int] = defaultdict(count().__next__)
        self.again = np.zeros(0, bool)  # whether a word came in a later pack too

    def numbered(self, texts: list[str | None]) -> list[list[int]]:
        """The words of each text as numbers; ``aligned`` then has what the aligner tells of each of them."""
        if len(self.number) > KNOWN_WORDS:
            self.keep(np.flatnonzero(self.again)[:KNOWN_WORDS // 2])
        before = len(self.number)
        own = [[*map(self.number.__getitem__, WORD_BREAK.split(t))] if t else [] for t in texts]
        new = [*islice(self.number, before, None)]
        parts = [self.aligned] if self.aligned else []
        parts += [self.aligner.align_words(new[i:i + WORDS_AT_ONCE]) for i in range(0, len(new) if parts else max(len(new), 1), WORDS_AT_ONCE)]
        statistics, pairs, times = (np.concatenate([p[i] for p in parts]) for i in (0, 3, 4))
        ends = np.append(0, np.cumsum(np.concatenate([np.diff(p[2]) for p in parts])))
        written = parts[0][1]
        written.extend(chain.from_iterable(p[1] for p in parts[1:]))
        self.aligned = statistics, written, ends, pairs, times
        met = np.fromiter(chain.from_iterable(own), np.int64)
        self.again = np.append(self.again, np.zeros(len(new), bool))
        self.again[met[met < before]] = True
        return own

    def keep(self, kept: np.ndarray) -> None:
        """Forget all words but those with the numbers ``kept``, which get new numbers."""
        statistics, written, ends, pairs, times = self.aligned
        words, (at, sizes) = [*self.number], spans(ends, kept)
        self.number = defaultdict(count(len(kept)).__next__, {words[i]: n for n, i in enumerate(kept.tolist())})
        self.aligned = statistics[kept], [written[i] for i in kept.tolist()], np.append(0, np.cumsum(sizes)), pairs[at], times[at]
        self.again = np.zeros(len(kept), bool)


def align(docs: DataFrame, byte_vocabulary: str, piece_model: str, text: str = "text", id_col: str = "doc_id",
          digest: bool = True) -> DataFrame:
    """(id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) of every whole text.

    Texts are encoded with a blank before them, without special tokens; strings of special tokens are plain text.
    ``groups`` lists the groups as ``a1,a2|b1;a3|b2,b3`` with the ids of both vocabularies, or with ``digest`` the
    SHA-256 of that in hex. Links are all pairs of tokens of a group. A pair of ids counts the documents of the
    collection that hold it linked: ``count_sum`` adds this up over the links, and ``n_best`` counts the links whose
    count is the highest of their first id. Texts that are NULL or empty, or that one vocabulary cannot give back byte
    by byte, have zeros and no groups. Rows with equal ids are documents of their own; other columns are left out.
    """
    a, b = (read_model(docs.sparkSession, path) for path in (byte_vocabulary, piece_model))
    kind = docs.schema[id_col].dataType.simpleString()

    def packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, aligner = TaskContext.get().partitionId() << 32, Aligner.of(a, b)
        known = KnownWords(aligner)
        for batch in batches:
            for start in range(0, batch.num_rows, PACK_ROWS):
                rows = batch.slice(start, PACK_ROWS)
                own = aligner.align(rows["text"].to_pylist(), known)
                written = [hashlib.sha256(g.encode()).hexdigest() if g and digest else g for g in own["groups"]]
                yield pa.RecordBatch.from_pydict({
                    "pack": [number], "ids": pa.array([rows["id"].to_pylist()], pa.list_(rows["id"].type)), "groups": [written],
                    **{n: [own["statistics"][:, i]] for i, n in enumerate(STATISTICS)}, "pairs": [own["pairs"]],
                    "holders": [own["holders"]], "links": [b"".join(own[c].astype(np.int32).tobytes() for c in ("sizes", "pair"))],
                    "times": [own["times"].tobytes()]})
                number += 1

    aligned = stored(docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).mapInArrow(
        packs, f"pack long, ids array<{kind}>, groups array<string>, {', '.join(n + ' array<long>' for n in STATISTICS)}, "
               "pairs array<long>, holders array<long>, links binary, times binary"), "token-alignment")
    counts = aligned.select(F.explode(F.arrays_zip("pairs", "holders")).alias("p")).groupBy(F.col("p.pairs").alias("pair")).agg(
        F.sum("p.holders").alias("documents"))
    # A token has at most as many partners as the other vocabulary has ids.
    best = F.max("documents").over(Window.partitionBy(F.shiftright("pair", 32)))
    counts = counts.withColumn("best", F.col("documents") == best)
    weighed = aligned.select("pack", F.explode("pairs").alias("pair")).join(counts, "pair")
    weighed = weighed.toDF(*weighed.columns)

    def weigh(key: tuple, packs: pa.Table, pairs: pa.Table) -> pa.Table:
        own, order = packs.to_pylist()[0], np.argsort(pairs["pair"].to_numpy())  # the pack numbers its pairs in order
        count, best = (pairs[c].to_numpy()[order].astype(np.int64) for c in ("documents", "best"))
        sizes, pair = np.split(np.frombuffer(own["links"], np.int32), [len(own["ids"])])
        times, ends = np.frombuffer(own["times"], np.int64), np.append(0, np.cumsum(sizes, dtype=np.int64))
        sums = [np.append(0, np.cumsum(times * x[pair])) for x in (best, count)]
        n_best, count_sum = (x[ends[1:]] - x[ends[:-1]] for x in sums)
        return pa.table({"id": packs["ids"].combine_chunks().flatten(), **{n: pa.array(own[n], pa.int64()) for n in STATISTICS},
                         "n_best": n_best, "count_sum": count_sum, "groups": pa.array(own["groups"], pa.string())})

    return aligned.drop("pairs", "holders").groupBy("pack").cogroup(weighed.groupBy("pack")).applyInArrow(
        weigh, f"id {kind}, {', '.join(n + ' long' for n in [*STATISTICS, 'n_best', 'count_sum'])}, groups string",
    ).withColumnRenamed("id", id_col)
