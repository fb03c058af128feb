"""Token counts of texts by a byte-pair vocabulary with word ends, without keeping the tokens.

Texts are cut into pre-tokens as the vocabulary's file says. The distinct pre-tokens of a batch are held as one ragged
array of symbols and merged in step: in each round, every pre-token merges the pair of lowest rank that it has, in all
places at once. The symbols that survive are its tokens.
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.batches import map_slices
from marketlake.llm.pieces import read_model

#: Counts of pre-tokens that a worker remembers between batches; beyond that it starts anew.
REMEMBERED = 1_500_000
NEVER = np.int32(2**31 - 1)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the others for the characters from 256 on, in order.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in shown else next(others)) for b in range(256)]


class TokenCounter:
    """Counts tokens of texts; created once for each worker and vocabulary file."""

    _loaded: dict[str, TokenCounter] = {}

    def __init__(self, vocabulary: bytes) -> None:
        own = json.loads(vocabulary)
        model, splits = own["model"], own["pre_tokenizer"]["pretokenizers"]
        normalizers = [n["type"] for n in own["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or normalizers != ["NFC", "Replace", "Lowercase"] or len(splits) != 2:
            raise ValueError("only byte-pair vocabularies with lower-case words are supported")
        self.word = regex.compile(splits[0]["pattern"]["Regex"])
        self.special = regex.compile("|".join(map(regex.escape, sorted(
            (t["content"] for t in own["added_tokens"]), key=len, reverse=True))) or r"(?!)")
        ids, end = model["vocab"], model["end_of_word_suffix"]
        self.inner = np.array([ids[s] for s in byte_symbols()], np.int64)
        self.last = np.array([ids[s + end] for s in byte_symbols()], np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.rank = pairs[order], order.astype(np.int32)
        self.result = np.array([ids[a + b] for a, b in merges], np.int64)
        self.known: dict[str, int] = {}

    @classmethod
    def of(cls, key: str, vocabulary: bytes) -> TokenCounter:
        if key not in cls._loaded:
            cls._loaded[key] = cls(vocabulary)
        return cls._loaded[key]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.rank[at], NEVER)

    def merge(self, words: list[str]) -> np.ndarray:
        """Number of tokens of each pre-token; none is empty."""
        raw = [w.encode("utf-8", "surrogatepass") for w in words]
        lengths = np.array([len(w) for w in raw], np.int64)
        tokens, flat = lengths.copy(), np.frombuffer(b"".join(raw), np.uint8)
        symbols, word = self.inner[flat], np.repeat(np.arange(len(words)), lengths)
        symbols[np.cumsum(lengths) - 1] = self.last[flat[np.cumsum(lengths) - 1]]
        # The rank of a symbol is that of its pair with the next one of the same word.
        rank = np.full(len(symbols), NEVER)
        inside = np.flatnonzero(word[1:] == word[:-1])
        rank[inside] = self.ranks(symbols[inside], symbols[inside + 1])
        while len(symbols):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(starts, len(word)))
            lowest = np.minimum.reduceat(rank, starts)
            active = np.repeat(lowest < NEVER, sizes)
            if not active.all():  # words without a pair to merge are done
                symbols, word, rank = symbols[active], word[active], rank[active]
                lowest, sizes = lowest[lowest < NEVER], sizes[lowest < NEVER]
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == np.repeat(lowest, sizes))
            # In a run of equal symbols, pairs overlap: every other one merges, from the left.
            run = np.cumsum(np.append(True, np.diff(at) != 1))
            first = np.flatnonzero(np.append(True, run[1:] != run[:-1]))
            at = at[(np.arange(len(at)) - first[run - 1]) % 2 == 0]
            symbols[at] = self.result[rank[at]]
            np.subtract.at(tokens, word[at], 1)
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            moved = np.cumsum(keep) - 1
            symbols, word, rank, at = symbols[keep], word[keep], rank[keep], moved[at]
            changed = np.unique(np.concatenate([at, at[at > 0] - 1]))
            rank[changed] = NEVER
            changed = changed[changed + 1 < len(symbols)]
            changed = changed[word[changed] == word[changed + 1]]
            rank[changed] = self.ranks(symbols[changed], symbols[changed + 1])
        return tokens

    def words(self, text: str) -> tuple[list[str], int]:
        """Pre-tokens of a text, and how many special tokens stand in it."""
        specials = 0
        if self.special.search(text):
            parts = self.special.split(text)
            specials = len(parts) - 1
            found = [w for part in parts for w in self.words(part)[0]]
            return found, specials
        # Each character is lowered by itself, so a final sigma is no special case.
        return self.word.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()), 0

    def count(self, texts: list[str]) -> np.ndarray:
        cut = [self.words(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list({w for words, _ in cut for w in words} - self.known.keys())
        if new:
            self.known.update(zip(new, self.merge(new).tolist(), strict=True))
        return np.array([specials + sum(map(self.known.__getitem__, words)) for words, specials in cut], np.int64)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 2048, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit) of every whole text; a NULL text counts as empty.

    Strings of special tokens inside a text count as one token each. No token is added for the start or the end.
    """
    key, content = read_model(docs.sparkSession, vocabulary)

    def work(batch: pa.RecordBatch) -> dict:
        texts = [t or "" for t in batch["text"].to_pylist()]
        tokens = TokenCounter.of(key, content).count(texts)
        return {id_col: batch["id"], "n_bytes": batch["n_bytes"], "n_tokens": pa.array(tokens), "over_limit": pa.array(tokens > limit)}

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"),
                       F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    return map_slices(rows, work, f"`{id_col}` {kind}, n_bytes long, n_tokens long, over_limit boolean")
