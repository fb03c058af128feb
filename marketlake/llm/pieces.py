"""SentencePiece encoding and decoding with a byte-pair vocabulary, sharing work between words.

A text is marked (blanks become the mark ``▁``) and cut into marked words, which no piece crosses. The distinct words of
a batch are sorted, so that they form a trie, and the trie is walked depth first: the forward state of a prefix, which
is the last piece of its encoding, is computed once and reused by all words that begin with it.

With a byte-pair vocabulary the forward pass has no sum of scores to maximise. Its transitions are allowed or
forbidden instead: a piece may follow another if merging the characters of the two by the scores of the vocabulary
gives these two pieces again. Exactly one allowed path leads to each place, and it is the library's own encoding.
"""

from __future__ import annotations

import heapq
import os
import re

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.batches import map_slices

MARK = "▁"
MARKED_WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
#: Words and pairs of pieces that a worker remembers between batches; beyond that it starts anew.
REMEMBERED = 600_000
NO_PIECE = float("-inf")


class PieceEncoder:
    """Encodes and decodes texts with a SentencePiece byte-pair model; created once for each worker and model file."""

    _loaded: dict[str, PieceEncoder] = {}

    def __init__(self, model: bytes) -> None:
        own = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = own.get_piece_size()
        usable = [i for i in range(size) if not (own.is_control(i) or own.is_unknown(i) or own.is_byte(i) or own.is_unused(i))]
        self.ids = {own.id_to_piece(i): i for i in usable}
        self.score = {own.id_to_piece(i): own.get_score(i) for i in usable}
        # Lengths of the pieces that end with given three characters, longest first: only these can end there.
        lengths: dict[str, set[int]] = {}
        for piece in self.ids:
            if len(piece) > 2:
                lengths.setdefault(piece[-3:], {1, 2}).add(len(piece))
        self.lengths = {ending: sorted(own, reverse=True) for ending, own in lengths.items()}
        self.unknown = own.unk_id()
        self.bytes = {int(own.id_to_piece(i)[3:-1], 16): i for i in range(size) if own.is_byte(i)}
        self.text = [own.id_to_piece(i).replace(MARK, " ").encode("utf-8", "surrogatepass") for i in range(size)]
        for value, i in self.bytes.items():
            self.text[i] = bytes([value])
        for i in range(size):
            if own.is_control(i):
                self.text[i] = b""
        self.words: dict[str, bytes] = {}
        self.follows: dict[tuple[str, str], bool] = {}

    @classmethod
    def of(cls, key: str, model: bytes) -> PieceEncoder:
        if key not in cls._loaded:
            cls._loaded[key] = cls(model)
        return cls._loaded[key]

    def merged(self, text: str) -> list[str]:
        """Pieces of a text by merging its characters, best score first and equal scores from the left."""
        if len(text) > 40:
            return self._merged_long(text)
        parts, score = list(text), self.score.get
        scores = [score(a + b, NO_PIECE) for a, b in zip(parts, parts[1:], strict=False)]
        while scores and (best := max(scores)) > NO_PIECE:
            i = scores.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del scores[i]
            if i:
                scores[i - 1] = score(parts[i - 1] + parts[i], NO_PIECE)
            if i < len(scores):
                scores[i] = score(parts[i] + parts[i + 1], NO_PIECE)
        return parts

    def _merged_long(self, text: str) -> list[str]:
        """The same with a queue, for long runs."""
        parts, after = list(text), [*range(1, len(text)), -1]
        before, waiting = [*range(-1, len(text) - 1)], []

        def offer(i: int) -> None:
            if i >= 0 and (j := after[i]) >= 0 and (score := self.score.get(parts[i] + parts[j])) is not None:
                heapq.heappush(waiting, (-score, i, parts[i], parts[j], j))

        for i in range(len(parts) - 1):
            offer(i)
        while waiting:
            _, i, left, right, j = heapq.heappop(waiting)
            if parts[i] != left or after[i] != j or parts[j] != right:
                continue
            parts[i], parts[j], after[i] = left + right, "", after[j]
            if after[j] >= 0:
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return [p for p in parts if p]

    def may_follow(self, left: str, right: str) -> bool:
        """Whether two pieces stay as they are when their characters are merged; remembered."""
        if len(self.follows) > REMEMBERED:
            self.follows.clear()
        allowed = self.follows[left, right] = self.merged(left + right) == ([left, right] if left else [right])
        return allowed

    def learn(self, words: list[str]) -> None:
        """Encode new distinct words in sorted order, from the deepest state that each shares with the word before."""
        last: list[str] = [""]  # the last piece of the encoding of each prefix of the current word
        previous, ids, lengths, follows = "", self.ids, self.lengths, self.follows
        for word in sorted(words):
            if word.startswith(MARK * 2):
                # Runs of blanks have pieces of equal score, for which the order of merges counts.
                self.words[word] = self._ids(self.merged(word))
                continue
            shared = len(os.path.commonprefix((previous, word)))
            del last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                piece = word[end - 1]  # an unknown character stands alone
                for length in lengths.get(word[end - 3:end], (2, 1)) if end > 2 else (2, 1):
                    start = end - length
                    if start >= 0 and (option := word[start:end]) in ids:
                        allowed = follows.get((last[start], option))
                        if allowed or allowed is None and self.may_follow(last[start], option):
                            piece = option
                            break
                last.append(piece)
            previous, end, path = word, len(word), []
            while end:
                path.append(last[end])
                end -= len(last[end])
            self.words[word] = self._ids(path[::-1])

    def _ids(self, parts: list[str]) -> bytes:
        found: list[int] = []
        for part in parts:
            if part in self.ids:
                found.append(self.ids[part])
            elif self.bytes:
                found += [self.bytes[b] for b in part.encode("utf-8", "surrogatepass")]
            else:
                found.append(self.unknown)
        return np.array(found, np.int32).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Piece ids of each text as 32-bit numbers."""
        marked = [MARKED_WORD.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        if len(self.words) > REMEMBERED:
            self.words.clear()
        self.learn(list({w for words in marked for w in words} - self.words.keys()))
        return [b"".join(map(self.words.__getitem__, words)) for words in marked]

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids, without the blank that marks its start."""
        text = b"".join(map(self.text.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def read_model(spark, path: str) -> tuple[str, bytes]:
    """A model file of bounded size, by a path that Spark can read or a local one, with a key for it."""
    if os.path.exists(path):
        with open(path, "rb") as file:
            content = file.read()
    else:
        content = bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])
    return f"{path}:{len(content)}", content


def encode(docs: DataFrame, model: str, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """(id, pieces, restored) with the piece ids of every whole text; none for a NULL or empty text.

    ``restored`` tells whether decoding the pieces gives the text again. It does for every text without the mark
    itself, which comes back as a blank.
    """
    key, content = read_model(docs.sparkSession, model)

    def work(batch: pa.RecordBatch) -> dict:
        own, texts = PieceEncoder.of(key, content), [t or "" for t in batch["text"].to_pylist()]
        found = own.encode(texts)
        restored = [own.decode(np.frombuffer(f, np.int32)) == t for f, t in zip(found, texts, strict=True)]
        offsets = np.append(0, np.cumsum([len(f) // 4 for f in found]))
        pieces = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
        return {id_col: batch["id"], "pieces": pieces, "restored": pa.array(restored, pa.bool_())}

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    return map_slices(rows, work, f"`{id_col}` {kind}, pieces array<int>, restored boolean")


def decode(encoded: DataFrame, model: str, pieces: str = "pieces", id_col: str = "doc_id") -> DataFrame:
    """(id, text) from piece ids. Characters ``▁`` of the first text come back as blanks; all else is as it was."""
    key, content = read_model(encoded.sparkSession, model)

    def work(batch: pa.RecordBatch) -> dict:
        own, lists = PieceEncoder.of(key, content), batch["pieces"]
        flat, lengths = lists.flatten().to_numpy(zero_copy_only=False), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths)
        return {id_col: batch["id"], "text": pa.array([own.decode(flat[e - n:e]) for n, e in zip(lengths, ends, strict=True)], pa.string())}

    kind = encoded.schema[id_col].dataType.simpleString()
    rows = encoded.select(F.col(id_col).alias("id"), F.col(pieces).alias("pieces"))
    return map_slices(rows, work, f"`{id_col}` {kind}, text string")
