"""Token alignment, repeated passages and hard negatives against brute force; all texts are made up for the tests."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlake.llm import hard_negatives, passage_dedup, token_alignment
from marketlake.llm.token_counts import byte_symbols

SCHEMA = "text string, doc_id long, id string, slice int"
ODD = [(None, 900, None, None), ("", 901, "", 1), (" \n\t ", 902, "a", None), ("x" * 60_000, 903, None, 1), ("No id here.", None, None, 1)]


def words_left(rows):
    """Words of each text and of what is left of it, by a set of all earlier passages."""
    seen, out = set(), {}
    for text, number, *_ in sorted(rows, key=lambda r: (r[1] is None, r[1], r[0] or "")):
        words, gone = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set()
        for start in range(len(words) - 19):
            passage = tuple(words[start:start + 20])
            if passage in seen:
                gone.update(range(start, start + 20))
            seen.add(passage)
        out.setdefault(number, []).append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return {k: sorted(v) for k, v in out.items()}


def test_repeated_passages_go_but_their_first_place_stays(spark):
    rng = random.Random(5)
    passages = [" ".join(rng.choices(["ri", "ra", "ro", "ru\xa0", "ré"], k=rng.randint(15, 50))) for _ in range(8)]
    rows = []
    for i in range(150):
        parts = [" ".join(str(rng.random()) for _ in range(rng.randint(0, 25))) for _ in range(3)]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(passages).split(" ")
            parts.insert(rng.randint(0, 3), rng.choice([" ", "\n", "\r\n", "\t "]).join(passage[rng.randint(0, 6):]))
        rows.append((" ".join(parts), i, None, i))
    rows += [(rows[3][0], 600 + i, None, i) for i in range(60)]  # copies of one text
    rows += [("on and on " * 40, 700, None, 1), (rows[5][0], 5, None, 5), *ODD]  # repeats within a text, a repeated id
    found = defaultdict(list)
    for r in passage_dedup.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect():
        found[r["doc_id"]].append((r["n_words"], r["n_removed"], r["text"]))
    assert {k: sorted(v) for k, v in found.items()} == words_left(rows)
    assert sum(n for v in found.values() for _, n, _ in v) > 1000
    assert passage_dedup.remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_hard_negatives_equal_all_scores(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 12))
    vectors = centres[rng.integers(0, 6, 400)] + 0.3 * rng.normal(size=(400, 12))
    vectors[50:90] = vectors[50]  # ties
    vectors[7] = 0
    labels = [int(x) for x in rng.integers(0, 4, 400)]
    rows = [(i, v.tolist(), labels[i], i) for i, v in enumerate(vectors)]
    odd = [(500, None, 1, 1), (510, [float("nan")] * 12, 1, 1), (520, [None] * 12, 1, 1), (530, [1.0] * 12, None, 1),
           (540, [1.0, 2.0], 1, 1), (550, [], 2, 1), (None, [1.0] * 12, 1, 1), rows[20]]
    schema = "vec_id long, embedding array<double>, label int, rank int"
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows + odd, schema), F.col("vec_id") % 10 == 0)
    whole, expected = np.floor(256 * vectors).astype(int), set()
    for a in range(0, 400, 10):
        scores = whole @ whole[a]
        order = [int(i) for i in np.lexsort((np.arange(400), -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]][:5]
            expected |= {(a, p, rank, n, int(scores[p]), int(scores[n])) for rank, n in enumerate(fits, 1)}
    assert {tuple(r) for r in found.collect()} == expected and len(expected) > 200
    assert hard_negatives.hard_negatives(spark.createDataFrame([], schema), F.lit(True)).count() == 0


def test_bounds_hold_the_score():
    rng = np.random.default_rng(4)
    weights, directions = rng.integers(-300, 300, (200, 6)), rng.normal(size=(5, 6))
    weights[100:] = weights[:100] * 3  # parallel vectors, where rounding matters most
    norms = np.linalg.norm(weights, axis=1)
    rows = hard_negatives.Rows.__new__(hard_negatives.Rows)
    rows.norms, rows.weights = norms, weights
    rows.angles = np.arccos(np.clip(weights @ (directions / np.linalg.norm(directions, axis=1)[:, None]).T / norms[:, None], -1, 1))
    for i in range(200):
        low, high = rows.bounds(rows, i, np.arange(200))
        assert ((low <= weights @ weights[i]) & (weights @ weights[i] <= high)).all()


def aligned_by_hand(texts):
    """Groups and links of each text, by encoding it whole and walking along both lists of tokens."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    value = {c: i for i, c in enumerate(byte_symbols())}
    names = {i: s for s, i in first.get_vocab().items()}

    def second_bytes(i):
        name = second.id_to_piece(i)
        return bytes([int(name[3:-1], 16)]) if second.is_byte(i) else name.replace("▁", " ").encode()

    for text in texts:
        raw = f" {text}".encode()
        a = [(i, bytes(value[c] for c in names[i])) for i in first.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = [(i, second_bytes(i)) for i in second.encode(text or "")]
        groups, left, right, gap = [], [], [], 0
        if text and b"".join(x for _, x in a) == b"".join(x for _, x in b) == raw:
            while a or b:
                side, own, sign = (a, left, 1) if gap <= 0 else (b, right, -1)
                token, content = side.pop(0)
                own.append(token)
                gap += sign * len(content)
                if gap == 0:
                    groups.append((left, right))
                    left, right = [], []
        yield groups, [(x, y) for own, others in groups for x in own for y in others]


def test_alignment_equals_whole_texts(spark):
    rng = random.Random(3)
    signs = [*"ab  \n\t é½²中🎉▁'stAIaaaa1239.,-<>|‍ 　́\x1c\x00", "<|endoftext|>", "<s>", " the", "ﬁ", "unbelievable"]
    texts = ["".join(rng.choices(signs, k=rng.randint(1, 50))) for _ in range(400)]
    texts += [" ", "  ", "a  ", " a", "tokenization of unbelievable words", "tokenization of unbelievable words", "", None]
    rows = [(t, i, None, i) for i, t in enumerate(texts)]
    folder = os.environ["TOKENIZER_DIR"]
    files = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    found = {r["doc_id"]: r for r in token_alignment.align(spark.createDataFrame(rows, SCHEMA), *files, digest=False).collect()}
    expected = list(aligned_by_hand(texts))
    counts = Counter(pair for _, links in expected for pair in set(links))
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    for i, (groups, links) in enumerate(expected):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        assert tuple(found[i]) == (i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
                                   sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links), text)
    assert len(found) == len(rows) and sum(bool(g) for g, _ in expected) > 100
    assert token_alignment.align(spark.createDataFrame([], SCHEMA), *files).count() == 0


def test_cuts_are_found_wherever_they_lie():
    rng = random.Random(9)
    for _ in range(300):
        size = rng.randint(1, 60)
        a, b = (np.array(sorted({*rng.sample(range(1, size + 1), rng.randint(0, size)), size})) for _ in range(2))
        a_cuts, b_cuts = token_alignment.shared_cuts(a, b, np.array([0, len(a)]), np.array([0, len(b)]))
        assert a[a_cuts[1:] - 1].tolist() == b[b_cuts[1:] - 1].tolist() == sorted({*a.tolist()} & {*b.tolist()})


def test_large_groups_count_like_small_ones(monkeypatch):
    a, b = np.array([3, 3, 4, 5, 3]), np.array([7, 8, 7, 9])
    cuts = np.array([0, 4, 5]), np.array([0, 3, 4])
    counts = [Counter(), Counter()]
    for count in counts:
        for group, pair, times in zip(*token_alignment.linked(a, b, *cuts), strict=True):
            count[int(group), int(pair)] += int(times)
        monkeypatch.setattr(token_alignment, "LARGE_GROUP", 2)
    assert counts[0] == counts[1] and counts[0].total() == 13


def test_packs_are_aligned_in_bounded_pieces(monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    contents = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(f"{folder}/{name}", "rb") as file:
            contents.append(file.read())
    aligner = token_alignment.Aligner(*contents)
    texts = ["one two three four two", None, "five unbelievable six one", "", "tokenization"]
    whole, sizes, align_words = aligner.align(texts), [], aligner.align_words
    monkeypatch.setattr(token_alignment, "WORDS_AT_ONCE", 3)
    monkeypatch.setattr(aligner, "align_words", lambda words: sizes.append(len(words)) or align_words(words))
    pieces = aligner.align(texts)
    assert sizes == [3, 3, 2] and all(np.array_equal(whole[c], pieces[c]) for c in whole)
    assert aligner.align([None, ""])["groups"] == ["", ""]  # nothing to align in the whole pack


def test_frequent_words_are_aligned_once_for_many_packs(monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", "rb") as first, open(f"{folder}/piece_bpe_32k.model", "rb") as second:
        aligner = token_alignment.Aligner(first.read(), second.read())
    packs = [["one two unbelievable", "three one"], ["one four", None, "three five six"], ["two one three seven"], ["two one three"]]
    expected, words, align_words = [aligner.align(p) for p in packs], [], aligner.align_words
    monkeypatch.setattr(token_alignment, "KNOWN_WORDS", 6)
    monkeypatch.setattr(aligner, "align_words", lambda new: words.extend(new) or align_words(new))
    known = token_alignment.KnownWords(aligner)
    found = [aligner.align(p, known) for p in packs]
    # After the second pack there are too many words: only those of both packs stay.
    assert words == ["one", "two", "unbelievable", "three", "four", "five", "six", "two", "seven"]
    assert all(np.array_equal(x[c], y[c]) for x, y in zip(expected, found, strict=True) for c in x)
