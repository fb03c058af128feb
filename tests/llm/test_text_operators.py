"""Text operators against brute force, round trips and held-out rows; all texts are made up for the tests."""

import os
import random
from itertools import combinations, takewhile

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlake.llm import (components, decontamination, html_text, language_id, line_dedup, near_dedup, pieces, sharding,
                            token_counts, topk_search, toxicity)

DOCS = "doc_id long, text string, lang string, words int"
ODD = [(None, "A text without an id that stands alone.", None, 1), (900, None, "en", None), (901, "", "en", 0),
       (902, " \n \t", None, 0), (903, "7 + 7 = 14", "xx", 3), (904, "x" * 50_000, None, 1)]


def prose(rng: random.Random, syllables: list[str], words: int) -> str:
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def rng():
    return random.Random(7)


def test_language_families_then_languages(spark, rng):
    own = {"en": ["th", "ing", "and", "wh"], "de": ["sch", "ung", "ein", "zu"], "fr": ["eau", "que", "ment", "ai"], "es": ["ción", "ado", "os", "ll"]}
    rows = [(i, prose(rng, own[lang], 30), lang, 30) for i, lang in enumerate(list(own) * 25)]
    docs = spark.createDataFrame(rows + ODD, DOCS)
    model = language_id.fit(docs.filter("doc_id % 5 != 0 AND doc_id < 900"))
    assert model.members == {"germanic": ["de", "en"], "romance": ["es", "fr"]}
    found = {r["doc_id"]: r for r in language_id.identify(docs, model).collect()}
    assert len(found) == len(rows) + len(ODD)
    assert all(found[i]["lang_pred"] == lang for i, _, lang, _ in rows)
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert {i for i, r in found.items() if r["lang_pred"] == "und"} == {900, 901, 902, 903}
    assert language_id.identify(docs, language_id.fit(docs.limit(0))).filter("lang_pred != 'und'").isEmpty()


def test_toxicity_learns_unknown_insults(spark, rng):
    rows = []
    for i in range(240):
        text = prose(rng, ["la", "mo", "ti", "ner", "sa", "que"], 40)
        if i % 4 == 0:
            text += "".join(f" zurgh{end}" for end in rng.sample(["a", "on", "il", "et"], 3))
        rows.append((i, text, None, int(i % 4 == 0)))
    docs = spark.createDataFrame(rows + ODD, DOCS)
    model = toxicity.fit(docs.filter("doc_id % 3 != 0 AND doc_id < 900"), label="words")
    scored = {r["doc_id"]: r for r in toxicity.score(docs, model).collect()}
    assert all(scored[i]["predicted"] == toxic for i, _, _, toxic in rows)
    assert all(scored[i]["predicted"] == 0 for i in (None, 900, 901, 902))
    kept = toxicity.remove_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == 180 + len(ODD)
    assert toxicity.fit(docs.limit(0), label="words").weights == {}


def test_copies_of_a_text_are_drawn_once(spark, rng, monkeypatch):
    drawn, run = [], language_id.map_slices
    monkeypatch.setattr(language_id, "map_slices", lambda rows, *rest: drawn.append(sorted(rows.collect())) or run(rows, *rest))
    monkeypatch.setattr(toxicity, "_lexicon", lambda sample, *rest: drawn.append(sorted(sample.collect())) or {})
    rows = [(i, prose(rng, ["la", "mo", "ti", "ner"], 9), "en", int(i % 3 == 0)) for i in range(120)]
    for table in (rows, rows + rows[:1] * 200):
        docs = spark.createDataFrame(table, DOCS)
        language_id.fit(docs, sample_rows=60)
        toxicity.fit(docs, label="words", sample_rows=60)
    assert drawn[:2] == drawn[2:] and all(30 < len(sample) < 90 for sample in drawn)


def repeated_by_hand(rows, min_words):
    """Texts without the lines of any run of min_words words or more that occurs at an earlier place, by comparing all places."""
    texts = {doc: text.split("\n") for doc, text in sorted(rows)}
    full = {doc: [(i, x.strip()) for i, x in enumerate(lines) if x.strip()] for doc, lines in texts.items()}
    places = [(doc, at) for doc, lines in full.items() for at in range(len(lines))]
    drop = set()
    for (first, a), (later, b) in combinations(places, 2):
        run = list(takewhile(lambda pair: pair[0][1] == pair[1][1], zip(full[first][a:], full[later][b:], strict=False)))
        if sum(len(line.split()) for _, (_, line) in run) >= min_words:
            drop.update((later, i) for i in range(run[0][1][0], run[-1][1][0] + 1))
    return {doc: "\n".join(x for i, x in enumerate(lines) if (doc, i) not in drop) for doc, lines in texts.items()}


def test_repeated_runs_against_all_common_runs(spark, rng):
    lines = ["", "  ", *(prose(rng, ["ka", "lo", "mi"], rng.randint(1, 9)) for _ in range(12))]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randint(1, 14)))) for i in range(80)]
    rows += [(100 + i, rows[3][1]) for i in range(20)]
    docs = spark.createDataFrame([(i, t, "en", 1) for i, t in rows] + ODD, DOCS)
    result = line_dedup.remove_repeated_runs(docs, min_words=12)
    assert result.columns == docs.columns
    found = {r["doc_id"]: r["text"] for r in result.collect()}
    assert {i: t for i, t in found.items() if i in dict(rows)} == repeated_by_hand(rows, 12)
    assert found[900] is None and found[901] == "" and len(found) == len(rows) + len(ODD)


def test_short_last_line_of_a_repeated_run_goes_too(spark, rng):
    text = "\n".join(prose(rng, ["ka", "lo", "mi"], words) for words in (10, 22, 93, 2))
    docs = spark.createDataFrame([(1, text, None, 1), (2, text + "\nnew", None, 1)], DOCS)
    assert {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_runs(docs).collect()} == {1: text, 2: "new"}


def test_repeated_rows_keep_their_text(spark):
    text = "one two three four\nfive six seven eight"
    docs = spark.createDataFrame([(1, text, None, 1), (1, text, None, 1), (2, "new\n" + text, None, 1)], DOCS)
    assert sorted(r["text"] for r in line_dedup.remove_repeated_runs(docs, min_words=5).collect()) == ["new", text, text]


def test_top_k_against_all_products(spark, rng):
    vectors = {i: [rng.choice([-0.5, 0.0, 0.25, 0.1]) for _ in range(5)] for i in range(60)}
    rows = [*vectors.items(), (70, None), (80, [0.1, None, 0.1, 0.1, 0.1]), (90, [float("nan")] * 5), (100, [1.0]), (None, [0.1] * 5)]
    found = topk_search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 10 == 0, k=4)
    whole = {i: [int(1024 * x // 1) for x in map(float, spark_floats(v))] for i, v in vectors.items()}
    for q in range(0, 60, 10):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], whole[i], strict=True)), i) for i in whole if i != q)[:4]
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found.filter(F.col("query_id") == q).collect())
        assert own == [(k + 1, i, -s) for k, (s, i) in enumerate(scores)]
    assert found.filter("query_id >= 60").isEmpty()


def spark_floats(values):
    import numpy as np
    return np.array(values, np.float32)


def test_edited_passages_are_found(spark, rng):
    items = [(i, prose(rng, ["ben", "chi", "mar", "kol"], 25)) for i in range(12)] + [(50, None), (51, "short")]
    docs, planted = [], set()
    for i in range(60):
        text = prose(rng, ["lo", "rem", "ip", "sum"], 60)
        if i % 3 == 0:
            item, passage = items[i % 12]
            passage = list(passage)
            for _ in range(i % 5):
                passage[rng.randrange(len(passage))] = "x"
            text = f"{text[:90]} {''.join(passage).upper()}\n{text[90:]}"
            planted.add((i, item))
        docs.append((i, text, None, 1))
    table = spark.createDataFrame(docs + ODD, DOCS)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contaminated(table, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == planted
    kept = decontamination.remove_contaminated(table, benchmark)
    assert kept.columns == table.columns and kept.count() == 40 + len(ODD)
    assert decontamination.contaminated(table, benchmark.limit(0)).isEmpty()


def shingles(text, size=5):
    words = text.lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))}


def test_near_duplicates_against_all_pairs(spark, rng):
    texts = {}
    for group in range(12):
        base = prose(rng, ["ra", "ti", "on", "el", "ver", "sum", "qui"], 120).split()
        for copy in range(rng.randint(1, 9)):
            words = list(base)
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = f"edit{rng.randrange(1000)}"
            texts[group * 10 + copy] = " ".join(words)
    texts |= {200 + i: texts[0] for i in range(30)}
    root = {i: i for i in texts}
    for a, b in combinations(texts, 2):
        x, y = shingles(texts[a]), shingles(texts[b])
        if len(x & y) / len(x | y) >= 0.8:
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in texts.items()] + ODD + [(0, texts[0], None, 1)], DOCS)
    found = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicate_classes(docs).collect()}
    assert {i: found[i] for i in texts} == root
    assert found[900] == found[901] == found[902] == 900
    kept = near_dedup.keep_one_per_class(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.filter("doc_id < 900").collect()) == sorted(set(root.values()))


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (102, 101)]
    found = {r["id"]: r["root"] for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in (100, 101, 102)}


def test_links_are_computed_once_for_all_steps(spark):
    computed = spark.sparkContext.accumulator(0)

    def watched(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    links = spark.createDataFrame([(i, i + 1) for i in range(10)], "a long, b long").mapInArrow(watched, "a long, b long")
    assert components.components(links).count() == 11
    assert computed.value == 10


def test_main_text_of_pages(spark):
    page = """<!DOCTYPE html><title>No</title><style>p{}</style><script>var t="</p>";</script>
      <nav><a href=/>Home</a></nav><div class="ad top">Buy &amp; save</div><article><h1>A  heading</h1>
      <p>First &lt;b&gt; part with <b>bold</b> and<br>a break.<p>Second, <a href="x">linked</a> part that goes on.
      <div class="comments"><p>I do not agree with any of this, says a reader.</div></article>
      <aside>More</aside><form>Mail <input></form><footer>&copy; us</footer>"""
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "plain < text &am"), (4, "w", "")], "page_id long, url string, html string")
    found = {r["page_id"]: r for r in html_text.extract(pages).collect()}
    assert found[1]["text"] == "A heading\nFirst <b> part with bold and a break.\nSecond, linked part that goes on."
    assert found[1]["n_chars"] == len(found[1]["text"])
    assert found[2]["text"] == found[4]["text"] == "" and len(found) == 4


def test_tokenizers_agree_with_their_libraries(spark, rng):
    folder = os.environ["TOKENIZER_DIR"]
    alphabet = [*"ab ▁c\n.é日K'", "th", "ing ", "  ", "<|endoftext|>", "Σ", "1"]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 40))) for _ in range(600)]
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)] + ODD, DOCS)
    library = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    encoded = pieces.encode(docs, f"{folder}/piece_bpe_32k.model")
    found = {r["doc_id"]: r for r in encoded.collect()}
    assert all(found[i]["pieces"] == library.encode(t) and found[i]["restored"] == ("▁" not in t) for i, t in enumerate(texts))
    assert found[900]["pieces"] == [] and found[904]["restored"]
    back = {r["doc_id"]: r["text"] for r in pieces.decode(encoded, f"{folder}/piece_bpe_32k.model").collect()}
    assert all(back[i] == t.replace("▁", " ") for i, t in enumerate(texts))
    counter = Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    counts = {r["doc_id"]: r for r in token_counts.count_tokens(docs, f"{folder}/word_bpe_49k.json", limit=10).collect()}
    for i, text in enumerate(texts):
        size = len(counter.encode(text, add_special_tokens=False).ids)
        assert (counts[i]["n_tokens"], counts[i]["n_bytes"], counts[i]["over_limit"]) == (size, len(text.encode()), size > 10)
    assert counts[900]["n_tokens"] == counts[901]["n_tokens"] == 0


def test_shards_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(7)]
    full, less = sharding.fill_table(names, 1009), sharding.fill_table(names[:-1], 1009)
    assert max(full.count(i) for i in range(7)) - min(full.count(i) for i in range(7)) <= 1
    moved = sum(a != b for a, b in zip(full, less, strict=True) if a != 6)
    assert moved < 0.15 * 1009
    docs = spark.createDataFrame(ODD + [(900, "again", None, 1)], DOCS).withColumn("shard", F.lit("old"))
    placed = sharding.place(docs, ["doc_id"], names, 1009)
    assert placed.count() == len(ODD) + 1
    assert placed.filter("doc_id = 900").select("shard").distinct().count() == 1
    with pytest.raises(ValueError):
        sharding.fill_table(names, 1000)


def test_few_members_outside_the_largest_class_are_compared_in_one_round(spark, monkeypatch):
    made, written = [], near_dedup.stored

    def stored(df, purpose):
        made.append((purpose, written(df, purpose)))
        if purpose == "compared-pairs":
            pairs.extend((r["id"], r["leader"]) for r in made[-1][1].collect())
        return made[-1][1]

    pairs = []
    monkeypatch.setattr(near_dedup, "stored", stored)
    # Twelve texts share a bucket, and only 10 and 11 are alike.
    texts = [(i, [100 * min(i, 10) + k for k in range(50)]) for i in range(12)]
    words = spark.createDataFrame(texts, "id long, words array<long>")
    members = words.select(F.lit(7).cast("long").alias("key"), "id", F.col("id").cast("double").alias("own"),
                           F.lit(46).alias("shingles"), F.lit(False).alias("even"))
    same = F.array_repeat(F.lit(0).cast("long"), near_dedup.MARKS)
    sketched = words.select("id", F.array(F.lit(7).cast("long")).alias("bands"), same.alias("marks"))
    classes = near_dedup.find_classes(members, sketched, words, 0.8)
    assert sorted(map(tuple, classes.collect())) == [(10, 10), (11, 10)]
    assert sorted(tuple(sorted(p)) for p in pairs) == list(combinations(range(12), 2))
    assert [purpose for purpose, _ in made].count("bucket-members") == 2
