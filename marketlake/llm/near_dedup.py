"""Near-duplicate documents by ProbMinHash over weighted word shingles, banding and verification.

The similarity is the probability Jaccard index of two texts' word shingles, each weighted by 1 + ln(occurrences). If
no shingle repeats in a text, it equals the plain Jaccard index of the two sets of shingles.

1. Texts with equal words are one class from the start, and only one of them goes on.
2. Each shingle is a Poisson process whose rate is its weight; its arrivals fall on random registers, and a register
   keeps the shingle that arrives first. A shingle stops as soon as its next arrival is later than every register's
   first. Two texts agree on a register with the probability that is their similarity.
3. Texts that agree on all registers of a band share a bucket. Texts too much of which is theirs alone drop out. The
   others are compared with a leader of the bucket, not with each other. Links are verified on the exact weights, and
   linked documents form classes.
4. Buckets that still hold several classes go on to the next round with new leaders, until no link can be missing.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.batches import discard, map_slices, stored
from marketlake.llm.components import components
from marketlake.session import shuffled_joins

SHINGLE_WORDS = 5
#: 28 bands of 5 registers miss a pair of similarity 0.8 once in 70,000 times.
BANDS, BAND_SIZE = 28, 5
#: Numbers that hold one byte of each register.
MARKS = -(-BANDS * BAND_SIZE // 8)
#: Pairs of one leader that are compared in one place.
PAIRS_PER_COPY = 500
GOLDEN, MIX_A, MIX_B = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * MIX_A
    x = (x ^ (x >> np.uint64(27))) * MIX_B
    return x ^ (x >> np.uint64(31))


def weighted_shingles(words: np.ndarray, lengths: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, ...]:
    """(text, shingle, weight) of all distinct shingles of a batch, sorted by text and shingle.

    ``words`` holds the word hashes of all texts one after the other. A text with fewer words than a shingle has one
    shingle of all its words.
    """
    text = np.repeat(np.arange(len(lengths)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(words))
    first = np.repeat(np.cumsum(lengths) - lengths, lengths) == np.arange(len(words))
    value = np.zeros(len(words), np.uint64)
    for k in range(size):
        inside = np.flatnonzero(left > k)
        value[inside] = mixed(value[inside] + words[inside + k].view(np.uint64) + GOLDEN)
    keep = (left >= size) | first
    text, value = text[keep], value[keep]
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    new = np.append(True, (text[1:] != text[:-1]) | (value[1:] != value[:-1]))[: len(text)]
    starts = np.flatnonzero(new)
    return text[starts], value[starts], 1 + np.log(np.diff(np.append(starts, len(text))))


def prob_min_hash(text: np.ndarray, value: np.ndarray, weight: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """The shingle in each register of each text, as an array of texts x registers; 0 for texts without shingles."""
    arrival, holder = np.full(texts * registers, np.inf), np.zeros(texts * registers, np.uint64)
    time, turn = np.zeros(len(value)), 0
    while len(value):
        # A text of few shingles needs many arrivals of each, so the fewer shingles are left, the more arrivals are drawn at once.
        turns = np.arange(turn + 1, turn + 1 + min(max(texts * registers // len(value) // 4, 1), registers), dtype=np.uint64)
        turn += len(turns)
        draw = mixed(value + (turns * GOLDEN)[:, None])
        gaps = np.log(((draw >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53) / weight
        times = np.cumsum(np.vstack([time, -gaps]), axis=0)[1:]
        latest = arrival.reshape(texts, registers).max(axis=1)
        row, column = np.nonzero(times < latest[text])
        at, draw = times[row, column], draw[row, column]
        register = text[column] * registers + (mixed(draw + GOLDEN) % np.uint64(registers)).astype(np.int64)
        earlier = np.flatnonzero(at < arrival[register])
        earlier = earlier[np.argsort(-at[earlier], kind="stable")]  # the earliest arrival is written last
        arrival[register[earlier]] = at[earlier]
        holder[register[earlier]] = value[column[earlier]]
        alive = times[-1] < latest[text]
        text, value, weight, time = text[alive], value[alive], weight[alive], times[-1][alive]
    return holder.reshape(texts, registers)


def similarity(a: np.ndarray, a_weight: np.ndarray, b: np.ndarray, b_weight: np.ndarray) -> float:
    """Probability Jaccard index of two weighted sets of distinct shingles."""
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if not len(i):
        return 0.0
    x, y = a_weight[i], b_weight[j]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    ratio = x / y
    from_here, up_to = np.searchsorted(ratio, ratio, "left"), np.append(0, np.cumsum(y))
    more = a_weight.sum() - np.append(0, np.cumsum(x))[from_here]
    less = b_weight.sum() - y.sum() + up_to[from_here]
    return float((1 / (more / x + less / y)).sum())


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-case words of a text, in order; no word for NULL."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return (column.flatten().to_numpy(zero_copy_only=False).astype(np.int64),
            column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))


def sketches(docs: DataFrame) -> DataFrame:
    """(id, text, copies_1, copies_2, bands, marks) for rows (id, text, words): two hashes of the words, one key per band,
    and one byte of each register, eight of them in a number."""
    def work(batch: pa.RecordBatch) -> dict:
        words, lengths = _flat(batch["words"])
        held = prob_min_hash(*weighted_shingles(words, lengths), len(lengths), BANDS * BAND_SIZE)
        keys = np.zeros((len(lengths), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for k in range(BAND_SIZE):
            keys = mixed(keys + held.reshape(-1, BANDS, BAND_SIZE)[:, :, k] + GOLDEN)
        counts = np.where(lengths > 0, BANDS, 0)
        offsets = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
        bands = pa.ListArray.from_arrays(offsets, pa.array(keys[lengths > 0].ravel().view(np.int64)))
        low = np.zeros((len(lengths), 8 * MARKS), np.uint8)
        low[:, :BANDS * BAND_SIZE] = held.astype(np.uint8)
        marks = pa.FixedSizeListArray.from_arrays(pa.array(low.view(np.int64).ravel()), MARKS)
        return {c: batch[c] for c in ("id", "text", "copies_1", "copies_2")} | {
            "bands": bands, "marks": marks.cast(pa.list_(pa.int64()))}

    rows = docs.select("id", "text", F.xxhash64("words").alias("copies_1"),
                       F.xxhash64(F.lit("second"), "words").alias("copies_2"), "words")
    kind = docs.schema["id"].dataType.simpleString()
    return map_slices(rows, work, f"id {kind}, text long, copies_1 long, copies_2 long, bands array<long>, marks array<long>")


def compared(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """``pairs`` (id, leader) with their exact similarity; ``words`` has (id, words) for every id in them.

    The words of a leader with many pairs are copied, and its pairs dealt out to the copies.
    """
    copies = pairs.groupBy("leader").agg(F.ceil(F.count("*") / PAIRS_PER_COPY).cast("int").alias("copies"))
    dealt = pairs.join(copies, "leader").select("id", "leader", F.pmod(F.xxhash64("id"), F.col("copies")).cast("int").alias("copy"))
    led = words.join(copies, words["id"] == copies["leader"]).select(
        "leader", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"), F.col("words").alias("led"))

    def work(batch: pa.RecordBatch) -> dict:
        sides = []
        for name in ("words", "led"):
            text, value, weight = weighted_shingles(*_flat(batch[name]))
            cuts = np.searchsorted(text, np.arange(batch.num_rows + 1))
            sides.append([(value[i:j], weight[i:j]) for i, j in zip(cuts, cuts[1:], strict=False)])
        alike = [similarity(*a, *b) for a, b in zip(*sides, strict=True)]
        return {"id": batch["id"], "leader": batch["leader"], "alike": pa.array(alike, pa.float64())}

    kind = words.schema["id"].dataType.simpleString()
    rows = dealt.join(words, "id").join(led, ["leader", "copy"]).select("id", "leader", "words", "led")
    return map_slices(rows, work, f"id {kind}, leader {kind}, alike double")


def own_shares(words: DataFrame) -> DataFrame:
    """(id, own, shingles, even): the share of each text's weight on shingles of no other text, the number of its distinct
    shingles, and whether all of them have the same weight."""
    def work(batch: pa.RecordBatch) -> dict:
        text, value, weight = weighted_shingles(*_flat(batch["words"]))
        total, count = np.bincount(text, weight, batch.num_rows), np.bincount(text, minlength=batch.num_rows)
        return {"shingle": pa.array(value.view(np.int64)), "id": batch["id"].take(pa.array(text)),
                "weight": pa.array(weight / total[text]), "held": pa.array(count[text].astype(np.int32)),
                "even": pa.array((total == count)[text])}

    kind = words.schema["id"].dataType.simpleString()
    shingles = map_slices(words.select("id", "words"), work, f"shingle long, id {kind}, weight double, held int, even boolean")
    # A shingle of several texts still tells one of them its size; its weight counts only if it stands alone.
    alone = shingles.groupBy("shingle").agg(F.count("*").alias("texts"), F.min(F.struct("id", "weight")).alias("first"))
    own = alone.filter("texts = 1").groupBy("first.id").agg(F.sum("first.weight").alias("own"))
    sizes = shingles.groupBy("id").agg(F.max("held").alias("shingles"), F.max("even").alias("even"))
    return sizes.join(own, "id", "left").withColumn("own", F.coalesce("own", F.lit(0.0)))


def may_be_similar(threshold: float) -> Column:
    """Whether a member and a leader can reach the threshold, by the shingles that are not theirs alone.

    This bound holds for the plain Jaccard index, so it serves only where all weights are equal.
    """
    common = F.least((1 - F.col("own")) * F.col("shingles"), (1 - F.col("l_own")) * F.col("l_shingles"))
    return ~(F.col("even") & F.col("l_even")) | (
        common >= (threshold - 1e-9) * (F.col("shingles") + F.col("l_shingles") - common))


def registers_agree(threshold: float) -> Column:
    """Whether a member and a leader agree on as many registers as similar texts do.

    The bound lies five standard deviations below the mean of texts right at the threshold, which fall short of it less
    often than they share no bucket.
    """
    registers = BANDS * BAND_SIZE
    least = threshold * registers - 5 * (registers * threshold * (1 - threshold)) ** 0.5

    def unequal_bytes(i: int) -> Column:
        bits = F.col("marks")[i].bitwiseXOR(F.col("l_marks")[i])
        for step in (4, 2, 1):  # gathers the bits of each byte in its lowest one
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, step))
        return F.bit_count(bits.bitwiseAND(F.lit(0x0101010101010101)))

    return registers - reduce(Column.__add__, map(unequal_bytes, range(MARKS))) >= least


def find_classes(members: DataFrame, sketched: DataFrame, words: DataFrame, threshold: float) -> DataFrame:
    """(id, root) of the texts that verified links connect, for the members (key, id, own, shingles, even) of all buckets;
    ``sketched`` has (id, bands, marks) for each text.

    The first leader of a bucket is the member with the smallest own share, which copies of one text have in common
    most. Texts of one class need no more comparisons with each other. So the next leaders are members outside the
    bucket's largest class: one more, then 16 times as many in each round, until each has met all members of other
    classes or joined the largest. All of them lead at once as soon as they are no more than the next round's leaders.
    """
    classes, last, leaders = None, None, 1
    attributes = ["id", "own", "shingles", "even", "root"]
    members = members.withColumn("root", F.col("id")).withColumn("open", F.lit(True))
    while True:
        part = F.pmod(F.xxhash64("id", F.lit(leaders)), F.lit(leaders))
        if classes is not None:
            part = F.when(F.col("others") <= 16 * leaders, F.xxhash64("id")).otherwise(part)
        heads = stored(members.filter("open").groupBy("key", part).agg(
            F.min(F.struct("own", *[c for c in attributes if c != "own"])).alias("head")).select(
            "key", *[F.col(f"head.{c}").alias(f"l_{c}") for c in attributes]), "leaders")
        unknown = (F.col("root") != F.col("l_root")) & may_be_similar(threshold)
        led = heads
        if classes is not None:
            # Two texts may share many buckets: they are paired in the first that has one of them as its leader.
            led = heads.join(heads.groupBy("l_id").agg(F.collect_set("key").alias("l_keys")), "l_id").join(
                sketched.select(F.col("id").alias("l_id"), F.col("marks").alias("l_marks")), "l_id")
            members = members.join(heads.select("key", F.col("l_id").alias("id"), F.lit(True).alias("leads")), ["key", "id"], "left")
            # Of two leaders of one bucket, the larger id is the member that meets the other.
            unknown &= F.col("leads").isNull() | (F.col("id") > F.col("l_id"))
            unknown &= registers_agree(threshold) & (F.col("key") == F.array_min(F.array_intersect("bands", "l_keys")))
        pairs = stored(members.join(led, "key").filter(unknown).select("id", F.col("l_id").alias("leader")).distinct(), "pairs")
        tested = stored(compared(pairs, words), "compared-pairs")
        links = tested.filter(F.col("alike") >= threshold).select(F.col("id").alias("a"), F.col("leader").alias("b"))
        first_round = classes is None
        if first_round:
            classes = components(links)
        elif not links.isEmpty():
            classes = components(links.union(classes.select("id", "root")))
        members = members.drop("root", "open", "leads", "others").join(heads.select("key", F.col("l_id").alias("id")), ["key", "id"], "left_anti")
        members = members.join(classes, "id", "left").withColumn("root", F.coalesce("root", "id"))
        largest = members.groupBy("key", "root").count().groupBy("key").agg(
            F.max(F.struct("count", "root")).alias("largest"), (F.sum("count") - F.max("count")).alias("others")).filter("others > 0")
        members = members.join(largest, "key").withColumn("open", F.col("root") != F.col("largest.root")).drop("largest")
        if first_round:
            members = members.join(sketched, "id")
        members = stored(members, "bucket-members")
        discard(heads, pairs, tested, *([] if last is None else [last]))  # this round's members hold all that the next needs
        last = members
        if members.isEmpty():
            return classes
        leaders *= 1 if first_round else 16


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """(id, text_hash, class_id) for every row of ``docs``: documents of one class are linked by similar texts.

    The class id is the smallest document id in the class. Texts without words, NULL included, are equal texts and
    form one class. Rows without id belong to the class of their words, but cannot link other texts.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text"), word_hashes(F.col(text)).alias("words"))
    sketched = stored(sketches(rows), "sketches")
    first = sketched.filter("id IS NOT NULL").groupBy("copies_1", "copies_2").agg(
        F.min(F.struct("id", "text", "bands", "marks")).alias("first"))
    first = stored(first.select("copies_1", "copies_2", "first.*"), "distinct-texts")
    buckets = first.select("id", "text", F.explode("bands").alias("key"))
    shared = buckets.groupBy("key").agg(F.count("*").alias("held")).filter("held > 1")
    buckets = stored(buckets.join(shared, "key", "left_semi"), "buckets")
    # From here on, a text is known by the hash of its id and its text: an id may stand on several rows.
    node = lambda: F.struct("id", "text")
    members = buckets.select("key", node().alias("id"))
    words = stored(rows.join(buckets.select("id", "text").distinct(), ["id", "text"], "left_semi").select(
        node().alias("id"), "words").dropDuplicates(["id"]), "candidate-words")
    linkable = stored(own_shares(words).filter(F.col("own") <= 1 - threshold + 1e-9), "own-shares")
    with shuffled_joins(docs.sparkSession):  # the many small tables of all rounds would add up in the driver
        classes = find_classes(members.join(linkable, "id"), first.select(node().alias("id"), "bands", "marks"), words, threshold)
    classes = classes.select(
        F.col("id.id").alias("id"), F.col("id.text").alias("text"), F.col("root.id").alias("root"))
    named = first.join(classes, ["id", "text"], "left").select(
        "copies_1", "copies_2", F.coalesce("root", "id").alias("class_id"))
    return sketched.join(named, ["copies_1", "copies_2"], "left").select(
        F.col("id").alias(id_col), F.col("text").alias("text_hash"), "class_id")


def keep_one_per_class(docs: DataFrame, threshold: float = 0.8, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` with the document of the smallest id of each class only; its columns stay as they are."""
    classes = near_duplicate_classes(docs, threshold, text, id_col)
    spare = classes.filter(~F.col("class_id").eqNullSafe(F.col(id_col))).select(
        F.col(id_col).alias("spare_id"), F.col("text_hash").alias("spare_text")).distinct()
    own = F.xxhash64(docs[text])
    kept = docs.join(spare, docs[id_col].eqNullSafe(spare["spare_id"]) & (own == spare["spare_text"]), "left_anti")
    # Rows that repeat both id and text are one document.
    return kept.withColumn("near_duplicate_text", F.xxhash64(text)).dropDuplicates(
        [id_col, "near_duplicate_text"]).select(*docs.columns)
