"""Removal of runs of lines that already occurred earlier in the collection.

Winnowing over line hashes: a window is the shortest run of lines that holds ``min_words`` words, either from a given
line on or up to a given line, and the line with the smallest hash in it is its fingerprint. Two places that share a run
of that many words share all windows of the run, hence the fingerprints too. Places with the same fingerprint are joined,
and a match is extended from it to both sides, to the edges of the window. Each line of a run has ``min_words`` words of
the run up to its end or else from the run's start past it, so the matched windows make up the whole repeated run, however
long. Each run stays where it occurs first, by document id and line, and goes everywhere else.

Only DataFrame operations: line hashes are shuffled, never texts, except once to put the result together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BREAK = "\n"


def _lines(text: Column) -> Column:
    return F.split(text, BREAK, -1)


def line_windows(docs: DataFrame, text: str, id_col: str, min_words: int) -> DataFrame:
    """(place, last, anchor, before, after) for each window.

    ``place`` is (document, line) of the window's first line, ``last`` its last line, ``anchor`` the smallest line
    hash in it, and ``before`` and ``after`` are hashes of the lines on both sides of the anchor. Blank lines are
    skipped. A document is known by its id and the hash of its text, so that rows with equal ids do not mix.
    """
    rows = docs.filter(F.col(text).isNotNull()).select(
        F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("text")).alias("doc"), _lines(F.col(text)).alias("lines"))
    lines = rows.select("doc", F.posexplode("lines").alias("line", "content")).select(
        "doc", "line", F.trim("content").alias("content")).filter("content != ''")
    lines = lines.select("doc", "line", F.xxhash64("content").alias("hash"),
                         F.size(F.split("content", r"\s+")).alias("words"))
    # One shuffle by document serves the removal of repeated rows and all windows.
    lines = lines.repartition("doc").distinct()
    in_order = Window.partitionBy("doc").orderBy("line")
    lines = lines.withColumn("offset", F.sum("words").over(in_order.rowsBetween(Window.unboundedPreceding, -1)))
    lines = lines.withColumn("offset", F.coalesce("offset", F.lit(0))).withColumn("end", F.col("offset") + F.col("words"))
    # From a line on, the lines that start within the next min_words words are the shortest run with that many; up to a
    # line, those that end within the last min_words words.
    ahead = Window.partitionBy("doc").orderBy("offset").rangeBetween(0, min_words - 1)
    behind = Window.partitionBy("doc").orderBy("end").rangeBetween(1 - min_words, 0)
    lines = lines.select("doc", "words", *(
        F.struct(F.min("line").over(run).alias("line"), F.max("line").over(run).alias("last"),
                 F.sum("words").over(run).alias("held"), F.collect_list("hash").over(run).alias("hashes")).alias(name)
        for name, run in (("ahead", ahead), ("behind", behind))))
    # A run up to a line that needs this line for its words is also the shortest from its first line on.
    other = F.when(F.col("behind.held") - F.col("words") >= min_words, F.col("behind"))
    windows = lines.select("doc", F.inline(F.array("ahead", other))).filter(F.col("held") >= min_words)
    at = F.array_position("hashes", F.array_min("hashes")).cast("int")
    return windows.select(
        F.struct("doc", "line").alias("place"), "last", F.array_min("hashes").alias("anchor"),
        F.xxhash64(F.slice("hashes", F.lit(1), at - 1), F.lit("before")).alias("before"),
        F.xxhash64(F.slice("hashes", at + 1, F.size("hashes")), F.lit("after")).alias("after"))


def repeated_lines(docs: DataFrame, text: str = "text", id_col: str = "doc_id", min_words: int = 50) -> DataFrame:
    """(doc, lines) with the numbers of the lines that lie in a repeated run, for documents that have any."""
    windows = line_windows(docs, text, id_col, min_words)
    match = ["anchor", "before", "after"]
    # One row for each content that occurs more than once: later places meet only the first, not each other.
    first = windows.groupBy(*match).agg(F.min("place").alias("first"), F.count("*").alias("places")).filter("places > 1")
    later = windows.join(first.drop("places"), match).filter(F.col("place") > F.col("first"))
    return later.select(F.col("place.doc").alias("doc"), F.explode(F.sequence("place.line", "last")).alias("line")).groupBy(
        "doc").agg(F.collect_set("line").alias("lines"))


def remove_repeated_runs(docs: DataFrame, text: str = "text", id_col: str = "doc_id", min_words: int = 50) -> DataFrame:
    """``docs`` with repeated runs of at least ``min_words`` words cut from ``text``; all other columns as they are.

    Every row stays. A text whose lines all repeat becomes empty; NULL and empty texts, and shorter repeats, are kept
    unchanged. Rows that repeat both id and text are one document and keep the same text. Lines are compared without
    the blanks around them. A column named ``repeated_run_lines`` must not exist in ``docs``.
    """
    found = repeated_lines(docs, text, id_col, min_words).select(
        F.col("doc.id").alias("repeated_run_id"), F.col("doc.text").alias("repeated_run_text"),
        F.col("lines").alias("repeated_run_lines"))
    lines = _lines(F.col(text))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("repeated_run_lines"))
    cut = F.array_join(F.transform(kept, lambda i: F.get(lines, i)), BREAK)
    joined = docs.join(found, docs[id_col].eqNullSafe(found["repeated_run_id"])
                       & (F.xxhash64(docs[text]) == found["repeated_run_text"]), "left")
    return joined.withColumn(text, F.when(F.col("repeated_run_lines").isNull(), F.col(text)).otherwise(cut)).select(*docs.columns)
