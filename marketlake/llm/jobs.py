"""Jobs over the text tables of a folder: each takes (spark, data_dir) and returns a DataFrame.

The folder holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding) as Parquet. Tokenizer files are read from the
folder that the environment variable TOKENIZER_DIR names, unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import (decontamination, hard_negatives, html_text, language_id, line_dedup, near_dedup, passage_dedup,
                            pieces, sharding, token_alignment, token_counts, topk_search, toxicity)
from marketlake.llm.batches import fold

#: Rows of this fold are never learned from, so that predictions for them show the accuracy on new texts.
HELD_OUT_FOLD = 2
SHARDS = [f"shard-{i:03d}" for i in range(64)]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _with_fold(predicted: DataFrame) -> DataFrame:
    others = [c for c in predicted.columns if c != "doc_id"]
    return predicted.select("doc_id", (fold(F.col("doc_id")) == HELD_OUT_FOLD).alias("held_out"), *others)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, predicted from its text; held-out rows took no part in training."""
    docs = table(spark, data_dir, "documents")
    model = language_id.fit(docs.filter(fold(F.col("doc_id")) != HELD_OUT_FOLD))
    return _with_fold(language_id.identify(docs, model))


def toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """A model learned from the labelled documents outside the held-out fold."""
    labels = table(spark, data_dir, "labels").filter(fold(F.col("doc_id")) != HELD_OUT_FOLD)
    return toxicity.fit(docs, labels)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; held-out rows took no part in training."""
    docs = table(spark, data_dir, "documents")
    return _with_fold(toxicity.score(docs, toxicity_model(spark, docs, data_dir)))


def document_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the runs of lines that occur earlier in the collection."""
    return line_dedup.remove_repeated_runs(table(spark, data_dir, "documents").select("doc_id", "text"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector by exact inner product of their whole-number weights."""
    return topk_search.top_k(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item and the number of edits."""
    return decontamination.contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")).drop("text_hash")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document, named by its smallest document id."""
    return near_dedup.near_duplicate_classes(table(spark, data_dir, "documents")).drop("text_hash")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract(table(spark, data_dir, "pages"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text again."""
    return pieces.encode(table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    return token_counts.count_tokens(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document among 64, by its id."""
    return sharding.place(table(spark, data_dir, "documents").select("doc_id"), ["doc_id"], SHARDS)


def document_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies align in every document, with a digest of the aligned groups."""
    return token_alignment.align(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                 tokenizer_file("piece_bpe_32k.model")).withColumnRenamed("groups", "groups_sha256")


def document_passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document belong to passages that stand earlier too, with a digest of the words left."""
    kept = passage_dedup.remove_repeated_passages(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector. Every seventh vector gets the next label, as wrongly labelled rows do."""
    shifted = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, shifted)
