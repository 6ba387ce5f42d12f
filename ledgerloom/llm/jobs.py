"""The operators of this subpackage applied to the whole tables of a data folder.

Every function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import (
    bpe_tree,
    class_ngrams,
    decontamination,
    importance,
    repeated_passages,
    sharding,
    simhash_gray,
    tokenizer_links,
    toxic_spans,
    url_templates,
)
from ledgerloom.sources.tables import read_table

URL_RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
SHARDS = 16
TOXICITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10
TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def _held_out(folds: int) -> Column:
    """True for the share of documents, by a checksum of their id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(False))


def read_tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def load_tokenizer_definition(folder: str | None = None) -> str:
    """The tokenizer's JSON text, from ``folder`` or the one that TOKENIZER_DIR names."""
    return read_tokenizer_file(TOKENIZER, folder).decode()


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by given rules and by learned path templates; labels are those of quality."""
    labels = read_table(spark, data_dir, "labels").select(F.col("doc_id").alias("page_id"), F.col("quality").alias("good"))
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_templates.judge_urls(pages.join(labels, "page_id", "left"), URL_RULES)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place where a document holds a benchmark item, exact or edited."""
    return decontamination.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is toxic, learned from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~_held_out(TOXICITY_FOLDS))
    scored = toxic_spans.score_toxicity(docs, toxic_spans.fit_toxicity(docs, labels))
    return scored.select(
        "doc_id",
        _held_out(TOXICITY_FOLDS).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "spans",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in shards of near equal bytes, copies together."""
    placed = sharding.assign_shards(read_table(spark, data_dir, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of each document under a class-based model of nine tenths of them."""
    docs = read_table(spark, data_dir, "documents")
    scored = class_ngrams.score_texts(docs, docs.where(~_held_out(LANGUAGE_MODEL_FOLDS)))
    return scored.select(
        "doc_id", _held_out(LANGUAGE_MODEL_FOLDS).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    encoded = bpe_tree.encode_documents(read_table(spark, data_dir, "documents"), load_tokenizer_definition())
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near copies that it belongs to."""
    return simhash_gray.near_duplicate_components(read_table(spark, data_dir, "documents"))


def drawn_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, a tenth of them drawn and ranked so that their words are distributed like the benchmark's."""
    return importance.draw_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer cover each document, and how common their links are."""
    definition, model = read_tokenizer_file(BYTE_TOKENIZER).decode(), read_tokenizer_file(PIECE_TOKENIZER)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    linked = tokenizer_links.link_tokens(read_table(spark, data_dir, "documents"), definition, model, digest)
    return linked.withColumnRenamed("groups", "groups_sha256")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats passages of earlier ones, and a digest of what is left."""
    left = repeated_passages.drop_repeated_passages(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
