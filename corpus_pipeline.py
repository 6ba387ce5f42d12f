"""From raw documents to training tokens, stage by stage.

Toxic documents go, one document of each group of near copies stays, documents that
hold benchmark items go, and the rest is encoded.  Every stage works on all that the
one before it kept; its result is stored as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import bpe_tree, decontamination, simhash_gray, toxic_spans
from ledgerloom.llm.jobs import load_tokenizer_definition
from ledgerloom.session import new_run_dir
from ledgerloom.sources.tables import read_table


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` without toxic documents, as the labels of ``sf_dir`` mark them.

    NULL and empty texts stay; repeated rows stay or go together.
    """
    return toxic_spans.drop_toxic(docs, toxic_spans.fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest ``doc_id``.

    Texts without words are copies of each other.  Repeated rows of one ``doc_id`` stay or
    go together, and rows without a ``doc_id`` stay.
    """
    copies = simhash_gray.near_duplicate_components(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def keep_unseen(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` without documents that hold an item of the benchmark; NULL and empty texts stay."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``(doc_id, n_tokens, ids)`` for every row of ``docs``; NULL and empty texts have no tokens."""
    encoded = bpe_tree.encode_documents(docs, load_tokenizer_definition(), decode=False)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", keep_civil),
    ("near copies", keep_distinct),
    ("benchmark items", keep_unseen),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the documents of ``sf_dir``; each stage's result stays in the shared folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
