"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the session, the documents
its predecessor kept and the table folder; all but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.llm import exact_dedup, near_dedup, packing, quality, toxicity
from eventide.llm.tables import stored
from eventide.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.keep_good_documents(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a classifier, trained on the folder's labels, calls toxic."""
    return toxicity.drop_toxic_documents(docs, read_table(spark, data_dir, "labels", "doc_id", "toxic"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_dedup.drop_near_copies(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the documents of a table folder through all stages."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
