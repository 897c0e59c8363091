"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes what the one before it kept, written as Parquet and read again,
so a stage can be looked at or run again by itself.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tokenferry.llm.contamination import clean_documents
from tokenferry.llm.cotraining import accepted_documents, good_labels
from tokenferry.llm.pieces import MODEL_FILE, round_trip_digests
from tokenferry.llm.repeats import without_repeats
from tokenferry.llm.rows import read, staged
from tokenferry.llm.simhash import keep_one_each


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return accepted_documents(docs, good_labels(spark, sf_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_each(docs)


def repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the long strings that stand anywhere else too."""
    return without_repeats(docs)


def contamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a telling share of benchmark passages."""
    return clean_documents(docs, read(spark, sf_dir, "benchmark"))


def pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of the text they decode to."""
    return round_trip_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


STAGES = [
    ("quality classifier", quality),
    ("near-duplicates", near_duplicates),
    ("repeated passages", repeats),
    ("benchmark decontamination", contamination),
    ("piece encoding", pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
