"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents
that the step before it kept and the folder of the source tables. Between
steps the documents are written and read again, so a lost executor costs no
more than the step that is running.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cartwheel.llm import exact_copies, near_copies, packing, quality, substrings
from cartwheel.llm.tables import read_corpus_table
from cartwheel.session import job_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = read_corpus_table(spark, tables_dir, "labels", "doc_id", "quality", "toxic")
    return quality.drop_low_quality(docs, labels)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return near_copies.drop_near_copies(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have."""
    return substrings.drop_repeats(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of training sequences, with their token ids."""
    return packing.pack(docs, os.environ["TOKENIZER_DIR"], with_ids=True)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    folder = job_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
