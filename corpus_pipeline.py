"""Corpus preparation: from raw documents to packed training sequences.

The stages run in the order of ``STAGES``. Each takes what its predecessor kept and each
result is written as Parquet before the next stage reads it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.llm import line_runs, packing, repeated_text, simhash, toxicity
from ledgerlift.session import ensure_checkpoint_dir
from ledgerlift.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the severity model, fitted to the ``labels`` table, does not rate toxic."""
    examples = read_table(spark, sf_dir, "documents", ["doc_id", "text"])
    model = toxicity.train_severity(examples, read_table(spark, sf_dir, "labels", ["doc_id", "toxic"]))
    return toxicity.drop_toxic(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without later copies of repeated line runs; those left without text go."""
    return line_runs.without_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row, one with the lowest id, of every group of near copies."""
    return simhash.keep_one_per_group(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the byte strings that stand elsewhere too; those left without text go."""
    return repeated_text.drop_repeated_text(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents, placed in training sequences."""
    return packing.packed_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_copies),
    ("repeated text", cut_repeated_text),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the ``documents`` table; returns the packed pieces.

    Stage results are kept in a new folder of the session's shared checkpoint location.
    """
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
