"""Turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame that is
written before the next stage reads it.  All stages but the last return the
columns of the documents table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from quire.llm.boilerplate_lines import remove_widespread_lines
from quire.llm.pivotal_mixing import WORD, mix_sources
from quire.llm.quality_classifier import fit_quality, quality_score
from quire.llm.queries import GOOD_QUALITY, ranks_path, table
from quire.llm.signature_join import similar_groups
from quire.llm.slack_packing import pack_documents
from quire.session import shared_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    machine = fit_quality(docs, table(spark, base_dir, "labels"))
    return docs.where(quality_score(machine) >= GOOD_QUALITY)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Remove widespread lines, and the documents that had nothing else."""
    cleaned = remove_widespread_lines(docs)
    return cleaned.where((F.col("removed_lines") == 0) | F.col("text").rlike(WORD)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document, the one with the least id, of each group of near duplicates."""
    later = similar_groups(docs).where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or drop documents until the sources have their target weights."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of all documents in windows of 1024."""
    return pack_documents(docs, ranks_path())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("source mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``base_dir``; each result goes to the shared folder."""
    folder = f"{shared_dir(spark)}/corpus_pipeline/{uuid.uuid4().hex}"
    docs = table(spark, base_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
