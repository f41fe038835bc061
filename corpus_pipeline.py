"""The corpus pipeline: from raw documents to packed training sequences."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorgrid.llm import queries
from sensorgrid.session import scratch_path
from sensorgrid.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return only(docs, queries.quality_report(docs).where("kept"))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every set of equal texts."""
    return only(docs, queries.exact_duplicate_report(docs).where("kept"))


def keep_different(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group of near duplicates."""
    return only(docs, queries.near_duplicate_report(docs).where("component_id = doc_id"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources meet their target weights."""
    copies = F.sequence(F.lit(1), F.col("copies").cast("int"))
    repeated = queries.source_mix_report(docs).where("copies > 0").select("doc_id", F.explode(copies)).select("doc_id")
    return docs.join(repeated, "doc_id").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where every document's tokens lie in the training sequences."""
    return queries.packing_report(docs)


def only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    return docs.join(chosen.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


STAGES = [
    ("quality_rules", keep_good),
    ("exact_dedup", keep_distinct),
    ("near_dedup", keep_different),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is stored and read again by the next."""
    docs = read_table(spark, sf_dir, "documents")
    folder = scratch_path(spark, "corpus-pipeline")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
