"""Clean a corpus and pack it for training, stage by stage.

Each stage takes (spark, docs, folder of the source tables) and returns a
DataFrame, which is written as Parquet and read again as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridestack.llm import exact, jobs, language, simhash
from ridestack.llm.shared import written


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in some language, labelled with it; texts without a letter go."""
    return language.in_known_language(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of identical texts."""
    return exact.without_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates by SimHash."""
    return simhash.without_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return jobs.pack_documents(docs)


STAGES = [
    ("language", identify_language),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
