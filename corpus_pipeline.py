"""From raw documents to training tokens, in five stages.

Quality rules drop bad documents, exact and near duplicates leave one document
each, the sources are mixed to their target weights, and the mix is encoded.
Every stage is written as Parquet and read again by the next, so a stage that
fails is repeated alone.

Run it with `python corpus_pipeline.py <folder with documents.parquet> <new output folder>`.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termledger.llm import bpe, exact_dedup, mixing, quality_rules, simhash
from termledger.sources.store import remove_staged, stage, unstage


def drop_bad_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and come from a host that does."""
    return quality_rules.keep_good_documents(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text."""
    return exact_dedup.keep_first_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each group of near-duplicates."""
    return simhash.keep_one_of_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, in training order."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix, with its `position`, by which they sort in training order."""
    placed = docs.select("text", F.struct("doc_id", mixing.stored_position().alias("position")).alias("row"))
    return bpe.encode_documents(placed, bpe.word_vocabulary(), id_column="row").select("row.*", "ids")


STAGES = [
    ("quality rules", drop_bad_documents),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("source mixing", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents` and return the last one's rows."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, step in STAGES:
        before, docs = docs, stage(step(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
        unstage(before)
    return docs


if __name__ == "__main__":
    from termledger.session import build_session

    source, target = sys.argv[1:]
    session = build_session()
    run(session, source).write.parquet(target)
    remove_staged(session)
