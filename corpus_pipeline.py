"""The corpus pipeline: from raw documents to a clean training sample with balanced sources.

Junk goes first, as it is cheapest to find; then near-duplicates, so that later
stages read less; then benchmark passages and secrets; sampling comes last,
because its shares have to hold for what is left.

Documents with a null or empty text fail the quality rules. Repeated rows are one document, of which
one stays. A null source or language is a value of its own, and an empty table gives an empty sample.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from txnscore.llm.decontamination import without_leaks
from txnscore.llm.mixing import mixed
from txnscore.llm.ngram_join import one_per_group
from txnscore.llm.quality_rules import good_documents
from txnscore.llm.secret_scan import without_secrets
from txnscore.sources.tables import read_table
from txnscore.sources.workspace import shared_path


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality rules reject go."""
    return good_documents(docs, read_table(spark, base_dir, "labels"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return one_per_group(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that repeat a passage of the benchmark go."""
    return without_leaks(docs, read_table(spark, base_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents stay; credentials in them are replaced."""
    return without_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """A sample whose words have the target shares by source, language and topic."""
    out = mixed(docs)
    added = out.columns[len(docs.columns):]  # topic, words, probability and fate, under names that docs leaves free
    return out.where(f"`{added[-1]}`").drop(added[-1])


STAGES = [
    ("quality rules", keep_good),
    ("n-gram Jaccard join", keep_one_per_group),
    ("benchmark decontamination", drop_leaks),
    ("secret scans", mask_secrets),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents table; each writes its result to the shared folder for the next."""
    docs = read_table(spark, base_dir, "documents")
    folder = shared_path(spark, "corpus_pipeline", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
