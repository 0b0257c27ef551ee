"""Corpus jobs by name: job(spark, base_dir) reads whole tables below base_dir and returns the result."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from txnscore.llm import decontamination, mixing, ngram_join, page_text, quality_neighbours, quality_rules, secret_scan, suffix_dedup, token_alignment, token_counts, url_rules, warc
from txnscore.sources.tables import read_table
from txnscore.sources.workspace import shared_path


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near-duplicates each document belongs to: 5-word shingles, Jaccard similarity of 0.8 or more."""
    return ngram_join.similar_groups(read_table(spark, base_dir, "documents"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of each document for the byte-level BPE tokenizer in the folder TOKENIZER_DIR names."""
    return token_counts.token_counts(read_table(spark, base_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def document_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents pass quality rules that reject few good ones, by measured counts."""
    return quality_rules.quality_report(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def page_main_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article text of each web page."""
    return page_text.page_texts(read_table(spark, base_dir, "pages"))


def source_mixing(spark: SparkSession, base_dir: str) -> DataFrame:
    """The probability to keep each document so that sources, languages and topics get their target shares."""
    return mixing.mixing_report(read_table(spark, base_dir, "documents"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where credentials stand in each document."""
    return secret_scan.secret_report(read_table(spark, base_dir, "documents"))


def document_quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document is good text, judged by its most similar labelled ones."""
    return quality_neighbours.quality_scores(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def page_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which page addresses the allow and block rules admit."""
    return url_rules.url_report(read_table(spark, base_dir, "pages"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents repeat passages of the evaluation benchmark, and how much of them."""
    return decontamination.leak_report(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document repeats passages of 50 bytes of documents with smaller ids, and a digest of the rest."""
    return suffix_dedup.without_repeats(read_table(spark, base_dir, "documents")).drop("kept")


def token_alignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each document's tokens line up between a byte-level BPE tokenizer and a sentencepiece one, both in the folder TOKENIZER_DIR names."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return token_alignment.alignment_report(read_table(spark, base_dir, "documents"), *files)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every web page as it stands in WARC archives in the shared folder: stored in full, or as a copy of another page."""
    return warc.archive_report(read_table(spark, base_dir, "pages"), shared_path(spark, "archives", uuid.uuid4().hex))
