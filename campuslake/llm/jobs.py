"""One entry point per corpus job: each takes the session and a folder of Parquet tables and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campuslake.llm import copies, decontaminate, editprint, html_text, langid, lines, mix, quality, secrets, shards, simhash
from campuslake.sources.tables import read_table


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle all documents into eight training shards and report each one's place."""
    return shards.shard_report(read_table(spark, folder, "documents"))


def find_document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of passwords, keys and random tokens in every document."""
    return secrets.secret_report(read_table(spark, folder, "documents"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items word for word."""
    return decontaminate.passage_report(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, told from its text."""
    return langid.language_report(read_table(spark, folder, "documents"))


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Article text of every web page."""
    return html_text.page_text_report(read_table(spark, folder, "pages"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from labelled ones."""
    return quality.quality_report(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def fingerprint_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Edit-distance fingerprints of every document and of an edited copy."""
    return editprint.edit_report(read_table(spark, folder, "documents"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_report(read_table(spark, folder, "documents"))


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one, exactly or nearly."""
    return lines.line_report(read_table(spark, folder, "documents"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into a mix of all sources by weight."""
    return mix.mix_report(read_table(spark, folder, "documents"))


def find_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which copy of every document's text stays when exact duplicates go."""
    return copies.copy_report(read_table(spark, folder, "documents"))
