"""Corpus jobs over the tables of a data folder: ``(spark, data_dir) -> DataFrame``.

Jobs that need a tokenizer read the file named below from the folder in the
environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir
from ..sources.tables import read_table
from .backoff_scores import score_texts
from .decontamination import find_benchmark_passages
from .fill_in_middle import arrange_documents, restore_documents
from .html_wrappers import extract_main_text
from .language import fit_languages, identify_languages
from .near_duplicates import near_duplicates
from .packing import pack_documents
from .personal_data import BASE_KINDS, find_personal_data, spans_text
from .quality_rules import fit_quality_rules, judge_quality
from .repeated_text import remove_repeated_text
from .token_files import read_token_summaries, write_token_files

TOKENIZER_FILE = "word_bpe_49k.json"


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, percent=85)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the
    labelled ones; ``held_out`` marks the quarter kept for measuring accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files, then read them back: where each
    document starts, how long it is, and a checksum of its ids."""
    path = fresh_dir(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_path(), end_id=2)
    return read_token_summaries(spark, path)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 512 to 8,192 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path())


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold e-mail and IP addresses, card and phone numbers, and
    what else the checks confirm."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(spans_text(base), 256).alias("base_sha256"),
                        spans_text(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document, and whether learned rules keep it."""
    docs = read_table(spark, data_dir, "documents")
    rules = fit_quality_rules(docs, read_table(spark, data_dir, "labels"))
    return judge_quality(docs, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every crawled page, without what surrounds it."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is text of 400 bytes or more that occurs elsewhere,
    and the ``text`` without it."""
    return remove_repeated_text(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text")


def fill_in_middle_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document arranged for filling in its middle, and restored from that."""
    arranged = arrange_documents(read_table(spark, data_dir, "documents"))
    return restore_documents(arranged).select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256",
                                              F.col("text_sha256").alias("restored_sha256"))


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log-probability of every document under a model of six sevenths of them;
    ``held_out`` marks the rest."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                                               "base_score", "score")
