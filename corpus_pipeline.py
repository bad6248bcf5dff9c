"""Raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; :func:`run`
writes every result as Parquet and reads it again for the next stage, so a failed
run loses one stage at most.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subpulse.llm.decontamination import find_benchmark_passages
from subpulse.llm.language import UNKNOWN, fit_languages, identify_languages
from subpulse.llm.near_duplicates import near_duplicates
from subpulse.llm.packing import pack_documents
from subpulse.llm.personal_data import mask_personal_data
from subpulse.llm.queries import tokenizer_path
from subpulse.session import materialize
from subpulse.sources.tables import read_table

MIN_LANGUAGE_SCORE = 0.5


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``dropped``; rows without an id stay.  The ids
    are written first, so that Spark knows whether they are few."""
    ids = materialize(dropped.select(F.col("doc_id").alias("dropped_id")), "dropped-ids")
    return docs.join(ids, docs["doc_id"] == ids["dropped_id"], "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters, or in no language of the labelled ones.
    Where no document names its language there is nothing to go by, and all stay."""
    model = fit_languages(docs)
    if not model.languages:
        return docs
    found = identify_languages(docs, model)
    return _without(docs, found.where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < MIN_LANGUAGE_SCORE)))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group."""
    return _without(docs, near_duplicates(docs).where("not kept"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    found = find_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"))
    return _without(docs, found.select("doc_id").distinct())


def mask_personal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind and bring ``n_chars`` up to date."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("languages", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_passages),
    ("personal_data", mask_personal),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
