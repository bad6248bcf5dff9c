"""Prompt tables: render records as tagged text, clean stored prompts, split
them into lines and decode printed lists."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.literals import decode_string_list
from ..functions.prompts import clean_prompt, prompt_lines, render_prompt
from ..session import ship_package


def render_prompts(records: DataFrame, keep=("source_file", "name")) -> DataFrame:
    """One tagged multi-line prompt per record (repeated rows kept)."""
    return records.select(*keep, render_prompt().alias("prompt"))


def with_prompt(records: DataFrame) -> DataFrame:
    """All columns of the records plus their rendered ``prompt``."""
    return records.withColumn("prompt", render_prompt())


def clean_prompts(prompts: DataFrame, key: str = "prompt_id", text_col: str = "prompt") -> DataFrame:
    """Normalised prompts (NULL stays NULL)."""
    return prompts.select(key, clean_prompt(F.col(text_col)).alias("prompt_clean"))


def split_prompt_lines(prompts: DataFrame, key: str = "prompt_id", text_col: str = "prompt") -> DataFrame:
    """One row per line of each stored prompt, numbered from 0."""
    return (prompts.where(F.col(text_col).isNotNull())
            .select(key, F.posexplode(prompt_lines(F.col(text_col))).alias("line_no", "line"))
            .select(key, F.col("line_no").cast("int"), "line"))


@F.pandas_udf(T.ArrayType(T.StringType()))
def _decode_lists(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([decode_string_list(t) for t in texts])


def decode_prompt_lists(prompts: DataFrame, key: str = "prompt_id", text_col: str = "prompt") -> DataFrame:
    """Printed lists of strings back to ``array<string>``; anything that is
    not such a literal gives NULL."""
    ship_package(prompts.sparkSession)
    return prompts.select(key, _decode_lists(F.col(text_col)).alias("items"))
