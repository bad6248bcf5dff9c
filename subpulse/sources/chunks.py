"""Numbered chunks of the post dump."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def read_chunk_range(posts: DataFrame, start: int, stop: int, chunk_col: str = "chunk") -> DataFrame:
    """All rows of chunks ``start`` to ``stop`` inclusive, as one table.

    The range is a plain filter on the chunk column, so it reaches the scan:
    a pushed Parquet filter, or partition pruning when the dump is stored
    partitioned by chunk.
    """
    return posts.where(F.col(chunk_col).between(start, stop))
