"""Tables that only grow, read as one current row per key.

New rows are appended with a plain Parquet write, so a small batch costs what it
holds.  Reading picks the latest row of every key with one partial aggregate.
The order comes from the rows themselves: appending rows again, late or in other
batches changes nothing, and a batch written twice after a failure does no harm.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .fs import exists


class LatestRows:
    """``key`` and ``order`` are expressions over the stored ``columns``; of rows
    with one key, that with the largest order counts."""

    def __init__(self, spark: SparkSession, path: str, columns: Sequence[str], key: Sequence[Column | str],
                 order: Column | str):
        self.spark, self.path, self.columns = spark, path, list(columns)
        self.key, self.order = list(key), order

    def exists(self) -> bool:
        return exists(self.spark, self.path)

    def append(self, rows: DataFrame) -> None:
        rows.select(*self.columns).write.mode("append").parquet(self.path)

    def history(self) -> DataFrame:
        """All rows ever appended."""
        return self.spark.read.parquet(self.path)

    def read(self) -> DataFrame:
        """The current rows; the first append must have taken place."""
        keys = [(F.col(k) if isinstance(k, str) else k).alias(f"_key{i}") for i, k in enumerate(self.key)]
        return (self.history().groupBy(*keys).agg(F.max_by(F.struct(*self.columns), self.order).alias("_latest"))
                .select("_latest.*"))
