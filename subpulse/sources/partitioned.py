"""One output per size class, and the manifest of finished classes.

Each class has its own folder ``output=results_<lo>_<hi>``, and writing a class
replaces that folder alone.  The manifest is a small append-only
table recording each finished class; it is written after the data, so a
class counts as finished only once its rows are safely stored (a class with
no accepted rows is recorded too, and is not retried).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .fs import exists

OUTPUT = "output"
MANIFEST_SCHEMA = T.StructType([
    T.StructField("size_class", T.StringType()),
    T.StructField("finished_at", T.TimestampType()),
])


def output_name(classes: DataFrame) -> DataFrame:
    """``size_class, output``: the output name ``results_<lo>_<hi>`` of each class."""
    return classes.select("size_class", F.concat(F.lit("results_"), F.col("lo").cast("string"),
                                                 F.lit("_"), F.col("hi").cast("string")).alias(OUTPUT))


def write_by_size_class(rows: DataFrame, classes: DataFrame, path: str) -> None:
    """Write one output per row of ``classes``, replacing exactly those outputs;
    a class without rows gets an empty one.

    ``rows`` is read once per class, so it should be a stored table.  A large
    class is split over as many files as its size asks for.
    """
    for size_class, name in output_name(classes).collect():  # the fixed size classes
        (rows.where(F.col("size_class") == size_class).drop("size_class").hint("rebalance")
         .write.mode("overwrite").parquet(f"{path}/{OUTPUT}={name}"))


def read_by_size_class(spark: SparkSession, path: str, classes: DataFrame, columns) -> DataFrame:
    """All outputs read back, with ``size_class`` recovered from the output name."""
    stored = spark.read.parquet(path)
    return stored.join(output_name(classes), OUTPUT).select(*columns)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    if exists(spark, path):
        return spark.read.schema(MANIFEST_SCHEMA).parquet(path)
    return spark.createDataFrame([], MANIFEST_SCHEMA)


def record_finished(spark: SparkSession, path: str, finished: DataFrame) -> None:
    """Append the given classes to the manifest."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    (finished.select("size_class", F.lit(now).cast("timestamp").alias("finished_at"))
     .write.mode("append").parquet(path))
