"""Incremental jobs under Structured Streaming.

Each job reads appended rows with a file stream source, and ``foreachBatch``
appends what it makes of them to plain tables (:class:`~subpulse.sources.store.
LatestRows`), from which the current rows are read.  The stream's checkpoint
records which files were consumed; a batch written twice after a crash changes no
result, and a restart picks up exactly the unconsumed files.
``trigger(availableNow=True)`` drains what is there and stops; a scheduler
re-runs the same job to pick up later appends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators import harvest as H
from ..operators import vectors as V
from ..sources.store import LatestRows


def file_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int = 1000) -> DataFrame:
    """Appended Parquet files under ``path`` as a stream, oldest first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").parquet(path))


def run_stream(stream: DataFrame, handler, checkpoint: str, name: str) -> None:
    """Hand every batch of appended rows to ``handler`` until none is left."""
    q = (stream.writeStream.queryName(name).foreachBatch(lambda batch, _: handler(batch))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


# ------------------------------------------------------------ vector store

def vector_stream(source: DataFrame, widths: DataFrame, store: LatestRows, quarantine: str, checkpoint: str) -> None:
    """Validate appended vectors against the model widths; valid ones go to
    ``store``, invalid ones with a reason to the ``quarantine`` table."""
    def handle(batch: DataFrame) -> None:
        decoded = V.decode_vectors(batch)
        store.append(V.vector_table(decoded, widths))
        V.vector_rejects(decoded, widths).write.mode("append").parquet(quarantine)
    run_stream(source, handle, checkpoint, "vector_upsert")


# ----------------------------------------------------------------- harvest

class HarvestState:
    """An incremental harvest below one folder: the parsed items and detail
    fetches of all batches, and the log without its pages."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def add(self, batch: DataFrame, classes: DataFrame) -> None:
        """Parse one batch of log rows, each page once, and keep what it says."""
        for name, rows in (("items", H.listed_items(batch, classes)), ("details", H.parsed_details(batch)),
                           ("log", batch.select("url", "success"))):
            rows.write.mode("append").parquet(f"{self.root}/{name}")

    def outcomes(self) -> DataFrame:
        """What became of every listed URL so far."""
        return H.outcome_per_url(*[self.spark.read.parquet(f"{self.root}/{name}") for name in ("items", "details", "log")])

    def accepted(self) -> DataFrame:
        return H.split_outcomes(self.outcomes())[0]

    def rejects(self) -> DataFrame:
        return H.split_outcomes(self.outcomes())[1]


def harvest_stream(source: DataFrame, classes: DataFrame, state: HarvestState, checkpoint: str) -> None:
    run_stream(source, lambda batch: state.add(batch, classes), checkpoint, "harvest_pages")
