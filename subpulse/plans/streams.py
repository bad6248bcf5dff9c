"""Streaming jobs run to completion over a table's files.

The source folder is read as a stream of appended Parquet files; each job
drains what is there (``availableNow``), keeping its progress in a
checkpoint below the shared checkpoint root.  Running the same job again
with the same folders resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.encoders import StandInSpec
from ..operators.virality import viral_moments
from ..session import fresh_dir
from ..sources.fs import stream_path
from ..sources.store import LatestRows
from ..sources.tables import read_table
from ..streaming import jobs as S
from .prompts import embed_into_store, prompt_vector_store
from .vectors import model_widths, vector_store


def _source(spark, data_dir, name):
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    return S.file_stream(spark, stream_path(spark, path), schema)


def stream_vector_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Vectors streamed into the one-vector-per-community store.

    Model widths come from the model registry; here it is derived from the
    stored vectors (the most frequent width of each model).
    """
    root = root or fresh_dir(spark, "vector-stream")
    widths = model_widths(spark, data_dir)
    store = vector_store(spark, f"{root}/store")
    S.vector_stream(_source(spark, data_dir, "community_vectors"), widths, store, f"{root}/quarantine",
                    f"{root}/checkpoint")
    return store.read()


def stream_embed_prompts(spark: SparkSession, data_dir: str, root: str | None = None,
                         spec=StandInSpec()) -> DataFrame:
    """Prompts streamed into the prompt vector store, each embedded once."""
    root = root or fresh_dir(spark, "prompt-stream")
    store = prompt_vector_store(spark, f"{root}/store")
    S.run_stream(_source(spark, data_dir, "prompt_rows"), lambda batch: embed_into_store(batch, store, spec),
                 f"{root}/checkpoint", "embed_prompts")
    return store.read()


def stream_harvest_pages(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The harvest kept current over the appended fetch log."""
    root = root or fresh_dir(spark, "harvest-stream")
    state = S.HarvestState(spark, f"{root}/state")
    S.harvest_stream(_source(spark, data_dir, "fetched_pages"),
                     read_table(spark, data_dir, "size_classes"), state, f"{root}/checkpoint")
    return state.accepted()


POST_COLUMNS = ("post_id", "kind", "community", "parent_id", "created_at", "scraped_at")


def track_viral_posts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The posts that have gone viral in a dump that is still arriving.

    Rows are kept without their text as they come; who went viral, and when, is
    read from the latest scrape of every post, so late and repeated rows, and
    comments that come before what they answer, all count in the end."""
    root = root or fresh_dir(spark, "viral-stream")
    rows = LatestRows(spark, f"{root}/rows", POST_COLUMNS, key=["post_id"], order="scraped_at")
    S.run_stream(_source(spark, data_dir, "posts"), rows.append, f"{root}/checkpoint", "viral_posts")
    return viral_moments(rows.history())
