"""What models make of texts, made once and found again by the text itself.

A vector or an answer is stored under the SHA-256 of its text and the model's id.  A
table that needs some first adds its texts, which hands the model only those not stored
yet, and then joins on the digest.  So a changed text gets a new result, the old one is
no longer found, and equal texts share one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.store import LatestRows
from . import embedding as E
from .posts import latest_scrapes
from .prompts import with_prompt
from .retrieval import block_topk
from ..functions.prompts import clean_prompt

DELETED = "[deleted]"


class TextResults:
    """One model's results below a folder: ``results`` of each text, by ``make``."""

    results: tuple[str, ...]

    def __init__(self, spark: SparkSession, path: str, spec=E.DEFAULT_SPEC):
        self.spec = spec
        self._stored = LatestRows(spark, path, ("text_sha256", "model_id", *self.results),
                                  key=("text_sha256", "model_id"), order=self.results[-1])

    def make(self, texts: DataFrame) -> DataFrame:
        """``texts`` with the columns ``model_id`` and ``results``."""
        raise NotImplementedError

    def add(self, rows: DataFrame, column: str = "text") -> None:
        """Hand the model the texts of ``rows`` that have no result yet; null has none."""
        texts = rows.select(F.sha2(column, 256).alias("text_sha256"), F.col(column).alias("text")).where("text is not null")
        texts = texts.dropDuplicates(["text_sha256"])
        if self._stored.exists():
            stored = self._stored.history().where(F.col("model_id") == self.spec.model_id).select("text_sha256")
            texts = texts.join(stored, "text_sha256", "left_anti")
        self._stored.append(self.make(texts))

    def attach(self, rows: DataFrame, digest: str = "text_sha256") -> DataFrame:
        """``rows`` with ``model_id`` and the results of the text with that digest;
        rows without any are left out."""
        return rows.join(self._stored.read().where(F.col("model_id") == self.spec.model_id)
                         .withColumnRenamed("text_sha256", digest), digest)


class TextVectors(TextResults):
    """The vectors of one model."""

    results = ("embedding", "norm")

    def make(self, texts: DataFrame) -> DataFrame:
        return E.with_model(E.embed_last_token(texts, "text", self.spec), self.spec)


def search_records(records: DataFrame, queries: DataFrame, vectors: TextVectors, k: int = 5) -> DataFrame:
    """The ``k`` records closest to each query text by cosine, best first.

    ``records`` are current community records, one per ``name``; their cleaned
    prompts are embedded unless ``vectors`` holds them.  Queries (``query_id,
    text``) without a text give no rows; ties go to the smaller name.
    """
    prompts = with_prompt(records).withColumn("prompt", clean_prompt(F.col("prompt")))
    vectors.add(prompts, "prompt")
    corpus = vectors.attach(prompts.select("name", F.sha2("prompt", 256).alias("text_sha256")))
    asked = E.with_model(E.embed_last_token(queries.where("text is not null"), "text", vectors.spec), vectors.spec)
    side = lambda rows, key: rows.select(F.col(key).alias("id"), "model_id", F.col("embedding").alias("vec"), "norm")
    hits = block_topk(side(asked, "query_id"), side(corpus, "name"), k, "cosine")
    return hits.join(records, hits["right_id"] == records["name"]).select(
        F.col("left_id").alias("query_id"), F.col("rank").cast("int").alias("rank"), "score", *records.columns)


class PostVectors:
    """One current vector per post or comment of a dump that arrives in chunks.

    What each scrape said is kept as ``post_id, scraped_at`` and the text's digest.
    Of a post's scrapes the latest counts, so chunks may come in any order and
    again; a post whose latest text is gone has no vector.
    """

    def __init__(self, spark: SparkSession, path: str, spec=E.DEFAULT_SPEC):
        self.vectors = TextVectors(spark, f"{path}/vectors", spec)
        self._scrapes = LatestRows(spark, f"{path}/scrapes", ("post_id", "scraped_at", "text_sha256"),
                                   key=["post_id"], order="scraped_at")

    def add(self, posts: DataFrame) -> None:
        latest = latest_scrapes(posts, ("scraped_at", "text")).withColumn("text", F.nullif("text", F.lit(DELETED)))
        self.vectors.add(latest)
        self._scrapes.append(latest.withColumn("text_sha256", F.sha2("text", 256)))

    def read(self) -> DataFrame:
        """``post_id, model_id, embedding, norm``."""
        return self.vectors.attach(self._scrapes.read()).select("post_id", "model_id", "embedding", "norm")
