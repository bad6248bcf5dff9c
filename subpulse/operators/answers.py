"""Answers of language models and labels of classifiers, kept and reused."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.prompts import clean_prompt
from ..session import materialize
from ..sources.store import LatestRows
from . import embedding as E
from .posts import latest_scrapes, utc_week
from .prompts import with_prompt
from .text_vectors import DELETED, TextResults


class TextAnswers(TextResults):
    """One model's answers, without their texts."""

    results = ("answer",)

    def make(self, texts: DataFrame) -> DataFrame:
        return E.answer_texts(texts, "text", self.spec).withColumn("model_id", F.lit(self.spec.model_id))


class PromptAnswers(TextAnswers):
    """One model's answers beside the prompts they answer (``text``)."""

    results = ("text", "answer")


def records_then_question(records: Column, question: Column) -> Column:
    """The plain prompt: all records, then the question, joined by newlines."""
    return F.concat_ws("\n", records, question)


def answer_from_hits(hits: DataFrame, queries: DataFrame, answers: PromptAnswers,
                     template: Callable[[Column, Column], Column] = records_then_question) -> DataFrame:
    """``query_id, names, prompt, model_id, answer`` of every query with hits.

    ``hits`` has ``query_id, rank`` and the columns of the record found; ``queries`` has
    one row per ``query_id`` with its ``text``.  ``template`` makes the prompt of the hits'
    cleaned record prompts, best first, and the text.
    """
    found = (with_prompt(hits).groupBy("query_id")
             .agg(F.sort_array(F.collect_list(F.struct("rank", "name", clean_prompt(F.col("prompt")).alias("prompt")))).alias("hits")))
    asked = materialize(found.join(queries, "query_id").select(
        "query_id", F.col("hits.name").alias("names"), template(F.col("hits.prompt"), F.col("text")).alias("prompt")), "query-prompts")
    answers.add(asked, "prompt")
    return (answers.attach(asked.withColumn("text_sha256", F.sha2("prompt", 256)))
            .select("query_id", "names", "prompt", "model_id", "answer"))


class PostLabels:
    """One current label per post or comment of a dump that arrives in chunks.

    Of a post's scrapes the latest counts, so chunks may come in any order and again; a
    post whose latest text is gone has no label.  Equal texts are classified once.
    """

    def __init__(self, spark: SparkSession, path: str, spec):
        self._answers = TextAnswers(spark, f"{path}/texts", spec)
        self._posts = LatestRows(spark, f"{path}/posts", ("post_id", "model_id", "scraped_at", "community", "created_at", "label"),
                                 key=("post_id", "model_id"), order="scraped_at")

    def add(self, posts: DataFrame) -> None:
        latest = latest_scrapes(posts, ("scraped_at", "community", "created_at", "text"))
        latest = latest.withColumn("text", F.nullif("text", F.lit(DELETED)))
        self._answers.add(latest)
        rows = latest.withColumn("text_sha256", F.sha2("text", 256)).drop("text")
        labels = self._answers.attach(rows.select("post_id", "text_sha256")).select("post_id", F.col("answer").alias("label"))
        self._posts.append(rows.join(labels, "post_id", "left")
                           .withColumn("model_id", F.lit(self._answers.spec.model_id)))

    def read(self) -> DataFrame:
        """``post_id, model_id, scraped_at, community, created_at, label`` of every post with a text."""
        return self._posts.read().where((F.col("model_id") == self._answers.spec.model_id) & F.col("label").isNotNull())


def weekly_mood(labels: DataFrame) -> DataFrame:
    """Labelled texts per community (in lower case; null is a group too) and week, the
    positive and the negative ones, and their difference as a share of all."""
    counts = (labels.groupBy(F.lower("community").alias("community"), utc_week("created_at").alias("week"))
              .agg(F.count("*").alias("texts"), F.count_if(F.col("label") == "positive").alias("positive"),
                   F.count_if(F.col("label") == "negative").alias("negative")))
    return counts.withColumn("mood", (F.col("positive") - F.col("negative")) / F.col("texts"))
