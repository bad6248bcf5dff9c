"""Jobs over the post dump."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from ..functions.encoders import CallableEncoderSpec, StandInMood
from ..operators import posts as ops
from ..operators import trends, virality
from ..operators.answers import PostLabels, weekly_mood
from ..session import fresh_dir, materialize
from ..sources.tables import read_table


def post_activity_per_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many posts and comments each community got on each day."""
    return ops.activity_per_day(read_table(spark, data_dir, "posts"))


def post_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much discussion each post started."""
    return ops.post_engagement(read_table(spark, data_dir, "posts"))


def emerging_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty words of each week whose use rose most."""
    return trends.emerging_terms(trends.words_of_texts(read_table(spark, data_dir, "posts")))


def trend_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many communities take up each emerging word, and which leads."""
    return trends.trend_spread(materialize(trends.words_of_texts(read_table(spark, data_dir, "posts")), "text-words"))


def community_sentiment(spark: SparkSession, data_dir: str, spec=CallableEncoderSpec("stand-in-mood", StandInMood),
                        path: str | None = None) -> DataFrame:
    """Each community's mood, week by week.

    Labels are kept in ``path``, by default a new folder, and later runs classify only
    texts that are new or have changed."""
    labels = PostLabels(spark, path or fresh_dir(spark, "post-labels"), spec)
    labels.add(read_table(spark, data_dir, "posts"))
    return weekly_mood(labels.read())


def post_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, time, community size and community activity of every post."""
    return virality.post_features(read_table(spark, data_dir, "posts"), read_table(spark, data_dir, "community_files"))


def predict_viral_posts(spark: SparkSession, data_dir: str, cutoff: str = "2026-12-01 00:00:00") -> DataFrame:
    """How likely each post from ``cutoff`` on is to go viral.

    The model is saved, and its log loss is written beside that of a constant guess."""
    posts = read_table(spark, data_dir, "posts")
    model, share = virality.fit_virality(posts, cutoff)
    folder = fresh_dir(spark, "virality")
    model.save(f"{folder}/model")
    scored = materialize(virality.predict_virality(posts, PipelineModel.load(f"{folder}/model"), cutoff), "virality-scores")
    virality.log_loss(scored, share).write.parquet(f"{folder}/log-loss")
    return scored


POST_ACTIVITY_SQL = """
WITH latest AS (
  SELECT post_id, arg_max({'kind': kind, 'community': community, 'at': created_at}, scraped_at) AS r
  FROM posts GROUP BY post_id)
SELECT lower(r.community) AS community, CAST(r."at" AS DATE) AS day,
       count(*) FILTER (WHERE r.kind = 'post') AS posts, count(*) FILTER (WHERE r.kind = 'comment') AS comments
FROM latest WHERE r.kind IN ('post', 'comment') GROUP BY ALL
"""

POST_ENGAGEMENT_SQL = """
WITH RECURSIVE latest AS (
  SELECT post_id, arg_max({'kind': kind, 'community': community, 'parent': parent_id, 'at': created_at}, scraped_at) AS r
  FROM posts GROUP BY post_id),
thread AS (
  SELECT post_id AS post, post_id AS id, 0 AS depth, CAST(NULL AS TIMESTAMPTZ) AS t FROM latest WHERE r.kind = 'post'
  UNION ALL
  SELECT thread.post, latest.post_id, thread.depth + 1, latest.r."at"
  FROM thread JOIN latest ON latest.r.parent = thread.id WHERE latest.r.kind = 'comment')
SELECT post AS post_id, any_value(latest.r.community) AS community, count(*) FILTER (WHERE depth = 1) AS replies,
       count(*) FILTER (WHERE depth > 0) AS comments, max(depth) AS depth, min(t) AS first_comment_at
FROM thread JOIN latest ON latest.post_id = thread.post GROUP BY post
"""
