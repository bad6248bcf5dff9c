"""Posts and comments of the chunked dump."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def latest_scrapes(posts: DataFrame, columns) -> DataFrame:
    """One row per ``post_id`` with the given columns of its latest scrape."""
    return (posts.groupBy("post_id").agg(F.max_by(F.struct(*columns), "scraped_at").alias("_latest"))
            .select("post_id", "_latest.*"))


def utc_week(time: str) -> Column:
    """The Monday of a time's week in UTC, as a date."""
    return F.to_date(F.date_trunc("week", F.to_utc_timestamp(time, F.current_timezone())))


def activity_per_day(posts: DataFrame) -> DataFrame:
    """Posts and comments per community (in lower case) and UTC day of creation.

    A post scraped several times counts once.  Only counts per community and day
    cross the last shuffle, so a dominant community weighs no more than others.
    """
    day = F.to_date(F.to_utc_timestamp("created_at", F.current_timezone()))
    rows = latest_scrapes(posts, ("kind", "community", "created_at")).where("kind in ('post', 'comment')")
    return (rows.groupBy(F.lower("community").alias("community"), day.alias("day"))
            .agg(F.count_if(F.col("kind") == "post").alias("posts"), F.count_if(F.col("kind") == "comment").alias("comments")))


def comment_threads(rows: DataFrame) -> DataFrame:
    """``comment_id, thread, steps, created_at`` of every comment whose parents end.

    ``rows`` has one row per ``post_id``.  ``thread`` is the id at which the way
    from parent to parent leaves the comments: a post, a missing row or null.
    Each round doubles how far every comment looks, so long chains need few
    rounds.  Comments in a loop, or below one, never end and are left out: once
    a round ends none, no later round can.
    """
    comments = rows.where("kind = 'comment'").select(
        F.col("post_id").alias("comment_id"), F.col("parent_id").alias("thread"), F.lit(1).cast("long").alias("steps"),
        "created_at")
    parents = comments.select(F.col("comment_id").alias("thread"), F.lit(True).alias("has_parent"))
    way = materialize(comments.join(parents, "thread", "left")
                      .select(*comments.columns, F.col("has_parent").isNull().alias("ended")), "threads")
    ended, before = way.where("ended").count(), 0
    while ended > before:
        ahead = way.select(F.col("comment_id").alias("thread"), F.col("thread").alias("next"),
                           F.col("steps").alias("more"), F.col("ended").alias("ends"))
        moved = way.where("not ended").join(ahead, "thread").select(
            "comment_id", F.col("next").alias("thread"), (F.col("steps") + F.col("more")).alias("steps"), "created_at",
            F.col("ends").alias("ended"))
        way = materialize(way.where("ended").union(moved), "threads")
        ended, before = way.where("ended").count(), ended
    return way.where("ended").drop("ended")


def post_engagement(posts: DataFrame) -> DataFrame:
    """Direct replies, comments of the whole thread, its depth and first comment, per post."""
    rows = materialize(latest_scrapes(posts, ("kind", "community", "parent_id", "created_at")), "latest-posts")
    talk = comment_threads(rows).groupBy(F.col("thread").alias("post_id")).agg(
        F.count_if(F.col("steps") == 1).alias("replies"), F.count("*").alias("comments"),
        F.max("steps").cast("int").alias("depth"), F.min("created_at").alias("first_comment_at"))
    none = {"replies": 0, "comments": 0, "depth": 0}
    return (rows.where("kind = 'post'").select("post_id", "community").join(talk, "post_id", "left").fillna(none)
            .select("post_id", "community", "replies", "comments", "depth", "first_comment_at"))
