"""Features of posts as they were known at posting time, and a model that tells
which posts will start a discussion.

Nothing here looks ahead: a feature of a post rests on the post itself and on rows
created before it, so later posts, comments and harvests change no estimate.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .posts import comment_threads, latest_scrapes
from .trends import size_per_run

WEEK = 7 * 86_400_000_000  # microseconds
_FEATURES = ("length_log", "activity_log", "viral_share", "known")


def _utc(column: str) -> Column:
    return F.to_utc_timestamp(column, F.current_timezone())


def text_length(text: str = "text") -> Column:
    """Code points of a text; null for a missing or deleted one."""
    return F.char_length(F.nullif(text, F.lit("[deleted]"))).cast("int")


def activity_before(rows: DataFrame) -> DataFrame:
    """``post_id, activity`` of every post with a community: the community's posts
    and comments of the seven days before it.

    Rows are dealt by community and week, each also to the next week, so a window
    holds two weeks of one community and not all of it.  Within it, the seven days
    before a post are the week before, less its rows up to the same time of the week,
    and the rows of the post's own week until then.  Such counts only grow along the
    window, so every row is counted once and not again for each post after it.
    """
    at = F.unix_micros("created_at")
    rows = (rows.where("kind in ('post', 'comment') and community != ''")
            .select("post_id", "kind", F.lower("community").alias("community"), at.alias("at"),
                    F.floor(at / WEEK).alias("week")))
    dealt = rows.select("*", F.explode(F.array("week", F.col("week") + 1)).alias("dealt"))
    group = Window.partitionBy("community", "dealt").orderBy(F.col("at") - F.col("week") * WEEK)
    whole = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    until = group.rangeBetween(Window.unboundedPreceding, -1)
    gained = F.sum(F.when(F.col("week") == F.col("dealt"), 1).otherwise(-1)).over(until)
    activity = F.count_if(F.col("week") < F.col("dealt")).over(whole) + F.coalesce(gained, F.lit(0))
    return (dealt.withColumn("activity", activity).where("dealt = week and kind = 'post'")
            .select("post_id", "activity"))


def size_before(posts: DataFrame, files: DataFrame) -> DataFrame:
    """``post_id, subscribers``: the community's last archived size before the UTC day
    of each post; posts without one are left out.

    A community's sizes fit in one row, one entry per harvest run, so posts are
    joined once and a community with many posts is split over tasks.
    """
    runs = size_per_run(files).groupBy(F.col("name").alias("community")).agg(
        F.array_sort(F.collect_list(F.struct("run_date", "subscribers"))).alias("runs"))
    asked = posts.where("community != ''").select("post_id", F.lower("community").alias("community"),
                                                  F.to_date(_utc("created_at")).alias("day"))
    earlier = F.filter("runs", lambda run: run["run_date"] < F.col("day"))
    return (asked.join(runs, "community").select("post_id", F.try_element_at(earlier, F.lit(-1))["subscribers"].alias("subscribers"))
            .where("subscribers is not null"))


def post_features(posts: DataFrame, files: DataFrame) -> DataFrame:
    """``post_id, length, weekday`` (1 is Monday), ``hour, subscribers, activity`` of
    every post; the last two are null without a community."""
    rows = materialize(latest_scrapes(posts, ("kind", "community", "created_at", "text")), "latest-posts")
    own = rows.where("kind = 'post'")
    facts = own.select("post_id", text_length().alias("length"), (F.weekday(_utc("created_at")) + 1).alias("weekday"),
                       F.hour(_utc("created_at")).alias("hour"))
    return (facts.join(size_before(own, files), "post_id", "left").join(activity_before(rows), "post_id", "left")
            .select("post_id", "length", "weekday", "hour", "subscribers", "activity"))


def comments_within_a_week(rows: DataFrame) -> DataFrame:
    """``post_id, created_at`` of the comments that each post's thread got from its
    creation to seven days later.  ``rows`` has one row per ``post_id``."""
    posts = rows.where("kind = 'post'").select("post_id", F.col("created_at").alias("posted_at"))
    comments = comment_threads(rows).select(F.col("thread").alias("post_id"), "created_at")
    soon = F.col("created_at").between(F.col("posted_at"), F.col("posted_at") + F.expr("interval 7 days"))
    return comments.join(posts, "post_id").where(soon).select("post_id", "created_at")


def viral_posts(rows: DataFrame, min_comments: int = 2) -> DataFrame:
    """``post_id, viral`` of every post: whether its thread got ``min_comments``
    comments within seven days."""
    counts = comments_within_a_week(rows).groupBy("post_id").agg(F.count("*").alias("comments"))
    return (rows.where("kind = 'post'").select("post_id").join(counts, "post_id", "left")
            .select("post_id", (F.coalesce("comments", F.lit(0)) >= min_comments).alias("viral")))


def viral_moments(posts: DataFrame, min_comments: int = 2) -> DataFrame:
    """``post_id, community, created_at, viral_at, comments`` of the viral posts;
    ``viral_at`` is when the comment came that made the post viral."""
    rows = materialize(latest_scrapes(posts, ("kind", "community", "parent_id", "created_at")), "latest-posts")
    soon = materialize(comments_within_a_week(rows), "early-comments")
    first = Window.partitionBy("post_id").orderBy("created_at")
    moments = (soon.withColumn("place", F.row_number().over(first)).where(F.col("place") <= min_comments)
               .where(F.col("place") == min_comments).select("post_id", F.col("created_at").alias("viral_at")))
    counts = soon.groupBy("post_id").agg(F.count("*").alias("comments"))
    return (rows.select("post_id", "community", "created_at").join(moments, "post_id").join(counts, "post_id")
            .select("post_id", "community", "created_at", "viral_at", "comments"))


def _known_before(rows: DataFrame, viral: DataFrame) -> DataFrame:
    """Model features of every post.  The share of viral posts in its community is
    taken over posts of eight or more days before, whose outcome was known."""
    day = F.datediff(_utc("created_at"), F.lit("2000-01-01"))
    posts = (rows.where("kind = 'post'").select("post_id", F.lower("community").alias("community"), day.alias("day"), "text",
                                                F.hour(_utc("created_at")).alias("hour"),
                                                F.weekday(_utc("created_at")).alias("weekday")))
    days = posts.join(viral, "post_id").groupBy("community", "day").agg(
        F.count("*").alias("posts"), F.count_if("viral").alias("viral_posts"))
    settled = Window.partitionBy("community").orderBy("day").rangeBetween(Window.unboundedPreceding, -9)
    share = days.where("community != ''").select(
        "community", "day", F.coalesce(F.sum("posts").over(settled), F.lit(0)).alias("past"),
        F.coalesce(F.sum("viral_posts").over(settled), F.lit(0)).alias("past_viral"))
    past, past_viral = (F.coalesce(c, F.lit(0)) for c in ("past", "past_viral"))
    return (posts.join(share, ["community", "day"], "left").join(activity_before(rows), "post_id", "left")
            .select("post_id", "hour", "weekday", F.log1p(F.coalesce(text_length(), F.lit(0)).cast("double")).alias("length_log"),
                    F.log1p(F.coalesce("activity", F.lit(0)).cast("double")).alias("activity_log"),
                    ((past_viral + 1) / (past + 4)).alias("viral_share"), F.log1p(past.cast("double")).alias("known")))


def fit_virality(posts: DataFrame, cutoff: str, min_comments: int = 2) -> tuple[PipelineModel, float]:
    """The model, and the share of viral posts that it was trained on.

    Trains on posts created at least seven days before ``cutoff`` (UTC) and uses no
    row created from the cutoff on."""
    end = F.to_timestamp(F.lit(f"{cutoff}+00:00"))
    rows = latest_scrapes(posts, ("kind", "community", "parent_id", "created_at", "text")).where(F.col("created_at") < end)
    rows = materialize(rows, "posts-before-cutoff")
    viral = materialize(viral_posts(rows, min_comments), "viral-posts")
    old = rows.where(F.col("created_at") <= end - F.expr("interval 7 days")).select("post_id")
    train = materialize(_known_before(rows, viral).join(old, "post_id").join(viral, "post_id")
                        .withColumn("label", F.col("viral").cast("double")), "virality-training")
    stages = [OneHotEncoder(inputCols=["hour", "weekday"], outputCols=["hours", "weekdays"], dropLast=False, handleInvalid="keep"),
              VectorAssembler(inputCols=[*_FEATURES, "hours", "weekdays"], outputCol="features"),
              LogisticRegression(regParam=0.01, probabilityCol="chances")]
    return Pipeline(stages=stages).fit(train), train.agg(F.avg("label")).first()[0]


def predict_virality(posts: DataFrame, model: PipelineModel, cutoff: str, min_comments: int = 2) -> DataFrame:
    """``post_id, viral, probability`` of every post created from ``cutoff`` on."""
    rows = materialize(latest_scrapes(posts, ("kind", "community", "parent_id", "created_at", "text")), "latest-posts")
    viral = materialize(viral_posts(rows, min_comments), "viral-posts")
    new = rows.where(F.col("created_at") >= F.to_timestamp(F.lit(f"{cutoff}+00:00"))).select("post_id")
    return (model.transform(_known_before(rows, viral).join(new, "post_id")).join(viral, "post_id")
            .select("post_id", "viral", vector_to_array("chances")[1].alias("probability")))


def log_loss(scored: DataFrame, constant: float) -> DataFrame:
    """``model_loss, constant_loss``: mean log loss of the estimates, and of giving
    every post the same ``constant``."""
    def mean(p: Column) -> Column:
        p = F.greatest(F.least(p, F.lit(1 - 1e-15)), F.lit(1e-15))
        return F.avg(-F.log(F.when(F.col("viral"), p).otherwise(1 - p)))
    return scored.agg(mean(F.col("probability")).alias("model_loss"), mean(F.lit(constant)).alias("constant_loss"))
