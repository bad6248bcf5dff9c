"""What changes over time: topics of the post dump and the size of communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parsing import parse_count, run_date_of
from ..session import materialize
from .posts import latest_scrapes, utc_week

WORD = r"([\p{L}\p{M}\p{N}]+)"


def words_of_texts(posts: DataFrame) -> DataFrame:
    """``week, community, words`` of each current text; ``words`` holds each word once."""
    return (latest_scrapes(posts, ("created_at", "community", "text")).where("text is not null and text != '[deleted]'")
            .select(utc_week("created_at").alias("week"), F.lower("community").alias("community"),
                    F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD))).alias("words")))


def emerging_terms(texts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` words of each week whose share of texts rose most against the week
    before: ``week, rank, word, texts, rise``.  ``texts``: see :func:`words_of_texts`.

    Each text counts once per word.  All words of a week have the same two totals,
    so rises are compared as whole numbers, exactly.  Only counts per week and word
    are shuffled after the first step, and each task keeps ``k`` words a week.
    """
    def beside_last_week(counts: DataFrame, *key: str) -> DataFrame:
        """Adds ``before``, the count of the week before (0 without one)."""
        after = counts.withColumn("week", F.date_add("week", 7))
        both = (counts.select(*key, "n", F.lit(0).cast("long").alias("before"))
                .unionByName(after.select(*key, F.lit(0).cast("long").alias("n"), F.col("n").alias("before"))))
        return both.groupBy(*key).agg(F.sum("n").alias("n"), F.sum("before").alias("before")).where("n > 0")

    words = texts.select("week", F.explode("words").alias("word"))
    used = beside_last_week(words.groupBy("week", "word").agg(F.count("*").alias("n")), "week", "word")
    totals = (beside_last_week(texts.groupBy("week").agg(F.count("*").alias("n")), "week").where("before > 0")
              .select("week", F.col("n").alias("all"), F.col("before").alias("all_before")))
    exact = lambda a, b: F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")
    rises = (used.join(totals, "week").withColumn("gain", exact("n", "all_before") - exact("before", "all"))
             .where("gain > 0"))
    order = Window.partitionBy("week").orderBy(F.desc("gain"), "word")
    return (rises.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("week", "rank", "word", F.col("n").alias("texts"),
                    (F.col("gain").cast("double") / exact("all", "all_before").cast("double")).alias("rise")))


def trend_spread(texts: DataFrame, k: int = 20) -> DataFrame:
    """How each week's emerging words spread over communities: ``week, rank, word``, the
    number of communities using the word, how many of them never did before, and the one
    with most texts holding it (ties: the smaller name).

    Only the emerging words, ``k`` a week, are followed through the texts, and they are
    counted before the shuffle, so a dominant community weighs no more than others.
    """
    terms = materialize(emerging_terms(texts, k).select("week", "rank", "word"), "emerging-terms")
    followed = F.broadcast(terms.select("word").distinct())  # at most k words for each week of the calendar
    uses = (texts.where("community is not null").select("week", "community", F.explode("words").alias("word"))
            .join(followed, "word").groupBy("word", "community", "week").agg(F.count("*").alias("n")))
    first = F.min("week").over(Window.partitionBy("word", "community"))
    spread = (uses.withColumn("is_new", F.col("week") == first).groupBy("week", "word")
              .agg(F.count("*").alias("communities"), F.count_if("is_new").alias("new_communities"),
                   F.min_by("community", F.struct(-F.col("n"), "community")).alias("top_community")))
    return (terms.join(spread, ["week", "word"], "left").fillna({"communities": 0, "new_communities": 0})
            .select("week", "rank", "word", "communities", "new_communities", "top_community"))


def size_per_run(files: DataFrame) -> DataFrame:
    """``name, run_date, subscribers`` of each community in each archived harvest
    run; the largest number if rows disagree.  Names are in lower case."""
    rows = files.select(F.lower("name").alias("name"), run_date_of("source_file").alias("run_date"),
                        parse_count("subscribers").alias("subscribers"))
    return (rows.where("name != '' and run_date is not null and subscribers is not null")
            .groupBy("name", "run_date").agg(F.max("subscribers").alias("subscribers")))


def community_growth_trends(files: DataFrame, min_runs: int = 3) -> DataFrame:
    """The least-squares line through each community's size over its harvest runs.

    Returns ``name, runs, first_run, last_run``, the slope per seven days and that
    slope as a percentage of the mean size.  A run without the community is a gap,
    not a zero.  The sums behind the slope are exact.
    """
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    points = size_per_run(files).withColumn("day", F.datediff("run_date", F.lit("2026-01-01")))
    sums = points.groupBy("name").agg(
        F.count("*").cast("int").alias("runs"), F.min("run_date").alias("first_run"), F.max("run_date").alias("last_run"),
        F.sum("day").alias("x"), F.sum("subscribers").alias("y"), F.sum(F.col("day") * F.col("day")).alias("xx"),
        F.sum(F.col("day") * F.col("subscribers")).alias("xy"))
    up = (whole("runs") * whole("xy") - whole("x") * whole("y")) * 7
    along = whole("runs") * whole("xx") - whole("x") * whole("x")
    change = up.cast("double") / along.cast("double")
    return (sums.where(F.col("runs") >= min_runs)
            .select("name", "runs", "first_run", "last_run", change.alias("weekly_change"),
                    (change * 100 / F.nullif(F.col("y") / F.col("runs"), F.lit(0.0))).alias("weekly_change_pct")))
