"""How well a search finds what people judged relevant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_verdicts(judgments: DataFrame) -> DataFrame:
    """``query_id, community, relevant``: the latest verdict on each pair, with the
    community's name in lower case.  Judgments without a verdict are skipped."""
    return (judgments.where("relevant is not null").groupBy("query_id", F.lower("name").alias("community"))
            .agg(F.max_by("relevant", F.struct("judged_at", "judgment_id")).alias("relevant")))


def retrieval_quality(hits: DataFrame, queries: DataFrame, judgments: DataFrame, k: int = 5) -> DataFrame:
    """Mean precision and recall at ``k`` and mean reciprocal rank, per ``ranking``
    and ``model_id``.

    ``hits`` has ``ranking, query_id, rank, name`` and ``queries`` has ``query_id,
    model_id``.  Queries count where they have hits and a relevant community.  A
    community found twice counts once.
    """
    relevant = current_verdicts(judgments).where("relevant").select("query_id", "community")
    wanted = relevant.groupBy("query_id").agg(F.count("*").alias("wanted"))
    found = (hits.select("ranking", "query_id", "rank", F.lower("name").alias("community"))
             .join(relevant.withColumn("hit", F.lit(True)), ["query_id", "community"], "left")
             .groupBy("ranking", "query_id")
             .agg(F.count_distinct(F.when(F.col("hit"), F.col("community"))).alias("found"),
                  F.min(F.when(F.col("hit"), F.col("rank"))).alias("first")))
    return (found.join(wanted, "query_id").join(queries.select("query_id", "model_id"), "query_id")
            .groupBy("ranking", "model_id")
            .agg(F.count("*").alias("queries"), F.avg(F.col("found") / k).alias(f"precision_at_{k}"),
                 F.avg(F.col("found") / F.col("wanted")).alias(f"recall_at_{k}"),
                 F.avg(F.coalesce(1 / F.col("first"), F.lit(0.0))).alias("mrr")))
