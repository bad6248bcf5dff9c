"""Archived community records: typed copies, size classes, latest record per
community, leaderboards, global aggregates, table merges and row numbering.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize
from ..functions.parsing import (file_class_of, parse_count, parse_created, parse_growth_abs,
                                 parse_growth_pct, run_date_of)

TEXT_COLUMNS = (
    "description", "name", "subscribers", "created", "ranking",
    "growth_pct_day", "growth_pct_week", "growth_pct_month",
    "growth_abs_day", "growth_abs_week", "growth_abs_month", "external_link",
)
FILE_COLUMNS = ("source_file",) + TEXT_COLUMNS
GROWTH_PCT = ("growth_pct_day", "growth_pct_week", "growth_pct_month")
GROWTH_ABS = ("growth_abs_day", "growth_abs_week", "growth_abs_month")


def community_records(files: DataFrame) -> DataFrame:
    """Typed copy of every archived row (repeated rows kept)."""
    return files.select(
        "source_file", "name", "description",
        parse_count("subscribers").alias("subscribers"),
        parse_created("created").alias("created"),
        parse_count("ranking").alias("ranking"),
        *[parse_growth_pct(c).alias(c) for c in GROWTH_PCT],
        *[parse_growth_abs(c).alias(c) for c in GROWTH_ABS],
        "external_link",
    )


def assign_size_class(df: DataFrame, classes: DataFrame, count_col: str = "subscribers") -> DataFrame:
    """Adds ``size_class``: the class with ``lo <= n <= hi``; NULL outside.

    The class table is the fixed list of subscriber ranges (seven rows); it is
    broadcast, and the range test is a broadcast nested-loop join that keeps
    every input row.
    """
    c = classes.select(F.col("size_class"), F.col("lo").alias("_lo"), F.col("hi").alias("_hi"))
    n = F.col(count_col)
    joined = df.join(F.broadcast(c), (n >= F.col("_lo")) & (n <= F.col("_hi")), "left")
    return joined.drop("_lo", "_hi")


def latest_community_records(files: DataFrame) -> DataFrame:
    """The most recent archived row of each community (name without case).

    Winner per community: latest run date, then the source file sorting last,
    then the largest description (NULL lowest).  A single partial aggregate
    (``max_by`` over an ordering struct), so a community listed in every run
    is combined map-side instead of being collected into one task.
    """
    rows = (files.where(F.col("name").isNotNull() & (F.col("name") != ""))
            .withColumn("run_date", run_date_of("source_file"))
            .withColumn("size_class", file_class_of("source_file")))
    order = F.struct(F.col("run_date"), F.col("source_file"), F.col("description"),
                     *[F.col(c) for c in TEXT_COLUMNS if c != "description"])
    payload = F.struct(*[F.col(c) for c in TEXT_COLUMNS], F.col("run_date"), F.col("size_class"))
    best = (rows.groupBy(F.lower("name").alias("_key"))
            .agg(F.max_by(payload, order).alias("r")))
    return best.select(*[F.col(f"r.{c}").alias(c) for c in TEXT_COLUMNS],
                       F.col("r.run_date").alias("run_date"), F.col("r.size_class").alias("size_class"))


def growth_leaderboard(latest: DataFrame, top: int = 10) -> DataFrame:
    """Top communities per size class by monthly percent growth.

    ``row_number`` over a window per class with a rank filter: Spark plans a
    per-partition group limit before the shuffle, so each task sends at most
    ``top`` rows per class.
    """
    g = parse_growth_pct("growth_pct_month")
    ranked = (latest.select("size_class", "name", g.alias("growth_pct_month"))
              .where(F.col("growth_pct_month").isNotNull()))
    w = Window.partitionBy("size_class").orderBy(F.desc("growth_pct_month"), F.asc("name"))
    return (ranked.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("size_class", F.col("rank").cast("int"), "name", "growth_pct_month"))


def min_ranking(files: DataFrame) -> DataFrame:
    """Smallest parsed ranking over all rows (NULL when none parses)."""
    return files.agg(F.min(parse_count("ranking")).alias("min_ranking"))


def best_ranked_row(files: DataFrame) -> DataFrame:
    """The whole row with the smallest ranking; ties to the latest run date,
    then the smaller name, then the smaller source file."""
    r = (files.withColumn("ranking_n", parse_count("ranking"))
         .where(F.col("ranking_n").isNotNull())
         .withColumn("_run", run_date_of("source_file")))
    # min over (ranking, -run date, name, file): the latest date sorts first
    order = F.struct(F.col("ranking_n"), F.coalesce(-F.unix_date("_run"), F.lit(2 ** 31 - 1)),
                     F.col("name"), F.col("source_file"))
    payload = F.struct(*[F.col(c) for c in FILE_COLUMNS], F.col("ranking_n"))
    best = r.agg(F.min_by(payload, order).alias("r"))
    return (best.where(F.col("r").isNotNull())
            .select(*[F.col(f"r.{c}").alias(c) for c in FILE_COLUMNS + ("ranking_n",)]))


def max_monthly_growth(files: DataFrame) -> DataFrame:
    """Largest absolute monthly growth, compared as numbers."""
    return files.agg(F.max(parse_growth_abs("growth_abs_month")).alias("max_growth_abs_month"))


def size_class_counts(latest: DataFrame, classes: DataFrame) -> DataFrame:
    """Communities per size class of their latest record (NULL class included)."""
    typed = latest.select(parse_count("subscribers").alias("n"))
    return (assign_size_class(typed, classes, "n").groupBy("size_class")
            .agg(F.count(F.lit(1)).alias("communities")))


def merge_tables(tables: list[DataFrame]) -> DataFrame:
    """UNION ALL by exact column name; a column missing from a table is NULL there.

    A column whose type differs between tables becomes text.  An empty list
    gives a table without columns or rows.
    """
    if not tables:
        return SparkSession.active().createDataFrame([], T.StructType([]))
    types: dict[str, set] = {}
    for table in tables:
        for field in table.schema:
            types.setdefault(field.name, set()).add(field.dataType.simpleString())
    kinds = {name: found.pop() if len(found) == 1 else "string" for name, found in types.items()}

    def aligned(table: DataFrame) -> DataFrame:
        # by position, so names that differ only in case stay apart
        places = {name: f"_{i}" for i, name in enumerate(table.columns)}
        return table.toDF(*[f"_{i}" for i in range(len(table.columns))]).select(*[
            (F.col(places[name]) if name in places else F.lit(None)).cast(kind).alias(name)
            for name, kind in kinds.items()])

    return reduce(DataFrame.union, map(aligned, tables))


def dense_row_ids(df: DataFrame, order_col: str, id_col: str = "row_id") -> DataFrame:
    """Number rows 0..n-1 by ``order_col`` (unique) without a one-partition window.

    Rows are range-partitioned and sorted within partitions, then
    materialised once (:func:`~subpulse.session.materialize`) so that both passes see the same
    partitions.  ``monotonically_increasing_id`` gives each row its position
    inside its partition; a running sum over the per-partition counts (one
    row per partition) gives each partition's offset.
    """
    ranged = (df.repartitionByRange(order_col).sortWithinPartitions(order_col)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright("_mid", 33)))
    ranged = materialize(ranged, "row-ids")
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = counts.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select("_part", "_first", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(id_col, F.col("_offset") + F.col("_mid") - F.col("_first"))
            .drop("_mid", "_part", "_first", "_offset"))


def lookup_rows(numbered: DataFrame, positions, id_col: str = "row_id") -> DataFrame:
    """Rows at the given positions (a fixed, small set of literals)."""
    return numbered.where(F.col(id_col).isin(list(positions)))


def drift_since_archive(archived: DataFrame, accepted: DataFrame) -> DataFrame:
    """Change of subscribers and ranking from the latest archived record of a
    community to its harvested one, matched on name without case.

    Of several harvested rows with one name, the latest detail fetch counts.  A
    change is null where either value is."""
    key = F.lower("name").alias("_key")
    old = archived.select(key, F.col("run_date").alias("archived_on"), parse_count("subscribers").alias("_subscribers"),
                          parse_count("ranking").alias("_ranking"))
    new = (accepted.where("name != ''").groupBy(key)
           .agg(F.max_by(F.struct("name", "subscribers", "ranking", "detail_fetched_at"),
                         F.struct("detail_fetched_at", "detail_fetch_id")).alias("r")).select("_key", "r.*"))
    fetched_on = F.to_date(F.to_utc_timestamp("detail_fetched_at", F.current_timezone()))
    return new.join(old, "_key").select(
        "name", "archived_on", fetched_on.alias("fetched_on"),
        "subscribers", (F.col("subscribers") - F.col("_subscribers")).alias("subscribers_change"),
        "ranking", (F.col("ranking") - F.col("_ranking")).alias("ranking_change"))
