"""Jobs over the archived per-class harvest files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import records as rec
from ..operators import trends
from ..operators.harvest import harvest_outcomes
from ..session import fresh_dir
from ..sources import csv as csvio
from ..sources.chunks import read_chunk_range as chunk_range
from ..sources.store import LatestRows
from ..sources.tables import read_table


def _files(spark, data_dir):
    return read_table(spark, data_dir, "community_files")


def community_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.community_records(_files(spark, data_dir))


def assign_size_class(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = _files(spark, data_dir).select("source_file", "name",
                                           rec.parse_count("subscribers").alias("subscribers"))
    return rec.assign_size_class(typed, read_table(spark, data_dir, "size_classes"))


def latest_community_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.latest_community_records(_files(spark, data_dir))


def growth_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.growth_leaderboard(rec.latest_community_records(_files(spark, data_dir)), top=10)


def min_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.min_ranking(_files(spark, data_dir))


def best_ranked_row(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.best_ranked_row(_files(spark, data_dir))


def max_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.max_monthly_growth(_files(spark, data_dir))


def size_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.size_class_counts(rec.latest_community_records(_files(spark, data_dir)),
                                 read_table(spark, data_dir, "size_classes"))


def merge_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.merge_tables([_files(spark, data_dir), read_table(spark, data_dir, "prompt_rows")])


def dense_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    prompts = read_table(spark, data_dir, "prompt_rows").select("prompt_id")
    return rec.dense_row_ids(prompts, "prompt_id")


def lookup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    numbered = rec.dense_row_ids(read_table(spark, data_dir, "prompt_rows"), "prompt_id")
    return rec.lookup_rows(numbered, (0, 1, 10)).select("row_id", "prompt_id", "name", "prompt")


def read_chunk_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return chunk_range(read_table(spark, data_dir, "posts"), 2, 5)


def write_csv_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archived rows as a headed CSV data set and read it back."""
    files = _files(spark, data_dir)
    path = fresh_dir(spark, "csv-table")
    csvio.write_csv_table(files, path)
    return csvio.read_csv_table(spark, path, files.columns)


# --------------------------------------------------------- community store

COMMUNITY_COLUMNS = rec.TEXT_COLUMNS + ("run_date", "size_class", "origin")


def community_store(spark: SparkSession, path: str) -> LatestRows:
    """Latest record per community (name without case).  Of one run date, harvested
    records come before archived ones, and the latest detail fetch before others."""
    fetched = ("detail_fetched_at", "detail_fetch_id")
    return LatestRows(spark, path, COMMUNITY_COLUMNS + fetched, key=[F.lower("name")],
                      order=F.struct("run_date", F.col("origin") == "harvest", *fetched))


def archive_as_records(files: DataFrame) -> DataFrame:
    """The latest archived record of every community, for the store."""
    return rec.latest_community_records(files).select(
        "*", F.lit("archive").alias("origin"), F.lit(None).cast("timestamp").alias("detail_fetched_at"),
        F.lit(None).cast("long").alias("detail_fetch_id"))


def harvest_as_records(pages: DataFrame, classes: DataFrame) -> DataFrame:
    """Accepted harvest rows as community records: counts printed as digits,
    run date the UTC date of the detail fetch used."""
    out = harvest_outcomes(pages, classes).where(F.col("outcome") == "accepted")
    fetched_on = F.to_date(F.to_utc_timestamp("detail_fetched_at", F.current_timezone()))
    return out.select(
        "description", "name", F.col("subscribers").cast("string").alias("subscribers"), "created",
        F.col("ranking").cast("string").alias("ranking"),
        *rec.GROWTH_PCT, *rec.GROWTH_ABS, "external_link", fetched_on.alias("run_date"), "size_class",
        F.lit("harvest").alias("origin"), "detail_fetched_at", "detail_fetch_id")


def upsert_community_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the latest archived records, then add the fresh harvest."""
    store = community_store(spark, fresh_dir(spark, "community-store"))
    store.append(archive_as_records(_files(spark, data_dir)))
    store.append(harvest_as_records(read_table(spark, data_dir, "fetched_pages"),
                                    read_table(spark, data_dir, "size_classes")))
    first = ["name", "description"]
    return store.read().select(*first, *[c for c in COMMUNITY_COLUMNS if c not in first])


def community_growth_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast each community grew or shrank over all archived harvest runs."""
    return trends.community_growth_trends(_files(spark, data_dir))


def harvest_vs_archive_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each community changed between the archive and the fresh harvest."""
    out = harvest_outcomes(read_table(spark, data_dir, "fetched_pages"), read_table(spark, data_dir, "size_classes"))
    return rec.drift_since_archive(rec.latest_community_records(_files(spark, data_dir)),
                                   out.where(F.col("outcome") == "accepted"))


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what some of the jobs above return.
_COUNT_SQL = ("CASE WHEN regexp_full_match({c}, '([0-9]{{1,3}}(,[0-9]{{3}})+|[0-9]+)(\\.0)?') "
              "THEN CAST(replace(regexp_replace({c}, '\\.0$', ''), ',', '') AS BIGINT) END")

MIN_RANKING_SQL = f"SELECT min({_COUNT_SQL.format(c='ranking')}) AS min_ranking FROM community_files"

MAX_MONTHLY_GROWTH_SQL = """
SELECT max(CASE WHEN regexp_full_match(g, '[+-]?[0-9]+') THEN CAST(g AS BIGINT) END)
       AS max_growth_abs_month
FROM (SELECT regexp_replace(growth_abs_month, '[\\s,]', '', 'g') AS g FROM community_files)
"""

ASSIGN_SIZE_CLASS_SQL = f"""
SELECT f.source_file, f.name, f.n AS subscribers, c.size_class
FROM (SELECT source_file, name, {_COUNT_SQL.format(c='subscribers')} AS n FROM community_files) f
LEFT JOIN size_classes c ON f.n BETWEEN c.lo AND c.hi
"""

READ_CHUNK_RANGE_SQL = "SELECT * FROM posts WHERE chunk BETWEEN 2 AND 5"

DENSE_ROW_IDS_SQL = "SELECT prompt_id, row_number() OVER (ORDER BY prompt_id) - 1 AS row_id FROM prompt_rows"

MERGE_TABLES_SQL = "SELECT * FROM community_files UNION ALL BY NAME SELECT * FROM prompt_rows"
