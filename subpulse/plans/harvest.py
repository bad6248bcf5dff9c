"""Harvest jobs over the fetched-page log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import harvest as H
from ..session import fresh_dir, materialize
from ..sources import partitioned as P
from ..sources.fs import exists
from ..sources.tables import read_table


# Each figure of a detail page: a label and a value in paragraphs of one block.
STATISTICS_SCHEMA = {
    "baseSelector": "div.stat",
    "fields": [{"name": "label", "selector": "p", "type": "text"},
               {"name": "value", "selector": "p.v", "type": "text"},
               {"name": "value_class", "selector": "p.v", "type": "attribute", "attribute": "class"}],
}


def _pages(spark, data_dir):
    return read_table(spark, data_dir, "fetched_pages")


def _classes(spark, data_dir):
    return read_table(spark, data_dir, "size_classes")


def listing_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.listing_frontier(_classes(spark, data_dir))


def pending_size_classes(spark: SparkSession, data_dir: str,
                         finished=("0-100", "1001-10000")) -> DataFrame:
    """Frontier classes not in the manifest; the manifest here records the
    given classes as finished."""
    manifest = spark.createDataFrame([(c,) for c in finished], "size_class string")
    return H.pending_size_classes(H.listing_frontier(_classes(spark, data_dir)), manifest)


def read_fetched_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    frontier = H.listing_frontier(_classes(spark, data_dir))
    return H.read_fetched_pages(_pages(spark, data_dir), frontier)


def successful_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    ok, failed = H.successful_fetches(_pages(spark, data_dir))
    failed.write.mode("overwrite").parquet(fresh_dir(spark, "fetch-rejects"))
    return ok


def latest_fetch_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.latest_fetch_per_url(_pages(spark, data_dir))


def extract_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.extract_items(H.listing_pages(_pages(spark, data_dir)))


def detail_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.detail_urls(extract_items(spark, data_dir))


def join_items_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.join_items_details(detail_urls(spark, data_dir), _pages(spark, data_dir))


def extract_by_schema(spark: SparkSession, data_dir: str, schema=STATISTICS_SCHEMA) -> DataFrame:
    """What a selector schema finds on the detail pages: here each labelled figure."""
    return H.extract_by_schema(H.detail_pages(_pages(spark, data_dir)), schema)


def _details(spark, data_dir, *columns, read=H.page_text) -> DataFrame:
    """Columns of every successful detail fetch.  Repeated log rows are dropped
    last, so that no page text is shuffled unless it is asked for."""
    return read(H.detail_pages(_pages(spark, data_dir))).select("fetch_id", *columns).dropDuplicates(["fetch_id"])


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-structured text of every successful detail fetch."""
    return _details(spark, data_dir, "url", "text")


def first_external_link(spark: SparkSession, data_dir: str) -> DataFrame:
    return _details(spark, data_dir, "external_link")


def extract_labeled_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return _details(spark, data_dir, "subscribers", "created", "ranking", read=H.parsed_details)


def extract_growth_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    return _details(spark, data_dir, "growth_pct_day", "growth_pct_week", "growth_pct_month", read=H.parsed_details)


def extract_growth_abs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _details(spark, data_dir, "growth_abs_day", "growth_abs_week", "growth_abs_month", read=H.parsed_details)


def complete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail fetches with both growth blocks; the others are written with a reason."""
    flags = materialize(_details(spark, data_dir, "url", "complete", read=H.parsed_details), "detail-flags")
    kept, rejected = H.complete_records(flags)
    rejected.write.parquet(fresh_dir(spark, "incomplete-details"))
    return kept


def fetch_rejects_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.fetch_rejects_report(_pages(spark, data_dir), _classes(spark, data_dir))


def run_harvest(spark: SparkSession, pages: DataFrame, classes: DataFrame, out_dir: str) -> DataFrame:
    """Resumable harvest into ``out_dir``.

    Skips classes in ``out_dir/manifest``, and reads no page if none is left.
    Each other class gets its accepted rows and its rejects, replacing earlier
    ones, and is then recorded as finished, so a stop loses one class at most.  Rows are chosen
    over the whole log, so a resumed run gives the same rows as one run.
    Returns the stored rows of all classes.
    """
    manifest_path, data_path = f"{out_dir}/manifest", f"{out_dir}/data"
    frontier = H.listing_frontier(classes)
    pending = H.pending_size_classes(frontier, P.read_manifest(spark, manifest_path))
    todo = sorted(r.size_class for r in pending.select("size_class").collect())  # the fixed size classes
    if todo:
        # outcomes are written once, so pages are parsed once for rows and rejects
        out = H.harvest_outcomes(pages, classes)
        accepted, rejects = H.split_outcomes(
            materialize(out.where(F.col("size_class").isin(todo)), "harvest-outcomes"))
        for size_class in todo:
            own = F.col("size_class") == size_class
            P.write_by_size_class(accepted, classes.where(own), data_path)
            (rejects.where(own).drop("size_class").write.mode("overwrite")
             .parquet(f"{out_dir}/rejects/size_class={size_class}"))
            P.record_finished(spark, manifest_path, classes.where(own))
    return read_harvest(spark, out_dir, classes)


HARVEST_SCHEMA = ("size_class string, url string, name string, description string, "
                  "subscribers bigint, created string, ranking bigint, growth_pct_day string, "
                  "growth_pct_week string, growth_pct_month string, growth_abs_day string, "
                  "growth_abs_week string, growth_abs_month string, external_link string")


def read_harvest(spark: SparkSession, out_dir: str, classes: DataFrame) -> DataFrame:
    """The stored harvest rows of every class (none before the first run)."""
    if not exists(spark, f"{out_dir}/data"):
        return spark.createDataFrame([], HARVEST_SCHEMA)
    return P.read_by_size_class(spark, f"{out_dir}/data", classes, H.HARVEST_COLUMNS)


def harvest_community_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One resumable harvest run over the whole log (a second run would
    find every class finished and do nothing)."""
    return run_harvest(spark, _pages(spark, data_dir), _classes(spark, data_dir),
                       fresh_dir(spark, "harvest"))


def write_by_size_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harvest rows written one output per class, and read back."""
    classes = _classes(spark, data_dir)
    accepted, _ = H.harvest(_pages(spark, data_dir), classes)
    accepted = materialize(accepted, "harvest-rows")
    path = fresh_dir(spark, "by-size-class")
    P.write_by_size_class(accepted, classes, path)
    return P.read_by_size_class(spark, path, classes, H.HARVEST_COLUMNS)


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what some of the jobs above return.
LISTING_FRONTIER_SQL = f"SELECT size_class, '{H.LISTING_BASE}' || size_class AS url FROM size_classes"

SUCCESSFUL_FETCHES_SQL = """
SELECT DISTINCT fetch_id, url, fetched_at FROM fetched_pages WHERE success
"""

LATEST_FETCH_PER_URL_SQL = """
WITH log AS (SELECT DISTINCT fetch_id, url, fetched_at, success FROM fetched_pages)
SELECT url, count(*) AS attempts, CAST(sum(CASE WHEN success THEN 0 ELSE 1 END) AS BIGINT) AS failures,
       max(fetched_at) AS last_attempt_at,
       arg_max(fetch_id, (fetched_at, fetch_id)) FILTER (WHERE success) AS latest_success_id,
       max(fetched_at) FILTER (WHERE success) AS latest_success_at
FROM log GROUP BY url
"""

READ_FETCHED_PAGES_SQL = f"""
SELECT DISTINCT p.fetch_id, p.url, p.fetched_at, p.success, p.status_code, p.error_message, p.html
FROM fetched_pages p JOIN (SELECT '{H.LISTING_BASE}' || size_class AS url FROM size_classes) f
  ON p.url = f.url
"""
