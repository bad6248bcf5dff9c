"""Queries compared with their reference SQL, run in DuckDB over the same tables."""

import os

import datetime as dt

import duckdb
import pytest

from subpulse.plans import harvest, posts, records

CASES = {
    "min_ranking": (records.min_ranking, records.MIN_RANKING_SQL),
    "max_monthly_growth": (records.max_monthly_growth, records.MAX_MONTHLY_GROWTH_SQL),
    "assign_size_class": (records.assign_size_class, records.ASSIGN_SIZE_CLASS_SQL),
    "read_chunk_range": (records.read_chunk_range, records.READ_CHUNK_RANGE_SQL),
    "dense_row_ids": (records.dense_row_ids, records.DENSE_ROW_IDS_SQL),
    "post_activity_per_community": (posts.post_activity_per_community, posts.POST_ACTIVITY_SQL),
    "post_engagement": (posts.post_engagement, posts.POST_ENGAGEMENT_SQL),
    "merge_tables": (records.merge_tables, records.MERGE_TABLES_SQL),
    "listing_frontier": (harvest.listing_frontier, harvest.LISTING_FRONTIER_SQL),
    "successful_fetches": (harvest.successful_fetches, harvest.SUCCESSFUL_FETCHES_SQL),
    "latest_fetch_per_url": (harvest.latest_fetch_per_url, harvest.LATEST_FETCH_PER_URL_SQL),
    "read_fetched_pages": (harvest.read_fetched_pages, harvest.READ_FETCHED_PAGES_SQL),
}
TABLES = ("community_files", "size_classes", "posts", "prompt_rows", "fetched_pages")


def _cell(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows) -> list:
    return sorted((tuple(_cell(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(CASES))
def test_against_sql(spark, data_root, name):
    d = os.path.join(data_root, "odd")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    fn, sql = CASES[name]
    got = fn(spark, d)
    res = con.execute(sql)
    assert got.columns == [c[0] for c in res.description]
    assert _rows(got.collect()) == _rows(res.fetchall())
