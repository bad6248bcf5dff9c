"""Archived records against pandas, keyed-store merges, and streams against
their batch jobs."""

import datetime as dt
import os
import re

import pandas as pd
from pyspark.sql import functions as F

from subpulse.operators import harvest as H
from subpulse.operators import records as rec
from subpulse.plans import harvest as HP
from subpulse.plans import streams
from subpulse.plans import vectors as VP
from subpulse.plans.records import community_store, upsert_community_table
from subpulse.session import fresh_dir
from subpulse.streaming.jobs import HarvestState, file_stream, harvest_stream


def _count(s):
    if s is None or not re.fullmatch(r"([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.0)?", s):
        return None
    return int(s.replace(",", "").removesuffix(".0"))


def test_latest_records_against_pandas(spark, data_root):
    d = os.path.join(data_root, "odd")
    files = spark.read.parquet(f"{d}/community_files.parquet")
    pdf = files.toPandas()
    pdf = pdf[pdf["name"].notna() & (pdf["name"] != "")].drop_duplicates()
    pdf["run"] = pdf["source_file"].str.extract(r"(\d{4}-\d{2}-\d{2})/")[0]
    want = {}
    for r in pdf.itertuples():
        key = r.name.lower()
        rank = (r.run, r.source_file, "" if r.description is None else "\x01" + r.description)
        if key not in want or rank > want[key][0]:
            want[key] = (rank, r)
    got = rec.latest_community_records(files).toPandas()
    assert len(got) == len(want)
    for g in got.itertuples():
        w = want[g.name.lower()][1]
        assert (g.name, g.description, g.subscribers) == (w.name, w.description, w.subscribers)
        assert str(g.run_date) == w.run


def test_aggregates_against_pandas(spark, data_root):
    d = os.path.join(data_root, "odd")
    files = spark.read.parquet(f"{d}/community_files.parquet")
    pdf = files.toPandas()
    ranks = [v for v in map(_count, pdf["ranking"]) if v is not None]
    assert rec.min_ranking(files).first()[0] == min(ranks)
    best = rec.best_ranked_row(files).first()
    assert best.ranking_n == min(ranks)
    growth = [int(re.sub(r"[\s,]", "", s)) for s in pdf["growth_abs_month"].dropna()
              if re.fullmatch(r"[+-]?[0-9]+", re.sub(r"[\s,]", "", s))]
    assert rec.max_monthly_growth(files).first()[0] == max(growth)


def test_dense_row_ids(spark, data_root):
    d = os.path.join(data_root, "odd")
    df = spark.read.parquet(f"{d}/prompt_rows.parquet").repartition(5)
    got = rec.dense_row_ids(df.select("prompt_id"), "prompt_id").toPandas().sort_values("prompt_id")
    assert list(got["row_id"]) == list(range(len(got)))


def test_vector_store_in_any_order(spark, data_root):
    d = os.path.join(data_root, "odd")
    valid = VP.corpus_store(spark, d)
    store = VP.vector_store(spark, fresh_dir(spark, "test-store"))
    store.append(valid.where(F.col("vector_id") % 3 == 0))
    store.append(valid)
    store.append(valid.where(F.col("vector_id") % 3 == 1))
    want = valid.toPandas().sort_values("vector_id").groupby(["name", "model_id"]).tail(1)
    want = dict(zip(zip(want.name, want.model_id), want.vector_id))
    for rows in (store.read(), VP.upsert_vector_table(spark, d), streams.stream_vector_upsert(spark, d)):
        got = rows.toPandas()
        assert len(got) == len(want)
        assert dict(zip(zip(got.name, got.model_id), got.vector_id)) == want


def _split_into_files(spark, d, name, parts):
    out = fresh_dir(spark, f"test-split-{name}")
    df = spark.read.parquet(f"{d}/{name}.parquet")
    df.repartition(parts).write.parquet(out)
    return out


def test_streamed_harvest_equals_batch(spark, data_root):
    d = os.path.join(data_root, "odd")
    pages = spark.read.parquet(f"{d}/fetched_pages.parquet")
    classes = spark.read.parquet(f"{d}/size_classes.parquet")
    out = fresh_dir(spark, "test-harvest")
    batch = HP.run_harvest(spark, pages, classes, out)
    rows = batch.toPandas().sort_values("url").reset_index(drop=True)
    # a second run into the same folder finds every class finished and changes nothing
    again = HP.run_harvest(spark, pages.limit(0), classes, out).toPandas().sort_values("url").reset_index(drop=True)
    pd.testing.assert_frame_equal(rows, again)
    src = _split_into_files(spark, d, "fetched_pages", 5)
    for files in (1, 3):
        root = fresh_dir(spark, "test-harvest-stream")
        state = HarvestState(spark, f"{root}/state")
        for _ in range(2):  # restarting with the same checkpoint reads nothing again
            harvest_stream(file_stream(spark, src, pages.schema, files), classes, state, f"{root}/ck")
        assert spark.read.parquet(f"{root}/state/log").count() == pages.count()
        got = state.accepted().toPandas().sort_values("url").reset_index(drop=True)[list(rows.columns)]
        pd.testing.assert_frame_equal(rows, got, check_dtype=False)
        assert state.rejects().count() == H.harvest(pages, classes)[1].count()


def test_community_table_takes_the_latest_fetch(spark):
    """Two harvested spellings of one name, and archived records before, on and after the fetch."""
    at = dt.datetime(2026, 10, 5, 3)
    columns = rec.TEXT_COLUMNS
    text = lambda name, description: tuple({"name": name, "description": description}.get(c) for c in columns)
    schema = ", ".join(f"{c} string" for c in columns) + (
        ", run_date date, size_class string, origin string, detail_fetched_at timestamp, detail_fetch_id long")
    day = at.date()
    archive = [(*text("r/Cats", "old"), day, "0-100", "archive", None, None),
               (*text("r/later", "archived later"), day + dt.timedelta(days=1), "0-100", "archive", None, None)]
    harvest = [(*text("r/cats", "first"), day, "0-100", "harvest", at, 1),
               (*text("r/CATS", "second"), day, "0-100", "harvest", at + dt.timedelta(hours=1), 2),
               (*text("r/later", "harvested"), day, "0-100", "harvest", at, 3)]
    for batches in ((archive, harvest), (harvest, archive, harvest)):
        store = community_store(spark, fresh_dir(spark, "test-community"))
        for rows in batches:
            store.append(spark.createDataFrame(rows, schema))
        assert {(r.name, r.description) for r in store.read().collect()} == {("r/CATS", "second"), ("r/later", "archived later")}


def test_community_table_dates_are_utc(spark, small_dir):
    utc = {r.name: (r.run_date, r.origin, r.subscribers) for r in upsert_community_table(spark, small_dir).collect()}
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert {r.name: (r.run_date, r.origin, r.subscribers) for r in upsert_community_table(spark, small_dir).collect()} == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert {origin for _, origin, _ in utc.values()} == {"archive", "harvest"}
    assert len({name.lower() for name in utc}) == len(utc)
