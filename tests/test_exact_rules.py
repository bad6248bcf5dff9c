"""Cases where a limit, a tie or an odd character once changed a result."""

from pyspark.sql import functions as F

from subpulse.functions.literals import decode_string_list
from subpulse.functions.vectors import decode_vector
from subpulse.operators.harvest import PCT_HEADING, growth_block
from subpulse.operators.records import merge_tables
from subpulse.plans import harvest as HP
from subpulse.plans import records as RP
from subpulse.session import fresh_dir
from subpulse.sources import partitioned as P
from subpulse.sources.store import LatestRows
from subpulse.sources.tables import read_table


def test_wide_vectors_decode(spark):
    text = "[" + ", ".join(["-1.5e-3"] * 4096) + "]"
    rows = spark.createDataFrame([(text,), (text[:-1],)], "v string").select(F.size(decode_vector("v")).alias("n"))
    assert [r.n for r in rows.collect()] == [4096, None]


def test_growth_after_emoji(spark):
    block = "%-Subscriber Growth per Period\nDay: + 0.10 %\nWeek: 1 %\nMonth: 2 %\n"
    rows = spark.createDataFrame([(block,), ("\U0001F680" * 3 + "\n" + block,)], "text string")
    found = rows.select(*[c.alias(n) for n, c in growth_block("text", PCT_HEADING, "g").items()]).collect()
    assert found[0] == found[1] and found[0].g_week == "1 %"


def test_csv_round_trip(spark, small_dir):
    want = read_table(spark, small_dir, "community_files")
    got = RP.write_csv_table(spark, small_dir).select(*want.columns)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_merge_tables_edges(spark):
    assert merge_tables([]).columns == []
    a = spark.createDataFrame([(1, "x")], "n int, Name string")
    b = spark.createDataFrame([("two", "y")], "n string, name string")
    got = merge_tables([a, b])
    assert got.columns == ["n", "Name", "name"]
    assert sorted(tuple(r) for r in got.collect()) == [("1", "x", None), ("two", None, "y")]


def test_surrogate_escape_is_no_text():
    assert decode_string_list(r"['\ud800']") is None
    assert decode_string_list(r"['é']") == ["é"]


def test_harvest_resumes_by_class(spark, small_dir):
    pages, classes = (read_table(spark, small_dir, t) for t in ("fetched_pages", "size_classes"))
    whole = HP.run_harvest(spark, pages, classes, fresh_dir(spark, "test-harvest"))
    out = fresh_dir(spark, "test-harvest")
    some = classes.orderBy("lo").limit(3)
    P.record_finished(spark, f"{out}/manifest", classes.join(some, "size_class", "left_anti"))
    HP.run_harvest(spark, pages, classes, out)
    first = spark.read.parquet(f"{out}/data").count()
    done = [r.size_class for r in some.collect()]
    assert first == whole.where(F.col("size_class").isin(done)).count()
    # with every class finished, no page is read: this log would fail
    broken = pages.where(F.raise_error(F.lit("read")).isNull())
    assert HP.run_harvest(spark, broken, classes, out).count() == first


def test_rewritten_class_without_rows_is_empty(spark):
    classes = spark.createDataFrame([("0-9", 0, 9), ("10-99", 10, 99)], "size_class string, lo long, hi long")
    rows = spark.createDataFrame([("0-9", 1), ("10-99", 2)], "size_class string, v int")
    path = fresh_dir(spark, "test-classes")
    P.write_by_size_class(rows, classes, path)
    P.write_by_size_class(rows.where("v = 2"), classes, path)
    assert [r.v for r in P.read_by_size_class(spark, path, classes, ["v"]).collect()] == [2]


def test_store_reads_the_latest_row_in_any_order(spark):
    old = spark.range(50).withColumn("at", F.lit(1)).withColumn("v", F.lit("old"))
    new = spark.range(40, 60).withColumn("at", F.lit(2)).withColumn("v", F.lit("new"))
    want = {(i, "new" if i >= 40 else "old") for i in range(60)}
    for batches in ([old, new], [new, old, new], [new, new.limit(0), old, old]):
        store = LatestRows(spark, fresh_dir(spark, "test-store"), ("id", "v", "at"), key=["id"], order="at")
        assert not store.exists()
        for batch in batches:
            store.append(batch)
        assert sorted((r.id, r.v) for r in store.read().collect()) == sorted(want)


def test_small_batch_writes_only_its_rows(spark):
    path = fresh_dir(spark, "test-store")
    store = LatestRows(spark, path, ("id", "v"), key=["id"], order="v")
    store.append(spark.range(100_000).withColumn("v", F.col("id")))
    size = lambda: spark.read.parquet(path).select("_metadata.file_path", "_metadata.file_size").distinct().agg(F.sum("file_size")).first()[0]
    before = size()
    store.append(spark.range(3).withColumn("v", F.col("id")))
    assert size() - before < before / 50
