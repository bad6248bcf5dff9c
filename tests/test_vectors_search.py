"""Vector decoding, validation and exact search against brute force."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from subpulse.operators import vectors as V
from subpulse.plans import vectors as plans


def test_decode_rules(spark):
    texts = ["[0.5, -2e-05]", " [1,2 ,3] ", "[0.5 0.25]", "[nan, 1.0]", "[]", "[1.0", None, "[1e3]"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "vector_id long, embedding string")
    dec = V.decode_vectors(df.withColumn("name", F.lit("n")).withColumn("model_id", F.lit("m")))
    got = {r.vector_id: r.embedding for r in dec.collect()}
    assert got[0] == [0.5, -2e-05] and got[1] == [1.0, 2.0, 3.0] and got[7] == [1000.0]
    assert all(got[i] is None for i in (2, 3, 4, 5, 6))
    enc = {r.vector_id: r.embedding_text for r in V.encode_vectors(dec).collect()}
    back = V.decode_vectors(spark.createDataFrame(list(enc.items()), "vector_id long, embedding string")
                            .withColumn("name", F.lit("n")).withColumn("model_id", F.lit("m")))
    assert {r.vector_id: r.embedding for r in back.collect()} == {k: v for k, v in got.items() if v}


def _brute_topk(q, corpus, k, score_fn, exclude_self=False):
    out = []
    for qid, qm, qv in q:
        cands = []
        for vid, vm, vv in corpus:
            if vm != qm or (exclude_self and vid == qid):
                continue
            cands.append((-score_fn(qv, vv), vid))
        cands.sort()
        out += [(qid, r + 1, vid, -s) for r, (s, vid) in enumerate(cands[:k])]
    return out


def _cos(a, b):
    na, nb = np.linalg.norm(a), np.linalg.norm(b)
    return 0.0 if na == 0 or nb == 0 else float(np.dot(a, b) / (na * nb))


def test_search_on_odd_tables(spark, data_root):
    d = os.path.join(data_root, "odd")
    store = plans.corpus_store(spark, d).toPandas()
    q = plans.query_vectors(spark, d).toPandas()
    corpus = [(r.vector_id, r.model_id, np.asarray(r.embedding, dtype=np.float64)) for r in store.itertuples()]
    queries = [(r.query_id, r.model_id, np.asarray(r.embedding, dtype=np.float64)) for r in q.itertuples()]
    got = plans.topk_cosine(spark, d).toPandas()
    want = _brute_topk(queries, corpus, 5, _cos)
    g = sorted(zip(got.query_id, got["rank"], got.vector_id))
    assert g == sorted((a, b, c) for a, b, c, _ in want)
    assert np.allclose(sorted(got.score), sorted(s for *_, s in want), atol=1e-9)
    norms = {}
    for vid, m, v in corpus:
        norms[m] = norms.get(m, 0.0) + float(np.dot(v, v))
    scaled = []
    for qid, m, qv in queries:
        if np.linalg.norm(qv) == 0:
            continue
        n = math.sqrt(norms[m]) * np.linalg.norm(qv)
        scaled += _brute_topk([(qid, m, qv)], corpus, 5, lambda a, b, n=n: float(np.dot(a, b)) / n)
    got2 = plans.topk_scaled_dot(spark, d).toPandas()
    assert sorted(zip(got2.query_id, got2["rank"], got2.vector_id)) == sorted((a, b, c) for a, b, c, _ in scaled)


def test_vector_table_reasons(spark, data_root):
    d = os.path.join(data_root, "odd")
    decoded = plans.decoded_corpus(spark, d)
    valid = V.vector_table(decoded).count()
    rejects = V.vector_rejects(decoded).groupBy("reason").count().collect()
    assert valid + sum(r["count"] for r in rejects) == decoded.count()
    assert {r.reason for r in rejects} <= {"null", "unparsable", "width"}


@pytest.mark.parametrize("query", [V.vector_table, V.vector_rejects, lambda decoded: V.corpus_norm(V.vector_table(decoded))])
def test_vectors_of_a_model_stay_in_many_tasks(spark, data_root, query):
    plan = query(plans.decoded_corpus(spark, os.path.join(data_root, "odd")))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_stored_vectors_are_written_once_per_version(spark, small_dir):
    from subpulse.session import checkpoint_root, materialize, materialize_once
    from subpulse.sources.fs import written_folders
    folders = lambda: written_folders(spark, f"{checkpoint_root(spark)}/subpulse/")
    plans.corpus_store(spark, small_dir)
    before = folders()
    norms = {r.model_id: r.norm for r in plans.corpus_norm(spark, small_dir).collect()}
    plans.corpus_store(spark, small_dir)
    assert folders() == before and all(n > 0 for n in norms.values())
    table = materialize(spark.range(5), "version-test")
    source = table.inputFiles()[0].rsplit("/", 1)[0]
    assert materialize_once(table, "version-copy", source).count() == 5
    spark.range(5, 8).write.mode("append").parquet(source)
    assert materialize_once(spark.read.parquet(source), "version-copy", source).count() == 8
