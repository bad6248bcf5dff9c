"""Stand-in encoder: batching, padding and pooling against a direct computation."""

import hashlib
import os
import re

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from subpulse.functions.encoders import StandInSpec
from subpulse.operators import embedding as E


def _h(s):
    return int(hashlib.md5(s.encode("utf-8")).hexdigest()[:8], 16)


def _direct(text):
    toks = [t for t in re.split(r"[ \t\r\n]+", text) if t]
    ids = [1 + _h(t) % 50000 for t in toks]
    vecs = [[_h(f"{i}:{j}") % 2001 - 1000 for j in range(16)] for i in ids]
    return ids, vecs


def test_hash_matches_known_value():
    assert _h("abc") == 2416005272


def test_last_token_and_states(spark):
    texts = ["a b  c", "", "one\ttwo\nthree", " ".join(f"w{i}" for i in range(170))]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "prompt_id long, t string")
    got = {r.prompt_id: r.embedding for r in E.embed_last_token(df, "t").collect()}
    for i, t in enumerate(texts):
        ids, vecs = _direct(t)
        want = (np.zeros(16) if not ids else np.sum(vecs, axis=0) / len(ids)).astype(np.float32)
        assert np.array_equal(np.asarray(got[i], dtype=np.float32), want)
    tokens = E.tokenize_fixed(df, "t", length=8)
    rows = {r.prompt_id: r for r in tokens.collect()}
    assert rows[1].input_ids == [0] * 8 and rows[1].attention_mask == [0] * 8
    assert rows[3].truncated and rows[3].attention_mask == [1] * 8
    assert rows[0].attention_mask == [1, 1, 1, 0, 0, 0, 0, 0]
    for bs in (1, 3, 64):
        states = {r.prompt_id: r.states for r in E.token_states(tokens, batch_size=bs).collect()}
        ids, vecs = _direct(texts[0])
        s = np.asarray(states[0], dtype=np.float32)
        assert np.array_equal(s[1], (np.sum(vecs[:2], axis=0) / 2).astype(np.float32))
        assert not s[3:].any()


def test_embed_queries_keeps_text(spark, data_root):
    from subpulse.plans.prompts import embed_queries
    d = os.path.join(data_root, "odd")
    q = spark.read.parquet(f"{d}/search_queries.parquet").where(F.col("text").isNotNull()).collect()
    got = {r.query_id: r.embedding for r in embed_queries(spark, d).collect()}
    assert set(got) == {r.query_id for r in q}
    spec = StandInSpec().load()
    for r in q:
        assert np.array_equal(np.asarray(got[r.query_id], dtype=np.float32), spec.embed_text(r.text))


def test_model_gets_texts_in_batches():
    sizes = []

    def embed(texts):
        sizes.append(len(texts))
        return [np.full(2, len(t)) for t in texts]

    texts = pd.Series([None if i % 10 == 0 else "x" * i for i in range(200)])
    got = E._in_batches(texts, embed)
    assert sizes == [64, 64, 52]
    assert all(v is None if i % 10 == 0 else v.tolist() == [i, i] for i, v in enumerate(got))


def test_second_search_embeds_no_prompt_again(spark, small_dir):
    from subpulse.plans.prompts import semantic_search_communities
    from subpulse.session import checkpoint_root
    from subpulse.sources.fs import written_folders
    first = semantic_search_communities(spark, small_dir).collect()
    kept = written_folders(spark, f"{checkpoint_root(spark)}/subpulse/prompt-vectors-")
    again = semantic_search_communities(spark, small_dir).collect()
    assert first and sorted(first) == sorted(again)
    assert written_folders(spark, f"{checkpoint_root(spark)}/subpulse/prompt-vectors-") == kept and len(kept) == 1
