"""The corpus jobs over a small data folder, against plain Python."""

import hashlib
import os
import re
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from subpulse.llm import queries
from subpulse.session import fresh_dir

MAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def test_personal_data(spark, small_dir, texts):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    checks = {"email": (MAIL, lambda m: True), "ip": (IP, lambda m: all(int(p) < 256 for p in m[0].split("."))),
              "card": (CARD, lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
              "phone": (PHONE, lambda m: 10 <= len(digits(m)) <= 15)}
    got = {r.doc_id: r for r in queries.personal_data_spans(spark, small_dir).collect()}
    assert got.keys() == texts.keys()
    for doc, text in texts.items():
        found = sorted((m.start(), k, kind, m.end()) for k, (kind, (pattern, check)) in enumerate(checks.items())
                       for m in pattern.finditer(text) if check(m))
        base = [f"{kind}:{start}:{end}" for start, _, kind, end in found]
        r = got[doc]
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(s[2] == kind for s in found) for kind in checks)
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert set(base) <= set(r.spans.split(","))


def test_languages_and_scores_mark_held_out_documents(spark, small_dir, texts):
    remainder = lambda doc, n: zlib.crc32(str(doc).encode()) % n
    for r in queries.document_languages(spark, small_dir).collect():
        assert r.held_out == (remainder(r.doc_id, 4) == 2) and 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in texts[r.doc_id]))
    scored = queries.document_log_probabilities(spark, small_dir).collect()
    assert all(r.held_out == (remainder(r.doc_id, 7) == 2) for r in scored) and len(scored) == len(texts)
    assert {r.train_tokens for r in scored} == {sum(r.n_tokens for r in scored if not r.held_out)}


def test_quality_statistics(spark, small_dir, texts):
    for r in queries.document_quality(spark, small_dir).collect():
        text = texts[r.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        threes = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, t in enumerate(threes) if threes.count(t) > 1 for k in range(3)} if len(threes) < 400 else None
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        if repeated is not None:
            assert r.n_repeat_words == len(repeated)
            assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.base_failed and r.kept)


def test_fill_in_middle_restores_every_document(spark, small_dir, texts):
    got = {r.doc_id: r.restored_sha256 for r in queries.fill_in_middle_documents(spark, small_dir).collect()}
    assert got == {doc: hashlib.sha256(text.encode()).hexdigest() for doc, text in texts.items()}


def test_stages_keep_columns_and_their_decisions_hold(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    before = {r.doc_id: r for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = fresh_dir(spark, f"test-{name}")
        stage(spark, docs, small_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == list(next(iter(before.values())).asDict())
        after = {r.doc_id: r for r in docs.collect()}
        assert 0 < len(after) <= len(before) and after.keys() <= before.keys()
        if name == "personal_data":
            assert not any(MAIL.search(r.text or "") for r in after.values())
            assert all(r.n_chars == len(r.text) for r in after.values() if r.text is not None)
        else:
            assert all(before[i] == r for i, r in after.items())
        before = after
    packed = corpus_pipeline.run(spark, small_dir)
    assert {d for r in packed.collect() for d in r.doc_ids} == before.keys()


def test_pipeline_without_labels_or_rows(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, unlabelled, small_dir).count() == docs.count()
    folder = fresh_dir(spark, "test-empty")
    docs.where("false").write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(os.path.join(small_dir, "benchmark.parquet")).write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
    assert queries.document_token_files(spark, folder).count() == queries.benchmark_passages(spark, folder).count() == 0
