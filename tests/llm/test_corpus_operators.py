"""Corpus operators against plain Python over small rows made up for the test."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from subpulse.llm import near_duplicates as near_duplicates_module
from subpulse.llm import personal_data, quality_rules, repeated_text
from subpulse.llm.components import connected_components
from subpulse.llm.decontamination import find_benchmark_passages
from subpulse.llm.html_wrappers import extract_main_text
from subpulse.llm.language import fit_languages, identify_languages
from subpulse.llm.near_duplicates import near_duplicates
from subpulse.llm.packing import best_fit, pack_documents
from subpulse.llm.revisits import canonical_url, resolve_revisits
from subpulse.llm.token_files import PackedCodes, pack_codes, read_token_summaries, write_token_files
from subpulse.session import fresh_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, bands string, core long, n_words int"


def words(seed, n, of=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(of)}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with nulls, repeats, shared passages and columns named like inner ones."""
    base, passage = words(1, 300), words(2, 90)
    texts = [base, base, base.replace("w1", "v1", 1), None, "", " \n\t ", "one", "one two", "ONE two", passage,
             words(3, 40) + " " + passage + "\n" + words(4, 50), passage + " " + passage, "x" * 3000, "é" * 900,
             words(5, 4000), "mail a@b.example now", "a\na\nb\na", None]
    rows = [(i, t, "x", 7, None) for i, t in enumerate(texts)] + [(None, "no id", None, None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(5).cache()


def text_of(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def shingles(text, n):
    found = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text))
    return set(zip(*[found[k:] for k in range(n)])) if len(found) >= n else {tuple(found)} if found else set()


def test_components(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, 101), (101, 100), (7, 7), (200, 150)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(31), 0), 100: 100, 101: 100, 150: 150, 200: 150}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_match_all_pairs(docs):
    texts = {k: v for k, v in text_of(docs).items() if k is not None}
    sets, top = {k: shingles(v, 3) for k, v in texts.items()}, {k: k for k in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    top[a] = top[b] = min(top[a], top[b])
    got = near_duplicates(docs, shingle=3, percent=85).collect()
    assert len(got) == docs.count()
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), top[r.doc_id], top[r.doc_id] == r.doc_id)


def test_links_far_from_the_centre_of_a_bucket(spark, monkeypatch):
    """Many different edits of one text: most links join two texts that aren't central."""
    monkeypatch.setattr(near_duplicates_module, "CENTRES", 1)
    monkeypatch.setattr(near_duplicates_module, "TILE_WEIGHT", 30_000)
    rng, base, texts = random.Random(5), words(6, 300).split(), []
    for i in range(240):
        text = list(base)
        for at in rng.sample(range(300), rng.choice([4, 6, 9, 12])):
            text[at] = f"e{i // 2 if rng.random() < 0.7 else i}x{at}"
        texts.append(" ".join(text))
    sets, top = [shingles(t, 3) for t in texts], list(range(240))
    links = [(a, b) for a in range(240) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in range(20):
        for a, b in links:
            top[a] = top[b] = min(top[a], top[b])
    got = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 3, 85).collect()
    assert len(set(top)) > 10
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(top))


def test_benchmark_passages(spark, docs):
    near = words(2, 90).split()
    near[3] = "other"
    items = [(1, " ".join(near[:45])), (2, words(9, 40)), (3, None), (4, ""), (5, "one two"), (None, words(2, 90))]
    got = find_benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(9, 1), (10, 1), (11, 1), (7, 5), (8, 5)}
    assert all(r.start == 40 for r in got if r.doc_id == 10)
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_passages(docs, none).count() == 0


def test_benchmark_item_longer_than_the_document(spark):
    item = words(20, 50)
    texts = [(1, " ".join(item.split()[:-2])), (2, " ".join(item.split()[:30])), (3, "w1 w2")]
    got = find_benchmark_passages(spark.createDataFrame(texts, "doc_id long, text string"),
                                  spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.start, r.n_words, round(r.similarity, 3)) for r in got] == [(1, 7, 0, 48, 0.957)]


def test_every_benchmark_item_with_one_changed_word_is_found(spark):
    items = [(i, words(1000 + i, 50, 10**6)) for i in range(1500)]
    texts = [(i, " ".join("changed" if k == 25 else w for k, w in enumerate(t.split()))) for i, t in items]
    got = find_benchmark_passages(spark.createDataFrame(texts, "doc_id long, text string"),
                                  spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(i, i) for i in range(1500)]


def test_repeated_text_matches_every_substring(docs):
    size = repeated_text.LENGTH
    texts = {k: v.encode() for k, v in text_of(docs).items() if k is not None}
    seen = Counter(t[i:i + size] for t in texts.values() for i in range(len(t) - size + 1))
    for r in repeated_text.remove_repeated_text(docs).where("doc_id is not null").collect():
        text, cut = texts[r.doc_id], np.zeros(len(texts[r.doc_id]), dtype=bool)
        for i in range(len(text) - size + 1):
            if seen[text[i:i + size]] > 1:
                cut[i:i + size] = True
        runs = int((np.diff(np.concatenate([[0], cut.astype(int)])) == 1).sum())
        kept = hashlib.sha256(np.frombuffer(text, dtype=np.uint8)[~cut].tobytes()).hexdigest()
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (len(text), int(cut.sum()), runs, kept), r.doc_id


def test_repeated_text_returns_what_remains(spark):
    passage = words(5, 100)
    # é and è share their first byte, which goes with the passage
    texts = [(1, f"one {passage}é end"), (2, f"two! {passage}è"), (3, "né à part"), (4, None), (5, passage[:399])]
    got = repeated_text.remove_repeated_text(spark.createDataFrame(texts, "doc_id long, text string"))
    rows = {r.doc_id: (r.text, [tuple(s) for s in r.spans]) for r in got.collect()}
    n = len(passage)
    assert n > 400
    assert rows == {1: ("one end", [(3, n + 5)]), 2: ("two!", [(4, n + 6)]), 3: ("né à part", []), 4: ("", []),
                    5: (passage[:399], [])}


def test_packing_keeps_every_token(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = pack_documents(docs, path, (64, 128, 512)).collect()
    assert all(r.n_tokens == sum(p.n_tokens for p in r.pieces) <= r.length in (64, 128, 512) for r in rows)
    ranges = sorted((p.doc_id is None, p.doc_id or 0, p.start, p.n_tokens) for r in rows for p in r.pieces)
    ends = {}
    for missing, doc, start, n in ranges:
        assert start == ends.get((missing, doc), 0)
        ends[missing, doc] = start + n
    assert len(ends) == docs.count() and ends[False, 3] == 1


def test_best_fit_shrinks_and_fills():
    assert best_fit([(1, 0, 10)], (16, 64)) == [(16, [(1, 0, 10)])]
    packed = best_fit([(i, 0, 1 + i % 60) for i in range(3000)], (16, 64, 256))
    assert sum(p[2] for _, held in packed for p in held) / sum(n for n, _ in packed) > 0.98
    assert best_fit([]) == []


def test_packed_codes_random_access():
    ids = np.array([0, 1, 255, 256, 65535, 65536, 2**32 - 1, *np.random.default_rng(1).integers(0, 60_000, 3000)])
    codes = PackedCodes(pack_codes(ids))
    assert (codes.all() == ids).all() and [codes[i] for i in range(len(ids))] == ids.tolist()
    with pytest.raises(IndexError):
        codes[len(ids)]


def test_token_files_round_trip(spark, docs):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    out, start = fresh_dir(spark, "test-tokens"), 0
    write_token_files(docs, out, path)
    texts, tokenizer = text_of(docs), Tokenizer.from_file(path)
    for r in read_token_summaries(spark, out).orderBy("start").collect():
        ids = np.array([*tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids, 2], dtype="<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_personal_data(spark):
    text = ("\U0001F680 mail a.b@c-d.example.org, card 4111 1111 1111 1111, not 4111 1111 1111 1112; host 10.0.0.255 not "
            "10.0.0.256; call +1 (415) 555-0100. account GB82 WEST 1234 5698 7654 32, not GB83 WEST 1234 5698 7654 32; "
            "ssn 123-45-6789")  # numbers made up for the test or published as examples
    rows = spark.createDataFrame([(1, text), (2, None), (3, "1" * 50_000 + "a" * 50_000), (4, "a@b.co_x@c.de")],
                                 "doc_id long, text string")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in personal_data.find_personal_data(rows).collect()}
    assert [text[a:b] for _, a, b in got[1]] == [
        "a.b@c-d.example.org", "4111 1111 1111 1111", "10.0.0.255", "+1 (415) 555-0100", "GB82 WEST 1234 5698 7654 32",
        "123-45-6789"]
    assert got[2] == got[3] == [] and got[4] == [("email", 0, 6), ("email", 6, 13)]
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(rows).collect()}
    assert masked[1].startswith("\U0001F680 mail [email], card [card], not 4111") and masked[2] is None


def test_personal_data_in_lists_and_before_capitals(spark):
    texts = ["SSN 123-45-6789, 234-56-7890, 345-67-8901, 456-78-9012, 567-89-0123",
             "ES91 2100 0418 4502 0005 1332 BIC", "id 123-45-6789"]  # numbers made up for the test or published as examples
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(rows).collect()}
    assert masked == {0: "SSN [ssn], [ssn], [ssn], [ssn], [ssn]", 1: "[iban] BIC", 2: texts[2]}
    found = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans]
             for r in personal_data.find_personal_data(rows).collect()}
    assert found == {0: texts[0][4:].split(", "), 1: [texts[1][:-4]], 2: []}


def test_languages(spark):
    sets = {"aa": ["lorem", "ipsum", "dolor"], "bb": ["zwölf", "über", "straße"]}
    rows = [(i, " ".join(random.Random(i).choices(sets[k], k=20)), k) for i in range(60) for k in [("aa", "bb")[i % 2]]]
    model = fit_languages(spark.createDataFrame([*rows, (99, None, "aa"), (98, "x", None)], "doc_id long, text string, lang string"))
    odd = [(1, "Lorem dolores"), (2, "überstraße"), (3, None), (4, "123 !?"), (5, "")]
    got = {r.doc_id: r for r in identify_languages(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()}
    assert [got[i].lang_pred for i in range(1, 6)] == ["aa", "bb", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_text_statistics(docs):
    texts = text_of(docs)
    for r in quality_rules.text_statistics(docs).where("doc_id is not null").collect():
        text = texts[r.doc_id]
        found, seen, lines, covered = WORD.findall(text), set(), 0, set()
        windows = Counter(zip(found, found[1:], found[2:]))
        for i in range(len(found) - 2):
            covered |= {i, i + 1, i + 2} if windows[tuple(found[i:i + 3])] > 1 else set()
        for line in filter(WORD.search, text.split("\n")):
            lines += line in seen
            seen.add(line)
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(found), sum(map(len, found)), lines, len(covered)), r.doc_id


def test_decision_list_learns_planted_rules(spark):
    rng = np.random.default_rng(3)
    values = {"a": rng.random(3000), "b": rng.random(3000)}
    low = (values["a"] > 0.9) | (values["b"] < 0.1) & (values["a"] > 0.5)
    rules = quality_rules.learn_decision_list(values, low)
    caught = np.any([r.covers(values) for r in rules], axis=0)
    assert (caught == low).mean() > 0.97
    rows = spark.createDataFrame([(0.95, 0.5), (0.2, 0.5)], "a double, b double")
    assert [r.ok for r in rows.select(quality_rules.verdict(rules).alias("ok")).collect()] == [False, True]
    assert quality_rules.learn_decision_list(values, np.zeros(3000, dtype=bool)) == []


PAGE = ("<html><head><title>t</title></head><body><div class='site-header'>Site</div><ul class=menu><li><a href=x>A</a>"
        "<li><a href=y>B</a></ul><div id=content><h1>Head {0}</h1><p>Text &amp; more {0}<br>line<p>Second <b>bold</b>{0}"
        "</p></div>{1}<div class='comments'><p>first!</div><script>var a='<p>no</p>'</script><footer>end")


def test_main_text(spark):
    pages = [(i, "http://h.example/p", PAGE.format(f"number {i}", "<form>mail</form>" if i % 2 else "")) for i in range(8)]
    pages += [(100, None, None), (101, "http://h.example/", ""), (102, "odd", "<p>alone &lt;here&gt; <"), (103, "", "plain")]
    got = {r.page_id: r for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for i in range(8):
        assert got[i].text == f"Head number {i}\n\nText & more number {i} line\n\nSecond boldnumber {i}"
        assert got[i].n_chars == len(got[i].text)
    assert got[100].text == got[101].text == "" and got[103].text == "plain"
    assert len(got) == len(pages)


def test_main_text_of_hosts_with_several_layouts(spark):
    """Articles named after their page or topic, another layout, and none marked; teasers stay out."""
    body = lambda i: f"<h1>Head {i}</h1><p>{words(i, 40 + i)}</p>"
    text = lambda i: f"Head {i}\n\n{words(i, 40 + i)}"
    names = ["alpha", "beta", "gamma", "delta"]
    html = [f"<body><article id=post-{n} class='category-{n}'>{body(i)}</article><section><article class=card>More</article>"
            for i, n in enumerate(names)]
    html += [f"<body><div class=page><div class=post-content>{body(4)}</div></div>", f"<body><div class=plain>{body(5)}</div>",
             f"<body><main><article class=x>{body(6)}</article></main>", f"<body><main><div>{body(7)}</div></main>"]
    pages = [(i, "http://several.example/p", h) for i, h in enumerate(html)]
    got = extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: text(i) for i in range(8)}


def test_main_text_keeps_what_articles_repeat(spark):
    page = "<body><div>Site name</div><h1>Head {0}</h1><p>First {0}</p><h2>Background</h2><p>Second {0}</p><div>Imprint</div>"
    pages = [(i, "http://plain.example/p", page.format(i)) for i in range(8)]
    pages += [(i, "http://copies.example/p", "<body><h1>Head</h1><p>Short text</p>") for i in range(10, 20)]
    got = extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {
        **{i: f"Head {i}\n\nFirst {i}\n\nBackground\n\nSecond {i}" for i in range(8)},
        **dict.fromkeys(range(10, 20), "Head\n\nShort text")}


def test_revisits(spark):
    a = {"ETag": '"1"', "Content-Type": "text/html", "Age": "1"}
    rows = [(1, "response", "http://H.example:80/a?y=1&x=2", "2026-01-01 10:00:00", 200, a, "one"),
            (2, "response", "https://h.example/a?x=2&y=1#f", "2026-01-05 10:00:00", 200, {"etag": '"2"'}, "two"),
            (3, "revisit", "http://h.example/a?x=2&y=1", "2026-01-03 09:00:00", 304,
             {"etag": 'W/"1"', "Content-Type": "none", "Age": "9"}, None),
            (4, "revisit", "http://h.example/a?x=2&y=1", "2026-01-05 11:00:00", 304, {"ETag": '"1"'}, None),
            (5, "revisit", "http://h.example/a?x=2&y=1", "2026-01-01 10:00:00", 304, None, None),
            (6, "revisit", None, None, None, None, None)]
    records = spark.createDataFrame(rows, "record_id long, record_type string, target_uri string, warc_date string, "
                                    "http_status int, http_headers map<string,string>, body string")
    got = {r.record_id: r for r in resolve_revisits(records.withColumn("warc_date", F.to_timestamp("warc_date"))).collect()}
    assert {k: (r.outcome, r.source_id, r.body) for k, r in got.items()} == {
        3: ("resolved", 1, "one"), 4: ("changed", 2, None), 5: ("no_response", None, None), 6: ("no_response", None, None)}
    assert got[3].http_headers == {"etag": 'W/"1"', "content-type": "text/html", "age": "9"}
    bare = spark.createDataFrame([("HTTP://u@Example.com",)], "u string")
    assert bare.select(canonical_url(F.col("u"))).first()[0] == "example.com/"


def test_revisits_pass_over_failed_responses(spark):
    rows = [(1, "response", 200, "page"), (2, "response", 503, "busy"), (3, "response", 206, "pa"),
            (4, "response", 304, ""), (5, "response", None, None), (6, "revisit", 304, None)]
    records = spark.createDataFrame(rows, "record_id long, record_type string, http_status int, body string").select(
        "*", F.lit("http://h.example/").alias("target_uri"), F.timestamp_seconds(F.col("record_id") * 40_000).alias("warc_date"),
        F.lit(None).cast("map<string,string>").alias("http_headers"))
    assert [(r.outcome, r.source_id, r.http_status, r.body) for r in resolve_revisits(records).collect()] == [
        ("resolved", 1, 200, "page")]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, quality int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert near_duplicates(docs).count() == repeated_text.remove_repeated_text(docs).count() == 0
    assert identify_languages(docs, fit_languages(docs)).count() == pack_documents(docs, path).count() == 0
    assert quality_rules.judge_quality(docs, quality_rules.fit_quality_rules(docs, docs)).count() == 0
    assert personal_data.find_personal_data(docs).count() == 0
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
