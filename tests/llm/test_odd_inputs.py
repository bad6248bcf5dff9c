"""Inputs that real crawls hold and tidy tables do not.  All pages and addresses are made up for the test."""

import datetime as dt
import json

import numpy as np
import pytest

from subpulse.llm.html_trees import parse_html
from subpulse.llm.html_wrappers import Host, extract_main_text, main_text, merge, page_wrapper
from subpulse.llm.language import fit_languages, identify_languages
from subpulse.llm.near_duplicates import BANDS, ROWS, _floor, _sketch
from subpulse.llm.personal_data import find_personal_data
from subpulse.llm.revisits import resolve_revisits

STORY = "<h1>Title {n}</h1><p>First words of story {n}.</p><p>More words {n} follow here.</p>"
TEXT = "Title {n}\n\nFirst words of story {n}.\n\nMore words {n} follow here."


def texts(spark, pages):
    rows = spark.createDataFrame([(i, "https://site.example/" + str(i), p, "x") for i, p in enumerate(pages)],
                                 "page_id long, url string, html string, text string")
    return [r.text for r in extract_main_text(rows).orderBy("page_id").collect()]


@pytest.mark.parametrize("page", [
    '<body class="single right-sidebar"><nav>menu</nav><article>{}</article></body>',
    '<body><div class="content with-sidebar"><article>{}</article><div class="sidebar">ads</div></div></body>',
    '<body><article class="post category-search">{}</article><div class="comment-list"><article class="comment">me too</article></div></body>',
    '<body><div class="left-sidebar page-header"><main>{}</main></div><footer>end</footer></body>',
    '<body><article><div class="entry-header">{}</div></article></body>',
    '<body><div class="content has-sidebar">{}</div><div class="site-footer">end</div></body>'])
def test_class_names_around_an_article(spark, page):
    pages = [page.replace("{}", STORY.format(n=n)) for n in ("one", "two", "three")]
    assert texts(spark, pages) == [TEXT.format(n=n) for n in ("one", "two", "three")]


def test_deep_pages(spark):
    deep = "<div>" * 5000 + "<p>a</p>" + "</div>" * 5000
    assert texts(spark, [deep, "<b>" * 5000 + "b", None, "", "<p>c" * 3000]) == [
        "a", "b", "", "", "\n\n".join(["c"] * 3000)]


def test_the_wrapper_decides_what_a_host_repeats():
    page = lambda n: parse_html(f"<body><div><p>Welcome to our site</p>{STORY.format(n=n)}<div>Call us</div></div></body>")

    def host(pages):
        wrapper = page_wrapper(pages[0])
        for other in pages[1:]:
            wrapper = merge(wrapper, page_wrapper(other))
        return Host(json.loads(json.dumps(wrapper)))

    own, stranger = host([page(n) for n in "abcd"]), host([parse_html(f"<body><ul><li>{n}</ul></body>") for n in "abcd"])
    assert main_text(page("z"), own) == TEXT.format(n="z")
    assert main_text(page("z"), stranger) == f"Welcome to our site\n\n{TEXT.format(n='z')}\n\nCall us"
    # copies of one page, or two pages, say nothing about what is repeated
    for few in ([page("a")] * 9, [page("a"), page("b")]):
        assert main_text(page("a"), host(few)).startswith("Welcome")


def test_repeated_header_names(spark):
    at = lambda day: dt.datetime(2026, 1, day)
    records = spark.createDataFrame([
        (1, "response", "http://a.example/", at(1), 200, {"Set-Cookie": "a", "set-cookie": "b", "ETag": "x"}, "page", 0),
        (2, "revisit", "https://A.example", at(2), 304, {"etag": "y", "ETAG": "x"}, None, 0), (3, "revisit", None, None, None, None, None, 0)],
        "record_id long, record_type string, target_uri string, warc_date timestamp, http_status int, "
        "http_headers map<string,string>, body string, source_id int")
    got = {r.record_id: r for r in resolve_revisits(records).collect()}
    assert (got[2].outcome, got[2].body, got[2].http_headers) == ("resolved", "page", {"set-cookie": "a", "etag": "x"})
    assert got[3].outcome == "no_response"
    assert resolve_revisits(records.where("false")).collect() == []


def test_many_addresses_in_one_text(spark):
    text = " ".join(f"é user{i}@mail.example" for i in range(3000))
    spans = find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().spans
    assert [text[s.start:s.end] for s in spans] == [f"user{i}@mail.example" for i in range(3000)]


def test_languages_of_signs_and_small_groups(spark):
    common = [("the cat sat on the mat", "en")] * 400
    docs = spark.createDataFrame([(i, t, x) for i, (t, x) in enumerate([*common, ("le chat dort", "fr"), (None, "fr"), ("x", None)])],
                                 "doc_id long, text string, lang string")
    model = fit_languages(docs, max_rows=20)
    assert model.languages == ["en", "fr"]
    asked = spark.createDataFrame([(1, "m²"), (2, "x½"), (3, "² 12"), (4, "chat²dort"), (5, None)], "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in identify_languages(asked, model).collect()}
    assert got[1] != "und" and got[2] != "und" and got[4] == "fr" and got[3] == got[5] == "und"


def test_unrelated_long_texts_have_different_signatures():
    import pyarrow as pa
    rng = np.random.default_rng(1)
    long = [" ".join(map(str, rng.integers(0, 10**6, 2000))) for _ in range(2)]
    near = long[0].rsplit(" ", 60)[0]
    batch = pa.record_batch({"doc_id": [1, 2, 3], "text": [*long, near]})
    a, b, c = (np.frombuffer(s, np.uint8) for s in next(_sketch(3)([batch])).column("signature").to_pylist())
    assert (a == b).mean() < 0.1 and (a == c).mean() > _floor(85) and len(a) == BANDS * ROWS
