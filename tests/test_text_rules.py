"""Field extraction, prompt and decoding rules on hand-written inputs."""

import html
import os
import re

import pytest
from pyspark.sql import functions as F

from subpulse.functions import parsing as P
from subpulse.functions.html import PageSchema, first_external_link, page_text_and_links, schema_rows
from subpulse.functions.literals import decode_string_list
from subpulse.functions.prompts import clean_prompt, prompt_lines, render_prompt
from subpulse.operators import harvest as H
from subpulse.plans import harvest

DETAIL = "\n".join([
    "Subscribers", "48210", "Created", "Jan 25, 2008", "Ranking", "12",
    "%-Subscriber Growth per Period", "Day: +  0.10 %", "Week: +1.25 %", "Month: -3.50 %",
    "New Subscribers per Period", "Day: +48", "Week: +595", "Month: -1749",
])


def _fields(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    cols = {**H.labeled_fields("text"), **H.growth_block("text", H.PCT_HEADING, "growth_pct"),
            **H.growth_block("text", H.ABS_HEADING, "growth_abs")}
    rows = df.select("i", *[c.alias(n) for n, c in cols.items()]).orderBy("i").collect()
    return [r.asDict() for r in rows]


def test_detail_fields(spark):
    variants = [
        DETAIL,
        DETAIL.replace("48210", "48,210"),
        DETAIL.replace("Subscribers\n48210", "Subscribers 48210"),
        DETAIL.replace("\n12\n", "\n#12\n"),
        DETAIL.replace("%-Subscriber", "%Subscriber"),
        DETAIL.replace("%-Subscriber", "% Subscriber"),
        DETAIL.replace("Week: +1.25 %\n", ""),
        "\n".join(DETAIL.split("\n")[:-4]),
    ]
    r = _fields(spark, variants)
    assert (r[0]["subscribers"], r[0]["created"], r[0]["ranking"]) == (48210, "Jan 25, 2008", 12)
    assert (r[0]["growth_pct_day"], r[0]["growth_pct_week"], r[0]["growth_pct_month"]) == (
        "+ 0.10 %", "+1.25 %", "-3.50 %")
    assert (r[0]["growth_abs_day"], r[0]["growth_abs_week"], r[0]["growth_abs_month"]) == (
        "+48", "+595", "-1749")
    assert r[1]["subscribers"] == 48210
    assert r[2]["subscribers"] is None and r[2]["ranking"] == 12
    assert r[3]["ranking"] is None and r[3]["subscribers"] == 48210
    assert r[4]["growth_pct_day"] == "+ 0.10 %"
    assert r[5]["growth_pct_day"] is None and r[5]["growth_abs_day"] == "+48"
    # a missing Week line takes the next block's values
    assert (r[6]["growth_pct_day"], r[6]["growth_pct_week"], r[6]["growth_pct_month"]) == (
        "+ 0.10 %", "+595", "-1749")
    assert r[7]["growth_abs_day"] is None and r[7]["growth_pct_month"] == "-3.50 %"


def test_page_text_drops_scripts_and_breaks_blocks():
    html = ("<html><head><script>var s='<p>Subscribers</p>';</script><style>p{}</style></head>"
            "<body><!-- Ranking --><div><p>Subscribers</p><p>1&nbsp;2</p></div>"
            "<a href='/r/x'>in</a><a href=' https://Other.example/y '>out</a></body></html>")
    text, links = page_text_and_links(html)
    assert "var s" not in text and "Ranking" not in text
    assert "\nSubscribers\n" in text and "1 2" in text
    assert first_external_link(links, "stats.example") == "https://Other.example/y"
    assert first_external_link(["/r/a", "https://STATS.example/r/a"], "stats.example") is None


def test_listing_items():
    page = ("<script>var t='<div class=\"item\">';</script>"
            "<div class='grid'><div class='item'><a href='r/a'>\n  r/a\n</a>"
            "<p class='text-gray-500 text-xs font-thin extra'>desc &amp; more</p>"
            "<div class='p-2 pl-3 text-xs md:text-sm text-gray-700 font-semibold col-span-3 sm:col-span-2'>"
            " +1.0% </div></div>"
            "<div class='item-like'><a href='r/no'>no</a></div>"
            "<div class='item'><p class='text-xs font-thin text-gray-500'></p></div></div>")
    items = schema_rows(page, PageSchema.parse(H.LISTING_SCHEMA))
    assert items == [(0, "r/a", "r/a", "desc & more", "+1.0%"), (1, None, None, "", None)]


def schema(base, *fields):
    kinds = [{"type": "attribute", "attribute": f[2]} if len(f) > 2 else {"type": "text"} for f in fields]
    return {"baseSelector": base, "fields": [{"name": f[0], "selector": f[1], **k} for f, k in zip(fields, kinds)]}


def test_any_layout_can_be_read():
    read = lambda html, *given: schema_rows(html, PageSchema.parse(schema(*given)))
    table = "<table><tr class='r'><td>a<td class='n x'>1 <b>2</b><tr class='r'><td>b</table>"
    assert read(table, "tr.r", ("name", "td"), ("n", "td.n")) == [(0, "a", "1 2"), (1, "b", None)]
    nested = "<section class=s id=1><h2>one</h2><section class=s id=2><h2>two</h2></section></section>"
    assert read(nested, "section.s", ("title", "h2"), ("inner", "section", "ID")) == [(0, "one", "2"), (1, "two", None)]
    odd = "<ul><li>a &lt;b&gt;<li><img src='x&amp;y' alt><i>c</ul></p></li><li class='md:x'>d<script><li>no</script>"
    assert read(odd, "ul", ("first", "li"), ("src", "img", "src"), ("alt", "img", "alt")) == [(0, "a <b>", "x&y", "")]
    assert read(odd, r"li.md\:x", ("no", "p")) == [(0, None)]
    assert read("<div class=a>" * 5000 + "deep", "div.a", ("x", "p")) == [(i, None) for i in range(5000)]
    for wrong in ("div p", "#id", "div:first-child", "", "div..a"):
        with pytest.raises(ValueError):
            PageSchema.parse(schema(wrong))


def test_schema_rows_of_the_log(spark, data_root):
    """Against the figures' own markup, found by a pattern."""
    folder = os.path.join(data_root, "odd")
    stat = re.compile(r'<div class="stat"><p>([^<]*)</p>\s*<p class="(v[^"]*)">([^<]*)')
    want = {(r.fetch_id, *(" ".join(html.unescape(part).split()) for part in m.group(1, 3)), m[2])
            for r in spark.read.parquet(f"{folder}/fetched_pages.parquet").where("success and url like 'https://stats.example/r/%'").collect()
            for m in stat.finditer(re.sub("(?s)<script.*?</script>", "", r.html or ""))}
    got = harvest.extract_by_schema(spark, folder).collect()
    assert want and want <= {(r.fetch_id, r.label, r.value, r.value_class) for r in got}
    assert len({(r.fetch_id, r.item_pos) for r in got}) == len(got)


def test_growth_without_a_value_takes_the_next_labels(spark):
    lines = ["New Subscribers per Period", "Day:", "Week: +1", "Month:", "", "+2  3", "Week: +9", "Month: +8"]
    df = spark.createDataFrame([("\n".join(lines),), ("\n".join(lines[:3]),)], "text string")
    got = [tuple(r) for r in df.select(*H.growth_block("text", H.ABS_HEADING, "g").values()).collect()]
    assert got == [("Week: +1", "+1", "+2 3"), (None, None, None)]


def test_detail_url(spark):
    df = spark.createDataFrame([("r/a",), ("/r/a",), (" //r/B ",), ("",), (None,)], "link string")
    got = [r[0] for r in df.select(H.detail_url("link")).collect()]
    assert got == ["https://stats.example/r/a"] * 2 + ["https://stats.example/r/B", None, None]


def test_typed_parsing(spark):
    df = spark.createDataFrame(
        [("48,210", "Jan 5, 2008", "+  0.10 %", "+12,000"), ("16394.0", "2020-02-30", "-3%", "-5"),
         ("12.5", "2008-01-02", "x", "+ 9 00"), (None, None, None, None)],
        "n string, d string, p string, a string")
    rows = df.select(P.parse_count("n"), P.parse_created("d"), P.parse_growth_pct("p"),
                     P.parse_growth_abs("a")).collect()
    assert rows[0][0] == 48210 and str(rows[0][1]) == "2008-01-05" and rows[0][2] == 0.10
    assert rows[0][3] == 12000
    assert rows[1][0] == 16394 and rows[1][1] is None and rows[1][2] == -3.0 and rows[1][3] == -5
    assert rows[2][0] is None and str(rows[2][1]) == "2008-01-02" and rows[2][2] is None
    assert rows[2][3] == 900
    assert all(v is None for v in rows[3])


def test_render_prompt(spark):
    cols = ("description", "name", "subscribers", "created", "ranking", "growth_pct_day",
            "growth_pct_week", "growth_pct_month", "growth_abs_day", "growth_abs_week",
            "growth_abs_month")
    schema = ", ".join(f"{c} string" for c in cols)
    row = (None, "r/a", "0", "", "12.0", "+0", None, None, None, None, None)
    text = spark.createDataFrame([row], schema).select(render_prompt()).first()[0]
    lines = text.split("\n        ")
    assert len(lines) == 13 and lines[0] == "<|start|>Information about subreddit:"
    assert lines[1] == "<|short description|>None" and lines[2] == "<|subreddit_name|>r/a"
    assert lines[3] == "<|subscribers|>None" and lines[5] == "<|ranking|>12"
    assert lines[6] == "<|growth_day|>+0" and lines[-1] == "<|end|>"


def test_clean_and_split(spark):
    cases = ["['a\\n        b']", "[\"it's\\n  x\"]", "['x [y]']", "  a  ", "a\tb", None,
             "['a  b​​c']"]
    df = spark.createDataFrame([(c,) for c in cases], "p string")
    got = [r[0] for r in df.select(clean_prompt(F.col("p"))).collect()]
    assert got == ["a b", "\"it's x\"", "x [y", " a ", "a\tb", None, "a b​​c"]
    lines = df.select(prompt_lines(F.col("p"))).first()[0]
    assert lines == ["a", "        b"]


def test_decode_string_list():
    assert decode_string_list("['a\\n', \"it's\", '\\xa0\\u200b\\U0001F600']") == [
        "a\n", "it's", " ​\U0001F600"]
    assert decode_string_list("[]") == []
    assert decode_string_list("no wrapper") is None
    assert decode_string_list("['a'] tail") is None
    assert decode_string_list("['bad \\q']") is None
    assert decode_string_list(None) is None
