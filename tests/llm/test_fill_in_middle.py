"""Fill-in-the-middle texts against a direct construction, and restored again."""

import hashlib
import re

import pytest

from subpulse.llm.fill_in_middle import Arranger, Piece, arrange_documents, inverse, permute, restore_documents, split

LINE = re.compile(r"[^\n]*\n|[^\n]+")


def expected(doc_id, text, spm=50, arranged=100):
    lines = LINE.findall(text)
    digits = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digits[k:k + 8], 16) for k in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= arranged:
        return len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < spm:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def texts():
    some = ["", None, "one line", "\n", "\n\n\n", "a\nb\nc", "é\r\n漢字\n😀 end\n", "has <S> inside\nline", "<\n<P\n>",
            "ends with <", "x" * 300_000 + "\n" + "y\n" * 20_000]
    return [(i, some[i % len(some)]) for i in range(130)] + [(3, "same id\nother text"), (3, "\n")]


def test_matches_direct_construction_and_restores(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in texts], "doc_id long, text string, output string, form string")
    arranged = arrange_documents(docs.repartition(3))
    got = restore_documents(arranged).collect()
    assert len(got) == len(texts)
    want = sorted((i, *expected(i, t or ""), t or "") for i, t in texts if i != 3 or t != "\n")
    seen = sorted((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.text) for r in got
                  if r.doc_id != 3 or r.text != "\n")
    assert seen == want
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert all(r.output_sha256 == sha(r.output) and r.text_sha256 == sha(r.text) for r in got)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    for r in got:  # the pieces alone describe the output
        buffers = {"text": r.text.encode(), "sentinels": b"<P><M><S>"}
        assert b"".join(buffers[p.buffer][p.start:p.start + p.length] for p in r.pieces).decode() == r.output


def test_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a\nb\n"), (None, None)], "doc_id long, text string")
    assert {r.text for r in restore_documents(arrange_documents(docs)).collect()} == {"a\nb\n", ""}
    assert restore_documents(arrange_documents(docs.where("false"))).collect() == []


def test_rates_and_sentinels():
    never = Arranger(arranged_percent=0)
    assert {never.arrange(i, b"a\nb")[1] for i in range(50)} == {"plain"}
    assert {Arranger(spm_percent=0).arrange(i, b"a\nb")[1] for i in range(50)} == {"psm"}
    for bad in [("<a>", "<a>", "<b>"), ("ab", "bc", "x"), ("aa", "x", "y"), ("<a", "<ab", "x")]:
        with pytest.raises(ValueError):
            Arranger(sentinels=bad)


def test_pieces():
    pieces = [Piece("a", 0, 4), Piece("b", 2, 3)]
    assert split(pieces, 5) == ([Piece("a", 0, 4), Piece("b", 2, 1)], [Piece("b", 3, 2)])
    for order in [(0, 2, 1), (2, 0, 1), (1, 2, 0)]:
        assert permute(permute(list("xyz"), order), inverse(order)) == list("xyz")
