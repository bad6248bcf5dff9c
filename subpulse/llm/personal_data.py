"""Personal data in texts: patterns propose spans, checksums and context decide.

Everything is a DataFrame expression.  A pattern cuts a text into the pieces
between its matches and the matches themselves; running lengths over both give
every match its place in code points.  Patterns use possessive repeats, so long
runs of digits or letters are read once and need no stack.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAIL = r"[A-Za-z0-9._%+-]"
_SPAN = "array<struct<start: int, end: int, before: string, hit: string>>"
CONTEXT_CHARS = 40
#: characters of an international account number, by country
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}


def _iban() -> str:
    """Account numbers as long as their country has them, written in one piece or in fours."""
    each = []
    for length, countries in IBAN_LENGTHS.items():
        fours, rest = divmod(length - 4, 4)
        end = rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""
        each.append(rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{fours}}}{end}")
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(each)})(?![A-Za-z0-9])"


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """True when a string of digits passes the Luhn check."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        2 * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda a, v: a + F.coalesce(v, F.lit(0))) % 10 == 0


def mod97(account: Column) -> Column:
    """True when an international account number leaves 1 modulo 97."""
    plain = F.translate(account, " ", "")
    turned = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    value = lambda c: F.when(c.rlike("[0-9]"), c.cast("int")).otherwise(F.ascii(c) - 55)
    rest = F.aggregate(F.filter(F.split(turned, ""), lambda c: c != ""), F.lit(0),
                       lambda a, c: (a * F.when(c.rlike("[0-9]"), 10).otherwise(100) + value(c)) % 97)
    return rest == 1


def _address(hit: Column) -> Column:
    return F.forall(F.split(hit, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", "").rlike(
        "^([0-9]{1,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$"))


@dataclass(frozen=True)
class Kind:
    """``needs``: a character every match holds.  ``score`` is what a checked
    match is worth by itself; a word of ``context`` shortly before it adds 0.4."""

    name: str
    pattern: str
    needs: str
    check: object
    score: float = 1.0
    context: str = ""


KINDS = (
    # a match may start where the last one ended, or where no address character stands before
    Kind("email", rf"(?:\G|(?<!{_MAIL})){_MAIL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", lambda h: F.lit(True)),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", _address),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "",
         lambda h: F.length(_digits(h)).between(14, 19) & luhn(_digits(h))),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", lambda h: F.length(_digits(h)).between(10, 15)),
    Kind("iban", _iban(), "", mod97, 0.6, "iban|account|konto|compte|cuenta"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "-",
         lambda h: ~h.rlike("^(000|666|9)|-00-|-0000$"), 0.2, "ssn|social security|taxpayer"),
)
BASE_KINDS = tuple(k.name for k in KINDS[:4])
MIN_SCORE = 0.5
SUM_BLOCK = 128


def _possible(text: Column, kind: Kind) -> Column:
    return F.contains(text, F.lit(kind.needs)) if kind.needs else text.rlike(r"[0-9][\x20-]?[0-9]")


def _hits(text: Column, kind: Kind) -> Column:
    """All matches of a kind's pattern; the text is read only if it can hold one."""
    none = F.array().cast("array<string>")
    return F.when(_possible(text, kind), F.regexp_extract_all(text, F.lit(f"({kind.pattern})"), F.lit(0))).otherwise(none)


def _pieces(text: Column, hits: Column, kind: Kind) -> Column:
    """``gap, hit, before`` of each match, and a last gap without one: the text since
    the previous match, the match, and the characters that its context is read from.

    Earlier matches count as one space there, so a word before a list of numbers
    holds for all of them.
    """
    pairs = F.zip_with(F.split(text, kind.pattern, -1), hits, lambda g, h: F.struct(g.alias("gap"), h.alias("hit")))
    if not kind.context:
        return F.transform(pairs, lambda x: F.struct(x["gap"].alias("gap"), x["hit"].alias("hit"), F.lit("").alias("before")))
    most = CONTEXT_CHARS // 2  # matches with a context never touch, so each gap and its space have two characters or more

    def before(known, i):
        near = F.slice(known, F.greatest(i + 2 - most, F.lit(1)), F.least(i + 1, F.lit(most)))
        ends = F.transform(near, lambda x: F.right(x["gap"], F.lit(CONTEXT_CHARS)))
        return F.right(F.array_join(ends, " "), F.lit(CONTEXT_CHARS))

    # the outer array binds the pairs to a name, so they are made once
    return F.transform(F.array(pairs), lambda known: F.transform(known, lambda x, i: F.struct(
        x["gap"].alias("gap"), x["hit"].alias("hit"), before(known, i).alias("before"))))[0]


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value made once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _running_sums(numbers: Column) -> Column:
    """The sum of each number and all before it.  Numbers are added up in blocks, so
    long arrays take no more time per number than short ones."""
    add = lambda array: F.aggregate(array, F.lit(0), lambda a, b: a + b)
    block = lambda i: F.floor(i / SUM_BLOCK).cast("int")
    totals = F.transform(F.sequence(F.lit(0), block(F.size(numbers))), lambda b: add(F.slice(numbers, b * SUM_BLOCK + 1, SUM_BLOCK)))
    before = F.aggregate(totals, F.array(F.lit(0)), lambda sums, n: F.concat(sums, F.array(F.element_at(sums, -1) + n)))
    return _let(before, lambda known: F.transform(numbers, lambda _, i: F.get(known, block(i)) + add(
        F.slice(numbers, block(i) * SUM_BLOCK + 1, i % SUM_BLOCK + 1))))


def _placed(text: Column, hits: Column, kind: Kind) -> Column:
    """Start, end (code points), preceding characters and text of each match."""
    pieces = F.slice(_pieces(text, hits, kind), 1, F.size(hits))
    lengths = lambda known: F.transform(known, lambda x: F.length(x["gap"]) + F.length(x["hit"]))

    def spans(known, ends):
        return F.zip_with(known, ends, lambda x, end: F.struct(
            (end - F.length(x["hit"])).alias("start"), end.alias("end"), x["before"].alias("before"), x["hit"].alias("hit")))

    placed = _let(pieces, lambda known: _let(lengths(known), lambda sizes: spans(known, _running_sums(sizes))))
    return F.when(F.size(hits) > 0, placed.cast(_SPAN)).otherwise(F.array().cast(_SPAN))


def _score(kind: Kind, before: Column) -> Column:
    near = F.lower(before).rlike(kind.context) if kind.context else F.lit(False)
    return F.least(F.lit(1.0), F.lit(kind.score) + F.when(near, 0.4).otherwise(0.0))


def _judged(kind: Kind, order: int) -> Column:
    """The placed matches of a kind that pass its check, with their scores."""
    return F.transform(F.filter(kind.name, lambda s: kind.check(s["hit"])), lambda s: F.struct(
        s["start"].alias("start"), F.lit(order).alias("kind_order"), F.lit(kind.name).alias("kind"),
        s["end"].alias("end"), _score(kind, s["before"]).alias("score")))


def _with_hits(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    return texts.select("*", *[_hits(F.col("text"), k).alias(f"hits_{k.name}") for k in KINDS])


def find_personal_data(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs`` (``doc_id``, ``text``).

    ``spans`` lists ``start, kind_order, kind, end, score`` by start, then kind
    in the order of ``KINDS``; positions count code points, the end is
    exclusive.  Spans of different kinds may overlap.  A null or empty text has
    none.
    """
    placed = _with_hits(docs).select("doc_id", *[
        _placed(F.col("text"), F.col(f"hits_{k.name}"), k).alias(k.name) for k in KINDS])
    found = [_judged(kind, order) for order, kind in enumerate(KINDS)]
    return placed.select("doc_id", F.sort_array(F.filter(F.concat(*found), lambda s: s["score"] >= min_score))
                         .alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _masked(text: Column, kind: Kind, min_score: float) -> Column:
    hits = F.regexp_extract_all(text, F.lit(f"({kind.pattern})"), F.lit(0))

    def put(x):
        personal = kind.check(x["hit"]) & (_score(kind, x["before"]) >= min_score)
        return F.concat(x["gap"], F.when(x["hit"].isNull(), "").when(personal, f"[{kind.name}]").otherwise(x["hit"]))

    masked = F.array_join(F.transform(_pieces(text, hits, kind), put), "")
    return F.when(_possible(text, kind), masked).otherwise(text)


def mask_personal_data(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` with every accepted span of ``text`` replaced by its kind, such
    as ``[email]``.  Kinds are masked one after another, in their order."""
    for kind in KINDS:
        docs = docs.withColumn("text", _masked(F.col("text"), kind, min_score))
    return docs
