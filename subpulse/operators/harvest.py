"""Harvest: from a log of fetched listing and detail pages to one typed
statistics record per listed community, with the reasons for every reject.

Plan shape (see :func:`harvest`):

* HTML is parsed where it lies, in one narrow Arrow pass per page kind, and
  only the small parsed records cross a shuffle; no page body is ever
  shuffled or joined.
* "Latest" choices (the listing fetch an item is taken from, the detail
  fetch used for a URL) are ``max_by`` aggregates over an ordering struct,
  which combine map-side: a URL fetched thousands of times costs one partial
  row per task, not one hot task.
* Repeated log rows (same ``fetch_id``) are identical copies, so every
  aggregate either ignores them (``max``) or groups them away first.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.html import PageSchema, first_external_link, page_text_and_links, schema_rows
from ..functions.parsing import WS, collapse_ws, trim_ws
from ..session import ship_package

# The statistics site: its host, the listing-page base (one page per size
# class, no pagination), and the URL prefixes of listing and detail pages.
SITE_HOST = "stats.example"
SITE_ROOT = "https://stats.example/"
LISTING_BASE = ("https://stats.example/ranking/relative?over18=False&period=monthly"
                "&subscriber_classification=")
LISTING_PREFIX = "https://stats.example/ranking/"
DETAIL_PREFIX = "https://stats.example/r/"

# Headings of the two growth blocks on a detail page.
PCT_HEADING = r"%-?Subscriber Growth per Period"
ABS_HEADING = r"New Subscribers per Period"

HARVEST_COLUMNS = (
    "size_class", "url", "name", "description", "subscribers", "created", "ranking",
    "growth_pct_day", "growth_pct_week", "growth_pct_month",
    "growth_abs_day", "growth_abs_week", "growth_abs_month", "external_link",
)

# What a listing page says of each community.
LISTING_SCHEMA = {
    "baseSelector": "div.item",
    "fields": [
        {"name": "link", "selector": "a", "type": "attribute", "attribute": "href"},
        {"name": "link_name", "selector": "a", "type": "text"},
        {"name": "short_description", "selector": "p.text-xs.font-thin.text-gray-500", "type": "text"},
        {"name": "percentage", "type": "text",
         "selector": r"div.p-2.pl-3.text-xs.md\:text-sm.text-gray-700.font-semibold.col-span-3.sm\:col-span-2"},
    ],
}


# ----------------------------------------------------------------- frontier

def listing_frontier(classes: DataFrame, base: str = LISTING_BASE) -> DataFrame:
    """One listing URL per size class."""
    return classes.select("size_class", F.concat(F.lit(base), F.col("size_class")).alias("url"))


def pending_size_classes(frontier: DataFrame, finished: DataFrame) -> DataFrame:
    """Frontier rows whose class is not recorded as finished (anti join)."""
    return frontier.join(finished.select("size_class").distinct(), "size_class", "left_anti")


# ---------------------------------------------------------------- fetch log

def read_fetched_pages(pages: DataFrame, wanted: DataFrame) -> DataFrame:
    """Every fetch of a wanted URL (exact match), one row per ``fetch_id``."""
    hits = pages.join(wanted.select("url").distinct(), "url", "left_semi")
    return hits.dropDuplicates(["fetch_id"]).select(
        "fetch_id", "url", "fetched_at", "success", "status_code", "error_message", "html")


def _log(pages: DataFrame) -> DataFrame:
    """The log without page bodies, one row per fetch."""
    return (pages.select("fetch_id", "url", "fetched_at", "success", "error_message")
            .dropDuplicates(["fetch_id"]))


def successful_fetches(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(successful fetches, failed fetches with their error message)."""
    log = _log(pages)
    ok = log.where(F.col("success")).select("fetch_id", "url", "fetched_at")
    failed = log.where(~F.col("success")).select("fetch_id", "url", "error_message")
    return ok, failed


def latest_fetch_per_url(pages: DataFrame) -> DataFrame:
    """Per URL: attempts, failures, last attempt and the fetch to use."""
    log = _log(pages)
    latest_ok = F.max(F.when(F.col("success"), F.struct("fetched_at", "fetch_id")))
    agg = log.groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum(F.when(~F.col("success"), 1).otherwise(0)).cast("bigint").alias("failures"),
        F.max("fetched_at").alias("last_attempt_at"),
        latest_ok.alias("_ok"))
    return agg.select("url", "attempts", "failures", "last_attempt_at",
                      F.col("_ok.fetch_id").alias("latest_success_id"),
                      F.col("_ok.fetched_at").alias("latest_success_at"))


def latest_success_per_url(pages: DataFrame) -> DataFrame:
    """``url, detail_fetch_id``: the latest successful fetch of each URL."""
    ok = pages.where(F.col("success")).select("url", "fetched_at", "fetch_id")
    return (ok.groupBy("url").agg(F.max(F.struct("fetched_at", "fetch_id")).alias("_m"))
            .select("url", F.col("_m.fetch_id").alias("detail_fetch_id")))


# ----------------------------------------------------------- listing pages

def extract_by_schema(pages: DataFrame, schema: PageSchema | dict) -> DataFrame:
    """One row per element that the schema finds on each page: ``fetch_id, item_pos``
    and the schema's fields as text.

    ``pages`` has ``fetch_id`` and ``html``.  Parsing runs where the pages lie; only
    the rows found are shuffled, to drop those of repeated log rows.
    """
    ship_package(pages.sparkSession)
    schema = PageSchema.parse(schema) if isinstance(schema, dict) else schema
    names = ["fetch_id", "item_pos", *(f.name for f in schema.fields)]
    columns = T.StructType([T.StructField("fetch_id", T.LongType()), T.StructField("item_pos", T.IntegerType()),
                            *(T.StructField(name, T.StringType()) for name in names[2:])])

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = [(fetch, *row) for fetch, html in zip(pdf["fetch_id"], pdf["html"]) for row in schema_rows(html, schema)]
            yield pd.DataFrame(rows, columns=names)

    return pages.select("fetch_id", "html").mapInPandas(parse, columns).dropDuplicates(["fetch_id", "item_pos"])


def listing_pages(pages: DataFrame) -> DataFrame:
    """Successful fetches of listing pages (prefix match, pushed to the scan)."""
    return pages.where(F.col("success") & F.col("url").startswith(LISTING_PREFIX))


def extract_items(listings: DataFrame) -> DataFrame:
    """One row per listed community of each listing fetch."""
    return extract_by_schema(listings, LISTING_SCHEMA).withColumnRenamed("fetch_id", "listing_fetch_id")


def detail_url(link) -> F.Column:
    """Site root, one slash, the link without surrounding whitespace or leading
    slashes; NULL for a NULL or empty link."""
    link = F.col(link) if isinstance(link, str) else link
    path = F.regexp_replace(trim_ws(link), r"\A/+", "")
    return F.when(link.isNotNull() & (link != ""), F.concat(F.lit(SITE_ROOT), path))


def detail_urls(items: DataFrame) -> DataFrame:
    return items.select("listing_fetch_id", "item_pos", detail_url("link").alias("url"))


def join_items_details(urls: DataFrame, pages: DataFrame) -> DataFrame:
    """Each item with the latest successful fetch of its URL (NULL if none)."""
    return (urls.join(latest_success_per_url(pages), "url", "left")
            .select("listing_fetch_id", "item_pos", "url", "detail_fetch_id"))


# ------------------------------------------------------------ detail pages

_DETAIL_STRUCT = T.StructType([T.StructField("text", T.StringType()),
                               T.StructField("external_link", T.StringType())])


@F.pandas_udf(_DETAIL_STRUCT)
def _detail_udf(html: pd.Series) -> pd.DataFrame:
    texts, links = [], []
    for h in html:
        text, hrefs = page_text_and_links(h)
        texts.append(text)
        links.append(first_external_link(hrefs, SITE_HOST))
    return pd.DataFrame({"text": texts, "external_link": links})


def detail_pages(pages: DataFrame) -> DataFrame:
    """Successful fetches of detail pages (prefix match, pushed to the scan)."""
    return pages.where(F.col("success") & F.col("url").startswith(DETAIL_PREFIX))


def page_text(details: DataFrame) -> DataFrame:
    """``fetch_id, url, fetched_at, text, external_link`` per detail fetch, in
    one parsing pass; repeated log rows are dropped after parsing."""
    ship_package(details.sparkSession)
    parsed = details.select("fetch_id", "url", "fetched_at", _detail_udf("html").alias("d"))
    return (parsed.select("fetch_id", "url", "fetched_at", F.col("d.text").alias("text"),
                          F.col("d.external_link").alias("external_link")))


_NOT_NL = f"[{WS}&&[^\\n]]"


def _after_label(label: str, value: str) -> str:
    return f"(?U){label}{_NOT_NL}*\\n{WS}*({value})"


def labeled_fields(text) -> dict[str, F.Column]:
    """Subscribers, creation date and ranking read from the page text; each is
    NULL alone when its label or value is missing."""
    text = F.col(text) if isinstance(text, str) else text
    subs = F.regexp_extract(text, _after_label("Subscribers", r"[0-9]{1,3}(?:,[0-9]{3})+|[0-9]+"), 1)
    created = F.regexp_extract(text, _after_label("Created", r"[^\n]*"), 1)
    ranking = F.regexp_extract(text, _after_label("Ranking", r"[0-9]+"), 1)
    return {
        "subscribers": F.nullif(F.replace(subs, F.lit(","), F.lit("")), F.lit("")).try_cast("bigint"),
        "created": F.nullif(trim_ws(created), F.lit("")),
        "ranking": F.nullif(ranking, F.lit("")).try_cast("bigint"),
    }


def growth_block(text, heading: str, prefix: str) -> dict[str, F.Column]:
    """Day, week and month text after the first occurrence of ``heading``;
    all three NULL when the heading or a label is missing.  Each label is the first
    one after the label before it, even where that has no value of its own."""
    text = F.col(text) if isinstance(text, str) else text
    v = f"(?={WS}*([^\\n]*))"
    # the atomic groups stop at the first heading and labels and never try later ones
    pattern = f"(?sU)\\A(?>.*?{heading})(?>.*?Day:){v}(?>.*?Week:){v}(?>.*?Month:){v}"
    found = text.rlike(pattern)
    return {f"{prefix}_{p}": F.when(found, collapse_ws(F.regexp_extract(text, pattern, i + 1)))
            for i, p in enumerate(("day", "week", "month"))}


def detail_fields(texts: DataFrame) -> DataFrame:
    """All fields of each parsed detail page (JVM regexes over the text)."""
    cols = {**labeled_fields("text"), **growth_block("text", PCT_HEADING, "growth_pct"),
            **growth_block("text", ABS_HEADING, "growth_abs")}
    return texts.select("fetch_id", "url", "fetched_at", *[c.alias(n) for n, c in cols.items()],
                        "external_link")


def complete_flag() -> F.Column:
    return F.col("growth_pct_day").isNotNull() & F.col("growth_abs_day").isNotNull()


def complete_records(fields: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(fetches carrying both growth blocks, the rest with a reason), from ``fetch_id,
    url, complete``."""
    reason = F.lit("missing growth block").alias("reason")
    return (fields.where("complete").select("fetch_id", "url"),
            fields.where("not complete").select("fetch_id", "url", reason))


# ------------------------------------------------------------------ harvest

DETAIL_VALUE_COLUMNS = ("subscribers", "created", "ranking", "growth_pct_day", "growth_pct_week",
                        "growth_pct_month", "growth_abs_day", "growth_abs_week",
                        "growth_abs_month", "external_link")


def listed_items(pages: DataFrame, classes: DataFrame) -> DataFrame:
    """Items of successful fetches of the frontier URLs, with their listing
    fetch time and size class (the frontier is one row per class)."""
    frontier = listing_frontier(classes)
    listings = (listing_pages(pages).join(frontier, "url")
                .select("fetch_id", "fetched_at", "size_class", "html"))
    meta = listings.select(F.col("fetch_id").alias("listing_fetch_id"), "fetched_at",
                           "size_class").dropDuplicates(["listing_fetch_id"])
    items = extract_items(listings)
    return items.join(meta, "listing_fetch_id").withColumn("url", detail_url("link"))


def item_per_url(items: DataFrame) -> DataFrame:
    """The item each detail URL is taken from: latest listing fetch, then the
    larger fetch id, then the first position."""
    order = F.struct(F.col("fetched_at"), F.col("listing_fetch_id"), -F.col("item_pos"))
    payload = F.struct("size_class", "link_name", "short_description")
    return (items.where(F.col("url").isNotNull()).groupBy("url")
            .agg(F.max_by(payload, order).alias("i"))
            .select("url", "i.size_class", F.col("i.link_name").alias("name"),
                    F.col("i.short_description").alias("description")))


def latest_detail(details: DataFrame) -> DataFrame:
    """Per URL, the fields of its latest successful detail fetch (fetched_at,
    then fetch_id); ``details`` holds parsed fields and ``complete``."""
    payload = F.struct("complete", *DETAIL_VALUE_COLUMNS,
                       F.col("fetch_id").alias("detail_fetch_id"),
                       F.col("fetched_at").alias("detail_fetched_at"))
    order = F.struct("fetched_at", "fetch_id")
    return (details.groupBy("url").agg(F.max_by(payload, order).alias("d"))
            .select("url", "d.*"))


def parsed_details(pages: DataFrame) -> DataFrame:
    """The fields of every successful detail fetch, and whether they are complete."""
    return detail_fields(page_text(detail_pages(pages))).withColumn("complete", complete_flag())


def fetch_status_per_url(pages: DataFrame) -> DataFrame:
    """Whether each URL was fetched at all and whether any fetch succeeded."""
    return (pages.select("url", "success").groupBy("url")
            .agg(F.bool_or("success").alias("any_success")))


def with_outcome(joined: DataFrame) -> DataFrame:
    """Adds ``outcome`` from ``complete`` (latest successful fetch) and
    ``any_success`` (NULL when the URL was never fetched)."""
    outcome = (F.when(F.col("complete"), F.lit("accepted"))
                .when(F.col("any_success").isNull(), F.lit("not_fetched"))
                .when(~F.col("any_success"), F.lit("fetch_failed"))
                .otherwise(F.lit("incomplete")))
    return joined.withColumn("outcome", outcome)


def harvest_outcomes(pages: DataFrame, classes: DataFrame) -> DataFrame:
    """One row per listed detail URL with its item, detail fields and outcome:
    'accepted', 'not_fetched', 'fetch_failed' or 'incomplete'."""
    return outcome_per_url(listed_items(pages, classes), parsed_details(pages), pages)


def outcome_per_url(items: DataFrame, details: DataFrame, log: DataFrame) -> DataFrame:
    """The outcome of every listed URL from all its parsed items, its parsed detail
    fetches and its log rows (``url, success``); repeated rows change nothing."""
    joined = (item_per_url(items).join(latest_detail(details), "url", "left")
              .join(fetch_status_per_url(log), "url", "left"))
    return with_outcome(joined)


def harvest(pages: DataFrame, classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted statistics records, rejected URLs with their reason)."""
    return split_outcomes(harvest_outcomes(pages, classes))


def split_outcomes(out: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted rows and rejects of a table of outcomes."""
    accepted = out.where(F.col("outcome") == "accepted").select(*HARVEST_COLUMNS)
    rejects = out.where(F.col("outcome") != "accepted").select(
        "size_class", "url", F.col("outcome").alias("reason"))
    return accepted, rejects


def unlinked_items(pages: DataFrame, classes: DataFrame) -> DataFrame:
    """Items without a usable link, once per occurrence on each listing fetch."""
    return listed_items(pages, classes).where(F.col("url").isNull())


def fetch_rejects_report(pages: DataFrame, classes: DataFrame) -> DataFrame:
    """Count of each outcome per size class, 'no_link' items included."""
    per_url = harvest_outcomes(pages, classes).select("size_class", "outcome")
    no_link = unlinked_items(pages, classes).select("size_class", F.lit("no_link").alias("outcome"))
    return (per_url.unionByName(no_link).groupBy("size_class", "outcome")
            .agg(F.count(F.lit(1)).alias("n")))
