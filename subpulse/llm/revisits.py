"""Not-modified revisits in web archives, resolved to the page they confirm.

A revisit record has headers but no body: the server said that the page is as it
was.  Each one is joined to the latest earlier response of the same canonical URL
that brought the whole page; errors, redirects and partial answers are passed over.  If the validators of both agree, the record gets that response's
body, and its headers updated by those a 304 answer may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: headers that a not-modified answer can't change: they describe the stored body or one connection
KEPT_HEADERS = ("content-length", "content-encoding", "content-type", "content-range", "content-md5", "digest",
                "connection", "keep-alive", "proxy-authenticate", "proxy-authorization", "proxy-connection", "te",
                "trailer", "transfer-encoding", "upgrade")


def canonical_url(url: Column) -> Column:
    """One form for addresses of the same page: without scheme, user, default
    port and fragment, host in lower case, parameters in order."""
    rest = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?@]*@)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^[^/?]*", 0)), r":(80|443)$", "")
    path = F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1)
    query = F.regexp_extract(rest, r"\?(.*)$", 1)
    return F.concat(host, F.when(path == "", "/").otherwise(path), F.when(query == "", "").otherwise(
        F.concat(F.lit("?"), F.array_join(F.sort_array(F.split(query, "&")), "&"))))


def _complete() -> Column:
    """True for successful responses with the whole page."""
    return (F.col("record_type") == "response") & F.col("http_status").between(200, 299) & (F.col("http_status") != 206)


def _latest_responses(records: DataFrame, period: str) -> DataFrame:
    """``record_id, source_id`` of every revisit with an earlier response.
    ``records`` holds revisits and the responses that count.

    Only keys and times are moved.  The search runs inside one ``period`` of one
    URL; the last response of each period is then handed on to later ones, so a
    URL crawled without end is still spread over many tasks.
    """
    rows = records.select("record_id", "canonical_url", "warc_date", F.date_trunc(period, "warc_date").alias("period"),
                          (F.col("record_type") == "response").alias("full"))
    source = F.when(F.col("full"), F.col("record_id"))
    # at equal times a revisit comes first, so only earlier responses count
    before = Window.partitionBy("canonical_url", "period").orderBy("warc_date", "full", "record_id")
    found = rows.withColumn("near", F.last(source, ignorenulls=True).over(before)).where("not full")
    ends = rows.groupBy("canonical_url", "period").agg(F.max(F.when(F.col("full"), F.struct("warc_date", "record_id")))
                                                       .alias("end"))
    earlier = Window.partitionBy("canonical_url").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("canonical_url", "period", F.last("end.record_id", ignorenulls=True).over(earlier).alias("far"))
    return (found.join(ends, ["canonical_url", "period"])
            .select("record_id", F.coalesce("near", "far").alias("source_id")).where("source_id is not null"))


def _header(headers: str, name: str) -> Column:
    return F.regexp_replace(F.element_at(headers, name), "^W/", "")


def resolve_revisits(records: DataFrame, period: str = "day") -> DataFrame:
    """``record_id, target_uri, canonical_url, warc_date, outcome, source_id,
    http_status, http_headers, body``: one row per revisit record.

    ``records`` holds archive records: ``record_id`` (long, unique),
    ``record_type`` (``response`` or ``revisit``), ``target_uri``, ``warc_date``,
    ``http_status``, ``http_headers`` (map) and ``body``.  Only responses with a
    status of 200 to 299 other than 206 (partial) count.  ``outcome`` is

    * ``resolved``: status, headers and body come from the response ``source_id``;
    * ``changed``: the latest earlier response has another validator (``ETag``, or
      ``Last-Modified`` where one side has no ``ETag``), so there is no body;
    * ``no_response``: none is earlier, or the record has no URL or date.

    Header names are returned in lower case; of names that differ only in case, the
    first in code-point order counts.  Of responses at the same time, the
    one with the largest id counts.
    """
    entries = F.transform(F.array_sort(F.map_entries("http_headers")),
                          lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    lower = F.map_from_entries(F.filter(entries, lambda e, i: F.array_position(entries["key"], e["key"]) == i + 1))
    rows = records.select("record_id", "record_type", "target_uri", canonical_url(F.col("target_uri")).alias(
        "canonical_url"), "warc_date", "http_status", lower.alias("http_headers"), "body")
    known = rows.where("canonical_url is not null and warc_date is not null and record_id is not null")
    latest = _latest_responses(known.where((F.col("record_type") == "revisit") | _complete()), period)
    sources = rows.where(_complete()).select(
        F.col("record_id").alias("source_id"), F.col("http_status").alias("old_status"),
        F.col("http_headers").alias("old_headers"), F.col("body").alias("old_body"))
    revisits = rows.where("record_type = 'revisit'").drop("record_type", "http_status", "body")
    both = revisits.join(latest, "record_id", "left").join(sources, "source_id", "left")

    tag, date = (F.nullif(_header("http_headers", n), F.lit("")) for n in ("etag", "last-modified"))
    old_tag, old_date = (F.nullif(_header("old_headers", n), F.lit("")) for n in ("etag", "last-modified"))
    same = F.coalesce(tag == old_tag, date == old_date, F.lit(True))
    outcome = F.when(F.col("source_id").isNull(), "no_response").when(same, "resolved").otherwise("changed")
    new = F.map_filter(F.coalesce("http_headers", F.create_map().cast("map<string,string>")),
                       lambda k, v: ~k.isin(*KEPT_HEADERS) & v.isNotNull())
    old = F.map_filter(F.coalesce("old_headers", F.create_map().cast("map<string,string>")),
                       lambda k, v: ~F.array_contains(F.map_keys(new), k))
    done = F.col("outcome") == "resolved"
    return both.withColumn("outcome", outcome).select(
        "record_id", "target_uri", "canonical_url", "warc_date", "outcome", "source_id",
        F.when(done, F.col("old_status")).alias("http_status"),
        F.when(done, F.map_concat(old, new)).otherwise(F.col("http_headers")).alias("http_headers"),
        F.when(done, F.col("old_body")).alias("body"))
