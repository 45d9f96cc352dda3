"""Resolve not-modified revisits of a web archive to the page they stand for.

A crawler that is told 304 Not Modified stores a revisit record without a
body. Its page is that of the latest earlier full response of the same URL,
as long as the validators agree. The as-of join runs within URL and day; what
a URL last had before a day is carried in from its earlier days. So a URL with
a large share of all records is spread over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringscope.llm.shared import lookup, write_shared

# Headers that a 304 response may bring up to date; others keep the stored
# response's values, which describe the stored body.
UPDATED_HEADERS = ("age", "cache-control", "date", "etag", "expires", "last-modified", "vary")
TRACKING = r"(?i)(^|&)(utm_[^=&]*|gclid|fbclid|sessionid|phpsessid|jsessionid)(=[^&]*)?"


def canonical_url(url: Column) -> Column:
    """One spelling for URLs that name the same page: no scheme, leading www,
    user, default port, fragment, tracking parameters or closing slash; host in
    lower case; parameters in order."""
    parts = F.regexp_extract(F.trim(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?([^/?#]*)", 1)
    host = F.regexp_replace(F.lower(F.regexp_replace(parts, r"^.*@", "")), r"^www\d*\.|:(80|443)$", "")
    rest = F.regexp_extract(F.trim(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?[^/?#]*([^#]*)", 1)
    path = F.regexp_replace(F.regexp_extract(rest, r"^([^?]*)", 1), r"/+$", "")
    query = F.regexp_replace(F.regexp_extract(rest, r"\?(.*)$", 1), TRACKING, "$1")
    query = F.array_join(F.array_sort(F.filter(F.split(query, "&"), lambda p: p != "")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _header(headers: Column, name: str) -> Column:
    return F.element_at(headers, name)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give every revisit its page.

    `records` has record_id (unique), url, fetched (timestamp), status (int),
    headers (map of lower-case names) and body (binary or string). Status 200
    is a full response, 304 a revisit; other rows don't take part. Returns one
    row per revisit: record_id, page_url (canonical), fetched, source_id, outcome,
    headers, body.

    outcome is 'resolved'; 'no response' if the URL has no earlier one, or url
    or time is null; or 'changed' if an ETag, or without one Last-Modified,
    that both have differs (weak and strong ETags compare as equal). Only
    resolved rows have headers and a body. Of responses at the same time the
    one with the greatest record_id counts; a revisit takes none of its own time.
    """
    known = records.where(F.col("status").isin(200, 304)).select(
        "record_id", canonical_url(F.col("url")).alias("page_url"), "fetched", (F.col("status") == 200).alias("full"), "headers"
    )
    known = known.withColumn("day", F.to_date("fetched"))
    narrow = write_shared(known.select("record_id", "page_url", "fetched", "day", "full"), "revisits")
    usable = narrow.where("page_url is not null and fetched is not null")
    response = F.when(F.col("full"), F.struct("fetched", "record_id"))

    days = usable.groupBy("page_url", "day").agg(F.max(response).alias("last"))
    before = Window.partitionBy("page_url").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("page_url", "day", F.max("last").over(before).alias("carried"))
    # Whole milliseconds would tie; the range ends just before the record's own time.
    earlier = Window.partitionBy("page_url", "day").orderBy(F.unix_micros("fetched")).rangeBetween(Window.unboundedPreceding, -1)
    same_day = usable.withColumn("latest", F.max(response).over(earlier)).where("not full")
    found = same_day.join(carried, ["page_url", "day"]).select("record_id", F.coalesce("latest", "carried")["record_id"].alias("source_id"))
    found = write_shared(found, "revisits")

    sources = found.where("source_id is not null").groupBy("source_id").agg(F.count(F.lit(1)).alias("rows"))
    stored = records.where("status = 200").select(F.col("record_id").alias("source_id"), F.col("headers").alias("stored"), "body")
    stored = stored.join(sources, "source_id")
    revisits = known.where("not full").select("record_id", "page_url", "fetched", "headers").join(found, "record_id", "left")
    both = lookup(revisits, "source_id", stored, "rows")

    plain = lambda h, name: F.regexp_replace(_header(F.col(h), name), "^W/", "")
    tags, dates = plain("headers", "etag") != plain("stored", "etag"), plain("headers", "last-modified") != plain("stored", "last-modified")
    changed = F.coalesce(tags, dates, F.lit(False))
    outcome = F.when(F.col("source_id").isNull(), "no response").when(changed, "changed").otherwise("resolved")
    fresh = F.map_filter(F.coalesce("headers", F.create_map().cast("map<string,string>")), lambda k, v: k.isin(*UPDATED_HEADERS) & v.isNotNull())
    kept = F.map_filter(F.coalesce("stored", F.create_map().cast("map<string,string>")), lambda k, _: ~F.map_contains_key(fresh, k))
    resolved = F.col("outcome") == "resolved"
    return both.withColumn("outcome", outcome).select(
        "record_id", "page_url", "fetched", "source_id", "outcome",
        F.when(resolved, F.map_concat(kept, fresh)).alias("headers"),
        F.when(resolved, F.col("body")).alias("body"),
    )
