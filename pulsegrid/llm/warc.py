"""Resolve "not modified" revisits of a web archive to the page they stand for.

A crawler that asks for a page it already has may get "304 Not Modified": a record with headers but no body. Each
such revisit is joined to the latest earlier full response for the same canonical URL. If the validators agree, the
revisit gets that response's body and its headers, updated by those the new answer may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers of a stored response that a 304 answer doesn't replace: those of one connection, and those that describe
#: the stored body.
KEPT_HEADERS = ("connection", "keep-alive", "proxy-authenticate", "proxy-authentication-info", "proxy-authorization",
                "te", "trailer", "transfer-encoding", "upgrade", "content-length", "content-encoding", "content-type",
                "content-range")
#: A URL's records are put in order by one task for each period of this many seconds.
PERIOD = 3_600


def canonical_url(url: Column) -> Column:
    """The key under which captures of a page meet: without scheme, "www.", default port and fragment, host in lower
    case, and parameters in order."""
    get = lambda n: F.regexp_extract(F.trim(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?#]*)([^?#]*)\??([^#]*)", n)
    host = F.regexp_replace(F.regexp_replace(F.lower(get(1)), r":(80|443)$", ""), r"^www\d*\.", "")
    path = F.when(get(2) == "", "/").otherwise(get(2))
    query = F.array_join(F.array_sort(F.split(get(3), "&")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def parse_headers(block: Column) -> Column:
    """Map of lower-case header names to values from an HTTP header block; of repeated names the last counts."""
    lines = F.filter(F.split(F.coalesce(block, F.lit("")), r"\r?\n"), lambda line: line.rlike(r"^[^\s:]+:"))
    pairs = F.transform(lines, lambda line: F.struct(F.lower(F.substring_index(line, ":", 1)),
                                                     F.trim(F.regexp_replace(line, r"^[^:]*:", ""))))
    return _last_wins(pairs)


def _last_wins(pairs: Column) -> Column:
    """A map from an array of (name, value) pairs, of which the last of each name counts."""
    names = F.array_distinct(F.transform(pairs, lambda p: p["col1"]))
    return F.map_from_entries(F.transform(
        names, lambda n: F.struct(n, F.element_at(F.filter(pairs, lambda p: p["col1"] == n), -1)["col2"])))


def merge_headers(stored: Column, fresh: Column) -> Column:
    """Headers of a stored response, updated by those of a 304 answer but for ``KEPT_HEADERS``."""
    allowed = F.map_filter(fresh, lambda name, _: ~name.isin(*KEPT_HEADERS))
    entries = lambda m: F.transform(F.map_entries(m), lambda e: F.struct(e["key"].alias("col1"), e["value"].alias("col2")))
    return _last_wins(F.concat(entries(stored), entries(allowed)))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Every revisit of ``records`` with the page that it stands for.

    ``records`` has ``record_id``, ``kind`` (``response`` or ``revisit``), ``url``, ``captured_at``, ``http_headers``
    (the header block) and ``body``. Returns ``record_id``, ``url``, ``captured_at``, ``response_id``, ``status``,
    ``headers`` and ``body``. The status is ``resolved``; ``changed`` if ETag, or without one on both sides
    Last-Modified, differs; ``unproven`` if there is no validator on both sides; or ``missing`` if no full response
    is older. Only resolved revisits have a body. Of responses at the same moment the largest id is the latest.
    Records without URL or time resolve to nothing, and repeated records are each resolved.
    """
    records = records.select("record_id", "kind", "url", "captured_at", canonical_url(F.col("url")).alias("page"),
                             parse_headers(F.col("http_headers")).alias("headers"), "body")
    light = records.select("record_id", "kind", "url", "captured_at", "page", "headers",
                           F.floor(F.unix_seconds("captured_at") / PERIOD).alias("period"))
    full = F.when(F.col("kind") == "response", F.struct("captured_at", "record_id"))
    # A response counts for revisits strictly after it. Per period first, so that a page with any number of captures is
    # spread over tasks; the last response of earlier periods comes from one row for each page and period.
    earlier = Window.partitionBy("page").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    periods = (light.where("page is not null").groupBy("page", "period").agg(F.max(full).alias("last"))
               .withColumn("before", F.max("last").over(earlier)).select("page", "period", "before"))
    micros = F.unix_micros("captured_at")
    within = Window.partitionBy("page", "period").orderBy(micros).rangeBetween(Window.unboundedPreceding, -1)
    revisits = (light.withColumn("latest", F.max(full).over(within)).where("kind = 'revisit'")
                .join(periods, ["page", "period"], "left")
                .withColumn("response_id", F.coalesce("latest", "before")["record_id"])
                .withColumn("response_id", F.when(F.col("captured_at").isNotNull(), F.col("response_id")))
                .select("record_id", "url", "captured_at", "response_id", F.col("headers").alias("fresh")))
    responses = (records.where("kind = 'response' and record_id is not null").dropDuplicates(["record_id"])
                 .select(F.col("record_id").alias("response_id"), F.col("headers").alias("stored"), "body"))
    both = lambda name: F.col("fresh")[name].isNotNull() & F.col("stored")[name].isNotNull()
    same = lambda name: F.regexp_replace(F.col("fresh")[name], "^W/", "") == F.regexp_replace(F.col("stored")[name], "^W/", "")
    status = (F.when(F.col("response_id").isNull(), "missing")
              .when(both("etag"), F.when(same("etag"), "resolved").otherwise("changed"))
              .when(both("last-modified"), F.when(same("last-modified"), "resolved").otherwise("changed"))
              .otherwise("unproven"))
    done = F.col("status") == "resolved"
    return (revisits.join(responses, "response_id", "left").withColumn("status", status)
            .select("record_id", "url", "captured_at", "response_id", "status",
                    F.when(done, merge_headers(F.col("stored"), F.col("fresh"))).otherwise(F.col("fresh")).alias("headers"),
                    F.when(done, F.col("body")).alias("body")))
