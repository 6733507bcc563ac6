"""Web captures whose server answered "not modified", resolved to the page they stand for.

A crawler that asks again for a page it already holds may get a 304 answer: headers but
no page. Each such revisit is joined to the latest earlier full response of the same
canonical URL. Its validators (entity tag, else modification date) must agree with that
response; then the headers a cache may update are taken from the revisit, the others from
the response, and the revisit gets the response's record to read the page from.

Captures of a URL are ordered by time, full responses first at equal times, then by
record id. Only complete responses hold a page: errors, redirects, partial answers and
captures without a status are passed over. A revisit without an earlier response, a URL or a time stays unresolved, and
so does one whose validators disagree; ``outcome`` tells why. Null headers are none.
Repeated rows are resolved one by one. Only the named columns are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Answers that hold the whole page.
FULL_STATUS = (200,)
# Header fields that a 304 answer may not replace in a stored response.
FIXED_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
# Query parameters that name a campaign, not a page.
TRACKING = r"(?:utm_[a-z]+|gclid|fbclid|ref)=[^&]*"


def canonical_url(url: Column) -> Column:
    """One spelling of a URL: no scheme, ``www.``, default port, fragment, tracking or final slash; host in lower case."""
    plain = F.regexp_replace(F.trim(url), r"#.*$", "")
    parts = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[wW]{3}\.)?([^/?:]*)(?::(?:80|443)(?=[/?]|$))?(.*)$"
    rest = F.regexp_replace(F.regexp_extract(plain, parts, 2), rf"(?<=[?&]){TRACKING}(?:&|$)", "")
    return F.concat(F.lower(F.regexp_extract(plain, parts, 1)), F.regexp_replace(rest, r"/?[?&]*$", ""))


def header_map(block: Column) -> Column:
    """The fields of an HTTP header block, names in lower case; of repeated fields the last."""
    lines = F.filter(F.split(F.coalesce(block, F.lit("")), r"\r?\n"), lambda line: line.rlike(r"^[^\s:]+:"))
    fields = F.transform(
        lines,
        lambda line: F.struct(F.lower(F.substring_index(line, ":", 1)).alias("k"), F.trim(F.regexp_replace(line, r"^[^:]*:", "")).alias("v")),
    )
    last = F.filter(
        F.transform(fields, lambda f, at: F.struct(f.alias("f"), at.alias("at"))),
        lambda one: ~F.exists(F.slice(fields, one["at"] + 2, F.size(fields)), lambda later: later["k"] == one["f"]["k"]),
    )
    return F.map_from_entries(F.transform(last, lambda one: one["f"]))


def _agree(new: Column, old: Column) -> Column:
    """Whether the validators of a revisit confirm a stored response; without any, they do if it has none either."""

    def tag(headers: Column) -> Column:
        return F.regexp_replace(headers["etag"], "^W/", "")

    by_tag, by_date = tag(new) == tag(old), new["last-modified"] == old["last-modified"]
    neither = old["etag"].isNull() & old["last-modified"].isNull()
    agreed = F.when(new["etag"].isNotNull(), by_tag).when(new["last-modified"].isNotNull(), by_date).otherwise(neither)
    return F.coalesce(agreed, F.lit(False))


def resolve_revisits(
    captures: DataFrame, record: str = "record_id", url: str = "url", time: str = "captured_at", status: str = "status", headers: str = "headers"
) -> DataFrame:
    """Every capture with ``page_record``, the record that holds its page, merged ``headers`` and ``outcome``.

    ``outcome`` is ``full``, ``resolved``, ``no_earlier_response``, ``validators_differ`` or,
    for an answer that is neither a full response nor a revisit, ``other_status``; such a
    capture keeps its own record.
    A URL's captures are looked at day by day, and only the last response of each day is
    carried on to the next, so that a URL captured very often is many small groups.
    """
    read = captures.select(
        F.col(record).alias("record"),
        canonical_url(F.col(url)).alias("page_url"),
        F.col(time).alias("time"),
        F.coalesce(F.col(status).isin(*FULL_STATUS), F.lit(False)).alias("full"),
        F.coalesce(F.col(status) == 304, F.lit(False)).alias("revisit"),
        header_map(F.col(headers)).alias("headers"),
    ).withColumn("day", F.to_date("time"))
    response = F.when(F.col("full"), F.struct("record", "headers"))
    order = ["time", F.desc("full"), "record"]
    within = Window.partitionBy("page_url", "day").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same_day = read.withColumn("earlier", F.last(response, ignorenulls=True).over(within))
    key = F.struct("time", "record")
    last_of_day = read.groupBy("page_url", "day").agg(F.max(F.when(F.col("full"), key)).alias("last"))
    days = Window.partitionBy("page_url").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = last_of_day.select("page_url", "day", F.last("last", ignorenulls=True).over(days)["record"].alias("carried"))
    stored = read.where("full").select(F.col("record").alias("carried"), F.col("headers").alias("carried_headers")).dropDuplicates(["carried"])
    before = carried.where("carried is not null").join(stored, "carried")
    joined = same_day.join(before, ["page_url", "day"], "left")
    earlier = F.coalesce("earlier", F.when(F.col("carried").isNotNull(), F.struct(F.col("carried").alias("record"), F.col("carried_headers").alias("headers"))))
    found = joined.withColumn("earlier", F.when(F.col("page_url").isNotNull() & F.col("time").isNotNull(), earlier))
    outcome = (
        F.when(F.col("full"), "full")
        .when(~F.col("revisit"), "other_status")
        .when(F.col("earlier").isNull(), "no_earlier_response")
        .when(_agree(F.col("headers"), F.col("earlier.headers")), "resolved")
        .otherwise("validators_differ")
    )
    updates = F.map_filter("headers", lambda name, _: ~name.isin(*FIXED_HEADERS))
    kept = F.map_filter("earlier.headers", lambda name, _: ~F.array_contains(F.map_keys(updates), name))
    resolved = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        "record",
        "page_url",
        "time",
        "outcome",
        F.when(~F.col("revisit"), F.col("record")).when(resolved, F.col("earlier.record")).alias("page_record"),
        F.when(resolved, F.map_concat(kept, updates)).otherwise(F.col("headers")).alias("headers"),
    )


def with_pages(resolved: DataFrame, captures: DataFrame, record: str = "record_id", body: str = "body") -> DataFrame:
    """The resolved captures with the ``page`` each stands for."""
    pages = captures.select(F.col(record).alias("held"), F.col(body).alias("page")).where("page is not null and held is not null")
    # Captures without a page get keys of their own, so that they don't meet in one task.
    wanted = F.struct(F.col("page_record").isNotNull().alias("known"), F.coalesce("page_record", "record").alias("record"))
    keyed = pages.dropDuplicates(["held"]).withColumn("held", F.struct(F.lit(True).alias("known"), F.col("held").alias("record")))
    found = resolved.withColumn("wanted", wanted).join(keyed, F.col("wanted") == F.col("held"), "left")
    return found.select("page_record", *(c for c in resolved.columns if c != "page_record"), "page")
