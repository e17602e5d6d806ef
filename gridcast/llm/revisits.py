"""Web-archive records of pages that had not changed.

A crawler that is told "not modified" stores a revisit record without content. Each
revisit is resolved to the latest earlier full response for the same page, if the
validators agree; the headers that such an answer may renew are taken from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a "not modified" answer may renew.
RENEWED = ["cache-control", "content-location", "date", "etag", "expires", "vary"]


def canonical_url(url: Column) -> Column:
    """One spelling for the URLs of a page: lower-case scheme and host, no user
    name, default port, fragment or final slash, and sorted parameters. Null if the
    text is no absolute URL."""
    pattern = r"^\s*([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#@]*@)?([^/?#:]+)(:\d*)?([^?#]*)(\?[^#]*)?"
    scheme, host, port, path, query = (F.regexp_extract(url, pattern, k) for k in range(1, 6))
    default = F.lower(scheme).isin("http", "https") & port.isin(":", ":80", ":443")
    ordered = F.array_join(F.array_sort(F.filter(F.split(F.substr(query, F.lit(2)), "&"), lambda x: x != "")), "&")
    return F.when(host != "", F.concat(
        F.lower(scheme), F.lit("://"), F.lower(host), F.when(default, "").otherwise(port), F.regexp_replace(path, "/+$", ""),
        F.when(ordered != "", F.concat(F.lit("?"), ordered)).otherwise("")))


def resolve(records: DataFrame) -> DataFrame:
    """One row per revisit among ``records`` (record_id, url, fetched_at, kind
    'response' or 'revisit', headers as a map with lower-case names): record_id,
    response_id, outcome and headers.

    outcome is 'resolved', 'changed' (the latest earlier response has another etag
    or, where one side lacks it, another last-modified date, or they share neither)
    or 'missing' (no earlier response, no valid URL or no time); only resolved
    revisits have a response_id and headers. Of responses at the same instant the
    one with the largest record_id counts; one at the instant of a revisit is not
    earlier. Other kinds are ignored; repeated revisits give repeated rows.

    A page with very many records is spread over tasks by day: the last response of
    each day is carried forward first, so no task needs a page's whole history."""
    known = records.where(F.col("kind").isin("response", "revisit")).select(
        "record_id", "fetched_at", "kind", F.coalesce("headers", F.create_map().cast("map<string,string>")).alias("headers"),
        canonical_url(F.col("url")).alias("page"), F.to_date("fetched_at").alias("day"))
    dated = known.where("page is not null and fetched_at is not null")
    full = F.when(F.col("kind") == "response", F.struct(
        "fetched_at", "record_id", F.col("headers")["etag"].alias("etag"), F.col("headers")["last-modified"].alias("modified")))
    days = dated.groupBy("page", "day").agg(F.max(full).alias("last"))
    earlier_days = Window.partitionBy("page").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("page", "day", F.last("last", ignorenulls=True).over(earlier_days).alias("carried"))
    same_day = Window.partitionBy("page", "day").orderBy("fetched_at").rangeBetween(Window.unboundedPreceding, -1)
    # Microseconds since 1970 give the window a distance of one to leave out ties.
    found = (dated.withColumn("full", full).withColumn("fetched_at", F.unix_micros("fetched_at"))
             .withColumn("today", F.max("full").over(same_day)).where("kind = 'revisit'")
             .join(carried, ["page", "day"]).withColumn("response", F.coalesce("today", "carried")))
    etag, modified = F.col("headers")["etag"], F.col("headers")["last-modified"]
    agrees = F.coalesce(etag == F.col("response.etag"), modified == F.col("response.modified"), F.lit(False))
    found = found.select("record_id", "headers", F.when(F.col("response").isNull(), "missing").when(agrees, "resolved")
                         .otherwise("changed").alias("outcome"), F.when(agrees, F.col("response.record_id")).alias("response_id"))
    stored = dated.where("kind = 'response'").select(F.col("record_id").alias("response_id"), F.col("headers").alias("stored")).dropDuplicates(["response_id"])
    renewed = F.map_filter("headers", lambda name, _: name.isin(RENEWED))
    old = F.map_filter("stored", lambda name, _: ~F.array_contains(F.map_keys(renewed), name))
    lost = known.where("kind = 'revisit' and (page is null or fetched_at is null)")
    # Revisits without a response are spread by their own ids; they match nothing.
    found = found.withColumn("spread", F.xxhash64(F.coalesce("response_id", "record_id")))
    return (found.join(stored.withColumn("spread", F.xxhash64("response_id")), ["spread", "response_id"], "left")
            .select("record_id", "response_id", "outcome", F.when(F.col("outcome") == "resolved", F.map_concat(old, renewed)).alias("headers"))
            .unionByName(lost.select("record_id", F.lit("missing").alias("outcome")), allowMissingColumns=True))
