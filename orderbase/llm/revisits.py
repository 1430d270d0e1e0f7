"""Fill in "not modified" captures of web archives from earlier full responses.

A revisit record says that a page had not changed.  Each is matched with the
latest earlier full response of the same canonical address; validators must
agree; and the headers that a 304 response may update are merged.

The as-of join sorts narrow rows by address and time over all partitions.  One
address can therefore span many partitions: each partition resolves its own rows
and passes on only the last response per address.  Bodies move once, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderbase.llm.staging import stage

#: Headers of the stored response that a 304 response never replaces.
KEPT_HEADERS = (
    "content-encoding", "content-length", "content-range", "content-type", "transfer-encoding", "connection",
)


def canonical_url(url: Column) -> Column:
    """Address without scheme, "www.", default port, fragment, tracking parameters and last slash; host in lower case."""
    bare = F.regexp_replace(F.trim(url), r"^(?i:[a-z][a-z0-9+.-]*)://|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\.|:(?:80|443)$", "")
    rest = F.regexp_extract(bare, r"^[^/?]*(.*)$", 1)
    path, query = F.regexp_extract(rest, r"^[^?]*", 0), F.regexp_extract(rest, r"\?(.*)$", 1)
    kept = F.filter(F.array_sort(F.split(query, "&")), lambda p: (p != "") & ~p.rlike(r"^(?:utm_[a-z]+|ref)(?:=|$)"))
    clean = F.concat(host, F.regexp_replace(path, r"/+$", ""))
    return F.when(F.size(kept) > 0, F.concat(clean, F.lit("?"), F.array_join(kept, "&"))).otherwise(clean)


def _lower_names(headers: Column) -> Column:
    """Header names in lower case; of names that then agree, the first by spelling stays."""
    pairs = F.array_sort(F.map_entries(headers))
    named = F.transform(pairs, lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    first = F.aggregate(
        named, F.array().cast("array<struct<key:string,value:string>>"),
        lambda out, e: F.when(F.exists(out, lambda o: o["key"] == e["key"]), out).otherwise(F.concat(out, F.array(e))),
    )
    return F.coalesce(F.map_from_entries(first), F.map_from_arrays(F.array().cast("array<string>"), F.array().cast("array<string>")))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Resolve every revisit among ``captures`` to the response it repeats.

    ``captures`` holds ``record_id long, url string, captured_at`` (any orderable type),
    ``kind`` ("response" or "revisit"), ``headers map<string,string>, body``.  Rows that repeat
    an id are captures of their own.
    A response counts as earlier up to the revisit's own time; of several at one time the
    largest id is the latest.  ETags (without their weak mark) must agree if both have
    one, else Last-Modified dates if both have one.  Returns a row per revisit:
    ``record_id, response_id, outcome, headers, body``.  ``outcome`` is "resolved",
    "changed" (validators disagree) or "no response"; only resolved rows have a
    response id and a body, others keep their own headers.  Rows with a null url, id or
    time, or another kind, take no part, except that revisits among them have "no response".
    """
    # Written with a number for each capture, so that repeated and missing ids stay apart.
    lowered = stage(
        captures.select("record_id", "url", "captured_at", "kind", _lower_names(F.col("headers")).alias("headers"), "body")
        .withColumn("row", F.monotonically_increasing_id()),
        "numbered-captures",
    )
    tag = F.regexp_replace(F.col("headers")["etag"], "^W/", "")
    response = F.struct(
        "captured_at", "record_id", "row", tag.alias("etag"), F.col("headers")["last-modified"].alias("modified")
    )
    is_revisit = F.col("kind") == "revisit"
    narrow = lowered.where(F.col("kind").isin("response", "revisit")).select(
        "record_id", "row", F.coalesce(canonical_url(F.col("url")), F.concat(F.lit(" "), F.col("row").cast("string"))).alias("page"),
        "captured_at", is_revisit.alias("revisit"), tag.alias("etag"),
        F.col("headers")["last-modified"].alias("modified"),
        F.when(~is_revisit & F.col("record_id").isNotNull() & F.col("captured_at").isNotNull(), response).alias("response"),
    )
    order = ["page", "captured_at", "revisit", "record_id"]
    sorted_rows = stage(narrow.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "captures")
    before = Window.partitionBy("page", "part").orderBy("captured_at", "revisit", "record_id")
    ends = sorted_rows.groupBy("page", "part").agg(F.max("response").alias("last"))
    earlier = Window.partitionBy("page").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("page", "part", F.last("last", True).over(earlier).alias("carried")).where("carried is not null")
    matched = (
        sorted_rows.withColumn("here", F.last("response", True).over(before.rowsBetween(Window.unboundedPreceding, 0)))
        .where("revisit").join(carried, ["page", "part"], "left")
        .withColumn("found", F.when(F.col("captured_at").isNotNull(), F.coalesce("here", "carried")))
    )
    agree = F.coalesce(F.col("etag") == F.col("found.etag"), F.col("modified") == F.col("found.modified"), F.lit(True))
    outcome = F.when(F.col("found").isNull(), "no response").when(agree, "resolved").otherwise("changed")
    links = stage(
        matched.withColumn("outcome", outcome).select(
            "row", "record_id", "outcome", F.when(F.col("outcome") == "resolved", F.col("found.record_id")).alias("response_id"),
            F.when(F.col("outcome") == "resolved", F.col("found.row")).alias("response_row"),
        ),
        "revisits",
    )
    own = lowered.where(is_revisit).select("row", F.col("headers").alias("new"))
    stored = lowered.where("kind = 'response'").select(
        F.col("row").alias("response_row"), F.col("headers").alias("old"), "body"
    )
    fresh = F.map_filter("new", lambda name, _: ~name.isin(*KEPT_HEADERS))
    merged = F.map_concat(F.map_filter("old", lambda name, _: ~F.array_contains(F.map_keys(fresh), name)), fresh)
    return (
        links.join(own, "row").join(stored, "response_row", "left")
        .select("record_id", "response_id", "outcome", F.coalesce(merged, "new").alias("headers"), "body")
    )
