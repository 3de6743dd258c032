"""Block and allow lists over time, applied to captures as of their fetch.

List entries are dated: an entry for a pattern holds from its own time until
the next entry for the same pattern. Those validity intervals are cut at month
borders, and so is the search: a capture meets only the intervals of its own
patterns in its own month. Busy hosts spread over the months that way, and
patterns on no list are dropped by a fixed-size filter before anything moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slabstat.llm.bit_filter import bit_filter, passing, slot_of
from slabstat.operators.ordered import with_previous


def url_patterns(url: Column) -> Column:
    """Every list pattern that covers `url`: its host and the host's parent
    domains (``example.com``), and the host with each leading part of the path
    (``www.example.com/news``). Scheme, port, query and fragment play no part."""
    bare = F.regexp_replace(F.trim(F.coalesce(url, F.lit(""))), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*@)?|[?#].*$", "")
    host = F.lower(F.regexp_replace(F.substring_index(bare, "/", 1), r":\d*$|\.$", ""))
    labels = F.split(host, r"\.")
    steps = F.filter(F.split(F.regexp_replace(bare, r"^[^/]*/?", ""), "/"), lambda s: s != "")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.when(F.size(steps) > 0, F.transform(
        F.sequence(F.lit(1), F.size(steps)),
        lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(steps, F.lit(1), i), "/"))))
    return F.array_distinct(F.filter(F.concat(domains, F.coalesce(paths, F.array().cast("array<string>"))),
                                     lambda p: p != ""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(pattern, verdict, since, until) from entries (pattern, verdict, at).

    A null verdict withdraws the pattern. Of entries for one pattern at one
    time the largest verdict counts (``block`` over ``allow`` over none).
    `until` is null while the entry stands. Entries without pattern or time
    are ignored.
    """
    once = entries.filter("pattern is not null and at is not null") \
        .groupBy(F.lower(F.rtrim(F.trim("pattern"), F.lit("/"))).alias("pattern"), F.unix_micros("at").alias("at")) \
        .agg(F.max("verdict").alias("verdict")).withColumn("back", -F.col("at"))
    return with_previous(once, ["pattern"], ["back"], ["at"]).filter("verdict is not null").select(
        "pattern", "verdict", F.timestamp_micros("at").alias("since"), F.timestamp_micros("prev_at").alias("until"))


def verdicts(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """`captures` (url, fetched_at, ...) with `blocked`, `list_pattern`,
    `list_verdict` and `list_since`: the most specific entry in force at the
    fetch. One row per capture, all columns kept (any of these four names is
    replaced).

    The longest pattern wins. Path patterns match whole path steps with the
    case they are listed in lower case only. Captures without url or time meet
    no entry and are not blocked.
    """
    added = ["blocked", "list_pattern", "list_verdict", "list_since"]
    captures = captures.drop(*added)
    fetches = captures.select("url", "fetched_at").filter("url is not null and fetched_at is not null").distinct()
    rows = fetches.select("url", "fetched_at", F.explode(F.transform(url_patterns(F.col("url")), F.lower)).alias("pattern"))
    rows = rows.withColumn("slot", slot_of(F.xxhash64("pattern")))
    intervals = validity_intervals(entries)
    listed = bit_filter(intervals.select(slot_of(F.xxhash64("pattern")).alias("slot")).distinct())
    rows = passing(rows, "slot", listed).filter("passes").withColumn("month", F.trunc("fetched_at", "month"))
    last = captures.agg(F.max("fetched_at")).first()[0]
    monthly = intervals.filter(F.col("since") <= F.lit(last)).select(
        "pattern", "verdict", "since", "until",
        F.explode(F.sequence(F.trunc("since", "month"), F.trunc(F.least("until", F.lit(last)), "month"),
                             F.expr("interval 1 month"))).alias("month"))
    met = rows.join(monthly, ["pattern", "month"]) \
        .filter("since <= fetched_at and (until is null or fetched_at < until)")
    best = met.groupBy("url", "fetched_at").agg(F.max_by(
        F.struct("pattern", "verdict", "since"), F.struct(F.length("pattern"), "pattern")).alias("hit"))
    found = best.select(F.col("url").alias("hit_url"), F.col("fetched_at").alias("hit_at"), "hit")
    joined = captures.join(found, (captures.url == found.hit_url) & (captures.fetched_at == found.hit_at), "left")
    return joined.select(*[captures[c] for c in captures.columns],
                         F.coalesce(F.col("hit.verdict") == "block", F.lit(False)).alias("blocked"),
                         F.col("hit.pattern").alias("list_pattern"), F.col("hit.verdict").alias("list_verdict"),
                         F.col("hit.since").alias("list_since"))
