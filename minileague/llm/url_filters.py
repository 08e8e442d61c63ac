"""Judge captured URLs by a block list as it stood when each was fetched.

A list is kept as dated entries that add or remove a pattern. They become
intervals during which a pattern was listed; each capture is matched with the
intervals that cover its time. A pattern is a domain, which covers its
subdomains, or a host with the beginning of a path, such as
``example.org/private``. Built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Intervals and captures meet in slices of time this long.
SLICE_DAYS = 30


def listed_intervals(entries: DataFrame) -> DataFrame:
    """``pattern, listed_from, listed_until`` from ``pattern, action, dated``; an open end is null.

    ``action`` is ``add`` or ``remove``. Adding a listed pattern again changes
    nothing; of entries with the same time, a removal counts last. Entries
    with a null or another action are ignored.
    """
    pattern = F.rtrim(F.lower(F.btrim("pattern")), F.lit("/"))
    known = entries.select(pattern.alias("pattern"), "action", "dated").where("action in ('add', 'remove') and pattern != '' and dated is not null").distinct()
    by_time = Window.partitionBy("pattern").orderBy("dated", "action")
    changes = known.withColumn("before", F.coalesce(F.lag("action").over(by_time), F.lit("remove"))).where("action != before")
    return (
        changes.select("pattern", "action", F.col("dated").alias("listed_from"), F.lead("dated").over(by_time).alias("listed_until"))
        .where("action = 'add' and (listed_until is null or listed_until > listed_from)")
        .drop("action")
    )


def url_patterns(url: Column) -> Column:
    """All patterns that cover a URL: its host, the domains above it, and the host with each leading path."""
    bare = F.regexp_replace(F.btrim(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?|[?#].*$", "")
    host = F.regexp_replace(F.lower(F.split_part(bare, F.lit("/"), F.lit(1))), r":\d*$|\.$", "")
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    parts = F.split(F.lower(bare), "/")
    path = F.filter(F.slice(parts, F.lit(2), F.size(parts)), lambda part: part != "")
    paths = F.transform(path, lambda _, i: F.concat_ws("/", host, F.array_join(F.slice(path, F.lit(1), i + 1), "/")))
    return F.array_distinct(F.concat(domains, paths))


def _slice(time: Column) -> Column:
    return F.floor(F.unix_timestamp(time) / (SLICE_DAYS * 86400))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` with ``blocked``, and the longest ``pattern`` that was listed then, since ``listed_from``.

    ``captures`` needs ``url`` and ``fetched_at``; a capture without either is
    not blocked. Columns of these names are replaced, all others and repeated
    rows are kept.
    """
    seen = captures.select("url", "fetched_at").where("url is not null and fetched_at is not null").distinct()
    asked = seen.select("url", "fetched_at", F.explode(url_patterns(F.col("url"))).alias("pattern"), _slice(F.col("fetched_at")).alias("slice"))
    newest = seen.agg(F.max("fetched_at").alias("newest"))
    until = F.least(F.coalesce("listed_until", "newest"), F.col("newest"))
    # The newest capture time is a single row.
    intervals = (
        listed_intervals(entries).join(F.broadcast(newest)).where("listed_from <= newest")
        .select("pattern", "listed_from", "listed_until", F.explode(F.sequence(_slice(F.col("listed_from")), _slice(until))).alias("slice"))
    )
    covering = asked.join(intervals, ["pattern", "slice"]).where("listed_from <= fetched_at and (listed_until is null or fetched_at < listed_until)")
    verdicts = covering.groupBy("url", "fetched_at").agg(F.max(F.struct(F.length("pattern"), "pattern", "listed_from")).alias("hit"))
    kept = captures.drop("blocked", "pattern", "listed_from")
    return kept.join(verdicts, ["url", "fetched_at"], "left").select(
        *[F.col(f"`{c}`") for c in kept.columns], F.col("hit").isNotNull().alias("blocked"), F.col("hit.pattern").alias("pattern"), F.col("hit.listed_from").alias("listed_from")
    )
