"""URL filters with dated lists: what did the lists say when a page was fetched?

List entries come and go.  Each entry's dated changes become intervals in which it was active, and every
capture is matched with the entries active at its own time.  An entry is a host, which covers its
subdomains, or a host with the beginning of a path.  A capture is looked up under each of the few names
that could list it, so the match is an equi-join; the longest matching entry decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def list_key(url: Column) -> Column:
    """A URL or entry without scheme, user, port, query and fragment; the host in lower case."""
    bare = F.regexp_replace(F.trim(url), r"^(?i:[a-z][a-z0-9+.-]*:)?//", "")
    bare = F.regexp_replace(bare, r"[?#].*$", "")
    host = F.lower(F.regexp_replace(F.regexp_extract(bare, r"^([^/]*)", 1), r"^.*@|:\d*$|\.$", ""))
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/]*(/.*)$", 1), "/+$", "")
    return F.concat(host, path)


def active_intervals(changes: DataFrame) -> DataFrame:
    """``key``, ``verdict``, ``since`` and ``until`` (excluded; null: still active).

    ``changes`` has ``entry``, ``verdict`` (null: the entry is taken off the list) and ``changed_at``.  Of
    changes at the same time, the one whose verdict sorts last holds; entries without a time are left out.
    """
    in_order = Window.partitionBy("key").orderBy("since")
    return (changes.where("entry IS NOT NULL AND changed_at IS NOT NULL")
            .groupBy(list_key(F.col("entry")).alias("key"), F.col("changed_at").alias("since"))
            .agg(F.max("verdict").alias("verdict"))
            .withColumn("until", F.lead("since").over(in_order))
            .where("verdict IS NOT NULL AND key != ''"))


def candidate_keys(url: Column) -> Column:
    """Every name under which a URL may be listed: parent domains, and beginnings of its path."""
    key = list_key(url)
    labels = F.split(F.regexp_extract(key, "^([^/]*)", 1), r"\.")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    parts = F.split(key, "/")
    paths = F.transform(parts, lambda _, i: F.array_join(F.slice(parts, 1, i + 1), "/"))
    return F.array_distinct(F.concat(domains, paths))


def judged_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``captures`` (``url``, ``fetched_at`` and more) with ``verdict`` and ``listed_as``, the deciding entry.

    Both are null where no entry was active, and where the URL or the time is null.
    """
    asked = captures.select("url", "fetched_at").where("url IS NOT NULL AND fetched_at IS NOT NULL").distinct()
    hits = (asked.withColumn("key", F.explode(candidate_keys(F.col("url"))))
            .join(active_intervals(changes), "key")
            .where("fetched_at >= since AND (until IS NULL OR fetched_at < until)"))
    best = hits.groupBy("url", "fetched_at").agg(
        F.max(F.struct(F.length("key").alias("size"), F.col("key"), F.col("verdict"))).alias("_hit"))
    columns = [F.col(f"`{c}`") for c in captures.columns if c not in ("verdict", "listed_as")]
    return captures.join(best, ["url", "fetched_at"], "left").select(
        *columns, F.col("_hit.verdict").alias("verdict"), F.col("_hit.key").alias("listed_as"))
