"""Boilerplate lines of web sites, by the share of a site's pages that hold them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import materialize

#: Tags that stand within a line of text; all others break it.
INLINE = "a|abbr|b|code|em|i|small|span|strong|sub|sup|u"


def host_of(url: Column) -> Column:
    """Lower-case host name of an address; null where there is none."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    return F.when(host != "", host)


def lines_of(html: Column) -> Column:
    """Text lines of a page: no scripts, styles, comments or tags, no empty lines."""
    text = F.regexp_replace(F.coalesce(html, F.lit("")), r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", "\n")
    text = F.regexp_replace(text, rf"(?i)</?(?:{INLINE})(?:\s[^>]*)?>", "")
    lines = F.transform(F.split(F.regexp_replace(text, r"<[^>]*>", "\n"), r"[\r\n]+"), F.trim)
    return F.filter(lines, lambda line: line != "")


def drop_site_lines(pages: DataFrame, ratio: float = 0.3, at_least: int = 3) -> DataFrame:
    """Page texts without the lines that a site repeats.

    A line goes when more than `ratio` of its host's pages hold it, and `at_least` pages do.
    Returns a row per input row: page_id, url, host, text (kept lines), n_lines, n_dropped. Pages
    without a host keep all lines; null and empty pages have none; repeated rows count as pages of
    their own; other columns are ignored.

    Lines are counted by hash, before the shuffle by host and line, so a large site or a common line
    reaches no task whole. A host has at most (lines per page / ratio) such lines, so they travel
    to its pages as one short array."""
    split = materialize(pages.select("page_id", "url", host_of(F.col("url")).alias("host"), lines_of(F.col("html")).alias("lines")))
    hashed = lambda lines: F.transform(lines, lambda line: F.xxhash64(line))
    known = split.where("host is not null")
    totals = known.groupBy("host").agg(F.count("*").alias("pages"))
    counts = (known.select("host", F.explode(F.array_distinct(hashed(F.col("lines")))).alias("line"))
              .groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") >= at_least))
    repeated = (counts.join(totals, "host").where(F.col("n") > ratio * F.col("pages"))
                .groupBy("host").agg(F.collect_list("line").alias("repeated")))
    own = F.coalesce("repeated", F.array().cast("array<bigint>"))
    kept = F.filter("lines", lambda line: ~F.array_contains(own, F.xxhash64(line)))
    return (split.join(repeated, "host", "left").withColumn("kept", kept)
            .select("page_id", "url", "host", F.array_join("kept", "\n").alias("text"), F.size("lines").alias("n_lines"),
                    (F.size("lines") - F.size("kept")).alias("n_dropped")))
