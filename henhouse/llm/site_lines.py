"""Drop the lines that a web site repeats on many of its pages.

Menus, notices and footers are boilerplate of their site, not of the web: the
share of a site's pages that hold a line decides, so a phrase common on one site
stays on the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from henhouse.session import materialise

_BLOCKS = "p|div|br|li|ul|ol|h[1-6]|tr|table|title|article|section|nav|header|footer|aside|main|form|body|head"


def html_lines(html: Column) -> Column:
    """The visible text of a page, one line per block element."""
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", "")
    text = F.regexp_replace(F.translate(text, "\t\r\n", "   "), rf"(?i)</?(?:{_BLOCKS})\b[^>]*>", "\n")
    text = F.regexp_replace(text, r"<[^>]*>", "")
    for name, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&nbsp;", " "), ("&amp;", "&")):
        text = F.replace(text, F.lit(name), F.lit(char))
    return text


def host_of(url: Column) -> Column:
    """Lower-case host of a URL, null where there is none."""
    host = F.regexp_extract(F.lower(url), r"^\s*[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:\s]+)", 1)
    return F.nullif(host, F.lit(""))


def drop_site_boilerplate(pages: DataFrame, most_pages: float = 0.05, least_pages: int = 2) -> DataFrame:
    """Remove lines found on more than ``most_pages`` of their site's pages.

    The share is low because sites rotate menus, advertisements and footers, so
    that each of them is on a small part of the pages only. A line must also be
    on ``least_pages`` pages at least: on a small site one page is a large share.

    ``pages`` has ``page_id``, ``url`` and ``text`` with lines. Returns
    ``page_id``, ``host``, ``text`` (the lines left, trimmed, without empty
    ones), ``n_lines`` and ``n_dropped``. A line counts once per page. Sites of
    all sizes are judged alike; lines of pages without a host stay. Null texts
    have no lines and give an empty text. Repeated rows return as often as
    they occur.

    Pages of a site with the same lines count as one, so an article does not vanish
    because it has two addresses.

    A site has at most (lines of a mean page / ``most_pages``) such lines, so
    the list that meets each page stays short however large the site is.
    """
    trimmed = F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: F.trim(line))
    lines = materialise(pages.select("page_id", host_of(F.col("url")).alias("host"),
                                     F.filter(trimmed, lambda x: x != "").alias("lines")), "page-lines")
    keys = F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line)))
    # pages with the same lines are one page under several addresses
    seen = lines.where("host IS NOT NULL").select("host", F.array_sort(keys).alias("keys")).distinct()
    # the pages of a site are counted as one more line, the null one, which every page has
    counts = (seen.select("host", F.explode(F.array_append("keys", F.lit(None).cast("long"))).alias("key"))
              .groupBy("host", "key").agg(F.count(F.lit(1)).alias("n")))
    sites = counts.where("key IS NULL").select("host", F.col("n").alias("pages"))
    habits = (counts.where(F.col("key").isNotNull() & (F.col("n") >= least_pages)).join(sites, "host")
              .where(F.col("n") > most_pages * F.col("pages"))
              .groupBy("host").agg(F.collect_list("key").alias("habits")))
    habits = materialise(habits, "site-boilerplate")
    kept = F.when(F.col("habits").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda line: ~F.array_contains("habits", F.xxhash64(line))))
    return (lines.join(habits, "host", "left").select("page_id", "host", "lines", kept.alias("kept"))
            .select("page_id", "host", F.array_join("kept", "\n").alias("text"), F.size("lines").alias("n_lines"),
                    (F.size("lines") - F.size("kept")).alias("n_dropped")))
