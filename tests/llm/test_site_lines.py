"""Site boilerplate against a plain count, and the lines of a small page."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from henhouse.llm.site_lines import drop_site_boilerplate, html_lines


def test_lines_common_on_a_site_go(spark):
    rows = [(k, f"https://{'Big' if k % 3 else 'other'}.example/{k}", f"menu\nstory {k}\n\n menu \nnote {k % 4}")
            for k in range(60)]
    rows += [(100, "http://tiny.example/", "menu\nmine"), (101, None, "menu"), (102, "no url", "menu"),
             (103, "http://other.example/x", None), (104, "http://other.example/y", ""), (5, *rows[5][1:])]
    pages = spark.createDataFrame(rows, "page_id long, url string, text string").withColumn("host", F.lit("clash"))
    found = Counter((r["page_id"], r["text"], r["n_dropped"]) for r in drop_site_boilerplate(pages, 0.3).collect())
    sites = {"big": [r for r in rows if r[1] and "Big" in r[1]], "other": [r for r in rows if r[1] and "other" in r[1]]}
    expected = Counter()
    for page_id, url, text in rows:
        lines = [line.strip() for line in (text or "").split("\n") if line.strip()]
        site = next((pages for name, pages in sites.items() if url and f"//{name}." in url.lower()), [])
        different = {frozenset(y.strip() for y in (t or "").split("\n") if y.strip()) for _, _, t in site}
        share = {x: sum(x in page for page in different) / max(len(different), 1) for x in lines}
        kept = [x for x in lines if share[x] <= 0.3]
        expected[page_id, "\n".join(kept), len(lines) - len(kept)] += 1
    assert found == expected and any(n for _, _, n in found)
    assert drop_site_boilerplate(pages.limit(0)).count() == 0


def lines_left(spark, site: dict[int, list[str]]) -> dict[int, list[str]]:
    """Lines that stay on the pages of one site."""
    rows = [(k, f"https://site.example/{k}", "\n".join(lines)) for k, lines in site.items()]
    pages = spark.createDataFrame(rows, "page_id long, url string, text string")
    return {r["page_id"]: r["text"].split("\n") for r in drop_site_boilerplate(pages).collect()}


def test_rotating_menus_and_footers_go(spark):
    # made-up pages: ten menus and eight footers take turns, and one quotation is in two articles
    article = {k: [f"Story {k}", f"What happened on day {k}."] + ["As they say."] * (k in (3, 70)) for k in range(100)}
    site = {k: [f"menu {k % 10}", *lines, f"footer {k % 8}"] for k, lines in article.items()}
    assert lines_left(spark, site) == article


def test_small_sites_lose_their_boilerplate(spark):
    # made-up pages
    for size in (1, 2, 3, 9):
        found = lines_left(spark, {k: ["menu", f"Story {k}", "footer"] for k in range(size)})
        assert found == {k: [f"Story {k}"] if size > 1 else ["menu", "Story 0", "footer"] for k in range(size)}


def test_an_article_under_two_addresses_stays(spark):
    # made-up pages
    article = {k: [f"Story {k}", f"What happened on day {k}."] for k in range(20)} | {20: ["Story 7", "What happened on day 7."]}
    assert lines_left(spark, {k: ["menu", *lines, "footer"] for k, lines in article.items()}) == article


def test_html_becomes_lines(spark):
    page = "<html><!-- <p>x --><script>var t='</p>';</script><P class=a>One &amp; <b>two</b>\nthree</p><li>four<br>five</html>"
    text = spark.createDataFrame([(page,)], "html string").select(html_lines(F.col("html"))).first()[0]
    assert [line for line in text.split("\n") if line] == ["One & two three", "four", "five"]
