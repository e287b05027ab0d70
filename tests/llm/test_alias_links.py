"""Links between pages are resolved as a browser does. The pages are made up for the tests."""

from urllib.parse import urldefrag, urljoin

import pytest
from pyspark.sql import functions as F

from tallyspark.llm.urls import alias_links, judge, resolved

PAGES = "page_id long, url string, html string"


def test_resolved_like_the_standard_library(spark):
    bases = ["http://a.test", "http://a.test/", "http://a.test/x/y.html?q=1", "https://a.test/x/y/"]
    links = ["next.html", "?p=2", "../x", "../../../x", "./", "..", "/r/./s/../t", "//b.net/z", "http://c.test/d?e", "x/../../y?z=/../a"]
    rows = spark.createDataFrame([(b, t) for b in bases for t in links], "base string, link string")
    for r in rows.withColumn("got", resolved(F.col("base"), F.col("link"))).collect():
        base = r.base if r.base.count("/") > 2 else r.base + "/"
        assert r.got == urldefrag(urljoin(base, r.link)).url, r


def test_all_tags_references_and_host_case(spark):
    html = ('<link rel=canonical href="http://B.test/?a=1&amp;b=2"><link rel="canonical" href=\'next.html#top\'>'
            '<meta http-equiv="refresh" content="0; URL=//C.test"><link rel="icon" href="no"><link rel="canonical" href="mailto:x@y.test">')
    rows = [(1, "http://A.test/d/e", html), (2, None, html), (3, "no host", html), (4, "http://a.test/", None)]
    got = {tuple(r) for r in alias_links(spark.createDataFrame(rows, PAGES)).where("a LIKE 'http%'").collect()}
    assert got == {("http://a.test/d/e", t) for t in ("http://b.test/?a=1&b=2", "http://a.test/d/next.html", "http://c.test/")}


@pytest.mark.parametrize("rows", [[], [(None, None, None), (1, "http://q.test/" + "x" * 100_000, "<link" * 20_000)]])
def test_empty_and_long_pages(spark, rows):
    got = judge(spark.createDataFrame(rows, PAGES)).collect()
    assert len(got) == len(rows) and all(r.verdict == "allow" for r in got)


def test_a_block_reaches_relative_aliases(spark):
    rows = [(1, "http://www.example.com/de/a/b", '<link rel="canonical" href="../../en">'), (2, "http://WWW.example.com/en", ""), (3, "http://www.example.com/fr", "")]
    assert {r.page_id: r.verdict for r in judge(spark.createDataFrame(rows, PAGES)).collect()} == {1: "block", 2: "block", 3: "allow"}
