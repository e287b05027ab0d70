"""Allowing and blocking pages by URL, also under their aliases.

Redirects and canonical links say that two addresses name the same page. The
connected components of those links are groups of aliases. A page that no rule
names is blocked if one of its aliases is.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.components import connected_components
from tallyspark.llm.stage import staged

# Verdict, host and path. A rule holds for the host and its subdomains.
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# Tags that name another address of the page, each with the attribute that holds it. Quotes, if any, enclose a value with spaces.
_TAGS = [(r"""(?is)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>""", r"""(?is)\bhref\s*=\s*(?:"([^"]*)|'([^']*)|([^"'\s>]+))"""),
         (r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>""", r"""(?is)\burl\s*=\s*(?:"([^"]*)|'([^']*)|([^"'\s>]+))""")]
# The character references that stand in addresses.
_REFERENCES = [("&quot;", '"'), ("&#39;", "'"), ("&#x27;", "'"), ("&#x2F;", "/"), ("&#47;", "/"), ("&#38;", "&"), ("&amp;", "&")]


def host(url: Column) -> Column:
    """The part after the first ``://``, A-Z lower-cased; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    """What follows the host up to a query or fragment; empty if there is no host."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def alias_links(pages: DataFrame) -> DataFrame:
    """``a, b``: each page's address and every one that a canonical link or refresh redirect in it names.

    Targets are resolved against the page's address as browsers do.
    """
    tags = pages.select("url", F.explode(F.concat(*[_values(pattern, value) for pattern, value in _TAGS])).alias("to"))
    return tags.select(_page(F.col("url")).alias("a"), _page(resolved(F.col("url"), F.col("to"))).alias("b")).where("a != b")


def _values(tag: str, value: str) -> Column:
    """The address in each tag of the html that fits."""
    def address(text: Column) -> Column:
        text = F.trim(F.concat(*[F.regexp_extract(text, value, group) for group in (1, 2, 3)]))
        for reference, character in _REFERENCES:
            text = F.replace(text, F.lit(reference), F.lit(character))
        return text

    found = F.transform(F.regexp_extract_all("html", F.lit(tag), F.lit(0)), address)
    return F.coalesce(F.filter(found, lambda t: t != ""), F.array().cast("array<string>"))


def resolved(base: Column, to: Column) -> Column:
    """The full address of a link on the page ``base``. Null if that page has no host, or if the link names no page."""
    scheme, site = F.regexp_extract(base, r"(?s)^(.*?:)//", 1), F.regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0)
    here = path(base)
    folder = F.coalesce(F.nullif(F.regexp_extract(here, r"(?s)^.*/", 0), F.lit("")), F.lit("/"))
    target, query = F.regexp_extract(to, r"(?s)^[^?#]*", 0), F.regexp_extract(to, r"(?s)^[^?#]*(.*)$", 1)
    place = F.when(target == "", F.when(here == "", "/").otherwise(here)).when(target.startswith("/"), target).otherwise(F.concat(folder, target))
    return (F.when(to.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), to).when(to.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), None)
            .when(site == "", None).when(to.startswith("//"), F.concat(scheme, to))
            .otherwise(F.concat(site, _without_dots(place), query)))


def _without_dots(place: Column) -> Column:
    """A path with its ``.`` and ``..`` steps taken."""
    steps = F.split(place, "/")
    steps = F.when(F.element_at(steps, -1).isin(".", ".."), F.concat(steps, F.array(F.lit("")))).otherwise(steps)
    inner = F.filter(F.slice(steps, 2, F.size(steps)), lambda s: s != ".")
    taken = F.aggregate(inner, F.array().cast("array<string>"), lambda done, s: F.when(s == "..", F.slice(
        done, 1, F.greatest(F.size(done) - 1, F.lit(0)))).otherwise(F.concat(done, F.array(s))))
    return F.concat(F.lit("/"), F.array_join(taken, "/"))


def _page(url: Column) -> Column:
    """The address by which pages are compared.

    Scheme and host are in lower case, a page without a path is that at ``/``, and the fragment, which servers never see, is left out.
    """
    url = F.substring_index(url, "#", 1)
    site, rest = F.regexp_extract(url, r"(?s)^.*?://[^/?]*", 0), F.regexp_extract(url, r"(?s)^.*?://[^/?]*(.*)$", 1)
    return F.when(site == "", url).otherwise(F.concat(
        F.translate(site, string.ascii_uppercase, string.ascii_lowercase), F.when(rest.startswith("/"), "").otherwise("/"), rest))


def matched(urls: DataFrame, key: str, rules: list[tuple[str, str, str]]) -> DataFrame:
    """``key, rule, verdict`` of the longest rule for each URL that has one.

    Rules are joined on each suffix of the host, so their number doesn't matter.
    """
    known = urls.sparkSession.createDataFrame(rules, "verdict string, rule_host string, rule_path string")
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fits = urls.select(key, "path", F.explode(suffixes).alias("rule_host")).join(known, "rule_host").where(
        F.col("path").startswith(F.col("rule_path")))
    rule = F.concat("rule_host", "rule_path")
    best = F.max(F.struct(F.length(rule).alias("n"), rule.alias("rule"), "verdict")).alias("best")
    return fits.groupBy(key).agg(best).select(key, "best.rule", "best.verdict")


def judge(pages: DataFrame, rules: list[tuple[str, str, str]] | None = None, redirects: DataFrame | None = None) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict``.

    The longest rule that fits the page decides; an explicit allow therefore
    stands whatever the aliases are. Without a rule the page is blocked if an
    alias is blocked by one, and allowed otherwise. Aliases come from the pages'
    html and from ``redirects`` (``a, b``), if given. A null URL or one without
    a host has no rule and no alias. Repeated rows are each judged, an empty
    table gives an empty result, and other columns are ignored.
    """
    rules = RULES if rules is None else rules
    rows = staged(pages.select(F.monotonically_increasing_id().alias("row"), "page_id", _page(F.col("url")).alias("address"),
                               host(F.col("url")).alias("host"), path(F.col("url")).alias("path")), "url-pages")
    links = alias_links(pages.select("url", "html"))
    if redirects is not None:
        links = links.union(redirects.select(_page(F.col("a")), _page(F.col("b"))))
    groups = staged(connected_components(links), "url-aliases")
    named = groups.select("node", host(F.col("node")).alias("host"), path(F.col("node")).alias("path"))
    blocked = matched(named, "node", rules).where("verdict = 'block'").join(groups, "node").select("component").distinct()
    blocked = groups.join(blocked, "component").select(F.col("node").alias("address"), F.lit("block").alias("by_alias"))
    return rows.join(matched(rows, "row", rules), "row", "left").join(blocked, "address", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "by_alias", F.lit("allow")).alias("verdict"))
