"""URL filter: block and allow rules that also hold for a page's aliases.

Pages that redirect to each other or name the same canonical address are one place. A
page's own rule decides; without one, an allowed alias outweighs a blocked one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.components import connected_components
from quire.llm.decontaminate import LOWER, UPPER
from quire.llm.staging import stage

ADDRESS = r"://([^/?#]*)([^?#]*)(\?[^#]+)?"
CANONICAL = r"(?i)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
REFRESH = r"(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"
TARGET = r"(?i)\b(?:href|url)\s*=\s*[\"']?([^\"'\s>]+)"


def host_of(url: Column) -> Column:
    """Lower-cased host (with any port) of a URL; empty where there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """Path of a URL without query and fragment; empty where there is none."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def without_dots(path: Column) -> Column:
    """``path`` with its ``.`` and ``..`` steps taken, as a browser does before it asks for a page."""

    def step(taken: Column, part: Column) -> Column:
        above = F.slice(taken, 1, F.greatest(F.size(taken) - 1, F.lit(0)))
        return F.when(part == "..", above).when(part == ".", taken).otherwise(F.concat(taken, F.array(part)))

    parts = F.split(F.regexp_replace(path, "^/", ""), "/")
    taken = F.aggregate(parts, F.array().cast("array<string>"), step)
    return F.when(path.rlike(r"/\.\.?(/|$)"), F.concat(F.lit("/"), F.array_join(taken, "/"))).otherwise(path)


def plain_address(url: Column) -> Column:
    """The address that a URL's variants conventionally redirect to.

    Scheme, ``www.``, fragment and a final slash make no difference. The query does:
    ``item?id=1`` and ``item?id=2`` are different pages.
    """
    host = F.regexp_replace(host_of(url), r"^www\.", "")
    path = F.regexp_replace(without_dots(path_of(url)), "/+$", "")
    return F.when(host != "", F.concat(F.lit("https://"), host, path, F.regexp_extract(url, ADDRESS, 3)))


def declared_targets(url: Column, html: Column) -> Column:
    """Addresses that a page names as canonical or refreshes to, relative ones resolved against its own."""
    scheme = F.concat(F.substring_index(url, "://", 1), F.lit(":"))
    site = F.concat(scheme, F.lit("//"), host_of(url))
    folder = F.concat(site, F.lit("/"), F.regexp_replace(path_of(url), "^/|[^/]*$", ""))

    def absolute(tag: str) -> Column:
        target = F.regexp_replace(F.regexp_extract(F.regexp_extract(html, tag, 0), TARGET, 1), "&amp;", "&")
        return (
            F.when((target == "") | (host_of(url) == "") & ~target.contains("://"), F.lit(None))
            .when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), target)
            .when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), F.lit(None))  # mail addresses, scripts
            .when(target.startswith("//"), F.concat(scheme, target))
            .when(target.startswith("/"), F.concat(site, target))
            .when(target.rlike("^[?#]"), F.concat(site, path_of(url), target))
            .otherwise(F.concat(folder, target))
        )

    return F.array(absolute(CANONICAL), absolute(REFRESH))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest of ``rules`` (verdict, host, path) that fits each distinct ``url``.

    A rule fits its host and all subdomains where the path starts with its own. Every
    URL looks up its host and the domains above it.
    """
    labels = F.split(F.col("host"), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    rules = rules.select("verdict", F.col("host").alias("domain"), F.col("path").alias("start"))
    return (
        urls.select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
        .select("url", "path", F.explode(domains).alias("domain"))
        .join(rules, "domain")
        .where(F.col("path").startswith(F.col("start")))
        .select("url", F.concat("domain", "start").alias("rule"), "verdict")
        .groupBy("url")
        .agg(F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("best"))
        .select("url", "best.rule", "best.verdict")
    )


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """A verdict for each of ``pages`` (``page_id``, ``url``, ``html``).

    ``rules`` are (verdict, host, path) with the verdict ``allow`` or ``block``. Aliases
    are connected by redirects and canonical links, also by way of addresses that are
    not in ``pages``. A page without a rule is allowed if any alias is, else blocked if
    any alias is, else allowed. Null URLs have an empty host and path and no alias. Pages
    that differ in their query are aliases only if a link joins them.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null without one) and ``verdict``.
    """
    url = F.col("url")
    targets = F.array_compact(F.concat(F.array(plain_address(url)), declared_targets(url, F.col("html"))))
    known = stage(pages.select("page_id", "url", targets.alias("targets")), "page-links")
    links = known.select(F.col("url").alias("a"), F.explode("targets").alias("b")).distinct()
    links = stage(links.unionAll(links.select("b", plain_address(F.col("b")))).where("a IS NOT NULL AND b IS NOT NULL"), "links")
    places = links.select(F.col("a").alias("url")).unionAll(links.select("b")).distinct()
    listed = pages.sparkSession.createDataFrame(list(rules), "verdict STRING, host STRING, path STRING")
    ruled = stage(match_rules(places, listed), "ruled-urls")
    aliases = connected_components(links)
    spread = (
        aliases.join(ruled.withColumnRenamed("url", "node"), "node")
        .groupBy("component")
        .agg(F.min("verdict").alias("spread"))  # 'allow' sorts before 'block'
    )
    inherited = aliases.join(spread, "component").select(F.col("node").alias("url"), "spread")
    return (
        known.join(ruled, "url", "left")
        .join(inherited, "url", "left")
        .select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), "rule",
                F.coalesce("verdict", "spread", F.lit("allow")).alias("verdict"))
    )
