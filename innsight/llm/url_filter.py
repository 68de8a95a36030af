"""Allow and block rules for page addresses, carried over to the aliases of a page.

Redirects and canonical links say that two addresses serve one page.  The connected components over
these links are the pages; a page blocked under one address is blocked under all of them, unless an
address of it is explicitly allowed.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.llm.components import components

RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\??[^#]*)"
CANONICAL = r"""(?i)<link\b(?=[^>]*\brel=["']?canonical\b)[^>]*\bhref=["']?([^"'\s>]+)"""
REFRESH = r"""(?i)<meta\b(?=[^>]*\bhttp-equiv=["']?refresh\b)[^>]*\bcontent=["'][^"'>]*?url=([^"'\s>]+)"""


def host(url: Column) -> Column:
    found = F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit(""))
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def address(url: Column) -> Column:
    """Host, path and query: what names a page, without scheme and fragment.  NULL without a host."""
    named = host(url) != ""
    return F.when(named, F.concat(host(url), path(url), F.regexp_extract(url, ADDRESS, 3)))


def matching_rule(host_: Column, path_: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule for the host or a parent domain whose path starts the url's path, as a
    struct of rule and verdict; NULL if none fits."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, rest = rule.partition("/")
        fits = ((host_ == domain) | host_.endswith("." + domain)) & path_.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def without_dots(path_: Column) -> Column:
    """``path_`` with its "." and ".." steps taken."""
    steps = F.split(path_, "/")

    def take(done: Column, step: Column) -> Column:
        up = F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0)))
        return F.when(step == "..", up).when(step == ".", done).otherwise(F.array_append(done, step))

    taken = F.aggregate(F.slice(steps, 2, F.size(steps)), F.array().cast("array<string>"), take)
    end = F.when(F.element_at(steps, -1).isin(".", "..") & (F.size(taken) > 0), "/").otherwise("")
    return F.concat(F.lit("/"), F.array_join(taken, "/"), end)


def resolved(target: Column, page: Column) -> Column:
    """The absolute url of a link ``target`` found on the url ``page``."""
    origin = F.regexp_extract(page, r"^(.*?://[^/?#]*)", 1)
    folder = F.concat(F.lit("/"), F.regexp_extract(path(page), r"(?s)^/(.*/)?", 1))
    target_path, rest = F.regexp_extract(target, r"(?s)^[^?#]*", 0), F.regexp_extract(target, r"(?s)[?#].*", 0)
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when(target.startswith("/"), F.concat(origin, without_dots(target_path), rest))
        .when(target.startswith("?"), F.concat(origin, path(page), target))
        .when(target.startswith("#"), page)
        .otherwise(F.concat(origin, without_dots(F.concat(folder, target_path)), rest))
    )


def page_links(pages: DataFrame) -> DataFrame:
    """``(a, b)`` urls joined by a canonical link or a refresh redirect in the page's html."""
    targets = F.array(F.regexp_extract("html", CANONICAL, 1), F.regexp_extract("html", REFRESH, 1))
    links = pages.select(F.col("url").alias("a"), F.explode(targets).alias("b")).where("b <> ''")
    target = F.regexp_replace("b", "(?i)&amp;", "&")
    return links.select("a", resolved(target, F.col("a")).alias("b"))


def judge_urls(pages: DataFrame, links: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Verdict for every row of ``pages(page_id, url)``, given url pairs ``links(a, b)``.

    A url's own rule decides.  Without one, it is allowed if an alias is explicitly allowed, else
    blocked if an alias is blocked, else allowed.  Repeated rows are each returned; a NULL url or
    one without ``://`` has an empty host and path and is allowed.  Further columns are ignored.
    """
    def ruled(url: str) -> Column:
        return matching_rule(host(F.col(url)), path(F.col(url)), rules)

    ends = links.select(F.explode(F.array("a", "b")).alias("url"))
    explicit = ends.select(address(F.col("url")).alias("node"), ruled("url")["verdict"].alias("v"))
    found = components(links.select(address(F.col("a")).alias("a"), address(F.col("b")).alias("b")))
    # MIN over 'allow' and 'block' puts an explicit allow first.
    explicit = explicit.groupBy("node").agg(F.min("v").alias("v"))
    shared = found.join(explicit, "node").groupBy("component").agg(F.min("v").alias("alias_verdict"))
    aliases = found.join(shared, "component").select(F.col("node").alias("address"), "alias_verdict")
    judged = pages.select(
        "page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), ruled("url").alias("own"),
        address(F.col("url")).alias("address"),
    ).join(aliases, "address", "left")
    verdict = F.coalesce("own.verdict", "alias_verdict", F.lit("allow"))
    return judged.select("page_id", "host", "path", F.col("own.rule").alias("rule"), verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every crawled page by its url and the urls of its aliases."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return judge_urls(pages, page_links(pages))
