"""Allow and block rules for web pages, carried over to their aliases.

A rule names a host, with its subdomains, and a path prefix. A page may also be reached under
other addresses: it redirects, or names a canonical address. Addresses linked in this way form
connected components, and a block on one member holds for all members that have no rule of their
own; an explicit allow always wins for the page it fits. Everything is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.operators.graph import connected_components
from docmart.session import materialize

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty
    for a missing url or one without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def rules_table(spark: SparkSession, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Rules as (verdict, "host/path") pairs, e.g. ("block", "example.com/en/")."""
    rows = [(rule.partition("/")[0], "/" + rule.partition("/")[2], rule, verdict) for verdict, rule in rules]
    return spark.createDataFrame(rows, "host string, prefix string, rule string, verdict string")


def with_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Adds ``rule`` and ``ruled`` (its verdict) to rows with ``host`` and ``path``: the longest rule
    that fits, an allow before a block of equal length; both null if none does.

    Rules are looked up once for each distinct host, by its parent domains.
    """
    hosts = addresses.select("host").distinct()
    labels = F.size(F.split("host", r"\."))
    parents = hosts.select("host", F.explode(F.transform(F.sequence(F.lit(1), labels), lambda i: F.array_join(
        F.slice(F.split("host", r"\."), labels - i + 1, i), "."))).alias("parent"))
    named = rules.select(F.col("host").alias("parent"), "prefix", F.struct(
        F.length("rule").alias("length"), (F.col("verdict") == "allow").alias("allows"), "rule", "verdict").alias("r"))
    by_host = parents.join(named, "parent").groupBy("host").agg(
        F.collect_set(F.struct("prefix", "r")).alias("candidates"))
    fitting = F.array_max(F.transform(F.filter(
        "candidates", lambda c: F.startswith(F.col("path"), c.prefix)), lambda c: c.r))
    return (addresses.join(by_host, "host", "left").withColumn("best", fitting)
            .select(*addresses.columns, F.col("best.rule").alias("rule"), F.col("best.verdict").alias("ruled")))


def query_of(url: Column) -> Column:
    """The query string of an address with its question mark; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1), F.lit(""))


def _in_folder(path: Column, target: Column) -> Column:
    """The path of a relative ``target`` on the page at ``path``, with ``.`` and ``..`` resolved; null for
    targets of other kinds, such as ``mailto:``, or without a path."""
    plain = F.regexp_extract(target, r"(?s)^[^?#]*", 0)
    folder = F.when(path.contains("/"), F.regexp_extract(path, r"(?s)^.*/", 0)).otherwise(F.lit("/"))
    steps = F.split(F.regexp_replace(F.concat(folder, plain), r"/(\.\.?)$", "/$1/"), "/")
    walked = F.aggregate(steps, F.array().cast("array<string>"), lambda done, step: F.when(
        step == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1)))).when(
        step == ".", done).otherwise(F.concat(done, F.array(step))))
    return F.when((plain != "") & ~plain.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), F.array_join(walked, "/"))


def alias_links(pages: DataFrame) -> DataFrame:
    """Links (src, dst) from each page's address (host, path and query) to the one it redirects to or names
    as canonical. A target without a host is one of the page's own host, and of its folder if relative."""
    targets = F.array(F.regexp_extract("html", _LINK, 1), F.regexp_extract("html", _REFRESH, 1))
    found = pages.where("host != ''").select("host", "path", "query", F.explode(targets).alias("url")).where("url != ''")
    other = F.when(F.startswith("url", F.lit("//")), F.concat(F.lit("http:"), "url")).otherwise(F.col("url"))
    target = F.when(host_of(other) != "", F.concat(host_of(other), path_of(other))).when(
        F.startswith("url", F.lit("/")), F.concat("host", F.regexp_extract("url", r"(?s)^[^?#]*", 0))).when(
        F.startswith("url", F.lit("?")), F.concat("host", "path")).otherwise(
        F.concat("host", _in_folder(F.col("path"), F.col("url"))))
    links = found.select(F.concat("host", "path", "query").alias("src"), F.concat(target, query_of(F.col("url"))).alias("dst"))
    return links.where("dst is not null and src != dst").distinct()


def blocked_aliases(links: DataFrame, rules: DataFrame) -> DataFrame:
    """The addresses whose component of linked addresses holds one that a rule blocks."""
    components = materialize(connected_components(links))
    # Rules judge host and path alone.
    place = F.substring_index("node", "?", 1)
    parts = components.select("component", F.substring_index(place, "/", 1).alias("host"),
                              F.regexp_extract(place, r"(?s)/.*", 0).alias("path"))
    bad = with_rules(parts, rules).where("ruled = 'block'").select("component").distinct()
    return components.join(bad, "component", "left_semi").select(F.col("node").alias("address"))


def judge(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, verdict) of each page. A page without a rule of its own is blocked
    if an alias is, and allowed otherwise; so is a page without an address."""
    located = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                           query_of(F.col("url")).alias("query"), "html")
    blocked = blocked_aliases(materialize(alias_links(located)), rules).withColumn("blocked", F.lit(True))
    ruled = with_rules(located.drop("html"), rules).withColumn("address", F.concat("host", "path", "query"))
    return ruled.join(blocked, "address", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict"))
