"""URL rules whose block decisions follow redirects and canonical links.

Addresses that differ only in the case of scheme and host, the scheme's own
port, an empty path or the fragment are one node; all other equalities must be
stated by a link.  Redirects (``meta`` refresh) and canonical links join nodes;
every connected component is one page under several names.  A name without a rule of its own takes the component's
decision: allowed if any name is allowed by a rule, else blocked if any is
blocked by a rule, else allowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivalry.llm.common import read_table
from rivalry.llm.components import connected_components
from rivalry.session import materialize

#: (verdict, host, path): a rule fits its host and all subdomains, below its path.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CANONICAL = (
    r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)""",
    r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)""",
)


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """``(rule, verdict)`` of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        rule = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, rule).otherwise(found)
    return found


def _query(url: Column) -> Column:
    return F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)


def address(url: Column) -> Column:
    """One spelling for the addresses that always name the same page; null without a host."""
    scheme = F.translate(F.regexp_extract(url, r"(?s)^(.*?)://", 1), _UPPER, _LOWER)
    site = F.regexp_replace(F.concat(scheme, F.lit("://"), host_of(url)), r"(?s)^(http://.*):80$|^(https://.*):443$", "$1$2")
    path = F.when(path_of(url) == "", "/").otherwise(path_of(url))
    return F.when(host_of(url) != "", F.concat(site, path, _query(url)))


def without_dots(path: Column) -> Column:
    """A path with its ``.`` and ``..`` segments resolved."""
    def step(done: Column, part: Column) -> Column:
        up = F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))
        return F.when(part == "..", up).when(part == ".", done).otherwise(F.concat(done, F.array(part)))

    # The first part, before the leading slash, is empty and stays.
    parts = F.split(F.regexp_replace(path, r"(?<=/)(\.\.?)$", "$1/"), "/", -1)
    resolved = F.aggregate(F.slice(parts, 2, F.size(parts)), F.slice(parts, 1, 1), step)
    return F.when(F.instr(path, "/.") > 0, F.array_join(resolved, "/")).otherwise(path)


def unescape(text: Column) -> Column:
    """Decodes the character references that occur in links."""
    codes = {"<": "lt|#0*60|#x0*3c", ">": "gt|#0*62|#x0*3e", '"': "quot|#0*34|#x0*22", "'": "apos|#0*39|#x0*27",
             "/": "sol|#0*47|#x0*2f", ":": "colon|#0*58|#x0*3a", "=": "equals|#0*61|#x0*3d", "?": "quest|#0*63|#x0*3f"}
    for char, names in codes.items():
        text = F.regexp_replace(text, f"(?i)&(?:{names});", char)
    return F.regexp_replace(text, "(?i)&(?:amp|#0*38|#x0*26);", "&")  # last, so that nothing is decoded twice


def link_target(url: Column, link: Column) -> Column:
    """The absolute URL of a link on the page ``url``; null where there is none."""
    link = unescape(link)
    scheme = F.regexp_extract(url, r"(?s)^(.*?)://", 1)
    site = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract(path_of(url), r"(?s)^(.*/)", 1)
    target = (
        F.when((link == "") | link.startswith("#"), None)
        .when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:") | (host_of(url) == ""), None)
        .when(link.startswith("//"), F.concat(scheme, F.lit(":"), link))
        .when(link.startswith("/"), F.concat(site, link))
        .when(link.startswith("?"), F.concat(site, path_of(url), link))
        .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), link))
    )
    return F.concat(F.regexp_extract(target, r"(?s)^(.*?://[^/?#]*)", 1), without_dots(path_of(target)), _query(target))


def page_links(pages: DataFrame) -> DataFrame:
    """``(url, target)`` for every canonical link and refresh redirect in the pages' HTML."""
    html = F.coalesce("html", F.lit(""))
    links = F.array(*[F.regexp_extract(html, pattern, 1) for pattern in _CANONICAL])
    found = pages.where(html.rlike(r"(?i)canonical|refresh")).select("url", F.explode(links).alias("link"))
    return found.select("url", link_target(F.col("url"), F.col("link")).alias("target")).where("target IS NOT NULL")


def judge_urls(urls: DataFrame, links: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Adds ``host, path, rule, verdict`` to every row of ``urls`` (column ``url``).

    ``links`` holds redirects and canonical links as ``(url, target)``; targets
    count as names of their page even if ``urls`` lacks them.  A null URL, or
    one without ``://``, has an empty host and path, fits no rule and has no
    aliases: it is allowed.  Repeated URLs are judged alike.  The added columns
    replace columns of the same name.
    """
    url = F.col("url")
    node = F.when(address(url).isNotNull(), F.xxhash64(address(url)))
    added = ("host", "path", "rule", "verdict")
    # The input's columns travel in one struct, so none can clash with the names used here.
    judged = urls.select(
        F.struct(*[c for c in urls.columns if c not in added]).alias("row"), node.alias("name"),
        host_of(url).alias("host"), path_of(url).alias("path"), matching_rule(host_of(url), path_of(url), rules).alias("fit"),
    )
    ends = materialize(links.select("url", "target").where(address(url).isNotNull() & address(F.col("target")).isNotNull()).distinct())
    targets = ends.select(F.explode(F.array("url", "target")).alias("url"))
    classes = connected_components(ends.select(node.alias("u"), F.xxhash64(address(F.col("target"))).alias("v")))
    named = judged.select("name", "fit.verdict").union(
        targets.select(node, matching_rule(host_of(url), path_of(url), rules)["verdict"])
    ).where("name IS NOT NULL AND verdict IS NOT NULL").distinct()
    # "allow" sorts before "block", so the least verdict of a component gives allow precedence.
    by_node = named.groupBy("name").agg(F.min("verdict").alias("verdict"))
    decided = (
        by_node.join(classes, F.col("name") == F.col("node"), "left")
        .groupBy(F.coalesce("component", "name").alias("component")).agg(F.min("verdict").alias("inherited"))
    )
    aliases = (
        decided.where("inherited = 'block'").join(classes, "component", "left")
        .select(F.coalesce("node", "component").alias("name"), "inherited")
    )
    verdict = F.coalesce("fit.verdict", "inherited", F.lit("allow"))
    return judged.join(aliases, "name", "left").select("row.*", "host", "path", F.col("fit.rule").alias("rule"), verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every crawled page by the URL rules and by the names it is linked to."""
    pages = read_table(spark, tables_dir, "pages")
    return judge_urls(pages.select("page_id", "url"), page_links(pages))
