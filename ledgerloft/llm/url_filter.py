"""Apply URL allow and block rules to pages, and propagate blocks to URL aliases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloft.functions.text import lower_ascii
from ledgerloft.llm.components import connected_components
from ledgerloft.llm.urls import (
    normalize_url,
    extract_alias_targets,
    domain_suffixes,
    extract_host,
    extract_path,
    resolve_url,
)
from ledgerloft.sources.folders import materialize

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "verdict string, host string, path string"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `blocked_alias` to pages with `url` and `html`.

    A rule (see `RULES_SCHEMA`) matches URLs on its host or any subdomain whose path starts with the
    rule's path. The longest matching rule takes precedence, with ties resolved to allow. A null path
    matches every path. Rules with no host or an unknown verdict are ignored.

    URLs are aliases if they differ only in scheme, fragment or host case, or if they are connected
    in any direction by a chain of canonical links, refresh tags and `redirects` (`url`, `target`).
    A page with no matching rule is blocked if a rule blocks any of its aliases, crawled or not, and
    `blocked_alias` is the lexicographically smallest such alias. An explicitly allowed page is always
    allowed, but that verdict does not propagate to its aliases.

    A null URL, or one without `://`, has an empty host and path, has no aliases, and is allowed.
    Null HTML declares no aliases. Duplicate rows are preserved.
    """
    links = materialize(alias_links(pages, redirects))
    urls = pages.select("url").union(links.select(F.explode(F.array("url", "target"))))
    rule_matches = materialize(_match_rules(urls, rules))
    edges = links.select(
        normalize_url(links["url"]).alias("a"),
        normalize_url(links["target"]).alias("b"),
    )
    components = connected_components(edges)
    blocked = _join_components(
        rule_matches.filter(F.col("verdict") == BLOCK), components
    )
    blocked = materialize(blocked.groupBy("component").agg(F.min("url").alias("alias")))
    alias_matches = _join_components(pages.select("url").distinct(), components).join(
        blocked, "component"
    )
    matches = rule_matches.join(alias_matches, "url", "full").withColumnRenamed(
        "url", "judged"
    )

    new_columns = {
        "host": extract_host(pages["url"]),
        "path": extract_path(pages["url"]),
        "rule": F.col("found.rule"),
        "verdict": F.coalesce(
            "found.verdict", F.nvl2(F.col("found.alias"), F.lit(BLOCK), F.lit(ALLOW))
        ),
        "blocked_alias": F.when(F.col("found.rule").isNull(), F.col("found.alias")),
    }
    return (
        pages.drop(*new_columns)
        .alias("page")
        .join(
            matches.alias("found"), F.col("page.url") == F.col("found.judged"), "left"
        )
        .select("page.*", *(column.alias(name) for name, column in new_columns.items()))
    )


def alias_links(pages: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """Return the `url` and absolute `target` of every canonical link, refresh tag and redirect."""
    links = pages.select(
        "url", F.explode(extract_alias_targets(F.col("html"))).alias("target")
    )
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    return links.withColumn("target", resolve_url(F.col("target"), F.col("url")))


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence `rule` and its `verdict` for each `url` that matches a rule.

    Each URL produces one path prefix per distinct rule length for its domain. Using that prefix as
    a join key avoids a Cartesian product between a large host's pages and its rules.
    """
    rules = rules.filter(F.col("verdict").isin(ALLOW, BLOCK)).select(
        "verdict",
        lower_ascii(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("start"),
    )
    rules = materialize(rules.distinct())
    prefix_lengths = rules.select(
        "domain", F.length("start").alias("length")
    ).distinct()
    url = F.col("url")
    rule = F.concat("domain", "start")
    matches = (
        urls.select(url, extract_path(url).alias("path"))
        .withColumn("domain", F.explode(domain_suffixes(extract_host(url))))
        .join(prefix_lengths, "domain")
        .filter(F.col("length") <= F.length("path"))
        .select(url, "domain", F.left("path", "length").alias("start"))
        .join(rules, ["domain", "start"])
    )
    precedence = F.struct(
        F.length(rule), F.col("verdict") == ALLOW, rule.alias("rule"), "verdict"
    )
    return (
        matches.groupBy(url)
        .agg(F.max(precedence).alias("best"))
        .select(url, "best.rule", "best.verdict")
    )


def _join_components(urls: DataFrame, components: DataFrame) -> DataFrame:
    """Return each `url` with its connected `component` in the alias graph, or null if it has no host."""
    nodes = urls.select("url", normalize_url(F.col("url")).alias("node")).join(
        components, "node", "left"
    )
    return nodes.select("url", F.coalesce("component", "node").alias("component"))
