"""Tests for URL parsing, rule precedence and block propagation across aliases. All hosts and pages are synthetic."""

from urllib.parse import urljoin

from pyspark.sql import functions as F

from ledgerloft.llm.url_filter import RULES_SCHEMA, apply_url_rules
from ledgerloft.llm.urls import (
    extract_alias_targets,
    extract_host,
    extract_path,
    resolve_url,
)
from tests.llm.corpus import with_clashing_columns
from tests.support import create_df, values

PAGES_SCHEMA = "url string, html string"
SITE_RULES = [
    ("block", "bad.test", "/"),
    ("allow", "bad.test", "/fine"),
    ("block", "tie.test", "/"),
    ("allow", "tie.test", "/"),
    ("block", "ANY.test", None),
    ("block", None, "/"),
    ("maybe", "test", "/"),
]


def canonical_link_html(target):
    return f'<head><link rel="canonical" href="{target}"></head>'


def test_extracts_host_and_path(spark):
    expected = {
        "HTTP://WWW.Éx.Test:80/A/b?q=/c#d": ("www.Éx.test:80", "/A/b"),
        "x://h?next=y://z/": ("h", ""),
        "://#top": ("", ""),
        "a://b/c\nd\n": ("b", "/c\nd\n"),
        "no.scheme/path": ("", ""),
        None: ("", ""),
    }
    urls_df = create_df(spark, "url string", [(url,) for url in expected])
    assert urls_df.select(
        extract_host(urls_df.url), extract_path(urls_df.url)
    ).collect() == list(expected.values())


def test_resolve_url_matches_urljoin(spark):
    base_url = "https://site.test/a/b/page?x=1"
    references = [
        "http://o.test/p",
        "//o.test/p",
        "/p?q=../r",
        "p",
        "./p",
        "../p",
        "../../../p",
        "..",
        "?y",
    ]
    references_df = create_df(
        spark, "reference string", [(reference,) for reference in references]
    )
    resolved_df = references_df.select(
        resolve_url(references_df.reference, F.lit(base_url)).alias("url")
    )
    assert values(resolved_df, "url") == [
        urljoin(base_url, reference) for reference in references
    ]


def test_extracts_canonical_and_meta_refresh_targets_outside_comments_and_scripts(
    spark,
):
    html = (
        f"<!-- {canonical_link_html('/comment')} --><script>'{canonical_link_html('/script')}'</script>"
        "<LINK HREF='/one?a=1&amp;b=2' REL=canonical><link rel=stylesheet href=/style>"
        '<meta content="0; URL=/two" http-equiv="Refresh"><meta name="x" content="0; url=/no">'
    )
    assert spark.range(1).select(extract_alias_targets(F.lit(html))).first()[0] == [
        "/one?a=1&b=2",
        "/two",
    ]


def test_longest_matching_rule_takes_precedence_and_ties_resolve_to_allow(spark):
    expected = {
        "http://a.b.BAD.test/x": ("bad.test/", "block"),
        "http://bad.test/finest": ("bad.test/fine", "allow"),
        "http://bad.test/Fine": ("bad.test/", "block"),
        "http://notbad.test/x": (None, "allow"),
        "http://bad.test": (None, "allow"),
        "http://tie.test/": ("tie.test/", "allow"),
        "http://any.test": ("any.test", "block"),
        f"http://{'a.' * 20_000}bad.test/": ("bad.test/", "block"),
        "bad.test/": (None, "allow"),
        None: (None, "allow"),
    }
    pages_df = with_clashing_columns(
        create_df(spark, PAGES_SCHEMA, [(url, None) for url in expected] * 2)
    )
    rows = apply_url_rules(
        pages_df, create_df(spark, RULES_SCHEMA, SITE_RULES * 2)
    ).collect()
    assert len(rows) == 2 * len(expected) and {row.score for row in rows} == {"extra"}
    assert {row.url: (row.rule, row.verdict) for row in rows} == expected


def test_handles_skewed_host_with_many_pages_and_rules(spark, as_if_large):
    pages_df = spark.range(60_000).selectExpr(
        "id", "format_string('http://big.test/%d/', id) url", "'' html"
    )
    rules_df = spark.range(0, 120_000, 2)
    rules_df = rules_df.selectExpr(
        "'block' verdict", "'big.test' host", "format_string('/%d/', id) path"
    )
    verdict_counts_df = (
        apply_url_rules(pages_df, rules_df).groupBy(F.col("id") % 2, "verdict").count()
    )
    assert sorted(verdict_counts_df.collect()) == [
        (0, "block", 30_000),
        (1, "allow", 30_000),
    ]


def test_blocks_propagate_through_alias_chains_except_to_explicitly_allowed_pages(
    spark, as_if_large
):
    pages = {
        "https://mirror.test/1#top": (canonical_link_html("//short.test/x"), "block"),
        "http://MIRROR.test/1": (None, "block"),
        "http://mirror.test/2": (canonical_link_html("1"), "block"),
        "http://mirror.test/2?page=2": ("", "allow"),
        "http://bad.test/fine": (canonical_link_html("http://mirror.test/2"), "allow"),
        "http://behind.test/": (canonical_link_html("http://bad.test/fine"), "block"),
        "http://loop.test/a": (canonical_link_html("b"), "allow"),
        "http://loop.test/b": (canonical_link_html("a"), "allow"),
        **{
            f"http://copy.test/{n}": (
                canonical_link_html("http://short.test/x"),
                "block",
            )
            for n in range(500)
        },
    }
    redirects = [("http://short.test/x", "http://bad.test/uncrawled")]
    redirects += [(None, "http://bad.test/"), ("x", None)]
    rows = apply_url_rules(
        create_df(
            spark, PAGES_SCHEMA, [(url, html) for url, (html, _) in pages.items()]
        ),
        create_df(spark, RULES_SCHEMA, SITE_RULES),
        create_df(spark, "url string, target string", redirects),
    ).collect()
    assert {row.url: row.verdict for row in rows} == {
        url: verdict for url, (_, verdict) in pages.items()
    }
    reasons = {(row.verdict, row.blocked_alias) for row in rows}
    assert reasons == {("allow", None), ("block", "http://bad.test/uncrawled")}


def test_empty_input_returns_no_rows(spark):
    assert (
        apply_url_rules(
            create_df(spark, PAGES_SCHEMA, []), create_df(spark, RULES_SCHEMA, [])
        ).collect()
        == []
    )
