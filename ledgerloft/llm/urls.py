"""Column expressions for parsing URLs and extracting the aliases declared in a page's HTML."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloft.functions.text import lower_ascii

URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
# Also match comments and scripts, so that tags inside them are skipped.
TAGS = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|<(?:link|meta)\b[^<>]*>"
CANONICAL_TARGET = r"""(?i)^<link(?=[^>]*\srel\s*=\s*["']?canonical\b)[^>]*\shref\s*=\s*["']?\s*([^\s"'>]+)"""
REFRESH_TARGET = r"""(?i)^<meta(?=[^>]*\shttp-equiv\s*=\s*["']?refresh\b)[^>]*?[;,]\s*url\s*=\s*["']?([^\s"'>]+)"""


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host (from the first `://` to `/`, `?` or `#`), or an empty string."""
    return lower_ascii(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Return the path (from the end of the host to `?` or `#`), or an empty string."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Normalize a URL to host, path and query, dropping scheme and fragment. Null if it has no host."""
    path = F.coalesce(F.nullif(extract_path(url), F.lit("")), F.lit("/"))
    return F.concat(
        F.nullif(extract_host(url), F.lit("")), path, _extract_url_part(url, 3)
    )


def domain_suffixes(host: Column) -> Column:
    """Return the host and all its parent domains, e.g. `a.b.c`, `b.c` and `c`."""
    return F.regexp_extract_all(host, F.lit(r"(?s)(?:^|(?<=\.))(?=(.{1,253})\z)"), 1)


def extract_alias_targets(html: Column) -> Column:
    """Return the unresolved targets of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        target = F.concat(
            F.regexp_extract(tag, CANONICAL_TARGET, 1),
            F.regexp_extract(tag, REFRESH_TARGET, 1),
        )
        return F.replace(target, F.lit("&amp;"), F.lit("&"))

    return F.array_remove(
        F.transform(F.regexp_extract_all(html, F.lit(TAGS), 0), extract_target), ""
    )


def resolve_url(reference: Column, base: Column) -> Column:
    """Resolve a URL reference against the `base` URL."""
    origin = F.regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0)
    path, suffix = (
        F.regexp_extract(reference, r"(?s)^([^?#]*)(.*)", group) for group in (1, 2)
    )
    base_dir = F.concat(
        F.regexp_extract(extract_path(base), r"(?s)^(.*)/", 1), F.lit("/")
    )
    absolute_path = F.when(path.startswith("/"), path).otherwise(
        F.concat(base_dir, path)
    )
    return (
        F.when(reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(
            reference.startswith("//"),
            F.concat(F.substring_index(base, "//", 1), reference),
        )
        .when(
            reference.startswith("?"), F.concat(origin, extract_path(base), reference)
        )
        .when(path == "", base)
        .otherwise(F.concat(origin, _remove_dot_segments(absolute_path), suffix))
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, URL_PARTS, group), F.lit(""))


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == "/..", F.regexp_replace(acc, r"/[^/]*\z", ""))
            .when(segment == "/.", acc)
            .otherwise(F.concat(acc, segment))
        )

    segments = F.regexp_extract_all(
        F.regexp_replace(path, r"/\.\.?\z", "$0/"), F.lit("/[^/]*"), 0
    )
    return F.aggregate(segments, F.lit(""), apply_segment)
