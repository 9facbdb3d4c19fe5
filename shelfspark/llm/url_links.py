"""Taking URLs apart, and finding those that a page declares itself equal to. All in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    btrim,
    coalesce,
    concat,
    get,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    trim,
    when,
)

from shelfspark.functions.evaluation import with_bound_value
from shelfspark.llm.frames import ascii_lower

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)([^#]*)"
_USER_PORT_OR_DOT = r"(?s)^.*@|\.?(?::(?:80|443|))?\z"

# A link, meta or base tag as the group. Comments, scripts, styles and the body match without it.
_HEAD_TAG = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|style\b.*?(?:</style|\z)|body\b.*+"
    r"""|((?:link|meta|base)\s(?:[^>"']++|"[^"]*+"|'[^']*+')*+))"""
)
_ATTRIBUTE = r"""[^\s"'=/]++\s*+=\s*+(?:"[^"]*+"|'[^']*+'|\S*+)"""
_REFRESH_TARGET = r"""(?i)^\s*[0-9.]+[\s;,]+(?:url\s*=\s*)?["']?([^"']*)"""


def extract_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z in lower case; else ''."""
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """From the end of the host up to ``?`` or ``#``; '' for null or without ``://``."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Host, path and query in one spelling for all URLs that fetch the same; null without a host.

    Scheme, user, default port, a dot after the host and the fragment go. An empty path is ``/``.
    """
    host = nullif(regexp_replace(extract_host(url), _USER_PORT_OR_DOT, ""), lit(""))
    return concat(
        host,
        with_bound_value(extract_path(url), _remove_dot_segments),
        _extract_url_part(url, 3),
    )


def resolve_url(base: Column, link: Column) -> Column:
    """The URL that ``link`` stands for on the page at ``base``. Dot segments stay."""

    def after(pattern: str, between: str = "") -> Column:
        start = nullif(regexp_extract(base, f"^[^/?#]*:{pattern}", 0), lit(""))
        return concat(start, lit(between), link)

    return (
        when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), concat(lit("https:"), link))
        .when(link.startswith("/"), after("//[^/?#]*"))
        .when(link.startswith("?"), after("//[^?#]*"))
        .when(link.startswith("#"), after("//[^#]*"))
        .otherwise(after("//[^/?#]*+(?:[^?#]*(?=/))?", "/"))
    )


def extract_declared_aliases(url: Column, html: Column) -> Column:
    """The URLs in the canonical links and refresh redirects of a page's head; null for a null page.

    They are resolved against the page's ``base`` tag, or else against ``url``.
    """

    def target(tag: Column) -> Column:
        canonical = tag.ilike("link%") & _extract_attribute(tag, "rel").rlike(
            r"(?i)(?<!\S)canonical(?!\S)"
        )
        refresh = tag.ilike("meta%") & _extract_attribute(tag, "http-equiv").ilike(
            "refresh"
        )
        redirect = trim(
            regexp_extract(_extract_attribute(tag, "content"), _REFRESH_TARGET, 1)
        )
        return when(canonical, _extract_attribute(tag, "href")).when(refresh, redirect)

    def aliases(tags: Column) -> Column:
        stated = _extract_attribute(
            get(F.filter(tags, lambda tag: tag.ilike("base%")), 0), "href"
        )
        base = coalesce(
            with_bound_value(stated, lambda href: resolve_url(url, href)), url
        )
        links = F.filter(transform(tags, target), lambda link: link != "")
        return with_bound_value(
            base, lambda start: transform(links, lambda link: resolve_url(start, link))
        )

    tags = regexp_extract_all(html, lit(_HEAD_TAG))
    return with_bound_value(
        F.filter(tags, lambda tag: tag.rlike("(?i)^base|canonical|refresh")), aliases
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _HOST_PATH_QUERY, group), lit(""))


def _remove_dot_segments(path: Column) -> Column:
    def step(done: Column, segment: Column) -> Column:
        parent = regexp_replace(done, r"/[^/]*+\z", "")
        longer = concat(done, lit("/"), segment)
        return (
            when(segment == "..", parent).when(segment == ".", done).otherwise(longer)
        )

    segments = split(substr(regexp_replace(path, r"/\.\.?\z", "$0/"), lit(2)), "/")
    walked = aggregate(segments, lit(""), step)
    return when(path == "", "/").when(path.contains("/."), walked).otherwise(path)


def _extract_attribute(tag: Column, name: str) -> Column:
    """The trimmed value of a tag's first attribute of this name, with ``&amp;`` as ``&``."""
    attributes = regexp_extract_all(tag, lit(_ATTRIBUTE), 0)
    named = get(F.filter(attributes, lambda each: each.rlike(rf"(?i)^{name}\s*=")), 0)
    value = regexp_extract(named, r"""(?s)=\s*+(["']?)(.*)\1\z""", 2)
    return replace(btrim(value, lit(" \t\n\f\r")), lit("&amp;"), lit("&"))
