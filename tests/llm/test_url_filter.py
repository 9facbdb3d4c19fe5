"""Tests for URL filter rules and their propagation to aliases. All URLs and pages are synthetic."""

import random
import re
from urllib.parse import urljoin

import pytest
from pyspark.sql.functions import collect_list, lit, sort_array

from shelfspark import storage
from shelfspark.llm import frames, queries
from shelfspark.llm.contraction import equivalence_classes
from shelfspark.llm.url_filter import filter_urls, create_rule_table
from shelfspark.llm.url_links import (
    normalize_url,
    extract_declared_aliases,
    resolve_url,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.llm import plain
from tests.llm.corpora import read_stored_rows


def make_pages_df(spark, rows):
    return spark.createDataFrame(
        rows, "page_id BIGINT, url STRING, html STRING"
    ).coalesce(2)


def make_canonical_link(href):
    return f'<head><link rel="canonical" href="{href}"></head>'


def find_longest_matching_rule(url, rules):
    """Return the host, path, longest matching rule and its action, using a brute-force search."""
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, relative_path = host_and_path.partition("/")
    host, path = plain.lower(host), slash + relative_path
    matching_rules = [
        (-len(domain + path_prefix), action, domain + path_prefix)
        for action, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    _, action, rule = min(matching_rules, default=(0, None, None))
    return host, path, rule, action


def build_equivalence_classes(edges):
    classes = {}
    for a, b in edges:
        merged = classes.get(a, frozenset([a])) | classes.get(b, frozenset([b]))
        classes |= dict.fromkeys(merged, merged)
    return classes


@pytest.mark.parametrize("max_broadcast_bytes", [0, 2**20])
def test_longest_matching_rule_applies_to_host_and_subdomains(
    spark, max_broadcast_bytes
):
    rules = [*queries.URL_RULES, ("block", "a.org", "/f"), ("block", "org", "/fr/")]
    rules += [("block", "é.org", "")]
    urls = [
        None,
        "",
        "example.net/en/",
        "://",
        "http:///en/",
        "x://NET/",
        "http://planet/",
    ]
    urls += [
        "http://a.Example.NET/en/1?q#f",
        "http://example.net/EN/",
        "http://myexample.net/en/",
    ]
    urls += [
        "http://example.com/de",
        "http://example.com?/de/",
        "http://example.com/de/\n#",
    ]
    urls += ["http://a.org/fr/", "http://a.org/fx", "http://É.org/", "http://é.org"]
    urls += [
        "/?to=http://x.net/",
        "http://a.com/?to=http://x.net/",
        "http://x.net/" + "p" * 10**5,
    ]
    rows = [(page_id, url, None) for page_id, url in enumerate(urls)]
    rows += [(None, urls[5], ""), *[rows[7]] * 300]
    conflicting_columns = {
        name: lit(1) for name in "host path rule verdict node row place a.b".split()
    }
    pages_df = make_pages_df(spark, rows).withColumns(conflicting_columns)
    verdicts_df = filter_urls(
        pages_df, create_rule_table(spark, rules), None, max_broadcast_bytes
    )
    expected = [
        (page_id, url, *find_longest_matching_rule(url, rules))
        for page_id, url, _ in rows
    ]
    assert_rows_equal(
        verdicts_df.select(verdicts_df.columns[:6]),
        [(*r[:5], r[5] or "allow") for r in expected],
    )


def test_block_propagates_to_aliases_unless_one_is_explicitly_allowed(spark):
    meta_refresh = '<meta http-equiv="refresh" content="0; url=//mirror.org/a">'
    blocked_alias = ("spam.net/a", "net/")
    allowed_alias = ("example.net/en/1", "example.net/en/")
    cases = [
        (
            "http://mirror.org/a",
            make_canonical_link("https://spam.net/a"),
            "block",
            *blocked_alias,
        ),
        ("http://hop.org/", meta_refresh, "block", *blocked_alias),
        ("http://short.org/x", None, "block", *blocked_alias),
        ("https://MIRROR.org:443/a#top", None, "block", *blocked_alias),
        ("http://user@spam.net.:80/a", None, "block", *blocked_alias),
        ("http://mirror.org/a?page=2", None, "allow", None, None),
        (
            "http://example.net/en/1",
            make_canonical_link("http://spam.net/b"),
            "allow",
            None,
            None,
        ),
        ("http://spam.net/b", None, "block", None, None),
        (
            "http://copy.org/1",
            make_canonical_link("http://spam.net/b"),
            "allow",
            *allowed_alias,
        ),
        (None, make_canonical_link("http://spam.net/a"), "allow", None, None),
    ]
    redirects = [
        ("http://short.org/x", "/y"),
        ("http://short.org/y", "http://hop.org"),
        (None, None),
    ]
    verdicts_df = filter_urls(
        make_pages_df(
            spark, [(page_id, *case[:2]) for page_id, case in enumerate(cases)]
        ),
        create_rule_table(spark, queries.URL_RULES),
        spark.createDataFrame(redirects, "source STRING, target STRING"),
    )
    result_df = verdicts_df.select("url", "verdict", "alias", "alias_rule")
    assert_rows_equal(result_df, [(case[0], *case[2:]) for case in cases])


def test_verdicts_on_random_graph_match_reference(spark):
    rng = random.Random(8)
    prefixes = rng.choices(["a.com/", "spam.net/", "b.org/fr/"], [30, 3, 1], k=600)
    urls = [f"http://{prefix}{i}" for i, prefix in enumerate(prefixes)]
    links = {url: rng.choice(urls) for url in rng.sample(urls, 400)}
    classes = build_equivalence_classes(links.items())
    expected = []
    for url in urls:
        actions = {
            find_longest_matching_rule(alias, queries.URL_RULES)[3]
            for alias in classes.get(url, ())
        } - {None}
        expected.append(
            (
                url,
                find_longest_matching_rule(url, queries.URL_RULES)[3]
                or min(actions, default="allow"),
            )
        )
    pages_df = make_pages_df(
        spark, [(0, url, make_canonical_link(links.get(url, ""))) for url in urls]
    )
    verdicts_df = filter_urls(pages_df, create_rule_table(spark, queries.URL_RULES))
    assert_rows_equal(verdicts_df["url", "verdict"], expected)


def test_finds_equivalence_classes_in_chain_cycle_and_star_graphs(spark):
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(100)]
    edges += [(f"cycle{n}", f"cycle{(n + 1) % 7}") for n in range(7)] * 2
    edges += [(f"leaf{n}", "hub") for n in range(600)]
    degenerate_edges = [("loop", "loop"), (None, "hub"), ("chain0", None)]
    result_df = equivalence_classes(
        spark.createDataFrame(edges + degenerate_edges, "a STRING, b STRING")
    )
    classes = collect_rows(
        result_df.groupBy("label").agg(sort_array(collect_list("node")))
    )
    assert sorted(nodes for _, nodes in classes) == sorted(
        map(sorted, set(build_equivalence_classes(edges).values()))
    )
    assert all(label in nodes for label, nodes in classes)


def test_equivalence_classes_cleans_up_intermediate_tables(spark):
    def list_scratch_tables():
        return set(storage.list_names(spark, storage.shared_folder(spark)))

    tables_before = list_scratch_tables()
    result_df = equivalence_classes(
        spark.range(12).selectExpr("id AS a", "id + 1 AS b")
    )
    assert len(list_scratch_tables() - tables_before) == 2
    assert_rows_equal(result_df.groupBy("label").count().select("count"), [(13,)])


def test_resolve_url_matches_urljoin(spark):
    bases = ["http://a.org/b/c/d?q=1#f", "http://a.org", "http://a.org/b/?x=/y"]
    links = "g ./g g/ /g //o.org/g ?y #s . .. ../g ../../../g g/./h/../i .g http://o.org/x".split()
    rows = [(base, link, urljoin(base, link)) for base in bases for link in links]
    cases_df = spark.createDataFrame(rows, "base STRING, link STRING, joined STRING")
    urls_match = normalize_url(
        resolve_url(cases_df.base, cases_df.link)
    ) == normalize_url(cases_df.joined)
    assert_rows_equal(cases_df.where(urls_match), rows)


def test_extracts_aliases_only_from_valid_head_tags(spark):
    ignored_link = make_canonical_link("/decoy")
    cases = {
        "<LINK HREF='/x?a=1&amp;b=>' REL='alternate Canonical'>": [
            "http://a.org/x?a=1&b=>"
        ],
        "<link data-href=/no title='href=/no' rel=canonical href=x >": [
            "http://a.org/d/x"
        ],
        '<base href="http://b.org/e/"><link rel=canonical href=" x ">': [
            "http://b.org/e/x"
        ],
        "<meta content=\"5;URL='/r'\" http-equiv=Refresh>": ["http://a.org/r"],
        '<meta http-equiv="refresh" content="30"><link rel=canonical><link rel=next href=/n>': [],
        f"<!-- {ignored_link} --><script>'{ignored_link}'</script><body>{ignored_link}": [],
        f"<style>{'p{} ' * 10**5}</style>{make_canonical_link('/far')}<link rel='": [
            "http://a.org/far"
        ],
        "": [],
        None: None,
    }
    pages_df = spark.createDataFrame(list(zip(cases)), "html STRING")
    result_df = pages_df.select(
        "html", extract_declared_aliases(lit("http://a.org/d/p"), pages_df.html)
    )
    assert dict(collect_rows(result_df)) == cases


def test_handles_empty_tables_and_malformed_rules(spark):
    pages_df = make_pages_df(spark, [(1, "http://a.net/x", None)])
    assert (
        filter_urls(
            pages_df.limit(0), create_rule_table(spark, queries.URL_RULES)
        ).collect()
        == []
    )
    assert (
        filter_urls(pages_df, create_rule_table(spark, [])).first().verdict == "allow"
    )
    partial_rules_df = create_rule_table(
        spark, [("block", "A.net", None), ("allow", None, "/x")]
    )
    assert_rows_equal(
        filter_urls(pages_df, partial_rules_df)["rule", "verdict"], [("a.net", "block")]
    )
    with pytest.raises(Exception, match="action must be"):
        filter_urls(pages_df, create_rule_table(spark, [("deny", "net", "/")]))


def test_url_filter_uses_no_python_udfs(spark, monkeypatch, capsys):
    def explain_and_write(df, purpose, write=frames.scratch_table):
        df.explain()
        return write(df, purpose)

    monkeypatch.setattr(frames, "scratch_table", explain_and_write)
    html = lit(make_canonical_link("http://spam.net/")).alias("html")
    pages_df = spark.range(3).selectExpr(
        "id AS page_id", "'http://a.org/' || id AS url"
    )
    verdicts_df = filter_urls(
        pages_df.select("*", html), create_rule_table(spark, queries.URL_RULES)
    )
    verdicts_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )
    assert_rows_equal(verdicts_df.select("verdict"), [("block",)] * 3)


def test_url_verdicts_report_applies_rules_to_every_page(spark, sample_dir):
    pages = read_stored_rows(sample_dir, "pages", "page_id", "url")
    expected = [
        (page_id, *find_longest_matching_rule(url, queries.URL_RULES))
        for page_id, url in pages
    ]
    report_df = queries.url_verdicts(spark, sample_dir)
    assert_rows_equal(
        report_df.select(report_df.columns[:5]),
        [(*r[:4], r[4] or "allow") for r in expected],
    )
