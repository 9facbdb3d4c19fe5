"""Allow or block pages using URL rules that also propagate to each page's aliases.

Redirects and canonical links indicate that two URLs serve the same page. They form the edges of a
graph whose connected components are alias classes, so a blocked page cannot enter the corpus via a
mirror or a shortened link. All logic uses native Spark expressions, and only URLs are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    inline,
    isnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    struct,
    substr,
    substring_index,
    when,
)

from shelfspark.llm.contraction import equivalence_classes
from shelfspark.llm.frames import ascii_lower, salted_join, store
from shelfspark.llm.url_links import (
    normalize_url,
    extract_declared_aliases,
    extract_host,
    extract_path,
    resolve_url,
)

ALLOW, BLOCK = "allow", "block"

# Per-rule memory overhead in a broadcast table, excluding the rule's text.
_RULE_OVERHEAD_BYTES = 64


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a small rule table for ``filter_urls`` from ``(action, host, path)`` tuples."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rules = rule_array.cast(
        "ARRAY<STRUCT<action: STRING, host: STRING, path: STRING>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_rules))


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    max_broadcast_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Assign an allow/block ``verdict`` to each row of ``pages`` (``page_id``, ``url``, ``html``).

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest match wins, and ties go to allow. A page with a matching rule gets that rule's verdict.
    Other pages inherit from their aliases, fetched or not: a page is blocked if a rule blocks one
    of its aliases and no rule allows one, and is allowed otherwise. URLs that normalize to the same
    value are also aliases.

    Args:
        rules: any number of rows with ``action``, ``host`` and ``path``. A null path is treated as
            '', a rule without a host is ignored, and any action but allow or block fails the job.
        redirects: the fetcher's redirects, from the URL ``source`` to the location ``target``.
            Meta refresh redirects and canonical links are parsed from ``html`` of any length.
        max_broadcast_bytes: broadcast threshold. Larger rule tables are joined with hot hosts salted.

    Returns:
        ``page_id``, ``url``, ``host``, ``path``, the directly matched ``rule`` (host and path, or
        null), ``verdict``, ``alias_class``, and the ``alias`` and ``alias_rule`` behind an inherited
        verdict. A URL that is null or lacks ``://`` has an empty host and path, has no aliases and
        is allowed. Every row gets a verdict, even if its id is null or duplicated. Other columns
        are dropped, and empty input produces no rows.
    """
    url = col("url")
    page_urls = store(
        pages.select(
            "page_id",
            "url",
            extract_host(url).alias("host"),
            extract_path(url).alias("path"),
            normalize_url(url).alias("node"),
            extract_declared_aliases(url, col("html")).alias("targets"),
            monotonically_increasing_id().alias("row"),
        ),
        "urls",
    )
    aliases = store(_with_alias_classes(page_urls, redirects), "alias-classes")
    page_urls = page_urls.drop("targets").withColumn("place", concat("host", "path"))
    host_paths = store(
        page_urls.select("place").union(aliases.select("place")).distinct(), "places"
    )
    matches = store(
        _match_longest_rules(host_paths, rules, max_broadcast_bytes), "ruled-places"
    )

    # 'allow' sorts before 'block', so min() picks an allow rule if the alias class has one.
    class_rules = (
        salted_join(aliases, matches, "place", ["node"])
        .groupBy("alias_class")
        .agg(F.min(struct("action", "node", "rule")).alias("ruling"))
    )
    inherited = salted_join(
        aliases.drop("place"), class_rules, "alias_class", ["node"], "left"
    )
    urls_with_rules = store(
        salted_join(page_urls, matches, "place", ["row"], "left"), "judged-urls"
    )
    alias_match = when(isnull("rule"), col("ruling"))
    return salted_join(urls_with_rules, inherited, "node", ["row"], "left").select(
        "page_id",
        "url",
        "host",
        "path",
        "rule",
        coalesce("action", "ruling.action", lit(ALLOW)).alias("verdict"),
        "alias_class",
        alias_match.node.alias("alias"),
        alias_match.rule.alias("alias_rule"),
    )


def _with_alias_classes(page_urls: DataFrame, redirects: DataFrame | None) -> DataFrame:
    """Return each fetched or linked URL as a ``node`` with its ``alias_class`` and ``place``."""
    links = page_urls.select(
        col("url").alias("source"), explode("targets").alias("target")
    )
    if redirects is not None:
        links = links.union(
            redirects.select("source", resolve_url(col("source"), col("target")))
        )
    source, target = (normalize_url(col(name)) for name in links.columns)
    edges = store(links.select(source.alias("a"), target.alias("b")), "links")
    return (
        equivalence_classes(edges)
        .unionByName(page_urls.select("node").dropna(), allowMissingColumns=True)
        .groupBy("node")
        .agg(coalesce(F.max("label"), "node").alias("alias_class"))
        .withColumn("place", substring_index("node", "?", 1))
    )


def _match_longest_rules(
    host_paths: DataFrame, rules: DataFrame, max_broadcast_bytes: int
) -> DataFrame:
    """Return the longest ``rule`` and its ``action`` for each matched ``place`` (host and path).

    Prefix matching uses two equi-joins: domain suffixes are joined to their rules' path lengths,
    then the path is truncated to each length and joined to the rules.
    """
    rules = store(_deduplicate_rules(rules), "url-rules")
    size_bytes = (
        rules.agg(F.sum(octet_length("rule") + _RULE_OVERHEAD_BYTES)).first()[0] or 0
    )

    def join_lookup(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
        if size_bytes <= max_broadcast_bytes:
            return df.join(broadcast(lookup), key)
        return salted_join(store(df, "rule-candidates"), lookup, key, ["place"])

    host = substring_index("place", "/", 1)
    path = substr("place", length(host) + 1)
    lengths = rules.groupBy("domain").agg(collect_set("length").alias("lengths"))
    candidates = (
        join_lookup(
            host_paths.withColumn("domain", explode(_domain_suffixes(host))),
            lengths,
            "domain",
        )
        .withColumn("length", explode("lengths"))
        .filter(length(path) >= col("length"))
        .select("place", concat("domain", left(path, "length")).alias("rule"))
    )
    return (
        join_lookup(candidates, rules.select("rule", "action"), "rule")
        .groupBy("place")
        .agg(F.min(struct(-length("rule"), "action", "rule")).alias("best"))
        .select("place", "best.rule", "best.action")
    )


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Return one row per ``rule``, with its ``domain`` and path ``length``."""
    domain = ascii_lower(col("host"))
    path = regexp_replace(coalesce("path", lit("")), "^(?=[^/])", "/")
    action_error = raise_error(lit(f"a rule's action must be '{ALLOW}' or '{BLOCK}'"))
    action = when(col("action").isin(ALLOW, BLOCK), col("action")).otherwise(
        action_error
    )
    rule = concat(domain, path)
    keys = rule.alias("rule"), domain.alias("domain"), length(path).alias("length")
    return rules.filter("host != ''").groupBy(*keys).agg(F.min(action).alias("action"))


def _domain_suffixes(host: Column) -> Column:
    """Return the host and all of its parent domains."""
    return array_append(regexp_extract_all(host, lit(r"(?s)\.(?=(.*))")), host)
