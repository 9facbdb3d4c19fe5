"""Text classification with priority-ordered keyword rules.

A rule matches a non-empty text that contains its keyword as a literal, case-sensitive substring.
The matching rule with the lowest ``priority`` wins, regardless of the keyword's position or
length. ``rules`` is always a single rule set, with ``priority``, ``keyword``, ``value`` and
``manufacturer`` columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import chain
from math import ceil

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_extract_all,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfspark.functions.evaluation import evaluate_columns_once, evaluate_once
from shelfspark.functions.portions import map_in_chunks
from shelfspark.functions.text import to_sql_literal
from shelfspark.operators.hot_groups import MAX_TASK_ROWS, broadcast_if_small, group_key
from shelfspark.storage import checkpoint

# Up to this many rules, a CASE expression is as fast as the automaton and needs no Python worker.
MAX_INLINE_RULES = 24

# A rule set is broadcast only within all three limits: 50 MB each for the text and the automaton.
MAX_BROADCAST_RULES = 100_000
_MAX_RULE_BYTES = 500
_MAX_KEYWORD_CHARACTERS = 1_000_000

# Rule sets larger than this are size-checked on the executors before being collected in full.
_SIZE_CHECK_THRESHOLD_RULES = 2_000

# Size limit for the rule text in one task-built automaton, and the overhead counted per rule.
MAX_AUTOMATON_BYTES = 8 * 2**20
_RULE_OVERHEAD_BYTES = 32

# Python holds all rows cogrouped with one rule replica in memory, so only large rule sets
# justify larger groups.
_ROWS_PER_RULE_REPLICA = 20_000

# Texts are searched in chunks of about this size, since all of a chunk's hits are held in memory.
_CHUNK_BYTES = 2**18

_MATCH_FIELDS = ["keyword", "value", "manufacturer"]
_MATCH_TYPE = "STRUCT<keyword: STRING, value: STRING, manufacturer: STRING>"

# (automaton mapping keywords to ranks, keyword lengths by rank, rank of the empty keyword)
_Matcher = tuple[ahocorasick.Automaton, np.ndarray, int]


def ruleset(rules: DataFrame, name: str) -> DataFrame:
    """Filter a table of multiple rule sets to the one called ``name``."""
    return rules.where(col("ruleset") == name)


def classify_by_keyword(
    df: DataFrame,
    text: str,
    rules: DataFrame,
    output: str = "category",
    share_worker: bool = False,
) -> DataFrame:
    """Add the label of the first rule that matches ``text``, or '' if none does."""
    matched = first_match(df, [text], rules, "_rule", share_worker=share_worker)
    return matched.withColumn(output, expr("coalesce(_rule.value, '')")).drop("_rule")


def classify_two_level(
    df: DataFrame,
    text: str,
    subcategory_rules: DataFrame,
    category_rules: DataFrame,
    chained: bool = False,
) -> DataFrame:
    """Add ``subcategory`` and ``category``.

    Both are matched on ``text`` by default. With ``chained``, the category is matched on the
    subcategory instead.
    """
    subcategorized = classify_by_keyword(
        df, text, subcategory_rules, "subcategory", share_worker=True
    )
    input_col = "subcategory" if chained else text
    classified = classify_by_keyword(
        subcategorized, input_col, category_rules, share_worker=True
    )
    return evaluate_columns_once(classified, "subcategory", "category")


def resolve_brand(
    df: DataFrame, name: str, rules: DataFrame, share_worker: bool = False
) -> DataFrame:
    """Add ``brand`` and ``manufacturer`` from the first rule matching ``name``; '' if none does."""
    matched = first_match(df, [name], rules, "_rule", share_worker=share_worker)
    return with_brand(matched, name, "_rule", lit(""))


def resolve_brand_with_hint(
    df: DataFrame, name: str, hint: str, rules: DataFrame
) -> DataFrame:
    """Like ``resolve_brand``, for sites that provide their own brand in the ``hint`` column.

    A rule may match the hint or the name. If none does, the hint is both brand and manufacturer.
    """
    return with_brand(
        first_match(df, [hint, name], rules, "_rule"), name, "_rule", col(hint)
    )


def with_brand(df: DataFrame, name: str, match_col: str, fallback: Column) -> DataFrame:
    """Replace ``match_col`` with ``brand`` and ``manufacturer`` columns.

    Unmatched rows get ``fallback`` for both, or '' if it is null. Rows without a name get ''.
    """
    case_template = (
        f"CASE WHEN coalesce(`{name}`, '') = '' THEN ''"
        f" WHEN `{match_col}` IS NULL THEN coalesce(_fallback, '') ELSE `{match_col}`.{{}} END"
    )
    columns = {
        "brand": expr(case_template.format("value")),
        "manufacturer": expr(case_template.format("manufacturer")),
    }
    return (
        df.withColumn("_fallback", fallback)
        .withColumns(columns)
        .drop(match_col, "_fallback")
    )


def first_match(
    df: DataFrame,
    texts: Sequence[str],
    rules: DataFrame,
    output: str,
    max_inline_rules: int = MAX_INLINE_RULES,
    max_broadcast_rules: int = MAX_BROADCAST_RULES,
    share_worker: bool = False,
) -> DataFrame:
    """Add the first rule matching any of ``texts`` as a (keyword, value, manufacturer) struct.

    The struct is null if no rule matches. The rule set's size determines the strategy without
    affecting the result: a CASE expression for small sets, a broadcast Aho-Corasick automaton
    (whose search cost is independent of the rule count) for large ones, and per-task automata for
    sets too large to broadcast.

    Each broadcast automaton uses its own Python worker in every task. With ``share_worker``,
    consecutive matches run in the same worker. End such a chain with ``evaluate_columns_once``, or
    a filter on its results will evaluate the matches a second time.
    """
    sorted_rules = _collect_sorted_rules(rules, max_broadcast_rules)
    if sorted_rules is None:
        return first_match_in_scope(df, texts, rules, output, scope=())
    if len(sorted_rules) <= max_inline_rules:
        return df.withColumn(output, evaluate_once(_match_by_case(texts, sorted_rules)))
    match = _match_by_automaton(df.sparkSession, texts, sorted_rules)
    return df.withColumn(output, match if share_worker else evaluate_once(match))


def first_match_in_scope(
    df: DataFrame,
    texts: Sequence[str],
    rules: DataFrame,
    output: str,
    scope: Sequence[str],
) -> DataFrame:
    """Like ``first_match``, with a separate rule set of any size per ``scope``, such as a site."""
    scoped_rules = rules.select(*scope, "priority", *_MATCH_FIELDS)
    matched = first_rule_in_scope(df, texts, scoped_rules, output, scope)
    return matched.withColumn(output, col(output).dropFields("priority"))


def first_rule_in_scope(
    df: DataFrame,
    texts: Sequence[str],
    rules: DataFrame,
    output: str,
    scope: Sequence[str],
    max_task_rows: int = MAX_TASK_ROWS,
    max_automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Add the first matching row of ``rules`` as a struct; ``priority`` may be any orderable type.

    Rows and rules are cogrouped by scope and the automaton is built in the task, so no rules are
    collected to the driver. A large scope is salted into groups of at most about ``max_task_rows``
    rows, with the rules replicated to each. Rule sets larger than ``max_automaton_bytes`` are
    sharded, and the rows are matched against one shard per pass.
    """
    fields = ["priority", *rules.drop("priority", *scope).columns]
    scope_key = group_key(scope).alias("_own")
    deduped_rules = checkpoint(
        rules.groupBy(scope_key, "keyword").agg(F.min(struct(*fields)).alias("rule"))
    )
    size = F.sum(octet_length(col("rule").cast("string")) + _RULE_OVERHEAD_BYTES).alias(
        "size"
    )
    max_size = (
        deduped_rules.groupBy("_own").agg(size).agg(F.max("size")).first()[0] or 1
    )
    num_shards = ceil(max_size / max_automaton_bytes)

    rule_type = deduped_rules.schema["rule"].dataType.toNullable()
    rows = checkpoint(
        df.select("*", scope_key, lit(None).cast(rule_type).alias("_best"))
    )
    group_size = min(
        max_task_rows, max(_ROWS_PER_RULE_REPLICA, max_size // _RULE_OVERHEAD_BYTES)
    )
    num_tasks = F.ceil(count("*") / group_size).alias("_tasks")
    hot_scopes = broadcast_if_small(
        rows.groupBy("_own").agg(num_tasks).where("_tasks > 1")
    )
    for shard in range(num_shards):
        shard_rules = deduped_rules.where(
            pmod(xxhash64("keyword"), lit(num_shards)) == shard
        )
        rows = _update_best_match(
            checkpoint(rows) if shard else rows, texts, shard_rules, hot_scopes
        )
    return rows.withColumn(output, col("_best")).drop("_own", "_best")


def join_on_substring(
    df: DataFrame, texts: Column, keywords: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Join each row to the ``keywords`` rows whose ``keyword`` occurs in an element of ``texts``.

    Texts are exploded into the substrings that share a keyword's first character and length. This
    allows an equi-join on ``scope`` and keyword, whose cost scales with the amount of text rather
    than rows times keywords. Each occurrence of a keyword is joined separately.
    """
    keyword_lengths = broadcast_if_small(
        keywords.selectExpr(
            "left(keyword, 1) AS _initial", "length(keyword) AS _length"
        ).distinct()
    )
    max_length = keywords.agg(expr("max(length(keyword))")).first()[0] or 0
    sliding_window_regex = lit(f"(?s)(?=(.{{0,{max_length}}})).?")
    candidates = (
        df.withColumn("_text", explode(texts))
        .where("_text != ''")
        .withColumn("_rest", explode(regexp_extract_all("_text", sliding_window_regex)))
        .join(
            keyword_lengths,
            expr("left(_rest, 1) = _initial AND _length <= length(_rest)"),
        )
        .selectExpr(
            "* EXCEPT (_text, _rest, _initial, _length)",
            "left(_rest, _length) AS keyword",
        )
    )
    return candidates.join(keywords, [*scope, "keyword"])


def _update_best_match(
    df: DataFrame, texts: Sequence[str], rules: DataFrame, hot_scopes: DataFrame
) -> DataFrame:
    """Update each row's ``_best`` rule if a match in ``rules`` takes precedence.

    ``df`` must be checkpointed so that retried tasks assign the same salts.
    """
    schema = (
        StructType([*df.schema]).add("_found", df.schema["_best"].dataType).toNullable()
    )
    arrow_schema = to_arrow_schema(schema)

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_task_counts = df.join(hot_scopes, "_own", "left").fillna(1, ["_tasks"])
        return with_task_counts.withColumn("_salt", expr(salt_expr)).drop("_tasks")

    def match_keywords(row_table: pa.Table, rule_table: pa.Table) -> pa.Table:
        sorted_rules = rule_table["rules"].combine_chunks().flatten()
        matcher = _build_matcher(
            sorted_rules.field("keyword").to_pylist() if len(row_table) else []
        )
        ranks = _first_match_ranks(
            matcher, row_table["_texts"].combine_chunks().flatten()
        )
        matched = row_table.append_column("_found", sorted_rules.take(ranks))
        return matched.select(arrow_schema.names).cast(arrow_schema)

    with_texts = df.withColumn("_texts", struct(*map(make_valid_utf8, texts)))
    rules_by_scope = rules.groupBy("_own").agg(
        sort_array(collect_list("rule")).alias("rules")
    )
    salted_rows = add_salt(
        with_texts, "pmod(xxhash64(monotonically_increasing_id()), _tasks)"
    )
    salted_rules = add_salt(rules_by_scope, "explode(sequence(0L, _tasks - 1))")
    cogrouped = salted_rows.groupBy("_own", "_salt").cogroup(
        salted_rules.groupBy("_own", "_salt")
    )
    matched = cogrouped.applyInArrow(match_keywords, schema)
    return matched.withColumn("_best", least("_best", "_found")).drop("_found")


def _collect_sorted_rules(rules: DataFrame, max_rules: int) -> list[Row] | None:
    """Collect the rules sorted by priority, or return None if they are too large for memory."""
    size_check = f"octet_length(concat_ws('', keyword, value, manufacturer)) <= {_MAX_RULE_BYTES}"
    rule_or_null = (
        f"if({size_check}, struct(priority, keyword, value, manufacturer), null)"
    )
    rows = rules.selectExpr(rule_or_null).take(_SIZE_CHECK_THRESHOLD_RULES + 1)
    if len(rows) > _SIZE_CHECK_THRESHOLD_RULES:
        within_limits = f"""count(*) <= {max_rules} AND every({size_check})
                   AND sum(length(keyword)) <= {_MAX_KEYWORD_CHARACTERS}"""
        if not rules.selectExpr(within_limits).first()[0]:
            return None
        rows = rules.selectExpr(rule_or_null).collect()
    collected_rules = [row[0] for row in rows]
    if len(collected_rules) > max_rules or None in collected_rules:
        return None
    if sum(len(rule.keyword) for rule in collected_rules) > _MAX_KEYWORD_CHARACTERS:
        return None
    return sorted(collected_rules, key=lambda rule: rule.priority)


def _match_by_case(texts: Sequence[str], rules: Sequence[Row]) -> Column:
    if not rules:
        return lit(None).cast(_MATCH_TYPE)

    def build_predicate(text: str, keyword: str) -> str:
        return (
            f"contains(`{text}`, {to_sql_literal(keyword)})"
            if keyword
            else f"`{text}` != ''"
        )

    branches = " ".join(
        f"WHEN {' OR '.join(build_predicate(text, rule.keyword) for text in texts)} THEN {rank}"
        for rank, rule in enumerate(rules)
    )
    results = ", ".join(
        f"struct({', '.join(to_sql_literal(rule[name]) for name in _MATCH_FIELDS)})"
        for rule in rules
    )
    return expr(
        f"get(CAST(array({results}) AS ARRAY<{_MATCH_TYPE}>), CASE {branches} END)"
    )


def _match_by_automaton(
    spark: SparkSession, texts: Sequence[str], rules: Sequence[Row]
) -> Column:
    results = pa.array(
        [rule.asDict() for rule in rules],
        pa.struct(dict.fromkeys(_MATCH_FIELDS, pa.string())),
    )
    matcher = _build_matcher([rule.keyword for rule in rules])
    broadcast = spark.sparkContext.broadcast((matcher, results))

    def match_keywords(*columns: pa.Array) -> pa.Array:
        worker_matcher, result_by_rank = broadcast.value
        return result_by_rank.take(_first_match_ranks(worker_matcher, columns))

    return arrow_udf(match_keywords, _MATCH_TYPE)(*map(make_valid_utf8, texts))


def _build_matcher(keywords: Sequence[str]) -> _Matcher:
    ranks = {keyword: rank for rank, keyword in reversed(list(enumerate(keywords)))}
    catch_all_rank = ranks.pop("", len(keywords))
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for keyword, rank in ranks.items():
        automaton.add_word(keyword, rank)
    automaton.make_automaton()
    return automaton, np.array(list(map(len, keywords)), int), catch_all_rank


def _first_match_ranks(matcher: _Matcher, columns: Sequence[pa.Array]) -> pa.Array:
    """Return each row's lowest matching keyword rank across ``columns``, or null if none match."""
    search = partial(_search_keyword_ranks, matcher)
    ranks = (
        map_in_chunks(search, column.fill_null(""), _CHUNK_BYTES) for column in columns
    )
    return pc.min_element_wise(*ranks)


def _search_keyword_ranks(matcher: _Matcher, texts: pa.Array) -> pa.Array:
    """Return each text's lowest matching keyword rank, or null if none match."""
    automaton, keyword_lengths, catch_all_rank = matcher
    # Search the concatenated texts in one pass, then discard hits that cross a text boundary.
    text_lengths = pc.utf8_length(texts).to_numpy()
    text_ends = np.cumsum(text_lengths)
    hits = automaton.iter("".join(np.array(texts))) if len(automaton) else ()
    hit_ends, hit_ranks = np.fromiter(chain.from_iterable(hits), int).reshape(-1, 2).T
    hit_rows = np.searchsorted(text_ends, hit_ends, "right")
    in_bounds = (
        hit_ends + 1 - keyword_lengths[hit_ranks]
        >= (text_ends - text_lengths)[hit_rows]
    )
    best_ranks = np.where(text_lengths > 0, catch_all_rank, len(keyword_lengths))
    np.minimum.at(best_ranks, hit_rows[in_bounds], hit_ranks[in_bounds])
    return pa.array(best_ranks, mask=best_ranks == len(keyword_lengths))
