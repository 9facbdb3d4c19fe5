"""Learning brand rules from site-provided brands.

The semantics are sequential: a scope's rows are processed in order. A row that has a brand but
matches no rule appends a new rule, with that brand as keyword, brand and manufacturer. The rule
matches subsequent rows by brand or by name, and never applies to earlier ones. For example, once
``Acme`` is learned, ``Acme Plus`` is not, nor is the brand of a product named ``Acme style tea``.

A scope whose unmatched rows fit in one task is scanned sequentially. Larger scopes are distributed
across tasks and processed iteratively, with each pass resolving many rules at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from shelfspark.functions.evaluation import evaluate_columns_once
from shelfspark.operators.hot_groups import MAX_TASK_ROWS, group_key, split_hot_groups
from shelfspark.operators.keywords import (
    first_match,
    first_match_in_scope,
    first_rule_in_scope,
    with_brand,
)
from shelfspark.operators.ordered import number_rows
from shelfspark.operators.shape import union_all
from shelfspark.schemas import BRAND_RULES
from shelfspark.storage import checkpoint

_OBSERVATION_KEY = ["_scope", "_brand", "_name"]
_RULE_EXPRS = ["_scope", "_brand AS keyword", "_place AS priority"]


def resolve_and_learn_brands(
    df: DataFrame,
    name: str,
    hint: str,
    rules: DataFrame,
    scope: Sequence[str],
    order_by: Sequence[str],
    max_task_rows: int = MAX_TASK_ROWS,
    rules_per_scope: bool = False,
    keep: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add ``brand``, ``manufacturer`` and ``teaches_rule``, learning rules from unmatched rows.

    Args:
        hint: the column with the site-provided brand; null and '' mean no brand.
        rules: the initial brand rules for every scope. They take precedence over learned rules.
        scope: the columns within which learned rules apply, such as the crawl; may be empty.
        order_by: the sort key columns; the key must be unique within a scope.
        rules_per_scope: whether ``rules`` has the ``scope`` columns, giving each scope its own
            initial rules.
        keep: filters the rows to process; dropped rows produce no rules. Unlike a filter on ``df``,
            it lets ``rules`` share a Python worker with the match that the filter depends on.
    """
    temp_columns = {
        "_scope": group_key(scope),
        "_place": struct(*order_by),
        "_name": expr(f"coalesce(`{name}`, '')"),
        "_brand": expr(f"coalesce(`{hint}`, '')"),
    }
    if rules_per_scope:
        matched = first_match_in_scope(df, [hint, name], rules, "_rule", scope)
    else:
        matched = first_match(df, [hint, name], rules, "_rule", share_worker=True)
    if keep:
        matched = keep(evaluate_columns_once(matched, *matched.columns))
    rows = checkpoint(matched.withColumns(temp_columns))
    is_unresolved = "_rule IS NULL AND _name != ''"

    regular_df, hot_df = split_hot_groups(
        rows.filter(is_unresolved), ["_scope"], max_task_rows
    )
    parts = [rows.filter(f"NOT ({is_unresolved})"), _learn_sequentially(regular_df)]
    if hot_df is not None:
        parts.append(_learn_iteratively(hot_df, max_task_rows))

    resolved = with_brand(union_all(parts), name, "_rule", col("_learned"))
    flagged = resolved.withColumn("teaches_rule", expr("_teaches IS TRUE"))
    return flagged.drop("_learned", "_teaches", *temp_columns)


def learn_brand_rules(
    df: DataFrame,
    name: str,
    hint: str,
    rules: DataFrame,
    scope: Sequence[str],
    order_by: Sequence[str],
    max_task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Return the rules learned in each scope. See ``resolve_and_learn_brands`` for arguments."""
    projected = df.select(*dict.fromkeys([*scope, *order_by, name, hint]))
    resolved = resolve_and_learn_brands(
        projected, name, hint, rules, scope, order_by, max_task_rows
    )
    return extract_learned_rules(resolved, rules, scope, order_by)


def extract_learned_rules(
    resolved: DataFrame, rules: DataFrame, scope: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the scope and rule-table columns for the rows flagged with ``teaches_rule``.

    Priorities continue from the maximum in ``rules``, in the order the rules were learned.
    """
    source_rows = resolved.filter("teaches_rule").select(*scope, *order_by, "brand")
    max_priority = rules.agg(expr("coalesce(max(priority), 0)")).scalar()
    numbered = number_rows(source_rows, scope, order_by, "_number").withColumn(
        "_last", max_priority
    )
    return numbered.selectExpr(
        *scope,
        f"'{BRAND_RULES}' AS ruleset",
        "_last + _number AS priority",
        "brand AS keyword",
        "brand AS value",
        "brand AS manufacturer",
    )


class _LearnedKeywords:
    """The keywords learned so far within one scope."""

    def __init__(self) -> None:
        self._ranks: dict[str, int] = {}
        self._lengths_by_initial: dict[str, set[int]] = {}
        # Cache of matches by (brand, name). Earlier rules take precedence, so a match stays valid.
        self._settled: dict[tuple[str, str], str | None] = {}

    def see(self, brand: str, name: str) -> tuple[str | None, bool]:
        """Process the next row, returning its keyword and whether it was learned from this row."""
        keyword = self._settled.get((brand, name)) or self._oldest_in(brand, name)
        if keyword or not brand:
            self._settled[brand, name] = keyword
            return keyword, False
        self._ranks[brand] = len(self._ranks)
        self._lengths_by_initial.setdefault(brand[0], set()).add(len(brand))
        return brand, True

    def _oldest_in(self, *texts: str) -> str | None:
        matches = [
            keyword
            for text in texts
            for start, initial in enumerate(text)
            for length in self._lengths_by_initial.get(initial, ())
            if (keyword := text[start : start + length]) in self._ranks
        ]
        return min(matches, key=self._ranks.get, default=None)


def _learn_sequentially(df: DataFrame) -> DataFrame:
    """Add ``_learned`` and ``_teaches`` by scanning each scope in order."""

    def annotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_scope, keywords = None, _LearnedKeywords()
        for batch in batches:
            results = []
            for scope, brand, name in zip(
                *(np.array(batch[column]) for column in _OBSERVATION_KEY)
            ):
                if scope != current_scope:
                    current_scope = scope
                    keywords = _LearnedKeywords()
                results.append(keywords.see(brand, name))
            learned = pa.array(
                [keyword for keyword, _ in results], batch["_brand"].type
            )
            new_rule_flags = pa.array([is_new for _, is_new in results], pa.bool_())
            yield batch.append_column("_learned", learned).append_column(
                "_teaches", new_rule_flags
            )

    added_fields = [
        StructField("_learned", StringType()),
        StructField("_teaches", BooleanType()),
    ]
    sorted_df = df.repartition("_scope").sortWithinPartitions("_scope", "_place")
    return sorted_df.mapInArrow(annotate, StructType([*df.schema, *added_fields]))


def _learn_iteratively(df: DataFrame, max_task_rows: int) -> DataFrame:
    """Compute the same result as ``_learn_sequentially`` for scopes of any size."""
    sightings = checkpoint(
        df.groupBy(*_OBSERVATION_KEY).agg(expr("min(_place) AS _place"))
    )
    learned_rules = _resolve_candidate_rules(
        sightings.filter("_brand != ''"), max_task_rows
    )
    # Rules rank in learning order. If a row precedes its earliest match, it precedes all others.
    return _with_earliest_match(df, learned_rules).selectExpr(
        "* EXCEPT (_oldest)",
        "if(_oldest.priority <= _place, _oldest.keyword, null) AS _learned",
        "_oldest.priority = _place AS _teaches",
    )


def _resolve_candidate_rules(candidates: DataFrame, max_task_rows: int) -> DataFrame:
    """Return each learned ``keyword``; its ``priority`` is the sort key from which it applies.

    Each pass confirms candidates that are guaranteed to produce a rule, then drops all candidates
    that those rules apply to. Two strategies alternate, as each is slow where the other is fast.
    """
    strategies = cycle(
        [partial(_learn_from_earliest, count=max_task_rows), _filter_conflict_free]
    )
    confirmed_rules = []
    while not (confirmed_rules and candidates.isEmpty()):
        confirmed_rules.append(
            checkpoint(next(strategies)(candidates).selectExpr(*_RULE_EXPRS))
        )
        matched = _with_earliest_match(candidates, confirmed_rules[-1])
        unresolved = matched.filter("_oldest IS NULL OR _oldest.priority > _place")
        candidates = checkpoint(unresolved.drop("_oldest"))
    return union_all(confirmed_rules)


def _learn_from_earliest(sightings: DataFrame, count: int) -> DataFrame:
    """Scan the first ``count`` observations per scope and return those that produce a rule.

    Later rows cannot affect earlier ones, so a prefix that fits in one task can be scanned alone.
    """
    numbered = number_rows(sightings, ["_scope"], ["_place"], "_number")
    return _learn_sequentially(numbered.filter(f"_number <= {count}")).filter(
        "_teaches"
    )


def _filter_conflict_free(sightings: DataFrame) -> DataFrame:
    """Keep observations that contain no previously seen brand, so no earlier rule can match."""
    matched = _with_earliest_match(sightings, sightings.selectExpr(*_RULE_EXPRS))
    return matched.filter("_oldest.priority = _place")


def _with_earliest_match(df: DataFrame, rules: DataFrame) -> DataFrame:
    return first_rule_in_scope(df, ["_brand", "_name"], rules, "_oldest", ["_scope"])
