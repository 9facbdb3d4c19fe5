"""Helpers for loading the input tables as lists of rows."""

from collections import defaultdict
from functools import cache
from types import SimpleNamespace

import pyarrow.parquet as pq


@cache
def table(data_dir, name):
    rows = pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    return [SimpleNamespace(**row) for row in rows]


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


@cache
def rules(data_dir, ruleset):
    sorted_rules = sorted(
        table(data_dir, "keyword_rules"), key=lambda rule: rule.priority
    )
    return [
        (r.keyword, r.value, r.manufacturer)
        for r in sorted_rules
        if r.ruleset == ruleset
    ]
