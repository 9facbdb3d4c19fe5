"""Flattening nested JSON trees.

Each tree arrives in a single response, so it is traversed once within its row. This needs neither
a shuffle nor a job per level, and works at any depth.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, inline_outer, make_valid_utf8

from shelfspark.functions.json_values import as_text, get_nested_value, parse

_NODES = "ARRAY<STRUCT<place: ARRAY<INT>, path: STRING, code: STRING>>"
_NODE = pa.struct(
    {"place": pa.list_(pa.int32()), "path": pa.string(), "code": pa.string()}
)


@dataclass(frozen=True)
class TreeFormat:
    """Dot-separated JSON paths to the root nodes and to each node's name, code and children."""

    roots: str
    name: str
    code: str
    children: str


def flatten_tree(
    df: DataFrame, json_col: str, tree: TreeFormat, separator: str = "-"
) -> DataFrame:
    """Explode ``json_col`` into one row per node (see ``tree_nodes``) and drop the column.

    A row without any nodes is kept, with a null ``place``.
    """
    nodes = df.withColumn(json_col, tree_nodes(col(json_col), tree, separator))
    return nodes.select("*", inline_outer(json_col)).drop(json_col)


def tree_nodes(json_col: Column, tree: TreeFormat, separator: str = "-") -> Column:
    """Return all leaf and internal nodes, or null if the JSON is invalid or has no root array.

    ``path`` joins the names from the root to the node. ``place`` holds the 1-based sibling position
    at each level: its size is the depth, and sorting by it puts parents before their children. A
    node without a name has a null path, and its descendants are skipped.
    """
    field_paths = [
        field_path.split(".") for field_path in (tree.name, tree.code, tree.children)
    ]

    def walk(roots: list) -> Iterator[tuple]:
        stack = [([], "", roots)]
        while stack:
            parent_positions, prefix, siblings = stack.pop()
            for position, node in enumerate(siblings, 1):
                name, code, children = (
                    get_nested_value(node, *keys) for keys in field_paths
                )
                positions = [*parent_positions, position]
                name = as_text(name)
                path = None if name is None else prefix + name
                yield positions, path, as_text(code)
                if path is not None and isinstance(children, list):
                    stack.append((positions, path and path + separator, children))

    def parse_nodes(text: str | None) -> list[tuple] | None:
        try:
            roots = get_nested_value(parse(text or ""), *tree.roots.split("."))
        except ValueError:
            return None
        return list(walk(roots)) if isinstance(roots, list) else None

    @arrow_udf(_NODES)
    def flatten(documents: pa.Array) -> pa.Array:
        return pa.array(map(parse_nodes, documents.to_pylist()), pa.list_(_NODE))

    return flatten(make_valid_utf8(json_col))
