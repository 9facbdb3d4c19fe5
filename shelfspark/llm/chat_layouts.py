"""Normalize chat records with different layouts into canonical turns using field fingerprints.

A DataFrame read from mixed sources has the union of all their fields, and each row populates only
those of its own layout. A hash of the row's populated field paths selects a declared ``Layout``.
Adding a layout takes one declaration, and all processing uses row-level Spark expressions.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Sequence
from hashlib import md5
from itertools import chain, combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    coalesce,
    col,
    concat_ws,
    flatten,
    lit,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

TURNS_SCHEMA = "ARRAY<STRUCT<role: STRING, text: STRING>>"


class FixedRoleTurn(NamedTuple):
    """A turn with a fixed ``role``, whose text is its non-empty fields joined by blank lines."""

    role: str
    paths: tuple[str, ...]
    is_optional: bool = False

    def is_given(self, populated_paths: Collection[str]) -> bool:
        """Return whether this turn is optional or its first field is populated."""
        return self.is_optional or self.paths[0] in populated_paths

    def turns(self, known_paths: set[str]) -> Column:
        """Build a single-turn array, or null if all fields are null."""
        values = array_compact(
            array(*(_get_text_field(path, known_paths) for path in self.paths))
        )
        turn_array = array(
            _make_turn(lit(self.role), concat_ws("\n\n", array_remove(values, "")))
        )
        return when(size(values) > 0, turn_array)


class DynamicRoleTurns(NamedTuple):
    """Turns whose role is read from a field: a single turn, or one per element for array paths."""

    role: str
    text: str
    role_names: tuple[tuple[str, str], ...] = ()

    @property
    def paths(self) -> tuple[str, ...]:
        """The source field paths."""
        return self.role, self.text

    def is_given(self, populated_paths: Collection[str]) -> bool:
        """Return whether the role or text field is populated."""
        return self.role in populated_paths or self.text in populated_paths

    def turns(self, known_paths: set[str]) -> Column:
        """Build the turn array, mapping roles via ``role_names``. Unmapped roles are unchanged."""

        def build_turn(element: Column | None) -> Column:
            role = raw_role = _get_text_field(self.role, known_paths, element)
            for alias, canonical in self.role_names:
                role = when(raw_role == alias, canonical).otherwise(role)
            return _make_turn(role, _get_text_field(self.text, known_paths, element))

        array_path, array_separator, _ = self.text.partition("[].")
        return (
            transform(array_path, build_turn)
            if array_separator
            else array(build_turn(None))
        )


class Layout(NamedTuple):
    """A chat record format, defined by the ordered ``parts`` that produce its turns."""

    name: str
    parts: tuple[FixedRoleTurn | DynamicRoleTurns, ...]

    @property
    def paths(self) -> set[str]:
        """The source field paths: ``a.b`` for a struct, ``a[].b`` for an array of structs."""
        return {path for part in self.parts for path in part.paths}

    def is_given(self, populated_paths: Collection[str]) -> bool:
        """Return whether all of the layout's required fields are populated."""
        return all(part.is_given(populated_paths) for part in self.parts)


_SYSTEM_TURN = FixedRoleTurn("system", ("system",), is_optional=True)
_ROLE_ALIASES = (("human", "user"), ("gpt", "assistant"), ("bot", "assistant"))


def _prompt_response_layout(
    name: str, prompt_paths: tuple[str, ...], response_path: str
) -> Layout:
    return Layout(
        name,
        (
            _SYSTEM_TURN,
            FixedRoleTurn("user", prompt_paths),
            FixedRoleTurn("assistant", (response_path,)),
        ),
    )


LAYOUTS = (
    Layout("turn", (DynamicRoleTurns("role", "text"),)),
    Layout(
        "messages",
        (_SYSTEM_TURN, DynamicRoleTurns("messages[].role", "messages[].content")),
    ),
    Layout(
        "conversations",
        (
            _SYSTEM_TURN,
            DynamicRoleTurns(
                "conversations[].from", "conversations[].value", _ROLE_ALIASES
            ),
        ),
    ),
    _prompt_response_layout("instruction_output", ("instruction", "input"), "output"),
    _prompt_response_layout(
        "instruction_response", ("instruction", "context"), "response"
    ),
    _prompt_response_layout("prompt_completion", ("prompt",), "completion"),
    _prompt_response_layout("prompt_response", ("prompt",), "response"),
    _prompt_response_layout("question_answer", ("question.text",), "answer.text"),
)


def normalize_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Add each record's ``fingerprint``, detected ``layout`` name and canonical ``turns``.

    Among layouts whose required fields are populated, the one covering the most populated fields is
    selected, with ties going to the first; extra fields are ignored. The fallback is the first
    layout that covers all populated fields. If that also fails, ``layout`` and ``turns`` are null.
    A record with no populated fields is recognised only if the schema allows exactly one layout.
    Null roles and texts become ''. Rows are processed independently, so duplicates and empty input
    need no special handling.
    """
    schema_paths = set(_leaf_paths(records.schema))
    candidates = [layout for layout in layouts if layout.is_given(schema_paths)]
    candidates = candidates or [
        layout for layout in layouts if layout.paths & schema_paths
    ]
    known_paths = schema_paths & set().union(*(layout.paths for layout in candidates))
    turns = lit(None).cast(TURNS_SCHEMA)
    for layout in candidates:
        parts = (
            part.turns(known_paths)
            for part in layout.parts
            if known_paths.intersection(part.paths)
        )
        layout_turns = flatten(array_compact(array(*parts)))
        turns = when(col("layout") == layout.name, layout_turns).otherwise(turns)
    return (
        records.withColumn("fingerprint", _fingerprint_paths(known_paths))
        .withColumn("layout", _select_layout(candidates, known_paths))
        .withColumn("turns", turns)
    )


def find_unrecognised_records(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return records matching no layout, for quarantine, with a ``fingerprint`` to group by."""
    return (
        normalize_turns(records, layouts)
        .filter("layout IS NULL")
        .drop("layout", "turns")
    )


def fingerprint(paths: Iterable[str]) -> str:
    """Compute the fingerprint of a record with exactly these paths populated."""
    return md5(",".join(sorted(paths)).encode(), usedforsecurity=False).hexdigest()


def _select_layout(layouts: Sequence[Layout], known_paths: set[str]) -> Column:
    min_fields = int(len(layouts) > 1)
    variants = {
        layout: list(_subsets(layout.paths & known_paths, min_fields))
        for layout in layouts
    }
    valid_variants = [
        (layout, paths)
        for layout in layouts
        for paths in variants[layout]
        if layout.is_given(paths)
    ]
    primary_matches = (
        when(
            _fingerprint_paths(layout.paths & known_paths) == fingerprint(paths),
            layout.name,
        )
        for layout, paths in sorted(
            valid_variants, key=lambda variant: -len(variant[1])
        )
    )
    fallback_matches = (
        when(col("fingerprint").isin(*map(fingerprint, variants[layout])), layout.name)
        for layout in layouts
    )
    return coalesce(*primary_matches, *fallback_matches, lit(None).cast("string"))


def _fingerprint_paths(paths: set[str]) -> Column:
    """Compute each record's ``fingerprint`` over the populated subset of ``paths``."""
    return F.md5(
        concat_ws(",", *(when(_is_populated(path), path) for path in sorted(paths)))
    )


def _leaf_paths(data_type: DataType, path: str = "") -> Iterator[str]:
    if isinstance(data_type, StructType):
        for field in data_type:
            if field.name.isidentifier():
                yield from _leaf_paths(
                    field.dataType, f"{path}.{field.name}".lstrip(".")
                )
    elif isinstance(data_type, ArrayType):
        yield from _leaf_paths(data_type.elementType, f"{path}[]")
    else:
        yield path


def _subsets(paths: set[str], min_size: int) -> Iterator[tuple[str, ...]]:
    return chain.from_iterable(
        combinations(paths, n) for n in range(min_size, len(paths) + 1)
    )


def _is_populated(path: str) -> Column:
    """Check that ``path`` is non-null. For array paths, empty arrays and null elements count."""
    return col(path.partition("[]")[0]).isNotNull()


def _get_text_field(
    path: str, known_paths: set[str], element: Column | None = None
) -> Column:
    """Read a record or array ``element`` field as a string, or null if it is not in the schema."""
    if path not in known_paths:
        return lit(None).cast("string")
    if element is None:
        return col(path).cast("string")
    for name in path.partition("[].")[2].split("."):
        element = element[name]
    return element.cast("string")


def _make_turn(role: Column, text: Column) -> Column:
    empty = lit("")
    return struct(
        coalesce(role, empty).alias("role"), coalesce(text, empty).alias("text")
    )
