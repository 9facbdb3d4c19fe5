"""Parse an HTML column into a declared struct with ``from_html``, analogous to ``from_json``.

Each field specifies what to extract and from which element. Its path is a ``Tag`` or a list of
them, relative to the enclosing item, or to the page for top-level fields. An empty path selects the
item itself. A field is null if its path has no match::

    from_html(F.col("body"), {
        "heading": Text(Tag("h1")),
        "links": Each(Tag("nav"), Tag("a"), {"label": Text(), "target": Attribute("href")}),
    })
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
)

from shelfspark.functions.elements import ABSENT, Elements, Tag
from shelfspark.functions.portions import map_in_chunks

Path = Tag | Sequence[Tag]

# Parse pages in chunks of about this size, since working memory is many times the input size.
_CHUNK_BYTES = 2**20


class Field(ABC):
    """Base class for a value extracted from the element selected by a path."""

    data_type: DataType = StringType()

    def __init__(self, path: Path = ()) -> None:
        self.path = _steps(path)

    @abstractmethod
    def read(self, elements: Elements, nodes: np.ndarray) -> pa.Array:
        """Extract a value from each matched element."""


class Text(Field):
    """The element's untrimmed text content, with entities decoded."""

    def read(self, elements: Elements, nodes: np.ndarray) -> pa.Array:
        return elements.text(nodes)


class Attribute(Field):
    """The value of the named attribute; null if the attribute is missing."""

    def __init__(self, name: str, path: Path = ()) -> None:
        super().__init__(path)
        self.name = name

    def read(self, elements: Elements, nodes: np.ndarray) -> pa.Array:
        return elements.attribute(nodes, self.name)


class Classes(Field):
    """The element's class tokens in order; null if it has none."""

    data_type = ArrayType(StringType())

    def read(self, elements: Elements, nodes: np.ndarray) -> pa.Array:
        values = elements.attribute(nodes, "class").fill_null("").to_pylist()
        return pa.array(
            [value.split() or None for value in values], pa.list_(pa.string())
        )


class Present(Field):
    """True if the element exists; otherwise null, as with any other field."""

    data_type = BooleanType()

    def read(self, elements: Elements, nodes: np.ndarray) -> pa.Array:
        return pa.repeat(True, len(nodes))


class Each(Field):
    """An array with one struct of ``fields`` for every ``item`` inside ``container``."""

    def __init__(self, container: Path, item: Tag, fields: Mapping[str, Field]) -> None:
        super().__init__(container)
        self.item = item
        self.fields = fields
        self.data_type = ArrayType(_struct_type(fields))

    def read(self, elements: Elements, nodes: np.ndarray) -> pa.Array:
        offsets, items = elements.find_all(nodes, self.item)
        return pa.ListArray.from_arrays(
            offsets, _extract_fields(elements, items, self.fields)
        )


def from_html(
    html: Column, fields: Mapping[str, Field], require: Sequence[Path] = ()
) -> Column:
    """Parse each page once and return a struct of ``fields``.

    The struct is null if the page is null or any path in ``require`` has no match. Parsing never
    fails on malformed input, including invalid UTF-8.
    """
    struct_type = _struct_type(fields)
    arrow_type = to_arrow_type(struct_type)

    def read_pages(pages: Sequence[bytes]) -> pa.Array:
        elements = Elements(pages)
        has_required = np.ones(len(pages), bool)
        for path in require:
            has_required &= elements.find(elements.roots, _steps(path)) != ABSENT
        return _scatter_with_nulls(
            _extract_fields(elements, elements.roots[has_required], fields),
            has_required,
        )

    def read_chunk(chunk: pa.Array) -> pa.Array:
        pages = np.array(_repair_encoding(chunk.drop_null()))
        if len(pages) == 0:
            return pa.nulls(len(chunk), arrow_type)
        return _scatter_with_nulls(read_pages(pages), np.array(chunk.is_valid())).cast(
            arrow_type
        )

    def read_html(batch: pa.Array) -> pa.Array:
        return map_in_chunks(read_chunk, batch, _CHUNK_BYTES)

    return arrow_udf(read_html, struct_type)(html.cast("binary"))


def _repair_encoding(pages: pa.Array) -> pa.Array:
    try:
        pages.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [page.decode(errors="replace").encode() for page in pages.to_pylist()]
        )
    return pages


def _extract_fields(
    elements: Elements, items: np.ndarray, fields: Mapping[str, Field]
) -> pa.Array:
    columns = []
    for field in fields.values():
        nodes = elements.find(items, field.path)
        has_match = nodes != ABSENT
        columns.append(
            _scatter_with_nulls(field.read(elements, nodes[has_match]), has_match)
        )
    return pa.StructArray.from_arrays(columns, list(fields))


def _scatter_with_nulls(values: pa.Array, valid_mask: np.ndarray) -> pa.Array:
    """Scatter ``values`` to the positions where ``valid_mask`` is true, with nulls elsewhere."""
    return values.take(pa.array(np.cumsum(valid_mask) - 1, mask=~valid_mask))


def _steps(path: Path) -> tuple[Tag, ...]:
    return (path,) if isinstance(path, Tag) else tuple(path)


def _struct_type(fields: Mapping[str, Field]) -> StructType:
    if not fields:
        raise ValueError("declare at least one field")
    return StructType(
        [StructField(name, field.data_type) for name, field in fields.items()]
    )
