"""Classes that define how a page kind is requested and parsed. See ``layouts`` for instances."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column
from pyspark.sql.functions import length, lit, sha2, struct, when

from shelfspark.functions.evaluation import with_bound_value
from shelfspark.functions.json_text import json_member, json_records
from shelfspark.functions.markup import Each, Field, Path, Present, from_html
from shelfspark.operators.trees import TreeFormat, tree_nodes


@dataclass(frozen=True, kw_only=True)
class PageKind(ABC):
    """Base class for a page kind, identified by ``responses.kind``.

    Attributes:
        url, form: request templates, filled from the columns of the parent row.
        required: the fields that each of the page's ``items`` must have to be valid.
        no_results: marker text that flags a page as empty, regardless of its other content.
    """

    name: str
    url: str
    form: str = ""
    required: Sequence[str] = ()
    no_results: str | None = None
    with_items: bool = True

    @abstractmethod
    def read(self, body: Column, content: Column) -> Column:
        """Parse the page into a struct of fields, or null if the page is broken."""

    def outline(self) -> Self:
        """Return a copy that skips item parsing, for jobs that only need page states and links."""
        return replace(self, with_items=False, required=())


@dataclass(frozen=True, kw_only=True)
class HtmlPage(PageKind):
    """An HTML page, considered broken if any of ``containers`` is missing.

    If the HTML is embedded in a JSON object, ``embedded_in`` is the key that holds it.
    """

    fields: Mapping[str, Field]
    containers: Sequence[Path] = ()
    embedded_in: str | None = None

    def read(self, body: Column, content: Column) -> Column:
        markup = json_member(body, self.embedded_in) if self.embedded_in else body
        fields = dict(self.fields)
        if not self.with_items:
            fields.pop("items", None)
        return from_html(markup, fields or {"readable": Present()}, self.containers)

    def for_counting(self) -> Self:
        """Return a copy that parses only the fields needed to count valid and invalid items."""
        items = self.fields["items"]
        required_fields = {name: items.fields[name] for name in self.required}
        return replace(
            self, fields={"items": Each(items.path, items.item, required_fields)}
        )


@dataclass(frozen=True, kw_only=True)
class JsonPage(PageKind):
    """A JSON object with its items in the ``member`` array; broken if invalid or missing the array.

    ``fields`` maps output field names to the items' JSON keys.
    """

    member: str
    fields: Mapping[str, str]

    def read(self, body: Column, content: Column) -> Column:
        def to_page_struct(records: Column) -> Column:
            field = (
                records.alias("items")
                if self.with_items
                else lit(True).alias("readable")
            )
            return when(records.isNotNull(), struct(field))

        return with_bound_value(
            json_records(body, self.member, self.fields), to_page_struct
        )


@dataclass(frozen=True, kw_only=True)
class TreePage(PageKind):
    """A JSON tree with one item per node; broken if invalid or missing its root nodes."""

    tree: TreeFormat

    def read(self, body: Column, content: Column) -> Column:
        nodes = tree_nodes(body, self.tree)
        return when(nodes.isNotNull(), struct(nodes.alias("items")))


@dataclass(frozen=True, kw_only=True)
class FilePage(PageKind):
    """A binary file, reduced to its size and SHA-256 digest; broken if the content is null."""

    def read(self, body: Column, content: Column) -> Column:
        size = length(content).cast("bigint")
        digest = sha2(content, 256)
        metadata = struct(size.alias("size_bytes"), digest.alias("sha256"))
        return when(content.isNotNull(), metadata)
