"""Lenient, vectorized HTML parsing and element lookup for ``from_html``.

Shop pages are not well formed, which rules out Spark's ``xpath``. An end tag closes the nearest
open element with that name and all its descendants. Unmatched end tags are ignored, and the end of
the page closes any remaining elements. Comments, scripts and styles yield no elements or text.

Parsing is the most expensive step of every job, so it operates on whole Arrow buffers. Tags are
highly repetitive, so Python processes each distinct tag once, and otherwise only irregular markup.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from html import unescape

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_VOID_ELEMENTS = (
    "area base br col embed hr img input link meta param source track wbr".split()
)

# A tag that is guaranteed to end at its first ">".
_PLAIN_TAG = r"""^</?[a-zA-Z](?:[^<>="']|="[^<>"]*"|='[^<>']*')*>$"""
_RAW_TEXT_TAG = r"^<(?i:script|style)"
_ANY_MARKUP = re.compile(
    rb"""<(?:
          (?: (?i:(script|style))(?=[\s/>]) | /?[a-zA-Z][^\s/>]*+ )  # tag name
          (?: [^>=]++ | = \s*+ (?: "[^"]*+" | '[^']*+' | [^\s>]*+ ) )*+ >
          (?(1) .*? (?= </(?i:\1)[\s/>] | \Z ) )                     # script or style body
        | !-- .*? (?: --> | \Z )                                     # comment
        | [!?] [^>]*+ >?                                             # doctype
        | (?P<cut_off> /?[a-zA-Z] .* )                               # tag without an end
    )""",
    re.DOTALL | re.VERBOSE,
)
_NAME = r"^<(?P<slash>/?)(?P<name>[a-zA-Z][^\s/>]*)|"
# A trailing slash closes the element, unless it is part of an unquoted attribute value.
_SELF_CLOSING = r"""^(?:[^=]|=\s*(?:"[^"]*"|'[^']*'|[^\s"']\S*\s))*/>$"""
_ATTRIBUTE_VALUE = r"""(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+)))?+"""
_ANY_ATTRIBUTE = r"""[^\s/=>]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+[\s/=]*+"""
_LONG_NUMERIC_ENTITY = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# Fall back to a sequential scan when the ratio of adjacent pairs to unpaired tags is below this.
_FULL_SCAN_THRESHOLD = 0.05

ABSENT = -1


@dataclass(frozen=True)
class Tag:
    """One step of a selector. An element matches if it meets all specified conditions.

    Specify tag and attribute names in lowercase; they are matched case-insensitively.

    Attributes:
        has_class: one of the element's class tokens.
        classes: all of the element's class tokens, in order.
        attribute: an attribute name and its exact value.
        token: an attribute name and one of its space-separated tokens.
        child: match direct children only, not all descendants.
        nth: which match to select in a path; 1 is the first and -2 is the second to last.
    """

    name: str
    id: str | None = None
    has_class: str | None = None
    classes: str | None = None
    attribute: tuple[str, str] | None = None
    token: tuple[str, str] | None = None
    child: bool = False
    nth: int = 1

    def conditions(self) -> list[tuple[str, str, Callable[[str, str], bool]]]:
        """Return an (attribute name, expected value, predicate) tuple per specified condition."""
        candidates = [
            ("id", self.id, str.__eq__),
            ("class", self.has_class, _has_token),
            (
                "class",
                self.classes,
                lambda value, wanted: value.split() == wanted.split(),
            ),
            (*(self.attribute or ("", None)), str.__eq__),
            (*(self.token or ("", None)), _has_token),
        ]
        return [
            (name, wanted, predicate)
            for name, wanted, predicate in candidates
            if wanted is not None
        ]


class Elements:
    """An index of the HTML elements in a batch of UTF-8 pages.

    Pages are concatenated, and a *node* is the index of a start tag among all their tags. An
    element spans from its node to the tag that closes it, so its descendants form a contiguous
    range found by binary search. An empty sentinel tag at each page boundary closes one page and is
    the root node of the next; ``roots`` lists these nodes. Tags are dictionary-encoded: identical
    tags share a *tag id* and are parsed once.
    """

    def __init__(self, pages: Sequence[bytes]) -> None:
        markup = bytearray().join(pages)
        page_offsets = np.cumsum([0, *map(len, pages)])
        starts, stops = _locate_tags(markup, page_offsets)
        positions = np.searchsorted(starts, page_offsets)
        starts = np.insert(starts, positions, page_offsets)
        stops = np.insert(stops, positions, page_offsets)
        boundary_nodes = positions + np.arange(len(positions))
        self.roots = boundary_nodes[:-1]

        self._pieces = _split_markup(markup, starts, stops)
        tags = self._pieces[::2].dictionary_encode()
        self._tags = tags.dictionary
        self._tag_ids = tags.indices.to_numpy()
        self._start_tag_names, codes = _parse_tag_names(self._tags)
        self._ends = _find_element_ends(codes[self._tag_ids], boundary_nodes)
        self._matches: dict[Tag, np.ndarray] = {}

    def find(self, nodes: np.ndarray, path: Sequence[Tag]) -> np.ndarray:
        """Return the element at ``path`` relative to each node, or ``ABSENT`` if none matches."""
        for tag in path:
            matches, starts, stops = self._matches_inside(nodes, tag)
            indices = starts + tag.nth - 1 if tag.nth > 0 else stops + tag.nth
            has_match = (starts <= indices) & (indices < stops) & (nodes != ABSENT)
            nodes = np.full(len(nodes), ABSENT)
            nodes[has_match] = matches[indices[has_match]]
        return nodes

    def find_all(self, nodes: np.ndarray, tag: Tag) -> tuple[np.ndarray, np.ndarray]:
        """Return the matches in each node in document order, as list array offsets and values."""
        matches, starts, stops = self._matches_inside(nodes, tag)
        offsets, positions = _expand_ranges(starts, stops)
        return offsets, matches[positions]

    def text(self, nodes: np.ndarray) -> pa.Array:
        """Return the text content of each node, untrimmed and joined without separators."""
        offsets, tags = _expand_ranges(nodes, self._ends[nodes])
        segments = self._pieces.take(2 * tags + 1).cast(pa.string())
        has_entity = pc.match_substring(segments, "&")
        decoded = pa.array(
            map(_unescape, segments.filter(has_entity).to_pylist()), pa.string()
        )
        segments = pc.replace_with_mask(segments, has_entity, decoded)
        return pc.binary_join(pa.ListArray.from_arrays(offsets, segments), "")

    def attribute(self, nodes: np.ndarray, name: str) -> pa.Array:
        """Return the named attribute of each node: null if missing, or '' if it has no value."""
        tag_ids, inverse_indices = np.unique(self._tag_ids[nodes], return_inverse=True)
        return pa.array(self._values(tag_ids, name), pa.string()).take(inverse_indices)

    def _values(self, tag_ids: np.ndarray, name: str) -> list[str | None]:
        attr_pattern = rf"(?i:{re.escape(name)})(?![^\s/=>]){_ATTRIBUTE_VALUE}"
        pattern = re.compile(
            rf"<[^\s/>]++[\s/=]*+(?:{_ANY_ATTRIBUTE})*?{attr_pattern}", re.ASCII
        )
        matches = map(pattern.match, np.array(self._tags.take(tag_ids)))
        values = (
            match and (match[1] or match[2] or match[3] or "") for match in matches
        )
        return [
            _unescape(value) if value and "&" in value else value for value in values
        ]

    def _matches_inside(self, nodes: np.ndarray, tag: Tag) -> tuple[np.ndarray, ...]:
        """Return all matches, and the start and stop indices of those inside each node."""
        if tag not in self._matches:
            self._matches[tag] = np.flatnonzero(
                np.isin(self._tag_ids, self._matching_tags(tag))
            )
        matches = keys = self._matches[tag]
        depth_offset = 0
        if tag.child:
            # Sort by depth first so that a node's direct children also form a contiguous range.
            keys = np.sort(self._depths[matches] * len(self._ends) + matches)
            matches = keys % len(self._ends)
            depth_offset = (self._depths[nodes] + 1) * len(self._ends)
        starts = np.searchsorted(keys, depth_offset + nodes, "right")
        return (
            matches,
            starts,
            np.maximum(starts, np.searchsorted(keys, depth_offset + self._ends[nodes])),
        )

    def _matching_tags(self, tag: Tag) -> np.ndarray:
        tag_ids = np.flatnonzero(pc.equal(self._start_tag_names, tag.name))
        for name, wanted, predicate in tag.conditions():
            # Prefilter to skip parsing most tags: a match needs the word or an entity encoding it.
            word = re.escape(max(wanted.split(), key=len, default=""))
            is_candidate = pc.match_substring_regex(
                self._tags.take(tag_ids), f"&|{word}"
            )
            tag_ids = tag_ids.compress(is_candidate)
            values = self._values(tag_ids, name)
            tag_ids = tag_ids.compress(
                [v is not None and predicate(v, wanted) for v in values]
            )
        return tag_ids

    @cached_property
    def _depths(self) -> np.ndarray:
        nodes = np.arange(len(self._ends))
        is_opening = self._ends > nodes
        return (
            np.cumsum(
                is_opening - np.bincount(self._ends[is_opening], minlength=len(nodes))
            )
            - is_opening
        )


def _locate_tags(
    markup: bytearray, page_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop offsets of each tag. A comment, script or style counts as one tag.

    Every "<" starts a candidate tag that extends to the next bracket. The full regex runs only on
    candidates that are not plain tags, and any candidates inside its match are discarded.
    """
    characters = np.frombuffer(markup, np.uint8)
    brackets = np.flatnonzero((characters == ord("<")) | (characters == ord(">")))
    is_opening = characters[brackets] == ord("<")
    starts = brackets[is_opening]
    page_ends = np.repeat(
        page_offsets[1:], np.diff(np.searchsorted(starts, page_offsets))
    )
    next_bracket = np.append((brackets + ~is_opening)[1:], len(markup))
    stops = np.minimum(next_bracket[np.flatnonzero(is_opening)], page_ends)

    candidates = _split_markup(markup, starts, stops)[::2].dictionary_encode()
    is_plain = pc.and_not(
        pc.match_substring_regex(candidates.dictionary, _PLAIN_TAG),
        pc.match_substring_regex(candidates.dictionary, _RAW_TEXT_TAG),
    )
    last_match_end = 0
    for index in pc.indices_nonzero(
        pc.invert(is_plain).take(candidates.indices)
    ).to_pylist():
        if starts[index] >= last_match_end:
            match = _ANY_MARKUP.match(markup, starts[index], page_ends[index])
            stops[index] = last_match_end = match.end() if match else starts[index]
            if match and match["cut_off"]:
                # Browsers drop unterminated tags. Mark it as a comment so that it opens no element.
                markup[starts[index] + 1] = ord("!")
    is_tag = stops > starts
    is_tag[1:] &= starts[1:] >= np.maximum.accumulate(stops)[:-1]
    return starts[is_tag], stops[is_tag]


def _parse_tag_names(tags: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the start tag names ('' for other tags) and a signed code for each tag.

    The code's magnitude identifies the tag name. It is positive if the tag opens an element,
    negative if it closes one, and 0 if it does neither.
    """
    slashes, names = pc.extract_regex(tags, _NAME).flatten()
    names = pc.ascii_lower(names)
    is_end_tag = pc.equal(slashes, "/")
    is_standalone = pc.or_(
        pc.is_in(names, pa.array(["", *_VOID_ELEMENTS])),
        pc.and_not(pc.match_substring_regex(tags, _SELF_CLOSING), is_end_tag),
    )
    sign = np.select([np.array(is_standalone), np.array(is_end_tag)], [0, -1], 1)
    codes = sign * (1 + names.dictionary_encode().indices.to_numpy())
    return pc.if_else(is_end_tag, "", names), codes


def _find_element_ends(codes: np.ndarray, boundary_nodes: np.ndarray) -> np.ndarray:
    """Return the index of the tag that closes each node, or its own index for a standalone tag."""
    ends = np.arange(len(codes))
    ends[boundary_nodes[:-1]] = boundary_nodes[1:]
    affects_nesting = codes != 0
    affects_nesting[boundary_nodes] = True
    unpaired = np.flatnonzero(affects_nesting)

    # Resolve well-formed markup innermost first by repeatedly pairing adjacent start and end tags.
    while True:
        left = codes[unpaired[:-1]]
        right = codes[unpaired[1:]]
        pairs = np.flatnonzero((left > 0) & (left == -right))
        if len(pairs) < _FULL_SCAN_THRESHOLD * len(unpaired):
            break
        ends[unpaired[pairs]] = unpaired[pairs + 1]
        unpaired = np.delete(unpaired, np.concatenate([pairs, pairs + 1]))

    # Only page boundaries have code 0 here. They match no open element, so they unwind the stack.
    stack, open_count = [], defaultdict(int)
    for node, code in zip(unpaired.tolist(), codes[unpaired].tolist()):
        if code > 0:
            stack.append((node, code))
            open_count[code] += 1
        elif code == 0 or open_count[-code]:
            closed_code = None
            while stack and closed_code != -code:
                start_node, closed_code = stack.pop()
                open_count[closed_code] -= 1
                ends[start_node] = node
    return ends


def _split_markup(markup: bytearray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """Return a zero-copy view of ``markup`` that alternates each tag with the text following it."""
    offsets = np.append(np.column_stack([starts, stops]), len(markup))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(markup)]
    return pa.Array.from_buffers(pa.large_string(), 2 * len(starts), buffers)


def _expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open integer ranges into list array offsets and values."""
    offsets = np.append(0, np.cumsum(stops - starts))
    return offsets, np.arange(offsets[-1]) + np.repeat(
        starts - offsets[:-1], stops - starts
    )


def _has_token(value: str, wanted: str) -> bool:
    return wanted in value.split()


def _unescape(text: str) -> str:
    # ``unescape`` raises on very long numeric entities. Truncate to 8 digits, still out of range.
    return unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text))
