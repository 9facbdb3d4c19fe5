"""Group two sets of intervals by overlap within a single task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from shelfspark.llm.arrays import expand_ranges


class Intervals(NamedTuple):
    """Sorted, non-empty, non-overlapping intervals. Ends are exclusive."""

    starts: np.ndarray
    ends: np.ndarray


class IntervalAlignment(NamedTuple):
    """The group id of each interval on both sides, and the indices of each overlapping pair."""

    a_groups: np.ndarray
    b_groups: np.ndarray
    a_linked: np.ndarray
    b_linked: np.ndarray


def coalesce(a: Intervals, b: Intervals) -> IntervalAlignment:
    """Group the intervals of ``a`` and ``b`` by overlap and list the overlapping pairs.

    Intervals are sorted by start, and a new group begins when a start is at or after all previous
    ends. Within a group, each ``a`` interval overlaps a contiguous range of ``b`` intervals: from
    the one containing its start to the last that starts before its end. There are therefore fewer
    pairs than intervals, regardless of group size.
    """
    starts = np.concatenate([a.starts, b.starts])
    ends = np.concatenate([a.ends, b.ends])
    order = np.lexsort((np.arange(len(starts)) < len(a.starts), starts))
    running_max_end = np.maximum.accumulate(ends[order])
    from_a = order < len(a.starts)
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = starts[order[1:]] >= running_max_end[:-1]
    group_ids = np.cumsum(is_group_start) - 1

    n_b_started = np.cumsum(~from_a)[from_a]
    first_overlap = n_b_started - (
        np.append(np.iinfo(np.int64).min, b.ends)[n_b_started] > a.starts
    )
    counts = np.searchsorted(b.starts, a.ends) - first_overlap
    pairs = np.repeat(np.arange(len(counts)), counts), expand_ranges(
        first_overlap, counts
    )
    return IntervalAlignment(group_ids[from_a], group_ids[~from_a], *pairs)
