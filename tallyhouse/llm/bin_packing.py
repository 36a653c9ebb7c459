"""Bin packing on a histogram of sizes.

Items of equal size are interchangeable, so any input is represented by at most ``capacity`` counts,
and a packing by a few patterns per size. The running time depends only on the capacity.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import islice, repeat
from typing import NamedTuple


class BinPattern(NamedTuple):
    """``bins`` identical bins, each holding the ``(size, copies)`` of ``contents`` in order."""

    contents: tuple[tuple[int, int], ...]
    bins: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Pack all items, using dominance reduction first and best-fit decreasing for the rest."""
    fixed_patterns, remaining = reduce_by_dominance(histogram, capacity)
    return fixed_patterns + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], Counter[int]]:
    """Return bin patterns that belong to some optimal packing, and the remaining items.

    This is the reduction of Martello and Toth, "Lower bounds and reduction procedures for the bin
    packing problem" (1990). One feasible set dominates another if the other can be partitioned into
    subsets that each fit in place of a separate item of the first. A set of up to three items that
    dominates all others containing a given item is fixed as a bin. Removing items only eliminates
    competing sets, so the same set is fixed as many times as the counts allow.
    """
    remaining = +Counter(histogram)
    fixed_patterns = []
    sizes, previous_count = sorted(remaining), None
    while previous_count != len(fixed_patterns):
        previous_count = len(fixed_patterns)
        for size in sizes[::-1]:
            while remaining[size] and (
                dominant_bin := _find_dominant_bin(size, remaining, sizes, capacity)
            ):
                contents = Counter(dominant_bin)
                num_bins = min(
                    remaining[item] // copies for item, copies in contents.items()
                )
                fixed_patterns.append(BinPattern(tuple(contents.items()), num_bins))
                remaining.subtract(
                    {item: num_bins * copies for item, copies in contents.items()}
                )
                sizes = [item for item in sizes if remaining[item]]
    return fixed_patterns, +remaining


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[BinPattern]:
    """Pack each item, largest first, into the fullest bin that has space for it.

    Once a bin receives an item, it remains the best fit for items of that size until it runs out of
    space. Identical items are therefore assigned to identical bins in bulk.
    """
    by_free_space: list[tuple[int, BinPattern]] = []
    for size, count in sorted(histogram.items(), reverse=True):
        while count:
            index = bisect_left(by_free_space, (size,))
            empty_bins = (capacity, BinPattern((), count))
            free_space, (contents, num_bins) = (
                by_free_space.pop(index) if index < len(by_free_space) else empty_bins
            )
            copies = min(free_space // size, count)
            num_used = min(num_bins, count // copies)
            count -= num_used * copies
            insort(
                by_free_space,
                (
                    free_space - copies * size,
                    BinPattern((*contents, (size, copies)), num_used),
                ),
            )
            if contents and num_used < num_bins:
                insort(
                    by_free_space,
                    (free_space, BinPattern(contents, num_bins - num_used)),
                )
    return [pattern for _, pattern in by_free_space]


def _find_dominant_bin(
    item: int, remaining: Counter[int], sizes: list[int], capacity: int
) -> tuple[int, ...] | None:
    """Return the sizes in a dominant bin containing ``item``, or None if none is easily proven."""

    def iter_available(indices: range, excluded: tuple[int, ...]) -> Iterator[int]:
        for size in map(sizes.__getitem__, indices):
            yield from repeat(size, remaining[size] - excluded.count(size))

    def find_largest(max_size: int, *excluded: int) -> int:
        return next(
            iter_available(
                range(bisect_right(sizes, max_size))[::-1], (item, *excluded)
            ),
            0,
        )

    def can_fit(count: int, larger_than: int = 0) -> bool:
        indices = range(bisect_right(sizes, larger_than), len(sizes))
        smallest = list(islice(iter_available(indices, (item,)), count))
        return len(smallest) == count and sum(smallest) <= free_space

    free_space = capacity - item
    first = find_largest(free_space)
    if not first:
        return (item,)
    if first == free_space or not can_fit(2):
        return (item, first)
    if can_fit(3):
        return None
    smaller_sizes = (
        size
        for size in sizes
        if 2 * size <= free_space and remaining[size] > (size == item)
    )
    if all(
        size + find_largest(free_space - size, size) <= first for size in smaller_sizes
    ):
        return (item, first)
    second = find_largest(free_space - first, first)
    return (
        (item, first, second) if second and not can_fit(2, larger_than=second) else None
    )
