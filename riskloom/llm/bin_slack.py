"""Minimum bin slack packing (Gupta and Ho, 1999; Fleszar and Hindi, 2002) over a histogram of lengths.

Running time depends on the window size, not on the number of items in the histogram.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence


def generate_packing_patterns(
    histogram: Mapping[int, int], window_size: int
) -> Iterator[tuple[Counter, int]]:
    """Pack all items, yielding each pattern (item counts by length) and the number of windows that use it.

    Each pattern starts with the longest remaining item, since that is the hardest to place later, and adds
    the remaining items that minimize the window's slack. It is repeated as long as enough items remain.
    """
    remaining = {length: count for length, count in histogram.items() if count}
    lengths = sorted(remaining)
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        pattern = solve_subset_sum(lengths, remaining, window_size - longest) + Counter(
            [longest]
        )
        remaining[longest] += 1
        repeats = min(remaining[length] // copies for length, copies in pattern.items())
        for length, copies in pattern.items():
            remaining[length] -= repeats * copies
            if not remaining[length]:
                del lengths[bisect_right(lengths, length) - 1]
        yield pattern, repeats


def solve_subset_sum(
    lengths: Sequence[int], counts: Mapping[int, int], capacity: int
) -> Counter:
    """Return the multiset of `lengths`, bounded by `counts`, with the largest sum not exceeding `capacity`.

    `lengths` must be sorted ascending. Bit s of `reachable` is set if some subset sums to s. Long items are
    tried first and the search stops at an exact fit, which saves short items for later gaps.
    """
    reachable = 1
    mask = (2 << capacity) - 1
    steps = []
    for i in range(bisect_right(lengths, capacity) - 1, -1, -1):
        length = lengths[i]
        available = min(counts[length], capacity // length)
        copies = 1
        # Binary splitting: groups of 1, 2, 4, ... copies can form every count up to `available`.
        while available:
            steps.append((reachable, length, copies))
            reachable |= reachable << length * copies & mask
            available -= copies
            copies = min(2 * copies, available)
        if reachable >> capacity:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for prev_reachable, length, copies in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += copies
            total -= length * copies
    return selected
