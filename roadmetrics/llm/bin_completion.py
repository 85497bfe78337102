"""Pack one shard's lengths into bins using bin completion (Korf, 2002), a branch-and-bound search.

The search fills one bin at a time, starting with the largest remaining item. It branches on the undominated
completions of that bin, least waste first. A branch is pruned once its waste rules out beating the
incumbent, which starts as the best-fit packing and is improved by finishing partial solutions with best fit.
"""

from bisect import bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

Bin = list[int]


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Place each item, longest first, into the fullest bin that has room for it."""
    bins = []
    bins_by_residual = defaultdict(list)
    residual_mask = 0
    for length in sorted(lengths, reverse=True):
        if feasible_mask := residual_mask >> length:
            residual = length + (feasible_mask & -feasible_mask).bit_length() - 1
            target_bin = bins_by_residual[residual].pop()
            residual_mask ^= (not bins_by_residual[residual]) << residual
        else:
            residual, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(length)
        bins_by_residual[residual - length].append(target_bin)
        residual_mask |= 1 << (residual - length)
    return bins


def bin_count_lower_bound(lengths: Iterable[int], capacity: int) -> int:
    """Return a lower bound on the bin count, from the total length plus unfillable space in bins with large items."""
    sorted_lengths = sorted(lengths)
    waste = carry = start = 0
    for length in reversed(sorted_lengths):
        if 2 * length <= capacity:
            break
        end = bisect_right(sorted_lengths, capacity - length)
        carry += sum(sorted_lengths[start:end]) - (capacity - length)
        waste = waste + max(-carry, 0)
        carry = max(carry, 0)
        start = end
    return -(-(sum(sorted_lengths) + waste) // capacity)


def complete_bins(lengths: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Return the best packing of positive lengths found within ``max_steps``; optimal if the search ends sooner."""
    best = best_fit_decreasing(lengths, capacity)
    lower_bound = bin_count_lower_bound(lengths, capacity)
    total_length = sum(lengths)
    state = _SearchState(lengths, max_steps)
    path: list[tuple[Bin, int]] = []
    waste = 0
    branch_index = 0
    next_best_fit_depth = len(best) // 2
    while len(best) > lower_bound and state.steps > 0:
        if not state.lengths or len(path) == next_best_fit_depth:
            remaining_bins = best_fit_decreasing(state.counts.elements(), capacity)
            best = min(
                best, [bin_items for bin_items, _ in path] + remaining_bins, key=len
            )
            next_best_fit_depth += max(1, len(remaining_bins) // 3)
        max_waste = (len(best) - 1) * capacity - total_length - waste
        bin_items = next(
            islice(state.fillings(capacity, max_waste), branch_index, None), None
        )
        if bin_items:
            state.take(bin_items)
            path.append((bin_items, branch_index))
            waste = waste + capacity - sum(bin_items)
            branch_index = 0
        elif path:
            bin_items, branch_index = path.pop()
            state.put_back(bin_items)
            waste = waste - capacity + sum(bin_items)
            branch_index = branch_index + 1
        else:
            break
    return best


class _SearchState:
    """The unpacked item lengths and the search's remaining step budget."""

    def __init__(self, lengths: Sequence[int], max_steps: int):
        self.counts = Counter(lengths)
        self.lengths = sorted(self.counts)
        self.steps = max_steps

    def take(self, bin_items: Bin) -> None:
        for length in bin_items:
            self.counts[length] -= 1
            if not self.counts[length]:
                del self.lengths[bisect_right(self.lengths, length) - 1]

    def put_back(self, bin_items: Bin) -> None:
        for length in bin_items:
            if not self.counts[length]:
                insort(self.lengths, length)
            self.counts[length] += 1

    def fillings(self, capacity: int, max_waste: int) -> Iterator[Bin]:
        """Yield undominated bins that contain the largest item and waste at most ``max_waste``, fullest first."""
        self.steps -= 1
        if max_waste < 0 or not self.lengths:
            return
        largest = self.lengths[-1]
        residual = capacity - largest
        if self.counts[residual] > (residual == largest):
            yield [largest, residual]
            return
        subset_sums = self._sums(residual, largest)
        for waste in range(min(max_waste, residual) + 1):
            if subset_sums[-1] >> (residual - waste) & 1:
                candidates = self._exact(
                    [largest], residual - waste, len(subset_sums) - 1, subset_sums
                )
                yield from (
                    bin_items
                    for bin_items in candidates
                    if not self._dominated(bin_items, waste)
                )

    def _sums(self, residual: int, largest: int) -> list[int]:
        """Return bitsets where entry ``i`` marks the sums up to ``residual`` reachable with the ``i`` smallest distinct lengths."""
        subset_sums = [1]
        reachable = 1
        mask = (2 << residual) - 1
        for length in self.lengths[: bisect_right(self.lengths, residual)]:
            for _ in range(self.counts[length] - (length == largest)):
                previous = reachable
                reachable = reachable | (reachable << length) & mask
                if reachable == previous:
                    break
            subset_sums.append(reachable)
        return subset_sums

    def _exact(
        self, bin_items: Bin, target: int, num_lengths: int, subset_sums: list[int]
    ) -> Iterator[Bin]:
        """Yield each way to add exactly ``target`` using the ``num_lengths`` smallest distinct lengths, longest first."""
        self.steps -= 1
        if not target:
            yield bin_items
            return
        for index in reversed(
            range(min(num_lengths, bisect_right(self.lengths, target)))
        ):
            if self.steps <= 0 or not subset_sums[index + 1] >> target & 1:
                return
            length = self.lengths[index]
            for copies in range(
                min(self.counts[length] - (length == bin_items[0]), target // length),
                0,
                -1,
            ):
                if subset_sums[index] >> (target - copies * length) & 1:
                    yield from self._exact(
                        bin_items + [length] * copies,
                        target - copies * length,
                        index,
                        subset_sums,
                    )

    def _dominated(self, bin_items: Bin, waste: int) -> bool:
        """Check whether an unpacked item can be added, or can replace a shorter item or several of no greater total length."""
        bin_counts, all_sums, multi_item_sums = Counter(bin_items), set(), set()
        for length in bin_items[1:]:
            multi_item_sums |= {length + subtotal for subtotal in all_sums}
            all_sums |= multi_item_sums | {length}
        swap_ranges = [(subtotal, subtotal + waste) for subtotal in multi_item_sums] + [
            (subtotal + 1, subtotal + waste) for subtotal in {0, *bin_items[1:]}
        ]
        return any(
            self.counts[length] > bin_counts[length]
            for low, high in swap_ranges
            for length in self.lengths[
                bisect_right(self.lengths, low - 1) : bisect_right(self.lengths, high)
            ]
        )
