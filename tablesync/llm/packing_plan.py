"""Plan sequence packing with non-negative least squares on the length histogram (Krell et al., 2021).

The planner only uses counts, so its memory use and run time depend on the window size, not the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-9


@dataclass(frozen=True)
class PackingOptions:
    """Options for sequence packing.

    Attributes:
        window: Maximum number of tokens per sequence.
        depth: Maximum number of pieces in a combination considered by the solver. The greedy step has no limit.
        cells: Number of length buckets per window. The solver rounds lengths up to a bucket and evaluates about
            `cells ** (depth - 1) / (depth! * (depth - 1)!)` combinations.
        max_padding: Sequences with a larger fraction of padding are concatenated and re-split, which splits one
            piece at each boundary. If set to 1, only documents longer than the window are ever split.
    """

    window: int = 4096
    depth: int = 3
    cells: int = 256
    max_padding: float = 0.02

    def __post_init__(self):
        if (
            min(self.window, self.depth, self.cells) < 1
            or not 0 <= self.max_padding <= 1
        ):
            raise ValueError(
                "window, depth and cells must be positive, and max_padding between 0 and 1"
            )


class Pattern(NamedTuple):
    """A layout shared by `repeats` sequences: `contents` holds (length, copies) pairs and `room` is the free space."""

    room: int
    contents: tuple[tuple[int, int], ...]
    repeats: int


class Slot(NamedTuple):
    """The placement of `count` pieces of the same length, starting at rank `first` within that length.

    In the concatenation of all sequences, runs of `copies` pieces start at token `base` and then every `stride` tokens.
    """

    length: int
    first: int
    count: int
    copies: int
    base: int
    stride: int


def plan_slots(histogram: Mapping[int, int], options: PackingOptions) -> list[Slot]:
    """Assign every piece to a slot, given a histogram of piece lengths up to the window size."""
    remaining = Counter(histogram)
    window = options.window
    patterns = _best_fit_decreasing(
        solve_patterns(remaining, options), remaining, window
    )
    underfilled = [
        pattern for pattern in patterns if pattern.room > options.max_padding * window
    ]
    if sum(pattern.room * pattern.repeats for pattern in underfilled) < window:
        underfilled = []

    slots, assigned_counts, base = [], Counter(), 0

    def add_slot(length: int, count: int, copies: int, start: int, stride: int) -> None:
        slots.append(
            Slot(length, assigned_counts[length], count, copies, start, stride)
        )
        assigned_counts[length] += count

    for _, contents, repeats in patterns[: len(patterns) - len(underfilled)]:
        start, base = base, base + repeats * window
        for length, copies in contents:
            add_slot(length, copies * repeats, copies, start, window)
            start += length * copies
    for _, contents, repeats in underfilled:
        for length, copies in contents:
            add_slot(length, copies * repeats, 1, base, length)
            base += length * copies * repeats
    return slots


def solve_patterns(remaining: Counter, options: PackingOptions) -> list[Pattern]:
    """Solve for each combination's repeat count, round it, and subtract the pieces used from `remaining` in place."""
    cell_width = -(-options.window // options.cells)
    capacity = options.window // cell_width
    cell_lengths = [
        range(cell * cell_width, (cell - 1) * cell_width, -1)
        for cell in range(capacity + 1)
    ]
    demand = np.array(
        [sum(remaining[length] for length in lengths) for lengths in cell_lengths],
        float,
    )
    candidates = list(
        combinations(np.flatnonzero(demand).tolist(), capacity, options.depth)
    )
    packing_matrix = np.zeros((len(candidates), capacity + 1))
    for i, cells in enumerate(candidates):
        for cell in cells:
            packing_matrix[i, cell] += 1
    # Weight residuals by token count, since short leftover pieces are easy to place.
    weights = np.arange(capacity + 1) / capacity
    solution = non_negative_least_squares(packing_matrix * weights, demand * weights)

    patterns = []
    for i in np.flatnonzero(solution):
        # Rounding and the fit itself may require more pieces than exist, so stop a combination when they run out.
        pending = round(solution[i])
        while pending and (
            contents := _pick_longest_remaining(
                [cell_lengths[cell] for cell in candidates[i]], remaining
            )
        ):
            repeats = min(
                pending,
                *(remaining[length] // copies for length, copies in contents.items()),
            )
            remaining.subtract(
                {length: copies * repeats for length, copies in contents.items()}
            )
            patterns.append(
                Pattern(
                    options.window - sum(contents.elements()),
                    tuple(contents.items()),
                    repeats,
                )
            )
            pending -= repeats
    return patterns


def combinations(sizes: list[int], total: int, depth: int) -> Iterator[tuple[int, ...]]:
    """Yield every multiset of at most `depth` of the ascending `sizes` that sums to `total`, largest first."""
    for index in reversed(
        range(bisect_left(sizes, total / depth), bisect_left(sizes, total + 1))
    ):
        size = sizes[index]
        if size == total:
            yield (size,)
        else:
            yield from (
                (size, *rest)
                for rest in combinations(sizes[: index + 1], total - size, depth - 1)
            )


def non_negative_least_squares(vectors: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the non-negative weights for `vectors` that best approximate `target` (Lawson and Hanson, 1974)."""
    solution = np.zeros(len(vectors))
    passive_set = np.zeros(0, np.intp)
    residual = target
    while len(passive_set) < len(vectors):
        gradient = vectors @ residual
        gradient[passive_set] = 0
        if gradient.max() <= _TOLERANCE * np.abs(target).max():
            break
        passive_set = np.append(passive_set, gradient.argmax())
        while True:
            basis = vectors[passive_set]
            current = solution[passive_set]
            unconstrained = np.linalg.solve(basis @ basis.T, basis @ target)
            infeasible = np.flatnonzero(unconstrained < 0)
            if not len(infeasible):
                break
            # Move towards the unconstrained optimum until the first weight reaches zero, and fix it there.
            step_sizes = current[infeasible] / (
                current[infeasible] - unconstrained[infeasible]
            )
            solution[passive_set] = np.maximum(
                current + step_sizes.min() * (unconstrained - current), 0
            )
            solution[passive_set[infeasible[step_sizes.argmin()]]] = 0
            passive_set = passive_set[solution[passive_set] > 0]
        solution[passive_set] = unconstrained
        residual, previous_error = target - unconstrained @ basis, residual @ residual
        if residual @ residual >= previous_error:
            break
    return solution


def _pick_longest_remaining(
    length_ranges: list[range], remaining: Counter
) -> Counter | None:
    """Pick the longest remaining piece from each length range, or return None if any range is exhausted."""
    selected = Counter()
    for lengths in length_ranges:
        length = next(
            (length for length in lengths if remaining[length] > selected[length]), None
        )
        if length is None:
            return None
        selected[length] += 1
    return selected


def _best_fit_decreasing(
    initial_patterns: list[Pattern], remaining: Counter, window: int
) -> list[Pattern]:
    """Pack the remaining pieces, longest first, where they leave the least free space. Return patterns fullest first.

    Identical sequences are filled together, so each length adds at most two patterns.
    """
    patterns = sorted(initial_patterns)
    for length, count in sorted(remaining.items(), reverse=True):
        while count:
            index = bisect_left(patterns, (length,))
            is_new = index == len(patterns)
            free_space, contents, repeats = (
                Pattern(window, (), count) if is_new else patterns.pop(index)
            )
            copies = min(free_space // length, count)
            n_filled = min(repeats, count // copies)
            insort(
                patterns,
                Pattern(
                    free_space - copies * length,
                    (*contents, (length, copies)),
                    n_filled,
                ),
            )
            if n_filled < repeats and not is_new:
                insort(patterns, Pattern(free_space, contents, repeats - n_filled))
            count -= n_filled * copies
    return patterns
