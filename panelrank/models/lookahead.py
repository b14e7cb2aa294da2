"""Guesses at the nodes that a tree is about to need, so that one job serves several levels.

A round changes the errors only a little, so a region of the rows tends to be split as it was
before. A guess only decides what is counted early. Every split is still chosen from the exact sums
of all rows, so a wrong guess costs time and never changes a tree.
"""

import heapq
from collections.abc import Iterable, Iterator, Sequence
from itertools import count
from typing import NamedTuple

from panelrank.models.blocks import Region

# The chance that a region is split as it was the last time. Earlier choices fade by as much.
_REPEAT_PROBABILITY = 0.3


class CostModel(NamedTuple):
    """The rows that could be counted in the time of an idle job, and of finding a region's rows."""

    job: float
    region: float


class SplitCandidate(NamedTuple):
    """A split after a ``level`` of a slot, and the side of it that has fewer rows."""

    slot: int
    level: int
    second_is_smaller: bool
    smaller_rows: int

    def sides(self, region: Region) -> tuple[Region, Region]:
        """The smaller and the larger part of a region."""
        smaller = self.second_is_smaller
        larger = not self.second_is_smaller
        return region | {(*self[:2], smaller)}, region | {(*self[:2], larger)}


class SplitPredictor:
    """The chances with which the regions of one fit's trees get each of their cuts next."""

    def __init__(self) -> None:
        self._chances: dict[Region, dict[SplitCandidate, float]] = {}

    def record(self, region: Region, cut: SplitCandidate) -> None:
        """Note the cut that a region got."""
        earlier = self._chances.get(region, {cut: _REPEAT_PROBABILITY})
        chances = {
            known: chance * (1 - _REPEAT_PROBABILITY)
            for known, chance in earlier.items()
        }
        self._chances[region] = chances | {
            cut: chances.get(cut, 0) + _REPEAT_PROBABILITY
        }

    def expect(self, region: Region, cuts: Sequence[SplitCandidate]) -> None:
        """Go by an estimate of a region's next cuts, the likeliest first, instead of its past."""
        self._chances[region] = {
            cut: 0.75 * 0.25**place for place, cut in enumerate(cuts)
        }

    def below(
        self, regions: Iterable[Region], levels: int, costs: CostModel
    ) -> Iterator[Region]:
        """The smaller sides of the cuts for some ``levels`` below some regions, likeliest first.

        A job is saved only if all cuts of a level were guessed, so each is worth its share of that
        job, times its chance. Those that cost more are left out.
        """
        waiting, order, regions = [], count(), list(regions)

        def offer(region: Region, reached: float, depth: int) -> None:
            for cut, chance in (
                self._chances.get(region, {}).items() if depth < levels else ()
            ):
                worth = reached * chance / (len(regions) << depth)
                if costs.region + cut.smaller_rows <= worth * costs.job:
                    entry = reached * chance, depth, cut.sides(region)
                    heapq.heappush(waiting, (-worth, next(order), entry))

        for region in regions:
            offer(region, 1.0, 0)
        while waiting:
            reached, depth, sides = heapq.heappop(waiting)[-1]
            yield sides[0]
            for side in sides:
                offer(side, reached, depth + 1)
