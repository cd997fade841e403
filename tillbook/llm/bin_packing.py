"""A grouping genetic algorithm for bin packing, as run on one island inside a task.

The genes are bins, not items. A packing is an array that gives each item's bin, numbered without
gaps. See Falkenauer, "A hybrid grouping genetic algorithm for bin packing", 1996.
"""

from bisect import bisect_left, insort

import numpy as np

_UNASSIGNED = -1
_MAX_INJECTED_BINS = 12
_MAX_REMOVED_BINS = 3
_MAX_SWAPS = 40


class Island:
    """A population of packings of the same items, fittest first."""

    def __init__(self, sizes: np.ndarray, capacity: int, random: np.random.Generator):
        self.sizes = sizes.astype(np.int64)
        self.capacity = capacity
        self.random = random
        self.packings: list[np.ndarray] = []
        self.fewest_possible = lower_bound(self.sizes, capacity)

    @property
    def is_solved(self) -> bool:
        return bool(self.packings) and n_bins(self.packings[0]) <= self.fewest_possible

    def admit(self, packings: list[np.ndarray], population: int) -> None:
        """Let newcomers compete. Of equally fit packings one stays, which keeps the rest varied."""
        by_fitness = {
            self._fitness(packing): packing for packing in [*self.packings, *packings]
        }
        self.packings = [
            by_fitness[fitness]
            for fitness in sorted(by_fitness, reverse=True)[:population]
        ]

    def seed(self, population: int) -> None:
        """Best-fit the items by decreasing size: once exactly, then with the sizes blurred."""
        for blur in np.linspace(0, 0.05, population):
            if not self.is_solved:
                blurred = self.sizes * self.random.normal(1, blur, len(self.sizes))
                packing = np.full(len(self.sizes), _UNASSIGNED)
                self._best_fit(packing, np.argsort(-blurred, kind="stable"))
                self.admit([packing], population)

    def breed(self, children: int, population: int) -> None:
        """Replace the least fit by children, until they run out or no bin can be saved."""
        for _ in range(children):
            if not self.is_solved:
                self.admit([self.cross(self._select(), self._select())], population)

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled bins of the donor, whole, into the receiver.

        They are chosen among those that hold items which the receiver has packed worse. The
        receiver's bins that now have duplicates are removed, and as a mutation its emptiest too.
        The items displaced by that are put back by best fit.
        """
        loads = self._loads(receiver)
        donor_loads = self._loads(donor)
        better = np.unique(donor[donor_loads[donor] > loads[receiver]])
        drawn = self.random.permutation(better)[
            : 2 * self.random.integers(1, _MAX_INJECTED_BINS + 1)
        ]
        fullest = drawn[
            np.argsort(-donor_loads[drawn], kind="stable")[: (len(drawn) + 1) // 2]
        ]
        injected = np.isin(donor, fullest, kind="table")

        emptiest = np.argsort(loads, kind="stable")[
            : self.random.integers(1, _MAX_REMOVED_BINS + 1)
        ]
        removed = np.concatenate([receiver[injected], emptiest])
        child = np.where(
            np.isin(receiver, removed, kind="table"), _UNASSIGNED, receiver
        )
        child[injected] = len(loads) + donor[injected]
        child = _renumber_bins(child)

        self._trade_down(child)
        displaced = np.flatnonzero(child == _UNASSIGNED)
        self._best_fit(
            child, displaced[np.argsort(-self.sizes[displaced], kind="stable")]
        )
        return child

    def _trade_down(self, packing: np.ndarray) -> None:
        """Swap loose items for smaller ones from bins with room, which gathers the bins' slack."""
        room = self.capacity - self._loads(packing)
        loose = np.flatnonzero(packing == _UNASSIGNED)
        offered = np.flatnonzero(np.append(room, 0)[packing] > 0)
        if not len(loose) or not len(offered):
            return
        bins = packing[offered]
        sizes = self.sizes[offered]
        for turn in self.random.integers(len(loose), size=_MAX_SWAPS):
            item = loose[turn]
            gains = self.sizes[item] - sizes
            gains[gains > room[bins]] = 0
            if gains[best := gains.argmax()] > 0:
                room[bins[best]] -= gains[best]
                packing[item], packing[offered[best]] = bins[best], _UNASSIGNED
                loose[turn], offered[best], sizes[best] = (
                    offered[best],
                    item,
                    self.sizes[item],
                )

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> None:
        """Put each item into the fullest bin that has room for it, or else into a new one."""
        room = self.capacity - self._loads(packing)
        open_bins = sorted(zip(room[room > 0].tolist(), np.flatnonzero(room).tolist()))
        count = len(room)
        for item, size in zip(items.tolist(), self.sizes[items].tolist()):
            place = bisect_left(open_bins, (size, 0))
            if place < len(open_bins):
                free, chosen = open_bins.pop(place)
            else:
                free = self.capacity
                chosen = count
                count = count + 1
            packing[item] = chosen
            if free > size:
                insort(open_bins, (free - size, chosen))

    def _select(self) -> np.ndarray:
        """The fitter of two packings drawn at random."""
        return self.packings[self.random.integers(len(self.packings), size=2).min()]

    def _fitness(self, packing: np.ndarray) -> tuple[int, int]:
        """Fewer bins first, then uneven ones: a nearly empty bin is the next to be saved."""
        loads = self._loads(packing)
        return -len(loads), int(loads @ loads)

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing - _UNASSIGNED, self.sizes)[1:].astype(np.int64)


def n_bins(packing: np.ndarray) -> int:
    return int(packing.max()) + 1


def lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """No packing has fewer bins (Martello and Toth's L2).

    For any size `s` up to half a bin, an item that leaves less room than `s` can be counted as a
    whole bin if the items below `s` are counted as nothing.
    """
    counts = np.bincount(sizes, minlength=capacity + 1)
    items_below = np.append(0, counts.cumsum())
    volume_below = np.append(0, (counts * np.arange(capacity + 1)).cumsum())
    least = np.arange(capacity // 2 + 1)
    alone = len(sizes) - items_below[capacity - least + 1]
    volume = volume_below[capacity - least + 1] - volume_below[least]
    return int(max((alone - (-volume // capacity)).max(), (2 * sizes > capacity).sum()))


def _renumber_bins(packing: np.ndarray) -> np.ndarray:
    in_use = np.bincount(packing - _UNASSIGNED)[1:] > 0
    return np.append(in_use.cumsum() - 1, _UNASSIGNED)[packing]
