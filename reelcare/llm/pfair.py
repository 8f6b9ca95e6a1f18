"""Proportionate-fair (Pfair) scheduling of a single stream (Baruah et al. 1996), for any range of slots.

Block ``j`` of a source with weight ``w`` is released at slot ``floor(j / w)`` and due before ``ceil((j + 1) / w)``.
Earliest-deadline-first scheduling meets every deadline, so after any number of slots each source is less than one
block from its target share. Scheduling uses only integer arithmetic. Sources of equal weight have the same release
times and deadlines; they are grouped into a *lane* and served round-robin.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from heapq import heapify, heappop, heappush
from math import lcm


class Schedule:
    """Pfair schedule over lanes of ``members`` equally weighted sources. Deadline ties go to the lowest lane index."""

    def __init__(self, weights: Sequence[Fraction], members: Sequence[int]):
        scale = lcm(*(weight.denominator for weight in weights))
        self.parts = [int(weight * scale) for weight in weights]
        self.members = list(members)
        self.whole = sum(
            scaled_weight * count
            for scaled_weight, count in zip(self.parts, self.members)
        )

    def weight(self, lane: int) -> float:
        """Return the fraction of the stream allocated to each source in a lane."""
        return self.parts[lane] / self.whole

    def release(self, lane: int, block: int) -> int:
        """Return the earliest slot in which a block can be scheduled."""
        return block * self.whole // self.parts[lane]

    def deadline(self, lane: int, block: int) -> int:
        """Return the slot before which a block must be scheduled."""
        return -(-(block + 1) * self.whole // self.parts[lane])

    def due(self, lane: int, slot: int) -> int:
        """Return how many blocks per source in a lane are due before a slot. At most one more can be scheduled early."""
        return slot * self.parts[lane] // self.whole

    def slots(
        self, start_slot: int, end_slot: int
    ) -> Iterator[tuple[int, int, int, int, int, int]]:
        """Yield ``(slot, lane, member, block, release, deadline)`` for each slot in ``[start_slot, end_slot)``.

        Earlier slots only determine which blocks not yet due by ``start_slot`` were scheduled early, and those
        blocks only use slots that no due block needs. It is therefore enough to replay from their earliest release
        time with the correct number of pending blocks, regardless of which blocks those are.
        """
        lanes = range(len(self.parts))
        replay_start = min(
            self.release(lane, self.due(lane, start_slot)) for lane in lanes
        )
        served_counts = [
            self.due(lane, replay_start) * self.members[lane] for lane in lanes
        ]
        release_heap = [
            (self.release(lane, self.due(lane, replay_start)), lane) for lane in lanes
        ]
        ready_heap = []
        heapify(release_heap)
        for slot in range(sum(served_counts), end_slot):
            while release_heap and release_heap[0][0] <= max(slot, replay_start - 1):
                release, lane = heappop(release_heap)
                heappush(
                    ready_heap,
                    (
                        self.deadline(lane, served_counts[lane] // self.members[lane]),
                        lane,
                        release,
                    ),
                )
            deadline, lane, release = ready_heap[0]
            block, member = divmod(served_counts[lane], self.members[lane])
            served_counts[lane] += 1
            if member == self.members[lane] - 1:
                heappop(ready_heap)
                heappush(release_heap, (self.release(lane, block + 1), lane))
            if slot >= start_slot:
                yield slot, lane, member, block, release, deadline
