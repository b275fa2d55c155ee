"""Binary fuse filters: compact, static set membership with no false negatives.

A filter is built once over a fixed set of 64-bit keys and takes about nine bits per key.
A key of the set always passes; another key passes about once in 256 times. Each key owns
three slots in neighbouring segments, and the fingerprints there combine to its own. The
segment sizes follow the formula published for these filters (Graf and Lemire, 2022).
"""

import math
from dataclasses import dataclass

import numpy as np

from spokewise.llm.words import mix


@dataclass
class FuseFilter:
    seed: int
    segment: int
    segments: int
    slots: np.ndarray

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Which of the keys may be in the set."""
        if not len(self.slots):
            return np.zeros(len(keys), dtype=bool)
        places, prints = _places(keys, self.seed, self.segment, self.segments)
        return prints == self.slots[places[0]] ^ self.slots[places[1]] ^ self.slots[places[2]]


def _places(keys, seed, segment, segments):
    hashes = mix(keys + np.uint64(seed))
    start = ((hashes >> np.uint64(32)) * np.uint64(segments * segment)) >> np.uint64(32)
    inner = np.uint64(segment - 1)
    second = (start + np.uint64(segment)) ^ ((hashes >> np.uint64(18)) & inner)
    third = (start + np.uint64(2 * segment)) ^ (hashes & inner)
    return np.stack([start, second, third]).astype(np.int64), (mix(hashes) & np.uint64(255)).astype(np.uint8)


def build_filter(keys: np.ndarray) -> FuseFilter:
    """Build the filter of a set of 64-bit keys; repeated keys count once."""
    keys = np.unique(keys.astype(np.uint64))
    n = len(keys)
    if not n:
        return FuseFilter(0, 0, 0, np.zeros(0, np.uint8))
    segment = min(1 << 18, 1 << max(2, int(math.log(n) / math.log(3.33) + 2.25)))
    factor = max(1.125, 0.875 + 0.25 * math.log(1_000_000) / math.log(max(n, 2)))
    segments = max(1, -(-int(n * factor) // segment) - 2)
    seed = 1
    while True:
        places, prints = _places(keys, seed, segment, segments)
        rounds = _peel(places, (segments + 2) * segment)
        if rounds is not None:
            break
        seed += 1
        if seed % 8 == 0:
            segments += 1
    slots = np.zeros((segments + 2) * segment, np.uint8)
    for own, slot in reversed(rounds):
        others = slots[places[0, own]] ^ slots[places[1, own]] ^ slots[places[2, own]]
        slots[slot] = prints[own] ^ others ^ slots[slot]
    return FuseFilter(seed, segment, segments, slots)


def _peel(places: np.ndarray, size: int):
    """Take keys that have a slot to themselves, again and again.

    Returns a list of (keys, their slots), or None if keys remain that share every slot.
    """
    count = np.bincount(places.ravel(), minlength=size)
    held = np.zeros(size, dtype=np.int64)  # the sum of a slot's keys: the key itself once it is alone
    for row in places:
        np.add.at(held, row, np.arange(places.shape[1]))
    left, rounds, free = places.shape[1], [], np.flatnonzero(count == 1)
    while len(free):
        own, first = np.unique(held[free], return_index=True)
        rounds.append((own, free[first]))
        left -= len(own)
        for row in places[:, own]:
            np.subtract.at(count, row, 1)
            np.subtract.at(held, row, own)
        touched = np.unique(places[:, own])
        free = touched[count[touched] == 1]
    return None if left else rounds
