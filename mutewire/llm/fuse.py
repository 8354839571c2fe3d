"""Binary fuse filters: static sets of 64-bit keys with about nine bits a key.

A key of the set is always found; another key is found once in 256 times.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Well-spread 64-bit values of the keys, different for each seed."""
    x = keys.astype(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class FuseFilter(NamedTuple):
    """Three cells in neighbouring segments xor to a key's 8-bit mark."""

    seed: int
    segment: int
    cells: np.ndarray

    def _places(self, mixed: np.ndarray) -> list[np.ndarray]:
        starts = len(self.cells) // self.segment - 2
        first = ((mixed >> np.uint64(32)) * np.uint64(starts)) >> np.uint64(32)
        return [((first + np.uint64(i)) * np.uint64(self.segment) + (mixed >> np.uint64(9 * i)) % np.uint64(self.segment)).astype(np.int64) for i in range(3)]

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """True for every key of the set and few others."""
        mixed = _mixed(keys, self.seed)
        a, b, c = self._places(mixed)
        return self.cells[a] ^ self.cells[b] ^ self.cells[c] == (mixed ^ (mixed >> np.uint64(32))).astype(np.uint8)

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        """The filter of some keys; repeats count once."""
        keys = np.unique(keys.view(np.uint64))
        count = max(len(keys), 2)
        segment = 1 << max(2, min(18, int(math.log(count) / math.log(3.33) + 2.25)))
        room = count * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(count)) + 8
        segments = max(3, math.ceil(room / segment) + 2)
        for seed in range(1, 1000):
            empty = cls(seed, segment, np.zeros(segments * segment, np.uint8))
            mixed = _mixed(keys, seed)
            places = np.stack(empty._places(mixed), 1)
            layers = _peel(places, len(empty.cells))
            if layers is not None:
                marks = (mixed ^ (mixed >> np.uint64(32))).astype(np.uint8)
                for key, cell in reversed(layers):  # a layer's cells are in no other key of the layer
                    a, b, c = places[key].T
                    empty.cells[cell] = marks[key] ^ empty.cells[a] ^ empty.cells[b] ^ empty.cells[c]
                return empty
        raise RuntimeError("no seed separates the keys")


def _peel(places: np.ndarray, cells: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Layers of keys with a cell that no key of a later layer uses; None if some keys have none."""
    keys = np.arange(len(places))
    uses = np.bincount(places.ravel(), minlength=cells)
    users = np.zeros(cells, np.int64)  # xor of the keys that use a cell: the key itself once it is alone
    for column in places.T:
        np.bitwise_xor.at(users, column, keys)
    layers, left, alone = [], len(keys), np.flatnonzero(uses == 1)
    while len(alone):
        key, first = np.unique(users[alone], return_index=True)
        layers.append((key, alone[first]))
        left -= len(key)
        touched = places[key]
        np.subtract.at(uses, touched.ravel(), 1)
        np.bitwise_xor.at(users, touched.ravel(), np.repeat(key, 3))
        alone = np.unique(touched)
        alone = alone[uses[alone] == 1]
    return layers if not left else None
