"""DartMinHash: sparse signatures of weighted sets, of which two agree as often as the sets overlap.

Each element owns a region as wide as its weight. Darts hit it at random ranks, at the same places in
every set that holds the element; each dart also belongs to one coordinate. A set's value at a
coordinate is the earliest dart that lands in the set's regions. The work is one draw for each
element and a few for each coordinate, instead of one for each pair of both.
"""

from __future__ import annotations

import numpy as np

from tallyfold.llm.hashing import mixed

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _darts(seeds: np.ndarray, until: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All darts that hit regions of width one before rank ``until``: region, rank and random bits."""
    region, rank = np.arange(len(seeds)), np.zeros(len(seeds))
    found, at, ahead = [], 0, max(1, int(until))
    while len(region):
        steps = np.arange(at + 1, at + ahead + 1, dtype=np.uint64) * _STEP
        bits = mixed(seeds[region, None] + steps)
        ranks = rank[:, None] - np.log(((bits >> np.uint64(11)) + np.uint64(1)) * 2.0**-53).cumsum(axis=1)
        inside = ranks < until
        row, column = np.nonzero(inside)
        found.append((region[row], ranks[row, column], bits[row, column]))
        going = inside[:, -1]
        region, rank, at = region[going], ranks[going, -1], at + ahead
    return tuple(np.concatenate(part) for part in zip(*found))


def signature(elements: np.ndarray, size: int, weights: np.ndarray | None = None) -> np.ndarray:
    """The ranks of the earliest dart at each of ``size`` coordinates, for a set with any element.

    ``elements`` are distinct 64-bit hashes, ``weights`` positive numbers, one for each if left out.
    The share of equal values estimates the weighted Jaccard similarity of two sets.
    """
    width = np.ones(len(elements)) if weights is None else np.asarray(weights, float)
    # A region wider than one is cut into pieces of width one, the last of which may be narrower.
    pieces = np.ceil(width).astype(np.int64)
    owner = np.repeat(np.arange(len(elements)), pieces)
    piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    seeds = mixed(elements[owner] + piece.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    room = width[owner] - piece
    until = size * (np.log(size) + 3) / width.sum()
    while True:
        region, rank, bits = _darts(seeds, until)
        bits = mixed(bits)
        lands = (bits >> np.uint64(32)) * 2.0**-32 < room[region]
        earliest = np.full(size, np.inf)
        np.minimum.at(earliest, (bits[lands] & np.uint64(0xFFFFFFFF)) % np.uint64(size), rank[lands])
        if np.isfinite(earliest).all():
            return earliest
        until *= 2


def band_keys(values: np.ndarray, bands: int) -> np.ndarray:
    """One hash for each band of a signature; equal where all values of the band are equal."""
    rows = values.view(np.uint64).reshape(bands, -1)
    keys = np.arange(bands, dtype=np.uint64)
    for column in rows.T:
        keys = mixed(keys * _STEP + column)
    return keys
