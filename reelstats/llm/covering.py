"""Anchor points for finding close fingerprints.

A covering code is a set of bit strings, the anchors, such that every possible
string lies within a known distance, the covering radius, of one of them. The
codes here are perfect: the balls of that radius around the anchors fill the
space without overlap, so they need the fewest anchors.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np


@dataclass(frozen=True)
class CyclicCode:
    """A perfect cyclic code: its length, generator polynomial and covering radius."""

    length: int
    generator: int
    radius: int

    def remainder(self, word: int) -> int:
        """What is left of a word after division by the generator; zero for anchors."""
        degree = self.generator.bit_length() - 1
        for shift in range(self.length - degree - 1, -1, -1):
            if word >> (shift + degree) & 1:
                word ^= self.generator << shift
        return word


#: Binary Golay code: 4,096 anchors on 23 bits. Hamming code: 2,048 anchors on 15 bits.
GOLAY = CyclicCode(23, 0b110001110101, 3)
HAMMING = CyclicCode(15, 0b10011, 1)


class Anchors:
    """Anchors on consecutive blocks of a fingerprint, one code for each block.

    Two fingerprints that differ in at most ``threshold`` bits have a string
    midway, at most ``slack = ceil(threshold / 2)`` bits from either. Within
    each block, the midway string lies within the covering radius of an
    anchor. So both fingerprints lie within the radii of that anchor but for
    ``slack`` bits over all blocks together, and :meth:`near` yields it for both.
    """

    def __init__(self, codes: list[CyclicCode], threshold: int):
        self.codes = codes
        self.slack = (threshold + 1) // 2
        self.tables = [self._table(code) for code in codes]

    def _table(self, code: CyclicCode):
        """Bit patterns that lead from a string to its anchors, by the string's remainder."""
        unit = np.array([code.remainder(1 << i) for i in range(code.length)], dtype=np.int64)
        rows = [(int(np.bitwise_xor.reduce(unit[list(bits)])) if bits else 0,
                 max(0, weight - code.radius), sum(1 << i for i in bits))
                for weight in range(code.radius + self.slack + 1)
                for bits in combinations(range(code.length), weight)]
        remainder, excess, pattern = np.array(sorted(rows), dtype=np.int64).T
        size = 1 << (code.generator.bit_length() - 1)
        upto = np.stack([np.bincount(remainder[excess <= e], minlength=size)
                         for e in range(self.slack + 1)], axis=1)
        start = np.searchsorted(remainder, np.arange(size))
        return unit, start, upto, excess, pattern

    def near(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (anchor, position of the fingerprint), all anchors of each fingerprint."""
        words = fingerprints.view(np.uint64)
        row = np.arange(len(words))
        anchor = np.zeros(len(words), dtype=np.int64)
        used = np.zeros(len(words), dtype=np.int64)
        shift = 0
        for code, (unit, start, upto, excess, pattern) in zip(self.codes, self.tables, strict=True):
            block = (words >> np.uint64(shift)).astype(np.int64) & ((1 << code.length) - 1)
            remainder = np.zeros(len(words), dtype=np.int64)
            for i, column in enumerate(unit):
                remainder ^= (block >> i & 1) * column
            count = upto[remainder[row], self.slack - used]
            again = np.repeat(np.arange(len(row)), count)
            within = np.arange(len(again)) - np.repeat(np.cumsum(count) - count, count)
            row, used, anchor = row[again], used[again], anchor[again]
            choice = start[remainder[row]] + within
            anchor = anchor << code.length | (block[row] ^ pattern[choice])
            used = used + excess[choice]
            shift += code.length
        return anchor, row


def close_links(anchor: np.ndarray, fingerprint: np.ndarray, threshold: int,
                small: int = 64) -> np.ndarray:
    """Links between fingerprints of the same anchor that differ in few enough bits.

    Rows come sorted by anchor. Returned as an array of two columns. In a
    crowded group the links are a spanning forest: they connect the same
    fingerprints as all close pairs would, in fewer rows than the group has.
    """
    first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]]) if len(anchor) else np.zeros(0, int)
    size = np.diff(np.r_[first, len(anchor)])
    group = np.repeat(np.arange(len(first)), size)
    rest = np.repeat(first + size, size) - np.arange(len(anchor)) - 1
    at = np.flatnonzero((rest > 0) & (size[group] <= small))
    found, step = [], 1
    while len(at):
        hit = at[differing_bits(fingerprint[at], fingerprint[at + step]) <= threshold]
        found.append(np.stack([hit, hit + step], axis=1))
        step += 1
        at = at[rest[at] >= step]
    pairs = np.concatenate(found) if found else np.zeros((0, 2), int)
    crowded = size > small
    crowded |= np.bincount(group[pairs[:, 0]], minlength=len(first)) > 2 if len(first) else False
    links = [fingerprint[pairs[~crowded[group[pairs[:, 0]]]]]]
    links += [spanning_forest(fingerprint[first[g]:first[g] + size[g]], threshold)
              for g in np.flatnonzero(crowded)]
    return np.concatenate(links)


def differing_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of differing bits. NumPy counts the bits of a signed number's absolute value."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def spanning_forest(fingerprint: np.ndarray, threshold: int) -> np.ndarray:
    """Links that connect exactly the fingerprints that chains of close pairs connect.

    Every fingerprint is compared with those not yet reached, so a dense group
    costs few comparisons and no pair is missed.
    """
    left, links = np.unique(fingerprint), []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            centre = queue.pop()
            close = differing_bits(left, centre) <= threshold
            if close.any():
                reached, left = left[close], left[~close]
                links.append(np.stack([np.full(len(reached), centre), reached], axis=1))
                queue.extend(reached)
    return np.concatenate(links) if links else np.zeros((0, 2), dtype=fingerprint.dtype)
