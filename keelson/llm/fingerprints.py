"""Document fingerprints from prefix polynomial hashes.

The hashes of all prefixes of a text, modulo a prime, give the hash of any span in one
step: subtract two prefixes and divide by a power of the base. Equal spans have equal
hashes wherever they stand, so a binary search over lengths finds how far two texts agree
from two given places on. A fingerprint keeps the prefix hashes at places that the text
itself selects, one in about 32 characters and more in short texts; two fingerprints can
thus be matched span by span, and an edit costs a long text no more than a short one.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

PRIME = (1 << 31) - 1
BASES = (911_382_323, 972_663_749)
INVERSES = tuple(pow(base, -1, PRIME) for base in BASES)
WINDOW = 8
#: Zero bits that select a place; texts with fewer than ``SHORT_POINTS`` such places need fewer bits.
POINT_BITS = 5
SHORT_POINTS = 64
_POINT = np.dtype([("at", "<u4"), ("level", "u1"), ("first", "<u4"), ("second", "<u4")])


@lru_cache(maxsize=16)
def _powers_table(base: int, size: int) -> np.ndarray:
    powers = np.ones(size, np.uint64)
    done, step = 1, base
    while done < size:
        more = min(done, size - done)
        powers[done : done + more] = powers[:more] * np.uint64(step) % PRIME
        done, step = done + more, step * step % PRIME
    return powers


def _powers(base: int, size: int) -> np.ndarray:
    """The first ``size`` powers of ``base``, from a table of a rounded-up size."""
    return _powers_table(base, 1 << max(12, (size - 1).bit_length()))[:size]


class PrefixHashes:
    """Prefix hashes of one text under two bases; positions are code points."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64) + 1
        self.size = len(codes)
        self.prefixes = [
            np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * _powers(b, self.size) % PRIME) % PRIME]) for b in BASES
        ]

    def span(self, start: int, end: int) -> tuple[int, ...]:
        """The hash of one span."""
        return tuple(_span(int(p[start]), int(p[end]), start, i) for p, i in zip(self.prefixes, INVERSES))

    def windows(self) -> np.ndarray:
        """The hash of the window that starts at each place, under the first base."""
        prefix = self.prefixes[0]
        inverse = _powers(INVERSES[0], max(self.size, 1))
        count = max(self.size - WINDOW + 1, 0)
        return (prefix[WINDOW:][:count] + PRIME - prefix[:count]) % PRIME * inverse[:count] % PRIME

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many code points the texts agree on from these places, by binary search."""
        low, high = 0, min(self.size - start, other.size - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, start + middle) == other.span(other_start, other_start + middle):
                low = middle
            else:
                high = middle - 1
        return low


def _span(before: int, after: int, start: int, inverse: int) -> int:
    return (after - before) * int(_powers(inverse, start + 1)[start]) % PRIME


def fingerprint_text(text: str | None) -> str:
    """The fingerprint of one text; NULL counts as empty. Equal texts have equal ones.

    A place is selected when the hash of the window there ends in at least ``level`` zero
    bits: five, or in short texts the least level that selects at most 64 places. The
    number of places thus grows with the text. Where a few characters repeat over and
    over, five-bit places count once. The end is always kept.
    """
    hashes = PrefixHashes(text or "")
    windows = hashes.windows().astype(np.int64)
    levels = np.bitwise_count((windows & -windows) - 1)
    least = int(np.searchsorted(-np.cumsum(np.bincount(levels, minlength=66)[::-1])[::-1], -SHORT_POINTS)) if len(levels) else 0
    least = min(least, POINT_BITS)
    at = np.flatnonzero(levels >= least)
    again = np.any([(at >= back) & (windows[at] == windows[np.maximum(at - back, 0)]) for back in range(1, WINDOW + 1)], axis=0)
    at = np.append(at[~again | (levels[at] < POINT_BITS)], hashes.size)
    points = np.zeros(len(at), _POINT)
    points["at"], points["level"] = at, np.append(levels[at[:-1]], 255)
    points["first"], points["second"] = (p[at] for p in hashes.prefixes)
    return base64.b64encode(bytes([least]) + points.tobytes()).decode()


def _points(fingerprint: str) -> tuple[int, np.ndarray]:
    data = base64.b64decode(fingerprint)
    return data[0], np.frombuffer(data, _POINT, offset=1)


def _neighbours(points: np.ndarray) -> tuple[list, list]:
    """Places with their prefix hashes, from the start on; length and hashes of the spans between them."""
    points = np.concatenate([np.zeros(1, _POINT), points[points["at"] > 0]])
    at, *prefixes = (points[name].astype(np.int64) for name in ("at", "first", "second"))
    starts, spans = at[:-1], [np.diff(at)]
    for prefix, inverse in zip(prefixes, INVERSES):
        spans.append(np.diff(prefix) % PRIME * _powers(inverse, int(at[-1]) + 1)[starts].astype(np.int64) % PRIME)
    return list(zip(*(x.tolist() for x in (at, *prefixes)))), list(zip(*(x.tolist() for x in spans)))


def fingerprint_likeness(one: str, two: str) -> float:
    """Share of two texts, from 0 to 1, that lies in spans found in both fingerprints.

    A span between neighbouring places of one text is looked up among those of the other;
    from there the match is extended over further places by binary search.
    """
    if one == two:
        return 1.0
    (level_a, a), (level_b, b) = _points(one), _points(two)
    least = max(level_a, level_b)
    (left, spans), (right, others) = (_neighbours(points[points["level"] >= least]) for points in (a, b))

    def span(rows: list, i: int, j: int) -> tuple[int, int, int]:
        start, end = rows[i], rows[j]
        return end[0] - start[0], *(_span(start[k + 1], end[k + 1], start[0], INVERSES[k]) for k in (0, 1))

    places = {other: j for j, other in reversed(list(enumerate(others)))}
    i = matched = 0
    while i < len(left) - 1:
        j = places.get(spans[i])
        if j is None:
            i += 1
            continue
        low, high = 1, min(len(left) - i, len(right) - j) - 1
        while low < high:
            middle = (low + high + 1) // 2
            if span(left, i, i + middle) == span(right, j, j + middle):
                low = middle
            else:
                high = middle - 1
        length = left[i + low][0] - left[i][0]
        if length >= WINDOW or least < POINT_BITS:  # in long texts shorter spans agree by chance
            matched += length
        i += low
    return min(1.0, 2 * matched / max(left[-1][0] + right[-1][0], 1))


@F.pandas_udf(StringType())
def _fingerprint(texts: pd.Series) -> pd.Series:
    return pd.Series([fingerprint_text(t) for t in texts], dtype=object)


@F.pandas_udf(DoubleType())
def _likeness(one: pd.Series, two: pd.Series) -> pd.Series:
    return pd.Series([fingerprint_likeness(a, b) if a and b else None for a, b in zip(one, two)], dtype="float64")


def fingerprint(text: Column) -> Column:
    """Column of fingerprints for a column of texts."""
    return _fingerprint(text)


def likeness(one: Column, two: Column) -> Column:
    """Likeness of two columns of fingerprints; NULL where one is missing."""
    return _likeness(one, two)
