"""Words and word shingles of many texts at once, as 64-bit hashes.

Works on the UTF-8 bytes of an Arrow string column, without a Python object
for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

_BYTES = np.arange(256)
#: Runs of anything but ASCII white space.
SPACED = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Runs of ASCII letters and digits and of all characters beyond ASCII.
PLAIN = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x41) & (_BYTES <= 0x5A)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)

#: Bytes that are hashed at a time, so that memory doesn't grow with the text.
_BLOCK = 1 << 17
_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(20240501).integers(0, 2**64, 256, dtype=np.uint64)
_FOLDED = _VALUES.copy()
_FOLDED[0x41:0x5B] = _VALUES[0x61:0x7B]


def _powers(base: int) -> np.ndarray:
    steps = np.full(_BLOCK + 1, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


_POWERS, _INVERSES = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))


def _hashed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """One hash for the bytes from each start to its end."""
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        begin = starts[at]
        to = int(np.searchsorted(ends, begin + _BLOCK, side="right"))
        if to > at:
            part = data[begin : ends[to - 1]]
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(values[part] * _POWERS[: len(part)], out=sums[1:])
            first = starts[at:to] - begin
            hashes[at:to] = (sums[ends[at:to] - begin] - sums[first]) * _INVERSES[first]
        else:  # a word that is longer than a block
            to, total, factor = at + 1, 0, 1
            for place in range(begin, ends[at], _BLOCK):
                part = data[place : min(place + _BLOCK, ends[at])]
                total += factor * int((values[part] * _POWERS[: len(part)]).sum())
                factor = factor * int(_POWERS[_BLOCK]) % 2**64
            hashes[at] = total % 2**64
        at = to
    return mixed(hashes)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """``hashes``, ``starts`` and ``ends`` of the words, the latter as byte
    places in ``data``; text i has words ``rows[i]`` to ``rows[i + 1]`` and
    begins at byte ``texts[i]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    texts: np.ndarray
    data: np.ndarray


def words(texts: pa.Array, is_word: np.ndarray, fold_case: bool = True) -> Words:
    """Null texts have no words. With ``fold_case``, letters A-Z count as a-z."""
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    places = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    first = places[0]
    data = np.frombuffer(data, np.uint8)[first : places[-1]] if data is not None else np.empty(0, np.uint8)
    places = places - first
    inside = is_word[data]
    turns = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(data):
        turns = np.concatenate([np.zeros(int(inside[0]), np.int64), turns, np.full(int(inside[-1]), len(data))])
    cuts = np.unique(places[1:-1])
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts - 1]]  # a text that ends in a word, next to one that begins with one
    if len(cuts):
        turns = np.sort(np.concatenate([turns, cuts, cuts]))
    del inside
    starts, ends = turns[::2], turns[1::2]
    return Words(_hashed(data, starts, ends, _FOLDED if fold_case else _VALUES), starts, ends, np.searchsorted(starts, places), places, data)


def in_pieces(texts: pa.Array, most: int = 1 << 20) -> Iterator[tuple[int, pa.Array]]:
    """(first row, slice) for slices of about ``most`` bytes; a longer text
    makes one of its own."""
    sizes = pa.compute.fill_null(pa.compute.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] - sizes[at] + most, side="right")))
        yield at, texts.slice(at, to - at)
        at = to


def _factors(length: int) -> np.ndarray:
    return mixed(np.arange(1, length + 1, dtype=np.uint64)) | np.uint64(1)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for every ``length`` neighbouring words."""
    joined = np.zeros(max(len(hashes) - length + 1, 0), np.uint64)
    for i, factor in enumerate(_factors(length) if len(joined) else ()):
        joined += hashes[i : i + len(joined)] * factor
    return mixed(joined)


def shingles(found: Words, length: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text. A text with fewer words has
    the whole sequence as its only one; a text without words has none."""
    h = found.hashes
    factors = _factors(length)
    joined = runs(h, length)
    for a, b in zip(found.rows[:-1].tolist(), found.rows[1:].tolist()):
        if b - a >= length:
            yield np.unique(joined[a : b - length + 1])
        elif b > a:
            yield mixed((h[a:b] * factors[: b - a]).sum(keepdims=True) + np.uint64(b - a))
        else:
            yield np.empty(0, np.uint64)
