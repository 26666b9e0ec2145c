"""Words of many texts at once, as numpy arrays of 64-bit names.

A name is a hash of the word's bytes, so every task gives equal words the same
name without talking to the others, and names of longer sequences are made
from the names of their halves."""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U = np.uint64
BLANKS = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALNUM = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
_BASE = 0x9E3779B97F4A7C13
_SPAN = 1 << 21


def mix(a: np.ndarray, b: np.ndarray | int = 0) -> np.ndarray:
    """A 64-bit name for the ordered pair (a, b)."""
    with np.errstate(over="ignore"):
        x = a * U(0x9E3779B97F4A7C15) + (b if isinstance(b, np.ndarray) else U(b))
        x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
        x = (x ^ (x >> U(29))) * U(0xC2B2AE3D27D4EB4F)
        return x ^ (x >> U(32))


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2^64 and their inverses."""
    with np.errstate(over="ignore"):
        up = np.cumprod(np.r_[U(1), np.full(_SPAN, _BASE, U)])
        down = np.cumprod(np.r_[U(1), np.full(_SPAN, pow(_BASE, -1, 1 << 64), U)])
    return up, down


@lru_cache(maxsize=4)
def _byte_tables(separators: bytes, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    folded = np.arange(256)
    if lower:
        folded[65:91] += 32
    value = mix(np.arange(1, 257, dtype=U))[folded]
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    return value, inside[folded]


class Words(NamedTuple):
    data: np.ndarray    #: bytes of all texts, one blank after each
    begin: np.ndarray   #: where each text starts in ``data``, and the length of ``data`` at the end
    first: np.ndarray   #: index of each text's first word, and the number of words at the end
    start: np.ndarray   #: where each word starts in ``data``
    end: np.ndarray
    name: np.ndarray    #: 64-bit name of each word

    def doc(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes with one blank after each, and where each starts
    (with the total length at the end). A null text is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    begin = np.zeros(len(texts) + 1, np.int64)
    np.cumsum(sizes + 1, out=begin[1:])
    rows = pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts)
    whole = pc.binary_join(rows, pa.scalar(" ", pa.large_string()))[0].as_buffer() if len(texts) else b""
    return np.frombuffer(bytes(whole) + b" " * (len(texts) > 0), np.uint8), begin


def words_of(texts: pa.Array, separators: bytes = BLANKS, lower: bool = False) -> Words:
    """All words of the texts: longest runs of bytes that are no separators.
    ``lower`` reads A-Z as a-z. Bytes of characters beyond ASCII are never
    separators, so words are the same as if characters were compared."""
    data, begin = joined_bytes(texts)
    value, inside = _byte_tables(separators, lower)
    is_word = np.zeros(len(data) + 2, np.int8)
    is_word[1:-1] = inside[data]
    is_word[begin[1:]] = 0
    step = np.diff(is_word)
    start, end = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    up, down = _powers()
    names = np.empty(len(start), U)
    done = 0
    with np.errstate(over="ignore"):
        while done < len(start):
            at = start[done]
            upto = max(int(np.searchsorted(end, at + _SPAN, side="right")), done + 1)
            if end[upto - 1] - at > _SPAN:  # one word longer than the tables of powers
                names[done] = _long_name(value[data[at:end[done]]])
            else:
                sums = np.zeros(end[upto - 1] - at + 1, U)
                np.cumsum(value[data[at:end[upto - 1]]] * up[:len(sums) - 1], out=sums[1:])
                s, e = start[done:upto] - at, end[done:upto] - at
                names[done:upto] = mix((sums[e] - sums[s]) * down[s])
            done = upto
    return Words(data, begin, np.searchsorted(start, begin), start, end, names)


def _long_name(values: np.ndarray) -> np.uint64:
    """The name of one very long word: what the tables of powers would give."""
    up, _ = _powers()
    total, scale = U(0), U(1)
    for i in range(0, len(values), _SPAN):
        part = values[i:i + _SPAN]
        total += scale * (part * up[:len(part)]).sum(dtype=U)
        scale *= up[_SPAN]
    return mix(np.array([total]))[0]


def window_names(names: np.ndarray, width: int) -> np.ndarray:
    """Names of all windows of ``width`` consecutive items, by naming pairs of
    windows of 1, 2, 4, ... items."""
    if len(names) < width:
        return np.empty(0, U)
    out, taken, size, level = None, 0, 1, names
    while True:
        if width & size:
            out = level if out is None else mix(out[:len(names) - taken - size + 1], level[taken:])
            taken += size
        if taken == width:
            return out[:len(names) - width + 1]
        level = mix(level[:-size], level[size:])
        size *= 2


def runs_to_mask(first: np.ndarray, last: np.ndarray, size: int) -> np.ndarray:
    """True where an index lies in one of the half-open ranges [first, last)."""
    edge = np.bincount(first, minlength=size + 1)[:size + 1] - np.bincount(last, minlength=size + 1)[:size + 1]
    return np.cumsum(edge[:size]) > 0


def mask_to_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end of each run of True."""
    step = np.diff(np.r_[0, mask.astype(np.int8), 0])
    return np.flatnonzero(step == 1), np.flatnonzero(step == -1)
