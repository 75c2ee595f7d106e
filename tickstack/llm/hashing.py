"""Hashes of all words or character shingles of Arrow texts, computed by numpy at once.

A polynomial prefix sum over the bytes gives the hash of any span of bytes as one
subtraction and one multiplication, so no word becomes a Python object. Hashes are the
same in every process and do not depend on where a text stands in its batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Texts are hashed in runs of about this many bytes, which bounds the memory; a longer
# text makes a run of its own.
RUN_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)

# Bytes by kind: 0 white space and control characters, 1 letters, digits and all
# non-ASCII bytes, 2 punctuation.
_KIND = np.full(256, 2, np.uint8)
_KIND[:33] = 0
_KIND[127] = 0
_KIND[128:] = 1
for _first, _last in ("09", "AZ", "az"):
    _KIND[ord(_first) : ord(_last) + 1] = 1

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[ord("A") : ord("Z") + 1] += 32


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.full(size + 1, base, np.uint64)
        powers[0] = 1
        out.append(np.cumprod(powers, dtype=np.uint64))
    return out[0], out[1]


def runs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts: number of the first, offsets of all (and the end), their bytes.

    A null text counts as empty.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + RUN_BYTES, "right")) - 1)
        yield first, ends[first : last + 1] - ends[first], data[ends[first] : ends[last]]
        first = last


def _prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    size = max(RUN_BYTES, 1 << int(len(data)).bit_length())
    powers, inverses = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER[data] + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    return sums, inverses


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the hashes' information over all their bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _MIX
    return hashes ^ (hashes >> np.uint64(32))


def words(offsets: np.ndarray, data: np.ndarray, punctuation: bool = True, stem: int | None = None) -> tuple[np.ndarray, ...]:
    """Hash of each word of a run, and the number of words of each text.

    A word is an unbroken row of letters, digits and non-ASCII characters; with
    ``punctuation``, so is a row of punctuation. A-Z count as a-z. With ``stem``, a third
    array holds the hashes of the words' first ``stem`` bytes.
    """
    kinds = _KIND[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = kinds[1:] != kinds[:-1]
    edge[offsets] = True
    bounds = np.flatnonzero(edge)
    starts, ends = bounds[:-1], bounds[1:]
    wanted = kinds[starts] > 0 if punctuation else kinds[starts] == 1
    starts, ends = starts[wanted], ends[wanted]
    sums, inverses = _prefix_sums(data)
    counts = np.diff(np.searchsorted(starts, offsets))
    hashes = mixed((sums[ends] - sums[starts]) * inverses[starts])
    if stem is None:
        return hashes, counts
    return hashes, counts, mixed((sums[np.minimum(ends, starts + stem)] - sums[starts]) * inverses[starts] + np.uint64(1))


def shingles(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from each position on, as far as that many are left."""
    sums, inverses = _prefix_sums(data)
    return mixed((sums[length:] - sums[:-length]) * inverses[: max(0, len(data) - length + 1)]) if len(data) >= length else np.zeros(0, np.uint64)


def spaced_words(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word of a run, and the number of words of each text. A word is an unbroken
    row of bytes other than ASCII white space. A-Z count as a-z."""
    edge = np.zeros(len(data) + 1, bool)
    word = (data != 32) & ((data < 9) | (data > 13))
    edge[0], edge[1:-1], edge[-1] = True, word[1:] != word[:-1], True
    edge[offsets] = True
    bounds = np.flatnonzero(edge)
    starts, ends = bounds[:-1], bounds[1:]
    starts, ends = starts[word[starts]], ends[word[starts]]
    sums, inverses = _prefix_sums(data)
    return mixed((sums[ends] - sums[starts]) * inverses[starts]), np.diff(np.searchsorted(starts, offsets))
