"""Numpy helpers that treat a batch of texts as one array of bytes.

Splitting and hashing words byte by byte in Python costs far more than the work
that follows; here a slice of texts is joined into one buffer and every word in
it is found and hashed by a handful of array operations.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame

#: Bytes of rows that Spark hands to Python at a time.
BATCH_BYTES = 4 << 20
#: Bytes hashed at a time, and bytes of text joined into one slice.
PIECE = 1 << 20
SLICE = 1 << 21
#: Rows of which the texts and results are held at a time.
ROWS = 1_000

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}

#: Which bytes belong to a word: all but ASCII white space; or ASCII letters and
#: digits and every byte of a non-ASCII character; or the same without digits.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
LETTERS = ALPHANUMERIC.copy()
LETTERS[0x30:0x3A] = False


def small_batches(documents: DataFrame) -> DataFrame:
    """The same rows, with the session set to hand them to Python by size: texts can be a thousand times longer than usual."""
    documents.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return documents


def parts(batches):
    """Arrow batches cut to ``ROWS`` rows, so that a task never holds a whole batch as Python strings."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)


def slices(texts: Sequence[bytes], limit: int = SLICE) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold about ``limit`` bytes; a longer text is a range of its own."""
    start = size = 0
    for i, t in enumerate(texts):
        if i > start and size + len(t) > limit:
            yield start, i
            start, size = i, 0
        size += len(t)
    if start < len(texts):
        yield start, len(texts)


def _geometric(base: int, n: int) -> np.ndarray:
    """Powers 0 to n - 1 of an odd number modulo 2**64."""
    size = max(PIECE, n) + 1
    if base not in _powers or len(_powers[base]) < size:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base]


def _piece_end(is_word: np.ndarray, buffer: np.ndarray, at: int) -> int:
    """First position from ``at`` on that is no part of a word."""
    while at < len(buffer):
        outside = np.flatnonzero(~is_word[buffer[at:at + PIECE]])
        if len(outside):
            return at + int(outside[0])
        at += PIECE
    return len(buffer)


def words(data: bytes, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and 64-bit hash of every word in ``data``; equal words hash alike anywhere."""
    buffer = np.frombuffer(data, np.uint8)
    found, at = [], 0
    while at < len(buffer):
        end = _piece_end(is_word, buffer, at + PIECE)
        part = buffer[at:end]
        inside = np.zeros(len(part) + 2, np.int8)
        inside[1:-1] = is_word[part]
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[part] * _geometric(_BASE, len(part))[:len(part)], out=sums[1:])
        inverse = _geometric(pow(_BASE, -1, 2**64), len(part))
        hashes = (sums[ends] - sums[starts]) * inverse[starts]
        found.append((starts + at, ends + at, hashes ^ (hashes >> np.uint64(29))))
        at = end
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found))


def joined(texts: Sequence[bytes]) -> tuple[bytes, np.ndarray]:
    """The texts with a line feed after each, and where each starts, with the end as last entry."""
    offsets = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=offsets[1:])
    return b"\n".join([*texts, b""]), offsets


def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` (along the first axis) in each range between neighbouring ``bounds``."""
    total = np.zeros((len(values) + 1, *values.shape[1:]), values.dtype)
    np.cumsum(values, axis=0, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def lookup(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of each wanted value in sorted ``keys``, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted
