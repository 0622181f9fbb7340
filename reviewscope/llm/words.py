"""Array operations on the words of Arrow text columns, for code that runs inside Spark tasks.

Texts are read as UTF-8 bytes straight from the Arrow buffer. A word is a maximal run of bytes of a byte class; every
non-ASCII byte belongs to each class here, so a word never splits inside a character. Word hashes are 64-bit
polynomial hashes of the case-folded bytes (A-Z only), equal wherever the word stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from reviewscope.functions.workers import ship_with_tasks

U = np.uint64
PIECE_BYTES = 1 << 20
RADIX = 0x9E3779B97F4A7C15
STEP = 0x2545F4914F6CDD1D
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)


def byte_class(spaces_only: bool) -> np.ndarray:
    """Which bytes belong to words: all but white space, or only letters, digits and non-ASCII bytes."""
    inside = np.ones(256, bool)
    if spaces_only:
        inside[list(SPACES)] = False
    else:
        inside[:128] = False
        for first, last in ("09", "az", "AZ"):
            inside[ord(first):ord(last) + 1] = True
    return inside


def powers(base: int, n: int) -> np.ndarray:
    p = np.full(max(n, 1), base, U)
    p[0] = 1
    return np.multiply.accumulate(p)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = RADIX) -> np.ndarray:
    """Position-independent hashes of the spans ``values[start:end]``."""
    total = np.zeros(len(values) + 1, U)
    np.cumsum(values * powers(base, len(values)), out=total[1:])
    back = powers(pow(base, -1, 1 << 64), len(values) + 1)
    return mix((total[ends] - total[starts]) * back[starts])


@dataclass
class Words:
    """Words of consecutive texts: byte spans, hashes, and ``first[i]:first[i + 1]`` as the words of text i.

    ``values`` are the hash codes of the bytes, from which parts of words can be hashed too.
    """

    data: np.ndarray
    values: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


class WordReader:
    """Finds and hashes words. Build one per task: it holds the byte tables."""

    def __init__(self, spaces_only: bool = True):
        self.inside = byte_class(spaces_only)
        codes = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=U)
        codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
        self.codes = codes

    def read(self, data: np.ndarray, offsets: np.ndarray) -> Words:
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = self.inside[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
        ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
        values = self.codes[data]
        hashes = span_hashes(values, starts, ends)
        return Words(data, values, offsets, starts, ends, hashes, np.searchsorted(starts, offsets))


def text_pieces(column: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``size`` bytes: (first row, end row, bytes, offsets).

    NULL counts as an empty text. A text longer than ``size`` makes a piece of its own.
    """
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def shingle_set(hashes: np.ndarray, width: int) -> np.ndarray:
    """Distinct hashes of all runs of ``width`` words, sorted; a shorter text is one run; no words give no run."""
    if not len(hashes):
        return hashes
    n = max(1, len(hashes) - width + 1)
    rolled = np.zeros(n, U)
    for k in range(min(width, len(hashes))):
        rolled = rolled * U(STEP) + hashes[k:k + n]
    return np.unique(mix(rolled))


ship_with_tasks(__name__)
