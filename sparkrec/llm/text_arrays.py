"""Words of many texts at once, as numpy arrays of byte spans and hashes.

Texts are joined into one byte buffer. A span's hash is a polynomial over
its bytes taken from running sums, so hashing every word of a buffer takes a
few array operations and no loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

ASCII_SPACE = np.zeros(256, dtype=bool)
ASCII_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that close inputs end far apart."""
    x = np.asarray(values, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
#: The same codes with A to Z read as a to z.
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[65:91] = BYTE_CODES[97:123]

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(max(size, 1 << 20), base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table


def text_chunks(column: pa.Array, most_bytes: int = 1 << 20) -> Iterator[list[bytes]]:
    """The texts of an Arrow column as UTF-8, in lists of bounded size.

    Null texts come as empty ones; a text above the bound is alone in its list.
    """
    chunk: list[bytes] = []
    size = 0
    for text in column.cast(pa.large_binary()):
        value = text.as_py() or b""
        if chunk and size + len(value) > most_bytes:
            yield chunk
            chunk, size = [], 0
        chunk.append(value)
        size += len(value)
    if chunk:
        yield chunk


class JoinedTexts:
    """Texts joined by line breaks, with the place where each begins."""

    def __init__(self, texts: list[bytes]):
        self.bytes = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
        lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        self.starts = np.concatenate(([0], np.cumsum(lengths + 1)[:-1])).astype(np.int64)

    def hash_with(self, sums: np.ndarray) -> None:
        """Prepare ``span_hashes`` from one 64-bit code per byte; uses up ``sums``."""
        sums *= _power_table(_BASE, len(sums))[: len(sums)]
        self._sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(sums, dtype=np.uint64)))

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each span, the same wherever it stands."""
        raw = self._sums[ends] - self._sums[starts]
        raw *= _power_table(_INVERSE, len(self._sums))[starts]
        return mix(raw + (ends - starts).astype(np.uint64))


def spans(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).view(np.int8)))
    return edges[::2], edges[1::2]
