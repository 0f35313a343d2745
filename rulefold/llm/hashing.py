"""Words of a text and hashes of word sequences, in numpy.

Words are runs of anything but ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return). A sequence's hash is a difference of
polynomial prefix sums, so the hashes of all windows of a text cost a few array
operations, whatever the window's length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_up_to(n: int) -> list[np.ndarray]:
    """The base's powers 0 to n - 1 and their inverses modulo 2^64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(2 * n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def sequence_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair; equal sequences have equal hashes wherever they stand."""
    n = len(values)
    up, down = _powers_up_to(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * up[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets where the words of a UTF-8 text start and end."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~_SPACE[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(np.diff(inside))
    return edges[0::2], edges[1::2]


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash for each word of a UTF-8 text."""
    starts, ends = word_spans(data)
    return sequence_hashes(_BYTE_CODES[np.frombuffer(data, np.uint8)], starts, ends)


def chunks(texts: Sequence[str | None], size: int = 1 << 19) -> Iterator[tuple[int, list[bytes]]]:
    """UTF-8 texts in lists of about ``size`` bytes, each with its first text's position."""
    first, held, total = 0, [], 0
    for i, text in enumerate(texts):
        held.append(encoded(text))
        total += len(held[-1])
        if total >= size:
            yield first, held
            first, held, total = i + 1, [], 0
    if held:
        yield first, held


def words_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of several texts, and where each text's words start in them (and the last ones end)."""
    data = b"\n".join(texts)
    starts, ends = word_spans(data)
    bounds = np.cumsum([0] + [len(t) + 1 for t in texts])
    return (sequence_hashes(_BYTE_CODES[np.frombuffer(data, np.uint8)], starts, ends),
            np.searchsorted(starts, bounds))


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive words."""
    starts = np.arange(max(len(words) - length + 1, 0))
    return sequence_hashes(words, starts, starts + length)


def encoded(text: str | None) -> bytes:
    """UTF-8 bytes of a text; null counts as empty."""
    return text.encode("utf-8", "surrogatepass") if text else b""
