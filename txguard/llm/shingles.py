"""Word shingles of many texts at once, as sorted 64-bit hashes.

Texts are handled as UTF-8 bytes in blocks. A word's hash comes from running
sums of per-byte codes times powers of an odd base, so every word of a block is
hashed by a few whole-array steps. Two different shingles share a hash with a
chance of about one in 2**64.
"""

from collections.abc import Iterator

import numpy as np

_BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Separators: the six ASCII white-space characters.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Separators: every ASCII character but letters and digits.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 2**64)
    steps = np.full((2, n), [[_BASE], [inverse]], dtype=np.uint64)
    steps[:, 0] = 1
    return np.cumprod(steps[0], dtype=np.uint64), np.cumprod(steps[1], dtype=np.uint64)


_POWERS: list = []


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _words(data: bytes, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start offset and hash of each word."""
    raw = np.frombuffer(data, dtype=np.uint8)
    if not _POWERS or len(_POWERS[0]) < len(raw):
        _POWERS[:] = _powers(max(len(raw), _BLOCK + (1 << 16)))
    up, down = _POWERS
    gap = np.concatenate([[True], separators[raw], [True]])
    edge = np.flatnonzero(gap[1:] != gap[:-1])
    start, end = edge[::2], edge[1::2]
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[raw] * up[: len(raw)], out=sums[1:])
    return start, mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def _blocks(texts: list[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        raw = (text or "").encode("utf-8", "surrogatepass").lower()  # bytes.lower() changes A-Z only
        if held and size + len(raw) > _BLOCK:
            yield first, held
            first, held, size = i, [], 0
        held.append(raw)
        size += len(raw) + 1
    if held:
        yield first, held


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def shingles(texts: list[str | None], width: int, separators: np.ndarray = WHITE_SPACE,
             short: bool = True) -> Iterator[np.ndarray]:
    """The ``width``-word shingles of each text in order, A-Z lower-cased.

    With ``short``, a text of fewer words has its whole word sequence as its one
    shingle; without, none. A text without words, or null, has none.
    """
    for _, raws in _blocks(texts):
        starts = np.cumsum([0] + [len(r) + 1 for r in raws])
        at, words = _words(b"\n".join(raws), separators)
        bounds = np.searchsorted(at, starts)
        grams = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
        for k in range(width):
            grams = mix(grams + words[k: len(words) - width + 1 + k]) if len(grams) else grams
        for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if hi - lo >= width:
                yield grams[lo: hi - width + 1]
            elif hi > lo and short:
                whole = np.array([hi - lo], dtype=np.uint64)
                for k in range(lo, hi):
                    whole = mix(whole + words[k: k + 1])
                yield whole
            else:
                yield np.empty(0, dtype=np.uint64)


def shingle_sets(texts: list[str | None], width: int, separators: np.ndarray = WHITE_SPACE,
                 short: bool = True) -> Iterator[np.ndarray]:
    """As ``shingles``, each text's sorted and distinct."""
    return map(distinct, shingles(texts, width, separators, short))
