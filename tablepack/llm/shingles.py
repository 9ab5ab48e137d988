"""Word shingles of whole texts as 64-bit hashes, computed over byte arrays.

Words are the runs of bytes other than space and the control characters 9-13,
with A-Z lower-cased. A word's hash is a polynomial over its bytes (modulo
2^64, each byte first replaced by a random number), read off a running sum, so
no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from tablepack.llm.common import in_slices, mix64

# Characters hashed together; working arrays take about 50 bytes for each.
SLICE_CHARS = 250_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """The first n powers of ``base``, kept between calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[base] = have = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and where each text's words start (one more entry than texts)."""
    raw = [t.encode("utf-8", "replace") for t in texts]
    data = np.frombuffer((b" ".join(raw) + b" ").lower(), np.uint8)
    begins = np.concatenate([[0], np.cumsum([len(r) + 1 for r in raw])])
    gap = _SPACE[data]
    turns = np.flatnonzero(np.diff(np.concatenate([[True], gap]).view(np.int8)))
    starts, ends = turns[::2], turns[1::2]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * _power(_BASE, len(data)), out=total[1:])
    words = (total[ends] - total[starts]) * _power(_INVERSE, len(data))[starts]
    return mix64(words), np.searchsorted(starts, begins)


def shingle_sets(texts: Iterable[str | None], k: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its k-word shingles.

    A text of fewer than k words has one shingle, its whole word sequence; a
    null or wordless text has none.
    """
    factors = mix64(np.arange(11, 11 + k, dtype=np.uint64)) | np.uint64(1)
    for _, part in in_slices(texts, SLICE_CHARS):
        words, first = word_hashes(part)
        joined = np.zeros(max(0, len(words) - k + 1), np.uint64)
        for j in range(k):
            joined += words[j:j + len(joined)] * factors[j]
        joined = mix64(joined)
        for a, b in zip(first[:-1], first[1:], strict=True):
            if b - a >= k:
                yield np.unique(joined[a:b - k + 1])
            elif b > a:
                yield mix64((words[a:b] * factors[:b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield np.empty(0, np.uint64)
