"""Word shingles of a text as 64-bit hashes, worked out on whole arrays of bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

PIECE = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
STEP = np.uint64(0xD6E8FEB86659FD93)
U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit integers over all bits, one to one."""
    x = (x ^ (x >> U(32))) * STEP
    x = (x ^ (x >> U(32))) * STEP
    return x ^ (x >> U(32))


_BYTES = np.arange(256)
IS_BLANK = np.isin(_BYTES, [32, *range(9, 14)])
#: A random number per byte; A-Z share those of a-z.
VALUES = mix((np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES) + 1).astype(np.uint64) * BASE)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


POWERS = _powers(int(BASE), PIECE)
INVERSE = _powers(pow(int(BASE), -1, 1 << 64), PIECE)


def _pieces(data: np.ndarray) -> Iterator[np.ndarray]:
    """The text in pieces of bounded size, cut behind blanks; a piece without a blank is part of a longer word."""
    at = 0
    while len(data) - at > PIECE:
        blanks = np.flatnonzero(IS_BLANK[data[at:at + PIECE]])
        end = at + (int(blanks[-1]) + 1 if len(blanks) else PIECE)
        yield data[at:end]
        at = end
    yield data[at:]


def _word_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the words of a piece start, their lengths, and the sum over each word of its bytes' numbers times powers of ``BASE``."""
    word = np.concatenate(([False], ~IS_BLANK[data], [False]))
    edges = np.flatnonzero(word[1:] != word[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(VALUES[data] * POWERS[:len(data)], dtype=np.uint64)))
    return starts, (ends - starts).astype(np.uint64), (sums[ends] - sums[starts]) * INVERSE[np.minimum(starts, PIECE - 1)]


def word_hashes(text: str) -> np.ndarray:
    """One hash per word ``[^\\x20\\x09-\\x0D]+`` of a text, A-Z read as a-z."""
    found, begun, length = [], 0, 0  # sum and length of a word that earlier pieces began
    for piece in _pieces(np.frombuffer(text.encode(), np.uint8)):
        starts, lengths, sums = _word_sums(piece)
        if length and not (len(starts) and starts[0] == 0):
            lengths, sums = np.insert(lengths, 0, length), np.insert(sums, 0, np.uint64(begun))
        elif length:
            sums[0] = (begun + int(sums[0]) * pow(int(BASE), length, 1 << 64)) % (1 << 64)
            lengths[0] += U(length)
        begun = length = 0
        if len(piece) == PIECE and len(starts) == 1 and starts[0] == 0 and not IS_BLANK[piece[-1]]:
            begun, length = int(sums[0]), int(lengths[0])
        else:
            found.append(mix(sums + lengths))
    if length:
        found.append(mix(np.array([begun], np.uint64) + U(length)))
    return np.concatenate(found)


def shingle_set(text: str, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words; a shorter text is one run, an empty one none."""
    words = word_hashes(text)
    length = min(size, len(words))
    if not length:
        return words
    runs = np.full(len(words) - length + 1, length, np.uint64)
    for k in range(length):
        runs = mix(runs * BASE + words[k:len(words) - length + 1 + k])
    return np.unique(runs)
