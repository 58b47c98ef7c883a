"""64-bit hashes of the words of whole texts, computed with numpy on Arrow string buffers.

A word is a maximal run of word bytes of the UTF-8 text. Every operator that compares
texts by words states its own set of word bytes; ASCII capitals always count as small
letters. A word's hash is a polynomial over random values of its bytes, so equal words
have equal hashes in every process. Texts are worked through in blocks of ``BLOCK``
bytes, whatever their length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK = 1 << 16


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers whose output bits all depend on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def random_numbers(seed: int, start: int, count: int) -> np.ndarray:
    """Entries start to start + count of a fixed random sequence."""
    step = np.arange(start + 1, start + count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix(step + np.uint64(seed))


def _byte_values() -> np.ndarray:
    values = random_numbers(1, 0, 256)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


BYTE_VALUES = _byte_values()
PLACE_WEIGHTS = random_numbers(2, 0, 64) | np.uint64(1)
BASE = 0x9E6C63D0876A9A4B


def _powers(base: int, count: int) -> np.ndarray:
    """base ** 0 to base ** (count - 1), modulo 2 ** 64."""
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


POWERS = _powers(BASE, 2 * BLOCK)
INVERSE_POWERS = _powers(pow(BASE, -1, 1 << 64), 2 * BLOCK)

#: Everything but ASCII white space.
NOT_SPACE = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])
#: ASCII letters and digits, and all bytes of characters beyond ASCII.
LETTERS_AND_DIGITS = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's offsets into them; null rows are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Word hashes of many rows; row i has the words bounds[i] to bounds[i + 1].

    ``stems`` has, for each length asked for, the hash of that many first bytes of each longer word, else 0.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    stems: list[np.ndarray]


def _cut(data: np.ndarray, offsets: np.ndarray, word_byte: np.ndarray, at: int) -> int:
    """The first place from ``at`` on where no word is cut in two."""
    row = int(offsets[np.searchsorted(offsets, at)])
    while at < row:
        gaps = np.flatnonzero(~word_byte[data[at : min(at + BLOCK, row)]])
        if len(gaps):
            return at + int(gaps[0])
        at = min(at + BLOCK, row)
    return at


def hash_words(data: np.ndarray, offsets: np.ndarray, word_byte: np.ndarray, stems: tuple[int, ...] = ()) -> Words:
    hashes, places, start = [], [], 0
    heads: list[list[np.ndarray]] = [[np.empty(0, np.uint64)] for _ in stems]
    while start < len(data):
        end = _cut(data, offsets, word_byte, min(start + BLOCK, len(data)))
        block = data[start:end]
        inside = word_byte[block]
        rows = offsets[np.searchsorted(offsets, start) : np.searchsorted(offsets, end)] - start
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        first[rows] = inside[rows]
        rows = rows[rows > 0] - 1
        last[rows] = inside[rows]
        begins, ends = np.flatnonzero(first), np.flatnonzero(last)
        if len(begins):
            fits = len(block) <= len(POWERS)
            powers = POWERS[: len(block)] if fits else _powers(BASE, len(block))
            inverse = INVERSE_POWERS if fits else _powers(pow(BASE, -1, 1 << 64), len(block))
            terms = BYTE_VALUES[block] * powers
            sums = np.cumsum(terms)
            before = sums[begins] - terms[begins]
            hashes.append(mix((sums[ends] - before) * inverse[begins]))
            for length, found in zip(stems, heads, strict=True):
                cut = np.minimum(begins + length - 1, ends)
                found.append(np.where(cut < ends, mix((sums[cut] - before) * inverse[begins] + np.uint64(length)), 0))
            places.append(begins + start)
        start = end
    if not hashes:
        return Words(np.empty(0, np.uint64), np.zeros(len(offsets), np.int64), [h[0] for h in heads])
    return Words(np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets), [np.concatenate(h) for h in heads])


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words, at the place of its first word."""
    count = max(0, len(words) - length + 1)
    total = np.zeros(count, np.uint64)
    for k in range(length):
        total += words[k : k + count] * PLACE_WEIGHTS[k]
    return mix(total + np.uint64(length))
