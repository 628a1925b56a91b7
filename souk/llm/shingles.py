"""Word and shingle numbers of whole Arrow columns, computed with numpy.

A word is a run of bytes other than ASCII white space, with A-Z read as a-z.
Its 64-bit number is a polynomial in the odd base ``STEP`` over random values
of its bytes, taken modulo 2**64. Prefix sums give the numbers of all words of
a batch in a few passes over its bytes, without touching single words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

STEP = np.uint64(0x9E3779B97F4A7C15)
STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
SHIFT = np.uint64(32)

WHITE_SPACE = b" \t\n\v\f\r"


def _byte_values() -> np.ndarray:
    """A random 64-bit value for each byte, the same for both cases of A-Z."""
    values = np.random.default_rng(20_011).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    return values


BYTE_VALUES = _byte_values()
IS_SPACE = np.isin(np.arange(256), np.frombuffer(WHITE_SPACE, np.uint8))
# All of ASCII but letters and digits, for words without punctuation.
IS_PUNCTUATION = np.array([k < 128 and not chr(k).isalnum() for k in range(256)])


def mix(numbers: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    numbers = (numbers ^ (numbers >> SHIFT)) * STEP
    return numbers ^ (numbers >> SHIFT)


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with about ``limit`` bytes of text each.

    A single longer text makes a part of its own.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(ends):
        stop = max(start + 1, int(np.searchsorted(ends, limit + (ends[start - 1] if start else 0), "right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, a space after each, and where each text ends."""
    empty, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    texts = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), empty), empty, space)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets[1:] - offsets[0]


class Words:
    """The words of a column of texts: where each starts and ends, and its number.

    ``text_ends`` gives for each text the number of words up to its end.
    """

    def __init__(self, texts: pa.Array, gaps: np.ndarray = IS_SPACE):
        self.data, byte_ends = text_bytes(texts)
        gap = gaps[self.data]
        before = np.concatenate(([True], gap[:-1])) if len(gap) else gap
        self.starts, self.ends = np.flatnonzero(~gap & before), np.flatnonzero(gap & ~before)
        self.text_ends = np.searchsorted(self.starts, byte_ends)
        self._inverse = _powers(STEP_INVERSE, len(self.data) + 1)
        self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[self.data] * _powers(STEP, len(self.data)), dtype=np.uint64)))

    def numbers(self, starts: np.ndarray | None = None, ends: np.ndarray | None = None) -> np.ndarray:
        """Numbers of the byte ranges given, or else of the whole words."""
        starts, ends = self.starts if starts is None else starts, self.ends if ends is None else ends
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """For each text the sorted numbers of its distinct ``size``-word shingles.

    A text of fewer words has its whole word sequence as one shingle; a text
    without words, or null, has none.
    """
    found = Words(texts)
    words, ends = found.numbers(), found.text_ends
    mixed = words.copy()
    for k in range(1, size):
        mixed[: len(words) - k] = mix(mixed[: len(words) - k] + words[k:] * np.uint64(2 * k + 1))
    out, start = [], 0
    for end in ends.tolist():
        if end - start >= size:
            out.append(np.unique(mixed[start : end - size + 1]))
        elif end > start:
            short = words[start:end]
            weights = np.arange(3, 3 + 2 * len(short), 2, dtype=np.uint64)
            out.append(mix(np.array([(short * weights).sum(dtype=np.uint64) + np.uint64(len(short))])))
        else:
            out.append(np.empty(0, np.uint64))
        start = end
    return out
