"""Word splitting and sliding-window hashing for batches of texts, computed on the raw bytes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rootward.llm.arrays import ranges, splitmix64, get_string_buffers

# Two independent odd hash multipliers: the fractional bits of the golden ratio and of the square root of three.
MULTIPLIER = 0x9E3779B97F4A7C15
OTHER_MULTIPLIER = 0xBB67AE8584CAA73B


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class WordSpans:
    """Byte offsets of the words in a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at byte ``bounds[t]`` and word ``firsts[t]``.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordSpans:
        data, text_offsets = get_string_buffers(texts)
        is_word_byte = ~is_space(data)
        is_mid_word = np.zeros(len(data) + 1, bool)
        is_mid_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        is_mid_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~is_mid_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~is_mid_word[1:]) + 1
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.firsts)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span: the sum of its eight-byte chunks, each mixed with its position."""
    chunk_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )

    def hash_chunks(offsets: np.ndarray, span_ends: np.ndarray) -> np.ndarray:
        bytes_left = (span_ends - offsets).view(np.uint64)
        truncated_chunks = chunk_view[offsets] << (64 - 8 * np.minimum(bytes_left, 8))
        return splitmix64(truncated_chunks + bytes_left * MULTIPLIER)

    hashes = hash_chunks(starts, ends)
    long_spans = np.flatnonzero(ends - starts > 8)
    extra_chunk_counts = (ends[long_spans] - starts[long_spans] - 1) >> 3
    span_indices = np.repeat(long_spans, extra_chunk_counts)
    np.add.at(
        hashes,
        span_indices,
        hash_chunks(
            starts[span_indices] + 8 * ranges(1, extra_chunk_counts), ends[span_indices]
        ),
    )
    return hashes


def window_hashes(
    hashes: np.ndarray, length: int, multiplier: int = MULTIPLIER
) -> np.ndarray:
    """Return a polynomial hash of each sliding window of ``length`` consecutive hashes."""
    combined = np.zeros(max(len(hashes) - length + 1, 0), np.uint64)
    for shift in range(length):
        combined += hashes[shift : shift + len(combined)]
        combined *= multiplier
    return splitmix64(combined)
