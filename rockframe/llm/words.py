"""Words and word windows of whole texts, as arrays of 64-bit fingerprints.

Texts are handled as UTF-8 bytes, so splitting and lower-casing touch ASCII
characters only. A window's fingerprint is a polynomial over the fingerprints
of its words, computed for all positions of many documents at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

#: Words gathered before a chunk of documents is processed; bounds a task's memory.
CHUNK_WORDS = 400_000
_BASE = 0x9E3779B97F4A7C15


def blank_words(text: bytes) -> list[bytes]:
    """Words separated by ASCII white space, unchanged."""
    return text.split()


def lower_blank_words(text: bytes) -> list[bytes]:
    """Words separated by ASCII white space, with A-Z lower-cased."""
    return text.lower().split()


_ALNUM = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()


def alnum_words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and all non-ASCII characters, A-Z lower-cased."""
    return text.translate(_ALNUM).split()


def fingerprints(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def windows(words: np.ndarray, length: int) -> np.ndarray:
    """Fingerprint of ``length`` consecutive words from each position where they fit.

    Spans of doubling width are joined, so a window of n words costs about
    2 log2(n) passes over the array.
    """
    if len(words) < length:
        return np.empty(0, np.uint64)
    done, width, span, span_width = None, 0, words, 1
    while True:
        if length & span_width:
            done = span if done is None else _join(done, span, width, span_width)
            width += span_width
        if width == length:
            return mix(done[: len(words) - length + 1])
        span, span_width = _join(span, span, span_width, span_width), 2 * span_width


def _join(left: np.ndarray, right: np.ndarray, left_width: int, right_width: int) -> np.ndarray:
    right = right[left_width:]
    return left[: len(right)] * np.uint64(pow(_BASE, right_width, 1 << 64)) + right


def text_chunks(
    batches: Iterable[pa.RecordBatch], split: Callable[[bytes], list[bytes]], text: str = "text",
) -> Iterator[tuple[pa.RecordBatch, list[bytes], np.ndarray]]:
    """Cut batches into runs of documents holding about ``CHUNK_WORDS`` words.

    Yields the documents' rows, their words one after another, and the offsets
    at which each document's words begin (one more than documents). A null text
    has no words.
    """
    for batch in batches:
        start, words, offsets = 0, [], [0]
        column = batch.column(text).cast(pa.binary())
        for row in range(len(batch)):
            if value := column[row].as_py():
                words += split(value)
            offsets.append(len(words))
            if len(words) >= CHUNK_WORDS or row == len(batch) - 1:
                yield batch.slice(start, row + 1 - start), words, np.array(offsets, np.int64)
                start, words, offsets = row + 1, [], [0]


def starts_of(offsets: np.ndarray, length: int) -> np.ndarray:
    """Positions from which ``length`` words fit into the same document."""
    return np.flatnonzero(np.arange(offsets[-1]) + length <= np.repeat(offsets[1:], np.diff(offsets)))
