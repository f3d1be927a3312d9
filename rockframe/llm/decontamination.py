"""Find benchmark passages in documents by a prefix-filtered set join.

Each window of an item's words is a set to be contained in a document. As all of
its words must be there, its rarest word alone decides where to look: only
places holding that word are compared, at the offset it has in the window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from rockframe.llm.words import alnum_words, starts_of, text_chunks

#: Benchmark text indexed at a time, in bytes. A larger benchmark is searched for in several such blocks.
BLOCK_BYTES = 16_000_000


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Document words that lie in a passage of ``window`` consecutive words of a benchmark item.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored. Words are runs of ASCII letters, digits
    and non-ASCII characters, A-Z lower-cased. An item shorter than the window
    counts as one passage; an item or document without words matches nothing.
    Returns a row per document row: ``doc_id``, ``n_words``, ``hits`` (positions
    of the words hit) and ``items`` (ids, as text, of the items found, sorted).
    An item id that is null is left out of ``items``, but its words still count.
    """
    benchmark = benchmark.select(F.col("item_id").cast("string"), "text")
    context = docs.sparkSession.sparkContext
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    state = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"), F.array().cast("array<int>").alias("hits"), F.array().cast("array<string>").alias("items"))
    for block in range(blocks):
        items = [tuple(r) for r in benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()]
        state = state.mapInArrow(_search(context.broadcast(_index(items, docs, window)), last=block == blocks - 1), state.schema)
    return state.drop("text")


def _index(items: list[tuple[str | None, str | None]], docs: DataFrame, window: int) -> dict:
    """Distinct windows of the items by their rarest word.

    Words are numbered from 1. Windows of one length stand in one matrix;
    each has the items it comes from and the offset of its rarest word.
    """
    numbers: dict[bytes, int] = {}
    found: dict[tuple[int, ...], set[str]] = {}
    for item, text in items:
        words = [numbers.setdefault(w, len(numbers) + 1) for w in alnum_words((text or "").encode())]
        for k in range(max(1, len(words) - window + 1) if words else 0):
            found.setdefault(tuple(words[k : k + window]), set()).update([item] if item is not None else [])

    frequency = _frequencies(docs, numbers)
    by_length = {}
    for length in sorted({len(w) for w in found}):
        own = [w for w in found if len(w) == length]
        words = np.array(own, np.int32)
        offset = frequency[words].argmin(1)
        rarest = words[np.arange(len(own)), offset]
        order = np.argsort(rarest, kind="stable")
        first = np.searchsorted(rarest[order], np.arange(len(numbers) + 2))
        by_length[length] = words[order], offset[order], first, [sorted(found[own[k]]) for k in order]
    return {"numbers": numbers, "windows": by_length}


def _numbered(words: list[bytes], numbers: dict[bytes, int]) -> np.ndarray:
    """Number of each word, 0 for words outside the benchmark."""
    return np.fromiter(map(numbers.get, words, repeat(0)), np.int32, len(words))


def _frequencies(docs: DataFrame, numbers: dict[bytes, int]) -> np.ndarray:
    """How often each benchmark word occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value) + 1, np.int64)
        for _, words, _ in text_chunks(batches, alnum_words):
            total += np.bincount(_numbered(words, shared.value), minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["word", "n"])

    out = np.zeros(len(numbers) + 1, np.int64)
    if numbers:
        for word, n in docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n")).collect():
            out[word] = n
    return out


def _search(shared: Broadcast, last: bool):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = shared.value["numbers"]
        for rows, words, offsets in text_chunks(batches, alnum_words):
            words = _numbered(words, numbers)
            doc = np.repeat(np.arange(len(rows)), np.diff(offsets))
            edges, items = np.zeros(len(words) + 1, np.int64), [set(x) for x in rows.column("items").to_pylist()]
            for length, (windows, offset, first, sources) in shared.value["windows"].items():
                start, window = _occurrences(words, offsets, length, windows, offset, first)
                np.add.at(edges, start, 1)
                np.add.at(edges, start + length, -1)
                for d, w in {*zip(doc[start].tolist(), window.tolist())}:
                    items[d].update(sources[w])
            hit = np.flatnonzero(np.cumsum(edges[:-1]))
            hits = np.split((hit - offsets[doc[hit]]).astype(np.int32), np.searchsorted(hit, offsets[1:-1]))
            before = rows.column("hits").to_pylist()
            hits = [np.union1d(a, b).astype(np.int32) if a else b for a, b in zip(before, hits)]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.nulls(len(rows), rows.column("text").type) if last else rows.column("text"),
                 pa.array(np.diff(offsets)), pa.array(hits, pa.list_(pa.int32())), pa.array([sorted(x) for x in items], pa.list_(pa.string()))],
                ["doc_id", "text", "n_words", "hits", "items"])

    return search


def _occurrences(words, offsets, length, windows, offset, first) -> tuple[np.ndarray, np.ndarray]:
    """Start and window of every exact occurrence inside a document."""
    begins = first[words]
    count = first[words + 1] - begins
    at = np.flatnonzero((count > 0) & (words > 0))
    count = count[at]
    window = np.repeat(begins[at] - np.cumsum(count) + count, count) + np.arange(count.sum())
    start = np.repeat(at, count) - offset[window]
    fits = np.zeros(len(words) + 1, bool)
    fits[starts_of(offsets, length)] = True
    kept = (start >= 0) & fits[start]
    start, window = start[kept], window[kept]
    for k in range(length):
        kept = words[start + k] == windows[window, k]
        start, window = start[kept], window[kept]
    return start, window
