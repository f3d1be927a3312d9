"""Remove passages that another document already holds, by grouping suffixes over words.

Every word position starts a suffix. Suffixes are dealt out by the first words
they begin with: one word, or more where that beginning is too common, so that
each group fits a task's memory. Within a group the suffixes are sorted by a
fingerprint of their first ``min_words`` words, which stands for the node at that
depth of a suffix tree: a node with several leaves is a passage that occurs more
than once. The tree itself is not built, as longer repeats are covered by the
passages of ``min_words`` words that they consist of.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from rockframe.llm.words import blank_words, fingerprints, starts_of, text_chunks, windows

#: Suffixes in a group. Its subtree takes about 60 bytes for each.
GROUP_SUFFIXES = 3_000_000
#: Suffixes that a task gathers before it deals them out; a passage is sent once for each such packet.
PACKET_SUFFIXES = 3_000_000
#: Prefix lengths to try before the full passage length.
PREFIX_WORDS = (1, 3)
#: Suffixes are counted by prefix in this many buckets; one holding over a 16th of a group gets longer prefixes.
BUCKETS = 1 << 14
#: Documents without an id come after all others.
NO_ID = np.iinfo(np.int64).max

PACKET = "part int, packet long, ids binary, versions binary, counts binary, offsets binary, gaps binary, nodes binary"
REPLY = "packet long, ids binary, versions binary, starts binary"


def drop_repeated_passages(docs: DataFrame, min_words: int = 13) -> DataFrame:
    """Keep each passage of ``min_words`` words only in the document with the smallest id.

    ``docs`` needs an integer ``doc_id`` and ``text``; other columns are ignored.
    Words are separated by ASCII white space. A word goes if it lies in a window
    of ``min_words`` words that also starts in a document with a smaller id;
    all windows are judged on the texts as given. Repeats within one document
    stay, as do repeated rows of one id; rows without an id count as one last
    document. Returns a row per input row: ``doc_id``, ``text`` (the kept words
    joined by one space; empty for a null text), ``n_words`` and ``n_removed``.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NO_ID))).alias("doc_id"),
                       "text", F.hash("text").alias("version"))
    starts = (repeated_starts(docs, min_words)
              .groupBy("doc_id", "version").agg(F.flatten(F.collect_list("starts")).alias("starts")))

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words, offsets in text_chunks(batches, blank_words):
            texts, removed = [], []
            for i, starts in enumerate(rows.column("starts")):
                own, count = words[offsets[i] : offsets[i + 1]], 0
                if starts.is_valid:
                    at, edges = np.unique(starts.values.to_numpy()), np.zeros(len(own) + 1, np.int64)
                    edges[at] += 1
                    edges[at + min_words] -= 1
                    kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
                    count, own = len(own) - len(kept), [own[k] for k in kept]
                texts.append(b" ".join(own))
                removed.append(count)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(np.diff(offsets)),
                 pa.array(removed, pa.int64())], ["doc_id", "text", "n_words", "n_removed"])

    return (docs.join(starts, ["doc_id", "version"], "left").select("doc_id", "text", "starts")
            .mapInArrow(remove, "doc_id long, text string, n_words long, n_removed long")
            .withColumn("doc_id", F.nullif("doc_id", F.lit(int(NO_ID)))))


def repeated_starts(docs: DataFrame, min_words: int) -> DataFrame:
    """Word positions at which a passage begins that a document with a smaller id holds too.

    ``docs`` has ``doc_id, version, text``. A document may get several rows
    ``doc_id, version, starts``, or none.
    """
    parts, common = _plan(docs, min_words)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for packet, (ids, versions, offsets, words) in enumerate(_packets(batches), task):
            at = starts_of(offsets, min_words)
            if not len(at):
                continue
            nodes, doc = windows(words, min_words)[at], np.repeat(np.arange(len(ids)), np.diff(offsets))[at]
            later = _in_smaller(nodes, ids[doc])
            part = nodes
            for length, crowded in reversed([*common.items()]):
                prefix = windows(words, length)[at]
                part = np.where(crowded[prefix % np.uint64(BUCKETS)], part, prefix)
            # what this packet has settled already travels without its node
            part = (part // np.uint64(BUCKETS) % np.uint64(parts)).astype(np.int64) * 2 + later
            order = np.argsort(part, kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
                here, counts = np.unique(doc[own], return_counts=True)
                sent = b"" if later[own[0]] else nodes[own].view(np.uint8).reshape(-1, 8)[:, :7].tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x]) for x in (
                        np.int32(part[own[0]] // 2), packet, ids[here].tobytes(), versions[here].tobytes(),
                        counts.astype(np.int32).tobytes(), offsets[here].astype(np.int32).tobytes(), _pack(at[own]), sent)],
                    [x.split()[0] for x in PACKET.split(", ")])

    return (docs.mapInArrow(deal, PACKET).groupBy("part").applyInArrow(_subtree, REPLY)
            .groupBy("packet").applyInArrow(_by_document, "doc_id long, version int, starts array<int>"))


def _plan(docs: DataFrame, min_words: int) -> tuple[int, dict[int, np.ndarray]]:
    """Number of groups, and for each prefix length the buckets that need a longer one."""
    lengths = [n for n in PREFIX_WORDS if n <= min_words]

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(lengths), BUCKETS), np.int64)
        for _, words, offsets in text_chunks(batches, blank_words):
            at, words = starts_of(offsets, min_words), fingerprints(words)
            for k, length in enumerate(lengths):
                if len(at):
                    total[k] += np.bincount((windows(words, length)[at] % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
        k, bucket = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(k), pa.array(bucket), pa.array(total[k, bucket])], ["k", "bucket", "n"])

    total = np.zeros((len(lengths), BUCKETS), np.int64)
    for k, bucket, n in docs.select("text").mapInArrow(count, "k long, bucket long, n long").groupBy("k", "bucket").agg(F.sum("n")).collect():
        total[k, bucket] = n
    return int(total[0].sum()) // GROUP_SUFFIXES + 1, dict(zip(lengths, total > GROUP_SUFFIXES // 16))


def _packets(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Ids, versions, offsets and word fingerprints of about ``PACKET_SUFFIXES`` words at a time."""
    held, size = [], 0
    for rows, words, offsets in text_chunks(batches, blank_words):
        held.append((rows.column("doc_id").to_numpy(), rows.column("version").to_numpy(), np.diff(offsets), fingerprints(words)))
        size += len(words)
        if size >= PACKET_SUFFIXES:
            yield _joined(held)
            held, size = [], 0
    if held:
        yield _joined(held)


def _joined(held: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    ids, versions, lengths, words = (np.concatenate(x) for x in zip(*held))
    return ids, versions, np.concatenate([[0], np.cumsum(lengths)]), words


def _in_smaller(nodes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each leaf, whether its node also has a leaf of a smaller document."""
    order = np.argsort(nodes)
    own = nodes[order]
    first = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
    smallest = np.repeat(np.minimum.reduceat(ids[order], first), np.diff(first, append=len(order)))
    out = np.empty(len(order), bool)
    out[order] = ids[order] > smallest
    return out


def _subtree(packets: pa.Table) -> pa.Table:
    """Arrange a group's suffixes by node; answer each packet with its positions under nodes of smaller documents."""
    answers, waiting = [], []
    for p in packets.to_pylist():
        counts = np.frombuffer(p["counts"], np.int32)
        ids, versions, offsets = (np.repeat(np.frombuffer(p[k], t), counts) for k, t in (("ids", np.int64), ("versions", np.int32), ("offsets", np.int32)))
        found = p["packet"], ids, versions, (_unpack(p["gaps"]) - offsets).astype(np.int32)
        if p["nodes"]:
            nodes = np.zeros((len(ids), 8), np.uint8)
            nodes[:, :7] = np.frombuffer(p["nodes"], np.uint8).reshape(-1, 7)
            waiting.append((*found, nodes.view(np.uint64).ravel()))
        else:
            answers.append(found)
    if waiting:
        hit = _in_smaller(np.concatenate([w[4] for w in waiting]), np.concatenate([w[1] for w in waiting]))
        ends = np.cumsum([len(w[1]) for w in waiting])[:-1]
        answers += [(w[0], *(x[own] for x in w[1:4])) for w, own in zip(waiting, np.split(hit, ends)) if own.any()]
    return pa.table({"packet": pa.array([a[0] for a in answers], pa.int64()),
                     **{name: pa.array([a[k].tobytes() for a in answers], pa.binary()) for k, name in enumerate(("ids", "versions", "starts"), 1)}})


def _by_document(answers: pa.Table) -> pa.Table:
    """One row per document of a packet, with all of its positions found."""
    ids, versions, starts = (np.frombuffer(b"".join(answers[k].to_pylist()), t) for k, t in (("ids", np.int64), ("versions", np.int32), ("starts", np.int32)))
    order = np.lexsort((versions, ids))
    ids, versions, starts = ids[order], versions[order], starts[order]
    first = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (versions[1:] != versions[:-1])]))
    lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(ids)), pa.int32()), pa.array(starts))
    return pa.table({"doc_id": ids[first], "version": versions[first], "starts": lists})


def _pack(positions: np.ndarray) -> bytes:
    """Increasing positions as one byte per gap; each 255 adds to the gap that follows."""
    gaps = np.diff(positions, prepend=0)
    ends = np.cumsum(gaps // 255 + 1)
    out = np.full(ends[-1], 255, np.uint8)
    out[ends - 1] = gaps % 255
    return out.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    gaps = np.frombuffer(packed, np.uint8)
    return np.cumsum(gaps, dtype=np.int64)[gaps != 255]
