"""Importance resampling: draw the documents that resemble a target collection.

Every document is scored by the phrases it shares with the target more than with
the corpus at large, plus noise that turns the highest scores into a weighted
sample. Scores are computed for whole Arrow batches of texts at once.

The scores are put in order by parallel sorting by regular sampling. Each
partition sorts its rows and reports every k-th of them. These samples give
borders that cut the order into segments of near-equal size. Rows go to their
segments and are sorted there, and the numbers of rows in the segments before
give the exact rank. Segments wholly behind the last drawn document are not moved.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window, functions as F

from rockframe.llm.storage import write_new
from rockframe.llm.words import alnum_words, text_chunks

BUCKETS = 10_000
LONGEST = 3
#: Segments of the order: one for so many rows, within these limits. Each has about so many samples.
SEGMENT_ROWS, LEAST_SEGMENTS, MOST_SEGMENTS, SAMPLES = 1_000_000, 1024, 65_536, 32


def _shifts() -> np.ndarray:
    """By number of bytes below 64, byte of the checksum and its value: that checksum carried over so many zero bytes."""
    bits = np.uint32(1) << np.arange(32, dtype=np.uint32)
    # A checksum is linear in the state it starts from.
    start = np.array([[zlib.crc32(bytes(n), int(b)) ^ zlib.crc32(bytes(n)) for b in bits] for n in range(64)], np.uint32)
    value = np.arange(256)[:, None] >> np.arange(8) & 1
    return np.stack([np.bitwise_xor.reduce(np.where(value, start[:, None, k:k + 8], 0).astype(np.uint32), axis=2) for k in range(0, 32, 8)], axis=1)


_SHIFTS = _shifts()


def joined_crc32(left: np.ndarray, right: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Checksums of texts put together from a left part and a right part of ``length`` bytes, from those of the parts."""
    left, at = left.copy(), np.arange(len(left))
    while len(at):
        step, old = np.minimum(length, 63), left[at]
        left[at] = _SHIFTS[step, 0, old & 255] ^ _SHIFTS[step, 1, old >> 8 & 255] ^ _SHIFTS[step, 2, old >> 16 & 255] ^ _SHIFTS[step, 3, old >> 24]
        more = length > 63
        at, length = at[more], length[more] - 63
    return left ^ right


def phrase_buckets(words: list[bytes], offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and document of every run of 1 to ``LONGEST`` consecutive words of a document."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    single = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    # With the blank before it, so that runs are joined by one blank.
    spaced = joined_crc32(np.full(len(words), zlib.crc32(b" "), np.uint32), single, lengths)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    run, found, docs = single, [single], [doc]
    for n in range(1, LONGEST):
        run = joined_crc32(run[:-1], spaced[n:], lengths[n:] + 1)
        whole = doc[n:] == doc[:len(doc) - n]
        found.append(run[whole])
        docs.append(doc[n:][whole])
    return np.concatenate(found) % BUCKETS, np.concatenate(docs)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Phrases of all texts, by bucket."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for _, words, offsets in text_chunks(batches, alnum_words):
            total += np.bincount(phrase_buckets(words, offsets)[0], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a phrase adds to a document's weight: the log of how much more frequent its bucket is in the target, in thousandths."""
    corpus_all, target_all = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.floor(1000 * np.log((target + 1.0) * corpus_all / ((corpus + 1.0) * target_all))).astype(np.int64)


def noise(doc_id: str | Column, seed: int = 42) -> Column:
    """Gumbel noise in thousandths, fixed by the id and the seed. A null id counts as ""."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share))).cast("long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``least_words`` words, by the highest scores.

    ``docs`` needs an integer ``doc_id`` and ``text``, ``target`` a ``text``. Returns
    ``doc_id, n_features, weight, score, rank`` for every row of ``docs``; ``rank``
    (from 1) is null for those not drawn. Ties go to the smaller id, null last; rows
    equal in both are ranked by their number of features. Null texts have none. The
    result reads a table of scores that stays in the checkpoint folder.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words, offsets in text_chunks(batches, alnum_words):
            buckets, doc = phrase_buckets(words, offsets)
            weight = np.bincount(doc, gains[buckets], minlength=len(rows)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id").cast(pa.int64()), pa.array(np.diff(offsets)), pa.array(np.bincount(doc, minlength=len(rows))),
                                              pa.array(weight)], ["doc_id", "n_words", "n_features", "weight"])

    scored = (docs.select("doc_id", "text").mapInArrow(score, "doc_id long, n_words long, n_features long, weight long")
              .withColumn("score", F.col("weight") + noise("doc_id", seed)))
    scored = docs.sparkSession.read.parquet(write_new(scored))
    able = F.col("n_words") >= least_words
    ranked = _ranked(scored.where(able), percent)
    left_out = scored.where(~able).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(left_out).select("doc_id", "n_features", "weight", "score", "rank")


def _ranked(rows: DataFrame, percent: int) -> DataFrame:
    """Add the exact rank of the first ``percent`` of ``rows``, by falling score and rising id."""
    total = rows.count()
    drawn = total * percent // 100
    segments = min(max(total // SEGMENT_ROWS, LEAST_SEGMENTS), MOST_SEGMENTS)
    every = max(total // (segments * SAMPLES), 1)
    order = [F.desc("score"), F.asc_nulls_last("doc_id"), "n_features", "weight"]

    def regular(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Short runs give a sample as often as their share of all rows asks for.
        skip = int(np.random.default_rng(TaskContext.get().partitionId()).integers(every))
        for batch in batches:
            yield batch.take(pa.array(np.arange(skip, len(batch), every)))
            skip = (skip - len(batch)) % every

    last = np.iinfo(np.int64).max
    samples = rows.select("score", F.coalesce("doc_id", F.lit(last)).alias("id")).sortWithinPartitions(F.desc("score"), "id")
    samples = samples.mapInArrow(regular, "score long, id long").toArrow()
    score, ids = -samples["score"].to_numpy(), samples["id"].to_numpy()
    picked = np.lexsort((ids, score))[::max(len(ids) // segments, 1)]
    score, ids = score[picked], ids[picked]

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, own_id = -batch.column("score").to_numpy(), batch.column("doc_id").fill_null(last).to_numpy()
            segment = np.searchsorted(score, own)
            # Borders of the same score are told apart by the id.
            while (behind := (segment < len(ids)) & (np.take(score, segment, mode="clip") == own) & (np.take(ids, segment, mode="clip") < own_id)).any():
                segment += behind
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(segment.astype(np.int32))], [*batch.schema.names, "segment"])

    placed = rows.mapInArrow(place, rows.withColumn("segment", F.lit(0)).schema)
    sizes = dict(placed.groupBy("segment").count().collect())
    starts, before = [], 0
    for segment in sorted(sizes):
        if before < drawn:
            starts.append((segment, before))
        before += sizes[segment]
    starts = rows.sparkSession.createDataFrame(starts, "segment int, before long")
    near = placed.join(F.broadcast(starts), "segment")
    place_in_order = F.col("before") + F.row_number().over(Window.partitionBy("segment").orderBy(*order))
    near = near.withColumn("rank", F.when(place_in_order <= drawn, place_in_order).cast("long"))
    far = placed.join(F.broadcast(starts), "segment", "left_anti").withColumn("rank", F.lit(None).cast("long"))
    return near.drop("segment", "before").unionByName(far.drop("segment"))
