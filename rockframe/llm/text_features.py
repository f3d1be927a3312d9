"""Hashed indicator features of texts, and a bounded training sample of labelled documents."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from rockframe.llm.words import text_chunks

#: Features are hashed to this many columns.
FEATURES = 1 << 19

#: Takes the words of several documents and their offsets; gives 64-bit features and the document of each.
Extractor = Callable[[list[bytes], np.ndarray], tuple[np.ndarray, np.ndarray]]


def indicators(words: list[bytes], offsets: np.ndarray, extract: Extractor) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each document, as columns, and the offsets at which each document's begin."""
    features, doc = extract(words, offsets)
    keys = np.unique(doc.astype(np.int64) * FEATURES + (features % np.uint64(FEATURES)).astype(np.int64))
    return (keys % FEATURES).astype(np.int32), np.searchsorted(keys, np.arange(len(offsets)) * FEATURES)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, train: Column, most_docs: int) -> DataFrame:
    """Texts and labels of at most ``most_docs`` labelled documents for which ``train`` holds.

    The documents are those with the smallest hashes of their ids. Rows without a
    label or id are left out.
    """
    chosen = (labels.where(train & F.col(label).isNotNull()).select("doc_id", F.col(label).cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most_docs))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")


def fit(sample: DataFrame, split: Callable[[bytes], list[bytes]], extract: Extractor, train: Callable) -> np.ndarray | None:
    """Train a linear model in one task over the bounded sample; None if it is empty.

    ``train(columns, offsets, labels)`` returns float weights, which may have
    more entries than there are features.
    """

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words, offsets in text_chunks(batches, split):
            columns, ends = indicators(words, offsets, extract)
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(columns))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id").cast(pa.string()), rows.column("label"), lists], ["id", "label", "columns"])

    def learn(table: pa.Table) -> pa.Table:
        table = table.sort_by("id").combine_chunks()
        lengths = np.array([len(x) for x in table["columns"].to_numpy()])
        columns = np.concatenate(table["columns"].to_numpy())
        return pa.table({"model": [train(columns, np.concatenate([[0], np.cumsum(lengths)]), table["label"].to_numpy()).astype(np.float64).tobytes()]})

    rows = (sample.mapInArrow(features, "id string, label double, columns array<int>")
            .groupBy(F.lit(0).alias("all")).applyInArrow(learn, "model binary").collect())
    return np.frombuffer(bytes(rows[0].model), np.float64) if rows else None


def undecided(docs: DataFrame) -> DataFrame:
    """The score 0.5 for every row, where there was nothing to learn from."""
    return docs.select("doc_id", F.lit(0.5).alias("score"))


def scored(docs: DataFrame, split: Callable[[bytes], list[bytes]], extract: Extractor, score: Callable) -> DataFrame:
    """``doc_id`` and ``score`` for every row; ``score(columns, offsets)`` gives one number per document."""

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words, offsets in text_chunks(batches, split):
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(score(*indicators(words, offsets, extract)))], ["doc_id", "score"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(apply, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values)])
    return total[offsets[1:]] - total[offsets[:-1]]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))
