"""Reject documents whose statistics lie far from those of their language and source.

Each document is described by four transformed statistics. Their centre and
covariance are estimated per language and source by the minimum covariance
determinant: the half of the documents that lie closest together. Junk has no
say in it. A document is rejected by its Mahalanobis distance. Large groups are
estimated in random blocks of bounded size, whose medians start one last step
over all documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from rockframe.llm.storage import cut
from rockframe.llm.words import blank_words, fingerprints, mix, starts_of, text_chunks, windows

STATISTICS = ("word_length", "symbols", "repeated_lines", "repeated_words")
#: Smallest spread of each statistic that counts; most documents have no symbols or repeated lines at all.
LEAST_SPREAD = (0.06, 0.10, 0.12, 0.12)
#: Squared distance with four degrees of freedom that 97.5 % of clean documents stay below; these set the final estimate.
INNER = 11.14
#: Squared distance that 99 % of clean documents stay below; others are rejected.
REJECT = 13.28
#: A shorter document's statistics vary more; its distance shrinks in proportion to its words.
FULL_WORDS = 100
#: Up to this many groups, of some 300 bytes each, their estimates are sent to every task; more are joined by a shuffle.
SENT_GROUPS = 50_000
BLOCK_DOCS = 2000
STARTS, STEPS = 8, 10


def base_statistics(docs: DataFrame) -> DataFrame:
    """Counts over each whole text; all are 0 for a text that is null or without words.

    Returns a row per input row: ``doc_id``, ``lang``, ``source``, ``n_words``
    (separated by ASCII white space), ``word_chars`` (code points in words),
    ``n_symbols`` (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word
    that equal an earlier line) and ``n_repeat_words`` (words in runs of three
    that the text holds at least twice).
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        not_counted = bytes([0x20, *range(0x09, 0x0E), *range(0x80, 0xC0)])  # white space and UTF-8 continuation bytes
        for rows, words, offsets in text_chunks(batches, blank_words):
            counts = []
            for text in rows.column("text").cast(pa.binary()).to_pylist():
                text = text or b""
                lines = [x for x in text.split(b"\n") if x.strip()]
                counts.append((len(text.translate(None, not_counted)), len(text) - len(text.translate(None, b"#*$%&|<>")), len(lines) - len(set(lines))))
            repeated = np.zeros(len(words) + 1, np.int64)
            if len(at := starts_of(offsets, 3)):
                doc = np.repeat(np.arange(len(rows), dtype=np.uint64), np.diff(offsets))[at]
                runs = windows(fingerprints(words), 3)[at] + mix(doc + np.uint64(1))
                order = np.argsort(runs)
                same = runs[order][1:] == runs[order][:-1]
                found = at[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]]
                for k in range(3):
                    repeated[found + k] = 1
            total = np.concatenate([[0], np.cumsum(repeated)])[offsets]
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c) for c in ("doc_id", "lang", "source")), pa.array(np.diff(offsets)),
                 *(pa.array([c[k] for c in counts], pa.int64()) for k in range(3)), pa.array(np.diff(total))],
                ["doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"])

    docs = docs.select("doc_id", F.col("lang").cast("string"), F.col("source").cast("string"), "text")
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.schema.fields[:3])
    return docs.mapInArrow(count, f"{kept}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long")


def judge_quality(docs: DataFrame, least_words: int = 50, most_repeated: float = 0.5, least_docs: int = 200) -> DataFrame:
    """Base statistics with a verdict for each document.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``; other columns
    are ignored. ``base_failed`` marks texts under ``least_words`` words or with
    more than ``most_repeated`` of them in repeated runs. Of the others those far
    outside their group's distribution are rejected; ``distance`` is the squared
    Mahalanobis distance, null where the base rules failed. ``kept`` tells the outcome.

    A source with fewer than ``least_docs`` such documents in a language is judged
    with the other small ones of the language, and if these are too few as well, with
    those of all languages. ``judged_with`` names the group, null where the base rules
    failed. Null languages and sources form groups of their own. Repeated rows count
    each time and get the same verdict, whatever the order of the rows.
    """
    base = base_statistics(docs).withColumn("base_failed", (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words")))
    share = lambda c: F.col(c) / F.greatest("n_words", F.lit(1))
    base = cut(base.withColumn("x", F.array(
        F.log((F.col("word_chars") + 1) / (F.col("n_words") + 1)), F.log1p(share("n_symbols")),
        F.log1p(F.col("n_dup_lines").cast("double")) / 4, share("n_repeat_words"))))

    passed = base.where(~F.col("base_failed"))
    groups = cut(_groups(passed, least_docs))
    sent = F.broadcast if groups.count() <= SENT_GROUPS else lambda table: table
    passed = passed.join(sent(groups), F.struct("lang", "source").eqNullSafe(F.col("of"))).drop("of")
    blocks = F.ceil(F.col("docs") / BLOCK_DOCS)
    starts = (passed.select("group", "x", F.pmod(F.xxhash64("doc_id", "x"), blocks).alias("block"))
              .groupBy("group", "block").applyInArrow(_densest_half, "group string, block long, center array<double>, covariance array<double>"))
    median = lambda c, n: F.array(*(F.median(F.col(c)[k]) for k in range(n)))
    p = len(STATISTICS)
    first = _inverted(starts.groupBy("group").agg(median("center", p).alias("center"), median("covariance", p * p).alias("covariance")))
    inner = passed.join(sent(first), "group").where(_distance() <= INNER)
    x = lambda i: F.col("x")[i]
    final = _inverted(inner.groupBy("group").agg(
        F.array(*(F.avg(x(i)) for i in range(p))).alias("center"), F.array(*(F.covar_pop(x(i), x(j)) for i in range(p) for j in range(p))).alias("covariance")))
    judged = (passed.join(sent(final), "group", "left").select(*base.columns, _distance().alias("distance"), F.col("group").alias("judged_with"))
              .unionByName(base.where("base_failed"), allowMissingColumns=True))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= REJECT)).drop("x")


def _groups(rows: DataFrame, least_docs: int) -> DataFrame:
    """For each language and source ``of``, the group it is judged in and the group's number of documents."""
    key = lambda *c: F.to_json(F.struct(*c), {"ignoreNullFields": "false"})
    by_source = rows.groupBy("lang", "source").agg(F.count("*").alias("n"))
    names = by_source.withColumn("name", F.when(F.col("n") >= least_docs, key("lang", "source")))
    rest = names.where("name is null").groupBy("lang").agg(F.sum("n").alias("m"))
    names = (names.join(rest.withColumnRenamed("lang", "rest_lang"), F.col("lang").eqNullSafe(F.col("rest_lang")), "left")
             .withColumn("group", F.coalesce("name", F.when(F.col("m") >= least_docs, key("lang")), F.lit("all"))))
    docs = names.groupBy("group").agg(F.sum("n").alias("docs"))
    return names.join(docs, "group").select(F.struct("lang", "source").alias("of"), "group", "docs")


def _densest_half(block: pa.Table) -> pa.Table:
    """Minimum covariance determinant of one block: concentration steps from several starts."""
    x = np.stack(block["x"].to_numpy()) if len(block) else np.empty((0, len(STATISTICS)))
    x = x[np.lexsort(x.T)]  # rows arrive in any order
    half, best = (len(x) + x.shape[1] + 1) // 2, (np.inf, None, None)
    random = np.random.default_rng(len(x))
    for start in range(STARTS):
        near = random.permutation(len(x))[: x.shape[1] + 1] if start else np.argsort(np.abs((x - np.median(x, 0)) / LEAST_SPREAD).max(1))[:half]
        for _ in range(STEPS):
            center, covariance = x[near].mean(0), np.cov(x[near].T, bias=True) + np.diag(np.square(LEAST_SPREAD))
            near = np.argsort(np.einsum("ni,ij,nj->n", x - center, np.linalg.inv(covariance), x - center), kind="stable")[:half]
        if (volume := np.linalg.det(covariance)) < best[0]:
            best = volume, center, covariance
    return pa.table({"group": block["group"][:1], "block": block["block"][:1], "center": [best[1]], "covariance": [best[2].ravel()]},
                    schema=pa.schema([("group", pa.string()), ("block", pa.int64()), ("center", pa.list_(pa.float64())), ("covariance", pa.list_(pa.float64()))]))


def _inverted(estimates: DataFrame) -> DataFrame:
    """Replace each group's covariance by its inverse, spreads taken as ``LEAST_SPREAD`` at least."""
    p = len(STATISTICS)

    def invert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            inverse = [np.linalg.inv(np.reshape(c, (p, p)) + np.diag(np.square(LEAST_SPREAD))).ravel() for c in rows.column("covariance").to_pylist()]
            yield pa.RecordBatch.from_arrays([rows.column("group"), rows.column("center"), pa.array(inverse, pa.list_(pa.float64()))], ["group", "center", "inverse"])

    return estimates.select("group", "center", "covariance").mapInArrow(invert, "group string, center array<double>, inverse array<double>")


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x``, less for short documents."""
    p = len(STATISTICS)
    off = [F.col("x")[i] - F.col("center")[i] for i in range(p)]
    total = sum((off[i] * off[j] * F.col("inverse")[i * p + j] for i in range(p) for j in range(p)), F.lit(0.0))
    return total * F.least(F.col("n_words") / FULL_WORDS, F.lit(1.0))
