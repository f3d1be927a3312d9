"""Quality scores by a support vector machine over naive Bayes features.

Each n-gram indicator is scaled by the log ratio of its counts in good and bad
documents. A linear model with hinge loss is then fitted by dual coordinate
descent, and its margin is turned into a probability.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame

from rockframe.llm.text_features import FEATURES, fit, labelled_sample, row_sums, scored, sigmoid, undecided
from rockframe.llm.words import blank_words, fingerprints, mix, starts_of, windows

#: Labelled documents to learn from, at most.
MOST_DOCS = 20_000
#: Smoothing of the class counts, cost of a margin violation, and passes over the sample.
SMOOTHING, COST, PASSES = 1.0, 1.0, 12

_SHAPE = bytes(65 if chr(c).isupper() and c < 128 else 97 if c >= 128 or chr(c).isalpha() else 48 if chr(c).isdigit() else c for c in range(256))


def score_quality(docs: DataFrame, labels: DataFrame, train: Column, most_docs: int = MOST_DOCS) -> DataFrame:
    """Probability that each document is of good quality.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``quality`` (1 good, 0 bad); other columns are ignored. ``train`` is a
    condition on ``labels`` for the rows to learn from. Returns a row per
    document row: ``doc_id`` and ``score``. Texts that are null or empty are
    scored by the model's constant term.
    Without labels every score is 0.5.
    """
    model = fit(labelled_sample(docs, labels, "quality", train, most_docs), blank_words, _ngrams, train_model)
    if model is None:
        return undecided(docs)
    weights, (slope, shift) = model[:-2], model[-2:]
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def score(columns: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return sigmoid(slope * margins(shared.value, columns, offsets) + shift)

    return scored(docs, blank_words, _ngrams, score)


def _ngrams(words: list[bytes], offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words, runs of one to three word shapes, and how many words follow themselves.

    A word's shape is its first character and its last three, with letters and
    digits reduced to their kind.
    """
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    own = fingerprints(words)
    shapes = [w.translate(_SHAPE) for w in words]
    shapes = fingerprints([s[:1] + s[-3:] for s in shapes])
    features, docs = [own], [doc]
    for n in (1, 2, 3):
        at = starts_of(offsets, n)
        features.append(mix(windows(shapes, n)[at] + np.uint64(n)) if len(at) else own[:0])
        docs.append(doc[at])
    if len(at := starts_of(offsets, 2)):
        same = np.bincount(doc[at], own[at] == own[at + 1], len(offsets) - 1) / np.maximum(np.diff(offsets), 1)
        features.append(mix(np.ceil(np.log2(same + 1 / 1024) + 10).astype(np.uint64)))
        docs.append(np.arange(len(offsets) - 1))
    return np.concatenate(features), np.concatenate(docs)


def margins(weights: np.ndarray, columns: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Score of each document before calibration; the last weight is the constant term."""
    return row_sums(weights[columns].astype(np.float64), offsets) / np.sqrt(np.maximum(np.diff(offsets), 1)) + weights[-1]


def train_model(columns: np.ndarray, offsets: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weight of each feature, the constant term, and slope and shift of the calibration."""
    good = np.repeat(labels > 0.5, np.diff(offsets))
    p, q = (np.bincount(columns[g], minlength=FEATURES) + SMOOTHING for g in (good, ~good))
    ratio = np.log(p / p.sum()) - np.log(q / q.sum())

    random, y, w, constant = np.random.default_rng(1), np.where(labels > 0.5, 1.0, -1.0), np.zeros(FEATURES), 0.0
    rows = [columns[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
    values = [ratio[r] / np.sqrt(max(len(r), 1)) for r in rows]
    squares, dual = [v @ v + 1 for v in values], np.zeros(len(rows))
    # both classes weigh the same in sum
    cost = COST * len(y) / 2 / np.where(y > 0, max((y > 0).sum(), 1), max((y < 0).sum(), 1))
    for _ in range(PASSES):
        for i in random.permutation(len(rows)):
            gradient = y[i] * (w[rows[i]] @ values[i] + constant) - 1
            step = min(max(dual[i] - gradient / squares[i], 0.0), cost[i]) - dual[i]
            if step:
                dual[i] += step
                w[rows[i]] += step * y[i] * values[i]
                constant += step * y[i]
    weights = np.append(w * ratio, constant)
    return np.append(weights, calibrate(margins(weights, columns, offsets), labels))


def calibrate(margin: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve through the margins, with softened labels."""
    n = labels.sum(), len(labels) - labels.sum()
    target = np.where(labels > 0.5, (n[0] + 1) / (n[0] + 2), 1 / (n[1] + 2))
    x, theta = np.column_stack([margin, np.ones(len(margin))]), np.array([1.0, 0.0])
    for _ in range(30):
        p = sigmoid(x @ theta)
        theta -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * theta)
        theta = np.clip(theta, -20, 20)
    return max(theta[0], 1e-3), theta[1]
