"""Toxicity scores that do not depend on which group a text mentions.

A logistic model is fitted to labelled documents. For every training document
that names a group, a second version swaps the name for another one, or for a
neutral word. The fit is penalised by the squared change of the score, so that
mentioning a group does not count as toxic by itself.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame

from rockframe.llm.text_features import FEATURES, fit, labelled_sample, row_sums, scored, sigmoid, undecided
from rockframe.llm.words import alnum_words, fingerprints, mix

#: Words that can stand for each other in a sentence; the first of each line is neutral.
IDENTITY_TERMS = (
    ("people", "women", "men", "girls", "boys", "immigrants", "refugees", "foreigners"),
    ("people", "muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("person", "woman", "man", "muslim", "christian", "jew", "hindu", "buddhist", "atheist", "immigrant", "refugee"),
    ("human", "black", "white", "asian", "latino", "arab", "african", "european"),
    ("human", "gay", "lesbian", "straight", "bisexual", "transgender", "disabled", "deaf", "blind"),
)
#: Labelled documents to learn from, at most.
MOST_DOCS = 20_000
#: A word or word beginning is left out if fewer training documents hold it, or if its link with
#: the label is weaker than this many standard errors.
LEAST_DOCS, LEAST_ERRORS = 3, 3.0
#: Penalties on a feature's weight, in standard errors of its gradient, and on squared changes of the score.
SPARSE, SAME_SCORE = 1.0, 5.0
STEPS = 400
#: Length in bytes of the word beginnings that are features beside whole words.
BEGINNING = 6


def score_toxicity(docs: DataFrame, labels: DataFrame, train: Column, most_docs: int = MOST_DOCS) -> DataFrame:
    """Probability that each document is toxic.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``toxic`` (1 or 0); other columns are ignored. ``train`` is a condition on
    ``labels`` for the rows to learn from. Returns a row per document row:
    ``doc_id`` and ``score``. Texts that are null or empty are scored by the
    model's constant term.
    Without labels every score is 0.5.
    """
    model = fit(labelled_sample(docs, labels, "toxic", train, most_docs), alnum_words, word_features, train_model)
    if model is None:
        return undecided(docs)
    shared = docs.sparkSession.sparkContext.broadcast(model.astype(np.float32))

    def score(columns: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return sigmoid(row_sums(shared.value[columns].astype(np.float64), offsets) + shared.value[-1])

    return scored(docs, alnum_words, word_features, score)


def word_features(words: list[bytes], offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word and its beginning."""
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    features = np.concatenate([fingerprints(words), mix(fingerprints([w[:BEGINNING] for w in words]))])
    return features, np.concatenate([doc, doc])


def _swaps() -> list[tuple[np.ndarray, np.ndarray]]:
    """Columns of each identity term and of one that can replace it."""
    columns = lambda term: np.unique(word_features([term.encode()], np.array([0, 1]))[0] % np.uint64(FEATURES)).astype(np.int64)
    return [(columns(a), columns(b)) for terms in IDENTITY_TERMS for a in terms[1:] for b in terms if a != b]


def train_model(columns: np.ndarray, offsets: np.ndarray, labels: np.ndarray, same_score: float = SAME_SCORE) -> np.ndarray:
    """Weight of each feature, then the constant term.

    A swap changes the score by the difference of the two terms' weights,
    whatever else the sentence says. The penalty therefore sums over kinds of
    swap, each counted by the share of documents that hold its term.
    """
    n, rate = len(labels), np.clip(labels.mean(), 1e-6, 1 - 1e-6)
    row, count = np.repeat(np.arange(n), np.diff(offsets)), np.bincount(columns, minlength=FEATURES)
    error = np.sqrt(np.maximum(count * (1 - count / n), 1) * rate * (1 - rate))
    chosen = (count >= LEAST_DOCS) & (np.abs(np.bincount(columns, labels[row] - rate, FEATURES)) > LEAST_ERRORS * error)
    swaps = [(a, b, count[a].min() / n) for a, b in _swaps() if count[a].min() > 0]
    for a, b, _ in swaps:
        chosen[a] = chosen[b] = True
    kept = np.flatnonzero(chosen)
    at = np.full(FEATURES, -1)
    at[kept] = np.arange(len(kept))
    row, columns = row[chosen[columns]], at[columns[chosen[columns]]]
    swaps = [(at[a], at[b], share) for a, b, share in swaps]

    # columns are scaled to a common spread; the last one is the constant term
    scale, last = np.append(np.sqrt(n / np.maximum(count[kept], LEAST_DOCS)), 1.0), len(kept)
    spread = lambda w: np.bincount(row, (w * scale)[columns], n) + w[last]

    def gathered(off: np.ndarray, w: np.ndarray) -> np.ndarray:
        out = np.append(np.bincount(columns, off[row], last), off.sum())
        for a, b, share in swaps:
            change = 2 * same_score * share * n * ((w * scale)[b].sum() - (w * scale)[a].sum())
            out[b] += change
            out[a] -= change
        return out * scale / n

    steepest = np.ones(last + 1)
    for _ in range(30):
        steepest /= np.linalg.norm(steepest)
        steepest = gathered(spread(steepest) / 4, steepest)
    rate_of_descent = 1 / (1.1 * np.linalg.norm(steepest))
    threshold = np.append(np.full(last, SPARSE * np.sqrt(rate * (1 - rate) / n)), 0.0) * rate_of_descent

    w = ahead = np.append(np.zeros(last), np.log(rate / (1 - rate)))
    momentum = 1.0
    for _ in range(STEPS):
        new = ahead - rate_of_descent * gathered(sigmoid(spread(ahead)) - labels, ahead)
        new = np.sign(new) * np.maximum(np.abs(new) - threshold, 0)
        before, momentum = momentum, (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        w, ahead = new, new + (before - 1) / momentum * (new - w)
    weights = np.zeros(FEATURES + 1)
    weights[np.append(kept, FEATURES)] = w * scale
    return weights
