"""Scores of documents whose labels the models have not seen."""

import random

import numpy as np
import pytest
from conftest import data_dir
from corpus import documents, sentence
from pyspark.sql import functions as F

from rockframe.llm.quality_classifier import score_quality
from rockframe.llm.toxicity import IDENTITY_TERMS, score_toxicity


def area(scores, labels):
    """Share of pairs of a positive and a negative that the scores put in order."""
    scores, labels = np.array(scores), np.array(labels)
    good, bad = scores[labels == 1][:, None], scores[labels == 0]
    return ((good > bad).mean() + (good == bad).mean() / 2).item()


@pytest.mark.parametrize("label, score, least", [("quality", score_quality, 0.9), ("toxic", score_toxicity, 0.9)])
def test_ranks_unseen_documents(spark, label, score, least):
    docs, labels = (spark.read.parquet(f"{data_dir('sf0.1')}/{t}.parquet") for t in ("documents", "labels"))
    unseen = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    rows = score(docs, labels, ~unseen).join(labels.where(unseen & F.col(label).isNotNull()), "doc_id").select("score", label).collect()
    assert area(*zip(*rows)) > least


def test_naming_a_group_is_not_toxic(spark):
    """Made-up training texts in which insults often come with one group's name."""
    draw = random.Random(1)
    terms = IDENTITY_TERMS[1]
    rows, labels = [], []
    for i in range(1200):
        toxic = i % 3 == 0
        words = sentence(i, 12).split() + (["stupidfools"] if toxic and draw.random() < 0.8 else [])
        named = draw.random() < (0.7 if toxic else 0.1)
        rows.append((i, " ".join(words + ([terms[1]] if named else [])), "en", "web"))
        labels.append((i, int(toxic), int(toxic)))
    neutral = sentence(5000, 12)
    asked = [(9000, f"{neutral} {terms[0]}", "en", "web"), (9001, f"{neutral} {terms[1]}", "en", "web"), (9002, f"{neutral} stupidfools", "en", "web")]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int, quality int")
    got = {r.doc_id: r.score for r in score_toxicity(documents(spark, rows + asked), labels, F.lit(True)).where("doc_id >= 9000").collect()}
    assert abs(got[9001] - got[9000]) < 0.15 and got[9002] > got[9001] + 0.3


@pytest.mark.parametrize("label, score", [("quality", score_quality), ("toxic", score_toxicity)])
def test_odd_rows_get_a_score(spark, label, score):
    docs = documents(spark)
    labels = spark.createDataFrame([(i, i % 2, i % 2, "z") for i in range(1, 130)] + [(5, None, None, "z"), (None, 1, 1, "z")], "doc_id long, toxic int, quality int, text string")
    got = score(docs, labels, F.lit(True)).collect()
    assert len(got) == docs.count() and all(0 <= r.score <= 1 for r in got)
    undecided = score(docs, labels.limit(0), F.lit(True)).collect()
    assert len(undecided) == len(got) and {r.score for r in undecided} == {0.5}
