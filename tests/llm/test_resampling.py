import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
from corpus import documents, odd_documents, same_rows, sentence

from rockframe.llm import resampling
from rockframe.llm.resampling import joined_crc32, resample


def phrases(text):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def drawn_by_hand(rows, target, percent=5, least_words=20):
    bucket = lambda phrase: zlib.crc32(phrase.encode()) % 10000
    corpus, wanted = (Counter(bucket(p) for t in texts for p in phrases(t)[1]) for texts in ([r[1] for r in rows], target))
    total, aim = sum(corpus.values()) + 10000, sum(wanted.values()) + 10000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * total / ((corpus[b] + 1) * aim)))
    out = []
    for doc_id, text, *_ in rows:
        n_words, found = phrases(text)
        weight = sum(gain(bucket(p)) for p in found)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        out.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n_words])
    able = sorted((r for r in out if r[5] >= least_words), key=lambda r: (-r[3], r[0] is None, r[0] or 0, r[1], r[2]))
    for rank, row in enumerate(able[:len(able) * percent // 100], 1):
        row[4] = rank
    return [tuple(r[:5]) for r in out]


def many(n):
    return [(i * 7 % n, sentence(i % 40, 15 + i % 30), "en", "web") for i in range(n)]


def test_scores_and_ranks_equal_those_by_hand(spark):
    target = [sentence(3, 50), None, "", "Größer w1 w2 w3", sentence(8, 200)]
    aims = spark.createDataFrame([(t, "other") for t in target], "text string, rank string")
    for rows, percent in ((odd_documents(), 50), (many(900), 5), (many(900), 100)):
        got = resample(documents(spark, rows).repartition(5), aims, percent).collect()
        same_rows(got, drawn_by_hand(rows, target, percent))


def test_few_borders_and_samples_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(resampling, "LEAST_SEGMENTS", 7)
    monkeypatch.setattr(resampling, "SAMPLES", 3)
    rows = many(700) + [(5, sentence(9, 30), "en", "web")] * 60
    aims = spark.createDataFrame([(sentence(4, 80),)], "text string")
    same_rows(resample(documents(spark, rows).repartition(4), aims, 40).collect(), drawn_by_hand(rows, [sentence(4, 80)], 40))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "text string")
    assert resample(documents(spark, []), none).collect() == []
    assert {r.rank for r in resample(documents(spark), none).collect()} == {None, 1, 2}


def test_checksums_of_joined_texts():
    parts = [b"", b"a", b" ", b"x" * 63, b"yz" * 32, "ü".encode() * 500]
    left, right = zip(*[(a, b) for a in parts for b in parts])
    crc = lambda texts: np.array([zlib.crc32(t) for t in texts], np.uint32)
    got = joined_crc32(crc(left), crc(right), np.array([len(t) for t in right]))
    assert got.tolist() == [zlib.crc32(a + b) for a, b in zip(left, right)]
