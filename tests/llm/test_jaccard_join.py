import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from corpus import documents, odd_documents, same_rows, sentence

from rockframe.llm import jaccard_join


def shingles(text, length):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + length]) for k in range(max(1, len(words) - length + 1))} if words else set()


def classes_of(rows, percent, length):
    """Compare all pairs of rows and follow the links."""
    sets = [shingles(r[1], length) for r in rows]
    root, links = list(range(len(rows))), [0] * len(rows)

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            links[i] += 1
            links[j] += 1
            root[top(i)] = top(j)
    smallest = {}
    for i, r in enumerate(rows):
        if r[0] is not None:
            smallest[top(i)] = min(smallest.get(top(i), r[0]), r[0])
    return [(r[0], len(sets[i]), smallest.get(top(i)), links[i]) for i, r in enumerate(rows)]


def edited(count, seed=5):
    """Chains of texts in which each differs from the one before by a few words."""
    draw, rows = random.Random(seed), []
    for chain in range(count):
        words = sentence(chain, draw.choice([3, 8, 20, 60, 150, 400])).split()
        for _ in range(6):
            rows.append((len(rows), " ".join(words), "en", "web"))
            for _ in range(draw.choice([0, 1, 1, 2, 5])):
                words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
            words = words[: max(1, len(words) - draw.choice([0, 0, 1, 4]))]
    return rows


@pytest.mark.parametrize("percent, length", [(90, 3), (80, 5), (100, 3), (50, 1)])
def test_equals_a_comparison_of_all_pairs(spark, percent, length):
    rows = odd_documents() + [(1000 + r[0], *r[1:]) for r in edited(25)]
    got = jaccard_join.near_duplicate_classes(documents(spark, rows).repartition(4), percent, length).collect()
    same_rows(got, classes_of(rows, percent, length))


def test_groups_larger_than_a_block_keep_all_links(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 3)
    rows = edited(8)
    got = jaccard_join.near_duplicate_classes(documents(spark, rows), 80, 5).collect()
    same_rows(got, classes_of(rows, 80, 5))


def test_similar_sets_share_a_signature():
    """Holds for sets of any size that are just similar enough."""
    draw = np.random.default_rng(3)
    for percent in (80, 90):
        for size in [*range(1, 60)] * 20 + [200, 999, 3000]:
            common = draw.integers(2**63, size=size).astype(np.uint64) * np.uint64(2)
            extra = int(size * (100 / percent - 1) + 1e-9)
            more = draw.integers(2**63, size=extra).astype(np.uint64) * np.uint64(2) + np.uint64(1)
            cut = draw.integers(extra + 1)
            a, b = (np.unique(np.concatenate([common, x])) for x in (more[:cut], more[cut:]))
            often = draw.random(jaccard_join.SHINGLE_BUCKETS) < draw.choice([0.1, 0.5, 0.9])
            for buckets in (None, often) if extra else ():
                assert np.intersect1d(*(jaccard_join.signatures_of(x, percent, buckets) for x in (a, b))).size, (percent, size, cut)


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_signature_if_only_their_difference_is_rare(percent):
    """As with a text that has many copies, and one that adds a passage of its own to it."""
    draw = np.random.default_rng(6)
    for size in [*range(10, 400, 13), *range(400, 12000, 400)]:
        text = np.unique(draw.integers(2**64, size=size, dtype=np.uint64))
        often = np.zeros(jaccard_join.SHINGLE_BUCKETS, bool)
        often[jaccard_join._bucket(text)] = True
        more = draw.integers(2**64, size=3 * size, dtype=np.uint64)
        more = more[~often[jaccard_join._bucket(more)]][: int(size * (100 / percent - 1) + 1e-9)]
        longer = np.unique(np.concatenate([text, more]))
        assert np.intersect1d(*(jaccard_join.signatures_of(x, percent, often) for x in (text, longer))).size, size


def test_quoted_passage_does_not_make_documents_candidates():
    draw = np.random.default_rng(4)
    passage = draw.integers(2**64, size=80, dtype=np.uint64)
    sets = [np.unique(np.concatenate([passage, draw.integers(2**64, size=170, dtype=np.uint64)])) for _ in range(200)]
    often = np.bincount(jaccard_join._bucket(np.concatenate(sets)), minlength=jaccard_join.SHINGLE_BUCKETS) > 20
    shared = [np.unique(np.concatenate([jaccard_join.signatures_of(s, 80, buckets) for s in sets]), return_counts=True)[1].max() for buckets in (None, often)]
    assert shared[0] > 1 == shared[1]


def test_shared_phrases_do_not_make_documents_candidates(spark, monkeypatch):
    draw, seen, compare = random.Random(7), [], jaccard_join._compare
    monkeypatch.setattr(jaccard_join, "_compare", lambda docs, nodes, near, *more: seen.append(near.count()) or compare(docs, nodes, near, *more))
    phrases = [f"this is shared phrase {k}" for k in range(1250)]
    rows = [(i, " ".join(f"{draw.choice(phrases)} a{draw.random()} b{draw.random()}" for _ in range(25)), "en", "web") for i in range(300)]
    rows.append((300, rows[7][1] + " end", "en", "web"))
    got = jaccard_join.near_duplicate_classes(documents(spark, rows), 80, 5).collect()
    same_rows(got, classes_of(rows, 80, 5))
    assert seen == [2]


@pytest.mark.parametrize("small", [2, 16])
def test_similar_sets_of_a_group_stay_joined(monkeypatch, small):
    monkeypatch.setattr(jaccard_join, "SMALL_GROUP", small)
    draw = np.random.default_rng(8)
    sets = []
    for size in (5, 60, 900, 40000):
        own = draw.integers(2**64, size=size, dtype=np.uint64)
        for _ in range(6):  # each differs from the one before by a tenth at most
            sets.append(np.unique(own))
            own = np.concatenate([own[size // 20 :], draw.integers(2**64, size=size // 20, dtype=np.uint64)])
    group = pa.table({"met": [1] * len(sets), "node": range(len(sets)), "n_shingles": [len(s) for s in sets], "profile": [jaccard_join._profile(s) for s in sets]})
    links = jaccard_join._alike(80)(group)
    label = list(range(len(sets)))
    for a, b in zip(links["a"].to_pylist(), links["b"].to_pylist()):
        label = [label[a] if x == label[b] else x for x in label]
    for a, b in combinations(range(len(sets)), 2):
        common = len(np.intersect1d(sets[a], sets[b]))
        assert label[a] == label[b] or 100 * common < 80 * (len(sets[a]) + len(sets[b]) - common)
    assert len(set(label)) > 1


def test_empty_table(spark):
    assert jaccard_join.near_duplicate_classes(documents(spark, [])).collect() == []
