import random
import re
from collections import Counter

import numpy as np
import pytest
from corpus import documents, odd_documents, same_rows

from rockframe.llm import collocations
from rockframe.llm.collocations import DoubleArray, find_collocations


def counted_by_hand(rows, least, best, longest=5):
    n, found = Counter(), Counter()
    for _, text, lang, _ in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for k in range(1, longest + 1):
                found.update((lang, tuple(words[i:i + k])) for i in range(len(words) - k + 1))
    common = {p: a for p, a in found.items() if a >= least and len(p[1]) > 1}
    rows = []
    for (lang, phrase), a in common.items():
        if any(other == lang and len(long) > len(phrase) and common[other, long] >= a
               and any(long[i:i + len(phrase)] == phrase for i in range(len(long))) for other, long in common):
            continue
        cuts = [(1000 * a * n[lang] // (found[lang, phrase[:k]] * found[lang, phrase[k:]]), k) for k in range(1, len(phrase))]
        score, k = min(cuts)
        rows.append((lang, " ".join(phrase), a, found[lang, phrase[:k]], found[lang, phrase[k:]], n[lang], score))
    rows.sort(key=lambda r: (r[0], -r[6], -r[2], r[1].encode()))
    place, out = Counter(), []
    for lang, *rest in rows:
        place[lang] += 1
        if place[lang] <= best:
            out.append((lang, place[lang], *rest))
    return out


def phrase_rows(seed):
    pick = random.Random(seed)
    words = ["the", "The", "new", "york", "times", "über", "a.b", "x", "y", " ", "end!", "two\nlines"]
    return [(i, " ".join(pick.choices(words, k=pick.randint(0, 40))) + pick.choice(["", ".", "\t", " ; "]), pick.choice(["en", "de", None, "und"]), "web") for i in range(150)]


@pytest.mark.parametrize("least, best", [(3, 2000), (8, 7)])
def test_phrases_equal_a_count_by_hand(spark, least, best):
    for rows in (odd_documents(), phrase_rows(least)):
        same_rows(find_collocations(documents(spark, rows).repartition(3), least, best=best).collect(), counted_by_hand(rows, least, best))


def test_many_small_tries_change_nothing(spark, monkeypatch):
    rows = phrase_rows(5)
    monkeypatch.setattr(collocations, "BLOCK", 7)
    same_rows(find_collocations(documents(spark, rows), 3).collect(), counted_by_hand(rows, 3, 2000))


def test_no_documents_and_no_phrases(spark):
    assert find_collocations(documents(spark, [])).collect() == []
    assert find_collocations(documents(spark, [(1, None, None, None), (2, "one", "en", "web")])).collect() == []


def test_trie_finds_exactly_its_phrases():
    pick = np.random.default_rng(3)
    for length in (1, 2, 3):
        paths = np.unique(pick.integers(1, 40, (300, length)) ** 2 % 97 + 1, axis=0)
        paths = paths[pick.permutation(len(paths))]
        text = pick.integers(0, 99, 5000)
        text[:600] = np.resize(paths, 600)
        at, phrase = DoubleArray(paths).phrases(text, length)
        row = {tuple(p): k for k, p in enumerate(paths.tolist())}
        want = [(i, row[tuple(text[i:i + length].tolist())]) for i in range(len(text) - length) if tuple(text[i:i + length].tolist()) in row]
        assert list(zip(at.tolist(), phrase.tolist())) == want and want


def test_rare_pairs_are_shuffled_by_small_numbers(spark, monkeypatch):
    plans, write = [], collocations.write_new
    monkeypatch.setattr(collocations, "write_new", lambda df, *rows: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or write(df, *rows))
    docs = spark.createDataFrame([("a b c",), ("a b d",)], "text string").selectExpr("text", "'en' AS lang")
    found = {r.phrase: r.a for r in collocations.find_collocations(docs, least=2).collect()}
    assert found == {"a b": 2}
    assert any("Aggregate [place#" in plan for plan in plans)
